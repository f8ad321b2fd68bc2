"""Judge URLs by nested host and path rules, with a sorted sweep instead of a rule-by-rule test.

A rule covers a host, its subdomains and the paths that start with the rule's. Hosts are written
back to front (`net.example`), so with its path a rule becomes a prefix, and a prefix is one
interval in the sort order: it opens at the prefix and closes after everything that starts with
it. URLs and interval ends are sorted together and swept once. Opening a rule puts it on top of
the stack of active rules, closing it brings back the rule around it, and a URL is given the rule
on top.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.llm.text import ascii_lower

# Host after the first "://", then the path up to the query or fragment.
_URL = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a null or a text without `://`."""
    def part(k: int) -> Column:
        return F.coalesce(F.regexp_extract(url, _URL, k), F.lit(""))

    return ascii_lower(part(1)), part(2)


def _reversed_host(labels: Column) -> Column:
    return F.array_join(F.reverse(labels), ".")


def _rule_events(rules: DataFrame) -> DataFrame:
    """Where each rule opens and closes, with the rule that is on top of the stack from there on."""
    top = F.struct(F.concat("host", "path").alias("rule"), "verdict")
    known = (
        rules.where(F.col("host").isNotNull() & F.col("path").isNotNull() & F.col("verdict").isNotNull())
        .groupBy(ascii_lower(F.col("host")).alias("host"), "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(_reversed_host(F.split("host", r"\.")).alias("_zone"), "path", top.alias("_top"))
    )
    # The rule around a rule: the longest other path of the same host that its own path starts with.
    around = (
        known.where(F.length("path") > 0)
        .select("_zone", "path", F.explode(F.sequence(F.lit(0), F.length("path") - 1)).alias("_n"))
        .withColumn("_outer", F.expr("substring(path, 1, _n)"))
        .join(known.select("_zone", F.col("path").alias("_outer"), F.col("_top").alias("_under")), ["_zone", "_outer"])
        .groupBy("_zone", "path")
        .agg(F.max_by("_under", "_n").alias("_under"))
    )
    nested = known.join(around, ["_zone", "path"], "left")
    key = F.concat("_zone", F.lit("|"), "path").cast("binary")
    none = F.struct(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    opens = nested.select("_zone", key.alias("_key"), F.lit(0).alias("_kind"), F.col("_top").alias("_active"))
    # The byte FF never occurs in UTF-8, so the closing key follows all keys with the rule's prefix.
    closes = nested.select(
        "_zone", F.concat(key, F.unhex(F.lit("FF"))).alias("_key"), F.lit(0).alias("_kind"), F.coalesce("_under", none).alias("_active")
    )
    return opens.unionByName(closes)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow", per_sweep: int = 10_000) -> DataFrame:
    """`pages` with the `host` and `path` of each URL, the `rule` that decides it and the `verdict`.

    `rules` has `host`, `path` and `verdict`. The longest fitting rule decides; a URL that no rule
    fits has a null `rule` and the `default` verdict. Rules with a null are ignored; of rules that
    differ only in their verdict the last in code point order holds. Repeated pages are judged
    once and all returned, columns of the four names are replaced, and an empty table gives an
    empty result. The URLs under one host are dealt over sweeps of about `per_sweep`, each with that
    host's rules; if it has more rules than that, a sweep takes as many URLs as there are rules.
    """
    host, path = url_parts(F.col(url_col))
    parted = pages.drop("rule", "verdict").withColumn("_url_host", host).withColumn("_url_path", path)
    parted = parted.withColumn("host", F.col("_url_host")).withColumn("path", F.col("_url_path")).drop("_url_host", "_url_path")
    urls = parted.select(F.col("host").alias("_h"), F.col("path").alias("_p")).where("host != ''").distinct()
    events = _rule_events(rules)
    labels = F.split("_h", r"\.")
    # A rule for a host also covers its subdomains: look a URL up under each domain it lies in.
    lookups = (
        urls.withColumn("_from", F.explode(F.sequence(F.lit(1), F.size(labels))))
        .withColumn("_zone", _reversed_host(F.slice(labels, F.col("_from"), F.size(labels))))
        .select("_zone", "_h", "_p")
    )
    sizes = lookups.groupBy("_zone").agg(F.count("*").alias("_n"))
    sweeps = events.groupBy("_zone").agg(F.count("*").alias("_rules")).join(sizes, "_zone")
    sweeps = sweeps.select("_zone", F.ceil(F.col("_n") / F.greatest("_rules", F.lit(per_sweep))).cast("int").alias("_sweeps"))
    # A hot domain's URLs meet the number of its sweeps in many tasks.
    dealt = sweeps.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(63))))
    lookups = lookups.withColumn("_part", F.pmod(F.hash("_h", "_p"), F.lit(64))).join(dealt, ["_zone", "_part"]).select(
        "_zone",
        F.concat("_zone", F.lit("|"), "_p").cast("binary").alias("_key"),
        F.lit(1).alias("_kind"),
        F.pmod(F.xxhash64("_h", "_p"), F.col("_sweeps")).cast("int").alias("_salt"),
        "_h",
        "_p",
    )
    events = events.join(sweeps, "_zone").withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_sweeps") - 1))).drop("_sweeps")
    sweep = Window.partitionBy("_zone", "_salt").orderBy("_key", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    decided = (
        lookups.unionByName(events, allowMissingColumns=True)
        .withColumn("_active", F.last("_active", ignorenulls=True).over(sweep))
        .where((F.col("_kind") == 1) & F.col("_active.rule").isNotNull())
        .groupBy("_h", "_p")
        .agg(F.max_by("_active", F.struct(F.length("_active.rule"), F.col("_active.rule"))).alias("_active"))
    )
    return (
        parted.join(decided, (F.col("host") == F.col("_h")) & (F.col("path") == F.col("_p")), "left")
        .withColumn("rule", F.col("_active.rule"))
        .withColumn("verdict", F.coalesce("_active.verdict", F.lit(default)))
        .drop("_h", "_p", "_active")
    )
