"""How much each delivered measure tells about the next day's precipitation class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.text import parse_day, parse_number, station_code
from stationcast.operators.cleaning import mask_negative
from stationcast.operators.versions import current_versions, with_issue_time
from stationcast.sources.workspace import Workspace
from stationcast.spec import DEFAULT_SPEC, FIELD_CODES

# Every delivered measure, in order; the first two fields are station and day.
DELIVERED = FIELD_CODES[2:]


def all_measures(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The current station-days with every delivered measure as a number."""
    typed = records.select("file_id", "line_no", station_code("STN").alias("STN"), parse_day("Date").alias("Date"),
                           *[parse_number(m).alias(m) for m in DELIVERED])
    typed = mask_negative(typed.where("STN IS NOT NULL AND Date IS NOT NULL"))
    return current_versions(with_issue_time(typed, deliveries), DELIVERED)


def _classes(counts: DataFrame, value: str, k: int) -> DataFrame:
    """(`measure`, value, class) by exact equal-frequency cuts of each measure's values.

    A value is a cut if the share of rows up to it passes a multiple of 1/k. Only distinct values,
    which the measuring unit bounds, are put in order.
    """
    so_far = Window.partitionBy("measure").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = counts.groupBy("measure", value).agg(F.sum("n").alias("c"))
    rows = rows.withColumn("upto", F.sum("c").over(so_far)).withColumn("all", F.sum("c").over(Window.partitionBy("measure")))

    def passed(n: Column) -> Column:
        return F.least(F.floor(n * k / F.col("all")), F.lit(k - 1))

    is_cut = (passed(F.col("upto")) > passed(F.col("upto") - F.col("c"))).cast("int")
    return rows.select("measure", value, F.sum(is_cut).over(so_far).alias(f"{value}_class"))


def measure_relevance(panel: DataFrame, field_codes: DataFrame, space: Workspace, classes: int = 3, bins: int = 10) -> DataFrame:
    """Per delivered measure, the mutual information in bits of its class on a station's previous row
    and today's precipitation class, over the `n_rows` days for which both are known.

    Days are counted by pairs of values first; all later steps work on those counts.
    """
    target = DEFAULT_SPEC.target
    by_day = Window.partitionBy("STN").orderBy("Date")
    before = [F.struct(F.lit(m).alias("measure"), F.lag(m).over(by_day).alias("before")) for m in DELIVERED]
    days = panel.select(F.col(target).alias("today"), F.array(*before).alias("b")).where("today IS NOT NULL")
    pairs = days.select("today", F.explode("b").alias("b")).select("today", "b.*").where("before IS NOT NULL")
    counts = space.write(pairs.groupBy("measure", "today", "before").agg(F.count("*").alias("n")), "value_pairs")

    labelled = counts.join(_classes(counts, "today", classes), ["measure", "today"]).join(_classes(counts, "before", bins), ["measure", "before"])
    cells = labelled.groupBy("measure", "today_class", "before_class").agg(F.sum("n").alias("n"))

    def total(*keys: str) -> Column:
        return F.sum("n").over(Window.partitionBy("measure", *keys))

    shares = cells.select("measure", "n", total().alias("all"), total("today_class").alias("a"), total("before_class").alias("b"))
    bits = F.sum(F.col("n") / F.col("all") * F.log2(F.col("n") * F.col("all") / (F.col("a") * F.col("b"))))
    found = shares.groupBy("measure").agg(F.sum("n").alias("n_rows"), F.greatest(bits, F.lit(0.0)).alias("information"))
    named = field_codes.where(F.col("position").between(3, len(FIELD_CODES))).select(F.col("code").alias("measure"), "description")
    return named.join(found, "measure", "left").select("measure", "description", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "information")
