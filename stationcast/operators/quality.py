"""Data-quality reports over deliveries and the station-day panel.

Every report is a grouped aggregation that Spark combines partially on the map side, so a
station holding a large share of all records reaches the shuffle as a handful of rows per task.
Where a statistic needs order (a median, gaps between days), rows are first collapsed to
distinct values whose number the calendar bounds, and only those are ordered.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationcast.functions.text import parse_day, station_code
from stationcast.operators.cleaning import lenient_cast
from stationcast.operators.versions import VERSION_ORDER, distinct_versions, issue_day
from stationcast.spec import MEASURES


def late_arrivals(records: DataFrame, deliveries: DataFrame, late_after: int = 30) -> DataFrame:
    """Per station: records with a known issue time, median and largest delay in whole days from
    the observed day to the (UTC) day its file was issued, and records later than `late_after`."""
    v = distinct_versions(records, deliveries, with_measures=False).where(F.col("_has_issued"))
    delay = F.datediff(F.to_date(F.col("issued")), F.col("Date"))
    # Delays are whole days within the data's date range, so each station has few distinct ones.
    per_delay = v.groupBy("STN", delay.alias("_d")).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("STN").orderBy("_d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy("STN")
    cum = per_delay.select(
        "STN", "_d", "_c",
        F.sum("_c").over(w).alias("_cum"),
        F.sum("_c").over(total).alias("_n"),
    )
    return cum.groupBy("STN").agg(
        F.first("_n").alias("n_records"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_n"), F.col("_d"))).cast("int").alias("median_days"),
        F.max("_d").cast("int").alias("max_days"),
        F.sum(F.when(F.col("_d") > late_after, F.col("_c")).otherwise(0)).cast("long").alias("n_late"),
    )


def station_coverage(current: DataFrame) -> DataFrame:
    """Per station: first and last day, days present, calendar days missing in between, the
    number of maximal runs of missing days and the longest run."""
    w = Window.partitionBy("STN").orderBy("Date")
    gaps = current.select("STN", "Date", (F.datediff("Date", F.lag("Date", 1).over(w)) - 1).alias("_gap"))
    return gaps.groupBy("STN").agg(
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.coalesce(F.sum(F.when(F.col("_gap") > 0, F.col("_gap"))), F.lit(0)).cast("long").alias("n_missing"),
        F.count(F.when(F.col("_gap") > 0, True)).alias("n_gaps"),
        F.coalesce(F.max(F.when(F.col("_gap") > 0, F.col("_gap"))), F.lit(0)).cast("int").alias("longest_gap"),
    )


def measure_completeness(current: DataFrame, measures=MEASURES) -> DataFrame:
    """Per station and measure: the station's current days and those with a usable value.
    One aggregation counts all measures; the result is then unpivoted."""
    agg = current.groupBy("STN").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count(m).alias(f"_p_{m}") for m in measures]
    )
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"_p_{m}").alias("n_present")) for m in measures])
    return agg.select("STN", "n_rows", F.explode(rows).alias("_m")).select(
        "STN", "_m.measure", "n_rows", F.col("_m.n_present").cast("long").alias("n_present")
    )


def unknown_station_records(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Trimmed station codes used by records but absent from the catalogue, with their record and
    file counts. Records collapse to (code, file) counts before the anti-join."""
    per_file = (
        records.select(station_code("STN").alias("stn"), "file_id")
        .where(F.col("stn").isNotNull())
        .groupBy("stn", "file_id")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    known = stations.select(station_code("stn").alias("stn")).where(F.col("stn").isNotNull()).distinct()
    unknown = per_file.join(known, "stn", "left_anti")
    return unknown.groupBy("stn").agg(
        F.sum("_c").cast("long").alias("n_records"), F.count(F.lit(1)).alias("n_files")
    )


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Station name compared loosely: Unicode NFC, outer white space removed, case folded."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().casefold())


def station_catalog_conflicts(stations: DataFrame) -> DataFrame:
    """Codes listed more than once, how many listings differ in any column (NULL equal to NULL),
    and how many different names they carry once spelling variants are folded."""
    rows = stations.select(
        "stn", F.struct(*[F.col(c) for c in stations.columns]).alias("_row"), name_key("name").alias("_name")
    )
    return (
        rows.groupBy("stn")
        .agg(
            F.count(F.lit(1)).alias("n_listings"),
            F.count_distinct("_row").alias("n_distinct"),
            F.count_distinct("_name").alias("n_names"),
        )
        .where(F.col("n_listings") >= 2)
    )


def delivery_period_violations(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per file with a declared day range: its well-dated records and those outside the range.
    Records collapse to (file, day) counts before meeting the manifest."""
    per_day = (
        records.select("file_id", parse_day("Date").alias("_day"))
        .where(F.col("_day").isNotNull())
        .groupBy("file_id", "_day")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    declared = deliveries.where(F.col("period_start").isNotNull() & F.col("period_end").isNotNull()).select(
        "file_id", "kind", "period_start", "period_end"
    )
    outside = (F.col("_day") < F.col("period_start")) | (F.col("_day") > F.col("period_end"))
    return per_day.join(declared, "file_id").groupBy("file_id", "kind").agg(
        F.sum("_c").cast("long").alias("n_records"),
        F.coalesce(F.sum(F.when(outside, F.col("_c"))), F.lit(0)).cast("long").alias("n_outside"),
    )


def duplicate_landings(records: DataFrame) -> DataFrame:
    """Files some of whose lines were landed more than once: rows and distinct lines per file."""
    per_line = records.groupBy("file_id", "line_no").agg(F.count(F.lit(1)).alias("_c"))
    return (
        per_line.groupBy("file_id")
        .agg(F.sum("_c").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_lines"), F.max("_c").alias("_m"))
        .where(F.col("_m") > 1)
        .drop("_m")
    )


def out_of_order_arrivals(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per station, records arriving after a later day of the same station had already arrived.

    Arrival order is file by file (issue time, unknown first; then file id), line by line. A
    station's records are never scanned in one window: the running latest day is computed within
    (station, issue day of the file), and the latest day of all earlier issue days comes from a
    window over one row per (station, issue day), which the calendar bounds.
    """
    v = distinct_versions(records, deliveries, with_measures=False).select("STN", "Date", *VERSION_ORDER).withColumn("_sub", issue_day())
    order = [F.col(c).asc() for c in VERSION_ORDER]
    within = Window.partitionBy("STN", "_sub").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = v.select("STN", "_sub", "Date", F.max("Date").over(within).alias("_prior_in_sub"))
    # Grouped by the window's own key, so the shuffle is the window's, reused at run time.
    per_day = local.groupBy("STN", "_sub").agg(F.max("Date").alias("_m"))
    earlier = Window.partitionBy("STN").orderBy("_sub").rowsBetween(Window.unboundedPreceding, -1)
    prior_days = per_day.select("STN", "_sub", F.max("_m").over(earlier).alias("_prior_days"))
    joined = local.join(prior_days, ["STN", "_sub"])
    behind = F.datediff(F.greatest(F.col("_prior_days"), F.col("_prior_in_sub")), F.col("Date"))
    return joined.groupBy("STN").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(behind > 0, True)).alias("n_out_of_order"),
        F.coalesce(F.max(F.when(behind > 0, behind)), F.lit(0)).cast("int").alias("max_behind_days"),
    )


def approx_rh_quantiles(current: DataFrame, target: str = "RH", accuracy: int = 1000) -> DataFrame:
    """Approximate deciles of the target per station (a bounded-memory sketch per group).

    `accuracy` 1000 bounds the rank error by 0.1% of a station's values, ten times tighter than a
    1% tolerance needs, while keeping each group's sketch small."""
    probs = [q / 10 for q in range(1, 10)]
    qs = current.where(F.col(target).isNotNull()).groupBy("STN").agg(
        F.percentile_approx(target, probs, accuracy).alias("_q")
    )
    return qs.select("STN", F.posexplode("_q").alias("_i", "rh")).select(
        "STN", (F.col("_i") + 1).cast("int").alias("q"), F.col("rh").cast("double").alias("rh")
    )


def approx_distinct_station_days(records: DataFrame, lg_size: int = 16) -> DataFrame:
    """Per year of observation: approximate distinct station-days and reporting stations.

    Sketches of 2^`lg_size` registers over 64-bit key hashes, merged across tasks; at 16 the
    standard error is about 0.4%, so counts stay well within 3% over any number of years.
    """
    typed = lenient_cast(records).select("STN", "Date")

    def distinct(key: Column) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_size)), F.lit(0)).cast("long")

    return typed.groupBy(F.year("Date").alias("year")).agg(
        distinct(F.xxhash64("STN", "Date")).alias("station_days"),
        distinct(F.when(F.col("STN").isNotNull(), F.xxhash64("STN"))).alias("stations"),
    ).select(F.col("year").cast("int"), "station_days", "stations")


def station_drift(current: DataFrame, measures=MEASURES, threshold: float = 3.0, min_years: int = 5) -> DataFrame:
    """Per station, measure and year: the year's mean and how far it lies from the station's other
    years, in standard deviations of the station's yearly means. A year is flagged as drift when
    that distance exceeds `threshold` and the station has at least `min_years` years with values:
    the signature of a sensor change, relocation or unit error rather than weather.

    One aggregation per (station, measure, year), then a window over one row per year of a
    station and measure (bounded by the calendar).
    """
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    long = current.select("STN", F.year("Date").alias("year"), F.explode(cells).alias("_c")).select(
        "STN", "year", "_c.measure", "_c.value"
    ).where(F.col("value").isNotNull())
    yearly = long.groupBy("STN", "measure", "year").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean")
    )
    station = Window.partitionBy("STN", "measure")
    spread = F.stddev_samp("mean").over(station)
    z = F.when(spread > 0, (F.col("mean") - F.avg("mean").over(station)) / spread)
    out = yearly.select(
        "STN", "measure", F.col("year").cast("int").alias("year"), "n", "mean",
        z.alias("z"), F.count(F.lit(1)).over(station).alias("_years"),
    )
    drift = F.coalesce((F.abs(F.col("z")) > threshold) & (F.col("_years") >= min_years), F.lit(False))
    return out.withColumn("drift", drift).drop("_years")
