"""Wet and dry spells, and climate normals that are combined from stored summaries."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.operators.labels import threshold_label
from stationcast.spec import MEASURES

LEVELS = ("STN", "decade", "month")
# Items a quantile sketch keeps at its finest level; ranks are then off by about 0.3 %.
SKETCH_SIZE = 1000


def wet_dry_spells(panel: DataFrame) -> DataFrame:
    """Each station's runs of consecutive dry (0) or wet (1) days, with their length and precipitation.

    A run is a session of one class with less than two days between its days. `cut_off` marks spells
    that may be longer than known: the station has no precipitation for the day before or after.
    """
    days = panel.where("RH IS NOT NULL").select("STN", "Date", "RH", threshold_label(panel, "RH").alias("WetDry"))
    runs = days.groupBy("STN", "WetDry", F.session_window(F.col("Date").cast("timestamp"), "36 hours")).agg(
        F.min("Date").alias("first_date"), F.max("Date").alias("last_date"), F.sum("RH").alias("total_rh"))
    by_time = Window.partitionBy("STN").orderBy("first_date")
    before, after = F.lag("last_date").over(by_time), F.lead("first_date").over(by_time)
    known = (F.datediff("first_date", before) == 1) & (F.datediff(after, "last_date") == 1)
    n_days = (F.datediff("last_date", "first_date") + 1).alias("n_days")
    return runs.select("STN", "WetDry", "first_date", "last_date", n_days, "total_rh", (~F.coalesce(known, F.lit(False))).alias("cut_off"))


def climate_summaries(panel: DataFrame) -> DataFrame:
    """Per station, decade, month and measure: count, sum and a quantile sketch, all of which can be combined."""
    decade, month = (F.floor(F.year("Date") / 10) * 10).cast("int"), F.month("Date")
    made = panel.groupBy("STN", decade.alias("decade"), month.alias("month")).agg(*[
        F.struct(F.count(m).alias("n"), F.sum(m).alias("total"), F.kll_sketch_agg_double(m, F.lit(SKETCH_SIZE)).alias("sketch")).alias(m)
        for m in MEASURES])
    each = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"{m}.n"), F.col(f"{m}.total"), F.col(f"{m}.sketch")) for m in MEASURES])
    return made.select(*LEVELS, F.explode(each).alias("s")).select(*LEVELS, "s.*").where("n > 0")


def climate_rollup(summaries: DataFrame) -> DataFrame:
    """Mean and approximate deciles of every measure by each subset of station, decade and month."""
    levels = [[*level, "measure"] for size in range(len(LEVELS) + 1) for level in combinations(LEVELS, size)]
    merged = summaries.groupingSets([[F.col(c) for c in level] for level in levels], *LEVELS, "measure").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    deciles = {f"p{p}": F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)) for p in (10, 50, 90)}
    return merged.select(*LEVELS, "measure", "n", (F.col("total") / F.col("n")).alias("mean"), *[q.alias(name) for name, q in deciles.items()])
