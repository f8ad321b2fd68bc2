"""Class labels of the target and the feature array.

Exact equal-frequency cuts are computed from per-value counts: the training rows collapse (with
map-side partial aggregation) to one row per distinct target value before anything is ordered, so
the only single-partition step runs over distinct precipitation amounts, which the measuring unit
bounds (tenths of a millimetre), not over rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.spec import DEFAULT_SPEC, PanelSpec

DRY_WET_THRESHOLD = 0.1


def threshold_label(df: DataFrame, value: str = "RH", threshold: float = DRY_WET_THRESHOLD) -> F.Column:
    """0.0 below the threshold, 1.0 at or above it (a value on the threshold is wet)."""
    return F.when(F.col(value) < threshold, F.lit(0.0)).when(F.col(value).isNotNull(), F.lit(1.0))


def with_threshold_label(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, threshold: float = DRY_WET_THRESHOLD) -> DataFrame:
    return df.withColumn(spec.label, threshold_label(df, spec.target, threshold))


def exact_cuts(train_rows: DataFrame, k: int = 3, value: str = "RH") -> DataFrame:
    """Exact equal-frequency cuts: for j = 1 .. k-1 the smallest value v with at least j/k of the
    rows at or below v; equal candidates merge. Rows (cut_index int from 1, cut double)."""
    counts = train_rows.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    ordered = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    # v is the answer for j exactly when prev * k < j * n <= cum * k, prev being the count below v.
    cum = counts.select(
        F.col(value).alias("cut"),
        F.col("_c"),
        F.sum("_c").over(ordered).alias("_cum"),
        F.sum("_c").over(everything).alias("_n"),
    )
    prev = F.col("_cum") - F.col("_c")
    first_j = F.floor(prev * k / F.col("_n")) + 1
    last_j = F.least(F.floor(F.col("_cum") * k / F.col("_n")), F.lit(k - 1))
    picked = cum.where(first_j <= last_j).select("cut")
    return picked.select(
        F.row_number().over(Window.orderBy("cut")).cast("int").alias("cut_index"),
        F.col("cut").cast("double").alias("cut"),
    )


def collect_cuts(cuts: DataFrame) -> list[float]:
    """The learned cuts in ascending order; at most k-1 values reach the driver."""
    return [r["cut"] for r in cuts.orderBy("cut_index").collect()]


def label_by_cuts(value: F.Column, cuts: list[float]) -> F.Column:
    """Label = number of cuts <= value, as a double (bins [low, high), a value on a cut goes up)."""
    n = F.lit(0.0)
    for c in cuts:
        n = n + F.when(value >= F.lit(float(c)), F.lit(1.0)).otherwise(F.lit(0.0))
    return F.when(value.isNotNull(), n)


def empty_class_check(train_rows: DataFrame, cuts: list[float], value: str = "RH") -> DataFrame:
    """Each class learned from training rows with its bounds and training count; `empty` flags
    classes no training row falls in (merged cuts can empty class 0).

    One aggregation counts the rows of every class at once: per class c, the rows with
    lower <= value < upper.
    """
    bounds = [None, *cuts, None]
    v = F.col(value)
    aggs = []
    for c in range(len(cuts) + 1):
        lo, hi = bounds[c], bounds[c + 1]
        cond = v.isNotNull()
        if lo is not None:
            cond = cond & (v >= F.lit(float(lo)))
        if hi is not None:
            cond = cond & (v < F.lit(float(hi)))
        aggs.append(F.count(F.when(cond, True)).alias(f"_n{c}"))
    counts = train_rows.agg(*aggs)
    rows = [
        F.struct(
            F.lit(float(c)).alias("class"),
            F.lit(bounds[c]).cast("double").alias("lower"),
            F.lit(bounds[c + 1]).cast("double").alias("upper"),
            F.col(f"_n{c}").cast("long").alias("n_train"),
        )
        for c in range(len(cuts) + 1)
    ]
    out = counts.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")
    return out.withColumn("empty", F.col("n_train") == 0)


def assemble_features(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, name: str = "features") -> DataFrame:
    """Pack the lagged measures (named by rule, in table order) into one array<double>."""
    cols = spec.feature_columns(df.columns)
    return df.select(spec.entity, spec.time, F.array(*[F.col(c).cast("double") for c in cols]).alias(name))
