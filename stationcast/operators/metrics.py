"""Classification metrics from one confusion-count aggregation.

For class c: n_c rows have that label, p_c that prediction and tp_c both; N is the row count.
P_c = tp_c / p_c (0 when p_c = 0), R_c = tp_c / n_c. Sums run over classes that occur as labels:

    accuracy           = sum tp_c / N
    weighted_precision = sum (n_c / N) * P_c
    weighted_recall    = sum (n_c / N) * R_c        (always equals accuracy)
    f1                 = sum (n_c / N) * 2 tp_c / (n_c + p_c)

The rows are reduced to (group, label, prediction) counts with map-side partial aggregation, so
only a few rows per group and class pair are shuffled, whatever the table size. Every metric of
every group (model and data set) comes out of that one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRIC_COLUMNS = ("f1", "accuracy", "weighted_precision", "weighted_recall")


def confusion_counts(scored: DataFrame, label: str, prediction: str, group: list[str]) -> DataFrame:
    return scored.groupBy(*group, F.col(label).alias("_label"), F.col(prediction).alias("_pred")).agg(
        F.count(F.lit(1)).alias("_cnt")
    )


def metrics_by_group(scored: DataFrame, label: str = "WetDry", prediction: str = "prediction", group: list[str] | None = None) -> DataFrame:
    """One row per group with f1, accuracy, weighted_precision and weighted_recall."""
    group = list(group or [])
    conf = confusion_counts(scored.where(F.col(label).isNotNull()), label, prediction, group)
    # Each confusion cell counts once toward its label class and once toward its predicted class.
    as_label = F.struct(
        F.col("_label").alias("c"), F.col("_cnt").alias("n"), F.lit(0).cast("long").alias("p"),
        F.when(F.col("_label") == F.col("_pred"), F.col("_cnt")).otherwise(0).cast("long").alias("tp"),
    )
    as_pred = F.struct(
        F.col("_pred").alias("c"), F.lit(0).cast("long").alias("n"), F.col("_cnt").alias("p"),
        F.lit(0).cast("long").alias("tp"),
    )
    per_class = (
        conf.select(*group, F.explode(F.array(as_label, as_pred)).alias("_e"))
        .groupBy(*group, F.col("_e.c").alias("c"))
        .agg(F.sum("_e.n").alias("n"), F.sum("_e.p").alias("p"), F.sum("_e.tp").alias("tp"))
        .where(F.col("n") > 0)
    )
    n, p, tp = F.col("n"), F.col("p"), F.col("tp")
    precision = F.when(p > 0, tp / p).otherwise(F.lit(0.0))
    out = per_class.groupBy(*group).agg(
        F.sum(n).alias("_N"),
        F.sum(tp).alias("_tp"),
        F.sum(n * precision).alias("_wp"),
        F.sum(tp).alias("_wr"),
        F.sum(2.0 * tp / (n + p) * n).alias("_f1"),
    )
    N = F.col("_N").cast("double")
    return out.select(
        *group,
        (F.col("_f1") / N).alias("f1"),
        (F.col("_tp") / N).alias("accuracy"),
        (F.col("_wp") / N).alias("weighted_precision"),
        (F.col("_wr") / N).alias("weighted_recall"),
    )


def metrics_report(scored: DataFrame, model: str, split: str | None = None, label: str = "WetDry",
                   prediction: str = "prediction", split_col: str = "split") -> DataFrame:
    """Metrics of a named model: one row per data set, or one row named `split` for all rows."""
    if split is not None:
        tagged = scored.withColumn("_split", F.lit(split))
    else:
        tagged = scored.withColumn("_split", F.col(split_col))
    m = metrics_by_group(tagged, label, prediction, ["_split"])
    return m.select(F.lit(model).alias("model"), F.col("_split").alias("split"), *METRIC_COLUMNS)


def single_metric(scored: DataFrame, name: str, label: str = "WetDry", prediction: str = "prediction") -> DataFrame:
    """One metric over all rows as a one-row table; NULL when there are no rows."""
    m = metrics_by_group(scored, label, prediction, [])
    # A global aggregate always yields one row: the metric, or NULL when there were no rows.
    return m.agg(F.first(name).cast("double").alias(name))


def accuracy_by(scored: DataFrame, keys: list[str], label: str = "WetDry", prediction: str = "prediction") -> DataFrame:
    """Per key: row count, wet (label 1) count and the share of rows predicted right."""
    hit = F.when(F.col(label) == F.col(prediction), 1).otherwise(0)
    return scored.where(F.col(label).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col(label) == 1.0, True)).alias("n_wet"),
        (F.sum(hit) / F.count(F.lit(1))).alias("accuracy"),
    )


def transition_counts(scored: DataFrame, keys: list[str], previous: str, current: str, consecutive: Column) -> DataFrame:
    """Per key: counts of (previous class, current class) pairs among consecutive rows, and each
    pair's share of the rows leaving the same previous class (a first-order transition matrix)."""
    pairs = scored.where(consecutive).groupBy(
        *keys, F.col(previous).alias("from_class"), F.col(current).alias("to_class")
    ).agg(F.count(F.lit(1)).alias("n"))
    leaving = Window.partitionBy(*keys, "from_class")
    return pairs.withColumn("share", F.col("n") / F.sum("n").over(leaving))


def reliability(scored: DataFrame, probability: str = "p_predicted", label: str = "WetDry",
                prediction: str = "prediction", bins: int = 10) -> DataFrame:
    """Calibration of a classifier: per predicted class and equal-width bin of the predicted
    class's probability, the rows, their mean probability and the share predicted right. A
    calibrated model has observed shares close to mean probabilities."""
    p = F.col(probability)
    binned = scored.where(F.col(label).isNotNull()).withColumn(
        "bin", F.least(F.floor(p * bins), F.lit(bins - 1)).cast("int")
    )
    return binned.groupBy(F.col(prediction).alias("prediction"), "bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(p).alias("mean_probability"),
        F.avg(F.when(F.col(label) == F.col(prediction), 1.0).otherwise(0.0)).alias("observed_share"),
    )
