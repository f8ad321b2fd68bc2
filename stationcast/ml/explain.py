"""Node tables and feature importances of fitted tree models, as DataFrames.

A saved tree model stores its nodes as Parquet (one row per node; ensembles add the tree id), so
the node table is an ordinary Spark read of the saved model, and importances are an aggregation
over it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationcast.ml.models import classifier_stage, feature_names

NODE_COLUMNS = (
    "tree_id", "node_id", "feature", "threshold", "left_id", "right_id", "prediction", "gain", "n_rows",
)


def classifier_data_path(model: PipelineModel, model_path: str) -> str:
    """Folder of the saved classifier's node data inside a saved pipeline model."""
    idx = len(model.stages) - 1
    return f"{model_path.rstrip('/')}/stages/{idx}_{classifier_stage(model).uid}/data"


def _saved_nodes(spark: SparkSession, model: PipelineModel, model_path: str) -> DataFrame:
    raw = spark.read.parquet(classifier_data_path(model, model_path))
    if "treeID" in raw.columns:
        return raw.select(F.col("treeID").alias("tree_id"), "nodeData.*")
    return raw.select(F.lit(0).alias("tree_id"), "*")


def class_rows(spark: SparkSession, model: PipelineModel, model_path: str) -> DataFrame:
    """Every node of every tree with its class, its gain and `class_rows`, its training rows per class; leaves have no `left_id`."""
    child = [F.when(F.col(c) >= 0, F.col(c)).alias(name) for c, name in (("leftChild", "left_id"), ("rightChild", "right_id"))]
    return _saved_nodes(spark, model, model_path).select(
        "tree_id", F.col("id").alias("node_id"), *child, "prediction", "gain", F.col("impurityStats").alias("class_rows"))


def node_table(spark: SparkSession, model: PipelineModel, model_path: str) -> DataFrame:
    """Every node of every tree: splits name a feature and a threshold (rows with a value <= the
    threshold go left); leaves have NULL feature, threshold and children and a gain of 0."""
    nodes = _saved_nodes(spark, model, model_path)
    names = F.array(*[F.lit(n) for n in feature_names(model)])
    is_split = F.col("leftChild") >= 0
    return nodes.select(
        F.col("tree_id").cast("int").alias("tree_id"),
        F.col("id").cast("int").alias("node_id"),
        F.when(is_split, F.element_at(names, F.col("split.featureIndex") + 1)).alias("feature"),
        F.when(is_split, F.element_at(F.col("split.leftCategoriesOrThreshold"), 1)).alias("threshold"),
        F.when(is_split, F.col("leftChild")).cast("int").alias("left_id"),
        F.when(is_split, F.col("rightChild")).cast("int").alias("right_id"),
        F.col("prediction").cast("double").alias("prediction"),
        F.when(is_split, F.col("gain")).otherwise(F.lit(0.0)).cast("double").alias("gain"),
        F.col("rawCount").cast("long").alias("n_rows"),
    )


def feature_importance(nodes: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: in each tree, the sum of gain x n_rows over its splits divided by that sum
    over all the tree's splits; averaged over trees and normalised to sum to 1. Unused features
    get 0, and all are 0 when no tree splits. Ordered by importance descending, then name."""
    spark = nodes.sparkSession
    splits = nodes.where(F.col("feature").isNotNull()).withColumn("_w", F.col("gain") * F.col("n_rows"))
    per_tree = splits.groupBy("tree_id", "feature").agg(F.sum("_w").alias("_fw"))
    totals = splits.groupBy("tree_id").agg(F.sum("_w").alias("_tw"))
    shares = per_tree.join(totals, "tree_id").select(
        "feature", F.when(F.col("_tw") > 0, F.col("_fw") / F.col("_tw")).otherwise(0.0).alias("_s")
    )
    summed = shares.groupBy("feature").agg(F.sum("_s").alias("_sum"))
    all_features = spark.range(1).select(
        F.explode(F.array(*[F.lit(f) for f in features])).alias("feature")
    )
    joined = all_features.join(summed, "feature", "left").withColumn(
        "_sum", F.coalesce(F.col("_sum"), F.lit(0.0))
    )
    # The grand total runs over one row per feature.
    grand = F.sum("_sum").over(Window.partitionBy())
    imp = F.when(grand > 0, F.col("_sum") / grand).otherwise(F.lit(0.0))
    return joined.select("feature", imp.alias("importance")).orderBy(F.desc("importance"), "feature")


def params_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Every parameter of the fitted classifier, defaults included, as (param, value) text."""
    clf = classifier_stage(model)
    pairs = sorted((p.name, str(v)) for p, v in clf.extractParamMap().items())
    return spark.createDataFrame(pairs, "param string, value string")
