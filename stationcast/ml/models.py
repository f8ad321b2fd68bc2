"""Tree classifiers of the next day's precipitation class, as stock Spark ML pipelines.

A fitted forecaster is one `PipelineModel` of three stages: the class labeller (cuts learned on
training rows), the feature packer, and the classifier. It saves and loads as one unit.
Training is MLlib's distributed histogram algorithm: each tree level is one aggregation over the
partitions, and only split statistics reach the driver.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer, QuantileDiscretizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.operators.labels import DRY_WET_THRESHOLD
from stationcast.spec import DEFAULT_SPEC, PanelSpec

VECTOR_COL = "_features"
KINDS = ("decision_tree", "random_forest", "boosted_trees")


class SingleClassError(ValueError):
    """Raised instead of training when the labels of the training rows hold fewer than two classes."""


@dataclass(frozen=True)
class ModelSettings:
    """Everything that defines one forecaster; defaults per kind come from `default_settings`."""

    kind: str = "decision_tree"
    k: int = 3
    label_rule: str = "quantile"  # or "threshold": 0 below 0.1, 1 at or above
    relative_error: float = 0.001
    max_depth: int = 5
    max_bins: int = 32
    min_instances_per_node: int = 50
    min_info_gain: float = 0.0
    impurity: str = "gini"
    num_trees: int = 20
    subsampling_rate: float = 1.0
    feature_subset_strategy: str = "all"
    step_size: float = 0.1
    seed: int = 42

    def with_(self, **kw) -> "ModelSettings":
        return replace(self, **kw)


def default_settings(kind: str, **overrides) -> ModelSettings:
    """The standard settings per kind: a tree with at least 50 rows per child on three classes; a
    20-tree bagged forest (0.75 bootstrap sample, all features); 20 rounds of boosting on two
    classes (0.75 sample, step 0.1)."""
    if kind == "decision_tree":
        s = ModelSettings(kind=kind)
    elif kind == "random_forest":
        s = ModelSettings(kind=kind, min_instances_per_node=1, num_trees=20, subsampling_rate=0.75)
    elif kind == "boosted_trees":
        s = ModelSettings(kind=kind, k=2, min_instances_per_node=1, num_trees=20, subsampling_rate=0.75)
    else:
        raise ValueError(f"unknown model kind {kind!r}; expected one of {KINDS}")
    return s.with_(**overrides) if overrides else s


def check_settings(s: ModelSettings) -> None:
    """Refuse impossible settings before any job runs."""
    if s.kind not in KINDS:
        raise ValueError(f"unknown model kind {s.kind!r}")
    if s.kind == "boosted_trees" and s.label_rule == "quantile" and s.k != 2:
        raise ValueError(f"boosted trees classify exactly two classes: use k=2, not k={s.k}")
    if s.label_rule == "quantile" and s.k < 2:
        raise ValueError("k must be at least 2")


def labeller(s: ModelSettings, spec: PanelSpec = DEFAULT_SPEC):
    """The class labeller of the target: learned equal-frequency bins, or the fixed dry/wet cut."""
    if s.label_rule == "threshold":
        return Bucketizer(
            splits=[-float("inf"), DRY_WET_THRESHOLD, float("inf")],
            inputCol=spec.target, outputCol=spec.label,
        )
    return QuantileDiscretizer(
        inputCol=spec.target, outputCol=spec.label, numBuckets=s.k, relativeError=s.relative_error
    )


def feature_packer(spec: PanelSpec = DEFAULT_SPEC, columns=None) -> VectorAssembler:
    return VectorAssembler(inputCols=list(spec.feature_columns(columns)), outputCol=VECTOR_COL)


def label_feature_pipeline(s: ModelSettings, spec: PanelSpec = DEFAULT_SPEC) -> Pipeline:
    """Labeller then packer, fitted together as one reusable unit."""
    return Pipeline(stages=[labeller(s, spec), feature_packer(spec)])


def classifier(s: ModelSettings, spec: PanelSpec = DEFAULT_SPEC):
    common = dict(
        featuresCol=VECTOR_COL, labelCol=spec.label, predictionCol="prediction",
        maxDepth=s.max_depth, maxBins=s.max_bins, minInstancesPerNode=s.min_instances_per_node,
        minInfoGain=s.min_info_gain, seed=s.seed,
    )
    if s.kind == "decision_tree":
        return DecisionTreeClassifier(impurity=s.impurity, **common)
    if s.kind == "random_forest":
        return RandomForestClassifier(
            impurity=s.impurity, numTrees=s.num_trees, subsamplingRate=s.subsampling_rate,
            featureSubsetStrategy=s.feature_subset_strategy, bootstrap=True, **common,
        )
    return GBTClassifier(
        maxIter=s.num_trees, stepSize=s.step_size, subsamplingRate=s.subsampling_rate,
        featureSubsetStrategy=s.feature_subset_strategy, lossType="logistic", **common,
    )


def stable_layout(rows: DataFrame, partitions: int | None, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Hash-partition on (entity, time) to a fixed count and sort within partitions, so sampling
    inside the learners sees the same rows in the same places whatever the input layout was."""
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n, spec.entity, spec.time).sortWithinPartitions(spec.entity, spec.time)


def class_counts_of(labelled: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> dict[float, int]:
    """Rows per class; at most k rows reach the driver."""
    return {r[0]: r[1] for r in labelled.groupBy(spec.label).count().collect() if r[0] is not None}


def warn_of_empty_classes(empty: list[float]) -> None:
    """Warn when learned cuts leave classes without a training row; a model never predicts those."""
    if empty:
        warnings.warn(f"no training row falls in class(es) {sorted(empty)}", stacklevel=2)


def fit_forecaster(train_rows: DataFrame, s: ModelSettings, spec: PanelSpec = DEFAULT_SPEC,
                   partitions: int | None = None) -> PipelineModel:
    """Fit labeller, packer and classifier on training rows; refuse a single-class target."""
    check_settings(s)
    rows = stable_layout(train_rows, partitions, spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fit_laid_out(rows, s, spec)
    finally:
        rows.unpersist()


def fit_laid_out(rows: DataFrame, s: ModelSettings, spec: PanelSpec = DEFAULT_SPEC) -> PipelineModel:
    """As `fit_forecaster`, on cached rows in a `stable_layout`, which several fits can share."""
    check_settings(s)
    prep = label_feature_pipeline(s, spec).fit(rows)
    labelled = prep.transform(rows)
    counts = class_counts_of(labelled, spec)
    if len(counts) < 2:
        raise SingleClassError(
            f"training labels hold {len(counts)} class(es) {sorted(counts)}; at least two are needed"
        )
    if s.kind == "boosted_trees" and sorted(counts) != [0.0, 1.0]:
        raise SingleClassError(f"boosted trees need classes 0 and 1, got {sorted(counts)}")
    n_classes = s.k if s.label_rule == "quantile" else 2
    warn_of_empty_classes([float(c) for c in range(n_classes) if float(c) not in counts])
    return PipelineModel(stages=[*prep.stages, classifier(s, spec).fit(labelled)])


def score(model: PipelineModel, rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC, keep: list[str] | None = None) -> DataFrame:
    """Label (when the target is known) and predict each row; the target may be absent or NULL."""
    if spec.target not in rows.columns:
        rows = rows.withColumn(spec.target, F.lit(None).cast("double"))
    keep = keep if keep is not None else [c for c in (spec.entity, spec.time, "split") if c in rows.columns]
    out = model.transform(rows)
    return out.select(*keep, spec.label, F.col("prediction").cast("double").alias("prediction"))


def label_and_features(prep: PipelineModel, rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Apply a fitted labeller and packer: keys, split, label and the feature array."""
    out = prep.transform(rows)
    keep = [c for c in (spec.entity, spec.time, "split") if c in rows.columns]
    return out.select(*keep, spec.label, vector_to_array(F.col(VECTOR_COL)).alias(spec.features))


def label_stage(model: PipelineModel):
    return model.stages[0]


def classifier_stage(model: PipelineModel):
    return model.stages[-1]


def feature_names(model: PipelineModel) -> list[str]:
    return list(model.stages[1].getInputCols())


def learned_cuts(model: PipelineModel) -> list[float]:
    """Inner cuts of the fitted labeller, without the infinite outer bounds."""
    splits = label_stage(model).getSplits()
    return [float(x) for x in splits[1:-1]]


def save(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
