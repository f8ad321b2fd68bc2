"""Grid search of tree settings on one seeded hold-out of the training rows.

The hold-out is a key hash (as the train/test split), drawn once. The labeller and packer do
not depend on any tuned setting, so they are fitted once on the fitting rows (validation rows
never reach the cuts) and their output is cached and shared by every candidate. Models are fitted
by Spark ML's own classifier, once for all candidates that differ only in depth and minimum gain: a
stricter candidate's trees are the fitted ones, cut short. Fits run concurrently from a small thread
pool, each being distributed jobs. All candidates are then scored in one pass over the validation rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import Model, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.ml import explain, models
from stationcast.ml.models import (
    VECTOR_COL,
    ModelSettings,
    SingleClassError,
    check_settings,
    class_counts_of,
    classifier,
    fit_forecaster,
    label_feature_pipeline,
    stable_layout,
)
from stationcast.operators.split import holdout_split
from stationcast.sources.workspace import Workspace
from stationcast.spec import DEFAULT_SPEC, PanelSpec

# Tuned axes, each in its setting name; candidates are numbered from 0 with the last axis varying fastest.
TREE_GRID = {
    "impurity": ["gini", "entropy"],
    "max_depth": [1, 2, 3],
    "min_info_gain": [0.01, 0.02, 0.04],
    "min_instances_per_node": [20, 50, 100],
}
FOREST_GRID = {
    "impurity": ["gini", "entropy"],
    "max_depth": [2, 3],
    "min_info_gain": [0.001, 0.005, 0.01, 0.02],
    "min_instances_per_node": [20, 50, 100],
    "num_trees": [20, 50],
}

_SQL_TYPES = {"impurity": "string", "max_depth": "int", "min_info_gain": "double",
              "min_instances_per_node": "int", "num_trees": "int"}


def expand_grid(base: ModelSettings, axes: dict) -> list[ModelSettings]:
    names = list(axes)
    return [base.with_(**dict(zip(names, values))) for values in itertools.product(*axes.values())]


class SearchResult:
    """Outcome of one search: the candidate table, the best settings and the refit winner."""

    def __init__(self, candidates: DataFrame, best: ModelSettings, best_index: int, model: PipelineModel):
        self.candidates = candidates
        self.best = best
        self.best_index = best_index
        self.model = model


def grid_search(
    train_rows: DataFrame,
    base: ModelSettings,
    axes: dict,
    train_ratio: float,
    seed: int = 42,
    parallelism: int = 8,
    spec: PanelSpec = DEFAULT_SPEC,
    partitions: int | None = None,
) -> SearchResult:
    """Score every candidate by hold-out accuracy, pick the best (lowest index on ties) and refit
    it on all training rows."""
    settings = expand_grid(base, axes)
    for s in settings:
        check_settings(s)
    roles = holdout_split(train_rows, train_ratio, seed, spec)
    fit_rows = stable_layout(roles.where(F.col("_role") == "fit").drop("_role"), partitions, spec)
    val_rows = roles.where(F.col("_role") == "validate").drop("_role")
    prep = label_feature_pipeline(base, spec).fit(fit_rows)
    fit_l = prep.transform(fit_rows).select(spec.label, VECTOR_COL).persist(StorageLevel.MEMORY_AND_DISK)
    val_l = prep.transform(val_rows).select(spec.label, VECTOR_COL)
    try:
        counts = class_counts_of(fit_l, spec)
        if len(counts) < 2:
            raise SingleClassError(f"fitting rows hold {len(counts)} class(es); at least two are needed")
        accuracies = _accuracies(settings, prep, fit_l, val_l, spec, parallelism)
    finally:
        fit_l.unpersist()

    best_index = max(range(len(settings)), key=lambda i: (accuracies[i], -i))
    spark = train_rows.sparkSession
    axis_names = list(axes)
    rows = [(i, *[getattr(s, a) for a in axis_names], accuracies[i], i == best_index)
            for i, s in enumerate(settings)]
    schema = ", ".join(["candidate int"] + [f"{a} {_SQL_TYPES[a]}" for a in axis_names]
                       + ["accuracy double", "is_best boolean"])
    candidates = spark.createDataFrame(rows, schema)
    best = settings[best_index]
    model = fit_forecaster(train_rows, best, spec, partitions)
    return SearchResult(candidates, best, best_index, model)


def _leaf_votes(nodes: dict, s: ModelSettings) -> list[np.ndarray]:
    """For every leaf of a fitted tree, left to right, the class shares it would give had the tree been grown
    under the stricter depth and minimum gain of `s`.

    Both limits only end branches early, and the learner joins two leaves of the same class.
    """

    def below(i: int, depth: int) -> tuple[list, float | None]:
        node = nodes[i]
        shares = np.array(node["class_rows"]) / (sum(node["class_rows"]) or 1.0)
        if node["left_id"] is None:
            return [shares], node["prediction"]
        (left, a), (right, b) = below(node["left_id"], depth + 1), below(node["right_id"], depth + 1)
        if depth >= s.max_depth or node["gain"] < s.min_info_gain or (a is not None and a == b):
            return [shares] * (len(left) + len(right)), node["prediction"]
        return left + right, None

    return below(0, 0)[0]


def _fit_group(group: list[int], settings: list[ModelSettings], prep: PipelineModel, fit_l: DataFrame,
               space: Workspace, spec: PanelSpec) -> tuple[Model, np.ndarray]:
    """One classifier for candidates that differ only in depth and minimum gain, fitted under the loosest limits,
    and what each of its leaves votes for under each candidate's limits: [tree, leaf, candidate, class]."""
    loosest = settings[group[0]].with_(max_depth=max(settings[i].max_depth for i in group),
                                       min_info_gain=min(settings[i].min_info_gain for i in group))
    model = classifier(loosest, spec).fit(fit_l)
    if loosest.kind == "boosted_trees":
        return model, np.eye(model.numClasses)[None, :, None]
    whole = PipelineModel(stages=[*prep.stages, model])
    trees: dict = {}
    for node in explain.class_rows(fit_l.sparkSession, whole, models.save(whole, space.path(f"candidate-{group[0]}"))).collect():
        trees.setdefault(node["tree_id"], {})[node["node_id"]] = node
    votes = np.zeros((len(trees), 2 ** loosest.max_depth, len(group), model.numClasses))
    for t, nodes in trees.items():
        for c, i in enumerate(group):
            leaves = _leaf_votes(nodes, settings[i])
            votes[t, : len(leaves), c] = leaves
    return model, votes


def _accuracies(settings: list[ModelSettings], prep: PipelineModel, fit_l: DataFrame, val_l: DataFrame,
                spec: PanelSpec, parallelism: int) -> list[float]:
    """Hold-out accuracy of each candidate; one number per candidate and task reaches the driver."""
    by_limits: dict = {}
    for i, s in enumerate(settings):
        # Boosting rounds build on each other, and features drawn per split depend on the other splits.
        alone = s.kind == "boosted_trees" or (s.kind == "random_forest" and s.feature_subset_strategy != "all")
        by_limits.setdefault(i if alone else s.with_(max_depth=0, min_info_gain=0.0), []).append(i)
    groups, space = list(by_limits.values()), Workspace(fit_l.sparkSession, name="grid-search")
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        fitted = list(pool.map(lambda g: _fit_group(g, settings, prep, fit_l, space, spec), groups))
    scored, leaves = val_l, []
    for k, (model, _) in enumerate(fitted):
        boosted = settings[groups[k][0]].kind == "boosted_trees"
        model.setPredictionCol(f"_m{k}" if boosted else "").setLeafCol("" if boosted else f"_m{k}")
        scored = model.setRawPredictionCol("").setProbabilityCol("").transform(scored)
        leaf = vector_to_array(f"_m{k}") if settings[groups[k][0]].kind == "random_forest" else F.array(f"_m{k}")
        leaves.append(leaf.alias(f"_m{k}"))
    label, votes = spec.label, [v for _, v in fitted]

    def count_hits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            actual = frame[label].to_numpy()[:, None]
            for k, group in enumerate(groups):
                leaf = np.array(frame[f"_m{k}"].tolist(), int)
                total = sum(votes[k][t][leaf[:, t]] for t in range(leaf.shape[1]))
                yield pd.DataFrame({"candidate": group, "hits": (total.argmax(axis=2) == actual).sum(axis=0), "n": len(frame)})

    hits = scored.select(label, *leaves).mapInPandas(count_hits, "candidate int, hits long, n long")
    shares = {r[0]: r[1] for r in hits.groupBy("candidate").agg(F.sum("hits") / F.sum("n")).collect()}
    return [float(shares.get(i, 0.0)) for i in range(len(settings))]


def leaderboard(candidates: DataFrame, n: int = 10) -> DataFrame:
    """The `n` best candidates by accuracy (ties to the lower candidate), numbered from 1."""
    top = candidates.orderBy(F.desc("accuracy"), F.asc("candidate")).limit(n)
    w = Window.orderBy(F.desc("accuracy"), F.asc("candidate"))
    cols = [c for c in candidates.columns if c != "is_best"]
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *cols)
