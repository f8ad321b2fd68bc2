"""One decision tree for each entity (station), all grown together level by level.

Fitting a model per station would put a station's rows into one task. Here the rows of all stations
stay spread out: for each level, one aggregation counts the classes per station, node, feature and
bin, and the best split of every open node follows from running totals over the bins. Only these
counts are shuffled, so a station with very many rows costs no more than its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.ml.models import ModelSettings
from stationcast.sources.workspace import Workspace
from stationcast.spec import DEFAULT_SPEC, PanelSpec


def _binned(rows: DataFrame, s: ModelSettings, spec: PanelSpec) -> DataFrame:
    """Rows with the bin of each feature between quantiles of the entity's own training rows."""
    features = spec.feature_columns(rows.columns)
    shares = [k / s.max_bins for k in range(1, s.max_bins)]
    train = rows.where("split = 'train'").groupBy(F.col(spec.entity).alias("_of"))
    cuts = train.agg(*[F.array_distinct(F.percentile_approx(f, shares, 1000)).alias(f"_cuts_{f}") for f in features])

    def bin_of(f: str) -> Column:
        return F.size(F.filter(f"_cuts_{f}", lambda cut: cut < F.col(f))).cast("short")

    keyed = rows.join(cuts, F.col(spec.entity) == F.col("_of"))
    return keyed.select(spec.entity, "split", spec.label, F.array(*[bin_of(f) for f in features]).alias("bins"), F.lit(1).alias("node"))


def _gini(counts: list[Column], total: Column) -> Column:
    return 1 - sum((c / total) * (c / total) for c in counts)


def _best_splits(rows: DataFrame, s: ModelSettings, spec: PanelSpec) -> DataFrame:
    """The split with the largest gain of each node: rows with a bin up to `at` in `feature` go left."""
    classes = [f"_n{c}" for c in range(s.k)]
    binned = rows.select(spec.entity, "node", spec.label, F.posexplode("bins").alias("feature", "bin"))
    counts = binned.groupBy(spec.entity, "node", "feature", "bin").agg(
        *[F.count(F.when(F.col(spec.label) == c, 1)).alias(name) for c, name in enumerate(classes)])
    feature = Window.partitionBy(spec.entity, "node", "feature")
    upto = feature.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    sides = counts.select(
        spec.entity, "node", "feature", "bin",
        *[F.sum(c).over(upto).alias(f"{c}_left") for c in classes], *[F.sum(c).over(feature).alias(c) for c in classes])
    left, every = [F.col(f"{c}_left") for c in classes], [F.col(c) for c in classes]
    right = [a - b for a, b in zip(every, left)]
    n_left, n_right = sum(left[1:], left[0]), sum(right[1:], right[0])
    fits = sides.where((n_left >= s.min_instances_per_node) & (n_right >= s.min_instances_per_node))
    n = n_left + n_right
    gain = _gini(every, n) - n_left / n * _gini(left, n_left) - n_right / n * _gini(right, n_right)
    fits = fits.withColumn("gain", gain).where((F.col("gain") > 0) & (F.col("gain") >= s.min_info_gain))
    order = F.struct("gain", -F.col("feature"), -F.col("bin"))
    best = fits.groupBy(spec.entity, "node").agg(F.max_by(F.struct("feature", "bin"), order).alias("b"))
    return best.select(spec.entity, "node", "b.feature", F.col("b.bin").alias("at"))


def predict_by_own_trees(rows: DataFrame, s: ModelSettings, space: Workspace, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """(entity, `split`, label, `prediction`) of every row by the tree of its entity.

    `rows` has `split`, the label (0 to k-1) and the features; trees learn from training rows, with Gini
    impurity and the depth, bins, rows per child and gain of `s`. Entities without training rows have no
    tree and no rows in the result. A node that does not split predicts its most frequent label, ties
    going to the smaller one.
    """
    rows = space.write(_binned(rows, s, spec), "own-trees-0")
    for depth in range(s.max_depth):
        # Children of node n are 2n and 2n+1, so only nodes of the last level are this large.
        growing = rows.where((F.col("split") == "train") & (F.col("node") >= 2**depth))
        splits = space.write(_best_splits(growing, s, spec), f"own-splits-{depth}")
        if splits.isEmpty():
            break
        child = 2 * F.col("node") + (F.get("bins", F.col("feature")) > F.col("at")).cast("int")
        moved = rows.join(splits, [spec.entity, "node"], "left").withColumn("node", F.coalesce(child, "node"))
        rows = space.write(moved.drop("feature", "at"), f"own-trees-{depth + 1}")
    labels = rows.where("split = 'train'").groupBy(spec.entity, "node", spec.label).count()
    leaves = labels.groupBy(spec.entity, "node").agg(F.max_by(spec.label, F.struct("count", -F.col(spec.label))).alias("prediction"))
    leaves = space.write(leaves, "own-leaves")
    return rows.join(leaves, [spec.entity, "node"]).select(spec.entity, "split", spec.label, "prediction")
