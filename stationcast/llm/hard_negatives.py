"""Mine hard negatives for contrastive training: rows of another label that score close to a positive.

The rows are searched in blocks, each against a bounded block of anchors, by threshold joins in the
manner of L2AP. A block's inverted index lists its rows under groups of dimensions. A row is not
listed under its last dimensions if the norm of that suffix is too small to lift any score over the
smallest threshold. Adding up a group after the other gives partial scores; with the norms of what is
left, they bound the full score, and only rows whose bound reaches the threshold are scored in full.
Thresholds start high and are lowered until every window has its rows or reaches its lower end; the
worst row that a full window holds is the lower end for the blocks that follow.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.llm.vectors import check_exact, finite_vectors, whole_components
from stationcast.sources.workspace import Workspace

# How far down a window the threshold goes in each step.
_STEPS = (0.25, 0.375, 0.5, 1.0)
_GROUP = 8
_MARGIN = 1 + 2.0**-40
_CELLS = 4_000_000


class SuffixIndex:
    """Inverted index over the rows of `values`, without dimensions that suffix norms cover."""

    def __init__(self, values: np.ndarray, least: float):
        """`least` is the smallest threshold for a query of norm 1."""
        self.borders = [*range(0, values.shape[1], _GROUP), values.shape[1]]
        # Norm of what follows each border, for every row.
        suffix = np.stack([np.sqrt((values[:, b:] ** 2).sum(1)) for b in self.borders], 1) * _MARGIN
        listed = np.minimum((suffix >= least).sum(1), len(self.borders) - 1)
        # Rows with most listed groups first, so that each group lists the first rows.
        self.order = np.argsort(-listed, kind="stable")
        self.values, self.listed = values[self.order], listed[self.order]
        self.left = suffix[self.order, self.listed]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """An upper bound for the inner product of every query and row."""
        scores = np.zeros((len(queries), len(self.values)))
        for k, (low, high) in enumerate(zip(self.borders, self.borders[1:])):
            if n := int((self.listed > k).sum()):
                scores[:, :n] += queries[:, low:high] @ self.values[:n, low:high].T
        left = np.stack([np.sqrt((queries[:, b:] ** 2).sum(1)) for b in self.borders], 1) * _MARGIN
        return scores + left[:, self.listed] * self.left


def _best(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The first `k` rows of each window: higher scores first, ties by smaller id."""
    found = found.sort_values(["window", "score", "vec_id"], ascending=[True, False, True], kind="stable")
    return found[found.groupby("window").cumcount() < k]


def fill_windows(rows: DataFrame, anchors: pd.DataFrame, windows: pd.DataFrame, k: int, scale: int, same_label: bool) -> DataFrame:
    """(`window`, `vec_id`, `score`): for each window the `k` best rows that score from `low` to `high`.

    `anchors` has `vec_id`, `label` and whole-number vectors in `whole`. Each of `windows` names an
    `anchor` by its place there; it takes rows with the anchor's label, but not the anchor itself, or
    rows with another label. A task holds one batch of rows and at most `k` rows a window.
    """
    queries = np.stack(anchors["whole"].to_numpy())
    ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    norms = np.sqrt((queries**2).sum(1))
    anchor, low, high = (windows[c].to_numpy() for c in ("anchor", "low", "high"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floor = low.astype(np.float64)
        kept = pd.DataFrame({"window": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})
        for batch in batches:
            if not batch.num_rows:
                continue
            values = whole_components(batch.column("embedding"), scale)
            check_exact(values, queries)
            with np.errstate(divide="ignore", invalid="ignore"):
                index = SuffixIndex(values, np.nan_to_num(np.min(floor / norms[anchor]), nan=0.0))
            row_id, row_label = (batch.column(c).to_numpy()[index.order] for c in ("vec_id", "label"))
            longest = np.sqrt((values**2).sum(1).max())
            step = max(1, _CELLS // len(values))
            for start in range(0, len(queries), step):
                bounds = index.bounds(queries[start : start + step])
                fits = (labels[start : start + step, None] == row_label) == same_label
                fits &= ids[start : start + step, None] != row_id
                bounds[~fits] = np.nan
                mine = np.nonzero((anchor >= start) & (anchor < start + step))[0]
                for at in range(0, len(mine), step):
                    block = mine[at : at + step]
                    new = _lowered(index, queries, bounds, start, block, anchor, floor, high, norms * longest, k)
                    kept = pd.concat([kept, pd.DataFrame({"window": new[0], "vec_id": row_id[new[1]], "score": new[2]})])
            kept = _best(kept, k)
            full = kept[kept.groupby("window").cumcount() == k - 1]
            floor[full["window"]] = np.maximum(floor[full["window"]], full["score"])
        out = [pa.array(kept[c].to_numpy().astype(np.int64)) for c in ("window", "vec_id", "score")]
        yield pa.RecordBatch.from_arrays(out, names=["window", "vec_id", "score"])

    found = rows.select("vec_id", "label", "embedding").mapInArrow(search, "window bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _lowered(index: SuffixIndex, queries: np.ndarray, bounds: np.ndarray, start: int, block: np.ndarray, anchor: np.ndarray,
             floor: np.ndarray, high: np.ndarray, most: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(window, row, score) of the rows found for a block of windows, thresholds going down until each has `k`."""
    parts = []
    for share in _STEPS:
        top = np.minimum(high[block], most[anchor[block]])
        threshold = floor[block] if share == 1 else np.maximum(floor[block], top - share * (top - np.maximum(floor[block], -top)))
        which, row = np.nonzero(bounds[anchor[block] - start] >= threshold[:, None])
        window = block[which]
        score = np.einsum("ij,ij->i", queries[anchor[window]], index.values[row])
        inside = (score >= threshold[which]) & (score <= high[window])
        enough = np.bincount(which[inside], minlength=len(block)) >= k
        done = enough | (threshold <= floor[block])
        take = inside & done[which]
        parts.append((window[take], row[take], score[take]))
        block = block[~done]
        if not len(block):
            break
    return tuple(np.concatenate(column) for column in zip(*parts))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, space: Workspace, positives: int = 5, negatives: int = 5,
                        low_percent: int = 80, high_percent: int = 100, scale: int = 256, block: int = 4096) -> DataFrame:
    """For each anchor and each of its best positives, the rows of another label that score just below it.

    A score is the inner product of two vectors in units of 1/scale, components rounded down. An anchor's
    positives are the rows of its label with the highest scores; a negative scores from `low_percent` to
    `high_percent` of the positive. Ties go to the smaller `vec_id`. Returns `anchor_id`, `positive_id`,
    `rank`, `negative_id`, `positive_score` and `negative_score`; an anchor without positives, or a
    positive without negatives, has no row.

    Rows without an id, label or vector, or with a null or non-finite component, take no part. Of rows
    that share an id, the one with the smallest label, then vector, counts. Other columns are ignored.
    Anchors are taken in blocks of about `block`, each searched in two passes over all rows, so neither
    the driver nor a task ever holds them all.
    """
    usable = finite_vectors(vectors).where("vec_id IS NOT NULL AND label IS NOT NULL")
    one = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct("label", "embedding")).alias("v"))
    rows = one.select("vec_id", F.col("v.label").cast("long").alias("label"), "v.embedding", is_anchor.alias("is_anchor"))
    rows = space.write(rows, "vectors")
    queries = rows.where("is_anchor")
    blocks = -(-queries.count() // block)
    types = {"anchor_id": "bigint", "positive_id": "bigint", "rank": "int", "negative_id": "bigint",
             "positive_score": "bigint", "negative_score": "bigint"}
    mined = rows.sparkSession.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind in types.items()))
    for at in range(blocks):
        table = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == at).orderBy("vec_id").toArrow()
        if not table.num_rows:
            continue
        anchors = table.select(["vec_id", "label"]).to_pandas()
        anchors["whole"] = list(whole_components(table["embedding"].combine_chunks(), scale))
        everything = pd.DataFrame({"anchor": np.arange(len(anchors)), "low": -np.inf, "high": np.inf})
        best = fill_windows(rows, anchors, everything, positives, scale, same_label=True).toPandas()
        if best.empty:
            continue
        score = best["score"].to_numpy()
        low = -(-low_percent * score // 100)  # rounded up
        windows = pd.DataFrame({"anchor": best["window"], "low": low, "high": high_percent * score // 100})
        pairs = pd.DataFrame({"window": np.arange(len(best)), "anchor_id": anchors["vec_id"].to_numpy()[best["window"]],
                              "positive_id": best["vec_id"], "positive_score": score})
        found = fill_windows(rows, anchors, windows, negatives, scale, same_label=False)
        named = found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        named = named.join(rows.sparkSession.createDataFrame(pairs), "window")
        mined = mined.unionByName(space.write(named.select(*[F.col(c).cast(t) for c, t in types.items()]), f"mined-{at}"))
    return mined
