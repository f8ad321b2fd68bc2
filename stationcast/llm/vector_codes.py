"""Compress embedding vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found through a GNAT (geometric near-neighbour access tree). A node has a few
split points; every other entry belongs to its nearest one. For each split point and each group the
node keeps the range of distances between them. A query's distance to a split point and its best
distance so far then rule out whole groups: those whose range it cannot reach. Distances are square
roots, so ranges are compared with a margin for rounding and only a strictly larger distance rules a
group out; among the entries left, whole squared distances decide, ties going to the lower number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.vectors import check_exact, finite_vectors, whole_components
from stationcast.sources.workspace import Workspace

_MARGIN = 2.0**-48


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of `a` and `b`; exact for whole numbers within `check_exact`."""
    return (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)


class Gnat:
    """Nearest-entry search over the rows of `entries` (whole numbers)."""

    def __init__(self, entries: np.ndarray, splits: int = 8, leaf: int = 32):
        self.entries, self.splits, self.leaf = entries, splits, leaf
        self.root = self._grow(np.arange(len(entries)))

    def _grow(self, members: np.ndarray) -> tuple:
        """(split points, groups); a group is (nearest and farthest member from each split point, node)."""
        if len(members) <= self.leaf:
            return members, []
        points = self.entries[members]
        away = _squared(points, points)
        chosen = [0]
        while len(chosen) < self.splits:
            # The entry farthest from the split points so far; the first of the rest if all are copies.
            apart = away[chosen].min(0)
            apart[chosen] = -1
            chosen.append(int(apart.argmax()))
        chosen = np.sort(chosen)
        rest = np.setdiff1d(np.arange(len(members)), chosen)
        nearest, groups = away[chosen][:, rest].argmin(0), []
        for k in range(len(chosen)):
            if len(mine := rest[nearest == k]):
                reach = np.sqrt(away[chosen][:, mine])
                groups.append((reach.min(1), reach.max(1), self._grow(members[mine])))
        return members[chosen], groups

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each query's nearest entry, ties going to the lower number."""
        best = np.full(len(queries), np.inf)
        code = np.full(len(queries), len(self.entries))

        def visit(node: tuple, rows: np.ndarray) -> None:
            members, groups = node
            away = _squared(queries[rows], self.entries[members])
            first = away.argmin(1)
            least, which = away[np.arange(len(rows)), first], members[first]
            wins = (least < best[rows]) | ((least == best[rows]) & (which < code[rows]))
            best[rows[wins]], code[rows[wins]] = least[wins], which[wins]
            to_split = np.sqrt(away) if groups else None
            for low, high, below in groups:
                radius = np.sqrt(best[rows])[:, None]
                gap = np.maximum(to_split - high, low - to_split) - radius
                reached = (gap <= _MARGIN * (to_split + high + radius)).all(1)
                if reached.any():
                    visit(below, rows[reached])

        if len(queries):
            visit(self.root, np.arange(len(queries)))
        return code, best


def _parts(vectors: pa.ListArray, parts: int, scale: int) -> np.ndarray:
    """Whole components by part, vector and position."""
    whole = whole_components(vectors, scale)
    if whole.shape[1] % parts:
        raise ValueError(f"vectors of {whole.shape[1]} components do not divide into {parts} equal parts")
    return whole.reshape(len(whole), parts, whole.shape[1] // parts).transpose(1, 0, 2)


def first_codebooks(vectors: DataFrame, parts: int, entries: int, scale: int) -> np.ndarray:
    """The parts of the vectors with the `entries` smallest ids, one codebook a part.

    Of rows that share an id, the one with the smallest vector counts; a null id comes last.
    """
    ids = vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    column = ids.orderBy(F.asc_nulls_last("vec_id")).limit(entries).toArrow()["embedding"].combine_chunks()
    return _parts(column, parts, scale)


def _improved(vectors: DataFrame, codebooks: np.ndarray, scale: int) -> np.ndarray:
    """Every entry replaced by the floored mean of the vector parts nearest to it; unused entries stay."""
    parts, entries, width = codebooks.shape
    sums = [f"s{i}" for i in range(width)]

    def total(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Gnat(book) for book in codebooks]
        table = np.zeros((parts, entries, width + 1))
        for batch in batches:
            values = _parts(batch.column("embedding"), parts, scale)
            check_exact(values, codebooks)
            for part, tree in enumerate(trees):
                code, _ = tree.nearest(values[part])
                for i in range(width):
                    table[part, :, i] += np.bincount(code, values[part][:, i], entries)
                table[part, :, width] += np.bincount(code, minlength=entries)
        part, entry = np.nonzero(table[:, :, width])
        used = table[part, entry].astype(np.int64)
        columns = [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), *[pa.array(c) for c in used.T]]
        yield pa.RecordBatch.from_arrays(columns, names=["part", "entry", *sums, "n"])

    schema = "part int, entry int, " + ", ".join(f"{s} bigint" for s in [*sums, "n"])
    totals = vectors.select("embedding").mapInArrow(total, schema)
    means = totals.groupBy("part", "entry").agg(*[F.expr(f"floor(sum({s}) / sum(n))").alias(s) for s in sums]).toPandas()
    better = codebooks.copy()
    better[means["part"], means["entry"]] = means[sums].to_numpy(np.float64)
    return better


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components, in order of part, entry and position, as decimal text with commas."""
    return hashlib.sha256(",".join(str(int(x)) for x in codebooks.ravel()).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, space: Workspace, parts: int = 4, entries: int = 256, rounds: int = 4,
                   scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """The rows of `vectors` with a `code` in place of the `embedding`, and the codebooks behind the codes.

    `code` holds two hex digits for each part, `error` (long) the squared distance between the vector
    and its coded form, both in units of 1/scale, components rounded down. Codebooks start from the
    vectors with the smallest ids (`first_codebooks`) and are improved in `rounds` passes over all rows.

    Rows without a vector, or with a null or non-finite component, are left out. Repeated rows are all
    returned. Columns named `code` and `error` are replaced. An empty table gives an empty result.
    Vectors must have one length, divisible by `parts`, and `entries` is at most 256.
    """
    kept = space.write(finite_vectors(vectors).drop("code", "error"), "vectors")
    codebooks = first_codebooks(kept, parts, entries, scale)
    for _ in range(rounds if codebooks.shape[1] else 0):
        codebooks = _improved(kept, codebooks, scale)

    others = [c for c in kept.columns if c != "embedding"]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Gnat(book) for book in codebooks]
        for batch in batches:
            values = _parts(batch.column("embedding"), parts, scale)
            check_exact(values, codebooks)
            found = [tree.nearest(values[part]) for part, tree in enumerate(trees)]
            digits = np.stack([code for code, _ in found], 1).astype(np.uint8)
            error = sum(away for _, away in found).astype(np.int64)
            made = [pa.array([row.tobytes().hex() for row in digits], pa.string()), pa.array(error, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in others] + made, names=[*others, "code", "error"])

    schema = kept.select(*others).schema.add("code", "string").add("error", "long")
    if not codebooks.shape[1]:
        return kept.drop("embedding").where("false").selectExpr("*", "'' AS code", "0L AS error"), codebooks
    return kept.mapInArrow(encode, schema), codebooks


def with_label_error(encoded: DataFrame, space: Workspace) -> DataFrame:
    """Encoded rows with `label_error`: the error summed over the rows of the same `label`, nulls together."""
    rows = space.write(encoded, "codes")
    # Written first, so that Spark sees how small the table of labels is before it plans the join.
    totals = space.write(rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return rows.join(totals, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
