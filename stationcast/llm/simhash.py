"""Group near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits, each set when most of the text's shingle hashes have it set, so similar
texts differ in few bits. Fingerprints within `max_bits` are linked, and linked documents form
groups.

The links are exact. A vantage-point tree splits fingerprints by their distance to a chosen one,
the near half going left and the far half right. By the triangle inequality a search ball of
radius `max_bits` reaches a half only if its centre's distance is within `max_bits` of it. The top
of the tree is grown from a sample and deals the fingerprints over shards; a fingerprint near a
boundary is also sent to the shards beyond it. In a shard the same rule searches a deeper tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.batches import add_columns
from stationcast.llm.components import connected_components
from stationcast.llm.text import lower_words
from stationcast.sources.workspace import Workspace

_SEED = 42
_LEAF = 128


def simhash(text: str | None, shingle: int = 4) -> int:
    """Signed 64-bit fingerprint of a text; 0 without words."""
    found = lower_words(text)
    if not found:
        return 0
    runs = zip(*[found[k:] for k in range(shingle)]) if len(found) > shingle else [found]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(" ".join(run), _SEED) for run in runs], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        ones += np.unpackbits(hashes[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 4, keep_text: bool = False) -> DataFrame:
    """`docs` with the `fingerprint` (long) of each `text`."""

    def make() -> Callable[[str | None], tuple[int]]:
        return lambda text: (simhash(text, shingle),)

    return add_columns(docs, "text", make, "fingerprint bigint", keep_text)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def _split(points: np.ndarray) -> tuple[np.uint64, int] | None:
    """A vantage point and the largest distance of its near half; None if the points do not split."""
    for vantage in points[:: max(1, len(points) // 4)][:4]:
        away = _distance(points, vantage)
        near = int(np.median(away))
        if (away > near).any():
            return vantage, near
        if near and (away < near).any():
            return vantage, near - 1
    return None


def grow_shards(sample: np.ndarray, depth: int) -> tuple | None:
    """Nested (vantage point, near distance, near tree, far tree) down to `depth` levels."""
    cut = _split(sample) if depth and len(sample) > 1 else None
    if cut is None:
        return None
    near = _distance(sample, cut[0]) <= cut[1]
    return (*cut, grow_shards(sample[near], depth - 1), grow_shards(sample[~near], depth - 1))


def shards_within(tree: tuple | None, points: np.ndarray, reach: int, shard: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, places of the points whose ball of radius `reach` touches it), for each shard."""

    def walk(tree, rows, shard):
        if tree is None:
            yield shard, rows
            return
        vantage, near, left, right = tree
        away = _distance(points[rows], vantage).astype(np.int16)
        yield from walk(left, rows[away - reach <= near], 2 * shard)
        yield from walk(right, rows[away + reach > near], 2 * shard + 1)

    yield from walk(tree, np.arange(len(points)), shard)


class _Groups:
    """Union-find over array places that takes links in bulk."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def flatten(self) -> np.ndarray:
        while True:
            up = self.root[self.root]
            if (up == self.root).all():
                return self.root
            self.root = up

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            self.flatten()
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
            np.minimum.at(self.root, a, b)


def link_close(points: np.ndarray, n_own: int, max_bits: int) -> np.ndarray:
    """For each point the place of its group's first point, linking the first `n_own` to all within reach."""
    groups = _Groups(len(points))

    def compare(own: np.ndarray, rows: np.ndarray) -> None:
        step = max(1, 4_000_000 // len(own))
        for at in range(0, len(rows), step):
            part = rows[at : at + step]
            i, j = np.nonzero(_distance(points[own][:, None], points[part][None, :]) <= max_bits)
            groups.link(own[i], part[j])

    stack = [(np.arange(n_own), np.arange(len(points)))]
    while stack:
        own, rows = stack.pop()
        if not len(own) or not len(rows):
            continue
        cut = _split(points[own]) if len(own) > _LEAF else None
        if cut is None:
            compare(own, rows)
            continue
        vantage, near = cut
        mine, away = _distance(points[own], vantage) <= near, _distance(points[rows], vantage).astype(np.int16)
        stack += [(own[mine], rows[away - max_bits <= near]), (own[~mine], rows[away + max_bits > near])]
    return groups.flatten()


def group_fingerprints(prints: DataFrame, space: Workspace, max_bits: int = 4, shard_size: int = 32_768, sample: int = 16_384) -> DataFrame:
    """(`node`, `root`) for fingerprints linked to others: the smallest fingerprint of the group.

    `prints` has distinct values of `fingerprint`. `sample` rows or eight for each shard, whichever
    is more, shape the shards; they move the boundaries, not the links.
    """
    total = prints.count()
    depth = max(0, int(np.ceil(np.log2(max(1, total) / shard_size))))
    tree = None
    if depth:
        chosen = prints.orderBy(F.xxhash64("fingerprint")).limit(max(sample, 8 << depth)).toPandas()["fingerprint"]
        tree = grow_shards(chosen.to_numpy().view(np.uint64), depth)

    def deal(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = frame["fingerprint"].to_numpy()
            home = np.zeros(len(values), np.int64)
            for shard, rows in shards_within(tree, values.view(np.uint64), 0):
                home[rows] = shard
            for shard, rows in shards_within(tree, values.view(np.uint64), max_bits):
                # A link over a boundary is found from one side.
                rows = rows[home[rows] <= shard]
                yield pd.DataFrame({"shard": shard, "fingerprint": values[rows], "own": home[rows] == shard})

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("own", ascending=False, kind="stable")
        values = frame["fingerprint"].to_numpy()
        root = link_close(values.view(np.uint64), int(frame["own"].sum()), max_bits)
        linked = root != np.arange(len(root))
        return pd.DataFrame({"a": values[linked], "b": values[root[linked]]})

    dealt = prints.select("fingerprint").mapInPandas(deal, "shard bigint, fingerprint bigint, own boolean")
    links = dealt.groupBy("shard").applyInPandas(search, "a bigint, b bigint")
    return connected_components(links, space, "fingerprint-links")


def near_duplicate_groups(docs: DataFrame, space: Workspace, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """`docs` without `text`, with `fingerprint` (long) and `component_id`, the smallest `doc_id` of the group.

    Fingerprints are linked at `max_bits` differing bits or fewer, and groups follow chains of
    links. Missing, empty and blank texts have fingerprint 0 and are linked like any other; equal
    texts always share a group. Repeated rows are all returned, null ids are ignored in
    `component_id` (null if a group has no other), columns of the two names are replaced, and an
    empty table gives an empty result.
    """
    prints = space.write(with_fingerprints(docs.drop("component_id"), shingle), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("_first"))
    roots = group_fingerprints(first, space, max_bits)
    rooted = first.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "_first", F.coalesce("root", "fingerprint").alias("_root")
    )
    rooted = space.write(rooted, "rooted-fingerprints")
    groups = rooted.groupBy("_root").agg(F.min("_first").alias("component_id"), F.count(F.lit(1)).alias("_n"))
    groups = space.write(groups, "groups")
    # Fewer than a thousand groups can hold over a thousandth of the fingerprints each, so every task can
    # have those, and no large group has to meet in one task.
    large = F.broadcast(groups.where(F.col("_n") * 1000 > rooted.count()).drop("_n"))
    small = rooted.join(large, "_root", "left_anti").join(groups.drop("_n"), "_root")
    named = rooted.join(large, "_root").unionByName(small).select("fingerprint", "component_id", "_root")
    return prints.join(named, "fingerprint")


def keep_one_per_group(docs: DataFrame, space: Workspace, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest `doc_id`.

    Null ids come last, and rows with the same id are told apart by a hash of all their columns.
    """
    row = F.xxhash64(*docs.columns)
    keyed = docs.select("doc_id", "text", row.alias("_row"))
    grouped = near_duplicate_groups(keyed, space, shingle, max_bits)
    place = F.struct(F.col("doc_id").isNull().alias("n"), F.col("doc_id").alias("d"), F.col("_row").alias("r"))
    kept = grouped.groupBy("_root").agg(F.min(place).alias("k")).select(F.col("k.d").alias("_d"), F.col("k.r").alias("_r")).distinct()
    same = (F.col("_row") == F.col("_r")) & F.col("doc_id").eqNullSafe(F.col("_d"))
    return docs.withColumn("_row", row).join(kept, same, "left_semi").dropDuplicates(["doc_id", "_row"]).drop("_row")
