"""Find documents that contain benchmark items, by greedy string tiling.

A document and an item that share a run of `min_match` words are compared: the longest common run
is marked in both as a tile, then the next longest among the words not yet marked, and so on.
An item counts as leaked when its tiles cover `coverage` of its words, in whatever order the
document has them, so passages with swapped sentences are caught too.

Shared runs are found by Karp-Rabin hashes that roll over word numbers and are then compared word
by word. The benchmark is held in memory one block of bounded size at a time, with one pass over
the documents for each block, whose finds are written before the next.
"""

from __future__ import annotations

import heapq
import re
from functools import reduce
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.batches import add_columns
from stationcast.sources.workspace import Workspace

_BASE = np.uint64(0x9E3779B97F4A7C15)
_tokens = re.compile(r"\w+").findall


def _rolling_hashes(numbers: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of `length` word numbers."""
    n = max(0, len(numbers) - length + 1)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = out * _BASE + numbers[k : k + n]
    return out


def _between(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All places from each `first` up to before its `last`."""
    count = last - first
    return np.repeat(last - np.cumsum(count), count) + np.arange(count.sum())


def greedy_tiles(doc: np.ndarray, item: np.ndarray, pairs: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """Tiles (place in doc, place in item, length) from the places where `min_match` words agree.

    `pairs` has a row (place in doc, place in item) for each of them.
    """
    pairs = pairs[np.lexsort((pairs[:, 0], pairs[:, 0] - pairs[:, 1]))]
    # Neighbouring places on one diagonal belong to one longer match.
    new_run = np.ones(len(pairs), bool)
    new_run[1:] = (np.diff(pairs[:, 0]) != 1) | (np.diff(pairs[:, 1]) != 1)
    starts = np.flatnonzero(new_run)
    lengths = np.diff(np.append(starts, len(pairs))) + min_match - 1
    heap = [(-int(n), int(i), int(j)) for n, (i, j) in zip(lengths, pairs[starts])]
    heapq.heapify(heap)
    free_doc, free_item, tiles = np.ones(len(doc), bool), np.ones(len(item), bool), []
    while heap:
        n, i, j = heapq.heappop(heap)
        free = free_doc[i : i - n] & free_item[j : j - n]
        if free.all():
            free_doc[i : i - n] = free_item[j : j - n] = False
            tiles.append((i, j, -n))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([0], free.view(np.int8), [0]))))
        for a, b in zip(edges[::2], edges[1::2]):
            if b - a >= min_match:
                heapq.heappush(heap, (int(a - b), i + int(a), j + int(a)))
    return tiles


class BenchmarkBlock:
    """Benchmark items with the places of all their runs of `min_match` words."""

    def __init__(self, items: list[tuple[int, str]], min_match: int, coverage: float):
        self.min_match, self.coverage, self.ids = min_match, coverage, [i for i, _ in items]
        self.number: dict[str, int] = {}
        self.items = [
            np.array([self.number.setdefault(w, len(self.number) + 1) for w in _tokens(text.lower())], np.uint64)
            for _, text in items
        ]
        self.hashes = [_rolling_hashes(x, min_match) for x in self.items]
        self.lengths = np.array([max(1, len(x)) for x in self.items], int)
        self.longest = max(self.lengths, default=1)
        spots = np.concatenate([k * self.longest + np.arange(len(h)) for k, h in enumerate(self.hashes)] or [np.zeros(0, int)])
        seeds = np.concatenate(self.hashes or [np.zeros(0, np.uint64)])
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.spots = seeds[order], spots[order]

    def _within_reach(self, found: np.ndarray) -> np.ndarray:
        """Items with enough words in runs whose hashes are in `found`; tiles can cover no others.

        A phrase that many items share rules most of them out here, without tiling.
        """
        spots = np.sort(self.spots[_between(*(np.searchsorted(self.seeds, found, side) for side in ("left", "right")))])
        covered = np.bincount(spots // self.longest, np.minimum(np.diff(spots, append=spots[-1] + self.min_match), self.min_match))
        return np.flatnonzero(covered / self.lengths[: len(covered)] >= self.coverage)

    def leaks(self, text: str | None) -> list[tuple[int, float, int]]:
        """(item id, share of the item's words found, number of tiles) of each leaked item."""
        if not text or not len(self.seeds):
            return []
        doc = np.array([self.number.get(w, 0) for w in _tokens(text.lower())], np.uint64)
        hashes = _rolling_hashes(doc, self.min_match)
        first = np.searchsorted(self.seeds, hashes)
        hit = np.flatnonzero(self.seeds[np.minimum(first, len(self.seeds) - 1)] == hashes)
        if not len(hit):
            return []
        hit = hit[np.argsort(hashes[hit], kind="stable")]
        hashes, found = hashes[hit], []
        for k in self._within_reach(np.unique(hashes)):
            first, last = (np.searchsorted(hashes, self.hashes[k], side) for side in ("left", "right"))
            pairs = np.column_stack((hit[_between(first, last)], np.repeat(np.arange(len(first)), last - first)))
            item = self.items[k]
            same = np.ones(len(pairs), bool)
            for offset in range(self.min_match):
                same &= doc[pairs[:, 0] + offset] == item[pairs[:, 1] + offset]
            if same.any():
                tiles = greedy_tiles(doc, item, pairs[same], self.min_match)
                share = sum(n for _, _, n in tiles) / len(item)
                if share >= self.coverage:
                    found.append((self.ids[k], float(share), len(tiles)))
        return found


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 5,
    coverage: float = 0.6,
    block_chars: int = 4_000_000,
    keep_text: bool = True,
) -> DataFrame:
    """`docs` with `leaks`: the benchmark items that each `text` contains.

    `benchmark` has `item_id` and `text`; items without a text or with fewer than `min_match`
    words cannot be told from chance and never match. Case and punctuation do not matter. Missing
    and empty texts have no leaks, every row is kept, a column named `leaks` is replaced, and an
    empty benchmark leaves all lists empty. `block_chars` bounds the benchmark text in memory.
    """
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text")
    blocks = max(1, ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars))
    found = "array<struct<item_id: bigint, coverage: double, tiles: int>>"
    docs = docs.drop("leaks")

    def search(rows: DataFrame, k: int, keep: bool) -> DataFrame:
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text")
        shared = docs.sparkSession.sparkContext.broadcast(BenchmarkBlock([tuple(r) for r in block.collect()], min_match, coverage))

        def make():
            leaks = shared.value.leaks
            return lambda text: ([dict(zip(("item_id", "coverage", "tiles"), x)) for x in leaks(text)],)

        return add_columns(rows, "text", make, f"leaks {found}", keep)

    if blocks == 1:
        return search(docs, 0, keep_text)
    space, key, parts = Workspace(docs.sparkSession, name="leaks"), F.sha2("text", 256).alias("_text"), []
    for k in range(blocks):
        leaky = search(docs.select("text", key), k, False).where(F.size("leaks") > 0).dropDuplicates(["_text"])
        parts.append(space.write(leaky.withColumn("_block", F.lit(k)), f"block-{k}"))
    every = reduce(DataFrame.unionByName, parts).groupBy("_text")
    every = every.agg(F.sort_array(F.collect_list(F.struct("_block", "leaks"))).alias("_found"))
    every = every.select("_text", F.flatten("_found.leaks").alias("leaks"))
    out = docs.withColumn("_text", key).join(every, "_text", "left").drop("_text")
    out = out.withColumn("leaks", F.coalesce("leaks", F.array().cast(found)))
    return out if keep_text else out.drop("text")


def decontaminate(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents that contain no benchmark item, without the column `leaks`."""
    return with_leaks(docs, benchmark, **settings).where(F.size("leaks") == 0).drop("leaks")
