"""Tell the language of a text by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to `order` bytes with counts of the bytes that
followed. A byte costs -log2 of its share among what followed its longest known context; if it never
followed that context, the cost of an escape is added and the context is shortened by a byte. Escapes
count as often as a context had different followers (method C, without exclusions). The counts stay
as learned, so a text's length in bits is a sum over its bytes, worked out for many bytes at once.
The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.batches import add_columns

UNKNOWN = "und"
_BLOCK = 1 << 18


class _Lookup:
    """Places of 64-bit keys, in an open hash table."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        bits = max(4, int(4 * len(keys)).bit_length())
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.slots = np.full(1 << bits, -1, np.int32)
        left, slot = np.arange(len(keys)), self._slot(keys)
        while len(left):
            free = self.slots[slot] < 0
            self.slots[slot[free]] = left[free]
            left, slot = (a[self.slots[slot] != left] for a in (left, (slot + 1) & self.last))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        slot = self._slot(keys)
        place = self.slots[slot]
        wrong = np.nonzero((place >= 0) & (self.keys[place] != keys))[0]
        while len(wrong):
            slot[wrong] = (slot[wrong] + 1) & self.last
            place[wrong] = self.slots[slot[wrong]]
            wrong = wrong[(place[wrong] >= 0) & (self.keys[place[wrong]] != keys[wrong])]
        return place


def _key(codes: np.ndarray, length: int) -> np.ndarray:
    """The last `length` bytes of each code, marked with their number."""
    return (codes & np.uint64((1 << 8 * length) - 1)) | np.uint64(length << 56)


def byte_runs(text: bytes, order: int) -> Iterator[np.ndarray]:
    """Each byte of a text with the `order` bytes before it as one number, in blocks; zero bytes precede the text."""
    data = np.frombuffer(bytes(order) + text, np.uint8)
    for start in range(0, len(text), _BLOCK):
        piece = data[start : start + _BLOCK + order].astype(np.uint64)
        codes = piece[: len(piece) - order]
        for k in range(1, order + 1):
            codes = (codes << np.uint64(8)) | piece[k : len(piece) - order + k]
        yield codes


class ContextTrees:
    """The context trees of several languages, with the cost of every known step in bits."""

    def __init__(self, runs: np.ndarray, language: np.ndarray, counts: np.ndarray, languages: list[str], order: int):
        """`counts` tells how often each of `runs` (see `byte_runs`) occurs in each `language` (a place in `languages`)."""
        self.languages, self.order = languages, order
        n = len(languages)
        keys, costs, contexts, escapes = [], [], [], []
        shorter, shorter_cost = None, None
        for length in range(1, order + 2):
            gram, place = np.unique(_key(runs, length), return_inverse=True)
            seen = np.bincount(place * n + language, counts, len(gram) * n).reshape(-1, n)
            context, owner = np.unique(_key(gram >> np.uint64(8), length - 1), return_inverse=True)
            total, kinds = np.zeros((len(context), n)), np.zeros((len(context), n))
            np.add.at(total, owner, seen)
            np.add.at(kinds, owner, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                # A context that a language does not have costs nothing to leave.
                escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0.0)
                cost = np.log2((total + kinds)[owner] / seen)
            below = 8.0 if shorter is None else shorter_cost[np.searchsorted(shorter, _key(gram, length - 1))]
            cost = np.where(seen > 0, cost, escape[owner] + below)
            keys.append(gram), costs.append(cost), contexts.append(context), escapes.append(escape)
            shorter, shorter_cost = gram, cost
        self.grams, self.cost = _Lookup(np.concatenate(keys)), np.concatenate(costs).astype(np.float32)
        self.contexts, self.escape = _Lookup(np.concatenate(contexts)), np.concatenate(escapes).astype(np.float32)

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that the text takes in each language."""
        bits = np.zeros(len(self.languages))
        for codes in byte_runs(text, self.order):
            for length in range(self.order + 1, 0, -1):
                place = self.grams.find(_key(codes, length))
                bits += self.cost[place[place >= 0]].sum(0, dtype=np.float64)
                codes = codes[place < 0]
                if not len(codes):
                    break
                left = self.contexts.find(_key(codes >> np.uint64(8), length - 1))
                bits += self.escape[left[left >= 0]].sum(0, dtype=np.float64)
            bits += 8.0 * len(codes)
        return bits

    def guess(self, text: bytes) -> tuple[str, float]:
        """The language with the shortest code (ties: the first by name) and its probability if all are equally common."""
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.languages[best], float(1.0 / np.exp2(bits[best] - bits).sum())


def learn_languages(docs: DataFrame, order: int = 4, documents: int = 500, languages: int = 100) -> ContextTrees | None:
    """Context trees of the `languages` most common values of `lang`; None if there is none.

    Each tree learns from about `documents` whole texts of its language, chosen by a hash of their
    id (all, if there are fewer). Rows without text or language are not used.
    """
    usable = docs.where("text IS NOT NULL AND text != '' AND lang IS NOT NULL").select("doc_id", "text", "lang")
    common = usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages).collect()
    if not common:
        return None
    names = sorted(r["lang"] for r in common)
    places = F.create_map(*[F.lit(x) for place, name in enumerate(names) for x in (name, place)])
    shares = F.create_map(*[F.lit(x) for r in common for x in (r["lang"], documents / r["count"])])
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, text in zip(batch.column("language").to_pylist(), batch.column("text").to_pylist()):
                for codes in byte_runs(text.encode("utf-8", "surrogatepass"), order):
                    run, n = np.unique(codes.astype(np.int64), return_counts=True)
                    whose = pa.array(np.full(len(run), language), pa.int32())
                    yield pa.RecordBatch.from_arrays([whose, pa.array(run), pa.array(n, pa.int64())], names=["language", "run", "n"])

    sample = usable.where(chosen).select(places[F.col("lang")].alias("language"), "text")
    counted = sample.mapInArrow(count, "language int, run bigint, n bigint").groupBy("language", "run").agg(F.sum("n").alias("n"))
    table = counted.toArrow()
    if not table.num_rows:
        return None
    run, language, n = (table[c].to_numpy() for c in ("run", "language", "n"))
    return ContextTrees(run.astype(np.uint64), language.astype(np.int64), n.astype(np.float64), names, order)


def identify_languages(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """`docs` without `text`, with `lang_pred` and its `score` (0 to 1).

    The prediction reads the whole text and nothing else. A text that is missing or has no letter is
    `und` with score 0, and so is every text if there are no trees. Repeated rows are all returned,
    columns of the two names are replaced, and an empty table gives an empty result.
    """
    if trees is None:
        return docs.drop("text").withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})

    def make() -> Callable[[str | None], tuple[str, float]]:
        def guess(text: str | None) -> tuple[str, float]:
            return (UNKNOWN, 0.0) if text is None else trees.guess(text.encode("utf-8", "surrogatepass"))

        return guess

    lettered: Column = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return add_columns(docs.withColumn("text", lettered), "text", make, "lang_pred string, score double", keep_source=False)
