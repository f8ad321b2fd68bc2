"""Remove repeated passages from a corpus with suffix arrays.

A byte goes when it lies in a string of `length` bytes that also starts earlier in the corpus.

Equal strings must meet, but not all text: each string of `length` bytes picks an anchor, the
16-byte piece of it with the smallest hash, so equal strings pick equal anchors. The strings that
share one anchor occurrence form a segment. Segments that equal an earlier one are repeated as a
whole, and anchors that occur once have nothing to repeat. Only segments with a common anchor but
different surroundings, the edges of repeated passages, need their text compared.

These are joined into texts of bounded size, each with a suffix array built by two-stage sorting:
suffixes smaller than their successor are sorted directly, and one scan over the buckets of first
bytes puts every other suffix in place behind its successor. Neighbours with a common prefix of
`length` bytes are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.sources.workspace import Workspace

_GRAM = 16
_CHUNK = 1 << 23
_PLACE = np.uint64((1 << 24) - 1)
_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
_FLUSH = 1_000_000


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _words(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place on as one big-endian number, zeros behind the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8))).astype(np.uint64)
    out = np.zeros(len(data), np.uint64)
    for k in range(8):
        out = (out << np.uint64(8)) | padded[k : k + len(data)]
    return out


def segments(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, content hash, first start, last start) of the runs of strings with one anchor."""
    parts = []
    for at in range(0, len(data) - length + 1, _CHUNK):
        piece = data[at : at + _CHUNK + length - 1]
        words = _words(piece)
        n = len(piece) - _GRAM + 1
        grams = (words[:n] * _BASE) ^ ((words[8 : 8 + n] + _BASE) * _MIX)
        grams = (grams ^ (grams >> np.uint64(29))) * _MIX
        grams ^= grams >> np.uint64(32)
        # The smallest hash of each window, with its place in the low bits; the first of equals wins.
        low, width, span = (grams & ~_PLACE) | np.arange(n, dtype=np.uint64), 1, length - _GRAM + 1
        while width < span:
            step = min(width, span - width)
            low, width = np.minimum(low[: len(low) - step], low[step:]), width + step
        anchor = (low & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        last = np.append(first[1:], len(anchor)) - 1
        sums = np.append(np.uint64(0), np.cumsum(_BYTE[piece] * _powers(_BASE, len(piece)), dtype=np.uint64))
        content = (sums[last + length] - sums[first]) * _powers(_UNBASE, len(piece))[first]
        content = (content ^ (content >> np.uint64(31))) * _MIX + (last - first).astype(np.uint64)
        parts.append((grams[anchor[first]], content, first + at, last + at))
    if not parts:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    return tuple(np.concatenate(x) for x in zip(*parts))


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by their first `depth` bytes, by two-stage sorting."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    # A suffix is smaller than its successor if the next other byte is larger.
    ends = np.append(np.flatnonzero(data[1:] != data[:-1]), n - 1)
    run = np.searchsorted(ends, np.arange(n))
    following = np.append(data[ends[:-1] + 1].astype(np.int16), -1)
    smaller = following[run] > data
    direct = np.flatnonzero(smaller)
    words = np.append(_words(data), np.zeros(depth + 8, np.uint64))
    direct = direct[np.argsort(words[direct], kind="stable")]
    group = np.cumsum(np.append(False, words[direct][1:] != words[direct][:-1]))
    for offset in range(8, depth, 8):
        tied = np.append(False, group[1:] == group[:-1])
        tied[:-1] |= tied[1:]
        rows = np.flatnonzero(tied)
        if not len(rows):
            break
        key = words[direct[rows] + offset]
        order = np.lexsort((key, group[rows]))
        direct[rows], key = direct[rows][order], key[order]
        changed = np.zeros(len(direct), bool)
        changed[rows[1:]] = key[1:] != key[:-1]
        group = np.cumsum(np.append(False, (group[1:] != group[:-1]) | changed[1:]))
    starts = np.searchsorted(data[direct], np.arange(257))

    out, waiting = [], {int(data[-1]): [np.array([n - 1])]}
    for byte in np.unique(data).tolist():

        def induce(found: np.ndarray, byte: int = byte) -> None:
            """Queue the predecessors with a larger first byte, in order."""
            before = found[found > 0] - 1
            larger = before[data[before] > byte]
            larger = larger[np.argsort(data[larger], kind="stable")]
            kinds, at = np.unique(data[larger], return_index=True)
            for kind, part in zip(kinds.tolist(), np.split(larger, at[1:])):
                waiting.setdefault(kind, []).append(part)

        found = np.concatenate(waiting.pop(byte, [np.zeros(0, np.int64)]))
        waves = []
        while len(found):
            waves.append(found)
            found = found[found > 0] - 1
            found = found[data[found] == byte]
        scanned = np.concatenate(waves or [np.zeros(0, np.int64)])
        induce(scanned)
        sorted_directly = direct[starts[byte] : starts[byte + 1]]
        induce(sorted_directly)
        out += [scanned, sorted_directly]
    return np.concatenate(out)


def repeated(data: np.ndarray, place: np.ndarray, valid: np.ndarray, length: int) -> np.ndarray:
    """The values of `place`, the corpus order of each byte, where a string starts that also starts earlier."""
    order = suffix_array(data, length)
    order = order[valid[order]]
    if not len(order):
        return order
    words = np.append(_words(data), np.zeros(length, np.uint64))
    same = np.ones(len(order) - 1, bool)
    for offset in [*range(0, length - 8, 8), length - 8]:
        same &= words[order[1:] + offset] == words[order[:-1] + offset]
    runs = np.flatnonzero(np.append(True, ~same))
    first = np.minimum.reduceat(place[order], runs)
    again = place[order] > np.repeat(first, np.diff(np.append(runs, len(order))))
    return np.unique(place[order[again]])


def _spans(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches covered by strings at sorted `starts`."""
    cut = np.flatnonzero(np.diff(starts) != 1) + 1
    return starts[np.append(0, cut)], starts[np.append(cut, len(starts)) - 1] + length


def remove_repeats(docs: DataFrame, space: Workspace, length: int = 100, task_segments: int = 16_384) -> DataFrame:
    """`docs` with `n_bytes`, `n_removed`, `n_spans` (runs of removed bytes), `kept` (binary) and `kept_sha256`.

    Texts are read as UTF-8, a missing one as empty, and strings never cross documents. Earlier
    means a smaller `doc_id` (null last), or an earlier start in the same document. Rows that share
    an id are told apart by their text, and rows that share both count as one document, so each of
    them keeps what the others keep. Columns of the five names are replaced; an empty table gives an
    empty result. `length` is at least 24.
    """
    if length < _GRAM + 8:
        raise ValueError("length must be at least 24 bytes")
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept", "kept_sha256")
    texts = docs.withColumn("_doc", F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))).withColumn("_text", F.hash("text"))
    schema = "anchor long, content long, _doc long, _text int, first int, last int"

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Segments of the texts. A segment seen before in the same batch of them is marked by content null."""
        held, n = [], 0

        def flush() -> pa.RecordBatch:
            a, c, d, t, f, e = (np.concatenate(x) for x in zip(*held))
            order = np.lexsort((f, t, d, c, a))
            a, c, d, t, f, e = (x[order] for x in (a, c, d, t, f, e))
            again = np.zeros(len(a), bool)
            again[1:] = (a[1:] == a[:-1]) & (c[1:] == c[:-1])
            # Rows of one document given twice are not repeats of each other.
            leader = np.maximum.accumulate(np.where(again, 0, np.arange(len(a))))
            again &= (d != d[leader]) | (t != t[leader]) | (f != f[leader])
            # Repeats are settled here and need not meet their anchor's other segments: spread them.
            a = np.where(again, f.astype(np.uint64) * _MIX + d.astype(np.uint64), a)
            columns = [pa.array(a.view(np.int64)), pa.array(c.view(np.int64), mask=again), *[pa.array(x) for x in (d, t, f, e)]]
            held.clear()
            return pa.RecordBatch.from_arrays(columns, names=["anchor", "content", "_doc", "_text", "first", "last"])

        for batch in batches:
            for text, doc, key in zip(*[batch.column(c) for c in ("text", "_doc", "_text")]):
                data = np.frombuffer((text.as_py() or "").encode("utf-8", "surrogatepass"), np.uint8)
                a, c, first, last = segments(data, length)
                held.append((a, c, np.full(len(a), doc.as_py()), np.full(len(a), key.as_py(), np.int32), first.astype(np.int32), last.astype(np.int32)))
                n += len(a)
                if n > _FLUSH:
                    yield flush()
                    n = 0
        if held:
            yield flush()

    found = texts.select("text", "_doc", "_text").mapInArrow(anchors, schema)
    earliest = "struct(_doc, _text, first)"
    judged = found.selectExpr(
        "*",
        f"min({earliest}) OVER (PARTITION BY anchor, content) < {earliest} OR content IS NULL AS again",
        "min(content) OVER (PARTITION BY anchor) < max(content) OVER (PARTITION BY anchor) AS mixed",
    ).where("again OR mixed")
    judged = space.write(judged.drop("content"), "segments")
    whole = judged.where("again").select("_doc", "_text", F.col("first").alias("start"), (F.col("last") + length).alias("end"))

    edges = judged.where("NOT again")
    tasks = max(1, edges.count() // task_segments)
    wanted = edges.groupBy("_doc", "_text").agg(F.collect_set(F.struct("anchor", "first", "last")).alias("_cuts"))
    once = texts.select("_doc", "_text", F.col("text").cast("binary").alias("_bytes")).join(wanted, ["_doc", "_text"])
    cuts = once.withColumn("_cut", F.explode("_cuts")).select(
        F.pmod("_cut.anchor", F.lit(tasks)).alias("_task"),
        "_doc",
        "_text",
        F.col("_cut.first").alias("first"),
        F.substring("_bytes", F.col("_cut.first") + 1, F.col("_cut.last") - F.col("_cut.first") + length).alias("part"),
    )

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["_doc", "_text", "first"], ignore_index=True)
        sizes = frame["part"].str.len().to_numpy()
        data = np.frombuffer(b"".join(frame["part"]), np.uint8)
        inside = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        row = (frame[["_doc", "_text"]] != frame[["_doc", "_text"]].shift()).any(axis=1).cumsum().to_numpy() - 1
        place = np.repeat((row.astype(np.int64) << 31) + frame["first"].to_numpy(), sizes) + inside
        starts = repeated(data, place, inside + length <= np.repeat(sizes, sizes), length)
        if not len(starts):
            return pd.DataFrame({"_doc": [], "_text": [], "start": [], "end": []}).astype("int64")
        start, end = _spans(starts, length)
        names = frame[["_doc", "_text"]].to_numpy()[np.searchsorted(row, start >> 31)]
        low = (1 << 31) - 1
        return pd.DataFrame({"_doc": names[:, 0], "_text": names[:, 1], "start": start & low, "end": (start & low) + end - start})

    partly = cuts.groupBy("_task").applyInPandas(compare, "_doc long, _text int, start int, end int")
    spans = whole.unionByName(partly).groupBy("_doc", "_text").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("_spans"))
    marked = texts.join(spans, ["_doc", "_text"], "left")

    kept = [c for c in docs.columns if c != "text"]
    result = "n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text"), batch.column("_spans")):
                data, done, pieces, n_spans = (text.as_py() or "").encode("utf-8", "surrogatepass"), 0, [], 0
                last = -1
                for span in spans.as_py() or ():
                    if span["start"] > last:
                        pieces.append(data[done : span["start"]])
                        n_spans += 1
                    last = done = max(last, span["end"])
                rest = b"".join([*pieces, data[done:]])
                out.append((len(data), len(data) - len(rest), n_spans, rest, hashlib.sha256(rest).hexdigest()))
            made = [pa.array(c, t) for c, t in zip(zip(*out), types)] if out else [pa.array([], t) for t in types]
            names = ["n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], *made], names=[*kept, *names])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept)
    return marked.select(*kept, "text", "_spans").mapInArrow(cut, f"{types}, {result}")
