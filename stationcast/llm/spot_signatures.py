"""Fingerprint documents by SpotSigs: short chains of content words behind common words.

Natural text is full of common words, while menus, lists and labels have few, so signatures
anchored on them describe what a page says rather than how it is laid out. A signature is a common
word with the next two content words. Where common words are missing, as in tables, keyword lists
and other languages, every three content words in a row are one. Documents are compared by the Jaccard likeness of their
signature sets; as it cannot exceed the ratio of the sets' sizes, sets whose sizes differ too much
are never intersected.

Near copies anywhere in a corpus are found by joining sets on shared signatures. With each set's
signatures in order of rarity, two sets that are alike share one of their first few, so only those
are joined, between sets of fitting sizes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.llm.batches import add_columns
from stationcast.llm.components import connected_components
from stationcast.sources.workspace import Workspace

# Common words that anchor signatures, by language.
ANCHORS = frozenset(
    "a an and are as at be by for from in is it of on that the this to was with "  # English
    "das dem den der des die ein eine für im ist mit nicht sich und von zu "  # German
    "au avec ce dans de des du elle en est et il la le les par pas pour que qui sur un une "  # French
    "como con de del el en es la las lo los no para por que se su un una y".split()  # Spanish
)
# More content words in a row than this are a stretch without anchors.
STRETCH = 8
SKETCH = 16
# Sets of one class that are compared with another class together.
_MEMBERS = 1000
_tokens = re.compile(r"\w+").findall


def signatures(text: str | None) -> frozenset[int]:
    """Hashes of a text's signatures; the words before the first anchor hang on the text's start.

    A text without anchors, and each stretch of more than `STRETCH` words without one, also has a
    signature for every three words in a row. A text without content words has one signature, all
    of it; an empty one has none.
    """
    if not text:
        return frozenset()
    found, digest = _tokens(text.lower()), xxhash.xxh3_64_intdigest
    out, following, after = set(), "", ""
    # Where the anchors are, last one first, between the text's end and its start.
    anchors = [len(found)]
    for at in range(len(found) - 1, -1, -1):
        word = found[at]
        if word not in ANCHORS:
            following, after = word, following
            continue
        anchors.append(at)
        if following:
            out.add(digest(f"{word} {following} {after}"))
    out.add(digest(f" {following} {after}" if following else text))
    anchors.append(-1)
    for end, start in zip(anchors, anchors[1:]):
        if end - start - 1 > STRETCH or len(anchors) == 2:
            run = found[start + 1 : end]
            out.update(digest(" ".join(chain)) for chain in zip(run, run[1:], run[2:]))
    return frozenset(out)


def _in_order(found: frozenset[int]) -> tuple[np.ndarray, int]:
    """The hashes in ascending order, and one hash of them all."""
    hashes = np.array(sorted(found), np.uint64)
    return hashes, xxhash.xxh3_64_intdigest(hashes.tobytes())


def sketch(found: frozenset[int]) -> str:
    """A fingerprint in text form: the number of signatures, a hash of them all and the smallest of their hashes.

    Equal fingerprints mean equal sets. The other signatures are left out, so the likeness of two
    larger sets can only be estimated from their fingerprints.
    """
    hashes, whole = _in_order(found)
    return "-".join([f"{len(found):x}", f"{whole:016x}", *[f"{h:016x}" for h in hashes[:SKETCH].tolist()]])


def likeness(a: frozenset[int], b: frozenset[int], at_least: float = 0.0) -> float:
    """Jaccard likeness of two signature sets; 0 if the set sizes alone put it below `at_least`."""
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if small / large < at_least or not small:
        return 0.0
    both = len(a & b)
    return both / (small + large - both)


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with the row after it, within runs of one `_zone`."""
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    last = None
    for batch in batches:
        out = []
        for zone, doc_id, text, border in zip(*[batch.column(c).to_pylist() for c in ("_zone", "doc_id", "text", "_border")]):
            if last and last[0] == zone and last[3] and border:
                continue
            text = text or ""
            own = signatures(text)
            if last and last[0] == zone and not last[3]:
                _, before, its_id, _, its_own = last
                keep = len(before) - len(before) // 3
                edited = before[:keep] + text[: len(before) // 3]
                changed = signatures(edited)
                digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                out.append((its_id, len(before), digest, sketch(its_own), sketch(changed), likeness(its_own, changed), likeness(its_own, own)))
            last = (zone, text, doc_id, border, own)
        columns = list(zip(*out)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def compare_neighbours(docs: DataFrame, zones: int) -> DataFrame:
    """Fingerprint each document, an edited version of it, and compare it with both that and the next.

    Documents follow each other by descending `doc_id` (rows of one id by text, null ids last),
    and the first follows the last. The edited version has its last third replaced by the
    beginning of the next document. Missing texts count as empty, other columns are not carried
    along, and an empty table gives an empty result.

    Ids are cut into `zones` of similar size that are sorted and read as streams; each zone also
    gets the document that follows its last one.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    cuts = sorted(set(ids.approxQuantile("doc_id", [k / zones for k in range(1, zones)], 0.1 / zones))) if zones > 1 else []
    bounds = F.array(*[F.lit(int(c)) for c in cuts]).cast("array<bigint>")
    # Zone 0 has the largest ids.
    zone = F.when(F.col("doc_id").isNull(), len(cuts)).otherwise(F.size(F.filter(bounds, lambda b: b > F.col("doc_id"))))
    placed = ids.withColumn("_zone", zone)
    heads = placed.groupBy("_zone").agg(F.max("doc_id").alias("_head")).orderBy("_zone").collect()
    if not heads:
        return placed.mapInArrow(_compare, _RESULT)
    follows = [(heads[k]["_zone"], heads[(k + 1) % len(heads)]["_head"]) for k in range(len(heads))]
    follows = docs.sparkSession.createDataFrame(follows, "_zone int, _head long")
    borders = ids.join(F.broadcast(follows), F.col("doc_id").eqNullSafe(F.col("_head"))).drop("_head")
    rows = placed.withColumn("_border", F.lit(False)).unionByName(borders.withColumn("_border", F.lit(True)))
    order: list[Column | str] = ["_zone", "_border", F.col("doc_id").desc_nulls_last(), "text"]
    return rows.repartitionByRange(len(heads), "_zone").sortWithinPartitions(*order).mapInArrow(_compare, _RESULT)


_RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def _with_sets(docs: DataFrame) -> DataFrame:
    """`docs` without `text`, with its sorted `_signatures` and a hash of them all, `_set`."""

    def make() -> Callable[[str | None], tuple[int, list[int]]]:
        def describe(text: str | None) -> tuple[int, list[int]]:
            hashes, whole = _in_order(signatures(text))
            return int(np.uint64(whole).view(np.int64)), hashes.view(np.int64).tolist()

        return describe

    return add_columns(docs, "text", make, "_set bigint, _signatures array<bigint>", keep_source=False)


def _rare_signatures(sets: DataFrame, at_least: float) -> DataFrame:
    """The rarest signatures of each set, with their `place` in its order of rarity.

    Sets that share none of these share too few for a likeness of `at_least`.
    """
    each = sets.select("_set", F.size("_signatures").alias("size"), F.explode("_signatures").alias("signature"))
    spread = each.groupBy("signature").agg(F.count(F.lit(1)).alias("n_sets"))
    place = F.row_number().over(Window.partitionBy("_set").orderBy("n_sets", "signature"))
    placed = each.join(spread, "signature").withColumn("place", place)
    return placed.where((F.col("size") - F.col("place") + 1) / F.col("size") >= at_least).where("n_sets > 1").drop("n_sets")


def _may_be_alike(a: str, b: str, at_least: float) -> Column:
    """Whether different sets whose first common signature has these sizes and places can reach `at_least`."""
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    most = F.least(size_a - F.col(f"{a}.place"), size_b - F.col(f"{b}.place")) + 1
    # Different sets of one size differ in a signature at least.
    most = F.least(most, size_a - (size_a == size_b).cast("int"))
    return most / (size_a + size_b - most) >= at_least


def _alike(pairs: DataFrame, sets: DataFrame, at_least: float) -> DataFrame:
    """The `pairs` (`a`, `b`) of sets with a likeness of `at_least`."""

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("_of_a"), batch.column("_of_b"))
            kept = [likeness(frozenset(x.as_py()), frozenset(y.as_py()), at_least) >= at_least for x, y in both]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("_set").alias(side), F.col("_signatures").alias(f"_of_{side}")), side)
    return pairs.select("a", "b", "_of_a", "_of_b").mapInArrow(check, "a bigint, b bigint")


def near_copies(docs: DataFrame, space: Workspace, at_least: float = 0.8) -> DataFrame:
    """`docs` without `text`, with `copy_class`, the smallest `doc_id` of a document's near copies.

    Texts are linked when their signature sets have a likeness of `at_least` (above 0), and classes
    follow chains of links. No such pair is missed. Missing and empty texts form one class, repeated
    rows are all returned, and null ids are ignored in `copy_class` (null if a class has no other).

    Sets are first compared with one set for each signature they share. That joins most members of
    a large class, and only sets that are still apart are then compared in pairs. Members of a class
    travel in lists of about `_MEMBERS`, however large the class is.
    """
    marked = space.write(_with_sets(docs.drop("copy_class")), "signatures")
    sets = space.write(marked.groupBy("_set").agg(F.first("_signatures").alias("_signatures")), "signature-sets")
    rare = space.write(_rare_signatures(sets, at_least), "rare-signatures")

    one = F.min(F.struct(F.xxhash64("_set", "signature").alias("by"), "_set", "size", "place")).alias("one")
    ones = rare.groupBy("signature").agg(one).select("signature", "one.*")
    met = rare.alias("x").join(ones.alias("y"), "signature").where(_may_be_alike("x", "y", at_least))
    met = met.where("x._set != y._set").select(F.col("x._set").alias("a"), F.col("y._set").alias("b"))
    links = space.write(_alike(met, sets, at_least), "first-links")

    roots = connected_components(links, space, "first-groups").withColumnRenamed("node", "_set")
    rooted = rare.join(roots, "_set", "left").withColumn("root", F.coalesce("root", "_set"))
    kind = ["signature", "size", "place"]
    rooted = space.write(rooted, "rooted-signatures")
    lists = rooted.groupBy(*kind, "root").agg(F.ceil(F.count(F.lit(1)) / _MEMBERS).alias("lists"))
    dealt = rooted.join(lists, [*kind, "root"]).withColumn("list", F.pmod(F.xxhash64("_set"), "lists"))
    groups = space.write(dealt.groupBy(*kind, "root", "list").agg(F.collect_list("_set").alias("members")), "apart")
    kinds = groups.select(*kind).distinct()
    fits = kinds.alias("x").join(kinds.alias("y"), "signature").where(_may_be_alike("x", "y", at_least))
    fits = fits.where("(x.size, x.place) <= (y.size, y.place)")
    fits = fits.select("signature", "x.size", "x.place", F.col("y.size").alias("size_b"), F.col("y.place").alias("place_b"))
    others = groups.select("signature", *[F.col(c).alias(f"{c}_b") for c in ("size", "place", "root", "members")])
    apart = fits.join(groups, kind).join(others, ["signature", "size_b", "place_b"]).where("root != root_b")
    apart = apart.select(F.explode("members").alias("a"), "members_b").select("a", F.explode("members_b").alias("b"))
    links = links.unionByName(_alike(apart, sets, at_least))

    roots = connected_components(links, space, "groups").withColumnRenamed("node", "_set")
    first = marked.groupBy("_set").agg(F.min("doc_id").alias("_first")).join(roots, "_set", "left")
    first = first.withColumn("root", F.coalesce("root", "_set"))
    named = first.join(first.groupBy("root").agg(F.min("_first").alias("copy_class")), "root")
    return marked.drop("_signatures").join(named.select("_set", "copy_class"), "_set").drop("_set")
