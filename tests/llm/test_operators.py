"""The corpus operators against brute-force versions, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from math import isclose, log10
from zlib import crc32

import numpy as np
import pytest
import xxhash

from stationcast.llm import spot_signatures
from stationcast.llm.decontaminate import decontaminate, with_leaks
from stationcast.llm.lattice_lm import Lattice, score_documents, vocabulary_file
from stationcast.llm.mixing import mix_sources, training_order
from stationcast.llm.pii import pseudonymize
from stationcast.llm.quality import score_quality
from stationcast.llm.queries import id_fold
from stationcast.llm.simhash import group_fingerprints, keep_one_per_group, link_close, near_duplicate_groups, simhash
from stationcast.llm.spot_signatures import compare_neighbours, likeness, near_copies, signatures, sketch
from stationcast.llm.suffix_dedup import remove_repeats, suffix_array
from stationcast.llm.toxicity import score_toxicity
from stationcast.llm.url_filter import judge_urls
from stationcast.sources.workspace import Workspace

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"
LONG = " ".join(f"word{k * k % 977}" for k in range(6000))
PASSAGE = "the quick brown fox jumps over the lazy dog while seven wizards quietly boil a very large kettle of green tea"


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty, blank and long texts, repeated rows and ids, and a clashing column."""
    texts = [(1, "a b c"), (2, None), (3, ""), (4, " \n "), (5, LONG), (6, LONG), (7, PASSAGE), (7, PASSAGE), (8, PASSAGE + " too"), (None, PASSAGE), (8, "é " * 40)]
    rows = [(i, t, "en" if k % 2 else None, "s" if k % 3 else None, len(t) if t else None, "x") for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_meets_targets_and_limits(spark, odd, none):
    rows = [(k, "w " * (1 + k % 7), None, f"s{k % 3}" if k % 5 else "s0", 1, "x") for k in range(600)]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert isclose(got.groupby("source")["target"].first().sum(), got["size"].sum())
    for _, own in got.groupby("source"):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 7
        assert own["source_size"].iloc[0] == own["size"].sum()
    assert (got["taken"] <= 3 * got["size"]).all() and all(0 <= p <= 1 for x in got["positions"] for p in x)
    # Targets by filling one source after the other: weights 1, 2, 3, 1 and at most three times a source's size.
    for sizes in ({"a": 40, "b": 70, "c": 100, "d": 10}, {"a": 500, "b": 3, "c": 5, "d": 200}, {"a": 9, "b": 9, "c": 9, None: 9}):
        weight, left, full = dict(zip(sizes, (1, 2, 3, 1))), sum(sizes.values()), {}
        while over := {s: 3 * n for s, n in sizes.items() if s not in full and left * weight[s] / sum(w for x, w in weight.items() if x not in full) > 3 * n}:
            full |= over
            left = sum(sizes.values()) - sum(full.values())
        expected = {s: full.get(s, left * weight[s] / sum(w for x, w in weight.items() if x not in full)) for s in sizes}
        docs = spark.createDataFrame([(k, "w " * n, s) for k, (s, n) in enumerate(sizes.items())], "doc_id long, text string, source string")
        assert {r["source"]: round(r["target"], 6) for r in mix_sources(docs).collect()} == {s: round(t, 6) for s, t in expected.items()}
    assert mix_sources(odd).count() == odd.count() and mix_sources(none).count() == 0
    order = [r["position"] for r in training_order(mix_sources(odd)).collect()]
    assert order == sorted(order)


def test_urls_follow_the_longest_rule(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/x", "block"), ("org", "/fr/", "allow")]
    urls = ["http://a.example.NET/en/1", "http://example.net/en/xy?q", "https://example.net", "x://net/", "badnet/", None, "", "http://b.org/fr/#a", "http://annet/en/", "http://example.net/en/xy?q"]
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r["page_id"]: r for r in judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert len(got) == len(urls)
    for k, url in enumerate(urls):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (got[k]["host"], got[k]["path"], got[k]["rule"], got[k]["verdict"]) == (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_urls_of_a_large_host_are_swept_in_parts(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/1", "allow"), ("org", "/", "block")], "host string, path string, verdict string")
    pages = spark.range(500).selectExpr("id AS page_id", "concat('http://', if(id % 3 = 0, 'a', 'b'), '.net/', id) AS url")
    got = {tuple(r) for r in judge_urls(pages, rules, per_sweep=20).select("page_id", "rule").collect()}
    assert got == {(k, "a.net/1" if k % 3 == 0 and str(k)[0] == "1" else "net/") for k in range(500)}


def test_pseudonyms_keep_format_and_links(spark, odd):
    # Made-up personal data; the second card number has a wrong check digit.
    text = "card 4111 1111 1111 1111 or 4111111111111111, not 4111111111111112; 10.0.0.7 born 1980-02-29, 31.12.1999, 2021-02-30, ann.lee9@example.org +1 (212) 555-0199 123-45-6789"
    got = pseudonymize(spark.createDataFrame([(1, text), (2, "seen 10.0.0.7")], "doc_id long, text string"), "key").orderBy("doc_id").collect()
    new = got[0]["text"]
    assert got[0]["n_pseudonyms"] == 8 and "4111111111111112" in new and "2021-02-30" in new and new.endswith(re.findall(r"\d{3}-\d\d-\d{4}$", new)[0])
    cards = re.findall(r"card (\d{4} \d{4} \d{4} \d{4}) or (\d{16})", new)[0]
    assert cards[0].replace(" ", "") == cards[1] != "4111111111111111"
    assert got[1]["text"].split()[1] in new and "10.0.0.7" not in new and "ann.lee9" not in new and "@example.org" in new
    assert sorted(map(str, [r["text"] for r in pseudonymize(odd, "key").collect()])) == sorted(map(str, [r["text"] for r in odd.collect()]))
    # Every two-digit half maps one-to-one.
    addresses = spark.range(512).selectExpr("id AS doc_id", "concat('10.0.', id div 256, '.', id % 256) AS text")
    assert pseudonymize(addresses, "key").select("text").distinct().count() == 512


def test_links_between_fingerprints_are_exact():
    random = np.random.default_rng(3)
    points = random.integers(0, 1 << 64, 700, np.uint64)
    points[350:] = points[:350] ^ (np.uint64(1) << random.integers(0, 64, 350).astype(np.uint64)) ^ (np.uint64(7) << random.integers(0, 60, 350).astype(np.uint64))
    got, root = link_close(points, len(points), 4), list(range(len(points)))
    changed = True
    while changed:
        changed = False
        for i, j in zip(*np.nonzero(np.bitwise_count(points[:, None] ^ points[None, :]) <= 4)):
            low = min(root[i], root[j])
            changed |= root[i] != low or root[j] != low
            root[i] = root[j] = low
    assert got.tolist() == root


def test_shards_lose_no_links(spark):
    random = np.random.default_rng(4)
    points = random.integers(0, 1 << 64, 600, np.uint64)
    for part in range(100, 600, 100):  # chains of close fingerprints
        points[part : part + 100] = points[part - 100 : part] ^ (np.uint64(1) << random.integers(0, 64, 100).astype(np.uint64))
    values = np.unique(points.view(np.int64))
    prints = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")

    def groups(shard_size):
        found = {v: {v} for v in values.tolist()}
        for node, root in group_fingerprints(prints, Workspace(spark), 4, shard_size, sample=40).collect():
            found.setdefault(("group", root), set()).add(node)
        return {frozenset(g) for g in found.values() if len(g) > 1}

    whole = groups(1 << 15)
    assert len(whole) == 100 and groups(30) == whole


def test_near_duplicates(spark, odd, none):
    found = ["a", "b", "c", "d", "e"]
    hashes = [xxhash.xxh64_intdigest(" ".join(found[k : k + 4]), 42) for k in range(2)]
    assert simhash("A b\tC d e") & (2**64 - 1) == hashes[0] & hashes[1] and simhash(None) == simhash(" ") == 0
    got = near_duplicate_groups(odd, Workspace(spark)).toPandas()
    assert len(got) == odd.count() and set(got[got["fingerprint"] == 0]["component_id"]) == {2}
    kept = keep_one_per_group(odd, Workspace(spark))
    assert kept.columns == odd.columns and kept.where("text = '" + PASSAGE + "'").count() == 1
    assert near_duplicate_groups(none, Workspace(spark)).count() == 0


def test_reordered_benchmark_passages_are_found(spark, odd, none):
    words = PASSAGE.split()
    swapped = "intro " + " ".join(words[10:]).upper() + " -- " + " ".join(words[:10])
    docs = spark.createDataFrame([(1, swapped), (2, " ".join(words[:8])), (3, "nothing here"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(9, PASSAGE), (10, "too short"), (11, None)], "item_id long, text string")
    leaks = {r["doc_id"]: r["leaks"] for r in with_leaks(docs, items, block_chars=50).collect()}
    assert [(x["item_id"], x["tiles"]) for x in leaks[1]] == [(9, 2)] and not leaks[2] and not leaks[3] and not leaks[4]
    assert decontaminate(odd, items).columns == odd.columns and decontaminate(odd, items).count() == odd.count() - 4
    assert decontaminate(odd, items.limit(0)).count() == odd.count() and decontaminate(none, items).count() == 0


def test_tiles_equal_a_plain_search(spark):
    random, texts = np.random.default_rng(8), []
    items = [[f"w{n}" for n in random.integers(0, 12, 14 + k)] for k in range(12)]
    for k in range(60):  # made up of pieces of items, with repeats
        pieces = [items[i][a : a + 9] for i, a in random.integers(0, 8, (4, 2))]
        texts.append(sum(pieces, []))

    def tiled(doc, item, least=5):
        """Marks the longest common run of unmarked words, the first in document and item, until none is left."""
        free, tiles = [[True] * len(doc), [True] * len(item)], 0
        while True:
            best = (least - 1, 0, 0)
            for j in range(len(item)):
                for i in range(len(doc)):
                    n = 0
                    while i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n] and free[0][i + n] and free[1][j + n]:
                        n += 1
                    best = max(best, (n, -i, -j))
            if best[0] < least:
                return free[1].count(False) / len(item), tiles
            tiles += 1
            for k in range(best[0]):
                free[0][k - best[1]] = free[1][k - best[2]] = False

    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")
    got = {(r["doc_id"], x["item_id"]): (x["coverage"], x["tiles"]) for r in with_leaks(docs, bench).collect() for x in r["leaks"]}
    plain = {(d, i): t for d, doc in enumerate(texts) for i, item in enumerate(items) if (t := tiled(doc, item))[0] >= 0.6}
    assert len(plain) > 20 and got == plain


def test_benchmark_blocks_are_searched_one_at_a_time(spark, odd):
    items = spark.createDataFrame([(k, f"{PASSAGE} {k}") for k in range(6)], "item_id long, text string")
    split, whole = with_leaks(odd, items, block_chars=250), with_leaks(odd, items)
    assert split._jdf.queryExecution().analyzed().toString().count("MapInArrow") <= 1 and split.columns == whole.columns
    found = [sorted((str(r["doc_id"]), sorted(x["item_id"] for x in r["leaks"])) for r in df.collect()) for df in (split, whole)]
    assert found[0] == found[1] and any(ids == list(range(6)) for _, ids in found[0])


def test_suffix_arrays_and_removed_passages(spark, odd, none):
    random = np.random.default_rng(1)
    for k in range(60):
        data = random.integers(97, 97 + 1 + k % 4, k * 3).astype(np.uint8)
        text = data.tobytes()
        assert suffix_array(data, 200).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    texts = [LONG[:900], "new " + LONG[100:300] + " é " + LONG[500:700], None, LONG[:99], "ab" * 200, LONG[50:160]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got, seen = {r["doc_id"]: r for r in remove_repeats(docs, Workspace(spark)).collect()}, set()
    for k, text in enumerate(texts):
        data, gone = (text or "").encode(), np.zeros(len((text or "").encode()), bool)
        for at in range(len(data) - 99):
            gone[at : at + 100] |= data[at : at + 100] in seen
            seen.add(data[at : at + 100])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert (got[k]["n_bytes"], got[k]["n_removed"], got[k]["kept_sha256"]) == (len(data), gone.sum(), hashlib.sha256(kept).hexdigest())
        assert got[k]["n_spans"] == (np.diff(gone.astype(int), prepend=0) == 1).sum()
    assert remove_repeats(odd, Workspace(spark)).count() == odd.count() and remove_repeats(none, Workspace(spark)).count() == 0


def test_neighbours_and_signatures(spark, odd, none):
    assert likeness(signatures(PASSAGE), signatures(PASSAGE)) == 1 and likeness(signatures(""), signatures("x")) == 0
    texts = {k: f"{PASSAGE} {k} " * (k % 4) for k in range(40)}
    got = {r["doc_id"]: r for r in compare_neighbours(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 6).collect()}
    for k, text in texts.items():
        third, following = len(text) // 3, texts[(k - 1) % 40]
        assert got[k]["edited_sha256"] == hashlib.sha256((text[: len(text) - third] + following[:third]).encode()).hexdigest()
        assert got[k]["near_next"] == likeness(signatures(text), signatures(following))
    # Rows without an id come last: the smallest id is followed by them, and the last of them by the largest id.
    mixed = spark.createDataFrame([*texts.items(), (None, PASSAGE)], "doc_id long, text string")
    ends = {r["doc_id"]: r["near_next"] for r in compare_neighbours(mixed, 6).where("doc_id IS NULL OR doc_id = 1").collect()}
    assert ends[None] == likeness(signatures(PASSAGE), signatures(texts[39])) and ends[1] == likeness(signatures(texts[1]), signatures(texts[0]))
    assert compare_neighbours(odd, 4).count() == odd.count() and compare_neighbours(none, 4).count() == 0


def test_signatures_cover_text_without_common_words():
    # Made-up keyword lists.
    listed, other = ([f"{kind}{k}" for k in range(300)] for kind in ("bolt", "lamp"))
    same_start = listed[:2] + other
    edited = listed[:200] + other[:100]
    assert 0.45 < likeness(signatures(" ".join(listed)), signatures(" ".join(edited))) < 0.55
    assert likeness(signatures(" ".join(listed)), signatures(" ".join(same_start))) < 0.01
    assert signatures("red green blue") != signatures("red green grey")
    # The same lists as a long stretch between common words.
    framed = [signatures(f"{PASSAGE} {' '.join(run)} {PASSAGE}") for run in (listed, edited, same_start)]
    assert 0.45 < likeness(framed[0], framed[1]) < 0.6 and likeness(framed[0], framed[2]) < 0.05


def test_fingerprints_tell_sets_apart():
    found = frozenset(range(1, 101))
    assert sketch(found) == sketch(frozenset(sorted(found, reverse=True))) != sketch(found - {100} | {101})


def test_large_and_small_groups_get_their_first_document(spark):
    random = np.random.default_rng(6)
    texts = [" ".join(f"w{n}" for n in random.integers(0, 5000, 12)) for _ in range(1500)]
    texts += [f"{LONG} end{k}" for k in range(200)] + texts[:20]
    bits = np.array([simhash(t) & (2**64 - 1) for t in texts], np.uint64)
    expected, before = np.arange(len(texts)), None
    close = np.bitwise_count(bits[:, None] ^ bits) <= 4
    while before is None or (expected != before).any():
        before, expected = expected, np.where(close, expected, len(texts)).min(1)
    sizes = np.unique(expected, return_counts=True)[1]
    assert sizes.max() > 100 and (sizes == 1).sum() > 1000 and len(np.unique(bits)) > 1000
    got = near_duplicate_groups(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), Workspace(spark)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(expected.tolist()))


@pytest.mark.parametrize("members", [1000, 2])
def test_near_copies_anywhere_are_found(spark, odd, none, monkeypatch, members):
    monkeypatch.setattr(spot_signatures, "_MEMBERS", members)
    random, texts = np.random.default_rng(5), []
    # Made-up texts: copies with some words changed, and pages that share a long frame.
    for k in range(240):
        found = LONG.split()[k % 12 * 40 :][: 40 + k % 12 * 10] if k % 3 else PASSAGE.split() * 2 + [f"page{k}", "of", f"item{k}"]
        for at in random.integers(0, len(found), k % 7):
            found[at] = f"new{random.integers(9)}"
        texts.append(" ".join(found))
    sets, expected, changed = [signatures(t) for t in texts], list(range(len(texts))), True
    close = [(i, j) for i in range(len(sets)) for j in range(i) if likeness(sets[i], sets[j]) >= 0.8]
    while changed:
        changed = False
        for i, j in close:
            low = min(expected[i], expected[j])
            changed |= expected[i] != expected[j]
            expected[i] = expected[j] = low
    got = near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), Workspace(spark)).collect()
    assert 12 < len(set(expected)) < 200 and {r["doc_id"]: r["copy_class"] for r in got} == dict(enumerate(expected))
    classes = near_copies(odd, Workspace(spark)).toPandas()
    assert len(classes) == odd.count() and set(classes[classes["doc_id"].isin([2, 3])]["copy_class"]) == {2}
    assert near_copies(none, Workspace(spark)).count() == 0


def test_lattice_sums_over_all_segmentations(spark, odd, none):
    lattice = Lattice({"▁a": -1.0, "▁ab": -2.0, "b": -1.0, "c": -1.5, "bc": -2.0})
    p = {k: np.exp(v) for k, v in lattice.logs.items()}
    paths = p["▁a"] * p["b"] * p["c"] + p["▁a"] * p["bc"] + p["▁ab"] * p["c"]
    paths += p["▁"] * p[" 61"] * (p["b"] * p["c"] + p["bc"])  # a as a byte
    assert isclose(lattice.score("abc"), np.log(paths * p[""]))
    got = score_documents(odd, id_fold(1), vocabulary_file(), Workspace(spark), common=5).toPandas()
    assert len(got) == odd.count() and (got["score"] < 0).all() and (got["n_known"] <= got["n_tokens"]).all()
    train, base = Counter(), {}
    rows = [(r["doc_id"], [*re.findall(r"[^\x20\x09-\x0D]+", (r["text"] or "").lower()), ""]) for r in odd.collect()]
    for k, found in rows:
        train.update(found if k is None or crc32(str(k).encode()) % 5 != 1 else [])
    n, v = train.total(), len(train)
    for k, found in rows:
        base.setdefault(k, set()).add(round(sum(log10((train[w] + 0.5) / (n + 0.5 * (v + 1))) for w in found), 6))
    for r in got.itertuples():
        assert round(r.base_score, 6) in base[None if r.doc_id != r.doc_id else r.doc_id]
    assert score_documents(none, id_fold(1), vocabulary_file(), Workspace(spark)).count() == 0


def test_lattice_shares_work_between_words():
    lattice = Lattice({"▁a": -1.0, "▁ab": -2.0, "b": -1.0, "c": -1.5, "bc": -2.0})
    words = ["ab", "abc", "abcb", "b", "bc", "日" * 300]  # the last needs bytes only, and has a tiny probability
    together, counts = defaultdict(float), []
    assert list(lattice.scan(words, together)) == [lattice.score(w) for w in words]
    for w in words:
        list(lattice.scan([w], alone := defaultdict(float)))
        counts.append(alone)
    assert all(isclose(n, sum(alone[piece] for alone in counts)) for piece, n in together.items())
    ways = {k: np.exp(sum(lattice.logs[p] for p in k)) for k in [("▁a", "b"), ("▁ab",), ("▁", " 61", "b")]}
    assert isclose(counts[0]["▁ab"], ways["▁ab",] / sum(ways.values()))


def test_classifiers_learn_from_few_labels(spark, odd, none):
    # Made-up words stand for insults and for junk.
    random = np.random.default_rng(5)
    rows, labels = [], []
    for k in range(400):
        toxic, good = k % 4 == 0, k % 3 > 0
        found = [f"w{n}" for n in random.integers(0, 80, 60)] + ["grumblefink"] * (2 * toxic)
        rows.append((k, " ".join(found if good else [f"{w.upper()}!!" for w in found]), "en", f"s{k % 5}", 300, "x"))
        labels.append((k, int(good), int(toxic)))
    docs, known = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    truth = {k: (good, toxic) for k, good, toxic in labels}
    toxicity = score_toxicity(docs, known, id_fold(0), Workspace(spark)).where("held_out").collect()
    assert np.mean([r["predicted"] == truth[r["doc_id"]][1] for r in toxicity]) > 0.95
    quality = score_quality(docs, known.where("doc_id % 2 = 0"), Workspace(spark)).where("doc_id % 2 = 1").collect()
    assert np.mean([(r["quality_score"] > 0.5) == truth[r["doc_id"]][0] for r in quality]) > 0.95
    for table in (odd, none):
        assert score_toxicity(table, known, id_fold(0), Workspace(spark)).count() == table.count()
        assert score_quality(table, known.limit(0), Workspace(spark)).where("quality_score IS NULL").count() == table.count()
