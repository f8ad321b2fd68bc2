"""Language identification by context trees, on sentences made up for these tests."""

from __future__ import annotations

from math import isclose, log2

import numpy as np

from stationcast.llm.language_id import ContextTrees, byte_runs, identify_languages, learn_languages

SENTENCES = {
    "en": "the water of the river was cold and the children were playing with their boats near the old bridge",
    "de": "das wasser des flusses war kalt und die kinder spielten mit ihren booten in der nähe der alten brücke",
    "es": "el agua del río estaba fría y los niños jugaban con sus barcos cerca del viejo puente de piedra",
}
SCHEMA = "doc_id long, text string, lang string, score string"


def _trees(texts: dict[str, bytes], order: int) -> ContextTrees:
    runs, language = [], []
    for k, name in enumerate(sorted(texts)):
        for codes in byte_runs(texts[name], order):
            runs.append(codes), language.append(np.full(len(codes), k))
    runs, language = np.concatenate(runs), np.concatenate(language)
    return ContextTrees(runs, language, np.ones(len(runs)), sorted(texts), order)


def _plain_bits(learned: bytes, text: bytes, order: int) -> float:
    """Code length by looking every context up in the learned text, byte by byte."""
    learned, text, bits = bytes(order) + learned, bytes(order) + text, 0.0
    for at in range(order, len(text)):
        for length in range(order, -1, -1):
            context = text[at - length : at]
            after = [learned[k] for k in range(order, len(learned)) if learned[k - length : k] == context]
            if after:
                size = len(after) + len(set(after))
                if text[at] in after:
                    bits -= log2(after.count(text[at]) / size)
                    break
                bits -= log2(len(set(after)) / size)
        else:
            bits += 8
    return bits


def test_code_lengths_equal_a_plain_search():
    learned = {name: text.encode() for name, text in SENTENCES.items()}
    for order in (0, 2, 4):
        trees = _trees(learned, order)
        for text in (b"the cold \xff bridge", "los niños".encode(), b"\x00\x00a", b""):
            bits = trees.code_lengths(text)
            assert all(isclose(b, _plain_bits(learned[name], text, order), rel_tol=1e-5, abs_tol=1e-9) for name, b in zip(trees.languages, bits))


def test_long_texts_are_read_in_blocks():
    trees = _trees({name: text.encode() for name, text in SENTENCES.items()}, 4)
    unit = (SENTENCES["en"] + " ").encode()
    once, twice = (trees.code_lengths(unit * n) for n in (4000, 8000))
    per_unit = trees.code_lengths(unit * 2) - trees.code_lengths(unit)
    assert np.allclose(twice - once, 4000 * per_unit)


def test_languages_of_held_out_and_odd_texts(spark):
    def text(name, k):
        found = SENTENCES[name].split()
        return " ".join(found[(k * 7 + j * (k % 5 + 1)) % len(found)] for j in range(12))

    # One language holds most of the rows.
    rows = [(k, text(name, k), name, "x") for k in range(300) for name in ["en" if k % 10 else ("de", "es")[k % 20 // 10]]]
    docs = spark.createDataFrame(rows, SCHEMA)
    trees = learn_languages(docs.where("doc_id % 10 != 3 AND doc_id < 280"), documents=100)
    assert trees.languages == ["de", "en", "es"]
    odd = [(900, None, "en", "x"), (901, "", None, "x"), (902, "12 + 3 = 15 ...", "en", "x"), (None, text("de", 4), None, "x"), (1, text("en", 1), "en", "x")]
    got = identify_languages(docs.unionByName(spark.createDataFrame(odd, SCHEMA)), trees)
    assert got.columns == ["doc_id", "lang", "lang_pred", "score"] and got.count() == 305
    held = [r for r in got.collect() if r.doc_id is not None and r.doc_id < 300 and (r.doc_id % 10 == 3 or r.doc_id >= 280)]
    assert sum(r.lang == r.lang_pred for r in held) >= 0.95 * len(held)
    found = {r.doc_id: r for r in got.collect()}
    assert all((found[k].lang_pred, found[k].score) == ("und", 0.0) for k in (900, 901, 902))
    assert found[None].lang_pred == "de" and 0.5 < found[None].score <= 1


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([(1, "text", None, "x"), (2, None, "en", "x"), (3, "", "en", "x")], SCHEMA)
    assert learn_languages(none) is None and learn_languages(none.limit(0)) is None
    assert {r.lang_pred for r in identify_languages(none, None).collect()} == {"und"}
