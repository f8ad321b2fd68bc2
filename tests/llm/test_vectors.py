"""Vector codes and hard negatives against brute-force versions, on vectors made up for these tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationcast.llm import vector_codes
from stationcast.llm.hard_negatives import SuffixIndex, mine_hard_negatives
from stationcast.llm.vector_codes import Gnat, codebooks_digest, encode_vectors, with_label_error
from stationcast.sources.workspace import Workspace

SCHEMA = "vec_id long, embedding array<float>, label int, code string, window string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors with ties, copies, a repeated row, and nulls and non-finite components."""
    made = np.random.default_rng(5).normal(0, 0.3, (400, 8)).astype(np.float32)
    made[50:90] = made[10:50]
    made[90:120] = np.round(made[90:120] * 4) / 4
    made[120] = 0
    rows = [(k, [float(x) for x in v], k % 5 if k % 37 else None, "x", "y") for k, v in enumerate(made)]
    rows += [rows[200], rows[201], (None, rows[3][1], 1, None, None), (900, None, 2, "x", "y"), (901, [1.0] * 7 + [None], 2, "x", "y"),
             (902, [float("nan")] + [0.0] * 7, 2, "x", "y"), (903, [float("-inf")] + [0.0] * 7, None, "x", "y")]
    return spark.createDataFrame(rows, SCHEMA)


def _usable(vectors):
    good = lambda r: r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)
    return [r for r in vectors.collect() if good(r)]


def test_tree_search_finds_the_first_nearest_entry():
    rng = np.random.default_rng(1)
    for entries in (rng.integers(-9, 9, (200, 2)), rng.integers(-500, 500, (256, 16)), np.zeros((100, 3)), np.ones((1, 4))):
        entries = entries.astype(float)
        queries = np.concatenate([entries, rng.integers(-9, 9, (300, entries.shape[1]))])
        away = ((queries[:, None] - entries) ** 2).sum(2)
        code, error = Gnat(entries, splits=4, leaf=8).nearest(queries)
        assert (code == away.argmin(1)).all() and (error == away.min(1)).all()


def test_tree_search_rules_groups_out(monkeypatch):
    tree, squared, compared = Gnat(np.arange(512.0)[:, None] * 100, splits=4, leaf=8), vector_codes._squared, []
    monkeypatch.setattr(vector_codes, "_squared", lambda a, b: compared.append(len(b)) or squared(a, b))
    assert tree.nearest(np.array([[25_001.0]]))[0] == [250]
    assert sum(compared) < 100


def test_codes_equal_a_plain_search(spark, vectors):
    rows = _usable(vectors)
    parts = np.floor(np.array([r.embedding for r in rows], np.float32).astype(float) * 1024).reshape(-1, 4, 2)
    ids = {r.vec_id: k for k, r in reversed([*enumerate(rows)]) if r.vec_id is not None}
    books = np.stack([parts[ids[i]] for i in sorted(ids)[:16]], 1)
    nearest = lambda: np.stack([((parts[:, p, None] - books[p]) ** 2).sum(2) for p in range(4)])
    for _ in range(3):
        code = nearest().argmin(2)
        for p, k in np.ndindex(4, 16):
            if (code[p] == k).any():
                books[p, k] = np.floor(parts[code[p] == k, p].sum(0) / (code[p] == k).sum())
    code, error = nearest().argmin(2), nearest().min(2).sum(0)
    space = Workspace(spark, name="test")
    encoded, codebooks = encode_vectors(vectors, space, entries=16, rounds=3)
    got = with_label_error(encoded, space)
    assert got.columns == ["vec_id", "label", "window", "code", "error", "label_error"]
    total = {}
    for r, e in zip(rows, error):
        total[r.label] = total.get(r.label, 0) + int(e)
    want = [(r.vec_id, r.label, "".join(f"{x:02x}" for x in code[:, k]), int(error[k]), total[r.label]) for k, r in enumerate(rows)]
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in got.drop("window").collect())
    assert codebooks_digest(codebooks) == hashlib.sha256(",".join(str(int(x)) for x in books.ravel()).encode()).hexdigest()


def test_codes_of_an_empty_table_and_of_unfit_vectors(spark, vectors):
    space = Workspace(spark, name="test")
    encoded, codebooks = encode_vectors(vectors.where("vec_id > 899"), space)
    assert with_label_error(encoded, space).count() == 0 and codebooks.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        encode_vectors(vectors, space, parts=3)


def test_suffix_bounds_cover_every_score():
    rng = np.random.default_rng(2)
    rows, queries = rng.integers(-99, 99, (300, 20)).astype(float), rng.integers(-99, 99, (9, 20)).astype(float)
    rows[:, 8:] //= 20
    index = SuffixIndex(rows, 60.0)
    assert 0 < (index.listed < len(index.borders) - 1).sum()
    assert (index.bounds(queries) >= queries @ index.values.T).all()


@pytest.mark.parametrize("block", [4096, 7])
def test_negatives_equal_a_plain_search(spark, vectors, block):
    rows = {r.vec_id: r for r in _usable(vectors) if r.vec_id is not None and r.label is not None}
    ids = sorted(rows)
    whole = np.floor(np.array([rows[i].embedding for i in ids], np.float32).astype(float) * 256).astype(int)
    want = []
    for a, anchor in enumerate(ids):
        if anchor % 20:
            continue
        score = whole @ whole[a]
        ranked = sorted(range(len(ids)), key=lambda k: (-score[k], ids[k]))
        for p in [k for k in ranked if k != a and rows[ids[k]].label == rows[anchor].label][:5]:
            fits = [k for k in ranked if rows[ids[k]].label != rows[anchor].label and 80 * score[p] <= 100 * score[k] <= 100 * score[p]]
            want += [(anchor, ids[p], n, ids[k], int(score[p]), int(score[k])) for n, k in enumerate(fits[:5], 1)]
    got = mine_hard_negatives(vectors, F.col("vec_id") % 20 == 0, Workspace(spark, name="test"), block=block)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_negatives_without_anchors_or_other_labels(spark, vectors):
    for some in (vectors.limit(0), vectors.where("vec_id = 20"), vectors.where("label = 1")):
        assert mine_hard_negatives(some, F.col("vec_id") % 20 == 0, Workspace(spark, name="test")).count() == 0
