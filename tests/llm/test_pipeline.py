"""The corpus pipeline on a small folder of tables made up for these tests."""

from __future__ import annotations

import warnings

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stationcast.llm.pii import pseudonymize
from stationcast.llm.queries import PSEUDONYM_SECRET, pseudonym_key
from stationcast.sources.workspace import Workspace

# Extra columns with the names that the operators give their own.
EXTRA = ("quality_score", "leaks", "size", "target", "taken")
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars", *EXTRA)
ITEM = "which of the seven brothers hid the copper kettle under the old stone bridge before winter came"


@pytest.fixture(scope="module")
def folder(spark):
    """300 good and 100 bad documents, copies, a leak, a phone number, nulls and empty texts; then the other tables."""
    random, rows, labels = np.random.default_rng(11), [], []
    for k in range(400):
        found = [f"w{n}" for n in random.integers(0, 3000, 60)]
        rows.append([k, " ".join(found if k % 4 else [f"{w.upper()}!!" for w in found]), "en", f"s{k % 3}", 300])
        labels.append((k, int(k % 4 > 0)))
    rows[1][1] += " " + ITEM
    rows[2][1] += " call +1 (212) 555-0199"
    rows += [[500 + k, rows[5][1], "en", "s1", 300] for k in range(20)] + [[600, None, None, None, None], [601, "", "en", "s1", 0], [601, "", "en", "s1", 0], [602, " ".join(f"long{k * k % 7919}" for k in range(30000)), None, None, None]]
    space = Workspace(spark, name="folder")
    docs = spark.createDataFrame([(*r, *("own" for _ in EXTRA)) for r in rows], "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA))
    space.write(docs.withColumn("position", F.lit("own")), "documents.parquet")
    space.write(spark.createDataFrame(labels, "doc_id long, quality int"), "labels.parquet")
    space.write(spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string"), "benchmark.parquet")
    return space.root


def test_the_mix_comes_in_training_order_with_every_stage_applied(spark, folder):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 40)
    try:
        got = corpus_pipeline.run(spark, folder)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    rows = got.collect()
    assert len(got.inputFiles()) > 5 and got.columns == [*COLUMNS, "position"]
    assert [r.position for r in rows] == sorted(r.position for r in rows)
    assert all(r[c] == "own" for r in rows for c in EXTRA)
    kept = {r.doc_id: r.text for r in rows}
    assert len(kept) > 250 and 1 not in kept and "555-0199" not in kept.get(2, "")
    assert sum(d % 4 == 0 for d in kept if d < 400) < 5 and not any(500 <= d < 520 for d in kept)


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_rows_and_empty_tables(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    apply = dict(corpus_pipeline.STAGES)[stage]
    columns = [*COLUMNS, "position"]
    assert apply(spark, docs.limit(0), folder).count() == 0
    got = apply(spark, docs, folder)
    assert got.columns == columns and got.where("size <> 'own' OR leaks <> 'own' OR quality_score <> 'own'").count() == 0
    ids = [r.doc_id for r in got.collect()]
    if stage == "near_duplicates":
        assert ids.count(600) == 1 and ids.count(601) == 0 and len(ids) == 402
    elif stage == "benchmark":
        assert len(ids) == docs.count() - 1 and 1 not in ids
    elif stage == "personal_data":
        assert len(ids) == docs.count()
    elif stage == "mix":
        assert not {600, 601} & set(ids) and len(set(ids)) > 350


def test_sessions_without_a_secret_get_their_own(spark):
    text = "seen 10.20.30.40 and again 10.20.30.40"
    found = []
    for session in (spark.newSession(), spark.newSession()):
        with pytest.warns(UserWarning, match="not set"):
            key = pseudonym_key(session)
        with warnings.catch_warnings():
            warnings.simplefilter("error")
            assert pseudonym_key(session) == key
        changed = pseudonymize(session.createDataFrame([(text,)], "text string"), key)
        assert key not in changed._jdf.queryExecution().toString()
        found.append(changed.first().text.split())
    assert found[0][1] == found[0][4] != found[1][1] == found[1][4]
    given = spark.newSession()
    given.conf.set(PSEUDONYM_SECRET, "given")
    assert pseudonym_key(given) == "given"
