"""Properties of fitted models, their node tables and importances on the small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stationcast.ml import explain, models, tuning
from stationcast.ml.models import SingleClassError, default_settings
from stationcast.plans.forecasting import ForecastJob


@pytest.fixture(scope="module")
def job(spark, small_dir):
    j = ForecastJob(spark, small_dir)
    yield j
    j.release()


@pytest.fixture(scope="module")
def tree(job):
    return job.fit(default_settings("decision_tree"), "decision_tree")


def _walk(nodes_by_id, features, row):
    node = nodes_by_id[0]
    while node["feature"] is not None:
        value = row[node["feature"]]
        node = nodes_by_id[node["left_id"] if value <= node["threshold"] else node["right_id"]]
    return node["prediction"]


def test_tree_node_table_is_consistent(spark, job, tree):
    model, path = tree
    nodes = {r["node_id"]: r.asDict() for r in job.nodes(model, path).collect()}
    n_train = job.train.count()
    assert nodes[0]["n_rows"] == n_train
    for n in nodes.values():
        if n["feature"] is None:
            assert n["left_id"] is None and n["right_id"] is None and n["threshold"] is None
        else:
            left, right = nodes[n["left_id"]], nodes[n["right_id"]]
            assert n["n_rows"] == left["n_rows"] + right["n_rows"]
            assert left["n_rows"] >= 50 and right["n_rows"] >= 50
            assert n["gain"] >= 0
            assert n["feature"] in models.feature_names(model)


def test_node_table_replays_predictions(spark, job, tree):
    model, path = tree
    nodes = {r["node_id"]: r.asDict() for r in job.nodes(model, path).collect()}
    scored = models.score(model, job.split, keep=["STN", "Date", *models.feature_names(model)])
    for row in scored.limit(300).collect():
        assert _walk(nodes, models.feature_names(model), row) == row["prediction"]


def test_tree_importance_matches_spark(spark, job, tree):
    model, path = tree
    ours = {r.feature: r.importance for r in explain.feature_importance(job.nodes(model, path), models.feature_names(model)).collect()}
    spark_imp = models.classifier_stage(model).featureImportances.toArray()
    for name, value in zip(models.feature_names(model), spark_imp):
        assert ours[name] == pytest.approx(value, abs=1e-9)
    assert sum(ours.values()) == pytest.approx(1.0)


def test_forest_importance_is_normalised_mean_of_trees(spark, job):
    model, path = job.fit(default_settings("random_forest"), "random_forest")
    nodes = job.nodes(model, path)
    assert nodes.select("tree_id").distinct().count() == 20
    imp = explain.feature_importance(nodes, models.feature_names(model)).collect()
    assert len(imp) == 12 and sum(r.importance for r in imp) == pytest.approx(1.0)
    assert [r.importance for r in imp] == sorted((r.importance for r in imp), reverse=True)


def test_boosting_refuses_more_than_two_classes(job):
    with pytest.raises(ValueError):
        models.check_settings(default_settings("boosted_trees", k=3))


def test_single_class_is_refused(spark, job):
    dry = job.train.withColumn("RH", F.lit(0.0))
    with pytest.raises(SingleClassError):
        models.fit_forecaster(dry, default_settings("decision_tree"))


def test_scoring_without_target_gives_null_label(spark, job, tree):
    model, _ = tree
    rows = job.split.drop("RH").limit(20)
    out = models.score(model, rows).collect()
    assert len(out) == 20 and all(r.WetDry is None and r.prediction is not None for r in out)


def test_saved_model_scores_the_same(spark, job, tree):
    model, path = tree
    again = models.load(path)
    a = models.score(model, job.split).orderBy("STN", "Date").collect()
    b = models.score(again, job.split).orderBy("STN", "Date").collect()
    assert a == b


def test_small_grid_search_picks_lowest_best_candidate(spark, job):
    axes = {"max_depth": [1, 2], "min_instances_per_node": [20, 50]}
    result = tuning.grid_search(job.train, default_settings("decision_tree"), axes, 0.9, parallelism=2)
    rows = result.candidates.orderBy("candidate").collect()
    assert [r.candidate for r in rows] == [0, 1, 2, 3]
    best = max(rows, key=lambda r: (r.accuracy, -r.candidate))
    assert [r.candidate for r in rows if r.is_best] == [best.candidate]
    assert result.best.max_depth == best.max_depth
    board = tuning.leaderboard(result.candidates, 3).collect()
    assert [r["rank"] for r in board] == [1, 2, 3] and board[0].candidate == best.candidate


def test_reliability_matches_a_direct_count(spark, job, tree):
    from pyspark.ml.functions import vector_to_array

    from stationcast.operators import metrics

    model, _ = tree
    test = model.transform(job.split.where(F.col("split") == "test"))
    rows = test.select("WetDry", "prediction", vector_to_array("probability").alias("p")).collect()
    expected: dict[tuple, list] = {}
    for r in rows:
        prob = r.p[int(r.prediction)]
        key = (r.prediction, min(int(prob * 10), 9))
        expected.setdefault(key, []).append((prob, r.WetDry == r.prediction))
    scored = test.select("WetDry", "prediction",
                         F.element_at(vector_to_array("probability"), F.col("prediction").cast("int") + 1).alias("p_predicted"))
    got = {(r.prediction, r.bin): r for r in metrics.reliability(scored).collect()}
    assert set(got) == set(expected)
    for key, items in expected.items():
        assert got[key].n == len(items)
        assert got[key].mean_probability == pytest.approx(sum(p for p, _ in items) / len(items))
        assert got[key].observed_share == pytest.approx(sum(1 for _, ok in items if ok) / len(items))
