"""The grid searches: candidates, their scores, the winner and every table of the tuning reports."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from stationcast.ml import explain, models, tuning
from stationcast.ml.models import default_settings
from stationcast.operators.split import holdout_split
from stationcast.plans import forecasting, jobs
from stationcast.plans.forecasting import ForecastJob

GRIDS = {"decision_tree": (tuning.TREE_GRID, 0.9, 54), "random_forest": (tuning.FOREST_GRID, 0.85, 96)}


@pytest.fixture(scope="module")
def job(spark, small_dir):
    with ForecastJob(spark, small_dir) as j:
        yield j


def test_candidates_score_as_models_fitted_on_their_own(job):
    axes = {"max_depth": [1, 3], "min_info_gain": [0.0, 0.02]}
    base = default_settings("decision_tree")
    result = tuning.grid_search(job.train, base, axes, 0.8)
    roles = holdout_split(job.train, 0.8, 42)
    evaluator = MulticlassClassificationEvaluator(labelCol="WetDry", metricName="accuracy")
    for r in result.candidates.collect():
        settings = base.with_(max_depth=r.max_depth, min_info_gain=r.min_info_gain)
        model = models.fit_forecaster(roles.where("_role = 'fit'"), settings)
        assert r.accuracy == pytest.approx(evaluator.evaluate(model.transform(roles.where("_role = 'validate'"))))


@pytest.mark.parametrize("kind", GRIDS)
def test_candidates_with_the_same_model_share_one_fit(job, kind, monkeypatch):
    axes = {"max_depth": [1, 2, 3], "min_info_gain": [0.0, 0.005, 0.01, 0.02, 0.9]}
    base, fits = default_settings(kind, num_trees=3, min_instances_per_node=20), []
    monkeypatch.setattr(tuning, "classifier", lambda s, spec: fits.append(s) or models.classifier(s, spec))
    result = tuning.grid_search(job.train, base, axes, 0.8)
    assert len(fits) == len(set(fits)) < 15
    roles = holdout_split(job.train, 0.8, 42)
    fit_rows = models.stable_layout(roles.where("_role = 'fit'"), None).persist()
    for r in result.candidates.collect():
        model = models.fit_laid_out(fit_rows, base.with_(max_depth=r.max_depth, min_info_gain=r.min_info_gain))
        right = F.avg((F.col("WetDry") == F.col("prediction")).cast("double"))
        assert r.accuracy == pytest.approx(model.transform(roles.where("_role = 'validate'")).agg(right).first()[0])
    fit_rows.unpersist()


@pytest.mark.parametrize("kind", GRIDS)
def test_depth_and_gain_need_no_further_fits(job, kind, monkeypatch):
    axes, fits = {"max_depth": [1, 3], "min_info_gain": [0.0, 0.01, 0.05], "min_instances_per_node": [5, 50]}, []
    monkeypatch.setattr(tuning, "classifier", lambda s, spec: fits.append(s) or models.classifier(s, spec))
    tuning.grid_search(job.train, default_settings(kind, num_trees=3), axes, 0.8)
    assert sorted((s.max_depth, s.min_info_gain, s.min_instances_per_node) for s in fits) == [(3, 0.0, 5), (3, 0.0, 50)]


@pytest.mark.parametrize("kind", GRIDS)
def test_tuning_report_writes_every_table(job, kind):
    axes, _, size = GRIDS[kind]
    report = {r.split: r for r in forecasting.tuning_report(job, kind).collect()}
    name = f"{kind}_tuned"
    candidates = sorted(job.ws.read(f"{name}_candidates").collect())
    assert [r.candidate for r in candidates] == list(range(size)) and len({tuple(r[a] for a in axes) for r in candidates}) == size
    best = max(candidates, key=lambda r: (r.accuracy, -r.candidate))
    assert [r.candidate for r in candidates if r.is_best] == [best.candidate]

    board = job.ws.read(f"{name}_leaderboard").orderBy("rank").collect()
    ranked = sorted(candidates, key=lambda r: (-r.accuracy, r.candidate))[:10]
    assert [(r["rank"], r.candidate, r.accuracy) for r in board] == [(k, r.candidate, r.accuracy) for k, r in enumerate(ranked, 1)]

    winner = models.load(job.ws.path("models", name))
    params = {r.param: r.value for r in job.ws.read(f"{name}_params").collect()}
    assert params == {r.param: r.value for r in explain.params_table(job.spark, winner).collect()}
    assert (params["impurity"], int(params["maxDepth"]), float(params["minInfoGain"])) == (best.impurity, best.max_depth, best.min_info_gain)
    assert int(params["minInstancesPerNode"]) == best.min_instances_per_node

    importance = {r.feature: r.importance for r in job.ws.read(f"{name}_importance").collect()}
    assert list(importance.values()) and importance == pytest.approx(
        dict(zip(models.feature_names(winner), winner.stages[-1].featureImportances.toArray())))
    nodes = job.ws.read(f"{name}_nodes").collect()
    n_trees = winner.stages[-1].getNumTrees if kind == "random_forest" else 1
    assert {r.tree_id for r in nodes} == set(range(n_trees))
    splits = sum(r.feature is not None for r in nodes)
    assert len(nodes) == 2 * splits + n_trees

    scored = models.score(winner, job.split)
    for side, r in report.items():
        right = scored.where(F.col("split") == side).agg(F.avg((F.col("WetDry") == F.col("prediction")).cast("double"))).first()[0]
        assert r.model == name and r.accuracy == pytest.approx(right)
    assert set(report) == {"train", "test"}


def test_tuning_jobs_agree_on_the_winner(spark, small_dir):
    candidates = jobs.tune_decision_tree(spark, small_dir).collect()
    best = next(r for r in candidates if r.is_best)
    top = jobs.tuning_leaderboard(spark, small_dir).where("rank = 1").first()
    assert (top.candidate, top.accuracy) == (best.candidate, best.accuracy)
    nodes = {r.node_id: r for r in jobs.tree_structure(spark, small_dir).collect()}

    def depth(node):
        return 0 if node.feature is None else 1 + max(depth(nodes[node.left_id]), depth(nodes[node.right_id]))

    assert depth(nodes[0]) <= best.max_depth
    assert all(r.gain >= best.min_info_gain for r in nodes.values() if r.feature is not None)
    assert jobs.tune_random_forest(spark, small_dir).count() == 96
