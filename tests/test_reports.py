"""Laws the report and model jobs state, checked on the small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stationcast.plans import jobs

LAG_FEATURES = ["LagDDVEC", "LagFHVEC", "LagFG", "LagTG", "LagSQ", "LagSP", "LagQ", "LagPG",
                "LagNG", "LagUG", "LagEV24", "LagRH"]


def _check_metrics(rows):
    for r in rows:
        for c in ("f1", "accuracy", "weighted_precision", "weighted_recall"):
            assert 0.0 <= r[c] <= 1.0
        assert r.weighted_recall == pytest.approx(r.accuracy, abs=1e-12)


def test_station_accuracy_averages_to_test_accuracy(spark, small_dir):
    per_station = jobs.station_accuracy_report(spark, small_dir).collect()
    report = {r.split: r for r in jobs.decision_tree_report(spark, small_dir).collect()}
    n = sum(r.n_test for r in per_station)
    weighted = sum(r.n_test * r.accuracy for r in per_station) / n
    assert weighted == pytest.approx(report["test"].accuracy, abs=1e-12)
    test_rows = jobs.train_test_split(spark, small_dir).where("split = 'test'").count()
    assert n == test_rows


def test_out_of_time_report_trains_before_the_cut(spark, small_dir):
    rows = jobs.out_of_time_report(spark, small_dir).collect()
    assert {(r.model, r.split) for r in rows} == {("decision_tree", "train"), ("decision_tree", "test")}
    _check_metrics(rows)


def test_dry_wet_and_comparison_reports(spark, small_dir):
    dry_wet = jobs.dry_wet_tree_report(spark, small_dir).collect()
    assert {r.model for r in dry_wet} == {"decision_tree_dry_wet"}
    _check_metrics(dry_wet)
    comparison = jobs.model_comparison_report(spark, small_dir).collect()
    assert {(r.model, r.split) for r in comparison} == {
        (m, s) for m in ("decision_tree", "random_forest", "boosted_trees", "persistence") for s in ("train", "test")
    }
    _check_metrics(comparison)
    tree = {r.split: r.accuracy for r in jobs.decision_tree_report(spark, small_dir).collect()}
    assert {r.split: r.accuracy for r in comparison if r.model == "decision_tree"} == pytest.approx(tree)
    counts = jobs.severity_confusion_report(spark, small_dir).collect()
    for r in comparison:
        mine = [c for c in counts if (c.model, c.split) == (r.model, r.split)]
        right = sum(c.n for c in mine if c.WetDry == c.prediction)
        assert right / sum(c.n for c in mine) == pytest.approx(r.accuracy)


def test_best_model_params_carry_the_winner(spark, small_dir):
    params = {r.param: r.value for r in jobs.best_model_params(spark, small_dir).collect()}
    best = [r for r in jobs.tune_decision_tree(spark, small_dir).collect() if r.is_best]
    assert len(best) == 1
    assert params["maxBins"] == "32"
    assert params["impurity"] == best[0].impurity
    assert int(params["maxDepth"]) == best[0].max_depth
    assert float(params["minInfoGain"]) == best[0].min_info_gain
    assert int(params["minInstancesPerNode"]) == best[0].min_instances_per_node


def test_split_class_balance_adds_up(spark, small_dir):
    balance = jobs.split_class_balance(spark, small_dir).collect()
    sizes = {r.split: r["count"] for r in jobs.train_test_split(spark, small_dir).groupBy("split").count().collect()}
    for side, size in sizes.items():
        assert sum(r.n for r in balance if r.split == side) == size


def test_boosted_node_tables(spark, small_dir):
    nodes = jobs.boosted_trees_fit(spark, small_dir).collect()
    assert sorted({r.tree_id for r in nodes}) == list(range(20))
    by_tree: dict[int, dict[int, object]] = {}
    for r in nodes:
        by_tree.setdefault(r.tree_id, {})[r.node_id] = r
    for tree in by_tree.values():
        for r in tree.values():
            if r.feature is None:
                assert r.left_id is None and r.right_id is None and r.threshold is None
            else:
                assert r.feature in LAG_FEATURES
                assert r.n_rows == tree[r.left_id].n_rows + tree[r.right_id].n_rows


def test_label_feature_fit_packs_features_in_order(spark, small_dir):
    packed = jobs.label_feature_fit(spark, small_dir)
    labelled = jobs.quantile_label(spark, small_dir)
    sup = jobs.train_test_split(spark, small_dir)
    joined = packed.join(sup, ["STN", "Date", "split"]).join(
        labelled.select("STN", "Date", F.col("WetDry").alias("_label")), ["STN", "Date"]
    )
    for r in joined.limit(200).collect():
        assert list(r.features) == [r[c] for c in LAG_FEATURES]
        assert r.WetDry == r._label
    assert packed.count() == sup.count()
