"""Binning and metric definitions on small hand-made inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stationcast.ml import models
from stationcast.operators import labels, metrics


def _rh(spark, values):
    return spark.createDataFrame([(float(v),) for v in values], "RH double")


@pytest.mark.parametrize(
    "values,k,cuts,expected",
    [
        ([1, 2, 3, 4, 5, 6, 7, 8, 9], 3, [3.0, 6.0], [0, 0, 1, 1, 1, 2, 2, 2, 2]),
        ([0, 0, 0, 0, 1, 2, 5, 10, 20, 50], 3, [0.0, 5.0], [1, 1, 1, 1, 1, 1, 2, 2, 2, 2]),
        ([0, 0, 0, 0, 0, 0, 1, 5, 20, 50], 2, [0.0], [1] * 10),
        ([0, 0, 0, 0, 0, 0, 0, 5, 20, 50], 3, [0.0], [1] * 10),
    ],
)
def test_exact_cuts_and_labels(spark, values, k, cuts, expected):
    df = _rh(spark, values)
    got_cuts = labels.collect_cuts(labels.exact_cuts(df, k))
    assert got_cuts == cuts
    got = [r[0] for r in df.select(labels.label_by_cuts(F.col("RH"), got_cuts)).collect()]
    assert got == [float(e) for e in expected]
    learned = models.labeller(models.ModelSettings(k=k)).fit(df)
    assert models.learned_cuts(models.PipelineModel(stages=[learned])) == cuts


def test_threshold_label_boundary_is_wet(spark):
    df = _rh(spark, [0, 0.05, 0.1, 1])
    got = [r[0] for r in df.select(labels.threshold_label(df, "RH")).collect()]
    assert got == [0.0, 0.0, 1.0, 1.0]


def test_empty_class_is_flagged(spark):
    df = _rh(spark, [0, 0, 0, 0, 1, 2, 5, 10, 20, 50])
    cuts = labels.collect_cuts(labels.exact_cuts(df, 3))
    rows = {r["class"]: r for r in labels.empty_class_check(df, cuts).collect()}
    assert rows[0.0].empty and rows[0.0].upper == 0.0 and rows[0.0].lower is None
    assert rows[1.0].n_train == 6 and rows[2.0].n_train == 4 and rows[2.0].upper is None


def test_metrics_of_a_known_confusion(spark):
    labels_ = [0, 0, 0, 0, 1, 1, 1, 2, 2, 2]
    preds = [0, 0, 0, 1, 0, 1, 1, 0, 1, 1]
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(labels_, preds)], "WetDry double, prediction double")
    m = metrics.metrics_report(df, "m", split="all").first()
    assert m.accuracy == pytest.approx(0.5)
    assert m.weighted_precision == pytest.approx(0.36)
    assert m.weighted_recall == pytest.approx(0.5)
    assert m.f1 == pytest.approx(0.416667, abs=1e-6)


def test_metrics_agree_with_spark_evaluator(spark, small_dir):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    from stationcast.plans import forecasting, jobs

    scored = forecasting.persistence_scored(jobs._supervised(spark, small_dir))
    ours = metrics.metrics_report(scored, "p", split="all").first()
    for name, col in [("accuracy", "accuracy"), ("weightedPrecision", "weighted_precision"),
                      ("weightedRecall", "weighted_recall"), ("f1", "f1")]:
        ev = MulticlassClassificationEvaluator(labelCol="WetDry", predictionCol="prediction", metricName=name)
        assert ours[col] == pytest.approx(ev.evaluate(scored), abs=1e-12)
