"""Reports by lead time, class number, period and station, station-wise trees and climate normals."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import product
from math import ceil

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from stationcast.ml.models import default_settings
from stationcast.ml.station_trees import predict_by_own_trees
from stationcast.operators.filling import FILLED, nearest_station_values, stations_between
from stationcast.plans import evaluation, jobs
from stationcast.plans.forecasting import ForecastJob
from stationcast.sources.workspace import Workspace
from stationcast.spec import DEFAULT_SPEC, MEASURES


def _check(rows):
    for r in rows:
        assert all(0 <= r[c] <= 1 for c in ("f1", "accuracy", "weighted_precision"))
        assert r.weighted_recall == pytest.approx(r.accuracy)


def test_lead_times_are_calendar_days(spark, small_dir):
    days = {(r.STN, r.Date): r for r in jobs._current(spark, small_dir).collect()}
    want = {}
    for (stn, date), r in days.items():
        for lead in (1, 3):
            then = days.get((stn, date - dt.timedelta(lead)))
            if r.RH is not None and then is not None and all(then[m] is not None for m in MEASURES):
                want[lead, stn, date] = [r.RH, then.Date, *[then[m] for m in MEASURES]]
    got = evaluation.lead_time_examples(jobs._current(spark, small_dir), (1, 3)).collect()
    assert {(r.lead_days, r.STN, r.Date): [r.RH, r.LagDate, *[r[f"Lag{m}"] for m in MEASURES]] for r in got} == want
    assert len(got) == len(want)
    report = jobs.lead_time_report(spark, small_dir).collect()
    _check(report)
    assert {(r.lead_days, r.split) for r in report} == set(product(range(1, 8), ("train", "test")))
    for lead in (1, 3):
        assert sum(r.n_rows for r in report if r.lead_days == lead) == sum(k[0] == lead for k in want)


def test_backtest_learns_from_the_past(spark, small_dir):
    report = jobs.rolling_origin_backtest(spark, small_dir).orderBy("test_from").collect()
    _check([r for r in report if r.accuracy is not None])
    dates = [r.Date for r in jobs._supervised(spark, small_dir).collect()]
    periods = sorted({dt.date(d.year // 5 * 5, 1, 1) for d in dates})
    want = {}
    for p in periods[1:]:
        want[p, "train"] = sum(d < p for d in dates)
        want[p, "test"] = sum(p <= d < dt.date(p.year + 5, 1, 1) for d in dates)
    assert {(r.test_from, r.split): r.n_rows for r in report} == want
    assert all(0 <= r.persistence_accuracy <= 1 for r in report)


def test_more_classes_are_harder(spark, small_dir):
    report = jobs.class_number_report(spark, small_dir).collect()
    _check(report)
    assert {(r.k, r.split) for r in report} == set(product((2, 3, 4, 5), ("train", "test")))
    assert all(r.n_classes <= r.k and 1 / r.k <= r.majority_share <= 1 for r in report)
    tree = {r.split: r.accuracy for r in jobs.decision_tree_report(spark, small_dir).collect()}
    assert {r.split: r.accuracy for r in report if r.k == 3} == pytest.approx(tree)


def test_one_label_gives_no_metrics(spark, small_dir):
    with ForecastJob(spark, small_dir) as job:
        job._supervised = job.supervised.withColumn("RH", F.lit(0.0))
        report = evaluation.class_number_report(job, (2, 3)).collect()
    assert len(report) == 4 and all(r.accuracy is None and r.n_classes == 1 and r.majority_share == 1 for r in report)


def test_trees_grown_together_equal_trees_fitted_alone(spark):
    rng, rows = np.random.default_rng(3), []
    day = dt.date(2000, 1, 1)
    for station, n in (("a", 1500), ("b", 600), ("c", 60)):
        x = rng.integers(0, 9, (n, len(MEASURES))).astype(float)
        label = ((x[:, 0] > 4) * 1.0 + (x[:, 3] > 6)) if station == "a" else (x[:, 5] < 3) * 2.0
        label = np.where(rng.random(n) < 0.1, 1.0, label)
        rows += [(station, day + dt.timedelta(k), "train" if k % 4 else "test", float(label[k]), *map(float, x[k])) for k in range(n)]
    names = DEFAULT_SPEC.lag_measures
    table = spark.createDataFrame(rows, "STN string, Date date, split string, WetDry double, " + ", ".join(f"{c} double" for c in names))
    s = default_settings("decision_tree", max_depth=3)
    got = Counter(tuple(r) for r in predict_by_own_trees(table, s, Workspace(spark, name="test")).collect())
    want = Counter()
    packed = VectorAssembler(inputCols=list(names), outputCol="x").transform(table)
    for station in "abc":
        own = packed.where(F.col("STN") == station)
        fitted = DecisionTreeClassifier(featuresCol="x", labelCol="WetDry", maxDepth=3, minInstancesPerNode=50).fit(own.where("split = 'train'"))
        want.update(tuple(r) for r in fitted.transform(own).select("STN", "split", "WetDry", "prediction").collect())
    assert got == want


def test_station_report_agrees_with_the_shared_report(spark, small_dir):
    report = jobs.station_model_report(spark, small_dir).collect()
    sizes = Counter(r.STN for r in jobs._supervised(spark, small_dir).collect())
    assert {r.STN: r.n_train + r.n_test for r in report} == sizes
    tested = [r for r in report if r.n_test]
    mean = sum(r.n_test * r.accuracy_shared for r in tested) / sum(r.n_test for r in tested)
    assert mean == pytest.approx(jobs.decision_tree_report(spark, small_dir).where("split = 'test'").first().accuracy)
    assert all((r.accuracy_own is None) == (not r.n_test or not r.n_train) for r in report)


def test_climate_normals_at_every_level(spark, small_dir):
    values = defaultdict(list)
    for r in jobs._current(spark, small_dir).collect():
        for stn, decade, month, m in product((r.STN, None), (r.Date.year // 10 * 10, None), (r.Date.month, None), MEASURES):
            if r[m] is not None:
                values[stn, decade, month, m].append(r[m])
    got = jobs.climate_rollup(spark, small_dir).collect()
    assert len(got) == len(values)
    for r in got:
        mine = sorted(values[r.STN, r.decade, r.month, r.measure])
        n = len(mine)
        assert r.n == n and r["mean"] == pytest.approx(sum(mine) / n)
        for p in (10, 50, 90):
            rank, slack = ceil(n * p / 100), 0.01 * n
            ranks = [k for k, v in enumerate(mine, 1) if v == r[f"p{p}"]]
            assert ranks and min(abs(k - rank) for k in ranks) <= slack or min(ranks) <= rank <= max(ranks)


def test_rings_hold_each_pair_once(spark):
    # Made-up stations around the date line and a pole.
    places = [("a", 10.0, 179.9), ("b", 10.0, -179.9), ("c", 89.9, 0.0), ("d", 89.9, 180.0), ("e", 11.0, 179.0), ("f", -80.0, 0.0)]
    table = spark.createDataFrame(places, "STN string, lat double, lon double")
    near = {(r.STN, r.donor) for r in stations_between(table, -1.0, 25.0).collect()}
    assert near == {("a", "b"), ("b", "a"), ("c", "d"), ("d", "c")}
    more = [(r.STN, r.donor) for r in stations_between(table, 25.0, 30000.0).collect()]
    assert len(more) == len(set(more)) == 30 - len(near) and not near & set(more)


def test_lead_time_examples_are_stored_once_a_day(spark, small_dir):
    with ForecastJob(spark, small_dir) as job:
        report = evaluation.lead_time_report(job, (1, 3)).collect()
        days = job.ws.read("lead_time_days")
        assert days.count() == job.current.where("RH IS NOT NULL").count()
        for lead in (1, 3):
            assert sum(r.n_rows for r in report if r.lead_days == lead) == days.where(f"lead_{lead} IS NOT NULL").count() > 0


def test_a_gap_meets_the_nearest_of_many_stations_first(spark):
    # Twenty stations in a row, about 0.7 km apart; only numbers 5 and 12 delivered TG and UG.
    codes = [f"{k:02d}" for k in range(20)]
    stations = spark.createDataFrame([(c, 5.0 + k / 100, 52.0) for k, c in enumerate(codes)], "stn string, lon double, lat double")
    rows = [(c, dt.date(2020, 1, 1), *[None if (m == "TG" and c != "05") or (m == "UG" and c != "12") else 1.0 for m in FILLED]) for c in codes]
    panel = spark.createDataFrame(rows, "STN string, Date date, " + ", ".join(f"{m} double" for m in FILLED))
    space = Workspace(spark, name="dense")
    got = {(r.STN, r.measure): r.donor for r in nearest_station_values(panel, stations, space).collect()}
    assert got == {(c, m): d for m, d in (("TG", "05"), ("UG", "12")) for c in codes if c != d}
    first = {(r.STN, r.measure) for r in space.read("found-25-8").collect()}
    assert ("00", "TG") in first and ("00", "UG") not in first
