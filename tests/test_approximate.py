"""Approximate jobs stay within their stated error of exact brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from stationcast.ml import models
from stationcast.ml.models import default_settings
from stationcast.operators import labels
from stationcast.plans import jobs


def test_distinct_station_days_within_three_percent(spark, odd_dir):
    approx = {r.year: r for r in jobs.approx_distinct_station_days(spark, odd_dir).collect()}
    typed = jobs.lenient_cast(spark, odd_dir)
    exact = typed.groupBy(F.year("Date").alias("year")).agg(
        F.count_distinct("STN", "Date").alias("days"), F.count_distinct("STN").alias("stations")
    ).collect()
    assert set(approx) == {r.year for r in exact}
    for r in exact:
        assert abs(approx[r.year].station_days - r.days) <= 0.03 * r.days
        assert abs(approx[r.year].stations - r.stations) <= 0.03 * r.stations


def test_station_deciles_within_rank_tolerance(spark, small_dir):
    got = jobs.approx_rh_quantiles(spark, small_dir).collect()
    values: dict[str, list[float]] = {}
    for r in jobs.station_day_upsert(spark, small_dir).where("RH IS NOT NULL").select("STN", "RH").collect():
        values.setdefault(r.STN, []).append(r.RH)
    by_station: dict[str, list] = {}
    for r in got:
        by_station.setdefault(r.STN, []).append(r)
    assert set(by_station) == set(values)
    for stn, rows in by_station.items():
        v = sorted(values[stn])
        n = len(v)
        rows.sort(key=lambda r: r.q)
        assert [r.q for r in rows] == list(range(1, 10))
        assert all(a.rh <= b.rh for a, b in zip(rows, rows[1:]))
        for r in rows:
            target = math.ceil(r.q * n / 10)
            ranks = [i + 1 for i, x in enumerate(v) if x == r.rh]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_learned_cuts_within_rank_tolerance_of_exact(spark, small_dir):
    rows = jobs.train_test_split(spark, small_dir)
    train = rows.where(F.col("split") == "train")
    exact = labels.collect_cuts(labels.exact_cuts(train, 3))
    fitted = models.labeller(default_settings("decision_tree")).fit(train)
    approx = [float(x) for x in fitted.getSplits()[1:-1]]
    v = sorted(r.RH for r in train.select("RH").collect())
    n = len(v)
    tol = max(1.0, 0.001 * n)
    assert len(approx) == len(exact)
    for a, e in zip(approx, exact):
        ranks_a = [i + 1 for i, x in enumerate(v) if x == a]
        ranks_e = [i + 1 for i, x in enumerate(v) if x == e]
        assert ranks_a, a
        assert min(abs(x - y) for x in ranks_a for y in ranks_e) <= tol


def test_next_day_forecast_uses_latest_complete_day(spark, small_dir):
    out = {r.STN: r for r in jobs.next_day_forecast(spark, small_dir).collect()}
    measures = ["DDVEC", "FHVEC", "FG", "TG", "SQ", "SP", "Q", "PG", "NG", "UG", "EV24", "RH"]
    complete = jobs.station_day_upsert(spark, small_dir).dropna(subset=measures)
    latest = {r.STN: r.d for r in complete.groupBy("STN").agg(F.max("Date").alias("d")).collect()}
    assert set(out) == set(latest)
    for stn, r in out.items():
        assert r.based_on == latest[stn]
        assert (r.Date - r.based_on).days == 1
        assert r.prediction in (0.0, 1.0, 2.0)


def test_batch_scoring_rows_are_the_complete_lagged_days(spark, small_dir):
    scored = jobs.batch_scoring(spark, small_dir)
    lagged = jobs.station_lag(spark, small_dir)
    lag_cols = [c for c in lagged.columns if c.startswith("Lag")]
    expected = lagged.dropna(subset=lag_cols)
    assert sorted((r.STN, r.Date) for r in scored.select("STN", "Date").collect()) == sorted(
        (r.STN, r.Date) for r in expected.select("STN", "Date").collect()
    )
    unknown = {(r.STN, r.Date) for r in expected.where("RH IS NULL").collect()}
    for r in scored.collect():
        assert (r.WetDry is None) == ((r.STN, r.Date) in unknown)
        assert r.prediction is not None
