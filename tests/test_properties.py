"""Properties checked on generated inputs (made up for the tests, not real observations)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationcast.operators import metrics, panel, split
from stationcast.spec import MEASURES

PANEL_SCHEMA = "STN string, Date date, " + ", ".join(f"{m} double" for m in MEASURES)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

station_days = st.lists(
    st.tuples(
        st.sampled_from(["1", "2", "3"]),
        st.integers(min_value=0, max_value=40),
        st.one_of(st.none(), st.floats(min_value=-5, max_value=50, allow_nan=False)),
    ),
    min_size=1,
    max_size=40,
    unique_by=lambda t: (t[0], t[1]),
)


def _panel(spark, rows):
    day0 = dt.date(2000, 1, 1)
    data = [(s, day0 + dt.timedelta(days=d), *([1.0] * (len(MEASURES) - 1)), rh) for s, d, rh in rows]
    return spark.createDataFrame(data, PANEL_SCHEMA)


@SLOW
@given(rows=station_days)
def test_lags_are_the_previous_row_of_the_same_station(spark, rows):
    lagged = panel.station_lag(_panel(spark, rows)).collect()
    by_station: dict[str, list] = {}
    for s, d, rh in rows:
        by_station.setdefault(s, []).append((d, rh))
    expected = {}
    for s, days in by_station.items():
        days.sort()
        prev = None
        for d, rh in days:
            expected[(s, d)] = prev
            prev = (d, rh)
    day0 = dt.date(2000, 1, 1)
    assert len(lagged) == len(rows)
    for r in lagged:
        prev = expected[(r.STN, (r.Date - day0).days)]
        if prev is None:
            assert r.LagDate is None and r.LagRH is None
        else:
            assert (r.LagDate - day0).days == prev[0] and r.LagRH == prev[1]


@SLOW
@given(rows=station_days)
def test_dropping_after_lagging_removes_a_row_and_its_successor(spark, rows):
    sup = panel.lagged_from_panel(_panel(spark, rows)).collect()
    day0 = dt.date(2000, 1, 1)
    kept = {(r.STN, (r.Date - day0).days) for r in sup}
    by_station: dict[str, list] = {}
    for s, d, rh in rows:
        by_station.setdefault(s, []).append((d, rh))
    expected = set()
    for s, days in by_station.items():
        days.sort()
        for (d0, rh0), (d1, rh1) in zip(days, days[1:]):
            if rh0 is not None and rh1 is not None:
                expected.add((s, d1))
    assert kept == expected


@SLOW
@given(rows=station_days, parts=st.integers(min_value=1, max_value=5), seed=st.integers(0, 1000))
def test_split_is_complete_and_ignores_partitioning(spark, rows, parts, seed):
    df = _panel(spark, rows)
    a = {(r.STN, r.Date): r.split for r in split.train_test_split(df, seed=seed).collect()}
    b = {(r.STN, r.Date): r.split for r in split.train_test_split(df.repartition(parts), seed=seed).collect()}
    assert a == b and len(a) == len(rows) and set(a.values()) <= {"train", "test"}


pairs = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 2)), min_size=1, max_size=60)


@SLOW
@given(pairs=pairs)
def test_metrics_match_their_definitions(spark, pairs):
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pairs], "WetDry double, prediction double")
    m = metrics.metrics_report(df, "m", split="all").first()
    n = len(pairs)
    classes = {a for a, _ in pairs}
    n_c = {c: sum(1 for a, _ in pairs if a == c) for c in classes}
    p_c = {c: sum(1 for _, b in pairs if b == c) for c in classes}
    tp = {c: sum(1 for a, b in pairs if a == b == c) for c in classes}
    acc = sum(tp.values()) / n
    wp = sum(n_c[c] / n * (tp[c] / p_c[c] if p_c[c] else 0.0) for c in classes)
    f1 = sum(n_c[c] / n * 2 * tp[c] / (n_c[c] + p_c[c]) for c in classes)
    assert abs(m.accuracy - acc) < 1e-12 and abs(m.weighted_recall - acc) < 1e-12
    assert abs(m.weighted_precision - wp) < 1e-12 and abs(m.f1 - f1) < 1e-12
    assert 0.0 <= m.f1 <= 1.0


def test_split_keys_never_cross(spark):
    df = _panel(spark, [("1", d, 1.0) for d in range(200)])
    tagged = split.train_test_split(df)
    assert tagged.groupBy("STN", "Date").agg(F.count_distinct("split").alias("k")).where("k > 1").count() == 0
