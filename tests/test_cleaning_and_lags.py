"""Hand-computed edge cases of typing, masking, lagging and dropping incomplete rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from stationcast.operators import cleaning, panel, versions
from stationcast.sources import tables
from stationcast.spec import FIELD_CODES


def _record(stn, date, tg, rh, pad=True, file_id=1, line_no=0):
    """A made-up delivered line in the 41-field layout: every other field is 1."""
    values = {c: "1" for c in FIELD_CODES}
    values.update({"STN": stn, "Date": date, "TG": tg, "RH": rh})
    if pad:
        values = {k: (v.rjust(5) if v is not None else None) for k, v in values.items()}
    return (file_id, line_no, *[values[c] for c in FIELD_CODES])


# (STN, Date, TG, RH) in file order; 'blank' means spaces only.
EDGE_ROWS = [
    ("260", "20180101", "10", "0"),
    ("260", "20180102", "11", "5"),
    ("260", "20180103", "12", "-1"),
    ("260", "20180104", "13", "7"),
    ("260", "20180105", "   ", "2"),
    ("260", "20180106", "15", "3"),
    ("260", "20180107", "-16", "0"),
    ("260", "20180110", "17", "9"),
    ("260", "20180111", "18", "x"),
    ("270", "20180102", "21", "4"),
    ("270", "20180101", "20", "1"),
    ("280", "20180101", "30", "2"),
]

# Surviving rows: (STN, Date, LagDate, LagTG, LagRH)
EXPECTED = {
    ("260", dt.date(2018, 1, 2), dt.date(2018, 1, 1), 10.0, 0.0),
    ("260", dt.date(2018, 1, 7), dt.date(2018, 1, 6), 15.0, 3.0),
    ("260", dt.date(2018, 1, 10), dt.date(2018, 1, 7), -16.0, 0.0),
    ("270", dt.date(2018, 1, 2), dt.date(2018, 1, 1), 20.0, 1.0),
}


def _records(spark, rows):
    data = [_record(*r, line_no=i) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, tables.RECORD_SCHEMA)


def _supervised(spark, records):
    deliveries = spark.createDataFrame([], tables.DELIVERY_SCHEMA)
    return panel.lagged_from_panel(versions.station_day_upsert(records, deliveries))


def test_edge_rows_survive_as_computed_by_hand(spark):
    out = _supervised(spark, _records(spark, EDGE_ROWS))
    got = {(r.STN, r.Date, r.LagDate, r.LagTG, r.LagRH) for r in out.collect()}
    assert got == EXPECTED


def test_text_files_skip_comments_and_keep_padding(spark):
    folder = tempfile.mkdtemp(prefix="station-files-", dir="/tmp")
    path = os.path.join(folder, "stations.txt")
    with open(path, "w") as fh:
        fh.write("# made-up station file for the test\n")
        for r in EDGE_ROWS:
            fh.write(",".join(v if v is not None else "" for v in _record(*r)[2:]) + "\n")
    raw = tables.read_station_files(spark, path)
    assert raw.count() == len(EDGE_ROWS)
    first = raw.orderBy("Date").first()
    assert first.STN == "  260"  # padding kept as delivered
    with_lineage = raw.select(F.lit(1).cast("long").alias("file_id"),
                              F.monotonically_increasing_id().alias("line_no"), *FIELD_CODES)
    out = _supervised(spark, with_lineage)
    got = {(r.STN, r.Date, r.LagDate, r.LagTG, r.LagRH) for r in out.collect()}
    assert got == EXPECTED


def test_numbers_are_read_strictly(spark):
    junk = ["x", "n/a", "--", "12-", "1.2.3", "l0", "9 9", "１２", " 7", "", "   ", None]
    good = {" 12": 12.0, "-1": -1.0, "+5": 5.0, "3.25": 3.25, "\t7\r": 7.0}
    rows = [(v,) for v in junk + list(good)]
    df = spark.createDataFrame(rows, "v string")
    from stationcast.functions.text import parse_number

    got = dict(df.select("v", parse_number("v").alias("n")).collect())
    for v in junk:
        assert got[v] is None, v
    for v, n in good.items():
        assert got[v] == n


def test_bad_keys_are_dropped_and_malformed_values_kept(spark):
    rows = [
        (" ", "20190101", "1", "1"),
        ("909", "20190230", "1", "1"),
        ("909", "2019-03-01", "1", "1"),
        ("909", "2O110405", "1", "1"),
        ("909", "20190301", "abc", "-1"),
    ]
    typed = cleaning.daily_panel_records(_records(spark, rows)).collect()
    assert len(typed) == 1
    assert typed[0].STN == "909" and typed[0].TG is None and typed[0].RH is None


def test_quarantine_reasons_in_order(spark):
    rows = [(" ", "x", "1", "1"), ("909", "x", "1", "1"), ("909", "20190301", "abc", "1"),
            ("999", "20190301", "1", "1"), ("909", "20190302", "1", "1")]
    records = _records(spark, rows)
    short = records.withColumn("EV24", F.when(F.col("line_no") == 4, None).otherwise(F.col("EV24")))
    stations = spark.createDataFrame([("909", "Made-up station", None, None, None, None)], tables.STATION_SCHEMA)
    got = {r.line_no: r.reason for r in cleaning.record_quarantine(short, stations).collect()}
    assert got == {0: "bad_station", 1: "bad_date", 2: "malformed_value", 3: "unknown_station", 4: "short_record"}


def test_latest_issued_version_wins_and_nulls_count_earliest(spark):
    # Three versions of one station-day from three made-up files.
    rows = [_record("909", "20190301", "1", "5", file_id=f, line_no=1) for f in (10, 20, 30)]
    records = spark.createDataFrame(rows, tables.RECORD_SCHEMA)
    records = records.withColumn("TG", F.col("file_id").cast("string"))
    deliveries = spark.createDataFrame(
        [(10, "a", "update", dt.datetime(2020, 1, 2), None, None),
         (20, "b", "update", None, None, None)],
        tables.DELIVERY_SCHEMA,
    )
    cur = versions.station_day_upsert(records, deliveries).collect()
    assert len(cur) == 1 and cur[0].file_id == 10 and cur[0].TG == 10.0


def test_text_file_layout_flags_a_short_first_line(spark):
    folder = tempfile.mkdtemp(prefix="layout-", dir="/tmp")
    good = [",".join(v if v is not None else "" for v in _record(*r)[2:]) for r in EDGE_ROWS[:3]]
    with open(os.path.join(folder, "full.txt"), "w") as fh:
        fh.write("# made-up station file for the test\n" + "\n".join(good) + "\n")
    with open(os.path.join(folder, "short.txt"), "w") as fh:
        fh.write("# made-up, first data line cut short\n260,20180101,1\n" + "\n".join(good) + "\n")
    rows = {os.path.basename(r.file): r for r in tables.text_file_layout(spark, folder).collect()}
    assert rows["full.txt"].ok and rows["full.txt"].n_records == 3 and rows["full.txt"].n_short == 0
    assert not rows["short.txt"].ok and rows["short.txt"].first_width == 3 and rows["short.txt"].n_short == 1


def test_numbers_end_at_the_end_of_the_text(spark):
    from pyspark.sql import functions as F

    from stationcast.functions.text import is_malformed, parse_number

    # Made-up values followed by characters that regular expressions may take for a line end.
    values = spark.createDataFrame([("12\u0085",), ("12\u2028",), ("12",)], "v string")
    got = values.select(parse_number(F.col("v")), is_malformed(F.col("v"))).collect()
    assert [tuple(r) for r in got] == [(None, True), (None, True), (12.0, False)]


def test_typing_a_scan_does_not_shuffle(spark, small_dir):
    from stationcast.plans import jobs

    for job in (jobs.station_csv_scan, jobs.daily_projection, jobs.lenient_cast):
        assert "Exchange" not in job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()


def test_issue_times_ignore_the_session_time_zone(spark, small_dir):
    from stationcast.operators.versions import issued_up_to, with_issue_time
    from stationcast.sources import tables

    records = tables.day_records(spark, small_dir).select("file_id", "line_no")
    counts = set()
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        issued = spark.sql("SELECT 1L AS file_id, TIMESTAMP_NTZ '2016-01-01 00:00:00' AS issued")
        one = records.limit(1).withColumn("file_id", records.file_id * 0 + 1)
        counts.add(issued_up_to(with_issue_time(one, issued), "2016-01-01 00:00:00").count())
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert counts == {1}
