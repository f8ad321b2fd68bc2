"""The split depends only on seed and key; the supervised plan has the intended shape."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from stationcast.operators import panel, split
from stationcast.plans import jobs


def test_split_ignores_partitioning(spark, small_dir):
    sup = jobs._supervised(spark, small_dir)
    a = split.train_test_split(sup.repartition(1)).select("STN", "Date", "split")
    b = split.train_test_split(sup.repartition(7, "Date")).select("STN", "Date", "split")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_split_share_and_completeness(spark, small_dir):
    sup = jobs._supervised(spark, small_dir)
    tagged = split.train_test_split(sup)
    n = sup.count()
    assert tagged.count() == n
    share = tagged.where(F.col("split") == "train").count() / n
    assert abs(share - 0.7) <= 3 * math.sqrt(0.21 / n)


def test_lags_from_a_stored_panel_use_one_exchange_and_one_window(spark, small_dir, tmp_path):
    path = str(tmp_path / "panel")
    jobs._current(spark, small_dir).write.parquet(path)
    stored = spark.read.parquet(path)
    plan = panel.lagged_from_panel(stored)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Window [") == 1
    assert "Python" not in plan and "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    from stationcast.operators import versions
    from stationcast.sources import tables

    current = versions.station_day_upsert(tables.day_records(spark, small_dir), tables.deliveries(spark, small_dir))
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<file_id:bigint,line_no:bigint,STN:string,Date:string" in plan
    assert "FHX:" not in plan and "T10N:" not in plan
