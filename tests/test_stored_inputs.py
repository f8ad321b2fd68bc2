"""Jobs on text files, stored tables and saved models give what they give on the tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stationcast.ml.models import default_settings
from stationcast.ml.tuning import grid_search
from stationcast.plans import jobs
from stationcast.plans.forecasting import ForecastJob
from stationcast.sources.tables import day_records
from stationcast.sources.text_delivery import land_station_files
from stationcast.spec import FIELD_CODES


def _rows(df):
    return sorted(map(str, df.collect()))


def test_text_files_give_the_same_supervised_table(spark, small_dir):
    # One station's records of one file, so that no version order between files is needed.
    one = day_records(spark, small_dir).groupBy("file_id", "STN").count().orderBy(F.desc("count"), "file_id", "STN").first()
    records = day_records(spark, small_dir).where((F.col("file_id") == one.file_id) & (F.col("STN") == one.STN))
    records = records.dropDuplicates(["line_no"]).orderBy("line_no").collect()
    folder = tempfile.mkdtemp(prefix="text-files-")
    with open(os.path.join(folder, "station.txt"), "w", encoding="utf-8") as out:
        out.write("# made up for the test\n\n")
        out.writelines(",".join(r[c] or "" for c in FIELD_CODES) + "\n" for r in records)
    landed = land_station_files(spark, folder)
    found = day_records(spark, landed).orderBy("line_no").collect()
    assert [r.line_no for r in found] == list(range(3, len(records) + 3))
    assert [r.Date for r in found] == [r.Date for r in records]
    space = ForecastJob(spark, small_dir).ws
    kept = day_records(spark, small_dir).where((F.col("file_id") == one.file_id) & (F.col("STN") == one.STN))
    space.write(kept, "day_records.parquet")
    space.write(spark.read.parquet(f"{small_dir}/deliveries.parquet"), "deliveries.parquet")
    expected = _rows(jobs.forecast_projection(spark, space.root))
    assert expected and _rows(jobs.forecast_projection(spark, landed)) == expected


def test_long_text_files_are_numbered_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="text-files-")
    for name, n in (("a.txt", 3000), ("b.txt", 10)):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
            out.writelines(f"{i}{',' * 40}\n" for i in range(1, n + 1))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        records = day_records(spark, land_station_files(spark, folder))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert records.count() == 3010 and records.where("line_no <> cast(STN AS long)").count() == 0
    assert records.select("file_id").distinct().count() == 2


def test_stored_table_and_model_are_used(spark, small_dir):
    with ForecastJob(spark, small_dir) as job:
        job.supervised
        _, path = job.fit(default_settings("decision_tree", k=2), "tree")
        table = job.ws.path("supervised")
    # A folder without tables shows that nothing is built anew.
    report = jobs.decision_tree_report(spark, "/no-such-folder", k=2, supervised=table)
    assert _rows(report) == _rows(jobs.decision_tree_report(spark, small_dir, k=2))
    predictions = jobs.batch_scoring(spark, small_dir, model_path=path)
    assert predictions.select(F.max("prediction")).first()[0] <= 1.0


def test_search_warns_of_empty_classes(spark, small_dir):
    with ForecastJob(spark, small_dir) as job:
        with pytest.warns(UserWarning, match="no training row"):
            grid_search(job.train, default_settings("decision_tree"), {"max_depth": [2, 3]}, 0.9)
