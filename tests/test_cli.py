"""The command-line runner runs a job and writes its result."""

from __future__ import annotations

import tempfile

from stationcast.__main__ import available_jobs, main


def test_cli_lists_jobs_and_writes_a_result(spark, small_dir):
    assert "forecast_end_to_end" in available_jobs() and "_records" not in available_jobs()
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/preview"
    assert main(["preview", small_dir, "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 10
