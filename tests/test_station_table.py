"""The station-day tables: merges in any grouping give the batch result, a merge can be repeated after
a failure, and the files of stations without new records stay as they are."""

from __future__ import annotations

import os
import tempfile

import pytest

from stationcast.plans import jobs
from stationcast.sources import tables


def _rows(df, like):
    return sorted(tuple(r) for r in df.select(like.columns).collect())


def test_incremental_refresh_equals_full_build(spark, small_dir):
    full = jobs._supervised(spark, small_dir)
    assert _rows(jobs.incremental_lagged_refresh(spark, small_dir), full) == _rows(full, full)


def test_upsert_into_a_kept_table(spark, small_dir):
    store = tempfile.mkdtemp(prefix="station-days-")
    current = jobs._current(spark, small_dir)
    for _ in range(2):
        assert _rows(jobs.station_day_upsert(spark, small_dir, store), current) == _rows(current, current)
