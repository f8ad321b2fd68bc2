"""Every deterministic job equals its reference SQL, on the small tables and on the odd ones
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from stationcast.plans import jobs
from stationcast.plans import reference_sql as R
from tests.compare import assert_same

CASES = [
    (jobs.station_csv_scan, R.RAW_RECORDS),
    (jobs.positional_schema, R.FILE_LAYOUT_CHECK),
    (jobs.daily_projection, R.DAILY_TEXT_COLUMNS),
    (jobs.lenient_cast, R.TYPED_RECORDS),
    (jobs.mask_negative, R.MASKED_RECORDS),
    (jobs.record_quarantine, R.REJECTED_RECORDS),
    (jobs.station_day_upsert, R.CURRENT_STATION_DAYS),
    (jobs.panel_as_of, R.STATION_DAYS_AS_OF_2016),
    (jobs.station_day_versions, R.STATION_DAY_VERSION_HISTORY),
    (jobs.duplicate_station_days, R.REDELIVERED_STATION_DAYS),
    (jobs.correction_impact, R.CORRECTION_FILE_IMPACT),
    (jobs.station_lag, R.STATION_LAGS),
    (jobs.drop_incomplete, R.COMPLETE_LAGGED_ROWS),
    (jobs.forecast_projection, R.SUPERVISED_TABLE),
    (jobs.lagged_dataset, R.SUPERVISED_TABLE),
    (jobs.rolling_feature_dataset, R.SUPERVISED_WITH_TRAILING_MEANS),
    (jobs.lag_gap_report, R.LAG_GAPS),
    (jobs.train_test_split, R.TRAIN_TEST_ROWS),
    (jobs.quantile_cuts, R.EXACT_QUANTILE_CUTS),
    (jobs.empty_class_check, R.TRAINING_CLASS_BOUNDS),
    (jobs.threshold_label, R.DRY_WET_LABELS),
    (jobs.assemble_features, R.LAGGED_FEATURE_ARRAYS),
    (jobs.class_counts, R.DRY_WET_COUNTS),
    (jobs.accuracy, R.PERSISTENCE_ACCURACY),
    (jobs.weighted_precision, R.PERSISTENCE_WEIGHTED_PRECISION),
    (jobs.weighted_recall, R.PERSISTENCE_WEIGHTED_RECALL),
    (jobs.weighted_f1, R.PERSISTENCE_WEIGHTED_F1),
    (jobs.metrics_report, R.PERSISTENCE_METRICS),
    (jobs.persistence_by_station, R.PERSISTENCE_BY_STATION),
    (jobs.monthly_persistence, R.MONTHLY_PERSISTENCE),
    (jobs.wet_day_transitions, R.DRY_WET_TRANSITIONS),
    (jobs.station_drift_report, R.YEARLY_MEASURE_DRIFT),
    (jobs.late_arrivals, R.DELIVERY_DELAYS),
    (jobs.station_coverage, R.STATION_DAY_COVERAGE),
    (jobs.measure_completeness, R.MEASURE_PRESENCE),
    (jobs.unknown_station_records, R.UNCATALOGUED_STATIONS),
    (jobs.station_catalog_conflicts, R.CATALOGUE_CONFLICTS),
    (jobs.delivery_period_violations, R.OUT_OF_PERIOD_RECORDS),
    (jobs.duplicate_landings, R.REPEATED_LANDINGS),
    (jobs.out_of_order_arrivals, R.OUT_OF_ORDER_RECORDS),
    (jobs.gap_filled_dataset, R.GAP_FILLED_SUPERVISED),
    (jobs.wet_dry_spells, R.WET_DRY_RUNS),
    (jobs.nearest_station_fill, R.NEAREST_DELIVERED_VALUES),
    (jobs.measure_relevance_report, R.MEASURE_INFORMATION),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same(job(spark, data_dir), sql, data_dir)


def test_preview_matches_reference_sql(spark, small_dir):
    assert_same(jobs.preview(spark, small_dir), R.SUPERVISED_PREVIEW, small_dir, ordered=True)
