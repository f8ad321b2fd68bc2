"""Ready-to-run jobs over a folder of delivered tables.

Each job takes a Spark session and the folder holding `day_records`, `deliveries`, `stations`
and `field_codes` as Parquet, and returns its result as a DataFrame. Jobs that write tables or
models put them in a fresh run folder under the session's `spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.ml import analogues, explain, models
from stationcast.ml.models import default_settings
from stationcast.operators import cleaning, climate, filling, labels, metrics, panel, quality, relevance, split, versions
from stationcast.plans import evaluation, forecasting
from stationcast.plans.forecasting import ForecastJob
from stationcast.sources import tables
from stationcast.sources.text_delivery import land_station_files
from stationcast.sources.workspace import Workspace
from stationcast.streaming.station_table import StationDayTable

# Point in time for the as-of panel: files issued up to then count.
AS_OF = "2016-01-01 00:00:00"
# Days before this date train the out-of-time model; later days test it.
OUT_OF_TIME_CUT = "2016-01-01"


def _records(spark, data_dir):
    return tables.day_records(spark, data_dir)


# --- ingest and typing -------------------------------------------------------------------------

def station_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed record with its 41 fields exactly as delivered."""
    return _records(spark, data_dir).select(*tables.record_columns())


def positional_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.positional_schema(_records(spark, data_dir))


def daily_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.daily_projection(_records(spark, data_dir))


def lenient_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.lenient_cast(_records(spark, data_dir))


def mask_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.daily_panel_records(_records(spark, data_dir))


def record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records with their reason, from a quarantine table in the run folder.

    All records are checked and written in one pass, the accepted ones typed, in a folder of their own.
    The panel of accepted records, `accepted_station_days`, is built from there.
    """
    job = ForecastJob(spark, data_dir)
    checked = cleaning.checked_records(job.records, job.stations).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"))
    checked = job.ws.write(checked, "checked_records", partition_by=["outcome"])
    accepted = versions.with_issue_time(checked.where("outcome = 'accepted'").drop("reason", "outcome"), job.deliveries)
    job.ws.write(versions.current_versions(accepted), "accepted_station_days")
    return checked.where("outcome = 'rejected'").select("file_id", "line_no", "reason")


# --- versions ----------------------------------------------------------------------------------

def station_day_upsert(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The current station-day table, written to the run folder and read back.

    `store` names a folder that keeps the table between runs: the deliveries are merged into it,
    and merging the same ones again changes nothing. One run at a time may write to it.
    """
    if store is None:
        return ForecastJob(spark, data_dir).current
    kept = StationDayTable(spark, store)
    kept.merge(_records(spark, data_dir), tables.deliveries(spark, data_dir))
    return kept.current_days()


def panel_as_of(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return versions.station_day_upsert(_records(spark, data_dir), tables.deliveries(spark, data_dir), as_of)


def station_day_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.station_day_versions(_records(spark, data_dir), tables.deliveries(spark, data_dir))


def duplicate_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.duplicate_station_days(_records(spark, data_dir))


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per correction file: station-days delivered, new ones, changed ones and changed values."""
    return versions.correction_impact(_records(spark, data_dir), tables.deliveries(spark, data_dir))


# --- supervised table --------------------------------------------------------------------------

def _current(spark, data_dir) -> DataFrame:
    return versions.station_day_upsert(_records(spark, data_dir), tables.deliveries(spark, data_dir))


def _supervised(spark, data_dir) -> DataFrame:
    return panel.lagged_from_panel(_current(spark, data_dir))


def station_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.station_lag(_current(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.drop_incomplete(panel.station_lag(_current(spark, data_dir)))


def forecast_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return _supervised(spark, data_dir)


def lagged_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supervised table, written to the run folder for repeated use and read back."""
    return ForecastJob(spark, data_dir).supervised


def rolling_feature_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supervised table with 3- and 7-day trailing means, written to the run folder for training jobs."""
    job = ForecastJob(spark, data_dir)
    return job.ws.write(panel.with_trailing_means(job.current), "rolling_features")


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.preview(_supervised(spark, data_dir))


def lag_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.lag_gap_report(_supervised(spark, data_dir))


def gap_filled_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supervised table with missing measures filled from the day's mean over all stations, written
    for training jobs; stations that lack a sensor take part as well."""
    job = ForecastJob(spark, data_dir)
    return job.ws.write(filling.gap_filled_dataset(job.current), "gap_filled")


def nearest_station_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each missing measure with the value, name and distance of the nearest station that delivered it
    that day; the panel with these values filled in is written as `filled_station_days`."""
    job = ForecastJob(spark, data_dir)
    values = filling.nearest_station_values(job.current, job.stations, job.ws)
    values = job.ws.write(values.select("STN", "Date", "measure", "value", "donor", "distance_km"), "filled_values")
    job.ws.write(filling.with_values(job.current, values), "filled_station_days")
    return values


def wet_dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.wet_dry_spells(_current(spark, data_dir))


def climate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate normals at every level of station, decade and month, from summaries that are written once."""
    job = ForecastJob(spark, data_dir)
    return climate.climate_rollup(job.ws.write(climate.climate_summaries(job.panel()), "climate_summaries"))


# --- split, labels, features -------------------------------------------------------------------

def train_test_split(spark: SparkSession, data_dir: str, supervised: str | None = None) -> DataFrame:
    """Supervised rows tagged train or test, written to the run folder and read back, so that
    steps which read them more than once do not build them again."""
    job = ForecastJob(spark, data_dir, supervised=supervised)
    rows = job.supervised if supervised else _supervised(spark, data_dir)
    return job.ws.write(split.train_test_split(rows), "split")


def _train(spark, data_dir) -> DataFrame:
    return train_test_split(spark, data_dir).where(F.col("split") == "train")


def quantile_cuts(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return labels.exact_cuts(_train(spark, data_dir), k)


def empty_class_check(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    train = _train(spark, data_dir)
    cuts = labels.collect_cuts(labels.exact_cuts(train, k))
    checked = labels.empty_class_check(train, cuts)
    models.warn_of_empty_classes([r["class"] for r in checked.where("empty").collect()])
    return checked


def _label_feature_rows(spark, data_dir, k: int = 3) -> DataFrame:
    rows = train_test_split(spark, data_dir)
    s = default_settings("decision_tree", k=k)
    prep = models.label_feature_pipeline(s).fit(rows.where(F.col("split") == "train"))
    return models.label_and_features(prep, rows)


def quantile_label(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    rows = train_test_split(spark, data_dir)
    s = default_settings("decision_tree", k=k)
    labeller = models.labeller(s).fit(rows.where(F.col("split") == "train"))
    return labeller.transform(rows).select("STN", "Date", "split", "RH", "WetDry")


def threshold_label(spark: SparkSession, data_dir: str) -> DataFrame:
    sup = _supervised(spark, data_dir)
    return labels.with_threshold_label(sup).select("STN", "Date", "RH", "WetDry")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.assemble_features(_supervised(spark, data_dir))


def label_feature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _label_feature_rows(spark, data_dir).select("STN", "Date", "split", "WetDry", "features")


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    sup = labels.with_threshold_label(_supervised(spark, data_dir))
    return sup.groupBy("WetDry").agg(F.count(F.lit(1)).alias("n"))


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantile_label(spark, data_dir).groupBy("split", "WetDry").agg(F.count(F.lit(1)).alias("n"))


# --- persistence-forecast metrics --------------------------------------------------------------

def _persistence(spark, data_dir) -> DataFrame:
    return forecasting.persistence_scored(_supervised(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.single_metric(_persistence(spark, data_dir), "accuracy")


def weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.single_metric(_persistence(spark, data_dir), "weighted_precision")


def weighted_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.single_metric(_persistence(spark, data_dir), "weighted_recall")


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.single_metric(_persistence(spark, data_dir), "f1")


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metrics_report(_persistence(spark, data_dir), "persistence", split="all")


def persistence_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.accuracy_by(_persistence(spark, data_dir), ["STN"])


def monthly_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persistence skill by calendar month: rows, wet days and accuracy per month of the year."""
    scored = _persistence(spark, data_dir).withColumn("month", F.month("Date"))
    return metrics.accuracy_by(scored, ["month"])


def wet_day_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, how often a dry or wet day is followed by a dry or wet day, over consecutive
    calendar days only (lags across gaps are left out)."""
    scored = _persistence(spark, data_dir)
    consecutive = F.datediff(F.col("Date"), F.col("LagDate")) == 1
    return metrics.transition_counts(scored, ["STN"], "prediction", "WetDry", consecutive)


# --- models ------------------------------------------------------------------------------------

def _fit_nodes(spark, data_dir, kind: str, k: int, supervised: str | None) -> DataFrame:
    with ForecastJob(spark, data_dir, supervised=supervised) as job:
        model, path = job.fit(default_settings(kind, k=k), kind)
        return job.ws.write(job.nodes(model, path), f"{kind}_nodes")


def decision_tree_fit(spark: SparkSession, data_dir: str, k: int = 3, supervised: str | None = None) -> DataFrame:
    return _fit_nodes(spark, data_dir, "decision_tree", k, supervised)


def random_forest_fit(spark: SparkSession, data_dir: str, k: int = 3, supervised: str | None = None) -> DataFrame:
    return _fit_nodes(spark, data_dir, "random_forest", k, supervised)


def boosted_trees_fit(spark: SparkSession, data_dir: str, k: int = 2, supervised: str | None = None) -> DataFrame:
    return _fit_nodes(spark, data_dir, "boosted_trees", k, supervised)


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    with ForecastJob(spark, data_dir) as job:
        model, _ = job.fit(default_settings("decision_tree"), "decision_tree")
        return job.ws.write(models.score(model, job.split), "predictions")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    with ForecastJob(spark, data_dir) as job:
        model, path = job.fit(default_settings("decision_tree"), "decision_tree")
        return job.importance(model, path, "decision_tree")


def ensemble_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    with ForecastJob(spark, data_dir) as job:
        model, path = job.fit(default_settings("random_forest"), "random_forest")
        return job.importance(model, path, "random_forest")


def station_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    with ForecastJob(spark, data_dir) as job:
        model, _ = job.fit(default_settings("decision_tree"), "decision_tree")
        scored = models.score(model, job.split).where(F.col("split") == "test")
        per = metrics.accuracy_by(scored, ["STN"]).select("STN", F.col("n_rows").alias("n_test"), "accuracy")
        return job.ws.write(per, "station_accuracy")


def forecast_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration of the three-class tree on test rows, by predicted class and probability bin."""
    from pyspark.ml.functions import vector_to_array

    with ForecastJob(spark, data_dir) as job:
        model, _ = job.fit(default_settings("decision_tree"), "decision_tree")
        test = model.transform(job.split.where(F.col("split") == "test"))
        p_predicted = F.element_at(vector_to_array("probability"), F.col("prediction").cast("int") + 1)
        scored = test.select("WetDry", "prediction", p_predicted.alias("p_predicted"))
        return job.ws.write(metrics.reliability(scored), "forecast_reliability")


# --- reports -----------------------------------------------------------------------------------

def _report(spark, data_dir, kind: str, k: int, supervised: str | None) -> DataFrame:
    with ForecastJob(spark, data_dir, supervised=supervised) as job:
        return forecasting.model_report(job, default_settings(kind, k=k), kind)


def decision_tree_report(spark: SparkSession, data_dir: str, k: int = 3, supervised: str | None = None) -> DataFrame:
    return _report(spark, data_dir, "decision_tree", k, supervised)


def random_forest_report(spark: SparkSession, data_dir: str, k: int = 3, supervised: str | None = None) -> DataFrame:
    return _report(spark, data_dir, "random_forest", k, supervised)


def boosted_trees_report(spark: SparkSession, data_dir: str, k: int = 2, supervised: str | None = None) -> DataFrame:
    return _report(spark, data_dir, "boosted_trees", k, supervised)


def forecast_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the supervised table, write its preview, split and cache it, fit the
    three-class tree and return its train and test metrics."""
    with ForecastJob(spark, data_dir) as job:
        job.ws.write(panel.preview(job.supervised), "preview")
        return forecasting.model_report(job, default_settings("decision_tree"), "decision_tree")


def forecast_from_text_files(spark: SparkSession, files: str, manifest: DataFrame | None = None, k: int = 3) -> DataFrame:
    """Forecast classes straight from a folder of station text files: land them as tables, build the
    supervised table, fit the tree, and return rows and metrics of both sides of the split."""
    folder = land_station_files(spark, files, manifest=manifest)
    with ForecastJob(spark, folder) as job:
        report = forecasting.model_report(job, default_settings("decision_tree", k=k), "decision_tree")
        sizes = job.split.groupBy("split").agg(F.count("*").alias("n_rows"))
        return job.ws.write(report.join(sizes, "split").select("model", "split", "n_rows", *metrics.METRIC_COLUMNS), "text_file_metrics")


def analogue_day_forecast(spark: SparkSession, data_dir: str, cut_date: str = OUT_OF_TIME_CUT, n: int = 10) -> DataFrame:
    """Recent days' classes as forecast by the most similar past days, with those days as the reason."""
    job = ForecastJob(spark, data_dir)
    return analogues.analogue_forecasts(job.supervised, job.ws, cut_date, n)


def measure_relevance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of the 39 delivered measures tells about the next day's class, to check the choice of features."""
    panel_of_all = relevance.all_measures(_records(spark, data_dir), tables.deliveries(spark, data_dir))
    return relevance.measure_relevance(panel_of_all, tables.read_table(spark, data_dir, "field_codes"), Workspace(spark, name="relevance"))


def model_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    with ForecastJob(spark, data_dir) as job:
        return forecasting.comparison_report(job)


def severity_confusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted classes of every model: which severities are missed or falsely forecast."""
    with ForecastJob(spark, data_dir) as job:
        return forecasting.confusion_report(job)


def out_of_time_report(spark: SparkSession, data_dir: str, cut_date: str = OUT_OF_TIME_CUT) -> DataFrame:
    with ForecastJob(spark, data_dir) as job:
        return forecasting.out_of_time_report(job, cut_date)


def dry_wet_tree_report(spark: SparkSession, data_dir: str) -> DataFrame:
    with ForecastJob(spark, data_dir) as job:
        return forecasting.dry_wet_report(job)


def lead_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the class is forecast one to seven days ahead."""
    with ForecastJob(spark, data_dir) as job:
        return evaluation.lead_time_report(job)


def class_number_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree's forecasts with two to five precipitation classes."""
    with ForecastJob(spark, data_dir) as job:
        return evaluation.class_number_report(job)


def rolling_origin_backtest(spark: SparkSession, data_dir: str, years: int = 5) -> DataFrame:
    """The forecast as it would have run: learn from the past, test on the next years, move on."""
    with ForecastJob(spark, data_dir) as job:
        return evaluation.rolling_origin_backtest(job, years)


def station_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a station's own tree beats the tree shared by all stations."""
    with ForecastJob(spark, data_dir) as job:
        return evaluation.station_model_report(job)


# --- tuning ------------------------------------------------------------------------------------

def _search(job: ForecastJob, kind: str):
    from stationcast.ml import tuning

    axes, ratio = (tuning.TREE_GRID, 0.9) if kind == "decision_tree" else (tuning.FOREST_GRID, 0.85)
    return tuning.grid_search(job.train, default_settings(kind), axes, ratio, job.seed)


def tune_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    with ForecastJob(spark, data_dir) as job:
        result = _search(job, "decision_tree")
        models.save(result.model, job.ws.path("models", "decision_tree_tuned"))
        return job.ws.write(result.candidates, "decision_tree_tuned_candidates")


def tune_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    with ForecastJob(spark, data_dir) as job:
        result = _search(job, "random_forest")
        models.save(result.model, job.ws.path("models", "random_forest_tuned"))
        return job.ws.write(result.candidates, "random_forest_tuned_candidates")


def tuning_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    from stationcast.ml import tuning

    with ForecastJob(spark, data_dir) as job:
        result = _search(job, "decision_tree")
        return job.ws.write(tuning.leaderboard(result.candidates), "decision_tree_tuned_leaderboard")


def best_model_params(spark: SparkSession, data_dir: str) -> DataFrame:
    with ForecastJob(spark, data_dir) as job:
        result = _search(job, "decision_tree")
        return job.ws.write(explain.params_table(job.spark, result.model), "decision_tree_tuned_params")


def tree_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    with ForecastJob(spark, data_dir) as job:
        result = _search(job, "decision_tree")
        path = models.save(result.model, job.ws.path("models", "decision_tree_tuned"))
        return job.ws.write(job.nodes(result.model, path), "decision_tree_tuned_nodes")


def decision_tree_tuning_report(spark: SparkSession, data_dir: str, k: int = 3, supervised: str | None = None) -> DataFrame:
    with ForecastJob(spark, data_dir, supervised=supervised) as job:
        return forecasting.tuning_report(job, "decision_tree", k=k)


def random_forest_tuning_report(spark: SparkSession, data_dir: str, k: int = 3, supervised: str | None = None) -> DataFrame:
    with ForecastJob(spark, data_dir, supervised=supervised) as job:
        return forecasting.tuning_report(job, "random_forest", k=k)


# --- scoring with a saved model ----------------------------------------------------------------

def _saved_tree(job: ForecastJob, path: str | None):
    """The model saved at `path`; without one, a three-class tree fitted and saved in this run."""
    if path is None:
        _, path = job.fit(default_settings("decision_tree"), "decision_tree")
    return models.load(path)


def next_day_forecast(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    with ForecastJob(spark, data_dir) as job:
        model = _saved_tree(job, model_path)
        base = forecasting.latest_complete_day(job.current)
        scored = models.score(model, base, keep=["STN", "Date", "based_on"])
        return job.ws.write(scored.select("STN", "Date", "based_on", "prediction"), "next_day_forecast")


def batch_scoring(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    with ForecastJob(spark, data_dir) as job:
        model = _saved_tree(job, model_path)
        rows = panel.scoring_rows(job.current)
        scored = models.score(model, rows, keep=["STN", "Date"])
        return job.ws.write(scored, "scored")


# --- data quality ------------------------------------------------------------------------------

def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrivals(_records(spark, data_dir), tables.deliveries(spark, data_dir))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.station_coverage(_current(spark, data_dir))


def measure_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.measure_completeness(_current(spark, data_dir))


def station_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly means of every measure per station, flagging years far from the station's others."""
    return quality.station_drift(_current(spark, data_dir))


def unknown_station_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_station_records(_records(spark, data_dir), tables.stations(spark, data_dir))


def station_catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.station_catalog_conflicts(tables.stations(spark, data_dir))


def delivery_period_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.delivery_period_violations(_records(spark, data_dir), tables.deliveries(spark, data_dir))


def duplicate_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_landings(_records(spark, data_dir))


def out_of_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.out_of_order_arrivals(_records(spark, data_dir), tables.deliveries(spark, data_dir))


def approx_rh_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_rh_quantiles(_current(spark, data_dir))


def approx_distinct_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_distinct_station_days(_records(spark, data_dir))


# --- incremental maintenance -------------------------------------------------------------------

def incremental_lagged_refresh(spark: SparkSession, data_dir: str, cutoff: str = AS_OF) -> DataFrame:
    """The supervised table, built from the files issued up to `cutoff` (unknown issue times count as
    earlier) and then brought up to date with the files issued after it, which rewrites the
    partitions of the stations in those files and no others."""
    records, manifest = _records(spark, data_dir), tables.deliveries(spark, data_dir)
    late_files = manifest.where(F.col("issued") > F.lit(cutoff).cast("timestamp_ntz")).select("file_id")
    table = StationDayTable(spark, ForecastJob(spark, data_dir).ws.path("incremental"))
    table.merge(records.join(late_files, "file_id", "left_anti"), manifest)
    table.merge(records.join(late_files, "file_id", "left_semi"), manifest)
    return table.supervised()
