"""End-to-end forecasting jobs: build the supervised table once, split it, fit, score, report.

A `ForecastJob` holds what one run shares: the source tables, the written current station-day
table and supervised table (lineage cuts: later steps read them back instead of re-resolving
versions), the cached split, and the run folder where models and side tables are written. Reports return metrics as written tables, so releasing the cache at the end
never forces a recomputation of what was returned.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.ml import explain, models, tuning
from stationcast.ml.models import ModelSettings, default_settings
from stationcast.operators import labels, metrics, panel, split
from stationcast.operators.versions import station_day_upsert
from stationcast.sources import tables
from stationcast.sources.workspace import Workspace
from stationcast.spec import DEFAULT_SPEC, PanelSpec


class ForecastJob:
    """Shared state of one forecasting run over a folder of delivered tables."""

    def __init__(self, spark: SparkSession, data_dir: str, workspace: Workspace | None = None,
                 seed: int = 42, weights: tuple[float, float] = (0.7, 0.3), spec: PanelSpec = DEFAULT_SPEC,
                 supervised: str | None = None):
        """`supervised` names a supervised table written earlier; without it the run builds its own."""
        self.spark = spark
        self.data_dir = data_dir
        self.ws = workspace or Workspace(spark, name="forecast")
        self.seed = seed
        self.weights = weights
        self.spec = spec
        self._cached: list[DataFrame] = []
        # Jobs may fit several models from threads; the shared tables are built once.
        self._lock = threading.RLock()
        self._current: DataFrame | None = None
        self._supervised: DataFrame | None = spark.read.parquet(supervised) if supervised else None
        self._split: DataFrame | None = None
        self._training_layout: DataFrame | None = None

    # --- sources -----------------------------------------------------------------------------
    @cached_property
    def records(self) -> DataFrame:
        return tables.day_records(self.spark, self.data_dir)

    @cached_property
    def deliveries(self) -> DataFrame:
        return tables.deliveries(self.spark, self.data_dir)

    @cached_property
    def stations(self) -> DataFrame:
        return tables.stations(self.spark, self.data_dir)

    # --- tables ------------------------------------------------------------------------------
    def panel(self, as_of=None) -> DataFrame:
        """Current station-day panel (latest delivered version of every day)."""
        return station_day_upsert(self.records, self.deliveries, as_of)

    @property
    def current(self) -> DataFrame:
        """The current station-day table (one row per station and day, the latest delivered
        version), written once per run; the supervised table and scoring jobs read it."""
        with self._lock:
            if self._current is None:
                self._current = self.ws.write(self.panel(), "current_station_days")
            return self._current

    @property
    def supervised(self) -> DataFrame:
        """The supervised table, written once per run and read back by every later step."""
        with self._lock:
            if self._supervised is None:
                self._supervised = self.ws.write(panel.lagged_from_panel(self.current, self.spec), "supervised")
            return self._supervised

    @property
    def split(self) -> DataFrame:
        """Supervised rows tagged train/test by key hash; cached for the run."""
        with self._lock:
            if self._split is None:
                df = split.train_test_split(self.supervised, self.weights, self.seed, self.spec)
                self._split = self.keep(df)
            return self._split

    @property
    def train(self) -> DataFrame:
        return self.split.where(F.col("split") == "train")

    @property
    def training_layout(self) -> DataFrame:
        """Training rows as the learners need them, shuffled and cached once for all models of the run."""
        with self._lock:
            if self._training_layout is None:
                self._training_layout = self.keep(models.stable_layout(self.train, None, self.spec))
            return self._training_layout

    def keep(self, df: DataFrame) -> DataFrame:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._cached.append(df)
        return df

    def release(self) -> None:
        """Drop everything this run cached; written tables stay."""
        for df in self._cached:
            df.unpersist()
        self._cached.clear()

    def __enter__(self) -> "ForecastJob":
        return self

    def __exit__(self, *exc) -> None:
        self.release()

    # --- models ------------------------------------------------------------------------------
    def fit(self, s: ModelSettings, name: str, train: DataFrame | None = None):
        """Fit and save a forecaster; returns (model, saved path)."""
        models.check_settings(s)  # before any table is built
        if train is None:
            model = models.fit_laid_out(self.training_layout, s, self.spec)
        else:
            model = models.fit_forecaster(train, s, self.spec)
        path = models.save(model, self.ws.path("models", name))
        return model, path

    def nodes(self, model, path: str) -> DataFrame:
        return explain.node_table(self.spark, model, path)

    def importance(self, model, path: str, name: str) -> DataFrame:
        imp = explain.feature_importance(self.nodes(model, path), models.feature_names(model))
        return self.ws.write(imp, f"{name}_importance")


def persistence_scored(supervised: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Dry/wet label of today and the persistence forecast (tomorrow is as wet as today)."""
    return supervised.select(
        "*",
        labels.threshold_label(supervised, spec.target).alias(spec.label),
        labels.threshold_label(supervised, spec.lag_name(spec.target)).alias("prediction"),
    )


def model_report(job: ForecastJob, s: ModelSettings, name: str) -> DataFrame:
    """Fit on training rows, score both sides, evaluate each side once (one aggregation), and
    write the metrics and the feature importance table."""
    model, path = job.fit(s, name)
    scored = models.score(model, job.split, job.spec)
    report = metrics.metrics_report(scored, name)
    job.importance(model, path, name)
    return job.ws.write(report, f"{name}_metrics")


def compared_forecasts(job: ForecastJob) -> DataFrame:
    """(`model`, `split`, label, `prediction`) of every row by tree, forest and boosted trees fitted on
    one split, plus persistence through the tree's labeller."""
    # The three fits are independent: submit them together so their jobs share the cluster.
    with ThreadPoolExecutor(max_workers=len(models.KINDS)) as pool:
        fitted = list(pool.map(lambda kind: job.fit(default_settings(kind), kind)[0], models.KINDS))
    scored = [models.score(m, job.split, job.spec).withColumn("model", F.lit(kind))
              for kind, m in zip(models.KINDS, fitted)]
    cuts = models.learned_cuts(fitted[models.KINDS.index("decision_tree")])
    persist = job.split.select(
        "split",
        labels.label_by_cuts(F.col(job.spec.target), cuts).alias(job.spec.label),
        labels.label_by_cuts(F.col(job.spec.lag_name(job.spec.target)), cuts).alias("prediction"),
    ).withColumn("model", F.lit("persistence"))
    cols = ["model", "split", job.spec.label, "prediction"]
    union = scored[0].select(*cols)
    for df in scored[1:] + [persist]:
        union = union.unionByName(df.select(*cols))
    return union


def comparison_report(job: ForecastJob) -> DataFrame:
    """Metrics of all models, evaluated together in one aggregation grouped by model and split."""
    m = metrics.metrics_by_group(compared_forecasts(job), job.spec.label, "prediction", ["model", "split"])
    return job.ws.write(m.select("model", "split", *metrics.METRIC_COLUMNS), "comparison_metrics")


def confusion_report(job: ForecastJob) -> DataFrame:
    """How many rows of each actual class every model puts in each class."""
    counts = compared_forecasts(job).groupBy("model", "split", job.spec.label, "prediction").agg(F.count("*").alias("n"))
    return job.ws.write(counts, "severity_confusion")


def tuning_report(job: ForecastJob, kind: str, parallelism: int = 8, k: int = 3) -> DataFrame:
    """Grid search on training rows only; write the leaderboard, the winner's importances,
    parameters and node table; save the winner; return its train and test metrics."""
    if kind == "decision_tree":
        axes, ratio = tuning.TREE_GRID, 0.9
    else:
        axes, ratio = tuning.FOREST_GRID, 0.85
    name = f"{kind}_tuned"
    result = tuning.grid_search(job.train, default_settings(kind, k=k), axes, ratio, job.seed, parallelism, job.spec)
    path = models.save(result.model, job.ws.path("models", name))
    scored = models.score(result.model, job.split, job.spec)
    side_tables = [
        lambda: job.ws.write(result.candidates, f"{name}_candidates"),
        lambda: job.ws.write(tuning.leaderboard(result.candidates), f"{name}_leaderboard"),
        lambda: job.importance(result.model, path, name),
        lambda: job.ws.write(explain.params_table(job.spark, result.model), f"{name}_params"),
        lambda: job.ws.write(job.nodes(result.model, path), f"{name}_nodes"),
        lambda: job.ws.write(metrics.metrics_report(scored, name), f"{name}_metrics"),
    ]
    # The tables all read the saved winner and the cached split: write them together.
    with ThreadPoolExecutor(max_workers=len(side_tables)) as pool:
        written = list(pool.map(lambda write: write(), side_tables))
    return written[-1]


def out_of_time_report(job: ForecastJob, cut_date: str) -> DataFrame:
    """Train on days before `cut_date`, test on the days from it on."""
    rows = job.keep(split.time_split(job.supervised, cut_date, job.spec))
    model, path = job.fit(default_settings("decision_tree"), "decision_tree_out_of_time",
                          train=rows.where(F.col("split") == "train"))
    scored = models.score(model, rows, job.spec)
    report = metrics.metrics_report(scored, "decision_tree")
    return job.ws.write(report, "out_of_time_metrics")


def dry_wet_report(job: ForecastJob) -> DataFrame:
    """The decision tree on the fixed dry/wet label instead of learned quantile classes."""
    s = default_settings("decision_tree", label_rule="threshold")
    model, path = job.fit(s, "decision_tree_dry_wet")
    scored = models.score(model, job.split, job.spec)
    job.importance(model, path, "decision_tree_dry_wet")
    return job.ws.write(metrics.metrics_report(scored, "decision_tree_dry_wet"), "dry_wet_metrics")


def latest_complete_day(current: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per entity, its latest day with every measure present, with those measures as the lags of
    the day after. A partial `max_by` aggregation: one row per entity leaves each task."""
    complete = current.dropna(how="any", subset=list(spec.measures))
    latest = complete.groupBy(spec.entity).agg(
        F.max_by(F.struct(*[F.col(m) for m in spec.measures]), F.col(spec.time)).alias("_m"),
        F.max(spec.time).alias("based_on"),
    )
    return latest.select(
        spec.entity,
        F.date_add("based_on", 1).alias(spec.time),
        "based_on",
        F.col("based_on").alias(spec.lag_time),
        *[F.col(f"_m.{m}").alias(spec.lag_name(m)) for m in spec.measures],
    )
