"""Reports that compare forecasts between lead times, class numbers, periods and stations."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.ml import models
from stationcast.ml.models import ModelSettings, default_settings
from stationcast.ml.station_trees import predict_by_own_trees
from stationcast.operators import labels, metrics
from stationcast.operators.split import train_test_split
from stationcast.plans.forecasting import ForecastJob
from stationcast.spec import DEFAULT_SPEC, PanelSpec


def tree_forecasts(train: DataFrame, rows: DataFrame, s: ModelSettings, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """`rows` with the `prediction` of a tree learned on `train`; both are labelled.

    If the training rows have fewer than two labels, no tree is fitted and predictions are NULL.
    """
    if train.select(spec.label).distinct().limit(2).count() < 2:
        return rows.withColumn("prediction", F.lit(None).cast("double"))
    packer = models.feature_packer(spec)
    fitted = models.classifier(s, spec).fit(packer.transform(train))
    return fitted.transform(packer.transform(rows)).select(*rows.columns, "prediction")


def _together(function: Callable[..., DataFrame], values: Sequence, threads: int = 4) -> DataFrame:
    """The union of a function's results; the fits behind them run side by side."""
    with ThreadPoolExecutor(max_workers=threads) as pool:
        return reduce(DataFrame.unionByName, list(pool.map(function, values)))


def _with_metrics(scored: DataFrame, keys: list[str], *more) -> DataFrame:
    """Per group the given aggregates and all metrics, which are NULL if nothing was predicted."""
    counted = scored.groupBy(*keys).agg(*more)
    return counted.join(metrics.metrics_by_group(scored.where("prediction IS NOT NULL"), group=keys), keys, "left")


def days_with_leads(panel: DataFrame, leads: Sequence[int], spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Days with a known target and, as `lead_<h>`, the measures of exactly `h` days earlier if all are present.

    All leads come from one shuffle and sort: each is a window frame of a single calendar day.
    """
    complete = reduce(lambda a, b: a & b, [F.col(m).isNotNull() for m in spec.measures])
    day = F.struct(F.col(spec.time).alias(spec.lag_time), *[F.col(m).alias(spec.lag_name(m)) for m in spec.measures])
    by_day = Window.partitionBy(spec.entity).orderBy(F.unix_date(spec.time))
    earlier = [F.first(F.when(complete, day)).over(by_day.rangeBetween(-h, -h)).alias(f"lead_{h}") for h in leads]
    return panel.select(spec.time, spec.entity, spec.target, *earlier).where(F.col(spec.target).isNotNull())


def examples_of_lead(days: DataFrame, lead: int, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The examples of one lead: `lead_days` and the columns of the supervised table."""
    return days.where(F.col(f"lead_{lead}").isNotNull()).select(
        F.lit(lead).alias("lead_days"), spec.time, spec.entity, f"lead_{lead}.*", spec.target)


def lead_time_examples(panel: DataFrame, leads: Sequence[int], spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The examples of all leads, one below the other."""
    days = days_with_leads(panel, leads, spec)
    return reduce(DataFrame.unionByName, [examples_of_lead(days, lead, spec) for lead in leads])


def lead_time_report(job: ForecastJob, leads: Sequence[int] = range(1, 8)) -> DataFrame:
    """Metrics of the three-class tree for each lead time, each learned on its own training examples."""
    s = default_settings("decision_tree")
    # One row a day with a column for each lead: written as it comes, without sorting the examples by lead.
    days = job.ws.write(days_with_leads(job.current, leads), "lead_time_days")
    counts = days.agg(*[F.count(f"lead_{h}") for h in leads]).first()
    present = [h for h, n in zip(leads, counts) if n]

    def examples(lead: int) -> DataFrame:
        return train_test_split(examples_of_lead(days, lead), job.weights, job.seed)

    if not present:
        return _with_metrics(examples(leads[0]).selectExpr("lead_days", "split", "RH AS WetDry", "RH AS prediction"),
                             ["lead_days", "split"], F.count("*").alias("n_rows"))

    def forecast(lead: int) -> DataFrame:
        rows = examples(lead)
        train = job.keep(models.stable_layout(rows.where("split = 'train'"), None))
        labeller = models.labeller(s)
        labeller = labeller.fit(train)
        scored = tree_forecasts(labeller.transform(train), labeller.transform(rows), s)
        return scored.select("lead_days", "split", "WetDry", "prediction")

    scored = _together(forecast, sorted(present))
    return job.ws.write(_with_metrics(scored, ["lead_days", "split"], F.count("*").alias("n_rows")), "lead_time_metrics")


def class_number_report(job: ForecastJob, class_numbers: Sequence[int] = (2, 3, 4, 5)) -> DataFrame:
    """Metrics of the tree for different numbers of classes, beside the share of the largest class."""

    def forecast(k: int) -> DataFrame:
        s = default_settings("decision_tree", k=k)
        labeller = models.labeller(s).fit(job.training_layout)
        scored = tree_forecasts(labeller.transform(job.training_layout), labeller.transform(job.split), s)
        return scored.select(F.lit(k).alias("k"), "split", "WetDry", "prediction")

    scored = job.ws.write(_together(forecast, class_numbers), "class_number_forecasts")
    sizes = scored.groupBy("k", "split", "WetDry").count().groupBy("k", "split").agg(
        F.count("*").cast("int").alias("n_classes"), (F.max("count") / F.sum("count")).alias("majority_share"))
    measured = metrics.metrics_by_group(scored.where("prediction IS NOT NULL"), group=["k", "split"])
    return job.ws.write(sizes.join(measured, ["k", "split"], "left"), "class_number_metrics")


def rolling_origin_backtest(job: ForecastJob, years: int = 5) -> DataFrame:
    """Metrics of trees that learn from all days before a period and are tested on it, period by period.

    The rows are laid out and cached once; every period's training rows are a filter on them.
    """
    s = default_settings("decision_tree")
    start = F.make_date((F.floor(F.year("Date") / years) * years).cast("int"), F.lit(1), F.lit(1))
    rows = job.keep(models.stable_layout(job.supervised.withColumn("period", start), None))
    periods = [r[0] for r in rows.select("period").distinct().orderBy("period").collect()]
    if len(periods) < 2:
        none = rows.limit(0).selectExpr("period AS test_from", "STN AS split", "RH AS WetDry", "RH AS prediction", "true AS held")
        return _with_metrics(none, ["test_from", "split"], F.count("*").alias("n_rows"), F.avg(F.col("held").cast("int")).alias("persistence_accuracy"))

    def forecast(first_day) -> DataFrame:
        known = rows.where(F.col("Date") < F.lit(first_day))
        cuts = labels.collect_cuts(labels.exact_cuts(known, s.k))
        fold = rows.where(F.col("period") <= F.lit(first_day)).select(
            "*", F.when(F.col("Date") < F.lit(first_day), "train").otherwise("test").alias("split"),
            labels.label_by_cuts(F.col("RH"), cuts).alias("WetDry"), labels.label_by_cuts(F.col("LagRH"), cuts).alias("before"))
        scored = tree_forecasts(fold.where("split = 'train'"), fold, s)
        return scored.select(F.lit(first_day).alias("test_from"), "split", "WetDry", "prediction", (F.col("before") == F.col("WetDry")).alias("held"))

    scored = _together(forecast, periods[1:])
    persistence = F.avg(F.col("held").cast("int")).alias("persistence_accuracy")
    return job.ws.write(_with_metrics(scored, ["test_from", "split"], F.count("*").alias("n_rows"), persistence), "backtest_metrics")


def station_model_report(job: ForecastJob) -> DataFrame:
    """Per station: training and test rows, and the test accuracy of the shared tree and of its own."""
    s = default_settings("decision_tree")
    shared, _ = job.fit(s, "decision_tree")
    right = F.avg((F.col("prediction") == F.col("WetDry")).cast("int"))
    sizes = job.split.groupBy("STN").agg(*[F.count(F.when(F.col("split") == side, 1)).alias(f"n_{side}") for side in ("train", "test")])
    by_shared = models.score(shared, job.split).where("split = 'test'").groupBy("STN").agg(right.alias("accuracy_shared"))
    own = predict_by_own_trees(models.label_stage(shared).transform(job.split), s, job.ws)
    by_own = own.where("split = 'test'").groupBy("STN").agg(right.alias("accuracy_own"))
    return job.ws.write(sizes.join(by_shared, "STN", "left").join(by_own, "STN", "left"), "station_models")
