"""From the current station-day panel to the supervised forecast table.

The lag is the previous *row* of the same station ordered by day, so it crosses gaps. All 13 lags
share one window specification, which Spark evaluates with one exchange (hash on the station),
one sort and one window operator. A window partition holds one station's current days, which
the calendar bounds (one row per day), however many times those days were delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.spec import DEFAULT_SPEC, PanelSpec


def station_lag(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add the previous row's day and measures per entity as Lag<col> columns; NULL on the first row.

    `keep` names further columns of the panel to keep.
    """
    w = Window.partitionBy(spec.entity).orderBy(spec.time)
    lags = [F.lag(c, 1).over(w).alias(spec.lag_name(c)) for c in (spec.time, *spec.measures)]
    return panel.select(*spec.panel_columns, *keep, *lags)


def drop_incomplete(lagged: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Keep rows with every current and lagged value present. Runs after the lag, so one missing
    value removes its own row and the next row of its entity."""
    return lagged.dropna(how="any", subset=[*spec.panel_columns, *spec.lagged_columns])


def forecast_projection(complete: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Keys, lagged day, lagged measures and today's target, in that order."""
    return complete.select(*spec.forecast_columns)


def lagged_from_panel(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Supervised table from a current panel: lag, then drop incomplete rows, then project."""
    return forecast_projection(drop_incomplete(station_lag(panel, spec), spec), spec)


def with_trailing_means(panel: DataFrame, spans: tuple[int, ...] = (3, 7), spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The supervised table with the mean of each measure over the calendar days up to the lagged day.

    `LagMean3<m>` covers three days, the lagged day included. Days without a value are left out, and
    rows too incomplete for the supervised table still count. All windows share one shuffle and sort.
    """
    days = Window.partitionBy(spec.entity).orderBy(F.unix_date(spec.time))
    means = {f"Mean{n}{m}": F.avg(m).over(days.rangeBetween(1 - n, 0)) for n in spans for m in spec.measures}
    so_far = panel.select(*spec.panel_columns, *[mean.alias(name) for name, mean in means.items()])
    lags = [F.lag(c).over(days).alias(spec.lag_name(c)) for c in (spec.time, *spec.measures, *means)]
    complete = drop_incomplete(so_far.select(*spec.panel_columns, *lags), spec)
    return complete.select(*spec.forecast_columns, *[spec.lag_name(name) for name in means])


def preview(supervised: DataFrame, n: int = 10, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The first `n` supervised rows by entity (as text) then time; a top-k, not a full sort."""
    return supervised.orderBy(F.col(spec.entity).cast("string"), spec.time).limit(n)


def lag_gap_report(supervised: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Supervised rows whose lagged day is not the day before: the lag crossed a gap."""
    gap = F.datediff(F.col(spec.time), F.col(spec.lag_time))
    return supervised.select(
        spec.entity, spec.time, spec.lag_time, gap.cast("int").alias("gap_days")
    ).where(F.col("gap_days") != 1)


def scoring_rows(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Lagged panel rows whose lagged day and lagged measures are all present, whatever today's
    target is: every day a model can score, including days not yet observed."""
    lagged = station_lag(panel, spec)
    return lagged.dropna(how="any", subset=list(spec.lagged_columns)).select(
        *spec.forecast_columns
    )
