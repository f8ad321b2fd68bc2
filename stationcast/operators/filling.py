"""Fill missing measures from what other stations delivered for the same day.

Only delivered values ever serve as a source, never filled ones. The forecast target is not filled.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.text import station_code
from stationcast.operators.panel import lagged_from_panel
from stationcast.sources.workspace import Workspace
from stationcast.spec import DEFAULT_SPEC

FILLED = tuple(m for m in DEFAULT_SPEC.measures if m != DEFAULT_SPEC.target)
EARTH_KM = 6371.0


def filled_from_day_means(panel: DataFrame) -> DataFrame:
    """The panel with missing measures replaced by their mean over all stations of that day, and
    `n_filled`, how many were. A measure that no station delivered that day stays NULL."""
    means = panel.groupBy("Date").agg(*[F.avg(m).alias(f"_mean_{m}") for m in FILLED])
    gaps = [F.when(F.col(m).isNull() & F.col(f"_mean_{m}").isNotNull(), 1).otherwise(0) for m in FILLED]
    filled = {m: F.coalesce(m, f"_mean_{m}") for m in FILLED}
    return panel.join(means, "Date").withColumn("n_filled", sum(gaps[1:], gaps[0])).withColumns(filled).select(*panel.columns, "n_filled")


def gap_filled_dataset(panel: DataFrame) -> DataFrame:
    """The supervised table of a panel whose gaps were filled from day means; `n_filled` counts the
    lagged measures of a row that were not delivered."""
    counted = replace(DEFAULT_SPEC, measures=(*DEFAULT_SPEC.measures, "n_filled"))
    rows = lagged_from_panel(filled_from_day_means(panel), counted)
    return rows.select(*DEFAULT_SPEC.forecast_columns, F.col(counted.lag_name("n_filled")).alias("n_filled"))


def station_positions(stations: DataFrame) -> DataFrame:
    """(`STN`, `lat`, `lon`) in degrees, one row a station: of differing listings the southernmost, then westernmost."""
    placed = stations.where("lat IS NOT NULL AND lon IS NOT NULL").select(station_code("stn").alias("STN"), F.struct("lat", "lon").alias("at"))
    return placed.where("STN IS NOT NULL").groupBy("STN").agg(F.min("at").alias("at")).select("STN", "at.lat", "at.lon")


def _distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km to three decimals."""
    a, b = F.radians(lat1), F.radians(lat2)
    half = F.pow(F.sin((a - b) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lon1) - F.radians(lon2)) / 2), 2)
    return F.round(2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0)))), 3)


def stations_between(positions: DataFrame, above_km: float, upto_km: float) -> DataFrame:
    """(`STN`, `donor`, `distance_km`) for pairs of stations whose distance is in (above_km, upto_km].

    Stations are sorted into cubes with edges of `upto_km` around the globe's centre. A straight line is
    no longer than the way over ground, so stations in reach lie in the same cube or in one next to it.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    edge = upto_km + 0.001  # distances are rounded
    cubes = positions.select("STN", "lat", "lon", *[F.floor(EARTH_KM * axis / edge).alias(name) for name, axis in zip("xyz", axes)])
    around = cubes.select(F.col("STN").alias("donor"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), "x", "y", "z")
    for name in "xyz":
        around = around.withColumn(name, F.explode(F.array(*[F.col(name) + step for step in (-1, 0, 1)])))
    pairs = cubes.join(around, ["x", "y", "z"]).where("STN != donor")
    pairs = pairs.select("STN", "donor", _distance_km(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2")).alias("distance_km"))
    return pairs.where((F.col("distance_km") <= upto_km) & (F.col("distance_km") > above_km))


def nearest_station_values(panel: DataFrame, stations: DataFrame, space: Workspace, first_km: float = 25.0) -> DataFrame:
    """For each missing measure, the `value` of the nearest station (`donor`) that delivered it that day.

    The search goes outwards in rings, each four times as wide as the last, and within a ring from the nearest
    stations to the farther ones, always with the gaps that are still open. So a gap meets few stations,
    however densely they stand. Ties go to the smaller code. Gaps without a donor, and those of stations
    without a position, have NULLs.
    """
    missing = F.array_compact(F.array(*[F.when(F.col(m).isNull(), F.lit(m)) for m in FILLED]))
    gaps = space.write(panel.select("STN", "Date", F.explode(missing).alias("measure")), "gaps")
    positions = space.write(station_positions(stations), "positions")
    delivered = panel.select(F.col("STN").alias("donor"), "Date", *FILLED)
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in FILLED])
    wanted = F.filter(values, lambda v: v["value"].isNotNull() & F.array_contains("missing", v["measure"]))
    by_distance = Window.partitionBy("STN").orderBy("distance_km", "donor")
    left, found, inner, reach = gaps.join(positions, "STN", "left_semi"), [], -1.0, first_km
    is_open = not left.isEmpty()
    while is_open and inner < EARTH_KM * 3.15:
        pairs = stations_between(positions, inner, reach).withColumn("place", F.row_number().over(by_distance))
        pairs = space.write(pairs, f"pairs-{reach:.0f}")
        most, done = pairs.agg(F.max("place")).first()[0] or 0, 0
        while is_open and done < most:
            upto = 8 * max(done, 1)
            some = pairs.where((F.col("place") > done) & (F.col("place") <= upto)).drop("place")
            days = left.groupBy("STN", "Date").agg(F.collect_list("measure").alias("missing"))
            near = days.join(some, "STN").join(delivered, ["donor", "Date"])
            near = near.select("STN", "Date", "distance_km", "donor", F.explode(wanted).alias("v"))
            best = near.groupBy("STN", "Date", F.col("v.measure").alias("measure")).agg(F.min(F.struct("distance_km", "donor", "v.value")).alias("b"))
            found.append(space.write(best.select("STN", "Date", "measure", "b.value", "b.donor", "b.distance_km"), f"found-{reach:.0f}-{upto}"))
            left = space.write(left.join(found[-1], ["STN", "Date", "measure"], "left_anti"), f"left-{reach:.0f}-{upto}")
            is_open, done = not left.isEmpty(), upto
        inner, reach = reach, 4 * reach
    out = gaps.withColumns({"value": F.lit(None).cast("double"), "donor": F.lit(None).cast("string"), "distance_km": F.lit(None).cast("double")})
    if found:
        filled = found[0]
        for more in found[1:]:
            filled = filled.unionByName(more)
        out = filled.unionByName(out.join(filled, ["STN", "Date", "measure"], "left_anti"))
    return out


def with_values(panel: DataFrame, values: DataFrame) -> DataFrame:
    """The panel with the missing measures that `values` (`STN`, `Date`, `measure`, `value`) knows."""
    known = values.where("value IS NOT NULL").groupBy("STN", "Date").agg(*[
        F.max(F.when(F.col("measure") == m, F.col("value"))).alias(f"_new_{m}") for m in FILLED])
    filled = {m: F.coalesce(m, f"_new_{m}") for m in FILLED}
    return panel.join(known, ["STN", "Date"], "left").withColumns(filled).select(*panel.columns)
