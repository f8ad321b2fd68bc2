"""From delivered text to a typed daily panel: projection, lenient typing, masking and validation.

All steps are narrow projections and filters over the record table, so they pipeline into one
whole-stage-codegen span right after the Parquet scan, which reads only the columns they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.text import (
    is_malformed,
    nonnegative,
    parse_day,
    parse_number,
    station_code,
)
from stationcast.spec import DAILY_COLUMNS, FIELD_CODES, LINEAGE, MEASURES


def daily_projection(records: DataFrame) -> DataFrame:
    """Keep lineage and the 14 daily text fields (station, day, 11 measures, precipitation)."""
    return records.select(*LINEAGE, *DAILY_COLUMNS)


def typed_columns(records: DataFrame) -> list:
    """Typed daily columns: trimmed station, parsed day, 12 measures as doubles (NULL if unreadable)."""
    return [
        F.col("file_id"),
        F.col("line_no"),
        station_code("STN").alias("STN"),
        parse_day("Date").alias("Date"),
        *[parse_number(m).alias(m) for m in MEASURES],
    ]


def lenient_cast(records: DataFrame) -> DataFrame:
    """Type the daily columns and drop rows whose station or day cannot be read.

    A malformed measure becomes NULL and never drops its row; negative values are kept.
    """
    typed = records.select(*typed_columns(records))
    return typed.where(F.col("STN").isNotNull() & F.col("Date").isNotNull())


def mask_negative(typed: DataFrame, target: str = "RH") -> DataFrame:
    """Mark a negative target as missing (the -1 trace code and any other negative reading).

    Only the target is masked; negative temperatures and other codes are real values.
    """
    return typed.withColumn(target, nonnegative(target))


def daily_panel_records(records: DataFrame) -> DataFrame:
    """Typed, masked records of every delivered line with a readable key, repeats kept."""
    return mask_negative(lenient_cast(records))


# Rejection reasons, in the order they are tested.
REASONS = ("bad_station", "bad_date", "short_record", "malformed_value", "unknown_station")


def rejection_reason(known_station: F.Column) -> F.Column:
    """The first reason that applies to a record, or NULL when the record is accepted.

    `known_station` is a boolean column telling whether the trimmed code is catalogued.
    """
    malformed = F.lit(False)
    for m in MEASURES:
        malformed = malformed | is_malformed(m)
    return (
        F.when(station_code("STN").isNull(), F.lit("bad_station"))
        .when(parse_day("Date").isNull(), F.lit("bad_date"))
        .when(F.col(FIELD_CODES[-1]).isNull(), F.lit("short_record"))
        .when(malformed, F.lit("malformed_value"))
        .when(~known_station, F.lit("unknown_station"))
    )


def catalogued_codes(stations: DataFrame) -> DataFrame:
    """Distinct trimmed station codes of the catalogue, one row each."""
    return (
        stations.select(station_code("stn").alias("_code"))
        .where(F.col("_code").isNotNull())
        .distinct()
    )


def with_station_check(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Records with `_known`, telling whether the trimmed station code is in the catalogue.

    The catalogue side is one row per code; Spark broadcasts it when its measured size is under
    the broadcast threshold and otherwise shuffles both sides (AQE splits a skewed station).
    """
    codes = catalogued_codes(stations).withColumn("_known", F.lit(True))
    keyed = records.withColumn("_code", station_code("STN"))
    joined = keyed.join(codes, on="_code", how="left")
    return joined.withColumn("_known", F.coalesce(F.col("_known"), F.lit(False))).drop("_code")


def checked_records(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Every record, typed and masked, with the first `reason` to reject it; NULL if it is accepted."""
    checked = with_station_check(records, stations)
    return mask_negative(checked.select(*typed_columns(checked), rejection_reason(F.col("_known")).alias("reason")))


def record_quarantine(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Rejected records with the first reason that applies; accepted records produce nothing."""
    return checked_records(records, stations).where(F.col("reason").isNotNull()).select("file_id", "line_no", "reason")


def record_width() -> F.Column:
    """Position (1 .. 41) of a record's last non-NULL field; 0 when every field is NULL."""
    width = F.lit(0)
    for pos, name in enumerate(FIELD_CODES, start=1):
        width = F.when(F.col(name).isNotNull(), F.lit(pos)).otherwise(width)
    return width


def positional_schema(records: DataFrame) -> DataFrame:
    """Per file: record count, short records, the width of its first record, and whether that
    first record has the full 41-field layout (the first record fixes the layout of a file)."""
    full = len(FIELD_CODES)
    w = records.select("file_id", "line_no", record_width().alias("width"))
    return w.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("width") < full, True)).alias("n_short"),
        F.min_by("width", "line_no").cast("int").alias("first_width"),
    ).withColumn("ok", F.col("first_width") == full)


def bad_key_records(records: DataFrame) -> DataFrame:
    """Records whose station or day cannot be read, with the first such reason."""
    reason = F.when(station_code("STN").isNull(), F.lit("bad_station")).when(
        parse_day("Date").isNull(), F.lit("bad_date")
    )
    return records.select("file_id", "line_no", reason.alias("reason")).where(F.col("reason").isNotNull())
