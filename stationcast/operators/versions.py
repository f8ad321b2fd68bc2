"""Which delivered version of a station-day counts.

Versions of one (station, day) are ordered by their file's issue time (unknown issue time first),
then file id, then line number; the last one is current. The current version is found with a
`max_by` on that order, which Spark aggregates partially on the map side: a station-day
delivered millions of times reaches the shuffle as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.operators.cleaning import daily_panel_records, lenient_cast
from stationcast.spec import MEASURES

VERSION_ORDER = ("_has_issued", "issued", "file_id", "line_no")


def with_issue_time(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Attach each record's file issue time and the sort fields of the version order.

    A file without an issue time, or missing from the manifest, counts as issued before all others.
    The manifest holds one row per file; Spark broadcasts it when its measured size allows.
    """
    manifest = deliveries.select("file_id", "issued")
    joined = records.join(manifest, on="file_id", how="left")
    return joined.withColumn("_has_issued", F.col("issued").isNotNull())


def issued_up_to(records_with_issue: DataFrame, as_of) -> DataFrame:
    """Keep records of files issued at or before `as_of` (unknown issue times always count).

    Issue times are wall-clock times, so `as_of` is read as text: no session time zone applies.
    """
    return records_with_issue.where(
        ~F.col("_has_issued") | (F.col("issued") <= F.lit(str(as_of)).cast("timestamp_ntz"))
    )


def current_versions(typed_with_issue: DataFrame, measures=MEASURES) -> DataFrame:
    """One row per (STN, Date): the values and lineage of the latest version, taken whole.

    `max_by` keeps, per key, the payload of the row with the greatest version order; rows tied
    on the whole order are copies of one line, so which of them wins does not matter.
    """
    payload = F.struct(*[F.col(m) for m in measures], F.col("file_id"), F.col("line_no"))
    order = F.struct(*[F.col(c) for c in VERSION_ORDER])
    agg = typed_with_issue.groupBy("STN", "Date").agg(F.max_by(payload, order).alias("_v"))
    return agg.select(
        "STN",
        "Date",
        *[F.col(f"_v.{m}").alias(m) for m in measures],
        F.col("_v.file_id").alias("file_id"),
        F.col("_v.line_no").alias("line_no"),
    )


def station_day_upsert(records: DataFrame, deliveries: DataFrame, as_of=None) -> DataFrame:
    """The current station-day panel: typed and masked records, latest delivered version per day.

    With `as_of`, only files issued up to that time count: the panel as it was then known.
    """
    typed = with_issue_time(daily_panel_records(records), deliveries)
    if as_of is not None:
        typed = issued_up_to(typed, as_of)
    return current_versions(typed)


def distinct_versions(records: DataFrame, deliveries: DataFrame | None = None, with_measures: bool = True) -> DataFrame:
    """Well-keyed typed records with identical landed copies collapsed to one row each.

    Rows equal in (file_id, line_no) are copies of one line, identical in every column, so a
    hash `distinct` over the typed columns leaves one row per line. Without `with_measures` only
    the key and lineage are kept (and the measures are never parsed), for jobs about versions
    rather than values.
    """
    typed = lenient_cast(records)
    if not with_measures:
        typed = typed.select("file_id", "line_no", "STN", "Date")
    dedup = typed.distinct()
    if deliveries is not None:
        dedup = with_issue_time(dedup, deliveries)
    return dedup


# Issue day of a version, the order-preserving sub-key that splits a busy key's versions; files
# without an issue time sort first, so they share the earliest possible day.
UNKNOWN_ISSUE_DAY = "0001-01-01"


def issue_day() -> F.Column:
    return F.coalesce(F.to_date(F.col("issued")), F.lit(UNKNOWN_ISSUE_DAY).cast("date"))


def ordered_versions(versions: DataFrame) -> DataFrame:
    """Each distinct version with its place in its station-day's version order: `version_no`,
    the lineage of the previous version (`prev_file_id`, `prev_line_no`), the next version's
    issue time (`next_issued`) and whether it is the last one (`is_last`).

    A station-day re-delivered in every update file can have versions without bound, so they are
    not ordered in one window per station-day: they are ordered within (station-day, issue day),
    and a second window over one row per issue day (which the calendar bounds) supplies each
    slice's offset, the previous slice's last version and the next slice's first issue time.
    """
    v = versions.select("STN", "Date", *VERSION_ORDER).withColumn("_sub", issue_day())
    order = [F.col(c).asc() for c in VERSION_ORDER]
    within = Window.partitionBy("STN", "Date", "_sub").orderBy(*order)
    local = v.select(
        "STN", "Date", "_sub", *VERSION_ORDER,
        F.row_number().over(within).alias("_pos"),
        F.lag("file_id", 1).over(within).alias("_prev_file"),
        F.lag("line_no", 1).over(within).alias("_prev_line"),
        F.lead("issued", 1).over(within).alias("_next"),
        F.lead(F.lit(1), 1).over(within).isNull().alias("_last_in_sub"),
    )
    # Grouped by the window's own key, so the shuffle is the window's, reused at run time.
    slices = local.groupBy("STN", "Date", "_sub").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("issued").alias("_first"),
        F.max_by(F.struct("file_id", "line_no"), F.struct(*[F.col(c) for c in VERSION_ORDER])).alias("_last"),
    )
    across = Window.partitionBy("STN", "Date").orderBy("_sub")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        "STN", "Date", "_sub",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.lead("_first", 1).over(across).alias("_next_first"),
        F.lag("_last", 1).over(across).alias("_prev_last"),
        F.lead(F.lit(1), 1).over(across).isNull().alias("_last_sub"),
    )
    joined = local.join(offsets, ["STN", "Date", "_sub"])
    first_in_sub = F.col("_pos") == 1
    return joined.select(
        "STN", "Date", "file_id", "line_no", "issued",
        (F.col("_offset") + F.col("_pos")).cast("int").alias("version_no"),
        F.when(first_in_sub, F.col("_prev_last.file_id")).otherwise(F.col("_prev_file")).alias("prev_file_id"),
        F.when(first_in_sub, F.col("_prev_last.line_no")).otherwise(F.col("_prev_line")).alias("prev_line_no"),
        F.when(F.col("_last_in_sub"), F.col("_next_first")).otherwise(F.col("_next")).alias("next_issued"),
        (F.col("_last_in_sub") & F.col("_last_sub")).alias("is_last"),
    )


def station_day_versions(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Version history of each station-day over delivered records (see `version_history`)."""
    return version_history(distinct_versions(records, deliveries, with_measures=False))


def version_history(versions: DataFrame) -> DataFrame:
    """Version history of each station-day: number, lineage, validity interval, current flag.

    A version becomes current at its file's issue time and stops being current when the next
    version's file is issued.
    """
    return ordered_versions(versions).select(
        "STN",
        "Date",
        "version_no",
        "file_id",
        "line_no",
        F.col("issued").cast("timestamp").alias("valid_from"),
        F.col("next_issued").cast("timestamp").alias("valid_to"),
        F.col("is_last").alias("is_current"),
    )


def correction_impact(records: DataFrame, deliveries: DataFrame, kind: str = "correction") -> DataFrame:
    """Per delivered file of the given kind: the station-days it delivered, how many were new
    (no earlier version), how many changed at least one typed measure against the version that
    was current just before, and how many measure values changed in all. Values compare as typed
    numbers, NULL equal to NULL.

    Only the file's own versions look up their predecessors, by lineage (a unique key). New
    station-days have none; their own line number stands in, which spreads them over the tasks.
    """
    v = distinct_versions(records, deliveries)
    o = ordered_versions(v)
    files = deliveries.where(F.col("kind") == kind).select("file_id")
    mine = o.join(files, "file_id", "left_semi").select("STN", "Date", "file_id", "line_no", "prev_file_id", F.coalesce("prev_line_no", "line_no").alias("prev_line_no"))
    values = v.select("file_id", "line_no", *MEASURES)
    prev_values = values.select(
        F.col("file_id").alias("prev_file_id"), F.col("line_no").alias("prev_line_no"),
        *[F.col(m).alias(f"_prev_{m}") for m in MEASURES],
    )
    both = mine.join(values, ["file_id", "line_no"]).join(prev_values, ["prev_file_id", "prev_line_no"], "left")
    changed = sum(
        F.when(~F.col(m).eqNullSafe(F.col(f"_prev_{m}")), 1).otherwise(0) for m in MEASURES
    )
    is_new = F.col("prev_file_id").isNull()
    per_version = both.select("file_id", is_new.alias("_new"), F.when(is_new, 0).otherwise(changed).alias("_changed"))
    return per_version.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_station_days"),
        F.count(F.when(F.col("_new"), True)).alias("n_new"),
        F.count(F.when(F.col("_changed") > 0, True)).alias("n_changed"),
        F.sum("_changed").cast("long").alias("n_values_changed"),
    )


def duplicate_station_days(records: DataFrame) -> DataFrame:
    """Station-days delivered in two or more versions and whether their typed measures differ.

    Three partial aggregations, none of which gathers a key's versions in one place: copies
    collapse per (file_id, line_no); per (station-day, file) and then per station-day only counts
    and per-measure min, max and non-NULL counts travel. Versions agree on a measure when it is
    NULL in all of them, or present in all with min equal to max.
    """
    v = distinct_versions(records)
    per_file = v.groupBy("STN", "Date", "file_id").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.min(m).alias(f"_min_{m}") for m in MEASURES],
        *[F.max(m).alias(f"_max_{m}") for m in MEASURES],
        *[F.count(m).alias(f"_cnt_{m}") for m in MEASURES],
    )
    per_day = per_file.groupBy("STN", "Date").agg(
        F.sum("_n").alias("n_versions"),
        F.count(F.lit(1)).alias("n_files"),
        *[F.min(f"_min_{m}").alias(f"_min_{m}") for m in MEASURES],
        *[F.max(f"_max_{m}").alias(f"_max_{m}") for m in MEASURES],
        *[F.sum(f"_cnt_{m}").alias(f"_cnt_{m}") for m in MEASURES],
    ).where(F.col("n_versions") >= 2)
    differ = F.lit(False)
    for m in MEASURES:
        mixed_null = (F.col(f"_cnt_{m}") > 0) & (F.col(f"_cnt_{m}") < F.col("n_versions"))
        unequal = F.coalesce(F.col(f"_min_{m}") != F.col(f"_max_{m}"), F.lit(False))
        differ = differ | mixed_null | unequal
    return per_day.select(
        "STN",
        "Date",
        F.col("n_versions").cast("long"),
        F.col("n_files").cast("long"),
        differ.alias("differ"),
    )
