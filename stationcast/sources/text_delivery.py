"""Station text files as the record and delivery tables that every job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationcast.sources.tables import DELIVERY_SCHEMA, record_columns
from stationcast.sources.workspace import Workspace
from stationcast.spec import FIELD_CODES


def land_station_files(spark: SparkSession, paths: str | list[str], space: Workspace | None = None,
                       manifest: DataFrame | None = None) -> str:
    """Write text files as `day_records` and `deliveries` tables; returns their folder.

    Files are comma-separated with 41 fields and no header; lines that start with '#' are comments.
    `line_no` is the line's place in its file, comments and empty lines included. A file whose first
    record has another number of fields is refused with a ValueError.

    `manifest` is a `deliveries` table that gives files their ids, issue times and periods by `file_name`.
    Files that it does not list are numbered by name, below the ids of the others, and their issue times and periods
    are NULL; so of two such files with the same station and day the later name counts.
    """
    space = space or Workspace(spark, name="text-files")
    # Written first, so that the positions below are read, not worked out again in another order.
    lines = space.write(
        spark.read.text(paths).select(
            F.input_file_name().alias("path"),
            F.input_file_block_start().alias("block"),
            F.monotonically_increasing_id().alias("pos"),
            "value",
        ),
        "lines",
    )
    # One row for each piece of a file that a task reads: the first line's number in the file.
    blocks = lines.groupBy("path", "block").agg(F.min("pos").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    data = lines.where((F.length("value") > 0) & ~F.col("value").startswith("#"))
    _refuse_other_layouts(data)
    blocks = space.write(blocks, "blocks")
    files = space.write(_identified(blocks.select("path").distinct(), manifest), "files")
    # Written, so that Spark knows how small it is and sends it to the lines, not the lines to it.
    places = space.write(blocks.join(files, "path").select("path", "block", "first", "before", "file_id"), "places")
    records = (
        data
        .join(places, ["path", "block"])
        .withColumn("line_no", F.col("pos") - F.col("first") + F.col("before") + 1)
        .withColumn("_fields", F.from_csv("value", ", ".join(f"{code} string" for code in FIELD_CODES), {"mode": "PERMISSIVE"}))
        .select("file_id", "line_no", "_fields.*")
    )
    space.write(records.select(*record_columns()), "day_records.parquet")
    space.write(files.select(*DELIVERY_SCHEMA.fieldNames()), "deliveries.parquet")
    return space.root


def _refuse_other_layouts(data: DataFrame) -> None:
    commas = F.regexp_replace(F.regexp_replace("value", '"[^"]*"', ""), "[^,]", "")
    first = data.groupBy("path").agg(F.min_by(F.length(commas) + 1, F.struct("block", "pos")).alias("width"))
    refused = first.where(F.col("width") != len(FIELD_CODES)).orderBy("path").limit(10).collect()
    if refused:
        listed = ", ".join(f"{r.path} ({r.width})" for r in refused)
        raise ValueError(f"the first record must have {len(FIELD_CODES)} fields, but has not in: {listed}")


def _identified(files: DataFrame, manifest: DataFrame | None) -> DataFrame:
    """Files with the columns of `deliveries`. There is one row a file, so a single ordered step numbers them."""
    number = F.row_number().over(Window.orderBy("path")).cast("long")
    files = files.select("path", F.element_at(F.split("path", "/"), -1).alias("file_name"), number.alias("number"))
    if manifest is None:
        unknown = {f.name: F.lit(None).cast(f.dataType) for f in DELIVERY_SCHEMA if f.name not in ("file_name", "file_id", "kind")}
        return files.withColumn("file_id", F.col("number")).withColumn("kind", F.lit("history")).withColumns(unknown)
    listed = files.join(manifest.select(*DELIVERY_SCHEMA.fieldNames()), "file_name", "left")
    return listed.withColumns({
        "file_id": F.coalesce("file_id", F.col("number") - (1 << 40)), "kind": F.coalesce("kind", F.lit("history"))})
