"""Readers for delivered station observations and their side tables.

Every reader passes an explicit schema, so nothing is inferred and a column that changes type in
a later delivery fails loudly instead of silently becoming text or NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationcast.spec import FIELD_CODES, LINEAGE

# 41 nullable text fields, in delivery order.
FIELDS_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in FIELD_CODES])

# A landed record: the delivering file, the line in it, and the 41 fields as text.
RECORD_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType(), False), T.StructField("line_no", T.LongType(), False)]
    + list(FIELDS_SCHEMA.fields)
)

DELIVERY_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("issued", T.TimestampNTZType(), True),
    T.StructField("period_start", T.DateType(), True),
    T.StructField("period_end", T.DateType(), True),
])

STATION_SCHEMA = T.StructType([
    T.StructField("stn", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("lon", T.DoubleType(), True),
    T.StructField("lat", T.DoubleType(), True),
    T.StructField("alt_m", T.DoubleType(), True),
    T.StructField("opened", T.DateType(), True),
])

FIELD_CODE_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType(), False),
    T.StructField("code", T.StringType(), False),
    T.StructField("unit", T.StringType(), True),
    T.StructField("description", T.StringType(), False),
])

_SCHEMAS = {
    "day_records": RECORD_SCHEMA,
    "deliveries": DELIVERY_SCHEMA,
    "stations": STATION_SCHEMA,
    "field_codes": FIELD_CODE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of the observation data set with its declared schema."""
    schema = _SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def day_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records: lineage plus the 41 positional fields, every value as delivered text."""
    return read_table(spark, data_dir, "day_records")


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery manifest: one row per delivered file with its kind, issue time and period."""
    df = read_table(spark, data_dir, "deliveries")
    # Issue times are wall-clock times without a zone; compare and order them as such.
    return df.withColumn("issued", F.col("issued").cast(T.TimestampNTZType()))


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def read_station_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read raw comma-separated station files: no header, '#' lines are comments, 41 text fields.

    The schema is fixed and all-text, so padding, blanks and junk reach the typing step unchanged.
    Each row keeps the path of the file it came from.
    """
    df = (
        spark.read.schema(FIELDS_SCHEMA)
        .option("comment", "#")
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(paths)
    )
    return df.withColumn("source_file", F.input_file_name())


def record_columns() -> list[str]:
    return list(LINEAGE) + list(FIELD_CODES)


def text_file_layout(spark: SparkSession, paths: str | list[str], width: int = len(FIELD_CODES)) -> DataFrame:
    """Per raw text file: data lines, lines with fewer than `width` fields, the field count of its
    first data line, and whether that first line has the full layout (it fixes the file's layout).

    Lines are counted, not parsed: a line's width is its number of commas plus one. Comment lines
    ('#') and empty lines are skipped. The first line is the one at the lowest byte offset of the
    file, found from each split's start and the line's position in the split.
    """
    lines = spark.read.text(paths).select(
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        "value",
    )
    data = lines.where((F.length("value") > 0) & ~F.col("value").startswith("#"))
    n_fields = (F.length("value") - F.length(F.regexp_replace("value", ",", "")) + 1).cast("int")
    per_file = data.select("file", "_block", "_pos", n_fields.alias("width")).groupBy("file").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("width") < width, True)).alias("n_short"),
        F.min_by("width", F.struct("_block", "_pos")).alias("first_width"),
    )
    return per_file.withColumn("ok", F.col("first_width") == width)
