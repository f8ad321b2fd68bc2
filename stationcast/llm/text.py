"""What the text operators share: the word rule, and how tables are read."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Lower-cases A-Z in UTF-8 bytes; much faster than str.translate() on texts that are not all ASCII.
_TO_LOWER = bytes.maketrans(UPPER.encode(), LOWER.encode())
_find_words = re.compile(WORD).findall
# White space to str.split() that the word rule keeps inside words.
_OTHER_SPACE = re.compile("[\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ascii_lower(col: Column) -> Column:
    """Lower-case A-Z only, whatever the locale."""
    return F.translate(col, UPPER, LOWER)


def words(text: str | None) -> list[str]:
    """The words of a text, in order; none for a missing text."""
    if not text:
        return []
    return _find_words(text) if _OTHER_SPACE.search(text) else text.split()


def lower_words(text: str | None) -> list[str]:
    """The words of a text with A-Z in lower case."""
    if not text:
        return []
    return words(text.encode("utf-8", "surrogatepass").translate(_TO_LOWER).decode("utf-8", "surrogatepass"))


def agreed_labels(labels: DataFrame, column: str) -> DataFrame:
    """(`doc_id`, `column`) for the ids whose labels are all 0 or all 1."""
    each = labels.groupBy("doc_id").agg(F.min(column).alias(column), F.max(column).alias("_most"))
    return each.where(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1) & (F.col(column) == F.col("_most"))).drop("_most")
