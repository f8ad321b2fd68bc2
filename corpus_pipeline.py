"""Turn a folder of raw documents into a training mix.

Each stage is a function of (spark, documents, folder of tables) that works on everything the stage
before it kept. `run` writes every stage's result under the shared checkpoint folder and reads it
back, so a lost executor costs one stage's work at most.

In every stage, missing texts count as empty ones, rows with nulls are treated like any other, an
empty table gives an empty result, and further columns of the documents pass unchanged, whatever
their names; only a column `position` gives way to the one that the last stage adds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm.decontaminate import decontaminate
from stationcast.llm.mixing import mix_sources, training_order
from stationcast.llm.pii import pseudonymize
from stationcast.llm.quality import score_quality
from stationcast.llm.queries import pseudonym_key
from stationcast.llm.simhash import keep_one_per_group
from stationcast.llm.text import table
from stationcast.sources.workspace import Workspace


def _set_aside(docs: DataFrame, *names: str) -> tuple[DataFrame, list[Column]]:
    """`docs` with its own columns of these names renamed, and the columns that bring all of them back."""
    own = {c: f"_own_{c}" for c in docs.columns if c.lower() in names}
    return docs.withColumnsRenamed(own), [F.col(own.get(c, c)).alias(c) for c in docs.columns]


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; all of them if there are no labels to learn from.

    Empty and missing texts are judged as texts without words, and repeated rows alike.
    """
    docs, columns = _set_aside(docs, "quality_score")
    scored = score_quality(docs, table(spark, data_dir, "labels"), Workspace(spark, name="quality"))
    return scored.where("quality_score >= 0.5 OR quality_score IS NULL").select(columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates; all texts without words are one group."""
    return keep_one_per_group(docs, Workspace(spark, name="simhash"), shingle=4, max_bits=4)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item; texts without words are kept."""
    docs, columns = _set_aside(docs, "leaks")
    return decontaminate(docs, table(spark, data_dir, "benchmark")).select(columns)


def pseudonymous(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced, and their lengths brought up to date (null for a missing text)."""
    changed = pseudonymize(docs, pseudonym_key(spark), count_col=None)
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def training_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in training order, repeated as the weights of their sources ask.

    Texts without words add nothing to the mix and are left out; documents without a source are one source.
    """
    docs, columns = _set_aside(docs.drop("position"), "size", "source_size", "target", "taken", "positions")
    return training_order(mix_sources(docs)).select(*columns, "position")


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("personal_data", pseudonymous),
    ("mix", training_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the `documents` of `data_dir`; the last result, in training order.

    Spark reads the files of a written table in any order, so the rows are sorted by `position` again.
    """
    docs, space = table(spark, data_dir, "documents"), Workspace(spark, name="corpus")
    for name, stage in STAGES:
        docs = space.write(stage(spark, docs, data_dir), name)
    return docs.orderBy("position", "doc_id")
