"""The operators applied to the stored tables, with production settings.

Every function takes (spark, folder of tables) and returns the whole result as a DataFrame.
"""

from __future__ import annotations

import secrets
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm.decontaminate import with_leaks
from stationcast.llm.language_id import identify_languages, learn_languages
from stationcast.llm.lattice_lm import score_documents, vocabulary_file
from stationcast.llm.mixing import mix_sources, with_sizes
from stationcast.llm.pii import pseudonymize
from stationcast.llm.quality import score_quality
from stationcast.llm.simhash import near_duplicate_groups
from stationcast.llm.spot_signatures import compare_neighbours
from stationcast.llm.suffix_dedup import remove_repeats
from stationcast.llm.text import table
from stationcast.llm.toxicity import score_toxicity
from stationcast.llm.url_filter import judge_urls
from stationcast.llm.vector_codes import codebooks_digest, encode_vectors, with_label_error
from stationcast.sources.workspace import Workspace

PSEUDONYM_SECRET = "spark.stationcast.pii.secret"

# Rules for crawled pages: host, path prefix, verdict.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def id_fold(remainder: int) -> Column:
    """True for the fifth of the documents whose id hashes to `remainder`."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == remainder


def pseudonym_key(spark: SparkSession) -> str:
    """The secret that pseudonyms depend on, from the session's `spark.stationcast.pii.secret`.

    A session without one gets a random secret for itself, and a warning. Spark hides settings
    with `secret` in their names in its logs.
    """
    key = spark.conf.get(PSEUDONYM_SECRET, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(PSEUDONYM_SECRET, key)
        warnings.warn(f"{PSEUDONYM_SECRET} is not set: pseudonyms of this session will not match those of others", stacklevel=2)
    return key


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document contributes to the weighted mix and when, in order of first use."""
    sized = with_sizes(table(spark, data_dir, "documents")).select("doc_id", "source", "size", "_order")
    sized = Workspace(spark, name="mix").write(sized, "sizes")
    mixed = mix_sources(sized, sized=sized)
    columns = mixed.select("doc_id", "size", "source_size", "target", "taken", "positions")
    return columns.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by keyed pseudonyms of the same format."""
    return pseudonymize(table(spark, data_dir, "documents"), pseudonym_key(spark))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    grouped = near_duplicate_groups(docs, Workspace(spark, name="simhash"), shingle=4, max_bits=4)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return grouped.select("doc_id", digits.alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items: which items, and how much of each."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    marked = with_leaks(docs, table(spark, data_dir, "benchmark"), keep_text=False)
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").select("doc_id", "toxic")
    return score_toxicity(docs, labels, id_fold(0), Workspace(spark, name="toxicity"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, and whether it is good enough to train on."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    scored = score_quality(docs, labels, Workspace(spark, name="quality"), keep_text=False)
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("keep"))


def spot_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signature fingerprint of every document, and its likeness to an edited version and to the next document."""
    zones = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return compare_neighbours(table(spark, data_dir, "documents"), zones)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a fifth of the documents is held out from training."""
    docs = table(spark, data_dir, "documents")
    return score_documents(docs, id_fold(1), vocabulary_file(), Workspace(spark, name="lattice"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 100 bytes that occur earlier are removed."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, Workspace(spark, name="passages"), length=100).drop("kept")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A four-byte code for every embedding, what it loses, and a digest of the codebooks to decode it with."""
    space = Workspace(spark, name="codes")
    encoded, codebooks = encode_vectors(table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"), space)
    rows = with_label_error(encoded, space).withColumn("codebooks_sha256", F.lit(codebooks_digest(codebooks)))
    return rows.select("vec_id", "code", "error", "label_error", "codebooks_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    trees = learn_languages(docs.where(~id_fold(0)))
    guessed = identify_languages(docs.select("doc_id", "text", id_fold(0).alias("held_out")), trees)
    return guessed.select("doc_id", "held_out", "lang_pred", "score")
