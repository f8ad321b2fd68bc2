"""Score texts for toxicity by comparing Kneser-Ney word models of toxic and ordinary documents.

Each class has its own model. A word's probability rests on how many different words it follows in
that class, and falls back on counts shared by both classes, so an expression seen in one context
says little. A word without a significant difference between the classes takes its shared
probability in both, where it cancels out. What is left are the expressions that tell the classes
apart, few enough to hold in memory.

A document's evidence is the log-likelihood difference of the two models divided by the square
root of its length, the rate at which chance differences add up, and a logistic curve fitted on
the training documents turns it into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.batches import add_columns
from stationcast.llm.text import agreed_labels
from stationcast.sources.workspace import Workspace

DISCOUNT = 0.75
_tokens = re.compile(r"\w+").findall
_FLUSH = 200_000


def _pair_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of (previous word, word) in ordinary and toxic texts, summed over a few documents each."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())

    def flush() -> pa.RecordBatch:
        pairs = list(counts[0].keys() | counts[1].keys())
        columns = [[p[0] for p in pairs], [p[1] for p in pairs], *[[c[p] for p in pairs] for c in counts]]
        types = [pa.string(), pa.string(), pa.int64(), pa.int64()]
        for c in counts:
            c.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["prev", "word", "n0", "n1"])

    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic")):
            found = _tokens((text.as_py() or "").lower())
            counts[toxic.as_py()].update(zip(["", *found], found))
            if len(counts[0]) + len(counts[1]) > _FLUSH:
                yield flush()
    yield flush()


def telling_words(training: DataFrame, min_gain: float = 2.0, significance: float = 15.0) -> DataFrame:
    """(`word`, `gain`): log of the toxic over the ordinary probability, for words that differ.

    `training` has `text` and `toxic` (0 or 1). A word is kept when a likelihood-ratio test of its
    counts exceeds `significance` and its gain is at least `min_gain` either way.
    """
    pairs = training.select("text", "toxic").mapInArrow(_pair_counts, "prev string, word string, n0 long, n1 long")
    pairs = pairs.groupBy("prev", "word").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    per_word = pairs.groupBy("word").agg(
        F.sum("n0").alias("n0"),
        F.sum("n1").alias("n1"),
        F.count_if(F.col("n0") > 0).alias("after0"),
        F.count_if(F.col("n1") > 0).alias("after1"),
        F.count(F.lit(1)).alias("after"),
    )
    totals = per_word.agg(
        *[F.sum(c).alias(f"all_{c}") for c in ("n0", "n1", "after0", "after1", "after")],
        *[F.count_if(F.col(f"after{k}") > 0).alias(f"kinds{k}") for k in (0, 1)],
    )
    shared = F.col("after") / F.col("all_after")

    def probability(k: int) -> Column:
        all_pairs = F.greatest(F.col(f"all_after{k}"), F.lit(1))
        own = F.greatest(F.col(f"after{k}") - DISCOUNT, F.lit(0.0)) / all_pairs
        unseen = F.when(F.col(f"kinds{k}") > 0, DISCOUNT * F.col(f"kinds{k}") / all_pairs).otherwise(1.0)
        return own + unseen * shared

    def surprise(k: int) -> Column:
        expected = (F.col("n0") + F.col("n1")) * F.col(f"all_n{k}") / (F.col("all_n0") + F.col("all_n1"))
        return F.when(F.col(f"n{k}") > 0, F.col(f"n{k}") * F.log(F.col(f"n{k}") / expected)).otherwise(0.0)

    scored = per_word.crossJoin(F.broadcast(totals)).select(
        "word", F.log(probability(1) / probability(0)).alias("gain"), (2 * (surprise(0) + surprise(1))).alias("_test")
    )
    return scored.where((F.col("_test") >= significance) & (F.abs("gain") >= min_gain)).select("word", "gain")


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of P(y = 1), with a weak pull towards an uninformative low prior."""
    x, y = np.append(x, [0.0, 0.0]), np.append(y, [0.0, 1.0])
    weight = np.append(np.ones(len(x) - 2), [1.5, 0.5])
    rows, beta, pull = np.column_stack((x, np.ones(len(x)))), np.zeros(2), np.diag([0.05, 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        slope = rows.T @ (weight * (y - p)) - pull @ beta
        step = np.linalg.solve(rows.T @ (rows * (weight * p * (1 - p) + 1e-9)[:, None]) + pull, slope)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, space: Workspace, max_training_rows: int = 20_000) -> DataFrame:
    """`docs` without `text`, with `held_out`, `score` (0 to 1, higher is more toxic) and `predicted`.

    `labels` has `doc_id` and `toxic`; the model learns from at most `max_training_rows` of its
    rows, drawn by a hash of the id, for which `held_out` (over `doc_id`) is false. Ids with
    contradicting or missing labels are not learned from. Missing and empty texts get the score of
    a text without evidence, every row is kept, columns of the three names are replaced, and
    without any labels the score is the same for all texts.
    """
    rows = docs.drop("held_out", "score", "predicted").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    known = agreed_labels(labels, "toxic").where(~held_out)
    sample = known.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_rows)
    sample = space.write(sample, "labels")
    # The sample is bounded by its row limit, so it can be sent to every task.
    training = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    gains = {r["word"]: r["gain"] for r in telling_words(training).collect()}
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def make() -> Callable[[str | None], tuple[float]]:
        known_gain = shared.value.get

        def evidence(text: str | None) -> tuple[float]:
            found = _tokens((text or "").lower())
            return (sum(known_gain(w, 0.0) for w in found) / sqrt(max(1, len(found))),)

        return evidence

    scored = space.write(add_columns(rows, "text", make, "_evidence double", keep_source=False), "evidence")
    seen = scored.join(F.broadcast(sample), "doc_id").select("_evidence", "toxic").toPandas()
    slope, start = fit_logistic(seen["_evidence"].to_numpy(float), seen["toxic"].to_numpy(float))
    score = 1 / (1 + F.exp(-(F.col("_evidence") * slope + start)))
    return scored.withColumn("score", score).withColumn("predicted", (F.col("score") >= 0.5).cast("int")).drop("_evidence")
