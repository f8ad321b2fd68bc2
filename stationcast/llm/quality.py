"""Classify document quality by co-training a text view and a metadata view.

One logistic model sees only what a text looks like, the other only where it comes from and how
long it is. Both start from the labelled documents. In each round every model labels the unlabelled
documents it is sure about, and the other model learns from those labels too. At the end a third
model, fitted on the labelled documents alone, calibrates the two views into one score.

All rows take part: fitting, labelling and scoring are distributed over the table of features.
"""

from __future__ import annotations

from collections import Counter
from math import log, sqrt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.batches import add_columns
from stationcast.llm.text import agreed_labels, words
from stationcast.sources.workspace import Workspace

METADATA = ("lang", "source", "n_chars")


def text_view(text: str | None) -> list[float]:
    """What a text looks like: length, repetition, capitals, symbols and lines, with their squares."""
    found = words(text)
    if not found:
        return [0.0] * 28
    n, counts, lines = len(found), Counter(found), text.split("\n")
    symbols = [sum(map(text.count, group)) / n for group in ("!?", "$%&#*@^~", "|<>{}=_\\")]
    values = [
        log(n),
        len(text) / n,
        len(counts) / n,
        len(counts) / sqrt(n),
        max(counts.values()) / n,
        sum(a == b for a, b in zip(found, found[1:])) / n,
        sum(map(str.isupper, found)) / n,
        sum(map(str.istitle, found)) / n,
        sum(map(str.isalpha, found)) / n,
        *symbols,
        len(lines) / n,
        len(set(lines)) / len(lines),
    ]
    return [*values, *[v * v for v in values]]


def _fit(rows: DataFrame, features: str, label: str, weight: str | None = None) -> LogisticRegressionModel:
    model = LogisticRegression(
        featuresCol=features, labelCol=label, predictionCol="_p", probabilityCol="_pr", rawPredictionCol="_raw", regParam=1e-4, maxIter=40
    )
    return (model.setWeightCol(weight) if weight else model).fit(rows)


def _with_logit(model: LogisticRegressionModel, rows: DataFrame, name: str) -> DataFrame:
    """`rows` with a view's log-odds of good quality, bounded so that they can be averaged."""
    odds = F.get(vector_to_array("_raw"), F.lit(1))
    return model.transform(rows).withColumn(name, F.greatest(F.least(odds, F.lit(30.0)), F.lit(-30.0))).drop("_p", "_pr", "_raw")


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    space: Workspace,
    rounds: int = 2,
    sure: float = 0.98,
    keep_text: bool = True,
) -> DataFrame:
    """`docs` with `quality_score`, the probability that a document is of good quality.

    `docs` has `doc_id`, `text` and the metadata `lang`, `source` and `n_chars`; `labels` has
    `doc_id` and `quality` (0 or 1). Ids with contradicting or missing labels count as
    unlabelled. Missing and empty texts are scored by their metadata and as texts without words;
    missing metadata count as unknown. All rows are returned, a column named `quality_score` is
    replaced, and unless the labels hold both classes the score is null for every row.
    """
    rows = add_columns(docs.drop("quality_score"), "text", lambda: lambda text: (text_view(text),), "_looks array<double>", keep_text)
    known = agreed_labels(labels, "quality").select(F.col("doc_id").alias("_id"), F.col("quality").cast("double").alias("_label"))
    rows = space.write(rows, "views")
    seen = (
        rows.select("doc_id", "_looks", *METADATA)
        .join(known, F.col("doc_id") == F.col("_id"), "left")
        .withColumn("_share", F.when(F.col("_label").isNotNull(), 1.0).otherwise(0.5))
    )
    seen = _with_views(space.write(seen, "labelled"))
    labelled = seen.where("_label IS NOT NULL")
    if labelled.agg(F.count_distinct("_label")).first()[0] < 2:
        return rows.drop("_looks").withColumn("quality_score", F.lit(None).cast("double"))

    views = {"_looks_vector": "_looks_odds", "_origin_vector": "_origin_odds"}
    models = {view: _fit(labelled, view, "_label") for view in views}
    bound = log(sure / (1 - sure))
    for _ in range(rounds):
        taught = {}
        for view in views:
            teacher = next(v for v in views if v != view)
            told = _with_logit(models[teacher], seen, "_odds")
            label = F.coalesce("_label", F.when(F.col("_odds") >= bound, 1.0).when(F.col("_odds") <= -bound, 0.0))
            taught[view] = _fit(told.withColumn("_told", label).where("_told IS NOT NULL"), view, "_told", "_share")
        models = taught

    def with_odds(df: DataFrame) -> DataFrame:
        for view, name in views.items():
            df = _with_logit(models[view], df, name)
        return df.withColumn("_both", array_to_vector(F.array(*views.values())))

    final = _fit(with_odds(labelled), "_both", "_label")
    scored = final.transform(with_odds(_with_views(rows)))
    made = ["_looks", *views, *views.values(), "_both", "_p", "_pr", "_raw"]
    return scored.withColumn("quality_score", F.get(vector_to_array("_pr"), F.lit(1))).drop(*made)


def _with_views(rows: DataFrame) -> DataFrame:
    """`rows` with both views as vectors."""
    length = F.floor(F.log2(F.coalesce("n_chars", F.lit(0)) + 1)).cast("string")
    named = rows.withColumn("_looks_vector", array_to_vector("_looks")).withColumns(
        {"_lang": F.coalesce("lang", F.lit("?")), "_from": F.coalesce("source", F.lit("?")), "_length": length}
    )
    hasher = FeatureHasher(inputCols=["_lang", "_from", "_length"], outputCol="_origin_vector", numFeatures=1024)
    return hasher.transform(named).drop("_lang", "_from", "_length")
