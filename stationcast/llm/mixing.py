"""Mix the sources of a corpus to target weights along a training curriculum.

Every source has a weight and an intensity schedule over training time. The weight fixes how many
words the mix takes from the source, the schedule when it takes them: integrating the schedule
gives the source's cumulative demand, and inverting that demand at a document's place in its
source gives the document's position in training. Sorting by position yields the training order.

Everything is a DataFrame expression. Running totals are taken within cells, hash ranges of one
source, and cells are joined by their own running totals, so a source that holds most of the
corpus is spread over thousands of groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.llm.text import WORD

# Per weight class, intensity at points of training time, linear in between: the lightest sources
# fade out, the middle ones stay level, the heaviest ones grow towards the end.
Schedule = Sequence[tuple[float, float]]
CURRICULUM: tuple[Schedule, ...] = (
    ((0.0, 1.5), (0.5, 1.0), (1.0, 0.5)),
    ((0.0, 1.0), (1.0, 1.0)),
    ((0.0, 0.5), (0.5, 1.0), (1.0, 1.5)),
)


def word_count(text: Column) -> Column:
    """Number of words; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _demand_inverse(schedule: Schedule, share: Column) -> Column:
    """The time by which a source has met `share` (0 to 1) of its demand."""
    areas = [(t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:])]
    whole, done = sum(areas), 0.0
    if whole <= 0 or min(w for _, w in schedule) < 0:
        raise ValueError("a schedule needs intensities of 0 or more, some above 0")
    pieces = []
    for (t0, w0), (t1, w1), area in zip(schedule, schedule[1:], areas):
        if area > 0:
            need, slope = F.greatest(share * whole - done, F.lit(0.0)), (w1 - w0) / (t1 - t0)
            # need = w0*x + slope*x^2/2, solved for x in the form that also holds for slope 0
            time = t0 + 2 * need / (w0 + F.sqrt(F.greatest(w0 * w0 + 2 * slope * need, F.lit(0.0))))
            time = F.when(need <= 0, F.lit(float(t0))).otherwise(F.least(time, F.lit(float(t1))))
            done += area
            pieces.append((done / whole, time))
    out = pieces[-1][1]
    for upto, time in reversed(pieces[:-1]):
        out = F.when(share <= upto, time).otherwise(out)
    return out


def source_targets(totals: DataFrame, weights: Sequence[float], max_repeat: float) -> DataFrame:
    """Target words per source from (`_source`, `source_size`), one row per source.

    Sources in code point order, null last, take `weights` in turn and share the sum of all sizes
    in that proportion. No target exceeds `max_repeat` times its source's size; what is over is
    shared again by weight. That level is found in one pass: with sources ordered by how early
    they fill up, it is the largest of the levels that hold once the earlier ones are full.
    """
    by_name = Window.orderBy(F.col("_source").asc_nulls_last())
    by_room = Window.orderBy("_room", F.col("_source").asc_nulls_last())
    before, after = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (
        totals.withColumn("_class", ((F.row_number().over(by_name) - 1) % len(weights)).cast("int"))
        .withColumn("_weight", F.get(cycle, F.col("_class")))
        .withColumn("_limit", F.col("source_size") * F.lit(float(max_repeat)))
        .withColumn("_room", F.col("_limit") / F.col("_weight"))
        .withColumn("_left", F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
        .withColumn("_level", F.col("_left") / F.sum("_weight").over(after))
        .withColumn("target", F.least("_limit", F.col("_weight") * F.max("_level").over(everything)))
        .select("_source", "_class", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1.0, 2.0, 3.0),
    max_repeat: int = 3,
    curriculum: Sequence[Schedule] = CURRICULUM,
    cells: int = 4096,
    sized: DataFrame | None = None,
) -> DataFrame:
    """How often, and when in training, the mix uses each document of `docs`.

    `docs` needs `doc_id`, `source` and either `text` or its word count `size`. Returns its columns with

    - `size`, `source_size`, `target`: words of the document, of its source, and the source's target
    - `taken`: words the mix takes from the document, repeats counted
    - `positions`: training time of each use, in [0, 1], ascending; empty when it is not used

    Documents are used whole, so a source's taken words differ from its target by less than one
    document. Columns of those names in `docs` are replaced. Rows with a null or repeated
    `doc_id` count like any other; missing and empty texts have size 0; an empty table gives an
    empty result. The same rows give the same mix on every run. `sized` may hold the same
    documents with `size` and `_order` already computed, to spare a second read of the texts.
    """
    if len(curriculum) != len(weights) or min(weights) <= 0:
        raise ValueError("give positive weights and one schedule for each")
    rows = (sized if sized is not None else with_sizes(docs)).withColumn("_cell", F.shiftrightunsigned("_order", 40) % cells)
    per_cell = rows.groupBy(F.col("source").alias("_source"), F.col("_cell").alias("_c")).agg(F.sum("size").alias("_words"))
    totals = per_cell.groupBy("_source").agg(F.sum("_words").alias("source_size"))
    goals = source_targets(totals, weights, max_repeat).withColumnRenamed("_source", "_s")
    ahead = Window.partitionBy("_source").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    places = (
        per_cell.withColumn("_ahead", F.coalesce(F.sum("_words").over(ahead), F.lit(0)))
        .join(goals, F.col("_source").eqNullSafe(F.col("_s")))
        .drop("_s", "_words")
    )
    within = Window.partitionBy("source", "_cell").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    base = rows.drop("source_size", "target", "taken", "positions")
    placed = (
        base.withColumn("_end", F.sum("size").over(within))
        .join(places, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_cell") == F.col("_c")))
        .withColumn("_middle", F.col("_ahead") + F.col("_end") - F.col("size") / 2)
    )
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - whole * F.col("source_size")
    used = placed.withColumn("_uses", (whole + (F.col("_middle") < rest).cast("int")).cast("int"))

    def position(use: Column) -> Column:
        share = F.least((use * F.col("source_size") + F.col("_middle")) / F.col("target"), F.lit(1.0))
        out = F.lit(None).cast("double")
        for k, schedule in enumerate(curriculum):
            out = F.when(F.col("_class") == k, _demand_inverse(schedule, share)).otherwise(out)
        return out

    positions = F.when(
        (F.col("_uses") > 0) & (F.col("size") > 0), F.transform(F.sequence(F.lit(0), F.col("_uses") - 1), position)
    ).otherwise(F.array().cast("array<double>"))
    return used.withColumn("taken", F.col("size") * F.col("_uses")).withColumn("positions", positions).drop(
        "_order", "_cell", "_end", "_source", "_c", "_ahead", "_class", "_middle", "_uses"
    )


def with_sizes(docs: DataFrame) -> DataFrame:
    """`docs` with its word count and the hash that orders documents within a source."""
    return docs.withColumn("size", word_count(F.col("text"))).withColumn("_order", F.xxhash64("doc_id", "text"))


def training_order(mixed: DataFrame) -> DataFrame:
    """One row per use of a document, range-sorted by its `position` in training."""
    uses = mixed.withColumn("position", F.explode("positions")).drop("positions")
    return uses.orderBy("position", "doc_id")
