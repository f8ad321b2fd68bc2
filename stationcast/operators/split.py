"""Reproducible row-level train/test split.

A row's side is decided by a hash of the seed and its key, never by a random draw, so it does
not depend on input order, partitioning or cluster size, and needs no shuffle: the split is a
projection that runs inside the scan's codegen span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.spec import DEFAULT_SPEC, PanelSpec

HASH_BUCKETS = 10000


def key_hash(seed: int | str, *keys: str | Column) -> Column:
    """A non-negative 32-bit hash of '<seed>|<key1>|<key2>...' (dates as yyyy-MM-dd), taken
    from the first 8 hex digits of its MD5, so any SQL engine can recompute it."""
    parts = [F.lit(str(seed))] + [F.col(k).cast("string") if isinstance(k, str) else k.cast("string") for k in keys]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_fraction_below(seed: int | str, fraction: float, *keys: str | Column) -> Column:
    """True for about `fraction` of keys, the same keys on every run for the same seed."""
    cut = int(round(fraction * HASH_BUCKETS))
    return (key_hash(seed, *keys) % HASH_BUCKETS) < cut


def train_test_split(
    supervised: DataFrame,
    weights: tuple[float, float] = (0.7, 0.3),
    seed: int = 42,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Tag every row 'train' or 'test'; the training share is weights[0] / sum(weights).

    The split is by row, not by time or entity, so test days lie between training days and
    scores measure interpolation rather than forecasting ahead (see `time_split`).
    """
    share = weights[0] / float(sum(weights))
    is_train = hash_fraction_below(seed, share, spec.entity, spec.time)
    return supervised.withColumn("split", F.when(is_train, "train").otherwise("test"))


def time_split(supervised: DataFrame, cut_date, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows before `cut_date` are 'train', the rest 'test': no test day lies between training days."""
    before = F.col(spec.time) < F.lit(cut_date).cast("date")
    return supervised.withColumn("split", F.when(before, "train").otherwise("test"))


def holdout_split(train_rows: DataFrame, train_ratio: float, seed: int, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Tag training rows 'fit' or 'validate' for model selection, independently of the
    train/test split (the seed string differs)."""
    fit = hash_fraction_below(f"{seed}/holdout", train_ratio, spec.entity, spec.time)
    return train_rows.withColumn("_role", F.when(fit, "fit").otherwise("validate"))
