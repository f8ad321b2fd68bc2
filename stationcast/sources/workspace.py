"""Where jobs write the tables and models they keep.

A job writes under the folder the cluster names in `spark.checkpoint.dir`, which must be shared
storage reachable from every executor (HDFS, an object store, a network mount). Each job run
takes its own sub-folder, so runs never overwrite each other's results. Writing a table and
reading it back also cuts the lineage, so a lost executor recomputes from the written files
instead of from the raw deliveries.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir` (or set with `setCheckpointDir`)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for written tables and models"
        )
    return root.rstrip("/")


class Workspace:
    """A run folder for written tables, models and streaming progress."""

    def __init__(self, spark: SparkSession, root: str | None = None, name: str = "run"):
        self.spark = spark
        base = root.rstrip("/") if root else f"{checkpoint_root(spark)}/stationcast"
        self.root = f"{base}/{name}-{uuid.uuid4().hex[:12]}"

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write `df` as a Parquet table in this run and return the table read back."""
        target = self.path(name)
        writer = df.write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return self.spark.read.parquet(target)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
