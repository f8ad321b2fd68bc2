"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.sources.workspace import Workspace


def connected_components(edges: DataFrame, space: Workspace, name: str = "links") -> DataFrame:
    """(`node`, `root`) for every node of `edges` (`a`, `b`: long) but the roots themselves.

    The root is the smallest node of a component. Each round first hangs a node's larger
    neighbours, then the node and its smaller neighbours, under the smallest of them, until every
    component is a star; chains halve in each round. A round's result is a written table.
    """
    now = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, before, rounds = space.write(now, f"{name}-0"), None, 0
    while True:
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, rounds = mark, rounds + 1
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = space.write(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), f"{name}-{rounds}")
