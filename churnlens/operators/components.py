"""Connected components of a large graph given as an edge list.

Each round first links every node's larger neighbours to its smallest one, then
every node and its smaller neighbours to the smallest of them. Components shrink
to stars around their smallest node in a logarithmic number of rounds. A node
with very many neighbours takes part in aggregations and joins only, so no task
has to hold its neighbourhood.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("root"))
    others = edges.join(smallest, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return smallest.select("a", F.col("root").alias("b")).unionByName(others).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest ID reachable) for each node with an edge to another.

    ``edges`` has two columns of one orderable type; direction, repeats, self-links
    and nulls don't matter. Every round is written to ``spark.checkpoint.dir``.
    """
    a, b = edges.columns
    pair = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    stars, before = pair.where("a > b").distinct().checkpoint(), None
    while True:
        mark = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or mark[0] == 0:
            break
        before = mark
        stars = _small_star(_large_star(stars)).checkpoint()
    roots = stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
