"""Connected components of a large graph, as joins and aggregations only.

Alternates two steps until nothing changes: every node links its larger
neighbours to the smallest node it knows (large star), then its smaller ones
(small star). Each step is one aggregation and one join over the edge table, so
no component is ever gathered in one place, and the number of steps grows with
the logarithm of the graph's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcart.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("root"))
    return (both.where("dst > src").join(least, "src")
            .select(F.col("dst").alias("src"), F.col("root").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger to the smaller node."""
    least = edges.groupBy("src").agg(F.min("dst").alias("root"))
    moved = edges.join(least, "src").where("dst > root").select(F.col("dst").alias("src"), F.col("root").alias("dst"))
    return moved.union(least.select("src", F.col("root").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node but the roots themselves.

    ``edges`` has two columns of integers, in any direction; null ends, loops and
    repeated edges change nothing.
    """
    a, b = edges.columns
    current = materialize(edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("src"), F.least(a, b).alias("dst")).distinct())
    state = None
    while True:
        current = materialize(_small_star(_large_star(current)))
        following = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))).first()
        if following == state:
            return current.select(F.col("src").alias("node"), F.col("dst").alias("root"))
        state = following
