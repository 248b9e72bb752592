"""Candidate generation for every requested visitor in one plan.

A visitor's list is their browsed-but-not-bought items by popularity, then
the most popular items they have neither bought nor browsed, up to a cap.

No visitor is paired with the whole catalogue: a visitor who bought ``p``
items needs at most the ``cap + p`` most popular items to fill the popular
part, because at most ``p + h`` of the first ``cap - h + p + h`` popular items
can be excluded (``h`` browsed items). Each visitor is therefore expanded to
``cap + p`` rank slots and equi-joined with a bounded popularity prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcart.operators.events import select_events
from clickcart.operators.joins import BROADCAST_MAX_ROWS, join_dimension
from clickcart.operators.ranks import global_row_number
from clickcart.session import materialize


def purchased_pairs(events: DataFrame) -> DataFrame:
    """Distinct (visitorid, itemid) with a purchase row."""
    return select_events(events, label=1).select("visitorid", "itemid").distinct()


def pair_status(events: DataFrame) -> DataFrame:
    """Per (visitorid, itemid): bought = 1 when any row is a purchase."""
    return events.groupBy("visitorid", "itemid").agg(F.max("label").alias("bought"))


def browsed_not_purchased(events: DataFrame) -> DataFrame:
    """Pairs with a non-purchase row and no purchase row (any other event counts as browsing)."""
    return pair_status(events).where(F.col("bought") == 0).select("visitorid", "itemid")


def item_popularity(rows: DataFrame) -> DataFrame:
    """Rows per item."""
    return rows.groupBy("itemid").agg(F.count(F.lit(1)).alias("popularity"))


def popularity_rank(rows: DataFrame, limit: int | None = 200) -> DataFrame:
    """Items by popularity descending, then itemid; the first ``limit`` with pop_rank 1, 2, ...

    With a limit the ordering is a distributed top-k; without one the rank is
    assigned slice by slice over the whole item table.
    """
    pop = item_popularity(rows)
    if limit is not None:
        return ranked_prefix(pop, limit).select("pop_rank", "itemid", "popularity")
    ranked = global_row_number(pop.withColumn("_neg", -F.col("popularity")), "_neg", ["itemid"], "pop_rank")
    return ranked.select(F.col("pop_rank").cast("int"), "itemid", "popularity")


def ranked_prefix(pop: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` most popular items of an (itemid, popularity) table, numbered 1, 2, ..."""
    top = pop.orderBy(F.col("popularity").desc(), F.col("itemid")).limit(limit)
    # At most ``limit`` rows remain, so one window over them is cheap.
    w = Window.orderBy(F.col("popularity").desc(), F.col("itemid"))
    return top.select(F.row_number().over(w).cast("int").alias("pop_rank"), "itemid", "popularity")


def candidates(visitors: DataFrame, events: DataFrame, rows: DataFrame, cap: int = 200) -> DataFrame:
    """Up to ``cap`` candidates per visitor: (visitorid, itemid, source, cand_rank).

    ``visitors`` has one row per visitor to serve; ``events`` are that
    population's clean events and ``rows`` the category rows that define
    popularity (both already restricted to allowed items, if any).
    """
    visitors = visitors.select("visitorid").distinct()
    # Both tables are read by several branches below: compute each once.
    pop = materialize(item_popularity(rows))
    status = materialize(pair_status(select_events(events, visitors)))

    # History: browsed items by popularity; only the first ``cap`` are kept
    # (Spark limits each window group before the shuffle).
    browsed = status.where(F.col("bought") == 0).select("visitorid", "itemid")
    browsed = join_dimension(browsed, pop, "itemid", "left").fillna(0, ["popularity"])
    w = Window.partitionBy("visitorid").orderBy(F.col("popularity").desc(), F.col("itemid"))
    history = (
        browsed.withColumn("cand_rank", F.row_number().over(w))
        .where(F.col("cand_rank") <= cap)
        .select("visitorid", "itemid", F.lit("history").alias("source"), "cand_rank")
    )

    # Slots each visitor still needs, and how far down the popularity order to look.
    counts = status.groupBy("visitorid").agg(
        F.sum("bought").alias("p"), F.sum(1 - F.col("bought")).alias("h")
    )
    need = visitors.join(counts, "visitorid", "left").fillna(0, ["p", "h"])
    need = need.where(F.col("h") < cap)
    depth = need.agg(F.max("p").alias("p")).first()["p"]
    # The deepest look follows the largest buyer, so no single task may order it.
    ranked = global_row_number(pop.withColumn("_neg", -F.col("popularity")), "_neg", ["itemid"], "pop_rank")
    prefix = (ranked.where(F.col("pop_rank") <= cap + int(depth or 0))
              .withColumn("pop_rank", F.col("pop_rank").cast("int")))

    slots = need.select(
        "visitorid", "h", F.explode(F.sequence(F.lit(1), F.lit(cap) + F.col("p").cast("int"))).alias("pop_rank")
    )
    popular = join_dimension(slots, prefix.select("pop_rank", "itemid"), "pop_rank", "inner",
                             max_rows=BROADCAST_MAX_ROWS)
    popular = popular.join(status.select("visitorid", "itemid"), ["visitorid", "itemid"], "left_anti")
    wp = Window.partitionBy("visitorid").orderBy("pop_rank")
    popular = (
        popular.withColumn("_n", F.row_number().over(wp))
        .where(F.col("_n") <= F.lit(cap) - F.col("h"))
        .select("visitorid", "itemid", F.lit("popular").alias("source"),
                (F.col("h") + F.col("_n")).alias("cand_rank"))
    )
    return history.unionByName(popular).withColumn("cand_rank", F.col("cand_rank").cast("int"))
