"""Training statistics and the per-row behavioural features built from them.

All per-key statistics are one aggregation per key (item, category, visitor),
so each is a single partial-then-final aggregate: a hot item or visitor is
collapsed map-side before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcart.functions.columns import WEEK_MS, safe_ratio
from clickcart.operators.joins import join_dimension
from clickcart.operators.ranks import HOT_GROUP_ROWS, running_count
from clickcart.session import materialize

ITEM_STAT_COLS = ["item_popularity", "item_conversion_rate", "recent_item_popularity"]
CATEGORY_STAT_COLS = ["category_popularity", "category_conversion_rate"]
USER_STAT_COLS = ["user_event_count", "user_purchase_rate"]
RATIO = "item_popularity_ratio"


def item_stats(rows: DataFrame, latest_ms: int | None) -> DataFrame:
    """Per item: rows, purchases, conversion rate and rows in the last seven days.

    ``latest_ms`` is the latest time of the frame (for a train split, its
    cutoff); rows at exactly seven days before it still count as recent.
    """
    recent_from = (latest_ms if latest_ms is not None else 0) - WEEK_MS
    agg = rows.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("item_popularity"),
        F.sum("label").cast("bigint").alias("purchases"),
        F.count_if(F.col("timestamp") >= F.lit(recent_from)).alias("recent_item_popularity"),
    )
    return agg.select(
        "itemid",
        "item_popularity",
        "purchases",
        safe_ratio("purchases", "item_popularity").alias("item_conversion_rate"),
        "recent_item_popularity",
    )


def category_stats(rows: DataFrame) -> DataFrame:
    """Per category, -1 included: rows, purchases and conversion rate."""
    agg = rows.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("category_popularity"),
        F.sum("label").cast("bigint").alias("purchases"),
    )
    return agg.select(
        "category_id", "category_popularity", "purchases",
        safe_ratio("purchases", "category_popularity").alias("category_conversion_rate"),
    )


def user_stats(rows: DataFrame) -> DataFrame:
    """Per visitor: rows, purchases and purchase rate."""
    agg = rows.groupBy("visitorid").agg(
        F.count(F.lit(1)).alias("user_event_count"),
        F.sum("label").cast("bigint").alias("purchases"),
    )
    return agg.select(
        "visitorid", "user_event_count", "purchases",
        safe_ratio("purchases", "user_event_count").alias("user_purchase_rate"),
    )


def _zero_fill(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)) for c in cols})


def attach_stats(rows: DataFrame, items: DataFrame, categories: DataFrame, users: DataFrame) -> DataFrame:
    """Left-join frozen statistics on item, category and visitor; unseen keys get 0.

    ``items`` may also be a ``popularity_ratio_table`` with all item statistics. Then the ratio
    comes with the same join, and pairs it doesn't know have none.
    """
    # Visitors grow with the data, so they are never sent to every task. Their join comes first:
    # after ``running_counts`` rows still lie together by visitor and needn't move.
    out = rows.join(users.select("visitorid", *USER_STAT_COLS), "visitorid", "left")
    keys, ratio = (["itemid", "category_id"], [RATIO]) if RATIO in items.columns else (["itemid"], [])
    out = join_dimension(out, items.select(*keys, *ITEM_STAT_COLS, *ratio), keys)
    out = join_dimension(out, categories.select("category_id", *CATEGORY_STAT_COLS), "category_id")
    return _zero_fill(out, ITEM_STAT_COLS + CATEGORY_STAT_COLS + USER_STAT_COLS)


def category_avg_popularity(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Mean popularity of each category's distinct items that have statistics.

    ``pairs`` are the distinct (itemid, category_id) of the frame being
    transformed (membership); popularity comes from ``items`` (fitted
    elsewhere). Items without statistics are left out.
    """
    return (
        pairs.join(items.select("itemid", "item_popularity"), "itemid")
        .groupBy("category_id")
        .agg(F.avg(F.col("item_popularity").cast("double")).alias("category_avg_popularity"))
    )


def popularity_ratio_table(rows: DataFrame, items: DataFrame, others: list[str] | None = None) -> DataFrame:
    """Per distinct (itemid, category_id) of ``rows``: popularity / (category mean + 1), else 0.

    The distinct pairs are found once (the plan reuses that exchange for the
    category means); everything after works on that catalogue-sized table,
    and the result is materialised for the joins that follow. ``others`` names
    further columns of ``items`` to keep.
    """
    others = others or []
    pairs = rows.select("itemid", "category_id").distinct()
    avg = category_avg_popularity(pairs, items)
    out = pairs.join(items.select("itemid", "item_popularity", *others), "itemid", "left").join(avg, "category_id", "left")
    ratio = F.when(
        F.col("item_popularity").isNotNull() & F.col("category_avg_popularity").isNotNull(),
        F.col("item_popularity") / (F.col("category_avg_popularity") + F.lit(1.0)),
    ).otherwise(F.lit(0.0))
    return materialize(out.select(
        "itemid", "category_id",
        F.coalesce(F.col("item_popularity"), F.lit(0).cast("bigint")).alias("item_popularity"),
        "category_avg_popularity",
        ratio.alias(RATIO), *others,
    ))


def running_counts(rows: DataFrame, within: list[str] | None = None, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Number of earlier rows of the same (visitor, item) and (visitor, category).

    Order: time, then event with nulls first, then category_id; rows equal in all
    of these are interchangeable. Among them itemid, then the first count,
    fix the order, so repeated deliveries of one event get matching positions
    in both counts and reruns agree. ``within`` names extra partition columns
    (the split), so counts restart in each part. Groups above ``hot_rows``
    rows are numbered in time slices (see ``running_count``).
    """
    within = within or []
    order = [F.col("timestamp"), F.col("event").asc_nulls_first(), F.col("category_id")]
    order2 = [*order, F.col("itemid"), F.col("user_item_interaction_count")]
    # A hot (visitor, item) or (visitor, category) group needs a hot visitor:
    # one visitor-level count decides whether the slicing path is needed.
    busy = rows.groupBy(*within, "visitorid").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_rows)
    if busy.limit(1).count() == 0:
        # One shuffle by visitor serves both windows and a later join on the visitor.
        rows = rows.repartition(*within, "visitorid")
        w_item = Window.partitionBy(*within, "visitorid", "itemid").orderBy(*order)
        out = rows.withColumn("user_item_interaction_count", (F.row_number().over(w_item) - 1).cast("bigint"))
        w_cat = Window.partitionBy(*within, "visitorid", "category_id").orderBy(*order2)
        return out.withColumn("user_category_affinity", (F.row_number().over(w_cat) - 1).cast("bigint"))
    out = running_count(rows, [*within, "visitorid", "itemid"], order, "user_item_interaction_count",
                        "timestamp", hot_rows)
    return running_count(out, [*within, "visitorid", "category_id"], order2,
                         "user_category_affinity", "timestamp", hot_rows)
