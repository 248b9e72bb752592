"""Feature tables: event rows for training and testing, and serving features.

Event features (one row per event and item category) use statistics fitted on
the train split only; serving features describe a candidate (visitor, item)
pair from everything known at serving time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcart.functions.columns import WEEK_MS, calendar_columns, safe_ratio
from clickcart.operators.events import select_events, ts_literal
from clickcart.operators.joins import join_dimension
from clickcart.operators.stats import (
    CATEGORY_STAT_COLS,
    ITEM_STAT_COLS,
    attach_stats,
    category_stats,
    item_stats,
    popularity_ratio_table,
    running_counts,
    user_stats,
)
from clickcart.schemas import FEATURES
from clickcart.session import materialize

ID_COLS = ["visitorid", "itemid"]


@dataclass
class TrainStats:
    """Statistics fitted on train rows, one table per key."""

    items: DataFrame
    categories: DataFrame
    users: DataFrame


def fit_stats(train_rows: DataFrame, latest_ms: int | None, persist: bool = True) -> TrainStats:
    """Fit item, category and visitor statistics on train category rows.

    With ``persist`` the three tables come from one grouping-sets aggregation
    (one scan of the rows, partial aggregation per key) that is written once.
    """
    if not persist:
        return TrainStats(item_stats(train_rows, latest_ms), category_stats(train_rows), user_stats(train_rows))
    recent_from = (latest_ms if latest_ms is not None else 0) - WEEK_MS
    keys = ["itemid", "category_id", "visitorid"]
    agg = train_rows.groupingSets([[k] for k in keys], *keys).agg(
        *[F.grouping(k).alias(f"_g_{k}") for k in keys],
        F.count(F.lit(1)).alias("_rows"),
        F.sum("label").cast("bigint").alias("purchases"),
        F.count_if(F.col("timestamp") >= F.lit(recent_from)).alias("_recent"),
    )
    agg = materialize(agg)
    rate = safe_ratio("purchases", "_rows")
    items = agg.where(F.col("_g_itemid") == 0).select(
        "itemid", F.col("_rows").alias("item_popularity"), "purchases",
        rate.alias("item_conversion_rate"), F.col("_recent").alias("recent_item_popularity"))
    cats = agg.where(F.col("_g_category_id") == 0).select(
        "category_id", F.col("_rows").alias("category_popularity"), "purchases",
        rate.alias("category_conversion_rate"))
    users = agg.where(F.col("_g_visitorid") == 0).select(
        "visitorid", F.col("_rows").alias("user_event_count"), "purchases",
        rate.alias("user_purchase_rate"))
    return TrainStats(items, cats, users)


def event_features(rows: DataFrame, stats: TrainStats, within: list[str] | None = None) -> DataFrame:
    """The sixteen features of each category row, with frozen statistics.

    ``rows`` carry ts, timestamp, visitorid, event, itemid, label and
    category_id. The category mean behind the popularity ratio takes its
    membership from ``rows`` themselves.
    """
    cal = calendar_columns("ts")
    out = running_counts(rows, within)  # first, while the rows to shuffle are narrow
    out = out.withColumns({k: cal[k] for k in ["hour", "dayofweek", "is_weekend", "is_evening", "is_working_hours"]})
    items = popularity_ratio_table(rows, stats.items, ["item_conversion_rate", "recent_item_popularity"])
    return attach_stats(out, items, stats.categories, stats.users)


def feature_table(features: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Ids, the sixteen features in model order, label and time."""
    return features.select(*ID_COLS, *FEATURES, "label", "ts", *(extra or []))


# ---------------------------------------------------------------- serving


def latest_item_snapshot(rows: DataFrame, latest_ms: int | None) -> DataFrame:
    """Item features from each item's latest category row, statistics over all rows.

    Latest means greatest (ts, event with nulls first, category_id).
    """
    items = materialize(item_stats(rows, latest_ms))
    cats = materialize(category_stats(rows))
    ratio = popularity_ratio_table(rows, items).select("itemid", "category_id", "item_popularity_ratio")
    order_key = F.struct(
        F.col("ts"), F.col("event").isNotNull(), F.coalesce(F.col("event"), F.lit("")), F.col("category_id")
    )
    latest = rows.groupBy("itemid").agg(F.max_by(F.col("category_id"), order_key).alias("category_id"))
    out = join_dimension(latest, items.select("itemid", *ITEM_STAT_COLS), "itemid")
    out = join_dimension(out, cats.select("category_id", *CATEGORY_STAT_COLS), "category_id")
    out = join_dimension(out, ratio, ["itemid", "category_id"])
    return out.select(
        "itemid", "category_id", "item_popularity", "item_conversion_rate", "recent_item_popularity",
        "item_popularity_ratio", "category_popularity", "category_conversion_rate",
    )


def candidate_features(cands: DataFrame, rows: DataFrame, latest_ms: int | None) -> DataFrame:
    """Sixteen serving features of each candidate (visitorid, itemid) pair.

    Item features come from the item's latest row (unknown items: category -1,
    ratio 1.0, other item features 0); time features from the latest time in
    the data; visitor features and the two affinities from all of the
    visitor's rows.
    """
    snap = materialize(latest_item_snapshot(rows, latest_ms))
    out = join_dimension(cands, snap, "itemid")
    out = out.withColumns({
        "category_id": F.coalesce(F.col("category_id"), F.lit(-1).cast("bigint")),
        "item_popularity_ratio": F.coalesce(F.col("item_popularity_ratio"), F.lit(1.0)),
        **{c: F.coalesce(F.col(c), F.lit(0).cast(snap.schema[c].dataType))
           for c in ["item_popularity", "item_conversion_rate", "recent_item_popularity",
                     "category_popularity", "category_conversion_rate"]},
    })
    cal = calendar_columns(ts_literal(latest_ms))
    out = out.withColumns({k: cal[k] for k in ["hour", "dayofweek", "is_weekend", "is_evening", "is_working_hours"]})
    # Visitor aggregates only for visitors that have candidates.
    visitors = cands.select("visitorid").distinct()
    vrows = select_events(rows, visitors)
    users = user_stats(vrows).select("visitorid", "user_event_count", "user_purchase_rate")
    pair_counts = vrows.groupBy("visitorid", "itemid").agg(F.count(F.lit(1)).alias("user_item_interaction_count"))
    cat_counts = vrows.groupBy("visitorid", "category_id").agg(F.count(F.lit(1)).alias("user_category_affinity"))
    out = (
        out.join(users, "visitorid", "left")
        .join(pair_counts, ["visitorid", "itemid"], "left")
        .join(cat_counts, ["visitorid", "category_id"], "left")
    )
    out = out.withColumns({
        "user_event_count": F.coalesce(F.col("user_event_count"), F.lit(0).cast("bigint")),
        "user_purchase_rate": F.coalesce(F.col("user_purchase_rate"), F.lit(0.0)),
        "user_item_interaction_count": F.coalesce(F.col("user_item_interaction_count"), F.lit(0).cast("bigint")),
        "user_category_affinity": F.coalesce(F.col("user_category_affinity"), F.lit(0).cast("bigint")),
    })
    keep = [c for c in cands.columns if c not in ID_COLS and c not in FEATURES]
    return out.select(*ID_COLS, *keep, *FEATURES)


def conversion_rate_by_item(rows: DataFrame) -> DataFrame:
    """Per item: purchases / rows, the stand-in ranker score."""
    agg = rows.groupBy("itemid").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("p"))
    return agg.select("itemid", safe_ratio("p", "n").alias("ranker_score"))
