"""Preparation jobs: clean events, categories, the time split and training statistics.

Each job takes a session and a data directory and returns a DataFrame. The
``*_SQL`` constants restate the result in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.functions.columns import calendar_columns, hours_between_ms
from clickcart.operators.history import point_in_time_features as features_at_event_time
from clickcart.operators.stats import (
    attach_stats,
    category_stats,
    item_stats,
    popularity_ratio_table,
    running_counts,
    user_stats,
)
from clickcart.plans.context import ShopData
from clickcart.plans.sql_common import with_base
from clickcart.session import work_dir
from clickcart.sources.sinks import write_table


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared-schema read, zone-less UTC times, no null times, exact purchase label."""
    return ShopData(spark, data_dir).clean.select("ts", "visitorid", "event", "itemid", "label")


CLEAN_EVENTS_SQL = with_base("SELECT ts, visitorid, event, itemid, label FROM clean")


def item_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (itemid, category_id) over both property shards."""
    return ShopData(spark, data_dir).categories


ITEM_CATEGORIES_SQL = with_base("SELECT itemid, category_id FROM cats")


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean event tagged train or test at the exact 80% time cutoff."""
    data = ShopData(spark, data_dir)
    split = data.split
    return data.clean.select(
        "ts", "visitorid", "event", "itemid",
        split.label().alias("split"),
        split.cutoff_lit().alias("cutoff"),
    )


TEMPORAL_SPLIT_SQL = with_base("SELECT ts, visitorid, event, itemid, split, cutoff FROM tagged, cut")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, weekday (Monday 0), year and day-part flags of every clean event."""
    clean = ShopData(spark, data_dir).clean
    cal = calendar_columns("ts")
    return clean.select(
        "ts", "visitorid", "itemid",
        *[cal[k].alias(k) for k in ["hour", "dayofweek", "year", "is_weekend", "is_evening", "is_working_hours"]],
    )


CALENDAR_FEATURES_SQL = with_base("""
SELECT ts, visitorid, itemid, CAST(hour(ts) AS INT) AS hour, CAST(isodow(ts) - 1 AS INT) AS dayofweek,
       CAST(year(ts) AS INT) AS year, CAST(isodow(ts) - 1 >= 5 AS INT) AS is_weekend,
       CAST(hour(ts) BETWEEN 18 AND 23 AS INT) AS is_evening,
       CAST(hour(ts) BETWEEN 9 AND 17 AS INT) AS is_working_hours
FROM clean""")


def event_age_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fractional hours from each clean event to the latest clean event."""
    data = ShopData(spark, data_dir)
    return data.clean.select(
        "ts", "visitorid", "itemid",
        hours_between_ms("timestamp", F.lit(data.split.last_ms)).alias("event_age_hours"),
    )


EVENT_AGE_HOURS_SQL = with_base("""
SELECT ts, visitorid, itemid,
       (epoch_ms((SELECT max(ts) FROM clean)) - epoch_ms(ts)) / 3600000.0 AS event_age_hours
FROM clean""")


def attach_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events once per item category, or once with -1."""
    return ShopData(spark, data_dir).category_rows().select(
        "ts", "visitorid", "event", "itemid", "label", "category_id"
    )


ATTACH_CATEGORY_SQL = with_base("SELECT ts, visitorid, event, itemid, label, category_id FROM rows_")


def item_train_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item over train category rows: popularity, purchases, conversion, last-week rows."""
    data = ShopData(spark, data_dir)
    return item_stats(data.train_rows(), data.split.cutoff_ms)


ITEM_TRAIN_STATS_SQL = with_base("""
SELECT itemid, count(*) AS item_popularity, CAST(sum(label) AS BIGINT) AS purchases,
       sum(label) / count(*) AS item_conversion_rate,
       count(*) FILTER (WHERE ts >= (SELECT max(ts) FROM train_rows) - INTERVAL 7 DAY) AS recent_item_popularity
FROM train_rows GROUP BY itemid""")


def category_train_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category (-1 included) over train category rows."""
    return category_stats(ShopData(spark, data_dir).train_rows())


CATEGORY_TRAIN_STATS_SQL = with_base("""
SELECT category_id, count(*) AS category_popularity, CAST(sum(label) AS BIGINT) AS purchases,
       sum(label) / count(*) AS category_conversion_rate
FROM train_rows GROUP BY category_id""")


def user_train_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor over train category rows."""
    return user_stats(ShopData(spark, data_dir).train_rows())


USER_TRAIN_STATS_SQL = with_base("""
SELECT visitorid, count(*) AS user_event_count, CAST(sum(label) AS BIGINT) AS purchases,
       sum(label) / count(*) AS user_purchase_rate
FROM train_rows GROUP BY visitorid""")


def item_popularity_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """For test category rows: train popularity / (category mean popularity + 1)."""
    data = ShopData(spark, data_dir)
    items = item_stats(data.train_rows(), data.split.cutoff_ms)
    return popularity_ratio_table(data.test_rows(), items)


ITEM_POPULARITY_RATIO_SQL = with_base("""
WITH pop AS (SELECT itemid, count(*) AS item_popularity FROM train_rows GROUP BY itemid),
pairs AS (SELECT DISTINCT itemid, category_id FROM test_rows),
avgs AS (SELECT category_id, avg(item_popularity) AS category_avg_popularity
         FROM pairs JOIN pop USING (itemid) GROUP BY category_id)
SELECT p.itemid, p.category_id, coalesce(pop.item_popularity, 0) AS item_popularity,
       a.category_avg_popularity,
       CASE WHEN pop.item_popularity IS NOT NULL AND a.category_avg_popularity IS NOT NULL
            THEN pop.item_popularity / (a.category_avg_popularity + 1) ELSE 0 END AS item_popularity_ratio
FROM pairs p LEFT JOIN pop USING (itemid) LEFT JOIN avgs a USING (category_id)""")


def test_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test category rows with frozen train statistics; unseen keys get 0."""
    data = ShopData(spark, data_dir)
    out = attach_stats(data.test_rows(), data.train_stats.items, data.train_stats.categories, data.train_stats.users)
    return out.select(
        "ts", "visitorid", "itemid", "category_id", "label",
        "item_popularity", "item_conversion_rate", "recent_item_popularity",
        "category_popularity", "category_conversion_rate", "user_event_count", "user_purchase_rate",
    )


TEST_FEATURE_STATS_SQL = with_base("""
WITH i AS (SELECT itemid, count(*) AS item_popularity, sum(label) / count(*) AS item_conversion_rate,
                  count(*) FILTER (WHERE ts >= (SELECT max(ts) FROM train_rows) - INTERVAL 7 DAY) AS recent_item_popularity
           FROM train_rows GROUP BY itemid),
c AS (SELECT category_id, count(*) AS category_popularity, sum(label) / count(*) AS category_conversion_rate
      FROM train_rows GROUP BY category_id),
u AS (SELECT visitorid, count(*) AS user_event_count, sum(label) / count(*) AS user_purchase_rate
      FROM train_rows GROUP BY visitorid)
SELECT t.ts, t.visitorid, t.itemid, t.category_id, t.label,
       coalesce(i.item_popularity, 0) AS item_popularity, coalesce(i.item_conversion_rate, 0) AS item_conversion_rate,
       coalesce(i.recent_item_popularity, 0) AS recent_item_popularity,
       coalesce(c.category_popularity, 0) AS category_popularity,
       coalesce(c.category_conversion_rate, 0) AS category_conversion_rate,
       coalesce(u.user_event_count, 0) AS user_event_count, coalesce(u.user_purchase_rate, 0) AS user_purchase_rate
FROM test_rows t LEFT JOIN i USING (itemid) LEFT JOIN c USING (category_id) LEFT JOIN u USING (visitorid)""")


def running_interaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier rows of the same (visitor, item) and (visitor, category) within each split."""
    data = ShopData(spark, data_dir)
    rows = data.category_rows().withColumn("split", data.split.label())
    out = running_counts(rows, within=["split"])
    return out.select(
        "ts", "visitorid", "itemid", "event", "category_id", "split",
        "user_item_interaction_count", "user_category_affinity",
    )


RUNNING_INTERACTION_COUNTS_SQL = with_base("""
WITH w1 AS (
  SELECT ts, visitorid, itemid, event, category_id, split,
    row_number() OVER (PARTITION BY split, visitorid, itemid ORDER BY ts, event NULLS FIRST, category_id) - 1
      AS user_item_interaction_count
  FROM rows_)
SELECT *, row_number() OVER (PARTITION BY split, visitorid, category_id
            ORDER BY ts, event NULLS FIRST, category_id, itemid, user_item_interaction_count) - 1
    AS user_category_affinity
FROM w1""")


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training table for the ranker in which each row knows only what happened before it."""
    return features_at_event_time(ShopData(spark, data_dir).category_rows())


POINT_IN_TIME_FEATURES_SQL = with_base("""
WITH moments AS (SELECT itemid, ms, count(*) AS n FROM rows_ GROUP BY ALL),
upto AS (SELECT itemid, ms, sum(n) OVER (PARTITION BY itemid ORDER BY ms) AS n FROM moments),
means AS (
  SELECT t.category_id, t.ms, avg(u.n) AS mean_popularity
  FROM (SELECT DISTINCT category_id, ms FROM rows_) t
  JOIN (SELECT DISTINCT itemid, category_id FROM rows_) p USING (category_id)
  ASOF JOIN upto u ON u.itemid = p.itemid AND u.ms < t.ms
  GROUP BY ALL),
w AS (
  SELECT *, count(*) OVER i AS item_popularity, coalesce(sum(label) OVER i, 0) AS ip,
    count(*) OVER (PARTITION BY itemid ORDER BY ms RANGE BETWEEN 604800000 PRECEDING AND 1 PRECEDING) AS recent,
    count(*) OVER c AS category_popularity, coalesce(sum(label) OVER c, 0) AS cp,
    count(*) OVER u AS user_event_count, coalesce(sum(label) OVER u, 0) AS up,
    count(*) OVER (PARTITION BY visitorid, itemid ORDER BY ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ui,
    count(*) OVER (PARTITION BY visitorid, category_id ORDER BY ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS uc
  FROM rows_
  WINDOW i AS (PARTITION BY itemid ORDER BY ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         c AS (PARTITION BY category_id ORDER BY ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         u AS (PARTITION BY visitorid ORDER BY ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT visitorid, itemid, category_id, CAST(hour(ts) AS INT) AS hour, CAST(isodow(ts) - 1 AS INT) AS dayofweek,
       CAST(isodow(ts) >= 6 AS INT) AS is_weekend, CAST(hour(ts) BETWEEN 18 AND 23 AS INT) AS is_evening,
       CAST(hour(ts) BETWEEN 9 AND 17 AS INT) AS is_working_hours,
       item_popularity, coalesce(ip / nullif(item_popularity, 0), 0) AS item_conversion_rate,
       recent AS recent_item_popularity, coalesce(item_popularity / (mean_popularity + 1), 0) AS item_popularity_ratio,
       category_popularity, coalesce(cp / nullif(category_popularity, 0), 0) AS category_conversion_rate,
       user_event_count, coalesce(up / nullif(user_event_count, 0), 0) AS user_purchase_rate,
       ui AS user_item_interaction_count, uc AS user_category_affinity, label, ts
FROM w LEFT JOIN means USING (category_id, ms)""")


def build_feature_tables(data: ShopData):
    """Train and test feature tables (ids, 16 features, label, ts) and the fitted statistics."""
    return data.features


def prepare_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole preparation job: split, fit statistics on train, write both feature tables.

    Writes ``train/``, ``test/`` and ``stats/{items,categories,users}`` under
    ``out_dir`` (by default one folder per data directory in the work folder),
    replacing what an earlier run left there. Returns one summary row per
    split, read back from the written tables. Other jobs of the session share
    tables in the work folder, never those in ``out_dir``, so a rerun doesn't
    read what it replaces.
    """
    data = ShopData(spark, data_dir)
    if out_dir is None:
        out_dir = os.path.join(work_dir(spark), "features", hashlib.sha256(data_dir.encode()).hexdigest()[:16])
    train, test, stats = data.features
    write_table(stats.items, os.path.join(out_dir, "stats", "items"))
    write_table(stats.categories, os.path.join(out_dir, "stats", "categories"))
    write_table(stats.users, os.path.join(out_dir, "stats", "users"))
    write_table(train, os.path.join(out_dir, "train"))
    write_table(test, os.path.join(out_dir, "test"))
    written = {name: spark.read.parquet(os.path.join(out_dir, name)) for name in ("train", "test")}
    both = written["train"].withColumn("split", F.lit("train")).unionByName(
        written["test"].withColumn("split", F.lit("test")))
    return split_summary(both)


def split_summary(features: DataFrame) -> DataFrame:
    """Rows, visitors, items, purchases, purchase rate and time range per split."""
    return features.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("visitorid").alias("visitors"),
        F.count_distinct("itemid").alias("items"),
        F.sum("label").cast("bigint").alias("purchases"),
        F.try_divide(F.sum("label").cast("double"), F.count(F.lit(1)).cast("double")).alias("purchase_rate"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


PREPARE_FEATURES_SQL = with_base("""
SELECT split, count(*) AS rows, count(DISTINCT visitorid) AS visitors, count(DISTINCT itemid) AS items,
       CAST(sum(label) AS BIGINT) AS purchases, sum(label) / count(*) AS purchase_rate,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM rows_ GROUP BY split""")
