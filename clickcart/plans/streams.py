"""Streaming jobs over the event log and the request log.

Each job starts a Structured Streaming query that reads the table's files
as a stream, checkpoints its progress and state under a run folder, runs
until the available input is consumed, and returns the output table read
back as a batch DataFrame. Passing the same ``run_dir`` again resumes the
query from its checkpoint instead of starting over.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcart import schemas
from clickcart.functions.columns import ntz_from_epoch_ms, purchase_label
from clickcart.plans.context import ShopData
from clickcart.plans.sql_common import with_base
from clickcart.session import materialize, new_output_dir
from clickcart.sources.tables import table_path
from clickcart.streaming.incremental import append_stream, read_upserted, table_stream, upsert_stream
from clickcart.streaming.live_counts import count_stream, read_counted


def _run_dir(spark: SparkSession, name: str, run_dir: str | None) -> str:
    return run_dir or new_output_dir(spark, name)


def _events(spark: SparkSession, data_dir: str, max_files: int | None) -> DataFrame:
    raw = table_stream(spark, table_path(data_dir, "visitor_events"), schemas.VISITOR_EVENTS, max_files)
    return raw.where(F.col("timestamp").isNotNull())


ITEM_ACTIVITY = T.StructType([
    T.StructField("itemid", T.LongType()), T.StructField("rows", T.LongType()),
    T.StructField("views", T.LongType()), T.StructField("carts", T.LongType()),
    T.StructField("purchases", T.LongType()), T.StructField("last_ts", T.TimestampNTZType()),
])


def stream_item_activity(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Per-item activity counts kept current as events stream in; late and repeated rows count."""
    run = _run_dir(spark, "item-activity", run_dir)
    ev = _events(spark, data_dir, max_files)
    agg = ev.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event") == "view").alias("views"),
        F.count_if(F.col("event") == "addtocart").alias("carts"),
        F.count_if(F.col("event") == "transaction").alias("purchases"),
        F.max("timestamp").alias("_last_ms"),
    ).select("itemid", "rows", "views", "carts", "purchases", ntz_from_epoch_ms(F.col("_last_ms")).alias("last_ts"))
    upsert_stream(agg, os.path.join(run, "table"), os.path.join(run, "checkpoint"), ["itemid"]).awaitTermination()
    return read_upserted(spark, os.path.join(run, "table"), ["itemid"], ITEM_ACTIVITY)


STREAM_ITEM_ACTIVITY_SQL = with_base("""
SELECT itemid, count(*) AS rows, count(*) FILTER (WHERE event = 'view') AS views,
       count(*) FILTER (WHERE event = 'addtocart') AS carts, count(*) FILTER (WHERE event = 'transaction') AS purchases,
       max(ts) AS last_ts
FROM clean GROUP BY itemid""")


def stream_dedup_events(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Pass each distinct event row on once, however late its repeat arrives.

    Deduplication keeps every distinct row in the streaming state (no
    watermark), because a repeat may arrive at any delay; the state holds
    the five narrow key columns only.
    """
    run = _run_dir(spark, "dedup-events", run_dir)
    ev = _events(spark, data_dir, max_files)
    cols = ["timestamp", "visitorid", "event", "itemid", "transactionid"]
    distinct = ev.dropDuplicates(cols).select(
        ntz_from_epoch_ms(F.col("timestamp")).alias("ts"), "visitorid", "event", "itemid", "transactionid")
    append_stream(distinct, os.path.join(run, "table"), os.path.join(run, "checkpoint")).awaitTermination()
    return spark.read.parquet(os.path.join(run, "table"))


STREAM_DEDUP_EVENTS_SQL = """
SELECT DISTINCT make_timestamp(timestamp * 1000) AS ts, visitorid, event, itemid, transactionid
FROM visitor_events WHERE timestamp IS NOT NULL"""


HOURLY = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("event", T.StringType()),
    T.StructField("events", T.LongType()),
])


def stream_hourly_event_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    """Event-time hourly counts per event name; late rows update their own hour."""
    run = _run_dir(spark, "hourly-events", run_dir)
    ev = _events(spark, data_dir, max_files)
    hour_ms = F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(3_600_000))
    agg = ev.groupBy(hour_ms.alias("_hour_ms"), "event").agg(F.count(F.lit(1)).alias("events")).select(
        ntz_from_epoch_ms(F.col("_hour_ms")).alias("window_start"), "event", "events")
    keys = ["window_start", "event"]
    upsert_stream(agg, os.path.join(run, "table"), os.path.join(run, "checkpoint"), keys).awaitTermination()
    return read_upserted(spark, os.path.join(run, "table"), keys, HOURLY)


STREAM_HOURLY_EVENT_COUNTS_SQL = with_base("""
SELECT date_trunc('hour', ts) AS window_start, event, count(*) AS events FROM clean GROUP BY 1, 2""")


USER_STATS = T.StructType([
    T.StructField("visitorid", T.LongType()), T.StructField("events", T.LongType()),
    T.StructField("purchases", T.LongType()), T.StructField("purchase_rate", T.DoubleType()),
    T.StructField("first_seen", T.TimestampNTZType()), T.StructField("last_seen", T.TimestampNTZType()),
])


def stream_user_stats_upsert(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Per-visitor statistics upserted into a table keyed by visitorid after every micro-batch."""
    run = _run_dir(spark, "user-stats", run_dir)
    ev = _events(spark, data_dir, max_files)
    agg = ev.groupBy("visitorid").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(purchase_label("event")).cast("bigint").alias("purchases"),
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"),
    ).select(
        "visitorid", "events", "purchases",
        (F.col("purchases").cast("double") / F.col("events").cast("double")).alias("purchase_rate"),
        ntz_from_epoch_ms(F.col("_first")).alias("first_seen"), ntz_from_epoch_ms(F.col("_last")).alias("last_seen"),
    )
    upsert_stream(agg, os.path.join(run, "table"), os.path.join(run, "checkpoint"), ["visitorid"]).awaitTermination()
    return read_upserted(spark, os.path.join(run, "table"), ["visitorid"], USER_STATS)


STREAM_USER_STATS_UPSERT_SQL = with_base("""
SELECT visitorid, count(*) AS events, CAST(sum(label) AS BIGINT) AS purchases, sum(label) / count(*) AS purchase_rate,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM clean GROUP BY visitorid""")


def stream_request_status(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Validate requests as they stream in, against known visitors and the saved factor model."""
    run = _run_dir(spark, "request-status", run_dir)
    data = ShopData(spark, data_dir)
    known = data.clean.select("visitorid").distinct().withColumn("_known", F.lit(1))
    warm = data.user_factor_ids().distinct().withColumn("_warm", F.lit(1))
    # Micro-batches look visitors up in this table and leave the event log alone.
    visitors = materialize(known.join(warm, "visitorid", "full_outer"))
    req = table_stream(spark, table_path(data_dir, "recommend_requests"), schemas.RECOMMEND_REQUESTS, max_files)
    out = req.join(visitors, "visitorid", "left")
    n_used = F.coalesce(F.col("n"), F.lit(5)).cast("int")
    status = (F.when((n_used < 1) | (n_used > 50), F.lit("bad_n"))
              .when(F.col("_known").isNull(), F.lit("unknown_user")).otherwise(F.lit("ok")))
    user_type = (F.when(F.col("_warm").isNotNull(), F.lit("warm"))
                 .when(F.col("_known").isNotNull(), F.lit("cold")).otherwise(F.lit("unknown")))
    result = out.select("request_id", "visitorid", n_used.alias("n_used"), status.alias("status"),
                        user_type.alias("user_type"))
    append_stream(result, os.path.join(run, "table"), os.path.join(run, "checkpoint")).awaitTermination()
    return spark.read.parquet(os.path.join(run, "table"))


STREAM_REQUEST_STATUS_SQL = with_base("""
SELECT request_id, visitorid, CAST(coalesce(n, 5) AS INT) AS n_used,
  CASE WHEN coalesce(n, 5) < 1 OR coalesce(n, 5) > 50 THEN 'bad_n'
       WHEN visitorid NOT IN (SELECT visitorid FROM clean) THEN 'unknown_user' ELSE 'ok' END AS status,
  CASE WHEN visitorid IN (SELECT visitorid FROM user_factors) THEN 'warm'
       WHEN visitorid IN (SELECT visitorid FROM clean) THEN 'cold' ELSE 'unknown' END AS user_type
FROM recommend_requests""")


BROWSED_PAIRS = T.StructType([
    T.StructField("visitorid", T.LongType()), T.StructField("itemid", T.LongType()),
    T.StructField("touches", T.LongType()), T.StructField("last_ts", T.TimestampNTZType()),
    T.StructField("purchases", T.LongType()),
])


def stream_candidate_refresh(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Each visitor's browsed-but-not-bought items, kept current as events stream in.

    Every micro-batch publishes the pairs it changed. A purchase marks its pair
    for good, whenever it arrives, and marked pairs are left out of the table.
    """
    run = _run_dir(spark, "candidate-refresh", run_dir)
    bought = purchase_label("event") == 1
    agg = _events(spark, data_dir, max_files).groupBy("visitorid", "itemid").agg(
        F.count_if(~bought).alias("touches"),
        F.max(F.when(~bought, F.col("timestamp"))).alias("_last_ms"),
        F.count_if(bought).alias("purchases"),
    ).select("visitorid", "itemid", "touches", ntz_from_epoch_ms(F.col("_last_ms")).alias("last_ts"), "purchases")
    keys = ["visitorid", "itemid"]
    upsert_stream(agg, os.path.join(run, "table"), os.path.join(run, "checkpoint"), keys).awaitTermination()
    pairs = read_upserted(spark, os.path.join(run, "table"), keys, BROWSED_PAIRS)
    return pairs.where(F.col("purchases") == 0).drop("purchases")


STREAM_CANDIDATE_REFRESH_SQL = with_base("""
SELECT visitorid, itemid, count(*) AS touches, max(ts) AS last_ts
FROM clean GROUP BY visitorid, itemid HAVING max(label) = 0""")


COUNTED_ROWS = T.StructType([
    T.StructField("timestamp", T.LongType()), T.StructField("visitorid", T.LongType()),
    T.StructField("itemid", T.LongType()), T.StructField("event", T.StringType()),
    T.StructField("category_id", T.LongType()), T.StructField("user_item_interaction_count", T.LongType()),
    T.StructField("user_category_affinity", T.LongType()),
])


def stream_interaction_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Live events with the visitor's earlier interactions with the item and its category.

    These are the two features of the ranker that change with every event. Earlier rows are
    those of earlier micro-batches, and those before it in its own by time, event and category.
    Late rows count from when they arrive; rows already given out stay as they are.
    """
    run = _run_dir(spark, "interaction-counts", run_dir)
    rows = ShopData(spark, data_dir).category_rows(_events(spark, data_dir, max_files)).select(
        "timestamp", "visitorid", "itemid", "event", "category_id")
    table = os.path.join(run, "table")
    count_stream(rows, table, os.path.join(run, "checkpoint")).awaitTermination()
    return read_counted(spark, table, COUNTED_ROWS).select(
        ntz_from_epoch_ms(F.col("timestamp")).alias("ts"), *COUNTED_ROWS.fieldNames()[1:])


# For a log that arrives in one micro-batch.
STREAM_INTERACTION_COUNTS_SQL = with_base("""
WITH w1 AS (
  SELECT ts, visitorid, itemid, event, category_id,
    row_number() OVER (PARTITION BY visitorid, itemid ORDER BY ts, event NULLS FIRST, category_id) - 1
      AS user_item_interaction_count
  FROM rows_)
SELECT *, row_number() OVER (PARTITION BY visitorid, category_id
            ORDER BY ts, event NULLS FIRST, category_id, itemid, user_item_interaction_count) - 1
    AS user_category_affinity
FROM w1""")
