"""Serving jobs: candidates, serving features, request checks and recommendation export.

All of them answer every requested visitor in one plan instead of one
request at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.functions.columns import hours_between_ms
from clickcart.operators import candidates as C
from clickcart.operators.events import attach_category, ts_literal
from clickcart.operators.factors import factor_top_n
from clickcart.operators.features import candidate_features as serving_features
from clickcart.operators.features import latest_item_snapshot as item_snapshot
from clickcart.plans.context import ShopData
from clickcart.plans.sql_common import with_base
from clickcart.session import materialize, new_output_dir
from clickcart.sources.sinks import export_json, write_table

DEFAULT_N = 5
MAX_N = 50
CANDIDATE_CAP = 200


def purchased_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (visitor, item) pairs bought in the test period: the evaluation truth."""
    return C.purchased_pairs(ShopData(spark, data_dir).test())


PURCHASED_PAIRS_SQL = with_base("SELECT DISTINCT visitorid, itemid FROM tagged WHERE split = 'test' AND label = 1")


def browsed_not_purchased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs with a non-purchase event and no purchase, over all clean events."""
    return C.browsed_not_purchased(ShopData(spark, data_dir).clean)


BROWSED_NOT_PURCHASED_SQL = with_base(
    "SELECT visitorid, itemid FROM clean GROUP BY visitorid, itemid HAVING max(label) = 0")


def popularity_rank(spark: SparkSession, data_dir: str, limit: int = 200) -> DataFrame:
    """The ``limit`` items with the most category rows, most popular first."""
    return C.popularity_rank(ShopData(spark, data_dir).category_rows(), limit)


POPULARITY_RANK_SQL = with_base("""
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, itemid) AS INT) AS pop_rank, itemid, popularity
FROM (SELECT itemid, count(*) AS popularity FROM rows_ GROUP BY itemid)
ORDER BY popularity DESC, itemid LIMIT 200""")


def candidates(spark: SparkSession, data_dir: str, cap: int = CANDIDATE_CAP) -> DataFrame:
    """Up to ``cap`` allow-listed candidates for every requested visitor."""
    return candidate_table(spark, data_dir, cap)


def candidates_among(data: ShopData, visitors: DataFrame, items: DataFrame, cap: int = CANDIDATE_CAP) -> DataFrame:
    """Candidates of ``visitors`` from the allow-list ``items``: the items a factor model knows."""
    events = data.clean.join(items.select("itemid"), "itemid", "left_semi")
    return C.candidates(visitors, events, attach_category(events, data.categories), cap)


CANDIDATES_SQL = with_base("""
WITH allowed AS (SELECT * FROM clean WHERE itemid IN (SELECT itemid FROM item_factors)),
arows AS (SELECT a.*, coalesce(c.category_id, -1) AS category_id FROM allowed a LEFT JOIN cats c USING (itemid)),
pop AS (SELECT itemid, count(*) AS popularity FROM arows GROUP BY itemid),
vis AS (SELECT DISTINCT visitorid FROM recommend_requests),
status AS (SELECT visitorid, itemid, max(label) AS bought FROM allowed
           WHERE visitorid IN (SELECT visitorid FROM vis) GROUP BY visitorid, itemid),
hist AS (SELECT s.visitorid, s.itemid, 0 AS part, p.popularity FROM status s JOIN pop p USING (itemid)
         WHERE s.bought = 0),
popular AS (SELECT v.visitorid, p.itemid, 1 AS part, p.popularity FROM vis v, pop p
            WHERE NOT EXISTS (SELECT 1 FROM status s WHERE s.visitorid = v.visitorid AND s.itemid = p.itemid)),
allc AS (SELECT *, row_number() OVER (PARTITION BY visitorid ORDER BY part, popularity DESC, itemid) AS rn
         FROM (SELECT * FROM hist UNION ALL SELECT * FROM popular))
SELECT visitorid, itemid, CASE WHEN part = 0 THEN 'history' ELSE 'popular' END AS source,
       CAST(rn AS INT) AS cand_rank
FROM allc WHERE rn <= 200""")


def latest_item_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving item features from each item's latest category row, statistics over all events."""
    data = ShopData(spark, data_dir)
    return item_snapshot(data.category_rows(), data.span[2])


LATEST_ITEM_SNAPSHOT_SQL = with_base("""
WITH i AS (SELECT itemid, count(*) AS item_popularity, sum(label) / count(*) AS item_conversion_rate,
                  count(*) FILTER (WHERE ts >= (SELECT max(ts) FROM rows_) - INTERVAL 7 DAY) AS recent_item_popularity
           FROM rows_ GROUP BY itemid),
c AS (SELECT category_id, count(*) AS category_popularity, sum(label) / count(*) AS category_conversion_rate
      FROM rows_ GROUP BY category_id),
pairs AS (SELECT DISTINCT itemid, category_id FROM rows_),
avgs AS (SELECT category_id, avg(item_popularity) AS m FROM pairs JOIN i USING (itemid) GROUP BY category_id),
latest AS (SELECT itemid, category_id FROM (
  SELECT itemid, category_id, row_number() OVER (PARTITION BY itemid
         ORDER BY ts DESC, event DESC NULLS LAST, category_id DESC) AS rn FROM rows_) WHERE rn = 1)
SELECT l.itemid, l.category_id, i.item_popularity, i.item_conversion_rate, i.recent_item_popularity,
       i.item_popularity / (a.m + 1) AS item_popularity_ratio, c.category_popularity, c.category_conversion_rate
FROM latest l JOIN i USING (itemid) JOIN c USING (category_id) JOIN avgs a USING (category_id)""")


def candidate_features(spark: SparkSession, data_dir: str, cap: int = CANDIDATE_CAP) -> DataFrame:
    """The sixteen serving features of every candidate pair, in model order."""
    return candidate_feature_table(spark, data_dir, cap)


SERVING_TABLES = ("visitor_events", "item_properties_1", "item_properties_2", "item_factors", "recommend_requests")


def candidate_table(spark: SparkSession, data_dir: str, cap: int = CANDIDATE_CAP) -> DataFrame:
    """The requested visitors' candidates, written once per session and input version."""
    shared = ShopData(spark, data_dir).shared_values(SERVING_TABLES)
    key = f"candidates_{cap}"
    if key not in shared:
        data = ShopData(spark, data_dir)
        shared[key] = materialize(
            candidates_among(data, data.tables.requests().select("visitorid"), data.item_factor_ids(), cap))
    return shared[key]


def candidate_feature_table(spark: SparkSession, data_dir: str, cap: int = CANDIDATE_CAP) -> DataFrame:
    """Serving features of the allow-listed candidates of every requested visitor, written once per session."""
    data = ShopData(spark, data_dir)
    shared = data.shared_values(SERVING_TABLES)
    key = f"candidate_features_{cap}"
    if key not in shared:
        cands = candidate_table(spark, data_dir, cap)
        shared[key] = materialize(serving_features(cands, data.category_rows(), data.span[2]))
    return shared[key]


def candidate_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from a pair's last train touch to the cutoff, per distinct test pair; 9999 if never."""
    data = ShopData(spark, data_dir)
    cutoff = data.split.cutoff_ms
    pairs = data.test().select("visitorid", "itemid").distinct()
    last = data.train().groupBy("visitorid", "itemid").agg(F.max("timestamp").alias("_last"))
    out = pairs.join(last, ["visitorid", "itemid"], "left")
    return out.select(
        "visitorid", "itemid",
        F.coalesce(hours_between_ms("_last", F.lit(cutoff)), F.lit(9999.0)).alias("hours_since_last"),
    )


CANDIDATE_RECENCY_SQL = with_base("""
WITH pairs AS (SELECT DISTINCT visitorid, itemid FROM tagged WHERE split = 'test'),
last AS (SELECT visitorid, itemid, max(ms) AS last_ms FROM tagged WHERE split = 'train' GROUP BY visitorid, itemid)
SELECT p.visitorid, p.itemid,
       coalesce((epoch_ms((SELECT cutoff FROM cut)) - l.last_ms) / 3600000.0, 9999.0) AS hours_since_last
FROM pairs p LEFT JOIN last l USING (visitorid, itemid)""")


def _user_type_col() -> F.Column:
    return (F.when(F.col("_warm").isNotNull(), F.lit("warm"))
            .when(F.col("_known").isNotNull(), F.lit("cold"))
            .otherwise(F.lit("unknown")))


def _classify(data: ShopData, visitors: DataFrame) -> DataFrame:
    """Add _warm and _known markers to a table keyed by visitorid (one row per visitor)."""
    ids = visitors.select("visitorid").distinct()
    warm = data.user_factor_ids().join(ids, "visitorid", "left_semi").distinct().withColumn("_warm", F.lit(1))
    known = data.clean.select("visitorid").join(ids, "visitorid", "left_semi").distinct().withColumn("_known", F.lit(1))
    return ids.join(warm, "visitorid", "left").join(known, "visitorid", "left")


def user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested visitor: warm (factorized), cold (events only) or unknown."""
    data = ShopData(spark, data_dir)
    return _classify(data, data.tables.requests()).select("visitorid", _user_type_col().alias("user_type"))


USER_TYPE_SQL = with_base("""
SELECT v.visitorid,
       CASE WHEN v.visitorid IN (SELECT visitorid FROM user_factors) THEN 'warm'
            WHEN v.visitorid IN (SELECT visitorid FROM clean) THEN 'cold' ELSE 'unknown' END AS user_type
FROM (SELECT DISTINCT visitorid FROM recommend_requests) v""")


def checked_requests(data: ShopData, requests: DataFrame | None = None) -> DataFrame:
    """Every request with n_used, status and user_type, as the service checks them."""
    req = data.tables.requests() if requests is None else requests
    types = _classify(data, req).select("visitorid", "_warm", "_known")
    out = req.join(types, "visitorid", "left")
    n_used = F.coalesce(F.col("n"), F.lit(DEFAULT_N)).cast("int")
    status = (F.when((n_used < 1) | (n_used > MAX_N), F.lit("bad_n"))
              .when(F.col("_known").isNull(), F.lit("unknown_user"))
              .otherwise(F.lit("ok")))
    return out.select("request_id", "visitorid", n_used.alias("n_used"), status.alias("status"),
                      _user_type_col().alias("user_type"))


def validate_requests(spark: SparkSession, data_dir: str, rejected_dir: str | None = None) -> DataFrame:
    """Per request: list length used, status (bad_n, unknown_user, ok) and visitor type.

    Requests that the service answers with an error are also written to ``rejected_dir`` (by
    default a new folder in the work folder), with the status that says why.
    """
    checked = materialize(checked_requests(ShopData(spark, data_dir)))
    write_table(checked.where(F.col("status") != "ok"),
                rejected_dir or f"{new_output_dir(spark, 'requests')}/rejected")
    return checked


VALIDATE_REQUESTS_SQL = with_base("""
SELECT request_id, visitorid, CAST(coalesce(n, 5) AS INT) AS n_used,
  CASE WHEN coalesce(n, 5) < 1 OR coalesce(n, 5) > 50 THEN 'bad_n'
       WHEN visitorid NOT IN (SELECT visitorid FROM clean) THEN 'unknown_user' ELSE 'ok' END AS status,
  CASE WHEN visitorid IN (SELECT visitorid FROM user_factors) THEN 'warm'
       WHEN visitorid IN (SELECT visitorid FROM clean) THEN 'cold' ELSE 'unknown' END AS user_type
FROM recommend_requests""")


def serve_factor_recommendations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nested factor-model recommendations for every valid request of a warm visitor.

    Writes one JSON record per request under ``out_dir`` and returns the records.
    """
    data = ShopData(spark, data_dir)
    req = checked_requests(data).where((F.col("status") == "ok") & (F.col("user_type") == "warm"))
    req = materialize(req)
    visitors = req.select("visitorid").distinct()
    bought = data.clean.where(F.col("label") == 1).select("visitorid", "itemid").join(visitors, "visitorid", "left_semi")
    depth = req.agg(F.max("n_used")).first()[0] or DEFAULT_N
    lists = factor_top_n(visitors, data.tables.user_factors(), data.tables.item_factors(), int(depth), exclude=bought)
    joined = req.join(lists, "visitorid", "left").where(F.col("rank").isNull() | (F.col("rank") <= F.col("n_used")))
    recs = joined.groupBy("request_id", "visitorid", "user_type").agg(
        F.sort_array(F.collect_list(F.when(F.col("rank").isNotNull(), F.struct(
            F.col("rank").cast("int").alias("rank"), F.col("itemid").alias("itemid"), F.col("score").alias("score")
        )))).alias("recommendations")
    ).select("request_id", F.col("visitorid").alias("user_id"), "user_type", "recommendations")
    recs = materialize(recs)
    export_json(recs, out_dir or new_output_dir(spark, "factor-recommendations"))
    return recs


def dataset_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the data and the saved factor model."""
    data = ShopData(spark, data_dir)
    total = data.category_rows().count()
    ev = data.clean.agg(
        F.count_distinct("visitorid").alias("users"), F.count_distinct("itemid").alias("items"),
        F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"),
    ).first()
    fu = data.tables.user_factors().count()
    fi = data.tables.item_factors().count()
    return spark.range(1).select(
        F.lit(total).cast("bigint").alias("total_events"),
        F.lit(ev["users"]).cast("bigint").alias("unique_users"),
        F.lit(ev["items"]).cast("bigint").alias("unique_items"),
        ts_literal(ev["lo"]).alias("first_ts"),
        ts_literal(ev["hi"]).alias("last_ts"),
        F.lit(fu).cast("bigint").alias("factor_users"),
        F.lit(fi).cast("bigint").alias("factor_items"),
    )


DATASET_HEALTH_SQL = with_base("""
SELECT (SELECT count(*) FROM rows_) AS total_events, count(DISTINCT visitorid) AS unique_users,
       count(DISTINCT itemid) AS unique_items, min(ts) AS first_ts, max(ts) AS last_ts,
       (SELECT count(*) FROM user_factors) AS factor_users, (SELECT count(*) FROM item_factors) AS factor_items
FROM clean""")


# Flattened form of serve_factor_recommendations: one row per list entry.
SERVE_FACTOR_RECOMMENDATIONS_FLAT_SQL = with_base("""
WITH req AS (SELECT request_id, visitorid, coalesce(n, 5) AS n_used FROM recommend_requests
             WHERE coalesce(n, 5) BETWEEN 1 AND 50
               AND visitorid IN (SELECT visitorid FROM clean)
               AND visitorid IN (SELECT visitorid FROM user_factors)),
bought AS (SELECT DISTINCT visitorid, itemid FROM clean WHERE label = 1),
scored AS (SELECT u.visitorid, i.itemid, {dot} AS score
           FROM user_factors u, item_factors i WHERE u.visitorid IN (SELECT visitorid FROM req)),
ranked AS (SELECT visitorid, itemid, score,
                  row_number() OVER (PARTITION BY visitorid ORDER BY score DESC, itemid) AS rank
           FROM scored s WHERE score IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM bought b WHERE b.visitorid = s.visitorid AND b.itemid = s.itemid))
SELECT r.request_id, r.visitorid AS user_id, CAST(k.rank AS INT) AS rank, k.itemid, k.score
FROM req r JOIN ranked k ON k.visitorid = r.visitorid AND k.rank <= r.n_used""".replace(
    "{dot}",
    "(CASE WHEN len(u.factors) = len(i.factors) AND isfinite(list_sum(list_transform(list_zip(u.factors, "
    "i.factors), lambda x: CAST(x[1] AS DOUBLE) * CAST(x[2] AS DOUBLE)))) THEN list_sum(list_transform("
    "list_zip(u.factors, i.factors), lambda x: CAST(x[1] AS DOUBLE) * CAST(x[2] AS DOUBLE))) END)"))
