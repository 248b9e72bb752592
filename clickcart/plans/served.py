"""Reports on the recommendation lists that the service really answered with."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.functions.columns import ntz_from_epoch_ms
from clickcart.operators.resampling import redrawn_sums
from clickcart.plans.context import ShopData
from clickcart.plans.serving import VALIDATE_REQUESTS_SQL, checked_requests
from clickcart.session import materialize, new_output_dir
from clickcart.sources.sinks import write_table
from clickcart.sources.tables import table_path


MARKS = {"clicked": "view", "carted": "addtocart", "bought": "transaction"}


def showings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row of a served list once, with whether it was clicked, carted or bought.

    The feedback is reduced to one row per request and item before the join.
    """
    shown = spark.read.parquet(table_path(data_dir, "served_items")).distinct()
    feedback = spark.read.parquet(table_path(data_dir, "served_feedback"))
    acted = feedback.groupBy("request_id", "itemid").agg(
        *(F.coalesce(F.bool_or(F.col("event") == event), F.lit(False)).alias(name) for name, event in MARKS.items()))
    return shown.join(acted, ["request_id", "itemid"], "left")


def served_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, carts and purchases per day, model version and list position.

    A list row logged twice counts once, and repeated feedback counts once.
    """
    return (showings(spark, data_dir)
            .groupBy(F.to_date("served_at").alias("day"), "model_version", "position")
            .agg(F.count(F.lit(1)).alias("shown"), *(F.count_if(c).alias(c) for c in MARKS))
            .withColumn("click_rate", F.col("clicked") / F.col("shown")))


SERVED_CLICK_THROUGH_SQL = """
WITH shown AS (SELECT DISTINCT * FROM served_items)
SELECT CAST(served_at AS DATE) AS day, model_version, position, count(*) AS shown,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM served_feedback f
         WHERE f.request_id = s.request_id AND f.itemid = s.itemid AND f.event = 'view')) AS clicked,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM served_feedback f
         WHERE f.request_id = s.request_id AND f.itemid = s.itemid AND f.event = 'addtocart')) AS carted,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM served_feedback f
         WHERE f.request_id = s.request_id AND f.itemid = s.itemid AND f.event = 'transaction')) AS bought,
       clicked / count(*) AS click_rate
FROM shown s GROUP BY 1, 2, 3"""


def served_list_audit(spark: SparkSession, data_dir: str, unmatched_dir: str | None = None) -> DataFrame:
    """Check each request's served list against the service's rules.

    Rows of lists without a request are written to ``unmatched_dir`` (by default a
    new folder in the work folder), so that they can be looked into.
    """
    data = ShopData(spark, data_dir)
    requests = checked_requests(data).select("request_id", "visitorid", "status", "n_used")
    rows = spark.read.parquet(table_path(data_dir, "served_items")).distinct()
    write_table(rows.join(requests, "request_id", "left_anti"),
                unmatched_dir or os.path.join(new_output_dir(spark, "served-audit"), "unmatched"))

    listed = rows.join(requests.select("request_id", "visitorid"), "request_id")
    answered = listed.groupBy("request_id").agg(F.min("served_at").alias("answered_at"))
    items = listed.groupBy("request_id", "visitorid", "itemid").agg(F.count(F.lit(1)).alias("n"))
    known = data.item_factor_ids().withColumn("factorized", F.lit(True))
    first_bought = (data.tables.events().where("event = 'transaction' AND timestamp IS NOT NULL")
                    .groupBy("visitorid", "itemid").agg(ntz_from_epoch_ms(F.min("timestamp")).alias("first_bought")))
    checked = (items.join(answered, "request_id").join(known, "itemid", "left")
               .join(first_bought, ["visitorid", "itemid"], "left")
               .groupBy("request_id").agg(
                   F.sum("n").alias("shown"), (F.sum("n") - F.count(F.lit(1))).alias("repeated"),
                   F.count_if(F.col("factorized").isNull()).alias("unfactorized"),
                   F.count_if(F.col("first_bought") <= F.col("answered_at")).alias("bought")))
    faults = F.col("repeated") + F.col("unfactorized") + F.col("bought")
    return (requests.join(checked, "request_id", "left").na.fill(0, ["shown", "repeated", "unfactorized", "bought"])
            .withColumn("passed", F.when(F.col("status") == "ok", F.col("shown").between(1, F.col("n_used")) & (faults == 0))
                        .otherwise(F.col("shown") == 0)))


SERVED_LIST_AUDIT_SQL = f"""
WITH v AS ({VALIDATE_REQUESTS_SQL}),
bought_at AS (SELECT visitorid, itemid, make_timestamp(min(timestamp) * 1000) AS ts FROM visitor_events
              WHERE event = 'transaction' AND timestamp IS NOT NULL GROUP BY visitorid, itemid),
rows_served AS (SELECT DISTINCT * FROM served_items),
l AS (SELECT r.*, v.visitorid, min(served_at) OVER (PARTITION BY r.request_id) AS answered_at
      FROM rows_served r JOIN v USING (request_id)),
c AS (SELECT request_id, count(*) AS shown, count(*) - count(DISTINCT itemid) AS repeated,
             count(DISTINCT itemid) FILTER (WHERE itemid NOT IN (SELECT itemid FROM item_factors)) AS unfactorized,
             count(DISTINCT itemid) FILTER (WHERE EXISTS (SELECT 1 FROM bought_at e WHERE e.visitorid = l.visitorid
               AND e.itemid = l.itemid AND e.ts <= l.answered_at)) AS bought
      FROM l GROUP BY request_id)
SELECT v.request_id, v.visitorid, v.status, v.n_used, coalesce(shown, 0) AS shown, coalesce(repeated, 0) AS repeated,
       coalesce(unfactorized, 0) AS unfactorized, coalesce(bought, 0) AS bought,
       CASE WHEN v.status = 'ok' THEN coalesce(shown, 0) BETWEEN 1 AND n_used AND repeated + unfactorized + bought = 0
            ELSE coalesce(shown, 0) = 0 END AS passed
FROM v LEFT JOIN c USING (request_id)"""


def model_version_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a model version earns more clicks, carts or purchases than the first, and how sure that is.

    ``lower`` and ``upper`` hold the difference to the first version with 95% confidence.
    A visitor's showings depend on each other, so whole visitors are redrawn.
    """
    requests = spark.read.parquet(table_path(data_dir, "recommend_requests")).select("request_id", "visitorid").distinct()
    sums = ["shown", *MARKS]
    visitors = materialize(showings(spark, data_dir).join(requests, "request_id").groupBy("model_version", "visitorid").agg(
        F.count(F.lit(1)).alias("shown"), *(F.count_if(c).alias(c) for c in MARKS)))

    def rates(totals: DataFrame, *keys: str) -> DataFrame:
        metric = F.explode(F.array(*(F.struct(F.lit(m).alias("metric"), (F.col(m) / F.col("shown")).alias("rate"))
                                     for m in MARKS)))
        return totals.where("shown > 0").select(*keys, metric.alias("m")).select(*keys, "m.*")

    found = visitors.groupBy("model_version").agg(F.count(F.lit(1)).alias("visitors"), *(F.sum(c).alias(c) for c in sums))
    first = visitors.agg(F.min("model_version").alias("v")).first()["v"]
    measured = rates(found, "model_version", "visitors", "shown")
    base = measured.where(F.col("model_version") == first).select("metric", F.col("rate").alias("base"))

    redrawn = materialize(rates(redrawn_sums(visitors, "model_version", sums), "model_version", "draw"))
    base_drawn = redrawn.where(F.col("model_version") == first).select("draw", "metric", F.col("rate").alias("base"))
    bounds = (redrawn.where(F.col("model_version") != first).join(base_drawn, ["draw", "metric"])
              .groupBy("model_version", "metric")
              .agg(F.percentile(F.col("rate") - F.col("base"), F.array(F.lit(0.025), F.lit(0.975))).alias("b")))
    return (measured.join(base, "metric").join(bounds, ["model_version", "metric"], "left")
            .select("model_version", "metric", "visitors", "shown", "rate", (F.col("rate") - F.col("base")).alias("difference"),
                    F.col("b")[0].alias("lower"), F.col("b")[1].alias("upper")))


# All columns but the bounds.
MODEL_VERSION_RATES_SQL = """
WITH s AS (
  SELECT i.*, r.visitorid,
         EXISTS (SELECT 1 FROM served_feedback f WHERE f.request_id = i.request_id AND f.itemid = i.itemid
                 AND f.event = 'view') AS clicked,
         EXISTS (SELECT 1 FROM served_feedback f WHERE f.request_id = i.request_id AND f.itemid = i.itemid
                 AND f.event = 'addtocart') AS carted,
         EXISTS (SELECT 1 FROM served_feedback f WHERE f.request_id = i.request_id AND f.itemid = i.itemid
                 AND f.event = 'transaction') AS bought
  FROM (SELECT DISTINCT * FROM served_items) i
  JOIN (SELECT DISTINCT request_id, visitorid FROM recommend_requests) r USING (request_id)),
m AS (SELECT model_version, visitorid, 'clicked' AS metric, clicked AS mark FROM s
      UNION ALL SELECT model_version, visitorid, 'carted', carted FROM s
      UNION ALL SELECT model_version, visitorid, 'bought', bought FROM s),
g AS (SELECT model_version, metric, count(DISTINCT visitorid) AS visitors, count(*) AS shown,
             count(*) FILTER (WHERE mark) / count(*) AS rate FROM m GROUP BY ALL)
SELECT g.*, g.rate - b.rate AS difference
FROM g JOIN g b ON b.metric = g.metric AND b.model_version = (SELECT min(model_version) FROM g)"""
