"""Exploration and profiling jobs, interaction weights, and stand-in score reports.

The stand-in score of a test category row is its item's train conversion
rate (purchases / rows over train category rows, 0 for unseen items); it lets
the classification reports run without a trained model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcart.functions.columns import calendar_columns, hours_between_ms, safe_ratio
from clickcart.operators import metrics as M
from clickcart.operators.events import ts_literal
from clickcart.operators.features import conversion_rate_by_item
from clickcart.operators.joins import join_dimension
from clickcart.operators.ranks import dense_rank_ids, global_row_number
from clickcart.operators.stats import category_stats, item_stats
from clickcart.plans.context import ShopData
from clickcart.plans.sql_common import with_base
from clickcart.schemas import SIDE_FEATURES
from clickcart.session import materialize, new_output_dir
from clickcart.sources.sinks import write_table

PURCHASE_WEIGHT = 10.0
OTHER_WEIGHT = 1.0
THRESHOLDS = [round(0.1 * i, 1) for i in range(1, 10)]


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, nulls, distinct values and duplicates of every raw event column, in one pass."""
    raw = ShopData(spark, data_dir).tables.events()
    cols = raw.columns
    agg = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(c).alias(f"_nn_{c}") for c in cols],
        *[F.count_distinct(c).alias(f"_d_{c}") for c in cols],
    )
    types = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
    long = agg.select(F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
            F.col("_rows").alias("rows"), (F.col("_rows") - F.col(f"_nn_{c}")).alias("nulls"),
            F.col(f"_d_{c}").alias("distinct_values"),
        ) for c in cols
    ])).alias("x")).select("x.*")
    dup = F.col("rows") - F.col("distinct_values") - F.when(F.col("nulls") > 0, 1).otherwise(0)
    return long.select("column_name", "data_type", "rows", "nulls", "distinct_values", dup.alias("duplicates"))


COLUMN_PROFILE_SQL = """
WITH p AS (
  SELECT 'timestamp' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count(timestamp) AS nulls,
         count(DISTINCT timestamp) AS distinct_values FROM visitor_events
  UNION ALL SELECT 'visitorid', 'bigint', count(*), count(*) - count(visitorid), count(DISTINCT visitorid) FROM visitor_events
  UNION ALL SELECT 'event', 'string', count(*), count(*) - count(event), count(DISTINCT event) FROM visitor_events
  UNION ALL SELECT 'itemid', 'bigint', count(*), count(*) - count(itemid), count(DISTINCT itemid) FROM visitor_events
  UNION ALL SELECT 'transactionid', 'bigint', count(*), count(*) - count(transactionid), count(DISTINCT transactionid)
  FROM visitor_events)
SELECT *, rows - distinct_values - CASE WHEN nulls > 0 THEN 1 ELSE 0 END AS duplicates FROM p"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts by label, event name, weekday, hour and year, in one grouping-sets pass."""
    clean = ShopData(spark, data_dir).clean
    cal = calendar_columns("ts")
    dims = clean.select(
        F.col("label").cast("string").alias("label"), F.col("event"),
        cal["dayofweek"].cast("string").alias("dayofweek"), cal["hour"].cast("string").alias("hour"),
        cal["year"].cast("string").alias("year"),
    )
    names = ["label", "event", "dayofweek", "hour", "year"]
    # One row per (dimension, value): each row is counted once per dimension.
    long = dims.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("dimension"), F.col(n).alias("value")) for n in names
    ])).alias("x")).select("x.*")
    return long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("events"))


VALUE_COUNTS_SQL = with_base("""
SELECT 'label' AS dimension, CAST(label AS VARCHAR) AS value, count(*) AS events FROM clean GROUP BY 2
UNION ALL SELECT 'event', event, count(*) FROM clean GROUP BY 2
UNION ALL SELECT 'dayofweek', CAST(isodow(ts) - 1 AS VARCHAR), count(*) FROM clean GROUP BY 2
UNION ALL SELECT 'hour', CAST(hour(ts) AS VARCHAR), count(*) FROM clean GROUP BY 2
UNION ALL SELECT 'year', CAST(year(ts) AS VARCHAR), count(*) FROM clean GROUP BY 2""")


def most_active_users(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """The ``limit`` visitors with the most category rows."""
    counts = ShopData(spark, data_dir).category_rows().groupBy("visitorid").agg(F.count(F.lit(1)).alias("events"))
    top = counts.orderBy(F.col("events").desc(), F.col("visitorid")).limit(limit)
    # At most ``limit`` rows remain, so one window over them is cheap.
    w = Window.orderBy(F.col("events").desc(), F.col("visitorid"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "visitorid", "events")


MOST_ACTIVE_USERS_SQL = with_base("""
SELECT CAST(row_number() OVER (ORDER BY events DESC, visitorid) AS INT) AS rank, visitorid, events
FROM (SELECT visitorid, count(*) AS events FROM rows_ GROUP BY visitorid) ORDER BY events DESC, visitorid LIMIT 10""")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative train category rows, their shares and the positive weight."""
    rows = ShopData(spark, data_dir).train_rows()
    c = rows.agg(F.count_if(F.col("label") == 1).alias("positives"), F.count_if(F.col("label") == 0).alias("negatives"))
    total = F.col("positives") + F.col("negatives")
    return c.select(
        "positives", "negatives",
        safe_ratio("positives", total).alias("positive_share"), safe_ratio("negatives", total).alias("negative_share"),
        safe_ratio("negatives", "positives").alias("scale_pos_weight"),
    )


CLASS_BALANCE_SQL = with_base("""
SELECT count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives,
       count(*) FILTER (WHERE label = 1) / count(*) AS positive_share,
       count(*) FILTER (WHERE label = 0) / count(*) AS negative_share,
       CASE WHEN count(*) FILTER (WHERE label = 1) > 0
            THEN count(*) FILTER (WHERE label = 0) / count(*) FILTER (WHERE label = 1) END AS scale_pos_weight
FROM train_rows""")


def interaction_weights_of(rows: DataFrame) -> DataFrame:
    """Per (visitorid, itemid): 10 per purchase row plus 1 per other row."""
    w = F.when(F.col("label") == 1, F.lit(PURCHASE_WEIGHT)).otherwise(F.lit(OTHER_WEIGHT))
    return rows.groupBy("visitorid", "itemid").agg(F.sum(w).alias("weight"))


def interaction_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implicit-feedback weight of each (visitor, item) pair over train category rows."""
    return interaction_weights_of(ShopData(spark, data_dir).train_rows())


INTERACTION_WEIGHTS_SQL = with_base("""
SELECT visitorid, itemid, sum(CASE WHEN label = 1 THEN 10.0 ELSE 1.0 END) AS weight
FROM train_rows GROUP BY visitorid, itemid""")


def interaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs, visitors, items and the weight range of the train interactions."""
    w = interaction_weights(spark, data_dir)
    return w.agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("visitorid").alias("users"),
        F.count_distinct("itemid").alias("items"), F.min("weight").alias("min_weight"),
        F.max("weight").alias("max_weight"),
    )


INTERACTION_SUMMARY_SQL = with_base("""
SELECT count(*) AS pairs, count(DISTINCT visitorid) AS users, count(DISTINCT itemid) AS items,
       min(weight) AS min_weight, max(weight) AS max_weight
FROM (SELECT visitorid, itemid, sum(CASE WHEN label = 1 THEN 10.0 ELSE 1.0 END) AS weight
      FROM train_rows GROUP BY visitorid, itemid)""")


def dense_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0..n-1 indices of train visitors and items, in ascending id order."""
    train = ShopData(spark, data_dir).train()
    users = dense_rank_ids(train, "visitorid").select(F.lit("user").alias("kind"), "id", "idx")
    items = dense_rank_ids(train, "itemid").select(F.lit("item").alias("kind"), "id", "idx")
    return users.unionByName(items)


DENSE_INDEX_SQL = with_base("""
SELECT 'user' AS kind, visitorid AS id, CAST(row_number() OVER (ORDER BY visitorid) - 1 AS INT) AS idx
FROM (SELECT DISTINCT visitorid FROM tagged WHERE split = 'train')
UNION ALL
SELECT 'item', itemid, CAST(row_number() OVER (ORDER BY itemid) - 1 AS INT)
FROM (SELECT DISTINCT itemid FROM tagged WHERE split = 'train')""")


def events_in_time_order(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean events in chronological order with their 1-based position, written sorted.

    The position is assigned slice by slice (no single-task sort) and the
    table is written range-partitioned and sorted within each file, so the
    files read in order reproduce the sequence.
    """
    clean = ShopData(spark, data_dir).clean
    keyed = clean.withColumn("_ev", F.coalesce(F.col("event"), F.lit(""))).withColumn(
        "_evnull", F.col("event").isNotNull())
    ranked = global_row_number(keyed, "timestamp", ["visitorid", "itemid", "_evnull", "_ev"], "seq")
    out = ranked.select("seq", "ts", "visitorid", "event", "itemid")
    path = out_path or new_output_dir(spark, "events-in-time-order")
    write_table(out.repartitionByRange("seq").sortWithinPartitions("seq"), path)
    return spark.read.parquet(path)


EVENTS_IN_TIME_ORDER_SQL = with_base("""
SELECT row_number() OVER (ORDER BY ts, visitorid, itemid, event NULLS FIRST) AS seq, ts, visitorid, event, itemid
FROM clean""")


def basic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier seven-feature set over all category rows, with no split."""
    data = ShopData(spark, data_dir)
    rows = data.category_rows()
    last = data.span[2]
    items = materialize(rows.groupBy("itemid").agg(F.count(F.lit(1)).alias("item_popularity")))
    cats = materialize(rows.groupBy("category_id").agg(F.count(F.lit(1)).alias("category_popularity")))
    users = rows.groupBy("visitorid").agg(F.count(F.lit(1)).alias("user_event_count"))
    cal = calendar_columns("ts")
    # Item and category counts are broadcast when proven small, so the hot
    # item's rows are not gathered by a shuffle join; visitors grow with the data.
    out = join_dimension(rows, items, "itemid", "inner")
    out = join_dimension(out, cats, "category_id", "inner").join(users, "visitorid")
    return out.select(
        "visitorid", "itemid", "category_id", cal["hour"].alias("hour"), cal["dayofweek"].alias("dayofweek"),
        "item_popularity", "category_popularity", "user_event_count",
        hours_between_ms("timestamp", F.lit(last)).alias("event_age_hours"), "label", "ts",
    )


BASIC_FEATURES_SQL = with_base("""
SELECT visitorid, itemid, category_id, CAST(hour(ts) AS INT) AS hour, CAST(isodow(ts) - 1 AS INT) AS dayofweek,
       count(*) OVER (PARTITION BY itemid) AS item_popularity,
       count(*) OVER (PARTITION BY category_id) AS category_popularity,
       count(*) OVER (PARTITION BY visitorid) AS user_event_count,
       ((SELECT max(ms) FROM clean) - ms) / 3600000.0 AS event_age_hours, label, ts
FROM rows_""")


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour profile of every visitor with clean events."""
    data = ShopData(spark, data_dir)
    prof = data.category_rows().groupBy("visitorid").agg(
        F.count(F.lit(1)).alias("total_events"), F.sum("label").cast("bigint").alias("purchases"),
        F.count_distinct("itemid").alias("unique_items"), F.count_distinct("category_id").alias("unique_categories"),
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
    )
    warm = data.user_factor_ids().withColumn("_warm", F.lit(1))
    out = prof.join(warm, "visitorid", "left")
    return out.select(
        "visitorid", F.when(F.col("_warm").isNotNull(), "warm").otherwise("cold").alias("user_type"),
        "total_events", "purchases", safe_ratio("purchases", "total_events").alias("conversion_rate"),
        "unique_items", "unique_categories", "first_seen", "last_seen",
    )


USER_PROFILES_SQL = with_base("""
SELECT visitorid, CASE WHEN visitorid IN (SELECT visitorid FROM user_factors) THEN 'warm' ELSE 'cold' END AS user_type,
       count(*) AS total_events, CAST(sum(label) AS BIGINT) AS purchases, sum(label) / count(*) AS conversion_rate,
       count(DISTINCT itemid) AS unique_items, count(DISTINCT category_id) AS unique_categories,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM rows_ GROUP BY visitorid""")


def side_features_of(train_rows: DataFrame, latest_ms: int | None) -> DataFrame:
    """Six side features per train item from its earliest row; popularity columns max-scaled; nulls 0."""
    items = item_stats(train_rows, latest_ms)
    cats = category_stats(train_rows)
    order_key = F.struct(
        F.col("ts"), F.col("event").isNotNull(), F.coalesce(F.col("event"), F.lit("")), F.col("category_id"))
    first = train_rows.groupBy("itemid").agg(F.min_by(F.col("category_id"), order_key).alias("category_id"))
    out = first.join(items, "itemid").join(cats.select("category_id", "category_popularity", "category_conversion_rate"),
                                           "category_id", "left")
    out = materialize(out)  # read for the maxima and for the result
    scaled = ["item_popularity", "recent_item_popularity", "category_popularity"]
    maxima = out.agg(*[F.max(c).alias(c) for c in scaled]).first()
    cols = {}
    for c in SIDE_FEATURES:
        v = F.col(c).cast("double")
        if c in scaled and maxima[c] is not None and maxima[c] > 0:
            v = v / F.lit(float(maxima[c]))
        cols[c] = F.when(F.isnan(v) | v.isNull(), F.lit(0.0)).otherwise(v)
    return out.select("itemid", *[cols[c].alias(c) for c in SIDE_FEATURES])


def item_side_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six side features per train item, for the collective factorization."""
    data = ShopData(spark, data_dir)
    return side_features_of(data.train_rows(), data.split.cutoff_ms)


ITEM_SIDE_FEATURES_SQL = with_base("""
WITH i AS (SELECT itemid, count(*) AS ip, sum(label) / count(*) AS icr,
                  count(*) FILTER (WHERE ts >= (SELECT max(ts) FROM train_rows) - INTERVAL 7 DAY) AS rp
           FROM train_rows GROUP BY itemid),
c AS (SELECT category_id, count(*) AS cp, sum(label) / count(*) AS ccr FROM train_rows GROUP BY category_id),
f AS (SELECT itemid, category_id FROM (SELECT itemid, category_id, row_number() OVER (PARTITION BY itemid
        ORDER BY ts, event NULLS FIRST, category_id) AS rn FROM train_rows) WHERE rn = 1),
j AS (SELECT f.itemid, f.category_id, i.ip, i.icr, i.rp, c.cp, c.ccr FROM f JOIN i USING (itemid) LEFT JOIN c USING (category_id))
SELECT itemid, CAST(category_id AS DOUBLE) AS category_id,
       ip / (SELECT CASE WHEN max(ip) > 0 THEN max(ip) ELSE 1 END FROM j) AS item_popularity,
       coalesce(icr, 0) AS item_conversion_rate,
       rp / (SELECT CASE WHEN max(rp) > 0 THEN max(rp) ELSE 1 END FROM j) AS recent_item_popularity,
       coalesce(cp / (SELECT CASE WHEN max(cp) > 0 THEN max(cp) ELSE 1 END FROM j), 0) AS category_popularity,
       coalesce(ccr, 0) AS category_conversion_rate
FROM j""")


# ------------------------------------------------------ stand-in score reports


def standin_scored_test_rows(data: ShopData) -> DataFrame:
    """Test category rows with score = the item's train conversion rate (0 when unseen)."""
    rate = conversion_rate_by_item(data.train_rows())
    return join_dimension(data.test_rows(), materialize(rate), "itemid", "left").select(
        "visitorid", "itemid", "ts", "label", F.coalesce(F.col("ranker_score"), F.lit(0.0)).alias("score"))


STANDIN_CTES = """
rate AS (SELECT itemid, sum(label) / count(*) AS r FROM train_rows GROUP BY itemid),
sc AS (SELECT t.label, coalesce(rate.r, 0) AS score FROM test_rows t LEFT JOIN rate USING (itemid))
"""


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts of the stand-in score at ``threshold``."""
    return M.confusion_matrix(standin_scored_test_rows(ShopData(spark, data_dir)), threshold)


CONFUSION_MATRIX_SQL = with_base(f"""
WITH {STANDIN_CTES},
c AS (SELECT count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE score >= 0.5 AND label = 0) AS fp,
             count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn, count(*) FILTER (WHERE score < 0.5 AND label = 0) AS tn FROM sc)
SELECT tp, fp, fn, tn, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall FROM c""")


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum, mean and exact median of the stand-in score."""
    return M.score_summary(materialize(standin_scored_test_rows(ShopData(spark, data_dir))))


SCORE_SUMMARY_SQL = with_base(f"""
WITH {STANDIN_CTES}
SELECT count(*) AS rows, min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score,
       median(score) AS median_score FROM sc""")


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Per class: 50 equal-width bins of the stand-in score over the class's own range."""
    return M.score_histogram(materialize(standin_scored_test_rows(ShopData(spark, data_dir))), bins)


SCORE_HISTOGRAM_SQL = with_base(f"""
WITH {STANDIN_CTES},
b AS (SELECT label, min(score) AS lo, max(score) AS hi, count(*) AS n, median(score) AS med FROM sc GROUP BY label),
g AS (SELECT b.*, CAST(x AS INT) AS bin FROM b, range(1, 51) t(x)),
c AS (SELECT sc.label, CAST(CASE WHEN b.lo = b.hi THEN 1 ELSE least(floor((score - b.lo) / (b.hi - b.lo) * 50) + 1, 50) END AS INT) AS bin,
             count(*) AS cnt FROM sc JOIN b USING (label) GROUP BY 1, 2)
SELECT CAST(g.label AS INT) AS label, g.bin, g.lo + (g.bin - 1) * (g.hi - g.lo) / 50 AS lower, g.lo + g.bin * (g.hi - g.lo) / 50 AS upper,
       coalesce(c.cnt, 0) AS count, g.n AS class_rows, g.med AS class_median
FROM g LEFT JOIN c USING (label, bin)""")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the stand-in score at thresholds 0.1 .. 0.9."""
    return M.threshold_sweep(standin_scored_test_rows(ShopData(spark, data_dir)), THRESHOLDS)


THRESHOLD_SWEEP_SQL = with_base(f"""
WITH {STANDIN_CTES},
t AS (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS threshold),
c AS (SELECT threshold, count(*) FILTER (WHERE score >= threshold AND label = 1) AS tp,
             count(*) FILTER (WHERE score >= threshold AND label = 0) AS fp,
             count(*) FILTER (WHERE score < threshold AND label = 1) AS fn FROM t, sc GROUP BY threshold)
SELECT CAST(threshold AS DOUBLE) AS threshold, tp, fp, fn,
       CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall FROM c""")


# ------------------------------------------------------ approximate summaries

# Size of the distinct-count sketches as a power of two: a standard error of 0.2%.
SKETCH_BITS = 17
# Rank accuracy of the approximate cutoff: error at most n / CUTOFF_ACCURACY.
CUTOFF_ACCURACY = 20_000


def approx_dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact event rows and sketched distinct visitors and items, in one pass."""
    clean = ShopData(spark, data_dir).clean
    return clean.agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg("visitorid", F.lit(SKETCH_BITS))).alias("approx_users"),
        F.hll_sketch_estimate(F.hll_sketch_agg("itemid", F.lit(SKETCH_BITS))).alias("approx_items"),
    )


def approx_split_cutoff(spark: SparkSession, data_dir: str, q: float = 0.8) -> DataFrame:
    """An 80/20 time cutoff from a quantile sketch, with exact row counts on each side."""
    data = ShopData(spark, data_dir)
    cutoff = data.clean.agg(F.percentile_approx("timestamp", q, CUTOFF_ACCURACY).alias("c")).first()["c"]
    if cutoff is None:
        return spark.createDataFrame([], "cutoff timestamp_ntz, train_rows bigint, test_rows bigint")
    counts = data.clean.agg(
        F.count_if(F.col("timestamp") <= F.lit(cutoff)).alias("train_rows"),
        F.count_if(F.col("timestamp") > F.lit(cutoff)).alias("test_rows"),
    )
    return counts.select(ts_literal(cutoff).alias("cutoff"), "train_rows", "test_rows")


def approx_top_items(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most active items.

    Counting per item is a partial aggregation whose shuffle is bounded by
    the number of items per task, so exact counts cost no more than a sketch
    here and trivially meet the error bound; the top-k is a distributed
    ordered limit.
    """
    clean = ShopData(spark, data_dir).clean
    counts = clean.groupBy("itemid").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.orderBy(F.col("approx_rows").desc(), F.col("itemid")).limit(k)
