"""Evaluation jobs: factor-model lists and scores, ranking, coverage, diversity and cold start.

"Filtered lists" are, for every visitor with a test purchase and a saved
vector, the 50 best catalogue items by factor score, minus the items that
visitor bought in train, renumbered without refill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcart.operators import metrics as M
from clickcart.operators.candidates import candidates as build_candidates
from clickcart.operators.candidates import purchased_pairs as bought_pairs
from clickcart.operators.factors import drop_and_rerank, factor_health as health, factor_scores as mf_scores
from clickcart.operators.factors import factor_top_n as top_by_factors
from clickcart.operators.features import conversion_rate_by_item
from clickcart.operators.joins import join_dimension
from clickcart.operators.ranks import global_row_number
from clickcart.plans.context import ShopData
from clickcart.plans.serving import CANDIDATE_CAP
from clickcart.plans.sql_common import with_base
from clickcart.session import materialize, new_output_dir
from clickcart.sources.sinks import write_report

LIST_LENGTH = 50
KS = (5, 10, 20)
ALPHA = 0.3


def dot_sql(u: str, v: str) -> str:
    """DuckDB: dot product of two float lists in double, null unless finite and of equal length."""
    raw = f"list_sum(list_transform(list_zip({u}, {v}), lambda x: CAST(x[1] AS DOUBLE) * CAST(x[2] AS DOUBLE)))"
    return f"(CASE WHEN len({u}) = len({v}) AND isfinite({raw}) THEN {raw} END)"


# Warm test buyers and their filtered factor lists, in SQL.
FACTOR_LIST_CTES = f"""
buyers AS (SELECT visitorid, min(ts) AS first_ts FROM tagged WHERE split = 'test' AND label = 1 GROUP BY visitorid),
warm AS (SELECT b.visitorid, u.factors FROM buyers b JOIN user_factors u USING (visitorid)),
scored AS (SELECT w.visitorid, i.itemid, {dot_sql('w.factors', 'i.factors')} AS score FROM warm w, item_factors i),
top50 AS (SELECT * FROM (SELECT visitorid, itemid, score,
            row_number() OVER (PARTITION BY visitorid ORDER BY score DESC, itemid) AS r
          FROM scored WHERE score IS NOT NULL) WHERE r <= 50),
train_bought AS (SELECT DISTINCT visitorid, itemid FROM tagged WHERE split = 'train' AND label = 1),
lists AS (SELECT visitorid, CAST(row_number() OVER (PARTITION BY visitorid ORDER BY r) AS INT) AS rank, itemid, score
          FROM top50 t WHERE NOT EXISTS (SELECT 1 FROM train_bought b WHERE b.visitorid = t.visitorid AND b.itemid = t.itemid)),
truth AS (SELECT DISTINCT visitorid, itemid FROM tagged WHERE split = 'test' AND label = 1)
"""


def _with_lists(body: str) -> str:
    body = body.strip()
    if body.upper().startswith("WITH "):
        return with_base("WITH " + FACTOR_LIST_CTES + ",\n" + body[5:])
    return with_base("WITH " + FACTOR_LIST_CTES + "\n" + body)


def warm_test_buyers(data: ShopData) -> DataFrame:
    """Test buyers that have a saved visitor vector."""
    return data.test_buyers().join(data.user_factor_ids(), "visitorid", "left_semi")


def filtered_lists(data: ShopData, n: int = LIST_LENGTH) -> DataFrame:
    """Top-``n`` factor lists of warm test buyers minus their train purchases (materialised)."""
    top = top_by_factors(warm_test_buyers(data), data.tables.user_factors(), data.tables.item_factors(), n)
    return materialize(drop_and_rerank(top, bought_pairs(data.train())))


def test_truth(data: ShopData) -> DataFrame:
    return bought_pairs(data.test())


# ------------------------------------------------------------------ jobs


def factor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors, cells, NaN and infinite cells of both saved factor matrices."""
    data = ShopData(spark, data_dir)
    return health(data.tables.user_factors(), "user").unionByName(health(data.tables.item_factors(), "item"))


FACTOR_HEALTH_SQL = """
SELECT matrix, count(*) AS vectors, sum(len(factors)) AS total_cells,
  sum(len(list_filter(factors, lambda x: isnan(x)))) AS nan_cells,
  sum(len(list_filter(factors, lambda x: isinf(x)))) AS infinite_cells,
  count(*) FILTER (WHERE len(list_filter(factors, lambda x: NOT isfinite(x))) > 0) AS bad_vectors,
  CAST(min(len(factors)) AS INT) AS rank_min, CAST(max(len(factors)) AS INT) AS rank_max
FROM (SELECT 'user' AS matrix, factors FROM user_factors UNION ALL SELECT 'item', factors FROM item_factors)
GROUP BY matrix"""


def factor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factor score of every observed (visitor, item) pair."""
    data = ShopData(spark, data_dir)
    pairs = data.clean.select("visitorid", "itemid").distinct()
    return mf_scores(pairs, data.tables.user_factors(), data.tables.item_factors())


FACTOR_SCORES_SQL = with_base(f"""
SELECT p.visitorid, p.itemid, {dot_sql('u.factors', 'i.factors')} AS mf_score
FROM (SELECT DISTINCT visitorid, itemid FROM clean) p
LEFT JOIN user_factors u USING (visitorid) LEFT JOIN item_factors i USING (itemid)""")


def factor_top_n(spark: SparkSession, data_dir: str, n: int = LIST_LENGTH) -> DataFrame:
    """Filtered top-``n`` factor lists of warm test buyers."""
    return filtered_lists(ShopData(spark, data_dir), n)


FACTOR_TOP_N_SQL = _with_lists("SELECT visitorid, rank, itemid, score FROM lists")


def factor_event_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factor score and label of each test category row of a warm test buyer on a known item."""
    data = ShopData(spark, data_dir)
    rows = data.test_rows().join(warm_test_buyers(data), "visitorid", "left_semi")
    rows = rows.join(data.item_factor_ids(), "itemid", "left_semi")
    scored = mf_scores(rows.select("visitorid", "itemid", "ts", "label"),
                       data.tables.user_factors(), data.tables.item_factors())
    return scored.where(F.col("mf_score").isNotNull()).select(
        "visitorid", "itemid", "ts", F.col("mf_score").alias("score"), "label")


# Scored test rows of warm test buyers and their per-score running counts, in SQL.
_EVENT_SCORES_CTES = f"""
es_buyers AS (SELECT DISTINCT visitorid FROM test_rows WHERE label = 1),
es AS (SELECT * FROM (
  SELECT t.visitorid, t.itemid, t.ts, {dot_sql('u.factors', 'i.factors')} AS score, t.label
  FROM test_rows t JOIN es_buyers USING (visitorid) JOIN user_factors u USING (visitorid)
  JOIN item_factors i USING (itemid)) WHERE score IS NOT NULL),
pts AS (SELECT threshold, pos, neg, CAST(sum(pos) OVER (ORDER BY threshold DESC) AS BIGINT) AS tp,
               CAST(sum(neg) OVER (ORDER BY threshold DESC) AS BIGINT) AS fp
        FROM (SELECT score AS threshold, sum(label) AS pos, count(*) - sum(label) AS neg FROM es GROUP BY score)),
tot AS (SELECT CAST(coalesce(sum(label), 0) AS BIGINT) AS P, CAST(count(*) - coalesce(sum(label), 0) AS BIGINT) AS N FROM es)
"""


def _with_event_scores(body: str) -> str:
    return with_base("WITH " + _EVENT_SCORES_CTES + body)


FACTOR_EVENT_SCORES_SQL = _with_event_scores("SELECT visitorid, itemid, ts, score, label FROM es")
ROC_CURVE_SQL = _with_event_scores(
    "SELECT threshold, tp, fp, tp / P AS tpr, fp / N AS fpr FROM pts, tot WHERE P > 0 AND N > 0")
ROC_AUC_SQL = _with_event_scores("""
SELECT P AS positives, N AS negatives, auc AS roc_auc, auc - 0.5 AS margin FROM tot, (
  SELECT CASE WHEN (SELECT P FROM tot) > 0 AND (SELECT N FROM tot) > 0 THEN
    (count(*) FILTER (WHERE a.score > b.score) + 0.5 * count(*) FILTER (WHERE a.score = b.score))
    / ((SELECT P FROM tot) * (SELECT N FROM tot)) END AS auc
  FROM es a, es b WHERE a.label = 1 AND b.label = 0)""")
PR_CURVE_SQL = _with_event_scores(
    "SELECT threshold, tp, fp, tp / (tp + fp) AS precision, tp / P AS recall FROM pts, tot WHERE P > 0")
AVERAGE_PRECISION_SQL = _with_event_scores("""
SELECT ap AS average_precision, base AS base_rate, ap / base AS lift FROM (
  SELECT CASE WHEN P > 0 THEN (SELECT sum(pos / P * tp / (tp + fp)) FROM pts) END AS ap,
         CASE WHEN P > 0 THEN P / (P + N) END AS base FROM tot)""")
PR_AUC_SQL = _with_event_scores("""
SELECT CASE WHEN P > 0 THEN (SELECT sum((r - lag_r) * (p + lag_p) / 2) FROM (
  SELECT tp / P AS r, tp / (tp + fp) AS p,
         lag(tp / P, 1, 0) OVER (ORDER BY threshold DESC) AS lag_r,
         lag(tp / (tp + fp), 1, 1) OVER (ORDER BY threshold DESC) AS lag_p
  FROM pts, tot)) END AS pr_auc FROM tot""")


def _event_scores(spark, data_dir) -> DataFrame:
    return materialize(factor_event_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of factor scores on test rows, one per distinct score."""
    return M.roc_curve(_event_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of factor scores on test rows (ties count half)."""
    return M.roc_auc(_event_scores(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points of factor scores on test rows."""
    return M.pr_curve(_event_scores(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-wise average precision of factor scores, base rate and lift."""
    return M.average_precision(_event_scores(spark, data_dir))


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid area under the precision-recall curve of factor scores."""
    return M.pr_auc(_event_scores(spark, data_dir))


def hybrid_candidates(data: ShopData, visitors: DataFrame | None = None) -> DataFrame:
    """Distinct test pairs, of all or the given visitors, with a stand-in ranker score
    (item train conversion) and factor score."""
    pairs = data.test().select("visitorid", "itemid").distinct()
    if visitors is not None:
        pairs = pairs.join(visitors, "visitorid", "left_semi")
    rate = conversion_rate_by_item(data.train_rows())
    out = join_dimension(pairs, materialize(rate), "itemid", "left").fillna(0.0, ["ranker_score"])
    return mf_scores(out.select("visitorid", "itemid", "ranker_score"),
                     data.tables.user_factors(), data.tables.item_factors())


def blend(scored: DataFrame, alpha: float | F.Column = ALPHA) -> F.Column:
    """(1 - alpha) * ranker + alpha * factor score, or the ranker score when there is none."""
    a = alpha if isinstance(alpha, F.Column) else F.lit(float(alpha))
    return F.when(F.col("mf_score").isNull(), F.col("ranker_score")).otherwise(
        (F.lit(1.0) - a) * F.col("ranker_score") + a * F.col("mf_score"))


def hybrid_scores(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    """Blended score of every distinct test pair."""
    scored = hybrid_candidates(ShopData(spark, data_dir))
    return scored.select("visitorid", "itemid", "ranker_score", "mf_score", blend(scored, alpha).alias("score"))


HYBRID_CTES = f"""
rate AS (SELECT itemid, sum(label) / count(*) AS r FROM train_rows GROUP BY itemid),
hyb AS (SELECT p.visitorid, p.itemid, coalesce(rate.r, 0) AS ranker_score,
               {dot_sql('u.factors', 'i.factors')} AS mf_score
        FROM (SELECT DISTINCT visitorid, itemid FROM tagged WHERE split = 'test') p
        LEFT JOIN rate USING (itemid) LEFT JOIN user_factors u USING (visitorid)
        LEFT JOIN item_factors i USING (itemid))
"""

HYBRID_SCORES_SQL = with_base(f"""
WITH {HYBRID_CTES}
SELECT visitorid, itemid, ranker_score, mf_score,
       CASE WHEN mf_score IS NULL THEN ranker_score ELSE 0.7 * ranker_score + 0.3 * mf_score END AS score
FROM hyb""")


def top_n(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The best ``n`` blended items per visitor with their three scores."""
    if not 1 <= n <= 50:
        raise ValueError("n must be between 1 and 50")
    scored = hybrid_scores(spark, data_dir)
    return M.top_per_user(scored, n).select("visitorid", "rank", "itemid", "score", "ranker_score", "mf_score")


TOP_N_SQL = with_base(f"""
WITH {HYBRID_CTES},
s AS (SELECT *, CASE WHEN mf_score IS NULL THEN ranker_score ELSE 0.7 * ranker_score + 0.3 * mf_score END AS score
      FROM hyb)
SELECT visitorid, CAST(rank AS INT) AS rank, itemid, score, ranker_score, mf_score FROM (
  SELECT *, row_number() OVER (PARTITION BY visitorid ORDER BY score DESC, itemid) AS rank FROM s)
WHERE rank <= 5""")


def evaluation_cohort(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    """Test buyers numbered by their first test purchase, then visitorid."""
    data = ShopData(spark, data_dir)
    buyers = data.test().where(F.col("label") == 1).groupBy("visitorid").agg(
        F.min("timestamp").alias("_first_ms"), F.min("ts").alias("first_purchase_ts"))
    ranked = global_row_number(buyers, "_first_ms", ["visitorid"], "cohort_rank")
    if limit is not None:
        ranked = ranked.where(F.col("cohort_rank") <= limit)
    return ranked.select("cohort_rank", "visitorid", "first_purchase_ts")


EVALUATION_COHORT_SQL = with_base("""
SELECT row_number() OVER (ORDER BY first_purchase_ts, visitorid) AS cohort_rank, visitorid, first_purchase_ts
FROM (SELECT visitorid, min(ts) AS first_purchase_ts FROM tagged WHERE split = 'test' AND label = 1
      GROUP BY visitorid)""")


def recommendation_hits(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Entries of each warm test buyer's top-``k`` list that the buyer bought in test."""
    data = ShopData(spark, data_dir)
    lists = filtered_lists(data).where(F.col("rank") <= k)
    return lists.join(test_truth(data), ["visitorid", "itemid"], "left_semi").select("visitorid", "rank", "itemid")


RECOMMENDATION_HITS_SQL = _with_lists("""
SELECT visitorid, rank, itemid FROM lists WHERE rank <= 10 AND (visitorid, itemid) IN (SELECT visitorid, itemid FROM truth)""")


def most_recommended_items(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Items in the most filtered lists."""
    counts = filtered_lists(ShopData(spark, data_dir)).groupBy("itemid").agg(F.count(F.lit(1)).alias("lists"))
    top = counts.orderBy(F.col("lists").desc(), F.col("itemid")).limit(limit)
    # At most ``limit`` rows remain, so one window over them is cheap.
    w = Window.orderBy(F.col("lists").desc(), F.col("itemid"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), "itemid", "lists")


MOST_RECOMMENDED_ITEMS_SQL = _with_lists("""
SELECT CAST(row_number() OVER (ORDER BY lists DESC, itemid) AS INT) AS position, itemid, lists FROM (
  SELECT itemid, count(*) AS lists FROM lists GROUP BY itemid) ORDER BY lists DESC, itemid LIMIT 20""")


def exposure_distribution(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Times each item is recommended across filtered lists, with its equal-width bin."""
    counts = filtered_lists(ShopData(spark, data_dir)).groupBy("itemid").agg(
        F.count(F.lit(1)).alias("times_recommended"))
    return M.equal_width_bins(counts, "times_recommended", bins).select("itemid", "times_recommended", "bin")


EXPOSURE_DISTRIBUTION_SQL = _with_lists("""
WITH c AS (SELECT itemid, count(*) AS t FROM lists GROUP BY itemid),
b AS (SELECT min(t) AS lo, max(t) AS hi FROM c)
SELECT itemid, t AS times_recommended,
       CAST(CASE WHEN lo = hi THEN 1 ELSE least(floor((t - lo) / (hi - lo) * 50) + 1, 50) END AS INT) AS bin
FROM c, b""")


def precision_recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean precision and recall at 5, 10 and 20 of filtered lists against test purchases."""
    data = ShopData(spark, data_dir)
    return M.precision_recall_at_k(filtered_lists(data), test_truth(data), KS)


_PER_USER = """
per AS (SELECT l.visitorid, count(*) AS len,
          count(*) FILTER (WHERE t.itemid IS NOT NULL AND rank <= 5) AS h5,
          count(*) FILTER (WHERE t.itemid IS NOT NULL AND rank <= 10) AS h10,
          count(*) FILTER (WHERE t.itemid IS NOT NULL AND rank <= 20) AS h20
        FROM lists l LEFT JOIN truth t USING (visitorid, itemid) GROUP BY l.visitorid),
sz AS (SELECT visitorid, count(*) AS n FROM truth GROUP BY visitorid)
"""

PRECISION_RECALL_AT_K_SQL = _with_lists(f"""
WITH {_PER_USER}
SELECT CAST(k AS INT) AS k, count(*) AS users, avg(h / least(k, len)) AS precision_at_k, avg(h / n) AS recall_at_k
FROM (SELECT 5 AS k, h5 AS h, len, n FROM per JOIN sz USING (visitorid)
      UNION ALL SELECT 10, h10, len, n FROM per JOIN sz USING (visitorid)
      UNION ALL SELECT 20, h20, len, n FROM per JOIN sz USING (visitorid))
GROUP BY k""")


def hit_rate_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of warm test buyers with a hit at 5, 10 and 20."""
    data = ShopData(spark, data_dir)
    cold = data.test_buyers().join(data.user_factor_ids(), "visitorid", "left_anti").count()
    return M.hit_rate_at_k(filtered_lists(data), test_truth(data), cold, KS)


HIT_RATE_AT_K_SQL = _with_lists(f"""
WITH {_PER_USER},
cold AS (SELECT count(*) AS c FROM buyers WHERE visitorid NOT IN (SELECT visitorid FROM user_factors))
SELECT CAST(k AS INT) AS k, count(*) AS evaluated, (SELECT c FROM cold) AS skipped_cold, avg(CAST(h > 0 AS DOUBLE)) AS hit_rate
FROM (SELECT 5 AS k, h5 AS h FROM per UNION ALL SELECT 10, h10 FROM per UNION ALL SELECT 20, h20 FROM per)
GROUP BY k""")


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of factorized items that appear in some filtered list."""
    data = ShopData(spark, data_dir)
    return M.catalog_coverage(filtered_lists(data), data.tables.item_factors().count())


CATALOG_COVERAGE_SQL = _with_lists("""
SELECT count(DISTINCT visitorid) AS lists, count(DISTINCT itemid) AS recommended_items,
       (SELECT count(*) FROM item_factors) AS catalog_items,
       count(DISTINCT itemid) / (SELECT count(*) FROM item_factors) AS coverage
FROM lists""")


def diversity_lists(data: ShopData, first_buyers: int = 100, max_lists: int = 50, k: int = 10) -> DataFrame:
    """Top-``k`` filtered lists of the earliest warm test buyers, at most ``max_lists`` of them."""
    early = data.test_buyers().orderBy("first_purchase_ts", "visitorid").limit(first_buyers)
    early = early.join(data.user_factor_ids(), "visitorid", "left_semi")
    top = top_by_factors(early, data.tables.user_factors(), data.tables.item_factors(), k)
    lists = drop_and_rerank(top, bought_pairs(data.train()))
    with_list = early.join(lists.select("visitorid").distinct(), "visitorid", "left_semi")
    keep = with_list.orderBy("first_purchase_ts", "visitorid").limit(max_lists).select("visitorid")
    return lists.join(keep, "visitorid", "left_semi")


def list_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One minus the mean Jaccard similarity over pairs of early buyers' top-10 lists."""
    return M.list_diversity(diversity_lists(ShopData(spark, data_dir)))


def list_similarity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike early buyers' top-10 lists are: a 30-bin histogram of their pairwise similarities."""
    return M.list_similarity_histogram(diversity_lists(ShopData(spark, data_dir)))


_LIST_PAIRS = f"""
WITH buyers AS (SELECT visitorid, min(ts) AS first_ts FROM tagged WHERE split = 'test' AND label = 1 GROUP BY visitorid),
early AS (SELECT * FROM buyers ORDER BY first_ts, visitorid LIMIT 100),
warm AS (SELECT e.visitorid, e.first_ts, u.factors FROM early e JOIN user_factors u USING (visitorid)),
scored AS (SELECT w.visitorid, i.itemid, {dot_sql('w.factors', 'i.factors')} AS score FROM warm w, item_factors i),
top10 AS (SELECT * FROM (SELECT visitorid, itemid,
            row_number() OVER (PARTITION BY visitorid ORDER BY score DESC, itemid) AS r
          FROM scored WHERE score IS NOT NULL) WHERE r <= 10),
train_bought AS (SELECT DISTINCT visitorid, itemid FROM tagged WHERE split = 'train' AND label = 1),
l AS (SELECT * FROM top10 t WHERE NOT EXISTS (SELECT 1 FROM train_bought b WHERE b.visitorid = t.visitorid AND b.itemid = t.itemid)),
keep AS (SELECT w.visitorid FROM warm w WHERE w.visitorid IN (SELECT visitorid FROM l) ORDER BY first_ts, visitorid LIMIT 50),
l2 AS (SELECT * FROM l WHERE visitorid IN (SELECT visitorid FROM keep)),
sizes AS (SELECT visitorid, count(*) AS n FROM l2 GROUP BY visitorid),
pairs AS (SELECT a.visitorid AS u1, b.visitorid AS u2 FROM sizes a, sizes b WHERE a.visitorid < b.visitorid),
inter AS (SELECT a.visitorid AS u1, b.visitorid AS u2, count(*) AS i FROM l2 a JOIN l2 b USING (itemid)
          WHERE a.visitorid < b.visitorid GROUP BY 1, 2),
j AS (SELECT coalesce(inter.i, 0) / (s1.n + s2.n - coalesce(inter.i, 0)) AS j
      FROM pairs p LEFT JOIN inter USING (u1, u2) JOIN sizes s1 ON s1.visitorid = p.u1 JOIN sizes s2 ON s2.visitorid = p.u2)"""

LIST_SIMILARITY_HISTOGRAM_SQL = with_base(_LIST_PAIRS + """,
e AS (SELECT min(j) AS lo, max(j) AS hi FROM j),
b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(floor((j - lo) / (hi - lo) * 30) + 1, 30) END AS bin FROM j, e)
SELECT CAST(k AS INT) AS bin, lo + (hi - lo) * (k - 1) / 30 AS lower, lo + (hi - lo) * k / 30 AS upper,
       (SELECT count(*) FROM b WHERE b.bin = k) AS count
FROM range(1, 31) r(k), e WHERE lo IS NOT NULL""")

LIST_DIVERSITY_SQL = with_base(_LIST_PAIRS + """
SELECT (SELECT count(*) FROM sizes) AS lists, (SELECT count(*) FROM pairs) AS pairs,
       (SELECT avg(j) FROM j) AS mean_similarity, coalesce(1 - (SELECT avg(j) FROM j), 0) AS diversity""")


def cold_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test visitors and items that never occur in train."""
    data = ShopData(spark, data_dir)
    parts = []
    for entity, col in (("user", "visitorid"), ("item", "itemid")):
        test_ids = data.test().select(F.col(col).alias("id")).distinct()
        train_ids = data.train().select(F.col(col).alias("id")).distinct()
        parts.append(test_ids.join(train_ids, "id", "left_anti").select(F.lit(entity).alias("entity"), "id"))
    return parts[0].unionByName(parts[1])


COLD_ENTITIES_SQL = with_base("""
SELECT 'user' AS entity, visitorid AS id FROM (SELECT DISTINCT visitorid FROM tagged WHERE split = 'test'
  EXCEPT SELECT DISTINCT visitorid FROM tagged WHERE split = 'train')
UNION ALL
SELECT 'item', itemid FROM (SELECT DISTINCT itemid FROM tagged WHERE split = 'test'
  EXCEPT SELECT DISTINCT itemid FROM tagged WHERE split = 'train')""")


def cold_start_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity: distinct test ids, those known from train, the cold rest and its percentage."""
    data = ShopData(spark, data_dir)
    parts = []
    for entity, col in (("user", "visitorid"), ("item", "itemid")):
        test_ids = data.test().select(F.col(col).alias("id")).distinct()
        train_ids = data.train().select(F.col(col).alias("id")).distinct().withColumn("_known", F.lit(1))
        parts.append(test_ids.join(train_ids, "id", "left").agg(
            F.count(F.lit(1)).alias("total"), F.count("_known").alias("known")
        ).select(F.lit(entity).alias("entity"), "total", "known"))
    out = parts[0].unionByName(parts[1])
    cold = F.col("total") - F.col("known")
    return out.select(
        "entity", "total", "known", cold.alias("cold"),
        F.coalesce(F.try_divide(100.0 * cold, F.col("total").cast("double")), F.lit(0.0)).alias("cold_pct"),
    )


COLD_START_RATES_SQL = with_base("""
WITH u AS (SELECT count(*) AS total, count(*) FILTER (WHERE visitorid IN (SELECT visitorid FROM tagged WHERE split = 'train')) AS known
           FROM (SELECT DISTINCT visitorid FROM tagged WHERE split = 'test')),
i AS (SELECT count(*) AS total, count(*) FILTER (WHERE itemid IN (SELECT itemid FROM tagged WHERE split = 'train')) AS known
      FROM (SELECT DISTINCT itemid FROM tagged WHERE split = 'test'))
SELECT 'user' AS entity, total, known, total - known AS cold,
       CASE WHEN total = 0 THEN 0 ELSE 100.0 * (total - known) / total END AS cold_pct FROM u
UNION ALL
SELECT 'item', total, known, total - known, CASE WHEN total = 0 THEN 0 ELSE 100.0 * (total - known) / total END FROM i""")


def alpha_sweep(spark: SparkSession, data_dir: str, alphas=(0.2, 0.3, 0.35, 0.4), k: int = 10) -> DataFrame:
    """Precision and recall at ``k`` of blended lists for several blend weights."""
    data = ShopData(spark, data_dir)
    truth = test_truth(data)
    scored = materialize(hybrid_candidates(data, truth.select("visitorid")))
    swept = scored.select(
        "visitorid", "itemid", "ranker_score", "mf_score",
        F.explode(F.array(*[F.lit(float(a)) for a in alphas])).alias("alpha"),
    )
    swept = swept.withColumn("score", blend(swept, F.col("alpha")))
    w = Window.partitionBy("alpha", "visitorid").orderBy(F.col("score").desc(), F.col("itemid"))
    lists = swept.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    t = truth.withColumn("_hit", F.lit(1))
    per = lists.join(t, ["visitorid", "itemid"], "left").groupBy("alpha", "visitorid").agg(
        F.count(F.lit(1)).alias("len"), F.count("_hit").alias("hits"))
    sizes = truth.groupBy("visitorid").agg(F.count(F.lit(1)).alias("n"))
    per = per.join(sizes, "visitorid")
    return per.groupBy("alpha").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg(F.col("hits") / F.col("len")).alias(f"precision_at_{k}"),
        F.avg(F.col("hits") / F.col("n")).alias(f"recall_at_{k}"),
    )


ALPHA_SWEEP_SQL = with_base(f"""
WITH {HYBRID_CTES},
truth AS (SELECT DISTINCT visitorid, itemid FROM tagged WHERE split = 'test' AND label = 1),
sz AS (SELECT visitorid, count(*) AS n FROM truth GROUP BY visitorid),
a AS (SELECT unnest([0.2, 0.3, 0.35, 0.4]) AS alpha),
s AS (SELECT a.alpha, h.visitorid, h.itemid,
             CASE WHEN mf_score IS NULL THEN ranker_score ELSE (1 - a.alpha) * ranker_score + a.alpha * mf_score END AS score
      FROM hyb h, a WHERE h.visitorid IN (SELECT visitorid FROM sz)),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY alpha, visitorid ORDER BY score DESC, itemid) AS r FROM s)
      WHERE r <= 10),
per AS (SELECT alpha, l.visitorid, count(*) AS len, count(t.itemid) AS hits
        FROM l LEFT JOIN truth t USING (visitorid, itemid) GROUP BY alpha, l.visitorid)
SELECT CAST(alpha AS DOUBLE) AS alpha, count(*) AS users, avg(hits / len) AS precision_at_10, avg(hits / n) AS recall_at_10
FROM per JOIN sz USING (visitorid) GROUP BY alpha""")


def evaluate_factors(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The factor model's report row: ranking, coverage, diversity and cold start; written as CSV.

    Empty metrics are reported as 0 and cold rates in percent.
    """
    data = ShopData(spark, data_dir)
    lists = filtered_lists(data)
    truth = test_truth(data)
    ks = (5, 10, 20)
    pr = {r["k"]: r for r in M.precision_recall_at_k(lists, truth, ks).collect()}
    cold_buyers = data.test_buyers().join(data.user_factor_ids(), "visitorid", "left_anti").count()
    hr = M.hit_rate_at_k(lists, truth, cold_buyers, (10,)).first()
    cov = M.catalog_coverage(lists, data.tables.item_factors().count()).first()
    div = M.list_diversity(diversity_lists(data)).first()
    cold = {r["entity"]: r["cold_pct"] for r in cold_start_rates(spark, data_dir).collect()}
    row = (
        int(pr[10]["users"] or 0), *(float(pr[k][c] or 0.0) for k in ks for c in ("precision_at_k", "recall_at_k")),
        float(hr["hit_rate"] or 0.0), int(cov["recommended_items"] or 0), float(cov["coverage"] or 0.0),
        int(div["lists"] or 0), float(div["diversity"] or 0.0),
        float(cold.get("user", 0.0)), float(cold.get("item", 0.0)),
    )
    report = spark.createDataFrame([row], (
        "users_evaluated bigint, " + "".join(f"precision_at_{k} double, recall_at_{k} double, " for k in ks)
        + "hit_rate_at_10 double, "
        "recommended_items bigint, catalog_coverage double, diversity_lists bigint, diversity double, "
        "cold_user_pct double, cold_item_pct double"))
    write_report(report, out_path or new_output_dir(spark, "factor-report"))
    return report


def purchase_reach(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Each later purchase traced back to the buyer's candidate list: its source there, or why it is missing.

    Lists are built from train events alone. No ranker can recommend what the lists lack, so
    the share of listed pairs is the best recall it can have; the shares go to ``report_dir``
    (by default a new folder in the work folder).
    """
    data = ShopData(spark, data_dir)
    train = data.train()
    pairs = materialize(bought_pairs(data.test()))
    lists = build_candidates(pairs, train, data.train_rows(), CANDIDATE_CAP)
    before = bought_pairs(train).withColumn("bought_before", F.lit(True))
    known = train.select("itemid").distinct().withColumn("known_item", F.lit(True))
    outcome = (F.when(F.col("source").isNotNull(), F.col("source"))
               .when(F.col("bought_before"), F.lit("bought_before"))
               .when(F.col("known_item").isNull(), F.lit("new_item"))
               .otherwise(F.lit("beyond_limit")))
    traced = materialize(pairs.join(lists, ["visitorid", "itemid"], "left").join(before, ["visitorid", "itemid"], "left")
                         .join(known, "itemid", "left")
                         .select("visitorid", "itemid", outcome.alias("outcome"), "cand_rank"))
    shares = traced.groupBy("outcome").agg(F.count(F.lit(1)).alias("pairs"))
    write_report(shares.withColumn("share", F.col("pairs") / F.lit(max(traced.count(), 1))),
                 report_dir or new_output_dir(spark, "purchase-reach"))
    return traced


PURCHASE_REACH_SQL = with_base("""
WITH pop AS (SELECT itemid, count(*) AS popularity FROM train_rows GROUP BY itemid),
truth AS (SELECT DISTINCT visitorid, itemid FROM tagged WHERE split = 'test' AND label = 1),
vis AS (SELECT DISTINCT visitorid FROM truth),
seen AS (SELECT visitorid, itemid, max(label) AS bought FROM tagged WHERE split = 'train' GROUP BY ALL),
listed AS (
  SELECT v.visitorid, p.itemid, CASE WHEN s.bought = 0 THEN 'history' ELSE 'popular' END AS source,
         row_number() OVER (PARTITION BY v.visitorid ORDER BY s.bought IS NULL, popularity DESC, p.itemid) AS cand_rank
  FROM vis v CROSS JOIN pop p LEFT JOIN seen s ON s.visitorid = v.visitorid AND s.itemid = p.itemid
  WHERE s.bought IS DISTINCT FROM 1)
SELECT t.visitorid, t.itemid,
       CASE WHEN cand_rank <= 200 THEN source WHEN s.bought = 1 THEN 'bought_before'
            WHEN t.itemid NOT IN (SELECT itemid FROM pop) THEN 'new_item' ELSE 'beyond_limit' END AS outcome,
       CASE WHEN cand_rank <= 200 THEN CAST(cand_rank AS INT) END AS cand_rank
FROM truth t LEFT JOIN listed l USING (visitorid, itemid) LEFT JOIN seen s USING (visitorid, itemid)""")
