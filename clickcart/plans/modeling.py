"""Model jobs: train, tune, explain and apply the purchase ranker; train factor models;
serve blended recommendations; and report model quality.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcart.models import ranker as R
from clickcart.models.collective import CollectiveParams
from clickcart.models.collective import train_collective_factors as fit_collective
from clickcart.models.factorization import (
    FactorModel,
    as_saved_layout,
    load_factors,
    save_factors,
    train_implicit_factors,
)
from clickcart.operators import metrics as M
from clickcart.operators.candidates import candidates as build_candidates
from clickcart.operators.events import ts_literal
from clickcart.operators.factors import factor_health, factor_scores
from clickcart.operators.features import candidate_features as serving_features
from clickcart.operators.joins import join_dimension
from clickcart.operators.ranks import global_row_number
from clickcart.plans.context import EVENT_TABLES, ShopData
from clickcart.plans.evaluation import ALPHA, blend, test_truth
from clickcart.plans.exploration import interaction_weights_of, side_features_of
from clickcart.plans.preparation import build_feature_tables
from clickcart.plans.serving import (
    CANDIDATE_CAP,
    MAX_N,
    candidate_feature_table,
    candidate_table,
    candidates_among,
    checked_requests,
)
from clickcart.schemas import SIDE_FEATURES
from clickcart.session import materialize, new_output_dir
from clickcart.sources.sinks import export_json, write_report, write_table

RANKER_VERSION = "v1"
EVAL_CANDIDATES = 100
CV_PARALLELISM = 3
CV_ROWS = 30_000_000  # training rows of the fits that run at once


def _features(data: ShopData):
    return build_feature_tables(data)


def fit_and_save_ranker(spark: SparkSession, data_dir: str, root: str | None = None, **params):
    """Train the ranker on train feature rows and save its bundle; returns (bundle path, test features)."""
    data = ShopData(spark, data_dir)
    train, test, stats = _features(data)
    model = R.fit(R.ranker_pipeline(**params), R.out_of_fold_rates(train))
    root = root or new_output_dir(spark, "ranker")
    path = R.save_bundle(spark, model, stats, root, RANKER_VERSION)
    data.shared_values(EVENT_TABLES)["ranker_bundle"] = path
    return path, model, test


def ranker_bundle(spark: SparkSession, data_dir: str) -> R.RankerBundle:
    """The ranker bundle trained on this data in this session, training it once if needed."""
    path = ShopData(spark, data_dir).shared_values(EVENT_TABLES).get("ranker_bundle")
    if path is None:
        path, _, _ = fit_and_save_ranker(spark, data_dir)
    return R.load_bundle(spark, path)


TEST_KEEP = ["visitorid", "itemid", "ts", "category_id", "label"]


def train_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted-tree ranker, save the bundle, score and report the test rows."""
    path, model, test = fit_and_save_ranker(spark, data_dir)
    scored = materialize(R.score(model, test, TEST_KEEP))
    s = scored.withColumnRenamed("ranker_score", "score")
    auc = M.roc_auc(s).first()["roc_auc"]
    ap = M.average_precision(s).first()["average_precision"]
    report = spark.createDataFrame([(auc, ap)], "roc_auc double, average_precision double")
    write_report(report, os.path.join(path, "test_report"))
    return scored


def ranker_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every candidate pair of the requested visitors with the saved ranker."""
    bundle = ranker_bundle(spark, data_dir)
    feats = candidate_feature_table(spark, data_dir)
    return R.score(bundle.model, feats, ["visitorid", "itemid"])


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen features ranked by their importance in the trained ranker."""
    bundle = ranker_bundle(spark, data_dir)
    pairs = R.feature_importance(bundle.model)
    df = spark.createDataFrame(pairs, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    # Sixteen rows: one window over them is trivial.
    return df.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")


def stratified_folds(train: DataFrame, folds: int = 3, seed: int = 42) -> DataFrame:
    """Add ``fold`` 0..folds-1, dealt round-robin within each label in a seeded hash order."""
    key = F.xxhash64(*[F.col(c) for c in train.columns], F.lit(seed))
    parts = []
    for lab in (0, 1):
        cls = train.where(F.col("label") == lab).withColumn("_h", key)
        ranked = global_row_number(cls, "_h", [], "_rn", uniform=True)
        parts.append(ranked.withColumn("fold", F.pmod(F.col("_rn"), F.lit(folds)).cast("int")).drop("_h", "_rn"))
    return parts[0].unionByName(parts[1])


def tune_ranker(spark: SparkSession, data_dir: str, depths=(5, 6), folds: int = 3) -> DataFrame:
    """Pick the tree depth by stratified 3-fold cross-validated ROC-AUC; score the winner on test.

    Folds and the final fit use the same number of boosting rounds, so the
    figures describe the kind of model that is saved.
    """
    data = ShopData(spark, data_dir)
    train, test, stats = _features(data)
    ready = R.prepare_training(R.out_of_fold_rates(train))
    prepared = materialize(stratified_folds(ready, folds))

    def fold_auc(depth: int, k: int):
        fit_part = prepared.where(F.col("fold") != k)
        val = prepared.where(F.col("fold") == k)
        model = R.ranker_pipeline(maxDepth=depth).fit(fit_part)
        return M.roc_auc(R.score(model, val, ["label"], "score")).first()["roc_auc"]

    # The fold fits are independent Spark jobs; running a few at once keeps
    # the cluster busy between the small stages of each boosting round. Each
    # keeps its rows in memory, so large ones, which are busy enough, take turns.
    tasks = [(d, k) for d in depths for k in range(folds)]
    at_once = max(1, min(len(tasks), CV_PARALLELISM, CV_ROWS // max(1, prepared.count())))
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        aucs = dict(zip(tasks, pool.map(lambda t: fold_auc(*t), tasks)))
    results = []
    for depth in depths:
        vals = [aucs[(depth, k)] for k in range(folds) if aucs[(depth, k)] is not None]
        results.append((depth, float(sum(vals) / len(vals)) if vals else float("nan")))
    best_depth = sorted(results, key=lambda r: (-r[1], r[0]))[0][0]
    model = R.ranker_pipeline(maxDepth=best_depth).fit(ready)
    R.save_bundle(spark, model, stats, new_output_dir(spark, "ranker-tuned"), RANKER_VERSION)
    test_auc = M.roc_auc(R.score(model, test, ["label"], "score")).first()["roc_auc"]
    rows = [(f"depth_{d}", auc, d == best_depth, float(test_auc) if d == best_depth and test_auc is not None else None)
            for d, auc in results]
    return spark.createDataFrame(rows, "setting string, cv_auc double, chosen boolean, test_auc double")


def train_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the logistic-regression baseline, save it, and score the test rows."""
    data = ShopData(spark, data_dir)
    train, test, _ = _features(data)
    model = R.fit(R.baseline_pipeline(), R.out_of_fold_rates(train))
    model.write().overwrite().save(os.path.join(new_output_dir(spark, "baseline"), "model"))
    return R.score(model, test, TEST_KEEP, "baseline_score")


def fit_and_save_factors(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    """Fit implicit ALS on train interaction weights; save vectors, id maps and reports. Returns the model's path."""
    data = ShopData(spark, data_dir)
    weights = materialize(interaction_weights_of(data.train_rows()))
    model = train_implicit_factors(weights)
    path = save_factors(model, root or new_output_dir(spark, "factors"), "v1")
    saved = load_factors(spark, path)
    write_report(factor_health(saved.users, "user").unionByName(factor_health(saved.items, "item")),
                 os.path.join(path, "health"))
    summary = weights.agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("visitorid").alias("users"),
        F.count_distinct("itemid").alias("items"), F.min("weight").alias("min_weight"),
        F.max("weight").alias("max_weight"))
    write_report(summary, os.path.join(path, "interactions"))
    return path


def train_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the factor model; returns its vectors as saved."""
    return as_saved_layout(load_factors(spark, fit_and_save_factors(spark, data_dir)))


def _ranked_lists(req: DataFrame, feats: DataFrame, bundle: R.RankerBundle, user_factors: DataFrame,
                  item_factors: DataFrame, alpha: float) -> DataFrame:
    """The best ``n_used`` candidates of each request, with all scores and the number of candidates scored."""
    scored = R.score(bundle.model, feats, ["visitorid", "itemid"])
    scored = factor_scores(scored, user_factors, item_factors)
    scored = scored.withColumn("score", blend(scored, alpha))
    counted = scored.withColumn("total_candidates_scored", F.count(F.lit(1)).over(Window.partitionBy("visitorid")))
    out = req.join(M.top_per_user(counted, MAX_N), "visitorid").where(F.col("rank") <= F.col("n_used"))
    return out.select("request_id", "visitorid", "user_type", "rank", "itemid", "score", "ranker_score",
                      "mf_score", "total_candidates_scored")


def recommend_from_saved(spark: SparkSession, data_dir: str, ranker_path: str, factors_path: str,
                         alpha: float = ALPHA, cap: int = CANDIDATE_CAP, requests: DataFrame | None = None) -> DataFrame:
    """Serve every valid request from a ranker and a factor model saved earlier, perhaps by another session.

    ``requests`` (``request_id``, ``visitorid``, ``n``) may be any table; by default the stored ones are served.
    Candidates are items that the factor model knows; a visitor it knows is warm.
    """
    data = ShopData(spark, data_dir)
    bundle, factors = R.load_bundle(spark, ranker_path), load_factors(spark, factors_path)
    known = factors.users.select("visitorid", F.lit(True).alias("_known"))
    req = materialize(checked_requests(data, requests).where(F.col("status") == "ok").join(known, "visitorid", "left")
                      .withColumn("user_type", F.when(F.col("_known"), "warm").otherwise("cold")))
    cands = materialize(candidates_among(data, req.select("visitorid"), factors.items, cap))
    feats = serving_features(cands, data.category_rows(), data.span[2])
    return _ranked_lists(req, feats, bundle, factors.users, factors.items, alpha)


def serve_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both models, then answer every valid request from the saved copies alone."""
    ranker_path, _, _ = fit_and_save_ranker(spark, data_dir)
    return recommend_from_saved(spark, data_dir, ranker_path, fit_and_save_factors(spark, data_dir))


def recommend_for_requests(spark: SparkSession, data_dir: str, alpha: float = ALPHA,
                           cap: int = CANDIDATE_CAP) -> DataFrame:
    """Serve every valid request: candidates, ranker and factor scores blended, top n per request.

    Valid: n (default 5) within 1..50 and a visitor with events. One row per
    (request, rank) with the three scores and the number of candidates scored.
    """
    data = ShopData(spark, data_dir)
    req = materialize(checked_requests(data).where(F.col("status") == "ok"))
    # Candidates depend on the visitor only, so the requested visitors' shared
    # candidate table serves; unknown visitors have no valid request.
    feats = candidate_feature_table(spark, data_dir, cap).join(
        req.select("visitorid").distinct(), "visitorid", "left_semi")
    bundle = ranker_bundle(spark, data_dir)
    out = materialize(_ranked_lists(req, feats, bundle, data.tables.user_factors(), data.tables.item_factors(), alpha))
    export_json(recommendation_records(out), new_output_dir(spark, "recommendations"))
    return out


def recommendation_records(recs: DataFrame) -> DataFrame:
    """One nested record per request: user, type, ranked items with scores, candidates scored."""
    return recs.groupBy("request_id", "visitorid", "user_type").agg(
        F.sort_array(F.collect_list(F.struct("rank", "itemid", "score", "ranker_score", "mf_score")))
        .alias("recommendations"),
        F.max("total_candidates_scored").alias("total_candidates_scored"),
    ).withColumnRenamed("visitorid", "user_id")


def basic_candidate_features(spark: SparkSession, data_dir: str, as_of_ms: int | None = None,
                             cap: int = CANDIDATE_CAP) -> DataFrame:
    """The earlier seven-feature set for every candidate, with recency as of ``as_of_ms``.

    Category and popularities come from each item's first category row; the
    visitor count is the number of rows of the (visitor, item) pair; recency
    is hours from the pair's last row to ``as_of`` (default: the latest event),
    9999 when never touched.
    """
    data = ShopData(spark, data_dir)
    as_of = as_of_ms if as_of_ms is not None else data.span[2]
    cands = candidate_table(spark, data_dir, cap)
    all_rows = data.category_rows()
    order_key = F.struct(F.col("ts"), F.col("event").isNotNull(), F.coalesce(F.col("event"), F.lit("")),
                         F.col("category_id"))
    first = all_rows.groupBy("itemid").agg(F.min_by("category_id", order_key).alias("category_id"),
                                           F.count(F.lit(1)).alias("item_popularity"))
    cat_pop = all_rows.groupBy("category_id").agg(F.count(F.lit(1)).alias("category_popularity"))
    pair = all_rows.join(cands.select("visitorid").distinct(), "visitorid", "left_semi").groupBy(
        "visitorid", "itemid").agg(F.count(F.lit(1)).alias("user_event_count"),
                                   F.max("timestamp").alias("_last"))
    ts = ts_literal(as_of)
    out = join_dimension(cands, materialize(first), "itemid", "left")
    out = join_dimension(out, materialize(cat_pop), "category_id", "left").join(
        pair, ["visitorid", "itemid"], "left")
    return out.select(
        "visitorid", "itemid",
        F.coalesce(F.col("category_id"), F.lit(-1).cast("bigint")).alias("category_id"),
        F.hour(ts).cast("int").alias("hour"), F.weekday(ts).cast("int").alias("dayofweek"),
        F.coalesce(F.col("item_popularity"), F.lit(0).cast("bigint")).alias("item_popularity"),
        F.coalesce(F.col("category_popularity"), F.lit(0).cast("bigint")).alias("category_popularity"),
        F.coalesce(F.col("user_event_count"), F.lit(0).cast("bigint")).alias("user_event_count"),
        F.coalesce((F.lit(as_of) - F.col("_last")).cast("double") / F.lit(3_600_000.0), F.lit(9999.0))
        .alias("hours_since_last"),
    )


def evaluate_ranker(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (5, 10, 20)) -> DataFrame:
    """One row of figures: test classification quality and ranking quality on popularity candidates.

    Candidates are built from train events only, 100 per test buyer, and
    scored with serving features from train rows.
    """
    data = ShopData(spark, data_dir)
    bundle = ranker_bundle(spark, data_dir)
    _, test, _ = _features(data)
    scored = materialize(R.score(bundle.model, test, ["visitorid", "itemid", "label"], "score"))
    auc = M.roc_auc(scored).first()
    ap = M.average_precision(scored).first()
    summ = M.score_summary(scored).first()
    buyers = data.test_buyers().select("visitorid")
    train_rows = data.train_rows()
    cands = materialize(build_candidates(buyers, data.train(), train_rows, EVAL_CANDIDATES))
    feats = serving_features(cands, train_rows, data.split.cutoff_ms)
    cs = R.score(bundle.model, feats, ["visitorid", "itemid"], "score")
    lists = M.top_per_user(cs, max(ks))
    pr = sorted(M.precision_recall_at_k(lists, test_truth(data), ks).collect(), key=lambda r: r["k"])
    pos = scored.agg(F.avg("label")).first()[0]
    row = (
        auc["roc_auc"], auc["margin"], ap["average_precision"], ap["base_rate"], ap["lift"],
        summ["min_score"], summ["max_score"], summ["mean_score"], summ["median_score"],
        *(r[c] for r in pr for c in ("precision_at_k", "recall_at_k")), int(pr[0]["users"] or 0),
        int(summ["rows"] or 0), float(pos) if pos is not None else None, EVAL_CANDIDATES,
    )
    return spark.createDataFrame([row], (
        "roc_auc double, auc_margin double, average_precision double, base_rate double, lift double, "
        "min_score double, max_score double, mean_score double, median_score double, "
        + "".join(f"precision_at_{k} double, recall_at_{k} double, " for k in sorted(ks)) + "users_evaluated bigint, "
        "test_rows bigint, positive_rate double, candidates_per_user int"))


def _relative(value, base):
    """(value - base) / base, or None when either is missing or the base is 0."""
    if value is None or base is None or base == 0:
        return None
    return (value - base) / base


def compare_models(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """ROC-AUC, average precision and precision/recall at k per model, with relative changes.

    Models, in order: logistic baseline, boosted-tree ranker, factor model
    and the blend of ranker and factor scores. Classification figures use
    test feature rows; ranking figures rank each test buyer's test items by
    the model's best score for the item. All models are judged on the same
    ``rows``: those for which the factor model has a score.
    """
    data = ShopData(spark, data_dir)
    train, test, _ = _features(data)
    base = R.fit(R.baseline_pipeline(), R.out_of_fold_rates(train))
    bundle = ranker_bundle(spark, data_dir)
    keep = ["visitorid", "itemid", "label"]
    s = R.score(base, test, test.columns, "baseline")
    s = R.score(bundle.model, s, keep + ["baseline"], "ranker_score")
    s = factor_scores(s, data.tables.user_factors(), data.tables.item_factors())
    s = materialize(s.withColumn("hybrid", blend(s, ALPHA)).where(F.col("mf_score").isNotNull()))
    common = s.count()
    truth = test_truth(data)
    models = [("baseline", "baseline"), ("ranker", "ranker_score"), ("factors", "mf_score"), ("hybrid", "hybrid")]
    rows = []
    for name, col in models:
        sc = s.select("visitorid", "itemid", "label", F.col(col).alias("score"))
        auc = M.roc_auc(sc).first()["roc_auc"]
        ap = M.average_precision(sc).first()["average_precision"]
        best = sc.groupBy("visitorid", "itemid").agg(F.max("score").alias("score"))
        best = best.join(truth.select("visitorid").distinct(), "visitorid", "left_semi")
        pr = M.precision_recall_at_k(M.top_per_user(best, k), truth, (k,)).first()
        rows.append((name, auc, ap, pr["precision_at_k"], pr["recall_at_k"]))
    out = []
    first = rows[0]
    for i, (name, auc, ap, p, r) in enumerate(rows):
        prev = rows[i - 1] if i > 0 else None
        out.append((i + 1, name, auc, ap, p, r,
                    _relative(auc, prev[1]) if prev else None, _relative(ap, prev[2]) if prev else None,
                    _relative(auc, first[1]), _relative(ap, first[2]), common))
    return spark.createDataFrame(out, (
        f"position int, model string, roc_auc double, average_precision double, precision_at_{k} double, "
        f"recall_at_{k} double, auc_change_vs_previous double, ap_change_vs_previous double, "
        "auc_change_vs_first double, ap_change_vs_first double, rows bigint"))


def train_collective_factors(spark: SparkSession, data_dir: str, params: CollectiveParams | None = None) -> DataFrame:
    """Fit factors jointly with six item side features; save and return (kind, id, factors)."""
    data = ShopData(spark, data_dir)
    rows = data.train_rows()
    weights = interaction_weights_of(rows)
    side = materialize(side_features_of(rows, data.split.cutoff_ms))
    users, items = fit_collective(weights, side, SIDE_FEATURES, params)
    path = new_output_dir(spark, "collective-factors")
    write_table(users, os.path.join(path, "user_factors"))
    write_table(items, os.path.join(path, "item_factors"))
    saved = FactorModel(spark.read.parquet(os.path.join(path, "user_factors")),
                        spark.read.parquet(os.path.join(path, "item_factors")), None, None)
    return as_saved_layout(saved)
