"""Classification, ranking, coverage and diversity metrics as DataFrame operators.

Curve metrics share one table: rows grouped by distinct score, with running
true and false positive counts in descending score order (see
``running_totals_desc``: no single task sorts all scores). Ranking metrics take
any ``(visitorid, rank, itemid)`` lists and ``(visitorid, itemid)`` truth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcart.functions.columns import safe_ratio
from clickcart.operators.ranks import median, running_totals_desc, value_stats
from clickcart.session import materialize

# ------------------------------------------------------------ score curves


def score_points(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row per distinct score: pos, neg at that score and tp, fp at score >= it."""
    counts = scored.groupBy(F.col(score).alias("threshold")).agg(
        F.sum(F.col(label)).cast("bigint").alias("pos"),
        F.sum(1 - F.col(label)).cast("bigint").alias("neg"),
    )
    cum = running_totals_desc(counts, "threshold", ["pos", "neg"])
    return cum.withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp")


def class_totals(points: DataFrame) -> tuple[int, int]:
    """(P, N) from a ``score_points`` table, as numbers."""
    row = points.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    return int(row["P"] or 0), int(row["N"] or 0)


def roc_curve(scored: DataFrame) -> DataFrame:
    """(threshold, tp, fp, tpr, fpr) for every distinct score; empty when a class is empty."""
    pts = score_points(scored)
    p, n = class_totals(pts)
    if p == 0 or n == 0:
        pts = pts.where(F.lit(False))
    return pts.select(
        "threshold", "tp", "fp",
        (F.col("tp") / F.lit(max(p, 1))).alias("tpr"),
        (F.col("fp") / F.lit(max(n, 1))).alias("fpr"),
    )


def roc_auc(scored: DataFrame) -> DataFrame:
    """(positives, negatives, roc_auc, margin); ties count one half."""
    pts = score_points(scored)
    agg = pts.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("negatives"),
        F.sum(F.col("neg").cast("double") * (F.col("tp") - F.col("pos") / 2.0)).alias("a"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("a") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
    )
    return agg.select("positives", "negatives", auc.alias("roc_auc"), (auc - 0.5).alias("margin"))


def pr_curve(scored: DataFrame) -> DataFrame:
    """(threshold, tp, fp, precision, recall); empty when there is no positive."""
    pts = score_points(scored)
    p, _ = class_totals(pts)
    if p == 0:
        pts = pts.where(F.lit(False))
    return pts.select(
        "threshold", "tp", "fp",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        (F.col("tp") / F.lit(max(p, 1))).alias("recall"),
    )


def average_precision(scored: DataFrame) -> DataFrame:
    """Step-wise average precision, base rate and lift; null without positives."""
    pts = score_points(scored)
    agg = pts.agg(
        F.sum(F.col("pos") * (F.col("tp") / (F.col("tp") + F.col("fp")))).alias("s"),
        F.coalesce(F.sum("pos"), F.lit(0)).alias("P"),
        F.coalesce(F.sum("neg"), F.lit(0)).alias("N"),
    )
    has = F.col("P") > 0
    ap_col = F.when(has, F.col("s") / F.col("P"))
    base = F.when(has, F.col("P") / (F.col("P") + F.col("N")))
    return agg.select(ap_col.alias("average_precision"), base.alias("base_rate"), (ap_col / base).alias("lift"))


def pr_auc(scored: DataFrame) -> DataFrame:
    """Trapezoid area under the precision-recall curve starting at (0, 1); null without positives."""
    pts = score_points(scored)
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    prev_n = F.col("tp") + F.col("fp") - F.col("pos") - F.col("neg")
    prev = F.when(prev_n == 0, F.lit(1.0)).otherwise((F.col("tp") - F.col("pos")) / prev_n)
    agg = pts.agg(F.sum(F.col("pos") * (prec + prev) / 2.0).alias("s"), F.coalesce(F.sum("pos"), F.lit(0)).alias("P"))
    return agg.select(F.when(F.col("P") > 0, F.col("s") / F.col("P")).alias("pr_auc"))


def confusion_matrix(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """tp, fp, fn, tn at score >= threshold; accuracy, precision, recall (0 on empty denominators)."""
    pred = F.col("score") >= F.lit(threshold)
    pos = F.col("label") == 1
    c = scored.agg(
        F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"), F.count_if(~pred & ~pos).alias("tn"),
    )
    return c.select(
        "tp", "fp", "fn", "tn",
        safe_ratio(F.col("tp") + F.col("tn"), F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("accuracy"),
        F.coalesce(safe_ratio("tp", F.col("tp") + F.col("fp")), F.lit(0.0)).alias("precision"),
        F.coalesce(safe_ratio("tp", F.col("tp") + F.col("fn")), F.lit(0.0)).alias("recall"),
    )


def threshold_sweep(scored: DataFrame, thresholds: list[float]) -> DataFrame:
    """Confusion counts, precision and recall per threshold, in one aggregation pass."""
    pos = F.col("label") == 1
    aggs = []
    for i, t in enumerate(thresholds):
        pred = F.col("score") >= F.lit(float(t))
        aggs += [F.count_if(pred & pos).alias(f"tp{i}"), F.count_if(pred & ~pos).alias(f"fp{i}"),
                 F.count_if(~pred & pos).alias(f"fn{i}")]
    wide = scored.agg(*aggs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tp{i}").alias("tp"),
                 F.col(f"fp{i}").alias("fp"), F.col(f"fn{i}").alias("fn"))
        for i, t in enumerate(thresholds)
    ])).alias("x")).select("x.*")
    return long.select(
        "threshold", "tp", "fp", "fn",
        F.coalesce(safe_ratio("tp", F.col("tp") + F.col("fp")), F.lit(0.0)).alias("precision"),
        F.coalesce(safe_ratio("tp", F.col("tp") + F.col("fn")), F.lit(0.0)).alias("recall"),
    )


def score_summary(scored: DataFrame) -> DataFrame:
    """rows, min, max, mean and exact median of ``score``."""
    spark = scored.sparkSession
    agg = scored.agg(
        F.count("score").alias("rows"), F.min("score").alias("min_score"),
        F.max("score").alias("max_score"), F.avg("score").alias("mean_score"),
    ).first()
    med = median(scored, "score", (agg["rows"], agg["min_score"], agg["max_score"]))
    return spark.createDataFrame(
        [(agg["rows"], agg["min_score"], agg["max_score"], agg["mean_score"], med)],
        "rows bigint, min_score double, max_score double, mean_score double, median_score double",
    )


def score_histogram(scored: DataFrame, bins: int = 50) -> DataFrame:
    """Per label: equal-width bins over that class's own [min, max], size and median."""
    spark = scored.sparkSession
    parts = []
    for lab in (0, 1):
        cls = scored.where(F.col("label") == lab)
        n, lo, hi = value_stats(cls, "score")
        if n == 0:
            continue
        med = median(cls, "score", (n, lo, hi))
        width = (hi - lo) / bins
        if hi == lo:
            b = F.lit(1)
        else:
            b = F.least(F.floor((F.col("score") - F.lit(lo)) / F.lit(hi - lo) * F.lit(bins)) + 1, F.lit(bins))
        counts = cls.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
        grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
        part = grid.join(counts, "bin", "left").select(
            F.lit(lab).cast("int").alias("label"), "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            F.lit(n).cast("bigint").alias("class_rows"),
            F.lit(med).cast("double").alias("class_median"),
        )
        parts.append(part)
    if not parts:
        return spark.createDataFrame(
            [], "label int, bin int, lower double, upper double, count bigint, class_rows bigint, class_median double"
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def equal_width_bins(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Add ``bin`` 1..bins over [min, max] of ``col``; all 1 when min = max."""
    n, lo, hi = value_stats(df, col)
    if n == 0 or lo == hi:
        return df.withColumn("bin", F.lit(1))
    b = F.least(F.floor((F.col(col) - F.lit(lo)) / F.lit(float(hi - lo)) * F.lit(bins)) + 1, F.lit(bins))
    return df.withColumn("bin", b.cast("int"))


# --------------------------------------------------------- ranking metrics


def per_user_hits(lists: DataFrame, truth: DataFrame, ks: list[int]) -> DataFrame:
    """Per visitor with a non-empty list: list length, truth size and hits within each k."""
    t = truth.select("visitorid", "itemid").distinct().withColumn("_hit", F.lit(1))
    sizes = truth.select("visitorid", "itemid").distinct().groupBy("visitorid").agg(
        F.count(F.lit(1)).alias("truth_size"))
    marked = lists.join(t, ["visitorid", "itemid"], "left")
    hit = F.col("_hit").isNotNull()
    per = marked.groupBy("visitorid").agg(
        F.count(F.lit(1)).alias("list_len"),
        *[F.count_if(hit & (F.col("rank") <= k)).alias(f"hits_{k}") for k in ks],
    )
    return per.join(sizes, "visitorid", "left").fillna(0, ["truth_size"])


def precision_recall_at_k(lists: DataFrame, truth: DataFrame, ks=(5, 10, 20)) -> DataFrame:
    """Per k: users evaluated, mean precision (hits / min(k, list length)) and mean recall."""
    ks = list(ks)
    per = per_user_hits(lists, truth, ks)
    long = per.select(
        "visitorid", "list_len", "truth_size",
        F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"hits_{k}").alias("hits")) for k in ks])).alias("x"),
    ).select("visitorid", "list_len", "truth_size", "x.k", "x.hits")
    res = long.groupBy("k").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg(F.col("hits") / F.least(F.col("k"), F.col("list_len"))).alias("precision_at_k"),
        F.avg(safe_ratio("hits", "truth_size")).alias("recall_at_k"),
    )
    grid = lists.sparkSession.createDataFrame([(k,) for k in ks], "k int")
    return grid.join(res, "k", "left").select(
        F.col("k").cast("int"), F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users"),
        "precision_at_k", "recall_at_k",
    )


def hit_rate_at_k(lists: DataFrame, truth: DataFrame, skipped: int, ks=(5, 10, 20)) -> DataFrame:
    """Per k: evaluated visitors, skipped cold visitors and the share with a hit."""
    ks = list(ks)
    per = per_user_hits(lists, truth, ks)
    agg = per.agg(
        F.count(F.lit(1)).alias("evaluated"),
        *[F.avg((F.col(f"hits_{k}") > 0).cast("double")).alias(f"hr_{k}") for k in ks],
    )
    return agg.select(
        F.explode(F.array(*[
            F.struct(F.lit(k).cast("int").alias("k"), F.col("evaluated").cast("bigint").alias("evaluated"),
                     F.lit(skipped).cast("bigint").alias("skipped_cold"), F.col(f"hr_{k}").alias("hit_rate"))
            for k in ks
        ])).alias("x")
    ).select("x.*")


def catalog_coverage(lists: DataFrame, catalog_items: int) -> DataFrame:
    """Lists, distinct recommended items, catalogue size and their share."""
    agg = lists.agg(
        F.count_distinct("visitorid").alias("lists"), F.count_distinct("itemid").alias("recommended_items")
    )
    return agg.select(
        "lists", "recommended_items", F.lit(catalog_items).cast("bigint").alias("catalog_items"),
        safe_ratio("recommended_items", F.lit(catalog_items)).alias("coverage"),
    )


def _overlapping_lists(lists: DataFrame) -> tuple[DataFrame, int]:
    """Jaccard similarity ``j`` of each pair of lists that share an item, and the number of lists."""
    sizes = lists.groupBy("visitorid").agg(F.count(F.lit(1)).alias("size"))
    a = lists.select(F.col("visitorid").alias("u1"), "itemid")
    b = lists.select(F.col("visitorid").alias("u2"), "itemid")
    shared = a.join(b, "itemid").where(F.col("u1") < F.col("u2")).groupBy("u1", "u2").agg(
        F.count(F.lit(1)).alias("inter"))
    s1 = sizes.select(F.col("visitorid").alias("u1"), F.col("size").alias("n1"))
    s2 = sizes.select(F.col("visitorid").alias("u2"), F.col("size").alias("n2"))
    sims = shared.join(s1, "u1").join(s2, "u2").select(
        (F.col("inter") / (F.col("n1") + F.col("n2") - F.col("inter"))).alias("j"))
    return sims, sizes.count()


def list_similarity_histogram(lists: DataFrame, bins: int = 30) -> DataFrame:
    """Counts of list pairs in ``bins`` equal bins between the lowest and highest similarity.

    Pairs without a shared item have similarity 0; they are counted, never
    built. Fewer than two lists give no rows.
    """
    sims, m = _overlapping_lists(lists)
    sims = materialize(sims)
    seen = sims.agg(F.count(F.lit(1)).alias("n"), F.min("j").alias("lo"), F.max("j").alias("hi")).first()
    disjoint = m * (m - 1) // 2 - seen["n"]
    low, high = (0.0 if disjoint else seen["lo"]), seen["hi"] or 0.0
    place = F.lit(1) if high == low else F.least(
        F.floor((F.col("j") - F.lit(low)) / F.lit(high - low) * bins) + 1, F.lit(bins))
    counts = sims.groupBy(place.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    edge = lambda b: F.lit(low) + (F.lit(high) - F.lit(low)) * b / bins
    every = lists.sparkSession.range(1, bins + 1 if m > 1 else 1).select(F.col("id").cast("int").alias("bin"))
    return every.join(F.broadcast(counts), "bin", "left").select(
        "bin", edge(F.col("bin") - 1).alias("lower"), edge(F.col("bin")).alias("upper"),
        (F.coalesce("n", F.lit(0)) + F.when(F.col("bin") == 1, F.lit(disjoint)).otherwise(F.lit(0)))
        .cast("bigint").alias("count"))


def list_diversity(lists: DataFrame) -> DataFrame:
    """One minus the mean Jaccard similarity over all unordered pairs of lists.

    Only pairs sharing an item are joined; disjoint pairs add similarity 0 and
    are counted arithmetically, so no pair list is ever built.
    """
    sims, m = _overlapping_lists(lists)
    sum_j = sims.agg(F.coalesce(F.sum("j"), F.lit(0.0)).alias("s")).first()["s"]
    out = lists.sparkSession.createDataFrame(
        [(m, m * (m - 1) // 2, float(sum_j))], "lists bigint, pairs bigint, sum_j double")
    mean = F.when(F.col("pairs") > 0, F.col("sum_j") / F.col("pairs"))
    return out.select(
        "lists", "pairs", mean.alias("mean_similarity"),
        F.when(F.col("pairs") > 0, 1.0 - mean).otherwise(F.lit(0.0)).alias("diversity"),
    )


def top_per_user(scored: DataFrame, n: int, score: str = "score") -> DataFrame:
    """Keep the best ``n`` rows per visitor by score descending, then itemid; add ``rank``."""
    w = Window.partitionBy("visitorid").orderBy(F.col(score).desc(), F.col("itemid"))
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
