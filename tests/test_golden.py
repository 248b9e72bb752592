"""Hand-worked expected values on tiny inputs built by the tests themselves."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clickcart import schemas
from clickcart.operators import metrics as M
from clickcart.plans import evaluation as E
from clickcart.plans import exploration as X
from clickcart.plans import preparation as P
from clickcart.plans import serving as S

EPOCH = dt.datetime(1970, 1, 1)


def ms(text: str) -> int:
    return int((dt.datetime.fromisoformat(text) - EPOCH).total_seconds() * 1000)


# Fifteen events: the last three fall after the 80% cutoff. Item 20 has two
# categories, item 40 none, item 50 appears only in the test period.
EVENTS = [
    ("2015-06-01 08:59:59", 1, "view", 10),
    ("2015-06-01 09:00:00", 1, "addtocart", 10),
    ("2015-06-01 09:00:00", 1, "transaction", 10),
    ("2015-06-02 17:59:59", 2, "view", 20),
    ("2015-06-03 11:59:59", 2, "view", 10),
    ("2015-06-03 12:00:00", 3, "view", 30),
    ("2015-06-05 18:00:00", 1, "view", 20),
    ("2015-06-06 23:59:59", 3, "view", 40),
    ("2015-06-07 00:00:00", 2, "transaction", 20),
    ("2015-06-08 10:00:00", 3, "view", 30),
    ("2015-06-09 20:00:00", 1, "view", 30),
    ("2015-06-10 12:00:00", 2, "view", 10),
    ("2015-06-11 12:00:00", 1, "transaction", 30),
    ("2015-06-12 19:00:00", 4, "view", 20),
    ("2015-06-13 07:00:00", 4, "transaction", 50),
]
CATEGORIES = [(10, "1"), (20, "1"), (20, "2"), (30, "2"), (50, "3")]


@pytest.fixture(scope="module")
def golden_dir(spark):
    folder = tempfile.mkdtemp(prefix="golden-")
    ev = [(ms(t), v, e, i, None) for t, v, e, i in EVENTS]
    spark.createDataFrame(ev, schemas.VISITOR_EVENTS).coalesce(1).write.parquet(
        os.path.join(folder, "visitor_events.parquet"))
    shard1 = [(0, i, "categoryid", c) for i, c in CATEGORIES] + [(0, 10, "888", "n12.000 abc")]
    shard2 = [(0, 10, "categoryid", "1")]
    spark.createDataFrame(shard1, schemas.ITEM_PROPERTIES).write.parquet(os.path.join(folder, "item_properties_1.parquet"))
    spark.createDataFrame(shard2, schemas.ITEM_PROPERTIES).write.parquet(os.path.join(folder, "item_properties_2.parquet"))
    factors = [(v, [0.5, 0.25]) for v in (1, 2, 3)]
    spark.createDataFrame(factors, schemas.USER_FACTORS).write.parquet(os.path.join(folder, "user_factors.parquet"))
    items = [(i, [0.25, 0.5]) for i in (10, 20, 30, 40)]
    spark.createDataFrame(items, schemas.ITEM_FACTORS).write.parquet(os.path.join(folder, "item_factors.parquet"))
    req = [(1, dt.datetime(2015, 6, 14), v, 3) for v in (1, 2, 3, 4)]
    spark.createDataFrame(req, schemas.RECOMMEND_REQUESTS).write.parquet(
        os.path.join(folder, "recommend_requests.parquet"))
    return folder


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_item_stats(spark, golden_dir):
    got = rows(P.item_train_stats(spark, golden_dir), "itemid", "item_popularity", "purchases", "recent_item_popularity")
    assert got == [(10, 5, 1, 1), (20, 6, 2, 4), (30, 3, 0, 3), (40, 1, 0, 1)]


def test_category_and_user_stats(spark, golden_dir):
    cats = rows(P.category_train_stats(spark, golden_dir), "category_id", "category_popularity", "purchases")
    assert cats == [(-1, 1, 0), (1, 8, 2), (2, 6, 1)]
    users = rows(P.user_train_stats(spark, golden_dir), "visitorid", "user_event_count", "purchases")
    assert users == [(1, 6, 1), (2, 6, 2), (3, 3, 0)]


def test_split_weekday_and_ratio(spark, golden_dir):
    split = {(r["visitorid"], r["itemid"], r["ts"]): r["split"] for r in P.temporal_split(spark, golden_dir).collect()}
    assert sum(1 for s in split.values() if s == "test") == 3
    cal = P.calendar_features(spark, golden_dir).where(F.col("itemid") == 40).first()
    assert cal["dayofweek"] == 5 and cal["is_weekend"] == 1
    ratio = {(r["itemid"], r["category_id"]): r["item_popularity_ratio"]
             for r in P.item_popularity_ratio(spark, golden_dir).collect()}
    assert ratio[(20, 1)] == pytest.approx(0.857143, abs=1e-6)
    assert ratio[(20, 2)] == pytest.approx(1.090909, abs=1e-6)
    assert ratio[(50, 3)] == 0.0


def test_running_counts(spark, golden_dir):
    got = {(r["visitorid"], r["itemid"], r["category_id"], r["ts"]): (r["user_item_interaction_count"],
                                                                       r["user_category_affinity"])
           for r in P.running_interaction_counts(spark, golden_dir).collect()}
    t = dt.datetime.fromisoformat
    assert got[(1, 20, 1, t("2015-06-05 18:00:00"))] == (0, 3)
    assert got[(2, 20, 2, t("2015-06-07 00:00:00"))] == (3, 1)
    assert got[(2, 10, 1, t("2015-06-10 12:00:00"))] == (1, 3)


def test_weights(spark, golden_dir):
    got = rows(X.interaction_weights(spark, golden_dir), "visitorid", "itemid", "weight")
    assert got == [(1, 10, 12.0), (1, 20, 2.0), (1, 30, 1.0), (2, 10, 2.0), (2, 20, 22.0), (3, 30, 2.0), (3, 40, 1.0)]


def test_candidates_with_cap(spark, golden_dir):
    got = S.candidates(spark, golden_dir, cap=3)
    lists = {}
    for r in got.orderBy("visitorid", "cand_rank").collect():
        lists.setdefault(r["visitorid"], []).append(r["itemid"])
    # Popularity over all category rows of allow-listed items: 20 -> 8, 10 -> 5, 30 -> 4, 40 -> 1.
    assert lists[1] == [20, 40]
    assert lists[2] == [10, 30, 40]
    assert lists[3] == [30, 40, 20]
    assert lists[4] == [20, 10, 30]


def test_cold_start(spark, golden_dir):
    got = {r["entity"]: (r["total"], r["known"], r["cold"]) for r in E.cold_start_rates(spark, golden_dir).collect()}
    assert got == {"user": (2, 1, 1), "item": (3, 2, 1)}


def test_classification_metrics(spark):
    data = [(0.9, 1), (0.8, 0), (0.8, 1), (0.5, 0), (0.4, 1), (0.4, 0), (0.2, 0), (0.1, 0)]
    scored = spark.createDataFrame(data, "score double, label int")
    assert M.roc_auc(scored).first()["roc_auc"] == pytest.approx(0.8)
    assert M.average_precision(scored).first()["average_precision"] == pytest.approx(0.722222, abs=1e-6)
    assert M.pr_auc(scored).first()["pr_auc"] == pytest.approx(0.777778, abs=1e-6)
    summary = M.score_summary(scored).first()
    assert summary["mean_score"] == pytest.approx(0.5125) and summary["median_score"] == pytest.approx(0.45)
    cm = M.confusion_matrix(scored, 0.5).first()
    assert (cm["tp"], cm["fp"], cm["fn"], cm["tn"]) == (2, 2, 1, 3)


def test_ranking_metrics(spark):
    lists = spark.createDataFrame(
        [("A", r, i) for r, i in enumerate([1, 2, 3], 1)] + [("B", r, i) for r, i in enumerate([4, 5, 6, 7, 8, 9], 1)],
        "visitorid string, rank int, itemid long")
    truth = spark.createDataFrame([("A", 2), ("A", 9), ("B", 9)], "visitorid string, itemid long")
    pr = {r["k"]: r for r in M.precision_recall_at_k(lists, truth, (5, 10)).collect()}
    assert pr[5]["precision_at_k"] == pytest.approx(1 / 6) and pr[5]["recall_at_k"] == pytest.approx(0.25)
    assert pr[10]["precision_at_k"] == pytest.approx(0.25) and pr[10]["recall_at_k"] == pytest.approx(0.75)
    hr = {r["k"]: r["hit_rate"] for r in M.hit_rate_at_k(lists, truth, 0, (5, 10)).collect()}
    assert hr == {5: 0.5, 10: 1.0}


def test_coverage_and_diversity(spark):
    lists = spark.createDataFrame(
        [(1, 1, 1), (1, 2, 2), (1, 3, 3), (2, 1, 2), (2, 2, 3), (2, 3, 4), (3, 1, 5)],
        "visitorid long, rank int, itemid long")
    assert M.catalog_coverage(lists, 10).first()["coverage"] == pytest.approx(0.5)
    div = M.list_diversity(lists).first()
    assert div["pairs"] == 3 and div["diversity"] == pytest.approx(0.833333, abs=1e-6)


def test_blend_matches_published_example(spark):
    df = spark.createDataFrame([(0.000004239249767015611, 0.000566712231375277)], "ranker_score double, mf_score double")
    got = df.select(E.blend(df, 0.3).alias("s")).first()["s"]
    assert got == pytest.approx(0.00017298114424949405, rel=1e-12)
    df = spark.createDataFrame([(0.25, None)], "ranker_score double, mf_score double")
    assert df.select(E.blend(df, 0.3).alias("s")).first()["s"] == 0.25


def test_text_timestamps_parse_as_utc(spark):
    from clickcart.operators.events import clean_events

    df = spark.createDataFrame(
        [("2015-06-01 08:59:59", 1, "view", 10, None), (None, 2, "view", 3, None),
         ("2015-03-08 02:30:00", 3, "transaction", 4, 7)],
        "timestamp string, visitorid long, event string, itemid long, transactionid long")
    got = sorted((r["timestamp"], r["ts"], r["label"]) for r in clean_events(df).collect())
    assert got == [(ms("2015-03-08 02:30:00"), dt.datetime(2015, 3, 8, 2, 30), 1),
                   (ms("2015-06-01 08:59:59"), dt.datetime(2015, 6, 1, 8, 59, 59), 0)]
