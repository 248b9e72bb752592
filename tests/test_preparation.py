"""Preparation jobs against their SQL statements, on a regular and an irregular table set."""

import pytest

from clickcart.plans import preparation as P
from clickcart.plans.context import ShopData
from comparison import check_against_sql, data_dir

JOBS = [
    "clean_events",
    "item_categories",
    "temporal_split",
    "calendar_features",
    "event_age_hours",
    "attach_category",
    "item_train_stats",
    "category_train_stats",
    "user_train_stats",
    "item_popularity_ratio",
    "test_feature_stats",
    "running_interaction_counts",
    "prepare_features",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, name, folder):
    check_against_sql(spark, getattr(P, name), getattr(P, name.upper() + "_SQL"), data_dir(folder))


def test_running_counts_up_to_interchangeable_ties(spark):
    folder = data_dir("odd")
    from comparison import duck

    a = P.running_interaction_counts(spark, folder).toPandas()
    b = duck(folder).execute(P.RUNNING_INTERACTION_COUNTS_SQL).df()
    assert len(a) == len(b)
    for df in (a, b):
        df["event"] = df["event"].fillna("<null>")
        df["ts"] = df["ts"].astype("datetime64[us]")
    for key, col in [
        (["split", "visitorid", "category_id", "ts", "event"], "user_category_affinity"),
        (["split", "visitorid", "itemid", "ts", "event"], "user_item_interaction_count"),
    ]:
        x = a.groupby(key)[col].apply(lambda s: tuple(sorted(s))).sort_index()
        y = b.groupby(key)[col].apply(lambda s: tuple(sorted(s))).sort_index()
        assert list(x.index) == list(y.index)
        assert list(x.values) == list(y.values)


def test_split_is_disjoint_and_complete(spark):
    df = P.temporal_split(spark, data_dir("odd"))
    counts = {r["split"]: r["count"] for r in df.groupBy("split").count().collect()}
    assert sum(counts.values()) == P.clean_events(spark, data_dir("odd")).count()
    cutoff = df.first()["cutoff"]
    assert df.where("split = 'train' AND ts > cutoff").count() == 0
    assert df.where("split = 'test' AND ts <= cutoff").count() == 0


def test_running_counts_slice_hot_groups(spark):
    """Forcing every busy group through the time-sliced path gives the same counts."""
    from pyspark.sql import functions as F

    from clickcart.operators.stats import running_counts

    data = ShopData(spark, data_dir("odd"))
    rows = data.category_rows().withColumn("split", data.split.label())
    keys = ["split", "visitorid", "itemid", "category_id", "timestamp", "event"]
    plain = running_counts(rows, ["split"])
    sliced = running_counts(rows, ["split"], hot_rows=20)
    cols = keys + ["user_item_interaction_count", "user_category_affinity"]
    a = sorted(tuple(r) for r in plain.select(*cols).fillna("<null>", ["event"]).collect())
    b = sorted(tuple(r) for r in sliced.select(*cols).fillna("<null>", ["event"]).collect())
    assert a == b
    assert rows.groupBy("split", "visitorid", "category_id").count().where(F.col("count") > 20).count() > 0


def test_feature_rows_are_joined_once_by_item(spark):
    train, _, _ = ShopData(spark, data_dir("sf0.001")).feature_plans()
    plan = train._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == 3  # by visitor, item and category
