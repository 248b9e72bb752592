"""Serving jobs against their SQL statements."""

import pytest

from clickcart.plans import serving as S
from comparison import check_against_sql, data_dir

JOBS = [
    "purchased_pairs",
    "browsed_not_purchased",
    "popularity_rank",
    "candidates",
    "latest_item_snapshot",
    "candidate_recency",
    "user_type",
    "validate_requests",
    "dataset_health",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, name, folder):
    check_against_sql(spark, getattr(S, name), getattr(S, name.upper() + "_SQL"), data_dir(folder))


def test_candidates_are_unique_capped_and_never_bought(spark):
    folder = data_dir("odd")
    c = S.candidates(spark, folder, cap=30)
    assert c.groupBy("visitorid", "itemid").count().where("count > 1").count() == 0
    assert c.groupBy("visitorid").count().where("count > 30").count() == 0
    from clickcart.plans.context import ShopData

    bought = ShopData(spark, folder).clean.where("label = 1").select("visitorid", "itemid")
    assert c.join(bought, ["visitorid", "itemid"]).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_factor_recommendations_match_brute_force(spark, folder):
    from pyspark.sql import functions as F

    from clickcart.plans.context import ShopData
    from comparison import assert_same, duck

    recs = S.serve_factor_recommendations(spark, data_dir(folder))
    flat = recs.select("request_id", "user_id", F.explode("recommendations").alias("r")).select(
        "request_id", "user_id", "r.rank", "r.itemid", "r.score")
    expected = duck(data_dir(folder)).execute(S.SERVE_FACTOR_RECOMMENDATIONS_FLAT_SQL).df()
    assert_same(flat.toPandas(), expected)
    valid = S.checked_requests(ShopData(spark, data_dir(folder))).where("status = 'ok' AND user_type = 'warm'")
    assert recs.count() == valid.count()


def test_rejected_requests_are_kept_apart(spark, tmp_path):
    checked = S.validate_requests(spark, data_dir("sf0.001"), str(tmp_path / "rejected")).toPandas()
    apart = spark.read.parquet(str(tmp_path / "rejected")).toPandas()
    assert set(apart["request_id"]) == set(checked.loc[checked["status"] != "ok", "request_id"]) and len(apart)
