"""Recommendations from saved models, as a later session serves them."""

import pytest

from clickcart.plans import context, modeling
from clickcart.plans.context import ShopData
from comparison import assert_same, data_dir


def test_saved_models_serve_the_same_lists_after_a_fresh_start(spark, monkeypatch):
    folder = data_dir("sf0.001")
    ranker, _, _ = modeling.fit_and_save_ranker(spark, folder)
    factors = modeling.fit_and_save_factors(spark, folder)
    got = modeling.recommend_from_saved(spark, folder, ranker, factors).toPandas()
    monkeypatch.setattr(context, "_SHARED", {})  # nothing is left from training
    assert_same(modeling.recommend_from_saved(spark, folder, ranker, factors).toPandas(), got)
    # A request made up on the spot gets the list that its visitor gets anyway.
    first = got[(got["request_id"] == got["request_id"].min()) & (got["rank"] <= 3)]
    asked = spark.createDataFrame([(-1, int(first["visitorid"].iloc[0]), 3), (-2, -5, 3), (-3, 1, 99)],
                                  "request_id long, visitorid long, n int")
    answered = modeling.recommend_from_saved(spark, folder, ranker, factors, requests=asked).toPandas()
    assert_same(answered.drop(columns="request_id"), first.drop(columns="request_id"))

    assert len(got) and got["ranker_score"].between(0, 1).all()
    assert not got.duplicated(["request_id", "itemid"]).any()
    assert (got["mf_score"].isna() == (got["user_type"] == "cold")).all()
    blended = (0.7 * got["ranker_score"] + 0.3 * got["mf_score"]).fillna(got["ranker_score"])
    assert got["score"].tolist() == pytest.approx(blended.tolist())
    ranks = got.sort_values(["request_id", "rank"]).groupby("request_id")
    assert all(r.tolist() == list(range(1, len(r) + 1)) for _, r in ranks["rank"])
    assert all(s.is_monotonic_decreasing for _, s in ranks["score"])
    bought = ShopData(spark, folder).clean.where("label = 1").select("visitorid", "itemid").toPandas()
    assert not len(got.merge(bought, on=["visitorid", "itemid"]))
