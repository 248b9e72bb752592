"""Reports on purchases: what is bought together, and what the candidate lists could reach."""

import pytest

from clickcart.operators.baskets import bought_together
from clickcart.plans import evaluation
from comparison import assert_same, check_against_sql, data_dir


def test_large_baskets_are_split_without_loss(spark):
    rows = [(1, i) for i in range(60)] + [(2, 3), (2, 7), (3, 5)]
    purchases = spark.createDataFrame(rows, "visitorid long, itemid long")
    whole, split = (bought_together(purchases, n).toPandas() for n in (1000, 7))
    assert len(split) == 60 * 59
    assert_same(split, whole)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_purchases_are_traced_to_candidate_lists(spark, folder, tmp_path):
    def job(spark, path):
        return evaluation.purchase_reach(spark, path, str(tmp_path / "shares"))

    traced = check_against_sql(spark, job, evaluation.PURCHASE_REACH_SQL, data_dir(folder))
    shares = spark.read.option("header", True).csv(str(tmp_path / "shares")).toPandas()
    assert dict(zip(shares["outcome"], shares["pairs"].astype(int))) == traced["outcome"].value_counts().to_dict()
