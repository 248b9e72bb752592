"""Exploration, weighting and stand-in score jobs against their SQL statements."""

import pytest
from pyspark.sql import functions as F

from clickcart.operators.ranks import slice_bounds, slice_index_desc
from clickcart.plans import exploration as X
from comparison import check_against_sql, data_dir

JOBS = [
    "column_profile",
    "value_counts",
    "most_active_users",
    "class_balance",
    "interaction_weights",
    "interaction_summary",
    "dense_index",
    "events_in_time_order",
    "basic_features",
    "user_profiles",
    "item_side_features",
    "confusion_matrix",
    "score_summary",
    "score_histogram",
    "threshold_sweep",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, name, folder):
    check_against_sql(spark, getattr(X, name), getattr(X, name.upper() + "_SQL"), data_dir(folder))


def test_one_wrong_clock_leaves_time_slices_even(spark):
    start = 1_430_000_000_000
    times = spark.range(16_000).select((F.col("id") * 1000 + start).alias("t")).union(spark.sql("SELECT 0L AS t"))
    cut = slice_index_desc(F.col("t"), slice_bounds(times, "t", 16))
    sizes = [r["count"] for r in times.groupBy(cut.alias("s")).count().collect()]
    assert len(sizes) == 16 and max(sizes) < 1_200
