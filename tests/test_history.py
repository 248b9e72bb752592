"""Features from earlier events alone."""

import pytest
from clickcart.plans import preparation
from comparison import check_against_sql, data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, folder):
    check_against_sql(spark, preparation.point_in_time_features, preparation.POINT_IN_TIME_FEATURES_SQL, data_dir(folder))
