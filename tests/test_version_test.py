"""Comparison of model versions: exact rates, and bounds that agree with redrawing every visitor."""

import numpy as np
import pytest

from clickcart.operators.resampling import redrawn_sums
from clickcart.plans import served
from comparison import assert_same, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rates_match_sql_and_lie_within_their_bounds(spark, folder):
    got = served.model_version_test(spark, data_dir(folder)).toPandas()
    assert_same(got.drop(columns=["lower", "upper"]), duck(data_dir(folder)).execute(served.MODEL_VERSION_RATES_SQL).df())
    later = got["model_version"] > got["model_version"].min()
    assert got.loc[~later, ["lower", "upper"]].isna().all().all()
    assert (got.loc[later, "lower"] <= got.loc[later, "upper"]).all()
    assert_same(served.model_version_test(spark, data_dir(folder)).toPandas(), got)


def test_redrawn_rates_spread_like_those_of_single_visitors(spark):
    rng = np.random.default_rng(5)
    shown = rng.integers(5, 40, 3000)
    clicked = rng.binomial(shown, rng.beta(1, 9, 3000))
    units = spark.createDataFrame([("a", int(s), int(c)) for s, c in zip(shown, clicked)],
                                  "version string, shown long, clicked long")
    got = redrawn_sums(units, "version", ["shown", "clicked"]).toPandas()
    picks = rng.integers(0, 3000, (4000, 3000))
    expected = np.percentile(clicked[picks].sum(1) / shown[picks].sum(1), [2.5, 97.5])
    found = np.percentile(got["clicked"] / got["shown"], [2.5, 97.5])
    assert np.abs(found - expected).max() < 0.1 * (expected[1] - expected[0])
