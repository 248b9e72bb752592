"""Physical-plan guards: no row products, Python only where NumPy does the algebra, pushed filters."""

import contextlib
import io

import pytest

from clickcart.plans import evaluation as E
from clickcart.plans import exploration as X
from clickcart.plans import preparation as P
from clickcart.plans import serving as S
from comparison import data_dir

NO_PYTHON = [
    P.running_interaction_counts, P.test_feature_stats, P.item_popularity_ratio, S.candidates,
    S.candidate_features, S.latest_item_snapshot, S.validate_requests, E.hybrid_scores, E.top_n,
    E.roc_auc, E.evaluation_cohort, E.alpha_sweep, X.user_profiles, X.basic_features, X.dense_index,
]
PYTHON_OK = [E.factor_top_n, E.precision_recall_at_k, S.serve_factor_recommendations]
PYTHON_NODES = ("FlatMapCoGroupsInPandas", "FlatMapGroupsInPandas", "MapInPandas", "ArrowEvalPython",
                "BatchEvalPython")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", NO_PYTHON + PYTHON_OK, ids=lambda j: j.__name__)
def test_no_row_products(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("job", NO_PYTHON, ids=lambda j: j.__name__)
def test_no_python_in_relational_jobs(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_split_filter_reaches_the_scan(spark):
    text = plan_text(P.test_feature_stats(spark, data_dir("sf0.001")))
    assert "GreaterThan(timestamp," in text
