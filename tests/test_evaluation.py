"""Evaluation jobs against their SQL statements."""

import pytest

from clickcart.plans import evaluation as E
from comparison import check_against_sql, data_dir

JOBS = [
    "factor_health",
    "factor_scores",
    "factor_top_n",
    "factor_event_scores",
    "roc_curve",
    "roc_auc",
    "pr_curve",
    "average_precision",
    "pr_auc",
    "hybrid_scores",
    "top_n",
    "evaluation_cohort",
    "recommendation_hits",
    "most_recommended_items",
    "exposure_distribution",
    "precision_recall_at_k",
    "hit_rate_at_k",
    "catalog_coverage",
    "list_diversity",
    "list_similarity_histogram",
    "cold_entities",
    "cold_start_rates",
    "alpha_sweep",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, name, folder):
    check_against_sql(spark, getattr(E, name), getattr(E, name.upper() + "_SQL"), data_dir(folder))
