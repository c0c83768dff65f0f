"""Tests that plans with equivalent SQL match DuckDB's results and that all plans handle empty tables."""

import pytest

from milepost.plans import PLANS
from tests.comparison import SQL_BY_PLAN, assert_matches_sql

EMPTY_INPUT_ROW_COUNTS = {
    "upload_to_model": 1,
    "approx_distinct_profile": 46,
    "feature_encoding": 25,
    "severity_model_search": 10,
    "severity_evaluation": 4,
    "balanced_severity_model": 4,
    "severe_alert_thresholds": 50,
    "feature_importance": 29,
}


@pytest.mark.parametrize("name", SQL_BY_PLAN)
def test_plan_matches_reference_sql(spark, odd_dir, name):
    assert_matches_sql(PLANS[name](spark, odd_dir), SQL_BY_PLAN[name], odd_dir)


@pytest.mark.parametrize("name", PLANS)
def test_plan_on_empty_tables(spark, empty_dir, name):
    result_df = PLANS[name](spark, empty_dir)
    if name in SQL_BY_PLAN:
        assert_matches_sql(result_df, SQL_BY_PLAN[name], empty_dir)
    else:
        assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
