"""Physical plan shapes: no cross products, no Python in the query path,
top-k limited before the shuffle, filters and column pruning in the scan."""

from __future__ import annotations

import pytest

from matchframe import jobs

PLANNED = [
    "skill_priority", "skill_popularity", "age_groups", "skills_per_volunteer", "beneficiary_stats",
    "city_stats", "city_stats_approx", "city_volunteers", "city_hours", "urgent_requests", "requests_by_priority",
    "applicant_skill_matches", "skill_shortfall", "eligible_requests", "eligible_not_applied", "interest_matches",
    "out_of_area_applicants", "request_interests", "skill_score", "range_score", "travel_readiness_score",
    "interest_score", "match_score", "match_score_documented", "top_candidates", "top_candidates_documented",
    "monthly_activity", "monthly_activity_approx", "monthly_correlations", "month_extremes", "city_extremes",
    "city_month_activity", "city_report", "request_fulfilment", "skill_supply_demand",
    "unmet_demand_by_city_skill", "volunteer_profile", "beneficiary_report", "urgent_request_candidates",
    "primary_key_violations", "foreign_key_violations", "column_violations", "validate_personal_ids",
    "application_validity_mismatch", "vocabulary_mismatches",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_cross_product_or_python(spark, data_root, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_top_k_is_limited_before_the_shuffle(spark, data_root):
    for name in ("top_candidates", "top_candidates_documented"):
        plan = plan_of(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
        assert "WindowGroupLimit" in plan


def test_filters_and_columns_reach_the_scan(spark, data_root):
    df = jobs.urgent_requests(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(register_by_date), GreaterThanOrEqual(register_by_date" in text
    assert "ReadSchema: struct<id:bigint,beneficiary_id:bigint,register_by_date:timestamp_ntz>" in text
    pop = plan_of(jobs.skill_popularity(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<volunteer_id:string,skill_name:string>" in pop
