"""Approximate counts within their tolerances, and the end-to-end plans."""

from __future__ import annotations

from matchframe import jobs
from matchframe.plans.views import VIEW_NAMES


def within(approx: int, exact: int, rel: float, small: int) -> bool:
    if exact == 0:
        return approx == 0
    if exact < small:
        return abs(approx - exact) <= 1
    return abs(approx - exact) <= rel * exact


def test_approximate_counts_within_tolerance(spark, data_root):
    path = f"{data_root}/sf0.01"
    exact = {r.city_id: r for r in jobs.city_stats(spark, path).collect()}
    for r in jobs.city_stats_approx(spark, path).collect():
        e = exact[r.city_id]
        assert within(r.num_requests, e.num_requests, 0.05, 20)
        assert within(r.num_volunteers, e.num_volunteers, 0.05, 20)
    exact = {r.city_id: r for r in jobs.city_volunteers(spark, path).collect()}
    approx = {r.city_id: r for r in jobs.city_volunteers_approx(spark, path).collect()}
    assert set(approx) == set(exact)
    for k, r in approx.items():
        assert within(r.available_volunteer, exact[k].available_volunteer, 0.05, 20)
        assert within(r.applied_volunteer, exact[k].applied_volunteer, 0.05, 20)
    exact = {r.month: r for r in jobs.monthly_activity(spark, path).collect()}
    for r in jobs.monthly_activity_approx(spark, path).collect():
        assert within(r.request, exact[r.month].request, 0.02, 50)
        assert within(r.application, exact[r.month].application, 0.02, 50)
        assert r.difference == r.application - r.request


def test_register_views_counts_every_name(spark, data_root):
    path = f"{data_root}/sf0.001"
    rows = {r.name: (r.kind, r.row_count) for r in jobs.views(spark, path).collect()}
    assert {n for n, (k, _) in rows.items() if k == "view"} == set(VIEW_NAMES)
    assert rows["city_stats"][1] == jobs.city_stats(spark, path).count()
    assert rows["volunteer_application"][1] == spark.read.parquet(f"{path}/volunteer_application.parquet").count()
    assert spark.sql("SELECT count(*) FROM skill_score").first()[0] == rows["skill_score"][1]
    assert spark.sql("SELECT count_if(NOT validate_volunteer_id(id)) FROM volunteer").first()[0] >= 0


def test_report_script_and_notebook_run_every_step(spark, data_root):
    path = f"{data_root}/sf0.001"
    steps = {r.step: r.rows for r in jobs.report_script(spark, path).collect()}
    assert steps["request_title_dates"] == spark.read.parquet(f"{path}/request.parquet").count()
    assert steps["skill_shortfall"] == jobs.skill_shortfall(spark, path).count()
    assert len(steps) == 18
    notebook = {r.step: r.rows for r in jobs.analysis_notebook(spark, path).collect()}
    assert notebook["monthly_activity"] == 12
    assert notebook["top_candidates"] == jobs.top_candidates(spark, path).count()
