"""Runnable jobs: each reads the twelve tables from a folder of Parquet files
(``{tables_dir}/{table}.parquet``) and returns its result as a DataFrame.

Jobs with an ``as_of`` date or a ``now`` time take the current one unless it is
given; give it so that reruns over the same snapshot agree.  Jobs that write
(rewritten tables, quarantines, streams) write to a fresh folder under the
session's ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .operators import assignment, best_matching, demand, matching, overview, reports, scoring, staffing, teams, trends, updates, validation
from .plans.analysis_notebook import run_analysis_notebook
from .plans.duty_roster import run_duty_roster
from .plans.report_script import run_report_script
from .plans.views import register_views
from .session import new_output_dir
from .sources.ingest import ingest_tables
from .streaming import applications as stream_apps
from .streaming import deadline_alerts, open_places
from .tables import Tables

# Sketch sizes (log2 of buckets) of the approximate distinct counts: about
# 0.8% and 0.4% relative standard error, for 5% and 2% error bounds.
CITY_APPROX_LG_K = 14
MONTH_APPROX_LG_K = 16


def load(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables.read_parquet(spark, tables_dir)


# ----------------------------------------------------------------- reports

def skill_priority(spark, tables_dir) -> DataFrame:
    return reports.skill_priority(load(spark, tables_dir))


def skill_popularity(spark, tables_dir) -> DataFrame:
    return reports.skill_popularity(load(spark, tables_dir))


def age_groups(spark, tables_dir, as_of=None) -> DataFrame:
    return reports.age_groups(load(spark, tables_dir), as_of)


def age_groups_documented(spark, tables_dir, as_of=None) -> DataFrame:
    return reports.age_groups(load(spark, tables_dir), as_of, documented=True)


def age_group_by_city(spark, tables_dir, as_of=None) -> DataFrame:
    return reports.age_group_by_city(load(spark, tables_dir), as_of)


def skills_per_volunteer(spark, tables_dir) -> DataFrame:
    return reports.skills_per_volunteer(load(spark, tables_dir))


def beneficiary_stats(spark, tables_dir, as_of=None) -> DataFrame:
    return reports.beneficiary_stats(load(spark, tables_dir), as_of)


def beneficiary_stats_documented(spark, tables_dir, as_of=None) -> DataFrame:
    return reports.beneficiary_stats(load(spark, tables_dir), as_of, documented=True)


def city_stats(spark, tables_dir) -> DataFrame:
    return reports.city_stats(load(spark, tables_dir))


def city_stats_approx(spark, tables_dir) -> DataFrame:
    return reports.city_stats(load(spark, tables_dir), approx_lg_k=CITY_APPROX_LG_K)


def city_volunteers(spark, tables_dir) -> DataFrame:
    return reports.city_volunteers(load(spark, tables_dir))


def city_volunteers_approx(spark, tables_dir) -> DataFrame:
    return reports.city_volunteers(load(spark, tables_dir), approx_lg_k=CITY_APPROX_LG_K)


def city_hours(spark, tables_dir) -> DataFrame:
    return reports.city_hours(load(spark, tables_dir))


def urgent_requests(spark, tables_dir, as_of=None) -> DataFrame:
    return reports.urgent_requests(load(spark, tables_dir), as_of)


def requests_by_priority(spark, tables_dir) -> DataFrame:
    return reports.requests_by_priority(load(spark, tables_dir))


def request_preview(spark, tables_dir) -> DataFrame:
    return reports.request_preview(load(spark, tables_dir))


# ----------------------------------------------------------------- matching

def interest_assignment_corrected(spark, tables_dir) -> DataFrame:
    return matching.interest_assignment_corrected(load(spark, tables_dir))


def interest_corrected(spark, tables_dir) -> DataFrame:
    return matching.interest_corrected(load(spark, tables_dir))


def applicant_skill_matches(spark, tables_dir) -> DataFrame:
    return matching.applicant_skill_matches(load(spark, tables_dir))


def skill_shortfall(spark, tables_dir) -> DataFrame:
    return matching.skill_shortfall(load(spark, tables_dir))


def eligible_requests(spark, tables_dir) -> DataFrame:
    return matching.eligible_requests(load(spark, tables_dir))


def eligible_not_applied(spark, tables_dir, as_of=None) -> DataFrame:
    return matching.eligible_not_applied(load(spark, tables_dir), as_of)


def interest_matches(spark, tables_dir, as_of=None) -> DataFrame:
    return matching.interest_matches(load(spark, tables_dir), as_of)


def out_of_area_applicants(spark, tables_dir) -> DataFrame:
    return matching.out_of_area_applicants(load(spark, tables_dir))


def request_interests(spark, tables_dir) -> DataFrame:
    return matching.request_interests(load(spark, tables_dir))


# ----------------------------------------------------------------- scoring

def skill_score(spark, tables_dir) -> DataFrame:
    return scoring.skill_score(load(spark, tables_dir))


def skill_score_documented(spark, tables_dir) -> DataFrame:
    return scoring.skill_score_documented(load(spark, tables_dir))


def range_score(spark, tables_dir) -> DataFrame:
    return scoring.range_score(load(spark, tables_dir))


def range_score_documented(spark, tables_dir) -> DataFrame:
    return scoring.range_score_documented(load(spark, tables_dir))


def travel_readiness_score(spark, tables_dir) -> DataFrame:
    return scoring.travel_readiness_score(load(spark, tables_dir))


def travel_readiness_score_documented(spark, tables_dir) -> DataFrame:
    return scoring.travel_readiness_score_documented(load(spark, tables_dir))


def interest_score(spark, tables_dir) -> DataFrame:
    return scoring.interest_score(load(spark, tables_dir))


def match_score(spark, tables_dir) -> DataFrame:
    return scoring.match_score(load(spark, tables_dir))


def match_score_documented(spark, tables_dir) -> DataFrame:
    return scoring.match_score_documented(load(spark, tables_dir))


def top_candidates(spark, tables_dir) -> DataFrame:
    return scoring.top_candidates(load(spark, tables_dir))


def top_candidates_documented(spark, tables_dir) -> DataFrame:
    return scoring.top_candidates_documented(load(spark, tables_dir))


def capacity_assignment(spark, tables_dir) -> DataFrame:
    return assignment.capacity_assignment(load(spark, tables_dir))


def best_overall_assignment(spark, tables_dir) -> DataFrame:
    return best_matching.best_overall_assignment(load(spark, tables_dir))


def stable_matching(spark, tables_dir) -> DataFrame:
    return best_matching.stable_matching(load(spark, tables_dir))


# ----------------------------------------------------------------- staffing

def smallest_team(spark, tables_dir) -> DataFrame:
    return teams.smallest_team(load(spark, tables_dir))


def schedule_conflicts(spark, tables_dir) -> DataFrame:
    return staffing.schedule_conflicts(load(spark, tables_dir))


def unfilled_requests(spark, tables_dir) -> DataFrame:
    return staffing.unfilled_requests(load(spark, tables_dir))


def shortfall_invitations(spark, tables_dir, as_of=None) -> DataFrame:
    return staffing.shortfall_invitations(load(spark, tables_dir), as_of)


def staffing_history(spark, tables_dir) -> DataFrame:
    db = load(spark, tables_dir)
    changes = spark.read.parquet(f"{tables_dir.rstrip('/')}/request_skill_change.parquet")
    return staffing.staffing_history(db.request, changes, db.raw("volunteer_application"))


def city_peak_demand(spark, tables_dir) -> DataFrame:
    return demand.city_peak_demand(load(spark, tables_dir))


def time_to_fill(spark, tables_dir, as_of=None) -> DataFrame:
    return demand.time_to_fill(load(spark, tables_dir), as_of)


# ----------------------------------------------------------------- trends

def monthly_activity(spark, tables_dir) -> DataFrame:
    return trends.monthly_activity(load(spark, tables_dir))


def monthly_activity_approx(spark, tables_dir) -> DataFrame:
    return trends.monthly_activity(load(spark, tables_dir), approx_lg_k=MONTH_APPROX_LG_K)


def monthly_correlations(spark, tables_dir) -> DataFrame:
    return trends.monthly_correlations(load(spark, tables_dir))


def monthly_trend_lines(spark, tables_dir) -> DataFrame:
    return trends.monthly_trend_lines(load(spark, tables_dir))


def month_extremes(spark, tables_dir) -> DataFrame:
    return trends.month_extremes(load(spark, tables_dir))


def city_extremes(spark, tables_dir) -> DataFrame:
    return trends.city_extremes(load(spark, tables_dir))


def demand_forecast(spark, tables_dir, as_of=None) -> DataFrame:
    return trends.demand_forecast(load(spark, tables_dir), as_of)


def city_month_activity(spark, tables_dir) -> DataFrame:
    return trends.city_month_activity(load(spark, tables_dir))


# ----------------------------------------------------------------- overview

def city_report(spark, tables_dir) -> DataFrame:
    return overview.city_report(load(spark, tables_dir))


def request_fulfilment(spark, tables_dir) -> DataFrame:
    return overview.request_fulfilment(load(spark, tables_dir))


def skill_supply_demand(spark, tables_dir) -> DataFrame:
    return overview.skill_supply_demand(load(spark, tables_dir))


def unmet_demand_by_city_skill(spark, tables_dir) -> DataFrame:
    return overview.unmet_demand_by_city_skill(load(spark, tables_dir))


def volunteer_profile(spark, tables_dir, as_of=None) -> DataFrame:
    return overview.volunteer_profile(load(spark, tables_dir), as_of)


def beneficiary_report(spark, tables_dir) -> DataFrame:
    return overview.beneficiary_report(load(spark, tables_dir))


def urgent_request_candidates(spark, tables_dir, as_of=None) -> DataFrame:
    return overview.urgent_request_candidates(load(spark, tables_dir), as_of)


# ----------------------------------------------------------------- validation

def primary_key_violations(spark, tables_dir) -> DataFrame:
    return validation.primary_key_violations(load(spark, tables_dir))


def foreign_key_violations(spark, tables_dir) -> DataFrame:
    return validation.foreign_key_violations(load(spark, tables_dir))


def column_violations(spark, tables_dir) -> DataFrame:
    return validation.column_violations(load(spark, tables_dir))


def vocabulary_mismatches(spark, tables_dir) -> DataFrame:
    return validation.vocabulary_mismatches(load(spark, tables_dir))


def validate_personal_ids(spark, tables_dir) -> DataFrame:
    return validation.validate_personal_ids(load(spark, tables_dir).raw("volunteer"))


def volunteer_id_check_rejects(spark, tables_dir) -> DataFrame:
    """Writes the accepted volunteer rows as the checked table; returns the rejected rows."""
    out = new_output_dir(spark, "volunteer_checked")
    _, rejected = validation.enforce_personal_id_check(load(spark, tables_dir).raw("volunteer"), accepted_path=out)
    return rejected


def application_validity_mismatch(spark, tables_dir) -> DataFrame:
    return validation.application_validity_mismatch(load(spark, tables_dir))


def ingest(spark, tables_dir) -> DataFrame:
    return ingest_tables(load(spark, tables_dir), new_output_dir(spark, "ingest"))


# ----------------------------------------------------------------- updates

def request_title_dates(spark, tables_dir) -> DataFrame:
    return updates.request_title_dates(load(spark, tables_dir), new_output_dir(spark, "request_titled"))


def revalidate_applications(spark, tables_dir, now=None) -> DataFrame:
    out = new_output_dir(spark, "applications_revalidated")
    updates.revalidate_applications(load(spark, tables_dir), (1,), now).write.parquet(out)
    return spark.read.parquet(out)


def latest_application_per_pair(spark, tables_dir) -> DataFrame:
    out = new_output_dir(spark, "current_applications")
    updates.latest_application_per_pair(load(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


# ----------------------------------------------------------------- plans

def views(spark, tables_dir, as_of=None) -> DataFrame:
    return register_views(load(spark, tables_dir), as_of)


def report_script(spark, tables_dir, as_of=None, now=None) -> DataFrame:
    return run_report_script(load(spark, tables_dir), new_output_dir(spark, "report_script"), as_of, now)


def duty_roster(spark, tables_dir) -> DataFrame:
    return run_duty_roster(load(spark, tables_dir), new_output_dir(spark, "duty_roster"))


def analysis_notebook(spark, tables_dir) -> DataFrame:
    return run_analysis_notebook(load(spark, tables_dir), new_output_dir(spark, "analysis_notebook"))


# ----------------------------------------------------------------- streams

def _application_stream(spark, tables_dir):
    return stream_apps.read_application_stream(spark, f"{tables_dir.rstrip('/')}/volunteer_application.parquet")


def stream_application_counts(spark, tables_dir) -> DataFrame:
    run = stream_apps.StreamRun(new_output_dir(spark, "stream_application_counts"))
    stream_apps.await_all(stream_apps.start_application_counts(_application_stream(spark, tables_dir), run))
    return stream_apps.application_counts_state(spark, run)


def stream_monthly_applications(spark, tables_dir) -> DataFrame:
    run = stream_apps.StreamRun(new_output_dir(spark, "stream_monthly_applications"))
    stream_apps.await_all(stream_apps.start_monthly_applications(_application_stream(spark, tables_dir), run))
    return stream_apps.monthly_applications_state(spark, run)


def stream_application_dedup(spark, tables_dir) -> DataFrame:
    run = stream_apps.StreamRun(new_output_dir(spark, "stream_application_dedup"))
    stream_apps.await_all(stream_apps.start_application_landing(_application_stream(spark, tables_dir), run))
    return stream_apps.landed_applications(spark, run)


def stream_skill_shortfall(spark, tables_dir) -> DataFrame:
    db = load(spark, tables_dir)
    run = stream_apps.StreamRun(new_output_dir(spark, "stream_skill_shortfall"))
    stream_apps.await_all(stream_apps.start_skill_coverage(_application_stream(spark, tables_dir), db, run))
    return stream_apps.skill_shortfall_state(spark, db, run)


def stream_open_places(spark, tables_dir) -> DataFrame:
    changes = open_places.read_change_stream(spark, f"{tables_dir.rstrip('/')}/request_skill_change.parquet")
    base = new_output_dir(spark, "stream_open_places")
    stream_apps.await_all(open_places.start_open_places(
        changes, _application_stream(spark, tables_dir), load(spark, tables_dir).request, f"{base}/data", f"{base}/checkpoint"))
    return open_places.open_places_state(spark, f"{base}/data")


def stream_deadline_alerts(spark, tables_dir) -> DataFrame:
    requests = deadline_alerts.read_request_stream(spark, f"{tables_dir.rstrip('/')}/request.parquet")
    base = new_output_dir(spark, "stream_deadline_alerts")
    stream_apps.await_all(deadline_alerts.start_deadline_alerts(
        requests, _application_stream(spark, tables_dir), f"{base}/data", f"{base}/checkpoint"))
    return deadline_alerts.current_alerts(spark, f"{base}/data")
