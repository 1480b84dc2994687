"""The SQL report script, run end to end as Spark jobs.

Steps, in the script's order: rewrite request titles with their dates, the
eleven reports (which see the rewritten titles), the two views, the
personal-id check of the volunteer table, the head-count trigger (its
change-propagation operator applied to a change batch, empty by default),
and the revalidation of chosen applications.  Each step's result is written
to its own folder under ``output``; the returned summary lists every step
with its row count, read back from what was written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from ..operators import matching, reports, updates, validation
from ..tables import Tables


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def report_script_steps(db: Tables, as_of=None) -> dict[str, DataFrame]:
    """The script's reports over ``db`` in order (titles already rewritten)."""
    return {
        "applicant_skill_matches": matching.applicant_skill_matches(db),
        "skill_shortfall": matching.skill_shortfall(db),
        "requests_by_priority": reports.requests_by_priority(db),
        "eligible_requests": matching.eligible_requests(db),
        "interest_matches": matching.interest_matches(db, as_of),
        "out_of_area_applicants": matching.out_of_area_applicants(db),
        "skill_priority": reports.skill_priority(db),
        "skill_popularity": reports.skill_popularity(db),
        "age_groups": reports.age_groups(db, as_of),
        "urgent_requests": reports.urgent_requests(db, as_of),
        "skills_per_volunteer": reports.skills_per_volunteer(db),
        "beneficiary_stats": reports.beneficiary_stats(db, as_of),
        "city_stats": reports.city_stats(db),
    }


def run_report_script(db: Tables, output: str, as_of=None, now=None,
                      revalidate_ids=(1,), need_changes: DataFrame | None = None) -> DataFrame:
    """Run every step of the script, writing each result under ``output``."""
    spark = db.spark
    written: dict[str, DataFrame] = {}
    titled = _write(updates.titles_with_dates(db.raw("request")), f"{output}/request")
    written["request_title_dates"] = titled
    db2 = db.with_table("request", titled)
    for name, df in report_script_steps(db2, as_of).items():
        written[name] = _write(df, f"{output}/{name}")
    accepted, rejected = validation.enforce_personal_id_check(db2.raw("volunteer"))
    written["volunteer_checked"] = _write(accepted, f"{output}/volunteer_checked")
    written["volunteer_rejected"] = _write(rejected, f"{output}/volunteer_rejected")
    if need_changes is None:
        need_changes = spark.createDataFrame(
            [], "request_id bigint, skill_name string, old_min_need int, new_min_need int"
        )
    new_request, new_skill = updates.apply_need_changes(db2.raw("request"), db2.raw("request_skill"), need_changes)
    version = updates.write_need_changes(new_request, new_skill, f"{output}/need_changes")
    written["need_changes_request"] = spark.read.parquet(f"{output}/need_changes/v-{version}/request")
    written["volunteer_application"] = _write(
        updates.revalidate_applications(db2, revalidate_ids, now), f"{output}/volunteer_application"
    )
    frames = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(i).alias("step_no"), F.lit(name).alias("step"), "rows")
        for i, (name, df) in enumerate(written.items(), start=1)
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)
