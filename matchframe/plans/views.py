"""Registering the tables and derived views for ad-hoc SQL in one session."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from ..functions import register_personal_id_function
from ..operators import matching, reports, scoring
from ..tables import Tables

VIEW_NAMES = (
    "beneficiary_stats",
    "city_stats",
    "interest_assignment_corrected",
    "interest_corrected",
    "skill_score",
    "range_score",
    "travel_readiness_score",
    "interest_score",
)


def derived_views(db: Tables, as_of=None) -> dict[str, DataFrame]:
    """The eight derived views, each exactly the query of the same name."""
    return {
        "beneficiary_stats": reports.beneficiary_stats(db, as_of),
        "city_stats": reports.city_stats(db),
        "interest_assignment_corrected": matching.interest_assignment_corrected(db),
        "interest_corrected": matching.interest_corrected(db),
        "skill_score": scoring.skill_score(db),
        "range_score": scoring.range_score(db),
        "travel_readiness_score": scoring.travel_readiness_score(db),
        "interest_score": scoring.interest_score(db),
    }


def register_views(db: Tables, as_of=None) -> DataFrame:
    """Register the twelve tables (as given) and the eight views as temporary
    views, and ``validate_volunteer_id`` as a SQL function.  Returns one row
    per registered name: name, kind ('table' or 'view') and row_count."""
    spark = db.spark
    register_personal_id_function(spark)
    counts = []
    for name in db.names():
        db.raw(name).createOrReplaceTempView(name)
        counts.append((name, "table"))
    for name, df in derived_views(db, as_of).items():
        df.createOrReplaceTempView(name)
        counts.append((name, "view"))
    frames = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("name"), F.lit(kind).alias("kind"), "row_count"
        )
        for name, kind in counts
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)
