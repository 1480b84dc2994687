"""Overview reports that combine several aggregates per entity: cities,
requests, skills, volunteers and beneficiaries.

Each side is aggregated to one row per entity key before the entity table is
left-joined to it, so no application row is ever multiplied by a location,
skill or range row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions import completed_years
from ..tables import Tables
from .matching import skill_shortfall_rows, valid_pairs
from .reports import (
    city_demand_supply,
    hours_per_city,
    urgent_request_rows,
    valid_applicants_per_city,
)
from .scoring import top_candidates_documented


def _zero(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.lit(0)).cast("bigint").alias(col)


def city_report(db: Tables) -> DataFrame:
    """One row per city: located requests, volunteers in range, distinct
    valid applicants to its requests and request hours."""
    demand, supply = city_demand_supply(db)
    applied = valid_applicants_per_city(db)
    hours = hours_per_city(db)
    city = db.city.select(F.col("id").alias("city_id"), "name")
    return (
        city.join(demand, "city_id", "left")
        .join(supply, "city_id", "left")
        .join(applied, "city_id", "left")
        .join(hours, "city_id", "left")
        .select("city_id", "name", _zero("num_requests"), _zero("num_volunteers"), _zero("applied_volunteer"),
                "total_hours")
    )


def request_fulfilment(db: Tables) -> DataFrame:
    """Per request: head-count, applications, distinct valid applicants, open
    places (negative when oversubscribed) and skill shortfalls."""
    apps = db.volunteer_application.groupBy("request_id").agg(F.count(F.lit(1)).alias("applications"))
    applicants = valid_pairs(db.raw("volunteer_application")).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("valid_applicants")
    )
    short = skill_shortfall_rows(db).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("short_skills"), F.sum("missing_volunteers").alias("missing_total")
    )
    req = db.request.select(F.col("id").alias("request_id"), "number_of_volunteers")
    return (
        req.join(apps, "request_id", "left")
        .join(applicants, "request_id", "left")
        .join(short, "request_id", "left")
        .select(
            "request_id",
            "number_of_volunteers",
            _zero("applications"),
            _zero("valid_applicants"),
            (F.col("number_of_volunteers") - F.coalesce("valid_applicants", F.lit(0))).cast("bigint").alias(
                "open_places"),
            _zero("short_skills"),
            _zero("missing_total"),
        )
    )


def skill_supply_demand(db: Tables) -> DataFrame:
    """Per skill name held or needed: holders, requests needing it, total
    head-count needed and head-count still missing."""
    holders = db.skill_assignment.groupBy("skill_name").agg(F.count_distinct("volunteer_id").alias("holders"))
    demand = db.request_skill.groupBy("skill_name").agg(
        F.count_distinct("request_id").alias("requests_needing"),
        F.sum("min_need").alias("total_min_need"),
    )
    missing = skill_shortfall_rows(db).groupBy("skill_name").agg(F.sum("missing_volunteers").alias("missing_total"))
    return (
        holders.join(demand, "skill_name", "full")
        .join(missing, "skill_name", "left")
        .select("skill_name", _zero("holders"), _zero("requests_needing"), _zero("total_min_need"),
                _zero("missing_total"))
    )


def unmet_demand_by_city_skill(db: Tables) -> DataFrame:
    """Missing volunteers per city and skill, from the skill shortfalls of
    the requests located in each city."""
    located = db.request_location.filter(F.col("city_id").isNotNull()).select("request_id", "city_id")
    return (
        skill_shortfall_rows(db)
        .join(located, "request_id")
        .groupBy("city_id", "skill_name")
        .agg(F.count_distinct("request_id").alias("requests"),
             F.sum("missing_volunteers").cast("bigint").alias("missing_total"))
    )


def volunteer_profile(db: Tables, as_of=None) -> DataFrame:
    """One row per volunteer: age, home city, and counts of skills,
    interests, range cities and applications."""
    skills = db.skill_assignment.groupBy("volunteer_id").agg(F.count_distinct("skill_name").alias("skills"))
    interests = db.interest_assignment.groupBy("volunteer_id").agg(
        F.count_distinct("interest_name").alias("interests")
    )
    cities = db.volunteer_range.groupBy("volunteer_id").agg(F.count_distinct("city_id").alias("range_cities"))
    apps = db.volunteer_application.groupBy("volunteer_id").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col("is_valid")).alias("valid_applications"),
        F.count_distinct("request_id").alias("requests_applied"),
    )
    vol = db.raw("volunteer").select(
        F.col("id").alias("volunteer_id"),
        completed_years("birthdate", as_of).alias("age"),
        F.col("city_id").alias("home_city_id"),
    )
    return (
        vol.join(skills, "volunteer_id", "left")
        .join(interests, "volunteer_id", "left")
        .join(cities, "volunteer_id", "left")
        .join(apps, "volunteer_id", "left")
        .select("volunteer_id", "age", "home_city_id", _zero("skills"), _zero("interests"), _zero("range_cities"),
                _zero("applications"), _zero("valid_applications"), _zero("requests_applied"))
    )


def beneficiary_report(db: Tables) -> DataFrame:
    """Per beneficiary: requests, head-count asked, applications received and
    the valid share.  Applications are counted per request first."""
    per_req = db.volunteer_application.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("apps"), F.count_if(F.col("is_valid")).alias("valid")
    )
    per_ben = (
        db.request.select(F.col("id").alias("request_id"), "beneficiary_id", "number_of_volunteers")
        .join(per_req, "request_id", "left")
        .groupBy("beneficiary_id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum("number_of_volunteers").alias("volunteers_needed"),
            F.sum("apps").alias("applications"),
            F.sum("valid").alias("valid_applications"),
        )
    )
    ben = db.beneficiary.select(F.col("id").alias("beneficiary_id"), "name")
    return (
        ben.join(per_ben, "beneficiary_id", "left")
        .select("beneficiary_id", "name", _zero("requests"), _zero("volunteers_needed"), _zero("applications"),
                _zero("valid_applications"))
        .withColumn("valid_share", F.try_divide(F.col("valid_applications").cast("double"), F.col("applications")))
    )


def urgent_request_candidates(db: Tables, as_of=None, days: int = 7, n: int = 5) -> DataFrame:
    """For each request due within ``days`` days, its ``n`` best applicants by
    the documented score.  Scoring runs for the urgent requests only."""
    urgent = urgent_request_rows(db, as_of, days)
    top = top_candidates_documented(db, n=n, requests=urgent)
    return (
        urgent.join(top, "request_id")
        .select("request_id", "register_by_date", "beneficiary_name", "volunteer_id", "final_score", "rank")
        .orderBy("register_by_date", "request_id", "rank")
    )


# The same results stated in SQL (DuckDB) over the raw tables.

CITY_REPORT_SQL = """
WITH rl AS (SELECT DISTINCT * FROM request_location), vr AS (SELECT DISTINCT * FROM volunteer_range),
nr AS (SELECT city_id, count(DISTINCT request_id) AS n FROM rl GROUP BY 1),
nv AS (SELECT city_id, count(DISTINCT volunteer_id) AS n FROM vr GROUP BY 1),
ap AS (SELECT rl.city_id, count(DISTINCT va.volunteer_id) AS n
       FROM rl JOIN request r ON r.id = rl.request_id JOIN volunteer_application va ON va.request_id = r.id
       WHERE va.is_valid GROUP BY 1),
cnt AS (SELECT request_id, count(*) AS n FROM rl GROUP BY 1),
hrs AS (SELECT rl.city_id, sum(date_diff('microsecond', r.start_date, r.end_date) / 3.6e9 / cnt.n) AS h
        FROM rl JOIN request r ON r.id = rl.request_id JOIN cnt ON cnt.request_id = rl.request_id GROUP BY 1)
SELECT c.id AS city_id, c.name, coalesce(nr.n, 0) AS num_requests, coalesce(nv.n, 0) AS num_volunteers,
       coalesce(ap.n, 0) AS applied_volunteer, hrs.h AS total_hours
FROM city c LEFT JOIN nr ON nr.city_id = c.id LEFT JOIN nv ON nv.city_id = c.id
LEFT JOIN ap ON ap.city_id = c.id LEFT JOIN hrs ON hrs.city_id = c.id
"""

_SHORTFALL_CTE = """
va AS (SELECT DISTINCT * FROM volunteer_application),
rs AS (SELECT DISTINCT * FROM request_skill),
sa AS (SELECT DISTINCT * FROM skill_assignment),
needs AS (SELECT DISTINCT request_id, skill_name, min_need FROM rs
          WHERE min_need IS NOT NULL AND request_id IN (SELECT id FROM request)),
cov AS (SELECT n.request_id, n.skill_name, n.min_need,
               (SELECT count(DISTINCT va.volunteer_id) FROM va JOIN sa ON sa.volunteer_id = va.volunteer_id
                WHERE va.is_valid AND va.request_id = n.request_id AND sa.skill_name = n.skill_name) AS covered
        FROM needs n),
short AS (SELECT request_id, skill_name, min_need, min_need - covered AS missing FROM cov WHERE min_need - covered > 0)"""

REQUEST_FULFILMENT_SQL = f"""
WITH {_SHORTFALL_CTE}
SELECT r.id AS request_id, r.number_of_volunteers,
       (SELECT count(*) FROM va WHERE va.request_id = r.id) AS applications,
       (SELECT count(DISTINCT volunteer_id) FROM va WHERE va.request_id = r.id AND va.is_valid) AS valid_applicants,
       r.number_of_volunteers - (SELECT count(DISTINCT volunteer_id) FROM va
                                 WHERE va.request_id = r.id AND va.is_valid) AS open_places,
       (SELECT count(*) FROM short s WHERE s.request_id = r.id) AS short_skills,
       coalesce((SELECT sum(missing) FROM short s WHERE s.request_id = r.id), 0) AS missing_total
FROM request r
"""

SKILL_SUPPLY_DEMAND_SQL = f"""
WITH {_SHORTFALL_CTE},
names AS (SELECT skill_name FROM sa UNION SELECT skill_name FROM rs)
SELECT n.skill_name,
       (SELECT count(DISTINCT volunteer_id) FROM sa WHERE sa.skill_name = n.skill_name) AS holders,
       (SELECT count(DISTINCT request_id) FROM rs WHERE rs.skill_name = n.skill_name) AS requests_needing,
       coalesce((SELECT sum(min_need) FROM rs WHERE rs.skill_name = n.skill_name), 0) AS total_min_need,
       coalesce((SELECT sum(missing) FROM short s WHERE s.skill_name = n.skill_name), 0) AS missing_total
FROM names n
"""

UNMET_DEMAND_BY_CITY_SKILL_SQL = f"""
WITH {_SHORTFALL_CTE},
rl AS (SELECT DISTINCT request_id, city_id FROM request_location WHERE city_id IS NOT NULL)
SELECT rl.city_id, s.skill_name, count(DISTINCT s.request_id) AS requests, sum(s.missing) AS missing_total
FROM short s JOIN rl ON rl.request_id = s.request_id
GROUP BY 1, 2
"""

VOLUNTEER_PROFILE_SQL = """
WITH va AS (SELECT DISTINCT * FROM volunteer_application)
SELECT v.id AS volunteer_id,
       CAST(date_part('year', DATE '2025-06-01') - date_part('year', v.birthdate)
            - CASE WHEN (month(v.birthdate), day(v.birthdate)) > (6, 1) THEN 1 ELSE 0 END AS INT) AS age,
       v.city_id AS home_city_id,
       (SELECT count(DISTINCT skill_name) FROM skill_assignment s WHERE s.volunteer_id = v.id) AS skills,
       (SELECT count(DISTINCT interest_name) FROM interest_assignment i WHERE i.volunteer_id = v.id) AS interests,
       (SELECT count(DISTINCT city_id) FROM volunteer_range r WHERE r.volunteer_id = v.id) AS range_cities,
       (SELECT count(*) FROM va WHERE va.volunteer_id = v.id) AS applications,
       (SELECT count(*) FROM va WHERE va.volunteer_id = v.id AND va.is_valid) AS valid_applications,
       (SELECT count(DISTINCT request_id) FROM va WHERE va.volunteer_id = v.id) AS requests_applied
FROM volunteer v
"""

BENEFICIARY_REPORT_SQL = """
WITH va AS (SELECT DISTINCT * FROM volunteer_application),
rq AS (SELECT beneficiary_id, count(*) AS requests, coalesce(sum(number_of_volunteers), 0) AS needed
       FROM request GROUP BY 1),
ap AS (SELECT r.beneficiary_id, count(*) AS apps, count(*) FILTER (WHERE va.is_valid) AS valid
       FROM request r JOIN va ON va.request_id = r.id GROUP BY 1)
SELECT b.id AS beneficiary_id, b.name, coalesce(rq.requests, 0) AS requests, coalesce(rq.needed, 0) AS volunteers_needed,
       coalesce(ap.apps, 0) AS applications, coalesce(ap.valid, 0) AS valid_applications,
       CAST(ap.valid AS DOUBLE) / NULLIF(ap.apps, 0) AS valid_share
FROM beneficiary b LEFT JOIN rq ON rq.beneficiary_id = b.id LEFT JOIN ap ON ap.beneficiary_id = b.id
"""
