"""Volunteers matched with requests by city and skills, on rows made up for the tests."""

from __future__ import annotations

import pytest

from matchframe.operators import matching
from matchframe.schema import SCHEMAS

from .conftest import canon
from .golden import AS_OF, golden_tables, ts


def crowd(spark):
    """Volunteers and requests of one city, with none to four skills."""
    skills = {"none": "", "one": "B", "two": "AC", "three": "BCD", "all": "ABCD"}
    rows = {
        "volunteer": [(v, None, 1, v, None, None, None) for v in skills],
        "request": [(i, "food help", None, 1, 1, None, None, ts("2024-07-01")) for i in range(len(skills))],
        "request_location": [(i, c) for i in range(len(skills)) for c in (1, 2)],
        "skill_assignment": [(v, s) for v, held in skills.items() for s in held],
        "request_skill": [(i, s, 1, 1) for i, held in enumerate(skills.values()) for s in held],
        "volunteer_application": [(1, 4, "all", None, False), (2, 0, "none", None, None), (3, 4, "one", None, True)],
    }
    db = golden_tables(spark)
    for name, made in rows.items():
        db = db.with_table(name, spark.createDataFrame(made, SCHEMAS[name]))
    return db


EXPECTED = [("none", 0), ("two", 2), ("two", 4), ("three", 3), ("three", 4), ("all", 2), ("all", 3), ("all", 4)]


def test_every_pair_is_found_once_however_many_skills_it_shares(spark):
    got = matching.eligible_requests(crowd(spark)).select("volunteer_id", "request_id")
    assert canon(got.collect()) == canon(EXPECTED)


def test_those_who_applied_are_left_out(spark):
    got = matching.eligible_not_applied(crowd(spark), AS_OF).select("volunteer_id", "request_id")
    assert canon(got.collect()) == canon(p for p in EXPECTED if p not in (("all", 4), ("none", 0)))


def test_applicants_from_other_cities_get_no_skill_pairs(spark):
    plan = matching.eligible_not_applied(crowd(spark), AS_OF)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Inner" in line and "volunteer_id#" in line]
    assert joins and all("city_id#" in line for line in joins)


@pytest.mark.parametrize("find", [
    matching.eligible_requests, lambda db: matching.eligible_not_applied(db, AS_OF), lambda db: matching.interest_matches(db, AS_OF)])
def test_pairs_are_formed_after_the_last_shuffle(spark, find):
    plan = find(crowd(spark))._jdf.queryExecution().executedPlan().toString()
    last_steps = plan.split("Generate explode")[0]
    assert "Exchange" not in last_steps and "Join" not in last_steps
