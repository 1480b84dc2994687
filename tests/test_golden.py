"""Operators against answers worked by hand on the golden dataset."""

from __future__ import annotations

import pytest

from matchframe.operators import matching
from pyspark.sql import functions as F

from .conftest import canon
from .golden import A, AS_OF, B, D, golden_tables


@pytest.fixture(scope="module")
def db(spark):
    return golden_tables(spark)


def rows(df):
    return canon(df.collect())


def test_applicant_skill_matches_multiply_repeats(db):
    got = rows(matching.applicant_skill_matches(db).select("request_id", "volunteer_id", "matching_skills"))
    assert got == canon([(1, A, 2), (1, B, 2), (1, B, 2), (2, D, 0), (3, B, 1)])


def test_skill_shortfall(db):
    assert rows(matching.skill_shortfall(db)) == canon([(1, "Medic", 2, 1), (3, "Cook", 2, 1)])


def test_eligible_requests(db):
    got = rows(matching.eligible_requests(db).select("volunteer_id", "request_id"))
    assert got == canon([(A, 1), (D, 2)])


def test_interest_matches_is_case_sensitive(db):
    got = rows(matching.interest_matches(db, AS_OF).select("volunteer_id", "request_id"))
    assert got == canon([(A, 1)])


def test_out_of_area_applicants_order(db):
    got = [(r.request_id, r.name) for r in matching.out_of_area_applicants(db).collect()]
    assert got == [(1, "Cy"), (3, "Bo")]


def test_request_interests(db):
    assert rows(matching.request_interests(db)) == canon([(1, "FirstAid"), (2, "WorkInTeam"), (3, "FoodHelp")])
