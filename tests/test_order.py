"""Reports whose rows come in a stated order, compared row by row with plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from functools import partial

import pytest

from matchframe import jobs
from matchframe.tables import Tables

from .golden import A


@pytest.fixture(scope="module")
def path(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def db(spark, path):
    return Tables.read_parquet(spark, path)


def listed(job, spark, path):
    return [tuple(r) for r in job(spark, path).collect()]


def falling(value):
    """A sort key for falling values, unknown ones first."""
    if isinstance(value, dt.datetime):
        value = (value - dt.datetime(1970, 1, 1)).total_seconds()
    return (0, 0) if value is None else (1, -value)


def test_skills_by_priority_and_popularity(spark, path, db):
    priority = {r.id: r.priority_value for r in db.request.collect()}
    asked, holders = defaultdict(list), Counter(r.skill_name for r in db.skill_assignment.collect())
    for r in db.request_skill.collect():
        if r.request_id in priority:
            asked[r.skill_name].append(priority[r.request_id])
    known = {skill: [v for v in values if v is not None] for skill, values in asked.items()}
    means = {skill: sum(v) / len(v) if v else None for skill, v in known.items()}
    assert listed(jobs.skill_priority, spark, path) == sorted(means.items(), key=lambda x: (falling(x[1]), x[0]))
    assert listed(jobs.skill_popularity, spark, path) == sorted(holders.items(), key=lambda x: (-x[1], x[0]))


def test_volunteers_by_number_of_skills(spark, path, db):
    skills, names = defaultdict(set), {r.id: r.name for r in db.volunteer.collect()}
    for r in db.skill_assignment.collect():
        skills[r.volunteer_id].add(r.skill_name)
    want = [(v, names[v], len(held)) for v, held in skills.items() if v in names]
    assert listed(jobs.skills_per_volunteer, spark, path) == sorted(want, key=lambda x: (-x[2], x[0]))


def test_requests_by_priority_and_deadline(spark, path, db):
    names = {r.id: r.name for r in db.beneficiary.collect()}
    requests = [r for r in db.request.collect() if r.beneficiary_id in names]
    want = sorted(requests, key=lambda r: (falling(r.priority_value), falling(r.register_by_date), r.id))
    assert len({r.priority_value for r in want}) > 3 and any(r.register_by_date is None for r in want)
    assert listed(jobs.requests_by_priority, spark, path) == [
        (r.id, r.beneficiary_id, names[r.beneficiary_id], r.priority_value, r.register_by_date) for r in want]
    first, last = dt.datetime(2025, 6, 1), dt.datetime(2025, 6, 8)
    soon = sorted((r.register_by_date, r.id, names[r.beneficiary_id]) for r in want if r.register_by_date and first <= r.register_by_date <= last)
    assert listed(partial(jobs.urgent_requests, as_of="2025-06-01"), spark, path) == [(i, at, name) for at, i, name in soon]


@pytest.mark.parametrize("job, key", [
    (jobs.age_groups, lambda r: r.age_group),
    (jobs.applicant_skill_matches, lambda r: (r.request_id, -r.matching_skills, r.volunteer_name.encode())),
    (jobs.match_score, lambda r: (r.request_id is None, r.request_id or 0, falling(r.final_score))),
    (jobs.skill_shortfall, lambda r: (r.request_id, r.skill_name)),
])
def test_sorted(spark, path, job, key):
    keys = [key(r) for r in job(spark, path).collect()]
    assert keys == sorted(keys) and keys != keys[::-1]


def test_most_travel_ready_applicants_come_first(spark, path, db):
    ready = defaultdict(set)
    for r in db.volunteer.collect():
        ready[r.name, r.email].add(r.travel_readiness)
    found = [ready[r.name, r.email] for r in jobs.out_of_area_applicants(spark, path).collect()]
    values = [falling(*x) for x in found if len(x) == 1]
    assert len(values) > 100 and values == sorted(values)


def test_preview_shows_whole_requests(spark, path, db):
    shown, known = jobs.request_preview(spark, path).collect(), {r.id: r for r in db.request.collect()}
    assert len({r.id for r in shown}) == len(shown) == 10 and all(known[r.id] == r for r in shown)
