"""Smallest teams, against all possible ones, on made-up people and on whole tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

from matchframe import jobs
from matchframe.operators.teams import cover
from matchframe.tables import Tables


def test_teams_are_near_the_smallest_and_spare_nobody():
    dice = random.Random(8)
    for _ in range(300):
        people = [tuple(sorted(dice.sample("abc", dice.randint(1, 3)))) for _ in range(dice.randint(1, 8))]
        held = Counter(s for p in people for s in p)
        needs = {s: min(dice.randint(0, 4), held[s]) for s in "abc"}
        enough = lambda team: all(sum(s in p for p in team) >= n for s, n in needs.items())
        team = [p for p, n in cover(needs, Counter(people)).items() for _ in range(n)]
        smallest = next(n for n in range(9) if any(map(enough, combinations(people, n))))
        assert enough(team) and not Counter(team) - Counter(people)
        assert len(team) <= smallest * (1 + 1 / 2 + 1 / 3)
        assert not any(enough(team[:i] + team[i + 1:]) for i in range(len(team)))


def test_whole_tables(spark, data_root):
    path = f"{data_root}/odd"
    db = Tables.read_parquet(spark, path)
    needs, applicants, skills = defaultdict(dict), defaultdict(set), defaultdict(set)
    known = {r.id for r in db.request.collect()}
    for r in db.request_skill.collect():
        if r.request_id in known and (r.min_need or 0) >= 1:
            needs[r.request_id][r.skill_name] = max(r.min_need, needs[r.request_id].get(r.skill_name, 0))
    for r in db.volunteer_application.collect():
        if r.is_valid and r.volunteer_id is not None:
            applicants[r.request_id].add(r.volunteer_id)
    for r in db.skill_assignment.collect():
        skills[r.volunteer_id].add(r.skill_name)
    got = jobs.smallest_team(spark, path).collect()
    assert len(got) == len(needs) and {r.request_id for r in got} == set(needs)
    for r in got:
        need, people = needs[r.request_id], applicants[r.request_id]
        met = {s: min(n, sum(s in skills[p] for p in people)) for s, n in need.items()}
        enough = lambda team: all(sum(s in skills[p] for p in team) >= n for s, n in met.items())
        assert (r.needed, r.missing, r.team_size) == (sum(need.values()), sum(need.values()) - sum(met.values()), len(r.team))
        assert set(r.team) <= people and len(set(r.team)) == len(r.team) and enough(r.team)
        assert not any(enough(r.team[:i] + r.team[i + 1:]) for i in range(len(r.team)))
