"""The fewest applicants who together meet what a request needs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ..tables import Tables
from .matching import valid_pairs
from .ordered import dealt_anew, top_n_per_group

_TEAMS = "request_id long, needed long, missing long, team array<string>, team_size long"


def cover(needs: dict[str, int], holders: dict[tuple[str, ...], int]) -> Counter:
    """How many people to take of each set of skills, so that every skill is held
    as often as needed.

    Takes those who hold most skills that are still needed, then leaves out whom
    the others can spare.  ``holders`` says how many people hold each set."""
    left, team = dict(needs), Counter()
    while any(left.values()):
        free = [s for s in holders if team[s] < holders[s]]
        best = max(free, key=lambda s: sum(left[skill] > 0 for skill in s))
        # The set stays the best one until a skill is met or nobody is left.
        n = min([holders[best] - team[best], *(left[skill] for skill in best if left[skill])])
        team[best] += n
        for skill in best:
            left[skill] = max(0, left[skill] - n)
    spare = Counter({skill: -n for skill, n in needs.items()})
    for skills, n in team.items():
        spare.update(dict.fromkeys(skills, n))
    for skills in sorted(team, key=len):
        n = min(team[skills], *(spare[skill] for skill in skills))
        team[skills] -= n
        spare.subtract(dict.fromkeys(skills, n))
    return team


def _teams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for request, needs, groups in zip(frame.request_id, frame.needs, frame.groups):
            asked = {n["skill_name"]: n["need"] for n in needs}
            members = {tuple(g["skills"]): list(g["members"]) for g in (groups if groups is not None else ())}
            held = Counter()
            for skills, people in members.items():
                held.update(dict.fromkeys(skills, len(people)))
            met = {skill: min(n, held[skill]) for skill, n in asked.items()}
            taken = cover(met, {skills: len(people) for skills, people in members.items()})
            team = [person for skills, n in taken.items() for person in members[skills][:n]]
            rows.append((request, sum(asked.values()), sum(asked.values()) - sum(met.values()), team, len(team)))
        yield pd.DataFrame(rows, columns=["request_id", "needed", "missing", "team", "team_size"])


def smallest_team(db: Tables) -> DataFrame:
    """For each request that needs skills, a smallest team of its valid applicants.

    A request needs, of each skill, the greatest head-count stored for it.  Where
    too few applicants hold a skill, the need shrinks to their number.  With k
    skills needed, a team is at most 1 + 1/2 + ... + 1/k times the smallest
    possible, and nobody on it can be spared.

    Applicants differ only by which needed skills they hold.  Of each such set no
    more people can be of use than the greatest need among its skills, so only
    so many are kept, and no request is too large for one row."""
    needs = (
        db.request_skill.filter("min_need >= 1").groupBy("request_id", "skill_name")
        .agg(F.max("min_need").cast("long").alias("need"))
        .join(db.request.select(F.col("id").alias("request_id")), "request_id", "left_semi")
    )
    per_request = needs.groupBy("request_id").agg(F.array_sort(F.collect_list(F.struct("skill_name", "need"))).alias("needs"))
    skills = db.skill_assignment.groupBy("volunteer_id").agg(F.collect_set("skill_name").alias("held"))
    useful = F.filter("needs", lambda n: F.array_contains("held", n["skill_name"]))
    applicants = (
        valid_pairs(db.raw("volunteer_application"))
        .join(dealt_anew(per_request, "request_id"), "request_id")
        .join(dealt_anew(skills, "volunteer_id"), "volunteer_id")
        .select("request_id", "volunteer_id", useful.alias("useful")).filter(F.size("useful") > 0)
        .select("request_id", "volunteer_id", F.col("useful.skill_name").alias("skills"),
                F.array_max(F.col("useful.need")).alias("most"))
    )
    groups = (
        top_n_per_group(applicants, ["request_id", "skills"], [F.asc("volunteer_id")], F.col("most"), spread=["volunteer_id"])
        .groupBy("request_id", "skills").agg(F.array_sort(F.collect_list("volunteer_id")).alias("members"))
        .groupBy("request_id").agg(F.array_sort(F.collect_list(F.struct("skills", "members"))).alias("groups"))
    )
    return per_request.join(groups, "request_id", "left").mapInPandas(_teams, _TEAMS)
