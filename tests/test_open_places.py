"""Open places kept by streams equal a plain-Python count of the same rows."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from matchframe.streaming.applications import await_all, read_application_stream
from matchframe.streaming.open_places import open_places_state, read_change_stream, start_open_places
from matchframe.tables import Tables


def counted(request, changes, apps):
    moves, people = defaultdict(dict), defaultdict(set)
    for c in changes:
        moves[c.request_id][c.id] = c
    for a in apps:
        people[a.request_id] |= {a.volunteer_id} if a.is_valid and a.volunteer_id is not None else set()
    out = []
    for r in request:
        if r.id in moves or r.id in people:
            own = list(moves[r.id].values())
            parts = [r.number_of_volunteers, *[x for c in own for x in (c.new_min_need, c.old_min_need)]]
            count = None if None in parts else parts[0] + sum(parts[1::2]) - sum(parts[2::2])
            n = len(people[r.id])
            last = max((c.changed_at for c in own), default=None)
            out.append((r.id, count, last, n, None if count is None else count - n))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_open_places_across_restart_and_redelivery(spark, data_root, scratch, folder):
    db = Tables.read_parquet(spark, f"{data_root}/{folder}")
    apps, request = db.raw("volunteer_application"), db.raw("request")
    changes = spark.read.parquet(f"{data_root}/{folder}/request_skill_change.parquet")

    def deliver(name, part):
        for table, rows in (("apps", apps), ("changes", changes)):
            rows.filter(F.col("id") % 3 == part).coalesce(1).write.parquet(f"{scratch}/{table}/{name}")

    def run():
        await_all(start_open_places(
            read_change_stream(spark, f"{scratch}/changes/*", 1), read_application_stream(spark, f"{scratch}/apps/*", 1),
            request, f"{scratch}/out", f"{scratch}/checkpoint"))

    deliver("late", 2)
    run()
    for name, part in (("first", 0), ("second", 1), ("again", 2)):
        deliver(name, part)
    run()
    got = sorted(map(tuple, open_places_state(spark, f"{scratch}/out").collect()))
    assert got == counted(request.collect(), changes.collect(), apps.collect())
