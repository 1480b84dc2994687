"""Staffing questions on hand-worked rows and by their laws.  All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

from matchframe import jobs
from matchframe.tables import Tables


def test_duty_roster_keeps_head_counts_and_double_books_nobody(spark, data_root):
    path = f"{data_root}/odd"
    roster = jobs.duty_roster(spark, path).collect()
    head_counts = {r.id: r.number_of_volunteers for r in Tables.read_parquet(spark, path).request.collect()}
    per_request, per_volunteer = defaultdict(int), defaultdict(list)
    for r in roster:
        per_request[r.request_id] += 1
        per_volunteer[r.volunteer_id].append((r.start_date, r.end_date))
    assert roster and all(n <= head_counts[i] for i, n in per_request.items())
    for spans in per_volunteer.values():
        spans.sort()
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
