"""Deadline alerts over rows that arrive in several files, made up for the tests."""

from __future__ import annotations

import datetime as dt

from matchframe.schema import SCHEMAS
from matchframe.streaming.applications import await_all, read_application_stream
from matchframe.streaming.deadline_alerts import alert_changes, current_alerts, read_request_stream, start_deadline_alerts


def day(n, hour=0):
    return dt.datetime(2025, 5, n, hour)


def test_each_alert_is_raised_once_and_corrected_by_late_rows(spark, scratch):
    def deliver(table, *rows):
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(f"{scratch}/{table}")

    def run():
        query = start_deadline_alerts(
            read_request_stream(spark, f"{scratch}/request"), read_application_stream(spark, f"{scratch}/volunteer_application", 1),
            f"{scratch}/out", f"{scratch}/checkpoint")
        await_all(query)
        changes = alert_changes(spark, f"{scratch}/out").orderBy("batch", "request_id").collect()
        return [(r.request_id, r.valid_applicants, r.open_places, r.change) for r in changes]

    request = lambda i, places, deadline: (i, None, None, places, None, None, None, deadline)
    # Alerts are due on the 10th and the 12th; request 3 has no deadline.
    deliver("request", request(1, 2, day(17)), request(2, 1, day(19)), request(3, 5, None))
    deliver("volunteer_application", (1, 1, "a", day(1), True), (2, 2, "a", day(9, 23), False), (1, 1, "a", day(1), True))
    assert run() == []
    # Nobody applies to request 1 when its time comes.
    deliver("volunteer_application", (3, 2, "b", day(10), True))
    assert run() == [(1, 1, 1, "raised")]
    assert run() == [(1, 1, 1, "raised")]
    # Request 2 was filled in time; request 4 arrives after its time; the application of c is late, that of d counts too late.
    deliver("request", request(4, 3, day(11)))
    deliver("volunteer_application", (4, 9, "x", day(20), None), (5, 4, "d", day(5), True), (6, 4, "e", day(4), True))
    assert run()[1:] == [(4, 1, 2, "raised")]
    deliver("volunteer_application", (7, 1, "c", day(2), True), (8, 4, "f", day(3), True), (9, None, None, None, True))
    assert run()[2:] == [(1, 1, 1, "withdrawn"), (4, 2, 1, "corrected")]
    assert [tuple(r) for r in current_alerts(spark, f"{scratch}/out").collect()] == [(4, day(4), 3, 2, 1)]


def test_applications_are_not_kept_in_memory(spark, scratch):
    for table, row in {
        "request": (1, None, None, 2, None, None, None, day(17)),
        "volunteer_application": (1, 1, "a", day(10), True),
    }.items():
        spark.createDataFrame([row], SCHEMAS[table]).write.parquet(f"{scratch}/{table}")
    query = start_deadline_alerts(
        read_request_stream(spark, f"{scratch}/request"), read_application_stream(spark, f"{scratch}/volunteer_application"),
        f"{scratch}/out", f"{scratch}/checkpoint")
    await_all(query)
    assert [r.valid_applicants for r in current_alerts(spark, f"{scratch}/out").collect()] == [1]
    assert all(not progress["stateOperators"] for progress in query.recentProgress)
