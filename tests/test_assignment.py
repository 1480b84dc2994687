"""Greedy capacity assignment against a brute-force sequential version."""

from __future__ import annotations

import datetime as dt


def sequential(rows, kept=()):
    """The greedy rule, one candidate at a time, after the places ``kept``."""
    rows = sorted(rows, key=lambda r: (-round(r.final_score, 9), r.request_id, r.volunteer_id))
    taken, spans, out = {}, {}, []
    for r in kept:
        taken[r.request_id] = taken.get(r.request_id, 0) + 1
        spans.setdefault(r.volunteer_id, []).append((r.start, r.end))
    for r in rows:
        if taken.get(r.request_id, 0) >= r.capacity:
            continue
        if any(not (r.end < a or r.start > b) for a, b in spans.get(r.volunteer_id, [])):
            continue
        taken[r.request_id] = taken.get(r.request_id, 0) + 1
        spans.setdefault(r.volunteer_id, []).append((r.start, r.end))
        out.append((r.request_id, r.volunteer_id, round(r.final_score, 6), len(out) + 1))
    return out


def test_running_aggregates_match_plain_windows(spark):
    from pyspark.sql import Window, functions as F

    from matchframe.operators.ordered import number_in_order, running_aggregates

    # One hot key holding most rows, plus a few small keys (made-up values).
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 10 < 8, F.lit(0)).otherwise(F.col("id") % 7).alias("g"),
        F.col("id"),
        ((F.col("id") * 7919) % 1000).alias("x"),
    ).repartition(8)
    got = running_aggregates(df, ["g"], [F.asc("id")], {
        "s": ("sum", F.col("x")), "lo": ("min", F.col("x")), "hi": ("max", F.col("x")),
    })
    w = Window.partitionBy("g").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    expected = df.select("g", "id", F.sum("x").over(w).alias("s"), F.min("x").over(w).alias("lo"),
                         F.max("x").over(w).alias("hi"))
    assert sorted(got.select("g", "id", "s", "lo", "hi").collect()) == sorted(expected.collect())
    numbered = number_in_order(df, [F.desc("x"), F.asc("id")])
    ranks = [r.seq for r in numbered.orderBy(F.desc("x"), F.asc("id")).collect()]
    assert ranks == list(range(1, 20001))
