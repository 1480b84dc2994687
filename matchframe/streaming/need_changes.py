"""Keeping request head-counts current as skill head-count changes stream in.

This is the standing form of the head-count trigger: each change event
(request_id, old_min_need, new_min_need) moves its request's
number_of_volunteers by new - old.  Deltas commute, so events may arrive in
any order and batching; an exact re-delivery of an event is dropped by the
de-duplication state, keyed by the event's identifying columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from .changelog import current_state, start_changelog

_STATE = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("start", T.IntegerType()),
    T.StructField("delta", T.LongType()),
    T.StructField("events", T.LongType()),
    T.StructField("known", T.LongType()),
])


def start_need_change_stream(events: DataFrame, request: DataFrame, path: str, checkpoint: str,
                             event_key: list[str] | None = None):
    """Aggregate change events per existing request (stream-static join with
    the request table) into a changelog.  ``event_key`` names the columns
    that identify an event; re-delivered events with the same key count once."""
    if event_key:
        events = events.dropDuplicates(event_key)
    start = request.select(F.col("id").alias("request_id"), F.col("number_of_volunteers").alias("start"))
    delta = F.col("new_min_need") - F.col("old_min_need")
    agg = (
        events.join(start, "request_id")
        .groupBy("request_id", "start")
        .agg(F.sum(delta).alias("delta"), F.count(F.lit(1)).alias("events"), F.count(delta).alias("known"))
    )
    return start_changelog(agg, path, checkpoint)


def need_change_state(spark: SparkSession, path: str) -> DataFrame:
    """Current head-count of every request that has received events; null
    when its starting value or any event's old or new value is null."""
    state = current_state(spark, path, ["request_id"], _STATE)
    count = F.when(F.col("events") == F.col("known"), (F.col("start") + F.col("delta")).cast("int"))
    return state.select("request_id", count.alias("number_of_volunteers"))
