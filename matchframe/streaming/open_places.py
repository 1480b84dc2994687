"""Keeping the open places of every request current.

Head-count changes and applications stream in side by side, in any order and
batching.  Both become steps of their request (a change of its head-count or a
new valid applicant) and share one aggregation, so a row of either stream
updates its request at once.  Re-delivered rows are dropped by state that holds
an entry per change and per applicant of a request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from .changelog import current_state, start_changelog, stream_source_path

CHANGE_SCHEMA = (
    "id bigint, request_id bigint, skill_name string, changed_at timestamp_ntz, old_min_need int, new_min_need int"
)
_STATE = (
    T.StructType()
    .add("request_id", T.LongType())
    .add("number_of_volunteers", T.IntegerType())
    .add("last_changed_at", T.TimestampNTZType())
    .add("valid_applicants", T.LongType())
    .add("open_places", T.LongType())
)


def read_change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of recorded head-count changes under ``path`` as a stream."""
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path))


def start_open_places(changes: DataFrame, apps: DataFrame, request: DataFrame, path: str,
                      checkpoint: str) -> StreamingQuery:
    """Write every updated request to the changelog at ``path``.  ``request``
    is fixed and holds the head-counts from before all changes."""
    # Invalid applications leave one row without an applicant: their request is listed too.
    applicants = apps.select(
        "request_id", F.when(F.col("is_valid"), F.col("volunteer_id")).alias("applicant")
    ).dropDuplicates(["request_id", "applicant"])
    steps = changes.dropDuplicates(["id"]).select(
        "request_id", "changed_at", (F.col("new_min_need") - F.col("old_min_need")).alias("delta")
    ).unionByName(applicants, allowMissingColumns=True)
    stored = request.select(F.col("id").alias("request_id"), F.col("number_of_volunteers").alias("stored"))
    totals = steps.join(stored, "request_id").groupBy("request_id", "stored").agg(
        F.max("changed_at").alias("last_changed_at"),
        F.coalesce(F.sum("delta"), F.lit(0)).alias("delta"),
        F.count_if(F.col("changed_at").isNotNull() & F.col("delta").isNull()).alias("unknown"),
        F.count("applicant").alias("valid_applicants"),
    )

    def updated_requests(batch: DataFrame) -> DataFrame:
        count = F.when(F.col("unknown") == 0, F.col("stored") + F.col("delta"))
        return batch.select(
            "request_id", count.cast("int").alias("number_of_volunteers"), "last_changed_at", "valid_applicants",
            (count - F.col("valid_applicants")).alias("open_places"),
        )

    return start_changelog(totals, path, checkpoint, transform=updated_requests)


def open_places_state(spark: SparkSession, path: str) -> DataFrame:
    """The latest head-count, applicants and open places of every request that
    had a change or an application."""
    return current_state(spark, path, ["request_id"], _STATE)
