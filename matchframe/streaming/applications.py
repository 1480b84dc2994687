"""Streaming jobs over the application feed.

Applications arrive as files in any order and batching; a re-delivered
application repeats its id, and late rows carry old ``modified`` times.
No watermark is used: lateness is unbounded and every row must count, so
the de-duplication state keeps one entry per application id (hash-partitioned
by id across the state store; use the RocksDB state store provider for large
state).  Re-delivered rows are dropped by that state, so counts are exact,
and the query checkpoint makes a restart neither lose nor repeat a row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..operators.matching import shortfall_from_coverage, skill_needs
from ..schema import SCHEMAS
from ..tables import Tables
from .changelog import current_state, start_changelog, stream_source_path

APPLICATION_SCHEMA = SCHEMAS["volunteer_application"]


def read_application_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The application files under ``path`` as a stream, declared schema."""
    reader = spark.readStream.schema(APPLICATION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path))


@dataclass
class StreamRun:
    """Where a streaming job keeps its output and checkpoints."""

    base: str

    def out(self, name: str) -> str:
        return f"{self.base}/{name}/data"

    def checkpoint(self, name: str) -> str:
        return f"{self.base}/{name}/checkpoint"


_COUNTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("applications", T.LongType()),
    T.StructField("valid_applications", T.LongType()),
])
_APPLICANTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("valid_applicants", T.LongType()),
])


def start_application_counts(apps: DataFrame, run: StreamRun) -> list:
    """Two queries: per request, distinct applications and valid ones
    (de-duplicated by id); and distinct valid applicants (de-duplicated by
    (request, volunteer))."""
    counts = (
        apps.dropDuplicates(["id"])
        .filter(F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("applications"), F.count_if(F.col("is_valid")).alias("valid_applications"))
    )
    applicants = (
        apps.filter(F.col("is_valid") & F.col("request_id").isNotNull() & F.col("volunteer_id").isNotNull())
        .dropDuplicates(["request_id", "volunteer_id"])
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("valid_applicants"))
    )
    return [
        start_changelog(counts, run.out("counts"), run.checkpoint("counts")),
        start_changelog(applicants, run.out("applicants"), run.checkpoint("applicants")),
    ]


def application_counts_state(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Current per-request counts maintained by :func:`start_application_counts`."""
    counts = current_state(spark, run.out("counts"), ["request_id"], _COUNTS)
    applicants = current_state(spark, run.out("applicants"), ["request_id"], _APPLICANTS)
    return counts.join(applicants, "request_id", "left").select(
        "request_id", "applications", "valid_applications",
        F.coalesce("valid_applicants", F.lit(0)).cast("bigint").alias("valid_applicants"),
    )


_MONTHLY = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("applications", T.LongType()),
    T.StructField("valid_applications", T.LongType()),
])


def start_monthly_applications(apps: DataFrame, run: StreamRun):
    """Per (year, month) of modification: distinct applications and valid
    ones; a late row updates its own month."""
    monthly = (
        apps.dropDuplicates(["id"])
        .filter(F.col("modified").isNotNull())
        .groupBy(F.year("modified").alias("year"), F.month("modified").alias("month"))
        .agg(F.count(F.lit(1)).alias("applications"), F.count_if(F.col("is_valid")).alias("valid_applications"))
    )
    return start_changelog(monthly, run.out("monthly"), run.checkpoint("monthly"))


def monthly_applications_state(spark: SparkSession, run: StreamRun) -> DataFrame:
    return current_state(spark, run.out("monthly"), ["year", "month"], _MONTHLY)


def start_application_landing(apps: DataFrame, run: StreamRun):
    """Append each application id once to the landed table.  The file sink
    commits every batch through its own log, so a restart writes no id
    twice."""
    return (
        apps.dropDuplicates(["id"])
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", run.checkpoint("landed"))
        .trigger(availableNow=True)
        .start(run.out("landed"))
    )


def landed_applications(spark: SparkSession, run: StreamRun) -> DataFrame:
    return spark.read.schema(APPLICATION_SCHEMA).parquet(run.out("landed"))


_SHORTFALL_CHANGES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("skill_name", T.StringType()),
    T.StructField("min_need", T.IntegerType()),
    T.StructField("covered", T.LongType()),
    T.StructField("missing_volunteers", T.LongType()),
    T.StructField("short", T.BooleanType()),
])


def start_skill_coverage(apps: DataFrame, db: Tables, run: StreamRun):
    """Per (request, skill): distinct valid applicants holding the skill, as
    applications stream in against the stored skill holdings and needs
    (stream-static joins).  Each batch emits the changed shortfalls: every
    need whose coverage changed, with what is still missing and whether it is
    still short, so a need that becomes covered visibly leaves."""
    needed = db.request_skill.select("request_id", "skill_name").distinct()
    coverage = (
        apps.filter(F.col("is_valid") & F.col("request_id").isNotNull() & F.col("volunteer_id").isNotNull())
        .select("request_id", "volunteer_id")
        .dropDuplicates(["request_id", "volunteer_id"])
        .join(db.skill_assignment.select("volunteer_id", "skill_name"), "volunteer_id")
        .join(needed, ["request_id", "skill_name"], "left_semi")
        .groupBy("request_id", "skill_name")
        .agg(F.count(F.lit(1)).alias("covered"))
    )
    needs = skill_needs(db)

    def changed_shortfalls(batch: DataFrame) -> DataFrame:
        missing = (F.col("min_need") - F.col("covered")).cast("bigint")
        return needs.join(batch, ["request_id", "skill_name"]).select(
            "request_id", "skill_name", "min_need", "covered", missing.alias("missing_volunteers"),
            (missing > 0).alias("short"),
        )

    return start_changelog(coverage, run.out("coverage"), run.checkpoint("coverage"), transform=changed_shortfalls)


def skill_shortfall_state(spark: SparkSession, db: Tables, run: StreamRun) -> DataFrame:
    """Current skill shortfalls: the latest change of every need the stream
    touched, and the stored needs it has not touched yet (nothing covered)."""
    changes = current_state(spark, run.out("coverage"), ["request_id", "skill_name", "min_need"],
                            _SHORTFALL_CHANGES)
    coverage = changes.select("request_id", "skill_name", "covered").distinct()
    return shortfall_from_coverage(skill_needs(db), coverage)


def await_all(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
