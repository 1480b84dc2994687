"""Alerts for requests whose deadline nears while they have open places.

Requests and applications stream in side by side, in any order and batching.
The clock is the latest application time that has arrived, so an alert is due
as soon as any application reaches its time.  Every batch stores its valid
applications as a table, so that none has to stay in memory, and counts anew
the applicants of the requests it touches; other counts are taken over from the
batch before.  It also writes which alerts are new, corrected or withdrawn.  A
batch repeated after a failure starts from the same tables and replaces what it
wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..schema import SCHEMAS
from .changelog import stream_source_path

#: Parts into which the applicants of each request are dealt.
PARTS = 16
_COUNTS = "request_id bigint, alert_at timestamp_ntz, number_of_volunteers int, valid_applicants bigint, seen timestamp_ntz"
_APPLICATION = "request_id bigint, volunteer_id string, modified timestamp_ntz, batch bigint"
_ALERT = ["alert_at", "number_of_volunteers", "valid_applicants", "open_places"]


def read_request_stream(spark: SparkSession, path: str) -> DataFrame:
    """The request files under ``path`` as a stream."""
    return spark.readStream.schema(SCHEMAS["request"]).parquet(stream_source_path(path))


def _due(counts: DataFrame) -> DataFrame:
    """The alerts that hold for these counts."""
    clock = counts.agg(F.max("seen")).first()[0]
    due = counts.filter(F.col("alert_at") <= F.lit(clock).cast("timestamp_ntz"))
    return due.withColumn("open_places", F.col("number_of_volunteers") - F.col("valid_applicants")).filter("open_places > 0").select("request_id", *_ALERT)


def _applicants_in_time(applications: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, applicants): those of each request who applied by its ``alert_at``.
    The applicants of a request are dealt into parts, as one may have very many."""
    parts = requests.select("request_id", "alert_at", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    return (
        applications.withColumn("part", F.pmod(F.xxhash64("volunteer_id"), F.lit(PARTS)).cast("int"))
        .join(parts, ["request_id", "part"])
        .filter("modified <= alert_at")
        .select("request_id", "part", "volunteer_id").distinct()
        .groupBy("request_id").agg(F.count(F.lit(1)).alias("applicants"))
    )


def start_deadline_alerts(requests: DataFrame, apps: DataFrame, path: str, checkpoint: str, days: int = 7) -> StreamingQuery:
    """Write alerts ``days`` days before each request's registration deadline under ``path``.

    Applicants count if a valid application of theirs was modified by then.
    Requests without a deadline or a head-count get no alert."""
    known = requests.select(
        F.col("id").alias("request_id"), (F.col("register_by_date") - F.expr(f"INTERVAL {days} DAYS")).alias("alert_at"), "number_of_volunteers"
    ).filter("alert_at IS NOT NULL AND number_of_volunteers IS NOT NULL")
    news = known.unionByName(apps.select("request_id", "volunteer_id", "modified", "is_valid"), allowMissingColumns=True)

    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.filter("is_valid AND request_id IS NOT NULL AND volunteer_id IS NOT NULL AND modified IS NOT NULL").select(
            "request_id", "volunteer_id", "modified").write.mode("overwrite").parquet(f"{path}/applications/batch={batch_id}")
        before = spark.read.schema(_COUNTS).parquet(f"{path}/counts/{batch_id - 1}") if batch_id else spark.createDataFrame([], _COUNTS)
        touched = batch.select("request_id", "alert_at", "number_of_volunteers", F.col("modified").alias("seen"), F.lit(True).alias("touched"))
        merged = before.unionByName(touched, allowMissingColumns=True).groupBy("request_id").agg(
            *[F.max(c).alias(c) for c in ("alert_at", "number_of_volunteers", "valid_applicants", "seen", "touched")])
        applicants = _applicants_in_time(
            spark.read.schema(_APPLICATION).parquet(f"{path}/applications"), merged.filter("touched AND alert_at IS NOT NULL"))
        valid = F.when(F.col("touched"), F.coalesce("applicants", F.lit(0))).otherwise(F.col("valid_applicants"))
        counts = merged.join(applicants, "request_id", "left").select(
            "request_id", "alert_at", "number_of_volunteers", valid.alias("valid_applicants"), "seen")
        counts.write.mode("overwrite").parquet(f"{path}/counts/{batch_id}")
        old, new = _due(before), _due(spark.read.schema(_COUNTS).parquet(f"{path}/counts/{batch_id}"))
        change = F.when(F.col("old").isNull(), "raised").when(F.col("new").isNull(), "withdrawn").otherwise("corrected")
        changes = (
            old.select("request_id", F.struct(*_ALERT).alias("old"))
            .join(new.select("request_id", F.struct(*_ALERT).alias("new")), "request_id", "full")
            .filter(~F.col("old").eqNullSafe(F.col("new")))
            .select("request_id", F.coalesce("new", "old").alias("alert"), change.alias("change"))
        )
        changes.select("request_id", "alert.*", "change").write.mode("overwrite").parquet(f"{path}/alerts/batch={batch_id}")

    return (news.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).foreachBatch(count).start())


def alert_changes(spark: SparkSession, path: str) -> DataFrame:
    """Every alert raised, corrected or withdrawn so far, with its ``batch``."""
    return spark.read.parquet(f"{path}/alerts")


def current_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts that hold now."""
    latest = alert_changes(spark, path).groupBy("request_id").agg(F.max_by(F.struct(*_ALERT, "change"), "batch").alias("last"))
    return latest.select("request_id", "last.*").filter("change <> 'withdrawn'").drop("change")


# The alerts after all rows have arrived, stated in SQL (DuckDB) over the raw tables.
DEADLINE_ALERTS_SQL = """
WITH due AS (
  SELECT id, register_by_date - INTERVAL 7 DAYS AS alert_at, number_of_volunteers FROM request
  WHERE register_by_date - INTERVAL 7 DAYS <= (SELECT max(modified) FROM volunteer_application)),
counted AS (
  SELECT d.id, count(DISTINCT a.volunteer_id) AS applicants
  FROM due d LEFT JOIN volunteer_application a ON a.request_id = d.id AND a.is_valid AND a.modified <= d.alert_at GROUP BY d.id)
SELECT d.id, d.alert_at, d.number_of_volunteers, c.applicants, d.number_of_volunteers - c.applicants
FROM due d JOIN counted c ON c.id = d.id WHERE d.number_of_volunteers > c.applicants
"""
