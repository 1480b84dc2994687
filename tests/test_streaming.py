"""Streams equal their batch counterparts however the rows are batched,
across a restart, and with re-delivered files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from matchframe.operators import matching
from matchframe.streaming import applications as sa
from matchframe.tables import Tables

from .conftest import canon


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def db(spark, data_root, request):
    return Tables.read_parquet(spark, f"{data_root}/{request.param}")


def write_parts(apps, folder, parts, names):
    """Write application rows split by id into numbered files, in the given order."""
    for i in names:
        apps.filter(F.col("id") % parts == i).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def run_all(spark, db, source, run):
    apps = sa.read_application_stream(spark, source, max_files_per_trigger=1)
    queries = sa.start_application_counts(apps, run)
    queries.append(sa.start_monthly_applications(apps, run))
    queries.append(sa.start_application_landing(apps, run))
    queries.append(sa.start_skill_coverage(apps, db, run))
    sa.await_all(queries)


def test_streams_equal_batch_across_restart_and_redelivery(spark, db, scratch):
    raw = db.raw("volunteer_application")
    source = f"{scratch}/source"
    run = sa.StreamRun(f"{scratch}/run")
    # Late parts first, so rows arrive out of modified order.
    write_parts(raw, source, 5, [4, 2])
    run_all(spark, db, f"{source}/*", run)
    write_parts(raw, source, 5, [0, 1, 3])
    # The same rows again under a new file: a re-delivery.
    raw.filter(F.col("id") % 5 == 2).write.parquet(f"{source}/again")
    run_all(spark, db, f"{source}/*", run)

    apps = db.volunteer_application
    expected_counts = (
        apps.filter(F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(
            F.count(F.lit(1)).alias("applications"),
            F.count_if(F.col("is_valid")).alias("valid_applications"),
            F.count_distinct(F.when(F.col("is_valid"), F.col("volunteer_id"))).alias("valid_applicants"),
        )
    )
    assert canon(sa.application_counts_state(spark, run).collect()) == canon(expected_counts.collect())

    expected_monthly = (
        apps.filter(F.col("modified").isNotNull())
        .groupBy(F.year("modified").alias("year"), F.month("modified").alias("month"))
        .agg(F.count(F.lit(1)).alias("applications"), F.count_if(F.col("is_valid")).alias("valid_applications"))
    )
    assert canon(sa.monthly_applications_state(spark, run).collect()) == canon(expected_monthly.collect())

    landed = sa.landed_applications(spark, run)
    assert landed.count() == landed.select("id").distinct().count() == apps.count()

    assert canon(sa.skill_shortfall_state(spark, db, run).collect()) == canon(
        matching.skill_shortfall(db).collect()
    )


def test_stream_source_paths():
    from matchframe.streaming.changelog import stream_source_path

    assert stream_source_path("/data/t/applications.parquet") == "/data/t/applications.parque[t]"
    assert stream_source_path("s3://bucket/t/applications.parquet/") == "s3://bucket/t/applications.parque[t]"
    assert stream_source_path("/data/incoming") == "/data/incoming"
    assert stream_source_path("/data/t/*.parquet") == "/data/t/*.parquet"
