"""A replay-safe sink for streaming aggregates in update mode.

Each micro-batch's updated rows are written to ``{path}/batch={id}`` in
overwrite mode, so a batch replayed after a failure replaces its own output
instead of adding to it.  Together with the query's checkpoint (offsets and
aggregation state) this gives exactly-once results: the current value of a
key is its row from the latest batch that emitted it.  :func:`compact` stores
the current rows, so that later reads start there and not at the first batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..session import nothing_written
from ..sources.snapshots import latest_version, read_committed, write_together


def start_changelog(aggregate: DataFrame, path: str, checkpoint: str, query_name: str | None = None,
                    available_now: bool = True, processing_time: str | None = None,
                    transform=None) -> StreamingQuery:
    """Run a streaming aggregate in update mode into a changelog folder.
    ``transform`` (batch DataFrame -> DataFrame) shapes each batch's updated
    rows before they are written."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform is not None else batch
        rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    writer = aggregate.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        write_batch
    )
    if query_name:
        writer = writer.queryName(query_name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_state(spark: SparkSession, path: str, keys: list[str], schema) -> DataFrame:
    """The latest row per key across all batches written to the changelog."""
    try:
        return _latest_rows(spark, path, keys, schema).drop("batch")
    except AnalysisException as error:
        if nothing_written(error):
            return spark.createDataFrame([], schema)
        raise


def compact(spark: SparkSession, path: str, keys: list[str], schema) -> None:
    """Store the latest row per key beside the changelog.  No batch is removed,
    and batches written meanwhile are read as before."""
    write_together({"rows": _latest_rows(spark, path, keys, schema)}, f"{path}-compacted")


def _latest_rows(spark: SparkSession, path: str, keys: list[str], schema) -> DataFrame:
    """The latest row per key with the batch it came from."""
    log = spark.read.parquet(path)
    version = latest_version(spark, f"{path}-compacted")
    if version:
        compacted = read_committed(spark, f"{path}-compacted", "rows", version)
        last = compacted.agg(F.max("batch")).first()[0]
        log = compacted.unionByName(log.filter(F.col("batch") > F.lit(-1 if last is None else last)))
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = F.max_by(F.struct(*values, "batch"), F.col("batch"))
    return log.groupBy(*keys).agg(latest.alias("_v")).select(
        *keys, *[F.col(f"_v.{c}").alias(c) for c in [*values, "batch"]]
    )


def stream_source_path(path: str) -> str:
    """A path a file stream can watch.  A file stream lists a directory, so a
    path whose last part names a file or a dataset folder (it has a dot, like
    ``applications.parquet``) becomes a glob matching only itself, which
    works for both; plain directories and globs are watched as given."""
    stripped = path.rstrip("/")
    head, _, tail = stripped.rpartition("/")
    if not tail or "." not in tail or any(ch in stripped for ch in "*?[{"):
        return path
    glob = f"{tail[:-1]}[{tail[-1]}]"
    return f"{head}/{glob}" if head or stripped.startswith("/") else glob
