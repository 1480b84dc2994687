"""The changelog of streaming aggregates: compaction and damaged files."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from matchframe.streaming.changelog import compact, current_state

from .conftest import canon

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("n", T.LongType())])


def _write(spark, path, batch, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/batch={batch}")


def test_compaction_changes_no_result(spark, scratch):
    path = f"{scratch}/log"
    assert current_state(spark, path, ["k"], SCHEMA).count() == 0
    _write(spark, path, 0, [(1, 10), (2, 20)])
    _write(spark, path, 1, [(1, 11)])
    before = canon(current_state(spark, path, ["k"], SCHEMA).collect())
    compact(spark, path, ["k"], SCHEMA)
    assert canon(current_state(spark, path, ["k"], SCHEMA).collect()) == before == [(1, 11), (2, 20)]
    _write(spark, path, 2, [(2, 21), (3, 30)])
    assert canon(current_state(spark, path, ["k"], SCHEMA).collect()) == [(1, 11), (2, 21), (3, 30)]
    compact(spark, path, ["k"], SCHEMA)
    assert canon(current_state(spark, path, ["k"], SCHEMA).collect()) == [(1, 11), (2, 21), (3, 30)]


def test_a_damaged_file_is_an_error(spark, scratch):
    path = f"{scratch}/log/batch=0"
    _write(spark, f"{scratch}/log", 0, [(1, 10)])
    with open(f"{path}/part-damaged.parquet", "wb") as f:  # made up: not a Parquet file
        f.write(b"not parquet at all")
    with pytest.raises(Exception):
        current_state(spark, f"{scratch}/log", ["k"], SCHEMA).collect()
