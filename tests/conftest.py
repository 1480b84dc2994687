from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from matchframe.schema import TABLE_NAMES
from matchframe.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="matchframe-tests")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck_for(path: str):
    con = duckdb.connect()
    for t in (*TABLE_NAMES, "request_skill_change"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return con


def canon(rows):
    """Rows as a sorted list of tuples, doubles rounded to 6 places."""
    def norm(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
        return v
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
