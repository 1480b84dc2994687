"""Declaring the twelve typed tables at a storage location."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..schema import SCHEMAS, TABLE_NAMES
from ..tables import Tables


def create_tables(spark: SparkSession, location: str, names=TABLE_NAMES, register: bool = False,
                  database: str | None = None) -> Tables:
    """Create any missing table under ``location`` as an empty Parquet table
    with its declared schema (existing tables are left as they are), and
    return the bundle read with those schemas.  With ``register`` each table
    is also declared in the session catalog as an external table."""
    base = location.rstrip("/")
    for name in names:
        path = f"{base}/{name}"
        spark.createDataFrame([], SCHEMAS[name]).write.mode("ignore").parquet(path)
        if register:
            qualified = f"{database}.{name}" if database else name
            if not spark.catalog.tableExists(qualified):
                spark.catalog.createTable(qualified, path=path, source="parquet", schema=SCHEMAS[name])
    return Tables({n: spark.read.schema(SCHEMAS[n]).parquet(f"{base}/{n}") for n in names})
