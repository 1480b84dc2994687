"""Relational database source and sink over JDBC.

Reads run in parallel: the numeric partition column's bounds are fetched
with one small aggregate query pushed to the database, then Spark splits the
range into ``num_partitions`` concurrent range scans.  Writes append the
twelve tables in load order, parents before children, so a database that
enforces keys and references accepts each table once its parents are in.
Give the sink validated tables (see :mod:`.ingest`); the database rejects
rows that break its constraints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS, TABLE_NAMES, max_lengths
from ..tables import Tables


def read_relational(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
                    partition_column: str | None = None, num_partitions: int = 8,
                    properties: dict | None = None) -> DataFrame:
    """A table or query result read over JDBC, in ``num_partitions``
    parallel range scans of ``partition_column`` when one is given."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    props = dict(properties or {})
    source = table if table is not None else f"({query}) src"
    if partition_column is None:
        return spark.read.jdbc(url, source, properties=props)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {source}) b",
        properties=props,
    ).first()
    # By position: databases differ in the case of returned column names.
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return spark.read.jdbc(url, source, properties=props)
    return spark.read.jdbc(
        url, source, column=partition_column, lowerBound=int(lo), upperBound=int(hi) + 1,
        numPartitions=num_partitions, properties=props,
    )


_SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def create_table_statements(unlimited_text_type: str = "VARCHAR(32000)") -> list[str]:
    """CREATE TABLE statements for the twelve tables with their keys and
    references, parents first."""
    out = []
    for name in TABLE_NAMES:
        lengths = max_lengths(name)
        cols = []
        for f in SCHEMAS[name].fields:
            t = f.dataType.simpleString()
            if t == "string":
                sql_type = f"VARCHAR({lengths[f.name]})" if f.name in lengths else unlimited_text_type
            else:
                sql_type = _SQL_TYPES[t]
            cols.append(f"{f.name} {sql_type}")
        cols.append(f"PRIMARY KEY ({', '.join(PRIMARY_KEYS[name])})")
        for child, col, parent, parent_col in FOREIGN_KEYS:
            if child == name:
                cols.append(f"FOREIGN KEY ({col}) REFERENCES {parent}({parent_col})")
        out.append(f"CREATE TABLE {name} ({', '.join(cols)})")
    return out


def write_relational(tables: Tables, url: str, properties: dict | None = None,
                     names=TABLE_NAMES, batch_size: int = 10_000) -> None:
    """Append the tables to existing database tables of the same names,
    parents before children.  Each table is written by all its partitions
    in parallel; a table starts only after its parents are complete."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    for name in names:
        tables.raw(name).write.jdbc(url, name, mode="append", properties=props)
