"""The bundle of twelve DataFrames that every job reads.

Tables arrive as raw sheets: link tables may hold exact copies of a row and an
application may be delivered twice under the same id.  Most reports count an
exact copy once, so :meth:`Tables.unique` hands out the de-duplicated form,
while :meth:`Tables.raw` hands out the rows as given (for validation).

Each frame is created once and reused, so a plan that reads one table in two
branches shares a single scan and lets Spark reuse its exchanges.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from .schema import SCHEMAS, TABLE_NAMES

# Tables whose first column is unique, so no row can be an exact copy of another.
_UNIQUE_FIRST_COLUMN = {"city", "skill", "interest", "beneficiary", "request", "volunteer"}


class Tables:
    """Lazy, cached access to the twelve tables of one snapshot."""

    def __init__(self, frames: Mapping[str, DataFrame]):
        missing = [n for n in frames if n not in SCHEMAS]
        if missing:
            raise ValueError(f"unknown tables: {missing}")
        self._raw = dict(frames)
        self._unique: dict[str, DataFrame] = {}

    @classmethod
    def read_parquet(cls, spark: SparkSession, path: str, names=TABLE_NAMES) -> "Tables":
        """Read ``{path}/{name}.parquet`` for each table with its declared schema."""
        base = path.rstrip("/")
        frames = {n: spark.read.schema(SCHEMAS[n]).parquet(f"{base}/{n}.parquet") for n in names}
        return cls(frames)

    @property
    def spark(self) -> SparkSession:
        return next(iter(self._raw.values())).sparkSession

    def raw(self, name: str) -> DataFrame:
        """The table as given, every row."""
        try:
            return self._raw[name]
        except KeyError:
            raise KeyError(f"table {name!r} was not loaded") from None

    def unique(self, name: str) -> DataFrame:
        """The table with exact copies collapsed into one row.

        Applications share their id only with exact copies, so they are
        de-duplicated on ``id`` alone: the shuffle hashes one column, and the
        unique id spreads evenly whatever the skew of requests or volunteers.
        """
        if name not in self._unique:
            df = self.raw(name)
            if name == "volunteer_application":
                df = df.dropDuplicates(["id"])
            elif name not in _UNIQUE_FIRST_COLUMN:
                df = df.distinct()
            self._unique[name] = df
        return self._unique[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name in SCHEMAS:
            return self.unique(name)
        raise AttributeError(name)

    def names(self) -> list[str]:
        return [n for n in TABLE_NAMES if n in self._raw]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A new bundle in which ``name`` is replaced by ``df``."""
        frames = dict(self._raw)
        frames[name] = df
        return Tables(frames)
