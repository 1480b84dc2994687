"""Order-dependent aggregates that stay balanced under hot keys.

A window partitioned by a key sends all of that key's rows to one task.  When
one key can hold a large share of all rows, running aggregates are computed
instead in three steps:

1. a global sort on (key, order) range-partitions the rows, so even a single
   key spreads over many partitions;
2. each (partition, key) slice computes its running aggregate locally;
3. a small table of per-slice subtotals, accumulated over earlier
   partitions of the same key, supplies each slice's carry-in.

The sorted rows are checkpointed, so the partition a row landed in is fixed
for both uses of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

_AGG = {"sum": F.sum, "min": F.min, "max": F.max, "xor": F.bit_xor}


def _combine(kind: str, local: Column, carry: Column) -> Column:
    if kind == "sum":
        return F.when(local.isNull() & carry.isNull(), F.lit(None)).otherwise(
            F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))
        )
    if kind == "xor":
        return F.coalesce(local, F.lit(0)).bitwiseXOR(F.coalesce(carry, F.lit(0)))
    if kind == "min":
        return F.least(local, carry)
    return F.greatest(local, carry)


def in_slices(df: DataFrame, group: list[str], order: list[Column]) -> DataFrame:
    """The rows in order, dealt into partitions, with the number of theirs in ``_part``.

    Checkpointed: two independent executions of the sort could draw different
    range bounds, and all uses must see the same partitions."""
    return df.orderBy(*[F.col(g) for g in group], *order).withColumn("_part", F.spark_partition_id()).checkpoint()


def running_in_slices(ranked: DataFrame, group: list[str], order: list[Column],
                      specs: dict[str, tuple[str, Column]], inclusive: bool = False) -> DataFrame:
    """:func:`running_aggregates` of rows that :func:`in_slices` has dealt by the
    same ``group`` and ``order``, or of some of them."""
    slices = ranked.groupBy("_part", *group).agg(
        *[_AGG[kind](expr).alias(f"_tot_{name}") for name, (kind, expr) in specs.items()]
    )
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = slices.select(
        "_part", *group,
        *[_AGG[kind](f"_tot_{name}").over(earlier).alias(f"_carry_{name}") for name, (kind, _) in specs.items()],
    )
    frame_end = 0 if inclusive else -1
    within = Window.partitionBy("_part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    local = ranked.select(
        "*", *[_AGG[kind](expr).over(within).alias(f"_local_{name}") for name, (kind, expr) in specs.items()]
    )
    joined = local.join(carry, ["_part", *group])
    return joined.select(
        *ranked.columns,
        *[_combine(kind, F.col(f"_local_{name}"), F.col(f"_carry_{name}")).alias(name)
          for name, (kind, _) in specs.items()],
    )


def running_aggregates(df: DataFrame, group: list[str], order: list[Column],
                       specs: dict[str, tuple[str, Column]], inclusive: bool = False) -> DataFrame:
    """Add one column per ``specs`` entry ``name: (kind, expr)``: the sum, min,
    max or bitwise xor of ``expr`` over the rows of the same ``group`` that come
    before this row in ``order`` (and the row itself when ``inclusive``)."""
    return running_in_slices(in_slices(df, group, order), group, order, specs, inclusive).drop("_part")


def number_in_order(df: DataFrame, order: list[Column], name: str = "seq") -> DataFrame:
    """Add consecutive 1-based positions in ``order`` (a running count over
    the whole table) without a single-task window."""
    marked = df.withColumn("_all", F.lit(0)).withColumn("_one", F.lit(1))
    out = running_aggregates(marked, ["_all"], order, {name: ("sum", F.col("_one"))}, inclusive=True)
    return out.withColumn(name, F.col(name).cast("bigint")).drop("_all", "_one")


def dealt_anew(df: DataFrame, key: str) -> DataFrame:
    """The same rows, no longer grouped by ``key``.

    Spark splits the rows of a hot key in a join only if each side comes from
    a shuffle made for that join.  A side that was just aggregated or joined
    by the key has none, so join it through this function.  Rows without a key
    go, as they join nothing."""
    return df.repartition(F.xxhash64(key)).filter(F.col(key).isNotNull())


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int, spread: list[str],
                    rank_name: str = "_rank", salts: int = 64) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, ranked 1..n.

    Two stages keep a group with a large share of all rows off a single task:
    rows are first ranked within (group, salt), the salt hashing ``spread``
    columns, and only each salt's first ``n`` rows reach the per-group
    ranking.  Every row of a group's first ``n`` is among the first ``n`` of
    its own salt, so the result is exact."""
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(salts))
    salted = df.withColumn("_salt", salt)
    first = Window.partitionBy(*group, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= n).drop("_r", "_salt")
    final = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(rank_name, F.row_number().over(final)).filter(F.col(rank_name) <= n)
