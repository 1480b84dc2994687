"""Deal documents into shards that are equal in bytes, words and rows at once."""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.session import checkpoint_dir

SIZES = ("bytes", "words", "rows")
#: Groups over this share of a shard are placed first, one by one; there are at most this share's inverse of them per shard.
LARGE = 1 / 1000
GROUPS_PER_TASK = 50_000


def _place(sizes: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Put each group, largest first, where its sizes fit the room left best; ``room`` is used up.

    Sizes and room are shares of a shard's fair part.  The dot product of the two
    is highest for the shard that lacks most of what the group has.
    """
    shard = np.empty(len(sizes), np.int64)
    for i in np.argsort(-sizes.sum(axis=1), kind="stable"):
        at = shard[i] = int(np.argmax(room @ sizes[i]))
        room[at] -= sizes[i]
    return shard


def balanced_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put every document into one of ``shards`` shards, equal texts together, and number the rows of each shard.

    Groups of equal texts are packed by three sizes: bytes, words and rows.  A
    group over a shard's fair part is cut into pieces by document id first,
    since no equal shards could hold it whole.  The few large groups are placed
    one by one for the whole table.  The others are placed by many tasks, each
    filling its part of the room that is left.

    Returns ``doc_id``, ``size`` (UTF-8 bytes and 1), ``text_crc32``, ``shard`` and
    ``slot``, which counts from 0 without gaps in each shard.  A null text counts
    as empty.  An empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    items = docs.select(
        F.col("doc_id"), (F.octet_length(text) + 1).cast("long").alias("bytes"),
        F.size(F.split(text, "[ \\t\\n\\x0b\\x0c\\r]+")).cast("long").alias("words"), F.lit(1).cast("long").alias("rows"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"), F.hash(text).alias("check")).checkpoint()
    total = items.agg(*[F.sum(x).alias(x) for x in SIZES]).first()
    if not total.rows:
        return items.select("doc_id", F.col("bytes").alias("size"), "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    fair = np.array([total[x] / shards for x in SIZES])

    def share(*columns: Column) -> Column:
        return F.greatest(*[c / F.lit(float(f)) for c, f in zip(columns, fair, strict=True)])

    whole = items.groupBy("key", "check").agg(*[F.sum(x).alias(x) for x in SIZES])
    # At most three times the number of shards can be over a fair part.
    too_large = whole.where(share(*map(F.col, SIZES)) > 1).select("key", "check", F.ceil(2 * share(*map(F.col, SIZES))).alias("pieces"))
    piece = F.when(F.col("pieces").isNull(), 0).otherwise(F.pmod(F.xxhash64("doc_id"), "pieces"))
    items = (items.join(F.broadcast(too_large), ["key", "check"], "left").withColumn("piece", piece.cast("long")).drop("pieces"))
    keys = ["key", "check", "piece"]
    groups = items.groupBy(*keys).agg(*[F.sum(x).alias(x) for x in SIZES]).checkpoint()

    is_large = share(*map(F.col, SIZES)) > LARGE
    large = groups.where(is_large).toPandas()  # no more than 3 * shards / LARGE rows
    room = np.ones((shards, len(SIZES)))
    large["shard"] = _place(large[list(SIZES)].to_numpy(float) / fair, room)
    rest = groups.where(~is_large)
    tasks = max(1, ceil(rest.count() / GROUPS_PER_TASK))

    def fill(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(keys)
        sizes = frame[list(SIZES)].to_numpy(float) / fair
        lack = np.maximum(room, 0)
        mine = lack / np.maximum(lack.sum(axis=0), 1e-12) * sizes.sum(axis=0)
        return frame[keys].assign(shard=_place(sizes, mine))

    placed = "key long, check int, piece long, shard long"
    small = rest.groupBy(F.pmod("key", F.lit(tasks))).applyInPandas(fill, placed)
    if len(large):
        small = small.unionByName(docs.sparkSession.createDataFrame(large[[*keys, "shard"]], placed))
    chunks = max(1, ceil(total.rows / GROUPS_PER_TASK))
    items = (items.join(small, keys).select("doc_id", F.col("bytes").alias("size"), "text_crc32", F.col("shard").cast("int").alias("shard"),
                                            F.pmod(F.xxhash64("doc_id", "key"), F.lit(chunks)).alias("chunk")).checkpoint())
    before = (items.groupBy("shard", "chunk").count()
              .select("shard", "chunk", (F.sum("count").over(Window.partitionBy("shard").orderBy("chunk")) - F.col("count")).alias("before")))
    own = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("doc_id")) - 1
    return (items.withColumn("own", own).join(before, ["shard", "chunk"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("own")).alias("slot")))
