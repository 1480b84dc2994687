"""Bulk questions between groups of documents and blocks of a keyed structure.

Documents are dealt into groups of a bounded size.  Each group sends one
packed message to each block of the structure it has keys in, and gets one
back.  Such messages take a few bytes a key, where a row a key takes dozens,
and a key that all documents share reaches its block once per group.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP_BYTES = 16 << 20


def text_size(docs: DataFrame) -> int:
    """UTF-8 bytes of all texts."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def in_groups(docs: DataFrame, size: int, group_bytes: int = GROUP_BYTES, *more: Column) -> DataFrame:
    """``doc_id``, ``text``, the number of the document's group, ``part``, and ``more``."""
    groups = max(1, ceil(size / group_bytes))
    return docs.select(F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(groups)).cast("int").alias("part"),
                       F.col("doc_id").cast("long").alias("doc_id"), "text", *more)
