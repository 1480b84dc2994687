"""Joins on LIKE / ILIKE conditions: ``%`` matches any run of characters, ``_`` any one, all else itself.

Such a condition has no key to join on, so Spark compares every row of one side
with every row of the other.  One side is a small vocabulary in practice, which
Spark broadcasts by its own statistics.  Patterns without wildcards are equal
to what they match, ignoring case, and so take an ordinary join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def _plain_backslashes(pattern: Column) -> Column:
    """LIKE takes a backslash as an escape; here it is a character like others."""
    return F.replace(pattern, F.lit("\\"), F.lit("\\\\"))


def contains_join(texts: DataFrame, text_col: str, phrases: DataFrame, phrase_col: str) -> DataFrame:
    """Rows of ``texts`` x rows of ``phrases`` where the text contains the phrase.

    The result keeps every column of both sides."""
    pattern = F.concat(F.lit("%"), _plain_backslashes(F.col(phrase_col)), F.lit("%"))
    return texts.join(phrases, F.like(F.col(text_col), pattern))


def ilike_join(patterns: DataFrame, pattern_col: str, values: DataFrame, value_col: str) -> DataFrame:
    """Rows of ``patterns`` x rows of ``values`` where the value matches the pattern ignoring case."""
    wild = F.col(pattern_col).rlike("[%_]")
    exact = patterns.filter(~wild).join(values, F.lower(F.col(pattern_col)) == F.lower(F.col(value_col)))
    return exact.unionByName(patterns.filter(wild).join(values, F.ilike(F.col(value_col), _plain_backslashes(F.col(pattern_col)))))
