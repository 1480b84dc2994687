"""Pattern joins.  Titles and names below are made up for the tests."""

from __future__ import annotations

from matchframe.operators.patterns import contains_join, ilike_join


def stored(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(folder)
    return spark.read.parquet(folder)


def test_contains_join_with_wildcards_backslashes_and_edges(spark, scratch):
    texts = stored(spark, f"{scratch}/t", [(1, "urgent food help needed"), (2, "food"), (3, "first aid needed"), (4, ""),
                                           (5, "first\\aid"), (6, None)], "id long, t string")
    phrases = stored(spark, f"{scratch}/p", [("food help",), ("first_aid",), ("food",), ("x%z",), ("t\\a",)], "p string")
    got = sorted((r.id, r.p) for r in contains_join(texts, "t", phrases, "p").collect())
    assert got == [(1, "food"), (1, "food help"), (2, "food"), (3, "first_aid"), (5, "first_aid"), (5, "t\\a")]


def test_ilike_join_plain_wildcard_and_backslash(spark, scratch):
    patterns = stored(spark, f"{scratch}/t", [(1, "firstaid"), (2, "Food%"), (3, "work_nteam"), (4, "nothing"), (5, "first\\aid"),
                                              (6, "first\\a%"), (7, None)], "id long, prefix string")
    values = stored(spark, f"{scratch}/p", [("FirstAid",), ("FoodHelp",), ("WorkInTeam",), ("First\\Aid",)], "name string")
    got = sorted((r.id, r.name) for r in ilike_join(patterns, "prefix", values, "name").collect())
    # "_" matches any one character, so work_nteam matches WorkInTeam.
    assert got == [(1, "FirstAid"), (2, "FoodHelp"), (3, "WorkInTeam"), (5, "First\\Aid"), (6, "First\\Aid")]
