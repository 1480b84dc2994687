"""Stored match scores, brought up to date after changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from ..session import stored
from ..sources.snapshots import read_committed, write_together
from ..tables import Tables
from .matching import request_interests, valid_pairs
from .ordered import dealt_anew
from .scoring import PAIR, match_score_documented


def store_match_scores(db: Tables, path: str) -> None:
    """Score all pairs and store them under ``path``."""
    write_together({"scores": match_score_documented(db)}, path)


def _changed(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """The keys of rows that only one of the two has."""
    sides = before.withColumn("_side", F.lit(1)).unionByName(after.withColumn("_side", F.lit(2)))
    one_side = sides.groupBy(*before.columns).agg(F.min("_side").alias("a"), F.max("_side").alias("b")).filter("a = b")
    return one_side.select(key).filter(F.col(key).isNotNull())


def pairs_to_rescore(before: Tables, after: Tables) -> DataFrame:
    """Pairs whose score may differ between two states of the tables: those with
    a valid application in one state only, and those of requests and volunteers
    whose part in the score has changed."""
    def parts(db: Tables, table: str, *columns: str) -> DataFrame:
        return db.raw(table).select(*columns)

    requests = [
        _changed(parts(before, t, *c), parts(after, t, *c), "request_id")
        for t, c in (("request_skill", ("request_id", "skill_name", "min_need", "value")), ("request_location", ("request_id", "city_id")))
    ]
    requests.append(_changed(request_interests(before), request_interests(after), "id").withColumnRenamed("id", "request_id"))
    volunteers = [
        _changed(parts(before, t, "volunteer_id", c), parts(after, t, "volunteer_id", c), "volunteer_id")
        for t, c in (("skill_assignment", "skill_name"), ("volunteer_range", "city_id"), ("interest_assignment", "interest_name"))
    ]
    volunteers.append(_changed(parts(before, "volunteer", "id", "travel_readiness"), parts(after, "volunteer", "id", "travel_readiness"), "id")
                      .withColumnRenamed("id", "volunteer_id"))
    old, new = (valid_pairs(db.raw("volunteer_application")) for db in (before, after))
    pairs = old.withColumn("_side", F.lit(1)).unionByName(new.withColumn("_side", F.lit(2))).groupBy(*PAIR).agg(
        (F.min("_side") == F.max("_side")).alias("changed"))
    for key, changed in (("request_id", requests), ("volunteer_id", volunteers)):
        touched = reduce(DataFrame.unionByName, changed).distinct().withColumn("_touched", F.lit(True))
        pairs = pairs.join(dealt_anew(touched, key), key, "left").select(*PAIR, (F.col("changed") | F.col("_touched").isNotNull()).alias("changed"))
    return pairs.filter("changed").select(*PAIR)


def refresh_match_scores(before: Tables, after: Tables, path: str) -> DataFrame:
    """Bring the scores stored under ``path``, which hold for the tables
    ``before``, up to the tables ``after``.

    Only :func:`pairs_to_rescore` are scored.  The new table becomes the stored
    one in a single step.  Returns the pairs whose score is new, gone (null
    ``new_score``) or different; scores that differ in their last digits only
    are equal."""
    pairs = stored(pairs_to_rescore(before, after), "rescored_pairs")
    valid = pairs.join(valid_pairs(after.raw("volunteer_application")), PAIR, "left_semi")
    fresh = stored(match_score_documented(after, pairs=valid), "rescored")
    old = read_committed(after.spark, path, "scores")
    write_together({"scores": old.join(pairs, PAIR, "left_anti").unionByName(fresh)}, path)
    replaced = old.join(pairs, PAIR, "left_semi").withColumnRenamed("final_score", "old_score")
    return replaced.join(fresh.withColumnRenamed("final_score", "new_score"), PAIR, "full").filter(
        ~F.round("old_score", 9).eqNullSafe(F.round("new_score", 9))).select(*PAIR, "old_score", "new_score")
