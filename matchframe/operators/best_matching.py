"""Rosters that are best as a whole: the highest total score, and a stable one.

Each volunteer gets one request at most, each request as many volunteers as its
head-count allows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window, functions as F

from ..session import stored
from ..tables import Tables
from .proposals import settle, would_keep
from .scoring import PAIR, documented_parts, match_score_documented

#: A volunteer's step grows by this factor with each bid that loses.
GROWTH = 1.5
#: Auctions with growing steps before one whose steps stay small.
AUCTIONS = 12


def _with_places(db: Tables, pairs: DataFrame) -> DataFrame:
    places = db.request.select(F.col("id").alias("request_id"), F.col("number_of_volunteers").alias("capacity"))
    return stored(pairs.join(places.filter("capacity > 0"), "request_id"), "candidates")


def highest_total(candidates: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """The ``candidates`` (``request_id``, ``volunteer_id``, ``final_score``,
    ``capacity``) to choose for the highest total score, short of it by
    ``tolerance`` of the total at most.

    Volunteers bid for places in an auction.  The price of a place is the lowest
    bid that a full request keeps, and nothing while it has places left.  A
    volunteer bids for the request worth most to them after its price, up to
    where the next best would be worth as much, and a small step more.

    Where volunteers outbid each other again and again, their steps grow, so
    that prices soon come near their end.  Prices also prove how high any total
    can be.  If the proof is not tight enough, another auction begins with
    prices a little below the last ones.  Should many auctions not do, one with
    small steps throughout does."""
    totals = candidates.groupBy("volunteer_id").agg(F.max("final_score").alias("best")).agg(F.sum("best"), F.count("best")).first()
    if not totals[0]:
        return candidates.select(*PAIR, "final_score").limit(0)
    step = totals[0] / totals[1] * tolerance / 2
    offered, reached, possible, roster = candidates.withColumn("price", F.lit(0.0)), 0.0, float("inf"), None
    for auction in range(AUCTIONS + 1):
        growth = GROWTH
        if auction == AUCTIONS:
            offered, step, growth = candidates.withColumn("price", F.lit(0.0)), reached * tolerance / totals[1], 1.0
        placed, full, tries = settle(offered, partial(_bids, step=step, growth=growth))
        placed = stored(placed.select(*PAIR, "final_score"), "roster")
        total = placed.agg(F.coalesce(F.sum("final_score"), F.lit(0.0))).first()[0]
        if roster is None or total > reached:
            reached, roster = total, placed
        priced = offered.join(full, "request_id", "left").withColumn("price", F.coalesce("last_claim", "price"))
        possible = min(possible, _highest_possible(priced))
        if reached >= possible * (1 - tolerance):
            break
        below = F.greatest(F.col("last_claim") - step * growth ** (tries - 1), F.lit(0.0))
        offered = stored(priced.select(*candidates.columns, F.coalesce(below, F.lit(0.0)).alias("price")), "candidates")
    return roster


def _bids(open_to: DataFrame, step: float, growth: float) -> DataFrame:
    """Each volunteer's bid for the request that is worth most to them."""
    priced = open_to.withColumn("worth", F.col("final_score") - F.coalesce("last_claim", "price")).filter("worth > 0")
    first = Window.partitionBy("volunteer_id").orderBy(F.desc("worth"), F.asc("request_id"))
    best_two = (
        priced.withColumn("nth", F.row_number().over(first)).filter("nth <= 2")
        .groupBy("volunteer_id")
        .agg(F.min_by(F.struct(*[c for c in priced.columns if c != "worth"]), "nth").alias("best"),
             F.coalesce(F.max(F.when(F.col("nth") == 2, F.col("worth"))), F.lit(0.0)).alias("next_worth"))
    )
    claim = F.col("final_score") - F.col("next_worth") + step * F.pow(F.lit(growth), "tries")
    return best_two.select("best.*", "next_worth").withColumn("claim", claim)


def _highest_possible(priced: DataFrame) -> float:
    """No total exceeds the price of all places and what each volunteer's best request is worth beyond its price."""
    places = priced.groupBy("request_id").agg(F.max(F.col("capacity") * F.col("price")).alias("value"))
    beyond = priced.groupBy("volunteer_id").agg(F.greatest(F.max(F.col("final_score") - F.col("price")), F.lit(0.0)).alias("value"))
    return places.select("value").unionAll(beyond.select("value")).agg(F.sum("value")).first()[0]


def best_overall_assignment(db: Tables, tolerance: float = 0.001) -> DataFrame:
    """At most one request for each volunteer, chosen among the scored pairs so
    that the roster's total score is within ``tolerance`` of the highest one
    that the head-counts allow."""
    return highest_total(_with_places(db, match_score_documented(db)), tolerance)


def stable_matching(db: Tables) -> DataFrame:
    """The roster in which no volunteer and request would both rather have each
    other; of all such rosters the one that is best for every volunteer.

    Volunteers prefer requests of their interests, then those with more of their
    cities, then the smaller id.  Requests prefer the greater skill score, then
    the smaller volunteer id.  ``choice`` is the request's place in the
    volunteer's order.  Volunteers propose from the top of their order and pass
    over requests that are full of volunteers they prefer."""
    wishes = Window.partitionBy("volunteer_id").orderBy(F.desc("interest"), F.desc(F.round("range", 9)), F.asc("request_id"))
    pairs = documented_parts(db, parts=("skill", "range", "interest"))
    candidates = stored(_with_places(db, pairs).select(
        *PAIR, "capacity", F.round("skill", 9).alias("skill"), F.row_number().over(wishes).alias("choice")
    ), "candidates")

    def propose(open_to: DataFrame) -> DataFrame:
        willing = open_to.withColumn("claim", F.col("skill")).filter(would_keep())
        return willing.groupBy("volunteer_id").agg(
            F.min_by(F.struct(*candidates.columns, "tries", "claim"), "choice").alias("chosen")).select("chosen.*")

    return settle(candidates, propose)[0].select(*PAIR, "choice")
