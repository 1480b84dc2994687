"""Best and stable rosters against exhaustive versions, on pairs made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from functools import lru_cache

import pytest

from matchframe.operators import best_matching
from matchframe.operators.best_matching import best_overall_assignment, highest_total, stable_matching
from matchframe.tables import Tables


def highest(pairs):
    """The highest total score of ``{(request, volunteer): (score, capacity)}``."""
    options = defaultdict(list)
    for (r, v), (score, _) in pairs.items():
        options[v].append((r, score))
    people, places = sorted(options), {r: c for (r, _), (_, c) in pairs.items()}

    @lru_cache(maxsize=None)
    def best(i, left):
        if i == len(people):
            return 0
        return max([best(i + 1, left)] + [
            s + best(i + 1, tuple((a, n - (a == r)) for a, n in left)) for r, s in options[people[i]] if dict(left)[r]])

    return best(0, tuple(sorted(places.items())))


def check(spark, pairs):
    rows = [(r, v, float(s), c) for (r, v), (s, c) in pairs.items()]
    frame = spark.createDataFrame(rows, "request_id long, volunteer_id string, final_score double, capacity int")
    got = highest_total(frame).collect()
    taken = Counter(r.request_id for r in got)
    assert len({r.volunteer_id for r in got}) == len(got)
    assert all(r.final_score == pairs[r.request_id, r.volunteer_id][0] for r in got)
    assert all(taken[r] <= c for (r, _), (_, c) in pairs.items())
    assert sum(r.final_score for r in got) >= highest(pairs) * 0.999


def test_few_places_and_close_scores(spark):
    dice = random.Random(1)
    places = {r: dice.randint(1, 2) for r in range(4)}
    check(spark, {(r, f"v{v}"): (dice.choice([50, 50.1, 49, 90]), places[r]) for v in range(9) for r in places if dice.random() < 0.7})


def test_a_volunteer_makes_room_for_a_better_total(spark):
    check(spark, {(1, "a"): (90, 1), (2, "a"): (80, 1), (1, "b"): (85, 1), (2, "b"): (0, 1)})


def test_small_steps_throughout_end_a_fight_for_places(spark, monkeypatch):
    monkeypatch.setattr(best_matching, "AUCTIONS", 0)
    monkeypatch.setattr(best_matching, "GROWTH", 1.0)
    check(spark, {(1, "a"): (5, 1), (1, "b"): (4, 1), (2, "b"): (1, 1), (2, "c"): (3, 1)})


def test_no_candidates(spark):
    none = spark.createDataFrame([], "request_id long, volunteer_id string, final_score double, capacity int")
    assert highest_total(none).count() == 0


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return Tables.read_parquet(spark, f"{data_root}/odd")
