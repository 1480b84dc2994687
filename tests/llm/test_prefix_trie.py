"""The trie of shared beginnings against a brute-force version, on conversations made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from matchframe.llm import prefix_trie
from matchframe.llm.prefix_trie import Trie, build_trie


def plain(conversations):
    """All rows of the trie of ``{id: [(role, text), ...]}``."""
    members, children = defaultdict(list), defaultdict(list)
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(name)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        own, below = members[node], children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = (len(own) - 1) * (len(node[-1][1]) if node else 0) + sum(saved[c] for c in below)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(own), len(node), parent, len(own), len(below), leaves[node], saved[node], sha256(ends.encode()).hexdigest()))
    return rows


def frame(spark, conversations):
    rows = [(c, k, role or None, text or None, 0) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    dice = random.Random(0)
    dice.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(3)
    return turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long")


@pytest.fixture(scope="module")
def conversations():
    dice = random.Random(4)
    say = lambda n: [(dice.choice(["user", "assistant", ""]), dice.choice(["", "é", "yes", "no"])) for _ in range(n)]
    out = {i: say(dice.randrange(7)) for i in range(-5, 120)}
    common = say(30)
    out |= {i: common[:25] + say(i % 4) for i in range(200, 260)}
    out |= {i: common for i in range(300, 340)}  # copies
    return out


def test_all_nodes(spark, conversations, monkeypatch):
    turns, names = frame(spark, conversations)
    want = plain(conversations)
    assert {tuple(r) for r in build_trie(turns, names).collect()} == want
    monkeypatch.setattr(prefix_trie, "PART", 8)  # long conversations enter in parts
    assert {tuple(r) for r in build_trie(turns, names).collect()} == want


def test_missing_values_and_empty_tables(spark, conversations):
    turns, _ = frame(spark, conversations)
    assert build_trie(turns.where("false")).count() == 0
    rows = [(1, None, "user", "a"), (1, 0, None, "b"), (None, 0, "user", "a"), (2, 5, "user", "a"), (2, 5, "user", "a")]
    got = build_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {tuple(r) for r in got} == plain({1: [("user", "a"), ("", "b")], 2: [("user", "a"), ("user", "a")]})


def test_a_trie_counts_every_beginning():
    dice = random.Random(9)
    for _ in range(300):
        trie, want = Trie(), Counter()
        for name in range(dice.randrange(1, 40)):
            text = "".join(dice.choices("ab", k=dice.randrange(1, 20)))
            path = [text[:i + 1] for i in range(len(text))]
            trie.insert(path, name)
            want.update(path)
        assert Counter({node: count for nodes, _, count in trie.nodes() for node in nodes}) == want
