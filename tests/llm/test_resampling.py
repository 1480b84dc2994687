"""Drawing documents by their words, against a plain version."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from matchframe.llm import jobs
from matchframe.llm.resampling import resample, run_checksums

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def features(text, longest):
    words = WORD.findall((text or "").translate(LOWER))
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


def plain(docs, target, longest, buckets, percent=10, least=20):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s = Counter(bucket(f) for _, t in docs for f in features(t, longest)[0])
    t = Counter(bucket(f) for x in target for f in features(x, longest)[0])
    ns, nt = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = [math.floor(1000 * math.log((t[b] + 1) * ns / ((s[b] + 1) * nt))) for b in range(buckets)]
    rows = []
    for i, text in docs:
        own, words = features(text, longest)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(f)] for f in own)
        rows.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words))
    order = sorted((r for r in rows if r[4] >= least), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k for k, r in enumerate(order[:len(order) * percent // 100], 1)}
    return {(*r[:4], rank.get(r[0])) for r in rows}


@pytest.fixture(scope="module")
def texts():
    dice = random.Random(2)
    words = ["The", "of", "Über", "x1", "it's", "a|b", "世界", "\x00", *[f"w{i}" for i in range(50)]]
    out = [" \n".join(dice.choices(words, k=dice.randrange(60))) for _ in range(150)]
    return [None, "", "!? .", "long" * 30_000, "word " * 20_000, *out, *out[:9]]


def test_checksums_of_runs_of_words():
    texts = ["One  two,THREE", "", "é", "x" * 3000 + " y z"]
    crcs, owners, counts = run_checksums([t.encode() for t in texts], 3)
    want = Counter((i, zlib.crc32(f.encode())) for i, t in enumerate(texts) for f in features(t, 3)[0])
    assert Counter(zip(owners.tolist(), crcs.tolist())) == want and counts.tolist() == [3, 0, 1, 3]


@pytest.mark.parametrize("longest", [1, 3])
def test_drawn_documents(spark, texts, longest):
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, weight int, rank int").repartition(3)
    target = spark.createDataFrame([(t,) for t in (texts[20], texts[30], None)], "text string")
    got = {tuple(r) for r in resample(docs, target, percent=30, longest=longest, buckets=97).collect()}
    assert got == plain(rows, [texts[20], texts[30], None], longest, 97, percent=30)


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")
    assert resample(docs.where("false"), docs).count() == 0
    rows = resample(docs, docs.where("false"), least_words=1, percent=50).collect()
    assert len(rows) == 2 and sorted(r.rank or 0 for r in rows) == [0, 1]


def test_a_whole_table(spark, data_root):
    path = f"{data_root}/odd"
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{path}/documents.parquet").collect()]
    items = [r.text for r in spark.read.parquet(f"{path}/benchmark.parquet").collect()]
    got = jobs.benchmark_like_documents(spark, path)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {tuple(r) for r in got.collect()} == plain(docs, items, 1, 10_000)
