"""Corpus jobs over whole tables with missing and repeated values, against plain versions of what they promise."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
import xxhash

from matchframe.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def rows(spark, tables):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def same(got, want):
    assert Counter(map(tuple, got)) == Counter(want)


def without_repeats(rows, cut, size, key=tuple):
    """Each row's units, and which of them lie in a run of ``size`` that also starts in a document with a smaller id."""
    units = [(doc, cut(text)) for doc, text in rows]
    first = {}
    for doc, own in units:
        for k in range(len(own) - size + 1):
            run = key(own[k:k + size])
            first[run] = min(doc, first.get(run, doc))
    for doc, own in units:
        gone = bytearray(len(own))
        for k in range(len(own) - size + 1):
            if first[key(own[k:k + size])] < doc:
                gone[k:k + size] = b"\1" * size
        yield doc, own, gone


def test_fingerprints(spark, tables, rows):
    def fingerprint(text):
        words = WORD.findall(text.translate(LOWER))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
        return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"

    same(jobs.near_duplicate_groups(spark, tables).select("doc_id", "fingerprint").collect(), [(d, fingerprint(t)) for d, t in rows])


def test_shared_lines(spark, tables, rows):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    often = Counter(k for _, k in {(d, key(x)) for d, t in rows for x in t.split("\n")})
    want = []
    for doc, text in rows:
        lines = text.split("\n")
        kept = [x for x in lines if not key(x) or often[key(x)] < 10]
        want.append((doc, len(lines), len(lines) - len(kept), sha("\n".join(kept).encode())))
    same(jobs.shared_lines_dropped(spark, tables).collect(), want)


def test_repeated_passages(spark, tables, rows):
    want = [(doc, len(words), sum(gone), sha(" ".join(w for w, x in zip(words, gone, strict=True) if not x).encode()))
            for doc, words, gone in without_repeats(rows, WORD.findall, 50)]
    same(jobs.repeated_passages_dropped(spark, tables).collect(), want)


def test_shards(spark, tables, rows):
    got = jobs.training_shards(spark, tables).collect()
    same([r[:4] for r in got], [(d, len(t.encode()) + 1, zlib.crc32(t.encode()), "bytes") for d, t in rows])
    for shard in range(8):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {r.shard for r in got} <= set(range(8)) and {r.grown_shard for r in got} == {None}


def test_repeated_strings(spark, tables, rows):
    want = [(doc, len(data), sum(gone), len(re.findall(b"\1+", gone)), sha(bytes(x for x, y in zip(data, gone, strict=True) if not y)))
            for doc, data, gone in without_repeats(rows, str.encode, 50, bytes)]
    same(jobs.repeated_strings_dropped(spark, tables).collect(), want)


def test_text_probabilities(spark, tables, rows):
    tokens = [(doc, zlib.crc32(str(doc).encode()) % 7 == 2, [*WORD.findall(text.translate(LOWER)), ""]) for doc, text in rows]
    seen = Counter(x for _, held_out, own in tokens if not held_out for x in own)
    total = sum(seen.values())
    got = jobs.text_probabilities(spark, tables).collect()
    same([r[:5] for r in got], [(doc, held_out, len(own), sum(x in seen for x in own), total) for doc, held_out, own in tokens])
    base = {doc: sum(math.log10((seen[x] + 1) / (total + len(seen) + 1)) for x in own) for doc, _, own in tokens}
    assert all(r.base_score == pytest.approx(base[r.doc_id]) for r in got)
