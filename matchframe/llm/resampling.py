"""Draw the documents whose words are likeliest in a target distribution.

Runs of words are hashed into buckets by their checksum.  The words of a text
are joined by single spaces and read once, keeping the running checksum at
every word.  A checksum is linear over bits, so that of any run of words
follows from the two at its ends: what comes before the run is carried over its
length and cancelled out.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate, chain
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.arrays import runs, text_bytes
from matchframe.operators.ordered import number_in_order
from matchframe.session import checkpoint_dir

#: A-Z as a-z; other ASCII characters than letters and digits part words.
_WORDS = bytes(x if x > 127 or chr(x).isalnum() else 32 for x in range(256)).lower()


def _carriers() -> list[np.ndarray]:
    """For 1, 2, 4, ... bytes, what each byte of a checksum turns into when so many more follow."""
    one = np.zeros((4, 256), np.uint32)
    one[0] = [zlib.crc32(bytes([x ^ 255])) ^ 0xFF000000 for x in range(256)]
    one[1:] = np.arange(256) << np.array([[0], [8], [16]])
    found = [one]
    while len(found) < 32:
        found.append(_carry(found[-1], found[-1]))
    return found


def _carry(carrier: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return carrier[0][crc & 255] ^ carrier[1][crc >> 8 & 255] ^ carrier[2][crc >> 16 & 255] ^ carrier[3][crc >> 24]


_CARRIERS = _carriers()


def carried(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What each checksum adds to that of a text which goes on for ``length`` more bytes."""
    crc = crc.copy()
    for bit in range(int(length.max(initial=0)).bit_length()):
        own = np.flatnonzero(length >> bit & 1)
        crc[own] = _carry(_CARRIERS[bit], crc[own])
    return crc


def run_checksums(texts: list[bytes], longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The CRC-32 of every run of 1 to ``longest`` words, the text it is from, and each text's number of words."""
    words = [t.translate(_WORDS).split() for t in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    text, total = np.repeat(np.arange(len(words)), counts), int(counts.sum())
    sizes = np.fromiter(map(len, chain.from_iterable(words)), np.int64, total)
    add = lambda crc, word: zlib.crc32(word, zlib.crc32(b" ", crc))
    ends = np.fromiter(accumulate(chain.from_iterable(words), add, initial=0), np.uint32, total + 1)
    begins = _carry(_CARRIERS[0], ends[:-1]) ^ np.uint32(zlib.crc32(b" "))  # after the space before each word
    at = np.append(0, np.cumsum(sizes + 1))
    crcs, owners = [], []
    for n in range(1, longest + 1):
        first = np.flatnonzero(text[:total - n + 1] == text[n - 1:]) if total >= n else np.zeros(0, np.int64)
        crcs.append(ends[first + n] ^ carried(begins[first], at[first + n] - at[first] - 1))
        owners.append(text[first])
    return np.concatenate(crcs), np.concatenate(owners), counts


def _buckets(column: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The bucket and the text of each run of words, and each text's number of words, for some texts at a time."""
    data, starts = text_bytes(column)
    for a, b in runs(starts):
        raw = data[starts[a]:starts[b]].tobytes()
        edges = (starts[a:b + 1] - starts[a]).tolist()
        crcs, text, words = run_checksums([raw[x:y] for x, y in zip(edges, edges[1:])], longest)
        yield crcs % np.uint32(buckets), text, words


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for own, _, _ in _buckets(batch.column(0), longest, buckets):
                total += np.bincount(own, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the logarithm of how much likelier each bucket is in the target, rounded down."""
    s, t, n = int(source.sum()), int(target.sum()), len(source)
    return np.array([floor(1000 * log(float(b + 1) * (s + n) / (float(a + 1) * (t + n)))) for a, b in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
             least_words: int = 20, seed: str = "2024") -> DataFrame:
    """Weigh every document by its words' gains and draw ``percent`` percent of those with ``least_words`` words.

    ``docs`` and ``target`` have a column ``text``.  Each document's weight gets
    random noise that follows from ``seed`` and its id, so taking the highest
    scores draws documents without repetition in proportion to their weights.

    Returns ``doc_id``, ``n_features`` (runs of 1 to ``longest`` words), ``weight``,
    ``score`` and ``rank``, from 1 for the highest score drawn and null for
    documents not drawn.  Equal scores rank by id.  A null or empty text has no
    features and weight 0.  A missing id counts as an empty one, and every row
    of a repeated id takes part by itself.
    """
    checkpoint_dir(docs.sparkSession)
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(np.bincount(text, minlength=len(words)), np.bincount(text, gain[own], len(words)).astype(np.int64), words)
                     for own, text, words in _buckets(batch.column(1), longest, buckets)]
            columns = [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*parts)] if parts else [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_features", "weight", "words"])

    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((noise.cast("double") + 0.5) / 2.0**32)))
    weighed = (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, n_features long, weight long, words long")
               .select("doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("words") >= least_words).alias("long_enough"))
               .checkpoint())
    drawn = weighed.where("long_enough").count() * percent // 100
    ranked = number_in_order(weighed, [F.desc("long_enough"), F.desc("score"), F.asc("doc_id")], "place")
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
