"""Byte-level BPE: texts to token ids and back.

A pattern cuts each text into pieces, and each piece is encoded by itself: its
bytes are tokens at first, and of all neighbours that form a token together the
pair of the lowest rank is joined, the leftmost of equals, until none is left.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

#: Where texts are cut: English contractions, words, numbers and signs with a space before them, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that a process remembers, and the most characters of such a piece.
PIECES, CHARACTERS = 250_000, 64
_NONE = 1 << 62


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one piece.

    The leaves of a segment tree stand for the piece's bytes.  Where a token
    begins, its leaf holds the rank of the pair it forms with the next one, so
    the root names the pair to join.  That changes three leaves and the nodes
    above them, and a piece of n bytes takes time n log n.
    """
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    end, before = [*range(1, n + 1)], [*range(-1, n)]  # of the token that begins at a byte

    def pair(at: int) -> int:
        middle = end[at]
        rank = ranks.get(piece[at:end[middle]]) if middle < n else None
        return _NONE if rank is None else rank << 32 | at

    tree = [_NONE] * n + [*map(pair, range(n))]
    for node in range(n - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def put(at: int, least: int) -> None:
        node = n + at
        while tree[node] != least:
            tree[node] = least
            if node == 1:
                break
            other = tree[node ^ 1]
            if other < least:
                least = other
            node >>= 1

    while tree[1] != _NONE:
        at = tree[1] & 0xFFFFFFFF
        gone = end[at]
        end[at] = end[gone]
        before[end[at]] = at
        put(gone, _NONE)
        put(at, pair(at))
        if at:
            put(before[at], pair(before[at]))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:end[at]]])
        at = end[at]
    return ids


class Encoder(dict):
    """The ids of each piece, as little-endian 32-bit numbers; what it has encoded it remembers within bounds."""

    def __init__(self, path: str, pattern: str):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.tokens = dict(zip(self.ranks.values(), self.ranks))
        self.cut = regex.compile(pattern).findall

    def __missing__(self, piece: str) -> bytes:
        ids = merge(piece.encode(), self.ranks)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= CHARACTERS:
            if len(self) >= PIECES:
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.cut(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def _encoder(path: str, pattern: str) -> Encoder:
    return Encoder(path, pattern)


def _convert(rows: DataFrame, result: str, convert: str, path: str, pattern: str = PATTERN) -> DataFrame:
    """All columns but the last, and ``result``, the bytes that the encoder's method ``convert`` makes of the last one."""

    def converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = getattr(_encoder(path, pattern), convert)
        for batch in batches:
            made = pa.array((one(x.as_py()) for x in batch.column(batch.num_columns - 1)), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], made], names=[*batch.schema.names[:-1], result])

    schema = StructType([*rows.schema[:-1], StructField(result, BinaryType())])
    return rows.mapInArrow(converted, schema)


def encode_texts(docs: DataFrame, ranks: str, pattern: str = PATTERN) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each text as little-endian unsigned 32-bit numbers.

    ``ranks`` is a file that every executor can read: a line for each token, its
    bytes in base64 and its rank, which is also its id.  Strings that stand for
    special tokens elsewhere are ordinary text.  A null or empty text has no ids.
    Every row gives a row, also if its id is missing or repeated.
    """
    return _convert(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "ids", "encode", ranks, pattern)


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the bytes that the ids stand for."""
    return _convert(encoded.select("doc_id", "ids", F.col("ids").alias("_ids")), "decoded", "decode", ranks)
