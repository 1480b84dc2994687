"""Pack tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.arrays import runs, text_bytes
from matchframe.llm.tokens import encoder
from matchframe.session import checkpoint_dir

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_BINS = f"fill long, whole boolean, pieces array<struct<{_PIECES.replace(' ', ': ').replace(',:', ',')}>>"
ITEMS_PER_TASK = 50_000
FAN_IN = 8
#: A sequence with no more room than this share is not opened again.
NEARLY_FULL = 1 / 128
#: Sequences that a task hands on, the emptiest ones.  Two fit together only if one is at most half full, and a best-fit
#: packing has one such at most.  A round thus joins no more than FAN_IN pairs, and the emptiest are the best partners:
#: handing on more would save no sequence.
HANDED_ON = 2_000


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Each document's tokens and a final ``end_id``, in pieces of ``capacity`` or fewer tokens.

    Only documents over ``capacity`` are cut; their first piece takes what the
    full ones leave.  Returns ``doc_id``, ``piece``, ``start``, ``length`` and
    ``ids_crc32``, the checksum of the piece's ids as little-endian 32-bit numbers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_bytes(batch.column(1))
            rows: list[tuple[int, int, int, int, int]] = []
            names = batch.column(0).to_pylist()
            for a, b in runs(starts):
                ids, at = encoder(tokenizer).encode(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a])
                for doc, first, last in zip(names[a:b], at[:-1].tolist(), at[1:].tolist(), strict=True):
                    own = np.append(ids[first:last], np.uint32(end_id)).astype("<u4")
                    edges = [0, *range((len(own) - 1) % capacity + 1, len(own) + 1, capacity)]
                    rows += [(doc, i, x, y - x, zlib.crc32(own[x:y].tobytes())) for i, (x, y) in enumerate(zip(edges, edges[1:]))]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), *[pa.int64()] * 3), strict=True)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


def best_fit(lengths: list[int], capacity: int) -> list[int]:
    """The bin of each item when each goes, in turn, where it leaves the least room."""
    bins_with: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has room r
    placed, n = [], 0
    for length in lengths:
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            own = bins_with[room].pop()
            if not bins_with[room]:
                rooms ^= 1 << room
        else:
            room, own = capacity, n
            n += 1
        placed.append(own)
        room -= length
        if room:
            bins_with[room].append(own)
            rooms |= 1 << room
    return placed


def _pack(capacity: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    def pack(table: pa.Table) -> pa.Table:
        fill, pieces = table["fill"].to_numpy(), table["pieces"].combine_chunks()
        name = pieces.values.field("doc_id").fill_null(-1).to_numpy()[pieces.offsets.to_numpy()[:-1]]
        part = pieces.values.field("piece").to_numpy()[pieces.offsets.to_numpy()[:-1]]
        order = np.lexsort((part, name, -fill))
        own = np.array(best_fit(fill[order].tolist(), capacity), np.int64)
        together = np.argsort(own, kind="stable")
        size = np.bincount(own)
        total = np.bincount(own, weights=fill[order]).astype(np.int64)
        taken = pieces.take(pa.array(order[together]))
        edges = taken.offsets.to_numpy()[np.append(0, np.cumsum(size))]
        whole = np.ones(len(size), bool)
        if not last:
            emptiest = np.argsort(total, kind="stable")[:HANDED_ON]
            whole[emptiest[total[emptiest] < capacity * (1 - NEARLY_FULL)]] = False
        joined = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), taken.values)
        return pa.table({"fill": total, "whole": whole, "pieces": joined})

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Put every document's tokens into as few sequences of ``capacity`` tokens as best-fit packing finds.

    Tasks pack their pieces, longest first, each where it leaves the least room.
    Nearly full sequences are done; the others are items for the next round,
    where one task takes what several left, until one is left.  Each task hands
    on a bounded number, so no round outgrows a task.

    Returns the columns of :func:`token_pieces` with ``sequence_id`` and
    ``offset``, the piece's place in its sequence.  A null or empty text is its
    final id alone.  Rows without an id are packed too.
    """
    checkpoint_dir(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer, capacity, end_id)
    fields = [x.split()[0] for x in _PIECES.split(", ")]
    bins = pieces.select(F.col("length").alias("fill"), (F.col("length") == capacity).alias("whole"),
                         F.array(F.struct(*fields)).alias("pieces")).checkpoint()
    done = bins.where("whole")
    tasks = max(1, ceil(bins.where("not whole").count() / ITEMS_PER_TASK))
    while True:
        bins = (bins.where("not whole").groupBy(F.pmod(F.xxhash64(F.col("pieces")[0]), F.lit(tasks)))
                .applyInArrow(_pack(capacity, tasks == 1), _BINS).checkpoint())
        done = done.unionAll(bins.where("whole"))
        if tasks == 1:
            break
        tasks = ceil(tasks / FAN_IN)
    before = F.aggregate(F.slice("pieces", F.lit(1), F.col("at")), F.lit(0).cast("long"), lambda n, p: n + p.length)
    return (done.select(F.monotonically_increasing_id().alias("sequence_id"), "pieces")
            .select("sequence_id", "pieces", F.posexplode("pieces").alias("at", "p"))
            .select("p.*", "sequence_id", before.alias("offset")))
