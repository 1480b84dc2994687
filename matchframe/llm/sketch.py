"""A count-min sketch that grows with the corpus.

The sketch has ``ROWS`` rows.  A row is cut into blocks of ``WIDTH`` one-byte
counters, one block for each ``WIDTH`` bytes of text, so its error stays the
same at any size.  Each group of documents counts its keys into a sketch of its
own and sends the counters that are not zero; blocks are merged by adding them,
and every group learns which of its counters stand at two or more.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchframe.llm.arrays import distinct, mix, pack, unpack

ROWS = 2
WIDTH = 1 << 24
_BITS = np.uint64(24)
COUNTERS = "slot int, part int, counters binary, twice binary"
MARKS = "part int, slot int, repeated binary"


def blocks_for(size: int) -> int:
    return max(1, ceil(size / WIDTH))


def _counters(keys: np.ndarray, row: int, blocks: int) -> np.ndarray:
    """Each key's counter in one row: its block, then its place in the block."""
    h = mix(keys + np.uint64(0x632BE59BD9B4E019 * (row + 1) % 2**64))
    return ((h >> np.uint64(32)) % np.uint64(blocks) << _BITS) | (h & np.uint64(WIDTH - 1))


def count(keys: np.ndarray, part: int, blocks: int) -> pa.Table:
    """One group's sketch of its keys, a row for each block."""
    slots, counters, twice = [], [], []
    for row in range(ROWS):
        at, n, _ = distinct(_counters(keys, row, blocks))
        edges = np.searchsorted(at, np.arange(blocks + 1, dtype=np.uint64) << _BITS)
        at = (at & np.uint64(WIDTH - 1)).astype(np.uint32)
        for block in np.flatnonzero(np.diff(edges)):
            own = slice(edges[block], edges[block + 1])
            slots.append(row * blocks + block)
            counters.append(pack(at[own]))
            twice.append(np.packbits(n[own] > 1).tobytes())
    return pa.table({"slot": pa.array(slots, pa.int32()), "part": pa.array([part] * len(slots), pa.int32()),
                     "counters": pa.array(counters, pa.binary()), "twice": pa.array(twice, pa.binary())})


def _merge(messages: pa.Table) -> pa.Table:
    total = np.zeros(WIDTH, np.uint8)
    sent = [unpack(x.as_buffer(), np.uint32) for x in messages["counters"]]
    for at, twice in zip(sent, messages["twice"], strict=True):
        more = np.unpackbits(np.frombuffer(twice.as_buffer(), np.uint8), count=len(at))
        total[at] = np.minimum(total[at] + 1 + more, 2)
    return pa.table({"part": messages["part"], "slot": messages["slot"],
                     "repeated": pa.array([np.packbits(total[at] > 1).tobytes() for at in sent], pa.binary())})


def merged(counters: DataFrame) -> DataFrame:
    """Add up all groups' sketches; tell each group which of its counters reach two."""
    return counters.groupBy("slot").applyInArrow(_merge, MARKS)


def maybe_repeated(keys: np.ndarray, marks: pa.Table, blocks: int) -> np.ndarray:
    """Which keys may occur twice or more in the corpus: no row of the sketch says otherwise.

    ``keys`` must be those that this group counted.
    """
    said = dict(zip(marks["slot"].to_pylist(), marks["repeated"], strict=True))
    alive = np.ones(len(keys), bool)
    for row in range(ROWS):
        at, _, place = distinct(_counters(keys, row, blocks))
        edges = np.searchsorted(at, np.arange(blocks + 1, dtype=np.uint64) << _BITS)
        repeated = [np.unpackbits(np.frombuffer(said[row * blocks + b].as_buffer(), np.uint8), count=edges[b + 1] - edges[b])
                    for b in np.flatnonzero(np.diff(edges))]
        if repeated:
            alive &= np.concatenate(repeated).astype(bool)[place]
    return alive
