"""Remove passages that an earlier document has already, word by word."""

from __future__ import annotations

from itertools import compress
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchframe.llm import sketch
from matchframe.llm.arrays import (
    covered,
    distinct,
    find,
    ids,
    mix,
    pack,
    text_bytes,
    unpack,
    window_hashes,
    word_hashes,
)
from matchframe.llm.lookup import GROUP_BYTES, in_groups, text_size

_SEEN = "block int, part int, windows binary, first binary, several binary"
_SHARED = "part int, windows binary, first binary"


def _seen(windows: np.ndarray, docs: np.ndarray, part: int, blocks: int) -> pa.Table:
    """A group's distinct windows with the first document that has each, by block."""
    keys, n, place = distinct(windows)
    first = np.full(len(keys), np.iinfo(np.int64).max)
    last = np.full(len(keys), np.iinfo(np.int64).min)
    np.minimum.at(first, place, docs)
    np.maximum.at(last, place, docs)
    to = (mix(keys) % np.uint64(blocks)).astype(np.int64)
    order = np.argsort(to, kind="stable")
    edges = np.searchsorted(to[order], np.arange(blocks + 1))
    rows = [(b, order[edges[b]:edges[b + 1]]) for b in np.flatnonzero(np.diff(edges))]
    return pa.table({"block": pa.array([b for b, _ in rows], pa.int32()), "part": pa.array([part] * len(rows), pa.int32()),
                     "windows": pa.array([pack(keys[x]) for _, x in rows], pa.binary()),
                     "first": pa.array([pack(first[x]) for _, x in rows], pa.binary()),
                     "several": pa.array([np.packbits(last[x] > first[x]).tobytes() for _, x in rows], pa.binary())})


def _share(messages: pa.Table) -> pa.Table:
    """Tell each group which of its windows an earlier document has, and which document is the first."""
    sent = [unpack(x.as_buffer(), np.uint64) for x in messages["windows"]]
    edges = np.cumsum([0, *map(len, sent)])
    keys, _, place = distinct(np.concatenate(sent))
    own = np.concatenate([unpack(x.as_buffer(), np.int64) for x in messages["first"]])
    first = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(first, place, own)
    first = first[place]
    several = np.concatenate([np.unpackbits(np.frombuffer(x.as_buffer(), np.uint8), count=len(s))
                              for x, s in zip(messages["several"], sent, strict=True)]).astype(bool)
    tell = several | (first < own)
    rows = [(part, windows[mine], first[a:b][mine])
            for part, windows, a, b in zip(messages["part"].to_pylist(), sent, edges, edges[1:])
            if (mine := tell[a:b]).any()]
    return pa.table({"part": pa.array([x[0] for x in rows], pa.int32()),
                     "windows": pa.array([pack(x[1]) for x in rows], pa.binary()),
                     "first": pa.array([pack(x[2]) for x in rows], pa.binary())})


def remove_repeated_passages(docs: DataFrame, window: int = 50, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Drop every word that lies in a run of ``window`` words which also starts in a document with a smaller id.

    Words are runs of characters other than ASCII white space, taken as they
    are; runs do not cross documents and are judged on the texts as given.  All
    windows are counted in a count-min sketch that never counts too low; only
    those that it says may repeat are then grouped exactly.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words kept,
    joined by single spaces.  A null or empty text has no words.  A null id
    counts as the last one.  Of documents with the same id neither precedes the
    other.  An empty table gives an empty result.
    """
    size = text_size(docs)
    counters = sketch.blocks_for(size)
    blocks = max(1, ceil(size / group_bytes))
    groups = in_groups(docs, size, group_bytes)

    def windows(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        data, starts = text_bytes(table["text"])
        words, counts = word_hashes(data, starts)
        return *window_hashes(words, counts, window), counts

    def count(key: tuple, table: pa.Table) -> pa.Table:
        return sketch.count(windows(table)[2], key[0].as_py(), counters)

    def ask(key: tuple, table: pa.Table, marks: pa.Table) -> pa.Table:
        _, text, hashes, _ = windows(table)
        maybe = sketch.maybe_repeated(hashes, marks, counters)
        return _seen(hashes[maybe], ids(table["doc_id"])[text[maybe]], key[0].as_py(), blocks)

    def drop(key: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
        begin, text, hashes, counts = windows(table)
        if shared.num_rows:
            known, at, _ = distinct(np.concatenate([unpack(x.as_buffer(), np.uint64) for x in shared["windows"]]))
            first = np.empty(len(known), np.int64)
            first[find(known, np.concatenate([unpack(x.as_buffer(), np.uint64) for x in shared["windows"]]))] = \
                np.concatenate([unpack(x.as_buffer(), np.int64) for x in shared["first"]])
            place = find(known, hashes)
            begin = begin[(place >= 0) & (first[place] < ids(table["doc_id"])[text])]
        else:
            begin = begin[:0]
        gone = covered(int(counts.sum()), begin, begin + window)
        edges = np.append(0, np.cumsum(counts))
        kept = []
        for raw, a, b in zip(table["text"], edges, edges[1:]):
            words = (raw.as_py() or "").encode().split()
            kept.append(b" ".join(compress(words, ~gone[a:b]) if gone[a:b].any() else words).decode())
        removed = np.diff(np.append(0, np.cumsum(gone))[edges])
        return pa.table({"doc_id": table["doc_id"], "n_words": counts.astype(np.int64),
                         "n_removed": removed.astype(np.int64), "text": pa.array(kept, pa.string())})

    marks = sketch.merged(groups.groupBy("part").applyInArrow(count, sketch.COUNTERS))
    seen = groups.groupBy("part").cogroup(marks.groupBy("part")).applyInArrow(ask, _SEEN)
    shared = seen.groupBy("block").applyInArrow(_share, _SHARED)
    return groups.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(
        drop, "doc_id long, n_words long, n_removed long, text string")
