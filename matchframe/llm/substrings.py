"""Remove strings of bytes that an earlier document has already."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchframe.llm import sketch
from matchframe.llm.arrays import covered, distinct, find, ids, mix, pack, runs, span_hashes, text_bytes, unpack
from matchframe.llm.lookup import in_groups, text_size
from matchframe.llm.suffixes import equal_to_previous, suffix_array

GRAM = 16
GROUP_BYTES = 8 << 20
BLOCK_BYTES = 4 << 20
_PLACE = np.uint64((1 << 24) - 1)
_BYTES = np.random.default_rng(4).integers(1, 2**63, 256, dtype=np.uint64)
_ASKED = "block int, part int, hashes binary, windows binary, text binary, first binary, several binary"
_TOLD = "part int, hashes binary, windows binary, first binary"


def _stretches(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut all strings of ``length`` bytes into stretches by the place of their least ``GRAM`` bytes.

    Equal strings have their least part at the same place, so they lie in
    stretches with an equal part.  Gives that part's hash, where the stretch
    begins and how many strings begin in it.
    """
    n = len(data) - length + 1
    if n < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    eight = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))
    grams = len(data) - GRAM + 1
    hashes = mix(eight[:grams] * np.uint64(0x9E3779B97F4A7C15) + eight[8:8 + grams] * np.uint64(0xC2B2AE3D27D4EB4F))
    least = (hashes & ~_PLACE) | np.arange(grams, dtype=np.uint64)
    width, most = 1, length - GRAM + 1
    while width < most:
        step = min(width, most - width)
        least = np.minimum(least[:len(least) - step], least[step:])
        width += step
    inside = np.ones(n, bool)
    for edge in starts[1:-1]:
        inside[max(0, edge - length + 1):edge] = False
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    begin = np.flatnonzero(new)
    upto = np.append(0, np.cumsum(inside))
    return hashes[(least[begin] & _PLACE).astype(np.int64)], begin, np.diff(upto[np.append(begin, n)])


def _all_stretches(table: pa.Table, length: int, hashed: bool) -> tuple[np.ndarray, ...]:
    """Stretches of a group: hash of the least part, text, begin, number of strings, and hash of the bytes."""
    data, starts = text_bytes(table["text"])
    found = []
    for a, b in runs(starts):
        for low in range(starts[a], max(starts[b] - length + 1, starts[a] + 1), 1 << 23):
            high = min(low + (1 << 23) + length - 1, starts[b])
            edges = np.clip(starts[a:b + 1], low, high) - low
            part = data[low:high]
            least, begin, n = _stretches(part, edges, length)
            text = np.searchsorted(edges, begin, "right") - 1 + a
            own = span_hashes(_BYTES[part], begin, begin + n + length - 1) if hashed else least
            found.append((least, text, begin + low, n, own))
    return *(np.concatenate(x) for x in zip(*found, strict=True)), data, starts


def _gather(data: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The bytes of all spans, one after another."""
    to = np.append(0, np.cumsum(size))
    return data[np.arange(to[-1]) + np.repeat(begin - to[:-1], size)]


def _first_documents(messages: pa.Table, length: int) -> pa.Table:
    """Sort the suffixes of all stretches of a block, and tell which document is the first to have each string."""
    hashes = np.concatenate([unpack(x.as_buffer(), np.uint64) for x in messages["hashes"]])
    windows = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in messages["windows"]]).astype(np.int64)
    own = np.concatenate([unpack(x.as_buffer(), np.int64) for x in messages["first"]])
    text = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in messages["text"]])
    keys, _, place = distinct(hashes)
    example = np.empty(len(keys), np.int64)
    example[place] = np.arange(len(hashes))
    first = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(first, place, own)
    # The distinct stretches, each with one more byte that ends it.
    n = windows[example]
    size = n + length
    begin = np.append(0, np.cumsum(windows + length - 1))[example]
    strings = _gather(np.append(text, 0).astype(np.uint8), begin, size)
    to = np.append(0, np.cumsum(size))
    ends = np.zeros(len(strings), bool)
    ends[to[1:] - 1] = True
    strings[ends] = 0
    order = suffix_array(strings, ends, length)
    within = np.arange(to[-1]) - np.repeat(to[:-1], size)
    order = order[(within < np.repeat(n, size))[order]]
    group = np.flatnonzero(~equal_to_previous(strings, order, length))
    owner = np.repeat(first, size)
    least = np.minimum.reduceat(owner[order], group)
    owner[order] = np.repeat(least, np.diff(np.append(group, len(order))))

    several = np.concatenate([np.unpackbits(np.frombuffer(x.as_buffer(), np.uint8), count=sent.as_buffer().size)
                              for x, sent in zip(messages["several"], messages["windows"], strict=True)]).astype(bool)
    rows, low = [], 0
    for part, sent in zip(messages["part"].to_pylist(), messages["windows"], strict=True):
        mine = slice(low, low := low + sent.as_buffer().size)
        at, n_own = to[place[mine]], windows[mine]
        told = _gather(owner, at, n_own)
        edges = np.append(0, np.cumsum(n_own))
        tell = several[mine] | (np.minimum.reduceat(told, edges[:-1]) < own[mine])
        if tell.any():
            rows.append((part, pack(hashes[mine][tell]), n_own[tell].astype(np.uint8).tobytes(), pack(told[np.repeat(tell, n_own)])))
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    return pa.table({"part": pa.array(columns[0], pa.int32()), "hashes": pa.array(columns[1], pa.binary()),
                     "windows": pa.array(columns[2], pa.binary()), "first": pa.array(columns[3], pa.binary())})


def remove_repeated_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Drop every byte that lies in a string of ``length`` bytes which also starts in a document with a smaller id.

    Texts are taken as UTF-8 bytes and judged as given; strings do not cross
    documents.  A count-min sketch first finds the stretches of text whose least
    ``GRAM`` bytes may occur elsewhere, and only those are sent to be sorted.
    There suffix arrays put equal strings side by side.  ``length`` is at least
    24 and at most 200.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``,
    the bytes left, which may end inside a character.  Null texts are empty.  A
    null id counts as the last one; documents with the same id do not precede
    each other.  An empty table gives an empty result.
    """
    size = text_size(docs)
    counters = sketch.blocks_for(size // 4)
    blocks = max(1, ceil(size / BLOCK_BYTES))
    groups = in_groups(docs, size, GROUP_BYTES)

    def count(key: tuple, table: pa.Table) -> pa.Table:
        return sketch.count(_all_stretches(table, length, False)[0], key[0].as_py(), counters)

    def ask(key: tuple, table: pa.Table, marks: pa.Table) -> pa.Table:
        least, text, begin, n, hashes, data, _ = _all_stretches(table, length, True)
        maybe = sketch.maybe_repeated(least, marks, counters)
        least, text, begin, n, hashes = (x[maybe] for x in (least, text, begin, n, hashes))
        keys, _, place = distinct(hashes)
        docs_of = ids(table["doc_id"])[text]
        first, last = np.full(len(keys), np.iinfo(np.int64).max), np.full(len(keys), np.iinfo(np.int64).min)
        np.minimum.at(first, place, docs_of)
        np.maximum.at(last, place, docs_of)
        example = np.empty(len(keys), np.int64)
        example[place] = np.arange(len(hashes))
        to = (mix(least[example]) % np.uint64(blocks)).astype(np.int64)
        order = np.argsort(to, kind="stable")
        edges = np.searchsorted(to[order], np.arange(blocks + 1))
        rows = []
        for block in np.flatnonzero(np.diff(edges)):
            own = order[edges[block]:edges[block + 1]]
            x = example[own]
            rows.append((block, key[0].as_py(), pack(keys[own]), n[x].astype(np.uint8).tobytes(),
                         _gather(data, begin[x], n[x] + length - 1).tobytes(), pack(first[own]),
                         np.packbits(last[own] > first[own]).tobytes()))
        columns = list(zip(*rows, strict=True)) or [[]] * 7
        names = [x.split()[0] for x in _ASKED.split(", ")]
        return pa.table([pa.array(c, pa.int32() if i < 2 else pa.binary()) for i, c in enumerate(columns)], names=names)

    def drop(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        _, text, begin, n, hashes, data, starts = _all_stretches(table, length, True)
        spans = [np.zeros(0, np.int64)]
        if told.num_rows:
            keys = np.concatenate([unpack(x.as_buffer(), np.uint64) for x in told["hashes"]])
            size = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in told["windows"]]).astype(np.int64)
            first = np.concatenate([unpack(x.as_buffer(), np.int64) for x in told["first"]])
            order = np.argsort(keys)
            place = find(keys[order], hashes)
            hit = np.flatnonzero(place >= 0)
            source = order[place[hit]]
            known = _gather(first, np.append(0, np.cumsum(size))[source], n[hit])
            at = _gather(np.arange(len(data)), begin[hit], n[hit])
            spans.append(at[known < np.repeat(ids(table["doc_id"])[text[hit]], n[hit])])
        spans = np.concatenate(spans)
        gone = covered(len(data), spans, spans + length)
        total = np.append(0, np.cumsum(gone))
        run = gone.copy()
        run[1:] &= ~gone[:-1]
        edge = starts[:-1][starts[:-1] < len(data)]
        run[edge] = gone[edge]
        run = np.append(0, np.cumsum(run))
        kept = [data[a:b][~gone[a:b]].tobytes() if total[b] > total[a] else data[a:b].tobytes() for a, b in zip(starts, starts[1:])]
        return pa.table({"doc_id": table["doc_id"], "n_bytes": np.diff(starts), "n_removed": np.diff(total[starts]),
                         "n_spans": np.diff(run[starts]), "kept": pa.array(kept, pa.binary())})

    marks = sketch.merged(groups.groupBy("part").applyInArrow(count, sketch.COUNTERS))
    asked = groups.groupBy("part").cogroup(marks.groupBy("part")).applyInArrow(ask, _ASKED)
    told = asked.groupBy("block").applyInArrow(lambda table: _first_documents(table, length), _TOLD)
    return groups.groupBy("part").cogroup(told.groupBy("part")).applyInArrow(
        drop, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
