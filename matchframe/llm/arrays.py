"""Texts of one Arrow batch as numpy arrays: bytes, words and hashes of spans.

Words are runs of bytes other than the six ASCII white space characters, so
they can be found in UTF-8 bytes without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

LAST_ID = np.iinfo(np.int64).max

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and where each text starts, then the end.  Null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, starts, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(starts, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[starts[0]:starts[-1]] if data else np.zeros(0, np.uint8)
    return data, starts - starts[0]


def ids(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Document ids; a missing id counts as the last one."""
    return column.cast(pa.int64()).fill_null(LAST_ID).to_numpy()


def runs(starts: np.ndarray, most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``most`` bytes each; a longer text is a range of its own."""
    first, n = 0, len(starts) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + most, "right")) - 1)
        yield first, last
        first = last


def word_bounds(data: np.ndarray, starts: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and each text's number of words; ``between`` marks the bytes that part words."""
    solid = ~between[data]
    begin, end = solid.copy(), np.zeros(len(data) + 1, bool)
    begin[1:] &= ~solid[:-1]
    end[1:] = solid
    end[1:-1] &= ~solid[1:]
    inner = starts[(starts > 0) & (starts < len(data))]
    begin[inner] = solid[inner]
    end[inner] = solid[inner - 1]
    begin, end = np.flatnonzero(begin), np.flatnonzero(end)
    return begin, end, np.diff(np.searchsorted(begin, starts))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number's differences over all its bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base modulo 2**64, and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << max(20, int(n - 1).bit_length())
        made = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            made.append(np.multiply.accumulate(row))
        _powers = tuple(made)
    return _powers[0][:n], _powers[1][:n]


def span_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[begin:end]`` for each span; equal spans hash alike wherever they lie."""
    up, down = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[end] - total[begin]) * down[begin])


def word_hashes(data: np.ndarray, starts: np.ndarray, lower: bool = False,
                between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and each text's number of words; ``lower`` takes A-Z as a-z."""
    values = _BYTE_VALUES[LOWER] if lower else _BYTE_VALUES
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, last in runs(starts):
        part = data[starts[first]:starts[last]]
        begin, end, n = word_bounds(part, starts[first:last + 1] - starts[first], between)
        hashes.append(span_hashes(values[part], begin, end))
        counts.append(n)
    return np.concatenate(hashes), np.concatenate(counts)


def window_hashes(units: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``size`` units within one text: where it starts, its text, its hash."""
    text = np.repeat(np.arange(len(counts)), counts)
    if len(units) < size:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(0, np.uint64)
    begin = np.flatnonzero(text[:len(text) - size + 1] == text[size - 1:])
    return begin, text[begin], span_hashes(units, begin, begin + size)


def covered(n: int, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of n units lie in at least one of the spans."""
    change = np.bincount(begin, minlength=n + 1)[:n + 1] - np.bincount(end, minlength=n + 1)[:n + 1]
    return np.cumsum(change[:-1]) > 0


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as planes of their bytes: sorted or small ones then compress well in a shuffle."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(data: bytes, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(dtype).reshape(-1)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, how often each occurs, and each key's place among them."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    first = np.flatnonzero(new)
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[first], np.diff(np.append(first, len(keys))), place


def find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Each key's place in a sorted table of distinct values, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    order = np.argsort(keys)
    ordered = keys[order]
    at = np.minimum(np.searchsorted(table, ordered), len(table) - 1)
    place = np.empty(len(keys), np.int64)
    place[order] = np.where(table[at] == ordered, at, -1)
    return place


# The five primes of the XXH64 algorithm.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(x) for x in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
_LONG = 256


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _stir(x: np.ndarray, lane: np.ndarray) -> np.ndarray:
    return _turn(x + lane * _P2, 31) * _P1


def xxh64(data: np.ndarray, begin: np.ndarray, end: np.ndarray, seed: int = 42) -> np.ndarray:
    """The XXH64 hash of each span of bytes."""
    data = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    four = np.ndarray((len(data) - 3,), "<u4", data, strides=(1,))
    length, at = end - begin, begin.copy()
    out = np.full(len(begin), np.uint64(seed) + _P5)
    long = length > _LONG
    stripes = np.flatnonzero((length >= 32) & ~long)
    if len(stripes):
        start = np.array([(seed + int(_P1) + int(_P2)) % 2**64, (seed + int(_P2)) % 2**64, seed, (seed - int(_P1)) % 2**64],
                         np.uint64)
        lanes = np.repeat(start[:, None], len(stripes), axis=1)
        left = np.arange(len(stripes))
        while len(left):
            own = stripes[left]
            for i in range(4):
                lanes[i, left] = _stir(lanes[i, left], eight[at[own] + 8 * i])
            at[own] += 32
            left = left[end[own] - at[own] >= 32]
        total = _turn(lanes[0], 1) + _turn(lanes[1], 7) + _turn(lanes[2], 12) + _turn(lanes[3], 18)
        for lane in lanes:
            total = (total ^ _stir(np.zeros_like(lane), lane)) * _P1 + _P4
        out[stripes] = total
    out += length.astype(np.uint64)
    left = np.flatnonzero((end - at >= 8) & ~long)
    while len(left):
        lane = eight[at[left]]
        out[left] = _turn(out[left] ^ _stir(np.zeros_like(lane), lane), 27) * _P1 + _P4
        at[left] += 8
        left = left[end[left] - at[left] >= 8]
    left = np.flatnonzero((end - at >= 4) & ~long)
    out[left] = _turn(out[left] ^ four[at[left]].astype(np.uint64) * _P1, 23) * _P2 + _P3
    at[left] += 4
    left = np.flatnonzero((end > at) & ~long)
    while len(left):
        out[left] = _turn(out[left] ^ data[at[left]].astype(np.uint64) * _P5, 11) * _P1
        at[left] += 1
        left = left[end[left] > at[left]]
    out ^= out >> np.uint64(33)
    out *= _P2
    out ^= out >> np.uint64(29)
    out *= _P3
    out ^= out >> np.uint64(32)
    for i in np.flatnonzero(long):
        out[i] = xxh64_intdigest(data[begin[i]:end[i]].tobytes(), seed)
    return out
