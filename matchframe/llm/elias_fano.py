"""Compact monotone sequences, and a trie of n-grams made of them, searched from a memory-mapped file."""

from __future__ import annotations

from typing import BinaryIO

import numpy as np

CHUNK = 1 << 20


class EliasFano:
    """A sorted sequence of whole numbers in a file, a few bits each above their entropy.

    The low bytes of each number are stored as they are.  What is left rises
    slowly, so it is stored in unary: one set bit for each number, one clear bit
    for each step up.
    """

    def __init__(self, values: np.ndarray, file: BinaryIO):
        self.n = len(values)
        top = int(values[-1]) if self.n else 0
        self.low_bytes = max(0, (max(top // max(self.n, 1), 1).bit_length() + 3) // 8)
        low_bits = np.uint64(8 * self.low_bytes)
        low = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :self.low_bytes]
        high = (values >> low_bits if self.low_bytes < 8 else np.zeros_like(values)).astype(np.int64)
        bits = np.zeros((int(high[-1]) if self.n else 0) + self.n + 1, bool)
        bits[high + np.arange(self.n)] = True
        #: Where each chunk of numbers begins in the unary part, and its first number.
        self.begins = (high + np.arange(self.n))[::CHUNK]
        self.firsts = values[::CHUNK]
        self.low = self._store(file, low)
        self.high = self._store(file, np.packbits(bits))

    @staticmethod
    def _store(file: BinaryIO, array: np.ndarray) -> np.ndarray:
        if not array.size:
            return array
        at = file.seek(0, 2)
        file.write(np.ascontiguousarray(array).tobytes())
        file.flush()
        return np.memmap(file, array.dtype, "r", at, array.shape)

    def _chunk(self, i: int) -> np.ndarray:
        first, last = i * CHUNK, min((i + 1) * CHUNK, self.n)
        begin = int(self.begins[i])
        end = int(self.begins[i + 1]) if i + 1 < len(self.begins) else 8 * len(self.high)
        bits = np.unpackbits(self.high[begin // 8:-(-end // 8)])[begin % 8:begin % 8 + end - begin]
        high = np.flatnonzero(bits)[:last - first] + begin - np.arange(first, last)
        low = np.zeros((last - first, 8), np.uint8)
        low[:, :self.low_bytes] = self.low[first:last]
        return low.view("<u8").reshape(-1) | (high.astype(np.uint64) << np.uint64(8 * self.low_bytes) if self.low_bytes < 8 else np.uint64(0))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each of the sorted ``keys`` among distinct numbers, or -1; one chunk at a time is decoded."""
        place = np.full(len(keys), -1)
        edges = np.append(np.searchsorted(keys, self.firsts), len(keys))
        for i in np.flatnonzero(np.diff(edges)):
            own = keys[edges[i]:edges[i + 1]]
            values = self._chunk(i)
            at = np.minimum(np.searchsorted(values, own), len(values) - 1)
            place[edges[i]:edges[i + 1]] = np.where(values[at] == own, at + i * CHUNK, -1)
        return place

    def take(self, places: np.ndarray) -> np.ndarray:
        """The numbers at sorted ``places``."""
        out = np.empty(len(places), np.int64)
        edges = np.append(np.searchsorted(places, np.arange(0, self.n, CHUNK)), len(places))
        for i in np.flatnonzero(np.diff(edges)):
            own = slice(edges[i], edges[i + 1])
            out[own] = self._chunk(i)[places[own] - i * CHUNK]
        return out


class Trie:
    """Pairs and triples of words with their counts.

    The first of ``levels`` holds sorted hashes of first words.  An entry of a later one is
    the place of its context on the level above, then 32 bits of its last word.
    N-grams that never occur and lead to none that does are left out.  A level
    keeps the last words only; rising pointers tell where each context's
    successors begin, and a word is searched for among those alone.
    """

    #: What the one-byte codes of pairs' and triples' counts stand for: exact up to 127, then in steps of 22%.
    VALUES = np.append(np.arange(128), 127 * 1.22 ** np.arange(1, 129))

    def __init__(self, levels: list[np.ndarray], counts: list[np.ndarray], file: BinaryIO):
        seen = [np.zeros(len(levels[0]), bool), *(n > 0 for n in counts)]
        for upper, lower, keys in ((1, 2, levels[2]), (0, 1, levels[1])):
            seen[upper][(keys[seen[lower]] >> np.uint64(32)).astype(np.int64)] = True
        self.words = EliasFano(levels[0][seen[0]], file)
        self.levels = []
        for depth in (1, 2):
            keys, place = levels[depth][seen[depth]], np.cumsum(seen[depth - 1]) - 1
            context = place[(keys >> np.uint64(32)).astype(np.int64)]
            begins = np.searchsorted(context, np.arange(seen[depth - 1].sum() + 1))
            self.levels.append((EliasFano(begins.astype(np.uint64), file), EliasFano._store(file, keys.astype(np.uint32)),
                                EliasFano._store(file, self.code(counts[depth - 1][seen[depth]]))))

    @classmethod
    def code(cls, counts: np.ndarray) -> np.ndarray:
        """The code of the value closest to each count."""
        return np.searchsorted((cls.VALUES[1:] + cls.VALUES[:-1]) / 2, counts).astype(np.uint8)

    def look_up(self, levels: list[np.ndarray]) -> list[np.ndarray]:
        """The codes of pairs and of triples, asked for in the form that the trie is made from."""
        at = self.words.find(levels[0])
        out = []
        for keys, (pointers, words, codes) in zip(levels[1:], self.levels, strict=True):
            context = at[(keys >> np.uint64(32)).astype(np.int64)]
            at = np.full(len(keys), -1)
            known = np.flatnonzero(context >= 0)
            at[known] = _search(words, pointers.take(context[known]), pointers.take(context[known] + 1), keys[known].astype(np.uint32))
            out.append(np.zeros(len(keys), np.uint8))
            out[-1][at >= 0] = codes[at[at >= 0]]
        return out


def _search(values: np.ndarray, low: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value within its own sorted range of ``values``, or -1."""
    high, left = end.copy(), np.flatnonzero(low < end)
    while len(left):
        middle = (low[left] + high[left]) // 2
        less = values[middle] < wanted[left]
        low[left[less]] = middle[less] + 1
        high[left[~less]] = middle[~less]
        left = left[low[left] < high[left]]
    place = np.full(len(wanted), -1)
    inside = np.flatnonzero(low < end)
    place[inside] = np.where(values[low[inside]] == wanted[inside], low[inside], -1)
    return place
