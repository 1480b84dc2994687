"""Find benchmark items in documents, also when some of their words were changed."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from matchframe.llm.arrays import distinct, find, runs, text_bytes, window_hashes, word_hashes

#: Bytes that part words: all of ASCII but letters and digits.
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

GRAM = 3
LONGEST_PIECE = 8
ITEMS_PER_BLOCK = 5_000
CHARACTERS_PER_BLOCK = 8_000_000
_AT_ONCE = 1 << 21  # matches or table cells that are held at a time
_STOP = np.uint64(0x1F83D9ABFB41BD6B)
_LEAKS = "doc_id long, item_id long, at_word long, n_words long, distance int"


def _closed(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words, each text closed by a stop, and where texts begin."""
    words, counts = word_hashes(data, starts, lower=True, between=_BETWEEN)
    edges = np.append(0, np.cumsum(counts + 1))
    out = np.full(edges[-1], _STOP)
    out[np.arange(len(words)) + np.repeat(np.arange(len(counts)), counts)] = words
    return out, edges


class _Filter:
    """Tells quickly of most hashes that they are not among the given ones."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.mask = np.uint64((1 << max(16, int(8 * len(hashes)).bit_length())) - 1)
        self.seen = np.zeros(int(self.mask) + 1, bool)
        self.seen[(hashes & self.mask).astype(np.int64)] = True

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        return self.seen[(hashes & self.mask).astype(np.int64)]


def best_places(items: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the fewest words to change, add or drop to turn the item into some part of the text, and where the first such part begins."""
    n, width = texts.shape
    # Distance and beginning share a number, so the smallest one is the first of the closest.
    one = 1 << width.bit_length()
    kind = np.int32 if (items.shape[1] + width + 2) * one < 1 << 31 else np.int64
    row = np.tile(np.arange(width + 1, dtype=kind), (n, 1))
    columns = np.arange(width + 1, dtype=kind) * kind(one)
    for i in range(items.shape[1]):
        new = row + kind(one)
        np.minimum(new[:, 1:], row[:, :-1] + (texts != items[:, i:i + 1]) * kind(one), out=new[:, 1:])
        new -= columns
        row = np.minimum.accumulate(new, axis=1, out=new)
        row += columns
    return np.divmod(row.min(axis=1).astype(np.int64), one)


class Items:
    """One block of benchmark items, ready to be searched for.

    An item of which ``most`` words may be edited is cut into one piece more, so
    at least one piece is left whole wherever the item is found.
    """

    def __init__(self, names: list[int | None], words: np.ndarray, edges: np.ndarray, share: float) -> None:
        self.names, self.words, self.edges = pa.array(names, pa.int64()), words, edges
        self.length = np.diff(edges) - 1
        self.most = np.minimum((self.length * share + 1e-9).astype(np.int64), self.length - 1)
        # An edit spoils ``GRAM`` runs of that many words at most; so many of an item's runs must be left.
        self.left = self.length + 1 - GRAM * (self.most + 1)
        self.grams = _Filter(window_hashes(words, self.length + 1, GRAM)[2])
        size = np.minimum(self.length // (self.most + 1), LONGEST_PIECE)
        self.pieces = []
        for n in np.unique(size):
            own = np.flatnonzero(size == n)
            item = np.repeat(own, self.most[own] + 1)
            nth = np.arange(len(item)) - np.repeat(np.cumsum(self.most[own] + 1) - self.most[own] - 1, self.most[own] + 1)
            offset = nth * self.length[item] // (self.most[item] + 1)
            begin, _, hashes = window_hashes(words, self.length + 1, int(n))
            hashes = hashes[np.searchsorted(begin, edges[item] + offset)]
            order = np.argsort(hashes, kind="stable")
            keys, counts, _ = distinct(hashes)
            self.pieces.append((int(n), _Filter(keys), keys, counts, np.cumsum(counts) - counts, item[order], offset[order]))

    def _candidates(self, words: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, item and stretch of text in which the item may begin, wherever a piece of it is found."""
        sizes = np.diff(edges)
        at, _, grams = window_hashes(words, sizes, GRAM)
        total = np.zeros(len(words) + 1, np.int64)
        total[at[self.grams(grams)] + 1] = 1
        total = np.cumsum(total)
        stretches = int(sizes.max() + self.length.max()) + 1
        found = [np.zeros(0, np.int64)]
        for size, maybe, keys, counts, first, items, offsets in self.pieces:
            at, text, hashes = window_hashes(words, sizes, size)
            some = np.flatnonzero(maybe(hashes))
            place = find(keys, hashes[some])
            some, place = some[place >= 0], place[place >= 0]
            at, text, ends = at[some], text[some], np.cumsum(counts[place])
            for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(ends // _AT_ONCE)) + 1):
                n = counts[place[part]]
                which = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[place[part]], n)
                item, in_text = items[which], np.repeat(text[part], n)
                begin = np.repeat(at[part], n) - offsets[which]
                most, low, high = self.most[item], edges[in_text], edges[in_text + 1]
                shared = total[np.minimum(begin + self.length[item] + 2 * most, high)] - total[np.maximum(begin - most, low)]
                good = shared >= self.left[item]
                stretch = (begin - low + self.length[item])[good] // (most[good] + 1)
                found.append(distinct((in_text[good] * len(self.length) + item[good]) * stretches + stretch)[0])
        pairs, stretch = np.divmod(distinct(np.concatenate(found))[0], stretches)
        return *np.divmod(pairs, len(self.length)), stretch

    def search(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Text, item, place and distance of every item found."""
        words, edges = _closed(data, starts)
        text, item, stretch = self._candidates(words, edges)
        distance, place = np.zeros(len(text), np.int64), np.zeros(len(text), np.int64)
        for length in np.unique(self.length[item]):
            same = np.flatnonzero(self.length[item] == length)
            most = self.most[item[same[0]]]
            width = length + 4 * most + 1
            for own in np.array_split(same, len(same) * width // _AT_ONCE + 1):
                if len(own):
                    begin = stretch[own] * (most + 1) - length - most
                    at = (edges[text[own]] + begin)[:, None] + np.arange(width)
                    inside = (at >= edges[text[own]][:, None]) & (at < edges[text[own] + 1][:, None])
                    seen = np.where(inside, words[np.where(inside, at, 0)], _STOP)
                    distance[own], first = best_places(self.words[self.edges[item[own]][:, None] + np.arange(length)], seen)
                    place[own] = np.maximum(begin + first, 0)
        good = distance <= self.most[item]
        return text[good], item[good], place[good], distance[good]


def _blocks(benchmark: DataFrame, share: float) -> Iterator[Items]:
    """The items that have words, in blocks of bounded size."""

    def made(block: list) -> Iterator[Items]:
        words, edges = _closed(*text_bytes(pa.array([r.text for r in block], pa.string())))
        size = np.diff(edges)
        full = size > 1
        if full.any():
            yield Items([r.item_id for r, x in zip(block, full, strict=True) if x], words[np.repeat(full, size)],
                        np.append(0, np.cumsum(size[full])), share)

    block, characters = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").toLocalIterator():
        block.append(row)
        characters += len(row.text)
        if len(block) == ITEMS_PER_BLOCK or characters >= CHARACTERS_PER_BLOCK:
            yield from made(block)
            block, characters = [], 0
    yield from made(block)


def _finder(items: Items) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            data, starts = text_bytes(batch.column(1))
            for a, b in runs(starts):
                text, item, at, distance = items.search(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + a)), items.names.take(pa.array(item)), pa.array(at),
                     pa.array(items.length[item]), pa.array(distance.astype(np.int32))],
                    names=["doc_id", "item_id", "at_word", "n_words", "distance"])

    return batches


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.2) -> DataFrame:
    """Where documents hold an item of ``benchmark`` (``item_id``, ``text``) with at most ``share`` of its words edited.

    Words are letters and digits with A-Z lower-cased; an edit changes, adds or
    drops one.  Every such place is found, however long the item is and wherever
    its edits lie: an item is cut into one piece more than it may have edits, so
    one piece is whole, and the edit distance is computed around each piece found
    in a document.  Places that share too few words in a row with any item to be
    that close are left out before.  Items are searched for in blocks of bounded
    size, so their number is not bounded.

    Returns, for each document and item, the best place: ``doc_id``, ``item_id``,
    ``at_word``, ``n_words`` of the item, and ``distance``.  Rows that share a
    ``doc_id``, or have none, are reported as one document.  Null or empty texts and
    items without words match nothing.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = [texts.mapInArrow(_finder(items), _LEAKS) for items in _blocks(benchmark, share)]
    if not found:
        return docs.sparkSession.createDataFrame([], _LEAKS)
    best = F.min(F.struct("distance", "at_word", "n_words")).alias("best")
    return (reduce(DataFrame.unionAll, found).groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", "best.at_word", "best.n_words", "best.distance"))


def _holds(items: Items) -> Callable[[Column], Column]:
    @F.arrow_udf(BooleanType())
    def holds(texts: pa.Array) -> pa.Array:
        data, starts = text_bytes(texts)
        out = np.zeros(len(texts), bool)
        for a, b in runs(starts):
            out[a + items.search(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a])[0]] = True
        return pa.array(out)

    return holds


def drop_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.2) -> DataFrame:
    """The rows of ``docs`` whose text holds no item by the rule of :func:`find_leaks`, unchanged.

    Each row is judged by its own text, whatever its id.
    """
    for items in _blocks(benchmark, share):
        docs = docs.where(~_holds(items)(docs["text"]))
    return docs
