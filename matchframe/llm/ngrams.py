"""A word trigram model of a corpus and the log probability of each text under it."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.arrays import distinct, mix, pack, text_bytes, unpack, word_hashes
from matchframe.llm.elias_fano import Trie
from matchframe.llm.lookup import in_groups, text_size

GROUP_BYTES = 8 << 20
#: How many occurrences the estimate from a shorter context weighs as much as, after one word and after two.
PRIORS = 300.0, 10.0
#: The pairs that begin with one word are spread over one in this many blocks, so that a common word fills no task.
SPREAD = 8
_END, _START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
_HALF = np.uint64(32)
_SECOND = np.uint64(28)  # of a pair's 64 bits, for the second word
_LOW = np.uint64(2**32 - 1)
_ASKED = "block int, part int, words binary, pairs binary, triples binary, counts binary"
_TOLD = "part int, block int, words binary, codes binary"


def _squeeze(values: np.ndarray) -> bytes:
    return zstandard.compress(pack(values), 1)


def _unsqueeze(column: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    return [unpack(zstandard.decompress(x.as_buffer()), dtype) for x in column]


def _steps(keys: np.ndarray) -> np.ndarray:
    """Keys with their rising upper halves as steps, which compress well."""
    upper = keys >> _HALF
    return np.diff(upper, prepend=np.uint64(0)) << _HALF | keys & _LOW


def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words, each text closed by an end, and where each text begins, then the end."""
    data, starts = text_bytes(table["text"])
    words, counts = word_hashes(data, starts, lower=True)
    edges = np.append(0, np.cumsum(counts + 1))
    tokens = np.full(edges[-1], _END)
    tokens[np.arange(len(words)) + np.repeat(np.arange(len(counts)), counts)] = words
    return tokens, edges


def vocabulary(docs: DataFrame, blocks: int) -> tuple[int, int]:
    """How many tokens the texts have, and how many different ones."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, _ = _tokens(pa.Table.from_batches([batch]))
            keys = distinct(tokens)[0]
            to = (mix(keys) % np.uint64(blocks)).astype(np.int64)
            order = np.argsort(to, kind="stable")
            cuts = np.searchsorted(to[order], np.arange(blocks + 1))
            full = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(full, pa.int32()), pa.array([pack(keys[order[cuts[b]:cuts[b + 1]]]) for b in full], pa.binary()),
                 pa.array(np.where(np.arange(len(full)) == 0, len(tokens), 0))], names=["block", "keys", "tokens"])

    def count(messages: pa.Table) -> pa.Table:
        keys = np.concatenate([unpack(x.as_buffer(), np.uint64) for x in messages["keys"]])
        return pa.table({"tokens": [pc.sum(messages["tokens"]).as_py()], "known": [len(distinct(keys)[0])]})

    sent = docs.select("text").mapInArrow(words, "block int, keys binary, tokens long")
    found = sent.groupBy("block").applyInArrow(count, "tokens long, known long").agg(F.sum("tokens"), F.sum("known")).first()
    return found[0] or 0, found[1] or 0


class _Grams:
    """The distinct words, pairs and triples of a group of texts, dealt to blocks.

    A pair goes to a block by its first word, moved on by its second one, and is
    named by a hash of both.  A triple follows the pair that it begins with, and is
    named by that pair's place in the message and a hash of its last word.
    """

    def __init__(self, table: pa.Table, blocks: int):
        tokens, self.edges = _tokens(table)
        begin, n = self.edges[:-1], len(tokens)
        words, _, word = distinct(np.append(tokens, _START))
        word = word.astype(np.uint64)
        before = np.append(word[-1], word[:-1])
        before[self.edges] = word[-1]
        pairs, _, pair = distinct(before << _HALF | word)  # the last one is the pair of two starts
        context = np.append(pair[-1], pair[:-1])[:n]
        context[begin] = pair[-1]
        triples, _, triple = distinct(context.astype(np.uint64) << _HALF | word[:n])
        self.places = word[:n].astype(np.int64), pair[:n], triple

        first, second = (pairs >> _HALF).astype(np.int64), (pairs & _LOW).astype(np.int64)
        context, third = (triples >> _HALF).astype(np.int64), (triples & _LOW).astype(np.int64)
        home = mix(words) % np.uint64(blocks)
        to_pairs = (home[first] + mix(words)[second] % np.uint64(ceil(blocks / SPREAD))) % np.uint64(blocks)
        self.orders, self.cuts = [], []
        for to in (home, to_pairs, to_pairs[context]):
            self.orders.append(np.argsort(to, kind="stable"))
            self.cuts.append(np.searchsorted(to[self.orders[-1]], np.arange(blocks + 1, dtype=np.uint64)))
        within = np.empty(len(pairs), np.int64)
        within[self.orders[1]] = np.arange(len(pairs))
        within -= self.cuts[1][to_pairs.astype(np.int64)]
        names = (words, words[first] >> _SECOND << _SECOND | words[second] >> (np.uint64(64) - _SECOND),
                 within[context].astype(np.uint64) << _HALF | words[third] >> np.uint64(40))
        self.names = [x[order] for x, order in zip(names, self.orders, strict=True)]

    def counts(self, learn: np.ndarray) -> list[np.ndarray]:
        """How often each word, pair and triple occurs where ``learn`` is true."""
        return [np.bincount(place[learn], minlength=len(order)).astype(np.uint32)[order]
                for place, order in zip(self.places, self.orders, strict=True)]

    def per_token(self, answers: list[np.ndarray]) -> list[np.ndarray]:
        """The answers for each token's word, pair and triple."""
        out = []
        for place, order, told in zip(self.places, self.orders, answers, strict=True):
            own = np.empty_like(told)
            own[order] = told
            out.append(own[place])
        return out


def _answer(messages: pa.Table) -> tuple[list[bytes], list[bytes]]:
    """Merge all groups' n-grams of a block into one trie, and look up every n-gram that they ask for."""
    sent = [_unsqueeze(messages[c], np.uint64) for c in ("words", "pairs", "triples")]
    sizes = np.array([[len(x) for x in level] for level in sent])
    counts = [np.split(x, np.cumsum(n)[:2]) for x, n in zip(_unsqueeze(messages["counts"], np.uint32), sizes.T, strict=True)]
    base = np.repeat(np.cumsum(sizes[1]) - sizes[1], sizes[2])
    context = np.concatenate([np.cumsum(x >> _HALF).astype(np.int64) for x in sent[2]]) + base
    last = np.concatenate(sent[2]) & _LOW

    def total(keys: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, _, place = distinct(keys)
        return keys, place, np.bincount(place, weights=np.concatenate([c[depth] for c in counts]), minlength=len(keys))

    words, at_words, n_words = total(np.concatenate(sent[0]), 0)
    pairs, at_pairs, n_pairs = total(np.concatenate(sent[1]), 1)
    triples, at_triples, n_triples = total(at_pairs[context].astype(np.uint64) << _HALF | last, 2)
    firsts, _, first = distinct(pairs >> _SECOND)
    pairs = first.astype(np.uint64) << _HALF | pairs & ((np.uint64(1) << _SECOND) - np.uint64(1))
    with TemporaryFile() as file:
        trie = Trie([firsts, pairs, triples], [n_pairs, n_triples], file)
        codes = trie.look_up([firsts, pairs, triples])
        del trie
    told = n_words.astype(np.int64)[at_words], codes[0][at_pairs], codes[1][at_triples]
    parts = [np.split(x, np.cumsum(n)[:-1]) for x, n in zip(told, sizes, strict=True)]
    return [_squeeze(x) for x in parts[0]], [_squeeze(np.concatenate(x)) for x in zip(*parts[1:], strict=True)]


def log_probabilities(docs: DataFrame, training: Column) -> DataFrame:
    """Each text's log10 probability under a model learned from the documents where ``training`` is true.

    Texts are their words, split at ASCII white space with A-Z lower-cased, and
    an end.  A word's share after the two words before it is smoothed with its
    share after one word, as if ``PRIORS`` more occurrences followed that, and that
    one likewise with its share of all tokens, counted with one added.

    The n-grams form a trie that is cut into blocks.  Each group of documents
    sends its distinct n-grams with their counts to those blocks, and gets their
    totals back, so no task holds the whole model and it may grow with the
    corpus.  The successors of one word lie in many blocks once there are
    many, so the trie stores counts; shares are taken where texts are scored.

    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens that the
    training texts have), ``train_tokens``, ``base_score`` (single words only) and
    ``score``.  A null or empty text is an end alone.  Where ``training`` is null it
    counts as false.  An empty table gives an empty result.
    """
    size = text_size(docs)
    blocks = max(1, ceil(size / GROUP_BYTES))
    n_tokens, n_words = vocabulary(docs.where(training), blocks)
    groups = in_groups(docs, size, GROUP_BYTES, F.coalesce(training, F.lit(False)).alias("training"))

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        grams = _Grams(table, blocks)
        counts = grams.counts(np.repeat(table["training"].to_numpy(), np.diff(grams.edges)))
        rows = []
        for block in range(blocks):
            own = [slice(cut[block], cut[block + 1]) for cut in grams.cuts]
            if any(s.start < s.stop for s in own):
                words, pairs, triples = (x[s] for x, s in zip(grams.names, own, strict=True))
                rows.append((block, key[0].as_py(), _squeeze(words), _squeeze(pairs), _squeeze(_steps(triples)),
                             _squeeze(np.concatenate([x[s] for x, s in zip(counts, own, strict=True)]))))
        return pa.table([pa.array(x, pa.binary() if i > 1 else pa.int32()) for i, x in enumerate(zip(*rows, strict=True))],
                        names=[x.split()[0] for x in _ASKED.split(", ")])

    def tell(messages: pa.Table) -> pa.Table:
        words, codes = _answer(messages)
        return pa.table({"part": messages["part"], "block": messages["block"],
                         "words": pa.array(words, pa.binary()), "codes": pa.array(codes, pa.binary())})

    told = groups.groupBy("part").applyInArrow(ask, _ASKED).groupBy("block").applyInArrow(tell, _TOLD)

    def score(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        grams = _Grams(table, blocks)
        told = told.sort_by("block")
        codes = [np.split(x, [np.diff(grams.cuts[1])[b]])
                 for x, b in zip(_unsqueeze(told["codes"], np.uint8), told["block"].to_pylist(), strict=True)]
        words, pairs, triples = grams.per_token([np.concatenate(_unsqueeze(told["words"], np.int64)),
                                                 *(np.concatenate(x) for x in zip(*codes, strict=True))])
        pairs, triples = Trie.VALUES[pairs], Trie.VALUES[triples]
        begin, texts = grams.edges[:-1], words[grams.edges[1] - 1]  # each training text has one end, and one start

        def before(counts: np.ndarray) -> np.ndarray:
            shifted = np.append(0, counts[:-1])
            shifted[begin] = texts
            return shifted

        base = (words + 1.0) / (n_tokens + n_words + 1)
        p = (pairs + PRIORS[0] * base) / (before(words) + PRIORS[0])
        p = (triples + PRIORS[1] * p) / (before(pairs) + PRIORS[1])
        return pa.table({"doc_id": table["doc_id"], "training": table["training"], "n_tokens": np.diff(grams.edges),
                         "n_known": np.add.reduceat((words > 0).astype(np.int64), begin), "train_tokens": np.full(len(begin), n_tokens),
                         "base_score": np.add.reduceat(np.log10(base), begin), "score": np.add.reduceat(np.log10(p), begin)})

    return groups.groupBy("part").cogroup(told.groupBy("part")).applyInArrow(
        score, "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
