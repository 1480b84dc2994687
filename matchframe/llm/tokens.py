"""Token ids of many texts with a byte-level BPE tokenizer, encoding each distinct word once.

Such a tokenizer cuts a text into short pieces by character class and encodes
each piece by itself.  Corpora repeat their pieces, so cutting whole batches
with numpy and looking pieces up takes a fraction of the time of encoding them.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from matchframe.llm.arrays import distinct, span_hashes

LETTER, NUMBER, SPACE, OTHER, UNKNOWN = range(5)
#: Endings that are cut off as one piece when they follow a word directly.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
MOST_PIECES = 1_000_000
_BYTES = np.random.default_rng(3).integers(1, 2**63, 256, dtype=np.uint64)


class Encoder:
    """Ids by the tokenizer in ``path``, whose pre-tokenizer must be the byte-level one with its regular expression."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.classes = np.full(0x110000, UNKNOWN, np.uint8)
        self.pieces: dict[int, bytes] = {}

    def _class_of(self, char: str) -> int:
        """A character's class, as the tokenizer itself cuts it."""
        cut = self.tokenizer.pre_tokenizer.pre_tokenize_str
        return next((c for c, like in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")) if len(cut(like + char)) == 1), SPACE)

    def _characters(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each character begins, its code point and its class."""
        at = np.flatnonzero((data & 0xC0) != 0x80)
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        kinds = self.classes[points]
        if (kinds == UNKNOWN).any():
            for p in set(points[kinds == UNKNOWN].tolist()):
                self.classes[p] = self._class_of(chr(p))
            kinds = self.classes[points]
        return at, points, kinds

    def cut(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where each piece begins, in bytes."""
        at, points, kinds = self._characters(data)
        begin = np.ones(len(at), bool)
        begin[1:] = kinds[1:] != kinds[:-1]
        first = np.zeros(len(at) + 1, bool)
        first[np.searchsorted(at, starts)] = True
        begin |= first[:-1]
        # The last white space before other text is a piece of its own, or the head of the next if it is a space.
        before = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~first[1:-1])
        begin[before] = True
        begin[before[points[before] == 32] + 1] = False
        quotes = np.flatnonzero((points == 39) & begin)
        if len(quotes):
            padded = np.append(points, [0, 0, 0])
            ends = np.append(first, [True, True])
            for ending in CONTRACTIONS:
                own = quotes
                for i, char in enumerate(ending[1:], 1):
                    own = own[(padded[own + i] == ord(char)) & ~ends[np.minimum(own + i, len(ends) - 1)]]
                begin[own + 1] = False
                after = own + len(ending)
                begin[after[after < len(begin)]] = True
        return at[begin]

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and where each text's begin, then the end."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(starts), np.int64)
        begin = self.cut(data, starts)
        end = np.append(begin[1:], len(data))
        hashes = span_hashes(_BYTES[data], begin, end)
        keys, _, place = distinct(hashes)
        example = np.empty(len(keys), np.int64)
        example[place] = np.arange(len(begin))
        if len(self.pieces) > MOST_PIECES:
            self.pieces.clear()
        keys = keys.tolist()
        new = [i for i, k in enumerate(keys) if k not in self.pieces]
        raw = data.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(begin[example[new]].tolist(), end[example[new]].tolist(), strict=True)]
        for i, found in zip(new, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            self.pieces[keys[i]] = np.array(found.ids, "<u4").tobytes()
        known = [self.pieces[k] for k in keys]
        flat = np.frombuffer(b"".join(known), "<u4")
        length = np.fromiter(map(len, known), np.int64, len(known)) // 4
        source = np.append(0, np.cumsum(length))[:-1][place]
        length = length[place]
        to = np.append(0, np.cumsum(length))
        out = flat[np.arange(to[-1]) + np.repeat(source - to[:-1], length)]
        return out, to[np.searchsorted(begin, starts)]


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    return Encoder(path)
