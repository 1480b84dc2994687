"""Suffix arrays by two-stage sorting."""

from __future__ import annotations

import numpy as np

_STEP = 8


def _heads(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each position, as numbers that sort like them."""
    return np.ndarray((len(text) - _STEP + 1,), "<u8", text, strides=(1,))[at].byteswap()


def _sort_directly(text: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by the ``depth`` bytes that follow them; only ties are looked at further."""
    keys = _heads(text, at)
    order = np.argsort(keys)
    at, keys = at[order], keys[order]
    group = np.cumsum(np.append(False, keys[1:] != keys[:-1])) if len(at) else at
    for step in range(_STEP, depth, _STEP):
        tied = np.append(False, group[1:] == group[:-1])
        tied[:-1] |= tied[1:]
        left = np.flatnonzero(tied)
        if not len(left):
            break
        keys = _heads(text, at[left] + step)
        order = np.argsort(keys)
        ordered = keys[order]
        rank = np.empty(len(left), np.int64)
        rank[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
        both = group[left] << 32 | rank
        order = np.argsort(both)
        at[left], both = at[left][order], both[order]
        new = np.ones(len(at), bool)
        new[1:] = group[1:] != group[:-1]
        new[left[1:]] |= both[1:] != both[:-1]
        group = np.cumsum(new) - 1
    return at


def suffix_array(text: np.ndarray, ends: np.ndarray, depth: int) -> np.ndarray:
    """All positions of ``text``, sorted by the ``depth`` or more bytes that follow each.

    ``ends`` marks the bytes that end a string; they sort before all others.
    Only suffixes smaller than their successors are sorted directly.  The rest
    follow from one scan over the buckets of first bytes: whatever precedes a
    suffix in the text, and is larger than it, comes next in its own bucket.
    """
    symbols = text.astype(np.int16) + 1
    symbols[ends] = 0
    n = len(text)
    last = np.flatnonzero(np.append(symbols[1:] != symbols[:-1], True))  # of each run of one symbol
    rises = np.append(symbols[last[:-1] + 1] > symbols[last[:-1]], False)
    small = np.repeat(rises, np.diff(np.append(-1, last)))
    padded = np.concatenate([text, np.zeros(depth + 2 * _STEP, np.uint8)])
    padded[:n][ends] = 0
    direct = _sort_directly(padded, np.flatnonzero(small | ends), depth)
    by_symbol = np.argsort(symbols[direct], kind="stable")
    direct = direct[by_symbol]
    edges = np.searchsorted(symbols[direct], np.arange(258))
    waiting: list[list[np.ndarray]] = [[] for _ in range(257)]
    out = []
    large = ~(small | ends)
    for symbol in range(257):
        found = waiting[symbol]
        wave = np.concatenate(found) if found else direct[:0]
        waves = []
        while len(wave):  # a run of one symbol leads back into its own bucket
            waves.append(wave)
            wave = wave[wave > 0] - 1
            wave = wave[large[wave] & (symbols[wave] == symbol)]
        bucket = np.concatenate([*waves, direct[edges[symbol]:edges[symbol + 1]]])
        out.append(bucket)
        waiting[symbol] = []
        before = bucket[bucket > 0] - 1
        before = before[large[before] & (symbols[before] > symbol)]
        if len(before):
            kinds = symbols[before]
            order = np.argsort(kinds, kind="stable")
            cuts = np.searchsorted(kinds[order], np.arange(258))
            for other in np.flatnonzero(np.diff(cuts)):
                waiting[other].append(before[order[cuts[other]:cuts[other + 1]]])
    return np.concatenate(out)


def equal_to_previous(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Which positions of a suffix array share at least ``length`` bytes with the one before."""
    padded = np.concatenate([text, np.zeros(_STEP, np.uint8)])
    same = np.arange(1, len(order))
    for step in [*range(0, length - _STEP + 1, _STEP), *([length - _STEP] if length % _STEP else [])]:
        same = same[_heads(padded, order[same] + step) == _heads(padded, order[same - 1] + step)]
    out = np.zeros(len(order), bool)
    out[same] = True
    return out
