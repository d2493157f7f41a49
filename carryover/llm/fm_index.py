"""An FM-index over sequences of words: how often any run of words occurs, from packed bits.

The index holds the words before each suffix, in the suffixes' order, as a wavelet matrix: one bit per word and
level, with running counts.  Backward search narrows the range of suffixes that start with a pattern, one
word to the left at a time; many patterns are searched together as array operations.
"""

from __future__ import annotations

import numpy as np


class _Bits:
    """Packed bits with the number of ones before any position."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(np.append(bits, np.zeros(64 + -len(bits) % 64, bool)), bitorder="little").view("<u8")
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._words), dtype=np.int32)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self._before[word] + np.bitwise_count(self._words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class FMIndex:
    """The index of ``text``, numbers from 0; patterns may have up to ``longest`` words."""

    def __init__(self, text: np.ndarray, longest: int):
        n = len(text)
        order, known = np.unique(text, return_inverse=True)[1], 1
        while known < longest:  # order by the first 1, 2, 4, ... words
            after = np.zeros(n, np.int64)
            after[:n - known] = order[known:] + 1
            distinct, order = np.unique(order * np.int64(n + 1) + after, return_inverse=True)
            known *= 2
            if len(distinct) == n:
                break
        column = text[np.argsort(order, kind="stable") - 1]
        self.size = n
        self._first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self._levels: list[tuple[int, int, _Bits]] = []
        for shift in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (column >> shift & 1).astype(bool)
            self._levels.append((shift, n - int(ones.sum()), _Bits(ones)))
            column = np.concatenate([column[~ones], column[ones]])
        words = np.arange(len(self._first) - 1)
        self._start = self._down(words, np.zeros(len(words), np.int64))

    def _down(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, zeros, bits in self._levels:
            ones = bits.ones(at)
            at = np.where(words >> shift & 1, zeros + ones, at - ones)
        return at

    def extend(self, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of suffixes after putting a word in front of each pattern; high - low is its count."""
        shift = self._first[words] - self._start[words]
        return self._down(words, low) + shift, self._down(words, high) + shift


def repeated_runs(index: FMIndex, text: np.ndarray, begin: np.ndarray, end: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(sequence, from, to): the longest runs of at least ``length`` words in each text[begin:end] that occur
    twice or more in the index.  Runs of one sequence may overlap.

    A pattern grows to the left from the sequence's end while it is repeated.  Where it fails, shorter ends are
    tried that could still give a run across that place.
    """
    which = np.flatnonzero(end - begin >= length)
    stop, at = end[which], end[which].copy()
    low, high = np.zeros(len(which), np.int64), np.full(len(which), index.size, np.int64)
    found = []
    while len(which):
        new_low, new_high = index.extend(text[at - 1], low, high)
        grows = new_high - new_low >= 2
        at = at - grows
        low, high = np.where(grows, new_low, low), np.where(grows, new_high, high)
        done = at == begin[which]
        ended = ~grows | done
        hit = ended & (stop - at >= length)
        if hit.any():
            found.append(np.stack([which[hit], at[hit], stop[hit]]))
        again = ended & ~done
        stop = np.where(again, np.minimum(stop - 1, at + length - 1), stop)
        at = np.where(again, stop, at)
        low, high = np.where(again, 0, low), np.where(again, index.size, high)
        stays = ~done & (stop - begin[which] >= length)
        which, stop, at, low, high = which[stays], stop[stays], at[stays], low[stays], high[stays]
    return tuple(np.concatenate(found, axis=1)) if found else (np.zeros(0, np.int64),) * 3
