"""Word shingle sets of whole texts as sorted 64-bit hashes, computed on arrays of bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from carryover.llm.perfect_hash import mixed

SLICE_BYTES = 2_000_000
_GAPS = [32, *range(9, 14)]
_BASE = 0xD1342543DE82EF95
_MODULUS = 1 << 64

_values = mixed(np.arange(256, dtype=np.uint64), 3)
_values[65:91] = _values[97:123]  # A-Z as a-z
_values[_GAPS] = 0
_is_word = np.ones(256, bool)
_is_word[_GAPS] = False


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_ahead, _back = _powers(_BASE, SLICE_BYTES), _powers(pow(_BASE, -1, _MODULUS), SLICE_BYTES)


def _word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and how many words come before each text."""
    global _ahead, _back
    if len(data) > len(_ahead):
        _ahead, _back = _powers(_BASE, len(data)), _powers(pow(_BASE, -1, _MODULUS), len(data))
    inside = _is_word[data]
    fresh = inside.copy()
    fresh[1:] &= ~inside[:-1]
    begins = starts[starts < len(data)]
    fresh[begins] = inside[begins]  # a text's first character never continues the text before
    first = np.flatnonzero(fresh)
    last = inside.copy()
    last[:-1] &= ~inside[1:] | fresh[1:]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_values[data] * _ahead[:len(data)], dtype=np.uint64)])
    return mixed((sums[np.flatnonzero(last) + 1] - sums[first]) * _back[first], 4), np.searchsorted(first, starts)


def _sets(data: np.ndarray, starts: np.ndarray, size: int) -> Iterator[np.ndarray]:
    words, before = _word_hashes(data, starts)
    with np.errstate(over="ignore"):
        runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for i in range(size):
            runs = runs * np.uint64(_BASE) + words[i:len(words) - size + 1 + i]
        runs = mixed(runs, 5)
        for a, b in zip(before, [*before[1:], len(words)]):
            if b - a >= size:
                yield np.unique(runs[a:b - size + 1])
            elif b > a:
                short = np.uint64(b - a)
                for word in words[a:b]:
                    short = short * np.uint64(_BASE) + word
                yield mixed(np.array([short]), 6)
            else:
                yield np.zeros(0, np.uint64)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct ``size``-word shingles of every text, lower-cased in ASCII, as sorted hashes.

    A text with fewer words has its whole sequence as one shingle; a null or blank text has none.
    Texts are hashed together, a few MB at a time.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], "i8")[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + SLICE_BYTES, "right")) - 1)
        yield from _sets(data[offsets[a]:offsets[b]], offsets[a:b] - offsets[a], size)
        a = b
