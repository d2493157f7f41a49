"""Words of many texts at once, as 64-bit hashes in an array.

Words are found on bytes, so that numpy handles a few MB of text in each step.  A word's hash comes from
sums over the whole block, which makes long words no slower than short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from carryover.llm.perfect_hash import mixed

BLOCK_BYTES = 1_000_000
ROWS = 512  # looked at together, at most
_BASE = 0xC6A4A7935BD1E995
_MODULUS = 1 << 64


@dataclass
class Words:
    """The words of a block of texts: hashes, first and last byte (exclusive), and the text each is in."""

    hashes: np.ndarray
    first: np.ndarray
    end: np.ndarray
    text: np.ndarray
    data: np.ndarray
    starts: np.ndarray

    def spelled(self, at: np.ndarray) -> pa.Array:
        """The bytes of the words at the positions ``at``, lower-cased where the hashes are."""
        lengths = self.end[at] - self.first[at]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        places = np.arange(offsets[-1]) + np.repeat(self.first[at] - offsets[:-1], lengths)
        buffers = [None, pa.py_buffer(offsets.astype("i4")), pa.py_buffer(self.data[places])]
        return pa.Array.from_buffers(pa.binary(), len(at), buffers)


class WordHasher:
    """Finds words: runs of bytes other than ``gaps``, with A-Z read as a-z if ``lower``."""

    def __init__(self, gaps: list[int], lower: bool):
        self._byte = np.arange(256, dtype=np.uint8)
        if lower:
            self._byte[65:91] += 32
        self._values = mixed(np.arange(256, dtype=np.uint64), 7)
        self._is_word = np.ones(256, bool)
        self._is_word[gaps] = False
        self._ahead = self._back = np.ones(0, np.uint64)

    def _powers(self, n: int) -> None:
        if n > len(self._ahead):
            steps = np.repeat(np.array([[_BASE], [pow(_BASE, -1, _MODULUS)]], np.uint64), max(n, BLOCK_BYTES), axis=1)
            steps[:, 0] = 1
            self._ahead, self._back = np.multiply.accumulate(steps, axis=1)

    def words(self, data: np.ndarray, starts: np.ndarray) -> Words:
        """The words of texts that begin at the bytes ``starts`` of ``data``; none spans two texts."""
        self._powers(len(data))
        inside = np.concatenate([[False], self._is_word[data], [False]])
        turns = np.flatnonzero(inside[1:] != inside[:-1])
        cuts = starts[(starts > 0) & (starts < len(data))]
        joined = np.repeat(np.unique(cuts[inside[cuts] & inside[cuts + 1]]), 2)  # a word ends here and another begins
        edges = np.insert(turns, np.searchsorted(turns, joined), joined)
        first, end = edges[::2], edges[1::2]
        data = self._byte[data]
        with np.errstate(over="ignore"):
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self._values[data] * self._ahead[:len(data)], dtype=np.uint64)])
            hashes = mixed((sums[end] - sums[first]) * self._back[first], 8)
        text = np.repeat(np.arange(len(starts)), np.diff(np.append(np.searchsorted(first, starts), len(first))))
        return Words(hashes, first, end, text, data, starts)

    def runs(self, hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash for each run hashes[begin:end] of words."""
        self._powers(len(hashes))
        with np.errstate(over="ignore"):
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * self._ahead[:len(hashes)], dtype=np.uint64)])
            return mixed((sums[end] - sums[begin]) * self._back[begin] + (end - begin).astype(np.uint64), 11)

    def blocks(self, texts: pa.Array) -> Iterator[tuple[int, int, Words]]:
        """(first text, text after the last, words) for runs of whole texts of about ``BLOCK_BYTES``.

        A null text has no words; a longer text is a block of its own.
        """
        for at in range(0, len(texts), ROWS):
            some = texts.slice(at, ROWS).fill_null("").cast(pa.large_binary())
            offsets = np.frombuffer(some.buffers()[1], "i8")[some.offset:some.offset + len(some) + 1]
            data = np.frombuffer(some.buffers()[2] or b"", np.uint8)
            a = 0
            while a < len(some):
                b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + BLOCK_BYTES, "right")) - 1)
                yield at + a, at + b, self.words(data[offsets[a]:offsets[b]], offsets[a:b] - offsets[a])
                a = b
