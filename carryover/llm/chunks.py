"""Token ids of whole texts, encoding each distinct chunk of a block of texts once.

Byte-level BPE splits a text before any merge, and never joins a visible character with a
following white space.  So a text may be cut there and its chunks encoded apart with the same ids.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_DOUBLED = re.compile(f"[{_SPACE}][ \\n]")
_CHUNK = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

BLOCK_CHARS = 2_000_000
REMEMBERED = 1_000_000  # chunks, about 200 bytes each


def _pieces(text: str) -> tuple[str, list[str]]:
    """The first chunk, and the others without their leading blank.

    A chunk that starts with a line feed keeps it; any other lost one blank, or starts with NUL
    in texts whose characters need the slower, general cut.
    """
    if "\0" in text or _DOUBLED.search(text):
        return "", ["\0" + c for c in _CHUNK.findall(text)]
    first, *rest = text.replace("\n", " \n").split(" ")
    return first, rest


def _chunk(piece: str) -> str:
    return piece[1:] if piece[:1] == "\0" else piece if piece[:1] == "\n" else " " + piece


class ChunkEncoder:
    """Encodes texts with ``encode(chunks)``, which gives the ids of a block's unseen chunks as bytes.

    What it remembers is bounded; beyond that, further chunks are forgotten after their block.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]):
        self._encode = encode
        self._known: dict[str, bytes] = {}

    def _block(self, texts: list[str]) -> Iterator[bytes]:
        known = self._known.get
        cut, new = [], set()
        for text in texts:
            first, rest = _pieces(text)
            pieces = ["\0" + first, *rest] if first else rest
            ids = list(map(known, pieces))
            if None in ids:
                new.update([p for p, x in zip(pieces, ids) if x is None])
                cut.append((pieces, ids))
            else:
                cut.append((None, ids))
        found = dict(zip(new, self._encode([_chunk(p) for p in new])))
        if len(self._known) < REMEMBERED:
            self._known.update(found)
        for pieces, ids in cut:
            yield b"".join(ids if pieces is None else [found[p] if x is None else x for p, x in zip(pieces, ids)])

    def blocks(self, texts: Iterable[str | None]) -> Iterator[list[bytes]]:
        """The little-endian ids of each text, a block of texts at a time; a null text has none."""
        block: list[str] = []
        size = 0
        for text in texts:
            block.append(text or "")
            size += len(block[-1])
            if size >= BLOCK_CHARS:
                yield list(self._block(block))
                block, size = [], 0
        if block:
            yield list(self._block(block))

    def __call__(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The little-endian ids of each text; a null text has none."""
        return chain.from_iterable(self.blocks(texts))
