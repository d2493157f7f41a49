"""Byte-level BPE by merge replay, and decoding.

The distinct words of a block of texts are laid out as one sequence of bytes.  An index lists, for
every pair of neighbours that forms a token, the places where it stands.  Merges are applied in
rank order at all their places; each touches only the two neighbours of the merged pair.
"""

from __future__ import annotations

import base64
import gc
import hashlib
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, filterfalse, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from carryover.llm.chunks import ChunkEncoder

# How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GAP = (1 << 20) - 1  # above every id
REMEMBERED_WORDS = 600_000  # about 200 bytes each


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Tokens and ranks from lines of base64 token, blank, rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class _Pairs(dict):
    """The token that two neighbours form, by both ids in one key; looked up once per pair."""

    def __init__(self, ranks: dict[bytes, int], tokens: list[bytes]):
        self._ranks, self._tokens = ranks, tokens

    def __missing__(self, pair: int) -> int:
        a, b = pair >> 20, pair & GAP
        self[pair] = rank = GAP if GAP in (a, b) else self._ranks.get(self._tokens[a] + self._tokens[b], GAP)
        return rank


class MergeReplay:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._pairs = _Pairs(ranks, self.tokens)
        self._bytes = [ranks[bytes([b])] for b in range(256)]

    def encode(self, words: list[bytes]) -> Iterator[list[int]]:
        """The ids of every word.

        Places of one merge are taken from left to right.  When a merge makes a pair of lower rank,
        that pair goes first, so each word is merged in the order it would be merged alone.
        """
        pairs, ranks, single = self._pairs, self.ranks, self._bytes
        ids = [GAP]  # GAP stands between words and where a merge has swallowed a token
        starts = []
        for word in words:
            starts.append(len(ids))
            if word in ranks:
                ids.append(ranks[word])
            else:
                ids.extend([single[b] for b in word])
            ids.append(GAP)
        after, before = array("q", range(1, len(ids) + 1)), array("q", range(-1, len(ids) - 1))
        index: dict[int, list[int]] = {}
        for i, rank in enumerate([pairs[a << 20 | b] for a, b in pairwise(ids)]):
            if rank != GAP:
                if rank in index:
                    index[rank].append(i)
                else:
                    index[rank] = [i]
        queue = list(index)
        heapify(queue)
        while queue:
            rank = heappop(queue)
            places = index.pop(rank, None)
            if places is None:
                continue
            places.sort(reverse=True)
            while places:
                i = places.pop()
                j = after[i]
                if pairs[ids[i] << 20 | ids[j]] != rank:
                    continue  # a neighbour has changed since
                ids[i], ids[j] = rank, GAP
                h, k = before[i], after[j]
                after[i], before[k] = k, i
                left, right = pairs[ids[h] << 20 | rank], pairs[rank << 20 | ids[k]]
                for place, new in ((h, left), (i, right)):
                    if new == GAP:
                        continue
                    if new == rank:
                        places.append(place)
                        places.sort(reverse=True)
                    elif new in index:
                        index[new].append(place)
                    else:
                        index[new] = [place]
                        heappush(queue, new)
                if (left < rank or right < rank) and places:
                    index[rank] = places
                    heappush(queue, rank)
                    break
        return ([x for x in ids[s:e] if x != GAP] for s, e in pairwise([*starts, len(ids)]))

    def decode(self, ids: Sequence[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class _Words:
    """Splits chunks of text into words and remembers the ids of words seen before."""

    def __init__(self, replay: MergeReplay):
        self._replay = replay
        self._split = regex.compile(SPLIT)
        self._words: dict[str, bytes] = {}

    def encode(self, chunks: list[str]) -> Iterator[bytes]:
        cut = list(map(self._split.findall, chunks))
        new = list(set(filterfalse(self._words.__contains__, chain.from_iterable(cut))))
        known = dict(zip(new, (array("I", ids).tobytes() for ids in self._replay.encode([w.encode() for w in new]))))
        if len(self._words) < REMEMBERED_WORDS:
            self._words.update(known)
            known = self._words
        else:
            known = {w: self._words[w] if w in self._words else known[w] for words in cut for w in words}
        for words in cut:
            yield b"".join(map(known.__getitem__, words))


class BpeCodec:
    """Encodes texts to ids and decodes them.

    No part of it refers back to the whole, so its memory is free as soon as the last user lets go.
    """

    def __init__(self, content: bytes):
        self.replay = MergeReplay(read_ranks(content))
        self.encode = ChunkEncoder(_Words(self.replay).encode)
        self.decimals = [str(i).encode() for i in range(len(self.replay.tokens))]

    def decode(self, ids: Sequence[int]) -> bytes:
        return self.replay.decode(ids)


@lru_cache(2)
def codec(content: bytes) -> BpeCodec:
    """One codec per worker process, so its memory serves all the tasks that run there."""
    return BpeCodec(content)


def _map_ids(docs: DataFrame, ranks_path: str, text: str, schema: str, of, remember: bool) -> DataFrame:
    """``doc_id`` and the columns ``of(codec, ids as bytes)`` gives for every row of ``docs``.

    Rows leave a task a block of texts at a time.  With ``remember``, the next task of a worker process
    starts with the words of the last one.  That is faster, but idle processes hold up to 300 MB each.
    """
    rows = docs.select("doc_id", text)
    with open(ranks_path, "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary: a few MB
    full = f"doc_id {rows.schema[0].dataType.simpleString()}, {schema}"
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = codec(content.value) if remember else BpeCodec(content.value)
        for batch in filter(len, batches):
            row = 0
            for block in known.encode.blocks(t.as_py() for t in batch.column(1)):
                columns = zip(*[of(known, ids) for ids in block])
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0).slice(row, len(block)), **dict(zip(names, columns))})
                row += len(block)
        if not remember:
            del known
            gc.collect()
            pa.system_memory_pool().release_unused()  # freed memory goes back to the machine

    return rows.mapInArrow(run, full)


def encoded(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """(doc_id, ids array<int>): the token ids of every whole text; none for a null text.

    Other steps follow in the same worker processes, so each task frees the words it has learned.
    """
    return _map_ids(docs, ranks_path, text, "ids array<int>", lambda _, ids: (np.frombuffer(ids, "<u4").astype("i4"),), remember=False)


def _digest(known: BpeCodec, ids: bytes) -> tuple[int, str, str]:
    numbers = np.frombuffer(ids, "<u4").tolist()
    return (len(numbers), hashlib.sha256(b" ".join(map(known.decimals.__getitem__, numbers))).hexdigest(),
            hashlib.sha256(known.decode(numbers)).hexdigest())


def digests(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every whole text after encoding and decoding.

    Texts are encoded where they are read, without a shuffle, and ids leave no task.
    """
    return _map_ids(docs, ranks_path, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", _digest, remember=True)
