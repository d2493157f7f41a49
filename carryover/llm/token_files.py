"""Token files: raw id payloads in document order, with constant-time access by document key.

A shard is two files.  ``.ids`` holds the token ids of its documents one after another,
little-endian, two bytes each where the vocabulary allows, else four.  ``.idx`` holds a minimal
perfect hash of the keys and, per record, where its ids start.  Keys are not stored, only
fingerprints.  Shards cover consecutive key ranges.
"""

from __future__ import annotations

import io
import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.llm import perfect_hash
from carryover.llm.chunks import ChunkEncoder
from carryover.llm.common import stored
from carryover.session import new_work_dir

END_ID = 2  # closes every document
RUN_CHUNKS = 1000
_NULL_KEY = 0x6E756C6C206B6579


@dataclass(frozen=True)
class Shard:
    path: str
    first_key: int | None
    start: int  # ids in all shards before
    n_ids: int
    width: int


class Tokens:
    """Encodes texts with the tokenizers library, the chunks of a block in long joined runs."""

    def __init__(self, content: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(content.decode())
        vocabulary = self._tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self._bytes = np.zeros(max(vocabulary.values()) + 1, "i8")  # one character of a token stands for one byte
        self._bytes[list(vocabulary.values())] = [len(t) for t in vocabulary]
        self.encode = ChunkEncoder(self._chunks)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.dtype) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _chunks(self, chunks: list[str]) -> Iterator[bytes]:
        """A chunk that begins with white space and ends without joins others and is cut out again."""
        joins = [c[:1] in (" ", "\n") and not c[-1].isspace() for c in chunks]
        runs = [list(r) for r in batched(compress(chunks, joins), RUN_CHUNKS)]
        joined = chain.from_iterable(map(self._cut, runs, self._ids(["".join(r) for r in runs])))
        alone = (ids.tobytes() for ids in self._ids([c for c, j in zip(chunks, joins) if not j]))
        return (next(joined if j else alone) for j in joins)

    def _cut(self, run: list[str], ids: np.ndarray) -> Iterator[bytes]:
        ends = np.cumsum([len(c.encode()) for c in run])
        after = np.searchsorted(np.cumsum(self._bytes[ids]), ends) + 1
        held, width = ids.tobytes(), ids.itemsize
        return (held[a * width:b * width] for a, b in pairwise([0, *after.tolist()]))


@lru_cache(2)
def tokens(content: bytes) -> Tokens:
    """One tokenizer per worker process, so its memory serves all the tasks that run there."""
    return Tokens(content)


def _hashed(keys: pa.Array) -> np.ndarray:
    """Keys as uint64 hashes; a null key has one of its own."""
    values = perfect_hash.mixed(keys.fill_null(0).to_numpy(zero_copy_only=False).astype("i8").view("u8"), 7)
    values[keys.is_null().to_numpy(zero_copy_only=False)] = _NULL_KEY
    return values


def write_token_files(docs: DataFrame, tokenizer_path: str, text: str = "text") -> list[Shard]:
    """Encode every whole text and write the shards under the shared work folder.

    ``docs`` has a long ``doc_id``, null ids first.  A null text has the end id alone.  Rows that
    share an id are records under one key.  Files carry a name of their own per attempt, and the
    returned list, one small entry per shard, names those of finished tasks only.
    """
    spark = docs.sparkSession
    root = new_work_dir(spark, "token-files")
    with open(tokenizer_path, "rb") as f:
        content = spark.sparkContext.broadcast(f.read())  # a vocabulary: a few MB

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokens(content.value)
        end = np.array([END_ID], known.dtype)
        fs, folder = pa.fs.FileSystem.from_uri(root)
        fs.create_dir(folder, recursive=True)
        name = uuid.uuid4().hex
        keys, sizes = [], []
        with fs.open_output_stream(f"{folder}/{name}.ids") as out:
            for batch in batches:
                keys.append(batch.column(0))
                for ids in known.encode(t.as_py() for t in batch.column(1)):
                    sizes.append(len(ids) // end.itemsize + 1)
                    out.write(ids + end.tobytes())
        if not sizes:
            return
        every = pa.chunked_array(keys).combine_chunks()
        hashed = _hashed(every)
        first = np.flatnonzero(np.concatenate([[True], hashed[1:] != hashed[:-1]]))
        index = perfect_hash.build(hashed[first])
        numbers = perfect_hash.find(index, hashed[first])
        record, count = np.zeros(len(first), "<i8"), np.zeros(len(first), "<i8")
        record[numbers], count[numbers] = first, np.diff([*first, len(hashed)])
        held = io.BytesIO()
        np.savez(held, **index, record=record, count=count, starts=np.cumsum([0, *sizes], dtype="<i8"))
        with fs.open_output_stream(f"{folder}/{name}.idx") as out:
            out.write(held.getvalue())
        yield pa.RecordBatch.from_pydict({"name": [name], "first_key": pa.array([every[0].as_py()], pa.int64()), "has_null": [every[0].as_py() is None],
                                          "n_ids": [int(sum(sizes))], "width": [end.itemsize]})

    ranged = docs.select(F.col("doc_id").cast("long"), text).repartitionByRange("doc_id").sortWithinPartitions("doc_id", text)
    written = stored(ranged.mapInArrow(write, "name string, first_key long, has_null boolean, n_ids long, width long"), "token-shards")
    shards, start = [], 0
    for r in written.orderBy(F.desc("has_null"), "first_key").collect():
        shards.append(Shard(f"{root}/{r['name']}", r["first_key"], start, r["n_ids"], r["width"]))
        start += r["n_ids"]
    return shards


class ShardReader:
    """Reads the records of a shard by key."""

    def __init__(self, shard: Shard):
        fs, path = pa.fs.FileSystem.from_uri(shard.path)
        with fs.open_input_stream(f"{path}.idx") as f:
            self._index = dict(np.load(io.BytesIO(f.read())))
        self._ids = fs.open_input_file(f"{path}.ids")
        self._shard = shard

    def records(self, keys: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
        """(position in ``keys``, start among all ids, ids) of each record under the keys."""
        numbers = perfect_hash.find(self._index, _hashed(keys))
        starts, width = self._index["starts"], self._shard.width
        for i in np.flatnonzero(numbers >= 0).tolist():
            first = int(self._index["record"][numbers[i]])
            for r in range(first, first + int(self._index["count"][numbers[i]])):
                a, b = int(starts[r]), int(starts[r + 1])
                self._ids.seek(a * width)
                yield i, self._shard.start + a, np.frombuffer(self._ids.read((b - a) * width), f"<u{width}")


def read_token_files(keys: DataFrame, shards: list[Shard]) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of the records under the keys in ``keys.doc_id``.

    ``start`` counts the ids of all records before; the checksum is over the ids as little-endian
    32-bit integers.  Unknown keys have no row.
    """
    firsts = np.array([-(1 << 63) if s.first_key is None else s.first_key for s in shards], "i8")

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.searchsorted(firsts, batch.column(0).fill_null(-(1 << 63)).to_numpy(zero_copy_only=False), "right") - 1
            at[batch.column(0).is_null().to_numpy(zero_copy_only=False)] = 0
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "shard": pa.array(np.maximum(at, 0), pa.int32())})

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, reader = -1, None
        for batch in batches:
            near = batch.column(1).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(near)) + 1).tolist(), len(near)]
            for s, e in zip(cuts, cuts[1:]):
                if s == e:
                    continue
                if near[s] != at:
                    at, reader = int(near[s]), ShardReader(shards[near[s]])
                wanted = batch.column(0).slice(s, e - s)
                found = [(i, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for i, start, ids in reader.records(wanted)]
                columns = list(zip(*found)) or [()] * 4
                yield pa.RecordBatch.from_arrays([wanted.take(pa.array(columns[0], pa.int64())), *[pa.array(c, pa.int64()) for c in columns[1:]]],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    if not shards:
        return keys.sparkSession.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long")
    routed = keys.select(F.col("doc_id").cast("long")).distinct().mapInArrow(route, "doc_id long, shard int")
    return (routed.repartition("shard").sortWithinPartitions("shard", "doc_id")
            .mapInArrow(look_up, "doc_id long, start long, n_tokens long, ids_crc32 long"))
