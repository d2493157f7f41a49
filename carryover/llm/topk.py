"""Exact top-k search by inner product, pruned block by block.

Vectors are packed into blocks with the largest and smallest value per dimension; these bound a
query's best score in the block.  Each query first meets its most promising block.  Its k-th score
there is a floor: only blocks whose bound reaches it are opened afterwards.  The same bounds, kept
for every range of rows, prune inside a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carryover.llm.common import stored

RANGE_ROWS = 256
PAGE_BLOCKS = 512  # bounds of so many blocks are looked at together
CELL_CHUNKS = 64  # by so many chunks of queries in one task
CHUNK = "dims int, home long, ids binary, matrix binary, floors binary"


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, v): components as floor(scale * x); rows with a null id, vector or component, or a
    component that is not finite, are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False)))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v")))


def _matrix(value: bytes, rows: int, dims: int) -> np.ndarray:
    """Rows of doubles; vectors without components get one that is 0."""
    return np.frombuffer(value, "<f8").reshape(rows, dims) if dims else np.zeros((rows, 1))


def _packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Up to ``rows`` vectors of one length and home per row, as one matrix; rows come sorted by home."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: dict[int, tuple[list, list]] = {}
        at = None

        def out(dims: int) -> pa.RecordBatch:
            ids, parts = open_.pop(dims)
            matrix = b"".join(parts)
            all_ = _matrix(matrix, len(ids), dims)
            return pa.RecordBatch.from_pydict(
                {"dims": pa.array([dims], pa.int32()), "home": pa.array([at], pa.int64()), "ids": [np.array(ids, "<i8").tobytes()],
                 "matrix": [matrix], "high": [all_.max(0).tobytes()], "low": [all_.min(0).tobytes()]})

        for batch in batches:
            column = batch.column(1)
            ends, flat = column.offsets.to_numpy(), column.values.to_numpy()
            for i, (key, home) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())):
                if home != at:
                    for dims in list(open_):
                        yield out(dims)
                    at = home
                v = flat[ends[i]:ends[i + 1]]
                ids, parts = open_.setdefault(len(v), ([], []))
                ids.append(key)
                parts.append(v.astype("<f8").tobytes())
                if len(ids) == rows:
                    yield out(len(v))
        for dims in list(open_):
            yield out(dims)

    return vectors.select("vec_id", "v", "home").mapInArrow(pack, "dims int, home long, ids binary, matrix binary, high binary, low binary")


def top_in_block(queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, block: np.ndarray, ids: np.ndarray, k: int):
    """(query index, ids, scores) of each query's k best rows of the block that reach its floor, ties to smaller ids."""
    starts = np.arange(0, len(block), RANGE_ROWS)
    bounds = _bounds(queries, np.maximum.reduceat(block, starts), np.minimum.reduceat(block, starts))
    order = np.argsort(-bounds, axis=1, kind="stable")
    for q, (query, floor) in enumerate(zip(queries, floors)):
        best_ids, best = np.empty(0, ids.dtype), np.empty(0)
        for r in order[q]:
            if bounds[q, r] < floor:
                break
            s = starts[r]
            near = ids[s:s + RANGE_ROWS]
            scores = block[s:s + RANGE_ROWS] @ query
            keep = (near != query_ids[q]) & (scores >= floor)
            best_ids, best = np.concatenate([best_ids, near[keep]]), np.concatenate([best, scores[keep]])
            first = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[first], best[first]
            if len(best) == k:
                floor = best[-1]
        yield q, best_ids, best


def _bounds(queries: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """No row between ``low`` and ``high`` has a higher inner product with the query."""
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T


def _bounded(chunks: DataFrame, blocks: DataFrame, look: Callable[..., Iterator[dict]], schema: str) -> DataFrame:
    """``look(chunk, matrix, floors, block ids, bounds)`` for every chunk of queries and page of block bounds.

    Pages and chunks meet in cells of bounded size, so no task gets all chunks or all bounds.
    """
    pages = blocks.count() // PAGE_BLOCKS + 1
    cells = chunks.count() // CELL_CHUNKS + 1
    page = (blocks.groupBy("dims", F.pmod(F.xxhash64("block"), F.lit(pages)).alias("page"))
            .agg(F.collect_list(F.struct("block", "high", "low")).alias("bounds"))
            .withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(cells - 1)))))
    asked = (chunks.withColumn("cell", F.pmod(F.xxhash64("ids"), F.lit(cells)).cast("int"))
             .withColumn("page", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(pages - 1).cast("long")))))
    met = asked.join(page, ["dims", "page", "cell"]).select("dims", "home", "ids", "matrix", "floors", "bounds.block", "bounds.high", "bounds.low")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = {name: batch.column(i)[row].as_py() for i, name in enumerate(batch.schema.names)}
                dims, names = chunk["dims"], np.array(chunk["block"], "i8")
                queries = _matrix(chunk["matrix"], len(chunk["ids"]) // 8, dims)
                high, low = (_matrix(b"".join(chunk[side]), len(names), dims) if dims else np.zeros((len(names), 1)) for side in ("high", "low"))
                yield from look(chunk, queries, np.frombuffer(chunk["floors"], "<f8"), names, _bounds(queries, high, low))

    return met.mapInArrow(run, schema)


def _homes(chunks: DataFrame, blocks: DataFrame) -> DataFrame:
    """(vec_id, home): the block with each query's highest bound."""
    def best(chunk, queries, floors, names, bounds):
        top = bounds.argmax(1)
        yield pa.RecordBatch.from_pydict({"vec_id": np.frombuffer(chunk["ids"], "<i8"), "block": names[top], "bound": bounds.max(1)})

    found = _bounded(chunks, blocks, best, "vec_id long, block long, bound double")
    return found.groupBy("vec_id").agg(F.max_by("block", F.struct("bound", "block")).alias("home"))


def open_blocks(chunks: DataFrame, blocks: DataFrame) -> DataFrame:
    """Chunks of the queries that a further block may still answer, one row per such ``block``."""
    def reached(chunk, queries, floors, names, bounds):
        for b in np.flatnonzero((bounds >= floors[:, None]).any(0) & (names != chunk["home"])):
            asks = bounds[:, b] >= floors
            yield pa.RecordBatch.from_pydict(
                {"dims": pa.array([chunk["dims"]], pa.int32()), "home": pa.array([names[b]], pa.int64()),
                 "ids": [np.frombuffer(chunk["ids"], "<i8")[asks].tobytes()],
                 "matrix": [queries[asks].tobytes() if chunk["dims"] else b""], "floors": [floors[asks].tobytes()]})

    return _bounded(chunks, blocks, reached, CHUNK)


def _scored(chunks: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """Every chunk with its queries' new floors and what it ``found`` in the block that is its home."""
    met = chunks.join(blocks.select(F.col("block").alias("home"), F.col("ids").alias("block_ids"), F.col("matrix").alias("rows")), "home")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                dims, home, query_ids, asked, floors, ids, rows = (c[row].as_py() for c in batch.columns)
                queries, names = np.frombuffer(query_ids, "<i8"), np.frombuffer(ids, "<i8")
                floor = np.frombuffer(floors, "<f8").copy()
                found = list(top_in_block(_matrix(asked, len(queries), dims), queries, floor, _matrix(rows, len(names), dims), names, k))
                for q, _, best in found:
                    if len(best) == k:
                        floor[q] = best[-1]
                answers = pa.StructArray.from_arrays(
                    [pa.array(np.repeat(queries, [len(f[1]) for f in found])), pa.array(np.concatenate([f[1] for f in found])),
                     pa.array(np.concatenate([f[2] for f in found]).astype("i8"))], ["query_id", "vec_id", "score"])
                yield pa.RecordBatch.from_pydict(
                    {"dims": pa.array([dims], pa.int32()), "home": pa.array([home], pa.int64()), "ids": [query_ids], "matrix": [asked],
                     "floors": [floor.tobytes()], "found": pa.ListArray.from_arrays(pa.array([0, len(answers)], pa.int32()), answers)})

    return (met.select("dims", "home", "ids", "matrix", "floors", "block_ids", "rows")
            .mapInArrow(score, f"{CHUNK}, found array<struct<query_id: long, vec_id: long, score: long>>"))


def first_answers(queries: DataFrame, blocks: DataFrame, k: int, query_rows: int) -> DataFrame:
    """Chunks of queries with what they ``found`` in their most promising block, and their floors."""
    def chunks(asked: DataFrame) -> DataFrame:
        none = F.unhex(F.lit("000000000000F0FF"))  # minus infinity
        size = (F.octet_length("ids") / 8).cast("int")
        return _packed(asked, query_rows).withColumn("floors", F.unhex(F.repeat(F.hex(none), size))).drop("high", "low")

    asked = stored(queries.groupBy("vec_id").agg(F.min("v").alias("v")), "queries")
    homes = _homes(stored(chunks(asked.withColumn("home", F.lit(-1).cast("long"))), "query-chunks"), blocks)
    # Queries of one block stay together in chunks, and a block that is home to very many is dealt to several tasks.
    near = asked.join(homes, "vec_id").repartitionByRange("home", "vec_id").sortWithinPartitions("home", "vec_id")
    return stored(_scored(stored(chunks(near), "query-chunks"), blocks, k), "first-answers")


def packed_blocks(vectors: DataFrame, block_rows: int) -> DataFrame:
    """The vectors in blocks of up to ``block_rows``, numbered, each with its bounds."""
    packed = _packed(vectors.withColumn("home", F.lit(-1).cast("long")), block_rows).drop("home")
    return stored(packed.withColumn("block", F.monotonically_increasing_id()), "vector-blocks")


def search(queries: DataFrame, vectors: DataFrame, k: int = 5, block_rows: int = 8192, query_rows: int = 256) -> DataFrame:
    """The k highest inner products of every query: (query_id, rank, vec_id, score).

    Both inputs hold (vec_id, v) as :func:`quantised` makes them.  A query is not its own answer;
    only vectors of the query's length take part.  Scores are exact below 2^53.  Repeated query
    ids count once, with the smallest vector.  A chunk of queries and a block are the largest
    things a task holds, whatever the tables' size.
    """
    blocks = packed_blocks(vectors, block_rows)
    first = first_answers(queries, blocks, k, query_rows)
    further = _scored(open_blocks(first.drop("found"), blocks), blocks, k)
    found = first.select(F.inline("found")).union(further.select(F.inline("found")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
