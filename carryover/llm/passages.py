"""Removes passages that stand elsewhere too: every word inside a run of words that occurs twice.

Runs that are equal share their least eight-word gram, so texts are cut into segments around such grams, and only
segments with one gram need to be compared.  Grams seen once are left out at the start, and equal segments
are kept once.  The segments are dealt into shards by gram; each shard builds an FM-index of its own and
streams its segments through it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carryover.llm.common import stored
from carryover.llm.common import words as words_of
from carryover.llm.fm_index import FMIndex, repeated_runs
from carryover.llm.key_filter import key_filter, maybe_in, split_rows
from carryover.llm.perfect_hash import mixed
from carryover.llm.word_hashes import WordHasher, Words

GRAM = 8
WORD_BYTES = 6  # of a word's hash
MOST_STARTS = 90  # runs that start in one segment
SHARD_WORDS = 600_000
CROWDED = 5_000  # different segments with one gram; beyond that, their runs are compared by hash
HELD = 300_000
_hasher = WordHasher([32, *range(9, 14)], lower=False)


@dataclass
class Segments:
    """Where runs of one least gram start: first run, number of runs, gram, and whether the gram recurs there."""

    first: np.ndarray
    runs: np.ndarray
    gram: np.ndarray
    recurs: np.ndarray


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` successive values."""
    have = 1
    while have * 2 <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[:len(values) - width + have], values[width - have:]) if width > have else values


def _segments(words: Words, length: int) -> Segments:
    """The segments of all runs of ``length`` words that lie within one text."""
    h, grams = words.hashes, length - GRAM + 1
    if len(h) < length:
        return Segments(*[np.zeros(0, np.int64)] * 2, np.zeros(0, np.uint64), np.zeros(0, bool))
    at = np.arange(len(h) - GRAM + 1)
    gram = _hasher.runs(h, at, at + GRAM) & ~np.uint64(63)
    place = (at & 63).astype(np.uint64)
    left, right = _least(gram | place, grams), _least(gram | (np.uint64(63) - place), grams)
    gram, twice = left >> np.uint64(6), (left & np.uint64(63)) + (right & np.uint64(63)) != 63
    whole = words.text[length - 1:] == words.text[:len(h) - length + 1]
    opens = whole.copy()
    opens[1:] &= ~whole[:-1] | (gram[1:] != gram[:-1])
    closes = whole.copy()
    closes[:-1] &= ~whole[1:] | (gram[1:] != gram[:-1])
    first, runs = np.flatnonzero(opens), np.flatnonzero(closes) - np.flatnonzero(opens) + 1
    seen = np.concatenate([[0], np.cumsum(twice)])
    recurs = (seen[first + runs] > seen[first]) | (runs > grams)
    parts = -(-runs // MOST_STARTS)  # a repetitive text may keep its least gram for long
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    origin = np.repeat(np.arange(len(first)), parts)
    start = first[origin] + part * MOST_STARTS
    return Segments(start, np.minimum(MOST_STARTS, first[origin] + runs[origin] - start), gram[first][origin], recurs[origin])


def _count_grams(length: int) -> Callable:
    """How many segments have each gram; one where it recurs counts twice."""
    def summed(keys: list[np.ndarray], weights: list[np.ndarray]) -> pa.RecordBatch:
        key, at = np.unique(np.concatenate(keys), return_inverse=True)
        return pa.RecordBatch.from_pydict({"key": key.view("i8"), "n": np.bincount(at, np.concatenate(weights)).astype("i8")})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, weights, n = [], [], 0
        for batch in batches:
            for _, _, words in _hasher.blocks(batch.column("text")):
                found = _segments(words, length)
                keys.append(found.gram)
                weights.append(1 + found.recurs)
                n += len(found.gram)
                if n >= HELD:
                    yield summed(keys, weights)
                    keys, weights, n = [], [], 0
        if n:
            yield summed(keys, weights)
    return run


PLACES = "a long, b long, start long, runs long, gram long, segment long, recurs boolean, words binary"


def _shared_segments(length: int, shared) -> Callable:
    """Every segment whose gram may be shared; its words only where a block has it first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, words in _hasher.blocks(batch.column("text")):
                found = _segments(words, length)
                kept = np.flatnonzero(maybe_in(shared.value, found.gram))
                first, text = found.first[kept], words.text[found.first[kept]]
                end = first + found.runs[kept] + length - 1
                segment = _hasher.runs(words.hashes, first, end)
                size = np.zeros(len(kept), np.int64)
                fresh = np.unique(segment, return_index=True)[1]
                size[fresh] = (end - first)[fresh]
                before = np.cumsum(size) - size
                at = np.arange(size.sum()) + np.repeat(first - before, size)
                data = words.hashes.view("u1").reshape(-1, 8)[at, :WORD_BYTES].copy()
                offsets = np.append(before, size.sum()).astype("i4") * WORD_BYTES
                yield pa.RecordBatch.from_pydict({
                    "a": batch.column("a")[a:b].take(text), "b": batch.column("b")[a:b].take(text),
                    "start": first - np.searchsorted(words.text, text), "runs": found.runs[kept], "gram": found.gram[kept].view("i8"),
                    "segment": segment.view("i8"), "recurs": found.recurs[kept],
                    "words": pa.Array.from_buffers(pa.binary(), len(kept), [None, pa.py_buffer(offsets), pa.py_buffer(data)])})
    return run


def _joined(words: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all segments, each followed by a 0; where they begin and end."""
    words = words.combine_chunks() if isinstance(words, pa.ChunkedArray) else words
    sizes = np.array([len(w) for w in words.to_pylist()], np.int64) // WORD_BYTES
    data = np.frombuffer(b"".join(words.to_pylist()), np.uint8).reshape(-1, WORD_BYTES)
    end = np.cumsum(sizes + 1) - 1
    out = np.zeros((int(sizes.sum()) + len(sizes), 8), np.uint8)
    inside = np.ones(len(out), bool)
    inside[end] = False
    out[inside, :WORD_BYTES] = data
    return out.view(np.uint64).ravel(), end - sizes, end


RUNS = "gram long, segment long, first long, last long"


def _search(length: int) -> Callable:
    """Stream a shard's segments through the FM-index of all of them."""
    def run(shard: pa.Table) -> pa.Table:
        hashes, begin, end = _joined(shard.column("words"))
        text = np.unique(np.append(hashes, np.uint64(0)), return_inverse=True)[1][:-1]
        asked = np.flatnonzero(shard.column("copies").to_numpy() == 1)
        index = FMIndex(text, MOST_STARTS + length)
        which, first, last = repeated_runs(index, text, begin[asked], end[asked], length)
        rows = asked[which]
        return pa.table({"gram": shard.column("gram").take(rows), "segment": shard.column("segment").take(rows),
                         "first": first - begin[rows], "last": last - begin[rows]})
    return run


def _run_hashes(length: int) -> Callable:
    """The hash of every run of each segment."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, begin, end = _joined(batch.column("words"))
            runs = end - begin - length + 1
            row = np.repeat(np.arange(len(runs)), runs)
            at = np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs)
            found = _hasher.runs(mixed(hashes, 12), begin[row] + at, begin[row] + at + length)
            yield pa.RecordBatch.from_pydict({"gram": batch.column("gram").take(row), "segment": batch.column("segment").take(row),
                                              "first": at, "last": at + length, "run": found.view("i8")})
    return run


def repeated_passages(texts: DataFrame, length: int) -> DataFrame:
    """(a, b, first, last): runs of words, from ``first`` up to ``last``, that are covered by repeated runs of
    ``length`` words.  ``texts`` has the columns a and b, which name a row together, and text."""
    spark = texts.sparkSession
    grams = texts.select("text").mapInArrow(_count_grams(length), "key long, n long")
    shared = spark.sparkContext.broadcast(key_filter(grams.groupBy("key").agg(F.sum("n").alias("n")).where("n > 1")))
    places = stored(texts.mapInArrow(_shared_segments(length, shared), PLACES), "segments")
    different = stored(places.groupBy("gram", "segment").agg(
        F.max("words").alias("words"), F.count(F.lit(1)).alias("copies"), F.max("recurs").alias("recurs"), F.max("runs").alias("runs")), "different-segments")
    kinds = different.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds"), F.max("recurs").alias("again")).where("kinds > 1 OR again")
    compared = stored(different.join(kinds, "gram").select("gram", "segment", "words", "copies", "kinds"), "compared")

    few = compared.where(F.col("kinds") <= CROWDED)
    shards = (few.agg(F.sum(F.length("words"))).first()[0] or 0) // (SHARD_WORDS * WORD_BYTES) + 1
    searched = few.groupBy(F.pmod(F.xxhash64("gram"), F.lit(shards)).alias("shard")).applyInArrow(_search(length), RUNS)
    runs = compared.where(F.col("kinds") > CROWDED).mapInArrow(_run_hashes(length), f"{RUNS}, run long")
    again = runs.groupBy("run").count().where("count > 1").select("run")
    crowded = runs.join(again, "run", "left_semi").drop("run")
    copied = different.where("copies > 1").select("gram", "segment", F.lit(0).cast("long").alias("first"), (F.col("runs") + length - 1).alias("last"))
    marks = stored(searched.unionAll(crowded).unionAll(copied), "repeated-runs")
    return places.drop("words", "runs", "recurs").join(marks, ["gram", "segment"]).select(
        "a", "b", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the words that ``_cuts`` covers from each text, with the white space after them."""
    for batch in batches:
        texts, n_words, n_removed = batch.column("text").to_pylist(), np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
        cuts = batch.column("_cuts").to_pylist()
        for a, b, words in _hasher.blocks(batch.column("text")):
            n_words[a:b] = np.bincount(words.text, minlength=b - a)
            before = np.cumsum(n_words[a:b]) - n_words[a:b]
            for row in range(a, b):
                if cuts[row]:
                    n = n_words[row]
                    change = np.zeros(n + 1, np.int64)
                    for cut in cuts[row]:
                        change[cut["first"]] += 1
                        change[cut["last"]] -= 1
                    gone = np.cumsum(change[:-1]) > 0
                    n_removed[row] = gone.sum()
                    data = texts[row].encode()
                    begins = words.first[before[row - a]:before[row - a] + n] - words.starts[row - a]
                    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
                    begins = [*begins.tolist(), len(data)]
                    kept, at = [], 0
                    for first, last in zip(edges[::2].tolist(), edges[1::2].tolist()):
                        kept.append(data[at:begins[first]])
                        at = begins[last]
                    texts[row] = b"".join([*kept, data[at:]]).decode()
        columns = {name: batch.column(name) for name in batch.schema.names if name not in ("_cuts", "n_words", "n_removed")}
        yield pa.RecordBatch.from_pydict(columns | {"text": pa.array(texts, "string"), "n_words": n_words, "n_removed": n_removed})


def without_repeated_passages(docs: DataFrame, length: int = 35, key: str = "doc_id") -> DataFrame:
    """``docs`` without the words that repeated runs of ``length`` words cover, plus ``n_words`` and ``n_removed``.

    A run is repeated if the same words stand anywhere else, in the same document too; all its places are
    cut, the first one included.  Words are runs without white space, compared as they stand.  Runs are judged
    on the documents as given, not on what is left.  A null text stays null with 0 words.  All rows stay,
    repeated ones too, and count as copies of each other; ``key`` may be null or repeated.  Columns named
    n_words or n_removed are replaced.  Only texts with a repeated run are shuffled.
    """
    rows = docs.drop("n_words", "n_removed").withColumn("_a", F.xxhash64(key, "text")).withColumn("_b", F.xxhash64("text", key))
    found = repeated_passages(rows.select(F.col("_a").alias("a"), F.col("_b").alias("b"), "text"), length)
    cuts = stored(found.groupBy(F.col("a").alias("_a"), F.col("b").alias("_b")).agg(F.collect_set(F.struct("first", "last")).alias("_cuts")), "cuts")
    touched, others = split_rows(rows, "_a", cuts.select(F.col("_a").alias("key")))
    touched = touched.join(cuts.hint("merge"), ["_a", "_b"], "left")  # the cuts grow with the documents: never broadcast
    schema = T.StructType([f for f in rows.schema if f.name not in ("_a", "_b")]).add("n_words", "long").add("n_removed", "long")
    counts = F.size(words_of(F.col("text"))).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")
    return touched.drop("_a", "_b").mapInArrow(_cut, schema).unionByName(others.drop("_a", "_b").select("*", *counts))
