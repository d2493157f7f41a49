"""Exact Jaccard join on word shingles by set relations.

The hash order of shingles is cut into as many position ranges as two similar sets can differ in,
and a few more, so similar sets agree on a whole range.  Index lists are keyed by size class,
position range and the range's content: all blocks of other sizes or positions are skipped.

Inside a list every set is first compared with the list's first set.  Those answers settle most of
the rest: sets linked to it are connected and need no comparison with each other.  Only sets that
stay apart are looked at again, through an index of their rarest shingles with positions.  Equal
sets are one set throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carryover.llm.common import components, stored
from carryover.llm.key_filter import split_rows
from carryover.llm.perfect_hash import mixed
from carryover.llm.shingles import shingle_sets

MEMBERS = 500  # sets that one copy of a list's first set is compared with


@dataclass(frozen=True)
class Likeness:
    """Shingles of ``words`` words; sets link when 100 * common >= percent * union."""

    words: int = 5
    percent: int = 80

    def next_class(self, size: int) -> int:
        """Where the size class after the one that starts at ``size`` starts, so that linked sets
        lie in one class or in neighbours."""
        return max(size + 1, (size - 1) * 100 // self.percent + 1)


@lru_cache(16)
def _classes(like: Likeness, most: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Starts of the size classes up to ``most``; per class, its ranges and how many of them two
    linked sets share at least."""
    starts = [1]
    while starts[-1] <= most:
        starts.append(like.next_class(starts[-1]))
    plans = []
    for end in starts[1:]:
        differ = (end - 1) * (100 - like.percent) // like.percent
        shared = 2 + differ // 10 if differ else 1
        plans.append((differ + shared, shared))
    return np.array(starts), plans


def levels(hashes: np.ndarray, like: Likeness) -> Iterator[tuple[np.ndarray, int]]:
    """The lists a set belongs to, for the size class below its own and its own: one per position
    range with content.  With them, how many of these lists a linked set of that class shares at
    least.  A set with so many empty ranges that it might share only those joins one list more.
    """
    if not len(hashes):
        return
    starts, plans = _classes(like, 1 << int(len(hashes)).bit_length())
    own = int(np.searchsorted(starts, len(hashes), "right")) - 1
    for level in range(max(0, own - 1), own + 1):
        ranges, shared = plans[level]
        place = (hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        lists = mixed(np.add.reduceat(hashes, first) ^ mixed(place[first] + np.uint64(level << 40), 8), 9)
        needed = shared - (ranges - len(first))
        if needed < 1:
            lists = np.append(lists, mixed(np.array([level], np.uint64), 10))
        yield lists, max(1, needed)


def signatures(hashes: np.ndarray, like: Likeness) -> np.ndarray:
    """All lists a set belongs to."""
    return np.concatenate([np.zeros(0, np.uint64), *[lists for lists, _ in levels(hashes, like)]])


def _digest(hashes: np.ndarray) -> tuple[int, int, int]:
    """Size and two sums of a set: equal for equal sets, and in practice only for them."""
    return len(hashes), *(int(h.sum(dtype=np.uint64).view(np.int64)) for h in (hashes, mixed(hashes, 11)))


def _per_text(docs: DataFrame, like: Likeness, schema: str, of) -> DataFrame:
    """``doc_id`` and the columns ``of(set)`` gives, per row of ``docs (doc_id, text)``."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                columns = zip(*map(of, shingle_sets(part.column(1), like.words)))
                yield pa.RecordBatch.from_pydict({"doc_id": part.column(0), **dict(zip(names, map(pa.array, columns)))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, {schema}")


def _lists(entries: DataFrame) -> DataFrame:
    """(list, first, doc_id) for every member but the first of the lists that have several.

    Rows stream through in order; only the current list's first member is held.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_first = None, None
        for batch in filter(len, batches):
            keys, ids = (batch.column(i).to_numpy() for i in (0, 1))
            new = np.concatenate([[keys[0] != last_key], keys[1:] != keys[:-1]])
            at = np.maximum.accumulate(np.where(new, np.arange(len(keys)), -1))
            first = np.where(at < 0, last_first if last_first is not None else 0, ids[at])
            last_key, last_first = keys[-1], first[-1]
            keep = ids != first
            yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (keys, first, ids)], ["list", "first", "doc_id"])

    ordered = entries.repartition("list").sortWithinPartitions("list", "doc_id")
    return ordered.mapInArrow(run, "list long, first long, doc_id long")


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The distance (shingles in one set only) of every pair (first, doc_id), with both sizes.

    One copy of a first set meets up to about ``MEMBERS`` others, so a popular one is shared out.
    """
    slices = pairs.groupBy("first").agg(F.ceil(F.count("*") / MEMBERS).cast("int").alias("slices"))
    slice_ = F.pmod(F.xxhash64("doc_id"), F.col("slices")).cast("int").alias("slice")
    members = pairs.join(slices, "first").select("first", slice_, F.lit(True).alias("member"), "doc_id")
    firsts = slices.select("first", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)), F.lit(False), F.col("first"))
    # Both in one join, so that the sets are shuffled once at most.
    meet = stored(members.union(firsts), "slices").hint("merge").join(sets, "doc_id").select("first", "slice", "member", "doc_id", "hashes")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_id, held = None, np.zeros(0, np.uint64)
        for batch in batches:
            rows = []
            first, member, ids = (batch.column(i).to_pylist() for i in (0, 2, 3))
            for i, hashes in enumerate(batch.column(4)):
                own = np.frombuffer(hashes.as_buffer(), "<u8")
                if not member[i]:
                    held_id, held = first[i], own.copy()
                elif held_id == first[i]:
                    common = len(np.intersect1d(held, own, assume_unique=True))
                    rows.append((first[i], ids[i], len(held), len(own), len(held) + len(own) - 2 * common))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5,
                                             ["first", "doc_id", "first_size", "size", "distance"])

    return (meet.repartition("first", "slice").sortWithinPartitions("first", "slice", "member")
            .mapInArrow(run, "first long, doc_id long, first_size long, size long, distance long"))


def _rare_pairs(sets: DataFrame, like: Likeness) -> DataFrame:
    """Pairs (first, doc_id) in different components that may link.

    ``sets`` has (doc_id, component, hashes, lists), the lists being those with several components.
    A set in too few of them has no partner there.  Linked sets have one of their rarest shingles in
    common, counted among these sets.  A pair's first common shingle stands so early in both that
    enough can follow; later positions are skipped.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for i, (hashes, lists) in enumerate(zip(batch.column(2), batch.column(3))):
                own = np.frombuffer(hashes.as_buffer(), "<u8")
                near = lists.values.to_numpy().view(np.uint64)
                if any(np.isin(x, near).sum() >= needed for x, needed in levels(own, like)):
                    yield pa.RecordBatch.from_arrays(
                        [*[pa.repeat(batch.column(c)[i], len(own)) for c in (0, 1)], pa.array(np.full(len(own), len(own))), pa.array(own.view("i8"))],
                        ["doc_id", "component", "size", "hash"])

    rows = stored(sets.select("doc_id", "component", "hashes", "lists")
                  .mapInArrow(run, "doc_id long, component long, size long, hash long"), "shingles")
    # Shingles of one component alone come first in the order; they need no rows of their own.
    common = (rows.groupBy("hash").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
              .where("low < high").select("hash", "n"))
    by_document = Window.partitionBy("doc_id")
    alone = F.col("size") - F.count("*").over(by_document)
    # What must be common is at least this share of the larger set.
    least = F.ceil(F.col("size") * like.percent / 100 - 1e-9)
    early = (rows.join(common, "hash").withColumn("at", alone + F.row_number().over(by_document.orderBy("n", "hash")) - 1)
             .where(F.col("at") <= F.col("size") - least))
    x, y = early.alias("x"), early.alias("y")
    follow = F.least(F.col("x.size") - F.col("x.at"), F.col("y.size") - F.col("y.at"))
    enough = (100 + like.percent) * follow >= like.percent * (F.col("x.size") + F.col("y.size"))
    return (x.join(y, (F.col("x.hash") == F.col("y.hash")) & (F.col("x.component") < F.col("y.component")) & enough)
            .select(F.col("x.doc_id").alias("first"), F.col("y.doc_id").alias("doc_id")).distinct())


def linked_documents(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """(doc_id, n_shingles, component_id): one row per row of ``docs (doc_id, text)``.

    The component is the smallest doc_id reachable by links.  Documents without words link with
    nothing.  Rows that share an id are one document, which links by its smallest set.  A row
    without an id has no component.
    """
    documents = stored(_per_text(docs, like, "n_shingles long, sum long, mix long", _digest), "documents")
    known = documents.where("doc_id is not null and n_shingles > 0")
    key = F.struct("n_shingles", "sum", "mix")
    of_id = known.groupBy("doc_id").agg(F.min(key).alias("set"))
    equal = of_id.groupBy("set").agg(F.min("doc_id").alias("same_as"))
    same = stored(of_id.join(equal, "set").where("doc_id <> same_as").select("doc_id", "same_as"), "equal-sets")
    named = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").withColumn("_key", F.xxhash64("doc_id"))
    # Only documents that may have an equal set are shuffled; ids grow with the input, so they are not broadcast.
    copied, single = split_rows(named, "_key", same.select(F.xxhash64("doc_id").alias("key")))
    only = single.unionAll(copied.join(same.select("doc_id").hint("merge"), "doc_id", "left_anti").select(*named.columns))

    entries = _per_text(only, like, "lists array<long>", lambda s: (signatures(s, like).view(np.int64),))
    lists = stored(_lists(entries.select(F.explode("lists").alias("list"), "doc_id")), "lists")
    pairs = stored(lists.select("first", "doc_id").distinct(), "pairs")
    # Documents that pass the filter by chance have a set that nobody asks for.
    involved = pairs.select("doc_id").union(pairs.select("first")).distinct()
    texts, _ = split_rows(named, "_key", involved.select(F.xxhash64("doc_id").alias("key")))
    sets = _per_text(texts, like, "n_shingles long, sum long, mix long, hashes binary", lambda s: (*_digest(s), s.tobytes()))
    if not known.groupBy("doc_id").count().where("count > 1").isEmpty():
        smallest = F.min(F.struct("n_shingles", "sum", "mix", "hashes"))
        sets = sets.where("n_shingles > 0").groupBy("doc_id").agg(smallest.alias("set")).select("doc_id", "set.hashes")
    sets = stored(sets.select("doc_id", "hashes"), "sets")

    near = F.lit(100 - like.percent) * (F.col("first_size") + F.col("size")) >= F.lit(100 + like.percent) * F.col("distance")
    compared = stored(_compare(pairs, sets), "compared")
    links = compared.where(near).select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    found = components(links)

    # What the first sets' answers leave open: members of one list that are in different components.
    member = (lists.select("list", "doc_id").join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    mixed_lists = member.groupBy("list").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_ = stored(member.join(mixed_lists.select("list"), "list", "left_semi").groupBy("doc_id", "component")
                   .agg(F.collect_set("list").alias("lists")), "open")
    rest = stored(_rare_pairs(open_.join(sets, "doc_id"), like).join(pairs, ["first", "doc_id"], "left_anti"), "rest")
    if not rest.isEmpty():
        more = _compare(rest, sets).where(near).select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
        found = components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))

    of_set = documents.join(same, "doc_id", "left").withColumn("id", F.coalesce("same_as", "doc_id"))
    return of_set.join(found, "id", "left").select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id"))


def keep_one(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, all columns kept.

    Documents without words or without an id stay.  Equal rows with one id stay once.
    """
    found = stored(linked_documents(docs, like), "components")
    copies = found.where("component_id <> doc_id").select("doc_id").distinct()
    repeated = found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    looked_at = stored(copies.withColumn("_copy", F.lit(True)).join(repeated.withColumn("_repeated", F.lit(True)), "doc_id", "full")
                       .withColumnRenamed("doc_id", "_id"), "copies")
    # Only documents that are copies or share an id are shuffled; their ids grow with the input, so they are not broadcast.
    touched, others = split_rows(docs.withColumn("_key", F.xxhash64("doc_id")), "_key", looked_at.select(F.xxhash64("_id").alias("key")))
    marked = touched.join(looked_at.hint("merge"), F.col("doc_id") == F.col("_id"), "left").where("_copy is null")
    once = marked.where("_repeated").select(*docs.columns).dropDuplicates()
    return (others.select(*docs.columns).unionAll(marked.where("_repeated is null").select(*docs.columns)).unionAll(once))
