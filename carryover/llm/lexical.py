"""The best documents for many short texts, ranked by shared words: exact, with blocks that can be skipped.

A task indexes its documents a few thousand at a time.  Each word's list of documents is ordered by
similarity and cut into blocks of alike documents; a block's summary has the highest value of every word that
is asked for together with the list's word.  A query goes through the lists of its words, strongest first, and
skips a block only if its summary shows that no document in it can reach the best ones found so far.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carryover.llm.common import stored
from carryover.llm.word_hashes import WordHasher

ITEMS = 500  # queries answered in one pass over the documents
CELLS = 10_000_000  # documents times words of one index, 4 bytes each
BLOCK = 32
COMMON = 8  # words in more than one in so many documents share one list, of all documents
_PLANES = 16
_GAPS = [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
_hasher = WordHasher(_GAPS, lower=True)


def _query_words(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """All distinct word hashes, sorted, and the distinct words of each text as places in them."""
    owner, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for a, _, words in _hasher.blocks(texts):
        owner.append(words.text + a)
        hashes.append(words.hashes)
    known, place = np.unique(np.concatenate(hashes), return_inverse=True)
    pairs = np.unique(np.concatenate(owner) * np.int64(len(known) + 1) + place)
    return known, [pairs[a:b] % (len(known) + 1) for a, b in zip(*[np.searchsorted(pairs, (np.arange(len(texts)) + i) * (len(known) + 1)) for i in (0, 1)])]


def _vectors(known) -> Callable:
    """Per document: its id, how many words it has, and how often each word that a query asks for occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = known.value
        for batch in batches:
            for a, b, words in _hasher.blocks(batch.column("text")):
                place = np.minimum(np.searchsorted(asked, words.hashes), len(asked) - 1)
                found = asked[place] == words.hashes
                pair, times = np.unique(words.text[found] * np.int64(len(asked)) + place[found], return_counts=True)
                offsets = pa.array(np.searchsorted(pair, np.arange(b - a + 1) * len(asked)), "i4")
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id")[a:b], "n": np.bincount(words.text, minlength=b - a),
                    "words": pa.ListArray.from_arrays(offsets, pa.array(pair % len(asked), "i4")),
                    "times": pa.ListArray.from_arrays(offsets, pa.array(times, "i4"))})
    return run


@dataclass
class Blocks:
    """Documents of one list in order of similarity, ``BLOCK`` at a time, and the blocks' highest values of the
    words ``columns``."""

    docs: np.ndarray
    columns: np.ndarray
    highest: np.ndarray

    @classmethod
    def of(cls, docs: np.ndarray, values: np.ndarray, columns: np.ndarray) -> "Blocks":
        rows = values[docs] if len(columns) == values.shape[1] else values[np.ix_(docs, columns)]
        return cls(docs, columns, np.maximum.reduceat(rows, np.arange(0, len(docs), BLOCK), axis=0))

    def promising(self, query: np.ndarray, weights: np.ndarray, least: int) -> np.ndarray:
        """The documents of blocks whose summary reaches ``least``."""
        bound = self.highest[:, np.searchsorted(self.columns, query)].astype(np.int64) @ weights[query]
        return self.docs[np.repeat(bound >= least, BLOCK)[:len(self.docs)]]


class DocumentIndex:
    """The lists of some documents, for a known set of queries."""

    def __init__(self, values: np.ndarray, queries: list[np.ndarray], weights: np.ndarray):
        """``values``: one row per document, one column per word."""
        self._values, self._weights = values, weights
        self.skipped = 0
        planes = np.random.default_rng(1).standard_normal((values.shape[1], _PLANES), np.float32)
        sides = (values.astype(np.float32) * weights.astype(np.float32)) @ planes > 0
        order = np.argsort(sides @ (1 << np.arange(_PLANES)), kind="stable")
        self._highest = values.max(axis=0) * weights
        every = np.arange(values.shape[1])
        self._all = Blocks.of(order, values, every)
        holds = values[order] > 0
        self.common = holds.sum(axis=0) * COMMON > len(values)
        beside: dict[int, list[np.ndarray]] = {}
        for query in queries:
            for word in query[~self.common[query]]:
                beside.setdefault(int(word), []).append(query)
        self._lists = {}
        for word, asking in beside.items():
            docs = order[np.flatnonzero(holds[:, word])]
            if len(docs):
                self._lists[word] = Blocks.of(docs, values, np.unique(np.concatenate(asking)))

    def best(self, query: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores): all that can be among the ``k`` best and score ``least`` or more."""
        rare = query[~self.common[query]]
        rare = rare[np.argsort(-self._highest[rare], kind="stable")]
        lists = [self._lists[w] for w in rare.tolist() if w in self._lists] + [self._all]
        # A document in none of the first lists has only the words of the later ones.
        strength = [int(self._highest[w]) for w in rare.tolist() if w in self._lists]
        rest = int(self._highest[query[self.common[query]]].sum())
        scores = np.full(len(self._values), -1, np.int64)
        seen = np.zeros(0, np.int64)
        for i, blocks in enumerate(lists):
            if sum(strength[i:]) + rest < least:
                self.skipped += sum(len(b.highest) for b in lists[i:])
                break
            docs = blocks.promising(query, self._weights, least)
            self.skipped += len(blocks.highest) - -(-len(docs) // BLOCK)
            docs = docs[scores[docs] < 0]
            if len(docs):
                scores[docs] = self._values[np.ix_(docs, query)].astype(np.int64) @ self._weights[query]
                seen = np.concatenate([seen, docs[scores[docs] >= least]])
                if len(seen) >= k:
                    least = max(least, int(np.partition(scores[seen], len(seen) - k)[len(seen) - k]))
                    seen = seen[scores[seen] >= least]
        return seen, scores[seen]


def _search(asked, n_docs: int, n_words: int, k: int) -> Callable:
    """Each task's ``k`` best documents of every query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = asked.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            step = max(BLOCK, CELLS // len(weights))
            for part in (batch.slice(a, step) for a in range(0, len(batch), step)):
                words, times = part.column("words"), part.column("times").flatten().to_numpy().astype(np.int64)
                row = np.repeat(np.arange(len(part)), words.value_lengths().to_numpy())
                m = 50 + 50 * part.column("n").to_numpy() * n_docs // n_words
                values = np.zeros((len(part), len(weights)), np.int32)
                values[row, words.flatten().to_numpy()] = 1_000_000_000 * times // (1000 * times + 20 * m[row])
                index = DocumentIndex(values, queries, weights)
                ids = part.column("id").to_numpy()
                for i, query in enumerate(queries):
                    known, scores = best[i]
                    docs, more = index.best(query, k, max(1, int(scores[-1])) if len(scores) >= k else 1)
                    known, scores = np.concatenate([known, ids[docs]]), np.concatenate([scores, more])
                    first = np.lexsort((known, -scores))[:k]
                    best[i] = known[first], scores[first]
        yield pa.RecordBatch.from_pydict({
            "query": np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best]),
            "id": np.concatenate([ids for ids, _ in best]), "score": np.concatenate([scores for _, scores in best])})
    return run


def _answers(items: pa.Table, docs: DataFrame, k: int) -> DataFrame:
    """(query, id, score, rank) for one run of items; ``query`` counts them from 0."""
    spark = docs.sparkSession
    known, queries = _query_words(items.column("text").combine_chunks())
    vectors = stored(docs.mapInArrow(_vectors(spark.sparkContext.broadcast(known)), "id long, n long, words array<int>, times array<int>"), "vectors")
    n_docs, n_words = vectors.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    weights = np.zeros(len(known), np.int64)
    for word, df in vectors.select(F.explode("words").alias("word")).groupBy("word").count().toLocalIterator():
        weights[word] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    asked = spark.sparkContext.broadcast((queries, weights))
    found = vectors.where(F.size("words") > 0).mapInArrow(_search(asked, n_docs, n_words, k), "query long, id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def ranked_documents(items: DataFrame, docs: DataFrame, k: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents for each item, best first.

    Words are runs of letters and digits, A-Z in lower case.  A word weighs more the fewer documents hold it;
    a document gains with each of the item's words, less for repeats and in long texts.  All documents with a
    score above 0 are ranked, equal scores by id.  ``items`` needs item_id and text, ``docs`` doc_id (whole
    numbers) and text; other columns are not read.  Null texts have no words.  Repeated rows of ``docs`` are
    documents of their own; equal rows of ``items`` are answered once.  Documents without an id come last
    among equals and have a null doc_id.
    """
    spark = docs.sparkSession
    nobody = np.iinfo(np.int64).max
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(nobody)).alias("id"), "text")
    items = stored(items.select("item_id", "text").where(F.length("text") > 0).distinct(), "items")
    parts, out = items.count() // ITEMS + 1, None
    for part in range(parts):
        share = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        if not len(share) or not len(_query_words(share.column("text").combine_chunks())[0]):
            continue
        names = spark.createDataFrame(share.select(["item_id"]).append_column("query", pa.array(np.arange(len(share)))))
        found = stored(_answers(share, texts, k), "answers").join(F.broadcast(names), "query")
        out = found if out is None else out.unionByName(found)
    if out is None:
        out = items.select("item_id", *[F.lit(0).cast("long").alias(c) for c in ("rank", "id", "score")]).limit(0)
    return out.select("item_id", F.col("rank").cast("int").alias("rank"), F.when(F.col("id") != nobody, F.col("id")).alias("doc_id"), "score")
