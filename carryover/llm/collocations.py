"""Phrases of two and three words that stand together more often than their parts suggest.

Level by level: a phrase can only be frequent if both phrases that are one word shorter are.  So tasks look
at neighbours that pass a filter of frequent shorter phrases, and add up what they see.  These sums are dealt
out by phrase.  Each share is small enough for one task, which puts the phrases that may be frequent into a
trie (:mod:`carryover.llm.phrase_trie`) and counts them with it.  So no text is read again for more phrases.

Words are known by 64-bit hashes that include the language, so the same word of two languages counts apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carryover.llm.common import stored
from carryover.llm.key_filter import key_filter, maybe_in
from carryover.llm.perfect_hash import mixed
from carryover.llm.phrase_trie import PhraseTrie
from carryover.llm.word_hashes import WordHasher, Words

PIECE_ENDS = [ord(c) for c in ".,;:!?\n\v\f\r"]
TRIE_PHRASES = 1_000_000  # sums in one share, at most about; its trie holds the frequent phrases among them
HELD = 1_500_000  # phrases a task adds up before it passes them on
SLOT_BITS = 22
SHARES = 64  # each language's phrases are ranked in so many shares first
_hasher = WordHasher([9, 32, *PIECE_ENDS], lower=True)
_ends = np.zeros(256, bool)
_ends[PIECE_ENDS] = True


def _key(*words: np.ndarray) -> np.ndarray:
    """One 64-bit key for each row of words; a single word is its own."""
    key = words[0]
    for word in words[1:]:
        with np.errstate(over="ignore"):
            key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + word, 9)
    return key


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, Words, pa.Array]]:
    """For runs of texts: word hashes, the piece each word is in, the words and the texts' languages."""
    for batch in batches:
        salts = batch.column("salt").to_numpy().view("u8")
        for a, b, words in _hasher.blocks(batch.column("text")):
            ends = _ends[words.data]
            ends[words.starts[words.starts < len(ends)]] = True
            piece = np.cumsum(ends)[words.first]
            yield mixed(words.hashes ^ salts[a:b][words.text], 10), piece, words, batch.column("lang")[a:b]


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: c.view("i8") if isinstance(c, np.ndarray) else c for name, c in columns.items()})


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for hashes, _, words, langs in _rows(batches):
        key, at, count = np.unique(hashes, return_index=True, return_counts=True)
        yield _batch(key=key, count=count, lang=langs.take(pa.array(words.text[at])), word=words.spelled(at).cast(pa.string()))


def _summed(phrases: list[np.ndarray]) -> pa.RecordBatch:
    rows = np.concatenate(phrases, axis=1)
    _, at, count = np.unique(_key(*rows), return_index=True, return_counts=True)
    w = [*rows[:, at], np.zeros(len(at), np.uint64)][:3]
    return _batch(w1=w[0], w2=w[1], w3=w[2], count=count)


def _add_up(size: int, passes) -> Callable:
    """Counts of the ``size``-word phrases whose shorter phrases pass the filter, summed within a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for hashes, piece, _, _ in _rows(batches):
            if len(hashes) < size:
                continue
            known = maybe_in(passes.value, _key(*[hashes[i:len(hashes) - size + 2 + i] for i in range(size - 1)]))
            at = np.flatnonzero(known[:-1] & known[1:] & (piece[size - 1:] == piece[:len(piece) - size + 1]))
            held.append(np.stack([hashes[at + i] for i in range(size)]))
            n += len(at)
            if n >= HELD:
                yield _summed(held)
                held, n = [], 0
        if n:
            yield _summed(held)
    return run


def _count_frequent(size: int, least: int) -> Callable:
    """The ``size``-word phrases of one share found at least ``least`` times, with the keys of their shorter phrases.

    Sums over hashed slots rule out most rare phrases first; the trie counts the others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [np.stack([c.to_numpy().view("u8") for c in batch.columns]) for batch in batches if len(batch)]
        if not rows:
            return
        *words, count = np.concatenate(rows, axis=1)
        key, count = _key(*words), count.view("i8")
        slot = (key >> np.uint64(64 - SLOT_BITS)).view("i8")
        may = np.flatnonzero(np.bincount(slot, count)[slot] >= least)
        words, count = np.stack(words, axis=1)[may], count[may]
        phrases = words[np.unique(key[may], return_index=True)[1]]
        row = np.repeat(np.arange(len(may)), 3)
        found = words.ravel() != 0
        total = PhraseTrie.of(phrases).count(words.ravel()[found], row[found], size, count[row[found]])
        w1, w2, w3 = phrases[total >= least].T.copy()
        yield _batch(w1=w1, w2=w2, w3=w3, head=_key(w1, w2), tail=_key(w2, w3), a=total[total >= least])
    return run


def collocations(docs: DataFrame, least: int = 10, inside: int = 50, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language by score.

    ``docs`` needs ``text`` and ``lang``; a null language is 'und', a null text has no words, other columns are
    not read.  Words are runs without blanks, in lower case; phrases do not cross punctuation or lines.  A
    phrase occurs ``a`` >= ``least`` times; its score is 1,000,000 * a * a / (l * r) at the cut into two parts, found l
    and r times, that gives the least.  A phrase inside a longer one that makes up ``inside`` percent of its
    places is left out.  Equal scores go by ``a``, then by the phrase.  n counts all words of the language.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("salt"))
    seen = texts.mapInArrow(_count_words, "key long, count long, lang string, word string")
    every = stored(seen.groupBy("key").agg(F.sum("count").alias("f"), F.first("lang").alias("lang"), F.first("word").alias("word")), "words")
    sizes = every.groupBy("lang").agg(F.sum("f").alias("n"))
    words = stored(every.where(F.col("f") >= least), "frequent-words")

    shares = (every.agg(F.sum("f")).first()[0] or 0) // TRIE_PHRASES + 1
    counted, known = [], words.select("key")
    for size in (2, 3):
        passes = texts.sparkSession.sparkContext.broadcast(key_filter(known))
        sums = texts.mapInArrow(_add_up(size, passes), "w1 long, w2 long, w3 long, count long").repartition(shares, "w1", "w2", "w3")
        frequent = sums.mapInArrow(_count_frequent(size, least), "w1 long, w2 long, w3 long, head long, tail long, a long")
        counted.append(stored(frequent, "phrases"))
        passes.unpersist()
        known = counted[-1].select(F.col("head").alias("key"))
    pairs, triples = counted

    def word(column: str, name: str) -> DataFrame:
        return words.select(F.col("key").alias(column), F.col("f").alias(f"f_{name}"), F.col("word").alias(name))

    def part(column: str) -> DataFrame:
        return pairs.select(F.col("head").alias(column), F.col("a").alias(f"f_{column}"))

    longer = triples.select(F.explode(F.array("head", "tail")).alias("head"), "a").groupBy("head").agg(F.max("a").alias("longer"))
    alone = pairs.join(longer, "head", "left").where(F.coalesce(100 * F.col("longer") < inside * F.col("a"), F.lit(True)))
    two = alone.join(word("w1", "first"), "w1").join(word("w2", "last"), "w2").select(
        "w1", F.concat_ws(" ", "first", "last").alias("phrase"), "a", F.array(_cut(1, "f_first", "f_last")).alias("cuts"))
    three = (triples.join(word("w1", "first"), "w1").join(word("w2", "middle"), "w2").join(word("w3", "last"), "w3")
             .join(part("head"), "head").join(part("tail"), "tail"))
    three = three.select("w1", F.concat_ws(" ", "first", "middle", "last").alias("phrase"), "a",
                         F.array(_cut(1, "f_first", "f_tail"), _cut(2, "f_head", "f_last")).alias("cuts"))
    scored = two.unionAll(three).withColumn("cut", F.array_min("cuts"))
    scored = scored.join(words.select(F.col("key").alias("w1"), "lang"), "w1").select(
        "lang", "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), F.col("cut.score").alias("score"))
    order = (F.desc("score"), F.desc("a"), "phrase")
    # The best of each share first, so that no task sorts a whole language.
    share = scored.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)))
    best = share.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _cut(at: int, left: str, right: str) -> Column:
    """Score, cut and parts of a phrase at one cut; exact, as products may pass 64 bits."""
    a, l, r = [F.col(c).cast("decimal(14,0)") for c in ("a", left, right)]
    return F.struct(F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r).alias("score"),
                    F.lit(at).alias("at"), F.col(left).alias("l"), F.col(right).alias("r"))
