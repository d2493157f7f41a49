"""Collocations, repeated passages and ranked search against plain Python over small made-up texts."""

from __future__ import annotations

import math
import random
import re
import uuid
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from carryover.llm import collocations, lexical, passages
from carryover.llm.fm_index import FMIndex, repeated_runs
from carryover.llm.phrase_trie import PhraseTrie

ODD_TEXTS = [None, "", " \n\t ", "one", "One; one, ONE one.", "naïve café 12,5 € naïve café", "w " * 3000, "a\x00b c\x7fd", "one"]


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with copied stretches, in three languages, and odd rows; ids repeat and are missing."""
    rng = random.Random(5)
    texts = []
    for i in range(160):
        words = [rng.choice(("of the", "in New York", "x", "Y.")) if rng.random() < 0.3 else f"w{int(rng.paretovariate(0.7)) % 90}" for _ in range(rng.choice((2, 40, 150)))]
        if i > 20 and rng.random() < 0.5:
            source = texts[rng.randrange(i)].split(" ")
            at = rng.randrange(len(source))
            words[5:5] = source[at:at + rng.choice((12, 34, 60))]
        texts.append(" ".join(words))
    rows = [(i % 150 if i % 31 else None, t, (None, "en", "de", "en")[i % 4]) for i, t in enumerate(texts + ODD_TEXTS)]
    frame = spark.createDataFrame([*rows, rows[40], rows[40]], "doc_id long, text string, lang string")
    clash = {c: F.lit("mine") for c in ("key", "n_words", "salt", "_cuts_", "rank", "id", "score")}
    return frame.withColumns(clash).repartition(3).persist()


def best_phrases(rows, least: int, top: int) -> list[tuple]:
    found = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n\v\f\r]", lowered(text)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            found[lang or "und"].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in found.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in frequent.items() if len(p) == 3 for q in (p[:2], p[1:]) if 2 * a >= frequent[q]}
        ranked = []
        for p in frequent.keys() - inside:
            score, k = min((10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return out


@pytest.mark.parametrize("held, phrases", [(1_500_000, 750_000), (50, 20)])
def test_collocations_equal_counts_in_python(docs, monkeypatch, held, phrases):
    """Also where tasks pass their counts on early and the candidates need several tries."""
    monkeypatch.setattr(collocations, "HELD", held)
    monkeypatch.setattr(collocations, "TRIE_PHRASES", phrases)
    rows = [(r["text"], r["lang"]) for r in docs.collect()]
    got = sorted(map(tuple, collocations.collocations(docs, least=5, top=40).collect()))
    assert got == sorted(best_phrases(rows, 5, 40)) and len(got) > 60


def test_collocations_read_the_texts_no_more_often_for_more_phrases(docs, tmp_path, monkeypatch):
    """Once for pairs and once for triples, however few phrases a trie takes."""
    words = collocations._rows

    def noted(batches):
        (tmp_path / uuid.uuid4().hex).touch()
        return words(batches)

    monkeypatch.setattr(collocations, "_rows", noted)
    monkeypatch.setattr(collocations, "TRIE_PHRASES", 500)
    assert collocations.collocations(docs, least=5, top=40).count() > 60
    assert len(list(tmp_path.iterdir())) == 2 * docs.rdd.getNumPartitions()


def test_collocations_of_nothing(docs):
    assert collocations.collocations(docs.limit(0)).count() == 0
    assert collocations.collocations(docs.where("text is null")).count() == 0


def test_trie_counts_phrases_that_begin_other_phrases():
    phrases = np.array([[1, 2, 0], [1, 2, 3], [2, 3, 0], [9, 9, 9]], np.uint64)
    row, piece = np.array([1, 2, 3, 1, 2, 1, 2, 3, 9, 9, 9, 9], np.uint64), np.array([0] * 5 + [1] * 2 + [2] * 5)
    assert PhraseTrie.of(phrases).count(row, piece, 3).tolist() == [3, 1, 1, 2]


def repeated_words(rows: list[str], length: int) -> list[tuple[int, list[str]]]:
    split = [[w for w in re.split("[\x20\x09-\x0D]+", t or "") if w] for t in rows]
    seen = Counter(tuple(w[i:i + length]) for w in split for i in range(len(w) - length + 1))
    out = []
    for words in split:
        gone = [False] * len(words)
        for i in range(len(words) - length + 1):
            if seen[tuple(words[i:i + length])] > 1:
                gone[i:i + length] = [True] * length
        out.append((len(words), [w for w, g in zip(words, gone) if not g]))
    return out


@pytest.mark.parametrize("crowded, shard", [(5_000, 600_000), (1, 300)])
def test_passages_equal_a_search_in_python(docs, monkeypatch, crowded, shard):
    """Also where many segments share a gram, and where shards are small."""
    monkeypatch.setattr(passages, "CROWDED", crowded)
    monkeypatch.setattr(passages, "SHARD_WORDS", shard)
    rows = docs.collect()
    got = Counter((r["n_words"], r["n_removed"], " ".join((r["text"] or "").split())) for r in passages.without_repeated_passages(docs, length=20).collect())
    want = Counter((n, n - len(kept), " ".join(" ".join(kept).split())) for n, kept in repeated_words([r["text"] for r in rows], 20))
    assert got == want and sum(removed for _, removed, _ in got) > 500


def test_cut_texts_keep_their_layout_and_columns(spark):
    passage = " ".join(f"p{i}" for i in range(35))
    docs = spark.createDataFrame([(1, f"First  line\n{passage}\nlast\tline", "a"), (2, f"{passage} é", "b"), (3, None, "c")], "doc_id long, text string, _row string")
    rows = {r["doc_id"]: r for r in passages.without_repeated_passages(docs).collect()}
    assert [rows[i]["text"] for i in (1, 2, 3)] == ["First  line\nlast\tline", "é", None]
    assert [(rows[i]["n_removed"], rows[i]["_row"]) for i in (1, 2, 3)] == [(35, "a"), (35, "b"), (0, "c")]
    assert passages.without_repeated_passages(docs.limit(0)).count() == 0


def test_index_finds_repeated_runs():
    rng = np.random.default_rng(2)
    text = np.append(np.tile(np.append(rng.integers(1, 6, 40), 0), 3), [*rng.integers(1, 6, 60), 0])
    end = np.flatnonzero(text == 0)
    begin = np.append(0, end[:-1] + 1)
    seen = Counter(tuple(text[i:i + 6]) for a, b in zip(begin, end) for i in range(a, b - 5))
    runs = repeated_runs(FMIndex(text, 64), text, begin, end, 6)
    assert {i for _, a, b in zip(*runs) for i in range(a, b - 5)} == {i for a, b in zip(begin, end) for i in range(a, b - 5) if seen[tuple(text[i:i + 6])] > 1}


def ranking(items, rows, k: int) -> list[tuple]:
    words = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counted = [(i, Counter(words.findall(lowered(t)))) for i, t in rows]
    counted = [(i, c, c.total()) for i, c in counted if c]
    n, total, df = len(counted), sum(x[2] for x in counted), Counter(w for _, c, _ in counted for w in c)
    out = []
    for item, text in items:
        scores = []
        for i, c, size in counted:
            m = 50 + 50 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
                        for w in set(words.findall(lowered(text))) if c[w])
            if score:
                scores.append((-score, i is None, i))
        out += [(item, rank + 1, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:k])]
    return out


@pytest.mark.parametrize("items_at_once, cells", [(500, 10_000_000), (2, 2_000)])
def test_ranked_documents_equal_scores_in_python(spark, docs, monkeypatch, items_at_once, cells):
    monkeypatch.setattr(lexical, "ITEMS", items_at_once)
    monkeypatch.setattr(lexical, "CELLS", cells)
    items = [(1, "w1 W2 of THE york"), (2, "w7 w7 w8"), (3, None), (4, "..."), (5, "nowhere"), (6, "café naïve")]
    table = spark.createDataFrame([*items, items[0]], "item_id long, text string").withColumn("query", F.lit("clash"))
    got = lexical.ranked_documents(table, docs, k=9).collect()
    assert Counter(map(tuple, got)) == Counter(ranking(items, [(r["doc_id"], r["text"]) for r in docs.collect()], 9))
    assert lexical.ranked_documents(table.limit(0), docs).count() == lexical.ranked_documents(table, docs.limit(0)).count() == 0


def test_search_skips_blocks_that_cannot_win():
    """Two kinds of documents; a query for one kind leaves the other's blocks alone."""
    values = np.zeros((640, 40), np.int32)
    values[:320, :5], values[320:, 5:] = 100, 1
    values[0, :5] = 900
    query, weights = np.arange(8), np.ones(40, np.int64)
    index = lexical.DocumentIndex(values, [query], weights)
    docs, scores = index.best(query, 1, 1000)
    assert docs.tolist() == [0] and scores.tolist() == [4500] and index.skipped >= 10
