"""Corpus operators against plain Python, exact round trips and held-out labels.

All texts, ids and personal details are made up for these tests.
"""

from __future__ import annotations

import base64
import gc
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carryover.llm import boilerplate, bpe, chunks, common, jaccard, licenses, mixing, perfect_hash, quality, sharding, surrogates, token_files, topk

SCHEMA = "doc_id long, text string, source string, size string, hash string, component string"  # the last three clash with inner names
TEXTS = [None, "", " \n ", "one", "a  b\n\n c \t d ", "same words in this text\nsame words in this text", "naïve café 12,5 €!" * 50,
         "x" * 3000, "<|endoftext|> it's we'll", "one"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i if i else None, t, f"s{i % 3}" if i % 4 else None, "s", "h", "c") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], rows[3]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(odd_docs):
    return odd_docs.limit(0)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shingled(text: str, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", text.lower() if text.isascii() else text)
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def test_linked_documents_equal_all_pairs(spark):
    rng = random.Random(3)
    shared = " ".join(f"p{i}" for i in range(40))
    texts = []
    for family in range(25):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice((3, 9, 30, 200)))]
        for _ in range(rng.choice((1, 2, 12))):
            copy = [f"e{rng.randrange(999)}" if rng.random() < 0.02 else w for w in words]
            texts.append(" ".join(copy) + (" " + shared if family % 3 == 0 else ""))
    sets = [shingled(t, 5) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted(map(tuple, jaccard.linked_documents(docs).collect()))
    assert got == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_long_chains_are_one_component(spark):
    ids = list(range(2000))
    random.Random(0).shuffle(ids)
    links = [(ids[i], ids[i + k]) for i in range(2000) for k in range(1, 9) if i + k < 2000] + [(5000, 5001)]
    found = common.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [*((i, 0) for i in range(2000)), (5000, 5000), (5001, 5000)]


def test_odd_rows_keep_their_place_in_the_join(odd_docs, no_docs):
    found = {r["doc_id"]: r["component_id"] for r in jaccard.linked_documents(odd_docs).collect()}
    assert found[3] == found[9] == 3 and found[1] == 1 and found[None] is None
    kept = jaccard.keep_one(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(TEXTS) - 1
    assert jaccard.linked_documents(no_docs).count() == 0


def test_ids_and_texts_round_trip(odd_docs, no_docs):
    import tiktoken

    with open(vocabulary("byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = bpe.read_ranks(f.read())
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.encoded(odd_docs, vocabulary("byte_bpe_50k.tiktoken")).collect()
    texts = {i if i else None: t or "" for i, t in enumerate(TEXTS)}
    assert len(rows) == len(TEXTS) + 2
    assert all(r["ids"] == plain.encode_ordinary(texts[r["doc_id"]]) and plain.decode(r["ids"]) == texts[r["doc_id"]] for r in rows)
    assert bpe.encoded(no_docs, vocabulary("byte_bpe_50k.tiktoken")).count() == 0


def test_encoding_leaves_no_vocabulary_in_worker_processes(spark, scratch):
    path = os.path.join(scratch, "bytes.tiktoken")
    with open(path, "wb") as f:
        f.writelines(base64.b64encode(bytes([b])) + b" %d\n" % b for b in range(256))
    docs = spark.range(80).select(F.col("id").alias("doc_id"), F.lit("abc").alias("text"))
    assert {tuple(r["ids"]) for r in bpe.encoded(docs, path).collect()} == {(97, 98, 99)}

    def held(batches):
        for _ in batches:
            left = sum(type(x).__name__ == "MergeReplay" and len(x.ranks) == 256 for x in gc.get_objects())
            yield pa.RecordBatch.from_pydict({"n": pa.array([left], "int32")})

    assert {r["n"] for r in spark.range(64).repartition(64).mapInArrow(held, "n int").collect()} == {0}


def test_ids_leave_a_task_a_block_of_texts_at_a_time():
    codec = chunks.ChunkEncoder(lambda new: [b"\1\0\0\0"] * len(new))
    text = "ab " * (chunks.BLOCK_CHARS // 6 + 1)
    sizes = [len(block) for block in codec.blocks([text, None, text, text, "ab"])]
    assert sizes == [3, 2]
    assert list(codec.blocks([])) == []


def test_token_files_give_back_every_record(odd_docs, no_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    shards = token_files.write_token_files(odd_docs, vocabulary("byte_bpe_50k.json"))
    got = sorted((r["start"], r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in token_files.read_token_files(odd_docs, shards).collect())
    start, want = 0, []
    for i in [0, 1, 2, 3, 3, 3, *range(4, len(TEXTS))]:
        ids = [*tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids, token_files.END_ID]
        want.append((start, i or None, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want
    assert token_files.read_token_files(no_docs, token_files.write_token_files(no_docs, vocabulary("byte_bpe_50k.json"))).count() == 0


def test_perfect_hash_is_minimal_and_knows_strangers():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 20_000, dtype=np.uint64))
    index = perfect_hash.build(keys[::2])
    assert sorted(perfect_hash.find(index, keys[::2])) == list(range(len(keys[::2])))
    assert (perfect_hash.find(index, keys[1::2]) == -1).all()


def test_shards_are_even_and_keep_groups(spark, no_docs):
    rows = [(i, "big" if i < 300 else f"g{i // 3}" if i < 600 else None) for i in range(907)]
    placed = sharding.balanced_shards(spark.createDataFrame(rows, "key long, group string"), 10).toPandas()
    sizes = placed.groupby("shard").size()
    assert len(placed) == 907 and len(sizes) == 10 and sizes.max() - sizes.min() <= 1
    assert all(sorted(s["slot"]) == list(range(len(s))) for _, s in placed.groupby("shard"))
    assert placed[placed.group == "big"].shard.nunique() <= 5
    small = placed[placed.group.notna() & (placed.group != "big")].groupby("group").shard.nunique()
    assert (small == 1).mean() > 0.9
    assert sharding.balanced_shards(no_docs.select(F.col("doc_id").alias("key"), F.col("source").alias("group")), 4).count() == 0


def test_a_quota_moves_whole_groups_and_cuts_one_at_most(spark, monkeypatch):
    monkeypatch.setattr(common.dense_positions, "__defaults__", (7, None))  # many slices
    rows = [(i, f"g{i % 9}", i % 2, 2 + i % 3 % 2) for i in range(500)]
    admitted = {(a, b): 10 * a + 37 * b - 60 for a in (0, 1) for b in (2, 3)}
    moving = common.stored(spark.createDataFrame(rows, "key long, group string, shard int, to int"), "moving")
    after = {r["key"]: r["shard"] for r in sharding._moved(moving, admitted, 4).collect()}
    assert len(after) == 500
    for (a, b), quota in admitted.items():
        groups = {}
        for key, group, shard, to in rows:
            if (shard, to) == (a, b):
                assert after[key] in (a, b)
                groups.setdefault(group, []).append(after[key] == b)
        assert sum(map(sum, groups.values())) == min(quota, sum(map(len, groups.values())))
        assert sum(any(g) and not all(g) for g in groups.values()) <= 1


def test_quotas_never_overfill():
    admitted = sharding.quotas({(0, 1): 5, (1, 0): 3, (2, 1): 4}, [0, 1, 0])
    assert all(sum(n * ((b == s) - (a == s)) for (a, b), n in admitted.items()) <= r for s, r in enumerate([0, 1, 0]))


def test_licence_expressions_and_notices():
    assert licenses.evaluate("MIT OR GPL-2.0-only AND Apache-2.0") == ({"mit", "gpl", "apache"}, licenses.FREEDOM["mit"])
    assert licenses.evaluate("(MIT OR GPL-2.0-only) AND LGPL-2.1") == ({"mit", "gpl", "lgpl"}, licenses.FREEDOM["lgpl"])
    assert licenses.evaluate("GPL-2.0 WITH Classpath-exception-2.0")[1] == licenses.FREEDOM["gpl"]
    assert licenses.evaluate("MIT OR (") == (set(), licenses.UNKNOWN)
    found = licenses.scan_text("Under the\nMIT-License; mit license. SPDX-License-Identifier: Apache-2.0\n")
    assert found[:6] == (12, 2, 2, 4, "mit", "apache,mit")
    assert licenses.scan_text(None)[:4] == (0, 0, None, None)


@pytest.mark.parametrize("line, labels, score", [
    ("MIT and see LICENSE", "mit", 0.95), ("MIT AND Zlib", "mit,zlib", 0.95), ("GPL-2.0-only with Classpath-exception-2.0", "gpl", 0.4),
    ("Apache-2.0 or Foo-1.0 and so on", "apache,foo-1.0", 0.9), ("MIT with thanks", "mit", 0.95),
])
def test_licence_expressions_end_where_prose_begins(line, labels, score):
    assert licenses.scan_text(f"SPDX-License-Identifier: {line}")[5::2] == (labels, score)


def test_licence_scan_keeps_odd_rows_and_counts_like_a_plain_search(odd_docs, no_docs):
    assert licenses.scan_licenses(odd_docs).count() == len(TEXTS) + 2 and licenses.scan_licenses(no_docs).count() == 0
    rng = random.Random(9)
    for _ in range(300):
        words = [rng.choice(("GNU", "general", "public", "license", "MIT", "cc", "by", "Apache", "été")) for _ in range(rng.randrange(60))]
        low = [w.lower() for w in words]
        want = sorted(i for p in licenses.BASE_PHRASES for i in range(len(low)) if low[i:i + len(p.split())] == p.split())
        n_words, n_base, first, last = licenses.scan_text("-".join(words))[:4]
        assert (n_words, n_base, first, last) == (len(words), len(want), min(want, default=None), max(want, default=None))


def test_text_statistics_by_hand(odd_docs, no_docs):
    rows = {r["doc_id"]: r for r in quality.text_statistics(odd_docs, "doc_id").collect()}
    line = rows[5]
    assert (line["n_words"], line["word_chars"], line["n_dup_lines"], line["n_repeat_words"]) == (10, 38, 1, 10)
    assert rows[1]["n_words"] == rows[None]["n_words"] == 0 and rows[4]["n_words"] == 4
    labels = odd_docs.select("doc_id", F.lit(1).alias("quality"))
    assert quality.judge(odd_docs, labels).count() == len(TEXTS) + 2
    assert quality.judge(no_docs, labels.limit(0)).count() == 0


def test_good_documents_keep_all_columns(spark, odd_docs, no_docs):
    good = "every one of these twelve plain words stands here just a single time"
    docs = odd_docs.union(spark.createDataFrame([(50, good, "s", "a", "b", "c"), (50, "short", "s", "a", "b", "c"), (None, good, None, None, None, None)], SCHEMA))
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    kept = quality.keep_good(docs.withColumn("n_words", F.lit("clash")), labels)
    assert kept.columns == [*docs.columns, "n_words"]
    assert {(50, good, "s", "a", "b", "c", "clash"), (None, good, None, None, None, None, "clash")} <= set(map(tuple, kept.collect()))
    assert kept.where("text = 'short' or text is null or text = 'one'").isEmpty()
    assert quality.keep_good(no_docs, labels).isEmpty()


def test_rules_hold_on_unseen_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    seen = labels.where("doc_id % 2 = 0")
    judged = quality.judge(spark.read.parquet(f"{sf001}/documents.parquet"), seen).where("doc_id % 2 = 1 and n_words >= 10")
    right = judged.join(labels, "doc_id").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.9


def test_long_clean_text_is_kept(spark):
    rng = random.Random(4)

    def text(n_words: int, vocabulary: int) -> str:
        return " ".join(f"w{1000 + rng.randrange(vocabulary)}" for _ in range(n_words))

    docs = [(i, text(rng.randrange(100, 300), 40 if i % 2 else 3000)) for i in range(300)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(300)], "doc_id long, quality int")
    judged = quality.judge(spark.createDataFrame([*docs, (300, text(20_000, 3000))], "doc_id long, text string"), labels)
    kept = {r["doc_id"] for r in judged.where("kept").collect()}
    # Thresholds are values of the labelled texts, so the one text that lies on the threshold stays.
    assert {*range(0, 301, 2)} <= kept and sum(i % 2 for i in kept) <= 1


def test_boilerplate_goes_and_copies_stay(spark, no_docs):
    own = [(i, f"text number {i} of its own and long enough\nall rights are reserved here", f"s{i}") for i in range(12)]
    copies = [(100 + i, "the very same words\non every single site", f"s{i}") for i in range(12)]
    docs = spark.createDataFrame([*own, *copies, (200, None, "s1"), (201, "all rights are reserved here", None)], "doc_id long, text string, source string")
    rows = {r["doc_id"]: r for r in boilerplate.remove_boilerplate(docs).collect()}
    assert rows[3]["text"] == "text number 3 of its own and long enough" and rows[3]["n_removed"] == 1
    assert rows[103]["text"] == copies[3][1] and rows[200]["text"] is None and len(rows) == 26
    assert boilerplate.remove_boilerplate(no_docs).count() == 0


def test_short_pages_lose_long_boilerplate(spark):
    notice = "all rights are reserved here and the terms of use of this site apply to every page"
    docs = spark.createDataFrame([(i, f"own text {i}\n{notice}", f"s{i}") for i in range(12)], "doc_id long, text string, source string")
    assert {(r["text"], r["n_removed"]) for r in boilerplate.remove_boilerplate(docs).collect()} == {(f"own text {i}", 1) for i in range(12)}


def test_short_lines_go_with_the_boilerplate_before_them(spark):
    texts = [f"a long enough text of its own with number {i}\nRead more.\nall rights are reserved\nRead more." for i in range(12)]
    docs = spark.createDataFrame([(i, t, f"s{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    assert {r["text"] for r in boilerplate.remove_boilerplate(docs).collect()} == {t.rsplit("\n", 2)[0] for t in texts}


def test_mix_meets_targets(spark, odd_docs, no_docs):
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, "w " * rng.randrange(1, 60), f"s{i % 4}") for i in range(2000)], "doc_id long, text string, source string")
    plan = mixing.mixing_plan(docs).toPandas()
    by_source = plan.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"))
    assert len(plan) == 2000 and (abs(by_source.taken - by_source.target) <= 60).all() and (plan.taken <= 3 * plan["size"]).all()
    assert plan.sort_values("doc_id").taken.tolist() == mixing.mixing_plan(docs.repartition(5)).toPandas().sort_values("doc_id").taken.tolist()
    assert mixing.mixing_plan(odd_docs).count() == len(TEXTS) + 2 and mixing.mix(odd_docs).columns == odd_docs.columns
    assert mixing.mixing_plan(no_docs).count() == 0


def test_surrogates_are_consistent_and_distinct(spark, odd_docs, no_docs):
    texts = ["Call +1 (212) 555-0101 or +1 212-555-0101, Mrs. Anna Smith", "Mrs Anna Smith at a.b@site.org, A.B@SITE.ORG, 10.1.2.3", "nothing here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(docs, "k").collect()}
    phones = re.findall(r"\+1 \(\d{3}\) \d{3}-\d{4}|\+1 \d{3}-\d{3}-\d{4}", new[0])
    assert len(phones) == 2 and len({re.sub(r"\D", "", p) for p in phones}) == 1 and "555-0101" not in new[0]
    assert new[0].split("Mrs. ")[1] == re.search(r"Mrs (\w+ \w+) at", new[1])[1] != "Anna Smith"
    mail = re.findall(r"\S+@[\w.]+", new[1])
    assert mail[0].upper() == mail[1] and "site.org" not in new[1] and new[2] == texts[2]
    many = spark.range(3000).select(F.lit("man").alias("kind"), F.concat(F.lit("Name"), F.col("id")).alias("value"))
    assert surrogates.assign_surrogates(many, "k").select("surrogate").distinct().count() == 3000
    assert surrogates.replace_personal_data(odd_docs, "k").count() == len(TEXTS) + 2
    assert surrogates.replace_personal_data(no_docs, "k").count() == 0


def test_further_mentions_get_the_same_surrogate(spark):
    text = "Mrs Anna Smith called. Anna Smith said so, Mrs Smith wrote it, and Smith left. Smithson stayed."  # made up
    new = surrogates.replace_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), "k").first()
    given, family = re.match(r"Mrs (\w+) (\w+) called", new["text"]).groups()
    assert family != "Smith" and new["n_replaced"] == 4
    assert new["text"] == f"Mrs {given} {family} called. {given} {family} said so, Mrs {family} wrote it, and {family} left. Smithson stayed."


@pytest.mark.parametrize("text", [
    "John Smith Sr. He went home. He ate", "Sr. Software Engineer, Sr. Software Engineer", "At 1609459200000 ms, ISBN 9780306406157",
    "Version v1.2.3.4 and 999.1.2.3", "Order 9807915762804490 was sent", "In May it rained",
])
def test_ordinary_text_passes_unchanged(spark, text):
    docs = spark.createDataFrame([(1, text, "own")], "doc_id long, text string, n_replaced string")
    assert [tuple(r) for r in surrogates.replace_personal_data(docs, "k").collect()] == [(1, text, 0)]


def test_names_that_are_ordinary_words_are_replaced_only_after_a_form_of_address(spark):
    docs = spark.createDataFrame([(1, "Mrs. May came. In May it rained. Card 4845168114407329.")], "doc_id long, text string")
    row = surrogates.replace_personal_data(docs, "k").first()
    assert "Mrs. May" not in row["text"] and "In May it rained" in row["text"]
    assert "4845168114407329" not in row["text"] and row["n_replaced"] == 2


def test_a_format_with_too_few_stand_ins_gets_marks(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "_ATTEMPTS", 1)
    numbers = spark.range(100).select(F.lit("number").alias("kind"), F.lpad(F.col("id").cast("string"), 2, "0").alias("value"))
    found = [r["surrogate"] for r in surrogates.assign_surrogates(numbers, "k").collect()]
    assert len(set(found)) == 100 and all(f.startswith("[number ") for f in found)


def test_secrets_of_any_length_are_replaced(spark):
    keys = ["0123456789abcdef" * 2, "0123456789abcdef" * 32, "FEDCBA9876543210" * 100]  # made up
    docs = spark.createDataFrame([(i, f"key {k} end") for i, k in enumerate(keys)], "doc_id long, text string")
    new = {r["doc_id"]: r["text"].split()[1] for r in surrogates.replace_personal_data(docs, "k").collect()}
    assert all(new[i] != k and re.fullmatch(f"[0-9a-f]{{{len(k)}}}", new[i].lower()) for i, k in enumerate(keys))
    assert new[2].isupper() and len({new[1][i:i + 128] for i in range(0, 512, 128)}) == 4


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(700, 8)).round(1).astype("f4")
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(700, None), (701, [1.0, None]), (702, [float("nan")] * 8), (None, [0.0] * 8)]
    table = topk.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = sorted(map(tuple, topk.search(table.where("vec_id % 50 = 0"), table, block_rows=300, query_rows=4).collect()))
    whole = np.floor(vectors.astype("f8") * 256).astype("i8")
    want = []
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        best = sorted((i for i in range(700) if i != q), key=lambda i: (-scores[i], i))[:5]
        want += [(q, r + 1, i, int(scores[i])) for r, i in enumerate(best)]
    assert got == want


def test_blocks_below_the_kth_score_are_not_opened(spark):
    rng = np.random.default_rng(5)
    # Twelve blocks of 100 vectors, each block around a direction of its own.
    rows = [(i, [float(x) for x in rng.normal(0, 0.05, 12) + np.eye(12)[i // 100] * 3]) for i in range(1200)]
    table = topk.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).coalesce(1).sortWithinPartitions("vec_id")
    blocks = topk.packed_blocks(table, 100)
    first = topk.first_answers(table.where("vec_id % 50 = 0"), blocks, 5, 256)
    assert blocks.count() == 12 and first.count() >= 12
    assert topk.open_blocks(first.drop("found"), blocks).count() == 0


def test_search_of_odd_vectors(spark):
    rows = [(0, []), (1, []), (0, [1.0]), (2, [1.0, 2.0]), (3, [1.0, 2.0]), (3, [1.0, 2.0]), (4, [0.0, -1.0]), (5, [7.0])]
    table = topk.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), scale=1)
    got = {tuple(r) for r in topk.search(table, table).collect()}
    # The repeated id 0 asks once, with its smaller, empty vector; the repeated row 3 answers twice.
    assert got == {(0, 1, 1, 0), (1, 1, 0, 0), (2, 1, 3, 5), (2, 2, 3, 5), (2, 3, 4, -2), (3, 1, 2, 5), (3, 2, 4, -2),
                   (4, 1, 2, -2), (4, 2, 3, -2), (4, 3, 3, -2), (5, 1, 0, 7)}
    assert topk.search(table.limit(0), table).count() == topk.search(table, table.limit(0)).count() == 0
