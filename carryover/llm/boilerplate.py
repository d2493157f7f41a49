"""Line de-duplication by spread: lines that stand on many sites are boilerplate.

Sites per line are estimated with HyperLogLog sketches that merge before and after the shuffle.
Lines whose estimate is near the threshold get an exact count of their sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.llm.common import WORD_GAP, bind, stored
from carryover.llm.key_filter import split_rows

SITES = 8  # a line on so many sites is boilerplate
WORDS = 3  # shorter lines recur by chance, so they count with the line before them
BLANKS = " \t\r\v\f"
NEAR = 0.1  # estimates within this share of the threshold are counted exactly; 6 standard errors
SKETCH_BITS = 12
KEPT_SHARE = 0.5


def _lines(text: Column) -> Column:
    """Position, key and the keys of both neighbours of every line with words.

    A line under ``WORDS`` words is keyed together with the line before it.
    """
    trimmed = F.transform(F.split(text, "\n"), lambda x, i: F.struct(i.alias("at"), F.trim(x, F.lit(BLANKS)).alias("text")))
    hashed = F.transform(F.filter(trimmed, lambda x: x["text"] != ""), lambda x: F.struct(
        x["at"].alias("at"), F.xxhash64(x["text"]).alias("key"), (F.size(F.split(x["text"], WORD_GAP, WORDS)) < WORDS).alias("short")))
    return bind(hashed, lambda h: F.transform(h, lambda x, j: F.struct(
        x["at"].alias("at"), F.when(x["short"], F.xxhash64(F.get(h, j - 1)["key"], x["key"])).otherwise(x["key"]).alias("line"),
        F.get(h, j - F.when(x["short"], 2).otherwise(1))["key"].alias("before"), F.get(h, j + 1)["key"].alias("after"))))


def boilerplate_lines(lines: DataFrame, sites: int = SITES) -> DataFrame:
    """(line, sites) of the lines on at least ``sites`` sites, from rows of (line, site).

    A null site counts as none.
    """
    spread = (lines.groupBy("line").agg(F.hll_sketch_agg(F.xxhash64("site"), F.lit(SKETCH_BITS)).alias("sketch"))
              .select("line", F.hll_sketch_estimate("sketch").alias("sites")))
    spread = stored(spread.where(F.col("sites") >= sites * (1 - NEAR)), "spread")
    near = F.col("sites") <= sites * (1 + NEAR)
    exact = (lines.join(spread.where(near).select("line"), "line", "left_semi").distinct()
             .groupBy("line").agg(F.count("site").alias("sites")).where(F.col("sites") >= sites))
    return spread.where(~near).union(exact)


def _with_cuts(docs: DataFrame, sites: int, site: str) -> DataFrame:
    """``docs`` with ``_left``, the lines that stay, null where all do."""
    row = F.xxhash64("doc_id", "text")
    rows = docs.select(row.alias("row"), F.col("doc_id").alias("id"), F.col(site).alias("site"), F.inline(_lines(F.col("text"))))
    # A line on n sites stands in n documents at least, so rarer lines need no sketch.
    frequent = rows.groupBy("line").count().where(F.col("count") >= sites).select("line")
    places = stored(rows.join(frequent, "line", "left_semi"), "frequent-lines")
    found = stored(boilerplate_lines(places.select("line", "site"), sites).select("line"), "found")
    spread = stored(places.join(found, "line", "left_semi"), "spread-lines")
    beside = [boilerplate_lines(spread.select("line", F.coalesce(side, F.lit(0)).alias("site")), sites).select("line") for side in ("before", "after")]
    varied = stored(beside[0].union(beside[1]).distinct().withColumn("varied", F.lit(True)), "varied")
    cut = stored(spread.join(varied, "line", "left").groupBy(F.col("row").alias("_key"), F.col("id").alias("_id"))
                 .agg(F.collect_set(F.when(F.col("varied"), F.col("at"))).alias("_cut"),
                      F.collect_set(F.when(F.col("varied").isNull(), F.col("at"))).alias("_copied")), "cut")
    touched, others = split_rows(docs.withColumn("_row", row), "_row", cut.select(F.col("_key").alias("key")))
    # The cuts grow with the documents, so they are never broadcast; only texts that have some are shuffled.
    same = (F.col("_row") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    marked = touched.join(cut.hint("merge"), same, "left")
    lines = F.split("text", "\n")
    own = F.filter(lines, lambda x, i: ~F.array_contains("_cut", i))
    least = F.filter(lines, lambda x, i: ~F.array_contains("_cut", i) & ~F.array_contains("_copied", i))
    shorter = marked.withColumn("_own", own).withColumn("_least", least)
    enough = F.char_length(F.array_join("_least", "\n")) >= KEPT_SHARE * F.char_length(F.array_join("_own", "\n"))
    left = F.when(F.col("_key").isNotNull(), F.when(enough, F.col("_least")).otherwise(F.col("_own")))
    return (shorter.select(*docs.columns, left.alias("_left"))
            .unionAll(others.select(*docs.columns, F.lit(None).cast("array<string>").alias("_left"))))


def remove_boilerplate(docs: DataFrame, sites: int = SITES, site: str = "source") -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, plus ``n_lines`` and ``n_removed``.

    Lines match after trimming blanks.  A line on many sites that also has many different neighbours
    on one side stands on pages of their own, and is cut everywhere.  One with the same few
    neighbours may have spread with copies of a whole text: it is cut only where at least
    ``KEPT_SHARE`` of the other characters remain, as removing near copies is another step's work.
    Null texts stay null with 0 lines.  All rows are kept, repeated ones too, and ids may be null.
    Columns of ``docs`` named n_lines or n_removed are replaced.
    """
    docs = docs.drop("n_lines", "n_removed")
    size = F.size(F.split("text", "\n"))
    text = F.when(F.col("_left").isNotNull(), F.array_join("_left", "\n")).otherwise(F.col("text"))
    return _with_cuts(docs, sites, site).select(
        *[text.alias(c) if c == "text" else F.col(c) for c in docs.columns],
        F.when(F.col("text").isNull(), 0).otherwise(size).alias("n_lines"),
        F.when(F.col("_left").isNotNull(), size - F.size("_left")).otherwise(0).alias("n_removed"))


def shortened(docs: DataFrame, count: str, sites: int = SITES, site: str = "source") -> DataFrame:
    """``docs`` with the same columns and without boilerplate lines; ``count`` is the text's number of
    characters, counted anew where lines were cut."""
    text = F.array_join("_left", "\n")
    changed = {"text": text, count: F.char_length(text).cast(docs.schema[count].dataType)}
    return _with_cuts(docs, sites, site).select(
        *[F.when(F.col("_left").isNotNull(), changed[c]).otherwise(F.col(c)).alias(c) if c in changed else F.col(c) for c in docs.columns])
