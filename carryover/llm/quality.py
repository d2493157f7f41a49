"""Quality rules: an ordered list of threshold rules learned from labelled documents.

Text statistics are Spark expressions.  Rules are learned by sequential covering: a rule grows
one threshold at a time on two thirds of the labelled rows, is pruned on the other third, and the
rows it covers leave the table before the next rule is grown.  Every step asks Spark for the label
counts per feature and threshold, a table whose size depends on the features alone, so all
labelled rows take part however many there are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.llm.common import bind, stored, words

WINDOW = 5  # words in a window that counts as repeated
PIECE = 100  # words that are compared with each other for distinctness; a whole text repeats more words the longer it is

# What the rules may look at: name -> expression over the statistics.
FEATURES = {
    "words": "n_words",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_in_pieces / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}


@dataclass(frozen=True)
class Condition:
    feature: int
    cut: int
    above: bool


@dataclass(frozen=True)
class Rule:
    """All conditions must hold: (feature, threshold, at least or below)."""

    conditions: tuple[tuple[str, float, bool], ...]

    def text(self) -> str:
        return " and ".join(f"{f} {'>=' if above else '<'} {cut:.6g}" for f, cut, above in self.conditions)

    def column(self) -> Column:
        tests = [F.expr(FEATURES[f]) >= cut if above else F.expr(FEATURES[f]) < cut for f, cut, above in self.conditions]
        return reduce(lambda a, b: a & b, tests)


def _covered(starts: Column) -> Column:
    """Words under at least one of the windows that begin at the sorted positions ``starts``."""
    steps = F.transform(starts, lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, j + 1), p + WINDOW) - p))
    return F.aggregate(steps, F.lit(0), lambda total, n: total + n)


def _repeated(hashes: Column) -> Column:
    """Words in windows that occur at least twice, the first occurrence included."""
    windows = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))

    def marked(ordered: Column) -> Column:
        again = F.filter(ordered, lambda e, j: (F.get(ordered, j + 1)["h"] == e["h"])
                         | ((j > 0) & (F.get(ordered, j - 1)["h"] == e["h"])))
        return bind(F.sort_array(F.transform(again, lambda e: e["i"])), _covered)

    return bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(
        bind(F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), marked)))


def _distinct_in_pieces(hashes: Column) -> Column:
    """Distinct words of every successive piece of the text, added up."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(hashes), F.lit(1)), F.lit(PIECE))
    return F.aggregate(starts, F.lit(0), lambda total, at: total + F.size(F.array_distinct(F.slice(hashes, at, F.lit(PIECE)))))


def _only(text: Column, kept: str) -> Column:
    """How many characters of the class ``kept`` the text has."""
    return F.char_length(F.regexp_replace(text, f"[^{kept}]+", ""))


def text_statistics(docs: DataFrame, *keep: str, text: str = "text") -> DataFrame:
    """``keep`` columns plus counts of each document's whole text (long).

    A null text counts as empty: every statistic is 0.  A line counts when it has a word.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    by_word = bind(words(t), lambda w: F.struct(
        F.size(w).alias("n_words"), F.char_length(F.array_join(w, "")).alias("word_chars"),
        bind(F.transform(w, lambda x: F.xxhash64(x)), lambda h: F.struct(
            _distinct_in_pieces(h).alias("n_distinct_in_pieces"), _repeated(h).alias("n_repeat_words"))).alias("h")))
    by_line = bind(F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    counted = docs.select(*keep, by_word.alias("_w"), by_line.alias("_l"), _only(t, "#*$%&|<>").alias("n_symbols"),
                          _only(t, "!?").alias("n_marks"), _only(t, r"\p{Lu}").alias("n_capitals"))
    counts = ["_w.n_words", "_w.word_chars", "n_symbols", "_l.n_dup_lines", "_w.h.n_repeat_words",
              "_w.h.n_distinct_in_pieces", "_l.n_lines", "n_marks", "n_capitals"]
    return counted.select(*keep, *[F.col(c).cast("long").alias(c.split(".")[-1]) for c in counts])


def base_failed() -> Column:
    """Too short, or more than a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _bin(value: Column, cuts: list[float]) -> Column:
    """How many of the cuts the value reaches."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= value))


def _holds(c: Condition) -> Column:
    level = F.col("bins")[c.feature]
    return level >= c.cut if c.above else level < c.cut


def _all(conditions: list[Condition]) -> Column:
    return reduce(lambda a, b: a & b, map(_holds, conditions), F.lit(True))


def _gain(p: int, n: int, p0: int, n0: int) -> float:
    """Information gained about the rejected rows that stay covered."""
    return p * (log2(p / (p + n)) - log2(p0 / (p0 + n0))) if p else 0.0


def _best_condition(rows: DataFrame) -> tuple[float, Condition] | None:
    """The threshold that adds most information, from counts per feature and bin."""
    counts = (rows.select("bad", F.posexplode("bins").alias("f", "bin")).groupBy("f", "bin")
              .agg(F.sum("bad").alias("p"), F.count("*").alias("n")).collect())
    by_feature: dict[int, dict[int, tuple[int, int]]] = {}
    for r in counts:
        by_feature.setdefault(r["f"], {})[r["bin"]] = (r["p"], r["n"] - r["p"])
    best = None
    for f, bins in sorted(by_feature.items()):
        p0, n0 = (sum(v[k] for v in bins.values()) for k in (0, 1))
        if not p0 or not n0:
            return None
        p = n = 0
        for b in sorted(bins)[:-1]:
            p, n = p + bins[b][0], n + bins[b][1]
            for above, pp, nn in ((False, p, n), (True, p0 - p, n0 - n)):
                found = (_gain(pp, nn, p0, n0), Condition(f, b + 1, above))
                if best is None or found[0] > best[0]:
                    best = found
    return best if best and best[0] > 0 else None


def learn_rules(statistics: DataFrame, labels: DataFrame, max_rules: int = 8, max_conditions: int = 3,
                bins: int = 32, min_precision: float = 0.95, min_rows: int = 5) -> list[Rule]:
    """Learn the rules that reject low-quality documents.

    ``statistics``: doc_id and the columns of :func:`text_statistics`; ``labels``: doc_id, quality
    (0 low, 1 good).  Labels without id or quality are ignored, contradicting ones count as good.
    A rule is kept while at least ``min_precision`` of the labelled rows it covers are low quality.
    Without labels of both kinds there are no rules.
    """
    quality = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    values = F.array(*[F.expr(e).cast("double") for e in FEATURES.values()])
    rows = stored(statistics.join(quality, "doc_id").select(
        values.alias("v"), (F.col("quality") == 0).cast("int").alias("bad"),
        (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held")), "labelled")
    shares = [(i + 1) / bins for i in range(bins - 1)]
    found = rows.agg(*[F.percentile_approx(F.col("v")[i], shares, 1000).alias(f) for i, f in enumerate(FEATURES)]).first()
    if found[0] is None:
        return []
    cuts = [sorted(set(found[f])) for f in FEATURES]
    binned = F.array(*[_bin(F.col("v")[i], c) for i, c in enumerate(cuts)])
    left = stored(rows.select("bad", "held", binned.alias("bins")), "binned")
    rules: list[Rule] = []
    while len(rules) < max_rules:
        grown: list[Condition] = []
        while len(grown) < max_conditions and (best := _best_condition(left.where(~F.col("held")).where(_all(grown)))):
            grown.append(best[1])
        if not grown:
            break
        sizes = range(1, len(grown) + 1)
        tallies = left.agg(*[F.count(F.when(_all(grown[:k]) & t, 1)).alias(f"{name}{k}") for k in sizes for name, t in
                             (("p", F.col("bad") == 1), ("n", F.col("bad") == 0),
                              ("hp", (F.col("bad") == 1) & F.col("held")), ("hn", (F.col("bad") == 0) & F.col("held")))]).first()
        worth = {k: (tallies[f"hp{k}"] - tallies[f"hn{k}"]) / max(1, tallies[f"hp{k}"] + tallies[f"hn{k}"]) for k in sizes}
        k = max(sizes, key=lambda k: (worth[k], -k))
        p, n = tallies[f"p{k}"], tallies[f"n{k}"]
        if p < min_rows or p < min_precision * (p + n):
            break
        names = list(FEATURES)
        rules.append(Rule(tuple((names[c.feature], cuts[c.feature][c.cut - 1], c.above) for c in grown[:k])))
        left = left.where(~_all(grown[:k]))
    return rules


def decision(rules: list[Rule]) -> Column:
    """The first matching rule's text, or null: an ordered conditional expression."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(rule.column(), F.lit(rule.text())).otherwise(out)
    return out


def judge(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: its statistics, base_failed, the rule that rejects it, and kept.

    Repeated rows are judged each; a null or empty text fails the base test.
    """
    statistics = stored(text_statistics(docs, "doc_id", text=text), "statistics")
    ruled = statistics.withColumn("rule", decision(learn_rules(statistics, labels)))
    return ruled.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns.

    The statistics are worked out twice: once to learn the rules, and again to apply them to each
    document as it is read.  That costs less than shuffling the texts to meet stored verdicts.
    """
    rules = learn_rules(stored(text_statistics(docs, "doc_id"), "statistics"), labels)
    whole = docs.select(F.struct("*").alias("_row"), F.col("text").alias("_text"))
    counted = text_statistics(whole, "_row", text="_text")
    # Exploded, so that Spark counts once per document, not once for each condition of the filter.
    once = counted.select("_row", F.inline(F.array(F.struct(*[c for c in counted.columns if c != "_row"]))))
    return once.where(~base_failed() & decision(rules).isNull()).select("_row.*")
