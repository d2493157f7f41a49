"""Mixing sources to target weights by pivotal rounding.

A source whose target is r times its size should see each document r times.  The whole part of r
is certain; the rest is a probability that pivotal rounding turns into yes or no: two documents
pass words between them, at random but without bias, until one is fully in or out, and the other
meets the next.  A group of documents leaves one undecided; those form the groups of the next
level, up to a single one per source, so the words taken stay at the target throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carryover.llm.common import stored, words

WEIGHTS = (5, 2, 1)  # by source in code point order, repeating
MOST = 3  # times a source may be repeated
GROUP = 256  # documents folded together
_LEAST = 1e-6  # words


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target, rows): words each source should give.

    The targets share all words by weight; none exceeds ``MOST`` times its source, and what is cut
    goes to the others by weight.  One row per source is sorted, never the documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cap = MOST * F.col("source_size")
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
               .withColumn("weight", F.array(*map(F.lit, WEIGHTS))[(F.row_number().over(by_name) - 1) % len(WEIGHTS)])
               .withColumn("full_at", cap / F.col("weight")))
    # With the sources that fill up first in front, each row's level is what the rest would get per weight.
    first = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, rest = first.rowsBetween(Window.unboundedPreceding, -1), first.rowsBetween(0, Window.unboundedFollowing)
    every = first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum(cap).over(before), F.lit(0))) / F.sum("weight").over(rest)
    levels = sources.withColumn("level", level)
    shared = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(every)["level"]
    return levels.select("source", "source_size", F.least(cap.cast("double"), shared * F.col("weight")).alias("target"), "rows")


def _fold(group: Column, row_type: str, seed: int) -> Column:
    """Fold a group's rows: {left: the undecided row, done: the decided ones}."""
    none = F.lit(None).cast(row_type)

    def meet(state: Column, new: Column) -> Column:
        old = state["left"]
        rise = F.least(old["size"] - old["part"], new["part"])
        fall = F.least(old["part"], new["size"] - new["part"])
        luck = F.pmod(F.xxhash64(F.lit(seed), old["doc_id"], new["doc_id"], old["part"]), F.lit(1 << 52)) / float(1 << 52)
        moved = F.when(luck * (rise + fall) < fall, rise).otherwise(-fall)
        a, b = old.withField("part", old["part"] + moved), new.withField("part", new["part"] - moved)
        decided = lambda x: (x["part"] < _LEAST) | (x["size"] - x["part"] < _LEAST)
        met = F.transform(F.array(F.struct(a.alias("a"), b.alias("b"))), lambda p: F.struct(
            F.when(~decided(p["a"]), p["a"]).when(~decided(p["b"]), p["b"]).otherwise(none).alias("left"),
            F.concat(state["done"], F.when(~decided(p["a"]), F.array(p["b"])).when(~decided(p["b"]), F.array(p["a"]))
                     .otherwise(F.array(p["a"], p["b"]))).alias("done")))[0]
        return F.when(old.isNull(), F.struct(new.alias("left"), state["done"].alias("done"))).otherwise(met)

    return F.aggregate(group, F.struct(none.alias("left"), F.array().cast(f"array<{row_type}>").alias("done")), meet)


def mixing_plan(docs: DataFrame, seed: int = 1) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies, taken.

    One row per input row.  ``size`` is the number of words (null text: 0) and ``taken`` is size
    times copies, at most ``MOST`` times the size.  Documents without words are kept once and take
    nothing.  A source misses its target by at most half of its last undecided document.  Equal
    input gives equal output.
    """
    sizes = stored(docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")), "sizes")
    targets = stored(source_targets(sizes), "targets")
    names = targets.withColumnRenamed("source", "_source")
    ratio = F.col("target") / F.col("source_size")
    planned = (sizes.join(names, sizes["source"].eqNullSafe(names["_source"])).drop("_source")
               .withColumn("whole", F.when(F.col("size") == 0, 1).otherwise(F.floor(ratio + 1e-12)).cast("int"))
               .withColumn("part", F.when(F.col("size") == 0, 0.0).otherwise(F.greatest(ratio - F.col("whole"), F.lit(0.0)) * F.col("size"))))
    row = F.struct("doc_id", F.col("size").cast("double").alias("size"), "part", "whole")
    left = planned.select("source", "source_size", "target", F.col("rows").alias("n"), row.alias("row"))
    row_type = left.schema["row"].dataType.simpleString()
    most = targets.agg(F.max("rows")).first()[0] or 0
    done: list[DataFrame] = []
    while True:
        groups = F.ceil(F.col("n") / GROUP)
        # The last, smallest levels fold whole sources; a group's rows are sorted, so reruns agree.
        folded = stored(left.groupBy("source", "source_size", "target", groups.alias("n"),
                                     F.pmod(F.xxhash64(F.lit(seed), "row.doc_id", "row.size"), groups).alias("g"))
                        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
                        .select("source", "source_size", "target", "n", _fold(F.col("rows"), row_type, seed).alias("f")), "mixed")
        done.append(folded.select("source", "source_size", "target", F.explode("f.done").alias("row")))
        left = folded.where("f.left is not null").select("source", "source_size", "target", "n", F.col("f.left").alias("row"))
        if most <= GROUP:
            done.append(left.drop("n"))
            break
        most = -(-most // GROUP)
    rows = done[0]
    for more in done[1:]:
        rows = rows.unionByName(more)
    copies = F.col("row.whole") + F.when(2 * F.col("row.part") > F.col("row.size"), 1).otherwise(0)
    return rows.select("row.doc_id", "source", F.col("row.size").cast("long").alias("size"), "source_size", "target",
                       copies.alias("copies")).withColumn("taken", F.col("size") * F.col("copies"))


def mix(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The mixed corpus: every document as often as the plan takes it, with all its columns.

    Rows that share an id and a source are taken together, as often as the first of them.
    """
    plan = stored(mixing_plan(docs, seed).groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source"))
                  .agg(F.max("copies").alias("_copies")).where("_copies > 0"), "copies")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    # The plan has a row for every document, so it is never broadcast.
    return (docs.join(plan.hint("merge"), same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns))
