"""Helpers shared by the corpus operators: word arrays, stored steps, dense ranks, components."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from carryover.session import FileSystem, new_work_dir

# Words are runs of anything but blank, tab, line feed, vertical tab, form feed, carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"


_noted: ContextVar[list[str] | None] = ContextVar("noted", default=None)


@contextmanager
def noted_steps() -> Iterator[list[str]]:
    """A list of the folders that :func:`stored` fills meanwhile."""
    folders: list[str] = []
    token = _noted.set(folders)
    try:
        yield folders
    finally:
        _noted.reset(token)


def drop_steps(docs: DataFrame, folders: list[str]) -> None:
    """Delete stored steps of this process that ``docs`` does not read."""
    read = {name for path in (docs.inputFiles() if folders else []) for name in path.split("/")}
    for folder in folders:
        if folder.rsplit("/", 1)[1] not in read:
            FileSystem(docs.sparkSession, folder).delete(folder)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows once to the shared work folder and read them back.

    Later steps read only the columns they need, and a lost executor costs a re-read of shared
    files, not a recomputation from the sources.  A stored step also has a known size, so a join of
    few rows with texts is planned as a broadcast from the start and the texts are not shuffled.
    """
    path = new_work_dir(df.sparkSession, name)
    if (noted := _noted.get()) is not None:
        noted.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it several times inside ``body``."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The text's words in order; an empty array for a null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def dense_positions(df: DataFrame, group: list[str], key: Column, name: str, slice_rows: int = 50_000, size: Column | None = None) -> DataFrame:
    """Number the rows of each group 0, 1, 2, ... without sorting a whole group in one task.

    Rows are hashed on ``key`` into slices of about ``slice_rows`` rows; each slice is numbered by
    itself and starts where the slices before it end.  ``df`` is read twice, so pass stored rows.
    With ``size``, a row takes that many numbers and gets the first of them.
    """
    slices = df.count() // slice_rows + 1
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(key), F.lit(slices)).cast("int"))
    in_slice = W.partitionBy(*group, "_slice").orderBy(key)
    earlier = in_slice.rowsBetween(W.unboundedPreceding, -1)
    row = F.row_number().over(in_slice) - 1 if size is None else F.coalesce(F.sum(size).over(earlier), F.lit(0))
    numbered = sliced.withColumn("_row", row)
    if slices == 1:
        return numbered.withColumn(name, F.col("_row").cast("long")).drop("_slice", "_row")
    counts = sliced.groupBy(*group, "_slice").agg(F.sum(F.lit(1) if size is None else size).alias("_n"))
    before = W.partitionBy(*group).orderBy("_slice").rowsBetween(W.unboundedPreceding, -1)
    starts = counts.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)],
                           F.col("_slice").alias("_s"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    same = F.col("_slice") == F.col("_s")
    for i, g in enumerate(group):
        same &= F.col(g).eqNullSafe(F.col(f"_g{i}"))
    joined = numbered.join(starts, same)
    return (joined.withColumn(name, F.col("_start") + F.col("_row"))
            .drop("_slice", "_row", "_s", "_start", *[f"_g{i}" for i in range(len(group))]))


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links (a, b)``: one row (id, component) per linked id.

    The component is its smallest id.  Every round each id takes the smallest label among its own
    and its neighbours', and passes it to the id that was its label before; then it takes the label
    of its label.  So long chains settle in few rounds, in whatever order their ids stand.  Labels
    are combined before each shuffle, and only whether one has moved reaches the driver.
    """
    both = stored(links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        own = labels.select("id", "component", F.col("component").alias("old"))
        near = (both.join(labels, F.col("b") == F.col("id")).select(F.col("a").alias("id"), "component", F.lit(None).alias("old"))
                .union(own).groupBy("id").agg(F.min("component").alias("next"), F.max("old").alias("old")))
        passed = F.struct(F.col("old").alias("id"), "next", F.lit(None).cast(labels.schema["id"].dataType).alias("old"))
        told = F.when(F.col("next") < F.col("old"), F.array(F.struct("id", "next", "old"), passed)).otherwise(F.array(F.struct("id", "next", "old")))
        lower = near.select(F.inline(told)).groupBy("id").agg(F.min("next").alias("next"), F.max("old").alias("old"))
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("further"))
        component = F.least("next", F.coalesce("further", "next"))
        step = stored(lower.join(jump, "next", "left").select("id", component.alias("component"), (component != F.col("old")).alias("moved")), "labels")
        labels = step.select("id", "component")
        if step.where("moved").isEmpty():
            return labels
