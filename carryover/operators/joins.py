"""Join building blocks.

Broadcast is never forced here.  Spark broadcasts a side only when its measured size is
under ``spark.sql.autoBroadcastJoinThreshold`` (checked again at run time by adaptive
execution) and falls back to a shuffle join otherwise, so a side that grows with the data
is never shipped whole to every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def restrict_to(df: DataFrame, keys: DataFrame | None, on: str | list[str]) -> DataFrame:
    """Semi join: rows of ``df`` whose key occurs in ``keys``; all of ``df`` when ``keys`` is None."""
    if keys is None:
        return df
    on = [on] if isinstance(on, str) else on
    return df.join(keys.select(*on), on=on, how="left_semi")


def exclude_keys(df: DataFrame, col: str, keys: DataFrame, key_col: str) -> DataFrame:
    """Rows whose ``col`` matches no non-null value of ``keys.key_col`` (a left anti join).

    Null keys are dropped first, so a null in ``keys`` never empties the result; a null
    ``col`` is kept because it matches nothing.
    """
    k = keys.select(F.col(key_col).alias("__k")).where(F.col("__k").isNotNull())
    return df.join(k, F.col(col) == F.col("__k"), "left_anti")


def find_unmatched(df: DataFrame, other: DataFrame, on: list[tuple[str, str]], probe: str) -> DataFrame:
    """Left join, then keep rows whose ``probe`` column of ``other`` is null.

    Keeps rows with no match and matches whose probe value is null.
    """
    cond = None
    for left, right in on:
        c = df[left] == other[right]
        cond = c if cond is None else cond & c
    return df.join(other, cond, "left").where(other[probe].isNull()).select(df["*"])


def time_bucket(ts: Column, width_seconds: int) -> Column:
    """Index of the ``width_seconds``-wide slot holding a zone-less timestamp."""
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return F.floor((days * 86_400 + seconds) / F.lit(width_seconds))


def join_within(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_ts: str,
    right_ts: str,
    tolerance_seconds: int,
) -> DataFrame:
    """Pairs with equal ``key`` whose right time lies within ``tolerance_seconds`` of the left
    time, both ends inclusive.  All matches are returned, not only the nearest.

    The range join runs as an equi-join on (key, time slot): each right row sits in the slot of
    its time, each left row is copied into the three slots its window can touch, and the exact
    bounds are then checked.  A key with very many rows is thereby split by time instead of
    comparing all of its pairs in one task.  Null times match nothing.  The two inputs must
    not share column names.
    """
    slot = "__slot"
    width = max(int(tolerance_seconds), 1)
    lt = left.where(F.col(left_ts).isNotNull()).withColumn(
        slot, F.explode(F.array(*[time_bucket(F.col(left_ts), width) + F.lit(d) for d in (-1, 0, 1)]))
    )
    rt = right.where(F.col(right_ts).isNotNull()).withColumn(slot, time_bucket(F.col(right_ts), width))
    tol = F.expr(f"INTERVAL {int(tolerance_seconds)} SECONDS")
    lt = lt.withColumnRenamed(slot, "__lslot")
    rt = rt.withColumnRenamed(slot, "__rslot")
    cond = (
        (F.col(left_key) == F.col(right_key))
        & (F.col("__lslot") == F.col("__rslot"))
        & (F.col(right_ts) >= F.col(left_ts) - tol)
        & (F.col(right_ts) <= F.col(left_ts) + tol)
    )
    return lt.join(rt, cond, "inner").drop("__lslot", "__rslot")


def update_from(target: DataFrame, source: DataFrame, on: list[str], assignments: dict[str, str]) -> DataFrame:
    """``UPDATE target SET col = source.expr FROM source`` as a join.

    Matched rows take the source's values; unmatched rows keep their own.  ``source`` must be
    unique on ``on``.
    """
    src = source.select(
        *on, *[F.col(v).alias(f"__new_{k}") for k, v in assignments.items()], F.lit(True).alias("__matched")
    )
    joined = target.join(src, on=on, how="left")
    out = joined
    for k in assignments:
        out = out.withColumn(k, F.when(F.col("__matched"), F.col(f"__new_{k}")).otherwise(F.col(k)))
    return out.drop("__matched", *[f"__new_{k}" for k in assignments]).select(*target.columns)
