"""Choosing the backups to restore from an inventory of snapshot files of all tenants."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.functions.dates import ntz

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _newest_first(modified: str, name: str):
    """Sort key whose minimum is the newest entry, ties broken by the lowest name."""
    return F.struct(
        (-F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), F.col(modified))).alias("age"),
        F.col(name).alias("name"),
        F.col(modified).alias("modified"),
    )


def latest_snapshots(
    inventory: DataFrame,
    tenant: str = "tenant",
    kind: str = "kind",
    name: str = "name",
    modified: str = "modified",
    not_before: datetime = datetime(2001, 1, 1),
) -> DataFrame:
    """(tenant, full_name, full_modified, diff_name, diff_modified) per tenant with a full snapshot.

    The newest 'FULL' entry, and the newest 'DIFF' entry strictly newer than it (null when
    none); ties go to the lowest name.  Both choices are min-aggregations that combine
    map-side, so a tenant with a third of all entries never lands whole in one task.
    """
    inv = inventory.where(
        F.col(tenant).isNotNull() & F.col(modified).isNotNull()
        & (F.col(modified) > ntz(not_before))
    )
    full = (
        inv.where(F.col(kind) == F.lit("FULL"))
        .groupBy(tenant)
        .agg(F.min(_newest_first(modified, name)).alias("f"))
        .select(F.col(tenant).alias("tenant"), F.col("f.name").alias("full_name"),
                F.col("f.modified").alias("full_modified"))
    )
    diffs = inv.where(F.col(kind) == F.lit("DIFF")).select(
        F.col(tenant).alias("tenant"), F.col(name).alias("d_name"), F.col(modified).alias("d_modified")
    )
    newer = (
        diffs.join(full.select("tenant", "full_modified"), "tenant", "inner")
        .where(F.col("d_modified") > F.col("full_modified"))
        .groupBy("tenant")
        .agg(F.min(_newest_first("d_modified", "d_name")).alias("d"))
        .select("tenant", F.col("d.name").alias("diff_name"), F.col("d.modified").alias("diff_modified"))
    )
    return full.join(newer, "tenant", "left")

