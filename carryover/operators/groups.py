"""Groups of rows that are linked by shared keys, however long the chains of links are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.session import stored


def linked_groups(members: DataFrame) -> DataFrame:
    """(id, group): for every id in ``members (id, key)``, the highest id that it reaches through shared keys.

    In each round an id takes the highest label among all ids that share a key with it, tells the id that
    was its label before, and then takes the label of its new label.  So long chains need few rounds.
    Ids meet in one row per key, never in pairs; only whether a label has moved reaches the driver.
    """
    members = members.where("key is not null").distinct()
    shared = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    members = stored(members.join(shared, "key", "left_semi"), "members")
    labels = stored(members.select("id", F.col("id").alias("group")).distinct(), "groups")
    while True:
        best = members.join(labels, "id").groupBy("key").agg(F.max("group").alias("group"))
        found = (members.join(best, "key").groupBy("id").agg(F.max("group").alias("next"))
                 .join(labels, "id").select("id", "next", F.col("group").alias("old")))
        told = F.array(F.struct("id", "next", "old"), F.struct(F.col("old").alias("id"), "next", F.lit(None).cast("long").alias("old")))
        higher = found.select(F.inline(told)).groupBy("id").agg(F.max("next").alias("next"), F.max("old").alias("old"))
        higher = stored(higher, "groups")
        jump = higher.select(F.col("id").alias("next"), F.col("next").alias("further"))
        step = stored(higher.join(jump, "next", "left").select("id", F.coalesce("further", "next").alias("group"), "old"), "groups")
        labels = step.select("id", "group")
        if step.where(F.col("group") != F.col("old")).isEmpty():
            return labels
