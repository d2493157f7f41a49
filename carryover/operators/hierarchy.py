"""Walking parent links upward, level by level, with cycle and broken-link detection.

Each level joins the still-active chains to the parent links once (a distributed join; the
driver only checks whether any chain is still active), and the state is checkpointed after
every level so the lineage stays one level deep however tall the hierarchy is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.session import materialize

PATH_SEPARATOR = " > "
MISSING_LABEL = "?"


def walk_to_root(nodes: DataFrame, max_levels: int | None = None) -> DataFrame:
    """Follow parent links from every node to the top.

    ``nodes``: one row per node with ``id`` (any comparable value, e.g. a struct), ``parent``
    (the parent's id, or null for a top node) and ``label``.

    Returns (id, depth, root, path, broken, cycle): ``depth`` counts the ancestors reached,
    ``root`` is the topmost one reached (the node itself at depth 0), ``path`` joins the
    labels from that top down to the node, ``broken`` marks a parent id with no node and
    ``cycle`` a parent already on the chain.  ``max_levels`` only bounds the loop; by default
    it is the number of nodes, which no acyclic chain can exceed.
    """
    links = nodes.select("id", "parent", F.coalesce(F.col("label"), F.lit(MISSING_LABEL)).alias("label"))
    state = links.select(
        F.col("id").alias("start"),
        F.col("id").alias("cur"),
        F.col("parent").alias("next"),
        F.lit(0).alias("depth"),
        F.col("label").alias("path"),
        F.array(F.col("id")).alias("seen"),
        F.lit(False).alias("broken"),
        F.lit(False).alias("cycle"),
        F.col("parent").isNull().alias("done"),
    )
    state = materialize(state)
    step = links.select(
        F.col("id").alias("next"), F.col("parent").alias("next_parent"), F.col("label").alias("next_label"),
        F.lit(True).alias("found"),
    )
    levels = 0
    limit = max_levels
    while not state.where(~F.col("done")).isEmpty():
        if limit is None:
            limit = nodes.count()
        levels += 1
        if levels > limit + 1:
            raise RuntimeError("hierarchy walk did not finish; parent links are inconsistent")
        finished = state.where(F.col("done"))
        active = state.where(~F.col("done")).join(step, "next", "left")
        missing = active.where(F.col("found").isNull()).select(
            "start", "cur", "next", "depth", "path", "seen", F.lit(True).alias("broken"), "cycle",
            F.lit(True).alias("done"),
        )
        present = active.where(F.col("found").isNotNull())
        looped = present.where(F.array_contains("seen", F.col("next"))).select(
            "start", "cur", "next", "depth", "path", "seen", "broken", F.lit(True).alias("cycle"),
            F.lit(True).alias("done"),
        )
        moved = present.where(~F.array_contains("seen", F.col("next"))).select(
            "start",
            F.col("next").alias("cur"),
            F.col("next_parent").alias("next"),
            (F.col("depth") + 1).alias("depth"),
            F.concat(F.col("next_label"), F.lit(PATH_SEPARATOR), F.col("path")).alias("path"),
            F.concat(F.col("seen"), F.array(F.col("next"))).alias("seen"),
            "broken", "cycle",
            F.col("next_parent").isNull().alias("done"),
        )
        state = materialize(finished.unionByName(missing).unionByName(looped).unionByName(moved))
    return state.select(
        F.col("start").alias("id"), "depth", F.col("cur").alias("root"), "path", "broken", "cycle"
    )
