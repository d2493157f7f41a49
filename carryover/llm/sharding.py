"""Balanced label propagation: linked documents gather in the same shards, sizes stay even.

Documents that share a group are linked.  Every round, linked documents ask to move to the shards
that hold most of their group.  Quotas admit only as many as each shard can take, counting those
that leave it, and unlinked documents fill what remains: shard counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.llm.common import dense_positions, stored


def quotas(wanted: dict[tuple[int, int], int], room: list[int]) -> dict[tuple[int, int], int]:
    """The largest moves found such that no shard gains more than its room.

    ``wanted``: documents per (from, to).  Moves into an overfull shard are cut until all fit;
    cutting may leave other shards fuller, so it repeats.
    """
    admitted = dict(wanted)
    while True:
        over = [0 - r for r in room]
        for (a, b), n in admitted.items():
            over[a] -= n
            over[b] += n
        worst = max(range(len(room)), key=over.__getitem__)
        if over[worst] <= 0:
            return admitted
        for move in sorted((m for m in admitted if m[1] == worst), key=lambda m: (admitted[m], m)):
            cut = min(admitted[move], over[worst])
            admitted[move] -= cut
            over[worst] -= cut


def _wishes(linked: DataFrame, room: list[int], capacity: int, shards: int) -> DataFrame:
    """``linked`` with the shard each document wants.

    A group aims at its fullest shards that have room, as many as it needs.  Members in one of them
    stay, and so do members of a group larger than a shard in the shards it has filled.
    """
    open_ = F.array(*[F.lit(r > capacity // 100) for r in room])
    cells = (linked.groupBy("group", "shard").agg(F.count("*").alias("n"))
             .withColumn("open", open_[F.col("shard")])
             .withColumn("cell", F.when(F.col("open"), F.struct("n", F.xxhash64("group", "shard").alias("tie"), "shard"))))
    needed = F.ceil(F.col("n_open") / max(1, capacity)).cast("int")
    aims = (cells.groupBy(F.col("group").alias("_group"))
            .agg(F.sort_array(F.collect_list("cell"), asc=False).alias("cells"), F.sum("n").alias("n"), F.count("*").alias("parts"),
                 F.coalesce(F.sum(F.when(F.col("open"), F.col("n"))), F.lit(0)).alias("n_open"))
            .select("_group", F.transform(F.slice("cells", 1, needed), lambda c: c["shard"]).alias("aims"),
                    (F.col("n") > capacity).alias("large"), F.col("parts")))
    # A small group spread over full shards alone meets in another that has room.
    with_room = [s for s, r in enumerate(room) if r > capacity // 100]
    if with_room:
        elsewhere = F.array(F.array(*map(F.lit, with_room))[F.pmod(F.xxhash64("_group"), F.lit(len(with_room))).cast("int")])
        lost = (F.size("aims") == 0) & (F.col("parts") > 1) & ~F.col("large")
        aims = aims.withColumn("aims", F.when(lost, elsewhere).otherwise(F.col("aims")))
    stays = (F.size("aims") == 0) | F.array_contains("aims", F.col("shard")) | (F.col("large") & ~open_[F.col("shard")])
    pick = F.get("aims", F.pmod(F.xxhash64("key"), F.size("aims")).cast("int"))
    return (linked.join(aims, F.col("group") == F.col("_group"), "left")
            .withColumn("to", F.when(stays, F.col("shard")).otherwise(pick)).drop("_group", "aims", "large", "parts"))


def _moved(moving: DataFrame, admitted: dict[tuple[int, int], int], shards: int) -> DataFrame:
    """``moving`` in the shards they are in afterwards: as many as admitted move, by whole groups.

    Groups take their turns by size, so only the one that a quota cuts needs its members numbered.
    """
    pair = ["shard", "to"]
    limit = F.create_map(*[F.lit(x) for (a, b), n in admitted.items() for x in (a * shards + b, n)])[F.col("shard") * shards + F.col("to")]
    parts = stored(moving.groupBy(*pair, "group").agg(F.count("*").alias("_members")), "parts")
    turns = dense_positions(parts, pair, F.struct(F.xxhash64("group"), "group"), "_first", size=F.col("_members"))
    share = turns.select(*pair, "group", "_members", F.greatest(F.lit(0), F.least("_members", limit - F.col("_first"))).alias("_admitted"))
    judged = stored(moving.join(share, [*pair, "group"]), "judged")
    cut = F.col("_admitted").between(1, F.col("_members") - 1)
    numbered = dense_positions(judged.where(cut), pair, F.struct("key"), "_turn")
    turned = judged.where(~cut).withColumn("_turn", F.lit(0).cast("long")).unionByName(numbered)
    return turned.withColumn("shard", F.when(F.col("_turn") < F.col("_admitted"), F.col("to")).otherwise(F.col("shard"))).drop("_members", "_admitted", "_turn")


def balanced_shards(nodes: DataFrame, shards: int, rounds: int = 8) -> DataFrame:
    """Put every row of ``nodes`` into a shard: adds ``shard`` (int) and ``slot`` (0, 1, ... per shard).

    ``nodes`` has ``key`` (orders rows; repeated keys are fine) and ``group`` (null: not linked).
    Row counts of the shards differ by one at most.  A group larger than a shard fills several.
    """
    nodes = stored(nodes, "nodes")
    total = nodes.count()
    capacity = [total // shards + (s < total % shards) for s in range(shards)]
    sizes = (nodes.where("group is not null").groupBy(F.col("group").alias("_group")).agg(F.count("*").alias("_n")).where("_n > 1"))
    marked = stored(nodes.join(sizes, F.col("group") == F.col("_group"), "left").drop("_group"), "marked")
    start = dense_positions(marked.where("_n is not null").drop("_n"), [], F.struct("key", "group"), "position")
    linked = stored(start.withColumn("shard", (F.col("position") % shards).cast("int")).drop("position"), "linked")
    for _ in range(rounds):
        load = {r["shard"]: r["count"] for r in linked.groupBy("shard").count().collect()}
        room = [c - load.get(s, 0) for s, c in enumerate(capacity)]
        wishes = stored(_wishes(linked, room, capacity[-1], shards), "wishes")
        asked = {(r["shard"], r["to"]): r["count"] for r in wishes.where("shard <> to").groupBy("shard", "to").count().collect()}
        admitted = quotas(asked, room)
        if not any(admitted.values()):
            break
        moving = _moved(wishes.where("shard <> to"), admitted, shards)
        linked = stored(wishes.where("shard = to").unionByName(moving).drop("to"), "linked")
    load = {r["shard"]: r["count"] for r in linked.groupBy("shard").count().collect()}
    filled, ends = 0, []
    for s, c in enumerate(capacity):
        filled += c - load.get(s, 0)
        ends.append(filled)
    free = dense_positions(marked.where("_n is null").drop("_n"), [], F.struct("key", "group"), "position")
    ends_column = F.array(*[F.lit(e).cast("long") for e in ends])
    free = free.withColumn("shard", F.size(F.filter(ends_column, lambda e: e <= F.col("position")))).drop("position")
    placed = stored(linked.unionByName(free), "placed")
    return dense_positions(placed, ["shard"], F.struct("key", "group"), "slot")
