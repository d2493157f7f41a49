"""Jobs without an exact SQL statement: sketch estimates against exact counts, and the
hierarchy walk against a brute-force walk."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carryover import jobs
from carryover.operators.hierarchy import walk_to_root


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_applicant_counts_within_five_percent(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    est = jobs.requisition_applicant_counts_approx(spark, tables_dir)
    apps = spark.read.parquet(f"{tables_dir}/applications.parquet")
    prof = spark.read.parquet(f"{tables_dir}/profiles.parquet").select("cand_profile_id", "cand_id")
    exact = apps.join(prof, "cand_profile_id", "left").groupBy("req_id").agg(
        F.count_distinct("cand_profile_id").alias("p"), F.count_distinct("cand_id").alias("c"))
    rows = est.join(exact, "req_id", "full_outer").collect()
    assert rows
    for r in rows:
        assert r["profiles_est"] is not None and r["p"] is not None
        assert abs(r["profiles_est"] - r["p"]) <= 0.05 * r["p"]
        assert abs(r["candidates_est"] - r["c"]) <= 0.05 * max(r["c"], 0)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_dedup_savings_within_two_percent(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    row = jobs.attachment_dedup_savings_approx(spark, tables_dir).collect()[0]
    canon = jobs.canonical_attachments(spark, tables_dir)
    exact = canon.where(~F.col("is_copy")).count()
    assert row["total_files"] == canon.count()
    assert abs(row["distinct_est"] - exact) <= 0.02 * exact
    assert row["copies_est"] == pytest.approx(row["total_files"] - row["distinct_est"])


def brute_force_paths(nodes):
    """Walk every chain in plain Python: nodes maps id -> (parent id or None, label)."""
    out = {}
    for start in nodes:
        seen = [start]
        cur = start
        path = nodes[start][1] or "?"
        broken = cycle = False
        while True:
            parent = nodes[cur][0]
            if parent is None:
                break
            if parent not in nodes:
                broken = True
                break
            if parent in seen:
                cycle = True
                break
            seen.append(parent)
            cur = parent
            path = (nodes[cur][1] or "?") + " > " + path
        out[start] = (len(seen) - 1, cur, path, broken, cycle)
    return out


def test_walk_to_root_handles_cycles_and_broken_links(spark):
    nodes = {
        "a": (None, "A"), "b": ("a", "B"), "c": ("b", None), "d": ("zz", "D"), "e": ("f", "E"), "f": ("e", "F"),
        "g": ("g", "G"), "h": ("e", "H"),
    }
    df = spark.createDataFrame([(k, p, lab) for k, (p, lab) in nodes.items()], "id string, parent string, label string")
    got = {r["id"]: (r["depth"], r["root"], r["path"], r["broken"], r["cycle"]) for r in walk_to_root(df).collect()}
    assert got == brute_force_paths(nodes)
    assert got["c"] == (2, "a", "A > B > ?", False, False)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_pick_list_paths_match_brute_force(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    lk = spark.read.parquet(f"{tables_dir}/lookups.parquet").collect()
    rows = {}
    for r in lk:
        key = (r["list_name"], r["value_id"])
        rows.setdefault(key, []).append(r)
    nodes = {}
    for key, rs in rows.items():
        link_row = sorted(rs, key=lambda r: (r["locale_id"] != 1, r["locale_id"]))[0]
        label = next((r["display_text"] for r in rs if r["locale_id"] == 1), None)
        parent = None
        if link_row["parent_list"] is not None and link_row["parent_value_id"] is not None:
            parent = (link_row["parent_list"], link_row["parent_value_id"])
        nodes[key] = (parent, label)
    want = brute_force_paths(nodes)
    got = {
        (r["list_name"], r["value_id"]): (r["depth"], (r["root_list"], r["root_value_id"]), r["path"], r["broken"],
                                          r["cycle"])
        for r in jobs.pick_list_paths(spark, tables_dir).collect()
    }
    assert got == want
