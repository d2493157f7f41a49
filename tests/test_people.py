"""Duplicate candidates and references between files, against plain Python.

All people and rows are made up for these tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from carryover import jobs
from carryover.operators.groups import linked_groups
from carryover.plans.checks import FILE_REFERENCES, migration_reference_check
from carryover.plans.people import duplicate_candidates
from carryover.plans.run import MigrationRun
from carryover.sources.tables import InputTables


def keys_of(r) -> set:
    def plain(text):
        return (text or "").strip(" ").lower() or None

    found = set()
    ssn = re.sub("[^0-9]", "", r["ssn"] or "")
    if len(ssn) == 9:
        found.add(("ssn", ssn))
    if plain(r["primary_email"]):
        found.add(("mail", plain(r["primary_email"])))
    for p in r["phones"] or []:
        number = re.sub("[^0-9]", "", p["phone"] or "")
        if len(number) >= 10 and plain(r["first_name"]) and plain(r["last_name"]):
            found.add(("phone", number[-10:], plain(r["first_name"]), plain(r["last_name"])))
    return found


def people(rows) -> set:
    """(cand_id, person_id, records) by merging sets of ids."""
    holders = defaultdict(set)
    for r in rows:
        for key in keys_of(r):
            holders[key].add(r["cand_id"])
    group = {r["cand_id"]: {r["cand_id"]} for r in rows}
    for ids in holders.values():
        merged = set().union(*[group[i] for i in ids])
        for i in merged:
            group[i] = merged
    return {(i, max(g), len(g)) for i, g in group.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_duplicates_equal_merged_sets(spark, request, which):
    tables = request.getfixturevalue(which)
    got = jobs.duplicate_candidates(spark, tables).collect()
    assert sorted(map(tuple, got)) == sorted(people(spark.read.parquet(f"{tables}/candidates.parquet").collect()))


def test_duplicates_by_each_key_and_by_chains(spark, sf001):
    schema = spark.read.parquet(f"{sf001}/candidates.parquet").schema
    def phone(number):
        return [{"phone_id": 1, "phone": number, "is_primary": False}]

    rows = [
        {"cand_id": 1, "ssn": "123-45-6789"}, {"cand_id": 2, "ssn": "123456789", "primary_email": " A@x.org"},
        {"cand_id": 3, "primary_email": "a@X.org ", "first_name": "Zoë", "last_name": "Li", "phones": phone("+1 (555) 010-0000")},
        {"cand_id": 4, "first_name": "zoë ", "last_name": "LI", "phones": phone("5550100000")},
        {"cand_id": 5, "first_name": "Zoe", "last_name": "Li", "phones": phone("5550100000")},
        {"cand_id": 6, "ssn": "12345678", "primary_email": " "}, {"cand_id": 7, "ssn": "12345678", "primary_email": ""},
        {"cand_id": 8, "last_name": "Li", "phones": phone("5550100000")}, {"cand_id": 9, "last_name": "Li", "phones": phone("5550100000")},
    ]
    table = spark.createDataFrame([tuple(r.get(n) for n in schema.names) for r in rows], schema)
    got = {tuple(r) for r in duplicate_candidates(MigrationRun(InputTables(spark, sf001, {"candidates": table}))).collect()}
    assert got == {(i, 4, 4) for i in (1, 2, 3, 4)} | {(i, i, 1) for i in (5, 6, 7, 8, 9)}


def test_long_chains_are_one_group(spark):
    ids = list(range(1500))
    random.Random(1).shuffle(ids)
    links = [(ids[i + k], f"k{i}") for i in range(1499) for k in (0, 1)] + [(9000, "alone"), (9001, None), (9002, None)]
    found = linked_groups(spark.createDataFrame(links, "id long, key string")).collect()
    assert sorted(map(tuple, found)) == [(i, 1499) for i in range(1500)]


def test_references_between_files(spark):
    rows = {
        "candidate.csv": (["CANDPROFILEID", "CLIENTREQID"], [(1, "A"), (1, "a"), (2, None)]),
        "requisition.csv": (["CLIENTREQID"], [("A",), ("B",), ("B",), ("",)]),
        "cand_employment.csv": (["candprofileid"], [(1,), (3,), (3,)]),
        "cand_education.csv": (["candprofileid"], [(2,)]),
        "emails.csv": (["candprofileid"], [(None,)]),
        "attachments.csv": (["CANDPROFILEID", "CLIENTREQID"], [(1, "B"), (1, "B"), (1, "A ")]),
        "requisition_user_role.csv": (["clientReqID"], [("A",)]),
    }
    assert set(rows) == {name for reference in FILE_REFERENCES for name in reference[:2]}
    files = {name: spark.createDataFrame(data, ", ".join(f"{c} {'long' if 'profile' in c.lower() else 'string'}" for c in columns))
             for name, (columns, data) in rows.items()}
    assert Counter(map(tuple, migration_reference_check(files).collect())) == Counter([
        ("cand_employment.csv", "candidate.csv", "3", "missing", 2), ("emails.csv", "candidate.csv", "", "empty", 1),
        ("candidate.csv", "requisition.csv", "a", "missing", 1), ("candidate.csv", "requisition.csv", "", "empty", 1),
        ("attachments.csv", "requisition.csv", "B", "ambiguous", 2), ("attachments.csv", "requisition.csv", "A ", "missing", 1)])
