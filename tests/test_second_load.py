"""Differences of two loads, reconciliation, waves, and outputs that later runs start from.

All rows are made up for these tests.
"""

from __future__ import annotations

import glob
import os
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from carryover.functions.digest import row_digest
from carryover import jobs
from carryover.options import MigrationOptions
from carryover.plans import attachments, fields, mail, waves
from carryover.plans.candidates import candidate_export
from carryover.plans.run import MigrationRun
from carryover.sources.tables import InputTables
from carryover.sources.versions import current_versions, publish_table, publish_version, read_published


def bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def made_up(spark, sf001, table, rows):
    """A table of the input's schema with the named values, null elsewhere."""
    schema = spark.read.parquet(f"{sf001}/{table}.parquet").schema
    return spark.createDataFrame([tuple(r.get(n) for n in schema.names) for r in rows], schema)


def test_reconciliation_accounts_for_every_row(spark, odd):
    report = jobs.migration_reconciliation(spark, odd)
    for source, rows in report.groupBy("source").agg(F.sum("source_rows")).collect():
        assert rows == spark.read.parquet(f"{odd}/{source}.parquet").count(), source


def test_waves_load_everything_once_and_can_be_repeated(spark, sf001, scratch):
    run = MigrationRun.open(spark, sf001)
    target = f"{scratch}/waves"
    entries = bag(waves.migration_waves(run, target))
    assert max(Counter((entity, key) for entity, key, _ in entries.elements()).values()) == 1
    early = {(entity, key) for entity, key, wave in entries if wave < 3}
    assert {key for entity, key in early if entity == "requisition"} == {r[0] for r in run.requisition_cohort.collect()}
    assert {key for entity, key in early if entity == "profile"} == {r[0] for r in run.profile_cohort.collect()}

    def rows_in_files():
        lines = [open(p, encoding="utf-8-sig", newline="").read() for folder in current_versions(spark, f"{target}/candidate.csv").values()
                 for p in glob.glob(f"{folder}/part-*")]
        return sum(text.count("\r\n") for text in lines) - len(waves.WAVES)

    unfiltered = candidate_export(MigrationRun(run.tables, MigrationOptions(cohort_filter=False))).count()
    assert rows_in_files() == unfiltered
    waves.run_wave(run, 2, target)
    assert bag(read_published(spark, f"{target}/list")) == entries and rows_in_files() == unfiltered


def test_a_wave_needs_the_ones_before_it(spark, sf001, scratch):
    with pytest.raises(ValueError, match="needs the waves before"):
        waves.run_wave(MigrationRun.open(spark, sf001), 2, f"{scratch}/waves")


def test_repeated_append_adds_nothing_and_readers_keep_their_version(spark, scratch):
    target = f"{scratch}/table"
    assert read_published(spark, target) is None
    publish_table(spark.range(3), target, "run 1/a")
    before = read_published(spark, target)
    publish_table(spark.range(3, 5), target, "run 2")
    publish_table(spark.range(3, 5), target, "run 2")
    assert bag(before) == Counter({(0,): 1, (1,): 1, (2,): 1})
    assert bag(read_published(spark, target)) == Counter({(n,): 1 for n in range(5)})
    assert bag(read_published(spark, target, ["run 2"])) == Counter({(3,): 1, (4,): 1})


def test_a_failed_write_leaves_the_published_rows(spark, scratch):
    def fail(folder):
        os.makedirs(folder)
        raise RuntimeError("disk full")

    target = f"{scratch}/table"
    publish_table(spark.range(1), target)
    with pytest.raises(RuntimeError, match="disk full"):
        publish_version(spark, target, fail)
    assert read_published(spark, target).count() == 1


def test_second_run_of_the_stored_mapping_keeps_everything(spark, sf001, scratch):
    run = MigrationRun.open(spark, sf001)
    first = attachments.refresh_stored_mapping(run, f"{scratch}/mapping")
    second = attachments.refresh_stored_mapping(run, f"{scratch}/mapping")
    assert {r[0] for r in first.select("change").distinct().collect()} == {"new", "moved", "kept"}
    assert [r[0] for r in second.select("change").distinct().collect()] == ["kept"]
    assert bag(second.drop("change")) == bag(first.drop("change"))


def test_unmigrated_attachments_and_their_reasons(spark, sf001):
    """One candidate with a profile in the cohort; no upload is near it, so files go by canonical copy."""
    files = [{"cand_attachment_id": i, "cand_id": 1, "attachment_type_id": kind, "file_name": name, "content_hash": content}
             for i, kind, name, content in ((1, 1, "a.pdf", "x"), (2, None, "a.pdf", "x"), (3, 99, "b.pdf", None),
                                            (4, 1, None, "y"), (5, 1, "noext", None))]
    tables = {
        "attachments": made_up(spark, sf001, "attachments", files),
        "candidates": made_up(spark, sf001, "candidates", [{"cand_id": 1}]),
        "profiles": made_up(spark, sf001, "profiles", [{"cand_profile_id": 10, "cand_id": 1}]),
        "applications": made_up(spark, sf001, "applications", [{"cand_profile_id": 10, "req_id": 5, "folder_id": 1}]),
        "requisitions": made_up(spark, sf001, "requisitions", [{"req_id": 5, "client_req_id": "R5", "req_status_id": 1}]),
        "lookups": made_up(spark, sf001, "lookups", [{"list_name": "AttachmentType", "value_id": 1, "locale_id": 2}]),
    }
    rows = attachments.unmigrated_attachments(MigrationRun(InputTables(spark, sf001, tables))).collect()
    assert {(r["cand_attachment_id"], r["canonical_id"], r["reason"]) for r in rows} == {
        (3, 3, "unknown type"), (4, 4, "no file name")}


def test_mails_a_microsecond_apart_both_stay(spark, sf001):
    times = [datetime(2020, 1, 1, 12, 0, 0, n) for n in (1, 2, 2)]
    messages = [{"message_id": i, "organization_id": 1, "subject": "s", "sent_on": t, "candidate_ids": [1], "req_ids": [5]}
                for i, t in enumerate(times)]
    applied = spark.createDataFrame([(1, 5, 10)], "cand_id long, req_id long, cand_profile_id long")
    tables = {
        "messages": made_up(spark, sf001, "messages", messages),
        "candidates": made_up(spark, sf001, "candidates", [{"cand_id": 1}]),
        "profiles": made_up(spark, sf001, "profiles", [{"cand_profile_id": 10, "cand_id": 1}]),
        "applications": made_up(spark, sf001, "applications", [{"cand_profile_id": 10, "req_id": 5, "folder_id": 1}]),
        "requisitions": made_up(spark, sf001, "requisitions", [{"req_id": 5, "req_status_id": 1}]),
    }
    run = MigrationRun(InputTables(spark, sf001, tables))
    assert mail.email_export(run).count() == 2
    assert mail.email_rows(run, run.tables.messages, False, applied).distinct().count() == 2


def test_candidate_fields_have_a_row_for_each_declared_veteran_status(spark, sf001):
    declared = made_up(spark, sf001, "post_offer_veterans", [{"cand_id": 1}, {"cand_id": 1, "veteran_status_id": 3}])
    tables = {
        "post_offer_veterans": declared,
        "candidates": made_up(spark, sf001, "candidates", [{"cand_id": 1, "city": "Uvu"}, {"cand_id": 2, "city": "Oro"}]),
        "profiles": made_up(spark, sf001, "profiles", [{"cand_profile_id": 10, "cand_id": 1}, {"cand_profile_id": 20, "cand_id": 2}]),
        "applications": made_up(spark, sf001, "applications", [{"cand_profile_id": p, "req_id": 5, "folder_id": 1} for p in (10, 20)]),
        "requisitions": made_up(spark, sf001, "requisitions", [{"req_id": 5, "client_req_id": "R5 ", "req_status_id": 1}]),
    }
    got = fields.candidate_fields_export(MigrationRun(InputTables(spark, sf001, tables)))
    assert bag(got.select("CandID", "ClientReqID", "City")) == Counter({(1, "R5", "Uvu"): 2, (2, "R5", "Oro"): 1})


def test_exports_of_one_run_do_not_shuffle_its_applications_again(spark, sf001):
    run = MigrationRun(InputTables(spark, sf001), reuse_cohorts=True)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = run.export_applications.join(run.tables.profiles, "cand_profile_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan


def test_row_digests_are_short_and_tell_rows_apart(spark):
    """They are stored and shuffled for every row of both loads, and do not compress."""
    rows = spark.createDataFrame([(1, None), (1, ""), (None, "1"), (1, None)], "a long, b string")
    digests = [bytes(r[0]) for r in rows.select(row_digest(rows)).collect()]
    assert {len(d) for d in digests} == {16}
    assert digests[0] == digests[3] and len(set(digests)) == 3
