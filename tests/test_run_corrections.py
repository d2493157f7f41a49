"""Cutoffs and texts in other time zones, child values without parents, resumed runs.

All rows are made up for these tests.
"""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from carryover.functions.dates import legacy_datetime_text, ntz, us_datetime_text
from carryover.operators.joins import join_within
from carryover.options import MigrationOptions
from carryover.plans import bundle
from carryover.plans.fields import _unique_names
from carryover.plans.run import MigrationRun
from carryover.sources.tables import InputTables


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_times_skipped_by_a_clock_change_keep_their_text(new_york):
    df = new_york.sql("SELECT TIMESTAMP_NTZ'2020-03-08 02:30:05' AS t UNION ALL SELECT CAST(NULL AS TIMESTAMP_NTZ)")
    got = {tuple(r) for r in df.select(us_datetime_text("t"), legacy_datetime_text("t")).collect()}
    assert got == {("2020-03-08 02:30:05 AM", "Mar  8 2020  2:30AM"), (None, None)}


def test_pairs_across_a_clock_change_are_found(new_york):
    a = new_york.sql("SELECT 1 AS a, TIMESTAMP_NTZ'2020-03-08 01:59:00' AS s")
    b = new_york.sql("SELECT 1 AS b, TIMESTAMP_NTZ'2020-03-08 02:01:00' AS t")
    assert join_within(a, b, "a", "b", "s", "t", 300).count() == 1


def test_cutoff_is_zone_less(new_york):
    assert new_york.range(1).select(ntz(datetime(2020, 8, 31)).cast("string")).first()[0] == "2020-08-31 00:00:00"


def test_resume_continues_the_last_run_only(spark, sf001, scratch, monkeypatch):
    """A complete run, changed input, an interrupted run, a resume: no file of the first run stays."""
    names = ["emails.csv", "requisition_user_role.csv"]
    out = f"{scratch}/out"
    messages = spark.read.parquet(f"{sf001}/messages.parquet")

    def run(rows):
        return MigrationRun(InputTables(spark, sf001, {"messages": rows}), MigrationOptions())

    bundle.run_bundle(run(messages.limit(0)), out, only=names, check_inputs=False)
    bundle.run_bundle(run(messages), out, only=names[1:], check_inputs=False)
    resumed = {r["output"]: r["row_count"] for r in
               bundle.run_bundle(run(messages), out, resume=True, only=names, check_inputs=False).collect()}
    assert resumed["emails.csv"] > 0


def test_a_failing_export_stops_the_run(spark, sf001, scratch, monkeypatch):
    def fail(run):
        raise RuntimeError("no rows today")

    monkeypatch.setattr(bundle, "OUTPUTS", (("emails.csv", fail),))
    with pytest.raises(RuntimeError, match="no rows today"):
        bundle.run_bundle(MigrationRun.open(spark, sf001), f"{scratch}/out", only=["emails.csv"], check_inputs=False)


def test_column_names_differ_when_case_is_ignored():
    assert _unique_names(["Salary", "salary", "salary_2", "CandID"], ["CandID"]) == ["Salary", "salary_2", "salary_2_2", "CandID_2"]


@pytest.mark.parametrize("column, message", [
    ("CAST(req_id AS STRING)", "requisition_log.req_id is string, not bigint"),
    ("CAST(NULL AS BIGINT)", "requisition_log.null_key"),
])
def test_changed_types_and_missing_keys_stop_the_run_before_it_writes(spark, sf001, scratch, column, message):
    run = MigrationRun.open(spark, sf001)
    log = run.tables.requisition_log.withColumn("req_id", F.expr(column))
    with pytest.raises(ValueError, match=message):
        bundle.run_bundle(run.with_table("requisition_log", log), f"{scratch}/out", only=["emails.csv"])
    assert not os.path.exists(f"{scratch}/out")
