"""Plan shape: no Python in the data path, no cartesian products, filters at the scan."""

from __future__ import annotations

import inspect

import pytest

from carryover import jobs

WRITES_OR_STREAMS = {
    "migration_bundle", "migration_bundle_resume", "cohort_copy", "candidate_export_stream",
    "changed_requisitions_stream", "email_export_stream",
}
PLAIN_JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in WRITES_OR_STREAMS
)


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_python_udf_and_no_cartesian_product(spark, sf001, name):
    plan = executed_plan(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_log_filter_reaches_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = executed_plan(jobs.requisitions_changed_since(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "log_entry_type_id" in line)
    assert "PushedFilters" in scan and "EqualTo(log_entry_type_id,1)" in scan and "GreaterThan(created_on" in scan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = executed_plan(jobs.primary_phone(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "ReadSchema: struct<cand_id:bigint,phones:" in scan
    assert "first_name" not in scan


@pytest.mark.parametrize("name", ["candidate_export", "candidate_fields_export", "manifest_linked_files", "manifest_unlinked_files"])
def test_rows_are_finished_before_they_repeat_per_application(spark, sf001, name):
    """Above the last join there are as many rows as the file has: none is compared or formatted there."""
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    above = plan[:plan.index("Join ")]
    assert "Aggregate" not in above and "hour(" not in above
