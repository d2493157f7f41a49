"""Account for every source row: exported, or the first reason why not."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.operators.mapping import labels
from carryover.plans.mail import message_application_pairs
from carryover.plans.run import MigrationRun

EXPORTED = "exported"


def _marked(df: DataFrame, keys: DataFrame, column: str, mark: str) -> DataFrame:
    """``df`` with a boolean ``mark``: whether ``column`` occurs among the one-column ``keys``."""
    known = keys.toDF(column).distinct().withColumn(f"__{mark}", F.lit(True))
    return df.join(known, column, "left").withColumn(mark, F.col(f"__{mark}").isNotNull()).drop(f"__{mark}")


def count_outcomes(rows: DataFrame, source: str, needs: list[tuple[str, Column]]) -> DataFrame:
    """(source, outcome, source_rows): how many of ``rows`` end at each of ``needs``.

    ``needs`` are (outcome, condition) in the order an export applies them.  A row that fails a
    condition ends there; one that meets them all is 'exported'.  So each row counts once.
    """
    outcome = F.coalesce(*[F.when(~F.coalesce(ok, F.lit(False)), name) for name, ok in needs], F.lit(EXPORTED))
    return rows.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("source_rows")).select(
        F.lit(source).alias("source"), "outcome", "source_rows")


def _label_ids(run: MigrationRun, list_name: str) -> DataFrame:
    return labels(run.tables.lookups, list_name, run.options.locale_id, "value_id").select("value_id")


def applications_outcomes(run: MigrationRun) -> DataFrame:
    t, o = run.tables, run.options
    profiles = _marked(t.profiles.select("cand_profile_id", "cand_id"), t.candidates.select("cand_id"), "cand_id", "has_candidate")
    profiles = _marked(profiles, run.profile_cohort.select("cand_profile_id"), "cand_profile_id", "in_cohort")
    profiles = profiles.select("cand_profile_id", "has_candidate", "in_cohort", F.lit(True).alias("has_profile"))
    reqs = _marked(t.requisitions.select("req_id", "workflow_id"), _label_ids(run, "Workflow"), "workflow_id", "has_workflow")
    reqs = reqs.select("req_id", "has_workflow", F.lit(True).alias("has_requisition"))
    apps = t.applications.select("cand_profile_id", "req_id", "folder_id")
    rows = _marked(apps, _label_ids(run, "Folder"), "folder_id", "has_folder").join(reqs, "req_id", "left").join(profiles, "cand_profile_id", "left")
    return count_outcomes(rows, "applications", [
        ("no profile", F.col("has_profile")),
        ("no candidate", F.col("has_candidate")),
        ("no requisition", F.col("has_requisition")),
        ("placeholder", F.col("req_id") != o.placeholder_req_id),
        ("no label", F.col("has_folder") & F.col("has_workflow")),
        ("outside cohort", F.col("in_cohort")),
    ])


def history_outcomes(run: MigrationRun) -> DataFrame:
    t = run.tables
    profiles = _marked(t.profiles.select("cand_profile_id", "is_static"), run.profile_cohort.select("cand_profile_id"), "cand_profile_id", "in_cohort")
    rows = t.profile_history.select("cand_profile_id", "kind").join(
        profiles.withColumn("has_profile", F.lit(True)), "cand_profile_id", "left")
    return count_outcomes(rows, "profile_history", [
        ("unknown kind", F.col("kind").isin("employment", "education")),
        ("no profile", F.col("has_profile")),
        ("outside cohort", F.col("in_cohort")),
        ("static profile", (F.col("kind") == "employment") | ~F.col("is_static")),
    ])


def requisitions_outcomes(run: MigrationRun) -> DataFrame:
    t, o = run.tables, run.options
    rows = t.requisitions.select("req_id", "created_by_user_id", "workflow_id", "location_id", "req_status_id")
    rows = _marked(rows, run.requisition_cohort, "req_id", "in_cohort")
    rows = _marked(rows, t.staff_users.select("user_id"), "created_by_user_id", "has_creator")
    lists = {"workflow_id": "Workflow", "location_id": "Location", "req_status_id": "ReqStatus"}
    for column, list_name in lists.items():
        rows = _marked(rows, _label_ids(run, list_name), column, f"has_{column}")
    return count_outcomes(rows, "requisitions", [
        ("placeholder", F.col("req_id") != o.placeholder_req_id),
        ("outside cohort", F.col("in_cohort")),
        ("no creator", F.col("has_creator")),
        ("no label", reduce(Column.__and__, [F.col(f"has_{column}") for column in lists])),
    ])


def messages_outcomes(run: MigrationRun) -> DataFrame:
    pairs = _marked(message_application_pairs(run), run.profile_cohort.select("cand_profile_id"), "cand_profile_id", "in_cohort")
    matched = pairs.groupBy("message_id").agg(F.max("in_cohort").alias("in_cohort")).withColumn("applies", F.lit(True))
    rows = run.tables.messages.select("message_id", "organization_id").join(matched, "message_id", "left")
    return count_outcomes(rows, "messages", [
        ("other tenant", F.col("organization_id") == run.options.tenant_organization_id),
        ("no application", F.col("applies")),
        ("outside cohort", F.col("in_cohort")),
    ])


def migration_reconciliation(run: MigrationRun) -> DataFrame:
    """(source, outcome, source_rows) for applications, history lines, requisitions and messages.

    The outcomes of a source add up to its rows.  Rows are traced to the first condition of their
    export that they fail, in the order the reader of the report needs: broken references first,
    the cohort last.
    """
    run = MigrationRun(run.tables, run.options.with_(cohort_filter=True), reuse_cohorts=True)
    parts = (applications_outcomes, history_outcomes, requisitions_outcomes, messages_outcomes)
    return reduce(DataFrame.unionByName, [part(run) for part in parts])
