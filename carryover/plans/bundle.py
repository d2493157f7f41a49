"""The whole migration run: cohorts once, then every export file.

Each file is written completely into a staging folder and published by renaming it into
place, so an interrupted run leaves only complete files in the output folder.  Every run has an
id, which its files carry.  A restart with ``resume=True`` continues the last run: it keeps the
files that carry its id and writes the others; running it again changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from carryover.plans import attachments, candidates, fields, history, mail, requisitions, roles, rules
from carryover.plans.checks import (
    FILE_REFERENCES,
    input_schema_check,
    migration_reference_check,
    require_declared_types,
    require_valid_inputs,
)
from carryover.plans.run import MigrationRun
from carryover.session import FileSystem, stored
from carryover.sources.delimited import write_delimited
from carryover.sources.publish import attempt_folder, discard_attempt, is_complete, publish, staging_path
from carryover.sources.versions import publish_table, read_published

RUN_MANIFEST = "_bundle.json"

# Export files in the order they are written, with the plan that produces each.
OUTPUTS: tuple[tuple[str, Callable[[MigrationRun], DataFrame]], ...] = (
    ("candidate.csv", candidates.candidate_export),
    ("cand_employment.csv", history.employment_export),
    ("cand_education.csv", history.education_export),
    ("requisition.csv", requisitions.requisition_export),
    ("conditional_mapping_rule.csv", rules.mapping_rules_export),
    ("custom_fields.csv", rules.field_catalog_export),
    ("requisition_user_role.csv", roles.user_roles_export),
    ("custom_fields_cand.csv", fields.candidate_fields_export),
    ("custom_fields_req.csv", fields.requisition_fields_export),
    ("emails.csv", mail.email_export),
    ("attachments.csv", attachments.attachment_manifest),
)

# Files whose header differs from the DataFrame's column names: the wide custom-field files
# keep the labels as written, repeats included, while their columns carry unique names.
HEADERS: dict[str, Callable[[MigrationRun], list[str]]] = {
    "custom_fields_cand.csv": lambda run: fields.file_header(run, "candidate"),
    "custom_fields_req.csv": lambda run: fields.file_header(run, "requisition"),
}


def output_names(run: MigrationRun) -> list[str]:
    names = [n for n, _ in OUTPUTS]
    return names if run.options.attachments else [n for n in names if n != "attachments.csv"]


def _fingerprint(run: MigrationRun) -> str:
    return json.dumps({"tables": run.tables.root, "options": run.options.fingerprint()}, sort_keys=True)


ROW_COUNT_MARKER = "_ROWS"


def file_row_counts(run: MigrationRun, out_dir: str, names: list[str]) -> DataFrame:
    """(output, row_count): the data rows of each published file, as recorded when it was
    written (a small marker inside the file's folder)."""
    fs = FileSystem(run.spark, out_dir)
    rows = [(name, int(fs.read_text(f"{out_dir}/{name}/{ROW_COUNT_MARKER}").split()[0])) for name in names]
    return run.spark.createDataFrame(rows, "output string, row_count long")


def run_bundle(
    run: MigrationRun,
    out_dir: str,
    resume: bool = False,
    only: list[str] | None = None,
    parallelism: int = 4,
    check_inputs: bool = True,
) -> DataFrame:
    """Write the export files of ``run`` under ``out_dir``; returns (output, row_count).

    With ``check_inputs`` the input tables' keys and declared columns are checked first and
    the run stops before writing anything if a check fails.  The requisition and profile
    cohorts are computed once and checkpointed before the first export.  An export that fails
    stops the run.  ``only`` limits the run to some files.
    """
    run = MigrationRun(run.tables, run.options, reuse_cohorts=True)
    spark = run.spark
    if check_inputs:
        require_declared_types(run.tables)
        require_valid_inputs(input_schema_check(run))
    fs = FileSystem(spark, out_dir)
    fs.mkdirs(out_dir)
    fingerprint = _fingerprint(run)
    manifest = f"{out_dir}/{RUN_MANIFEST}"
    last = json.loads(fs.read_text(manifest)) if fs.exists(manifest) else {}
    same_run = resume and last.get("run_of") == fingerprint
    run_id = last["id"] if same_run else uuid.uuid4().hex
    fs.write_text(manifest, json.dumps({"id": run_id, "run_of": fingerprint}))

    names = output_names(run)
    wanted = [n for n in names if only is None or n in only]
    producers = dict(OUTPUTS)
    attempt = uuid.uuid4().hex[:12]
    # Shared key sets and mappings are checkpointed once, before the exports run concurrently.
    run.share_key_sets()

    def export(name: str) -> None:
        final = f"{out_dir}/{name}"
        staged = staging_path(final, attempt)
        header = HEADERS[name](run) if name in HEADERS else None
        rows = write_delimited(producers[name](run), staged, header=header)
        FileSystem(spark, staged).write_text(f"{staged}/{ROW_COUNT_MARKER}", f"{rows} {run_id}")
        publish(spark, staged, final)

    def is_done(name: str) -> bool:
        """Whether this very run, not an older one, has completed the file."""
        marker = f"{out_dir}/{name}/{ROW_COUNT_MARKER}"
        return is_complete(spark, f"{out_dir}/{name}") and fs.exists(marker) and fs.read_text(marker).split()[1:] == [run_id]

    todo = [n for n in wanted if not (same_run and is_done(n))]
    # The attachment manifest has the longest chain of steps: it begins first, and the others fill its gaps.
    todo.sort(key=lambda n: n != "attachments.csv")
    # The exports are independent Spark jobs; submitting a few at once keeps the cluster busy
    # while one job's small stages finish.  The first failure cancels those not begun.
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(todo) or 1))) as pool:
        try:
            for future in [pool.submit(export, n) for n in todo]:
                future.result()
        except BaseException:
            pool.shutdown(wait=False, cancel_futures=True)
            raise
    discard_attempt(spark, attempt_folder(f"{out_dir}/{RUN_MANIFEST}", attempt))
    return file_row_counts(run, out_dir, wanted)


def check_references(run: MigrationRun) -> DataFrame:
    """References between the files of ``run`` that the target system cannot follow, before it is loaded."""
    run = MigrationRun(run.tables, run.options, reuse_cohorts=True)
    needed = {name for reference in FILE_REFERENCES for name in reference[:2]}
    return migration_reference_check({name: stored(produce(run), "file-rows") for name, produce in OUTPUTS if name in needed})


def cohort_copy(run: MigrationRun, target: str) -> DataFrame:
    """Copy the profile cohort to ``target`` (a folder), replacing the previous copy.

    Readers see either the old copy or the new one (:mod:`carryover.sources.versions`).  Returns the
    rows now in the target.
    """
    publish_table(run.profile_cohort.select("cand_profile_id", "cand_id"), target)
    return read_published(run.spark, target)
