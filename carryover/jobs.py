"""Runnable jobs: one function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the input tables as ``<name>.parquet``.  Every job reads the whole
tables under it and returns a lazy DataFrame; nothing is collected to the driver.  Jobs use
the default :class:`~carryover.options.MigrationOptions` (statuses 1, 2, 4 and 9, status
changes after 2020-08-31, tenant organisation 1, locale 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryover import streaming
from carryover.functions.render import render_text
from carryover.options import MigrationOptions
from carryover.plans import attachments as att
from carryover.plans import bundle, checks, cohort, estimates, fields, history, mail, people, reconciliation, roles, rules, waves
from carryover.plans import candidates as cand
from carryover.plans import requisitions as req
from carryover.plans.run import MigrationRun
from carryover.session import new_work_dir
from carryover.sources.delimited import delimited_lines
from carryover.sources.tables import table_path


def _run(spark: SparkSession, tables_dir: str, **options) -> MigrationRun:
    return MigrationRun.open(spark, tables_dir, MigrationOptions(**options))


# Cohorts -------------------------------------------------------------------------------------

def requisitions_changed_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requisitions whose latest status change is after the cutoff."""
    run = _run(spark, tables_dir)
    o = run.options
    return cohort.requisitions_changed_since(run.tables, o.changed_after, o.status_change_log_type,
                                             o.placeholder_req_id)


def requisition_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requisitions a filtered migration exports."""
    return _run(spark, tables_dir).requisition_cohort


def profile_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles a filtered migration exports."""
    return _run(spark, tables_dir).profile_cohort


# Candidates ----------------------------------------------------------------------------------

def code_mapping_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The workbook's code mapping sheets as one translation table."""
    return _run(spark, tables_dir).code_mapping


def candidate_code_translation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate and profile codes translated through the mapping sheet."""
    return cand.candidate_code_translation(_run(spark, tables_dir))


def workflow_stage_translation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications' workflow and folder labels translated to pipeline and stage."""
    return cand.workflow_stage_translation(_run(spark, tables_dir))


def candidate_display_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display name and one-line address of every candidate."""
    return cand.candidate_display_fields(_run(spark, tables_dir))


def primary_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each candidate's current primary phone."""
    return cand.primary_phone(_run(spark, tables_dir))


def candidate_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate migration file rows for the cohort."""
    return cand.candidate_export(_run(spark, tables_dir))


def candidate_export_masked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate migration file rows with personal fields masked."""
    return cand.candidate_export(_run(spark, tables_dir, mask=True))


def candidate_export_unfiltered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate migration file rows for a full migration (no cohort filter)."""
    return cand.candidate_export(_run(spark, tables_dir, cohort_filter=False))


# History -------------------------------------------------------------------------------------

def employment_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employment history file rows of the cohort profiles."""
    return history.employment_export(_run(spark, tables_dir))


def education_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Education history file rows of the non-static cohort profiles."""
    return history.education_export(_run(spark, tables_dir))


# Requisitions --------------------------------------------------------------------------------

def requisition_code_translation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requisition codes translated through the mapping sheet."""
    return req.requisition_code_translation(_run(spark, tables_dir))


def requisition_salary_override(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department and salary columns chosen between core and custom values."""
    return req.requisition_salary_override(_run(spark, tables_dir))


def requisition_description_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requisition descriptions with markup removed."""
    return req.requisition_description_text(_run(spark, tables_dir))


def legacy_date_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recruiting dates in the legacy date-time text."""
    return req.legacy_date_text(_run(spark, tables_dir))


def timestamp_text_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timestamp text in several layouts parsed and re-emitted as US text."""
    return req.timestamp_text_normalization(_run(spark, tables_dir))


def requisition_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requisition migration file rows for the cohort."""
    return req.requisition_export(_run(spark, tables_dir))


def user_roles_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hiring-team file rows for the cohort requisitions."""
    return roles.user_roles_export(_run(spark, tables_dir))


# Mail ----------------------------------------------------------------------------------------

def tenant_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The migrating tenant's messages from the shared mail store."""
    return mail.tenant_messages(_run(spark, tables_dir))


def message_application_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenant messages resolved to the applications they concern."""
    return mail.message_application_pairs(_run(spark, tables_dir))


def email_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mail history file rows for the cohort."""
    return mail.email_export(_run(spark, tables_dir))


def email_export_masked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mail history file rows with subjects and bodies replaced by sample text."""
    return mail.email_export(_run(spark, tables_dir, mask=True))


# Attachments ---------------------------------------------------------------------------------

def canonical_attachments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every attachment mapped to the newest copy of the same file of the same candidate."""
    return att.canonical_attachments(_run(spark, tables_dir))


def attachment_time_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles paired with attachments uploaded within five minutes of them."""
    return att.attachment_time_links(_run(spark, tables_dir))


def attachment_file_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File extension and target paths of every attachment."""
    return att.attachment_file_paths(_run(spark, tables_dir))


def attachment_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical attachments linked to cohort requisitions."""
    return att.attachment_links(_run(spark, tables_dir))


def manifest_resume_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest part: résumé files that are canonical linked attachments."""
    return att.Manifest(_run(spark, tables_dir)).resume_files()


def manifest_text_resumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest part: text résumés of cohort profiles."""
    return att.Manifest(_run(spark, tables_dir)).text_resumes()


def manifest_linked_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest part: linked attachments that are no résumé."""
    return att.Manifest(_run(spark, tables_dir)).linked_files()


def manifest_unlinked_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest part: attachments whose canonical copy was never linked."""
    return att.Manifest(_run(spark, tables_dir)).unlinked_files()


def attachment_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File manifest for moving attachments."""
    return att.attachment_manifest(_run(spark, tables_dir))


def attachment_manifest_masked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File manifest with display names replaced by the candidate id."""
    return att.attachment_manifest(_run(spark, tables_dir, mask=True))


# Pick lists, rules and fields ----------------------------------------------------------------

def pick_list_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry of the pick-list values some field uses."""
    return rules.pick_list_values(_run(spark, tables_dir))


def sublist_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sub-list rules between requisition pick lists."""
    return rules.sublist_rules(_run(spark, tables_dir))


def autopopulate_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Auto-populate rules from the parent values' label rows."""
    return rules.autopopulate_rules(_run(spark, tables_dir))


def standalone_list_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected pick lists outside hierarchies, as parent-only rules."""
    return rules.standalone_list_values(_run(spark, tables_dir))


def mapping_rules_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conditional-mapping file rows."""
    return rules.mapping_rules_export(_run(spark, tables_dir))


def field_catalog_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field catalog file rows."""
    return rules.field_catalog_export(_run(spark, tables_dir))


def pick_list_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pick-list value with its chain of ancestors flattened."""
    return rules.pick_list_paths(_run(spark, tables_dir))


def selected_candidate_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate and profile fields the workbook selects, in column order."""
    return fields.selected_fields(_run(spark, tables_dir), "candidate")


def selected_requisition_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requisition fields the workbook selects, in column order."""
    return fields.selected_fields(_run(spark, tables_dir), "requisition")


def field_sheet_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Included field-selection lines that select nothing, with the reason."""
    return fields.field_sheet_mismatches(_run(spark, tables_dir))


def candidate_fields_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide custom-field file rows of the cohort applications."""
    return fields.candidate_fields_export(_run(spark, tables_dir))


def requisition_field_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable values of the selected requisition fields, one row per requisition and field."""
    return fields.requisition_field_values(_run(spark, tables_dir))


def attachment_mapping_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored attachment mapping brought up to date, stored for the next run.

    The session setting ``carryover.attachment.mapping.dir`` names the folder that keeps the mapping from
    run to run; without it, a run starts from the input table and keeps its result in a new folder.
    """
    store = spark.conf.get("carryover.attachment.mapping.dir", None) or new_work_dir(spark, "attachment-mapping")
    return att.refresh_stored_mapping(_run(spark, tables_dir), store)


def unmigrated_attachments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of migrated candidates that the manifest does not move."""
    return att.unmigrated_attachments(_run(spark, tables_dir))


def requisition_fields_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide custom-field file rows of the cohort requisitions."""
    return fields.requisition_fields_export(_run(spark, tables_dir))


# Checks and estimates ------------------------------------------------------------------------

def orphan_references_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References that point at nothing, per relation."""
    return checks.orphan_references_report(_run(spark, tables_dir))


def input_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and column checks of every input table."""
    return checks.input_schema_check(_run(spark, tables_dir))


def unmapped_code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy codes used by the data that the mapping sheets do not translate."""
    return checks.unmapped_code_report(_run(spark, tables_dir))


def stage_mapping_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workflow and folder label pairs the workflow sheet cannot translate."""
    return checks.stage_mapping_gaps(_run(spark, tables_dir))


def requisition_applicant_counts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct applicants per requisition."""
    return estimates.requisition_applicant_counts_approx(_run(spark, tables_dir))


def attachment_dedup_savings_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of files content de-duplication would drop."""
    return estimates.attachment_dedup_savings_approx(_run(spark, tables_dir))


def migration_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows of each source were exported, and why the others were not."""
    return reconciliation.migration_reconciliation(_run(spark, tables_dir))


def migration_reference_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References between the migration files that the target system cannot follow."""
    return bundle.check_references(_run(spark, tables_dir))


def duplicate_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The candidate record that stands for each person who registered more than once."""
    return people.duplicate_candidates(_run(spark, tables_dir))


# Files ---------------------------------------------------------------------------------------

def rendered_text_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles rendered as the dynamic file writer's text."""
    return render_text(_run(spark, tables_dir).tables.profiles)


def delimited_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employment file's lines in the pipe-delimited dialect, header first."""
    return delimited_lines(history.employment_export(_run(spark, tables_dir)))


def migration_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole migration run into a fresh folder under the work root."""
    return bundle.run_bundle(_run(spark, tables_dir), new_work_dir(spark, "migration-bundle"))


def migration_bundle_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run interrupted after its first files, then restarted to completion."""
    run = _run(spark, tables_dir)
    out = new_work_dir(spark, "migration-bundle")
    bundle.run_bundle(run, out, only=bundle.output_names(run)[:4])
    return bundle.run_bundle(run, out, resume=True)


def candidate_activity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything that happened with each migrated candidate, written as a file of its own."""
    return people.write_activity_history(_run(spark, tables_dir), new_work_dir(spark, "activity-history"))


def migration_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenant migrated in three waves into a fresh folder: which wave took what."""
    return waves.migration_waves(_run(spark, tables_dir), new_work_dir(spark, "migration-waves"))


def cohort_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile cohort copied to a target folder under the work root."""
    return bundle.cohort_copy(_run(spark, tables_dir), new_work_dir(spark, "cohort-copy"))


# Streams -------------------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_work_dir(spark, name)
    return f"{base}/output", f"{base}/checkpoint"


def candidate_export_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate file rows kept current from a stream of applications."""
    out, ck = _stream_dirs(spark, "candidate-export-stream")
    return streaming.candidate_export_stream(_run(spark, tables_dir), table_path(tables_dir, "applications"), out, ck)


def changed_requisitions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed requisitions kept current from a stream of log entries."""
    out, ck = _stream_dirs(spark, "changed-requisitions-stream")
    return streaming.changed_requisitions_stream(_run(spark, tables_dir), table_path(tables_dir, "requisition_log"),
                                                 out, ck)


def email_export_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mail file rows appended from a stream of messages."""
    out, ck = _stream_dirs(spark, "email-export-stream")
    return streaming.email_export_stream(_run(spark, tables_dir), table_path(tables_dir, "messages"), out, ck)


def manifest_path_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target paths of the manifest that several differently named files would be copied to."""
    return att.manifest_path_conflicts(_run(spark, tables_dir))
