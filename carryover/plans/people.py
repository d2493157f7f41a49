"""People behind the candidate records: duplicates, and each one's history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carryover.operators.groups import linked_groups
from carryover.operators.joins import restrict_to
from carryover.operators.mapping import labels
from carryover.plans.mail import tenant_messages
from carryover.plans.run import MigrationRun
from carryover.session import stored
from carryover.sources.delimited import write_delimited
from carryover.sources.versions import publish_version

NATIONAL_ID_DIGITS = 9
PHONE_DIGITS = 10


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _identifying_keys() -> Column:
    """What a candidate record shares with others of the same person: national id, e-mail, phone with name.

    Missing and blank values give null keys, which link nothing.
    """
    def plain(column: str) -> Column:
        text = F.lower(F.trim(column))
        return F.when(text != "", text)

    ssn = _digits(F.col("ssn"))
    phones = F.transform(F.coalesce("phones", F.array().cast("array<struct<phone_id:bigint,phone:string,is_primary:boolean>>")),
                         lambda p: _digits(p["phone"]))
    with_name = F.transform(phones, lambda n: F.when(F.length(n) >= PHONE_DIGITS, F.concat(
        F.lit("phone\0"), F.right(n, F.lit(PHONE_DIGITS)), F.lit("\0"), plain("first_name"), F.lit("\0"), plain("last_name"))))
    return F.concat(F.array(F.when(F.length(ssn) == NATIONAL_ID_DIGITS, F.concat(F.lit("ssn\0"), ssn)),
                            F.concat(F.lit("mail\0"), plain("primary_email"))), with_name)


def duplicate_candidates(run: MigrationRun) -> DataFrame:
    """(cand_id, person_id, records): every candidate record, the record that stands for the person, and how
    many the person has.  The highest id stands for them, as among copies of a file."""
    c = run.tables.candidates
    found = linked_groups(c.select(F.col("cand_id").alias("id"), F.explode(_identifying_keys()).alias("key")))
    person = c.select("cand_id").join(found.withColumnRenamed("id", "cand_id"), "cand_id", "left").select(
        "cand_id", F.coalesce("group", "cand_id").alias("person_id"))
    return person.join(person.groupBy("person_id").agg(F.count(F.lit(1)).alias("records")), "person_id").select("cand_id", "person_id", "records")


def activity_history(run: MigrationRun) -> DataFrame:
    """(cand_id, position, happened_on, kind, source_id, cand_profile_id, detail): what happened with each
    exported candidate, in order of time.

    Kinds: 'profile' (a profile of the cohort came in), 'stage' (it reached a folder of a requisition), 'message'
    and 'file'.  Equal rows become one; rows without a time come last.
    """
    t, o = run.tables, run.options
    cohort = run.profile_cohort
    folders = labels(t.lookups, "Folder", o.locale_id, "folder_id", {"display_text": "detail"})
    reqs = t.requisitions.where(F.col("req_id") != o.placeholder_req_id).select("req_id")
    none = F.lit(None).cast("long")

    def events(rows: DataFrame, kind: str, time: str, source: str, profile: Column, detail: str) -> DataFrame:
        return rows.select("cand_id", F.col(time).alias("happened_on"), F.lit(kind).alias("kind"), F.col(source).alias("source_id"),
                           profile.alias("cand_profile_id"), F.col(detail).alias("detail"))

    profiles = restrict_to(t.profiles, cohort, "cand_profile_id")
    stages = (restrict_to(t.applications, reqs, "req_id").join(cohort.select("cand_profile_id", "cand_id"), "cand_profile_id")
              .join(folders, "folder_id", "left"))
    mail = tenant_messages(run).select("message_id", "sent_on", "subject", F.explode(F.array_distinct("candidate_ids")).alias("cand_id"))
    parts = [
        events(profiles, "profile", "created_on", "cand_profile_id", F.col("cand_profile_id"), "source_avenue_value"),
        events(stages, "stage", "created_on", "req_id", F.col("cand_profile_id"), "detail"),
        events(restrict_to(mail, cohort, "cand_id"), "message", "sent_on", "message_id", none, "subject"),
        events(restrict_to(t.attachments, cohort, "cand_id"), "file", "created_on", "cand_attachment_id", none, "file_name"),
    ]
    order = [F.col(c).asc_nulls_last() for c in ("happened_on", "kind", "source_id", "cand_profile_id", "detail")]
    rows = reduce(DataFrame.unionByName, parts).distinct()
    position = F.row_number().over(Window.partitionBy("cand_id").orderBy(*order)).cast("long")
    return rows.select("cand_id", position.alias("position"), "happened_on", "kind", "source_id", "cand_profile_id", "detail")


def write_activity_history(run: MigrationRun, target: str) -> DataFrame:
    """Publish the history as a delimited file in the folder ``target``; returns its rows."""
    run = MigrationRun(run.tables, run.options, reuse_cohorts=True)
    rows = stored(activity_history(run), "activity-history")
    publish_version(run.spark, target, lambda folder: write_delimited(rows, folder))
    return rows
