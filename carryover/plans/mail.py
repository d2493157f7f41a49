"""Mail history: the tenant's messages resolved to the applications they concern."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.functions.dates import us_datetime_text
from carryover.functions.digest import row_digest
from carryover.functions.text import strip_line_breaks
from carryover.plans.run import MigrationRun

MASKED_SUBJECT_PREFIX = "Test Subject "
MASKED_BODY_TEXT = "SAMPLE EMAIL TEXT"
MASKED_BODY_HTML = "SAMPLE BODY HTML"


def tenant_messages(run: MigrationRun, messages: DataFrame | None = None) -> DataFrame:
    """Messages of the run's tenant, all columns unchanged (a sub-bag of the mail store).

    Exactly one organisation must be configured; anything else stops the job.
    """
    org = run.options.tenant_organization_id
    if isinstance(org, bool) or not isinstance(org, int):
        raise ValueError(f"exactly one tenant organisation id is required, got {org!r}")
    src = run.tables.messages if messages is None else messages
    return src.where(F.col("organization_id") == F.lit(org))


def message_recipients(messages: DataFrame) -> DataFrame:
    """One row per (message, recipient candidate, named requisition); null and 0 ids skipped.

    This is the relation the mail file is defined on.  The expansion stays inside one message
    row (its own recipient and requisition lists, each de-duplicated first) and is then matched
    to applications on both keys at once.
    """
    def ids(c: str):
        return F.filter(F.array_distinct(c), lambda x: x.isNotNull() & (x != 0))

    return (
        messages.withColumn("cand_id", F.explode(ids("candidate_ids")))
        .withColumn("req_id", F.explode(ids("req_ids")))
    )


def profile_applications(run: MigrationRun, profiles: DataFrame, applications: DataFrame | None = None) -> DataFrame:
    """Distinct (cand_id, req_id, cand_profile_id) of the applications of ``profiles``.

    Reduced to distinct keys before meeting the messages, and matched on candidate and
    requisition together, so a popular requisition does not fan out over every message.
    """
    apps = (run.tables.applications if applications is None else applications).select("cand_profile_id", "req_id")
    return apps.join(profiles.select("cand_profile_id", "cand_id"), on="cand_profile_id", how="inner").distinct()


def message_application_pairs(run: MigrationRun) -> DataFrame:
    """(message_id, cand_id, cand_profile_id, req_id) for every tenant message, no cohort."""
    pairs = message_recipients(tenant_messages(run).select("message_id", "candidate_ids", "req_ids"))
    apps = profile_applications(run, run.tables.profiles)
    return pairs.join(apps, on=["cand_id", "req_id"], how="inner").select(
        "message_id", "cand_id", "cand_profile_id", "req_id"
    ).distinct()


def email_rows(run: MigrationRun, messages: DataFrame, mask: bool, applied: DataFrame | None = None) -> DataFrame:
    """Mail rows before duplicate removal: (candid, candprofileid, subject, sent_on, bodyText, bodyHTML).

    ``messages`` may be the batch table or a stream of its rows; ``applied`` is the
    (cand_id, req_id, cand_profile_id) key set of the exported profiles' applications, computed
    here unless given.
    """
    m = tenant_messages(run, messages).select(
        "message_id", "subject", "sent_on", "body_text", "body_html", "candidate_ids", "req_ids"
    )
    pairs = message_recipients(m)
    if applied is None:
        profiles = run.export_profiles
        if profiles is None:
            profiles = run.tables.profiles.select("cand_profile_id", "cand_id")
        applied = profile_applications(run, profiles, run.export_applications)
    return _mail_columns(pairs.join(applied, on=["cand_id", "req_id"], how="inner"), mask)


def _mail_columns(matched: DataFrame, mask: bool) -> DataFrame:
    """The mail file's columns; subject and bodies are sample text when masked."""
    if mask:
        subject = F.concat(F.lit(MASKED_SUBJECT_PREFIX), F.col("message_id").cast("string"))
        text, html = F.lit(MASKED_BODY_TEXT), F.lit(MASKED_BODY_HTML)
    else:
        subject, text, html = F.col("subject"), strip_line_breaks("body_text"), strip_line_breaks("body_html")
    return matched.select(
        F.col("cand_id").alias("candid"),
        F.col("cand_profile_id").alias("candprofileid"),
        subject.alias("subject"),
        F.col("sent_on"),
        text.alias("bodyText"),
        html.alias("bodyHTML"),
    )


def format_email_rows(rows: DataFrame) -> DataFrame:
    """Final text after duplicate removal: US sentOn and a one-space HTML body when empty."""
    return rows.select(
        "candid", "candprofileid", "subject",
        us_datetime_text("sent_on").alias("sentOn"),
        "bodyText",
        F.when(F.col("bodyHTML").isNull() | (F.col("bodyHTML") == ""), F.lit(" ")).otherwise(F.col("bodyHTML"))
        .alias("bodyHTML"),
    )


def email_export(run: MigrationRun, mask: bool | None = None) -> DataFrame:
    """Mail history file rows; duplicates (message id not compared) are removed before the
    final formatting, which may make rows equal again.

    Only ids and a hash of each message's content are matched and de-duplicated; bodies join once,
    for the rows that stay.  Messages that share an id are copies of one message.
    """
    mask = run.options.mask if mask is None else mask
    m = tenant_messages(run).select("message_id", "candidate_ids", "req_ids", "subject", "sent_on",
                                    strip_line_breaks("body_text").alias("text"), strip_line_breaks("body_html").alias("html"))
    # Masked mail differs by message id alone.
    content = F.col("message_id").cast("string") if mask else row_digest(m, ["subject", "sent_on", "text", "html"])
    m = m.select("message_id", "candidate_ids", "req_ids", content.alias("content"))
    profiles = run.export_profiles
    if profiles is None:
        profiles = run.tables.profiles.select("cand_profile_id", "cand_id")
    applied = profile_applications(run, profiles, run.export_applications)
    rows = (message_recipients(m).join(applied, ["cand_id", "req_id"])
            .groupBy("cand_id", "cand_profile_id", "content").agg(F.min("message_id").alias("message_id")))
    exported = rows.select("message_id").distinct()
    bodies = (tenant_messages(run).select("message_id", "subject", "sent_on", "body_text", "body_html")
              .join(exported, "message_id", "left_semi").dropDuplicates(["message_id"]))
    return format_email_rows(_mail_columns(rows.join(bodies, "message_id"), mask))
