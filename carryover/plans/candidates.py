"""Candidate migration file and the translations it is made of.

The export is one row per cohort application and distinct translated race.  Attributes are
computed at the grain they belong to (candidate, profile, requisition) and joined to the
applications once, so the large table is shuffled only by its own keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.functions.dates import us_datetime_text
from carryover.functions.text import compose_text, norm_key
from carryover.operators.joins import restrict_to
from carryover.operators.mapping import labels, translate, translate_many
from carryover.plans.run import MigrationRun

CANDIDATE_EXPORT_COLUMNS = (
    "CANDID", "CANDPROFILEID", "ADDRESS1", "CREATEDON", "PRIMARYEMAILADDRESS", "NAME", "CLIENTREQID",
    "SOURCEAVENUEVALUE", "FOLDER", "FOLDERDISPLAYTEXT", "MODIFIEDON", "WORKFLOW", "WORKFLOWDISPLAYTEXT",
    "PHONE", "GENDER", "Ethnicity", "VeteranStatus", "DISABILITY", "source",
)


def _known(lookups: DataFrame, list_name: str, locale_id: int, key: str) -> DataFrame:
    """(key, __known_<key>) for values of a list that have a label row at the locale."""
    return labels(lookups, list_name, locale_id, key, {"value_id": f"__known_{key}"})


def candidate_codes(run: MigrationRun, base: DataFrame | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per candidate and distinct race id: translated gender, race, veteran and disability codes.

    A candidate with a null or empty race list gives one row with a null race id.  Defaults
    apply before translation: a null gender or race reads as the unknown id; a veteran or
    disability id with no label at the export locale reads as the unknown OFCCP id.  ``base``
    (default: the candidates table) may carry further per-candidate columns, named in
    ``carry``, through the same pass, so they need no join back on the candidate id.
    """
    t, o, m = run.tables, run.options, run.code_mapping
    c = (t.candidates if base is None else base).select(
        "cand_id", "gender_type_id", "disability_status_id", "veteran_status_id", *carry,
        F.explode_outer(F.array_distinct("race_type_ids")).alias("race_type_id"),
    )
    for list_name, key in (("DisabilityStatus", "disability_status_id"), ("VeteranStatus", "veteran_status_id")):
        c = c.join(_known(t.lookups, list_name, o.locale_id, key), on=key, how="left")
    c = translate_many(c, m, [
        ("Gender", F.coalesce(F.col("gender_type_id"), F.lit(o.unknown_gender_id)), "GENDER"),
        ("Race", F.coalesce(F.col("race_type_id"), F.lit(o.unknown_race_id)), "Ethnicity"),
        ("OFCCPVeteranStatus", F.coalesce(F.col("__known_veteran_status_id"), F.lit(o.unknown_ofccp_id)),
         "VeteranStatus"),
        ("OFCCPPreOfferDisabilityStatus", F.coalesce(F.col("__known_disability_status_id"), F.lit(o.unknown_ofccp_id)),
         "DISABILITY"),
    ])
    return c.select("cand_id", *carry, "race_type_id", "GENDER", "Ethnicity", "VeteranStatus", "DISABILITY")


def candidate_code_translation(run: MigrationRun) -> DataFrame:
    """Per profile of an existing candidate and distinct race id: the five translated codes."""
    p = translate(run.tables.profiles.select("cand_profile_id", "cand_id", "source_referring_type_id"),
                  run.code_mapping, "SourceReferringType", F.col("source_referring_type_id"), "source")
    out = p.join(candidate_codes(run), on="cand_id", how="inner")
    return out.select("cand_profile_id", "cand_id", "race_type_id", "GENDER", "Ethnicity", "VeteranStatus",
                      "DISABILITY", "source")


def display_name(first: Column, middle: Column, last: Column) -> Column:
    """first + ' ' + middle + ' ' + last; a null middle name counts as ''."""
    return compose_text([first, middle, last], optional={1})


def display_address(line1: Column, line2: Column) -> Column:
    """line1 line2 city state postal country; the last four count as '' when null.

    Reads city, state_province, postal_code and country_code (see :func:`with_country_code`).
    """
    return compose_text(
        [line1, line2, F.col("city"), F.col("state_province"), F.rtrim("postal_code"), F.rtrim("country_code")],
        optional={2, 3, 4, 5},
    )


def with_country_code(run: MigrationRun, candidates: DataFrame) -> DataFrame:
    countries = labels(run.tables.lookups, "Country", run.options.locale_id, "country_id", {"code": "country_code"})
    return candidates.join(countries, on="country_id", how="left")


def candidate_display_fields(run: MigrationRun) -> DataFrame:
    """(cand_id, NAME, ADDRESS1) composed with the migration file's null rules."""
    c = with_country_code(run, run.tables.candidates)
    return c.select(
        "cand_id",
        display_name(F.col("first_name"), F.col("middle_name"), F.col("last_name")).alias("NAME"),
        display_address(F.col("address1"), F.col("address2")).alias("ADDRESS1"),
    )


def primary_phone_entry(phones: Column) -> Column:
    """The primary entry with the highest phone id, as struct(phone_id, phone); null when none.

    Computed inside the row from the nested phone list: no shuffle and no join back.
    """
    primary = F.filter(phones, lambda p: p["is_primary"])
    return F.array_max(F.transform(primary, lambda p: F.struct(p["phone_id"].alias("phone_id"), p["phone"].alias("phone"))))


def primary_phone(run: MigrationRun) -> DataFrame:
    """(cand_id, phone_id, phone) for every candidate; nulls when no primary phone."""
    return run.tables.candidates.select("cand_id", primary_phone_entry(F.col("phones")).alias("p")).select(
        "cand_id", F.col("p.phone_id").alias("phone_id"), F.col("p.phone").alias("phone")
    )


def with_workflow(run: MigrationRun, reqs: DataFrame, how: str = "left") -> DataFrame:
    """Add workflow_label, wf_key and pipeline to rows carrying workflow_id.

    Both lookups are small configuration tables, so the requisitions are not shuffled for
    them.  ``how='inner'`` keeps only rows whose workflow has a label at the export locale.
    """
    t, o = run.tables, run.options
    pipelines, _ = run.workflow_mapping
    wf = labels(t.lookups, "Workflow", o.locale_id, "workflow_id", {"display_text": "workflow_label"})
    r = reqs.join(wf, on="workflow_id", how=how).withColumn("wf_key", norm_key("workflow_label"))
    return r.join(pipelines, on="wf_key", how="left")


def requisition_workflows(run: MigrationRun, how: str = "left") -> DataFrame:
    """(req_id, workflow_label, wf_key, pipeline) per requisition."""
    r = with_workflow(run, run.tables.requisitions.select("req_id", "workflow_id"), how)
    return r.select("req_id", "workflow_label", "wf_key", "pipeline")


def with_stage(run: MigrationRun, apps: DataFrame, how: str = "left") -> DataFrame:
    """Add folder_label and stage to rows carrying folder_id and wf_key."""
    t, o = run.tables, run.options
    _, stages = run.workflow_mapping
    folders = labels(t.lookups, "Folder", o.locale_id, "folder_id", {"display_text": "folder_label"})
    a = apps.join(folders, on="folder_id", how=how).withColumn("folder_key", norm_key("folder_label"))
    return a.join(stages, on=["wf_key", "folder_key"], how="left").drop("folder_key")


def workflow_stage_translation(run: MigrationRun) -> DataFrame:
    """Per application of an existing requisition: workflow and folder labels, pipeline and stage."""
    apps = run.tables.applications.select("cand_profile_id", "req_id", "folder_id")
    a = apps.join(requisition_workflows(run, "left"), on="req_id", how="inner")
    a = with_stage(run, a, "left")
    return a.select("cand_profile_id", "req_id", "folder_id", "workflow_label", "folder_label", "pipeline", "stage")


def candidate_sides(run: MigrationRun, mask: bool) -> tuple[DataFrame, DataFrame]:
    """The two sides the applications are joined to: people and requisitions.

    person: per profile of an existing candidate and distinct translated race, the candidate
    and profile columns of the file (masked when asked).  reqs: per requisition other than the
    placeholder with a labelled workflow, its trimmed id and pipeline.
    """
    t, o = run.tables, run.options
    cands = with_country_code(run, t.candidates)
    phone = primary_phone_entry(F.col("phones"))
    if mask:
        k = F.col("cand_id").cast("string")
        cand_cols = [
            display_address(k, k).alias("ADDRESS1"),
            k.alias("PRIMARYEMAILADDRESS"),
            compose_text([k, k, k]).alias("NAME"),
            k.alias("PHONE"),
        ]
    else:
        cand_cols = [
            display_address(F.col("address1"), F.col("address2")).alias("ADDRESS1"),
            F.col("primary_email").alias("PRIMARYEMAILADDRESS"),
            display_name(F.col("first_name"), F.col("middle_name"), F.col("last_name")).alias("NAME"),
            F.coalesce(phone["phone"], F.lit("")).alias("PHONE"),
        ]
    shown = ("ADDRESS1", "PRIMARYEMAILADDRESS", "NAME", "PHONE")
    base = cands.select("cand_id", "gender_type_id", "disability_status_id", "veteran_status_id", "race_type_ids",
                        *cand_cols)
    cand = candidate_codes(run, base, shown)

    prof = translate(
        t.profiles.select("cand_profile_id", "cand_id", "created_on", "source_avenue_value", "source_referring_type_id"),
        run.code_mapping, "SourceReferringType", F.col("source_referring_type_id"), "source",
    ).select(
        "cand_profile_id", "cand_id", us_datetime_text("created_on").alias("CREATEDON"),
        F.col("source_avenue_value").alias("SOURCEAVENUEVALUE"), "source",
    )
    person = prof.join(cand, on="cand_id", how="inner")

    reqs = with_workflow(
        run,
        t.requisitions.where(F.col("req_id") != F.lit(o.placeholder_req_id)).select(
            "req_id", "workflow_id", F.substring(F.rtrim("client_req_id"), 1, 30).alias("CLIENTREQID")
        ),
        "inner",
    ).select("req_id", "CLIENTREQID", "workflow_label", "wf_key", "pipeline")
    return person, reqs


def application_columns(run: MigrationRun, applications: DataFrame) -> DataFrame:
    """What the file shows of each application, by profile: requisition, stage, pipeline and time."""
    return with_stage(run, applications, "inner").select(
        "cand_profile_id", "CLIENTREQID", "stage", "pipeline", us_datetime_text("created_on").alias("MODIFIEDON"))


def candidate_rows(run: MigrationRun, applications: DataFrame, person: DataFrame) -> DataFrame:
    """Candidate export rows before duplicate removal.

    ``applications`` are those of the exported profiles, joined to the requisition side of
    :func:`candidate_sides`, and may be a stream; ``person`` is the other side.
    """
    return _file_columns(application_columns(run, applications), person)


def _file_columns(applied: DataFrame, person: DataFrame) -> DataFrame:
    return applied.join(person, on="cand_profile_id", how="inner").select(
        F.col("cand_id").alias("CANDID"),
        F.col("cand_profile_id").alias("CANDPROFILEID"),
        "ADDRESS1", "CREATEDON", "PRIMARYEMAILADDRESS", "NAME", "CLIENTREQID", "SOURCEAVENUEVALUE",
        F.col("stage").alias("FOLDER"), F.col("stage").alias("FOLDERDISPLAYTEXT"),
        "MODIFIEDON",
        F.col("pipeline").alias("WORKFLOW"), F.col("pipeline").alias("WORKFLOWDISPLAYTEXT"),
        "PHONE", "GENDER", "Ethnicity", "VeteranStatus", "DISABILITY", "source",
    )


def candidate_export(run: MigrationRun, mask: bool | None = None, applications: DataFrame | None = None) -> DataFrame:
    """Candidate migration file rows: distinct over all columns, after masking when on.

    ``applications`` (default: those of the exported profiles) restricts the file further.

    The file shows every column of both sides of the last join, the profile id included, so rows are
    distinct when each side is.  Duplicates are removed there, before a profile's name and address
    are repeated for each of its applications.
    """
    mask = run.options.mask if mask is None else mask
    person, reqs = candidate_sides(run, mask)
    applications = run.export_applications if applications is None else applications
    applied = applications.join(reqs, on="req_id", how="inner").repartition("cand_profile_id")
    return _file_columns(application_columns(run, applied).distinct(), person.drop("race_type_id").distinct())
