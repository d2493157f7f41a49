"""Requisition migration file and the per-requisition transforms it is made of."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carryover.functions.dates import (
    ISO_DATETIME,
    SPACED_DATETIME,
    US_DATETIME,
    legacy_datetime_text,
    parse_timestamp_text,
    us_datetime_text,
)
from carryover.functions.text import compose_text, strip_html
from carryover.operators.joins import restrict_to
from carryover.operators.mapping import is_yes, labels, translate_many
from carryover.plans.candidates import with_workflow
from carryover.plans.run import MigrationRun

CORE_TO_CORE_SHEET = "Req - Core to Core"
CUSTOM_AREA = "Requisition Custom"

# Requisition codes translated through the mapping sheet: (domain, id column, output column).
REQUISITION_CODES = (
    ("ReqStatus", "req_status_id", "ReqStatus"),
    ("EmploymentType", "emp_duration_type_id", "POSITIONTYPE"),
    ("JobCategory", "position_category_id", "POSITIONCATEGORY"),
    ("Education", "education_type_id", "EDUCATION"),
    ("Experience", "experience_type_id", "EXPIERENCE"),
)

# Output column -> (workbook field name that selects the custom column, custom column, core column).
SALARY_OVERRIDES = {
    "DEPARTMENT": ("Department", "department", None),
    "SalaryLow": ("MinSalary", "cf_min_salary", "salary_low"),
    "SalaryHigh": ("MaxSalary", "cf_max_salary", "salary_high"),
}


def with_requisition_codes(run: MigrationRun, reqs: DataFrame) -> DataFrame:
    return translate_many(reqs, run.code_mapping, [(d, F.col(c), name) for d, c, name in REQUISITION_CODES])


def requisition_code_translation(run: MigrationRun) -> DataFrame:
    """Per requisition: the five translated codes (null when unmapped or when the id is null)."""
    r = with_requisition_codes(run, run.tables.requisitions)
    return r.select("req_id", *[name for _, _, name in REQUISITION_CODES])


def selected_custom_columns(run: MigrationRun) -> set[str]:
    """Workbook field names whose custom column replaces the core one.

    The answer has at most three names and depends only on the workbook, so it is read once
    to shape the plan; the data itself never reaches the driver.
    """
    wanted = [v[0] for v in SALARY_OVERRIDES.values()]
    rows = (
        run.tables.sheet_rows.where(
            (F.col("sheet") == F.lit(CORE_TO_CORE_SHEET))
            & is_yes("include")
            & (F.col("value1") == F.lit(CUSTOM_AREA))
            & F.col("key2").isin(wanted)
        )
        .select("key2")
        .distinct()
        .collect()
    )
    return {r["key2"] for r in rows}


def salary_columns(run: MigrationRun) -> list:
    """DEPARTMENT, SalaryLow and SalaryHigh, each taken whole from the custom or the core column."""
    chosen = selected_custom_columns(run)
    cols = []
    for out, (field, custom, core) in SALARY_OVERRIDES.items():
        if field in chosen:
            c = F.col(custom)
        elif core is not None:
            c = F.col(core)
        else:
            c = F.lit(None)
        dtype = T.StringType() if out == "DEPARTMENT" else T.DecimalType(19, 4)
        cols.append(c.cast(dtype).alias(out))
    return cols


def requisition_salary_override(run: MigrationRun) -> DataFrame:
    return run.tables.requisitions.select("req_id", *salary_columns(run))


def requisition_description_text(run: MigrationRun) -> DataFrame:
    return run.tables.requisitions.select("req_id", strip_html("description").alias("description_text"))


def legacy_date_text(run: MigrationRun) -> DataFrame:
    return run.tables.requisitions.select(
        "req_id",
        legacy_datetime_text("recruit_start_date").alias("recruit_start_text"),
        legacy_datetime_text("recruit_end_date").alias("recruit_end_text"),
    )


def timestamp_text_normalization(run: MigrationRun) -> DataFrame:
    """Creation times written in three layouts, parsed back and re-emitted as US text.

    The three texts of each requisition are built from its own created_on, so the job shows
    that every accepted layout normalises to the same text.
    """
    r = run.tables.requisitions.where(F.col("created_on").isNotNull())
    layouts = F.array(
        F.struct(F.lit("spaced").alias("layout"), F.date_format("created_on", SPACED_DATETIME).alias("text")),
        F.struct(F.lit("us").alias("layout"), F.date_format("created_on", US_DATETIME).alias("text")),
        F.struct(F.lit("iso").alias("layout"), F.date_format("created_on", ISO_DATETIME).alias("text")),
    )
    x = r.select("req_id", F.explode(layouts).alias("t")).select("req_id", "t.layout", "t.text")
    return x.withColumn("normalized", us_datetime_text(parse_timestamp_text("text")))


def requisition_export(run: MigrationRun) -> DataFrame:
    """Requisition migration file rows.

    Requisitions of the cohort with a known creator and labelled workflow, location and
    status.  Duplicate rows are removed before the description loses its markup, so rows
    that become equal only after stripping both stay.
    """
    t, o = run.tables, run.options
    loc = o.locale_id
    r = restrict_to(t.requisitions.where(F.col("req_id") != F.lit(o.placeholder_req_id)),
                    run.export_requisitions, "req_id")
    users = t.staff_users.select(
        F.col("user_id").alias("created_by_user_id"),
        compose_text([F.col("first_name"), F.col("last_name")]).alias("CREATE_USER"),
    )
    r = r.join(users, on="created_by_user_id", how="inner")
    r = with_workflow(run, r, "inner")
    r = r.join(
        labels(t.lookups, "Location", loc, "location_id",
               {"city": "CITY", "state_province": "STATEPROVINCE", "display_text": "LOCATIONDISPLAYTEXT",
                "country_code": "COUNTRYCODE"}),
        on="location_id", how="inner",
    )
    r = r.join(labels(t.lookups, "ReqStatus", loc, "req_status_id", {"value_id": "__status"}),
               on="req_status_id", how="inner")
    r = r.join(labels(t.lookups, "EducationType", loc, "education_type_id", {"display_text": "EducationType"}),
               on="education_type_id", how="left")
    r = with_requisition_codes(run, r)
    rows = r.select(
        F.rtrim("client_req_id").alias("CLIENTREQID"),
        us_datetime_text("created_on").alias("CREATEDON"),
        "CREATE_USER",
        F.col("description").alias("DESCRIPTION"),
        "EducationType",
        legacy_datetime_text("recruit_start_date").alias("RECRUITSTARTDATE"),
        legacy_datetime_text("recruit_end_date").alias("RECRUITENDDATE"),
        "CITY", "COUNTRYCODE", "LOCATIONDISPLAYTEXT", "STATEPROVINCE",
        F.col("title").alias("TITLE"),
        F.col("pipeline").alias("WORKFLOWDISPLAYTEXT"),
        F.col("EducationType").alias("EDUCATIONDISPLAYTEXT"),
        us_datetime_text("modified_on").alias("MODIFIEDON"),
        "ReqStatus", "EDUCATION", "EXPIERENCE", "POSITIONTYPE", "POSITIONCATEGORY",
        *salary_columns(run),
    ).distinct()
    return rows.withColumn("DESCRIPTION", strip_html("DESCRIPTION"))
