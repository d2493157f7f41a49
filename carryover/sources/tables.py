"""Input tables of a migration run.

A run reads one tenant's recruiting tables, the mail store shared by all tenants and the
tenant's configuration workbook.  Each table is a Parquet dataset ``<root>/<name>.parquet``
(a single file or a folder of parts).  Reads are lazy: a job only scans the columns and
row groups its plan needs, so projections and filters reach the Parquet reader.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Declared columns of every input table, key first, in the order the tables describe them.
DECLARED_COLUMNS: dict[str, tuple[str, ...]] = {
    "candidates": (
        "cand_id", "first_name", "middle_name", "last_name", "address1", "address2", "city",
        "state_province", "postal_code", "country_id", "primary_email", "gender_type_id",
        "disability_status_id", "veteran_status_id", "race_type_ids", "ssn",
        "cf_work_eligibility", "cf_available_from", "phones", "created_on",
    ),
    "profiles": (
        "cand_profile_id", "cand_id", "created_on", "source_avenue_value",
        "source_referring_type_id", "resume_id", "resume_attachment_id", "is_static",
        "cf_notice_period",
    ),
    "profile_history": (
        "cand_profile_id", "kind", "organization", "degree", "major", "start_date", "end_date",
        "graduation_date",
    ),
    "applications": ("cand_profile_id", "req_id", "folder_id", "created_on"),
    "requisitions": (
        "req_id", "client_req_id", "title", "description", "created_on", "modified_on",
        "recruit_start_date", "recruit_end_date", "created_by_user_id", "workflow_id",
        "location_id", "req_status_id", "emp_duration_type_id", "education_type_id",
        "experience_type_id", "position_category_id", "salary_low", "salary_high", "department",
        "cf_min_salary", "cf_max_salary", "cf_job_family_id", "cf_job_function_id",
        "essential_functions", "work_environment", "staff",
    ),
    "requisition_log": ("req_id", "log_entry_type_id", "created_on", "note"),
    "messages": (
        "message_id", "organization_id", "subject", "sent_on", "body_text", "body_html",
        "candidate_ids", "req_ids",
    ),
    "attachments": (
        "cand_attachment_id", "cand_id", "attachment_type_id", "file_name", "created_on",
        "content_hash",
    ),
    "staff_users": ("user_id", "first_name", "last_name", "email", "role_id", "role_type_ids"),
    "lookups": (
        "list_name", "value_id", "locale_id", "code", "display_text", "is_active", "parent_list",
        "parent_value_id", "city", "state_province", "country_code",
    ),
    "field_defs": (
        "field_def_id", "code", "field_name", "table_name", "data_area", "data_type", "pick_list",
        "label", "has_gui", "parent_field_def_id", "hierarchy_type", "autopop_column",
    ),
    "sheet_rows": ("sheet", "ordinal", "key1", "key2", "value1", "value2", "include"),
}

# Types of the declared columns that are not text; a column name has one type in all tables.
COLUMN_TYPES: dict[str, str] = {
    name: kind
    for kind, names in {
        "bigint": (
            "cand_id", "country_id", "gender_type_id", "disability_status_id", "veteran_status_id",
            "cand_profile_id", "source_referring_type_id", "resume_id", "resume_attachment_id",
            "req_id", "folder_id", "created_by_user_id", "workflow_id", "location_id",
            "req_status_id", "emp_duration_type_id", "education_type_id", "experience_type_id",
            "position_category_id", "cf_job_family_id", "cf_job_function_id", "log_entry_type_id",
            "message_id", "organization_id", "cand_attachment_id", "attachment_type_id", "user_id",
            "role_id", "value_id", "locale_id", "parent_value_id", "field_def_id",
            "parent_field_def_id", "hierarchy_type", "ordinal",
        ),
        "timestamp_ntz": (
            "created_on", "modified_on", "sent_on", "cf_available_from", "start_date", "end_date",
            "graduation_date", "recruit_start_date", "recruit_end_date",
        ),
        "decimal(19,4)": ("salary_low", "salary_high", "cf_min_salary", "cf_max_salary"),
        "boolean": ("is_static", "is_active", "has_gui"),
        "array<bigint>": ("race_type_ids", "candidate_ids", "req_ids", "role_type_ids"),
        "array<struct<phone_id:bigint,phone:string,is_primary:boolean>>": ("phones",),
        "array<struct<user_id:bigint,role_type_id:bigint,is_primary:boolean>>": ("staff",),
    }.items()
    for name in names
}

# Tables whose first column is a key that must be unique.
UNIQUE_KEY_TABLES: tuple[str, ...] = (
    "candidates", "profiles", "requisitions", "attachments", "staff_users", "field_defs",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class InputTables:
    """Lazily opened input tables under one root folder.

    Attributes are the table names.  ``lookups``, ``sheet_rows`` and ``field_defs`` are the
    tenant's configuration and do not grow with the data; every other table does.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._overrides = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return read_table(self.spark, self.root, name)

    def with_table(self, name: str, df: DataFrame) -> "InputTables":
        """A copy whose ``name`` table is ``df`` (used to feed a stream through a batch plan)."""
        return InputTables(self.spark, self.root, {**self._overrides, name: df})

    @cached_property
    def candidates(self) -> DataFrame:
        return self.table("candidates")

    @cached_property
    def profiles(self) -> DataFrame:
        return self.table("profiles")

    @cached_property
    def profile_history(self) -> DataFrame:
        return self.table("profile_history")

    @cached_property
    def applications(self) -> DataFrame:
        return self.table("applications")

    @cached_property
    def requisitions(self) -> DataFrame:
        return self.table("requisitions")

    @cached_property
    def requisition_log(self) -> DataFrame:
        return self.table("requisition_log")

    @cached_property
    def messages(self) -> DataFrame:
        return self.table("messages")

    @cached_property
    def attachments(self) -> DataFrame:
        return self.table("attachments")

    @cached_property
    def staff_users(self) -> DataFrame:
        return self.table("staff_users")

    @cached_property
    def lookups(self) -> DataFrame:
        return self.table("lookups")

    @cached_property
    def field_defs(self) -> DataFrame:
        return self.table("field_defs")

    @cached_property
    def sheet_rows(self) -> DataFrame:
        return self.table("sheet_rows")

    @cached_property
    def events(self) -> DataFrame:
        return self.table("events")


class CatalogTables(InputTables):
    """Input tables registered in the session catalog (metastore tables or views), optionally
    all in one database: ``CatalogTables(spark, "tenant_db")`` reads ``tenant_db.candidates``
    and so on.  Single tables can still come from elsewhere through ``overrides``."""

    def __init__(self, spark: SparkSession, database: str | None = None,
                 overrides: dict[str, DataFrame] | None = None):
        super().__init__(spark, f"catalog:{database or ''}", overrides)
        self.database = database

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return self.spark.table(f"{self.database}.{name}" if self.database else name)

    def with_table(self, name: str, df: DataFrame) -> "CatalogTables":
        return CatalogTables(self.spark, self.database, {**self._overrides, name: df})
