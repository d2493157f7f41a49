"""Employment and education history files of the cohort profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.functions.dates import us_datetime_text
from carryover.plans.run import MigrationRun


def _history(run: MigrationRun, kind: str) -> DataFrame:
    """History lines of one kind joined to their profile (cohort profiles when filtering).

    No duplicate removal: repeated lines stay repeated.
    """
    profiles = run.export_profiles
    if profiles is None:
        profiles = run.tables.profiles.select("cand_profile_id", "cand_id")
    lines = run.tables.profile_history.where(F.col("kind") == F.lit(kind))
    return lines.join(profiles.select("cand_profile_id", "cand_id"), on="cand_profile_id", how="inner")


def employment_export(run: MigrationRun) -> DataFrame:
    """Employment lines: company right-trimmed and both dates as US text.

    Static profiles are kept here; only the education file leaves them out.
    """
    h = _history(run, "employment")
    return h.select(
        F.col("cand_id").alias("candid"),
        F.col("cand_profile_id").alias("candprofileid"),
        F.rtrim("organization").alias("companyName"),
        us_datetime_text("start_date").alias("employmentStartDate"),
        us_datetime_text("end_date").alias("employmentEndDate"),
    )


def education_export(run: MigrationRun) -> DataFrame:
    """Education lines of non-static profiles: college, degree and major right-trimmed and the
    graduation date as US text."""
    h = _history(run, "education")
    static = run.tables.profiles.where(F.col("is_static") == F.lit(False)).select("cand_profile_id")
    h = h.join(static, on="cand_profile_id", how="left_semi")
    return h.select(
        F.col("cand_id").alias("candid"),
        F.col("cand_profile_id").alias("candprofileid"),
        F.rtrim("organization").alias("collegeName"),
        F.rtrim("degree").alias("collegeDegree"),
        F.rtrim("major").alias("collegeMajor"),
        us_datetime_text("graduation_date").alias("graduationDate"),
    )
