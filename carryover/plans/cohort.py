"""Cohort selection: which requisitions and profiles a filtered migration exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.functions.dates import ntz
from carryover.operators.joins import restrict_to
from carryover.options import MigrationOptions
from carryover.sources.tables import InputTables


def requisitions_changed_since(
    t: InputTables, cutoff: datetime, log_type: int = 1, placeholder_req_id: int = 1
) -> DataFrame:
    """(req_id, last_change): requisitions whose latest status change is strictly after ``cutoff``.

    Only log entries after the cutoff can make the latest one pass it, so the filter runs
    before the aggregation and is pushed into the Parquet scan; the maximum over the
    remaining entries equals the maximum over all of them whenever it passes.  The
    aggregation combines map-side, so a requisition with a huge log does not load one task.
    """
    cut = ntz(cutoff)
    latest = (
        t.requisition_log.where(
            (F.col("log_entry_type_id") == F.lit(log_type)) & (F.col("created_on") > cut)
        )
        .groupBy("req_id")
        .agg(F.max("created_on").alias("last_change"))
    )
    reqs = t.requisitions.select("req_id").where(F.col("req_id") != F.lit(placeholder_req_id))
    return reqs.join(latest, "req_id", "inner")


def requisition_cohort(t: InputTables, o: MigrationOptions) -> DataFrame:
    """(req_id): requisitions other than the placeholder with a listed status OR a recent change."""
    reqs = t.requisitions.where(F.col("req_id") != F.lit(o.placeholder_req_id)).select("req_id", "req_status_id")
    listed = F.col("req_status_id").isin(list(o.statuses)) if o.statuses else F.lit(False)
    if o.changed_after is None:
        return reqs.where(listed).select("req_id")
    recent = requisitions_changed_since(t, o.changed_after, o.status_change_log_type, o.placeholder_req_id)
    marked = reqs.join(recent.select("req_id", F.lit(True).alias("__recent")), "req_id", "left")
    return marked.where(listed | F.col("__recent").isNotNull()).select("req_id")


def profile_cohort(t: InputTables, req_cohort: DataFrame) -> DataFrame:
    """(cand_profile_id, cand_id): profiles of existing candidates with an application to a
    cohort requisition.  Each profile appears once."""
    applied = restrict_to(t.applications.select("cand_profile_id", "req_id"), req_cohort, "req_id")
    profiles = restrict_to(t.profiles.select("cand_profile_id", "cand_id"), t.candidates, "cand_id")
    return restrict_to(profiles, applied, "cand_profile_id")
