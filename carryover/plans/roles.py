"""Hiring-team file: primary recruiter and manager assignments of the cohort requisitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.operators.joins import restrict_to
from carryover.operators.mapping import labels
from carryover.plans.run import MigrationRun


def staff_entries(run: MigrationRun) -> DataFrame:
    """(req_id, client_req_id, user_id, role_type_id, is_primary) from each requisition's team."""
    o = run.options
    r = restrict_to(run.tables.requisitions.where(F.col("req_id") != F.lit(o.placeholder_req_id)),
                    run.export_requisitions, "req_id")
    return r.select("req_id", F.rtrim("client_req_id").alias("clientReqID"), F.explode("staff").alias("s")).select(
        "req_id", "clientReqID", F.col("s.user_id").alias("user_id"),
        F.col("s.role_type_id").alias("role_type_id"), F.col("s.is_primary").alias("is_primary"),
    )


def dual_role_pairs(entries: DataFrame, first: int, second: int) -> DataFrame:
    """(req_id, clientReqID, user_id) primary in both role types on the same requisition."""
    primary = entries.where(F.col("is_primary") & F.col("role_type_id").isin(first, second))
    return (
        primary.groupBy("req_id", "clientReqID", "user_id")
        .agg(
            F.max((F.col("role_type_id") == first).cast("int")).alias("__a"),
            F.max((F.col("role_type_id") == second).cast("int")).alias("__b"),
        )
        .where((F.col("__a") == 1) & (F.col("__b") == 1))
        .select("req_id", "clientReqID", "user_id")
    )


def user_roles_export(run: MigrationRun) -> DataFrame:
    """(clientReqID, email, role, type).

    Requisitions without a dual-role user list their primary recruiter and manager entries
    that the user's role permits; on the others only the dual-role users appear, typed
    'Recruiter'.  Each branch is distinct; the branches are concatenated.
    """
    t, o = run.tables, run.options
    rec, man = o.recruiter_role_type, o.manager_role_type
    entries = staff_entries(run)
    dual = dual_role_pairs(entries, rec, man)
    role_labels = labels(t.lookups, "Role", o.locale_id, "role_id", {"display_text": "role"})
    type_labels = labels(t.lookups, "RoleType", o.locale_id, "role_type_id", {"display_text": "type"})
    users = t.staff_users.select("user_id", "email", "role_id", "role_type_ids").join(role_labels, "role_id", "inner")

    single = (
        entries.where(F.col("is_primary") & F.col("role_type_id").isin(rec, man))
        .join(dual.select("req_id").distinct(), on="req_id", how="left_anti")
        .join(users, on="user_id", how="inner")
        .where(F.array_contains("role_type_ids", F.col("role_type_id")))
        .join(type_labels, on="role_type_id", how="inner")
        .select("clientReqID", "email", "role", "type")
        .distinct()
    )
    both = (
        dual.join(users, on="user_id", how="inner")
        .select("clientReqID", "email", "role", F.lit("Recruiter").alias("type"))
        .distinct()
    )
    return single.unionByName(both)
