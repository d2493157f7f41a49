"""Quick sizing estimates computed with mergeable sketches (HyperLogLog++).

Sketches combine map-side, so a requisition holding a tenth of all applications costs one
small sketch per task, not a shuffle of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.plans.run import MigrationRun

# Sketches of 2^14 registers hold small counts nearly exactly and err by 0.8% on large ones, which
# keeps every one of many thousand groups within 5%.
APPLICANT_SKETCH_BITS = 14
# Relative standard deviation that keeps a 2% bound four deviations away.
DEDUP_RSD = 0.005


def requisition_applicant_counts_approx(run: MigrationRun, bits: int = APPLICANT_SKETCH_BITS) -> DataFrame:
    """(req_id, profiles_est, candidates_est) per requisition that has applications."""
    t = run.tables
    a = t.applications.select("cand_profile_id", "req_id").join(
        t.profiles.select("cand_profile_id", "cand_id"), "cand_profile_id", "left"
    )
    return a.groupBy("req_id").agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(bits))).cast("double").alias(name)
          for c, name in (("cand_profile_id", "profiles_est"), ("cand_id", "candidates_est"))]
    )


def attachment_dedup_savings_approx(run: MigrationRun, rsd: float = DEDUP_RSD) -> DataFrame:
    """(total_files, distinct_est, copies_est): files that content de-duplication would drop."""
    a = run.tables.attachments
    pair = F.when(F.col("content_hash").isNotNull(), F.xxhash64("cand_id", "content_hash"))
    stats = a.agg(
        F.count(F.lit(1)).alias("total_files"),
        F.approx_count_distinct(pair, rsd).alias("pairs"),
        F.count(F.when(F.col("content_hash").isNull(), 1)).alias("null_hash"),
    )
    return stats.select(
        "total_files",
        (F.col("pairs") + F.col("null_hash")).cast("double").alias("distinct_est"),
        (F.col("total_files") - F.col("pairs") - F.col("null_hash")).cast("double").alias("copies_est"),
    )
