"""The wide custom-field files: one column per selected field, rows per cohort key."""

from __future__ import annotations

from pyspark.sql import functions as F

from carryover import jobs
from carryover.options import MigrationOptions
from carryover.plans import fields
from carryover.plans.run import MigrationRun
from carryover.sources.tables import InputTables


def test_candidate_fields_columns_follow_selection(spark, sf001):
    run = MigrationRun.open(spark, sf001)
    selected = [r["label"] for r in jobs.selected_candidate_fields(spark, sf001).orderBy("position").collect()]
    df = fields.candidate_fields_export(run)
    assert df.columns[:2] == ["CandID", "ClientReqID"]
    assert [c.rsplit("_", 1)[0] if c not in selected else c for c in df.columns[2:]] == selected
    apps = spark.read.parquet(f"{sf001}/applications.parquet")
    reqs = spark.read.parquet(f"{sf001}/requisitions.parquet").select("req_id")
    profiles = spark.read.parquet(f"{sf001}/profiles.parquet").select("cand_profile_id", "cand_id")
    cands = spark.read.parquet(f"{sf001}/candidates.parquet").select("cand_id")
    expected = (
        apps.join(run.profile_cohort.select("cand_profile_id"), "cand_profile_id", "left_semi")
        .join(reqs, "req_id", "left_semi").join(profiles, "cand_profile_id").join(cands, "cand_id", "left_semi")
        .join(spark.read.parquet(f"{sf001}/post_offer_veterans.parquet").select("cand_id"), "cand_id", "left")
        .count()
    )
    assert df.count() == expected


def test_requisition_fields_strip_markup_everywhere(spark, sf001):
    df = jobs.requisition_fields_export(spark, sf001)
    assert df.columns[0] == "ClientReqID"
    assert df.count() == jobs.requisition_cohort(spark, sf001).count()
    for c in df.columns:
        assert df.where(F.col(f"`{c}`").rlike("<[^>\n]*>")).count() == 0


def test_national_id_blanked_when_masked(spark, sf001):
    sheet = spark.read.parquet(f"{sf001}/sheet_rows.parquet")
    selects_ssn = sheet.withColumn(
        "include", F.when(F.lower(F.col("key2")) == "ssn", F.lit("Yes")).otherwise(F.col("include"))
    )
    t = InputTables(spark, sf001, {"sheet_rows": selects_ssn})
    labels = [r["label"] for r in fields.selected_fields(MigrationRun(t), "candidate").collect()]
    assert "SSN" in labels
    plain = fields.candidate_fields_export(MigrationRun(t, MigrationOptions()))
    masked = fields.candidate_fields_export(MigrationRun(t, MigrationOptions(mask=True)))
    assert plain.where(F.col("SSN").isNotNull()).count() > 0
    assert masked.where(F.col("SSN").isNotNull()).count() == 0
    assert masked.count() == plain.count()


def test_catalog_tables_give_the_same_results(spark, sf001):
    import glob
    import os
    from collections import Counter

    from carryover.plans import candidates
    from carryover.sources.tables import CatalogTables

    for path in glob.glob(os.path.join(sf001, "*.parquet")):
        spark.read.parquet(path).createOrReplaceTempView(os.path.basename(path)[:-8])
    from_catalog = MigrationRun(CatalogTables(spark))
    from_files = MigrationRun.open(spark, sf001)
    got = Counter(tuple(r) for r in candidates.candidate_export(from_catalog).collect())
    want = Counter(tuple(r) for r in candidates.candidate_export(from_files).collect())
    assert got == want
