"""Laws the outputs promise, checked on whole tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from carryover import jobs


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_masked_candidate_file_holds_no_personal_value(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    masked = jobs.candidate_export_masked(spark, tables_dir)
    c = spark.read.parquet(f"{tables_dir}/candidates.parquet")
    personal = set()
    for r in c.select("address1", "address2", "first_name", "middle_name", "last_name", "primary_email",
                      F.col("phones.phone").alias("phones")).collect():
        personal.update(v for v in (r["address1"], r["address2"], r["first_name"], r["last_name"],
                                    r["primary_email"]) if v and v.strip())
        personal.update(v for v in (r["phones"] or []) if v and v.strip())
    for r in masked.select("CANDID", "PRIMARYEMAILADDRESS", "NAME", "PHONE", "ADDRESS1").collect():
        k = str(r["CANDID"])
        assert r["PRIMARYEMAILADDRESS"] == k and r["PHONE"] == k and r["NAME"] == f"{k} {k} {k}"
        assert r["ADDRESS1"].startswith(f"{k} {k} ")
        for value in (r["PRIMARYEMAILADDRESS"], r["NAME"], r["PHONE"]):
            assert value not in personal


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_filtered_candidate_file_is_subset_of_full_migration(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    filtered = bag(jobs.candidate_export(spark, tables_dir))
    full = bag(jobs.candidate_export_unfiltered(spark, tables_dir))
    assert not (filtered - full)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_manifest_paths_and_masking(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    rows = jobs.attachment_manifest(spark, tables_dir).collect()
    assert rows
    assert all(r["filename"] is None or r["filename"].startswith(("CandAttachments\\", "Resumes\\")) for r in rows)
    masked = jobs.attachment_manifest_masked(spark, tables_dir).collect()
    assert len(masked) == len(rows)
    assert all(r["UIFilename"] == str(r["CANDIDATEID"]) for r in masked)


def test_masked_mail_holds_no_message_text(spark, sf001):
    msgs = spark.read.parquet(f"{sf001}/messages.parquet")
    texts = {v for r in msgs.select("subject", "body_text", "body_html").collect() for v in r if v and v.strip()}
    for r in jobs.email_export_masked(spark, sf001).collect():
        assert r["subject"].startswith("Test Subject ")
        assert r["bodyText"] == "SAMPLE EMAIL TEXT" and r["bodyHTML"] == "SAMPLE BODY HTML"
        assert r["subject"] not in texts


def test_translation_keeps_row_counts(spark, sf001):
    reqs = spark.read.parquet(f"{sf001}/requisitions.parquet").count()
    assert jobs.requisition_code_translation(spark, sf001).count() == reqs
    assert jobs.requisition_salary_override(spark, sf001).count() == reqs


@pytest.mark.parametrize("name", ["candidate_export", "attachment_manifest", "email_export", "user_roles_export"])
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = bag(getattr(jobs, name)(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = bag(getattr(jobs, name)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
