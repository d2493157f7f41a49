"""Incremental outputs equal the batch outputs, whatever the batch boundaries and restarts."""

from __future__ import annotations

import os

from carryover.plans import candidates, cohort, mail
from carryover.plans.run import MigrationRun
from carryover.streaming import candidate_export_stream, changed_requisitions_stream, email_export_stream
from carryover.streaming.waiting import released_applications


def split_table(spark, src: str, dest: str, parts: int, order_by: str | None = None) -> list[str]:
    """Write ``src`` as ``parts`` separate files (shuffled order) and return their folders."""
    df = spark.read.parquet(src)
    df = df.orderBy(order_by) if order_by else df
    chunks = df.randomSplit([1.0] * parts, seed=11)
    out = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(dest, f"part{i}")
        chunk.coalesce(1).write.parquet(path)
        out.append(path)
    return out


def stage(folder_parts: list[str], into: str, upto: int) -> None:
    """Make the first ``upto`` part files visible in the stream's source folder."""
    os.makedirs(into, exist_ok=True)
    for i, part in enumerate(folder_parts[:upto]):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                link = os.path.join(into, f"{i}-{name}")
                if not os.path.exists(link):
                    os.symlink(os.path.join(part, name), link)


def bag(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())


def test_candidate_stream_equals_batch_across_restarts(spark, scratch, sf001):
    run = MigrationRun.open(spark, sf001)
    parts = split_table(spark, f"{sf001}/applications.parquet", os.path.join(scratch, "split"), 4)
    source = os.path.join(scratch, "source")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    stage(parts, source, 2)
    candidate_export_stream(run, source, out, ck, max_files_per_trigger=1)
    stage(parts, source, 4)
    got = candidate_export_stream(run, source, out, ck, max_files_per_trigger=1)
    assert bag(got) == bag(candidates.candidate_export(run))


def test_candidate_stream_adds_earlier_applications_of_profiles_that_enter_later(spark, scratch, sf001):
    """The applications table itself holds only what has arrived when the stream starts."""
    parts = split_table(spark, f"{sf001}/applications.parquet", os.path.join(scratch, "split"), 3)
    source = os.path.join(scratch, "source")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for upto in (1, 3):
        stage(parts, source, upto)
        run = MigrationRun.open(spark, sf001).with_table("applications", spark.read.parquet(source))
        got = candidate_export_stream(run, source, out, ck)
        assert bag(got) == bag(candidates.candidate_export(run))


def test_applications_wait_in_tables_until_their_profile_enters(spark, scratch):
    """Made-up applications (profile, requisition) in three batches, the second one delivered twice."""
    cohort = spark.createDataFrame([(7,)], "req_id long")
    batches = [[(1, 5), (2, 7), (3, 5), (3, 5)], [(1, 7), (2, 6), (4, 5)], [(1, 5), (3, 7), (2, 7)]]

    def released(number: int) -> list[tuple]:
        arrived = spark.createDataFrame(batches[number], "cand_profile_id long, req_id long")
        return sorted(map(tuple, released_applications(arrived, number, cohort, f"{scratch}/waiting").collect()))

    assert released(0) == [(2, 7)]
    assert released(1) == released(1) == [(1, 5), (1, 7), (2, 6)]
    assert released(2) == [(1, 5), (2, 7), (3, 5), (3, 5), (3, 7)]


def test_mail_stream_merges_redeliveries(spark, scratch, sf001):
    run = MigrationRun.open(spark, sf001)
    parts = split_table(spark, f"{sf001}/messages.parquet", os.path.join(scratch, "split"), 3)
    source = os.path.join(scratch, "source")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    stage(parts, source, 1)
    email_export_stream(run, source, out, ck, max_files_per_trigger=1)
    stage(parts, source, 3)
    got = email_export_stream(run, source, out, ck, max_files_per_trigger=1)
    assert bag(got) == bag(mail.email_export(run))


def test_changed_requisitions_stream_moves_forward_only(spark, scratch, sf001):
    run = MigrationRun.open(spark, sf001)
    parts = split_table(spark, f"{sf001}/requisition_log.parquet", os.path.join(scratch, "split"), 4,
                        order_by="created_on")
    parts = list(reversed(parts))
    source = os.path.join(scratch, "source")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    stage(parts, source, 2)
    changed_requisitions_stream(run, source, out, ck, max_files_per_trigger=1)
    stage(parts, source, 4)
    got = changed_requisitions_stream(run, source, out, ck, max_files_per_trigger=1)
    o = run.options
    want = cohort.requisitions_changed_since(run.tables, o.changed_after, o.status_change_log_type, o.placeholder_req_id)
    assert bag(got) == bag(want)


def test_changed_requisitions_stream_adds_to_an_output_with_a_new_checkpoint(spark, scratch, sf001):
    run = MigrationRun.open(spark, sf001)
    parts = split_table(spark, f"{sf001}/requisition_log.parquet", os.path.join(scratch, "split"), 2)
    out = os.path.join(scratch, "out")
    for i, part in enumerate(parts):
        got = changed_requisitions_stream(run, part, out, os.path.join(scratch, f"ck{i}"))
    o = run.options
    want = cohort.requisitions_changed_since(run.tables, o.changed_after, o.status_change_log_type, o.placeholder_req_id)
    assert bag(got) == bag(want)
