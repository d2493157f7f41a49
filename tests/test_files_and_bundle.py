"""The delimited dialect at byte level, and whole migration runs with restarts."""

from __future__ import annotations

import glob
import os

from carryover.options import MigrationOptions
from carryover.plans import bundle, candidates, history
from carryover.plans.run import MigrationRun
from carryover.sources.delimited import write_delimited


def file_bytes(path: str) -> bytes:
    return b"".join(open(p, "rb").read() for p in sorted(glob.glob(os.path.join(path, "part-*"))))


def test_write_delimited_bytes(spark, scratch):
    df = spark.createDataFrame(
        [(1, 'a"b', "line\nbreak"), (2, "", None), (3, " ", "back\\slash")], "id long, name string, note string"
    ).repartition(3)
    out = os.path.join(scratch, "f.csv")
    write_delimited(df, out)
    data = file_bytes(out)
    assert data.startswith(b"\xef\xbb\xbf" + b'"id"|"name"|"note"\r\n')
    body = data[len(b"\xef\xbb\xbf" + b'"id"|"name"|"note"\r\n'):].decode("utf-8")
    lines = set(body.split("\r\n")) - {""}
    assert lines == {'"1"|"a\\"b"|"line\nbreak"', '"2"||', '"3"|" "|"back\\\\slash"'}


def test_write_delimited_empty_has_header(spark, scratch):
    out = os.path.join(scratch, "empty.csv")
    write_delimited(spark.createDataFrame([], "a long, b string"), out)
    assert file_bytes(out) == b"\xef\xbb\xbf" + b'"a"|"b"\r\n'


def test_written_file_round_trips(spark, scratch, sf001):
    """Reading the parts back with the dialect restores every non-empty value.

    Spark's CSV reader treats the first line of every part as a header when asked for one,
    so the parts are read without a header and the header row is dropped by its value.
    """
    from collections import Counter

    from carryover.functions.render import render_text

    run = MigrationRun.open(spark, sf001)
    rows = history.employment_export(run).repartition(3)
    out = os.path.join(scratch, "emp.csv")
    write_delimited(rows, out)
    back = (
        spark.read.option("sep", "|").option("quote", '"').option("escape", "\\").option("header", False)
        .option("multiLine", True).option("encoding", "UTF-8").csv(out)
    )
    first = back.columns[0]
    data = back.where(~back[first].isin("candid", "\ufeffcandid"))
    assert back.count() == data.count() + 1
    got = Counter(tuple(r) for r in data.collect())
    want = Counter(tuple(None if v == "" else v for v in r) for r in render_text(rows).collect())
    assert got == want


def test_bundle_writes_every_file_and_resumes(spark, scratch, sf001):
    run = MigrationRun.open(spark, sf001)
    out = os.path.join(scratch, "bundle")
    names = bundle.output_names(run)
    partial = {r["output"]: r["row_count"] for r in bundle.run_bundle(run, out, only=names[:3]).collect()}
    assert set(partial) == set(names[:3])
    first = {n: file_bytes(os.path.join(out, n)) for n in names[:3]}
    counts = {r["output"]: r["row_count"] for r in bundle.run_bundle(run, out, resume=True).collect()}
    assert set(counts) == set(names) and len(names) == 11
    for n in names[:3]:
        assert file_bytes(os.path.join(out, n)) == first[n]
    for name, produce in bundle.OUTPUTS:
        assert counts[name] == produce(run).count(), name
    snapshot = {n: file_bytes(os.path.join(out, n)) for n in names}
    again = {r["output"]: r["row_count"] for r in bundle.run_bundle(run, out, resume=True).collect()}
    assert again == counts
    assert {n: file_bytes(os.path.join(out, n)) for n in names} == snapshot
    for n in names:
        assert file_bytes(os.path.join(out, n)).startswith(b"\xef\xbb\xbf\"")


def test_bundle_without_attachments(spark, scratch, sf001):
    run = MigrationRun.open(spark, sf001, MigrationOptions(attachments=False, mask=True))
    out = os.path.join(scratch, "bundle")
    counts = {r["output"]: r["row_count"] for r in bundle.run_bundle(run, out).collect()}
    assert "attachments.csv" not in counts and len(counts) == 10


def test_cohort_copy_replaces_previous_copy(spark, scratch, sf001):
    run = MigrationRun.open(spark, sf001)
    target = os.path.join(scratch, "copy")
    first = sorted(tuple(r) for r in bundle.cohort_copy(run, target).collect())
    second = sorted(tuple(r) for r in bundle.cohort_copy(run, target).collect())
    assert first == second == sorted(tuple(r) for r in run.profile_cohort.collect())


def test_custom_field_file_header_keeps_labels(spark, scratch, sf001):
    from carryover.plans import fields

    run = MigrationRun.open(spark, sf001)
    out = os.path.join(scratch, "bundle")
    bundle.run_bundle(run, out, only=["custom_fields_cand.csv"])
    header = file_bytes(os.path.join(out, "custom_fields_cand.csv")).split(b"\r\n", 1)[0].decode("utf-8")
    labels = fields.file_header(run, "candidate")
    assert header == "\ufeff" + "|".join(f'"{x}"' for x in labels)
    assert labels[:2] == ["CandID", "ClientReqID"] and len(labels) == len(fields.candidate_fields_export(run).columns)
