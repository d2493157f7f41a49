"""Hand-built rows for the null, boundary and fan-out rules of each operator.

All names, e-mail addresses, file names and message texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carryover.functions.dates import legacy_datetime_text, parse_timestamp_text, us_datetime_text
from carryover.functions.text import compose_text, file_extension, strip_html, strip_line_breaks
from carryover.operators.joins import exclude_keys, join_within, update_from
from carryover.operators.mapping import code_mapping_table
from carryover.operators.snapshots import latest_snapshots
from carryover.options import MigrationOptions
from carryover.plans import attachments, candidates, cohort, mail, roles
from carryover.plans.run import MigrationRun
from carryover.sources.delimited import quote_field
from carryover.sources.tables import InputTables


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_us_datetime_text(spark):
    df = one_column(spark, [dt.datetime(2020, 8, 3, 0, 5, 9, 500000), dt.datetime(2020, 8, 3, 13, 5, 9), None],
                    "timestamp_ntz")
    got = [r[0] for r in df.select(us_datetime_text("v")).collect()]
    assert got == ["2020-08-03 12:05:09 AM", "2020-08-03 01:05:09 PM", None]


def test_legacy_datetime_text(spark):
    df = one_column(spark, [dt.datetime(2020, 8, 3, 13, 5, 9), dt.datetime(2020, 12, 25, 0, 0), None],
                    "timestamp_ntz")
    got = [r[0] for r in df.select(legacy_datetime_text("v")).collect()]
    assert got == ["Aug  3 2020  1:05PM", "Dec 25 2020 12:00AM", None]


def test_parse_timestamp_text_accepts_each_layout(spark):
    df = one_column(spark, ["2020 - 08 - 03 01: 05: 09 PM", "2020-08-03 01:05:09 PM", "2020-08-03 13:05:09",
                            "not a time", None])
    got = [r[0] for r in df.select(us_datetime_text(parse_timestamp_text("v"))).collect()]
    assert got == ["2020-08-03 01:05:09 PM"] * 3 + [None, None]


def test_strip_html(spark):
    df = one_column(spark, ["<b>A</b>&amp;B", "R&D; x", "a<b\nc>d", "a<b\rc>d", "x < y", "tom & jerry", None])
    got = [r[0] for r in df.select(strip_html("v")).collect()]
    assert got == ["AB", "R x", "a<b\nc>d", "ad", "x < y", "tom & jerry", None]


def test_strip_line_breaks(spark):
    got = one_column(spark, ["a\r\nb\nc\rd", None]).select(strip_line_breaks("v")).collect()
    assert [r[0] for r in got] == ["abcd", None]


def test_file_extension(spark):
    df = one_column(spark, ["a.b.pdf", "noext", None, "résumé.DOCX  ", "trailing.", ".hidden"])
    got = [r[0] for r in df.select(file_extension("v")).collect()]
    assert got == [".pdf", "", None, ".DOCX", ".", ".hidden"]


def test_compose_text_null_rules(spark):
    df = spark.createDataFrame(
        [("Ann", None, "Lee"), ("Ann", " ", "Lee"), (None, "B", "Lee"), ("Ann", "B", None)], "f string, m string, l string"
    )
    got = [r[0] for r in df.select(compose_text([F.col("f"), F.col("m"), F.col("l")], optional={1})).collect()]
    assert got == ["Ann  Lee", "Ann   Lee", None, None]


def test_quote_field(spark):
    df = one_column(spark, ['a"b', "", None, " ", "c:\\x", "12"])
    got = [r[0] for r in df.select(quote_field(F.col("v"))).collect()]
    assert got == ['"a\\"b"', "", "", '" "', '"c:\\\\x"', '"12"']


def test_join_within_bounds_are_inclusive(spark):
    base = dt.datetime(2020, 1, 1, 12, 0, 0)
    left = spark.createDataFrame([(1, 10, base)], "lk long, lid long, lts timestamp_ntz")
    offsets = [-301, -300, -0.000001, 0, 300, 300.000001, 301]
    right = spark.createDataFrame(
        [(1, i, base + dt.timedelta(seconds=s)) for i, s in enumerate(offsets)] + [(2, 99, base), (1, 98, None)],
        "rk long, rid long, rts timestamp_ntz",
    )
    got = sorted(r["rid"] for r in join_within(left, right, "lk", "rk", "lts", "rts", 300).collect())
    assert got == [1, 2, 3, 4]


def test_join_within_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    start = dt.datetime(2020, 1, 1)
    left_rows = [(rnd.randint(0, 3), i, start + dt.timedelta(seconds=rnd.randint(0, 3000))) for i in range(60)]
    right_rows = [(rnd.randint(0, 3), i, start + dt.timedelta(seconds=rnd.randint(0, 3000))) for i in range(80)]
    left = spark.createDataFrame(left_rows, "lk long, lid long, lts timestamp_ntz")
    right = spark.createDataFrame(right_rows, "rk long, rid long, rts timestamp_ntz")
    got = sorted((r["lid"], r["rid"]) for r in join_within(left, right, "lk", "rk", "lts", "rts", 300).collect())
    want = sorted(
        (li, ri) for lk, li, lt in left_rows for rk, ri, rt in right_rows
        if lk == rk and abs((rt - lt).total_seconds()) <= 300
    )
    assert got == want


def test_exclude_keys_ignores_null_keys(spark):
    df = one_column(spark, [1, 2, None], "long")
    keys = one_column(spark, [1, None], "long").withColumnRenamed("v", "k")
    got = sorted((r[0] for r in exclude_keys(df, "v", keys, "k").collect()), key=lambda x: (x is None, x))
    assert got == [2, None]


def test_update_from_keeps_unmatched_rows(spark):
    target = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, None, 3)], "id long, k string, v long")
    source = spark.createDataFrame([("a", 10)], "k string, nv long")
    got = sorted(tuple(r) for r in update_from(target, source, ["k"], {"v": "nv"}).collect())
    assert got == [(1, "a", 10), (2, "b", 2), (3, None, 3)]


def sheet(spark, rows):
    return spark.createDataFrame(
        rows, "sheet string, ordinal long, key1 string, key2 string, value1 string, value2 string, include string"
    )


def test_code_mapping_lowest_ordinal_wins_and_bad_lines_drop(spark):
    rows = [
        ("Candidate Data Mapping", 5, "Gender", "2", "LATE", None, None),
        ("Candidate Data Mapping", 1, "gender  ", " 2 ", "FIRST", None, None),
        ("Candidate Data Mapping", 2, "Gender", "x", "BAD", None, None),
        ("Candidate Data Mapping", 3, None, "3", "NOKEY", None, None),
        ("Candidate Data Mapping", 4, "Race", "1", None, None, None),
        ("Requisition Data Mapping", 6, "Gender", "9", "WRONG SHEET", None, None),
    ]
    got = sorted(tuple(r) for r in code_mapping_table(sheet(spark, rows)).collect())
    assert got == [("Gender", 2, "FIRST", 1), ("Race", 1, "", 4)]


def test_canonical_attachments_never_merge_across_candidates(spark, sf001):
    att = spark.createDataFrame(
        [(4, 1, 1, "a.pdf", dt.datetime(2020, 1, 1), "h"), (8, 1, 1, "b.pdf", dt.datetime(2020, 1, 1), "h"),
         (9, 2, 1, "c.pdf", dt.datetime(2020, 1, 1), "h"), (10, 2, 1, "d.pdf", dt.datetime(2020, 1, 1), None),
         (11, 2, 1, "e.pdf", dt.datetime(2020, 1, 1), "H")],
        "cand_attachment_id long, cand_id long, attachment_type_id long, file_name string, "
        "created_on timestamp_ntz, content_hash string",
    )
    run = MigrationRun(InputTables(spark, sf001, {"attachments": att}))
    out = attachments.canonical_attachments(run)
    got = {r["cand_attachment_id"]: (r["canonical_id"], r["is_copy"]) for r in out.collect()}
    assert got == {4: (8, True), 8: (8, False), 9: (9, False), 10: (10, False), 11: (11, False)}
    again = MigrationRun(InputTables(spark, sf001, {"attachments": att.join(
        out.select("cand_attachment_id", "canonical_id"), "cand_attachment_id").withColumn(
        "cand_attachment_id", F.col("canonical_id")).drop("canonical_id").dropDuplicates(["cand_attachment_id"])}))
    assert all(not r["is_copy"] for r in attachments.canonical_attachments(again).collect())


def test_changed_since_cutoff_is_strict(spark, sf001):
    cut = dt.datetime(2020, 8, 31)
    reqs = spark.createDataFrame([(1,), (5,), (6,), (7,)], "req_id long")
    log = spark.createDataFrame(
        [(5, 1, cut, "at cutoff"), (6, 1, cut + dt.timedelta(microseconds=1), "just after"),
         (6, 1, None, "no time"), (7, 2, cut + dt.timedelta(days=1), "other type"),
         (1, 1, cut + dt.timedelta(days=1), "placeholder"), (8, 1, cut + dt.timedelta(days=1), "unknown req")],
        "req_id long, log_entry_type_id long, created_on timestamp_ntz, note string",
    )
    t = InputTables(spark, sf001, {"requisitions": reqs, "requisition_log": log})
    got = [tuple(r) for r in cohort.requisitions_changed_since(t, cut).collect()]
    assert got == [(6, cut + dt.timedelta(microseconds=1))]


def test_primary_phone_ignores_non_primary_entries(spark, sf001):
    phones = "array<struct<phone_id:long, phone:string, is_primary:boolean>>"
    c = spark.createDataFrame(
        [(1, [(3, "three", True), (9, "nine", True), (12, "twelve", False)]),
         (2, [(5, None, True), (6, "x", None)]),
         (3, None), (4, [])],
        f"cand_id long, phones {phones}",
    )
    run = MigrationRun(InputTables(spark, sf001, {"candidates": c}))
    got = sorted(tuple(r) for r in candidates.primary_phone(run).collect())
    assert got == [(1, 9, "nine"), (2, 5, None), (3, None, None), (4, None, None)]


def test_latest_snapshots_skips_older_differentials(spark):
    t = dt.datetime
    inv = spark.createDataFrame(
        [(1, "FULL", "f1", t(2020, 1, 2)), (1, "DIFF", "d0", t(2020, 1, 1)),
         (2, "FULL", "b", t(2020, 1, 1)), (2, "FULL", "a", t(2020, 1, 1)), (2, "DIFF", "z", t(2020, 1, 3)),
         (2, "DIFF", "y", t(2020, 1, 3)), (3, "DIFF", "only", t(2020, 1, 3)),
         (4, "FULL", "old", t(2000, 1, 1))],
        "tenant long, kind string, name string, modified timestamp_ntz",
    )
    got = sorted(tuple(r) for r in latest_snapshots(inv).collect())
    assert got == [(1, "f1", t(2020, 1, 2), None, None), (2, "a", t(2020, 1, 1), "y", t(2020, 1, 3))]


def test_dual_role_user_hides_single_role_users(spark, sf001):
    # Made-up users and addresses for the test.
    staff = "array<struct<user_id:long, role_type_id:long, is_primary:boolean>>"
    reqs = spark.createDataFrame(
        [(10, "R-10  ", 1, [(100, 3, True), (100, 4, True), (200, 3, True)]),
         (11, "R-11", 1, [(200, 3, True), (300, 4, False)])],
        f"req_id long, client_req_id string, req_status_id long, staff {staff}",
    )
    users = spark.createDataFrame(
        [(100, "dual@x.test", 1, [3, 4]), (200, "single@x.test", 1, [3]), (300, "off@x.test", 1, [4])],
        "user_id long, email string, role_id long, role_type_ids array<long>",
    )
    lookups = spark.createDataFrame(
        [("Role", 1, 1, "Recruiter role"), ("RoleType", 3, 1, "Recruiter"), ("RoleType", 4, 1, "Manager")],
        "list_name string, value_id long, locale_id long, display_text string",
    )
    t = InputTables(spark, sf001, {"requisitions": reqs, "staff_users": users, "lookups": lookups})
    run = MigrationRun(t, MigrationOptions(cohort_filter=False))
    got = sorted(tuple(r) for r in roles.user_roles_export(run).collect())
    assert got == [("R-10", "dual@x.test", "Recruiter role", "Recruiter"),
                   ("R-11", "single@x.test", "Recruiter role", "Recruiter")]


def test_masked_mail_keeps_distinct_messages_apart(spark, sf001):
    # Made-up messages for the test.
    body = ("same subject", dt.datetime(2020, 1, 1, 10, 0, 0, 250000), "line one\r\nline two", "")
    msgs = spark.createDataFrame(
        [(1, 1, *body, [7], [70]), (2, 1, *body, [7], [70]), (2, 1, *body, [7], [70]), (3, 2, *body, [7], [70]),
         (4, 1, *body, [0, None], [70])],
        "message_id long, organization_id long, subject string, sent_on timestamp_ntz, body_text string, "
        "body_html string, candidate_ids array<long>, req_ids array<long>",
    )
    profiles = spark.createDataFrame([(700, 7)], "cand_profile_id long, cand_id long")
    apps = spark.createDataFrame([(700, 70, 1, None)], "cand_profile_id long, req_id long, folder_id long, "
                                                       "created_on timestamp_ntz")
    t = InputTables(spark, sf001, {"messages": msgs, "profiles": profiles, "applications": apps})
    plain = mail.email_export(MigrationRun(t, MigrationOptions(cohort_filter=False)))
    rows = plain.collect()
    assert len(rows) == 1
    assert rows[0]["bodyText"] == "line oneline two" and rows[0]["bodyHTML"] == " "
    assert rows[0]["sentOn"] == "2020-01-01 10:00:00 AM"
    masked = mail.email_export(MigrationRun(t, MigrationOptions(cohort_filter=False, mask=True)))
    assert sorted(r["subject"] for r in masked.collect()) == ["Test Subject 1", "Test Subject 2"]


def test_tenant_must_be_one_organisation(spark, sf001):
    run = MigrationRun(InputTables(spark, sf001), MigrationOptions(tenant_organization_id=None))
    with pytest.raises(ValueError):
        mail.tenant_messages(run)


def test_parse_timestamp_text_rejects_impossible_values(spark):
    df = one_column(spark, ["2020-02-30 01:00:00 PM", "2020-08-03 13:05:09 PM", "2020-08-03 00:05:09 AM",
                            "2020-08-03 12:05:09 AM", "2020-08-03 12:05:09 PM", "2020-03-08 02:30:00"])
    got = [r[0] for r in df.select(parse_timestamp_text("v")).collect()]
    assert got == [None, None, None, dt.datetime(2020, 8, 3, 0, 5, 9), dt.datetime(2020, 8, 3, 12, 5, 9),
                   dt.datetime(2020, 3, 8, 2, 30)]


def test_parse_timestamp_text_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = one_column(spark, ["2020-03-08 02:30:00"]).select(parse_timestamp_text("v")).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2020, 3, 8, 2, 30)


def test_find_unmatched_keeps_misses_and_null_probes(spark):
    from carryover.operators.joins import find_unmatched

    profiles = spark.createDataFrame([(1, 10), (2, 20), (3, None), (4, 40)], "pid long, att long")
    files = spark.createDataFrame([(10, 1), (20, None)], "aid long, type long")
    got = sorted(r["pid"] for r in find_unmatched(profiles, files, [("att", "aid")], "type").collect())
    assert got == [2, 3, 4]


def test_us_datetime_text_pads_early_years(spark):
    df = spark.sql("SELECT timestamp_ntz'0999-12-31 00:00:00' AS v UNION ALL SELECT timestamp_ntz'0007-01-02 12:03:04'")
    assert {r[0] for r in df.select(us_datetime_text("v")).collect()} == {"0999-12-31 12:00:00 AM", "0007-01-02 12:03:04 PM"}
