"""Every job that has reference SQL beside its code returns the same bag of rows as that SQL
run by DuckDB over the same tables, on the regular tables and on the odd ones (nulls,
repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from carryover import jobs
from tests.helpers import bag, diff_report, duckdb_rows, reference_sql, sql_names


@pytest.mark.parametrize("name", sql_names())
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, tables_dir)
    cols, want_rows = duckdb_rows(tables_dir, reference_sql(name))
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got, want = bag(df.collect()), bag(want_rows)
    assert got == want, diff_report(got, want)
