"""Generated rows survive a write in the delimited dialect and a read back with it."""

from __future__ import annotations

import glob
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carryover.sources.delimited import write_delimited

TEXT = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab |"\\\r\n;<>&é')), max_size=12))


def read_dialect(data: str) -> list[list[str | None]]:
    """Parse the dialect: '|' between fields, quoted non-empty fields, backslash escapes, CR LF
    between lines (line breaks inside quotes belong to the field)."""
    rows, row, field, quoted, i = [], [], None, False, 0
    while i < len(data):
        ch = data[i]
        if quoted:
            if ch == "\\":
                field += data[i + 1]
                i += 2
                continue
            if ch == '"':
                quoted = False
            else:
                field += ch
        elif ch == '"':
            quoted, field = True, ""
        elif ch == "|":
            row.append(field)
            field = None
        elif data.startswith("\r\n", i):
            row.append(field)
            rows.append(row)
            row, field = [], None
            i += 2
            continue
        i += 1
    return rows


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(TEXT, TEXT), min_size=0, max_size=6))
def test_rows_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    out = os.path.join(tempfile.mkdtemp(prefix="dialect-"), "f.csv")
    write_delimited(df, out)
    data = b"".join(open(p, "rb").read() for p in sorted(glob.glob(os.path.join(out, "part-*")))).decode("utf-8")
    assert data.startswith("\ufeff")
    parsed = read_dialect(data[1:])
    assert parsed[0] == ["a", "b"]
    want = sorted((tuple(None if v in (None, "") else v for v in r) for r in rows), key=repr)
    assert sorted((tuple(r) for r in parsed[1:]), key=repr) == want
