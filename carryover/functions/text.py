"""Text expressions: composition with the export's null rules, clean-up and matching keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tag: '<' up to the next '>' on the same line.  An entity-like span: '&' up to the next ';'
# on the same line.  Carriage returns do not end a span; line feeds do.
TAG_PATTERN = "<[^>\n]*>"
ENTITY_PATTERN = "&[^;\n]*;"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_key(c: Column | str) -> Column:
    """Matching key that ignores case and trailing blanks (labels, codes, sheet keys)."""
    return F.lower(F.rtrim(_col(c)))


def compose_text(parts: list[Column | str], optional: set[int] = frozenset(), sep: str = " ") -> Column:
    """Join parts with ``sep``; a null optional part counts as '' and keeps its separator.

    A null required part makes the whole result null, as string concatenation does.
    """
    cols = []
    for i, p in enumerate(parts):
        c = _col(p)
        cols.append(F.coalesce(c, F.lit("")) if i in optional else c)
        if i < len(parts) - 1:
            cols.append(F.lit(sep))
    return F.concat(*cols)


def strip_html(c: Column | str) -> Column:
    """Delete tags, then entity-like spans, without decoding them."""
    return F.regexp_replace(F.regexp_replace(_col(c), TAG_PATTERN, ""), ENTITY_PATTERN, "")


def strip_line_breaks(c: Column | str) -> Column:
    """Delete every carriage return and line feed, inserting nothing."""
    return F.translate(_col(c), "\r\n", "")


def file_extension(c: Column | str) -> Column:
    """Suffix of a file name from its last dot, dot included, after trailing blanks go.

    '' when there is no dot; null for a null name.
    """
    return F.regexp_extract(F.rtrim(_col(c)), r"(\.[^.]*)$", 1)


def to_text(c: Column | str) -> Column:
    return _col(c).cast("string")
