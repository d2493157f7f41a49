"""Column expressions shared by the exports.

Every function returns a ``Column`` built from Spark's built-in expressions, so it runs
inside whole-stage code generation with no Python in the data path.
"""

from carryover.functions.dates import legacy_datetime_text, parse_timestamp_text, us_datetime_text
from carryover.functions.text import (
    compose_text,
    file_extension,
    norm_key,
    strip_html,
    strip_line_breaks,
    to_text,
)

__all__ = [
    "compose_text",
    "file_extension",
    "legacy_datetime_text",
    "norm_key",
    "parse_timestamp_text",
    "strip_html",
    "strip_line_breaks",
    "to_text",
    "us_datetime_text",
]
