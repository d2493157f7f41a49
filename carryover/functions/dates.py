"""Date-time text in the layouts the target system expects.

Timestamps are zone-less (``timestamp_ntz``), so formatting does not depend on the session
time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# 12-hour US layout of every export file, fraction dropped.
US_DATETIME = "yyyy-MM-dd hh:mm:ss a"

MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Layouts accepted when timestamps arrive as text: the spaced legacy 12-hour layout, the US
# layout and the 24-hour ISO layout.
SPACED_DATETIME = "yyyy - MM - dd hh: mm: ss a"
ISO_DATETIME = "yyyy-MM-dd HH:mm:ss"

# How each accepted layout is read: (regular expression of year, month, day, hour, minute,
# second [, AM/PM], whether the hour is on a 12-hour clock).
TEXT_LAYOUTS = (
    (r"^(\d{4}) - (\d{2}) - (\d{2}) (\d{2}): (\d{2}): (\d{2}) (AM|PM)$", True),
    (r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}) (AM|PM)$", True),
    (r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$", False),
)


def ntz(moment: datetime) -> Column:
    """A zone-less literal; passing the datetime itself would shift it by the host's zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _twelve_hour(ts: Column) -> tuple[Column, Column]:
    """The hour on a 12-hour clock, and AM or PM."""
    return (F.hour(ts) + 11) % 12 + 1, F.when(F.hour(ts) < 12, "AM").otherwise("PM")


def _two_digits(n: Column) -> Column:
    """A number from 0 to 99 with its leading zero."""
    return F.substring((n + 100).cast("string"), 2, 2)


def us_datetime_text(c: Column | str) -> Column:
    """'2020-08-03 01:05:09 PM'; null stays null.

    Built from the timestamp's own parts: a formatter would read it in the session's zone, which
    moves times that a clock change skips.  The parts are joined as they are, since exports write
    millions of dates and ``format_string`` takes more than twice as long.
    """
    ts = _col(c)
    hour, half = _twelve_hour(ts)
    year = F.year(ts)
    year_text = F.when(year.between(1000, 9999), year.cast("string")).when(year.isNotNull(), F.format_string("%04d", year))
    return F.concat(year_text, F.lit("-"), _two_digits(F.month(ts)), F.lit("-"), _two_digits(F.day(ts)), F.lit(" "),
                    _two_digits(hour), F.lit(":"), _two_digits(F.minute(ts)), F.lit(":"), _two_digits(F.second(ts)),
                    F.lit(" "), half)


def legacy_datetime_text(c: Column | str) -> Column:
    """Legacy default date-time text: 'Aug  3 2020  1:05PM' (day and hour space-padded)."""
    ts = _col(c)
    hour, half = _twelve_hour(ts)
    month = F.array(*map(F.lit, MONTHS))[F.month(ts) - 1]
    return F.when(ts.isNotNull(), F.format_string("%s %2d %04d %2d:%02d%s", month, F.day(ts), F.year(ts), hour, F.minute(ts), half))


def _parse_layout(text: Column, pattern: str, twelve_hour: bool) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(text, pattern, i).try_cast("int")

    year, month, day, hour, minute, second = (part(i) for i in range(1, 7))
    ok = text.rlike(pattern)
    if twelve_hour:
        pm = F.regexp_extract(text, pattern, 7) == F.lit("PM")
        ok = ok & hour.between(1, 12)
        hour = (hour % 12) + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    return F.when(ok, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def parse_timestamp_text(c: Column | str, layouts=TEXT_LAYOUTS) -> Column:
    """Parse text written in any of ``layouts`` into a zone-less timestamp; null when none fits
    or the date does not exist.  No time zone is involved, so no wall-clock time shifts."""
    text = _col(c)
    return F.coalesce(*[_parse_layout(text, pattern, twelve) for pattern, twelve in layouts])
