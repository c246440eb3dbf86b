"""Parsing of the timestamp text found in issue exports.

Accepted: ``yyyy-MM-dd``, optionally followed by ``T`` or one space and
``HH:mm[:ss[.fraction]]``, optionally followed by ``Z`` or ``+HH:mm``/``-HH:mm``.
Text without an offset is UTC.  Anything else, and impossible dates or times
(``2026-02-30``, ``25:61``), gives null.  Each value is parsed on its own, so
one odd value never changes how the others are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# date, hour:minute, seconds, fraction, offset; \z anchors at the very end.
ISO_TIMESTAMP = (
    r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(?:\.(\d+))?)?)?"
    r"(Z|[+-]\d{2}:\d{2})?\z"
)
#: The same with seconds and an offset, which Spark's cast reads as it stands.
COMPLETE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})\z"


def parse_utc_timestamp(text: Column) -> Column:
    """Timestamp of an ISO-8601-like text, or null when it is not one."""
    timed = F.regexp_replace(text, r"^(.{10})(?![T ])", "$1T00:00")
    seconds = F.regexp_replace(timed, r"^(.{16})(?!:)", "$1:00")
    offset = F.regexp_replace(seconds, r"(?<!Z|[+-]\d{2}:\d{2})\z", "Z")
    return F.when(text.rlike(COMPLETE), text).when(text.rlike(ISO_TIMESTAMP), offset).try_cast("timestamp")


DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000


def idiv(a: Column, b: int) -> Column:
    """Floor division of a long column by a positive constant, exact for any long."""
    return F.call_function("div", a - F.pmod(a, F.lit(b)), F.lit(b))


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC date of ``ts`` (whatever the session zone)."""
    return idiv(F.unix_micros(ts), DAY_US)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(utc_day_number(ts).cast("int"))


def utc_month(ts: Column) -> Column:
    """``yyyy-MM`` of the UTC date of a timestamp."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def with_utc_timestamps(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add parsed timestamps ``{output: text column}`` (same rules as ``parse_utc_timestamp``)."""
    return df.withColumns({out: parse_utc_timestamp(F.col(src)) for out, src in columns.items()})
