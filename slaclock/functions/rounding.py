"""Two-decimal rounding, half to even, done on exact integer hundredths.

Business time is measured in microseconds.  Hours are kept as integer
hundredths of an hour so that sums, means and medians do not depend on the
order in which partitions are combined; a double is produced only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HUNDREDTH = 36_000_000  # 36 seconds


def hundredths_from_micros(micros: Column) -> Column:
    """Hundredths of an hour, rounded half to even (a tie is exactly 18 seconds)."""
    return F.rint(micros / F.lit(float(MICROS_PER_HUNDREDTH))).cast("long")


def hours_from_hundredths(h: Column) -> Column:
    return h / F.lit(100.0)


def hundredths_of(hours: Column) -> Column:
    """Integer hundredths of a two-decimal hours value."""
    return F.rint(hours * F.lit(100.0)).cast("long")


def days_from_hundredths(h: Column, hours_per_day: int = 8) -> Column:
    """``hours / hours_per_day`` rounded half to even to 2 decimals."""
    return F.rint(h / F.lit(float(hours_per_day))) / F.lit(100.0)


def mean_hours(sum_hundredths: Column, count: Column) -> Column:
    """Mean of two-decimal hours from their exact hundredths sum, rounded half to even."""
    return F.when(count > 0, F.rint(sum_hundredths / count.cast("double")) / F.lit(100.0))


def percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` rounded half to even to 2 decimals; null when whole is 0."""
    return F.when(whole > 0, F.rint(part * F.lit(10000.0) / whole) / F.lit(100.0))


def round2(x: Column) -> Column:
    """Round a double half to even at 2 decimals."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)
