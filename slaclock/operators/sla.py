"""Silver and Gold issue tables: flatten, parse, clock and score.

Silver holds one row per (issue, assignee, work period): the assignee and
timestamps arrays are exploded as a cross product, not zipped.  Each row gets
its business-hour resolution time, the SLA target of its priority and the
verdict.  Gold is Silver without rows whose status is exactly ``Open``.

The whole build is narrow: explode, project, filter and two broadcast joins
against the holiday calendar.  The facts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slaclock.functions.rounding import (
    days_from_hundredths, hours_from_hundredths, hundredths_from_micros)
from slaclock.functions.timeparse import with_utc_timestamps
from slaclock.operators.calendar import BusinessClock
from slaclock.schemas import SILVER_COLUMNS

# SLA target in business hours per priority; any other priority text has none.
DEFAULT_TARGETS = {"High": 24, "Medium": 72, "Low": 120}
EXCLUDED_STATUS = "Open"


def sla_target(priority: Column, targets: dict[str, int] | None = None) -> Column:
    """Target hours of an exactly matching priority text, else null."""
    targets = DEFAULT_TARGETS if targets is None else targets
    expr = None
    for name, hours in targets.items():
        cond = priority == F.lit(name)
        expr = F.when(cond, F.lit(int(hours))) if expr is None else expr.when(cond, F.lit(int(hours)))
    return (expr if expr is not None else F.lit(None)).cast("int")


def flatten_periods(current: DataFrame, keep_empty_periods: bool = False, carry: tuple = ()) -> DataFrame:
    """One row per assignee element x timestamps pair of every record.

    A null or empty assignee array, or a null element, gives one row with null
    assignee fields.  A null or empty timestamps array gives no row, unless
    ``keep_empty_periods`` asks for one pair of nulls.  Timestamp text is kept.
    Columns named in ``carry`` are passed through unchanged.
    """
    explode_ts = F.explode_outer if keep_empty_periods else F.explode
    return (current
            .select("*", explode_ts("timestamps").alias("_p"))
            .select("*", F.explode_outer("assignee").alias("_a"))
            .select(
                "id", "issue_type", "status", "priority",
                F.col("_a.id").alias("assignee_id"),
                F.col("_a.name").alias("assignee_name"),
                F.col("_a.email").alias("assignee_email"),
                F.col("_p.created_at").alias("created_text"),
                F.col("_p.resolved_at").alias("resolved_text"),
                *carry,
            ))


def score(df: DataFrame, clock: BusinessClock, targets: dict[str, int] | None = None,
          hours_per_day: int = 8) -> DataFrame:
    """Add resolution_hours, resolution_days, sla_expected_hours, sla_met.

    Needs columns created_at, resolved_at (timestamps) and priority.
    """
    df = clock.with_business_micros(df, "created_at", "resolved_at", "_micros")
    h = hundredths_from_micros(F.col("_micros"))
    target = sla_target(F.col("priority"), targets)
    return (df.withColumn("_h", h)
            .withColumn("resolution_hours", hours_from_hundredths(F.col("_h")))
            .withColumn("resolution_days", days_from_hundredths(F.col("_h"), hours_per_day))
            .withColumn("sla_expected_hours", target)
            .withColumn("sla_met", F.coalesce(F.col("_h") <= F.col("sla_expected_hours") * 100, F.lit(False)))
            .drop("_micros", "_h"))


def build_silver(current: DataFrame, clock: BusinessClock, targets: dict[str, int] | None = None,
                 hours_per_day: int = 8, carry: tuple = ()) -> DataFrame:
    """Silver rows from current-issue records.

    Rows whose resolved_at text is null or does not parse are dropped; a bad
    created_at stays null and scores 0 hours (so it meets any target), while a
    priority without a target never meets it.  Repeated rows stay.
    Columns named in ``carry`` follow the 13 Silver columns.
    """
    flat = flatten_periods(current, carry=carry)
    typed = (with_utc_timestamps(flat, {"resolved_at": "resolved_text", "created_at": "created_text"})
             .where(F.col("resolved_at").isNotNull())
             .drop("created_text", "resolved_text"))
    return score(typed, clock, targets, hours_per_day).select(*SILVER_COLUMNS, *carry)


def build_gold(silver: DataFrame, excluded_status: str = EXCLUDED_STATUS) -> DataFrame:
    """Silver rows whose status is non-null and not exactly ``excluded_status``."""
    return silver.where(F.col("status") != F.lit(excluded_status))


def gold_order(df: DataFrame) -> DataFrame:
    """Gold's published order: assignee_id (nulls last), resolved_at, then the rest."""
    rest = [c for c in SILVER_COLUMNS if c not in ("assignee_id", "resolved_at")]
    return df.orderBy(F.col("assignee_id").asc_nulls_last(), F.col("resolved_at").asc(),
                      *[F.col(c).asc_nulls_last() for c in rest])
