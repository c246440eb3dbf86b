"""What later records, or another clock, make of published SLA figures, and the history they are judged by."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slaclock.functions.rounding import hundredths_from_micros, percent
from slaclock.functions.timeparse import utc_date, utc_month
from slaclock.operators.calendar import BusinessClock, holiday_dates
from slaclock.operators.sla import build_gold, build_silver
from slaclock.operators.versions import VERSION_KEY

STATE = ["issue_type", "status", "priority", "assignee"]


def with_reign(records: DataFrame) -> DataFrame:
    """Add ``replaced_at``, the first landing of a newer version of the issue, and ``is_current``.

    By what had landed before an instant t, a record is its issue's current one if it landed before t and was not
    replaced before t. Records without an id replace nothing but their own copies.
    """
    issue = Window.partitionBy("id", *(F.when(F.col("id").isNull(), F.col(c)) for c in ("source_file", "record_no")))
    newest = issue.orderBy(*(F.col(c).desc() for c in VERSION_KEY))
    newer = newest.rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumns({"replaced_at": F.min("ingested_at").over(newer), "is_current": F.row_number().over(newest) == 1})


def monthly_sla_restatement(records: DataFrame, clock: BusinessClock) -> DataFrame:
    """Compliance per month of resolution, as it stood at the month's end and as it stands now.

    Every version of an issue is scored once, with the time for which it was current; no month is built anew.
    """
    spans = ("ingested_at", "replaced_at", "is_current")
    used = with_reign(records).where("is_current or replaced_at is null or ingested_at < replaced_at")
    gold = build_gold(build_silver(used, clock, carry=spans))
    month_end = F.add_months(F.trunc(utc_date(F.col("resolved_at")), "month"), 1).cast("timestamp")
    then = (F.col("ingested_at") < month_end) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= month_end))
    count = lambda condition: F.count(F.when(condition, 1))
    counts = gold.groupBy(utc_month(F.col("resolved_at")).alias("resolved_month")).agg(
        count(then).alias("rows_then"), count(then & F.col("sla_met")).alias("met_then"),
        count(F.col("is_current")).alias("rows_now"), count(F.col("is_current") & F.col("sla_met")).alias("met_now"))
    return counts.where("rows_then + rows_now > 0").select(
        "resolved_month", "rows_then", "met_then", percent(F.col("met_then"), F.col("rows_then")).alias("pct_then"),
        "rows_now", "met_now", percent(F.col("met_now"), F.col("rows_now")).alias("pct_now"))


def issue_history(records: DataFrame) -> DataFrame:
    """From when to when each issue had which type, status, priority and assignees.

    Of several versions with one export time the one of the greatest file and record counts. ``valid_to`` is null
    for the state that still holds. A state that comes back later gives a new row.
    """
    versions = records.where("id is not null").groupBy("id", "exported_at").agg(
        F.max_by(F.struct(*STATE), F.struct("source_file", "record_no")).alias("state"))
    issue = Window.partitionBy("id").orderBy("exported_at")
    starts = versions.withColumns({"before": F.lag("state").over(issue), "nth": F.row_number().over(issue)}).where(
        (F.col("nth") == 1) | ~F.col("state").eqNullSafe(F.col("before")))
    return starts.select("id", F.col("exported_at").alias("valid_from"), F.lead("exported_at").over(issue).alias("valid_to"), "state.*")


def national_holidays(feed: DataFrame, country: str) -> DataFrame:
    """The dates of ``holiday_dates`` that are public holidays in the whole country."""
    national = feed.where((F.col("countryCode") == country) & F.col("global") & F.array_contains("types", "Public")).select(
        F.expr("try_to_date(date, 'yyyy-M-d')").alias("holiday_date"))
    return holiday_dates(feed, country).join(national, "holiday_date", "left_semi")


def sla_clock_what_if(gold: DataFrame, clock: BusinessClock, zone: str = "America/Sao_Paulo") -> DataFrame:
    """Per priority with a target: verdicts that change if ``clock`` runs in the local time of ``zone``."""
    local = gold.where("sla_expected_hours is not null").withColumns({
        "local_start": F.from_utc_timestamp("created_at", zone), "local_end": F.from_utc_timestamp("resolved_at", zone)})
    timed = clock.with_business_micros(local, "local_start", "local_end", "local_micros")
    met = hundredths_from_micros(F.col("local_micros")) <= F.col("sla_expected_hours") * 100
    count = lambda condition: F.count(F.when(condition, 1))
    return timed.withColumn("local_met", met).groupBy("priority").agg(
        F.count(F.lit(1)).alias("rows"), count(F.col("sla_met")).alias("met_current"), count(F.col("local_met")).alias("met_alternative"),
        count(F.col("sla_met") & ~F.col("local_met")).alias("newly_missed"), count(~F.col("sla_met") & F.col("local_met")).alias("newly_met"))
