"""Where work waits and how long it stays unresolved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slaclock.functions.rounding import hundredths_from_micros
from slaclock.functions.timeparse import with_utc_timestamps
from slaclock.operators.calendar import BusinessClock
from slaclock.operators.sla import DEFAULT_TARGETS
from slaclock.operators.versions import VERSION_KEY, dedupe_issue_records


def time_in_status(records: DataFrame, clock: BusinessClock) -> DataFrame:
    """Per status: visits that ended, their business hours in total and in the median, and issues that are there now.

    A visit lasts from the first version that shows a status to the next one that shows another; an issue's last visit has not ended.
    """
    versions = dedupe_issue_records(records.select("id", "status", *VERSION_KEY)).where("id is not null")
    by_issue = Window.partitionBy("id").orderBy(*VERSION_KEY)
    visits = (versions.withColumn("nth", F.row_number().over(by_issue)).withColumn("before", F.lag("status").over(by_issue))
              .where((F.col("nth") == 1) | ~F.col("status").eqNullSafe(F.col("before")))
              .withColumn("ended_at", F.lead("exported_at").over(by_issue)))
    timed = clock.with_business_micros(visits, "exported_at", "ended_at", "micros")
    hundredths = F.when(F.col("ended_at").isNotNull(), hundredths_from_micros(F.col("micros")))
    # Equal lengths are counted first: the median then goes over the lengths that the calendar allows, not over all visits.
    lengths = timed.groupBy("status", hundredths.alias("length")).agg(F.count(F.lit(1)).alias("n"))
    ended = F.col("length").isNotNull()
    return lengths.groupBy("status").agg(
        F.coalesce(F.sum(F.when(ended, F.col("n"))), F.lit(0)).alias("ended_visits"),
        (F.coalesce(F.sum(F.col("length") * F.col("n")), F.lit(0)) / 100.0).alias("total_hours"),
        (F.percentile("length", F.lit(0.5), F.col("n")) / 100.0).alias("median_hours"),
        F.coalesce(F.sum(F.when(~ended, F.col("n"))), F.lit(0)).alias("issues_now"))


def resolution_survival_curve(current: DataFrame, latest_export: Column, clock: BusinessClock) -> DataFrame:
    """Share of work periods still unresolved after each number of business hours, per priority (Kaplan-Meier estimate).

    ``latest_export`` is the time up to which open periods are known to be open. Periods without a valid start, with an
    invalid resolution or with an end before their start are left out.
    """
    pairs = current.where(F.col("priority").isin(*DEFAULT_TARGETS)).select("priority", F.explode("timestamps").alias("p")).select(
        "priority", F.col("p.created_at").alias("created_text"), F.col("p.resolved_at").alias("resolved_text"))
    typed = with_utc_timestamps(pairs, {"created_at": "created_text", "resolved_at": "resolved_text"})
    is_open = F.col("resolved_text").isNull()
    periods = typed.select(
        "priority", "created_at", (~is_open).alias("is_resolved"),
        F.when(is_open, latest_export).otherwise(F.col("resolved_at")).alias("ended_at")).where("ended_at >= created_at")
    timed = clock.with_business_micros(periods, "created_at", "ended_at", "micros")
    hours = F.ceil(hundredths_from_micros(F.col("micros")) / 100).cast("int")
    lengths = timed.groupBy("priority", hours.alias("hours")).agg(
        F.count(F.lit(1)).alias("periods"), F.count_if("is_resolved").alias("resolved"))
    longer = Window.partitionBy("priority").orderBy(F.desc("hours"))
    shorter = Window.partitionBy("priority").orderBy("hours")
    return (lengths.withColumn("at_risk", F.sum("periods").over(longer)).where("resolved > 0")
            .withColumn("unresolved_share", F.product(1 - F.col("resolved") / F.col("at_risk")).over(shorter))
            .select("priority", "hours", "at_risk", "resolved", "unresolved_share"))
