"""Open work: daily backlog and periods already past their SLA target."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slaclock.functions.rounding import hours_from_hundredths, hundredths_from_micros
from slaclock.functions.timeparse import parse_utc_timestamp, utc_day_number, with_utc_timestamps
from slaclock.operators.calendar import BusinessClock, business_day_frame
from slaclock.operators.sla import flatten_periods, sla_target

EPOCH = dt.date(1970, 1, 1)


def backlog_by_day(spark: SparkSession, current: DataFrame,
                   first: dt.date = dt.date(2023, 1, 2), last: dt.date = dt.date(2026, 12, 30)) -> DataFrame:
    """Per date: issues with an open period at the end of the day, periods opened and closed.

    Each period is open at the end of the days from its creation date to the day before its
    resolution date.  A current issue holds all its periods, so days that several of them share are
    counted once within the row: each period adds only the days after those before it.  The rest is one
    aggregation of day events (+1/-1) and a running sum over the dates.
    """
    lo, hi = (first - EPOCH).days, (last - EPOCH).days
    day = lambda text: utc_day_number(parse_utc_timestamp(text)).cast("int")
    periods = F.transform("timestamps", lambda p: F.struct(
        day(p["created_at"]).alias("c"), day(p["resolved_at"]).alias("r"), p["resolved_at"].isNull().alias("open")))
    valid = F.array_sort(F.filter(periods, lambda p: p["c"].isNotNull() & (p["open"] | p["r"].isNotNull())))

    def event(at, delta, opened, closed):
        return F.struct(at.alias("day"), delta.alias("delta"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"))

    def add(seen, p):
        start = F.greatest(p["c"], F.lit(lo), seen["last"] + 1)
        end = F.least(F.coalesce(p["r"] - 1, F.lit(hi)), F.lit(hi))
        is_open = F.when(start <= end, F.lit(1)).otherwise(F.lit(0))
        return F.struct(F.greatest(seen["last"], end).alias("last"), F.concat(seen["events"], F.array(
            event(start, is_open, 0, 0), event(end + 1, -is_open, 0, 0),
            event(p["c"], F.lit(0), 1, 0), event(p["r"], F.lit(0), 0, 1))).alias("events"))

    none = F.array().cast("array<struct<day:int,delta:int,opened:int,closed:int>>")
    events = current.where(F.col("id").isNotNull()).select(F.explode(F.aggregate(
        valid, F.struct(F.lit(lo - 1).alias("last"), none.alias("events")), add, lambda seen: seen["events"])).alias("x")).select("x.*")
    daily = events.where(F.col("day").between(lo, hi)).groupBy("day").agg(*[F.sum(c).alias(c) for c in ("delta", "opened", "closed")])
    days = business_day_frame(spark, first, last).withColumnRenamed("cal_day", "day")
    joined = days.join(daily, "day", "left").fillna(0, subset=["delta", "opened", "closed"])
    # single-partition window over one row per date of the requested range
    running = F.sum("delta").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return joined.select(F.date_from_unix_date(F.col("day").cast("int")).alias("cal_date"),
                         running.cast("long").alias("open_issues"),
                         F.col("opened").cast("long"), F.col("closed").cast("long"))


def reopening_gaps(current: DataFrame, clock: BusinessClock) -> DataFrame:
    """Business hours from each work period's resolution to the start of the next one of its record.

    Null where either time is missing or invalid, 0 where the next period started earlier.
    """
    def gap(i):
        return F.struct(i.alias("gap_no"), F.get("timestamps", i)["resolved_at"].alias("rt"), F.get("timestamps", i + 1)["created_at"].alias("ct"))

    several = current.where(F.size("timestamps") > 1)
    gaps = several.select("id", "source_file", "record_no", F.explode(
        F.transform(F.sequence(F.lit(0), F.size("timestamps") - 2), gap)).alias("g")).select("id", "source_file", "record_no", "g.*")
    typed = with_utc_timestamps(gaps, {"resolved_at": "rt", "reopened_at": "ct"})
    clocked = clock.with_business_micros(typed, "resolved_at", "reopened_at", "_us")
    hours = hours_from_hundredths(hundredths_from_micros(F.col("_us")))
    return clocked.select("id", "source_file", "record_no", "gap_no", "resolved_at", "reopened_at",
                          F.when(F.col("resolved_at").isNotNull() & F.col("reopened_at").isNotNull(), hours).alias("gap_hours"))


def analyst_peak_load(current: DataFrame) -> DataFrame:
    """Per analyst: valid work periods, the most of them open at one instant, and the first such instant.

    A period is open until just before its resolution.  Running totals are taken within each day and added to
    the total of the days before, so a busy analyst's periods are spread over many tasks.
    """
    ids = F.array_compact(F.array_distinct(F.transform("assignee", lambda a: a["id"])))
    pairs = current.select(ids.alias("ids"), F.explode("timestamps").alias("p")).select(
        "ids", F.col("p.created_at").alias("ct"), F.col("p.resolved_at").alias("rt"))
    typed = with_utc_timestamps(pairs, {"c": "ct", "r": "rt"}).where("c is not null and (rt is null or r > c)")
    ends = F.array(F.struct(F.col("c").alias("at"), F.lit(1).alias("d")), F.struct(F.col("r").alias("at"), F.lit(-1).alias("d")))
    events = typed.select(F.explode("ids").alias("assignee_id"), "c", "r").select("assignee_id", F.explode(ends).alias("x"))
    steps = events.where("x.at is not null").groupBy("assignee_id", "x.at").agg(
        F.sum("x.d").alias("d"), F.sum(F.when(F.col("x.d") > 0, 1).otherwise(0)).alias("started")).withColumn("day", utc_day_number(F.col("at")))
    before = Window.partitionBy("assignee_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = steps.groupBy("assignee_id", "day").agg(F.sum("d").alias("d")).select(
        "assignee_id", "day", F.coalesce(F.sum("d").over(before), F.lit(0)).alias("carried"))
    within = Window.partitionBy("assignee_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = steps.withColumn("open", F.sum("d").over(within)).join(days, ["assignee_id", "day"])
    peak = F.max(F.struct((F.col("open") + F.col("carried")).alias("n"), (-F.unix_micros("at")).alias("t")))
    return running.groupBy("assignee_id").agg(F.sum("started").alias("periods"), peak.alias("p")).select(
        "assignee_id", "periods", F.col("p.n").alias("peak_open"), F.timestamp_micros(-F.col("p.t")).alias("peak_at"))


def open_sla_breaches_as_of(current: DataFrame, clock: BusinessClock, as_of: dt.datetime,
                            targets: dict[str, int] | None = None) -> DataFrame:
    """Unresolved periods whose business time up to ``as_of`` exceeds their SLA target."""
    flat = flatten_periods(current)
    rows = (with_utc_timestamps(flat, {"created_at": "created_text", "_r": "resolved_text"})
            .where(F.col("_r").isNull() & F.col("created_at").isNotNull()
                   & (F.col("created_at") <= F.lit(as_of)))
            .withColumn("sla_expected_hours", sla_target(F.col("priority"), targets))
            .where(F.col("sla_expected_hours").isNotNull())
            .withColumn("_as_of", F.lit(as_of)))
    clocked = clock.with_business_micros(rows, "created_at", "_as_of", "_us")
    h = hundredths_from_micros(F.col("_us"))
    over = h - F.col("sla_expected_hours") * 100
    return (clocked.where(over > 0)
            .select("id", "priority", "assignee_id", "created_at", (h / F.lit(100.0)).alias("elapsed_hours"),
                    "sla_expected_hours", (over / F.lit(100.0)).alias("hours_over")))
