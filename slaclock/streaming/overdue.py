"""Alerts for work periods that are still open when their deadline passes.

Time is the landing time of the records. An issue's known version is the newest that has landed; from its landing to that of the next newer
version, the version's open periods become overdue when their deadlines pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slaclock.functions.timeparse import with_utc_timestamps
from slaclock.operators.calendar import BusinessClock
from slaclock.operators.sla import sla_target
from slaclock.operators.versions import VERSION_KEY
from slaclock.streaming.versions import VERSION

PERIODS = "array<struct<created: long, due: long, priority: string, hours: int>>"
LANDED = f"id string, exported long, file string, number int, since long, seen long, periods {PERIODS}, batch int"
ALERTS = "id string, created_at timestamp, priority string, sla_expected_hours int, due_at timestamp, alerted_at timestamp, batch int"


def open_periods(records: DataFrame, clock: BusinessClock) -> DataFrame:
    """One row per period of each record that has an id; ``open`` marks those that can become overdue. Times are microseconds."""
    periods = records.where("id is not null").select("id", "ingested_at", "priority", *VERSION_KEY, F.explode_outer("timestamps").alias("period")).select(
        "*", F.col("period.created_at").alias("created_text"), F.col("period.resolved_at").alias("resolved_text"))
    typed = with_utc_timestamps(periods, {"created_at": "created_text", "resolved_at": "resolved_text"}).withColumn("hours", sla_target(F.col("priority")))
    due = clock.with_due_at(typed, "created_at", "hours", "due_at")
    is_open = F.col("due_at").isNotNull() & F.col("resolved_at").isNull()
    micros = lambda c: F.coalesce(F.unix_micros(c), F.lit(0))
    return due.select(
        "id", micros("ingested_at").alias("landed"), micros("exported_at").alias("exported"), F.coalesce("source_file", F.lit("")).alias("file"),
        F.coalesce("record_no", F.lit(-1)).alias("number"), is_open.alias("open"), micros("created_at").alias("created"), micros("due_at").alias("due"),
        "priority", F.coalesce("hours", F.lit(0)).cast("int").alias("hours"))


def issue_versions(periods: DataFrame) -> DataFrame:
    """One row per issue version among ``open_periods``: when it landed first and last, and its open periods."""
    period = F.when(F.col("open"), F.struct("created", "due", "priority", "hours"))
    return periods.repartition("id").groupBy("id", *VERSION).agg(
        F.min("landed").alias("since"), F.max("landed").alias("seen"), F.collect_set(period).alias("periods"))


def overdue_alerts(arrived: DataFrame, stored: DataFrame) -> DataFrame:
    """Alerts (id, created_at, priority, sla_expected_hours, due_at, alerted_at) up to the last landing time.

    ``arrived`` and ``stored`` are ``issue_versions`` that landed now and before; of the latter, each issue's newest counts. Each period of an
    issue has one alert, at the first moment it is overdue by what had landed until then. Periods overdue before ``arrived`` landed are among them again.
    """
    version = F.struct(*VERSION)
    columns = ["id", *VERSION, "since", "periods"]
    end = arrived.select("seen").unionByName(stored.select("seen")).agg(F.max("seen")).first()[0]
    newest = stored.groupBy("id").agg(F.max_by(F.struct(*columns[1:]), F.struct(*VERSION, -F.col("since"))).alias("v")).select("id", "v.*")
    by_landing = Window.partitionBy("id").orderBy("since")
    known = arrived.select(*columns).unionByName(newest).withColumn("newest", F.max(version).over(by_landing)).where(version == F.col("newest"))
    periods = known.withColumn("until", F.lead("since").over(by_landing)).select("id", "since", "until", F.explode("periods").alias("p"))
    overdue = periods.withColumn("at", F.greatest("p.due", "since")).where((F.col("at") < F.col("until")) | (F.col("until").isNull() & (F.col("at") <= F.lit(end))))
    first = overdue.groupBy("id", F.col("p.created").alias("created")).agg(F.min(F.struct("at", "p.due", "p.priority", "p.hours")).alias("a"))
    return first.select("id", F.timestamp_micros("created").alias("created_at"), "a.priority", F.col("a.hours").alias("sla_expected_hours"),
                        F.timestamp_micros("a.due").alias("due_at"), F.timestamp_micros("a.at").alias("alerted_at"))
