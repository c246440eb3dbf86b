"""The SLA batch: holiday calendar -> current issues -> Silver -> Gold -> CSV reports.

Each stage reads what the previous one stored, so a failed stage stops the
run and later outputs stay as they were; a rerun overwrites every output with
the same content (nothing is appended).
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slaclock.operators import calendar as cal
from slaclock.operators import reports as rep
from slaclock.operators import sla, versions
from slaclock.plans import sinks
from slaclock.schemas import HOLIDAY_COLUMNS
from slaclock.session import run_dir
from slaclock.sources import exports

log = logging.getLogger(__name__)


@dataclass
class BatchSettings:
    country: str = "BR"
    targets: dict = field(default_factory=lambda: dict(sla.DEFAULT_TARGETS))
    open_hour: int = 8
    close_hour: int = 18
    hours_per_day: int = 8


def run_sla_batch(spark: SparkSession, records: DataFrame, feed: DataFrame, out: str,
                  settings: BatchSettings | None = None) -> DataFrame:
    """Run every stage in order below ``out`` and return the Gold table."""
    s = settings or BatchSettings()
    paths = {name: f"{out}/{name}" for name in
             ("holiday_calendar", "current_issues", "silver", "gold", "avg_sla_by_analyst", "avg_sla_by_issue_type")}

    log.info("stage 1: holiday calendar")
    feed_rows = feed.where(F.col("countryCode") == F.lit(s.country)).select(*HOLIDAY_COLUMNS)
    feed_rows.write.mode("overwrite").option("ignoreNullFields", "false").json(paths["holiday_calendar"])
    from slaclock.sources.holidays import read_calendar
    stored_feed = read_calendar(spark, paths["holiday_calendar"])
    clock = cal.BusinessClock(spark, cal.holiday_dates(stored_feed, s.country), s.open_hour, s.close_hour)

    log.info("stage 2: current issues")
    current = sinks.write_parquet(versions.merge_issue_versions(records), paths["current_issues"])

    return publish(current, clock, paths, s)


def publish(current: DataFrame, clock: cal.BusinessClock, paths: dict[str, str], s: BatchSettings) -> DataFrame:
    """Write Silver, Gold and both CSV reports of the current issues to ``paths``; return the Gold table."""
    log.info("stage 3: Silver")
    silver = sinks.write_parquet(sla.build_silver(current, clock, s.targets, s.hours_per_day), paths["silver"])

    log.info("stage 4: Gold")
    gold = sinks.write_parquet(sla.gold_order(sla.build_gold(silver)), paths["gold"])

    log.info("stage 5: reports")
    write_reports(gold, paths["avg_sla_by_analyst"], paths["avg_sla_by_issue_type"])
    return gold


def write_reports(gold: DataFrame, analyst_path: str, type_path: str) -> None:
    """Write the CSV reports of mean business hours per analyst and per issue type."""
    analyst = rep.avg_sla_by_analyst(gold)
    sinks.write_csv_report(analyst, analyst_path,
                           [F.col("_mean").desc(), F.col("issues_quantity").desc(),
                            F.col("assignee_id").asc_nulls_last(), F.col("assignee_name").asc_nulls_last()],
                           ["assignee_id", "assignee_name", "issues_quantity", "avg_sla_hours"])
    by_type = rep.avg_sla_by_issue_type(gold)
    sinks.write_csv_report(by_type, type_path,
                           [F.col("_mean").desc(), F.col("issues_quantity").desc(),
                            F.col("issue_type").asc_nulls_last()],
                           ["issue_type", "issues_quantity", "avg_sla_hours"])


def run_sla_from_exports(spark: SparkSession, docs: DataFrame, feed: DataFrame, out: str,
                         settings: BatchSettings | None = None) -> DataFrame:
    """The whole batch from raw export files; returns the Gold table.

    Always writes to the same places below ``out``, so that a later run replaces them: rejected files with the
    reason, Silver, Gold and both CSV reports. Of each id the record of the file received last counts; records without an id all count.
    """
    s = settings or BatchSettings()
    classified = exports.with_layout(docs).select(*exports.READER_COLUMNS).persist()
    exports.rejected_files(classified).write.mode("overwrite").parquet(f"{out}/bronze/rejected_files.parquet")
    typed = exports.typed_export_records(classified).withColumnRenamed("file_name", "source_file")
    records = sinks.write_parquet(typed, run_dir(spark, "export_records"))
    classified.unpersist()
    latest = versions.latest_versions(records, "id", ["received_at", "source_file", "record_no"], keep_null_keys=False)
    return publish(latest.unionByName(records.where("id is null")),
                   cal.BusinessClock(spark, cal.holiday_dates(feed, s.country), s.open_hour, s.close_hour), {
        "silver": f"{out}/silver/silver_issues.parquet", "gold": f"{out}/gold/gold_issues_full.parquet",
        "avg_sla_by_analyst": f"{out}/gold/avg_sla_by_analyst.csv", "avg_sla_by_issue_type": f"{out}/gold/avg_sla_by_issue_type.csv"}, s)


def gold_as_of(records: DataFrame, clock: cal.BusinessClock, as_of: dt.datetime) -> DataFrame:
    """Gold as it would have been built from the records exported up to ``as_of``."""
    known = records.where(F.col("exported_at") <= F.lit(as_of))
    current = versions.latest_versions(known)
    return sla.build_gold(sla.build_silver(current, clock))
