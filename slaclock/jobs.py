"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``issue_records``, ``export_docs``, ``holiday_feed`` as Parquet) and
returns a DataFrame.  Jobs that publish tables or keep state take a third argument,
``out``: the place of their output.  A rerun with the same place replaces the
table, or resumes from its state.  Without it they write to a fresh folder below
the one named by ``spark.checkpoint.dir`` (see ``slaclock.session``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slaclock.functions.rounding import hours_from_hundredths, hundredths_from_micros
from slaclock.functions.timeparse import with_utc_timestamps
from slaclock.operators import calendar as cal
from slaclock.operators import reports as rep
from slaclock.operators import sla, versions
from slaclock.plans import sinks, snapshots
from slaclock.schemas import ISSUE_RECORD_COLUMNS
from slaclock.session import ensure_utc, read_table, run_dir
from slaclock.sources import holidays as hol

COUNTRY = "BR"
#: Files that a stream takes into one micro-batch, so that a first run does not swallow the whole backlog.
FILES_PER_BATCH = 1_000
SILVER_INPUT = ["id", "issue_type", "status", "priority", "assignee", "timestamps",
                "source_file", "record_no", "exported_at"]


# -- shared building blocks ----------------------------------------------------

def _records(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, folder, "issue_records")


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "holiday_feed")


def _clock(spark: SparkSession, folder: str, country: str = COUNTRY) -> cal.BusinessClock:
    return cal.BusinessClock.from_feed(spark, _feed(spark, folder), country)


def current_for_silver(records: DataFrame) -> DataFrame:
    """Latest version per issue, keeping only the columns Silver needs (no free text)."""
    return versions.latest_versions(records.select(*SILVER_INPUT))


def silver_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows as a lazy plan (not written)."""
    return sla.build_silver(current_for_silver(_records(spark, folder)), _clock(spark, folder))


def gold_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Gold rows as a lazy plan (not written)."""
    return sla.build_gold(silver_frame(spark, folder))


# -- calendar ------------------------------------------------------------------

def holiday_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct holiday dates of Brazil from the feed, with a weekday flag."""
    ensure_utc(spark)
    return cal.holiday_dates(_feed(spark, folder), COUNTRY)


def is_business_day(spark: SparkSession, folder: str) -> DataFrame:
    """Business-day flags for every date of 2023-01-01..2026-12-31."""
    ensure_utc(spark)
    return cal.is_business_day(spark, cal.holiday_dates(_feed(spark, folder), COUNTRY))


def business_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Business calendar dimension for 2022-01-01..2027-12-31."""
    ensure_utc(spark)
    return cal.business_calendar(spark, _clock(spark, folder))


def business_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Business hours of every work period of every distinct landed record."""
    records = versions.dedupe_issue_records(_records(spark, folder))
    pairs = records.select("source_file", "record_no",
                           F.posexplode("timestamps").alias("pair_no", "p"))
    texts = pairs.select("source_file", "record_no", F.col("pair_no").cast("int"),
                         F.col("p.created_at").alias("_ct"), F.col("p.resolved_at").alias("_rt"))
    typed = with_utc_timestamps(texts, {"start_at": "_ct", "end_at": "_rt"})
    clocked = _clock(spark, folder).with_business_micros(typed, "start_at", "end_at", "_us")
    return clocked.select("source_file", "record_no", "pair_no", "start_at", "end_at",
                          hours_from_hundredths(hundredths_from_micros(F.col("_us"))).alias("business_hours"))


def sla_due_at(spark: SparkSession, folder: str) -> DataFrame:
    """Deadline of each Silver row on the business clock and whether it was met by then."""
    silver = silver_frame(spark, folder).where(
        F.col("created_at").isNotNull() & F.col("sla_expected_hours").isNotNull())
    due = _clock(spark, folder).with_due_at(silver, "created_at", "sla_expected_hours", "due_at")
    return due.select("id", "assignee_id", "priority", "created_at", "resolved_at", "sla_expected_hours",
                      "due_at", (F.col("resolved_at") <= F.col("due_at")).alias("resolved_by_due"))


# -- versions ------------------------------------------------------------------

def dedupe_issue_records(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records without exact repeats."""
    return versions.dedupe_issue_records(_records(spark, folder))


def merge_issue_versions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge the landed records into the current-issue table at ``out`` (latest version per id) and return it.

    A run that is stopped leaves the table as it was; see ``slaclock.plans.snapshots`` for how to read it.
    """
    out = out or run_dir(spark, "current_issues")
    merged = versions.upsert_current(snapshots.read_snapshot(spark, out), _records(spark, folder))
    return snapshots.publish_snapshot(merged, out)


def issue_version_history(spark: SparkSession, folder: str) -> DataFrame:
    return versions.version_history(_records(spark, folder))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return versions.status_transitions(_records(spark, folder))


# -- Silver, Gold, reports -------------------------------------------------------

def build_silver_issues(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the Silver table and return it."""
    return sinks.write_parquet(silver_frame(spark, folder), out or run_dir(spark, "silver"))


def build_gold_issues(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the Gold table, ordered by assignee and resolution time, and return it."""
    gold = sla.gold_order(gold_frame(spark, folder))
    return sinks.write_parquet(gold, out or run_dir(spark, "gold"))


def report_avg_sla_by_analyst(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the per-analyst CSV report and return its rows."""
    report = rep.avg_sla_by_analyst(gold_frame(spark, folder)).cache()
    keys = ["assignee_id", "assignee_name"]
    sinks.write_csv_report(report, out or run_dir(spark, "avg_sla_by_analyst"), _report_order(keys),
                           [*keys, "issues_quantity", "avg_sla_hours"])
    return rep.rank_report(report, keys)


def report_avg_sla_by_issue_type(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the per-issue-type CSV report and return its rows."""
    report = rep.avg_sla_by_issue_type(gold_frame(spark, folder)).cache()
    keys = ["issue_type"]
    sinks.write_csv_report(report, out or run_dir(spark, "avg_sla_by_issue_type"), _report_order(keys),
                           [*keys, "issues_quantity", "avg_sla_hours"])
    return rep.rank_report(report, keys)


def _report_order(keys):
    return [F.col("_mean").desc(), F.col("issues_quantity").desc(), *[F.col(k).asc_nulls_last() for k in keys]]


def silver_compliance_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    return rep.silver_compliance_by_priority(silver_frame(spark, folder))


def gold_compliance_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    return rep.gold_compliance_by_priority(gold_frame(spark, folder))


def assignee_performance(spark: SparkSession, folder: str) -> DataFrame:
    return rep.rank_assignees(rep.assignee_performance(gold_frame(spark, folder)))


def monthly_compliance_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    return rep.monthly_compliance_by_priority(gold_frame(spark, folder))


def compliance_rollup_type_priority(spark: SparkSession, folder: str) -> DataFrame:
    return rep.compliance_rollup_type_priority(gold_frame(spark, folder))


def compliance_pivot_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return rep.compliance_pivot_by_type(gold_frame(spark, folder))


def top_slowest_per_priority(spark: SparkSession, folder: str) -> DataFrame:
    return rep.top_slowest_per_priority(gold_frame(spark, folder))


def analyst_rank_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return rep.analyst_rank_by_type(gold_frame(spark, folder))


def rolling_compliance_7d(spark: SparkSession, folder: str) -> DataFrame:
    return rep.rolling_compliance_7d(spark, gold_frame(spark, folder))


def resolution_hours_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return rep.resolution_hours_histogram(gold_frame(spark, folder))


def sla_target_what_if(spark: SparkSession, folder: str) -> DataFrame:
    return rep.sla_target_what_if(gold_frame(spark, folder))


def exact_resolution_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return rep.exact_resolution_percentiles(gold_frame(spark, folder))


def analyst_top5_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return rep.analyst_top5_by_month(gold_frame(spark, folder))


def unmapped_priority_values(spark: SparkSession, folder: str) -> DataFrame:
    return rep.unmapped_priority_values(silver_frame(spark, folder))


def analyst_monthly_workload(spark: SparkSession, folder: str) -> DataFrame:
    return rep.analyst_monthly_workload(gold_frame(spark, folder))


def issue_fanout_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rep.issue_fanout_counts(silver_frame(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return rep.preview_rows(silver_frame(spark, folder), 30)


def _gold_with(spark: SparkSession, folder: str, **fields: str) -> DataFrame:
    """Gold rows with further values of the current record they were flattened from, as name=expression."""
    current = versions.latest_versions(_records(spark, folder).select(*SILVER_INPUT, "fields"))
    current = current.withColumns({name: F.expr(value) for name, value in fields.items()}).drop("fields")
    return sla.build_gold(sla.build_silver(current, _clock(spark, folder), carry=tuple(fields)))


def compliance_by_project(spark: SparkSession, folder: str) -> DataFrame:
    return rep.compliance_by_project(_gold_with(spark, folder, project="if(id is not null, fields.project, null)"))


def sla_breach_by_reporter(spark: SparkSession, folder: str) -> DataFrame:
    """Whether some requesters' issues miss their target more often."""
    return rep.sla_breach_by_reporter(_gold_with(spark, folder, reporter_id="fields.reporter.id"))


def first_response_gap(spark: SparkSession, folder: str) -> DataFrame:
    """How long reopened issues waited, in business hours: the cost of reopening."""
    from slaclock.operators.backlog import reopening_gaps
    return reopening_gaps(current_for_silver(_records(spark, folder)), _clock(spark, folder))


def analyst_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """The most work periods each analyst had open at once."""
    from slaclock.operators.backlog import analyst_peak_load as peak
    return peak(current_for_silver(_records(spark, folder)))


def holiday_calendar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Years in which the clock counts holidays as business days, as the calendar lacks them."""
    return cal.holiday_calendar_gaps(silver_frame(spark, folder), _feed(spark, folder), COUNTRY)


def write_gold_partitioned(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return sinks.write_gold_partitioned(gold_frame(spark, folder), out or run_dir(spark, "gold_by_month"))


# -- holidays ----------------------------------------------------------------------

def holidays_for_year(spark: SparkSession, folder: str) -> DataFrame:
    return hol.holidays_for_year(_feed(spark, folder), COUNTRY, 2026)


def refresh_holiday_calendar(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return hol.refresh_holiday_calendar(_feed(spark, folder), out or run_dir(spark, "holiday_calendar"), COUNTRY, 2026)


# -- versions, quality ---------------------------------------------------------------

def landing_lag_by_file(spark: SparkSession, folder: str) -> DataFrame:
    from slaclock.operators.quality import landing_lag_by_file as lag
    return lag(_records(spark, folder))


def reopened_issue_share(spark: SparkSession, folder: str) -> DataFrame:
    from slaclock.operators.quality import reopened_issue_share as share
    records = _records(spark, folder).select("id", "issue_type", "timestamps", "source_file", "record_no",
                                             "exported_at")
    return share(versions.latest_versions(records))


def analyst_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    from slaclock.operators.quality import analyst_name_conflicts as conflicts
    return conflicts(_records(spark, folder))


def validate_issue_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the quarantine (failing records with reasons) and the passing records; return the quarantine."""
    from slaclock.operators import quality
    records = _records(spark, folder)
    out = out or run_dir(spark, "validation")
    quarantine = sinks.write_parquet(quality.record_failures(records), f"{out}/quarantine")
    quality.passing_records(records).write.mode("overwrite").parquet(f"{out}/passed")
    return quarantine


def silver_rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    from slaclock.operators.quality import silver_rejection_summary as summary
    current = current_for_silver(_records(spark, folder))
    return summary(current, sla.build_silver(current, _clock(spark, folder)))


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    from slaclock.operators.profiling import profile_table as profile
    return profile(_records(spark, folder))


def describe_table(spark: SparkSession, folder: str) -> DataFrame:
    from slaclock.operators.profiling import describe_table as describe
    return describe(_records(spark, folder))


def analyst_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    from slaclock.operators.identity import analyst_identity_groups as groups
    return groups(_records(spark, folder))


# -- time-aware views ------------------------------------------------------------------

AS_OF_GOLD = dt.datetime(2025, 12, 31, 0, 0, 0, tzinfo=dt.timezone.utc)
AS_OF_OPEN = dt.datetime(2026, 12, 31, 0, 0, 0, tzinfo=dt.timezone.utc)


def gold_as_of(spark: SparkSession, folder: str) -> DataFrame:
    from slaclock.plans.batch import gold_as_of as as_of
    return as_of(_records(spark, folder).select(*SILVER_INPUT), _clock(spark, folder), AS_OF_GOLD)


def open_sla_breaches_as_of(spark: SparkSession, folder: str) -> DataFrame:
    from slaclock.operators.backlog import open_sla_breaches_as_of as breaches
    return breaches(current_for_silver(_records(spark, folder)), _clock(spark, folder), AS_OF_OPEN)


def monthly_sla_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How late files and reopened issues changed each month's published compliance."""
    from slaclock.operators import restatement
    return restatement.monthly_sla_restatement(_records(spark, folder).select(*SILVER_INPUT, "ingested_at"), _clock(spark, folder))


def issue_history_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the table of the states that every issue went through and return it."""
    from slaclock.operators import restatement
    return sinks.write_parquet(restatement.issue_history(_records(spark, folder)), out or run_dir(spark, "issue_history"))


def sla_clock_what_if(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts that change with a clock in Brazilian local time that skips national public holidays only."""
    from slaclock.operators import restatement
    clock = cal.BusinessClock(spark, restatement.national_holidays(_feed(spark, folder), COUNTRY))
    return restatement.sla_clock_what_if(gold_frame(spark, folder), clock)


def backlog_by_day(spark: SparkSession, folder: str) -> DataFrame:
    from slaclock.operators.backlog import backlog_by_day as backlog
    return backlog(spark, current_for_silver(_records(spark, folder)))


def holiday_effect_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of resolution: business hours with and without the holiday calendar."""
    from slaclock.functions.rounding import hundredths_of
    from slaclock.functions.timeparse import utc_month
    gold = gold_frame(spark, folder)
    plain = cal.BusinessClock(spark, None)
    rows = plain.with_business_micros(gold, "created_at", "resolved_at", "_us")
    g = (rows.withColumn("resolved_month", utc_month(F.col("resolved_at")))
         .groupBy("resolved_month")
         .agg(F.count(F.lit(1)).alias("rows"),
              F.sum(hundredths_of(F.col("resolution_hours"))).alias("_with"),
              F.sum(hundredths_from_micros(F.col("_us"))).alias("_without")))
    return g.select("resolved_month", "rows", (F.col("_with") / F.lit(100.0)).alias("hours_with_holidays"),
                    (F.col("_without") / F.lit(100.0)).alias("hours_without_holidays"),
                    ((F.col("_without") - F.col("_with")) / F.lit(100.0)).alias("holiday_hours"))


def time_in_status(spark: SparkSession, folder: str) -> DataFrame:
    """Business hours that issues spent in each status, and how many are there now."""
    from slaclock.operators import flow
    return flow.time_in_status(_records(spark, folder), _clock(spark, folder))


def resolution_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of work still unresolved after each number of business hours, open work included."""
    from slaclock.operators import flow
    records = _records(spark, folder)
    return flow.resolution_survival_curve(current_for_silver(records), records.agg(F.max("exported_at")).scalar(), _clock(spark, folder))


def weekly_issue_forecast(spark: SparkSession, folder: str, first_week: dt.date = dt.date(2026, 9, 7), weeks: int = 12) -> DataFrame:
    """Expected new issues per project in each of the weeks from ``first_week``."""
    from slaclock.operators import forecast
    records = _records(spark, folder).select("id", *versions.VERSION_KEY, "timestamps", "fields")
    return forecast.weekly_issue_forecast(forecast.opened_issues(records), first_week, weeks)


# -- people --------------------------------------------------------------------------------

def analyst_breaches_adjusted(spark: SparkSession, folder: str) -> DataFrame:
    """SLA breaches per analyst beside those to be expected from the kinds of work they had."""
    return rep.analyst_breaches_adjusted(gold_frame(spark, folder))


def analyst_directory(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the directory of people behind the analyst ids and return it."""
    from slaclock.operators import identity
    records = _records(spark, folder)
    people = identity.analyst_directory(records, identity.analyst_identity_groups(records))
    return sinks.write_parquet(people, out or run_dir(spark, "analyst_directory"))


def erase_person_data(spark: SparkSession, folder: str, out: str | None = None, ids: tuple[str, ...] = ("u000102",)) -> DataFrame:
    """Publish the landed records without the ids, names and emails of the people who own ``ids``, and return them.

    The table at ``out`` is replaced as a whole (see ``slaclock.plans.snapshots``). Its older states and the landed files still hold the
    person's data until they are deleted.
    """
    from slaclock.operators import identity
    records = _records(spark, folder)
    accounts = identity.accounts_of(records, identity.analyst_identity_groups(records), list(ids))
    return snapshots.publish_snapshot(identity.erase_person(records, *accounts), out or run_dir(spark, "erased_records"))


# -- approximate aggregates ------------------------------------------------------------

def approx_resolution_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from slaclock.operators import approx
    return approx.approx_resolution_quantiles(gold_frame(spark, folder))


def approx_distinct_issues_by_analyst(spark: SparkSession, folder: str) -> DataFrame:
    from slaclock.operators import approx
    return approx.approx_distinct_issues_by_analyst(gold_frame(spark, folder))


def approx_median_hours_by_analyst(spark: SparkSession, folder: str) -> DataFrame:
    from slaclock.operators import approx
    return approx.approx_median_hours_by_analyst(gold_frame(spark, folder))


def approx_busiest_analysts(spark: SparkSession, folder: str) -> DataFrame:
    from slaclock.operators import approx
    return approx.approx_busiest_analysts(gold_frame(spark, folder))


# -- batch and export files -------------------------------------------------------------

def run_sla_batch(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Whole batch from landed records and the holiday feed; returns Gold."""
    from slaclock.plans.batch import run_sla_batch as run
    return run(spark, _records(spark, folder), _feed(spark, folder), out or run_dir(spark, "sla_batch"))


def run_sla_daily(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Take in newly landed records, update Gold and both reports, and return which Gold rows each day's batch changed."""
    from slaclock.plans.daily import run_sla_daily as run
    return run(spark, _records(spark, folder), _clock(spark, folder), out or run_dir(spark, "sla_daily"))


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, folder, "export_docs")


def run_sla_from_exports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Whole batch from raw export files and the holiday feed; returns Gold."""
    from slaclock.plans.batch import run_sla_from_exports as run
    return run(spark, _docs(spark, folder), _feed(spark, folder), out or run_dir(spark, "sla_from_exports"))


def classify_export_layout(spark: SparkSession, folder: str) -> DataFrame:
    from slaclock.sources import exports
    return exports.classify_export_layout(_docs(spark, folder))


def ingest_issue_exports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed records of every export file; unreadable files are written to a rejected list."""
    from slaclock.sources import exports
    classified = exports.with_layout(_docs(spark, folder)).persist()
    out = out or run_dir(spark, "ingest_exports")
    exports.rejected_files(classified).write.mode("overwrite").parquet(f"{out}/rejected")
    records = sinks.write_parquet(exports.ingest_issue_exports(classified), f"{out}/records")
    classified.unpersist()
    return records


def ingest_export_folder(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed records of the raw export files that lie in ``folder``; large files are read by many tasks."""
    from slaclock.sources import export_files
    return export_files.ingest_export_folder(spark, folder, out or run_dir(spark, "ingest_folder"))


def land_raw_exports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the Bronze landing table (one JSON text per record) and the rejected files."""
    from slaclock.sources import exports
    classified = exports.with_layout(_docs(spark, folder)).persist()
    out = out or run_dir(spark, "bronze")
    exports.rejected_files(classified).write.mode("overwrite").parquet(f"{out}/rejected")
    landed = sinks.write_parquet(exports.land_raw_exports(classified), f"{out}/records")
    classified.unpersist()
    return landed


def scan_json_envelope(spark: SparkSession, folder: str) -> DataFrame:
    from slaclock.sources import exports
    return exports.scan_json_envelope(_docs(spark, folder))


def scan_json_array(spark: SparkSession, folder: str) -> DataFrame:
    from slaclock.sources import exports
    return exports.scan_json_array(_docs(spark, folder))


def scan_ndjson(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Explicit NDJSON reader; files with a malformed line are written to a rejected list."""
    from slaclock.sources import exports
    docs = _docs(spark, folder)
    exports.scan_ndjson_rejected(docs).write.mode("overwrite").parquet(out or run_dir(spark, "ndjson_rejected"))
    return exports.scan_ndjson(docs)


def export_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    from slaclock.sources import exports
    return exports.export_schema_drift(_docs(spark, folder))


def incremental_ingest_exports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One incremental run over the export files into a fresh state folder."""
    from slaclock.plans.incremental import ingest_increment
    return ingest_increment(spark, _docs(spark, folder), out or run_dir(spark, "incremental_ingest"))


# -- streams -------------------------------------------------------------------------------

def stream_latest_issue_state(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    from slaclock.session import table_glob
    from slaclock.streaming import jobs as streams
    ensure_utc(spark)
    return streams.stream_latest_issue_state(spark, table_glob(folder, "issue_records"), out or run_dir(spark, "stream_current"), FILES_PER_BATCH)


def stream_silver_issues(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    from slaclock.session import table_glob
    from slaclock.streaming import jobs as streams
    ensure_utc(spark)
    return streams.stream_silver_issues(spark, table_glob(folder, "issue_records"), _clock(spark, folder),
                                        out or run_dir(spark, "stream_silver"), FILES_PER_BATCH)


def stream_compliance_by_priority(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    from slaclock.session import table_glob
    from slaclock.streaming import jobs as streams
    ensure_utc(spark)
    return streams.stream_compliance_by_priority(spark, table_glob(folder, "issue_records"), _clock(spark, folder),
                                                 out or run_dir(spark, "stream_compliance"), FILES_PER_BATCH)


def stream_avg_sla_by_issue_type(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    from slaclock.session import table_glob
    from slaclock.streaming import jobs as streams
    ensure_utc(spark)
    return streams.stream_avg_sla_by_issue_type(spark, table_glob(folder, "issue_records"), _clock(spark, folder),
                                                out or run_dir(spark, "stream_type_report"), FILES_PER_BATCH)


def stream_breach_alerts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    from slaclock.session import table_glob
    from slaclock.streaming import jobs as streams
    ensure_utc(spark)
    return streams.stream_breach_alerts(spark, table_glob(folder, "issue_records"), _clock(spark, folder),
                                        out or run_dir(spark, "stream_alerts"), FILES_PER_BATCH)


def stream_overdue_alerts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Alerts for work periods still unresolved at their deadline, by what had landed at that moment."""
    from slaclock.session import table_glob
    from slaclock.streaming import jobs as streams
    ensure_utc(spark)
    return streams.stream_overdue_alerts(spark, table_glob(folder, "issue_records"), _clock(spark, folder),
                                         out or run_dir(spark, "stream_overdue"), FILES_PER_BATCH)


def stream_ingest_exports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    from slaclock.session import table_glob
    from slaclock.streaming import jobs as streams
    ensure_utc(spark)
    return streams.stream_ingest_exports(spark, table_glob(folder, "export_docs"), out or run_dir(spark, "stream_exports"), FILES_PER_BATCH)


# -- models ----------------------------------------------------------------------------------

def _model_inputs(spark: SparkSession, folder: str):
    """Model rows of Gold, the current issues, and the model rows of their open periods.

    Of an issue's descriptive fields only the project is read.
    """
    from slaclock.operators import models
    records = _records(spark, folder)
    current = versions.latest_versions(records.select(*SILVER_INPUT, F.col("fields.project").alias("project")))
    gold = sla.build_gold(sla.build_silver(current, _clock(spark, folder), carry=("project",)))
    return models.model_rows(gold).persist(), current, _open_periods(current)


def sla_breach_classifier(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fit on non-holdout Gold rows, save the model, score open periods; return holdout probabilities."""
    from slaclock.operators import models
    rows, _, open_rows = _model_inputs(spark, folder)
    model = models.fit_breach_classifier(rows.where(~models.is_holdout()))
    out = out or run_dir(spark, "breach_classifier")
    model.write().overwrite().save(f"{out}/model")
    models.breach_probability(model, open_rows).select(*models.OUTPUT, "breach_probability").write.mode(
        "overwrite").parquet(f"{out}/open_period_scores")
    scored = models.breach_probability(model, rows.where(models.is_holdout()))
    return sinks.write_parquet(scored.select(*models.OUTPUT, "breach_probability"), f"{out}/holdout_scores")


def _open_periods(current: DataFrame) -> DataFrame:
    """Work periods of current issues that are still open (no valid resolution) and have a start."""
    from slaclock.operators import models
    flat = sla.flatten_periods(current.where(F.col("id").isNotNull()), carry=("project",))
    rows = (with_utc_timestamps(flat, {"created_at": "created_text", "_resolved": "resolved_text"})
            .where(F.col("_resolved").isNull() & F.col("created_at").isNotNull()).drop("_resolved"))
    return models.opening_features(rows)


def resolution_hours_regressor(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fit the conditional-median model on non-holdout rows, save it; return holdout predictions."""
    from slaclock.operators import models
    rows, _, _ = _model_inputs(spark, folder)
    model = models.CellMedianRegressor().fit(rows.where(~models.is_holdout()))
    out = out or run_dir(spark, "hours_regressor")
    model.save(f"{out}/model")
    predicted = model.predict(rows.where(models.is_holdout()))
    return sinks.write_parquet(predicted.select(*models.OUTPUT, "predicted_hours"), f"{out}/holdout_predictions")


def analyst_workload_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """K-means clusters of analysts by workload profile."""
    from slaclock.operators import models
    return models.workload_clusters(gold_frame(spark, folder))
