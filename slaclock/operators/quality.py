"""Data-quality views of the landed records and the Silver build."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slaclock.functions.rounding import percent
from slaclock.functions.timeparse import with_utc_timestamps
from slaclock.operators.reports import SLA_PRIORITIES
from slaclock.operators.sla import flatten_periods
from slaclock.operators.versions import dedupe_issue_records

REASONS = ("null_id", "no_timestamps", "bad_created_at", "bad_resolved_at", "reversed_period", "no_sla_target")


def record_failures(records: DataFrame) -> DataFrame:
    """One row per (distinct record, failed check); a null resolved_at is an open period, not a failure.

    Periods are exploded and parsed once; their flags fold into the same
    (source_file, record_no) aggregation that collapses copies of a record,
    so the checks cost one shuffle, like de-duplication alone.
    """
    pairs = records.select("source_file", "record_no", "id", "priority",
                           F.coalesce(F.size("timestamps"), F.lit(0)).alias("_n"),
                           F.explode_outer("timestamps").alias("_p"))
    pairs = pairs.withColumn("_ct", F.col("_p.created_at")).withColumn("_rt", F.col("_p.resolved_at"))
    pairs = with_utc_timestamps(pairs, {"_c": "_ct", "_r": "_rt"})
    per_record = pairs.groupBy("source_file", "record_no").agg(
        F.first("id").alias("id"), F.first("priority").alias("priority"), F.max("_n").alias("_n"),
        F.bool_or(F.col("_ct").isNotNull() & F.col("_c").isNull()).alias("_bad_c"),
        F.bool_or(F.col("_rt").isNotNull() & F.col("_r").isNull()).alias("_bad_r"),
        F.bool_or(F.coalesce(F.col("_r") < F.col("_c"), F.lit(False))).alias("_rev"))
    checks = {
        "null_id": F.col("id").isNull(),
        "no_timestamps": F.col("_n") <= 0,
        "bad_created_at": F.coalesce(F.col("_bad_c"), F.lit(False)),
        "bad_resolved_at": F.coalesce(F.col("_bad_r"), F.lit(False)),
        "reversed_period": F.coalesce(F.col("_rev"), F.lit(False)),
        "no_sla_target": ~F.coalesce(F.col("priority").isin(*SLA_PRIORITIES), F.lit(False)),
    }
    failed = F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()]), lambda x: x.isNotNull())
    return per_record.select("source_file", "record_no", "id", F.explode(failed).alias("reason"))


def passing_records(records: DataFrame) -> DataFrame:
    """Distinct records that fail no check, unchanged."""
    rec = dedupe_issue_records(records)
    bad = record_failures(records).select("source_file", "record_no").distinct()
    return rec.join(bad, on=["source_file", "record_no"], how="left_anti")


def silver_rejection_summary(current: DataFrame, silver_scored: DataFrame) -> DataFrame:
    """Counts of flattened rows dropped per reason, and odd Silver rows.

    ``current`` is the current-issue table; ``silver_scored`` the Silver rows
    built from it.  Both counts come out of single aggregations.
    """
    flat = with_utc_timestamps(flatten_periods(current, keep_empty_periods=True), {"_r": "resolved_text"})
    f = flat.agg(
        F.count(F.lit(1)).alias("flattened"),
        F.count(F.when(F.col("resolved_text").isNull(), 1)).alias("no_resolved_at"),
        F.count(F.when(F.col("resolved_text").isNotNull() & F.col("_r").isNull(), 1)).alias("bad_resolved_at"))
    s = silver_scored.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count(F.when(F.col("created_at").isNull(), 1)).alias("null_created_at"),
        F.count(F.when(F.col("resolved_at") <= F.col("created_at"), 1)).alias("not_after_created"),
        F.count(F.when(F.col("sla_expected_hours").isNull(), 1)).alias("no_target"),
        F.count(F.when(F.col("sla_met"), 1)).alias("met"))
    fm = f.select(F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("row_count"))
                                      for m in ("flattened", "no_resolved_at", "bad_resolved_at")])).alias("m"))
    sm = s.select(F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("row_count"))
                                      for m in ("silver_rows", "null_created_at", "not_after_created",
                                                "no_target", "met")])).alias("m"))
    return fm.unionByName(sm).select("m.metric", "m.row_count")


def landing_lag_by_file(records: DataFrame) -> DataFrame:
    """Per landed file: export and landing times, lag in hours, rows, records, repeats, late flag."""
    g = records.groupBy("source_file").agg(
        F.min("exported_at").alias("exported_at"),
        F.max("ingested_at").alias("ingested_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("record_no").alias("records"))
    lag = (F.unix_micros("ingested_at") - F.unix_micros("exported_at")) / F.lit(3_600_000_000.0)
    return g.select("source_file", "exported_at", "ingested_at", lag.alias("lag_hours"), "rows", "records",
                    (F.col("rows") - F.col("records")).alias("repeated_rows"), (lag > 24).alias("late"))


def analyst_name_conflicts(records: DataFrame) -> DataFrame:
    """Analyst ids seen with two or more distinct names (exact text)."""
    el = records.select(F.explode("assignee").alias("a")).where(F.col("a.id").isNotNull())
    pairs = el.groupBy(F.col("a.id").alias("assignee_id"), F.col("a.name").alias("name")).agg(
        F.count(F.lit(1)).alias("_n"))
    g = pairs.groupBy("assignee_id").agg(
        F.array_sort(F.collect_list("name")).alias("names"), F.sum("_n").alias("element_rows"))
    return g.select("assignee_id", F.size("names").cast("int").alias("name_count"), "names",
                    "element_rows").where(F.col("name_count") >= 2)


def reopened_issue_share(current: DataFrame) -> DataFrame:
    """Per issue type: current issues and those carrying two or more work periods."""
    rows = current.where(F.col("id").isNotNull())
    g = rows.groupBy("issue_type").agg(
        F.count(F.lit(1)).alias("issues"),
        F.count(F.when(F.coalesce(F.size("timestamps"), F.lit(0)) >= 2, 1)).alias("reopened"))
    return g.select("issue_type", "issues", "reopened", percent(F.col("reopened"), F.col("issues")).alias("reopened_pct"))
