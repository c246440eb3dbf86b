"""Structured Streaming jobs over landed issue records and export files.

Every job reads its source as a file stream, keeps a checkpoint below its
output folder and writes each micro-batch with ``foreachBatch`` into a folder
named by the batch id (overwritten when a batch is replayed), so a restart
after a stop resumes from the checkpoint without losing or doubling rows.
Tables kept by the streams are log-structured: each batch writes the rows it
changes and the read side resolves the latest version per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slaclock.functions.rounding import hundredths_of, mean_hours, percent
from slaclock.functions.timeparse import with_utc_timestamps
from slaclock.operators.calendar import BusinessClock
from slaclock.operators.sla import EXCLUDED_STATUS, build_silver, score
from slaclock.operators.versions import latest_versions
from slaclock.schemas import EXPORT_RECORD_COLUMNS, ISSUE_RECORD, ISSUE_RECORD_COLUMNS, SILVER, SILVER_COLUMNS
from slaclock.session import path_exists
from slaclock.sources.exports import ingest_issue_exports, rejected_files, with_layout
from slaclock.streaming.overdue import ALERTS, LANDED, issue_versions, open_periods, overdue_alerts
from slaclock.streaming.versions import (
    DELTA_COLUMNS, KEY_COLUMNS, VERSION, VERSION_COLUMNS, replaced_contributions, version_changes, with_issue_key)

VERSION_TAGS = [f"_v_{c}" for c in VERSION_COLUMNS]
GROUP_LOG = T.StructType([T.StructField("grp", T.StringType())]
                         + [T.StructField(c, T.LongType()) for c in DELTA_COLUMNS]
                         + [T.StructField("batch", T.IntegerType())])
CONTRIBUTION_LOG = T.StructType([T.StructField("key", T.StringType()), T.StructField("exported", T.LongType()), T.StructField("file", T.StringType()),
                                 T.StructField("number", T.LongType()), *GROUP_LOG.fields])


def issue_record_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Issue records landing as Parquet files under ``source`` (a folder or glob), oldest first."""
    reader = spark.readStream.schema(ISSUE_RECORD)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def export_doc_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    schema = "file_name string, received_at timestamp, body string"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _run(writer, checkpoint: str, mode: str = "append") -> None:
    query = (writer.outputMode(mode).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def _read_log(spark: SparkSession, root: str, schema: T.StructType | str) -> DataFrame:
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root)


# -- current-issue table -----------------------------------------------------------------

def stream_latest_issue_state(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Maintain the current-issue table as records land; return it after the stream drains."""
    changes = version_changes(issue_record_stream(spark, source, max_files))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(f"{out}/changes", batch_id))

    _run(changes.writeStream.foreachBatch(write), f"{out}/checkpoint", "update")
    return current_issue_table(spark, out)


def _latest_snapshot(spark: SparkSession, out: str) -> tuple[int | None, str | None]:
    root = f"{out}/snapshots"
    if not path_exists(spark, f"{root}/_committed"):
        return None, None
    marks = spark.read.schema("upto int").json(f"{root}/_committed")
    upto = marks.agg(F.max("upto")).first()[0]
    return upto, (None if upto is None else f"{root}/upto={upto}")


def current_issue_table(spark: SparkSession, out: str, last: int | None = None) -> DataFrame:
    """Read side of the streamed current-issue table: latest version per key.

    Starts from the newest committed snapshot (see ``compact_current_issues``)
    and the change batches after it, up to batch ``last`` where given.
    """
    upto, snapshot = _latest_snapshot(spark, out)
    batch = T.StructField("batch", T.IntegerType())
    log = _read_log(spark, f"{out}/changes", T.StructType(ISSUE_RECORD.fields + [batch]))
    if upto is not None:
        log = log.where(F.col("batch") > upto)
    if last is not None:
        log = log.where(F.col("batch") <= last)
    rows = log.select(*ISSUE_RECORD_COLUMNS)
    if snapshot is not None:
        rows = spark.read.schema(ISSUE_RECORD).parquet(snapshot).select(*ISSUE_RECORD_COLUMNS).unionByName(rows)
    keyed = with_issue_key(rows)
    packed = F.struct(*[F.col(c) for c in ISSUE_RECORD_COLUMNS])
    return (keyed.groupBy(*KEY_COLUMNS).agg(F.max_by(packed, F.struct(*VERSION_COLUMNS)).alias("_r"))
            .select("_r.*"))


def compact_current_issues(spark: SparkSession, out: str) -> int | None:
    """Fold the change log into a snapshot, so reads no longer scan every past batch.

    The snapshot is written first and committed by appending its batch mark;
    a compaction stopped before that leaves an unused folder.  Returns the last
    batch folded in.
    """
    batch = T.StructField("batch", T.IntegerType())
    log = _read_log(spark, f"{out}/changes", T.StructType(ISSUE_RECORD.fields + [batch]))
    upto = log.agg(F.max("batch")).first()[0]
    if upto is None:
        return None
    current = current_issue_table(spark, out, upto)  # a batch may land meanwhile
    path = f"{out}/snapshots/upto={upto}"
    current.write.mode("overwrite").parquet(path)
    spark.createDataFrame([(int(upto),)], "upto int").write.mode("append").json(f"{out}/snapshots/_committed")
    return upto


# -- Silver ------------------------------------------------------------------------------

def _tagged(records: DataFrame) -> DataFrame:
    return with_issue_key(records).select(
        *ISSUE_RECORD_COLUMNS, "_nk_file", "_nk_no", *[F.col(c).alias(t) for c, t in zip(VERSION_COLUMNS, VERSION_TAGS)])


def stream_silver_issues(spark: SparkSession, source: str, clock: BusinessClock, out: str,
                         max_files: int | None = None) -> DataFrame:
    """Keep Silver current as records land: a newer version replaces every row of the older one."""
    changes = version_changes(issue_record_stream(spark, source, max_files))
    carry = ("_nk_file", "_nk_no", *VERSION_TAGS)

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = _tagged(batch).persist()
        # Readers and compaction go by the versions: writing them last publishes the batch as a whole.
        build_silver(tagged, clock, carry=carry).write.mode("overwrite").parquet(
            _batch_path(f"{out}/rows", batch_id))
        tagged.select("id", "_nk_file", "_nk_no", *VERSION_TAGS).write.mode("overwrite").parquet(
            _batch_path(f"{out}/versions", batch_id))
        tagged.unpersist()

    _run(changes.writeStream.foreachBatch(write), f"{out}/checkpoint", "update")
    return silver_table(spark, out)


_MARK = T.StructType([T.StructField("id", T.StringType()), T.StructField("_nk_file", T.StringType()),
                      T.StructField("_nk_no", T.IntegerType()), T.StructField("_v_exported_at", T.TimestampType()),
                      T.StructField("_v_source_file", T.StringType()), T.StructField("_v_record_no", T.IntegerType())])


_BATCH = T.StructField("batch", T.IntegerType())
_MARK_LOG = T.StructType(_MARK.fields + [_BATCH])
_ROW_LOG = T.StructType(SILVER.fields + [f for f in _MARK.fields if f.name != "id"] + [_BATCH])


def _silver_logs(spark: SparkSession, out: str, last: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Version marks and Silver rows: the newest committed snapshot plus later batches, up to ``last``."""
    marks = _read_log(spark, f"{out}/versions", _MARK_LOG)
    rows = _read_log(spark, f"{out}/rows", _ROW_LOG)
    if last is not None:
        marks, rows = marks.where(F.col("batch") <= last), rows.where(F.col("batch") <= last)
    root = f"{out}/snapshots"
    if path_exists(spark, f"{root}/_committed"):
        upto = spark.read.schema("upto int").json(f"{root}/_committed").agg(F.max("upto")).first()[0]
        marks = spark.read.schema(_MARK_LOG).parquet(f"{root}/upto={upto}/versions").unionByName(
            marks.where(F.col("batch") > upto))
        rows = spark.read.schema(_ROW_LOG).parquet(f"{root}/upto={upto}/rows").unionByName(
            rows.where(F.col("batch") > upto))
    return marks, rows


def _resolve_silver(marks: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    latest = (marks.groupBy(*KEY_COLUMNS).agg(F.max(F.struct(*VERSION_TAGS, "batch")).alias("_m"))
              .select(*KEY_COLUMNS, *[F.col(f"_m.{t}").alias(t) for t in VERSION_TAGS + ["batch"]]))
    on = KEY_COLUMNS + VERSION_TAGS + ["batch"]
    cond = [rows[c].eqNullSafe(latest[c]) for c in on]
    return latest, rows.join(latest, on=cond, how="left_semi")


def silver_table(spark: SparkSession, out: str) -> DataFrame:
    """Read side of the streamed Silver table: the rows of each key's latest version.

    A version re-emitted by a later batch (an old record touched the key) is
    taken from its latest batch only, so its rows are never counted twice.
    """
    marks, rows = _silver_logs(spark, out)
    return _resolve_silver(marks, rows)[1].select(*SILVER_COLUMNS)


def compact_silver(spark: SparkSession, out: str) -> int | None:
    """Fold the Silver logs into a snapshot of the latest version marks and their rows."""
    upto = _read_log(spark, f"{out}/versions", _MARK_LOG).agg(F.max("batch")).first()[0]
    if upto is None:
        return None
    latest, rows = _resolve_silver(*_silver_logs(spark, out, upto))
    root = f"{out}/snapshots"
    latest.write.mode("overwrite").parquet(f"{root}/upto={upto}/versions")
    rows.write.mode("overwrite").parquet(f"{root}/upto={upto}/rows")
    spark.createDataFrame([(int(upto),)], "upto int").write.mode("append").json(f"{root}/_committed")
    return upto


# -- live reports with retraction ------------------------------------------------------------

def _contribution_entries(records: DataFrame, clock: BusinessClock, group_col: str) -> DataFrame:
    """One entry per work period of every record, with its Gold contribution.

    A period expands to one Gold row per assignee element (``gold_rows``, at least one), so
    its contribution is that count when the period is in Gold, else zero.  A
    record without periods gives one empty marker entry, so that it still
    supersedes the previous version.
    """
    pairs = records.select("*", F.explode_outer("timestamps").alias("_p"))
    pairs = pairs.withColumn("_rt", F.col("_p.resolved_at")).withColumn("_ct", F.col("_p.created_at"))
    typed = with_utc_timestamps(pairs, {"resolved_at": "_rt", "created_at": "_ct"})
    scored = score(typed, clock)
    in_gold = F.col("resolved_at").isNotNull() & F.coalesce(F.col("status") != F.lit(EXCLUDED_STATUS), F.lit(False))
    zero = F.lit(0).cast("long")
    scored = scored.withColumn("_w", F.when(in_gold, F.col("gold_rows")).otherwise(zero))
    w = F.col("_w")
    # Records without an id are issues of their own.
    key = F.coalesce(F.concat(F.lit("id "), "id"), F.concat_ws(" ", F.lit("record"), "record_no", "source_file"))
    return scored.select(
        key.alias("key"), F.coalesce(F.unix_micros("exported_at"), zero).alias("exported"), F.coalesce("source_file", F.lit("")).alias("file"),
        F.coalesce(F.col("record_no").cast("long"), F.lit(-1)).alias("number"), F.col(group_col).alias("grp"),
        w.alias("rows"), F.when(F.col("id").isNotNull(), w).otherwise(zero).alias("ids"),
        F.when(F.col("sla_met"), w).otherwise(zero).alias("met"), F.when(~F.col("sla_met"), w).otherwise(zero).alias("failed"),
        F.coalesce(w * hundredths_of(F.col("resolution_hours")), zero).alias("sum_h"))


def _live_aggregate(spark: SparkSession, source: str, clock: BusinessClock, out: str, group_col: str,
                    max_files: int | None) -> DataFrame:
    """Group totals over current Gold rows, maintained from what each batch changes.

    A batch stores what its newest version of each issue contributes. Where that is newer than all versions stored before, it is added
    to its group's totals and the contribution it replaces is taken away.
    """
    gold_rows = F.greatest(F.coalesce(F.size("assignee"), F.lit(0)), F.lit(1)).cast("long").alias("gold_rows")
    columns = dict.fromkeys(["id", "status", "priority", group_col, "timestamps", *VERSION_COLUMNS])
    records = issue_record_stream(spark, source, max_files).select(*columns, gold_rows)

    def write(batch: DataFrame, batch_id: int) -> None:
        entries = _contribution_entries(latest_versions(batch), clock, group_col)
        entries.groupBy("key", *VERSION, "grp").agg(*[F.sum(c).alias(c) for c in DELTA_COLUMNS]).write.mode("overwrite").parquet(
            _batch_path(f"{out}/contributions", batch_id))
        stored = _read_log(spark, f"{out}/contributions", CONTRIBUTION_LOG)
        changes = replaced_contributions(stored.where(F.col("batch") == batch_id), stored.where(F.col("batch") < batch_id))
        previous = _read_log(spark, f"{out}/totals", GROUP_LOG).where(F.col("batch") < batch_id)
        last = previous.agg(F.max("batch")).first()[0]
        if last is not None:
            changes = changes.unionByName(previous.where(F.col("batch") == last).drop("batch"))
        # Groups that fell to zero stay in the log, so that a table without rows replaces the one before.
        changes.groupBy("grp").agg(*[F.sum(c).alias(c) for c in DELTA_COLUMNS]).write.mode("overwrite").parquet(
            _batch_path(f"{out}/totals", batch_id))

    _run(records.writeStream.foreachBatch(write), f"{out}/progress")
    return latest_groups(spark, out)


def latest_groups(spark: SparkSession, out: str) -> DataFrame:
    """The group table published by the most recent batch."""
    log = _read_log(spark, f"{out}/totals", GROUP_LOG)
    last = log.agg(F.max("batch")).first()[0]
    return log.where(F.col("batch") == F.lit(last)).drop("batch")


def stream_compliance_by_priority(spark: SparkSession, source: str, clock: BusinessClock, out: str,
                                  max_files: int | None = None) -> DataFrame:
    """Live SLA compliance per priority over Gold, with superseded versions retracted."""
    g = _live_aggregate(spark, source, clock, out, "priority", max_files)
    return g.where(F.col("grp").isNotNull() & (F.col("rows") > 0)).select(
        F.col("grp").alias("priority"), F.col("ids").alias("total_issues"), F.col("met").alias("met_sla"),
        F.col("failed").alias("failed_sla"), percent(F.col("met"), F.col("rows")).alias("compliance_pct"))


def stream_avg_sla_by_issue_type(spark: SparkSession, source: str, clock: BusinessClock, out: str,
                                 max_files: int | None = None) -> DataFrame:
    """Live issue-type report: Gold rows with an id and mean business hours per issue type."""
    g = _live_aggregate(spark, source, clock, out, "issue_type", max_files)
    return g.where(F.col("rows") > 0).select(
        F.col("grp").alias("issue_type"), F.col("ids").alias("issues_quantity"),
        mean_hours(F.col("sum_h"), F.col("rows")).alias("avg_sla_hours"))


# -- alerts and export files ----------------------------------------------------------------

ALERT_KEY = ["id", "assignee_id", "created_at", "resolved_at"]


def stream_breach_alerts(spark: SparkSession, source: str, clock: BusinessClock, out: str,
                         max_files: int | None = None) -> DataFrame:
    """One alert per resolved period that missed its target, delivered once across restarts.

    Every arriving record is scored; alerts are de-duplicated on (id,
    assignee, created, resolved) in the stream's state and appended to a
    Parquet sink, whose commit log makes delivery exactly-once.
    """
    records = issue_record_stream(spark, source, max_files)
    silver = build_silver(records, clock)
    alerts = (silver.where(F.col("id").isNotNull() & F.col("sla_expected_hours").isNotNull() & ~F.col("sla_met"))
              .select(*ALERT_KEY, "priority", "resolution_hours", "sla_expected_hours")
              .dropDuplicates(ALERT_KEY))
    _run(alerts.writeStream.format("parquet").option("path", f"{out}/alerts").outputMode("append"),
         f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/alerts").select(
        "id", "assignee_id", "priority", "created_at", "resolved_at", "resolution_hours", "sla_expected_hours")


def stream_overdue_alerts(spark: SparkSession, source: str, clock: BusinessClock, out: str,
                          max_files: int | None = None) -> DataFrame:
    """One alert per period still open at its deadline, delivered once across restarts.

    A batch stores the issue versions that it brought, then the alerts that fell due by its last landing time and are in no batch before.
    """
    periods = open_periods(issue_record_stream(spark, source, max_files), clock)

    def write(batch: DataFrame, batch_id: int) -> None:
        issue_versions(batch).write.mode("overwrite").parquet(_batch_path(f"{out}/versions", batch_id))
        stored = _read_log(spark, f"{out}/versions", LANDED)
        told = _read_log(spark, f"{out}/overdue", ALERTS).where(F.col("batch") < batch_id)
        alerts = overdue_alerts(stored.where(F.col("batch") == batch_id), stored.where(F.col("batch") < batch_id))
        alerts.join(told, ["id", "created_at"], "left_anti").write.mode("overwrite").parquet(_batch_path(f"{out}/overdue", batch_id))

    _run(periods.writeStream.foreachBatch(write), f"{out}/progress")
    return _read_log(spark, f"{out}/overdue", ALERTS).drop("batch")


def stream_ingest_exports(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Parse export files as they arrive; invalid files are reported without stopping the stream."""
    docs = export_doc_stream(spark, source, max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = with_layout(batch).persist()
        rejected_files(classified).write.mode("overwrite").parquet(_batch_path(f"{out}/rejected", batch_id))
        ingest_issue_exports(classified).write.mode("overwrite").parquet(_batch_path(f"{out}/records", batch_id))
        classified.unpersist()

    _run(docs.writeStream.foreachBatch(write), f"{out}/checkpoint")
    if not path_exists(spark, f"{out}/records"):
        from slaclock.schemas import EXPORT_RECORD
        return spark.createDataFrame([], EXPORT_RECORD)
    return spark.read.parquet(f"{out}/records").select(*EXPORT_RECORD_COLUMNS)
