"""Incremental ingest of export files into a current-issue table keyed by id.

State lives in one folder:
  ``processed/``               log of processed files, one row per file, with the run that took it
  ``changes/version=N/run=R/`` the latest record of each id among the files of run R, the Nth
  ``snapshots/S/``             the whole table as of some version, named in ``snapshot_log/``

A run takes the export files not in the log (received_at, then file_name
order), writes their records and then appends the files to the log; that
append is the commit.  What it writes grows with its own files only.  The
changes of a run stopped before it are never read, and its files are processed
again.  Readers merge the newest snapshot with the changes after it and keep the greatest
(received_at, file_name, record_no) per id, so the table does not depend on how
files are split into runs.  ``compact_increments`` makes a snapshot: schedule it.
Change folders up to a snapshot's version and older snapshots can be deleted when nobody reads them.
One run works on a state folder at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slaclock.operators.versions import latest_versions
from slaclock.schemas import EXPORT_RECORD
from slaclock.session import path_exists, shared_dir
from slaclock.sources.exports import typed_export_records

CURRENT_COLUMNS = ["id", "file_name", "record_no", "received_at", "issue_type", "status", "priority",
                   "assignee", "timestamps", "project"]
ORDER = ["received_at", "file_name", "record_no"]
RUN = T.StructType([T.StructField("version", T.IntegerType()), T.StructField("run", T.StringType())])


def _schema() -> T.StructType:
    by_name = {f.name: f for f in EXPORT_RECORD.fields}
    by_name["received_at"] = T.StructField("received_at", T.TimestampType())
    return T.StructType([by_name[c] for c in CURRENT_COLUMNS])


def _log(spark: SparkSession, state: str) -> DataFrame | None:
    path = f"{state}/processed"
    return spark.read.parquet(path) if path_exists(spark, path) else None


def committed_version(spark: SparkSession, state: str) -> int | None:
    log = _log(spark, state)
    return None if log is None else log.agg(F.max("version")).first()[0]


def current_table(spark: SparkSession, state: str, last: int | None = None) -> DataFrame:
    """The committed current-issue table, as of version ``last`` where given."""
    log = _log(spark, state)
    if log is None:
        return spark.createDataFrame([], _schema())
    changes = spark.read.schema(T.StructType(_schema().fields + RUN.fields)).parquet(f"{state}/changes")
    if last is not None:
        changes = changes.where(F.col("version") <= last)
    marks = f"{state}/snapshot_log"
    newest = (spark.read.schema(RUN).parquet(marks).orderBy(F.desc("version")).first()
              if path_exists(spark, marks) else None)
    if newest:
        changes = changes.where(F.col("version") > newest["version"])
    rows = changes.join(log.select("version", "run").distinct(), ["version", "run"], "left_semi").select(*CURRENT_COLUMNS)
    if newest:
        rows = rows.unionByName(spark.read.schema(_schema()).parquet(f"{state}/snapshots/{newest['run']}"))
    return latest_versions(rows, "id", ORDER, keep_null_keys=False)


def compact_increments(spark: SparkSession, state: str) -> int | None:
    """Write the table as a snapshot that later reads start from; returns its version."""
    version = committed_version(spark, state)
    if version is not None:
        name = uuid.uuid4().hex
        current_table(spark, state, version).write.parquet(f"{state}/snapshots/{name}")
        spark.createDataFrame([(version, name)], RUN).write.mode("append").parquet(f"{state}/snapshot_log")
    return version


def pending_files(spark: SparkSession, docs: DataFrame, state: str) -> DataFrame:
    log = _log(spark, state)
    return docs if log is None else docs.join(log.select("file_name"), "file_name", "left_anti")


def ingest_increment(spark: SparkSession, docs: DataFrame, state: str, max_files: int | None = None) -> DataFrame:
    """Process the not-yet-processed files (at most ``max_files`` of them, oldest first)."""
    shared_dir(spark)  # the pending set is checkpointed below
    todo = pending_files(spark, docs, state)
    if max_files is not None:
        todo = todo.orderBy("received_at", "file_name").limit(max_files)
    todo = todo.select("file_name", "received_at", "body").checkpoint()
    if todo.isEmpty():
        return current_table(spark, state)
    version, run = (committed_version(spark, state) or 0) + 1, uuid.uuid4().hex
    records = typed_export_records(todo).select(*CURRENT_COLUMNS)
    latest_versions(records, "id", ORDER, keep_null_keys=False).write.parquet(f"{state}/changes/version={version}/run={run}")
    (todo.select("file_name", "received_at", F.lit(version).alias("version"), F.lit(run).alias("run"),
                 F.current_timestamp().alias("processed_at"))
     .write.mode("append").parquet(f"{state}/processed"))
    return current_table(spark, state)
