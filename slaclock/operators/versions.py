"""Issue versions: de-duplication of landed records and the current-issue table.

An issue is exported once per batch that captured it.  The current-issue table
keeps, per issue id, the record with the greatest (exported_at, source_file,
record_no).  Both operations are aggregations with a map-side partial step, so
a hot id or a file landed many times is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slaclock.schemas import ISSUE_RECORD_COLUMNS

VERSION_KEY = ["exported_at", "source_file", "record_no"]


def dedupe_issue_records(records: DataFrame) -> DataFrame:
    """Drop exact repeated rows (a file landed twice).

    Rows that agree on (source_file, record_no) are copies of one another, so
    de-duplicating on that pair removes exactly the repeated rows while hashing
    two columns instead of every nested value.
    """
    return records.dropDuplicates(["source_file", "record_no"]).select(*records.columns)


def latest_versions(records: DataFrame, key: str = "id", order: list[str] | None = None,
                    keep_null_keys: bool = True) -> DataFrame:
    """One row per non-null ``key``: the record with the greatest ``order`` tuple.

    Rows with a null key cannot be matched; each distinct one (by its
    source_file, record_no) is kept once, or all are left out when
    ``keep_null_keys`` is false.  One scan and one ``max_by`` hash/sort
    aggregate with a map-side partial step: a key's versions (and a record's
    copies) are reduced inside each task before the shuffle.
    """
    order = order or VERSION_KEY
    cols = records.columns
    rows = records if keep_null_keys else records.where(F.col(key).isNotNull())
    if keep_null_keys:
        null_key = F.col(key).isNull()
        group = [F.col(key), F.when(null_key, F.col("source_file")).alias("_nk_file"),
                 F.when(null_key, F.col("record_no")).alias("_nk_no")]
    else:
        group = [F.col(key)]
    packed = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(*[F.col(c) for c in order])
    return rows.groupBy(*group).agg(F.max_by(packed, rank).alias("_r")).select("_r.*")


def merge_issue_versions(records: DataFrame) -> DataFrame:
    """Current-issue table: the latest captured version of every issue.

    The result is a function of the set of records only, so applying input in
    any batches and any order (see ``upsert_current``) gives the same table.
    """
    return latest_versions(records.select(*ISSUE_RECORD_COLUMNS))


def upsert_current(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of records into an existing current-issue table.

    Idempotent: re-applying a batch changes nothing, because the result keeps
    the greatest version per id among old and new rows.
    """
    batch = batch.select(*ISSUE_RECORD_COLUMNS)
    both = batch if current is None else current.select(*ISSUE_RECORD_COLUMNS).unionByName(batch)
    return latest_versions(both)


def version_history(records: DataFrame) -> DataFrame:
    """Per issue id: number of versions, first/last export time and status sequence."""
    versions = dedupe_issue_records(records).where(F.col("id").isNotNull())
    ordered = F.array_sort(F.collect_list(F.struct(
        F.col("exported_at"), F.col("source_file"), F.col("record_no"), F.col("status"))))
    return (versions.groupBy("id")
            .agg(F.count(F.lit(1)).cast("int").alias("versions"),
                 F.min("exported_at").alias("first_exported_at"),
                 F.max("exported_at").alias("last_exported_at"),
                 ordered.alias("_v"))
            .select("id", "versions", "first_exported_at", "last_exported_at",
                    F.col("_v.status").alias("statuses"))
            .withColumn("last_status", F.element_at("statuses", -1)))


def status_transitions(records: DataFrame) -> DataFrame:
    """Count moves from one captured status to the next, per (from, to) pair."""
    versions = dedupe_issue_records(records).where(F.col("id").isNotNull())
    w = Window.partitionBy("id").orderBy(*VERSION_KEY)
    steps = (versions.select("id", *VERSION_KEY, "status")
             .withColumn("from_status", F.lag("status").over(w))
             .withColumn("_n", F.row_number().over(w))
             .where(F.col("_n") > 1))
    return (steps.groupBy("from_status", F.col("status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions")))
