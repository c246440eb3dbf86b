"""Writers for the published tables and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slaclock.functions.timeparse import utc_month

# Standard CSV: header, inner quotes doubled, empty text and null as empty fields.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at ``path`` and return it read back (lineage cut)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv_report(report: DataFrame, path: str, order: list, columns: list[str]) -> None:
    """Write an aggregated report as one ordered CSV file with a header.

    Reports hold one row per group (analysts, issue types), so gathering them
    into one file is bounded by the number of groups, not by the facts.
    """
    (report.repartition(1).sortWithinPartitions(*order).select(*columns)
     .write.mode("overwrite").options(**CSV_OPTIONS).csv(path))


def write_gold_partitioned(gold: DataFrame, path: str) -> DataFrame:
    """Write Gold partitioned by UTC month of resolution and report rows per month.

    Rows are range-partitioned on (month, resolution time) before the write:
    each task covers a narrow time range, so it writes into one or two month
    folders, and a busy month is split over many tasks instead of one.  Files
    come out sorted by resolution time, which keeps their min/max statistics
    tight for time filters.  The row counts are read back from the table.
    """
    spark: SparkSession = gold.sparkSession
    staged = gold.withColumn("resolved_month", utc_month(F.col("resolved_at")))
    (staged.repartitionByRange("resolved_month", "resolved_at")
     .sortWithinPartitions("resolved_month", "resolved_at")
     .write.mode("overwrite").partitionBy("resolved_month").parquet(path))
    written = spark.read.parquet(path)
    return written.groupBy("resolved_month").agg(F.count(F.lit(1)).alias("row_count"))
