"""Approximate aggregates for large groups: quantile sketches and HLL distinct counts.

All are mergeable sketches, so they aggregate partially inside each task and
a hot analyst never gathers its raw values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slaclock.plans.sinks import write_parquet
from slaclock.session import run_dir

# Quantile sketch accuracy: rank error is at most 1 / ACCURACY of the group size.
ACCURACY = 10_000
# HLL sketch size (log2 of buckets): relative standard error about 1.04 / 2**(LG_K/2) = 0.8%.
LG_K = 14


def approx_resolution_quantiles(gold: DataFrame) -> DataFrame:
    g = gold.groupBy("priority").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("resolution_hours", [0.5, 0.9, 0.99], ACCURACY).alias("_q"))
    return g.select("priority", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def approx_median_hours_by_analyst(gold: DataFrame) -> DataFrame:
    return gold.groupBy("assignee_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("resolution_hours", 0.5, ACCURACY).alias("median_hours"))


def approx_distinct_issues_by_analyst(gold: DataFrame) -> DataFrame:
    rows = gold.where(F.col("assignee_id").isNotNull() & F.col("id").isNotNull())
    return rows.groupBy("assignee_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", LG_K)).alias("distinct_issues"))


def approx_busiest_analysts(gold: DataFrame, share: float = 0.01) -> DataFrame:
    """Analysts holding at least ``share`` of the Gold rows that have an assignee.

    Row counts per analyst are combined map-side, so the shuffle carries one
    row per analyst per task.  The counts are stored, so that their total N
    needs no second pass over the Gold rows.
    """
    rows = gold.where(F.col("assignee_id").isNotNull())
    counts = rows.groupBy("assignee_id").agg(F.count(F.lit(1)).alias("estimated_rows"))
    counts = write_parquet(counts, run_dir(gold.sparkSession, "analyst_counts"))
    total = counts.agg(F.sum("estimated_rows")).first()[0] or 0
    return counts.where(F.col("estimated_rows") >= F.lit(total * share))
