"""Compliance and workload summaries over the Silver and Gold tables.

All of them are hash aggregates with a partial (map-side) step, so a hot key
such as the triage-queue analyst is combined inside each task before the
shuffle.  Hours are summed as exact integer hundredths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slaclock.functions.rounding import hundredths_of, mean_hours, percent
from slaclock.functions.timeparse import utc_date, utc_month

UNASSIGNED = "Unassigned"
SLA_PRIORITIES = ("High", "Medium", "Low")


def _h():
    return hundredths_of(F.col("resolution_hours"))


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def silver_compliance_by_priority(silver: DataFrame) -> DataFrame:
    """Per priority text (null left out): rows with an id, met rows, compliance %."""
    g = (silver.where(F.col("priority").isNotNull()).groupBy("priority")
         .agg(F.count("id").alias("total_issues"),
              _count_if(F.col("sla_met")).alias("met_sla"),
              F.count(F.lit(1)).alias("_rows")))
    return g.select("priority", "total_issues", "met_sla",
                    percent(F.col("met_sla"), F.col("_rows")).alias("sla_compliance_pct"))


def gold_compliance_by_priority(gold: DataFrame) -> DataFrame:
    """Per priority over Gold, with met and failed counts (failed counts null ids too)."""
    g = (gold.where(F.col("priority").isNotNull()).groupBy("priority")
         .agg(F.count("id").alias("total_issues"),
              _count_if(F.col("sla_met")).alias("met_sla"),
              _count_if(~F.col("sla_met")).alias("failed_sla"),
              F.count(F.lit(1)).alias("_rows")))
    return g.select("priority", "total_issues", "met_sla", "failed_sla",
                    percent(F.col("met_sla"), F.col("_rows")).alias("compliance_pct"))


def assignee_performance(gold: DataFrame) -> DataFrame:
    """Workload per assignee id (null its own group): counts, total/mean/median hours, compliance.

    The exact median runs as a partial aggregate over integer hundredths.
    """
    g = (gold.withColumn("_h", _h()).groupBy("assignee_id")
         .agg(F.count("id").alias("issues_count"),
              F.sum("_h").alias("_sum"),
              F.count(F.lit(1)).alias("_rows"),
              F.median("_h").alias("_med"),
              _count_if(F.col("sla_met")).alias("sla_met_count")))
    return g.select(
        "assignee_id", "issues_count",
        (F.col("_sum") / F.lit(100.0)).alias("total_resolution_hours"),
        mean_hours(F.col("_sum"), F.col("_rows")).alias("avg_resolution_hours"),
        (F.rint(F.col("_med")) / F.lit(100.0)).alias("median_resolution_hours"),
        "sla_met_count",
        percent(F.col("sla_met_count"), F.col("_rows")).alias("sla_compliance_pct"),
    )


def rank_assignees(perf: DataFrame) -> DataFrame:
    """Display order of ``assignee_performance``: total hours descending, then id."""
    return perf.orderBy(F.col("total_resolution_hours").desc(), F.col("assignee_id").asc_nulls_last())


def _avg_report(df: DataFrame, keys: list[str]) -> DataFrame:
    g = (df.withColumn("_h", _h()).groupBy(*keys)
         .agg(F.count("id").alias("issues_quantity"),
              F.sum("_h").alias("_sum"),
              F.count(F.lit(1)).alias("_rows")))
    return g.withColumn("_mean", F.col("_sum") / F.col("_rows").cast("double")).withColumn(
        "avg_sla_hours", mean_hours(F.col("_sum"), F.col("_rows")))


def avg_sla_by_analyst(gold: DataFrame, fill: str = UNASSIGNED) -> DataFrame:
    """Per (assignee_id, assignee_name), nulls relabelled independently: count and mean hours.

    Keeps the unrounded mean in ``_mean`` for ranking; ``rank_report`` drops it.
    """
    filled = gold.select(
        F.coalesce(F.col("assignee_id"), F.lit(fill)).alias("assignee_id"),
        F.coalesce(F.col("assignee_name"), F.lit(fill)).alias("assignee_name"),
        "id", "resolution_hours")
    return _avg_report(filled, ["assignee_id", "assignee_name"])


def avg_sla_by_issue_type(gold: DataFrame) -> DataFrame:
    """Per issue_type text (null its own group): count and mean hours, with ``_mean``."""
    return _avg_report(gold, ["issue_type"])


def rank_report(report: DataFrame, keys: list[str]) -> DataFrame:
    """Order by the unrounded mean, then count, both descending, then the keys; drop helpers."""
    out = report.orderBy(F.col("_mean").desc(), F.col("issues_quantity").desc(),
                         *[F.col(k).asc_nulls_last() for k in keys])
    return out.select(*keys, "issues_quantity", "avg_sla_hours")


def monthly_compliance_by_priority(gold: DataFrame) -> DataFrame:
    g = (gold.withColumn("resolved_month", utc_month(F.col("resolved_at"))).withColumn("_h", _h())
         .groupBy("resolved_month", "priority")
         .agg(F.count(F.lit(1)).alias("rows"), _count_if(F.col("sla_met")).alias("met"),
              F.sum("_h").alias("_sum")))
    return g.select("resolved_month", "priority", "rows", "met",
                    percent(F.col("met"), F.col("rows")).alias("compliance_pct"),
                    mean_hours(F.col("_sum"), F.col("rows")).alias("avg_hours"))


def compliance_rollup_type_priority(gold: DataFrame) -> DataFrame:
    """Compliance per (issue_type, priority) with subtotals per type and a grand total."""
    g = (gold.rollup("issue_type", "priority")
         .agg(F.count(F.lit(1)).alias("rows"), _count_if(F.col("sla_met")).alias("met"),
              F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, F.lit("detail"))
             .when(F.col("_gid") == 1, F.lit("issue_type"))
             .otherwise(F.lit("total")))
    return g.select(level.alias("level"), "issue_type", "priority", "rows", "met",
                    percent(F.col("met"), F.col("rows")).alias("compliance_pct"))


def compliance_pivot_by_type(gold: DataFrame) -> DataFrame:
    """Per issue type: compliance % for High, Medium and Low side by side, and other rows."""
    aggs = []
    for p in SLA_PRIORITIES:
        is_p = F.col("priority") == F.lit(p)
        aggs.append(percent(_count_if(is_p & F.col("sla_met")), _count_if(is_p)).alias(f"{p.lower()}_pct"))
    other = ~F.coalesce(F.col("priority").isin(*SLA_PRIORITIES), F.lit(False))
    aggs.append(_count_if(other).alias("other_rows"))
    return gold.groupBy("issue_type").agg(*aggs)


def top_slowest_per_priority(gold: DataFrame, n: int = 10) -> DataFrame:
    """The n rows with most business hours per SLA priority (a top-k report)."""
    rows = gold.where(F.col("priority").isin(*SLA_PRIORITIES))
    w = Window.partitionBy("priority").orderBy(
        F.col("resolution_hours").desc(), F.col("id").asc_nulls_last(),
        F.col("assignee_id").asc_nulls_last(), F.col("resolved_at").asc())
    return (rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("priority", F.col("rank").cast("int"), "id", "assignee_id", "resolved_at",
                    "resolution_hours"))


def analyst_rank_by_type(gold: DataFrame) -> DataFrame:
    """Analysts ranked within each issue type by mean hours, fastest first (ties share)."""
    g = (gold.where(F.col("assignee_id").isNotNull()).withColumn("_h", _h())
         .groupBy("issue_type", "assignee_id")
         .agg(F.count(F.lit(1)).alias("rows"), F.sum("_h").alias("_sum")))
    g = g.withColumn("_mean", F.col("_sum") / F.col("rows").cast("double"))
    w = Window.partitionBy("issue_type").orderBy("_mean")
    return g.select("issue_type", "assignee_id", "rows",
                    mean_hours(F.col("_sum"), F.col("rows")).alias("avg_hours"),
                    F.rank().over(w).cast("int").alias("rank_in_type"))


def rolling_compliance_7d(spark, gold: DataFrame) -> DataFrame:
    """Seven-day rolling compliance per resolution date, with empty dates filled in.

    Daily counts are aggregated first (one row per date), then a dense date
    range is joined and a range window sums the last seven dates.
    """
    daily = (gold.withColumn("_d", F.unix_date(utc_date(F.col("resolved_at"))))
             .groupBy("_d").agg(F.count(F.lit(1)).alias("rows_day"),
                                _count_if(F.col("sla_met")).alias("met_day")))
    bounds = daily.agg(F.min("_d").alias("lo"), F.max("_d").alias("hi"))
    dates = bounds.select(F.explode(F.sequence("lo", "hi")).alias("_d"))
    filled = (dates.join(daily, on="_d", how="left")
              .fillna(0, subset=["rows_day", "met_day"]))
    # single-partition window over one row per calendar date
    w = Window.orderBy("_d").rangeBetween(-6, 0)
    out = (filled.withColumn("rows_7d", F.sum("rows_day").over(w))
           .withColumn("met_7d", F.sum("met_day").over(w)))
    return out.select(F.date_from_unix_date("_d").alias("resolved_date"),
                      F.col("rows_day").cast("long"), F.col("rows_7d").cast("long"),
                      F.col("met_7d").cast("long"),
                      percent(F.col("met_7d"), F.col("rows_7d")).alias("compliance_pct_7d"))


# Bucket edges of the resolution-hours histogram, in hours; the last is open-ended.
HISTOGRAM_EDGES = (0.0, 4.0, 8.0, 24.0, 72.0, 120.0)


def resolution_hours_histogram(gold: DataFrame, edges=HISTOGRAM_EDGES) -> DataFrame:
    h = F.col("resolution_hours")
    lower = None
    upper = None
    for i, lo in enumerate(edges):
        hi = edges[i + 1] if i + 1 < len(edges) else None
        cond = (h >= lo) if hi is None else ((h >= lo) & (h < hi))
        lower = F.when(cond, F.lit(lo)) if lower is None else lower.when(cond, F.lit(lo))
        hi_val = F.lit(None).cast("double") if hi is None else F.lit(hi)
        upper = F.when(cond, hi_val) if upper is None else upper.when(cond, hi_val)
    return (gold.select("priority", lower.alias("bucket_from"), upper.alias("bucket_to"))
            .where(F.col("bucket_from").isNotNull())
            .groupBy("priority", "bucket_from", "bucket_to").agg(F.count(F.lit(1)).alias("rows")))


# Alternative SLA targets used by the what-if comparison, in business hours.
WHAT_IF_TARGETS = {"High": 16, "Medium": 48, "Low": 96}


def sla_target_what_if(gold: DataFrame, alternative: dict[str, int] | None = None) -> DataFrame:
    from slaclock.operators.sla import sla_target
    alternative = WHAT_IF_TARGETS if alternative is None else alternative
    rows = (gold.where(F.col("priority").isin(*SLA_PRIORITIES))
            .withColumn("alternative_target", sla_target(F.col("priority"), alternative)))
    g = (rows.groupBy("priority", "alternative_target")
         .agg(F.count(F.lit(1)).alias("rows"),
              _count_if(F.col("sla_met")).alias("met_current"),
              _count_if(_h() <= F.col("alternative_target") * 100).alias("met_alternative")))
    return g.select("priority", "alternative_target", "rows", "met_current", "met_alternative",
                    percent(F.col("met_current"), F.col("rows")).alias("pct_current"),
                    percent(F.col("met_alternative"), F.col("rows")).alias("pct_alternative"))


def exact_resolution_percentiles(gold: DataFrame) -> DataFrame:
    """Exact interpolated 50/90/99th percentiles of resolution hours per priority."""
    g = (gold.groupBy("priority")
         .agg(F.count(F.lit(1)).alias("rows"),
              F.percentile(_h(), F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))).alias("_p")))
    return g.select("priority", "rows",
                    *[(F.col("_p")[i] / F.lit(100.0)).alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def analyst_top5_by_month(gold: DataFrame, n: int = 5) -> DataFrame:
    g = (gold.where(F.col("assignee_id").isNotNull())
         .withColumn("resolved_month", utc_month(F.col("resolved_at")))
         .groupBy("resolved_month", "assignee_id").agg(F.count(F.lit(1)).alias("rows")))
    w = Window.partitionBy("resolved_month").orderBy(F.col("rows").desc(), F.col("assignee_id").asc())
    return (g.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            .select("resolved_month", "rank", "assignee_id", "rows"))


def unmapped_priority_values(silver: DataFrame) -> DataFrame:
    """Priority texts that get no SLA target, with the Silver rows and issues they affect.

    Distinct ids are counted in two aggregation steps (dedupe, then count) so no
    group's id set is held in one buffer.
    """
    rows = silver.where(~F.coalesce(F.col("priority").isin(*SLA_PRIORITIES), F.lit(False)))
    per_id = rows.groupBy("priority", "id").agg(F.count(F.lit(1)).alias("_n"))
    return (per_id.groupBy("priority")
            .agg(F.sum("_n").alias("silver_rows"), F.count("id").alias("distinct_ids")))


def analyst_monthly_workload(gold: DataFrame) -> DataFrame:
    g = (gold.where(F.col("assignee_id").isNotNull())
         .withColumn("resolved_month", utc_month(F.col("resolved_at"))).withColumn("_h", _h())
         .groupBy("assignee_id", "resolved_month")
         .agg(F.count(F.lit(1)).alias("rows"), F.sum("_h").alias("_sum"),
              _count_if(F.col("sla_met")).alias("met")))
    return g.select("assignee_id", "resolved_month", "rows",
                    (F.col("_sum") / F.lit(100.0)).alias("total_hours"), "met",
                    percent(F.col("met"), F.col("rows")).alias("compliance_pct"))


def issue_fanout_counts(silver: DataFrame) -> DataFrame:
    """Per issue id: Silver rows, distinct assignees, distinct periods, total hours."""
    rows = silver.where(F.col("id").isNotNull()).withColumn("_h", _h())
    return (rows.groupBy("id")
            .agg(F.count(F.lit(1)).alias("silver_rows"),
                 F.count_distinct("assignee_id").alias("distinct_assignees"),
                 F.count_distinct(F.struct("created_at", "resolved_at")).alias("periods"),
                 (F.sum("_h") / F.lit(100.0)).alias("total_resolution_hours")))


def compliance_by_project(gold: DataFrame) -> DataFrame:
    """Compliance and mean hours per project; ``gold`` carries each row's ``project``."""
    g = _compliance_by(gold, "project")
    return g.select("project", "rows", "met", percent(F.col("met"), F.col("rows")).alias("compliance_pct"),
                    mean_hours(F.col("_sum"), F.col("rows")).alias("avg_hours"))


def sla_breach_by_reporter(gold: DataFrame) -> DataFrame:
    """Compliance and mean hours per reporter; ``gold`` carries each row's ``reporter_id``, null for unknown ones."""
    g = _compliance_by(gold, "reporter_id")
    return g.select("reporter_id", "rows", "met", (F.col("rows") - F.col("met")).alias("failed"),
                    percent(F.col("met"), F.col("rows")).alias("compliance_pct"), mean_hours(F.col("_sum"), F.col("rows")).alias("avg_hours"))


def _compliance_by(gold: DataFrame, key: str) -> DataFrame:
    return gold.withColumn("_h", _h()).groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"), _count_if(F.col("sla_met")).alias("met"), F.sum("_h").alias("_sum"))


def preview_rows(silver: DataFrame, n: int = 30) -> DataFrame:
    """First n rows of the Silver SLA view in a fixed order (a preview: the limit is the feature)."""
    from slaclock.schemas import SILVER_COLUMNS
    rest = [c for c in SILVER_COLUMNS if c not in ("id", "assignee_id", "resolved_at")]
    ordered = silver.orderBy(F.col("id").asc_nulls_last(), F.col("assignee_id").asc_nulls_last(),
                             F.col("resolved_at").asc(), *[F.col(c).asc_nulls_last() for c in rest])
    return ordered.limit(n).select("id", "priority", "assignee_id", "resolution_hours",
                                   "sla_expected_hours", "sla_met")


def analyst_breaches_adjusted(gold: DataFrame) -> DataFrame:
    """Per analyst: SLA breaches beside the number to be expected from the priorities and issue types they worked on."""
    cells = gold.where("sla_expected_hours is not null").groupBy("assignee_id", "priority", "issue_type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("sla_met")).alias("breaches"))
    alike = Window.partitionBy("priority", "issue_type")
    rated = cells.withColumn("rate", F.sum("breaches").over(alike) / F.sum("rows").over(alike))
    return rated.groupBy("assignee_id").agg(
        F.sum("rows").alias("rows"), F.sum("breaches").alias("breaches"), F.sum(F.col("rows") * F.col("rate")).alias("expected_breaches")
    ).withColumn("breach_ratio", F.when(F.col("expected_breaches") > 0, F.col("breaches") / F.col("expected_breaches")))
