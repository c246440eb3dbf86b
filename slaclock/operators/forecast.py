"""Forecast of new issues for staffing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slaclock.functions.timeparse import with_utc_timestamps
from slaclock.operators.versions import latest_versions

#: Weeks whose mean is a project's level.
LEVEL_WEEKS = 52


def opened_issues(records: DataFrame) -> DataFrame:
    """(id, project, opened_at): every current issue with a project and a valid start, at its earliest start."""
    current = latest_versions(records, keep_null_keys=False).select("id", F.col("fields.project").alias("project"), "timestamps")
    texts = current.where("project is not null").select("id", "project", F.explode("timestamps").alias("p")).select(
        "id", "project", F.col("p.created_at").alias("created_text"))
    return with_utc_timestamps(texts, {"created_at": "created_text"}).where("created_at is not null").groupBy("id", "project").agg(
        F.min("created_at").alias("opened_at"))


def weekly_issue_forecast(opened: DataFrame, first_week: dt.date, weeks: int) -> DataFrame:
    """Expected new issues per project and week, from those opened before ``first_week`` (a Monday).

    A project's forecast is its mean weekly number over the last ``LEVEL_WEEKS`` weeks, or since its first issue if that is later.
    """
    start = F.lit(first_week)
    ago = F.floor((F.datediff(start, F.to_date("opened_at")) - 1) / 7)
    past = opened.where(F.to_date("opened_at") < start).groupBy("project").agg(
        F.count_if(ago < LEVEL_WEEKS).alias("recent"), F.least(F.max(ago) + 1, F.lit(LEVEL_WEEKS)).alias("known_weeks"))
    return past.select("project", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("week"), "recent", "known_weeks").select(
        "project", F.date_add(start, F.col("week") * 7).alias("week_start"), (F.col("recent") / F.col("known_weeks")).alias("expected_issues"))
