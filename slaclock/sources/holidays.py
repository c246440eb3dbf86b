"""Holiday feed: selecting a country's year and storing it as the calendar file."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slaclock.schemas import HOLIDAY, HOLIDAY_COLUMNS
from slaclock.session import path_exists

log = logging.getLogger(__name__)


def holidays_for_year(feed: DataFrame, country: str = "BR", year: int = 2026) -> DataFrame:
    """Date and local name of every holiday of ``country`` in ``year`` (unparseable dates left out)."""
    parsed = feed.where(F.col("countryCode") == F.lit(country)).select(
        F.expr("try_to_date(date, 'yyyy-M-d')").alias("holiday_date"),
        F.col("localName").alias("local_name"))
    return parsed.where(F.year("holiday_date") == F.lit(year))


def holiday_batch(feed: DataFrame, country: str = "BR", year: int = 2026) -> DataFrame:
    """Feed rows of one country whose date text starts with ``<year>-``."""
    return feed.where((F.col("countryCode") == F.lit(country))
                      & F.col("date").startswith(f"{int(year):04d}-")).select(*HOLIDAY_COLUMNS)


def calendar_path(root: str, country: str, year: int) -> str:
    return f"{root}/country={country}/year={int(year):04d}"


def refresh_holiday_calendar(feed: DataFrame, root: str, country: str = "BR", year: int = 2026) -> DataFrame:
    """Store a country-year batch as JSON records under ``root``.

    An empty batch writes nothing, so a failed or empty fetch never wipes the
    stored calendar.  Returns the stored calendar of that country and year.
    """
    spark = feed.sparkSession
    batch = holiday_batch(feed, country, year)
    path = calendar_path(root, country, year)
    if not batch.isEmpty():
        batch.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    else:
        log.warning("empty holiday batch for %s %s; stored calendar kept", country, year)
    return read_calendar(spark, path)


def read_calendar(spark: SparkSession, path: str) -> DataFrame:
    """Read stored holiday JSON records with the declared schema (one object per line).

    A calendar that was never stored reads as an empty table.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], HOLIDAY)
    return spark.read.schema(HOLIDAY).json(path).select(*HOLIDAY_COLUMNS)
