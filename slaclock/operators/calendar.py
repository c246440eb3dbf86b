"""Holiday calendar and the business-hours clock.

The clock counts time inside a daily window (08:00-18:00 UTC by default) on
Monday-Friday dates that are not holidays.  Instead of walking day by day, it
uses a running clock ``B(t)``:

    weekdays(d)  = 5 * floor(n / 7) + min(n mod 7, 5)   with n = days since Monday 1970-01-05
    B(t)         = (weekdays(d) - H(d)) * W + (clamp(time_of_day - open, 0, W) if d is a business day)
    business(s, e) = B(e) - B(s) when e > s, else 0

where ``W`` is the window length and ``H(d)`` the number of weekday holidays
before ``d``.  ``H`` and the holiday flag come from a small calendar that spans
only the holiday dates; it is broadcast and joined, so every fact row costs
O(1) and the facts are never shuffled.  Dates outside the calendar's span are
clamped onto its edges.
"""

from __future__ import annotations

import bisect
import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slaclock.functions.timeparse import DAY_US, HOUR_US, idiv

log = logging.getLogger(__name__)

EPOCH_MONDAY = 4  # 1970-01-05, a Monday, as days since 1970-01-01
# Holiday lists are tiny; a calendar longer than this is joined without broadcast.
BROADCAST_MAX_DAYS = 200_000


def holiday_dates(feed: DataFrame, country: str = "BR") -> DataFrame:
    """Distinct holiday dates of one country, with a weekday flag.

    Every listed date counts (regional, bank and optional ones too).  Date text
    is year-month-day with optional zero padding.  If any of the country's date
    texts does not parse, the whole calendar is rejected: no rows.
    """
    rows = feed.where(F.col("countryCode") == F.lit(country)).select(
        F.col("countryCode"),
        F.expr("try_to_date(date, 'yyyy-M-d')").alias("holiday_date"),
    )
    bad = F.max(F.col("holiday_date").isNull().cast("int")).over(Window.partitionBy("countryCode"))
    good = rows.withColumn("_bad", bad).where(F.col("_bad") == 0)
    return (
        good.select("holiday_date")
        .distinct()
        .select("holiday_date", (F.weekday("holiday_date") < 5).alias("is_weekday"))
    )


def _weekdays_before(day: Column) -> Column:
    """Weekdays in [1970-01-05, day) (negative before it), day as days since 1970-01-01."""
    n = day - F.lit(EPOCH_MONDAY)
    wd = F.pmod(n, F.lit(7))
    return F.call_function("div", n - wd, F.lit(7)) * F.lit(5) + F.least(wd, F.lit(5))


def _weekday_index_to_day(w: Column) -> Column:
    """Inverse of ``_weekdays_before`` on weekdays: the day whose weekday index is ``w``."""
    r = F.pmod(w, F.lit(5))
    return idiv(w - r, 5) * F.lit(7) + r + F.lit(EPOCH_MONDAY)


class BusinessClock:
    """Business time between timestamps, over a holiday calendar and a daily window.

    Build it once per job; it holds the (small) weekday-holiday calendar as a
    DataFrame and the span bounds as literals.
    """

    def __init__(self, spark: SparkSession, holidays: DataFrame | None,
                 open_hour: int = 8, close_hour: int = 18):
        self.spark = spark
        self.open_us = int(open_hour) * HOUR_US
        self.window_us = max(int(close_hour) - int(open_hour), 0) * HOUR_US
        self.window_hours = self.window_us // HOUR_US
        days: list[int] = []
        if holidays is not None:
            # Distinct dates: at most one row per day of the calendar.
            days = sorted(r["d"] for r in holidays.where("is_weekday").select(
                F.unix_date("holiday_date").alias("d")).distinct().collect())
        self.holiday_days = days
        if days:
            self.first_day, self.last_day = days[0], days[-1]
            self.total = len(days)
            span = self.last_day + 2 - self.first_day
            self.broadcast = span <= BROADCAST_MAX_DAYS
            # One row per day of [first holiday, last holiday + 1]: those after each holiday, up to the next.
            edges = [*days, self.last_day + 1]
            stretches = [(d, nxt, n) for n, (d, nxt) in enumerate(zip(edges, edges[1:]))]
            rows = spark.createDataFrame(stretches, "holiday int, next int, before int").select(
                "holiday", "before", F.explode(F.expr("sequence(holiday, next - 1)")).alias("cal_day"))
            last = spark.range(self.last_day + 1, self.last_day + 2).select(
                F.col("id").cast("int").alias("cal_day"), F.lit(self.total).alias("hol_before"), F.lit(False).alias("is_hol"))
            self.calendar = rows.select("cal_day", (F.col("before") + (F.col("cal_day") > F.col("holiday")).cast("int")).alias("hol_before"),
                                        (F.col("cal_day") == F.col("holiday")).alias("is_hol")).unionByName(last)
        else:
            self.total = 0
            self.calendar = None

    @classmethod
    def from_feed(cls, spark: SparkSession, feed: DataFrame, country: str = "BR",
                  open_hour: int = 8, close_hour: int = 18) -> "BusinessClock":
        return cls(spark, holiday_dates(feed, country), open_hour, close_hour)

    # -- calendar lookups --------------------------------------------------

    def _cal(self) -> DataFrame:
        return F.broadcast(self.calendar) if self.broadcast else self.calendar

    def _clamp(self, day: Column) -> Column:
        return F.least(F.greatest(day, F.lit(self.first_day)), F.lit(self.last_day + 1))

    def with_day_flags(self, df: DataFrame, day_col: str, prefix: str) -> DataFrame:
        """Add ``<prefix>hb`` (weekday holidays before) and ``<prefix>hol`` (is holiday)."""
        if self.calendar is None:
            return df.withColumn(prefix + "hb", F.lit(0)).withColumn(prefix + "hol", F.lit(False))
        key = prefix + "key"
        cal = self._cal().select(
            F.col("cal_day").alias(key),
            F.col("hol_before").alias(prefix + "hb"),
            F.col("is_hol").alias(prefix + "calhol"),
        )
        out = (df.withColumn(key, self._clamp(F.col(day_col).cast("int")))
               .join(cal, on=key, how="left"))
        return (out.withColumn(prefix + "hol",
                               F.coalesce(F.col(prefix + "calhol") & (F.col(key) == F.col(day_col)),
                                          F.lit(False)))
                .drop(key, prefix + "calhol"))

    def _running(self, ts: Column, day: Column, hb: Column, hol: Column) -> Column:
        """B(ts) in microseconds, given its UTC date (days since 1970-01-01) and the holiday lookups of that date.

        ``day`` should be a column computed before: repeated as an expression, it makes the generated code too long for the JVM to compile.
        """
        tod = F.unix_micros(ts) - day * F.lit(DAY_US)
        wd = F.pmod(day - F.lit(EPOCH_MONDAY), F.lit(7))
        inside = F.least(F.greatest(tod - F.lit(self.open_us), F.lit(0)), F.lit(self.window_us))
        today = F.when((wd < 5) & ~hol, inside).otherwise(F.lit(0))
        return (_weekdays_before(day) - hb) * F.lit(self.window_us) + today

    # -- public operators --------------------------------------------------

    def with_business_micros(self, df: DataFrame, start: str, end: str, out: str) -> DataFrame:
        """Add ``out``: business microseconds between columns ``start`` and ``end``.

        0 when either is null or ``end <= start``.  No shuffle: the calendar is
        broadcast and joined twice.
        """
        tmp = "_bc_"
        df = (df.withColumn(tmp + "sd", idiv(F.unix_micros(F.col(start)), DAY_US))
                .withColumn(tmp + "ed", idiv(F.unix_micros(F.col(end)), DAY_US)))
        df = self.with_day_flags(df, tmp + "sd", tmp + "s")
        df = self.with_day_flags(df, tmp + "ed", tmp + "e")
        b_start = self._running(F.col(start), F.col(tmp + "sd"), F.col(tmp + "shb"), F.col(tmp + "shol"))
        b_end = self._running(F.col(end), F.col(tmp + "ed"), F.col(tmp + "ehb"), F.col(tmp + "ehol"))
        value = F.when(
            F.col(start).isNull() | F.col(end).isNull() | (F.col(end) <= F.col(start)), F.lit(0)
        ).otherwise(b_end - b_start)
        return df.withColumn(out, value.cast("long")).drop(
            tmp + "sd", tmp + "ed", tmp + "shb", tmp + "shol", tmp + "ehb", tmp + "ehol")

    def with_due_at(self, df: DataFrame, start: str, target_hours: str, out: str) -> DataFrame:
        """Add ``out``: earliest instant at which ``target_hours`` of business time
        have elapsed since ``start``.  Null when start or target is null, or the
        window is empty.  A start outside the window counts from the next window.
        """
        if self.window_us == 0:
            return df.withColumn(out, F.lit(None).cast("timestamp"))
        tmp = "_due_"
        W = self.window_us
        df = df.withColumn(tmp + "sd", idiv(F.unix_micros(F.col(start)), DAY_US))
        df = self.with_day_flags(df, tmp + "sd", tmp + "s")
        x = (self._running(F.col(start), F.col(tmp + "sd"), F.col(tmp + "shb"), F.col(tmp + "shol"))
             + F.col(target_hours).cast("long") * F.lit(HOUR_US))
        df = df.withColumn(tmp + "x", x)
        # business-day index q of the day on which the clock reaches x
        df = df.withColumn(tmp + "q", idiv(F.col(tmp + "x") - F.lit(1), W))
        q = F.col(tmp + "q")
        if self.calendar is None:
            day = _weekday_index_to_day(q)
            df = df.withColumn(tmp + "day", day)
        else:
            wb = _weekdays_before(F.col("cal_day")) - F.col("hol_before")
            q_lo = self._lit_weekdays_before(self.first_day)
            q_hi = self._lit_weekdays_before(self.last_day + 1) - self.total
            bdays = self._cal().where(
                (F.pmod(F.col("cal_day") - F.lit(EPOCH_MONDAY), F.lit(7)) < 5) & ~F.col("is_hol")
            ).select(wb.alias(tmp + "qk"), F.col("cal_day").alias(tmp + "calday"))
            df = df.withColumn(
                tmp + "qk", F.when((q >= q_lo) & (q <= q_hi), q)
            ).join(bdays, on=tmp + "qk", how="left")
            day = (F.when(q < q_lo, _weekday_index_to_day(q))
                   .when(q > q_hi, _weekday_index_to_day(q + F.lit(self.total)))
                   .otherwise(F.col(tmp + "calday")))
            df = df.withColumn(tmp + "day", day)
        due = (F.col(tmp + "day") * F.lit(DAY_US) + F.lit(self.open_us)
               + (F.col(tmp + "x") - q * F.lit(W)))
        value = F.when(F.col(start).isNotNull() & F.col(target_hours).isNotNull(),
                       F.timestamp_micros(due))
        drop = [c for c in df.columns if c.startswith(tmp)]
        return df.withColumn(out, value).drop(*drop)

    def business_day_index(self, day: int) -> int:
        """The clock's business-day index of ``day``: weekdays since 1970-01-05 minus weekday holidays before it."""
        return self._lit_weekdays_before(day) - bisect.bisect_left(self.holiday_days, day)

    @staticmethod
    def _lit_weekdays_before(day: int) -> int:
        n = day - EPOCH_MONDAY
        wd = n % 7
        return (n - wd) // 7 * 5 + min(wd, 5)


def business_day_frame(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per date of the closed range [first, last]: ``cal_day`` (days since epoch)."""
    epoch = dt.date(1970, 1, 1)
    lo, hi = (first - epoch).days, (last - epoch).days
    return spark.range(lo, hi + 1).select(F.col("id").cast("int").alias("cal_day"))


def is_business_day(spark: SparkSession, holidays: DataFrame,
                    first: dt.date = dt.date(2023, 1, 1), last: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Per date of [first, last]: weekday (0 = Monday), holiday flag, business-day flag."""
    days = business_day_frame(spark, first, last).withColumn("cal_date", F.date_from_unix_date("cal_day"))
    # one row per holiday date: Spark broadcasts it when its size is under the join threshold
    hol = holidays.select(F.col("holiday_date").alias("cal_date"), F.lit(True).alias("_h"))
    out = days.join(hol, on="cal_date", how="left")
    weekday = F.weekday("cal_date")
    is_hol = F.coalesce(F.col("_h"), F.lit(False))
    return out.select(
        "cal_date",
        weekday.cast("int").alias("weekday"),
        is_hol.alias("is_holiday"),
        ((weekday < 5) & ~is_hol).alias("is_business_day"),
    )


def business_calendar(spark: SparkSession, clock: BusinessClock,
                      first: dt.date = dt.date(2022, 1, 1), last: dt.date = dt.date(2027, 12, 31)) -> DataFrame:
    """Date dimension for the SLA clock: business-day flag and running business
    days and hours before each date, counted from the first date of the range."""
    days = business_day_frame(spark, first, last)
    days = clock.with_day_flags(days, "cal_day", "_c")
    wd = F.pmod(F.col("cal_day") - F.lit(EPOCH_MONDAY), F.lit(7))
    index = _weekdays_before(F.col("cal_day")) - F.col("_chb")
    first_day = (first - dt.date(1970, 1, 1)).days
    first_index = clock.business_day_index(first_day)
    out = days.withColumn("_idx", index).withColumn("_first_idx", F.lit(first_index))
    before = (F.col("_idx") - F.col("_first_idx")).cast("int")
    return out.select(
        F.date_from_unix_date("cal_day").alias("cal_date"),
        ((wd < 5) & ~F.col("_chol")).alias("is_business_day"),
        before.alias("business_days_before"),
        (before.cast("long") * F.lit(clock.window_hours)).alias("business_hours_before"),
    )


def holiday_calendar_gaps(silver: DataFrame, feed: DataFrame, country: str = "BR") -> DataFrame:
    """Per country and year that work periods cover: its holidays in the feed, and whether there are none.

    In a year without any, the clock counts holidays as business days.  ``country`` is listed even if the feed lacks
    it; a country with an unreadable date has no holidays, as for the clock.
    """
    spans = silver.where("created_at < resolved_at").select(
        F.explode(F.sequence(F.year("created_at"), F.year("resolved_at"))).alias("year"))
    years = spans.groupBy("year").agg(F.count(F.lit(1)).alias("silver_rows"))
    # Countries are few: the ISO codes of the feed.
    codes = {r[0] for r in feed.where("countryCode is not null").select("countryCode").distinct().collect()} | {country}
    parsed = feed.select(F.col("countryCode").alias("country"), F.expr("try_to_date(date, 'yyyy-M-d')").alias("d"))
    good = parsed.groupBy("country").agg(F.max(F.col("d").isNull()).alias("bad")).where("not bad").select("country")
    held = parsed.join(good, "country").groupBy("country", F.year("d").alias("year")).agg(F.count_distinct("d").alias("n"))
    covered = years.select("year", "silver_rows", F.explode(F.lit(sorted(codes))).alias("country"))
    return covered.join(held, ["country", "year"], "left").select(
        "country", "year", F.coalesce("n", F.lit(0)).cast("long").alias("holidays"), F.col("n").isNull().alias("is_gap"), "silver_rows")
