import contextlib
import datetime as dt
import io
import re

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from slaclock.functions.timeparse import parse_utc_timestamp
from slaclock.operators.calendar import BusinessClock
from slaclock.operators.sla import build_silver
from slaclock.streaming.jobs import _contribution_entries
from tests.helpers import day_walk_business_micros, day_walk_business_seconds

# A 2026 holiday calendar: national, optional and state holidays, two on Sundays.
HOLIDAYS_2026 = ["2026-01-01", "2026-02-16", "2026-02-17", "2026-04-03", "2026-04-05", "2026-04-21",
                 "2026-05-01", "2026-06-04", "2026-07-09", "2026-09-07", "2026-10-12", "2026-11-02",
                 "2026-11-15", "2026-11-20", "2026-12-25"]

T = dt.datetime
# (start, end, hours with the calendar, hours without holidays)
CASES = [
    (T(2026, 1, 5, 9), T(2026, 1, 5, 11, 30), 2.5, 2.5),
    (T(2026, 1, 5, 6), T(2026, 1, 5, 20), 10.0, 10.0),
    (T(2026, 1, 5, 19), T(2026, 1, 6, 7), 0.0, 0.0),
    (T(2026, 1, 5, 17), T(2026, 1, 6, 9), 2.0, 2.0),
    (T(2026, 1, 9, 16), T(2026, 1, 12, 10), 4.0, 4.0),
    (T(2026, 1, 10, 9), T(2026, 1, 11, 17), 0.0, 0.0),
    (T(2026, 2, 13, 17), T(2026, 2, 18, 9), 2.0, 22.0),
    (T(2026, 7, 8, 17), T(2026, 7, 10, 9), 2.0, 12.0),
    (T(2026, 4, 2, 17), T(2026, 4, 6, 9), 2.0, 12.0),
    (T(2026, 1, 5, 8), T(2026, 1, 7, 12), 24.0, 24.0),
    (T(2026, 1, 5, 8), T(2026, 1, 7, 12, 0, 17), 24.0, 24.0),
    (T(2026, 1, 5, 8), T(2026, 1, 7, 12, 0, 19), 24.01, 24.01),
    (T(2026, 1, 6, 10), T(2026, 1, 5, 10), 0.0, 0.0),
    (T(2026, 1, 5, 10), T(2026, 1, 5, 10), 0.0, 0.0),
    (None, T(2026, 1, 5, 10), 0.0, 0.0),
    (T(2026, 1, 5, 9), T(2026, 1, 6, 0), 9.0, 9.0),
    (T(2026, 4, 21, 9), T(2026, 4, 21, 17), 0.0, 8.0),
    (T(2026, 1, 1, 0), T(2027, 1, 1, 0), 2480.0, 2610.0),
    (T(2026, 12, 31, 17), T(2027, 1, 4, 9), 12.0, 12.0),
    (T(1969, 12, 26, 17), T(1970, 1, 5, 9), 52.0, 52.0),
]


def _holiday_frame(spark, dates):
    rows = [(dt.date.fromisoformat(d),) for d in dates]
    df = spark.createDataFrame(rows, "holiday_date date")
    return df.withColumn("is_weekday", F.weekday("holiday_date") < 5)


def _hours(spark, clock, pairs):
    df = spark.createDataFrame([(i, s, e) for i, (s, e) in enumerate(pairs)],
                               "i int, s timestamp_ntz, e timestamp_ntz")
    df = df.select("i", F.col("s").cast("timestamp").alias("s"), F.col("e").cast("timestamp").alias("e"))
    out = clock.with_business_micros(df, "s", "e", "us").orderBy("i").collect()
    return [r["us"] for r in out]


@pytest.fixture(scope="module")
def clocks(spark):
    return (BusinessClock(spark, _holiday_frame(spark, HOLIDAYS_2026)), BusinessClock(spark, None))


def test_hand_traced_cases(spark, clocks):
    with_h, without = clocks
    pairs = [(s, e) for s, e, _, _ in CASES]
    got_h = _hours(spark, with_h, pairs)
    got_n = _hours(spark, without, pairs)
    for (s, e, want_h, want_n), us_h, us_n in zip(CASES, got_h, got_n):
        assert round(us_h / 3.6e9, 2) == want_h, (s, e)
        assert round(us_n / 3.6e9, 2) == want_n, (s, e)


moments = st.datetimes(min_value=T(2025, 12, 1), max_value=T(2027, 2, 1)).map(lambda d: d.replace(microsecond=0))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(moments, moments), min_size=20, max_size=60))
def test_matches_day_walk(spark, clocks, pairs):
    with_h, without = clocks
    hol = {dt.date.fromisoformat(d) for d in HOLIDAYS_2026}
    got_h = _hours(spark, with_h, pairs)
    got_n = _hours(spark, without, pairs)
    for (s, e), a, b in zip(pairs, got_h, got_n):
        assert a == day_walk_business_seconds(s, e, hol) * 1_000_000
        assert b == day_walk_business_seconds(s, e, set()) * 1_000_000


def test_laws_additive_monotone_holiday(spark, clocks):
    with_h, without = clocks
    s, m, e = T(2026, 3, 30, 11, 15), T(2026, 4, 4, 3, 0), T(2026, 4, 24, 16, 45)
    a, b, c, d = _hours(spark, with_h, [(s, m), (m, e), (s, e), (s, e + dt.timedelta(hours=30))])
    assert a + b == c
    assert d >= c
    (n,) = _hours(spark, without, [(s, e)])
    assert c <= n <= (e - s).total_seconds() * 1_000_000


def test_due_at_inverts_clock(spark, clocks):
    with_h, without = clocks
    rows = [(T(2026, 1, 9, 16), 24), (T(2026, 2, 13, 17), 24), (T(2026, 1, 10, 9), 72),
            (T(2026, 12, 30, 12), 120), (T(2026, 1, 5, 20), 24), (T(1969, 12, 26, 17), 72)]
    df = spark.createDataFrame(rows, "s timestamp_ntz, t int").select(F.col("s").cast("timestamp").alias("s"), "t")
    for clock in (with_h, without):
        got = clock.with_due_at(df, "s", "t", "due").collect()
        hol = {dt.date.fromisoformat(d) for d in HOLIDAYS_2026} if clock is with_h else set()
        for r in got:
            due = r["due"].replace(tzinfo=None) if r["due"].tzinfo else r["due"]
            s = r["s"].replace(tzinfo=None) if r["s"].tzinfo else r["s"]
            assert day_walk_business_seconds(s, due, hol) == r["t"] * 3600
            # one second earlier the target is not yet reached
            assert day_walk_business_seconds(s, due - dt.timedelta(seconds=1), hol) < r["t"] * 3600


def test_due_at_of_every_silver_row(spark, sf01):
    from slaclock import jobs
    feed = spark.read.parquet(f"{sf01}/holiday_feed.parquet")
    hol = {r.holiday_date for r in jobs.holiday_dates(spark, sf01).collect()}
    assert feed.count() > 0 and hol
    rows = jobs.sla_due_at(spark, sf01).collect()
    assert rows
    for r in rows:
        start = r.created_at.replace(tzinfo=None) if r.created_at.tzinfo else r.created_at
        due = r.due_at.replace(tzinfo=None) if r.due_at.tzinfo else r.due_at
        target = r.sla_expected_hours * 3_600_000_000
        assert day_walk_business_micros(start, due, hol) == target
        assert day_walk_business_micros(start, due - dt.timedelta(microseconds=1), hol) < target
        resolved = r.resolved_at.replace(tzinfo=None) if r.resolved_at.tzinfo else r.resolved_at
        assert r.resolved_by_due == (resolved <= due)


def test_code_generated_for_scoring_is_short_enough_to_be_compiled(spark):
    """The JVM interprets methods of more than 8,000 bytes, which takes many times as long for every row."""
    holidays = spark.createDataFrame([(dt.date(2026, 1, 1), True), (dt.date(2026, 4, 21), True)], "holiday_date date, is_weekday boolean")
    clock = BusinessClock(spark, holidays)
    records = spark.createDataFrame([], """id string, issue_type string, status string, priority string, assignee array<struct<id:string,name:string,email:string>>,
        timestamps array<struct<created_at:string,resolved_at:string>>, exported_at timestamp, source_file string, record_no int, gold_rows long""")
    records = records.union(records.sample(0.5)).repartition(2)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    spark.conf.set("spark.sql.optimizer.excludedRules", "org.apache.spark.sql.catalyst.optimizer.PropagateEmptyRelation")
    try:
        for rows in (build_silver(records, clock), _contribution_entries(records, clock, "priority")):
            with contextlib.redirect_stdout(io.StringIO()) as told:
                rows.explain("codegen")
            sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", told.getvalue())]
            assert 2_000 < max(sizes) <= 8_000
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.optimizer.excludedRules")


def test_timestamps_in_every_accepted_form(spark):
    want = {"2026-01-05": "2026-01-05 00:00:00", "2026-01-05+03:00": "2026-01-04 21:00:00", "2026-01-05T10:00": "2026-01-05 10:00:00",
            "2026-01-05 10:00Z": "2026-01-05 10:00:00", "2026-01-05T10:00-03:00": "2026-01-05 13:00:00", "2026-01-05 10:00:30.123456789": "2026-01-05 10:00:30.123456",
            "2026-01-05T10:00:30.5-03:30": "2026-01-05 13:30:30.5", "2026-02-30": None, "2026-01-05T25:00": None, "2026-01-05T10": None, "2026-1-5": None,
            "2026-01-05T10:00:30Z ": None, "2026-01-05T10:00:30+19:00": None, "now": None, "": None}
    rows = spark.createDataFrame(list(want), "string").select("value", parse_utc_timestamp(F.col("value")).cast("string").alias("got")).collect()
    assert {r.value: r.got for r in rows} == want
