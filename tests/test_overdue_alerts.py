"""Overdue alerts of a stream that stops and starts again, against a replay of all moments."""

import os

import pytest

from slaclock.operators.calendar import BusinessClock
from slaclock.streaming import jobs as streams
from slaclock.streaming.overdue import open_periods


def replay(rows):
    """Alerts by walking through the landing times of each issue."""
    end = max(r.landed for r in rows)
    by_issue = {}
    for r in rows:
        by_issue.setdefault(r.id, []).append(r)
    alerts = set()
    for issue, own in by_issue.items():
        told = set()
        moments = sorted({r.landed for r in own})
        for moment, following in zip(moments, moments[1:] + [None]):
            latest = max((r.exported, r.file, r.number) for r in own if r.landed <= moment)
            for r in sorted({r for r in own if r.open and (r.exported, r.file, r.number) == latest}, key=lambda r: r.due):
                at = max(r.due, moment)
                if (at < following if following else at <= end) and r.created not in told:
                    told.add(r.created)
                    alerts.add((issue, r.created, r.priority, r.hours, r.due, at))
    return alerts


@pytest.fixture(scope="module")
def landed(spark, sf001):
    records = spark.read.parquet(os.path.join(sf001, "issue_records.parquet"))
    clock = BusinessClock.from_feed(spark, spark.read.parquet(os.path.join(sf001, "holiday_feed.parquet")), "BR")
    return records, clock, replay(open_periods(records, clock).drop("ingested_at").collect())


def micros(table):
    rows = table.selectExpr("id", "unix_micros(created_at)", "priority", "sla_expected_hours", "unix_micros(due_at)", "unix_micros(alerted_at)").collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


def test_one_batch(spark, sf001, landed, scratch):
    _, clock, want = landed
    assert len(want) > 20
    assert micros(streams.stream_overdue_alerts(spark, os.path.join(sf001, "issue_records[.]parquet"), clock, scratch)) == want


def test_each_alert_comes_once_across_restarts(spark, landed, scratch):
    records, clock, want = landed
    moments = sorted(r[0] for r in records.select("ingested_at").distinct().collect())
    cuts = [None, *(moments[len(moments) * i // 4] for i in (1, 2, 3)), None]
    inbox = f"{scratch}/inbox"
    for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
        part = records.where(records.ingested_at >= low) if low else records
        part = part.where(part.ingested_at < high) if high else part
        part.coalesce(1).write.mode("append").parquet(inbox)
        if i in (1, 3):
            got = streams.stream_overdue_alerts(spark, inbox, clock, f"{scratch}/out", max_files=1)
    assert micros(got) == want
    again = streams.stream_overdue_alerts(spark, inbox, clock, f"{scratch}/out")
    assert micros(again) == want


def test_files_that_reach_the_stream_late_still_count(spark, landed, scratch):
    """Issues of their own, landed before the last batch but taken in after it."""
    records, clock, want = landed
    late = records.id.endswith("7")
    records.where(~late).coalesce(1).write.parquet(f"{scratch}/inbox")
    streams.stream_overdue_alerts(spark, f"{scratch}/inbox", clock, f"{scratch}/out")
    records.where(late).coalesce(1).write.mode("append").parquet(f"{scratch}/inbox")
    assert micros(streams.stream_overdue_alerts(spark, f"{scratch}/inbox", clock, f"{scratch}/out")) == want
