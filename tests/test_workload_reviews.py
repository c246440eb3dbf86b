"""Peak load, reopening gaps, reporters and calendar gaps on rows made up for the test; publishing to a named place."""

import datetime as dt

from slaclock import jobs
from slaclock.operators.backlog import analyst_peak_load, reopening_gaps
from slaclock.operators.calendar import BusinessClock, holiday_calendar_gaps
from slaclock.operators.reports import sla_breach_by_reporter

ISSUE = ("id string, assignee array<struct<id:string>>, timestamps array<struct<created_at:string,resolved_at:string>>, "
         "source_file string, record_no int")


def at(text):
    return dt.datetime.fromisoformat(text)


def test_peak_load(spark):
    rows = [("a", [("u",), ("u",), None, (None,)], [("2025-01-01T10:00:00Z", "2025-01-03T10:00:00Z"), ("2025-01-02T09:00:00Z", None)], "f", 0),
            (None, [("u",), ("v",)], [("2025-01-03T10:00:00Z", "2025-01-04T10:00:00Z"), ("2025-01-05T10:00:00Z", "junk"), ("junk", None),
                                      ("2025-01-05T10:00:00Z", "2025-01-05T10:00:00Z")], "f", 1), ("c", [], [("2025-01-01T10:00:00Z", None)], "f", 2)]
    got = {r.assignee_id: (r.periods, r.peak_open, r.peak_at.isoformat()) for r in analyst_peak_load(spark.createDataFrame(rows, ISSUE)).collect()}
    assert {k: v[:2] for k, v in got.items()} == {"u": (3, 2), "v": (1, 1)}
    assert got["u"][2].startswith("2025-01-02") and got["v"][2].startswith("2025-01-03")


def test_reopening_gaps(spark):
    times = [("2025-01-06T08:00:00Z", "2025-01-06T17:00:00Z"), ("2025-01-07T09:30:00Z", None), ("2025-01-08T09:00:00Z", "2025-01-09T09:00:00Z"),
             ("2025-01-08T09:00:00Z", None)]
    rows = [("a", None, times, "f", 0), (None, None, times[:1], "f", 1), ("c", None, None, "f", 2)]
    got = reopening_gaps(spark.createDataFrame(rows, ISSUE), BusinessClock(spark, None)).collect()
    assert sorted((r.gap_no, r.gap_hours) for r in got) == [(0, 2.5), (1, None), (2, 0.0)]


def test_reporters(spark):
    gold = spark.createDataFrame([("r", True, 1.0), ("r", False, 2.0), (None, False, 4.0)], "reporter_id string, sla_met boolean, resolution_hours double")
    got = {r.reporter_id: r[1:] for r in sla_breach_by_reporter(gold).collect()}
    assert got == {"r": (2, 1, 1, 50.0, 1.5), None: (1, 0, 1, 0.0, 4.0)}


def test_calendar_gaps(spark):
    silver = spark.createDataFrame([(at("2024-12-30"), at("2026-01-02")), (at("2025-03-01"), at("2025-03-01")), (None, at("2025-03-01"))],
                                   "created_at timestamp, resolved_at timestamp")
    feed = spark.createDataFrame([("2025-1-1", "PT"), ("2025-01-01", "PT"), ("2025-02-30", "ES"), ("2025-01-06", "ES")], "date string, countryCode string")
    got = {(r.country, r.year): (r.holidays, r.is_gap, r.silver_rows) for r in holiday_calendar_gaps(silver, feed).collect()}
    assert got == {(c, y): (1, False, 1) if (c, y) == ("PT", 2025) else (0, True, 1) for c in ("BR", "ES", "PT") for y in (2024, 2025, 2026)}


def test_a_second_run_replaces_its_output(spark, sf001, scratch):
    first = jobs.build_gold_issues(spark, sf001, f"{scratch}/gold").count()
    assert jobs.build_gold_issues(spark, sf001, f"{scratch}/gold").count() == first == spark.read.parquet(f"{scratch}/gold").count()
    merged = [sorted(map(repr, jobs.merge_issue_versions(spark, sf001, f"{scratch}/current").collect())) for _ in range(2)]
    assert merged[0] == merged[1]
    order = [(r.assignee_id is None, r.assignee_id or "", r.resolved_at) for r in spark.read.parquet(f"{scratch}/gold").collect()]
    assert order == sorted(order)


def test_live_report_drops_a_group_that_falls_to_zero(spark, scratch):
    from slaclock.schemas import ISSUE_RECORD
    from slaclock.streaming import jobs as streams
    clock = BusinessClock(spark, None)
    for number, status in enumerate(("Done", "Open")):
        when = at(f"2025-02-0{number + 1}T00:00:00")
        row = dict.fromkeys(ISSUE_RECORD.fieldNames()) | {
            "id": "A-1", "issue_type": "Bug", "status": status, "priority": "High", "source_file": f"f{number}", "record_no": 0, "exported_at": when,
            "ingested_at": when, "timestamps": [("2025-01-06T08:00:00Z", "2025-01-06T17:00:00Z")]}
        spark.createDataFrame([row], ISSUE_RECORD).write.mode("append").parquet(f"{scratch}/landing")
        got = streams.stream_compliance_by_priority(spark, f"{scratch}/landing", clock, f"{scratch}/live").collect()
        assert [r.total_issues for r in got] == ([1] if status == "Done" else [])


def test_a_stop_between_two_writes_loses_nothing(spark, scratch, monkeypatch):
    from slaclock.schemas import ISSUE_RECORD
    from slaclock.streaming import jobs as streams
    when = at("2025-02-01T00:00:00")
    rows = [dict.fromkeys(ISSUE_RECORD.fieldNames()) | {
        "id": f"A-{i}", "status": "Done", "source_file": "f", "record_no": i, "exported_at": when, "ingested_at": when,
        "timestamps": [("2025-01-06T08:00:00Z", "2025-01-06T17:00:00Z")]} for i in range(2)]
    spark.createDataFrame(rows, ISSUE_RECORD).write.parquet(f"{scratch}/landing")
    clock, out = BusinessClock(spark, None), f"{scratch}/silver"
    place, calls = streams._batch_path, []

    def stop_at_the_second_write(root, batch_id):
        calls.append(root)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return place(root, batch_id)

    monkeypatch.setattr(streams, "_batch_path", stop_at_the_second_write)
    try:
        streams.stream_silver_issues(spark, f"{scratch}/landing", clock, out)
    except Exception:
        assert len(calls) == 2
    monkeypatch.setattr(streams, "_batch_path", place)
    assert streams.compact_silver(spark, out) is None
    assert streams.stream_silver_issues(spark, f"{scratch}/landing", clock, out).count() == 2
