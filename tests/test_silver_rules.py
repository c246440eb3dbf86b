"""Silver/Gold rules on small made-up issue records, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slaclock.operators import reports as rep
from slaclock.operators import sla, versions
from slaclock.operators.calendar import BusinessClock
from slaclock.schemas import ISSUE_RECORD

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def rec(i, **kw):
    base = dict(id=f"ISS-{i}", issue_type="Bug", status="Done", priority="High",
                assignee=[("u1", "Ana", "u1@x")], timestamps=[("2026-01-09T16:00:00Z", "2026-01-12T10:00:00Z")],
                fields=None, source_file="f1", record_no=i, exported_at=T0, ingested_at=T0)
    base.update(kw)
    return tuple(base[f.name] for f in ISSUE_RECORD.fields)


@pytest.fixture(scope="module")
def clock(spark):
    return BusinessClock(spark, None)


def silver_of(spark, clock, rows):
    return sla.build_silver(versions.merge_issue_versions(spark.createDataFrame(rows, ISSUE_RECORD)), clock)


def test_basic_record(spark, clock):
    (r,) = silver_of(spark, clock, [rec(1)]).collect()
    assert (r.resolution_hours, r.resolution_days, r.sla_expected_hours, r.sla_met) == (4.0, 0.5, 24, True)


def test_assignee_shapes_and_cross_product(spark, clock):
    rows = [rec(1, assignee=None), rec(2, assignee=[]), rec(3, assignee=[None, ("u9", None, None)]),
            rec(4, assignee=[("a", "A", None), ("b", "B", None)],
                timestamps=[("2026-01-05T09:00:00Z", "2026-01-05T10:00:00Z"),
                            ("2026-01-06T09:00:00Z", "2026-01-06T11:00:00Z")])]
    got = silver_of(spark, clock, rows)
    counts = {r.id: r.n for r in got.groupBy("id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {"ISS-1": 1, "ISS-2": 1, "ISS-3": 2, "ISS-4": 4}
    assert {r.assignee_id for r in got.where("id = 'ISS-3'").collect()} == {None, "u9"}


def test_timestamps_rules(spark, clock):
    rows = [rec(1, timestamps=[]), rec(2, timestamps=None), rec(3, timestamps=[("2026-01-05T09:00:00Z", None)]),
            rec(4, timestamps=[("2026-01-05T09:00:00Z", "2026-02-30T25:61:00Z")]),
            rec(5, timestamps=[("not-a-date", "2026-01-05T10:00:00Z")]),
            rec(6, timestamps=[("2026-01-05T10:00:00-03:00", "2026-01-05 17:00:00.5")])]
    got = {r.id: r for r in silver_of(spark, clock, rows).collect()}
    assert set(got) == {"ISS-5", "ISS-6"}
    assert got["ISS-5"].created_at is None and got["ISS-5"].resolution_hours == 0.0 and got["ISS-5"].sla_met
    assert got["ISS-6"].created_at.hour == 13 and got["ISS-6"].resolution_hours == 4.0


def test_priority_and_status(spark, clock):
    rows = [rec(1, priority="high"), rec(2, priority="Critical"), rec(3, priority=None),
            rec(4, status="Open"), rec(5, status=None), rec(6, status="open")]
    silver = silver_of(spark, clock, rows)
    by_id = {r.id: r for r in silver.collect()}
    assert all(by_id[f"ISS-{i}"].sla_expected_hours is None and not by_id[f"ISS-{i}"].sla_met for i in (1, 2, 3))
    gold_ids = {r.id for r in sla.build_gold(silver).collect()}
    assert "ISS-4" not in gold_ids and "ISS-5" not in gold_ids and "ISS-6" in gold_ids


def test_latest_version_wins_and_repeats_count_once(spark, clock):
    later = T0 + dt.timedelta(days=1)
    rows = [rec(1, status="Open"), rec(1, status="Open"),
            rec(2, id="ISS-1", status="Done", exported_at=later, source_file="f2"),
            rec(3, id=None), rec(3, id=None)]
    current = versions.merge_issue_versions(spark.createDataFrame(rows, ISSUE_RECORD))
    got = sorted(((r.id or ""), r.status) for r in current.collect())
    assert got == [("", "Done"), ("ISS-1", "Done")]


def test_reports_name_split_and_ranking(spark, clock):
    rows = [rec(1, assignee=[("u1", "Ana", None)]), rec(2, assignee=[("u1", "ANA", None)]),
            rec(3, id=None, assignee=[(None, None, None)])]
    gold = sla.build_gold(silver_of(spark, clock, rows))
    analysts = {(r.assignee_id, r.assignee_name): r.issues_quantity
                for r in rep.rank_report(rep.avg_sla_by_analyst(gold), ["assignee_id", "assignee_name"]).collect()}
    assert analysts == {("u1", "Ana"): 1, ("u1", "ANA"): 1, ("Unassigned", "Unassigned"): 0}
    perf = {r.assignee_id: r.issues_count for r in rep.assignee_performance(gold).collect()}
    assert perf == {"u1": 2, None: 0}


def test_rank_uses_unrounded_mean(spark):
    # two made-up groups whose means round to the same value
    df = spark.createDataFrame([("a", "x", 10.0), ("a", "x", 10.01), ("b", "y", 10.0), ("b", "y", 10.0),
                                ("b", "y", 10.0)], "issue_type string, id string, resolution_hours double")
    out = rep.rank_report(rep.avg_sla_by_issue_type(df), ["issue_type"]).collect()
    assert [r.issue_type for r in out] == ["a", "b"]
    assert [r.avg_sla_hours for r in out] == [10.0, 10.0]
