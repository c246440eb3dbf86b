"""Restated months, issue history, the local clock and the batch from export files."""

import csv
import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from slaclock import jobs
from slaclock.operators import restatement, sla
from slaclock.operators.calendar import BusinessClock
from slaclock.operators.versions import merge_issue_versions
from slaclock.schemas import ISSUE_RECORD
from tests.helpers import norm


def record(id, exported, landed, status="Done", priority="High", periods=(("2025-01-06T09:00:00Z", "2025-01-07T09:00:00Z"),), file="f", no=0):
    return (id, "Bug", status, priority, [("a", "A", None)], list(periods), None, file, no,
            dt.datetime(*exported, tzinfo=dt.timezone.utc), dt.datetime(*landed, tzinfo=dt.timezone.utc))


def test_month_end_figures_equal_a_build_from_what_had_landed(spark, data_root):
    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_root, folder)
        records, clock = jobs._records(spark, path), jobs._clock(spark, path)
        got = {r.resolved_month: r for r in jobs.monthly_sla_restatement(spark, path).collect()}
        assert sum(r.rows_now for r in got.values()) == jobs.gold_frame(spark, path).count()
        for month in sorted(got)[:: max(len(got) // 3, 1)]:
            first = dt.date.fromisoformat(f"{month}-01")
            end = (first + dt.timedelta(days=31)).replace(day=1)
            landed = records.where(F.col("ingested_at") < F.lit(end.isoformat()).cast("timestamp"))
            gold = sla.build_gold(sla.build_silver(jobs.current_for_silver(landed), clock))
            rows = gold.where(F.date_format("resolved_at", "yyyy-MM") == month).select("sla_met").collect()
            assert (got[month].rows_then, got[month].met_then) == (len(rows), sum(r.sla_met for r in rows))


def test_late_version_restates_a_month(spark):
    late = [("2025-01-06T09:00:00Z", "2025-01-20T09:00:00Z")]
    rows = [record("x", (2025, 1, 8), (2025, 1, 9)), record("x", (2025, 1, 9), (2025, 2, 3), periods=late, no=1),
            record("x", (2025, 1, 9), (2025, 2, 3), periods=late, no=1), record(None, (2025, 1, 8), (2025, 2, 1), no=2)]
    got = restatement.monthly_sla_restatement(spark.createDataFrame(rows, ISSUE_RECORD), BusinessClock(spark, None)).collect()
    assert [tuple(r) for r in got] == [("2025-01", 1, 1, 100.0, 2, 1, 50.0)]


def test_history_gives_the_state_at_any_time(spark, data_root):
    back = [record("x", (2025, 1, d), (2025, 1, 9), status=s, no=d) for d, s in enumerate(["A", "A", "B", None, None, "A"], 1)]
    rows = restatement.issue_history(spark.createDataFrame(back, ISSUE_RECORD)).orderBy("valid_from").collect()
    assert [(r.valid_from.day, r.valid_to and r.valid_to.day, r.status) for r in rows] == [(1, 3, "A"), (3, 4, "B"), (4, 6, None), (6, None, "A")]
    records = jobs._records(spark, os.path.join(data_root, "odd"))
    history = restatement.issue_history(records)
    t = records.agg(F.percentile_approx(F.unix_micros("exported_at"), 0.5)).first()[0]
    at = F.timestamp_micros(F.lit(t))
    state = ["id", "issue_type", "status", "priority", "assignee"]
    held = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(state)
    merged = merge_issue_versions(records.where(F.col("exported_at") <= at)).where("id is not null").select(state)
    assert norm(held.collect()) == norm(merged.collect())


def test_local_clock(spark, sf001):
    gold = jobs.gold_frame(spark, sf001)
    same = restatement.sla_clock_what_if(gold, jobs._clock(spark, sf001), "UTC").collect()
    assert same and all(r.newly_missed == r.newly_met == 0 for r in same)
    # 18:00-21:00 UTC on a Monday is 15:00-18:00 in Sao Paulo: outside the window there, inside it here.
    periods = [("2025-01-06T18:00:00Z", "2025-01-09T11:00:00Z")]
    rows = spark.createDataFrame([record("x", (2025, 1, 9), (2025, 1, 9), periods=periods)], ISSUE_RECORD)
    clock = BusinessClock(spark, None)
    got = restatement.sla_clock_what_if(sla.build_gold(sla.build_silver(rows, clock)), clock).first()
    assert tuple(got) == ("High", 1, 1, 1, 0, 0)
    for r in jobs.sla_clock_what_if(spark, sf001).collect():
        assert r.met_alternative == r.met_current - r.newly_missed + r.newly_met


def test_batch_from_exports_replaces_its_outputs(spark, sf001, data_root, scratch):
    first = jobs.run_sla_from_exports(spark, os.path.join(data_root, "odd"), scratch).count()
    gold = jobs.run_sla_from_exports(spark, sf001, scratch)
    assert first and gold.count() == spark.read.parquet(f"{scratch}/gold/gold_issues_full.parquet").count()
    records = jobs.ingest_issue_exports(spark, sf001)
    assert gold.where("id is not null").join(records, "id", "left_anti").count() == 0
    for name in ("avg_sla_by_analyst", "avg_sla_by_issue_type"):
        (part,) = glob.glob(f"{scratch}/gold/{name}.csv/*.csv")
        with open(part, encoding="utf-8", newline="") as file:
            assert sum(int(r["issues_quantity"]) for r in csv.DictReader(file)) == gold.where("id is not null").count()
