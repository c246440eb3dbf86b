"""Streams over records landed as several files, stopped midway and restarted,
must end with exactly the batch results."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from slaclock.operators import calendar as cal
from slaclock.operators import reports as rep
from slaclock.operators import sla, versions
from slaclock.streaming import jobs as streams
from slaclock.streaming.versions import _replaced, replaced_contributions
from tests.helpers import norm


def _land(spark, df, folder, order_col, parts):
    """Write ``df`` as ``parts`` Parquet files in ``order_col`` order, returning their paths."""
    ranked = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql.window", fromlist=["Window"]).Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i:03d}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def landed(spark, sf001, tmp_path_factory):
    root = tmp_path_factory.mktemp("landing")
    records = spark.read.parquet(os.path.join(sf001, "issue_records.parquet"))
    staged = str(root / "staged")
    _land(spark, records, staged, "ingested_at", 6)
    return records, staged, str(root)


def _move(staged, inbox, names):
    os.makedirs(inbox, exist_ok=True)
    for n in names:
        src = os.path.join(staged, n)
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(inbox, f"{n}-{f}"))


def _run_in_two_steps(landed, run, name):
    records, staged, root = landed
    inbox = os.path.join(root, f"inbox-{name}")
    out = os.path.join(root, f"out-{name}")
    parts = sorted(os.listdir(staged))
    _move(staged, inbox, parts[:3])
    run(inbox, out)          # first run stops after the files present so far
    _move(staged, inbox, parts[3:])
    return run(inbox, out)   # restart from the checkpoint with the rest


@pytest.fixture(scope="module")
def clock(spark, sf001):
    feed = spark.read.parquet(os.path.join(sf001, "holiday_feed.parquet"))
    return cal.BusinessClock.from_feed(spark, feed, "BR")


def test_latest_issue_state(spark, landed):
    got = _run_in_two_steps(landed, lambda i, o: streams.stream_latest_issue_state(spark, i, o, 2), "latest")
    want = versions.merge_issue_versions(landed[0])
    assert norm(got.select("source_file", "record_no").collect()) == \
        norm(want.select("source_file", "record_no").collect())


def test_silver(spark, landed, clock):
    got = _run_in_two_steps(landed, lambda i, o: streams.stream_silver_issues(spark, i, clock, o, 2), "silver")
    want = sla.build_silver(versions.merge_issue_versions(landed[0]), clock)
    assert norm(got.collect()) == norm(want.collect())


def test_compliance_by_priority(spark, landed, clock):
    got = _run_in_two_steps(
        landed, lambda i, o: streams.stream_compliance_by_priority(spark, i, clock, o, 2), "compliance")
    gold = sla.build_gold(sla.build_silver(versions.merge_issue_versions(landed[0]), clock))
    assert norm(got.collect()) == norm(rep.gold_compliance_by_priority(gold).collect())


def test_avg_sla_by_issue_type(spark, landed, clock):
    got = _run_in_two_steps(
        landed, lambda i, o: streams.stream_avg_sla_by_issue_type(spark, i, clock, o, 2), "bytype")
    gold = sla.build_gold(sla.build_silver(versions.merge_issue_versions(landed[0]), clock))
    want = rep.rank_report(rep.avg_sla_by_issue_type(gold), ["issue_type"])
    assert norm(got.collect()) == norm(want.collect())


def test_breach_alerts_once(spark, landed, clock):
    got = _run_in_two_steps(landed, lambda i, o: streams.stream_breach_alerts(spark, i, clock, o, 2), "alerts")
    every_version = sla.build_silver(landed[0], clock)
    want = (every_version.where(F.col("id").isNotNull() & F.col("sla_expected_hours").isNotNull() & ~F.col("sla_met"))
            .select(*streams.ALERT_KEY).distinct())
    keys = got.select(*streams.ALERT_KEY)
    assert keys.count() == keys.distinct().count()
    assert norm(keys.collect()) == norm(want.collect())


def test_compaction_keeps_the_current_table(spark, landed):
    records, staged, root = landed
    inbox, out = os.path.join(root, "inbox-compact"), os.path.join(root, "out-compact")
    parts = sorted(os.listdir(staged))
    _move(staged, inbox, parts[:4])
    streams.stream_latest_issue_state(spark, inbox, out, 2)
    streams.compact_current_issues(spark, out)
    _move(staged, inbox, parts[4:])
    got = streams.stream_latest_issue_state(spark, inbox, out, 2)
    want = versions.merge_issue_versions(records)
    assert norm(got.select("source_file", "record_no").collect()) == \
        norm(want.select("source_file", "record_no").collect())
    streams.compact_current_issues(spark, out)
    again = streams.current_issue_table(spark, out)
    assert norm(again.select("source_file", "record_no").collect()) == \
        norm(want.select("source_file", "record_no").collect())


def test_silver_compaction(spark, landed, clock):
    records, staged, root = landed
    inbox, out = os.path.join(root, "inbox-silver-compact"), os.path.join(root, "out-silver-compact")
    parts = sorted(os.listdir(staged))
    _move(staged, inbox, parts[:3])
    streams.stream_silver_issues(spark, inbox, clock, out, 2)
    streams.compact_silver(spark, out)
    _move(staged, inbox, parts[3:])
    got = streams.stream_silver_issues(spark, inbox, clock, out, 2)
    want = sla.build_silver(versions.merge_issue_versions(records), clock)
    assert norm(got.collect()) == norm(want.collect())
    streams.compact_silver(spark, out)
    assert norm(streams.silver_table(spark, out).collect()) == norm(want.collect())


def test_state_holds_one_contribution_however_many_versions_came():
    """Made-up versions of one issue; batches come in any order, and only newer versions change the totals."""
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    state, total = State(), {}
    for version in [3, 1, 5, 5, 4, *range(6, 60)]:
        row = {"exported": version, "file": "f", "number": 0, "pos": 0, "grp": "ab"[version % 2], "rows": 1, "ids": 1, "met": 0, "failed": 1, "sum_h": version}
        for changes in _replaced(("id A-1",), iter([pd.DataFrame([row, row])]), state):
            for change in changes.itertuples(index=False):
                total[change.grp] = total.get(change.grp, 0) + change.sum_h
    assert len(state.get) == 9 and state.get[:4] == (59, "f", 0, "b")
    assert total == {"a": 0, "b": 59}


def test_only_newer_versions_replace_what_an_issue_contributed(spark):
    """Made-up contributions: A moves to another group, B comes in an old version, C is new, D comes again."""
    schema = "key string, exported long, file string, number long, grp string, rows long, ids long, met long, failed long, sum_h long"
    stored = spark.createDataFrame([("A", 1, "f", 0, "x", 1, 1, 1, 0, 10), ("A", 2, "f", 0, "x", 2, 2, 1, 1, 30), ("B", 5, "f", 0, "x", 1, 1, 1, 0, 7),
                                    ("D", 3, "g", 1, None, 1, 1, 1, 0, 9)], schema)
    arrived = spark.createDataFrame([("A", 3, "a", 0, "y", 1, 1, 0, 1, 50), ("B", 4, "z", 9, "x", 3, 3, 3, 0, 99), ("C", 1, "f", 4, None, 1, 0, 1, 0, 5),
                                     ("D", 3, "g", 1, None, 1, 1, 1, 0, 9)], schema)
    got = replaced_contributions(arrived, stored).collect()
    assert sorted(map(tuple, got), key=str) == sorted([("y", 1, 1, 0, 1, 50), ("x", -2, -2, -1, -1, -30), (None, 1, 0, 1, 0, 5)], key=str)
