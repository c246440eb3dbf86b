"""Identity groups, approximate bounds, incremental ingest, the batch and the holiday calendar."""

import csv
import glob
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from slaclock import jobs
from slaclock.operators import approx, identity
from slaclock.plans import incremental
from slaclock.plans.batch import run_sla_batch
from slaclock.sources import holidays as hol


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return find


def test_identity_groups_match_union_find(spark, data_root):
    path = os.path.join(data_root, "odd", "issue_records.parquet")
    pdf = pd.read_parquet(path)
    ids, edges = set(), []
    for arr in pdf["assignee"]:
        for e in (arr if arr is not None else []):
            if e is None or e["id"] is None:
                continue
            ids.add(e["id"])
            if e["email"] is not None:
                edges.append((("i", e["id"]), ("e", e["email"].strip().lower())))
    find = _union_find(edges)
    comp = {}
    for i in ids:
        comp.setdefault(find(("i", i)), []).append(i)
    want = {i: (min(m), len(m)) for m in comp.values() for i in m}
    got = {r.assignee_id: (r.group_id, r.group_size)
           for r in identity.analyst_identity_groups(spark.read.parquet(path)).collect()}
    assert got == want


def test_identity_chain(spark):
    # made-up chain: a-x, b-x, b-y, c-y, d alone
    rows = [([("a", None, "x@m")],), ([("b", None, "X@m ")],), ([("b", None, "y@m")],), ([("c", None, "y@m")],),
            ([("d", None, None)],)]
    df = spark.createDataFrame(rows, "assignee array<struct<id:string,name:string,email:string>>")
    got = {r.assignee_id: (r.group_id, r.group_size) for r in identity.analyst_identity_groups(df).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1)}


def test_approximate_bounds(spark, sf01):
    gold = jobs.gold_frame(spark, sf01).cache()
    exact = {r.priority: r for r in gold.groupBy("priority").agg(
        F.count(F.lit(1)).alias("n"), F.collect_list("resolution_hours").alias("v")).collect()}
    for r in approx.approx_resolution_quantiles(gold).collect():
        values = sorted(exact[r.priority].v)
        n = len(values)
        assert r.rows == n and r.p50 <= r.p90 <= r.p99
        for q, val in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == val]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
    distinct = {r.assignee_id: r.n for r in gold.where("assignee_id is not null and id is not null")
                .groupBy("assignee_id").agg(F.count_distinct("id").alias("n")).collect()}
    for r in approx.approx_distinct_issues_by_analyst(gold).collect():
        n = distinct[r.assignee_id]
        assert (r.distinct_issues == n) if n < 100 else abs(r.distinct_issues - n) <= 0.05 * n
    counts = {r.assignee_id: r.n for r in gold.where("assignee_id is not null").groupBy("assignee_id")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    got = {r.assignee_id: r.estimated_rows for r in approx.approx_busiest_analysts(gold).collect()}
    assert {a for a, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[a] >= 0.009 * total and abs(v - counts[a]) <= 0.001 * total for a, v in got.items())


def test_batch_outputs_and_rerun(spark, sf001, scratch):
    records = spark.read.parquet(os.path.join(sf001, "issue_records.parquet"))
    feed = spark.read.parquet(os.path.join(sf001, "holiday_feed.parquet"))
    out = os.path.join(scratch, "batch")
    first = run_sla_batch(spark, records, feed, out).count()
    again = run_sla_batch(spark, records, feed, out).count()
    assert first == again == jobs.gold_frame(spark, sf001).count()
    for name in ("holiday_calendar", "current_issues", "silver", "gold"):
        assert os.path.isdir(os.path.join(out, name))
    (csv_file,) = glob.glob(os.path.join(out, "avg_sla_by_issue_type", "*.csv"))
    with open(csv_file, encoding="utf-8") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["issue_type", "issues_quantity", "avg_sla_hours"]
    report = jobs.report_avg_sla_by_issue_type(spark, sf001).collect()
    assert [r[0] for r in rows[1:]] == [r.issue_type or "" for r in report]


def test_csv_quoting(spark, scratch):
    from slaclock.plans.sinks import write_csv_report
    # made-up names with a quote, a comma, spaces and an empty text
    df = spark.createDataFrame([("a", 'Ana "Bia", Jr', 2), ("b", " x ", 1), ("c", "", 0)], "k string, name string, n int")
    path = os.path.join(scratch, "csv")
    write_csv_report(df, path, [F.col("n").desc()], ["k", "name", "n"])
    (f,) = glob.glob(os.path.join(path, "*.csv"))
    text = open(f, encoding="utf-8").read()
    assert text == 'k,name,n\na,"Ana ""Bia"", Jr",2\nb, x ,1\nc,,0\n'


def test_refresh_holiday_calendar_keeps_old_on_empty(spark, sf001, scratch):
    feed = spark.read.parquet(os.path.join(sf001, "holiday_feed.parquet"))
    root = os.path.join(scratch, "cal")
    stored = hol.refresh_holiday_calendar(feed, root, "BR", 2026)
    n = stored.count()
    assert n == feed.where("countryCode = 'BR' and date like '2026-%'").count()
    empty = feed.where("false")
    assert hol.refresh_holiday_calendar(empty, root, "BR", 2026).count() == n
    assert hol.refresh_holiday_calendar(empty, root, "BR", 1999).count() == 0


def test_describe_text_columns(spark):
    from slaclock.operators.profiling import describe_table
    df = spark.createDataFrame([("b", "x"), ("a", "x"), ("b", None), ("a", "y")], "s string, t string")
    got = {r.column_name: (r["count"], r["unique"], r["top"], r["freq"]) for r in describe_table(df).collect()}
    assert got == {"s": (4, 2, "a", 2), "t": (3, 2, "x", 2)}


def test_describe_numeric_matches_pandas(spark, data_root):
    from slaclock.operators.profiling import describe_table
    path = os.path.join(data_root, "odd", "issue_records.parquet")
    pdf = pd.read_parquet(path)
    sp = pd.Series([f["story_points"] if f is not None else None for f in pdf["fields"]], dtype="float64")
    got = {r.column_name: r for r in describe_table(spark.read.parquet(path)).collect()}
    for name, series in (("record_no", pdf["record_no"].astype("float64")), ("fields.story_points", sp)):
        d = series.describe()
        r = got[name]
        assert r["count"] == d["count"]
        for ours, theirs in ((r.mean, d["mean"]), (r.stddev, d["std"]), (r.min, d["min"]), (r.p25, d["25%"]),
                             (r.p50, d["50%"]), (r.p75, d["75%"]), (r.max, d["max"])):
            assert ours == pytest.approx(theirs, rel=1e-9)
