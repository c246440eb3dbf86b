"""The merged issue table: all its columns, and its state after a run that was stopped."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from slaclock import jobs
from slaclock.plans.snapshots import read_snapshot


def latest(rows):
    """The latest record of each issue; those without an id stay, each once."""
    best = {}
    for r in rows:
        key = r.id or (r.source_file, r.record_no)
        if key not in best or (r.exported_at, r.source_file, r.record_no) > (best[key].exported_at, best[key].source_file, best[key].record_no):
            best[key] = r
    return sorted(map(repr, best.values()))


def test_a_stop_at_any_point_leaves_the_old_or_the_new_table(spark, sf001, scratch, monkeypatch):
    records = spark.read.parquet(os.path.join(sf001, "issue_records.parquet"))
    middle = records.selectExpr("percentile_approx(ingested_at, 0.5)").first()[0]
    parts = [records.where(records.ingested_at <= middle), records.where(records.ingested_at > middle)]
    for i, part in enumerate(parts):
        part.write.parquet(f"{scratch}/{i}/issue_records.parquet")
    out = f"{scratch}/current"
    table = lambda: sorted(map(repr, read_snapshot(spark, out).collect()))
    jobs.merge_issue_versions(spark, f"{scratch}/0", out)
    first = table()
    assert first == latest(parts[0].collect())

    for writer in ("parquet", "json"):
        with monkeypatch.context() as stopped:
            stopped.setattr(DataFrameWriter, writer, lambda *a, **b: (_ for _ in ()).throw(KeyboardInterrupt))
            with pytest.raises(KeyboardInterrupt):
                jobs.merge_issue_versions(spark, f"{scratch}/1", out)
        assert table() == first

    jobs.merge_issue_versions(spark, f"{scratch}/1", out)
    assert table() == latest(records.collect())
