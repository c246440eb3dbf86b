"""Table profiles and exact quantiles against plain computations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from slaclock.operators import selection
from slaclock.operators.profiling import describe_table, profile_table
from slaclock.operators.selection import values_at_ranks


@pytest.mark.parametrize("few", [1_000, 1])
def test_values_at_ranks_match_a_sort(spark, monkeypatch, few):
    monkeypatch.setattr(selection, "FEW", few)
    rng = np.random.default_rng(few)
    series = {0: np.concatenate([rng.normal(size=3_000), np.full(2_000, 0.25)]), 1: 10.0 ** rng.uniform(-300, 300, 4_000) * rng.choice([-1, 1], 4_000),
              2: np.array([7.0]), 3: np.array([-1.7e308, 1.7e308, 1e-300, 0.0])}
    rows = [(s, float(x)) for s, xs in series.items() for x in xs] + [(0, None), (2, float("nan")), (4, None)]
    ranks = {s: {0, len(xs) // 3, len(xs) // 2, len(xs) - 1} for s, xs in series.items()} | {4: {0}, 5: {1}}
    got = values_at_ranks(spark.createDataFrame(rows, "series int, x double"), ranks)
    assert got == {(s, r): np.sort(xs)[r] for s, xs in series.items() for r in ranks[s]}


def test_description_matches_percentile(spark, sf01):
    table = spark.read.parquet(f"{sf01}/issue_records.parquet")
    got = {r.column_name: r for r in describe_table(table).collect()}
    assert got.keys() == {"record_no", "fields.story_points"}
    for name, row in got.items():
        want = table.agg(F.count(name), F.avg(name), F.stddev_samp(name), F.min(name), *(F.percentile(name, F.lit(q)) for q in (0.25, 0.5, 0.75)), F.max(name)).first()
        assert tuple(row)[1:] == pytest.approx(tuple(want))


def test_profile_counts_rows_and_values(spark):
    table = spark.createDataFrame([(1, None, None), (None, "", (None,)), (None, "b", None)], "a int, `b.c` string, d struct<e:int>")
    assert [tuple(r) for r in profile_table(table).collect()] == [
        (1, "a", "int", 3, 1), (2, "b.c", "string", 3, 2), (3, "d", "struct<e:int>", 3, 1)]
    assert [r.row_count for r in profile_table(table.limit(0)).collect()] == [0, 0, 0]
