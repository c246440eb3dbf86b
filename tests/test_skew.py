"""Group values for keys of any size."""

from pyspark.sql import functions as F

from slaclock.operators.skew import with_group_values


def test_large_and_small_groups(spark):
    # One key holds a third of the rows, 2,000 keys hold the rest; some keys are null.
    data = [(0, i) for i in range(3_000)] + [(1 + i % 2_000, i) for i in range(6_000)] + [(None, 1)]
    rows = spark.createDataFrame(data, "k int, v int")
    got = with_group_values(rows, ["k"], len(data), least=F.min("v"), most=F.max("v")).collect()
    want = [(k, v, 0, 2_999) if k == 0 else (k, v, k - 1, k + 3_999) for k, v in data if k is not None]
    assert sorted(map(tuple, got)) == sorted(want)
    assert with_group_values(rows.limit(0), ["k"], 0, least=F.min("v")).collect() == []
