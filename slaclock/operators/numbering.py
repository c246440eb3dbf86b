"""Places of rows in a global order, found without sorting them in one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slaclock.session import run_dir

_IN_TASK = 33  # low bits in which monotonically_increasing_id counts a task's rows


def numbered(rows: DataFrame, *order: Column | str, name: str = "place") -> DataFrame:
    """``rows`` with their place from 0 in the given order.

    Rows are dealt by ranges of ``order``, sorted within each range and stored once in the shared folder; only the number of rows per
    range passes through the driver. Rows that ``order`` leaves equal come in any order, yet keep it once stored.
    """
    spark = rows.sparkSession
    path = run_dir(spark, "numbered")
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, F.monotonically_increasing_id())
    ranged.write.parquet(path)
    placed = spark.read.schema(ranged.schema).parquet(path)
    task = F.shiftright(name, _IN_TASK)
    sizes = sorted((r.task, r["count"]) for r in placed.groupBy(task.alias("task")).count().collect())
    before = accumulate((n for _, n in sizes), initial=0)
    starts = spark.createDataFrame([(t, b) for (t, _), b in zip(sizes, before)], "task long, before long")
    joined = placed.join(F.broadcast(starts), task == starts.task)
    return joined.select(*rows.columns, (F.col("before") + F.col(name).bitwiseAND((1 << _IN_TASK) - 1)).alias(name))
