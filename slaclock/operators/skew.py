"""Joins that stay balanced when one key holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A group with more than this part of all rows counts as large, so there are fewer large groups than its inverse.
LARGE = 1 / 1_000


def with_group_values(rows: DataFrame, keys: list[str], total: int, **values: Column) -> DataFrame:
    """``rows`` with aggregates of the group that each belongs to by ``keys``; rows with a null key are left out.

    ``total`` is the number of rows or more. The values of large groups are broadcast, so that their rows stay where
    they are instead of meeting in one task; all other rows are joined by their keys.
    """
    groups = rows.groupBy(*keys).agg(*(v.alias(name) for name, v in values.items()), F.count(F.lit(1)).alias("group_rows"))
    is_large = F.col("group_rows") > total * LARGE
    large, small = F.broadcast(groups.where(is_large).drop("group_rows")), groups.where(~is_large).drop("group_rows")
    others = rows.join(F.broadcast(groups.where(is_large).select(*keys)), keys, "left_anti")
    return rows.join(large, keys).unionByName(others.join(small, keys))
