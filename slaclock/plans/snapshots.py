"""Tables that are replaced as a whole and survive a stop at any point.

Every state of a table lies in a folder of its own. It counts once a mark names it, and writing the mark is one rename of a small file. A run that
stops earlier leaves the table as it was, apart from an unused folder. Older states stay until their folders are deleted by hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from slaclock.session import path_exists

MARK = "number long, folder string"


def states(spark: SparkSession, root: str) -> list[str]:
    """Folders of all complete states of the tables at ``root``, the present one last."""
    if not path_exists(spark, f"{root}/marks"):
        return []
    marks = spark.read.schema(MARK).json(f"{root}/marks").collect()
    return [f"{root}/states/{m.folder}" for m in sorted(marks, key=lambda m: (m.number, m.folder))]


def new_state(root: str) -> str:
    """A folder for the next state, which does not count before ``commit_state``."""
    return f"{root}/states/{uuid.uuid4().hex}"


def commit_state(spark: SparkSession, root: str, state: str) -> None:
    """Make ``state``, a folder from ``new_state``, the present one."""
    number = len(states(spark, root)) + 1
    spark.createDataFrame([(number, state.rsplit("/", 1)[1])], MARK).coalesce(1).write.mode("append").json(f"{root}/marks")


def read_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The table at ``root`` in its present state, or None if none was published yet."""
    complete = states(spark, root)
    return spark.read.parquet(complete[-1]) if complete else None


def publish_snapshot(table: DataFrame, root: str) -> DataFrame:
    """Make ``table`` the new state of the table at ``root``; it may be computed from the present one."""
    spark = table.sparkSession
    state = new_state(root)
    table.write.parquet(state)
    commit_state(spark, root, state)
    return spark.read.parquet(state)
