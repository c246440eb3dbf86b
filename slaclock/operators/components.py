"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slaclock.operators.skew import with_group_values
from slaclock.session import run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); the component is its least node.

    Each round links every node's neighbours to the least of them, first upwards, then downwards. Paths shrink
    by a constant factor a round, so the number of rounds grows with the logarithm of the longest path.
    Every round is stored in the shared folder. Nodes linked only with themselves are left out, as are null ends.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "components")
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    number = 0
    while True:
        path = f"{folder}/{number}"
        edges.write.parquet(path)
        edges = spark.read.schema(edges.schema).parquet(path)
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before, number = state, number + 1
        upwards = _large_star(edges, state[0])
        upwards.write.parquet(f"{path}-upwards")
        edges = _small_star(spark.read.schema(upwards.schema).parquet(f"{path}-upwards"), state[0])


def _large_star(edges: DataFrame, number: int) -> DataFrame:
    """Link each node's larger neighbours to the least node around it; a node may have any share of all links."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = with_group_values(both, ["a"], 2 * number, m=F.min("b"))
    return around.where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))


def _small_star(edges: DataFrame, number: int) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them; a node may have any share of all links."""
    around = with_group_values(edges, ["a"], number, m=F.min("b"))
    return around.select(F.expr("if(b = m, a, b)").alias("a"), F.col("m").alias("b")).distinct()
