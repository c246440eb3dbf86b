"""Table profiles: flattening of nested structs, column profile, numeric description."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slaclock.operators.selection import quantile, quantile_ranks, values_at_ranks

QUARTILES = (0.25, 0.5, 0.75)
NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _leaves(schema: T.StructType, prefix: tuple[str, ...] = ()):
    for f in schema.fields:
        path = prefix + (f.name,)
        if isinstance(f.dataType, T.StructType):
            yield from _leaves(f.dataType, path)
        else:
            yield path, f.dataType


def flatten_structs(df: DataFrame) -> DataFrame:
    """Nested struct members become ``parent.child`` columns; arrays stay as they are."""
    cols = [F.col(".".join(f"`{p}`" for p in path)).alias(".".join(path)) for path, _ in _leaves(df.schema)]
    return df.select(*cols)


def profile_table(df: DataFrame) -> DataFrame:
    """Per top-level column: position, type, row count and non-null count (one pass)."""
    names = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{c}`")).alias(f"_c{i}")
                                                      for i, c in enumerate(names)])
    items = [F.struct(F.lit(i + 1).alias("ordinal"), F.lit(c).alias("column_name"),
                      F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                      F.col(f"_c{i}").alias("non_null_count")) for i, c in enumerate(names)]
    return counts.select(F.col("_rows").alias("row_count"), F.explode(F.array(*items)).alias("p")).select(
        "p.ordinal", "p.column_name", "p.data_type", "row_count", "p.non_null_count")


def describe_table(df: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of every numeric column.

    Only numeric columns that are not inside an array are described (struct
    members are reached by flattening first).  Quartiles interpolate linearly
    between the two closest ranks; NaN counts as a value elsewhere but not in them. Their ranks are found by counting, so
    no task gathers the values of a column.
    """
    flat = flatten_structs(df)
    numeric = [f.name for f in flat.schema.fields if isinstance(f.dataType, NUMERIC)]
    if not numeric:
        return describe_text(flat)
    numbers = flat.select(F.explode(F.array(*(F.struct(F.lit(i).alias("series"), F.col(f"`{c}`").cast("double").alias("x"))
                                              for i, c in enumerate(numeric)))).alias("p")).select("p.*")
    stats = {r.series: r for r in numbers.groupBy("series").agg(
        F.count("x").alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("stddev"), F.min("x").alias("min"), F.max("x").alias("max"),
        F.count_if(F.isnan("x")).alias("undefined")).collect()}
    defined = {i: s["count"] - s.undefined for i, s in stats.items()}
    values = values_at_ranks(numbers, {i: quantile_ranks(n, QUARTILES) for i, n in defined.items()})
    rows = []
    for i, name in enumerate(numeric):
        s = stats.get(i)
        quartiles = [quantile(values, i, defined.get(i, 0), q) for q in QUARTILES]
        rows.append((name, s["count"], s["mean"], s["stddev"], s["min"], *quartiles, s["max"]) if s else (name, 0, *[None] * 7))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, count long, mean double, stddev double, min double, p25 double, p50 double, p75 double, max double")


def describe_text(df: DataFrame) -> DataFrame:
    """For tables without numeric columns: per column, count, distinct values, the most
    frequent value (ties go to the smallest) and its frequency.

    Values are unpivoted to (column, value) pairs and counted per pair with a
    partial aggregation, so no column's values are gathered in one place; the
    top value is a ``max_by`` over the per-value counts.
    """
    cols = [c for c in df.columns if not isinstance(df.schema[c].dataType, (T.ArrayType, T.MapType, T.StructType))]
    pairs = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                   F.col(f"`{c}`").cast("string").alias("value")) for c in cols]))
                      .alias("p")).select("p.*").where(F.col("value").isNotNull())
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # the top value has the highest count; among equal counts, the smallest value
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("top"),
        F.max("n").alias("freq"))
