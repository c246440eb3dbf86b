"""Values at given ranks of very many numbers, found by counting instead of sorting."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts into which a range of values is cut in one pass, and rows few enough to be fetched.
PARTS, FEW = 1_024, 1_000
_LARGEST = 1.7976931348623157e308


def values_at_ranks(numbers: DataFrame, ranks: dict[int, set[int]]) -> dict[tuple[int, int], float]:
    """The ``ranks[s]``-th least values, from 0, of each series ``s`` in ``numbers`` (series int, x double).

    Each pass cuts the ranges that hold a rank into parts, counts the rows of each, and goes on with the parts that hold the ranks. So a
    task and the driver see counts only, and at the end a few rows. Nulls and NaN are left out; infinite values count as
    the largest number. Ranks beyond a series have no entry.
    """
    spark = numbers.sparkSession
    x = F.greatest(F.least("x", F.lit(_LARGEST)), F.lit(-_LARGEST))
    finite = numbers.where("x is not null and not isnan(x)").select("series", x.alias("x"))
    found: dict[tuple[int, int], float] = {}
    ends = finite.groupBy("series").agg(F.min("x").alias("low"), F.max("x").alias("high")).collect()
    # Ranks sought within [low, high] of a series, each with the number of values below that range.
    sought = {(r.series, r.low, r.high): dict.fromkeys(ranks[r.series], 0) for r in ends if ranks.get(r.series)}
    while sought:
        ranges = spark.createDataFrame(list(sought), "series int, low double, high double")
        inside = finite.join(F.broadcast(ranges), "series").where("x between low and high")
        # Halves keep the difference of very large numbers finite. The part grows with x, so parts are in order.
        part = F.when(F.col("low") == F.col("high"), 0).otherwise(
            F.floor((F.col("x") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2) * PARTS))
        parts = defaultdict(list)
        for r in inside.groupBy("series", "low", "high", part.alias("part")).agg(
                F.count(F.lit(1)).alias("n"), F.min("x").alias("least"), F.max("x").alias("most")).collect():
            parts[r.series, r.low, r.high].append(r)
        narrower: dict[tuple[int, float, float], dict[int, int]] = defaultdict(dict)
        few: dict[tuple[int, float, float], dict[int, int]] = defaultdict(dict)
        for key, wanted in sought.items():
            for rank, below in wanted.items():
                for r in sorted(parts[key], key=lambda r: r.least):
                    if rank < below + r.n:
                        if r.least == r.most:
                            found[key[0], rank] = r.least
                        else:
                            (few if r.n <= FEW else narrower)[key[0], r.least, r.most][rank] = below
                        break
                    below += r.n
        if few:
            ranges = spark.createDataFrame(list(few), "series int, low double, high double")
            rows = defaultdict(list)
            for r in finite.join(F.broadcast(ranges), "series").where("x between low and high").collect():
                rows[r.series, r.low, r.high].append(r.x)
            for key, wanted in few.items():
                values = sorted(rows[key])
                found |= {(key[0], rank): values[rank - below] for rank, below in wanted.items()}
        sought = dict(narrower)
    return found


def quantile(values: dict[tuple[int, int], float], series: int, count: int, share: float) -> float | None:
    """The quantile of a series of ``count`` values, between the two closest ranks in proportion."""
    if not count:
        return None
    place = (count - 1) * share
    low, high = values[series, math.floor(place)], values[series, math.ceil(place)]
    return low + (high - low) * (place - math.floor(place))


def quantile_ranks(count: int, shares: tuple[float, ...]) -> set[int]:
    """The ranks that ``quantile`` needs."""
    return {f((count - 1) * share) for share in shares for f in (math.floor, math.ceil)} if count else set()
