"""Compression of vectors: each is cut into parts, and each part is replaced by the number of the nearest codebook entry.

Codebooks are fitted by k-means over all vectors. The parts at one position are gathered in metric trees that are built from the middle out:
anchors claim the points nearest to them, anchors are merged upwards into larger balls and cut downwards into smaller ones. Every
ball keeps the count and sum of its points. To assign points to entries, a ball starts with the entries that its parent left open
and drops those that are farther from all its points than another one. Once one entry is left the ball is owned as a whole, and its count and
sum are added without a look at its points.

All values are integers, so sums are exact and results do not depend on how rows are spread.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slaclock.llm.tables import stored
from slaclock.operators.skew import with_group_values

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LARGEST = 2.0**18
#: Vectors per tree, and points of the smallest balls.
BLOCK, LEAF = 2_048, 16


def anchors(points: np.ndarray, count: int) -> np.ndarray:
    """Number of the anchor that each point belongs to: each new anchor is the point farthest from its own so far."""
    owner = np.zeros(len(points), np.int64)
    far = ((points - points[0]) ** 2).sum(axis=1)
    for number in range(1, count):
        new = int(far.argmax())
        if not far[new]:
            break
        apart = ((points - points[new]) ** 2).sum(axis=1)
        closer = apart < far
        owner[closer], far[closer] = number, apart[closer]
    return owner


def merged(centres: np.ndarray, radii: np.ndarray) -> int | tuple:
    """Nested pairs of ball numbers: again and again, the two balls that fit into the smallest common one are joined."""
    tree: list = list(range(len(centres)))
    centres, radii = centres.copy(), radii.copy()
    size = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(axis=2)) + radii[:, None] + radii[None]
    np.fill_diagonal(size, np.inf)
    for _ in range(len(tree) - 1):
        a, b = divmod(int(size.argmin()), len(tree))
        tree[a] = (tree[a], tree[b])
        centres[a], radii[a] = (centres[a] + centres[b]) / 2, size[a, b] / 2
        size[b] = size[:, b] = np.inf
        left = np.flatnonzero(np.isfinite(size[a]))
        size[a, left] = size[left, a] = np.sqrt(((centres[left] - centres[a]) ** 2).sum(axis=1)) + radii[left] + radii[a]
        top = a
    return tree[top] if len(tree) > 1 else 0


@dataclass
class Tree:
    """Points in an order that keeps each ball together, and the balls, inner ones first.

    A row of ``balls`` holds the first point, the end, the two inner balls (-1: none), the squared radius around the mean rounded down, and
    the sums of the points.
    """

    order: np.ndarray
    points: np.ndarray
    balls: np.ndarray


def grow(points: np.ndarray) -> Tree:
    order: list[int] = []
    balls: list[tuple[int, int, int, int]] = []

    def ball(members: np.ndarray) -> int:
        own = points[members]
        owner = anchors(own, math.isqrt(len(own) - 1) + 1) if len(own) > LEAF else np.zeros(1, np.int64)
        count = int(owner.max()) + 1
        if count == 1:
            balls.append((len(order), len(order) + len(own), -1, -1))
            order.extend(members.tolist())
            return len(balls) - 1
        groups = [owner == i for i in range(count)]
        centres = np.array([own[g].mean(axis=0) for g in groups])
        radii = np.sqrt([((own[g] - c) ** 2).sum(axis=1).max() for g, c in zip(groups, centres)])
        return joined(merged(centres, radii), [members[g] for g in groups])

    def joined(pair: int | tuple, groups: list[np.ndarray]) -> int:
        if isinstance(pair, int):
            return ball(groups[pair])
        left, right = joined(pair[0], groups), joined(pair[1], groups)
        balls.append((balls[left][0], balls[right][1], left, right))
        return len(balls) - 1

    ball(np.arange(len(points)))
    places, points = np.array(order), points[order]
    shape = np.array(balls)
    sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points, axis=0)])
    sums = sums[shape[:, 1]] - sums[shape[:, 0]]
    centres = sums // (shape[:, 1] - shape[:, 0])[:, None]
    radii = [((points[a:b] - c) ** 2).sum(axis=1).max() for (a, b), c in zip(shape[:, :2], centres)]
    return Tree(places, points, np.column_stack([shape, radii, sums]))


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every entry."""
    total = np.zeros((len(points), len(entries)), np.int64)
    for own, other in zip(points.T, entries.T):
        total += (own[:, None] - other) ** 2
    return total


def owned(tree: Tree, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(entry, first point, end, sums) for stretches of points whose nearest entry is the same; the lower of equally near ones counts.

    All balls of one depth are judged at once.
    """
    at = np.array([len(tree.balls) - 1])
    open_entries = np.ones((1, len(entries)), bool)
    while len(at):
        start, end, left, right, radius = tree.balls[at, :5].T
        sums = tree.balls[at, 5:]
        apart = np.sqrt(distances(sums // (end - start)[:, None], entries))
        reach = np.sqrt(radius)[:, None]
        farthest = np.where(open_entries, apart + reach, np.inf).min(axis=1, keepdims=True)
        # The small share allows for rounding: an entry goes only if it is farther for certain.
        open_entries &= (apart - reach) * (1 - 1e-9) <= farthest * (1 + 1e-9)
        whole = open_entries.sum(axis=1) == 1
        yield open_entries[whole].argmax(axis=1), start[whole], end[whole], sums[whole]
        leaf = ~whole & (left < 0)
        sizes = (end - start)[leaf]
        own = np.repeat(start[leaf] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        points = tree.points[own]
        apart = np.where(np.repeat(open_entries[leaf], sizes, axis=0), distances(points, entries), np.iinfo(np.int64).max)
        yield apart.argmin(axis=1), own, own + 1, points
        inner = ~whole & (left >= 0)
        at = np.concatenate([left[inner], right[inner]])
        open_entries = np.concatenate([open_entries[inner]] * 2)


def forests(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of ``BLOCK`` vectors each: their other columns, and a tree for each part position."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                part = batch.slice(first, BLOCK)
                values = part.column("values").flatten().to_numpy().reshape(-1, width).astype(np.int64)
                trees = [grow(points) for points in np.array_split(values, PARTS, axis=1)]
                rest = part.column("rest")
                rows = pa.ListArray.from_arrays(pa.array([0, len(rest)], pa.int32()), rest)
                packed = [{"order": t.order.astype("<i4").tobytes(), "points": t.points.astype("<i4").tobytes(), "balls": t.balls.astype("<i8").tobytes()}
                          for t in trees]
                yield pa.RecordBatch.from_arrays([rows, pa.array([packed], pa.list_(pa.struct([(name, pa.binary()) for name in TREE_FIELDS])))], names=["rows", "trees"])
    return task


TREE_FIELDS = ("order", "points", "balls")


def unpacked(row: pa.Scalar, widths: list[int]) -> list[Tree]:
    return [Tree(np.frombuffer(t["order"], "<i4"), np.frombuffer(t["points"], "<i4").astype(np.int64).reshape(len(t["order"]) // 4, width),
                 np.frombuffer(t["balls"], "<i8").reshape(-1, 5 + width)) for t, width in zip(row.as_py(), widths)]


def refined(trees: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Every codebook entry replaced by the mean, rounded down, of the parts nearest to it; unused entries stay."""
    widths = [b.shape[1] for b in books]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(b), 1 + b.shape[1]), np.int64) for b in books]
        for batch in batches:
            for row in batch.column("trees"):
                for tree, book, total in zip(unpacked(row, widths), books, totals):
                    for entry, start, end, sums in owned(tree, book):
                        np.add.at(total, entry, np.column_stack([end - start, sums]))
        flat = np.concatenate([t.reshape(-1) for t in totals])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], names=["cell", "total"])

    cells = sorted(trees.select("trees").mapInArrow(task, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).collect())
    edges = np.cumsum([b.shape[0] * (1 + b.shape[1]) for b in books])[:-1]
    out = []
    for book, flat in zip(books, np.split(np.array([c.total for c in cells], np.int64), edges)):
        counts, sums = np.split(flat.reshape(len(book), -1), [1], axis=1)
        out.append(np.where(counts > 0, sums // np.maximum(counts, 1), book))
    return out


def coded(trees: DataFrame, books: list[np.ndarray], rest: T.StructType) -> DataFrame:
    """(rest, code, error) for every vector."""
    widths = [b.shape[1] for b in books]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, rows in zip(batch.column("trees"), batch.column("rows")):
                codes = np.zeros((len(rows.values), PARTS), np.uint8)
                error = np.zeros(len(rows.values), np.int64)
                for i, (tree, book) in enumerate(zip(unpacked(row, widths), books)):
                    nearest = np.zeros(len(tree.order), np.int64)
                    for entry, start, end, _ in owned(tree, book):
                        sizes = end - start
                        nearest[np.repeat(start - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())] = np.repeat(entry, sizes)
                    codes[tree.order, i] = nearest
                    error[tree.order] += ((tree.points - book[nearest]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([rows.values, pa.array([bytes(c).hex() for c in codes]), pa.array(error)], names=["rest", "code", "error"])

    return trees.mapInArrow(task, T.StructType().add("rest", rest).add("code", "string").add("error", "long"))


def compress_vectors(vectors: DataFrame, rounds: int = ROUNDS, entries: int = ENTRIES) -> tuple[DataFrame, list[np.ndarray]]:
    """``vectors`` with ``code`` and ``error`` instead of ``embedding``, and the codebooks by part position.

    Components are multiplied by 256 and rounded down; ``code`` has two hexadecimal digits per part, ``error`` is the squared distance between the
    vector and what its code stands for. Codebooks start with the vectors of the least ``vec_id`` and are refined ``rounds`` times.

    Left out are vectors that are null, hold a null, infinite or undefined component, or differ in length from the first one kept. Components
    beyond 2**18 either way count as that. Repeated rows count each; null ids come last. Where the length is no multiple of the number of parts, the
    first parts are longer by one. An empty table gives an empty table and no codebooks. Input columns called ``code`` or
    ``error`` are replaced.
    """
    vectors = vectors.drop("code", "error")
    others = [c for c in vectors.columns if c != "embedding"]
    scaled = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST)) * SCALE).cast("int"))
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.where(F.col("embedding").isNotNull() & ~unusable).select(scaled.alias("values"), F.struct(*others).alias("rest"))
    first = kept.orderBy(F.asc_nulls_last("rest.vec_id"), "values").limit(entries).collect()
    width = len(first[0]["values"]) if first else 0
    rest = kept.schema["rest"].dataType
    schema = T.StructType().add("rows", T.ArrayType(rest)).add("trees", T.ArrayType(T.StructType([T.StructField(name, T.BinaryType()) for name in TREE_FIELDS])))
    trees = stored(kept.where(F.size("values") == width).mapInArrow(forests(width), schema), "vector-trees")
    alike = [r["values"] for r in first if len(r["values"]) == width]
    start = np.array(alike, np.int64).reshape(len(alike), width)
    books = np.array_split(start, PARTS, axis=1)
    for _ in range(rounds if first else 0):
        books = refined(trees, books)
    return coded(trees, books, rest).select("rest.*", "code", "error"), books if first else []


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code and error, the error summed over its label, and a digest of the codebooks."""
    coded_vectors, books = compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.reshape(-1).tolist()).encode()).hexdigest()
    rows = stored(coded_vectors.withColumns({"labelled": F.col("label").isNotNull(), "name": F.coalesce(F.col("label").cast("string"), F.lit(""))}), "vector-codes")
    total = with_group_values(rows, ["labelled", "name"], rows.count(), label_error=F.sum("error"))
    return total.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
