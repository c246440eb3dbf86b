"""Vector codes against plain k-means over all vectors."""

import numpy as np
import pytest

from slaclock.llm import vector_codes
from slaclock.llm.vector_codes import compress_vectors


def plain_codes(rows, width):
    """rows: (id, components); nearest entries by comparison with all."""
    rows = sorted(((i, v) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)), key=lambda r: (r[0] is None, r[0]))
    values = np.floor(256 * np.array([v for _, v in rows], np.float32).astype(float)).astype(np.int64)
    codes, errors, books = [], 0, []
    for part in np.array_split(values, 16, axis=1):
        book = part[:64].copy()
        for again in (True, True, False):
            apart = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            nearest = apart.argmin(axis=1)
            for e in set(nearest.tolist()) if again else ():
                book[e] = part[nearest == e].sum(axis=0) // (nearest == e).sum()
        codes.append(nearest)
        errors = errors + apart.min(axis=1)
        books.append(book)
    return [(i, bytes(c).hex(), e) for (i, _), c, e in zip(rows, np.array(codes, np.uint8).T.tolist(), errors.tolist())], books


@pytest.mark.parametrize("block, width", [(2_048, 32), (50, 20)])
def test_codes_match_plain_k_means(spark, monkeypatch, block, width):
    monkeypatch.setattr(vector_codes, "BLOCK", block)
    rng = np.random.default_rng(width)
    centres = rng.normal(0, 0.3, (12, width))
    vectors = np.round((centres[rng.integers(0, 12, 900)] + rng.normal(0, 0.04, (900, width))) * 64) / 64
    vectors[600:] = vectors[7]
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    rows += [(1_000, None), (1_001, [None] * width), (1_002, [float("nan")] * width), (1_003, [float("-inf")] + [0.0] * (width - 1)),
             (None, vectors[3].tolist()), (5, vectors[5].tolist())]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, code string").repartition(3)
    want, books = plain_codes(rows, width)
    got, found = compress_vectors(table)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert all((a == b).all() for a, b in zip(found, books, strict=True))


def test_empty_table_and_other_lengths(spark):
    table = spark.createDataFrame([(2, [1.0, 2.0]), (1, [1.0])], "vec_id long, embedding array<float>")
    assert [r.vec_id for r in compress_vectors(table)[0].collect()] == [1]
    got, books = compress_vectors(table.limit(0))
    assert got.collect() == [] and books == []
