"""Syncmers, sketches and shared stretches against plain readings of their definitions."""

import random

import numpy as np
import pyarrow as pa

from slaclock.llm.fingerprints import BINS, EMPTY, INNER, KMER, likeness, shared_stretches, sketches, syncmers
from slaclock.llm.textarrays import BYTE_CODES, WORD_BASE, mix, rolling

REACH = KMER - INNER


def order(part):
    """The order of an inner substring, computed from it alone."""
    return int(mix(rolling(BYTE_CODES[np.frombuffer(part, np.uint8)], INNER, WORD_BASE))[0])


def is_syncmer(kmer):
    inner = [order(kmer[i:i + INNER]) for i in range(REACH + 1)]
    return min(inner) in (inner[0], inner[-1])


def test_syncmers_are_those_with_their_least_part_at_an_edge():
    rnd = random.Random(2)
    texts = ["", "short", None, "a" * 60, "é" * 30] + ["".join(rnd.choice("abcd é") for _ in range(n)) for n in (20, 21, 300)]
    text, at, kmers = syncmers(pa.array(texts))
    data = [(t or "").encode() for t in texts]
    assert list(zip(text.tolist(), at.tolist())) == [(i, j) for i, t in enumerate(data) for j in range(len(t) - KMER + 1) if is_syncmer(t[j:j + KMER])]
    # Equal k-mers have equal hashes, and others have others; a sketch holds one of them per class.
    names = {}
    for i, j, k in zip(text.tolist(), at.tolist(), kmers.tolist()):
        assert names.setdefault(k, data[i][j:j + KMER]) == data[i][j:j + KMER]
    assert len(set(names.values())) == len(names)
    rows = sketches(pa.array(texts))
    for i in range(5, len(texts)):
        assert (rows[i] != EMPTY).sum() == len({k % BINS for t, k in zip(text.tolist(), kmers.tolist()) if t == i}) or not (text == i).any()
    assert likeness(rows[:1], rows[2:3]) == 1 and likeness(rows[-1:], rows[-2:-1]) < 0.2


def common(a, b):
    """All longest equal stretches (start in a, start in b, length) of two texts."""
    found = []
    for shift in range(-len(a), len(b)):
        run = 0
        for i in range(max(0, -shift), min(len(a), len(b) - shift) + 1):
            if i < min(len(a), len(b) - shift) and a[i] == b[i + shift]:
                run += 1
            else:
                if run >= KMER:
                    found.append((i - run, i - run + shift, run))
                run = 0
    return found


def test_shared_stretches_match_a_plain_comparison(spark):
    """Made-up texts that share passages in another order."""
    rnd = random.Random(4)
    part = lambda n: "".join(rnd.choice("abcdefghij klmnopé") for _ in range(n))
    one, two, three = part(150), part(80), part(40)
    texts = {1: part(50) + one + part(30) + two + three, 2: two + part(20) + one[:70] + "#" + one[71:] + part(9), 3: part(200), 4: None, 5: three}
    docs = spark.createDataFrame([(*t, "x") for t in texts.items()], "doc_id long, text string, at string")
    pairs = spark.createDataFrame([(1, 2), (1, 2), (2, 1), (1, 3), (1, 4), (5, 1), (1, None), (9, 1)], "left long, right long")
    got = {}
    for r in shared_stretches(docs, pairs).collect():
        got.setdefault((r.left, r.right), []).append((r.left_start, r.right_start, r.length))
    assert got.keys() == {(1, 2), (2, 1), (5, 1)}
    for (left, right), stretches in got.items():
        longest = common(texts[left].encode(), texts[right].encode())
        held = [next((x, y, n) for x, y, n in longest if y - x == b - a and x <= a and a + length <= x + n) for a, b, length in stretches]
        assert len(set(held)) == len(held) and {h for h in longest if h[2] >= KMER + 2 * INNER} <= set(held)
        assert all(a - x <= REACH and x + n - a - length <= REACH for (a, _, length), (x, _, n) in zip(stretches, held))
    assert shared_stretches(docs, pairs.limit(0)).collect() == []
