"""Resampling towards a target against a plain computation."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from slaclock.llm import resampling
from slaclock.llm.resampling import resample


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def plain_draw(docs, target):
    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([text for _, text in docs], target))
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + 10_000) / ((s[b] + 1) * (total_t + 10_000))))
    rows = []
    for doc, text in docs:
        words, buckets = features(text)
        weight = sum(map(gain, buckets))
        h = int(hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        rows.append([doc, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words])
    fit = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(fit[:5 * len(fit) // 100], 1):
        row[4] = rank
    return [tuple(r[:5]) for r in rows]


@pytest.mark.parametrize("head, paired", [(32_768, 1_024), (40, 7), (0, 0)])
def test_draw_matches_plain_computation(spark, sf001, monkeypatch, head, paired):
    """Whatever share of the words counts as frequent, the result is the same."""
    monkeypatch.setattr(resampling, "PAIRED", paired)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    odd = [(None, None), (None, "Ab-c " * 30), (-1, ""), (-2, "..."), (-3, "Zwölf x" + "y" * 99 + " [z] É"), (-4, "one"), (-4, "one"), (-5, "a b\0c" * 250_000)]
    docs = docs.unionAll(spark.createDataFrame(odd, docs.schema)).withColumn("score", docs.text)
    target = spark.read.parquet(f"{sf001}/benchmark.parquet")
    want = plain_draw([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()])
    got = [tuple(r) for r in resample(docs, target, frequent=head).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert resample(docs.limit(0), docs).collect() == []
    assert [tuple(r)[:3] for r in resample(docs, docs.limit(0)).collect()] == [(1, 6, 6 * math.floor(1000 * math.log(10_006 / 20_000)))]
