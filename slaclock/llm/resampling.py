"""Draws documents that resemble a target text collection: importance resampling on hashed word n-grams.

Every run of one to three words is a feature; its bucket is the CRC-32 of its bytes modulo ``BUCKETS``. A bucket's gain says how much more
often the target uses it than the corpus, a document's weight adds up the gains of its features, and noise of a fixed
seed turns the weights into a draw without replacement.

CRC-32 states can be joined: that of ``a b`` follows from those of ``a`` and `` b``. So the most frequent words are sent to all tasks
with their states, and with those of all pairs of the first of them, which give the pairs' buckets at once. Features with any other word
are hashed byte by byte. Both ways give the same bucket, so the choice of frequent words changes the speed alone.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slaclock.llm.tables import documents, most_frequent, stored
from slaclock.llm.wordblocks import word_blocks
from slaclock.operators.numbering import numbered

BUCKETS = 10_000
LONGEST = 3
#: Frequent words with known states, and those of them with a table of pairs (four bytes a pair).
HEAD, PAIRED = 32_768, 1_024
SEED = 42
PERCENT = 5
LEAST_WORDS = 20
#: Lower-cases A-Z and makes every ASCII character but letters and digits a space.
CLEAN = bytes(i if i > 127 or chr(i).isdigit() or chr(i).islower() else i + 32 if chr(i).isupper() else 32 for i in range(256))


def plain(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").translate(CLEAN)


def advance_tables(length: int) -> np.ndarray:
    """For 0 to ``length`` bytes: what each byte of a CRC-32 state becomes once so many zero bytes follow."""
    values = np.arange(256, dtype=np.uint32)
    step = np.array([zlib.crc32(bytes([b])) for b in range(256)], np.uint32) ^ np.uint32(zlib.crc32(b"\0"))
    tables = [np.stack([values << np.uint32(8 * i) for i in range(4)])]
    for _ in range(length):
        tables.append(step[tables[-1] & np.uint32(255)] ^ (tables[-1] >> np.uint32(8)))
    return np.stack(tables)


class Head:
    """CRC-32 states of frequent words, alone and after a space, and of all pairs of the most frequent of them."""

    LENGTH = 64

    def __init__(self, words: list[str], buckets: int):
        names = [w for w in map(str.encode, words) if len(w) < self.LENGTH]
        self.buckets = buckets
        self.places = {w: i for i, w in enumerate(names)}
        # The last entry stands for all other words, whose place is -1.
        self.alone = np.array([*map(zlib.crc32, names), 0], np.uint32)
        self.spaced = np.array([*(zlib.crc32(b" " + w) for w in names), 0], np.uint32)
        self.lengths = np.array([*(len(w) + 1 for w in names), 0])
        self.tables = advance_tables(self.LENGTH)
        self.paired = min(PAIRED, len(names))
        first = np.arange(self.paired)
        self.pairs = self.joined(np.repeat(self.alone[first], self.paired), np.tile(first, self.paired))

    def joined(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """States after a space and one more word each."""
        found, length = self.spaced[words], self.lengths[words]
        for i in range(4):
            found = found ^ self.tables[length, i, states >> np.uint32(8 * i) & np.uint32(255)]
        return found

    def features(self, words: list[bytes], fresh: int) -> np.ndarray:
        """Buckets of all runs of up to ``LONGEST`` words that end with one of the last ``fresh``."""
        codes = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        known, states = codes >= 0, self.alone[codes]
        text = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.append(0, ends[:-1] + 1)
        found = []
        for more in range(LONGEST):
            if more:
                # Entry i is about the run of more + 1 words whose last is word i + more.
                last = codes[more:]
                known = known[:-1] & (last >= 0)
                states = states[:-1].copy()
                rest = known
                if more == 1:
                    frequent = known & (codes[:-1] < self.paired) & (last < self.paired)
                    states[frequent] = self.pairs[codes[:-1][frequent] * self.paired + last[frequent]]
                    rest = known & ~frequent
                states[rest] = self.joined(states[rest], last[rest])
            first = max(0, len(words) - fresh - more)
            buckets = states[first:] % np.uint32(self.buckets)
            rare = np.flatnonzero(~known[first:])
            spans = zip(starts[first + rare].tolist(), ends[first + rare + more].tolist())
            buckets[rare] = np.array([zlib.crc32(text[a:b]) for a, b in spans], np.uint32) % np.uint32(self.buckets)
            found.append(buckets)
        return np.concatenate(found)

    def of_text(self, text: str | None) -> Iterator[tuple[int, np.ndarray]]:
        """(words, buckets of features) of a text, block by block."""
        last: list[bytes] = []
        for words in word_blocks(plain(text)):
            if words:
                yield len(words), self.features(last + words, len(words))
                last = (last + words)[1 - LONGEST:]


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def counted() -> pa.RecordBatch:
        rows = pa.RecordBatch.from_arrays([pa.array([w.decode("utf-8", "replace") for w in counts], pa.string()),
                                           pa.array(counts.values(), pa.int64())], names=["word", "n"])
        counts.clear()
        return rows

    for batch in batches:
        for text in batch.column("text"):
            for words in word_blocks(plain(text.as_py())):
                counts.update(words)
                if len(counts) > 500_000:
                    yield counted()
    yield counted()


def frequent_words(texts: DataFrame, most: int) -> list[str]:
    """The most frequent words, which are counted over all ``texts``."""
    return most_frequent(texts.select("text").mapInArrow(count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), most)


def bucket_totals(texts: DataFrame, head: Callable[[], Head]) -> np.ndarray:
    """How many features of all ``texts`` lie in each bucket."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = head()
        totals = np.zeros(known.buckets, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                for _, buckets in known.of_text(text.as_py()):
                    totals += np.bincount(buckets, minlength=known.buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(totals[used])], names=["bucket", "n"])

    totals = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(task, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the logarithm of its smoothed share of the target over that of the corpus, rounded down."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def weigh(docs: DataFrame, head: Callable[[], Head], gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) for every row of ``docs``."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = head()
        for batch in batches:
            found = np.zeros((batch.num_rows, 3), np.int64)
            for i, text in enumerate(batch.column("text")):
                for words, buckets in known.of_text(text.as_py()):
                    found[i] += words, len(buckets), gains[buckets].sum()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found.T.copy())], names=["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(task, f"doc_id {kind}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED,
             frequent: int = HEAD) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs``; ``rank`` counts the drawn ones from 1, others have none.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case. Of the documents with ``least_words`` words or more,
    ``percent`` in a hundred are drawn, those with the highest scores; of equal scores the least ``doc_id`` comes first.

    A text that is null or without words has no features and the weight 0. Repeated rows are judged and drawn like any others; null ids
    share one noise value and come last among equal scores. With an empty target, the least common features gain.
    An empty table gives an empty table; other columns are left out. Up to ``frequent`` words are hashed in advance.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(Head(frequent_words(docs, frequent), BUCKETS))
    head = lambda: broadcast.value
    gains = bucket_gains(bucket_totals(docs, head), bucket_totals(target, head))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    noise = F.floor(-1000 * F.log(-F.log((F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2**32)))
    scored = stored(weigh(docs, head, gains).withColumn("score", F.col("weight") + noise), "weighed")
    fits = F.col("n_words") >= least_words
    placed = numbered(scored, F.desc(fits), F.desc("score"), F.asc_nulls_last("doc_id"), "n_features", "weight")
    drawn = placed.where(fits).count() * percent // 100
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its weight and, if drawn, its rank among those that resemble the benchmark's texts."""
    return resample(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
