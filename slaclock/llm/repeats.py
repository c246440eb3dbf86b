"""Repeated passages: which windows of a corpus occur more than once, found without listing every window.

A window is a fixed number of consecutive units (words or bytes). Windows next to each other
that share their least k-mer are one *run*; equal windows always lie in runs with the same k-mer.
So only runs are shuffled, one row for several windows:

* runs with equal content repeat as a whole;
* runs that share the k-mer but differ in content may share some windows: they are split into
  shorter runs, at last into single windows, and compared again;
* all others hold no repeated window.

Repeats inside a task's batch are settled before the shuffle, so a passage found in a third of all
documents sends one row per batch, not one per document. A phrase found in a third of all documents, each time in
other company, names very many different runs. Such k-mers are found first; their runs are compared by content alone,
which spreads them over all tasks, and always split.

Doc and key name a text; a place packs (start, windows - 1, distance to the k-mer) into one long, ordered by start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slaclock.llm.tables import separate_documents, stored
from slaclock.llm.textarrays import (
    BYTE_CODES, WORD_BASE, Spans, Words, mix, power, rolling, slices, sliding_min, utf8,
)

RUNS = "anchor long, path long, doc long, key long, place long"
POSITION_BITS = 26
#: A k-mer that names at least one in this many of all runs is frequent, so there are at most so many frequent k-mers.
FREQUENT = 1_000


@dataclass(frozen=True)
class Rule:
    """What counts as repeated.

    unit: ``words`` or ``bytes``; window: units of a window; kmer: units of the k-mer that names a run;
    keep_first: whether the earliest of equal windows stays; splits: windows per run when runs that
    differ are compared again, ending with 1.
    """

    unit: str
    window: int
    kmer: int
    keep_first: bool
    splits: tuple[int, ...]


class Units:
    """The units of a batch of texts: their codes, and the first unit of each text."""

    def __init__(self, column: pa.Array, unit: str):
        self.data, self.offsets = utf8(column)
        if unit == "words":
            self.words = Words(self.data, self.offsets)
            self.codes, self.bounds = self.words.hashes(), self.words.bounds
        else:
            self.codes, self.bounds = BYTE_CODES[self.data], self.offsets


def pack(start: np.ndarray, windows: np.ndarray, off: np.ndarray) -> np.ndarray:
    return (start.astype(np.int64) << 16) | ((windows - 1).astype(np.int64) << 8) | off


def unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, windows, distance to the k-mer)."""
    return (place >> 16) & 0xFFFFFFFF, ((place >> 8) & 0xFF) + 1, place & 0xFF


def least_kmers(kmers: np.ndarray, width: int) -> np.ndarray:
    """The place of the least of every ``width`` consecutive k-mers, by their place of start.

    Places are kept in the hashes' low bits, counted anew in each block of starts, so a text may have any length.
    """
    bits, block = np.uint64(POSITION_BITS), (1 << POSITION_BITS) - width + 1
    found = []
    for first in range(0, len(kmers) - width + 1, block):
        part = kmers[first:first + block + width - 1]
        # The place in the low bits makes the leftmost of equal k-mers win, so the choice depends on content alone.
        least = sliding_min((part >> bits << bits) | np.arange(len(part), dtype=np.uint64), width)
        found.append(first + (least & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64))
    return np.concatenate(found)


def runs_of(units: Units, rule: Rule) -> tuple[np.ndarray, ...]:
    """All runs of a batch: (text, start in the text, windows, distance to the k-mer, anchor, path)."""
    codes, bounds, size = units.codes, units.bounds, rule.window
    none = np.empty(0, np.int64)
    if len(codes) < size:
        return none, none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    kmers = mix(rolling(codes, rule.kmer, WORD_BASE))
    least = least_kmers(kmers, size - rule.kmer + 1)
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)[:len(least)]
    whole = np.arange(len(least)) + size <= bounds[text + 1]
    new = whole.copy()
    new[1:] &= (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(new)
    stop = np.append(start[1:], len(least))
    windows = np.minimum(stop, np.maximum(bounds[text[start] + 1] - size + 1, start)) - start
    anchor_at = least[start]
    path = Spans(codes, WORD_BASE)(start, start + windows + size - 1)
    return text[start], start - bounds[text[start]], windows, anchor_at - start, kmers[anchor_at], path


def settled(rule: Rule, anchor: np.ndarray, path: np.ndarray, doc: np.ndarray, key: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """One row per distinct run of a batch, and what the batch alone shows to be repeated (path null)."""
    order = np.lexsort((place, key, doc, path))
    anchor, path, doc, key, place = anchor[order], path[order], doc[order], key[order], place[order]
    first = np.ones(len(path), bool)
    first[1:] = path[1:] != path[:-1]
    head = np.flatnonzero(first)
    lead = np.repeat(head, np.diff(np.append(head, len(path))))
    # A row that is in the table twice has one place, which repeats nothing.
    again = (doc != doc[lead]) | (key != key[lead]) | (place != place[lead])
    if not rule.keep_first and len(head):
        again |= np.repeat(np.logical_or.reduceat(again, head), np.diff(np.append(head, len(path))))
    found_doc, found_key, found_place = merged(doc[again], key[again], place[again])
    spread = mix(mix(found_doc.astype(np.uint64) ^ found_place.astype(np.uint64)) ^ found_key.astype(np.uint64))
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([anchor[first], spread]).view(np.int64)),
        pa.array(np.concatenate([path[first], spread]).view(np.int64), mask=np.arange(first.sum() + len(spread)) >= first.sum()),
        pa.array(np.concatenate([doc[first], found_doc])),
        pa.array(np.concatenate([key[first], found_key])),
        pa.array(np.concatenate([place[first], found_place]))], names=["anchor", "path", "doc", "key", "place"])


def merged(doc: np.ndarray, key: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join runs that follow each other in a text, up to 256 windows a place."""
    order = np.lexsort((place, key, doc))
    doc, key, place = doc[order], key[order], place[order]
    if not len(doc):
        return doc, key, place
    start, windows, _ = unpack(place)
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (key[1:] != key[:-1]) | (start[1:] != start[:-1] + windows[:-1])
    head = np.flatnonzero(new)
    total = np.add.reduceat(windows, head)
    parts = -(-total // 256)
    which = np.repeat(np.arange(len(head)), parts)
    nth = np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts)
    length = np.minimum(total[which] - nth * 256, 256)
    h = head[which]
    return doc[h], key[h], pack(start[h] + nth * 256, length, np.zeros(len(h), np.int64))


def find_runs(rule: Rule) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                text, start, windows, off, anchor, path = runs_of(Units(part.column("text"), rule.unit), rule)
                doc = part.column("doc").to_numpy()[text]
                key = part.column("key").to_numpy()[text]
                yield settled(rule, anchor, path, doc, key, pack(start, windows, off))
    return task


def count_frequent(rule: Rule) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Different runs of each batch: how many there are (anchor null), and how many each k-mer frequent in the batch names.

    Whatever names more than two in ``FREQUENT`` of all runs is frequent in batches that hold at least half of them.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                *_, anchor, path = runs_of(Units(part.column("text"), rule.unit), rule)
                named, n = np.unique(anchor[np.unique(path, return_index=True)[1]], return_counts=True)
                often = n * FREQUENT >= n.sum()
                yield pa.RecordBatch.from_arrays([
                    pa.array([None, *named[often].view(np.int64).tolist()], pa.int64()),
                    pa.array([int(n.sum()), *n[often].tolist()], pa.int64())], names=["anchor", "n"])
    return task


def frequent_kmers(texts: DataFrame, rule: Rule) -> DataFrame:
    """(anchor): the k-mers that name a large share of all runs, at most ``FREQUENT`` of them."""
    counts = stored(texts.select("text").mapInArrow(count_frequent(rule), "anchor long, n long"), "frequent-kmers")
    total = counts.where("anchor is null").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    named = counts.where("anchor is not null").groupBy("anchor").agg(F.sum("n").alias("n"))
    return named.where(F.col("n") * FREQUENT >= total).select("anchor")


def split_runs(rule: Rule, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut the listed runs of each text into runs of at most ``width`` windows, aligned to their k-mer."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                units = Units(part.column("text"), rule.unit)
                if not len(units.codes):
                    continue
                lists = part.column("places")
                text = np.repeat(np.arange(part.num_rows), np.diff(lists.offsets.to_numpy()))
                place = lists.flatten().to_numpy()
                start, windows, off = unpack(place)
                run = np.repeat(np.arange(len(place)), windows)
                nth = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
                slot = (off[run] - nth) // width
                new = np.ones(len(run), bool)
                new[1:] = (run[1:] != run[:-1]) | (slot[1:] != slot[:-1])
                head = np.flatnonzero(new)
                count = np.diff(np.append(head, len(run)))
                run, nth, slot = run[head], nth[head], slot[head]
                begin = units.bounds[text[run]] + start[run] + nth
                spans = Spans(units.codes, WORD_BASE)
                path = spans(begin, begin + count + rule.window - 1)
                # All windows that such a run can have cover these units, so runs that differ here share none.
                core = begin - nth + off[run] - slot * width
                anchor = path if width == 1 else mix(spans(core, core - width + 1 + rule.window) + slot.astype(np.uint64))
                yield settled(rule, anchor, path, part.column("doc").to_numpy()[text[run]],
                              part.column("key").to_numpy()[text[run]], pack(start[run] + nth, count, off[run] - nth))
    return task


def apart(runs: DataFrame, frequent: DataFrame) -> DataFrame:
    """``runs`` where those named by a frequent k-mer go by their content instead and are marked ``spread``."""
    marked = runs.join(F.broadcast(frequent.withColumn("spread", F.lit(True))), "anchor", "left")
    return marked.withColumn("spread", F.coalesce("spread", F.lit(False)) & F.col("path").isNotNull()).withColumn(
        "anchor", F.when(F.col("spread"), F.col("path")).otherwise(F.col("anchor")))


def compared(rule: Rule, runs: DataFrame) -> DataFrame:
    """(doc, key, place, repeated, split): runs that repeat as a whole, and one of each kind that must be split.

    Runs marked ``spread`` are apart from others of their k-mer, so they count as unlike them.
    """
    alike = Window.partitionBy("anchor", "path")
    group = Window.partitionBy("anchor")
    ordered = alike.orderBy("doc", "key", "place")
    rows = runs.withColumn("nth", F.rank().over(ordered))
    several = ((F.min("doc").over(alike) != F.max("doc").over(alike))
               | (F.min("key").over(alike) != F.max("key").over(alike))
               | (F.min("place").over(alike) != F.max("place").over(alike)))
    rows = rows.withColumn("found", F.col("nth") > 1 if rule.keep_first else several)
    rows = rows.withColumn("mixed", F.col("spread") | (F.min("path").over(group) != F.max("path").over(group)))
    out = rows.where("path is null or found or (mixed and nth = 1)")
    flags = F.when(F.col("path").isNull() | F.col("found"), F.lit(True)).otherwise(F.lit(False))
    check = F.coalesce((F.col("nth") == 1) & F.col("mixed") & F.col("path").isNotNull(), F.lit(False))
    return out.select("doc", "key", "place", flags.alias("repeated"), check.alias("split"))


def by_text(places: DataFrame) -> DataFrame:
    return places.groupBy("doc", "key").agg(F.collect_list("place").alias("places"))


def repeated_places(docs: DataFrame, rule: Rule) -> tuple[DataFrame, DataFrame]:
    """(texts, places): the texts with doc and key, and per text the places of all its repeated windows."""
    texts = separate_documents(docs)
    runs = apart(texts.mapInArrow(find_runs(rule), RUNS), frequent_kmers(texts, rule))
    found = stored(compared(rule, runs), "repeats")
    every = found.where("repeated").select("doc", "key", "place")
    for width in rule.splits:
        open_runs = texts.join(by_text(found.where("split")), ["doc", "key"])
        parts = open_runs.mapInArrow(split_runs(rule, width), RUNS)
        found = compared(rule, parts.withColumn("spread", F.lit(False)))
        every = every.unionByName(found.where("repeated").select("doc", "key", "place"))
    return texts, by_text(every)


def with_repeats(docs: DataFrame, rule: Rule) -> DataFrame:
    """(doc, key, text, rest, places) for every row of ``docs``; places is null where nothing repeats.

    ``rest`` holds the other columns of the row.
    """
    texts, places = repeated_places(docs, rule)
    return texts.join(places, ["doc", "key"], "left")


def covered(part: pa.RecordBatch, units: Units, window: int) -> np.ndarray:
    """Which units of a batch lie in a repeated window."""
    lists = part.column("places")
    if lists.null_count:
        lists = lists.fill_null([])
    text = np.repeat(np.arange(part.num_rows), np.diff(lists.offsets.to_numpy()))
    start, windows, _ = unpack(lists.flatten().to_numpy())
    begin = units.bounds[text] + start
    edges = np.bincount(begin, minlength=len(units.codes) + 1).astype(np.int64)
    edges[:len(units.codes) + 1] -= np.bincount(begin + windows + window - 1, minlength=len(units.codes) + 1)
    return np.cumsum(edges)[:len(units.codes)] > 0
