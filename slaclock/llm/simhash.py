"""Near-duplicate documents by SimHash: fingerprints that differ in a few bits only.

A fingerprint is cut into two halves. If at most three bits differ, one half differs in one bit at most, so two such halves
are equal once the right bit is left out. Each half is therefore listed 32 times, each time without another bit, and
fingerprints that meet under an equal variant are compared in full.

Equal fingerprints are joined before that. Of the close ones under a variant only a spanning tree of links leaves a task,
so a group of near copies gives at most one row per fingerprint and variant.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slaclock.llm.tables import documents, stored
from slaclock.llm.wordblocks import word_blocks
from slaclock.operators.components import connected_components
from slaclock.operators.skew import with_group_values

NGRAM = 3
SEED = 42
DISTANCE = 3
#: Fingerprints under one variant that one task compares; larger groups are cut into parts of this size.
TILE = 4_096


def simhash(text: str | None, n: int = NGRAM) -> int:
    """64 bits, each 1 if it is set in over half the hashes of the text's word n-grams, repeats included.

    A text of fewer words has one n-gram of them all; one without words has the fingerprint 0.
    """
    votes, total, last = np.zeros(64, np.int64), 0, []

    def vote(hashes: np.ndarray) -> None:
        votes[:] += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)

    for words in word_blocks((text or "").encode("utf-8", "surrogatepass").lower()):
        words = last + words
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.append(0, ends + 1).tolist()
        ends = ends[n - 1:].tolist()
        vote(np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, len(ends)))
        total += len(ends)
        last = words[-(n - 1):]
    if not total and last:
        vote(np.array([xxhash.xxh64_intdigest(b" ".join(last), SEED)], np.uint64))
        total = 1
    return int.from_bytes(np.packbits(2 * votes > total, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``docs`` with ``print``, the fingerprint as a long, instead of ``text``."""
    others = [c for c in docs.columns if c not in ("text", "print")]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([simhash(text.as_py()) for text in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), found], names=[*others, "print"])

    return docs.select(*others, "text").mapInArrow(task, docs.select(*others).schema.add("print", "long"))


def variants() -> Column:
    """One key per bit: the half of the fingerprint that holds the bit, without it, and the bit's number."""
    return F.expr("""transform(sequence(0, 63), bit ->
        ((shiftright(`print`, if(bit < 32, 0, 32)) & 4294967295) & ~shiftleft(1L, bit % 32)) * 64 + bit)""")


def apart(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """In how many bits fingerprints differ."""
    return np.bitwise_count((one ^ other).view(np.uint64))


def spanning_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links between fingerprints at most ``distance`` bits apart that join all that such links connect."""
    links: list[tuple[int, int]] = []
    while len(prints):
        reached, prints = [prints[0]], prints[1:]
        while reached and len(prints):
            one = reached.pop()
            near = apart(prints, one) <= distance
            links += [(one, other) for other in prints[near]]
            reached += list(prints[near])
            prints = prints[~near]
    return links


def compare(distance: int, tile: int, whole: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links (a, b) within each group of equal keys, from rows (key, print) in order of their keys.

    Unless ``whole`` is set, rows of the partition's first and last key, which may go on in another one, and of keys with more
    than ``tile`` rows are passed on as they are.
    """
    def judged(keys: np.ndarray, prints: np.ndarray, edge: np.ndarray) -> pa.RecordBatch:
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(np.append(first, len(keys)))
        left = np.zeros(len(first), bool) if whole else (sizes > tile) | np.isin(keys[first], edge)
        # Most small groups meet by chance: look for a close pair in all of them at once.
        busy, group = sizes > 16, np.repeat(np.arange(len(first)), sizes)
        for step in range(1, min(int(sizes.max()), 16)):
            close = (group[step:] == group[:-step]) & (apart(prints[step:], prints[:-step]) <= distance)
            busy[group[step:][close]] = True
        links = [link for g in np.flatnonzero(busy & ~left) for link in spanning_links(prints[first[g]:first[g] + sizes[g]], distance)]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        on = left[group]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.append(a, prints[on])), pa.array(np.append(b, prints[on])),
             pa.array(np.append(np.zeros(len(a), np.int64), keys[on]), mask=np.arange(len(a) + on.sum()) < len(a))], names=["a", "b", "open"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge, keys, prints = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.append(keys, batch.column("key").to_numpy())
            prints = np.append(prints, batch.column("print").to_numpy())
            if not len(edge):
                edge = keys[:1]
            # The last key may go on in the next batch. A key that is passed on anyway need not be held.
            done = int(np.searchsorted(keys, keys[-1])) if whole or len(keys) <= 2 * tile or keys[0] != keys[-1] else len(keys)
            if done == len(keys):
                yield judged(keys, prints, np.append(edge, keys[-1]))
                edge = np.append(edge, keys[-1])
            elif done:
                yield judged(keys[:done], prints[:done], edge)
            keys, prints = keys[done:], prints[done:]
        if len(keys):
            yield judged(keys, prints, np.append(edge, keys[-1]))
    return task


def close_links(prints: DataFrame, distance: int = DISTANCE, tile: int = TILE) -> DataFrame:
    """Links (a, b) that join what pairs of distinct fingerprints (column print) at most three bits apart connect.

    Rows are dealt by ranges of variant and fingerprint, so a variant may hold any share of them. The few groups that lie across tasks
    or are large are dealt anew, cut into tiles each two of which meet in one task.
    """
    if not 0 <= distance <= 3:
        raise ValueError("variants find fingerprints at most three bits apart")
    keyed = prints.select(F.explode(variants()).alias("key"), "print")
    schema = "a long, b long, open long"
    found = stored(keyed.repartitionByRange("key", "print").sortWithinPartitions("key", "print").mapInArrow(
        compare(distance, tile, False), schema), "close-fingerprints")
    rest = found.where("open is not null").select(F.col("open").alias("key"), F.col("a").alias("print"))
    sized = with_group_values(rest, ["key"], rest.count(), tiles=F.ceil(F.count(F.lit(1)) / tile))
    own = F.pmod(F.xxhash64("print"), F.col("tiles"))
    met = sized.withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0L, tiles - 1)"))).where("tiles = 1 or own <> other")
    dealt = met.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "print")
    late = dealt.repartition("key").sortWithinPartitions("key").mapInArrow(compare(distance, tile, True), schema)
    return found.where("open is null").select("a", "b").unionByName(late.select("a", "b"))


def group_by_simhash(docs: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Texts are lower-cased (A-Z) and cut into words at ASCII white space. Documents whose fingerprints differ in ``distance`` bits
    (up to 3) or less are linked; ``component_id`` is the least id that links reach, the document's own included.

    Texts that are null, empty or without words share the fingerprint 0 and are linked like any others. Repeated rows stay. Null ids
    stay null and never serve as ``component_id``, which is null for groups of such rows only. An empty table gives an empty table;
    other columns are left out.
    """
    marked = stored(fingerprints(docs.select("doc_id", "text")), "fingerprints")
    prints = stored(marked.groupBy("print").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    groups = connected_components(close_links(prints.select("print"), distance))
    placed = stored(prints.join(groups, prints["print"] == groups.node, "left").select(
        "print", "least", F.coalesce("component", "print").alias("component")), "fingerprint-groups")
    firsts = with_group_values(placed, ["component"], placed.count(), component_id=F.min("least"))
    return marked.join(firsts.select("print", "component_id"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the group of near duplicates it belongs to."""
    return group_by_simhash(documents(spark, folder))
