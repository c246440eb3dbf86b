"""Document fingerprints from closed syncmers.

A k-mer is a closed syncmer if its least inner substring lies at its start or end. That depends on the
k-mer alone, so texts that share a passage select the same k-mers in it, whatever stands around. A
fingerprint keeps the least syncmer of each of ``BINS`` classes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slaclock.llm.tables import documents, identified, stored
from slaclock.llm.textarrays import BYTE_CODES, WORD_BASE, mix, power, rolling, slices, sliding_min, utf8

KMER = 20
INNER = 8
BINS = 64
EMPTY = 0xFFFF


def syncmers(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, byte position, hash) of every closed syncmer."""
    data, offsets = utf8(column)
    none = np.empty(0, np.int64)
    if len(data) < KMER:
        return none, none, none.astype(np.uint64)
    inner = rolling(BYTE_CODES[data], INNER, WORD_BASE)
    order = mix(inner)
    least = sliding_min(order, KMER - INNER + 1)
    chosen = (least == order[:len(least)]) | (least == order[KMER - INNER:])
    at = np.flatnonzero(chosen)
    text = np.searchsorted(offsets, at, side="right") - 1
    whole = at + KMER <= offsets[text + 1]
    at, text = at[whole], text[whole]
    # Two spans that overlap by a little cover the k-mer, so its hash needs no pass of its own.
    kmers = mix(inner[at] + inner[at + 6] * power(WORD_BASE, 31) + inner[at + KMER - INNER] * power(WORD_BASE, 57))
    return text, at - offsets[text], kmers


def sketches(column: pa.Array) -> np.ndarray:
    """A row of ``BINS`` 16-bit numbers per text; ``EMPTY`` marks classes without a syncmer.

    A text too short to hold a syncmer is represented by all of its bytes; an empty one by nothing.
    """
    text, _, kmers = syncmers(column)
    out = np.full((len(column), BINS), EMPTY, np.uint16)
    if len(text):
        key = (text << 6) | (kmers & np.uint64(BINS - 1)).astype(np.int64)
        order = np.lexsort((kmers, key))
        key, kmers = key[order], kmers[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        # The least k-mer of a class starts with zeros: its number comes from a further mixing.
        out.reshape(-1)[key[first]] = mix(kmers[first]) % np.uint64(EMPTY)
    for row in np.flatnonzero((out == EMPTY).all(axis=1)).tolist():
        whole = (column[row].as_py() or "").encode()
        if whole:
            digest = hashlib.blake2b(whole, digest_size=8).digest()
            out[row, digest[0] % BINS] = int.from_bytes(digest[1:], "little") % EMPTY
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of the classes used by either text that hold the same syncmer; 1 for two empty texts."""
    used = ((a != EMPTY) | (b != EMPTY)).sum(axis=1)
    same = ((a == b) & (a != EMPTY)).sum(axis=1)
    return np.where(used == 0, 1.0, same / np.maximum(used, 1))


def as_text(sketch: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in sketch.astype(">u2")], pa.string())


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with ``fingerprint``: 4 hexadecimal digits per class.

    Equal texts get equal fingerprints; a null text counts as empty. Every row is treated by itself, so
    repeated rows, null ids and other columns pass unchanged; an input column called ``fingerprint`` is
    replaced. An empty table gives an empty table.
    """
    docs = docs.drop("fingerprint")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([*part.columns, as_text(sketches(part.column("text")))],
                                                 names=[*part.schema.names, "fingerprint"])

    return docs.mapInArrow(task, StructType([*docs.schema.fields]).add("fingerprint", "string"))


def anchors(docs: DataFrame) -> DataFrame:
    """(doc_id, kmer, nth, at): every syncmer of each text with its byte position; ``nth`` counts those that repeat in the text."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                text, at, kmers = syncmers(part.column("text"))
                order = np.lexsort((at, kmers, text))
                text, at, kmers = text[order], at[order], kmers[order]
                first = np.append(True, (text[1:] != text[:-1]) | (kmers[1:] != kmers[:-1]))[:len(text)]
                nth = np.arange(len(text)) - np.maximum.accumulate(np.where(first, np.arange(len(text)), 0))
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(text)), pa.array(kmers.view(np.int64)), pa.array(nth), pa.array(at)],
                                                 names=["doc_id", "kmer", "nth", "at"])

    return docs.select("doc_id", "text").mapInArrow(task, f"doc_id {id_type}, kmer long, nth long, at long")


def shared_stretches(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Where the texts of given ``pairs`` (left, right: values of ``doc_id``) agree: left, right, left_start, right_start, length in bytes.

    Equal syncmers are joined and chained where their positions differ by the same number. A syncmer depends on its own bytes alone, so every
    stretch of ``KMER + 2 * INNER`` equal bytes holds one; a reported stretch is equal throughout and may miss up to
    ``KMER - INNER`` bytes at either end. What a text repeats is matched in the order of its occurrences.

    Pairs with a null or unknown id and texts that are null or short give no rows; repeated pairs count once. Ids in ``pairs`` must name one text each.
    """
    wanted = pairs.select("left", "right").where("left is not null and right is not null").distinct()
    used = wanted.select(F.explode(F.array("left", "right")).alias("doc_id")).distinct()
    found = stored(anchors(docs.join(used, "doc_id", "left_semi")), "anchors")
    side = lambda name: found.select(F.col("doc_id").alias(name), "kmer", "nth", F.col("at").alias(f"{name}_start"))
    met = wanted.join(side("left"), "left").join(side("right"), ["right", "kmer", "nth"]).withColumn("shift", F.col("right_start") - F.col("left_start"))
    line = Window.partitionBy("left", "right", "shift").orderBy("left_start")
    apart = F.coalesce(F.col("left_start") - F.lag("left_start").over(line) > KMER - INNER, F.lit(True))
    chained = met.withColumn("new", apart.cast("int")).withColumn("stretch", F.sum("new").over(line))
    return chained.groupBy("left", "right", "shift", "stretch").agg(
        F.min("left_start").alias("left_start"), F.min("right_start").alias("right_start"),
        (F.max("left_start") - F.min("left_start") + KMER).alias("length")).drop("shift", "stretch")


RESULT = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    part = len(text) // 4
    return text[:len(text) - part] + following[:part]


def compare(ids: pa.Array, texts: list[str], following: list[str], sketch: np.ndarray, next_sketch: np.ndarray) -> pa.RecordBatch:
    changed = [edited(a, b) for a, b in zip(texts, following)]
    changed_sketch = sketches(pa.array(changed, pa.string()))
    return pa.RecordBatch.from_arrays(
        [ids, pa.array([len(t) for t in texts], pa.int64()), pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed]),
         as_text(sketch), as_text(changed_sketch), pa.array(likeness(sketch, changed_sketch)), pa.array(likeness(sketch, next_sketch))],
        names=["doc", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """How far fingerprints tell a slightly edited text from an unrelated one, per document.

    The edited text takes its last quarter from the next document by ``doc_id`` (the last document takes it from the
    first). Returns doc_id, n_chars, the edited text's digest, both fingerprints, and the likeness to the
    edited text and to the next document.

    The table is sorted once over all executors; only the first and last text of each partition are matched
    afterwards. A null text counts as empty; a null id comes last; rows that repeat an id follow each other, by
    a hash of their text. An empty table gives an empty table.
    """
    ordered = identified(docs.select("doc_id", "text")).select("doc", "tag", "text").repartitionByRange("doc", "tag").sortWithinPartitions(
        "doc", "tag", "text")
    edge = "part int, first_text string, last_doc long, last_text string"

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = held = None
        for batch in batches:
            for part in slices(batch):
                texts, ids = part.column("text").to_pylist(), part.column("doc")
                sketch = sketches(part.column("text"))
                if held is None:
                    first = texts[0]
                else:
                    texts, sketch = [held[1], *texts], np.concatenate([held[2], sketch])
                    ids = pa.concat_arrays([held[0], ids])
                if len(texts) > 1:
                    done = compare(ids.slice(0, len(texts) - 1), texts[:-1], texts[1:], sketch[:-1], sketch[1:])
                    blank = [pa.nulls(done.num_rows, t) for t in (pa.int32(), pa.string(), pa.int64(), pa.string())]
                    yield pa.RecordBatch.from_arrays([*done.columns, *blank], names=names)
                held = ids.slice(len(texts) - 1), texts[-1], sketch[-1:]
        if held:
            none = [pa.nulls(1, t) for t in (pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64())]
            yield pa.RecordBatch.from_arrays([
                *none, pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([first]), held[0].cast(pa.int64()),
                pa.array([held[1]])], names=names)

    schema = f"doc long, {RESULT}, {edge}"
    names = [c.split()[0] for c in schema.split(", ")]
    found = stored(ordered.mapInArrow(task, schema), "neighbours")
    inside = found.where("part is null").select(*names[:7])
    # One row per partition of the sorted table, however many documents there are.
    row = Window.orderBy("part")
    ring = found.where("part is not null").select(
        "last_doc", "last_text", F.coalesce(F.lead("first_text").over(row), F.first("first_text").over(row)).alias("next_text"))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketch, following = sketches(batch.column("last_text")), sketches(batch.column("next_text"))
            yield compare(batch.column("last_doc"), batch.column("last_text").to_pylist(), batch.column("next_text").to_pylist(),
                          sketch, following)

    every = inside.unionByName(ring.mapInArrow(close, f"doc long, {RESULT}"))
    return every.withColumn("doc_id", F.expr(f"nullif(doc, {2**63 - 1})")).select("doc_id", *names[1:7])


def fingerprints_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and with the next document."""
    return compare_neighbours(documents(spark, folder))
