"""Removal of byte strings that occur more than once in the corpus.

Neighbouring 200-byte strings that share their least k-mer form one run, which is hashed as a whole. Runs with equal hashes repeat; runs that
share the k-mer alone are cut shorter and compared again, down to single strings. Only hashes and places are shuffled and
sorted by Spark, which spills to disk, so the corpus may be far larger than memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slaclock.llm.repeats import Rule, Units, covered, with_repeats
from slaclock.llm.tables import documents
from slaclock.llm.textarrays import slices

LENGTH = 200


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``kept`` (binary) instead of ``text``: the UTF-8 bytes outside repeated strings.

    A byte goes if any string of ``length`` bytes over it also starts elsewhere in the corpus, the same
    document included. Adds ``n_bytes``, ``n_removed`` and ``n_spans`` (stretches removed). A cut may fall inside
    a character, hence the binary type.

    A null text counts as empty; shorter texts stay whole. Rows that repeat an id and its text are one
    document: they do not repeat each other. Rows without an id are documents of their own. An empty table gives an
    empty table. Input columns with the names of the added ones are replaced.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    rule = Rule("bytes", length, min(24, length), False, (min(16, length), 1))
    found = with_repeats(docs, rule)
    schema = StructType().add("kept", "binary").add("n_bytes", "long").add("n_removed", "long").add(
        "n_spans", "long").add("rest", found.schema["rest"].dataType)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield cut(part, length)

    rest = [F.col("rest").getField(c).alias(c) for c in docs.columns if c != "text"]
    return found.mapInArrow(task, schema).select(*rest, "kept", "n_bytes", "n_removed", "n_spans")


def cut(part: pa.RecordBatch, length: int) -> pa.RecordBatch:
    units = Units(part.column("text"), "bytes")
    gone = covered(part, units, length)
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    first = units.offsets[:-1][np.diff(units.offsets) > 0]
    begins[first] = gone[first]
    count = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[units.offsets])
    places = np.concatenate([[0], np.cumsum(~gone)])[units.offsets]
    kept = pa.Array.from_buffers(pa.large_binary(), part.num_rows, [
        None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(units.data[~gone])])
    return pa.RecordBatch.from_arrays(
        [kept.cast(pa.binary()), pa.array(np.diff(units.offsets)), pa.array(count(gone)), pa.array(count(begins)),
         part.column("rest")], names=["kept", "n_bytes", "n_removed", "n_spans", "rest"])


def repeated_strings_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, how many lie in repeated strings, and a digest of those that stay."""
    found = remove_repeated_strings(documents(spark, folder).select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
