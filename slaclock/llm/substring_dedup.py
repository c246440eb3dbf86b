"""Removal of long word passages that already occurred earlier in the corpus.

Windows of ``window`` words that follow each other and share their least k-mer form one run, so
only runs are shuffled, and those with equal content repeat. Runs that share the k-mer but differ in content
are opened into single windows and compared again. Every run keeps its source coordinates
(document, first word), which decide what came first.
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

WINDOW = 20


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, plain_spaces: bool = False) -> DataFrame:
    """``docs`` without the words of every passage of ``window`` words that starts earlier in the corpus.

    Earlier means a smaller ``doc_id``, or the same document and a smaller position; all passages are
    judged on the input. Adds ``n_words`` and ``n_removed``. White space around kept words stays as it
    is; with ``plain_spaces`` the kept words are joined by single spaces instead.

    A null text counts as empty and stays null unless ``plain_spaces`` is set. Texts shorter than the
    window stay whole. Rows without an id are documents of their own and come last; rows that repeat an
    id and its text are one document and get one result. An empty table gives an empty table. Input columns called
    ``n_words`` or ``n_removed`` are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    rule = Rule("words", window, min(6, window), True, (1,))
    found = with_repeats(docs, rule)
    kept = StructType().add("kept", "string").add("n_words", "long").add("n_removed", "long").add(
        "rest", found.schema["rest"].dataType)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield cut(part, window, plain_spaces)

    done = found.mapInArrow(task, kept)
    text = F.col("kept") if plain_spaces else F.when(~F.col("rest.no_text"), F.col("kept"))
    columns = [text.alias("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in docs.columns]
    return done.select(*columns, "n_words", "n_removed")


def cut(part: pa.RecordBatch, window: int, plain_spaces: bool) -> pa.RecordBatch:
    units = Units(part.column("text"), "words")
    words, data = units.words, units.data
    gone = covered(part, units, window)
    sums = np.concatenate([[0], np.cumsum(gone)])
    removed = sums[words.bounds[1:]] - sums[words.bounds[:-1]]
    text = np.repeat(np.arange(part.num_rows), np.diff(words.bounds))
    if plain_spaces:
        kept = np.flatnonzero(~gone)
        more = np.zeros(len(kept), bool)
        more[:-1] = text[kept[1:]] == text[kept[:-1]]
        begin, end = words.start[kept], words.end[kept] + more
        data = data.copy()
        data[words.end[kept[more]]] = 0x20
        keep = _inside(begin, end, len(data))
    else:
        lost = np.flatnonzero(gone)
        after = np.append(words.start[1:], len(data))
        keep = ~_inside(words.start[lost], np.minimum(after[lost], words.offsets[text[lost] + 1]), len(data))
    places = np.concatenate([[0], np.cumsum(keep)])[words.offsets]
    kept_text = pa.Array.from_buffers(pa.large_string(), part.num_rows, [
        None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(data[keep])])
    return pa.RecordBatch.from_arrays(
        [kept_text.cast(pa.string()), pa.array(np.diff(words.bounds)), pa.array(removed), part.column("rest")],
        names=["kept", "n_words", "n_removed", "rest"])


def _inside(begin: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    edges = np.bincount(begin, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(edges)[:size] > 0


def repeated_passages_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many a repeated passage covers, and a digest of the words that stay."""
    docs = documents(spark, folder).select("doc_id", "text")
    kept = remove_repeated_passages(docs, plain_spaces=True)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
