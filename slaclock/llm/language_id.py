"""Language identification with bit-sliced Bloom filters of character n-grams.

One table serves all languages: a slot holds one bit per language, so reading an n-gram's slots and
combining them with *and* returns every language that contains it. The share of a text's n-grams that a
language contains, less what its filter would claim by chance, decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slaclock.llm.tables import documents
from slaclock.llm.textarrays import BYTE_CODES, WORD_BASE, mix, rolling, slices, utf8

UNKNOWN = "und"
SIZE = 4
SLOTS = 1 << 20
PROBES = 3
SAMPLE_PER_LANGUAGE = 2_000
NGRAMS_PER_LANGUAGE = 50_000
#: An n-gram belongs to a language where it is at least this share of its highest frequency in any language.
SHARE_OF_TOP = 0.25
LEAST_SCORE = 0.2
LETTERS = np.full(256, 0x20, np.uint8)
LETTERS[0x61:0x7B] = np.arange(0x61, 0x7B)
LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)
LETTERS[0x80:] = np.arange(0x80, 0x100)


@dataclass(frozen=True)
class LanguageFilters:
    """languages: their names; table: per 64 languages a row with one bit per language and slot; chance: false positives per language."""

    languages: tuple[str, ...]
    table: np.ndarray
    chance: np.ndarray


def ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text) of every n-gram of letters and spaces; texts are padded with spaces."""
    data, offsets = utf8(pc.utf8_lower(pc.fill_null(column, "")))
    counts = np.diff(offsets)
    text = np.repeat(np.arange(len(counts)), counts)
    pad = SIZE - 1
    padded = np.full(len(data) + pad * (len(counts) + 1), 0x20, np.uint8)
    padded[np.arange(len(data)) + pad * (text + 1)] = LETTERS[data]
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    owner = np.repeat(np.arange(len(counts)), counts + pad)[:len(padded) - SIZE + 1]
    grams = mix(rolling(BYTE_CODES[padded], SIZE, WORD_BASE)[:len(owner)])
    # Mostly spaces says nothing of a language.
    letters = padded != 0x20
    filled = (letters[:-3].astype(np.int8) + letters[1:-2] + letters[2:-1] + letters[3:])[:len(owner)] >= 2
    return grams[filled], owner[filled]


def probes(grams: np.ndarray) -> Iterator[np.ndarray]:
    for n in range(PROBES):
        yield ((grams >> np.uint64(20 * n)) & np.uint64(SLOTS - 1)).astype(np.int64)


def learn_filters(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageFilters:
    """Filters from (doc_id, text, lang) rows; rows without text or language teach nothing.

    About ``per_language`` documents of each language are read, chosen by a hash of their id, and the
    ``NGRAMS_PER_LANGUAGE`` most frequent n-grams of each are kept. The filters take 8 MB for every 64 languages.
    """
    rows = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = rows.groupBy("lang").count().collect()
    if not sizes:
        return LanguageFilters((), np.zeros((0, SLOTS), np.uint64), np.zeros(0))
    scale = 1_000_000
    parts = labelled.sparkSession.createDataFrame(
        [(r.lang, min(scale, scale * per_language // r["count"] + 1)) for r in sizes], "lang string, part long")
    chosen = rows.join(F.broadcast(parts), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(scale)) < F.col("part"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                names = part.column("lang").dictionary_encode()
                grams, text = ngrams(part.column("text"))
                lang = names.indices.to_numpy()[text]
                for i, name in enumerate(names.dictionary.to_pylist()):
                    found, n = np.unique(grams[lang == i], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n, pa.int64())],
                        names=["lang", "gram", "n"])

    counts = chosen.select("text", "lang").mapInArrow(task, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    ranked = counts.withColumn("share", share).withColumn("top", F.max("share").over(Window.partitionBy("gram")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    kept = ranked.where(F.col("share") >= SHARE_OF_TOP * F.col("top")).withColumn("place", place).where(
        F.col("place") <= NGRAMS_PER_LANGUAGE).select("lang", "gram").toArrow()
    languages = tuple(sorted(r.lang for r in sizes))
    table = np.zeros((-(-len(languages) // 64), SLOTS), np.uint64)
    number = pc.index_in(kept.column("lang"), value_set=pa.array(languages, pa.string())).to_numpy()
    for slot in probes(kept.column("gram").to_numpy().view(np.uint64)):
        np.bitwise_or.at(table, (number // 64, slot), np.uint64(1) << (number % 64).astype(np.uint64))
    filled = np.array([np.count_nonzero(table[i // 64] & np.uint64(1 << i % 64)) / SLOTS for i in range(len(languages))])
    return LanguageFilters(languages, table, filled ** PROBES)


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, judged by the whole text alone.

    ``score`` (0 to 1) is the share of the text's n-grams known to the predicted language, corrected for
    chance. A text that is null or has no letters is ``und`` with score 0, as is every text if no language was learned.
    Ties go to the first language by name. Other columns pass unchanged; input columns called
    ``lang_pred`` or ``score`` are replaced. An empty table gives an empty table.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in slices(batch):
                pred, score = decide(part.column("text"), known)
                yield pa.RecordBatch.from_arrays([*part.columns, pred, score], names=[*part.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(task, StructType([*docs.schema.fields]).add("lang_pred", "string").add("score", "double"))


def decide(column: pa.Array, known: LanguageFilters) -> tuple[pa.Array, pa.Array]:
    rows = len(column)
    grams, text = ngrams(column)
    total = np.maximum(np.bincount(text, minlength=rows), 1)
    shares = np.zeros((max(len(known.languages), 1), rows))
    for i, chance in enumerate(known.chance):
        if i % 64 == 0:
            found = np.full(len(grams), np.uint64(2**64 - 1))
            for slot in probes(grams):
                found &= known.table[i // 64][slot]
        hits = np.bincount(text, weights=(found >> np.uint64(i % 64)) & np.uint64(1), minlength=rows) / total
        shares[i] = np.clip((hits - chance) / (1 - min(chance, 0.999)), 0, 1)
    best = shares.argmax(axis=0)
    lettered = pc.match_substring_regex(pc.fill_null(column, ""), r"\p{L}").to_numpy(zero_copy_only=False).astype(bool)
    lettered &= len(known.languages) > 0
    names = pa.array([*known.languages, UNKNOWN])
    return (names.take(pa.array(np.where(lettered, best, len(known.languages)))),
            pa.array(np.where(lettered, shares[best, np.arange(rows)], 0.0)))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning, to measure accuracy on it."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = documents(spark, folder)
    filters = learn_filters(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(docs.select("doc_id", "text"), filters).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without documents in no known language: no letters, or hardly an n-gram of any language."""
    filters = learn_filters(docs)
    judged = identify_language(docs.select(F.struct("*").alias("row"), "text"), filters)
    if filters.languages:
        judged = judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE))
    return judged.select("row.*")
