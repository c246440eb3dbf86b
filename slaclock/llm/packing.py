"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slaclock.llm.tables import documents, tokenizer_folder
from slaclock.llm.textarrays import slices

CAPACITY = 1024
END_ID = 2
OPEN_BINS = 8_192
LOOKAHEAD = 32_768
#: White space beyond the fast encoder's reach, and the length from which a text may hold it.
LONG_SPACE, LONG_TEXT = re.compile(r"\s{100000}"), 100_000
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "piece int, start long, length long, ids_crc32 long"


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write the 256 bytes."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_encoder(path: str) -> Callable[[str], list[int]]:
    """Encodes as the byte-level tokenizer in ``path`` does without adding special tokens.

    Where ids follow the order of merges, as in most published vocabularies, a faster encoder over the same
    vocabulary gives the same ids; otherwise, and for texts with very long white space, the tokenizer itself is used.
    """
    @cache
    def tokenizer() -> Tokenizer:
        loaded = Tokenizer.from_file(path)
        loaded.no_truncation()
        loaded.no_padding()
        return loaded

    def exact(text: str) -> list[int]:
        return tokenizer().encode(text, add_special_tokens=False).ids

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, letters = spec["model"], byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    plain = spec["pre_tokenizer"] == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
    if not plain or spec["normalizer"] or merged != sorted(merged):
        return exact
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: exact(text) if len(text) >= LONG_TEXT and LONG_SPACE.search(text) else fast.encode(text, allowed_special="all")


def pieces_of(path: str, capacity: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(path)
        for batch in batches:
            for part in slices(batch):
                rows: list[tuple[int, int, int, int, int]] = []
                for row, text in enumerate(part.column("text").to_pylist()):
                    ids = np.array([*encode(text or ""), end_id], dtype="<u4")
                    ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                    rows += [(row, n, max(0, end - capacity), end - max(0, end - capacity),
                              zlib.crc32(ids[max(0, end - capacity):end])) for n, end in enumerate(ends)]
                row, piece, start, length, crc = map(np.array, zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return task


class Packer:
    """Best fit online with a bounded number of open bins.

    Bit f of ``levels`` is set while a bin with f free places is open, so the tightest bin for an
    item is the lowest set bit from the item's size on. With all bins in use, the fullest closes.
    """

    def __init__(self, capacity: int, open_bins: int, first_id: int):
        self.capacity, self.room = capacity, open_bins
        self.levels, self.next_id = 0, first_id
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, free: int) -> int:
        found = self.bins[free].pop()
        if not self.bins[free]:
            self.levels ^= 1 << free
        return found

    def place(self, size: int) -> tuple[int, int]:
        """(bin, offset) for an item of ``size``, from 1 to the capacity."""
        fitting = self.levels >> size
        if fitting:
            free = (fitting & -fitting).bit_length() - 1 + size
            number = self._take(free)
            self.room += 1
        else:
            if not self.room:
                self._take((self.levels & -self.levels).bit_length() - 1)
                self.room += 1
            free, number = self.capacity, self.next_id
            self.next_id += 1
        left = free - size
        if left:
            self.bins[left].append(number)
            self.levels |= 1 << left
            self.room -= 1
        return number, self.capacity - free


def pack_pieces(capacity: int, open_bins: int, lookahead: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Packs the pieces of a partition, ``lookahead`` at a time with the longest first."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity, open_bins, TaskContext.get().partitionId() << 40)

        def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            sizes = table.column("length").to_numpy()
            order = np.argsort(-sizes, kind="stable")
            places = np.empty((len(sizes), 2), np.int64)
            places[order] = [packer.place(size) for size in sizes[order].tolist()]
            return table.append_column("sequence_id", pa.array(places[:, 0])).append_column(
                "offset", pa.array(places[:, 1])).to_batches()[0]

        held, rows = [], 0
        for batch in batches:
            for first in range(0, batch.num_rows, lookahead):
                part = batch.slice(first, lookahead)
                held.append(part)
                rows += part.num_rows
                if rows >= lookahead:
                    yield packed(held)
                    held, rows = [], 0
        if rows:
            yield packed(held)
    return task


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                   open_bins: int = OPEN_BINS, lookahead: int = LOOKAHEAD) -> DataFrame:
    """One row per piece of each document: where its tokens lie in which training sequence.

    A document is its token ids by the tokenizer file, then ``end_id``. It stays whole unless longer than
    ``capacity``; then it is cut into full pieces, the first of which may be shorter. Columns: doc_id, piece, start
    (the document's ids before it), length, ids_crc32 (of the ids as little-endian 32-bit numbers),
    sequence_id and offset, gapless from 0.

    Texts are tokenised where they are read; only the small piece rows are shuffled, by a hash, so that large
    partitions pack tightly whatever the source files look like. A null text counts as empty and gives
    one piece with the end id. Repeated rows and null ids are packed like any other. An empty table gives an
    empty table. Other columns are left out.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.select("doc_id", "text").mapInArrow(
        pieces_of(tokenizer, capacity, end_id), f"doc_id {id_type}, {PIECES}")
    spread = pieces.withColumn("at", F.xxhash64("doc_id", "piece"))
    ordered = spread.repartition("at").sortWithinPartitions("at", "doc_id", "piece", "ids_crc32", "length").drop("at")
    return ordered.mapInArrow(pack_pieces(capacity, open_bins, lookahead),
                              f"doc_id {id_type}, {PIECES}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(documents(spark, folder), f"{tokenizer_folder()}/byte_bpe_50k.json")
