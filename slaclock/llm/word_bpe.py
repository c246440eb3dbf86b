"""Encoding and decoding with a word-level byte-pair vocabulary, over all documents of a table.

Frequent words are compiled with their ids into a lexicon (see ``lexicon``) that every executor maps into
memory. Words that it lacks are merged pair by pair, exactly as the vocabulary's merges say.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slaclock.llm.lexicon import compile_lexicon, open_lexicon
from slaclock.llm.packing import byte_letters
from slaclock.llm.tables import documents, most_frequent, tokenizer_folder, write_shared
from slaclock.llm.textarrays import slices

LEXICON_WORDS = 65_536
COUNTED_AT_ONCE = 400_000
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: Ends a word while it is merged. Texts are lower-cased first, so no text holds it.
END = "Z"


class WordMerger:
    """The vocabulary file's merges, applied to many words at once."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, suffix, letters = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"], byte_letters()
        steps = [t["type"] for t in spec["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError(f"{path}: made for vocabularies of composed, lower-case words, not {steps}")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in (vocab | self.special).items():
            self.tokens[i] = token
        ranks: dict[bytes, int] = {}
        ids: list[int] = []

        def add(token: str, ends: bool) -> None:
            ranks[bytes(letters[c] for c in token) + END.encode() * ends] = len(ids)
            ids.append(vocab.get(token + suffix * ends, -1))

        for ends in (False, True):
            for letter in letters:
                add(letter, ends)
        for merge in spec["model"]["merges"]:
            token = "".join(merge if isinstance(merge, list) else merge.split(" "))
            add(token.removesuffix(suffix), token.endswith(suffix))
        self.ids = np.array(ids, np.int64)
        self.ends = np.zeros(len(ids), bool)
        self.ends[[i for token, i in ranks.items() if token.endswith(END.encode())]] = True
        self.ends[ranks[END.encode()]] = False
        self.encoding = tiktoken.Encoding("words", pat_str=f"[^{END}]+{END}", mergeable_ranks=ranks, special_tokens={})

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words, how many belong to each)."""
        found = np.array(self.encoding.encode_ordinary(END.join([*words, ""])), np.int64)
        last = np.flatnonzero(self.ends[found]) if len(found) else np.empty(0, np.int64)
        return self.ids[found], np.diff(last, prepend=-1)


def chunks_of(text: str, special: dict[str, int]) -> list[str]:
    """The text, composed and lower-cased, cut at spaces and line ends; special tokens as ``Z`` and their id."""
    if special and any(s in text for s in special):
        cut = regex.split("(" + "|".join(map(regex.escape, special)) + ")", text)
        return [c for i, part in enumerate(cut) for c in ([END + str(special[part])] if i % 2 else chunks_of(part, {}))]
    text = unicodedata.normalize("NFC", text)
    # Lower-casing a letter must not depend on its neighbours, as it does for a final sigma.
    return text.replace("Σ", "σ").lower().replace("\n", " ").split(" ")


def numbered(items: Iterator[str]) -> tuple[dict[str, int], np.ndarray]:
    """Distinct items with a number each, and the numbers of all."""
    seen: dict[str, int] = {}
    return seen, np.array([seen.setdefault(x, len(seen)) for x in items], np.int64)


def spread(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """values[start:start+count] of every pair, one after another."""
    begin = np.cumsum(counts) - counts
    return values[np.arange(counts.sum()) + np.repeat(starts - begin, counts)]


class WordEncoder:
    def __init__(self, path: str, lexicon: str):
        self.merger, self.lexicon = WordMerger(path), open_lexicon(lexicon)

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, first, count) for distinct words: by the lexicon, or merged where it has none."""
        data = [w.encode() for w in words]
        ends = np.cumsum([len(w) for w in data], dtype=np.int64)
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        rank = self.lexicon.find(np.frombuffer(b"".join(data), np.uint8), starts, ends)
        new = np.flatnonzero(rank < 0)
        merged, sizes = self.merger.merge([words[i] for i in new])
        first, count = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        known = rank >= 0
        first[known] = self.lexicon.bounds[rank[known]]
        count[known] = self.lexicon.bounds[rank[known] + 1] - first[known]
        first[new], count[new] = len(self.lexicon.ids) + np.cumsum(sizes) - sizes, sizes
        return np.concatenate([self.lexicon.ids, merged]), first, count

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, how many belong to each)."""
        cut = [chunks_of(t or "", self.merger.special) for t in texts]
        chunks, chunk_of = numbered(c for text in cut for c in text)
        found = [[] if c.startswith(END) else WORD.findall(c) for c in chunks]
        words, word_of = numbered(w for chunk in found for w in chunk)
        ids, first, count = self.words(list(words))
        per_chunk = np.array([len(f) for f in found], np.int64)
        chunk_ids = spread(ids, first[word_of], count[word_of])
        sums = np.concatenate([[0], np.cumsum(count[word_of])]).astype(np.int64)
        edges = np.concatenate([[0], np.cumsum(per_chunk)]).astype(np.int64)
        starts, sizes = sums[edges[:-1]], sums[edges[1:]] - sums[edges[:-1]]
        extra = [(i, int(c[1:])) for c, i in chunks.items() if c.startswith(END)]
        for n, (i, token) in enumerate(extra):
            starts[i], sizes[i] = len(chunk_ids) + n, 1
        chunk_ids = np.concatenate([chunk_ids, np.array([t for _, t in extra], np.int64)])
        total = np.concatenate([[0], np.cumsum(sizes[chunk_of])]).astype(np.int64)
        ends = np.cumsum([0, *map(len, cut)])
        return spread(chunk_ids, starts[chunk_of], sizes[chunk_of]), np.diff(total[ends])


def frequent_words(docs: DataFrame, limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all documents.

    Each task counts up to ``COUNTED_AT_ONCE`` distinct words before it passes their counts on, without
    words met only once until then. So a count may be low by a little, which changes no ids.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def passed() -> pa.RecordBatch:
            words: Counter[str] = Counter()
            for chunk, n in counts.items():
                for word in WORD.findall(chunk):
                    words[word] += n
            kept = {w: n for w, n in words.items() if n > 1}
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(list(kept), pa.string()), pa.array(list(kept.values()), pa.int64())],
                                              names=["word", "n"])

        for batch in batches:
            for part in slices(batch):
                for text in part.column("text").to_pylist():
                    counts.update(chunks_of(text or "", {}))
                if len(counts) > COUNTED_AT_ONCE:
                    yield passed()
        yield passed()

    counted = docs.select("text").mapInArrow(task, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return most_frequent(counted, limit)


def share_lexicon(spark: SparkSession, tokenizer: str, words: list[str]) -> str:
    """Compile ``words`` with their ids and hand the file to all executors; returns its name there."""
    ids, counts = WordMerger(tokenizer).merge(words)
    ends = np.cumsum(counts)
    data = compile_lexicon({w.encode(): ids[end - n:end].tolist() for w, n, end in zip(words, counts, ends)})
    path = write_shared(spark, f"lexicon-{os.urandom(8).hex()}.npy", data)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_documents(docs: DataFrame, tokenizer: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``docs`` with ``ids`` (binary: little-endian unsigned 32-bit token ids) and ``n_tokens``.

    The ids are those of the tokenizer file without added special tokens. A null or empty text has
    none. Every row is encoded by itself, so repeated rows, null ids and other columns pass unchanged; input
    columns called ``ids`` or ``n_tokens`` are replaced. An empty table gives an empty table. ``lexicon_words`` bounds the
    lexicon, which affects speed only.
    """
    docs = docs.drop("ids", "n_tokens")
    name = share_lexicon(docs.sparkSession, tokenizer, frequent_words(docs, lexicon_words))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer, SparkFiles.get(name))
        for batch in batches:
            for part in slices(batch):
                ids, counts = encoder.encode(part.column("text").to_pylist())
                bounds = np.concatenate([[0], np.cumsum(counts)]) * 4
                packed = pa.Array.from_buffers(pa.large_binary(), part.num_rows, [
                    None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, packed, pa.array(counts, pa.int64())],
                                                 names=[*part.schema.names, "ids", "n_tokens"])

    schema = StructType([*docs.schema.fields]).add("ids", "binary").add("n_tokens", "long")
    return docs.mapInArrow(task, schema)


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with ``decoded``: the tokens of its ``ids`` as the vocabulary writes them, joined by spaces.

    Null ids give a null; empty ones an empty text. An input column called ``decoded`` is replaced.
    """
    encoded = encoded.drop("decoded")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(WordMerger(tokenizer).tokens, pa.string())
        for batch in batches:
            for part in slices(batch, "ids", 4 << 20):
                column = part.column("ids")
                sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False) // 4
                ids = np.frombuffer(b"".join(x or b"" for x in column.to_pylist()), "<u4")
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32),
                                                      tokens.take(pa.array(ids)))
                joined = pc.if_else(column.is_null(), pa.scalar(None, pa.string()), pc.binary_join(lists, " "))
                yield pa.RecordBatch.from_arrays([*part.columns, joined],
                                                 names=[*part.schema.names, "decoded"])

    return encoded.mapInArrow(task, StructType([*encoded.schema.fields]).add("decoded", "string"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of tokens and digests of its ids and of the text decoded from them."""
    tokenizer = f"{tokenizer_folder()}/word_bpe_49k.json"
    encoded = encode_documents(documents(spark, folder).select("doc_id", "text"), tokenizer).drop("text")
    return decode_documents(encoded, tokenizer).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
