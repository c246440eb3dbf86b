"""Packing and word encoding against the tokenizers library itself."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from slaclock.llm.lexicon import compile_lexicon, open_lexicon
from slaclock.llm.packing import Packer, pack_documents
from slaclock.llm.tables import tokenizer_folder
from slaclock.llm.word_bpe import decode_documents, encode_documents


def tokenizer(name):
    path = os.path.join(tokenizer_folder(), name)
    found = Tokenizer.from_file(path)
    found.no_truncation()
    found.no_padding()
    return path, found


@pytest.fixture(scope="module")
def odd_texts(spark, sf01):
    """Documents and made-up texts that tokenizers treat differently."""
    made_up = [None, "", " ", "\n\n  x", "İstanbul ΟΔΟΣ ΣΑΣ. don't I'LL we've", "<|endoftext|> a <|startoftext|>b<|endoftext|>",
               "tab\tand\x1cseparators\x85 \xa0here 　", "é é ﬁ Å ǆ", "日本語 テスト 12345 ½ ²", "👩‍👩‍👧 🎉!!!", "Z ZZ zZ 'Zs",
               "\x00 null \x07", "a" * 5000, "x " * 3000, "  trailing   "]
    texts = [r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").select("text").collect()]
    return list(enumerate(made_up + texts))


def test_word_encoding_matches_the_library(doc_rows, odd_texts):
    path, library = tokenizer("word_bpe_49k.json")
    docs = doc_rows(odd_texts)
    got = {r.doc_id: r for r in decode_documents(encode_documents(docs, path, 500), path).collect()}
    for doc, text in odd_texts:
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[doc].ids, "<u4").tolist() == want, text
        assert got[doc].n_tokens == len(want)
        assert got[doc].decoded == library.decode(want, skip_special_tokens=False)


def test_lexicon_finds_its_words_only(tmp_path):
    rnd = random.Random(5)
    words = {"".join(rnd.choice("abé") for _ in range(rnd.randint(1, 7))).encode(): [i, i + 1][:1 + i % 2] for i in range(400)}
    path = tmp_path / "lexicon.npy"
    path.write_bytes(compile_lexicon(words))
    lexicon = open_lexicon(str(path))
    asked = [*words, b"zzz", b"abababab", b"q"]
    ends = np.cumsum([len(w) for w in asked])
    rank = lexicon.find(np.frombuffer(b"".join(asked), np.uint8), np.append(0, ends[:-1]), ends)
    for word, r in zip(asked, rank):
        assert (lexicon.ids[lexicon.bounds[r]:lexicon.bounds[r + 1]].tolist() if r >= 0 else None) == words.get(word)


def test_packed_pieces(doc_rows, odd_texts):
    path, library = tokenizer("byte_bpe_50k.json")
    rows = pack_documents(doc_rows(odd_texts), path).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, text in odd_texts:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        found = sorted(pieces[doc], key=lambda r: r.piece)
        assert [r.piece for r in found] == list(range(-(-len(ids) // 1024)))
        assert [r.length for r in found[1:]] == [1024] * (len(found) - 1)
        at = 0
        for r in found:
            assert r.start == at
            at += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:at], "<u4").tobytes())
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= 1.03 * sum(r.length for r in rows) / 1024 + 1


def test_packer_closes_the_fullest_bin():
    packer = Packer(10, 2, 0)
    assert [packer.place(s) for s in (6, 7, 8, 4, 2, 10)] == [(0, 0), (1, 0), (2, 0), (0, 6), (2, 8), (3, 0)]


def test_empty_tables(doc_rows):
    assert pack_documents(doc_rows([]), tokenizer("byte_bpe_50k.json")[0]).collect() == []
    assert encode_documents(doc_rows([]), tokenizer("word_bpe_49k.json")[0]).collect() == []


def test_long_white_space_is_packed_as_the_library_encodes_it(doc_rows):
    """A made-up text with two million spaces."""
    path, library = tokenizer("byte_bpe_50k.json")
    text = "a " + " " * 2_000_000 + "x"
    want = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4")
    pieces = sorted(pack_documents(doc_rows([(1, text)]), path).collect(), key=lambda r: r.start)
    assert [(r.length, r.ids_crc32) for r in pieces] == [(r.length, zlib.crc32(want[r.start:r.start + r.length])) for r in pieces]
    assert sum(r.length for r in pieces) == len(want)
