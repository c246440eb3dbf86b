"""Language identification by held-out accuracy, fingerprints by a plain reading of their rule."""

import hashlib
import random

from slaclock.llm.fingerprints import compare_neighbours, fingerprint_documents
from slaclock.llm.language_id import (
    identify_language, keep_known_languages, language_of_documents, learn_filters,
)


def test_held_out_accuracy(spark, sf01):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in language_of_documents(spark, sf01).collect() if r.held_out]
    assert len(rows) > 200
    assert sum(r.lang_pred == truth[r.doc_id] for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_and_columns(spark):
    docs = spark.createDataFrame([(1, "the house and the garden " * 5, "en", 1.0), (2, "das haus und der garten " * 5, "de", 2.0),
                                  (3, None, "en", 3.0), (4, "123 -- !!", None, 4.0), (5, "", "de", 5.0), (6, "the garden", None, None)],
                                 "doc_id long, text string, lang string, score double")
    filters = learn_filters(docs)
    got = {r.doc_id: r for r in identify_language(docs, filters).collect()}
    assert [got[i].lang_pred for i in range(1, 7)] == ["en", "de", "und", "und", "und", "en"]
    assert sorted(r.doc_id for r in keep_known_languages(docs).collect()) == [1, 2, 6]
    assert keep_known_languages(docs).columns == docs.columns
    none = learn_filters(docs.where("lang is null"))
    assert {r.lang_pred for r in identify_language(docs, none).collect()} == {"und"}
    assert keep_known_languages(docs.limit(0)).collect() == []


def test_any_number_of_languages(spark):
    """Made-up languages, each with words of its own."""
    rnd = random.Random(3)
    words = {f"l{i:03}": ["".join(rnd.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(20)] for i in range(130)}
    docs = spark.createDataFrame([(i, " ".join(w), lang) for i, (lang, w) in enumerate(words.items())], "doc_id long, text string, lang string")
    got = identify_language(docs, learn_filters(docs)).collect()
    assert len(got) == 130 and all(r.lang_pred == r.lang for r in got)


def test_neighbours_match_a_plain_reading(spark, doc_rows, sf01):
    made_up = [(5, None), (7, ""), (9, "héé"), (11, "same text here, twice over and over"), (12, "same text here, twice over and over"), (14, "x" * 90)]
    rows = made_up + [(r.doc_id + 100, r.text) for r in spark.read.parquet(f"{sf01}/documents.parquet").limit(150).collect()]
    got = {r.doc_id: r for r in compare_neighbours(doc_rows(rows)).collect()}
    rows = sorted((d, t or "") for d, t in rows)
    assert len(got) == len(rows)
    for (doc, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        part = len(text) // 4
        changed = text[:len(text) - part] + after[:part]
        assert (got[doc].n_chars, got[doc].edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
    assert got[11].fingerprint == got[12].fingerprint and got[11].near_next == 1
    long = [r for r in got.values() if r.n_chars > 800]
    assert sum(r.near_edited for r in long) / len(long) > 0.5 > 0.2 > sum(r.near_next for r in long) / len(long)
    plain = {r.doc_id: r.fingerprint for r in fingerprint_documents(doc_rows(rows)).collect()}
    assert plain == {d: r.fingerprint for d, r in got.items()}


def test_no_and_repeated_documents(doc_rows):
    assert compare_neighbours(doc_rows([])).collect() == []
    got = compare_neighbours(doc_rows([(1, "one text"), (1, "one text"), (None, "two")])).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in got) == [(0, 3), (1, 8), (1, 8)]
