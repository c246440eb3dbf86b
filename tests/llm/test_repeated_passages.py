"""Both removals of repeated passages against a brute-force reading of their rules."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from slaclock.llm import repeats
from slaclock.llm.substring_dedup import remove_repeated_passages
from slaclock.llm.suffix_dedup import remove_repeated_strings

WORD = re.compile("[^\x20\x09-\x0D]+")


def made_up_texts(seed):
    """Random prose with shared passages, near copies, loops and odd rows; made up for the test."""
    rnd = random.Random(seed)
    words = ["".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 4))) for _ in range(60)]
    prose = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    shared = [prose(n) for n in (12, 25, 40, 70)]
    rows = [(0, None), (1, ""), (2, "  \n "), (3, "a " * 130), (4, "a " * 50 + "b"), (5, "xy" * 400)]
    for i in range(6, 70):
        text = prose(rnd.randint(0, 60))
        for _ in range(rnd.randint(0, 2)):
            text += rnd.choice(["\n", " ", "  \t"]) + rnd.choice(shared) + " " + prose(rnd.randint(0, 20))
        rows.append((i, text))
    near = rows[20][1].split(" ")
    for i in range(70, 80):
        copy = list(near)
        copy[rnd.randrange(len(copy))] = "changed"
        rows.append((i, " ".join(copy)))
    return rows + [(90, rows[30][1]), (91, rows[30][1])]


def words_kept(rows, size):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i:i + size])
            if window in seen:
                gone.update(range(i, i + size))
            seen.add(window)
        out[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def bytes_kept(rows, size):
    places = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - size + 1):
            places.setdefault(data[i:i + size], []).append((doc, i))
    gone = {doc: set() for doc, _ in rows}
    for found in places.values():
        if len(found) > 1:
            for doc, i in found:
                gone[doc].update(range(i, i + size))
    out = {}
    for doc, text in rows:
        data, g = (text or "").encode(), gone[doc]
        out[doc] = (len(data), len(g), sum(i - 1 not in g for i in g), bytes(b for i, b in enumerate(data) if i not in g))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_match_brute_force(doc_rows, seed):
    rows = made_up_texts(seed)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text)
           for r in remove_repeated_passages(doc_rows(rows), plain_spaces=True).collect()}
    assert got == words_kept(rows, 20)


def test_white_space_and_other_columns_stay(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame(
        [(1, f"one\n\n{passage}  end", "x", 7), (2, f" two\t{passage}\nlast ", None, 8), (3, None, "z", None)],
        "doc_id long, text string, place string, tag int")
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert got[1].text == f"one\n\n{passage}  end"
    assert got[2].text == " two\tlast "
    assert (got[2].place, got[2].tag, got[2].n_removed) == (None, 8, 25)
    assert got[3].text is None and got[3].place == "z"


def test_repeated_rows_and_null_ids(doc_rows):
    passage = " ".join(f"w{i}" for i in range(30))
    rows = [(1, passage), (1, passage), (None, passage + " more")]
    got = remove_repeated_passages(doc_rows(rows)).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 30), (1, 0), (1, 0)]
    got = remove_repeated_strings(doc_rows([(1, "q" * 10 + passage * 3), (1, "q" * 10 + passage * 3)]), length=300).collect()
    assert [r.n_removed for r in got] == [0, 0]


def test_texts_without_an_id_are_cut_at_their_own_places(doc_rows):
    """Made-up texts: many without an id, some of them exact copies, each with a shared passage at a place of its own."""
    passage = " ".join(f"p{i}" for i in range(30))
    before = {i: " ".join(f"t{i}w{n}" for n in range(i % 40 + 1)) for i in range(1_500)}
    rows = [(0, passage), *((None, f"{text} {passage}") for text in before.values())]
    copy = " ".join(f"c{i}" for i in range(50))
    got = remove_repeated_passages(doc_rows([*rows, (None, copy), (None, copy)]), plain_spaces=True).collect()
    assert sorted(r.text for r in got) == sorted([passage, *before.values(), copy, ""])
    got = remove_repeated_strings(doc_rows([(None, copy), (None, copy)]), length=100).collect()
    assert [r.n_removed for r in got] == [len(copy)] * 2


@pytest.mark.parametrize("seed,length", [(3, 200), (4, 60)])
def test_strings_match_brute_force(doc_rows, seed, length):
    rows = made_up_texts(seed)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in remove_repeated_strings(doc_rows(rows), length).collect()}
    assert got == bytes_kept(rows, length)


@pytest.mark.parametrize("frequent", [2, 1_000])
def test_a_phrase_that_most_texts_hold_in_other_company(doc_rows, monkeypatch, frequent):
    """Made-up texts around one phrase; some of them also share the words beside it."""
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    phrase = " ".join(f"p{i}" for i in range(12))
    side = lambda i, n: " ".join(f"s{i % n}w{k}" for k in range(15))
    rows = [(i, f"{side(i, 400)} {phrase} {side(i, 90 if i % 3 else 400)}") for i in range(600)]
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(doc_rows(rows), plain_spaces=True).collect()}
    assert got == words_kept(rows, 20)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(doc_rows(rows), 60).collect()}
    assert got == bytes_kept(rows, 60)


def test_frequent_kmers_are_found(doc_rows):
    """Made-up texts around one phrase, which alone names many runs."""
    phrase = " ".join(f"p{i}" for i in range(30))
    rule = repeats.Rule("words", 20, 6, True, (1,))
    loose = doc_rows([(i, " ".join(f"t{i}w{k}" for k in range(40))) for i in range(3_000)])
    assert repeats.frequent_kmers(loose, rule).count() == 0
    shared = doc_rows([(i, f"a{i} {phrase} b{i}") for i in range(3_000)])
    assert 1 <= repeats.frequent_kmers(shared.unionByName(loose), rule).count() <= repeats.FREQUENT


def test_empty_tables(doc_rows):
    assert remove_repeated_passages(doc_rows([])).collect() == []
    assert remove_repeated_strings(doc_rows([])).collect() == []


def test_runs_do_not_depend_on_where_blocks_end(monkeypatch):
    rule = repeats.Rule("bytes", 200, 24, False, (16, 1))
    units = repeats.Units(pa.array([text or "" for _, text in made_up_texts(5)]), "bytes")
    whole = repeats.runs_of(units, rule)
    monkeypatch.setattr(repeats, "POSITION_BITS", 10)
    assert len(units.codes) > 5 << 10
    assert all(np.array_equal(a, b) for a, b in zip(whole, repeats.runs_of(units, rule), strict=True))
    assert whole[3].min() >= 0
