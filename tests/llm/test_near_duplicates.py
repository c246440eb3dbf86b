"""Groups of near duplicates against all pairs compared directly."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from slaclock.llm import ngram_join
from slaclock.llm.ngram_join import group_near_duplicates, keep_one_of_each
from slaclock.operators.components import connected_components

WORD = re.compile("[^\x20\x09-\x0D]+")


def brute_force(rows):
    sets = {}
    for doc, text in rows:
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {doc: doc for doc in sets}
    docs = sorted(sets)
    for i, a in enumerate(docs):
        for b in docs[i + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    return {d: (len(s), group[d]) for d, s in sets.items()}


def edited_copies(seed):
    """Prose with copies edited to varying degrees around the threshold; made up for the test."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(5))
    rows = [None, "", " \n", "One two", "one  TWO", "one two three", "É a b c d e", "é a b c d e"]
    passage = " ".join(word() for _ in range(40))
    for _ in range(12):
        base = [word() for _ in range(rnd.choice([8, 30, 120, 300]))]
        for _ in range(rnd.randint(1, 12)):
            copy = [w if rnd.random() > 0.03 else word() for w in base]
            rows.append(" ".join(copy) + (" " + passage if rnd.random() < 0.3 else ""))
    rnd.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("tile_bits", [11, 3])
def test_groups_match_all_pairs(doc_rows, monkeypatch, tile_bits):
    monkeypatch.setattr(ngram_join, "TILE_BITS", tile_bits)
    rows = edited_copies(tile_bits)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(doc_rows(rows)).collect()}
    assert got == brute_force(rows)


def test_hub_joins_copies_that_are_apart():
    rnd = np.random.default_rng(1)
    hub = rnd.integers(0, 2**63, 300).astype(np.uint64)
    sets = [np.sort(np.concatenate([hub[np.arange(300) % 9 != i], rnd.integers(0, 2**63, 30).astype(np.uint64)])) for i in range(9)]
    table = pa.table({"doc": list(range(10)), "side": [0] * 10, "grams": [s.tobytes() for s in [*sets, np.sort(hub)]]})
    assert ngram_join.tile_links(table).num_rows == 9


def test_rows_of_one_key_are_linked_across_tasks(spark):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        rows = spark.range(3_000).selectExpr("if(id < 2000, 7, id) as key", "id as doc", "array(id) as keys")
        links, first = ngram_join.led_by_key(rows, "test")
        assert links.select("b").distinct().count() > 1
        groups = {r.node: r.component for r in connected_components(links).collect()}
        led = {r.doc for r in first.where("keys is not null").collect()}
    finally:
        spark.conf.unset(coalesce)
    assert groups == dict.fromkeys(range(2_000), 0)
    assert {0, *range(2_000, 3_000)} <= led and len(led) < 1_010


def test_one_of_each_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(3, text, "a", 1), (2, text + " x", "b", 2), (2, text + " x", "b", 2), (5, None, "c", 3), (None, "other", None, 4)],
                                 "doc_id long, text string, lang string, size int")
    got = keep_one_of_each(docs)
    assert got.columns == docs.columns
    assert sorted((r.doc_id or 0, r.lang, r["size"]) for r in got.collect()) == [(0, None, 4), (2, "b", 2), (5, "c", 3)]
    assert keep_one_of_each(docs.limit(0)).collect() == group_near_duplicates(docs.limit(0)).collect() == []


def test_missing_and_repeated_ids_link_nothing(spark):
    """Made-up texts: without an id, or under one id, each is judged by its own words."""
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(5, text("a")), (9, text("b")), (None, text("a") + " x"), (None, text("b") + " x"), (None, text("c")), (None, text("d")),
            (None, text("d") + " x"), (7, text("e")), (7, text("f")), (8, text("e") + " x"), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [(r.doc_id, (r.text or "-")[0]) for r in keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted(
        [(5, "a"), (9, "b"), (None, "c"), (None, "d"), (7, "e"), (7, "f"), (None, "-"), (None, "-")], key=str)
    groups = sorted((r.doc_id or 0, r.component_id or 0) for r in group_near_duplicates(docs).collect())
    assert groups == [(0, 0)] * 5 + [(0, 5), (0, 9), (5, 5), (7, 7), (7, 7), (8, 7), (9, 9)]
