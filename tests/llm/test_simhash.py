"""SimHash fingerprints and their groups against a plain computation over all pairs."""

import random
import re

import pytest
import xxhash

from slaclock.llm.simhash import close_links, group_by_simhash
from slaclock.llm.wordblocks import word_blocks
from slaclock.operators.components import connected_components


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(values):
    """The first of the values that links reach, for each."""
    group = {v: v for v in values}
    for v in values:
        for w in values:
            if (v ^ w).bit_count() <= 3 and group[v] != group[w]:
                old, new = max(group[v], group[w]), min(group[v], group[w])
                group = {x: new if g == old else g for x, g in group.items()}
    return group


def test_documents_are_grouped_as_by_all_pairs(spark):
    """Made-up prose with copies that differ in a few words."""
    rnd = random.Random(3)
    texts = [None, "", " \n\x0b", "One", "one TWO", "É é Ω", "one two three", "a " * 3_000]
    for _ in range(8):
        base = [f"w{rnd.randrange(500)}" for _ in range(rnd.choice([5, 80, 400]))]
        texts += [" ".join(w if rnd.random() > 0.004 else "Other" for w in base) for _ in range(12)]
    rows = list(enumerate(texts)) + [(3, "One"), (None, "one"), (None, "words without an id here")]
    prints = {text: plain_fingerprint(text) for _, text in rows}
    group = groups(set(prints.values()))
    least = {}
    for doc, text in rows:
        if doc is not None:
            least[group[prints[text]]] = min(doc, least.get(group[prints[text]], doc))
    want = [(doc, f"{prints[text]:016x}", least.get(group[prints[text]])) for doc, text in rows]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, print string").repartition(3)
    got = [tuple(r) for r in group_by_simhash(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert 10 < len({w[2] for w in want}) < 60
    assert group_by_simhash(docs.limit(0)).collect() == []


@pytest.mark.parametrize("tile", [4_096, 20])
def test_close_fingerprints_are_found_in_large_groups(spark, tile):
    """Half of the fingerprints lie around one of them, so they share variants by the hundred."""
    rnd = random.Random(tile)
    flip = lambda value, bits: value ^ sum(1 << b for b in rnd.sample(range(64), bits))
    values = {rnd.getrandbits(64) for _ in range(150)}
    values |= {flip(0x1234_5678_9ABC_DEF0, rnd.randrange(8)) for _ in range(350)}
    values |= {flip(v, 3) for v in list(values)[:100]}
    signed = lambda v: v - (v >> 63 << 64)
    links = close_links(spark.createDataFrame([(signed(v),) for v in values], "`print` long"), tile=tile).collect()
    assert all((r.a ^ r.b) % 2**64 and ((r.a ^ r.b) % 2**64).bit_count() <= 3 for r in links)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links)).collect()}
    together = lambda of: sorted(sorted(v for v in values if of(v) == g) for g in {of(v) for v in values})
    group = groups(values)
    assert together(lambda v: found.get(signed(v), signed(v))) == together(group.get)


def test_blocks_hold_every_word():
    text = b" one two\tthree" + b"x" * 50 + b"\n\n four "
    for size in (1, 4, 30, 1_000):
        assert [w for block in word_blocks(text, size) for w in block] == text.split()
