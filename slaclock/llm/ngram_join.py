"""Near-duplicate documents: all pairs whose sets of word n-grams overlap by a given Jaccard similarity.

1. Documents with equal sets are joined first; one of each goes on.
2. Short signatures of the sets gather documents that may be similar into clusters. A pair at the
   threshold is missed with a chance below one in 10**9, more similar pairs less often still.
3. Each cluster is cut into tiles of documents of similar size. Two tiles meet only if their size bands allow
   the similarity. Within a pair of tiles, hashed bitmaps bound each overlap from above by counting bits; what the
   bound lets through is decided by intersecting the sorted sets.

Only links that join two groups leave a task, so a group of copies gives as many rows as it has documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slaclock.llm.tables import documents, separate_documents, stored
from slaclock.llm.textarrays import WORD_BASE, Spans, Words, mix, slices, utf8
from slaclock.operators.components import connected_components
from slaclock.operators.skew import with_group_values

NGRAM = 5
PERCENT = 75
ROWS = 5
BANDS = 80
TILE_BITS = 11  # 2,048 documents
_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**31, (2, ROWS * BANDS), dtype=np.uint32)


def ngram_sets(column: pa.Array, n: int = NGRAM) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of each text's distinct word n-grams in order; a text of fewer words has one of them all."""
    data, offsets = utf8(column)
    words = Words(data, offsets)
    counts = np.diff(words.bounds)
    grams = np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), grams)
    start = words.bounds[text] + np.arange(len(text)) - np.repeat(np.cumsum(grams) - grams, grams)
    hashes = Spans(words.hashes(lower=True), WORD_BASE)(start, np.minimum(start + n, words.bounds[text + 1]))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: the size of its set, a hash of the set, and one key per band of minima."""
    for batch in batches:
        for part in slices(batch):
            text, hashes = ngram_sets(part.column("text"))
            sizes = np.bincount(text, minlength=part.num_rows)
            full = np.flatnonzero(sizes)
            head = np.cumsum(sizes[full]) - sizes[full]
            content = np.zeros(part.num_rows, np.uint64)
            keys = np.zeros((len(full), BANDS), np.uint64)
            if len(full):
                content[full] = np.add.reduceat(mix(hashes), head)
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                short ^= short >> np.uint32(15)
                for i, (a, b) in enumerate(_FACTORS.T):
                    least = np.minimum.reduceat(short * (a | np.uint32(1)) + b, head).astype(np.uint64)
                    keys[:, i // ROWS] = mix(keys[:, i // ROWS] + least + np.uint64(i))
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)), pa.array(keys.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc"), part.column("name"), pa.array(sizes, pa.int64()), pa.array(content.view(np.int64)), lists],
                names=["doc", "name", "size", "content", "keys"])


def leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per row of a partition sorted by key and doc: ``leader``, the first doc with its key, which alone keeps other columns.

    ``edge`` holds the first and the last key of the partition, whose rows may go on in the next one. Leaders without
    other columns or an edge are left out.
    """
    key = leader = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, docs, place = batch.column("key").to_numpy(), batch.column("doc").to_numpy(), np.arange(batch.num_rows)
        new = np.concatenate([[key is None or keys[0] != key], keys[1:] != keys[:-1]])
        first = np.maximum.accumulate(np.where(new, place, -1))
        led = np.where(first < 0, leader or 0, docs[first])
        at_start = (place == 0) & (key is None)
        others = batch.schema.names[2:]
        out = np.flatnonzero((docs != led) | at_start | (new & bool(others)))
        kept = [batch.column(c).take(pa.array(out, mask=~new[out])) for c in others]
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs[out]), pa.array(led[out]), pa.array(keys[out], mask=~at_start[out]), *kept], names=["doc", "leader", "edge", *others])
        key, leader = keys[-1], led[-1]
    if key is not None:
        ends = [pa.array([x], pa.int64()) for x in (leader, leader, key)]
        yield pa.RecordBatch.from_arrays(
            ends + [pa.nulls(1, batch.schema.field(c).type) for c in others], names=["doc", "leader", "edge", *others])


def led_by_key(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) that join all docs of ``rows`` (key, doc, ...) with equal keys, and all rows that ``leaders`` gives.

    Rows are dealt by ranges of key and doc, so those of one key may fill any number of tasks.
    """
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("doc", "leader", "edge")]
                          + [T.StructField(f.name, f.dataType) for f in rows.schema.fields[2:]])
    led = stored(rows.repartitionByRange("key", "doc").sortWithinPartitions("key", "doc").mapInArrow(leaders, schema), name)
    edges = led.where("edge is not null").select("edge", "leader")
    across = edges.join(edges.groupBy("edge").agg(F.min("leader").alias("first")), "edge")
    links = led.select(F.col("doc").alias("a"), F.col("leader").alias("b")).unionByName(
        across.select(F.col("leader").alias("a"), F.col("first").alias("b"))).where("a <> b")
    return links, led


def set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted n-gram set of each text, as bytes."""
    for batch in batches:
        for part in slices(batch):
            text, hashes = ngram_sets(part.column("text"))
            bounds = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=part.num_rows))]) * 8
            packed = pa.Array.from_buffers(pa.large_binary(), part.num_rows, [
                None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(hashes)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("places"), packed], names=["places", "grams"])


def tile_links(table: pa.Table) -> pa.Table:
    """Links that join the documents of one or two tiles into groups."""
    docs, low = table.column("doc").to_numpy(), table.column("side").to_numpy()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("grams").combine_chunks()]
    sizes = np.array([len(s) for s in sets], np.int64)
    one_tile = (low == low[0]).all()
    rows = np.repeat(np.arange(len(sets)), sizes)
    flat = np.concatenate(sets)
    edges = np.concatenate([[0], np.cumsum(sizes)])
    width = int(min(1 << max(int(2 * np.median(sizes)), 256).bit_length(), 8_192))
    odd = np.bincount(rows * width + (flat % np.uint64(width)).astype(np.int64), minlength=len(sets) * width) & 1
    odd = odd.reshape(len(sets), width).astype(bool)
    bits = np.packbits(odd, axis=1).view(np.uint64)
    # A document near the middle of the group links most others: start with it.
    middle = np.packbits(odd.mean(axis=0) > 0.5).view(np.uint64)
    order = np.argsort(np.bitwise_count(bits ^ middle).sum(axis=1, dtype=np.int64), kind="stable")
    group = np.arange(len(sets))
    links: list[tuple[int, int]] = []
    todo = list(order[::-1])
    done = np.zeros(len(sets), bool)
    while todo:
        pivot = todo.pop()
        if done[pivot]:
            continue
        done[pivot] = True
        others = (group != group[pivot]) & ~done
        if not one_tile:
            others &= low != low[pivot]
        total = sizes + sizes[pivot]
        others &= (100 * np.minimum(sizes, sizes[pivot]) >= PERCENT * np.maximum(sizes, sizes[pivot]))
        near = np.flatnonzero(others)
        if not len(near):
            continue
        apart = np.bitwise_count(bits[near] ^ bits[pivot]).sum(axis=1, dtype=np.int64)
        # 100 * overlap >= PERCENT * union, with the overlap at most half of what the bits do not tell apart.
        near = near[(100 + PERCENT) * (total[near] - apart) >= 2 * PERCENT * total[near]]
        if not len(near):
            continue
        lengths = sizes[near]
        at = np.repeat(edges[near] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
        values, own = flat[at], sets[pivot]
        hit = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
        shared = np.bincount(np.repeat(np.arange(len(near)), lengths), weights=hit, minlength=len(near)).astype(np.int64)
        for other in near[(100 + PERCENT) * shared >= PERCENT * total[near]]:
            if group[other] != group[pivot]:
                links.append((docs[pivot], docs[other]))
                group[group == group[other]] = group[pivot]
                todo.append(other)
        if one_tile and (group == group[0]).all():
            break
    found = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def near_duplicates(texts: DataFrame) -> DataFrame:
    """(name, size, first) for every row of ``texts``, which come from ``separate_documents``.

    ``name`` is the document's (doc, key), ``first`` the least name in its group of near duplicates. In between, ``doc`` is
    the number of a row, so that rows are linked by their own text alone, whatever their ids.
    """
    texts = texts.select(F.struct("doc", "key").alias("name"), "text")
    signed = stored(texts.select(F.monotonically_increasing_id().alias("doc"), "name", "text").mapInArrow(
        signatures, "doc long, name struct<doc:long,key:long>, size long, content long, keys array<long>"), "signatures")
    filled = signed.where("size > 0")
    copies, alike = led_by_key(filled.select(F.col("content").alias("key"), "doc", "keys"), "copies")
    maybe, _ = led_by_key(alike.where("keys is not null").select(F.explode("keys").alias("key"), "doc"), "candidates")
    clusters = connected_components(maybe)

    # Row numbers run through each partition, so a cluster is cut every 2,048 rows wherever it lies.
    order = ["component", "size", "doc"]
    placed = stored(clusters.join(filled, clusters.node == filled.doc).select(*order, "name").repartitionByRange(*order).sortWithinPartitions(
        *order).withColumn("tile", F.shiftright(F.monotonically_increasing_id(), TILE_BITS)), "tiles")
    tiles = placed.groupBy("component", "tile").agg(F.min("size").alias("least"), F.max("size").alias("most"))
    low, high = tiles.alias("low"), tiles.alias("high")
    pairs = low.join(high, F.expr(f"low.component = high.component and low.tile <= high.tile and 100 * low.most >= {PERCENT} * high.least"))
    sides = F.explode(F.expr(
        "if(low.tile = high.tile, array(struct(low.tile as tile, 0 as side)), array(struct(low.tile as tile, 0 as side), struct(high.tile as tile, 1 as side)))"))
    meets = pairs.select(F.col("low.component").alias("component"), F.col("low.tile").alias("one"), F.col("high.tile").alias("two"), sides.alias("s"))
    places = placed.join(meets.select("component", "one", "two", "s.*"), ["component", "tile"]).groupBy("name").agg(
        F.collect_list(F.struct("doc", "component", "one", "two", "side")).alias("places"))
    sets = texts.join(places, "name").mapInArrow(
        set_rows, "places array<struct<doc:long,component:long,one:long,two:long,side:int>>, grams binary")
    near = sets.select("grams", F.explode("places").alias("p")).select("grams", "p.*").where("length(grams) > 0").groupBy(
        "component", "one", "two").applyInArrow(tile_links, "a long, b long")
    groups = connected_components(copies.unionByName(near))
    linked = stored(groups.join(signed, groups.node == signed.doc).select("doc", "component", "name"), "groups")
    firsts = with_group_values(linked, ["component"], linked.count(), first=F.min("name")).select("doc", "first")
    return signed.select("doc", "name", "size").join(firsts, "doc", "left").select("name", "size", F.coalesce("first", "name").alias("first"))


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Texts are lower-cased (A-Z) and cut into words at ASCII white space; a document's set holds its distinct
    five-word sequences, or all its words as one if it has fewer. Two documents are linked when their sets' overlap is 75 % of their union or
    more. ``component_id`` is the least id that links reach, the document's own included.

    A null text or one without words has an empty set and is linked with nothing. Rows without an id, and different texts
    under one id, are documents of their own. A null id counts as the last one and stays null, so ``component_id`` is
    null for groups of such rows only. An empty table gives an empty table.
    """
    null_last = lambda c: F.expr(f"nullif({c}, {2**63 - 1})")
    return near_duplicates(separate_documents(docs.select("doc_id", "text"))).select(
        null_last("name.doc").alias("doc_id"), F.col("size").alias("n_shingles"), null_last("first.doc").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with the first document of each group of near duplicates, by id; a repeated row stays once."""
    texts = separate_documents(docs)
    kept = near_duplicates(texts).where("name = first").select("name.*").distinct()
    rows = texts.join(kept, ["doc", "key"]).dropDuplicates(["doc", "key"])
    text = F.when(~F.col("rest.no_text"), F.col("text"))
    return rows.select(*(text.alias(c) if c == "text" else F.col("rest").getField(c).alias(c) for c in docs.columns))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to."""
    return group_near_duplicates(documents(spark, folder))
