"""Finds credentials in texts: known forms by pattern, others by how random they look.

Two character models, one of random strings and one of ordinary identifiers, give the chance of each
character after the one before. The logarithm of their ratio, averaged over a string, decides.
"""

from __future__ import annotations

import math
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slaclock.llm.columns import blocks, let, running
from slaclock.llm.tables import documents

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"
#: A whole string of 20 or more characters, a candidate for the models.
STRING = r"(?<![\p{L}\p{N}+/_-])[A-Za-z0-9+/_-]{20,}+(?![\p{L}\p{N}])"
KINDS = ("assign", "access", "hex", "random")
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: Documents that the models learn from, and words of each that identifiers are made of.
SAMPLE, NAMED = 5_000, 5
LEAST_RATIO = 0.7


def letter_codes() -> list[int]:
    """Number of each ASCII character in the models; all others share the last."""
    return [LETTERS.find(chr(i)) if chr(i) in LETTERS else len(LETTERS) - 1 for i in range(128)]


def learn_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio (random over ordinary) of each pair of characters, from (text, secret) rows.

    Rows with a null text or label teach nothing. With no random strings among the samples, all characters count
    as equally likely in them.
    """
    n = len(LETTERS)
    code = F.array(*map(F.lit, letter_codes()))
    at = lambda i: F.get(code, F.ascii(F.substring("text", i, F.lit(1))) % 128)
    pairs = F.transform(F.sequence(F.lit(1), F.length("text") - 1), lambda i: at(i) * n + at(i + 1))
    usable = samples.where("length(text) > 1 and secret is not null")
    rows = usable.select("secret", F.explode(pairs).alias("pair")).groupBy("secret", "pair").count().collect()
    counts = {True: [0.5] * (n * n), False: [0.5] * (n * n)}
    for r in rows:
        counts[r.secret][r.pair] += r["count"]
    logs = {label: [math.log(c / sum(table[i // n * n:i // n * n + n])) for i, c in enumerate(table)] for label, table in counts.items()}
    return [a - b for a, b in zip(logs[True], logs[False])]


def randomness(text: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a string's character pairs."""
    n = len(LETTERS)
    table, code = F.lit(ratios), F.lit(letter_codes())
    at = lambda i: F.get(code, F.ascii(F.substring(text, i, F.lit(1))) % 128)
    total = F.aggregate(F.sequence(F.lit(1), F.length(text) - 1), F.lit(0.0), lambda acc, i: acc + F.get(table, at(i) * n + at(i + 1)))
    return total / (F.length(text) - 1)


def located(text: Column, pattern: str, kind: str) -> Column:
    """Spans (start, kind, end, value) of all matches of a pattern; ``end`` is exclusive."""
    groups = F.regexp_extract_all(text, F.lit(pattern), F.lit(2 if kind == "assign" else 0))
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def spans(found: Column) -> Column:
        # Matches and the text between them alternate, which gives each match its place.
        ends = running(F.transform(found, lambda m: F.length(m["gap"]) + F.length(m["match"])), operator.add)
        return F.zip_with(found, ends, lambda m, end: F.struct(
            (end - F.length(m["match"])).cast("int").alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.cast("int").alias("end"), m["value"].alias("value")))

    joined = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), groups.alias("value"))
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    return F.when(text.rlike(pattern), let(F.filter(joined, lambda m: m["match"].isNotNull()), spans)).otherwise(empty)


def apart_from(assigned: Column, others: Column) -> Column:
    """Those of ``others`` that touch no span of ``assigned``; the spans of each array are in order and apart from each other."""
    def judged(spans: Column) -> Column:
        is_other = lambda s: s["kind"] == KINDS.index("random")
        reached = running(F.transform(spans, lambda s: F.when(is_other(s), 0).otherwise(s["end"])), F.greatest)
        following = lambda i: F.get(spans, i + 1)
        free = F.transform(F.arrays_zip(spans.alias("span"), reached.alias("reached")), lambda x, i: F.when(
            is_other(x["span"]) & (x["reached"] <= x["span"]["start"])
            & F.coalesce(is_other(following(i)) | (following(i)["start"] >= x["span"]["end"]), F.lit(True)), x["span"]))
        return F.array_compact(free)
    return F.when(F.size(assigned) == 0, others).otherwise(let(F.sort_array(F.concat(assigned, others)), judged))


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``docs`` with ``secrets``: spans (start, kind, end, value) in code points, in order.

    ``kind`` is a place in ``KINDS``: values assigned to names like password or token, access keys, long hexadecimal
    numbers, and other strings that the models find random and that touch none of the former. A null text counts as empty.
    Rows are judged one by one, so repeated rows, null ids and other columns pass unchanged; an input column called ``secrets``
    is replaced. An empty table gives an empty table.
    """
    docs = docs.drop("secrets")
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(located(text, ASSIGNED, "assign"), lambda s: F.length(s["value"]) >= 6)
    # Keys and hexadecimal numbers lie within one string, so the string itself tells whether it holds any.
    known = F.lit(f"{ACCESS_KEY}|{HEXADECIMAL}")
    others = F.filter(located(text, STRING, "random"), lambda s: ~F.rlike(s["value"], known) & (randomness(s["value"], ratios) > LEAST_RATIO))
    return docs.withColumn("secrets", let(assigned, lambda found: F.sort_array(F.concat(
        found, located(text, ACCESS_KEY, "access"), located(text, HEXADECIMAL, "hex"), apart_from(found, others)))))


def redact_secrets(found: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``found`` (see ``find_secrets``) with each secret in ``text`` replaced by ``mask``, without ``secrets``."""
    text = F.col("text")

    def masked(spans: Column) -> Column:
        """The text up to the last of some neighbouring spans, from where the spans before them end."""
        base, end = F.get(spans, F.lit(0))["before"], F.get(spans, F.size(spans) - 1)["reached"]
        piece = F.substring(text, base + 1, end - base)
        return let(piece, lambda p: F.array_join(F.transform(spans, lambda s: F.when(
            s["start"] >= s["before"], F.concat(F.substring(p, s["before"] - base + 1, s["start"] - s["before"]), F.lit(mask))).otherwise("")), ""))

    def clean(reached: Column) -> Column:
        spans = F.transform("secrets", lambda s, i: F.struct(
            s["start"].alias("start"), F.coalesce(F.get(reached, i - 1), F.lit(0)).cast("int").alias("before"), F.get(reached, i).cast("int").alias("reached")))
        rest = F.substring(text, F.get(reached, F.size(reached) - 1).cast("int") + 1, F.length(text))
        return F.concat(F.array_join(F.transform(blocks(spans), masked), ""), rest)

    hidden = let(running(F.transform("secrets", lambda s: s["end"]), F.greatest), clean)
    return found.withColumn("text", F.when(F.size("secrets") == 0, text).otherwise(hidden)).drop("secrets")


def labelled_strings(docs: DataFrame, bound: int = SAMPLE) -> DataFrame:
    """(text, secret) samples from about ``bound`` documents, chosen by a hash of their id and text.

    Random strings are access keys found in the texts and digests in letters of the whole alphabet. Ordinary ones are words, and the
    identifiers that programs make of them: with numbers, dates, paths and UUIDs, for ``NAMED`` words of each document.
    """
    scale = 1_000_000
    part = min(scale, scale * bound // max(docs.count(), 1) + 1)
    chosen = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(scale)) < part).where("text is not null")
    words = F.regexp_extract_all("text", F.lit("[A-Za-z_-]{5,}"), F.lit(0))
    number = lambda w: F.abs(F.xxhash64(w) % 10**12).cast("string")
    date = lambda w: F.date_format(F.timestamp_seconds(F.lit(1_500_000_000) + F.pmod(F.hash(w), F.lit(400_000_000))), "yyyyMMdd'T'HHmmss")
    uuid = lambda w: F.regexp_replace(F.md5(w), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    made = lambda w: F.array(F.concat(w, F.lit("-"), F.substring(number(w), 1, 5), F.lit("-"), w), F.concat(number(w), number(F.upper(w))),
                             F.concat(date(w), F.lit("-"), date(F.upper(w))), F.concat(w, F.lit("/"), date(w), F.lit("_"), w), uuid(w))
    ordinary = chosen.select(F.explode(F.concat(words, F.flatten(F.transform(F.slice(words, 1, NAMED), made)))).alias("text"), F.lit(False).alias("secret"))
    digest = F.regexp_replace(F.base64(F.unhex(F.sha2("text", 256))), "[=\\s]", "")
    keys = F.regexp_extract_all("text", F.lit(ACCESS_KEY), F.lit(0))
    return chosen.select(F.explode(F.concat(keys, F.array(digest))).alias("text"), F.lit(True).alias("secret")).unionAll(ordinary)


def secrets_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each known form it holds, a digest of their places, and all places."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = find_secrets(docs, learn_ratios(labelled_strings(docs))).drop("text")
    known = F.filter("secrets", lambda s: s["kind"] < KINDS.index("random"))
    names = F.lit(list(KINDS))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS[:3]),
                        F.sha2(places(known), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in their texts masked."""
    return redact_secrets(find_secrets(docs, learn_ratios(labelled_strings(docs)))).select(*docs.columns)
