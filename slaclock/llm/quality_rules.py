"""Quality rules kept as a ledger: measure once, decide as often as needed.

Every rule is evaluated once per document and sets one bit of ``failures``. A policy is a mask over these
bits, so a new policy, or the question what a rule costs, needs no second look at the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slaclock.llm.columns import NOT_SPACE, let, words_of
from slaclock.llm.tables import documents

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")

#: Rule -> when a document fails it. The order gives each rule its bit; add new ones at the end.
RULES = {
    "few_words": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "capitals": "10 * n_capitals > 4 * word_chars",
    "repeated_lines": "n_lines >= 4 and 2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 40 * n_words",
}

#: Version -> the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repetitive"),
    "v1": ("few_words", "repetitive", "symbols", "capitals", "repeated_lines", "long_words"),
}
CURRENT = "v1"


def rule_bit(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def policy_mask(policy: str) -> int:
    return sum(map(rule_bit, POLICIES[policy]))


def repeat_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur at least twice in the text."""
    def covered(grams: Column) -> Column:
        pairs = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

        def repeated(sorted_pairs: Column) -> Column:
            twin = lambda p, j: (F.get(sorted_pairs, j - 1)["g"].eqNullSafe(p["g"])
                                 | F.get(sorted_pairs, j + 1)["g"].eqNullSafe(p["g"]))
            starts = F.sort_array(F.transform(F.filter(sorted_pairs, twin), lambda p: p["i"]))
            return F.aggregate(
                starts, F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
                lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(i - acc["last"], F.lit(3))).alias("n")),
                lambda acc: acc["n"])

        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0).cast("long")).otherwise(let(pairs, repeated))

    def grams_of(w: Column) -> Column:
        window = lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), window)

    return let(words, lambda w: F.when(F.size(w) < 4, F.lit(0).cast("long")).otherwise(let(grams_of(w), covered)))


def measured(text: Column) -> Column:
    """A struct of all measures of a text."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))

    def measures(w: Column) -> Column:
        return let(lines, lambda ls: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
            repeat_words(w).alias("n_repeat_words"),
            F.size(ls).cast("long").alias("n_lines"),
            F.regexp_count(text, F.lit("\\p{Lu}")).cast("long").alias("n_capitals")))

    return let(words_of(text), measures)


def quality_ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures and ``failures``: bit i is set where the i-th rule of ``RULES`` fails.

    Measures: n_words; word_chars (characters in words); n_symbols; n_lines (lines with a word); n_dup_lines (those equal
    to an earlier one); n_repeat_words (words in three-word windows found twice or more); n_capitals.
    A null text counts as empty. Rows are judged one by one, so repeated rows, null ids and other columns pass
    unchanged; input columns with the names of the added ones are replaced. An empty table gives an empty table.
    """
    docs = docs.drop(*MEASURES, "failures", "measured")
    found = docs.withColumn("measured", measured(F.coalesce("text", F.lit("")))).select(*docs.columns, "measured.*")
    bits = [F.when(F.expr(rule), F.lit(rule_bit(name)).cast("long")).otherwise(F.lit(0).cast("long")) for name, rule in RULES.items()]
    return found.withColumn("failures", sum(bits[1:], bits[0]))


def passes(policy: str = CURRENT) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str = CURRENT) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that the policy would keep without it.

    Rows are first counted per combination of failed rules, of which there are few whatever the number of documents.
    """
    mask = F.lit(policy_mask(policy))
    combined = ledger.groupBy(F.col("failures").bitwiseAND(mask).alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(rule_bit(r)).cast("long").alias("bit")) for r in POLICIES[policy])))
    each = combined.select("failed", "n", rules.alias("r")).select("failed", "n", "r.rule", "r.bit")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_failed_alone"))


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document under the current policy."""
    ledger = quality_ledger(documents(spark, folder).select("doc_id", "text"))
    return ledger.select("doc_id", *MEASURES[:5], (~passes("base")).alias("base_failed"), passes().alias("kept"), "failures")
