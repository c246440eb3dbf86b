"""Small Spark helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slaclock.session import run_dir

LAST_ID = 2**63 - 1


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the folder that all executors share and read it back.

    Later steps start from the files, so a lost executor costs no recomputation before this point.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def identified(docs: DataFrame) -> DataFrame:
    """(doc, tag, text, rest): every row with an id that is never null and the row's other columns in ``rest``.

    A null id counts as the last one; ``tag`` tells apart different texts under one id.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    return docs.select(
        F.coalesce(docs["doc_id"].cast("long"), F.lit(LAST_ID)).alias("doc"),
        F.pmod(F.xxhash64(text), F.lit(32_749)).cast("int").alias("tag"),
        text.alias("text"),
        F.struct(*(docs[c] for c in docs.columns if c != "text"), docs["text"].isNull().alias("no_text")).alias("rest"))


def separate_documents(docs: DataFrame) -> DataFrame:
    """(doc, key, text, rest): ``identified`` rows, where doc and key together name one document.

    Every row without an id is a document of its own, so such rows are stored once with their numbers as keys. Of the others,
    rows that repeat an id and its text are one document.
    """
    rows = identified(docs)
    unnamed = F.col("rest.doc_id").isNull()
    columns = lambda key: ["doc", key.alias("key"), "text", "rest"]
    numbered = stored(rows.where(unnamed).select(*columns(F.monotonically_increasing_id())), "unnamed")
    return rows.where(~unnamed).select(*columns(F.xxhash64("text"))).unionByName(numbered)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_folder() -> str:
    """Folder of the vocabulary files, as named by the environment variable ``TOKENIZER_DIR``."""
    return os.environ["TOKENIZER_DIR"]


def write_shared(spark: SparkSession, name: str, data: bytes) -> str:
    """Write a small file to the folder that all executors share and return its path."""
    path = f"{run_dir(spark, 'files')}/{name}"
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    return path


def most_frequent(counts: DataFrame, most: int) -> list[str]:
    """The most frequent words of ``counts`` (word, n), up to about ``most`` and never more.

    Words are first counted by classes of similar n, and only those of the classes that fit are sent to the driver.
    """
    counts = stored(counts, "word-counts")
    classes = counts.groupBy(F.floor(8 * F.log2("n")).alias("class")).agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("least")).collect()
    total, least = 0, None
    for row in sorted(classes, key=lambda r: -r["class"]):
        total += row.words
        if total > most:
            break
        least = row.least
    return [] if least is None else [r.word for r in counts.where(F.col("n") >= least).orderBy(F.desc("n"), "word").collect()]
