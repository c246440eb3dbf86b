"""Prepares a table of documents for language-model training, stage by stage.

Each stage takes what the one before kept, as (spark, docs, folder), and returns documents again; the last one
returns where each document's tokens lie in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slaclock.llm.language_id import keep_known_languages
from slaclock.llm.ngram_join import keep_one_of_each
from slaclock.llm.packing import pack_documents
from slaclock.llm.secret_scan import redact_documents
from slaclock.llm.substring_dedup import remove_repeated_passages
from slaclock.llm.tables import documents, stored, tokenizer_folder


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language."""
    return keep_known_languages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that occurred before."""
    return remove_repeated_passages(docs).select(*docs.columns)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords, keys and tokens."""
    return redact_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens."""
    return pack_documents(docs, f"{tokenizer_folder()}/byte_bpe_50k.json")


STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written and read again by the next."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
