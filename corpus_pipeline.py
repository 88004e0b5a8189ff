"""From raw documents to packed training sequences, one written table per stage.

Each stage is a function of (spark, documents so far, dataset folder).  All but the
last return documents with the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.duplicates import without_near_duplicates
from quarry.llm.language import with_known_language
from quarry.llm.packing import pack_documents
from quarry.llm.repeats import without_repeats
from quarry.llm.tables import stored
from quarry.llm.templates import without_benchmark
from quarry.sources.tables import table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those whose language can't be told."""
    return with_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages out that an earlier document has, and drop documents with nothing left."""
    return without_repeats(docs).where("text rlike '[^ \\\\t-\\\\r]'")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a question of the benchmark."""
    return without_benchmark(docs, table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("known languages", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; every stage starts from the table that the last one wrote."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
