"""Exact token counts: how many tokens a corpus has under every context limit."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.encoding import text_encoder
from quarry.llm.tables import running_totals, stored
from quarry.llm.words import text_slices
from quarry.sources.tables import table


def add_token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The documents with a column ``n_tokens``; a null text has none."""
    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([np.diff(text_encoder(tokenizer).encode(r["text"])[1]) for r in text_slices(rows, size=8 << 20)] or [np.zeros(0, np.int64)]))

    return docs.withColumn("n_tokens", count(F.col("text").cast("string")))


def length_histogram(docs: DataFrame) -> DataFrame:
    """One row per encoded length, with what a context limit of that length keeps.

    - ``documents``: documents of exactly this length; ``documents_within`` and
      ``tokens_within``: those of at most this length and their tokens;
    - ``share_within``: the share of documents that fit, so that a quantile is the
      first length whose share reaches it;
    - ``tokens_truncated``: tokens left when every document is cut to the limit.

    A limit between two lengths follows from the row below it (``totals_at``).  An
    empty table has no rows.
    """
    counts = docs.groupBy(F.col("n_tokens").alias("length")).agg(F.count("*").alias("documents"))
    # Written, so that the texts are encoded once for all sums.
    counts = stored(counts.withColumn("tokens", F.col("length") * F.col("documents")), "length-counts")
    sums = running_totals(counts, ["length"], {"_documents": "documents", "_tokens": "tokens"}, "length-histogram")
    totals = counts.agg(F.sum("documents").alias("all_documents"), F.sum("tokens").alias("all_tokens")).first()
    within = F.col("_documents") + F.col("documents")
    tokens = F.col("_tokens") + F.col("tokens")
    every = F.lit(totals["all_documents"] or 0).cast("bigint")
    return sums.select(
        "length", "documents", within.alias("documents_within"), tokens.alias("tokens_within"),
        (within / every).alias("share_within"), (tokens + F.col("length") * (every - within)).alias("tokens_truncated"))


def totals_at(histogram: DataFrame, limit: int) -> DataFrame:
    """Documents and tokens that fit a limit, and tokens left after cutting all documents to it."""
    below = F.col("length") <= limit
    fits = F.coalesce(F.sum(F.when(below, F.col("documents"))), F.lit(0))
    tokens = F.coalesce(F.sum(F.when(below, F.col("length") * F.col("documents"))), F.lit(0))
    longer = F.coalesce(F.sum(F.when(~below, F.col("documents"))), F.lit(0))
    return histogram.agg(fits.alias("documents_within"), tokens.alias("tokens_within"), (tokens + limit * longer).alias("tokens_truncated"))


def token_length_totals(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The length histogram of all documents under the byte-level BPE vocabulary."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return length_histogram(add_token_counts(table(spark, folder, "documents").select("text"), path))
