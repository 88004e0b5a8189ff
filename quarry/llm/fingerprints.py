"""Document fingerprints: the k smallest hashes of a text's distinct word shingles.

Such sketches estimate how much two texts share without the texts.  The sketch of
a union is the k smallest hashes of both sketches, so sketches of parts merge
exactly.  With k = 128 an estimated resemblance has a standard error of at most
0.045.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import range_bounds, range_of, shuffle_partitions
from quarry.llm.words import shingles, text_slices
from quarry.sources.tables import table

SIZE = 128
HASH_BITS = 48


def sketches(texts: pa.Array, size: int = SIZE) -> pa.Array:
    """One ascending list of hashes per text; a null text or one without words has an empty list."""
    hashes, ends = shingles(texts)
    hashes = (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64)
    lists = [np.unique(hashes[a:b])[:size] for a, b in zip(ends[:-1], ends[1:], strict=True)]
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in lists]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*lists, np.zeros(0, np.int64)])))


def add_sketches(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """The documents with a column ``sketch``, which replaces any column of that name.

    Every row stays, repeated rows included.  Null and empty texts get an empty sketch.
    """
    @F.arrow_udf("array<bigint>")
    def sketch(texts: pa.Array) -> pa.Array:
        return sketches(texts, size)

    return docs.withColumn("sketch", sketch(F.col("text").cast("string")))


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two texts taken together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, size)


def merge_sketches(parts: DataFrame, keys: list[str], size: int = SIZE) -> DataFrame:
    """One sketch per key from the sketches of its parts, trimmed within each task before the shuffle."""
    rank = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("hash"))
    hashes = parts.select(*keys, F.explode_outer("sketch").alias("hash"))
    lowest = hashes.withColumn("rank", F.dense_rank().over(rank)).where(F.col("rank") <= size)
    return lowest.groupBy(*keys).agg(F.array_sort(F.collect_set("hash")).alias("sketch"))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated shared shingles over all shingles of both texts; 1 for two texts without words."""
    union = merged(a, b, size)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), union))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(shared / F.size(union)).cast("double")


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    highest = (F.element_at(a, -1) + F.lit(1)) / F.lit(float(2**HASH_BITS))
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise(F.lit(size - 1.0) / highest)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second one has; null without shingles."""
    shared = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) > 0, F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def _with_next(docs: DataFrame) -> DataFrame:
    """Documents dealt out and sorted by descending doc_id; each task's last row is the one that follows its others.

    Only one row per range is copied: the highest of the range below, and for the
    lowest range the highest of all.
    """
    parts = shuffle_partitions(docs.sparkSession)
    bounds = range_bounds(docs, "doc_id", parts)
    ranged = docs.withColumn("range", range_of(F.col("doc_id"), bounds))
    tops = sorted(ranged.groupBy("range").agg(F.max("doc_id")).collect())
    follows = {top: tops[(i + 1) % len(tops)][0] for i, (_, top) in enumerate(tops)}
    rows = ranged.withColumn("copied", F.lit(False))
    if follows:
        to = F.create_map(*[F.lit(x) for pair in follows.items() for x in pair])
        copies = docs.where(F.col("doc_id").isin(list(follows))).dropDuplicates(["doc_id"])
        rows = rows.unionByName(copies.withColumns({"range": to[F.col("doc_id")], "copied": F.lit(True)}))
    return rows.repartitionById(parts, "range").sortWithinPartitions("range", "copied", F.desc("doc_id"), "text")


_EDITS = "doc_id bigint, n_chars bigint, edited_sha256 string, sketch array<bigint>, edited_sketch array<bigint>, next_sketch array<bigint>"


def _edit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    carried = None
    for batch in batches:
        for rows in text_slices(batch):
            if carried is not None:
                rows = pa.concat_batches([carried, rows])
            carried = rows.slice(rows.num_rows - 1)
            now = np.flatnonzero(~rows["copied"].to_numpy(zero_copy_only=False)[:-1])
            texts = rows["text"].to_pylist()
            edited = [texts[i][:len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][:len(texts[i]) // 2] for i in now]
            every = sketches(rows["text"])
            yield pa.RecordBatch.from_arrays([
                rows["doc_id"].take(pa.array(now)), pa.array([len(texts[i]) for i in now], pa.int64()),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
                every.take(pa.array(now)), sketches(pa.array(edited, pa.string())), every.take(pa.array(now + 1)),
            ], ["doc_id", "n_chars", "edited_sha256", "sketch", "edited_sketch", "next_sketch"])


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """How far fingerprints move when half of each document is replaced by its neighbour's text.

    The last half of a text's code points makes way for the first as many of the
    next document in descending doc_id order; the last document takes them from the
    first.  One row per document with its fingerprint, that of the edited text, and
    the estimated likeness of the text to the edited text and to the next document.
    A null text counts as empty; rows without a doc_id have no place in the order
    and are left out; rows that share a doc_id each get a row.
    """
    docs = table(spark, folder, "documents").where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    text = lambda sketch: F.array_join(F.transform(sketch, F.hex), " ")
    return _with_next(docs).mapInArrow(_edit_rows, _EDITS).select(
        "doc_id", "n_chars", "edited_sha256", text("sketch").alias("fingerprint"), text("edited_sketch").alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
