"""Near-duplicate documents by one-permutation MinHash, confirmed on whole shingle sets.

1. Every text gets one hash per distinct shingle.  The hashes fall into
   ``BANDS * ROWS`` bins, each bin keeps its smallest, and an empty bin borrows from a
   bin that its own sequence of hashes picks (optimal densification), so even a few
   shingles fill all bins.
2. Texts with equal shingle sets are one document from here on.
3. The bins are read as ``BANDS`` bands; texts that agree on a band share a bucket.
   A pair at the threshold of 0.75 misses all buckets with a chance under one in a
   million.
4. A document can only be linked by shingles that another document in a bucket has, too.
   Members that have too few of those for any link leave the bucket.
5. A bucket links its members as stars: all members are compared with those that have
   most of what many documents share, first with one, then with 128, 16,384 and so on, and
   only across components and where the most that the two can share allows a link.  Each time,
   the new links merge the components found so far.  A
   bucket is done when its members are one component or each pair was compared or
   ruled out, so no link between components is lost, while a large group of copies
   costs about one comparison per member.

What two documents can share is bounded from three numbers of each: its common shingles
(in more than ``COMMON`` documents), its rare ones, and 64 bits that its rare ones set.  A bit
that only one of the two has stands for a rare shingle that the other lacks.  In a group
of many edited copies the edits are rare shingles, so they tell the copies apart
without reading them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components, renamed_components
from quarry.llm.tables import stored
from quarry.llm.words import mix, shingles, text_slices
from quarry.sources.tables import table

BANDS = 42
ROWS = 4
LEAST_PERCENT = 75
COMMON = 64
WIDENING = 128
_BINS = BANDS * ROWS
_EMPTY = np.uint64(2**64 - 1)


def _densified(bins: np.ndarray) -> np.ndarray:
    """Fill empty bins from the bins that their own hash sequence picks first."""
    doc, bin_ = np.nonzero(bins == _EMPTY)
    filled, attempt = bins.copy(), 0
    while len(doc):
        attempt += 1
        pick = (mix(bin_.astype(np.uint64) * np.uint64(1 << 20) + np.uint64(attempt)) % np.uint64(_BINS)).astype(np.int64)
        value = bins[doc, pick]
        found = value != _EMPTY
        filled[doc[found], bin_[found]] = value[found]
        doc, bin_ = doc[~found], bin_[~found]
    return filled


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (rows for batch in batches for rows in text_slices(batch)):
        hashes, ends = shingles(rows["text"])
        sets = [np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        sizes = np.array([len(s) for s in sets], np.int64)
        every = np.concatenate(sets)
        bins = np.full((len(sets), _BINS), _EMPTY, np.uint64)
        np.minimum.at(bins.reshape(-1), np.repeat(np.arange(len(sets)), sizes) * _BINS + (every % np.uint64(_BINS)).astype(np.int64), every)
        there = np.flatnonzero(sizes)
        full = _densified(bins[there]).reshape(len(there), BANDS, ROWS)
        bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(there), BANDS))
        for row in range(ROWS):
            bands = mix(bands + full[:, :, row])
        lists = np.zeros(len(sets) + 1, np.int32)
        lists[1:] = np.cumsum(np.where(sizes > 0, BANDS, 0))
        digests = [int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) for s in sets]
        yield pa.RecordBatch.from_arrays(
            [rows["doc_id"], pa.array(sizes), pa.array(digests, pa.int64()), pa.ListArray.from_arrays(pa.array(lists), pa.array(bands.reshape(-1).view(np.int64)))],
            ["doc_id", "n_shingles", "digest", "bands"])


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (rows for batch in batches for rows in text_slices(batch)):
        hashes, ends = shingles(rows["text"])
        sets = [np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        yield pa.RecordBatch.from_arrays([rows["doc_id"].take(pa.array(owner)), pa.array(np.concatenate(sets).view(np.int64))], ["doc_id", "shingle"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose shingle sets reach the threshold."""
    for batch in batches:
        for rows in text_slices(batch, size=1 << 20):
            (left, at), (right, bt) = shingles(rows["text"]), shingles(rows["other_text"])
            keep = []
            for i in range(rows.num_rows):
                a, b = np.unique(left[at[i]:at[i + 1]]), np.unique(right[bt[i]:bt[i + 1]])
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * shared >= LEAST_PERCENT * (len(a) + len(b) - shared))
            yield rows.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between the components ``a`` and ``b`` of the documents ``doc_a`` and ``doc_b`` that are similar."""
    one = texts.select(F.col("doc_id").alias("doc_a"), "text")
    other = texts.select(F.col("doc_id").alias("doc_b"), F.col("text").alias("other_text"))
    joined = pairs.join(other, "doc_b").join(one, "doc_a")
    return joined.select("a", "b", "text", "other_text").mapInArrow(_similar, "a bigint, b bigint").distinct()


def _most_shared(a: str, b: str) -> Column:
    """The most shingles that two documents can have in common, from their columns ``common``, ``rare`` and ``bits``."""
    def rare(x: str, y: str) -> Column:
        return F.col(f"{x}.rare") - F.bit_count(F.col(f"{x}.bits").bitwiseAND(F.bitwise_not(f"{y}.bits")))

    return F.least(f"{a}.common", f"{b}.common") + F.least(rare(a, b), rare(b, a))


def _linkable(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Bucket members that may have a link: columns bucket, doc_id, ``has`` and ``turn``.

    ``has`` holds the document's counts of shingles; ``turn`` is the order in which members become centres.
    With s shingles that others have, n in all and m in the smallest member, a document
    overlaps any other in s of max(n, n + m - s) shingles at most.
    """
    every = texts.mapInArrow(_shingle_rows, "doc_id bigint, shingle bigint")
    spread = stored(every.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select(
        "shingle", (F.col("n") > COMMON).alias("is_common")), "shared-shingles")
    counts = stored(every.join(spread, "shingle").groupBy("doc_id").agg(
        F.count_if("is_common").alias("common"),
        F.count_if(~F.col("is_common")).alias("rare"),
        F.coalesce(F.bit_or(F.expr("if(is_common, 0L, shiftleft(1L, int(shingle & 63)))")), F.lit(0)).alias("bits")), "shingle-counts")
    smallest = members.groupBy("bucket").agg(F.min("n_shingles").alias("smallest"))
    n, shared = F.col("n_shingles"), F.col("common") + F.col("rare")
    return members.join(counts, "doc_id").join(smallest, "bucket").where(
        100 * shared >= LEAST_PERCENT * F.greatest(n, n + F.col("smallest") - shared)).select(
        "bucket", "doc_id", F.struct(n.alias("n"), "common", "rare", "bits").alias("has"),
        F.struct((1 - F.col("common") / n).alias("uncommon"), (1 - shared / n).alias("own"), "doc_id").alias("turn"))


def _linked_sets(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Components of all near-duplicate sets: columns ``node`` and ``component``, both document ids."""
    buckets = sets.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stored(buckets.join(shared, "bucket"), "bucket-members")
    contested = stored(members.select("doc_id").distinct(), "contested-ids")
    texts = stored(docs.join(contested, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "contested-texts")
    known = members.sparkSession.createDataFrame([], "node bigint, component bigint")
    labelled, width = _linkable(members, texts).withColumn("component", F.col("doc_id")), 1
    while True:
        labelled = stored(labelled, "labelled-members")
        live = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket")
        active = stored(labelled.join(live, "bucket", "left_semi"), "live-buckets")
        if active.isEmpty():
            return known
        rank = Window.partitionBy("bucket").orderBy("turn")
        centres = stored(active.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= width).select(
            "bucket", F.col("doc_id").alias("doc_a"), F.col("turn").alias("turn_a"), F.col("has").alias("has_a"), F.col("component").alias("a")), "centres")
        most = _most_shared("has", "has_a")
        may_link = 100 * most >= LEAST_PERCENT * (F.col("has.n") + F.col("has_a.n") - most)
        pairs = active.join(centres, "bucket").where((F.col("turn") > F.col("turn_a")) & (F.col("component") != F.col("a")) & may_link)
        links = stored(_confirmed(pairs.select("doc_a", F.col("doc_id").alias("doc_b"), "a", F.col("component").alias("b")).distinct(), texts), "near-links")
        done = centres.groupBy("bucket").agg(F.max("turn_a").alias("last"))
        labelled = active.join(done, "bucket").where("turn > last").drop("last")
        if not links.isEmpty():
            merged = connected_components(links)
            known = stored(renamed_components(known, merged), "components")
            labelled = labelled.join(merged, labelled["component"] == merged["node"], "left").select(
                "bucket", "doc_id", "has", "turn", F.coalesce(merged["component"], labelled["component"]).alias("component"))
        width *= WIDENING


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Every document with its number of distinct shingles and its component.

    Documents are linked when their sets of lower-cased 5-word shingles overlap in 75
    percent of their union or more; a component is named by its smallest doc_id.  Texts that
    are null or without words have no shingles and no links.  Rows without a doc_id are left out;
    rows that share a doc_id each get a row and count as linked.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    signed = stored(texts.mapInArrow(_signatures, "doc_id bigint, n_shingles bigint, digest bigint, bands array<bigint>"), "signatures")
    worded = signed.where("n_shingles > 0")
    sets = worded.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("first"))
    # The bands of each set come from one of its documents.
    owners = worded.join(sets.select(F.col("first").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi").dropDuplicates(["doc_id"])
    components = _linked_sets(owners, texts)
    named = sets.join(components, sets["first"] == components["node"], "left").select(
        "digest", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    return signed.drop("bands").join(named, ["digest", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id; all columns kept."""
    extra = stored(near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id").distinct(), "near-duplicates")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their near-duplicate group; ``kept`` marks one document of each."""
    return near_duplicate_groups(table(spark, folder, "documents")).withColumn("kept", F.col("doc_id") == F.col("component_id"))
