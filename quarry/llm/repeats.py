"""Passages that repeat an earlier document, found with FM-indexes over shards of passages.

A passage counts as repeated where ``WINDOW`` neighbouring words also occur in a
document with a smaller doc_id.  Comparing every document with every shard of the
corpus would cost the square of its size, so passages are dealt to shards by what
they say: each window of words has an anchor, the group of ``GRAM`` words in it with the
smallest hash, and equal windows have equal anchors.

1. Anchors that occur in one document only are dropped: nothing around them repeats.
2. The words around the other anchors form short segments.  Equal segments become
   one, with the smallest doc_id that has it.
3. Each shard of segments gets an FM-index.  Backward search of every window
   gives all its places and so the earliest document that has it.  Anchors with too
   many different segments for one index have their windows dealt out one by one.
4. The answers go back to the documents by segment.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.fmindex import FMIndex
from quarry.llm.tables import stored
from quarry.llm.words import mix, return_memory, span_hashes, text_buffer, text_slices, window_hashes, word_spans
from quarry.sources.tables import table

WINDOW = 13
GRAM = 5
INDEX_SEGMENTS = 10_000
_LOW = np.uint64(0xFFFF)


def _anchored(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor.

    Returns for each run its anchor's hash, the text it lies in, its first word in that
    text, its number of windows, and a hash of all its words.
    """
    data, ends = text_buffer(texts)
    starts, stops, first = word_spans(data, ends)
    words = span_hashes(data, starts, stops)
    windows = len(words) - WINDOW + 1
    if windows < 1:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    grams = window_hashes(words, GRAM)
    # Hash in the upper bits, place in the text in the lower: the smallest value tells both.
    text_of = np.repeat(np.arange(len(ends) - 1), np.diff(first))
    place = np.arange(len(grams)) - first[text_of[:len(grams)]]
    lowest = (grams & ~_LOW) | (place.astype(np.uint64) & _LOW)
    span, wanted = 1, WINDOW - GRAM + 1
    while span < wanted:
        more = min(span, wanted - span)
        lowest = np.minimum(lowest[:-more], lowest[more:])
        span += more
    whole = text_of[:windows] == text_of[WINDOW - 1:]
    new = np.concatenate(([True], (lowest[1:] != lowest[:-1]) | ~whole[:-1] | (text_of[1:windows] != text_of[:windows - 1])))
    at = np.flatnonzero(new & whole)
    borders = np.append(np.flatnonzero(new | ~whole), windows)
    count = borders[np.searchsorted(borders, at, side="right")] - at
    hashes = window_hashes(words, WINDOW)
    # A run is shorter than two windows, so its first and last window hold all its words.
    keys = mix(hashes[at] + mix(hashes[at + count - 1] ^ count.astype(np.uint64)))
    return (lowest[at] >> np.uint64(16)).view(np.int64), text_of[at], at - first[text_of[at]], count, keys.view(np.int64)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (rows for batch in batches for rows in text_slices(batch)):
        anchor, text_of, start, _, _ = _anchored(rows["text"])
        yield pa.RecordBatch.from_arrays([pa.array(anchor), rows["doc_id"].take(pa.array(text_of)), pa.array(start.astype(np.int32))], ["anchor", "doc_id", "start"])


def _segments(with_words: bool):
    """Segments of the runs that start at the places of column ``starts``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (rows for batch in batches for rows in text_slices(batch)):
            anchor, text_of, start, count, key = _anchored(rows["text"])
            lists = rows["starts"]
            wanted_text = np.repeat(np.arange(rows.num_rows), lists.value_lengths().to_numpy())
            wanted = np.isin(text_of << 32 | start, wanted_text << 32 | lists.flatten().to_numpy().astype(np.int64))
            anchor, text_of, start, count, key = (x[wanted] for x in (anchor, text_of, start, count, key))
            columns = [pa.array(anchor), pa.array(key), rows["doc_id"].take(pa.array(text_of)), pa.array(start.astype(np.int32))]
            names = ["anchor", "segment", "doc_id", "start"]
            if with_words:
                texts = [text.encode().split() for text in rows["text"].to_pylist()]
                columns[3:] = [pa.array([b" ".join(texts[t][s:s + n + WINDOW - 1]) + b" " for t, s, n in zip(text_of.tolist(), start.tolist(), count.tolist(), strict=True)], pa.binary())]
                names[3:] = ["words"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return cut


def _earliest(segments: pa.Table) -> pa.RecordBatch:
    """Index some segments and find the earliest document of each of their windows."""
    data, ends = text_buffer(segments["words"].cast(pa.string()))
    starts, _, first = word_spans(data, ends)
    spelled = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(np.ascontiguousarray(data)))
    codes = spelled.dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    # A zero after each segment keeps patterns from running on into the next.
    text = np.insert(codes, first[1:], 0)
    begin = first[:-1] + np.arange(len(first) - 1)
    lengths = np.diff(first)
    windows = lengths - WINDOW + 1
    offsets = np.concatenate(([0], np.cumsum(windows)))
    places = np.repeat(begin - offsets[:-1], windows) + np.arange(offsets[-1])
    owner = np.repeat(segments["doc_id"].to_numpy(), lengths + 1)
    index = FMIndex(text)
    low, high = index.search(text, places, WINDOW, least=2)
    earliest = owner[places]
    shared = high > low
    ranges, which = np.unique(low[shared], return_inverse=True)
    if len(ranges):
        tops = np.zeros(len(ranges), np.int64)
        tops[which] = high[shared]
        edges = np.column_stack((ranges, tops)).ravel()
        owners = np.append(owner[index.order], np.iinfo(np.int64).max)
        earliest[shared] = np.minimum.reduceat(owners, edges)[::2][which]
    return pa.RecordBatch.from_arrays(
        [segments["segment"].combine_chunks(), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(earliest))], ["segment", "earliest"])


def _search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One index after another, each over whole anchors with about ``INDEX_SEGMENTS`` segments together."""
    waiting, held, last = [], 0, None
    for batch in batches:
        anchors = batch["anchor"].to_numpy()
        new = np.flatnonzero(np.concatenate(([last != anchors[0]], anchors[1:] != anchors[:-1])))
        begin, last = 0, anchors[-1]
        for edge in new.tolist():
            if held + edge - begin >= INDEX_SEGMENTS:
                yield _earliest(pa.Table.from_batches([*waiting, batch.slice(begin, edge - begin)]))
                waiting, held, begin = [], 0, edge
                return_memory()
        waiting.append(batch.slice(begin))
        held += batch.num_rows - begin
    if held:
        yield _earliest(pa.Table.from_batches(waiting))
    return_memory()


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of some segments, with its place in the segment and a hash of its words."""
    for batch in batches:
        data, ends = text_buffer(batch["words"].cast(pa.string()))
        starts, stops, first = word_spans(data, ends)
        hashes = window_hashes(span_hashes(data, starts, stops), WINDOW)
        count = np.diff(first) - WINDOW + 1
        row = np.repeat(np.arange(len(count)), count)
        place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        yield pa.RecordBatch.from_arrays([batch["segment"].take(pa.array(row)), pa.array(place.astype(np.int32)), pa.array(hashes[first[row] + place].view(np.int64)),
                                          batch["doc_id"].take(pa.array(row))], ["segment", "place", "window", "doc_id"])


def _indexed(segments: DataFrame) -> DataFrame:
    """The earliest document of each window, from indexes over whole anchors."""
    return segments.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_search_shards, "segment bigint, earliest array<bigint>")


def _dealt_out(segments: DataFrame) -> DataFrame:
    """The same from the windows' hashes, so that no task needs all segments of an anchor."""
    windows = segments.select("segment", "doc_id", "words").mapInArrow(_single_windows, "segment bigint, place int, window bigint, doc_id bigint")
    first = windows.groupBy("window").agg(F.min("doc_id").alias("earliest"))
    ordered = F.array_sort(F.collect_list(F.struct("place", "earliest")))
    return windows.join(first, "window").groupBy("segment").agg(ordered.alias("found")).select("segment", F.col("found.earliest").alias("earliest"))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """The windows of each document that an earlier one has: doc_id and the windows' first words, ``windows``.

    Only documents with a repeated window have a row.  Null and short texts have no
    windows and rows without a doc_id are left out.  Rows that share a doc_id are
    one document, so they do not repeat each other.
    """
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    anchors = texts.mapInArrow(_anchors, "anchor bigint, doc_id bigint, start int")
    spread = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    shared = stored(spread.where("low < high").select("anchor"), "shared-anchors")
    starts = stored(anchors.join(shared, "anchor", "left_semi").groupBy("doc_id").agg(F.collect_list("start").alias("starts")), "anchor-places")
    around = texts.join(starts, "doc_id")
    worded = around.mapInArrow(_segments(True), "anchor bigint, segment bigint, doc_id bigint, words binary")
    distinct = stored(worded.groupBy("anchor", "segment").agg(F.min("doc_id").alias("doc_id"), F.first("words").alias("words")), "segments")
    common = stored(distinct.groupBy("anchor").count().where(F.col("count") > INDEX_SEGMENTS).select("anchor"), "common-anchors")
    found = _indexed(distinct.join(F.broadcast(common), "anchor", "left_anti"))
    if not common.isEmpty():
        found = found.union(_dealt_out(distinct.join(F.broadcast(common), "anchor", "left_semi")))
    found = stored(found, "earliest")
    placed = around.mapInArrow(_segments(False), "anchor bigint, segment bigint, doc_id bigint, start int")
    repeated = F.expr("transform(filter(sequence(0, size(earliest) - 1), i -> earliest[i] < doc_id), i -> start + i)")
    hits = placed.join(found, "segment").select("doc_id", repeated.alias("windows")).where("size(windows) > 0")
    return stored(hits.groupBy("doc_id").agg(F.flatten(F.collect_list("windows")).alias("windows")), "repeated-windows")


def _cut(text: str, windows: np.ndarray) -> str:
    """The text without the words of the given windows and the white space after them."""
    raw = text.encode()
    data = np.frombuffer(raw, np.uint8)
    starts, _, _ = word_spans(data, np.array([0, len(data)]))
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, windows, 1)
    np.add.at(change, windows + WINDOW, -1)
    gone = np.cumsum(change)[:-1] > 0
    keep = np.ones(len(data), bool)
    if len(starts):
        keep[starts[0]:] = np.repeat(~gone, np.diff(np.append(starts, len(data))))
    return data[keep].tobytes().decode()


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with the words of their repeated windows cut out of ``text``.

    All rows and columns stay; ``n_chars``, where there is one, is brought up to date.  The
    words left are in their old order with the old white space between them.  The windows
    are judged on the given texts, not on what is left of them.  A repeated row keeps
    what each of its copies keeps; null texts stay null.
    """
    @F.arrow_udf("string")
    def cut(texts: pa.Array, windows: pa.Array) -> pa.Array:
        return pa.array([text.as_py() if not found.is_valid else _cut(text.as_py(), found.values.to_numpy()) for text, found in zip(texts, windows, strict=True)], pa.string())

    found = repeated_windows(docs).select(F.col("doc_id").alias("_doc_id"), F.col("windows").alias("_windows"))
    joined = docs.join(found, docs["doc_id"] == found["_doc_id"], "left").withColumn("text", cut("text", "_windows"))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return joined.select(*docs.columns)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a digest of the others."""
    @F.arrow_udf("struct<n_words: bigint, n_removed: bigint, kept_sha256: string>")
    def digest(texts: pa.Array, kept: pa.Array) -> pa.Array:
        rows = []
        for text, rest in zip(texts, kept, strict=True):
            words = (rest.as_py() or "").encode().split()
            total = len((text.as_py() or "").encode().split())
            rows.append({"n_words": total, "n_removed": total - len(words), "kept_sha256": hashlib.sha256(b" ".join(words)).hexdigest()})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())]))

    docs = table(spark, folder, "documents").select("doc_id", "text")
    kept = without_repeats(docs.withColumn("whole", F.col("text")))
    return kept.select("doc_id", digest("whole", "text").alias("_digest")).select("doc_id", "_digest.*")
