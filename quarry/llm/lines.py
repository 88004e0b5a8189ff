"""Lines that many documents share (menus, footers, notices), dropped from all of them.

1. Every text is split at its line breaks.  A line's key is the hash of the line without
   white space at its ends and with A-Z in small letters; only keys are shuffled.
2. Each document counts once for each of its keys, folded within the tasks first.
3. All lines are joined with the common keys.  The few keys that make up much of all
   common lines are broadcast, so no task gets all lines of one key.
4. The places found go back to their documents, which are put together without them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import stored
from quarry.llm.words import mix, span_hashes, text_buffer, text_slices, word_spans
from quarry.sources.tables import table

LEAST_DOCUMENTS = 10
LEAST_LENGTH = 1
# A key with at least one in so many of all common lines is hot; there can't be more hot keys than this.
HOT_KEYS = 10_000


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _row_digest() -> Column:
    """Tells rows apart by doc_id and text; rows equal in both lose the same lines."""
    return F.unhex(F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), _text())))


def _line_keys(least_length: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (rows for batch in batches for rows in text_slices(batch)):
            data, ends = text_buffer(rows["text"])
            breaks = np.flatnonzero(data == 10)
            starts, stops = np.sort(np.concatenate((ends[:-1], breaks + 1))), np.sort(np.concatenate((breaks, ends[1:])))
            before = np.searchsorted(breaks, ends) + np.arange(len(ends))  # lines before each text
            # A line reaches from its first word to the end of its last.
            heads, tails, _ = word_spans(data, ends)
            low, high = np.searchsorted(heads, starts), np.searchsorted(heads, stops) - 1
            line = np.flatnonzero(high >= low)
            starts, stops = heads[low[line]], tails[high[line]]
            letters = np.concatenate(([0], np.cumsum(data & 0xC0 != 0x80)))
            long = letters[stops] - letters[starts] >= least_length
            line, hashes = line[long], span_hashes(data, starts[long], stops[long], lower=True)
            text_of = np.searchsorted(before, line, side="right") - 1
            first = np.zeros(len(line), bool)
            first[np.unique(mix(hashes + text_of.astype(np.uint64)), return_index=True)[1]] = True
            yield pa.RecordBatch.from_arrays([rows["_row"].take(pa.array(text_of)), pa.array((line - before[text_of]).astype(np.int32)), pa.array(hashes.view(np.int64)), pa.array(first)],
                                             ["_row", "place", "key", "first"])

    return keys


def line_keys(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """The ``place`` and ``key`` of every line of ``least_length`` characters or more; ``first`` marks one line of each key per row."""
    texts = docs.select(_row_digest().alias("_row"), _text().alias("text"))
    return texts.mapInArrow(_line_keys(least_length), "_row binary, place int, key bigint, first boolean")


def _common_places(docs: DataFrame, least_documents: int, least_length: int) -> DataFrame:
    """The places of common lines in each row that has any: columns ``_row`` and ``_places``."""
    lines = stored(line_keys(docs, least_length), "line-keys")
    common = stored(lines.where("first").groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") >= least_documents), "common-lines")
    every = common.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    hot = F.col("n") * HOT_KEYS >= every
    found = lines.join(F.broadcast(common.where(hot)), "key").union(lines.join(common.where(~hot), "key"))
    return found.groupBy("_row").agg(F.collect_set("place").alias("_places"))


def _kept(texts: pa.Array, places: pa.Array) -> pa.Array:
    """The lines at all other places; a null where ``places`` is null."""
    kept = []
    for text, gone in zip(texts, places, strict=True):
        drop = set(gone.as_py()) if gone.is_valid else None
        kept.append(None if drop is None else "\n".join(line for i, line in enumerate(text.as_py().split("\n")) if i not in drop))
    return pa.array(kept, pa.string())


def _with_places(docs: DataFrame, least_documents: int, least_length: int) -> DataFrame:
    """The documents with the places of their common lines, ``_places``, and the text without them, ``_kept``."""
    places = _common_places(docs, least_documents, least_length)
    found = docs.withColumn("_row", _row_digest()).join(places, "_row", "left").drop("_row")
    shortened = F.arrow_udf(_kept, "string")(F.when(F.col("_places").isNotNull(), _text()), F.col("_places"))
    return found.withColumn("_kept", F.coalesce(shortened, F.col("text").cast("string")))


def without_common_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_length: int = LEAST_LENGTH) -> DataFrame:
    """The documents without the lines whose key is in ``least_documents`` documents or more.

    All rows and columns stay, also rows without a doc_id and repeated rows, each of
    which counts as a document.  A text that loses all its lines is empty; a null text
    stays null, though it counts as one empty line.  Keys shorter than ``least_length``
    characters are never common, so by default blank lines stay.  ``n_chars``, where there
    is one, is brought up to date.
    """
    found = _with_places(docs, least_documents, least_length).withColumn("text", F.col("_kept"))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document are common ones, and a digest of the others."""
    found = _with_places(table(spark, folder, "documents").select("doc_id", "text"), LEAST_DOCUMENTS, LEAST_LENGTH)
    return found.select(
        "doc_id", F.size(F.split(_text(), "\n")).cast("bigint").alias("n_lines"),
        F.coalesce(F.array_size("_places"), F.lit(0)).cast("bigint").alias("n_dropped"),
        F.sha2(F.coalesce("_kept", F.lit("")), 256).alias("kept_sha256"))


DOCUMENTS_WITHOUT_COMMON_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line, generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM documents),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
common AS (SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10),
marked AS (SELECT keyed.*, key IN (SELECT key FROM common) AS gone FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
