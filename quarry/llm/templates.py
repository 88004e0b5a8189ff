"""Benchmark questions in documents, also with other numbers, names or units.

Texts are turned into templates: numbers, capitalised words within a sentence (names) and units of
measure become typed slots, all else stays as lower-case words.  Windows of
template words are hash-joined against those of the benchmark, and the text around
each hit is then aligned with the item word by word: the plain words must agree, and
one slot value of the item must always meet the same value in the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import stored
from quarry.llm.words import span_hashes, text_buffer, text_slices, window_hashes, word_spans
from quarry.sources.tables import table

WINDOW = 8
LEAST_PLAIN = 3
LEAST_SHARE = 0.6
VERBATIM = 13
GAP = 3
UNITS = ("mm cm m km in ft yd mi mg g kg t lb oz ml l s sec min h hr hrs mph kmh w kw kwh v a hz % $ € £ "
         "inch inches foot feet yard yards mile miles meter meters metre metres gram grams kilogram kilograms pound pounds "
         "ounce ounces liter liters litre litres second seconds minute minutes hour hours day days week weeks month months "
         "year years dollar dollars cent cents euro euros percent degrees").split()

_EDGE = np.zeros(256, bool)
_EDGE[list(b"\"'()[]{}<>.,;:!?*#&-_|~`/\\")] = True
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[list(b".!?:\n")] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_NUMBER_CODE = span_hashes(np.frombuffer(b"<number>", np.uint8), np.array([0]), np.array([8]))[0]
_NAME_CODE, _UNIT_CODE = _NUMBER_CODE + np.uint64(1), _NUMBER_CODE + np.uint64(2)


def _unit_hashes() -> np.ndarray:
    data, ends = text_buffer(pa.array(UNITS))
    return np.sort(span_hashes(data, ends[:-1], ends[1:]))


_UNIT_HASHES = _unit_hashes()


def _trimmed_spans(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word spans without the punctuation at their edges; words of punctuation alone are gone."""
    starts, stops, _ = word_spans(data, ends)
    while len(starts) and (edge := (starts < stops) & _EDGE[data[np.minimum(starts, len(data) - 1)]]).any():
        starts = starts + edge
    while len(starts) and (edge := (starts < stops) & _EDGE[data[stops - 1]]).any():
        stops = stops - edge
    real = starts < stops
    return starts[real], stops[real]


def template_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template codes of all words, their own hashes, which words are slots, and words before each text.

    Letter case does not count, but for one thing: within a sentence, a word with a
    capital and then a small letter is a name.  A word that starts with a digit is a
    number, and a known unit after a number a unit.
    """
    data, ends = text_buffer(texts)
    starts, stops = _trimmed_spans(data, ends)
    first = np.searchsorted(starts, ends)
    lowered, lowered_ends = text_buffer(pc.utf8_lower(texts))
    own = span_hashes(lowered, *_trimmed_spans(lowered, lowered_ends))
    if not len(own):
        return own, own, np.zeros(0, bool), first
    head, second = data[starts], data[np.minimum(starts + 1, len(data) - 1)]
    number = _DIGIT[head]
    full_stops = np.concatenate(([0], np.cumsum(_SENTENCE_END[data])))
    opens = np.concatenate(([True], full_stops[starts[1:]] > full_stops[stops[:-1]]))
    opens[first[:-1][first[:-1] < len(opens)]] = True
    name = (head >= 65) & (head <= 90) & (second >= 97) & (stops - starts > 1) & ~opens
    unit = np.isin(own, _UNIT_HASHES) & np.concatenate(([False], number[:-1]))
    codes = own.copy()
    codes[number], codes[name], codes[unit] = _NUMBER_CODE, _NAME_CODE, _UNIT_CODE
    return codes, own, number | name | unit, first


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (rows for batch in batches for rows in text_slices(batch)):
        codes, _, slots, first = template_words(rows["text"])
        at = np.arange(max(0, len(codes) - WINDOW + 1))
        text_of = np.repeat(np.arange(rows.num_rows), np.diff(first))
        plain = np.concatenate(([0], np.cumsum(~slots)))
        keep = at[(text_of[at] == text_of[at + WINDOW - 1]) & (plain[at + WINDOW] - plain[at] >= LEAST_PLAIN)] if len(at) else at
        hashes = window_hashes(codes, WINDOW)[keep].view(np.int64)
        yield pa.RecordBatch.from_arrays([rows["id"].take(pa.array(text_of[keep])), pa.array((keep - first[text_of[keep]]).astype(np.int32)),
                                          pa.array(np.diff(first)[text_of[keep]].astype(np.int32)), pa.array(hashes)], ["id", "place", "n_words", "window"])


def template_windows(texts: DataFrame, key: str) -> DataFrame:
    """Every window of ``WINDOW`` template words with at least ``LEAST_PLAIN`` plain ones: key, place, words of the text and hash."""
    rows = texts.select(F.col(key).cast("bigint").alias("id"), F.col("text").cast("string"))
    return rows.mapInArrow(_windows, "id bigint, place int, n_words int, window bigint").withColumnRenamed("id", key)


def _whole_windows(sizes: list[int] | None):
    """Runs of words as they stand: all of each of the ``sizes``, or the whole text as one."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (rows for batch in batches for rows in text_slices(batch)):
            _, own, _, first = template_words(rows["text"])
            counts = np.diff(first)
            text_of = np.repeat(np.arange(rows.num_rows), counts)
            for size in np.unique(counts[counts >= LEAST_PLAIN]).tolist() if sizes is None else sizes:
                at = np.arange(max(0, len(own) - size + 1))
                keep = at[text_of[at] == text_of[at + size - 1]]
                keep = keep[counts[text_of[keep]] == size] if sizes is None else keep
                yield pa.RecordBatch.from_arrays([rows["id"].take(pa.array(text_of[keep])), pa.array(keep - first[text_of[keep]]), pa.array(np.full(len(keep), size)),
                                                  pa.array(window_hashes(own, size)[keep].view(np.int64))], ["id", "place", "words", "window"])

    return windows


def _whole_matches(texts: DataFrame, items: DataFrame) -> DataFrame | None:
    """Texts that hold an item word by word, or None if no item has words enough."""
    def windows(df: DataFrame, key: str, sizes: list[int] | None) -> DataFrame:
        rows = df.select(F.col(key).cast("bigint").alias("id"), F.col("text").cast("string"))
        return rows.mapInArrow(_whole_windows(sizes), "id bigint, place bigint, words bigint, window bigint").withColumnRenamed("id", key)

    wanted = stored(windows(items, "item_id", None).drop("place"), "whole-items")
    sizes = [size for size, in wanted.select("words").distinct().collect()]
    if not sizes:
        return None
    return windows(texts, "doc_id", sizes).join(wanted, ["words", "window"]).select(
        "doc_id", "item_id", "place", "words", F.lit(1.0).alias("share"), F.lit(0).cast("bigint").alias("changed_slots"))


def _aligned(same: np.ndarray) -> np.ndarray:
    """The word of the text for each word of the item, or -1, so that most of them agree.

    ``same`` tells which words of the item (rows) and the text (columns) agree.  Both are
    read in order; words added or left out between two stretches cost ``GAP`` agreeing words.
    """
    words, width = same.shape
    before = np.full((words, width), -1, np.int32)  # the cell that each cell goes on from
    score = np.zeros(width, np.int64)
    top, top_cell = np.zeros(width, np.int64), np.full(width, -1, np.int64)  # best cell so far of each column
    columns = np.arange(width)
    for row in range(words):
        reached = np.zeros(width, np.int64)
        if row:
            reached[1:] = score[:-1]
            before[row, 1:] = (row - 1) * width + columns[:-1]
            best = np.maximum.accumulate(top)
            at = np.maximum.accumulate(np.where(top == best, columns, 0))
            jump = np.flatnonzero(best[:-1] - GAP > reached[1:]) + 1
            reached[jump] = best[jump - 1] - GAP
            before[row, jump] = top_cell[at[jump - 1]]
        score = reached + same[row]
        better = score > top
        top[better], top_cell[better] = score[better], row * width + columns[better]
    found = np.full(words, -1, np.int64)
    cell = top_cell[top.argmax()]
    while cell >= 0:
        row, column = divmod(int(cell), width)
        found[row] = column
        cell = before[row, column]
    return found


def _longest_run(equal: np.ndarray, weight: np.ndarray) -> tuple[int, int, int]:
    """Weight, length and first column of the heaviest run of equal words; ``weight`` is that of each row."""
    heavy, length = np.zeros(equal.shape[1], np.int64), np.zeros(equal.shape[1], np.int64)
    best = (0, 0, 0)
    for row, value in zip(equal, weight.tolist(), strict=True):
        heavy = np.where(row, np.concatenate(([0], heavy[:-1])) + value, 0)
        length = np.where(row, np.concatenate(([0], length[:-1])) + 1, 0)
        at = int(heavy.argmax())
        if heavy[at] > best[0]:
            best = (int(heavy[at]), int(length[at]), at - int(length[at]) + 1)
    return best


def _consistent(place: np.ndarray, same: np.ndarray, slots: np.ndarray, values: np.ndarray, own: np.ndarray) -> bool:
    """Whether each slot value of the item meets one value only in the stretches that agree.

    A stretch is a run of at least ``WINDOW`` agreeing words.  Slots at its edges don't
    count: they may line up by chance, or with one part of a longer name.
    """
    breaks = np.flatnonzero(np.concatenate(([True], ~same[1:] | ~same[:-1] | (np.diff(place) != 1), [True])))
    met = []
    for low, high in zip(breaks[:-1].tolist(), breaks[1:].tolist(), strict=True):
        plain = np.flatnonzero(~slots[low:high])
        if high - low >= WINDOW and len(plain):
            inner = np.arange(low + plain[0], low + plain[-1])
            met.append(inner[slots[inner]])
    at = np.concatenate([*met, np.zeros(0, np.int64)]).astype(np.int64)
    pairs = np.unique(np.stack((values[at], own[place[at]])), axis=1)
    return len(np.unique(pairs[0])) == pairs.shape[1]


def _best_match(text: tuple[np.ndarray, ...], item: tuple[np.ndarray, ...], region: int) -> tuple[int, int, float, int] | None:
    """Place, agreeing words, share and changed slots of the item in one region of the text, if it is there."""
    codes, own, _, _ = text
    wanted, values, slots, _ = item
    begin = max(0, (region - 1) * len(wanted))
    codes, own = (x[begin:(region + 3) * len(wanted)] for x in (codes, own))
    equal = own == values[:, None]
    same = (codes == wanted[:, None]) | equal
    while True:
        _, run, run_at = _longest_run(equal, np.ones(len(wanted), np.int64))
        copied = run >= VERBATIM and _longest_run(equal, (~slots).astype(np.int64))[0] >= VERBATIM
        place = _aligned(same)
        there = np.flatnonzero(place >= 0)
        agree = np.zeros(len(wanted), bool)
        agree[there] = same[there, place[there]]
        words = int(agree.sum())
        enough = words >= LEAST_SHARE * len(wanted)
        consistent = _consistent(place, agree, slots, values, own)
        if enough and (consistent or copied):
            slot = np.flatnonzero(agree & slots)
            return begin + int(place[there[0]]), words, words / len(wanted), int((values[slot] != own[place[slot]]).sum())
        if copied or run >= VERBATIM and consistent:
            return begin + run_at, run, run / len(wanted), 0
        if not enough and run < VERBATIM:
            return None
        # Another place in the region may hold the item without contradictions.
        same[:, place[there]] = equal[:, place[there]] = False


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hold the regions of each text that share windows with an item against the item."""
    for batch in batches:
        found = []
        for doc_id, item_id, regions, text, item in zip(*(batch[c].to_pylist() for c in ("doc_id", "item_id", "regions", "text", "item")), strict=True):
            words, wanted = template_words(pa.array([text])), template_words(pa.array([item]))
            found += [(doc_id, item_id, *match) for region in regions if (match := _best_match(words, wanted, region))]
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], kind) for i, kind in enumerate(types)],
                                         ["doc_id", "item_id", "place", "words", "share", "changed_slots"])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item or a long part of it, as it is or with other slot values.

    One row per document and item with the best match: its first template word,
    how many words agree and which share of the item that is, the number of changed
    slot values, and ``kind`` ('copy' without any, else 'reparameterised').  A match has
    ``LEAST_SHARE`` of the item's words in order, with words added or left out in
    between, or else ``VERBATIM`` words of it in a row.  Where slot values contradict each
    other, slots prove nothing: only a run with ``VERBATIM`` plain words still counts.
    Items with fewer than ``WINDOW`` words, or hardly any but numbers and names, have no template to go by
    and are found word by word; those of one or two words say too little and match nothing.
    Null and empty texts match nothing, nor do rows without an id; repeated rows count once.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").dropDuplicates(["item_id"])
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    # Written tables have a known size, so Spark broadcasts them only while they are small.
    wanted = stored(template_windows(items, "item_id").withColumnRenamed("place", "item_place").withColumnRenamed("n_words", "item_words"), "benchmark-windows")
    hits = template_windows(texts, "doc_id").drop("n_words").join(wanted, "window")
    # The text from one item's length before a region to two after it holds the whole match.
    region = F.floor((F.col("place") - F.col("item_place")) / F.col("item_words")).cast("int")
    regions = stored(hits.groupBy("doc_id", "item_id").agg(F.collect_set(region).alias("regions")), "benchmark-regions")
    compared = texts.join(regions, "doc_id").join(items.withColumnRenamed("text", "item"), "item_id").select("doc_id", "item_id", "regions", "text", "item")
    found = compared.mapInArrow(_compare, "doc_id bigint, item_id bigint, place bigint, words bigint, share double, changed_slots bigint")
    whole = _whole_matches(texts, items.join(wanted.select("item_id").distinct(), "item_id", "left_anti"))
    found = found if whole is None else found.union(whole)
    best = found.groupBy("doc_id", "item_id").agg(
        F.max_by(F.struct("place", "words", "share", "changed_slots"), F.struct("words", -F.col("changed_slots"), -F.col("place"))).alias("best"))
    return best.select("doc_id", "item_id", "best.*", F.when(F.col("best.changed_slots") == 0, "copy").otherwise("reparameterised").alias("kind"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, all columns and repeated rows kept."""
    found = stored(benchmark_matches(docs, benchmark).select("doc_id").distinct(), "benchmark-documents")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold an item of the benchmark table."""
    return benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
