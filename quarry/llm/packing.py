"""Packing documents into training sequences of a fixed number of tokens.

The plan works on the histogram of piece lengths, never on the pieces: patterns of
two to four lengths that fill a sequence exactly get repeat counts by non-negative
least squares against the histogram, the counts are rounded down, and what is left
is packed by best fit, a whole run of equal sequences at a time.  Its size depends
on the sequence length alone.  Each piece then finds its sequence by its rank among
the pieces of its length.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.encoding import text_encoder
from quarry.llm.tables import stored
from quarry.llm.words import text_slices
from quarry.sources.tables import table

CAPACITY = 2048
END_ID = 0
_ANCHORS = 48
_ROUNDS = 300
_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary, task int, task_rank bigint"


def cut_into_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document: its ids and an end id, cut into runs of ``capacity`` if longer.

    The first piece is the short one.  ``ids`` has four bytes per token, the lowest
    first.  ``task_rank`` numbers the pieces of one length within the task that made
    them; the pieces are written, so the numbers stay.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for rows in (rows for batch in batches for rows in text_slices(batch, size=2 << 20)):
            ids, ends = text_encoder(tokenizer).encode(rows["text"])
            ids = np.insert(ids, ends[1:], END_ID).astype("<u4")
            totals = np.diff(ends) + 1
            pieces = -(-totals // capacity)
            doc = np.repeat(np.arange(len(totals)), pieces)
            number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            short = totals - (pieces - 1) * capacity
            start = np.where(number > 0, short[doc] + (number - 1) * capacity, 0)
            length = np.where(number > 0, capacity, short[doc])
            borders = np.concatenate(([0], 4 * np.cumsum(length))).astype(np.int32)  # the pieces lie in ``ids`` one after another
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            ranks = np.empty_like(length)
            ranks[order] = np.arange(len(order)) - np.searchsorted(ranked, ranked) + seen[ranked]
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays([
                rows["doc_id"].take(pa.array(doc)), pa.array(number, pa.int32()), pa.array(start), pa.array(length),
                pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(borders), pa.py_buffer(ids)]),
                pa.array(np.full(len(doc), task, np.int32)), pa.array(ranks)], [c.split()[0] for c in _PIECES.split(", ")])

    return stored(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(cut, _PIECES), "pieces")


def _patterns(counts: np.ndarray, capacity: int) -> list[tuple[int, ...]]:
    """Combinations of two to four occurring lengths that add up to ``capacity``.

    All pairs, and all triples and quadruples whose first members come from the
    lengths that hold the most tokens.
    """
    there = np.flatnonzero(counts)
    heavy = np.sort(there[np.argsort(-(counts[there] * there), kind="stable")][:_ANCHORS]).tolist()
    found = {(a, capacity - a) for a in there.tolist() if 2 * a <= capacity and counts[capacity - a]}
    for i, a in enumerate(heavy):
        for b in there.tolist():
            if 0 < (c := capacity - a - b) <= capacity and counts[c]:
                found.add(tuple(sorted((a, b, c))))
        for j, b in enumerate(heavy[i:], i):
            for c in heavy[j:]:
                if 0 < (d := capacity - a - b - c) and counts[d]:
                    found.add(tuple(sorted((a, b, c, d))))
    return sorted(found)


def _fit(patterns: list[tuple[int, ...]], counts: np.ndarray) -> np.ndarray:
    """Repeat counts x >= 0 that bring the lengths used near the histogram in least squares.

    Multiplicative updates keep every count non-negative and never raise the error.
    """
    row = np.repeat(np.arange(len(patterns)), [len(p) for p in patterns])
    length = np.fromiter((v for p in patterns for v in p), np.int64, len(row))
    gather = lambda values: np.bincount(row, values[length], len(patterns))
    x = np.full(len(patterns), counts.sum() / max(1, len(row)))
    wanted = gather(counts.astype(float))
    for _ in range(_ROUNDS):
        x *= wanted / np.maximum(gather(np.bincount(length, x[row], len(counts))), 1e-12)
    return x


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[int, tuple[int, ...]]]:
    """Runs of equal sequences, as (how many, lengths in each), that use the histogram up exactly."""
    left = counts.astype(np.int64).copy()
    plan = [(int(left[capacity]), (capacity,))] if left[capacity] else []
    left[capacity] = 0
    if patterns := _patterns(left, capacity):
        times = np.floor(_fit(patterns, left)).astype(np.int64)
        for i in np.argsort(-times, kind="stable").tolist():
            lengths, uses = np.unique(patterns[i], return_counts=True)
            if n := min(int(times[i]), int((left[lengths] // uses).min())):
                plan.append((n, patterns[i]))
                left[lengths] -= n * uses
    room: list[int] = []  # distinct free room, ascending
    open_runs: dict[int, list[tuple[int, tuple[int, ...]]]] = {}

    def put(free: int, run: tuple[int, tuple[int, ...]]) -> None:
        if free not in open_runs:
            open_runs[free] = []
            insort(room, free)
        open_runs[free].append(run)

    for length in np.flatnonzero(left)[::-1].tolist():
        todo = int(left[length])
        while todo:
            at = bisect_left(room, length)
            if at == len(room):
                each = capacity // length
                if todo >= each:
                    put(capacity - each * length, (todo // each, (length,) * each))
                    todo %= each
                else:
                    put(capacity - todo * length, (1, (length,) * todo))
                    todo = 0
                continue
            free = room[at]
            n, lengths = open_runs[free].pop()
            if n > todo:
                open_runs[free].append((n - todo, lengths))
            elif not open_runs[free]:
                del open_runs[free], room[at]
            used = min(n, todo)
            todo -= used
            put(free - length, (used, (*lengths, length)))
    return plan + [run for runs in open_runs.values() for run in runs]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a sequence and an offset in it; the pieces of a sequence leave no gap."""
    spark = pieces.sparkSession
    made = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # Written first, so that Spark knows its size: the pieces are not shuffled while it is small enough to broadcast.
    bases = stored(made.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base")), "piece-ranks")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    slots, first = [], 0  # a slot: (length, rank of its first piece, first sequence, offset)
    used = np.zeros(capacity + 1, np.int64)
    for n, lengths in plan_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, used[length], first, offset))
            used[length] += n
            offset += length
        first += n
    plan = np.array(sorted(slots), np.int64).reshape(-1, 4)
    shared = spark.sparkContext.broadcast((plan[:, 0] << 44 | plan[:, 1], plan[:, 1:]))

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        starts, rest = shared.value
        rank = rank.to_numpy()
        slot = rest[np.searchsorted(starts, length.to_numpy() << 44 | rank, side="right") - 1]
        return pa.StructArray.from_arrays([pa.array(slot[:, 1] + rank - slot[:, 0]), pa.array(np.ascontiguousarray(slot[:, 2]))], ["sequence_id", "offset"])

    placed = pieces.join(bases, ["length", "task"]).withColumn("_at", place("length", F.col("base") + F.col("task_rank")))
    return placed.select("doc_id", "piece", "start", "length", "ids", "_at.sequence_id", "_at.offset")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents; one row per piece with its token ids and its place.

    ``ids`` has four bytes per token, the lowest first.  A sequence is the ``ids`` of its
    pieces, joined in the order of ``offset``.

    A null text counts as empty and takes one token, the end id.  Every row is
    packed, whether its doc_id is null or repeated.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(cut_into_pieces(docs, path, capacity), capacity)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum for each piece's ids."""
    packed = pack_documents(table(spark, folder, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
