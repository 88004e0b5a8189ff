"""Spelling variants: words that differ by one letter, and the common form behind a rare one.

Comparing all words would cost the square of the vocabulary.  One edit changes at
most one of two letter pairs that don't overlap, so each word gets two such pairs as
pivots, and near words are looked up by them:

1. Letter pairs are ordered from rare to common.  The prefix of a word is its three
   rarest pairs; any three hold two that don't overlap, and the two with the
   lowest counts together become its pivots.
2. Of two near words, a pivot of the one whose prefix ends at the rarer pair lies
   in the other's prefix, too.  One edit leaves the word as it is on one side of the pivot, so
   both have that pair at the same distance from the start or from the end, with the same
   letters up to there.  That part is the key of the index, with the two letters at the
   far end of the word; edits of those are found by the rest of the word.
3. Pairs of words that meet are compared by the letters they have, then letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import stored
from quarry.llm.words import lower_runs, runs, text_buffer, text_slices

LEAST_LETTERS = 6
LEAST_COUNT = 5
FORM_TIMES = 5
_ASCII_LETTERS = np.zeros(256, bool)
_ASCII_LETTERS[[*range(65, 91), *range(97, 123)]] = True


def letters(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to A-Z, a-z or U+00C0 to U+00FF, whose UTF-8 form is 0xC3 and one more byte."""
    latin = data == 0xC3
    return _ASCII_LETTERS[data] | latin | np.concatenate(([False], latin[:-1]))


def _word_counts(least_letters: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (rows for batch in batches for rows in text_slices(batch)):
            data, ends = text_buffer(rows["text"])
            inside = letters(data)
            words = lower_runs(data, inside, *runs(inside, ends)[:2]).dictionary_encode()
            found = pa.RecordBatch.from_arrays([words.dictionary.cast(pa.string()), pa.array(np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary)))], ["word", "n"])
            yield found.filter(pc.greater_equal(pc.utf8_length(found["word"]), least_letters))

    return count


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and letter pairs (as numbers below 65,536) of the words of each length."""
    spelled = [word.encode("latin-1") for word in words.to_pylist()]
    sizes = np.fromiter(map(len, spelled), np.int64, len(spelled))
    for size in np.unique(sizes).tolist():
        at = np.flatnonzero(sizes == size)
        codes = np.frombuffer(b"".join([spelled[i] for i in at.tolist()]), np.uint8).reshape(len(at), size).astype(np.int64)
        yield at, codes[:, :-1] << 8 | codes[:, 1:]


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = sum((np.bincount(pairs.ravel(), minlength=1 << 16) for _, pairs in _by_length(batch["word"])), np.zeros(1 << 16, np.int64))
        there = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(counts[there])], ["pair", "n"])


def _pivots(counts: np.ndarray):
    """Adds to each word the places of its pivots and of its prefix, and the order of the last pair in the prefix."""
    order = np.empty(len(counts), np.int64)
    order[np.argsort(counts, kind="stable")] = np.arange(len(counts))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, pairs in _by_length(batch["word"]):
                ranks = order[pairs]
                last = np.partition(ranks, 2, axis=1)[:, 2]
                prefix = ranks <= last[:, None]  # with all places of its last pair
                cost = np.where(prefix, counts[pairs], np.iinfo(np.int64).max // 4)
                # The cheapest pivot that ends before each place, then the best place to go with it.
                cheapest = np.minimum.accumulate(cost, axis=1)
                second = (cost[:, 2:] + cheapest[:, :-2]).argmin(1) + 2
                first = (cost == cheapest[np.arange(len(rows)), second - 2][:, None]).argmax(1)
                places = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(prefix.sum(1)))).astype(np.int32)), pa.array(np.nonzero(prefix)[1].astype(np.int32)))
                pivots = pa.ListArray.from_arrays(pa.array(np.arange(0, 2 * len(rows) + 1, 2, dtype=np.int32)), pa.array(np.column_stack((first, second)).ravel().astype(np.int32)))
                # A bit for each letter that occurs an odd number of times: one edit changes two at most.
                odd = np.bitwise_xor.reduce(np.left_shift(1, np.column_stack((pairs >> 8, pairs[:, -1] & 255)) & 63), axis=1)
                chosen = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([chosen["word"], chosen["n"], pivots, places, pa.array(last), pa.array(odd)], ["word", "n", "pivots", "prefix", "last", "odd"])

    return choose


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that one inserted, deleted or replaced letter turns into each other, once each.

    ``words`` is a written table of distinct words of at least four letters up to U+00FF with
    their counts, ``word`` and ``n``; the result has columns ``a``, ``a_n``, ``b`` and ``b_n``.
    """
    counts = np.zeros(1 << 16, np.int64)
    for pair, n in words.mapInArrow(_pair_counts, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n")).collect():
        counts[pair] = n  # at most 65,536 rows, however many words there are
    chosen = stored(words.mapInArrow(_pivots(counts), "word string, n bigint, pivots array<int>, prefix array<int>, last bigint, odd bigint"), "word-pivots")

    def keyed(places: str) -> DataFrame:
        around = f"""transform({places}, at -> array(concat('<', left(word, at + 2), right(word, 2)), concat('>', left(word, 2), substr(word, at + 1))))"""
        ends = "array(concat('[', left(word, size - 2)), concat('[', left(word, size - 1)), concat(']', right(word, size - 2)), concat(']', right(word, size - 1)))"
        sized = chosen.withColumn("size", F.char_length("word"))
        return sized.select("word", "n", "last", "odd", "size", F.explode(F.expr(f"array_union(flatten({around}), {ends})")).alias("key"))

    a, b = keyed("pivots").alias("a"), keyed("prefix").alias("b")
    meet = a.join(b, "key").where("a.last <= b.last and abs(a.size - b.size) <= 1 and bit_count(a.odd ^ b.odd) <= 2 and levenshtein(a.word, b.word, 1) = 1")
    one, two = F.struct("a.word", "a.n"), F.struct("b.word", "b.n")
    return meet.select(F.least(one, two).alias("one"), F.greatest(one, two).alias("two")).distinct().select(
        F.col("one.word").alias("a"), F.col("one.n").alias("a_n"), F.col("two.word").alias("b"), F.col("two.n").alias("b_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to: columns ``word`` and ``root``.

    Each step is to a word several times as frequent, so chains are short; every round
    doubles the distance covered.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, times: int = FORM_TIMES) -> DataFrame:
    """The words of all texts with the common form that each may be a variant of.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in small letters, that have
    at least ``least_letters`` letters (four or more) and occur ``least_count`` times.  Near words differ by one
    letter.  ``form`` is the most frequent near word, the first in code-point order of
    equals, if it is at least ``times`` as frequent, else null; ``root`` is the end of the
    chain of forms, or the word itself.  ``n``, ``n_near`` and ``form_n`` count the word, its near
    words and its form.  Null and empty texts have no words; repeated rows count each time.
    """
    if least_letters < 4 or times < 2:
        raise ValueError("words need at least four letters, and forms twice the count")
    texts = docs.select(F.col("text").cast("string"))
    counted = texts.mapInArrow(_word_counts(least_letters), "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    words = stored(counted.where(F.col("n") >= least_count), "frequent-words")
    pairs = stored(near_words(words), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("n"), F.col("b").alias("form")).alias("near")).union(
        pairs.select("b", F.struct(-F.col("a_n"), "a")))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    enough = -F.col("near.n") >= times * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("near.form")).alias("form"), F.when(enough, -F.col("near.n")).alias("form_n")), "word-forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
