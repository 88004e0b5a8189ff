"""Word and character frequencies over lines of text.

Each line is tokenised inside the scan and the counts are a partial aggregation:
every task counts its own tokens and only (token, count) pairs cross the shuffle,
so a very common token or a pool of repeated lines costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import char_ngrams, code_points, letters_only, nonempty_space_tokens, space_tokens
from quarry.operators.joins import join_hot_keys

LINES_PER_TASK = 100_000


def tokenize_lines(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = (),
                   keep_empty: bool = False) -> DataFrame:
    """One row per space-separated token, with ``pos``, its 1-based index among the line's pieces."""
    exploded = lines.select(*keep, F.posexplode(space_tokens(F.col(value))).alias("pos", "token"))
    if not keep_empty:
        exploded = exploded.where(F.col("token") != "")
    return exploded.select(*keep, (F.col("pos") + 1).alias("pos"), "token")


def word_counts(lines: DataFrame, value: str = "value", by: tuple[str, ...] = ()) -> DataFrame:
    """Case-sensitive token frequencies (empty tokens dropped); ``by`` adds grouping keys."""
    tokens = lines.select(*by, F.explode(nonempty_space_tokens(F.col(value))).alias("token"))
    return tokens.groupBy(*by, "token").agg(F.count(F.lit(1)).alias("n"))


def keywords(counts: DataFrame, articles: int, key: str, top: int = 10) -> DataFrame:
    """The ``top`` words of each article by ``tf * ln(articles / df)``, rounded to 6 decimals; ties in binary word order.

    ``counts`` is a written table of words per article (``key``, token, n).  Each task keeps its best
    words of an article before the shuffle, and words that most articles hold are dealt
    over several tasks.
    """
    spread = counts.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    scored = join_hot_keys(counts, spread, "token").withColumn("score", F.round(F.col("n") * F.log(F.lit(float(articles)) / F.col("df")), 6))
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(F.desc("score"), "token"))).where(F.col("rank") <= top)
    return ranked.select(key, "rank", F.col("token").alias("word"), F.col("n").alias("tf"), "df", "score")


def most_frequent_first(counts: DataFrame, key: str = "token", n: str = "n") -> DataFrame:
    return counts.orderBy(F.desc(n), F.asc(key))


def separator_class(separators: Iterable[str]) -> str:
    """A regex character class matching any of the given characters literally."""
    chars = "".join(sorted(set(separators)))
    if not chars:
        raise ValueError("at least one separator is needed")
    return "[" + "".join("\\" + c if not c.isalnum() else c for c in chars) + "]"


def word_counts_filtered(lines: DataFrame, separators: Iterable[str], stop_words: Iterable[str],
                         value: str = "value") -> DataFrame:
    """Case-folded words split at any separator character, with empty pieces and stop words removed."""
    stops = sorted({w.lower() for w in stop_words})
    pieces = F.split(F.lower(F.col(value)), separator_class(separators))
    kept = F.filter(pieces, lambda w: (w != "") & ~w.isin(stops)) if stops else F.array_remove(pieces, "")
    return lines.select(F.explode(kept).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def char_ngram_counts(lines: DataFrame, n: int = 10, value: str = "value") -> DataFrame:
    """Occurrences of each n-gram after lower-casing and keeping only a-z; windows never span lines."""
    grams = lines.select(F.explode(char_ngrams(letters_only(F.col(value)), n)).alias("ngram"))
    return grams.groupBy("ngram").agg(F.count(F.lit(1)).alias("n"))


def char_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """Frequency of each code point of the lower-cased lines, everything kept."""
    chars = lines.select(F.explode(code_points(F.lower(F.col(value)))).alias("ch"))
    return chars.groupBy("ch").agg(F.count(F.lit(1)).alias("n"))


def top_k(counts: DataFrame, k: int, key: str, n: str = "n") -> DataFrame:
    """The ``k`` rows with the largest ``n``, ties by ``key`` ascending, with a 1-based ``rank``.

    ``orderBy(...).limit(k)`` plans as a top-k (each task keeps k rows), never a full sort.
    """
    top = counts.orderBy(F.desc(n), F.asc(key)).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(n), F.asc(key)))).orderBy("rank")


def ngram_counts_by_length(lines: DataFrame, lengths: Iterable[int], value: str = "value") -> DataFrame:
    """(n_len, ngram, n) for a contiguous range of gram lengths from a single scan.

    At each position the longest window (up to the largest length) is taken once, and every
    shorter gram starting there is a prefix of it.  Windows are counted first, so the prefixes of
    one that occurs often are cut and added up once.  A large table's windows are dealt to
    more tasks than the session's shuffles have, so that a task's share does not grow with it.
    """
    ns = sorted(set(lengths))
    if not ns or ns != list(range(ns[0], ns[-1] + 1)) or ns[0] < 1:
        raise ValueError("lengths must be a contiguous range of positive integers")
    lo, hi = ns[0], ns[-1]
    windows = lines.select(
        F.explode(F.regexp_extract_all(letters_only(F.col(value)), F.lit(f"(?=(.{{{lo},{hi}}}))"), 1)).alias("w")
    )
    counted = windows.groupBy("w").agg(F.count(F.lit(1)).alias("n"))
    parts = int(-(-lines.count() // LINES_PER_TASK))
    if parts > int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        counted = counted.repartition(parts, "w")
    grams = counted.select(F.explode(F.sequence(F.lit(lo), F.length("w"))).alias("n_len"), "w", "n").select(
        F.col("n_len").cast("int").alias("n_len"), F.expr("substring(w, 1, n_len)").alias("ngram"), "n"
    )
    return grams.groupBy("n_len", "ngram").agg(F.sum("n").alias("n"))


def top_k_per_group(counts: DataFrame, k: int, group: str, key: str, n: str = "n") -> DataFrame:
    """Top ``k`` per group by ``n`` descending, ties by ``key``, with a 1-based ``rank``.

    A row-number filter over a window plans as a window group limit, which trims
    each task's rows to k per group before the shuffle.
    """
    w = Window.partitionBy(group).orderBy(F.desc(n), F.asc(key))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def approx_top_ngrams(lines: DataFrame, n: int = 10, k: int = 50, value: str = "value",
                      tracked: int = 100_000) -> DataFrame:
    """Approximate top-k n-grams by a frequent-items sketch of bounded size.

    One pass over the lines; each task keeps at most ``tracked`` grams and the sketches
    merge.  A count is off by a small multiple of all occurrences over ``tracked``
    at most, at any size of the corpus.
    """
    grams = lines.select(F.explode(char_ngrams(letters_only(F.col(value)), n)).alias("ngram"))
    # More than k are taken, so that equal counts at the end are settled by the gram.
    top = grams.agg(F.expr(f"approx_top_k(ngram, {20 * k}, {tracked})").alias("top")).select(F.inline("top"))
    found = top.select(F.col("item").alias("ngram"), F.col("count").alias("est_n"))
    return top_k(found, k, "ngram", "est_n").select("rank", "ngram", "est_n")


__all__ = [
    "approx_top_ngrams",
    "char_counts",
    "char_ngram_counts",
    "most_frequent_first",
    "ngram_counts_by_length",
    "separator_class",
    "tokenize_lines",
    "top_k",
    "top_k_per_group",
    "word_counts",
    "word_counts_filtered",
]

