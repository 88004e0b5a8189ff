"""How the word use of the sources of each language differs.

A group is one source within one language.  The share p of a term in a group is a whole
number of billionths, from its smoothed count, and two shares p and q differ by
``floor((p - q)^2 / (p + q))``.  The divergence of two groups is the sum over all kept terms.

Shares depend on counts only, so a group is stored as bitmaps: for each share, the
numbers of the terms that have it, in blocks of ``BLOCK_TERMS`` terms.  The AND of two
bitmaps tells how many terms have one share here and the other there, which weighs the
difference of the two; terms that a group lacks are those in none of its bitmaps.
The work per pair of groups depends on the number of terms, not on the size of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import stored
from quarry.llm.words import lower_runs, runs, text_buffer, text_slices
from quarry.sources.tables import table

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
BLOCK_TERMS = 1024
SIDE_SOURCES = 32
LEVELS_AT_ONCE = 64
SLICE_BYTES = 4 << 20
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SIZE_ROW = -1  # in place of a word of a bitmap: the row tells a group's share of absent terms and the size of the block


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per group, summed over each slice of texts."""
    for rows in (rows for batch in batches for rows in text_slices(batch, size=SLICE_BYTES)):
        data, ends = text_buffer(rows["text"])
        inside = _LETTERS[data]
        starts, stops, first = runs(inside, ends)
        if not len(starts):
            continue
        terms = lower_runs(data, inside, starts, stops).dictionary_encode()
        groups = rows["group"].dictionary_encode()
        group = groups.indices.to_numpy().astype(np.int64)
        n, text_of = len(terms.dictionary), np.repeat(np.arange(rows.num_rows), np.diff(first))
        in_texts, times = np.unique(text_of * n + terms.indices.to_numpy(), return_counts=True)
        found, at, docs = np.unique(group[in_texts // n] * n + in_texts % n, return_inverse=True, return_counts=True)
        group, term = np.divmod(found, n)
        yield pa.RecordBatch.from_arrays([groups.dictionary.take(pa.array(group)), terms.dictionary.take(pa.array(term)).cast(pa.string()),
                                          pa.array(np.bincount(at, times).astype(np.int64)), pa.array(docs)], ["group", "term", "n", "n_docs"])


def _share(n: str, total: str, terms: str) -> Column:
    """The smoothed share in billionths; counts that would overflow 64 bits go through decimals."""
    part = f"({n} + 2) div nullif({total} + 2 * {terms}, 0)"
    return F.expr(f"1 + if({n} < 9000000000, 1000000000L * {part}, 1000000000BD * {part})")


def _difference(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _joint_sums(rows: pa.Table) -> pa.Table:
    """The summed differences of all pairs of groups in one block of terms.

    Each pair starts with all terms absent on both sides, moves the terms of each bitmap
    to their shares, and corrects those that both groups have by the joint cells.
    """
    rows = rows.combine_chunks()
    lang, one, two = (rows[c][0].as_py() for c in ("lang", "one", "two"))
    rows = rows.sort_by([("side", "ascending"), ("source", "ascending")])  # numbers the sources of side one first
    names = rows["source"].combine_chunks().dictionary_encode()
    source, side, p, word, bits = names.indices.to_numpy().astype(np.int64), *(rows[c].to_numpy() for c in ("side", "p", "word", "bits"))
    size_row, groups = word == _SIZE_ROW, len(names.dictionary)
    absent = np.zeros(groups, np.int64)
    absent[source[size_row]] = p[size_row]
    size, ones = int(bits[size_row][0]), len(np.unique(source[side == one]))
    source, p, word, bits = (x[~size_row] for x in (source, p, word, bits))
    levels, level = np.unique(source << 32 | p, return_inverse=True)
    bitmaps = np.zeros((max(1, -(-size // 64)), len(levels)), np.uint64)
    bitmaps[word, level] = bits.view(np.uint64)
    owner, shares, held = levels >> 32, levels & 0xFFFFFFFF, np.bitwise_count(bitmaps).sum(0, dtype=np.int64)
    border = np.searchsorted(owner, np.arange(groups + 1))
    difference = lambda a, b: (a - b) ** 2 // (a + b)
    found = []
    for a in range(ones):
        others = np.arange(a + 1 if one == two else ones, groups)
        if not len(others):
            continue
        there = slice(border[others[0]], None)
        neither = difference(absent[a], absent)
        only_there = difference(absent[a], shares[there]) - neither[owner[there]]
        change = held[there] * only_there
        value = size * neither
        for begin in range(border[a], border[a + 1], LEVELS_AT_ONCE):
            here = slice(begin, min(begin + LEVELS_AT_ONCE, border[a + 1]))
            joint = sum(np.bitwise_count(w[here, None] & w[None, there]).astype(np.int64) for w in bitmaps)
            only_here = difference(shares[here, None], absent[None]) - neither
            value += held[here] @ only_here
            both = difference(shares[here, None], shares[None, there]) - neither[owner[there]]
            change += (joint * (both - only_here[:, owner[there]] - only_there)).sum(0)
        np.add.at(value, owner[there], change)
        found += [row for b in others.tolist() for row in ((a, b, int(value[b])), (b, a, int(value[b])))]
    a, b, value = (pa.array([row[i] for row in found], pa.int64()) for i in range(3))
    return pa.table({"lang": pa.array([lang] * len(found), pa.string()), "source": names.dictionary.take(a), "item": names.dictionary.take(b), "value": value})


def _kept_counts(docs: DataFrame, least_documents: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Kept terms of each language, their counts in each group, and all groups; every one with the totals its shares need."""
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    # A group travels as one number, which makes the sums much cheaper than two names would.
    texts = texts.withColumn("group", F.xxhash64("lang", "source"))
    names = stored(texts.select("group", "lang", "source").distinct(), "group-names")
    counts = texts.select("group", "text").mapInArrow(_term_counts, "group bigint, term string, n bigint, n_docs bigint")
    counts = stored(counts.groupBy("group", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")).join(names, "group").drop("group"), "term-counts")
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("n_docs")).where(F.col("n_docs") >= least_documents)
    terms = stored(terms.drop("n_docs"), "kept-terms")
    # Written, so that Spark sees how small it is and does not deal all terms out by language to join it.
    sizes = stored(terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total")), "lang-sizes")
    # Terms are dealt to blocks by hash and numbered within them, so no task sees all terms.
    blocked = terms.join(sizes, "lang").withColumn("block", F.expr(f"pmod(xxhash64(term), terms div {BLOCK_TERMS} + 1)"))
    inside = Window.partitionBy("lang", "block").orderBy("term")
    terms = stored(blocked.withColumn("place", F.row_number().over(inside) - 1), "kept-terms")
    here = counts.drop("n_docs").join(terms, ["lang", "term"])
    totals = here.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = names.drop("group").join(totals, ["lang", "source"], "left").join(sizes.drop("lang_total"), "lang", "left")
    groups = stored(groups.fillna(0, ["total", "terms"]), "groups")
    here = stored(here.join(groups.drop("terms"), ["lang", "source"]).withColumn("p", _share("n", "total", "terms")), "group-terms")
    return terms, here, groups


def _pair_sums(terms: DataFrame, here: DataFrame, groups: DataFrame) -> DataFrame:
    """The divergence of every two groups of a language, in both directions."""
    word, bit = F.expr("place div 64"), F.expr("shiftleft(1L, place % 64)")
    bitmaps = here.groupBy("lang", "source", "block", "p", word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    blocks = terms.groupBy("lang", "block").agg(F.count("*").alias("size"))
    absent = groups.join(blocks, "lang", "left").select(
        "lang", "source", F.coalesce("block", F.lit(0)).alias("block"), F.coalesce(_share("0", "total", "terms"), F.lit(1)).alias("p"),
        F.lit(_SIZE_ROW).cast("bigint").alias("word"), F.coalesce("size", F.lit(0)).alias("bits"))
    # A task takes two sides of about SIDE_SOURCES sources each, however many sources there are.
    sides = stored(groups.groupBy("lang").agg((F.expr(f"count(*) div {SIDE_SOURCES}") + 1).alias("sides")), "source-sides")
    dealt = bitmaps.unionByName(absent).join(sides, "lang").withColumn("side", F.expr("pmod(xxhash64(source), sides)"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("sides") - 1)))
    dealt = dealt.select("lang", "source", "block", "p", "word", "bits", "side", F.least("side", "_other").alias("one"), F.greatest("side", "_other").alias("two"))
    sums = dealt.groupBy("lang", "block", "one", "two").applyInArrow(_joint_sums, "lang string, source string, item string, value bigint")
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How each source of a language differs from the others, and by which terms from the whole language.

    Terms are runs of ASCII letters and characters beyond ASCII, with A-Z in small
    letters; a language keeps those in at least ``least_documents`` of its documents.
    Rows of part ``pair`` give the divergence from each other source, those of part
    ``term`` the ``top_terms`` terms that the source uses most beyond the language's
    share.  ``rank`` orders each part by value, equal values by item.  A null text, language or
    source counts as an empty one, and every row as a document.  A language without kept
    terms has pairs with value 0; a language with one source has no pairs.
    """
    terms, here, groups = _kept_counts(docs, least_documents)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _pair_sums(terms, here, groups).withColumn("rank", F.row_number().over(order))
    typical = here.withColumn("q", _share("lang_n", "lang_total", "terms")).where("p > q")
    top = typical.select("lang", "source", F.col("term").alias("item"), _difference("p", "q").alias("value"))
    top = top.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    parts = [df.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, df in (("pair", pairs), ("term", top))]
    return parts[0].union(parts[1])


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The divergence of all sources of the documents table."""
    return divergence(table(spark, folder, "documents"))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (SELECT doc_id, coalesce(text, '') AS text, coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents),
words AS (
    SELECT doc_id, lang, source, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc_id) >= 10),
sizes AS (SELECT lang, count(*) AS v, sum(n) AS n FROM kept GROUP BY lang),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL),
cells AS (
    SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n, k.n AS lang_n, s.v, s.n AS lang_total, sum(coalesce(c.n, 0)) OVER (PARTITION BY g.lang, g.source) AS total
    FROM groups g JOIN kept k USING (lang) JOIN sizes s USING (lang) LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term),
shares AS (
    SELECT *, (1 + (1000000000::HUGEINT * (n + 2)) // (total + 2 * v)) AS p, (1 + (1000000000::HUGEINT * (lang_n + 2)) // (lang_total + 2 * v)) AS q FROM cells),
pairs AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
every_pair AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(p.value, 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source),
every_term AS (SELECT lang, source, 'term' AS part, term AS item, (p - q) * (p - q) // (p + q) AS value FROM shares WHERE n > 0 AND p > q),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
    FROM (SELECT * FROM every_pair UNION ALL SELECT * FROM every_term))
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank FROM ranked WHERE part = 'pair' OR rank <= 10
"""
