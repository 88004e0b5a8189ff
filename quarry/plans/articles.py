"""Jobs over the article dump: term rankings, indexes, word and n-gram frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import nonempty_space_tokens
from quarry.operators import terms, text
from quarry.sources.articles import bad_article_lines, good_articles, parse_articles
from quarry.sources.storage import reliable_checkpoint, run_folder, write_table
from quarry.sources.tables import table


def _articles(spark: SparkSession, folder: str) -> DataFrame:
    return good_articles(table(spark, folder, "article_lines"))


def _languages(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "languages")


def _mentions(spark: SparkSession, folder: str) -> DataFrame:
    return terms.term_mentions(_articles(spark, folder), _languages(spark, folder))


def ingest_article_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the dump into an articles table; lines without the separator go to quarantine."""
    lines = table(spark, folder, "article_lines")
    out = run_folder(spark, "ingest_article_lines")
    write_table(bad_article_lines(lines).select("line_id", "file_name", "value", "reason"), f"{out}/quarantine")
    return write_table(good_articles(lines), f"{out}/articles")


def articles_mentioning_term(spark: SparkSession, folder: str, term: str = "Scala") -> DataFrame:
    return terms.filter_mentions(_articles(spark, folder), term).select("line_id", "title")


def term_article_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return _mentions(spark, folder).select("name", "line_id")


def term_doc_count(spark: SparkSession, folder: str, term: str = "Java") -> DataFrame:
    return terms.term_doc_count(_articles(spark, folder), term)


def _index(spark: SparkSession, folder: str) -> DataFrame:
    return write_table(terms.index_blocks(_mentions(spark, folder)), f"{run_folder(spark, 'term_inverted_index')}/index")


def term_inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every mentioned term with its articles; the index is written in blocks, which the result puts together."""
    return terms.inverted_index(_index(spark, folder)).select("name", "n_docs", "line_ids")


def rank_terms_all(spark: SparkSession, folder: str) -> DataFrame:
    return terms.rank_terms_all(_mentions(spark, folder), _languages(spark, folder))


def rank_terms_present(spark: SparkSession, folder: str) -> DataFrame:
    return terms.rank_terms_present(_mentions(spark, folder))


def rank_terms_from_index(spark: SparkSession, folder: str) -> DataFrame:
    return terms.rank_terms_from_index(_index(spark, folder))


def article_term_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Raw dump lines to the ranking of all 15 language names, zeros included.

    Bad lines are quarantined; the ranking is written as a table.
    """
    lines = table(spark, folder, "article_lines")
    out = run_folder(spark, "article_term_ranking")
    write_table(bad_article_lines(lines).select("line_id", "file_name", "value", "reason"), f"{out}/quarantine")
    mentions = terms.term_mentions(good_articles(lines), _languages(spark, folder))
    ranking = terms.rank_terms_all(mentions, _languages(spark, folder))
    return write_table(ranking.coalesce(1), f"{out}/ranking").orderBy("rank")


def term_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return terms.term_cooccurrence(_articles(spark, folder), _languages(spark, folder))


def repeated_article_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles on two or more article lines, with their line count, distinct texts and first line.

    Distinct texts are counted by a SHA-256 digest of the text, so the shuffle carries
    32 bytes per article instead of the whole text.
    """
    articles = _articles(spark, folder)
    return (
        articles.groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct(F.sha2(F.col("text"), 256)).alias("n_texts"),
            F.min("line_id").alias("first_line_id"),
        )
        .where(F.col("n_lines") >= 2)
    )


def article_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    counts = text.word_counts(_articles(spark, folder), value="text")
    return text.most_frequent_first(counts)


def article_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that set each article apart from the rest of the dump, also written as a table."""
    articles = _articles(spark, folder)
    counts = reliable_checkpoint(text.word_counts(articles, "text", by=("line_id",)))
    return write_table(text.keywords(counts, articles.count(), "line_id"), f"{run_folder(spark, 'article_keywords')}/keywords")


def approx_distinct_article_tokens(spark: SparkSession, folder: str) -> DataFrame:
    tokens = _articles(spark, folder).select(F.explode(nonempty_space_tokens(F.col("text"))).alias("token"))
    return tokens.agg(F.approx_count_distinct("token", 0.01).cast("double").alias("n_distinct"))


def article_top_ngrams(spark: SparkSession, folder: str, n: int = 10, k: int = 50) -> DataFrame:
    counts = text.char_ngram_counts(_articles(spark, folder), n, value="text")
    return text.top_k(counts, k, "ngram").select("rank", "ngram", "n")


# Check SQL (DuckDB, over views named after the tables): the same results, stated in SQL, for the tests.
ARTICLES_CTE = """
    parsed AS (SELECT line_id, value, instr(value, '</title><text>') AS p FROM article_lines),
    articles AS (
        SELECT line_id,
               substring(value, 15, greatest(p - 15, 0)) AS title,
               substring(value, p + 14, greatest(length(value) - (p + 14) + 1 - 16, 0)) AS text
        FROM parsed WHERE p > 0
    ),
    vocab AS (SELECT name, min(lang_index) AS idx FROM languages WHERE name IS NOT NULL GROUP BY name),
    pairs AS (
        SELECT v.name, a.line_id FROM articles a JOIN vocab v ON list_contains(string_split(a.text, ' '), v.name)
    )
"""

INGEST_ARTICLE_LINES_SQL = f"WITH {ARTICLES_CTE} SELECT line_id, title, text FROM articles"

TERM_ARTICLE_PAIRS_SQL = f"WITH {ARTICLES_CTE} SELECT name, line_id FROM pairs"

ARTICLES_MENTIONING_SCALA_SQL = f"""
    WITH {ARTICLES_CTE}
    SELECT line_id, title FROM articles WHERE list_contains(string_split(text, ' '), 'Scala')
"""

JAVA_DOC_COUNT_SQL = f"""
    WITH {ARTICLES_CTE}
    SELECT 'Java' AS term, count(*) FILTER (WHERE list_contains(string_split(text, ' '), 'Java')) AS n_docs
    FROM articles
"""

RANK_TERMS_ALL_SQL = f"""
    WITH {ARTICLES_CTE},
    counts AS (SELECT name, count(*) AS n FROM pairs GROUP BY name)
    SELECT CAST(row_number() OVER (ORDER BY coalesce(c.n, 0) DESC, v.idx) AS INTEGER) AS rank,
           v.name, coalesce(c.n, 0) AS n_docs
    FROM vocab v LEFT JOIN counts c USING (name)
    ORDER BY rank
"""

RANK_TERMS_PRESENT_SQL = f"""
    WITH {ARTICLES_CTE},
    counts AS (SELECT name, count(*) AS n_docs FROM pairs GROUP BY name)
    SELECT CAST(row_number() OVER (ORDER BY n_docs DESC, name) AS INTEGER) AS rank, name, n_docs
    FROM counts ORDER BY rank
"""

TERM_INVERTED_INDEX_SQL = f"""
    WITH {ARTICLES_CTE}
    SELECT name, count(*) AS n_docs, list_sort(list(line_id)) AS line_ids FROM pairs GROUP BY name
"""

TERM_COOCCURRENCE_SQL = f"""
    WITH {ARTICLES_CTE}
    SELECT a.name AS term_a, b.name AS term_b, count(*) AS n_docs
    FROM pairs a JOIN pairs b ON a.line_id = b.line_id AND a.name < b.name
    GROUP BY a.name, b.name
"""

REPEATED_ARTICLE_TITLES_SQL = f"""
    WITH {ARTICLES_CTE}
    SELECT title, count(*) AS n_lines, count(DISTINCT text) AS n_texts, min(line_id) AS first_line_id
    FROM articles GROUP BY title HAVING count(*) >= 2
"""

ARTICLE_WORD_COUNTS_SQL = f"""
    WITH {ARTICLES_CTE},
    tokens AS (SELECT unnest(string_split(text, ' ')) AS token FROM articles)
    SELECT token, count(*) AS n FROM tokens WHERE token <> '' GROUP BY token ORDER BY n DESC, token
"""

ARTICLE_TOP_NGRAMS_SQL = f"""
    WITH {ARTICLES_CTE},
    letters AS (SELECT regexp_replace(lower(text), '[^a-z]', '', 'g') AS s FROM articles),
    grams AS (SELECT substring(s, i, 10) AS ngram FROM letters, range(1, length(s) - 8) t(i) WHERE length(s) >= 10),
    counts AS (SELECT ngram, count(*) AS n FROM grams GROUP BY ngram)
    SELECT CAST(row_number() OVER (ORDER BY n DESC, ngram) AS INTEGER) AS rank, ngram, n
    FROM counts ORDER BY n DESC, ngram LIMIT 50
"""

TERM_DOC_COUNTS_SQL = f"WITH {ARTICLES_CTE} SELECT name, count(*) AS n_docs FROM pairs GROUP BY name"


def term_rank_by_shard(spark: SparkSession, folder: str) -> DataFrame:
    """The ranking of mentioned terms within each dump shard file, to see how stable it is.

    One row per (shard, term) with at least one mentioning article; rank is the
    1-based position within the shard by article count, ties by term.
    """
    arts = parse_articles(table(spark, folder, "article_lines"), keep=("line_id", "file_name")).where("ok")
    mentions = terms.term_mentions(arts, _languages(spark, folder), key="file_name")
    counts = mentions.groupBy("file_name", "name").agg(F.count(F.lit(1)).alias("n_docs"))
    w = Window.partitionBy("file_name").orderBy(F.desc("n_docs"), F.asc("name"))
    return counts.select("file_name", "name", "n_docs", F.row_number().over(w).cast("int").alias("rank"))

TERM_RANK_BY_SHARD_SQL = f"""
    WITH {ARTICLES_CTE},
    shards AS (SELECT p.name, l.file_name FROM pairs p JOIN article_lines l USING (line_id)),
    counts AS (SELECT file_name, name, count(*) AS n_docs FROM shards GROUP BY file_name, name)
    SELECT file_name, name, n_docs,
           CAST(row_number() OVER (PARTITION BY file_name ORDER BY n_docs DESC, name) AS INTEGER) AS rank
    FROM counts
"""
