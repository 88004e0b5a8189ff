"""Jobs over the leaked word list: character n-grams, characters and distinct values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import text
from quarry.sources.tables import table

NGRAM = 10
TOP = 50


def _words(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "password_lines")


def is_blank(value: Column) -> Column:
    """Empty or only white space."""
    return value.rlike(r"\A\s*\z")


def password_ngram_counts(spark: SparkSession, folder: str, n: int = NGRAM) -> DataFrame:
    return text.char_ngram_counts(_words(spark, folder), n)


def password_top_ngrams(spark: SparkSession, folder: str, n: int = NGRAM, k: int = TOP) -> DataFrame:
    return text.top_k(text.char_ngram_counts(_words(spark, folder), n), k, "ngram").select("rank", "ngram", "n")


def password_char_counts(spark: SparkSession, folder: str) -> DataFrame:
    return text.char_counts(_words(spark, folder))


def top_ngrams_by_length(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    counts = text.ngram_counts_by_length(_words(spark, folder), range(3, 11))
    top = text.top_k_per_group(counts, k, "n_len", "ngram")
    return top.select(F.col("n_len").cast("int").alias("n_len"), F.col("rank").cast("int").alias("rank"), "ngram", "n")


def approx_top_ngrams(spark: SparkSession, folder: str, n: int = NGRAM, k: int = TOP) -> DataFrame:
    return text.approx_top_ngrams(_words(spark, folder), n, k)


def distinct_password_values(spark: SparkSession, folder: str) -> DataFrame:
    words = _words(spark, folder)
    return words.where(~is_blank(F.col("value"))).groupBy("value").agg(F.count(F.lit(1)).alias("n_lines"))


def approx_distinct_passwords(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimates (1% relative standard error) of distinct values per source."""
    words = _words(spark, folder).select(F.col("value").alias("v"))
    stored = table(spark, folder, "user_passwords").select(F.col("pw").alias("v")).where(F.col("v").isNotNull())

    def estimate(df: DataFrame, source: str) -> DataFrame:
        kept = df.where(~is_blank(F.col("v")))
        return kept.agg(F.approx_count_distinct("v", 0.01).cast("double").alias("n_distinct")).select(
            F.lit(source).alias("source"), "n_distinct"
        )

    return estimate(words, "word_list").unionByName(estimate(stored, "user_passwords"))


# Check SQL (DuckDB, over views named after the tables): the same results, stated in SQL, for the tests.
PASSWORD_NGRAM_COUNTS_SQL = """
    WITH letters AS (SELECT regexp_replace(lower(value), '[^a-z]', '', 'g') AS s FROM password_lines),
    grams AS (SELECT substring(s, i, 10) AS ngram FROM letters, range(1, length(s) - 8) t(i) WHERE length(s) >= 10)
    SELECT ngram, count(*) AS n FROM grams GROUP BY ngram
"""

PASSWORD_TOP_NGRAMS_SQL = f"""
    WITH counts AS ({PASSWORD_NGRAM_COUNTS_SQL})
    SELECT CAST(row_number() OVER (ORDER BY n DESC, ngram) AS INTEGER) AS rank, ngram, n
    FROM counts ORDER BY n DESC, ngram LIMIT 50
"""

DISTINCT_PASSWORD_VALUES_SQL = """
    SELECT value, count(*) AS n_lines FROM password_lines
    WHERE NOT regexp_full_match(value, '\\s*') GROUP BY value
"""

TOP_NGRAMS_BY_LENGTH_SQL = """
    WITH letters AS (SELECT regexp_replace(lower(value), '[^a-z]', '', 'g') AS s FROM password_lines),
    grams AS (SELECT CAST(n AS INTEGER) AS n_len, substring(s, i, n) AS ngram
              FROM letters, range(3, 11) r(n), range(1, length(s) - n + 2) t(i) WHERE length(s) >= n),
    counts AS (SELECT n_len, ngram, count(*) AS n FROM grams GROUP BY n_len, ngram),
    ranked AS (SELECT n_len, CAST(row_number() OVER (PARTITION BY n_len ORDER BY n DESC, ngram) AS INTEGER) AS rank,
                      ngram, n FROM counts)
    SELECT * FROM ranked WHERE rank <= 20
"""

PASSWORD_CHAR_COUNTS_SQL = """
    WITH chars AS (SELECT unnest(string_split(lower(value), '')) AS ch FROM password_lines WHERE value <> '')
    SELECT ch, count(*) AS n FROM chars GROUP BY ch
"""
