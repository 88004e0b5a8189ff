"""Jobs over lines of text files: tokens, per-file and global word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import text
from quarry.sources.files import matching_lines, scan_text_glob
from quarry.sources.storage import run_folder, write_table
from quarry.sources.tables import table

# Separators and stop words of the filtered word count.
SEPARATORS = ("#", "%", "?", "!", ".", " ")
STOP_WORDS = ("a", "the", "in", "was", "there", "she", "he")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "corpus_files")


def corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return text.tokenize_lines(_lines(spark, folder), keep=("path", "line_no")).select("path", "line_no", "pos", "token")


def glob_file_lines(spark: SparkSession, folder: str, glob: str = "*.txt") -> DataFrame:
    return matching_lines(_lines(spark, folder), glob).select("path", "line_no", "value")


def file_word_counts(spark: SparkSession, folder: str, glob: str = "*.txt") -> DataFrame:
    return text.word_counts(matching_lines(_lines(spark, folder), glob), by=("path",))


def word_counts_filtered(spark: SparkSession, folder: str) -> DataFrame:
    return text.word_counts_filtered(_lines(spark, folder), SEPARATORS, STOP_WORDS)


def glob_word_count(spark: SparkSession, root: str, glob: str = "*.txt") -> DataFrame:
    """Word frequencies over the files under ``root`` matching ``glob``; the table is written."""
    counts = text.word_counts(scan_text_glob(spark, root, glob))
    written = write_table(counts, f"{run_folder(spark, 'glob_word_count')}/counts")
    return text.most_frequent_first(written)


def glob_word_count_lines(lines: DataFrame, glob: str = "*.txt") -> DataFrame:
    """The same frequencies from a (path, line_no, value) table instead of files."""
    return text.most_frequent_first(text.word_counts(matching_lines(lines, glob)))


# Check SQL (DuckDB, over views named after the tables): the same results, stated in SQL, for the tests.
TXT_FILES_CTE = """
    named AS (SELECT *, regexp_extract(path, '[^/]*$') AS fname FROM corpus_files),
    txt AS (SELECT * FROM named
            WHERE fname LIKE '%.txt' AND NOT starts_with(fname, '_') AND NOT starts_with(fname, '.'))
"""

GLOB_FILE_LINES_SQL = f"WITH {TXT_FILES_CTE} SELECT path, line_no, value FROM txt"

GLOB_WORD_COUNT_SQL = f"""
    WITH {TXT_FILES_CTE},
    tokens AS (SELECT unnest(string_split(value, ' ')) AS token FROM txt)
    SELECT token, count(*) AS n FROM tokens WHERE token <> '' GROUP BY token ORDER BY n DESC, token
"""

FILE_WORD_COUNTS_SQL = f"""
    WITH {TXT_FILES_CTE},
    tokens AS (SELECT path, unnest(string_split(value, ' ')) AS token FROM txt)
    SELECT path, token, count(*) AS n FROM tokens WHERE token <> '' GROUP BY path, token
"""

CORPUS_TOKENS_SQL = """
    WITH pieces AS (SELECT path, line_no, string_split(value, ' ') AS p FROM corpus_files),
    numbered AS (SELECT path, line_no, CAST(i AS INTEGER) AS pos, p[i] AS token
                 FROM pieces, range(1, len(p) + 1) t(i))
    SELECT path, line_no, pos, token FROM numbered WHERE token <> ''
"""

WORD_COUNTS_FILTERED_SQL = """
    WITH words AS (SELECT unnest(regexp_split_to_array(lower(value), '[#%?!. ]')) AS word FROM corpus_files)
    SELECT word, count(*) AS n FROM words
    WHERE word <> '' AND word NOT IN ('a', 'the', 'in', 'was', 'there', 'she', 'he') GROUP BY word
"""
