"""Comparing interest in each language across the article dump and the Q&A feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import posts, terms
from quarry.operators.vocabulary import distinct_vocabulary
from quarry.sources.articles import good_articles
from quarry.sources.postings import current_postings
from quarry.sources.tables import table


def language_interest_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per language: articles mentioning it and tagged questions (answered too), each with its rank."""
    vocab = table(spark, folder, "languages")
    mentions = terms.term_mentions(good_articles(table(spark, folder, "article_lines")), vocab)
    n_articles = mentions.groupBy("name").agg(F.count(F.lit(1)).alias("n_articles"))
    questions = posts.tag_answer_stats(current_postings(table(spark, folder, "posting_lines")), vocab).select(
        "name", "n_questions", "n_answered"
    )
    joined = (
        distinct_vocabulary(vocab)
        .join(n_articles, "name", "left")
        .join(questions, "name", "left")
        .select(
            "name",
            "term_index",
            F.coalesce("n_articles", F.lit(0)).alias("n_articles"),
            F.coalesce("n_questions", F.lit(0)).alias("n_questions"),
            F.coalesce("n_answered", F.lit(0)).alias("n_answered"),
        )
    )
    # Both ranks run over one row per language.
    by_articles = Window.orderBy(F.desc("n_articles"), F.asc("term_index"))
    by_questions = Window.orderBy(F.desc("n_questions"), F.asc("term_index"))
    return joined.select(
        "name",
        "n_articles",
        F.row_number().over(by_articles).cast("int").alias("article_rank"),
        "n_questions",
        "n_answered",
        F.row_number().over(by_questions).cast("int").alias("question_rank"),
    )


# Check SQL (DuckDB, over views named after the tables): the same results, stated in SQL, for the tests.
def _comparison_sql() -> str:
    from quarry.plans.articles import ARTICLES_CTE
    from quarry.plans.postings import POSTINGS_CTE

    postings_cte = (
        POSTINGS_CTE.replace("parsed AS (", "pparsed AS (").replace("FROM parsed", "FROM pparsed")
        .replace("vocab AS", "pvocab AS")
    )
    return f"""
        WITH {ARTICLES_CTE}, {postings_cte},
        mentions AS (SELECT name, count(*) AS n FROM pairs GROUP BY name),
        tagged AS (SELECT q.tag, s.question_id IS NOT NULL AS answered FROM q LEFT JOIN stats s ON s.question_id = q.id),
        per_tag AS (SELECT tag, count(*) AS n_questions, count(*) FILTER (WHERE answered) AS n_answered
                    FROM tagged GROUP BY tag),
        joined AS (
            SELECT v.name, v.idx, coalesce(m.n, 0) AS n_articles, coalesce(t.n_questions, 0) AS n_questions,
                   coalesce(t.n_answered, 0) AS n_answered
            FROM vocab v LEFT JOIN mentions m USING (name) LEFT JOIN per_tag t ON t.tag = v.name
        )
        SELECT name, n_articles, CAST(row_number() OVER (ORDER BY n_articles DESC, idx) AS INTEGER) AS article_rank,
               n_questions, n_answered,
               CAST(row_number() OVER (ORDER BY n_questions DESC, idx) AS INTEGER) AS question_rank
        FROM joined
    """


LANGUAGE_INTEREST_COMPARISON_SQL = _comparison_sql()
