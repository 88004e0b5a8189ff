"""How postings and languages change: version history, monthly ranks and the spread of best scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import posts
from quarry.operators.vocabulary import distinct_vocabulary
from quarry.plans.postings import POSTINGS_CTE
from quarry.sources.postings import (
    POSTING_COLUMNS,
    QUESTION,
    bad_posting_lines,
    current_postings,
    good_postings,
)
from quarry.sources.storage import run_folder, write_table
from quarry.sources.tables import table


def posting_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every posting with the time span in which it was valid.

    A line that repeats the fields of the line before it begins no version.  Bad lines go
    to a quarantine table beside the history.
    """
    lines = table(spark, folder, "posting_lines")
    out = run_folder(spark, "posting_history")
    write_table(bad_posting_lines(lines), f"{out}/quarantine")
    in_order = Window.partitionBy("id").orderBy("landed_at", "line_id")
    fields = F.struct(*[c for c in POSTING_COLUMNS if c != "id"])
    begun = good_postings(lines, type_as="bigint").withColumn("_before", F.lag(fields).over(in_order)).where(
        F.col("_before").isNull() | ~F.col("_before").eqNullSafe(fields))
    return write_table(begun.select(
        "id",
        F.row_number().over(in_order).alias("version"),
        "line_id",
        "posting_type",
        "accepted_answer", "parent_id", "score", "tag",
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(in_order).alias("valid_to"),
    ), f"{out}/history")


def monthly_language_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and language: questions asked, their share, the language's rank and how it moved.

    A question belongs to the month (UTC) in which its id first landed.  Languages without a
    question in a month that has others get a row with 0.
    """
    vocab = distinct_vocabulary(table(spark, folder, "languages"))
    good = good_postings(table(spark, folder, "posting_lines"))
    by_id = Window.partitionBy("id")
    latest = good.select(
        "posting_type", "tag",
        F.min("landed_at").over(by_id).alias("asked_at"),
        F.row_number().over(by_id.orderBy(F.desc("landed_at"), F.desc("line_id"))).alias("_latest"),
    ).where((F.col("_latest") == 1) & (F.col("posting_type") == QUESTION))
    month = F.trunc(F.to_utc_timestamp("asked_at", F.current_timezone()), "month")
    out = run_folder(spark, "monthly_language_trends")
    counts = write_table(
        latest.join(vocab, latest["tag"] == vocab["name"]).groupBy(month.alias("month"), "name").agg(F.count("*").alias("n")),
        f"{out}/counts")
    # One value per calendar month of the feed.
    months = [r["month"] for r in counts.select("month").distinct().collect()]
    grid = vocab.select("name", "term_index", F.explode(F.lit(months).cast("array<date>")).alias("month"))
    in_month = Window.partitionBy("month")
    ranked = grid.join(counts, ["month", "name"], "left").select(
        "month", "name", F.coalesce("n", F.lit(0)).alias("n_questions"), "term_index",
    ).select(
        "month", "name", "n_questions",
        (F.col("n_questions") / F.sum("n_questions").over(in_month)).alias("share"),
        F.row_number().over(in_month.orderBy(F.desc("n_questions"), "term_index")).alias("rank"),
    )
    before = F.lag("rank").over(Window.partitionBy("name").orderBy("month"))
    return write_table(ranked.withColumn("rank_change", before - F.col("rank")), f"{out}/trends")


def tag_score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per language, the answered questions by best answer score, in buckets that double in width.

    Bucket b > 0 holds 2^(b-1) to 2^b - 1, bucket -b the same range negated, bucket 0 the score 0.
    """
    scored = posts.question_high_scores(current_postings(table(spark, folder, "posting_lines")))
    names = distinct_vocabulary(table(spark, folder, "languages")).select("name")
    # The lowest 64-bit score has no positive counterpart and a bucket of its own.
    bucket = F.expr("""CASE WHEN high_score = 0 THEN 0 WHEN high_score > 0 THEN length(bin(high_score))
        WHEN high_score = -9223372036854775807 - 1 THEN -64
        ELSE -length(bin(-greatest(high_score, -9223372036854775807))) END""")
    counts = scored.join(names, scored["tag"] == names["name"]).groupBy("name", bucket.alias("bucket")).agg(
        F.count("*").alias("n_questions"))
    return counts.selectExpr("name", "bucket", "shiftleft(1L, abs(bucket) - 1) AS least", "n_questions").selectExpr(
        "name", "bucket",
        "CASE bucket WHEN 0 THEN 0L WHEN -64 THEN least ELSE if(bucket > 0, least, -(least - 1 + least)) END AS low",
        "CASE bucket WHEN 0 THEN 0L WHEN -64 THEN least ELSE if(bucket > 0, least - 1 + least, -least) END AS high",
        "n_questions")


# Check SQL (DuckDB, over views named after the tables): the same results, stated in SQL, for the tests.
POSTING_HISTORY_SQL = f"""
    WITH {POSTINGS_CTE},
    changes AS (
        SELECT *, row(posting_type, accepted_answer, parent_id, score, tag) AS now,
               lag(row(posting_type, accepted_answer, parent_id, score, tag)) OVER w AS before,
               row_number() OVER w AS nth
        FROM parsed WHERE ok WINDOW w AS (PARTITION BY id ORDER BY landed_at, line_id)
    )
    SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, line_id, CAST(posting_type AS BIGINT) AS posting_type,
           accepted_answer, parent_id, score, tag, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to
    FROM changes WHERE nth = 1 OR now IS DISTINCT FROM before
    WINDOW w AS (PARTITION BY id ORDER BY landed_at, line_id)
"""

MONTHLY_LANGUAGE_TRENDS_SQL = f"""
    WITH {POSTINGS_CTE},
    asked AS (SELECT id, CAST(date_trunc('month', min(landed_at) AT TIME ZONE 'UTC') AS DATE) AS month
              FROM parsed WHERE ok GROUP BY id),
    counts AS (SELECT month, name, count(*) AS n FROM q JOIN asked USING (id) JOIN vocab v ON v.name = q.tag GROUP BY ALL),
    grid AS (SELECT m.month, v.name, v.idx, coalesce(c.n, 0) AS n
             FROM (SELECT DISTINCT month FROM counts) m CROSS JOIN vocab v LEFT JOIN counts c ON c.month = m.month AND c.name = v.name),
    ranked AS (SELECT month, name, n AS n_questions, n / sum(n) OVER (PARTITION BY month) AS share,
                      CAST(row_number() OVER (PARTITION BY month ORDER BY n DESC, idx) AS INTEGER) AS rank FROM grid)
    SELECT *, CAST(lag(rank) OVER (PARTITION BY name ORDER BY month) - rank AS INTEGER) AS rank_change FROM ranked
"""

TAG_SCORE_HISTOGRAM_SQL = f"""
    WITH {POSTINGS_CTE},
    sized AS (SELECT v.name, sign(high_score) AS s, CASE WHEN high_score = 0 THEN 0
                     ELSE len(ltrim(bin(abs(CAST(high_score AS HUGEINT))), '0')) END AS b
              FROM high JOIN vocab v ON v.name = high.tag),
    counts AS (SELECT name, s, b, count(*) AS n FROM sized GROUP BY ALL),
    edges AS (SELECT *, CAST(pow(2, greatest(b - 1, 0)) AS HUGEINT) AS e FROM counts)
    SELECT name, CAST(s * b AS INTEGER) AS bucket,
           CAST(CASE WHEN s = 0 THEN 0 WHEN s > 0 THEN e ELSE greatest(1 - 2 * e, -9223372036854775808) END AS BIGINT) AS low,
           CAST(CASE WHEN s = 0 THEN 0 WHEN s > 0 THEN 2 * e - 1 ELSE -e END AS BIGINT) AS high, n AS n_questions
    FROM edges
"""
