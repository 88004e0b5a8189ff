"""Jobs over the Q&A posting feed: parsing, current postings and question-answer aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import posts
from quarry.operators.vocabulary import distinct_vocabulary
from quarry.sources.postings import (
    POSTING_SCHEMA,
    bad_posting_lines,
    current_postings,
    parse_postings,
    rows_from_fields,
)
from quarry.sources.storage import reliable_checkpoint, run_folder, write_table
from quarry.sources.tables import table, table_path

# One percent of 2^32: the hash threshold of the reproducible question sample.
ONE_PERCENT_OF_2_32 = 42949673


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "posting_lines")


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return current_postings(_lines(spark, folder))


def _languages(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "languages")


def parse_posting_lines(spark: SparkSession, folder: str) -> DataFrame:
    return parse_postings(_lines(spark, folder))


def typed_rows_from_fields(spark: SparkSession, folder: str) -> DataFrame:
    lines = _lines(spark, folder)
    return lines.select("line_id", *rows_from_fields(F.split(F.col("value"), ","), POSTING_SCHEMA))


def ingest_posting_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Current postings, upserted file by file into a postings table (see ``quarry.streaming``).

    Bad lines go to a quarantine table with their line_id; a rerun against the same
    table folder resumes after the last landed file it committed.
    """
    from quarry.streaming.common import POSTING_LINE_SCHEMA
    from quarry.streaming.postings import upsert_landed_files

    lines = spark.read.schema(POSTING_LINE_SCHEMA).parquet(table_path(folder, "posting_lines"))
    table_dir = run_folder(spark, "ingest_posting_lines")
    return upsert_landed_files(spark, lines, table_dir)


def split_postings(spark: SparkSession, folder: str) -> DataFrame:
    return posts.split_postings(_current(spark, folder))


def question_answer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return posts.question_answer_pairs(reliable_checkpoint(_current(spark, folder)))


def question_answer_groups(spark: SparkSession, folder: str) -> DataFrame:
    return posts.question_answer_groups(_current(spark, folder))


def question_high_scores(spark: SparkSession, folder: str) -> DataFrame:
    return posts.question_high_scores(_current(spark, folder))


def question_vectors(spark: SparkSession, folder: str, spread: int = 50000) -> DataFrame:
    return posts.encode_vectors(posts.question_high_scores(_current(spark, folder)), _languages(spark, folder), spread)


def distinct_question_vectors(spark: SparkSession, folder: str, spread: int = 50000) -> DataFrame:
    return posts.distinct_points(question_vectors(spark, folder, spread))


def post_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of each stage of the clustering job, from three passes over the feed.

    One pass counts lines and bad lines, one counts current postings, and one
    aggregation by question key counts grouped, scored and vector rows together.
    """
    lines = _lines(spark, folder)
    parse = parse_postings(lines).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("ok")).alias("bad_lines")
    )
    current = current_postings(lines)
    n_current = current.agg(F.count(F.lit(1)).alias("current_postings"))
    names = distinct_vocabulary(_languages(spark, folder)).select(F.col("name").alias("tag"), F.lit(True).alias("known"))
    keyed = posts.by_question(current).where((F.col("n_questions") > 0) & (F.col("n_answers") > 0)).join(names, "tag", "left")
    answered = keyed.agg(
        F.count(F.lit(1)).alias("grouped"),
        F.count(F.lit(1)).alias("scored"),
        F.count_if("known").alias("vectors"),
    )
    def rows(df: DataFrame, stages: list[str]) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("n")) for s in stages
        ])).alias("r")).select("r.*")

    return (
        rows(parse, ["lines", "bad_lines"])
        .unionByName(rows(n_current, ["current_postings"]))
        .unionByName(rows(answered, ["grouped", "scored", "vectors"]))
    )


def unanswered_questions(spark: SparkSession, folder: str) -> DataFrame:
    return posts.unanswered_by_tag(_current(spark, folder))


def orphan_answers(spark: SparkSession, folder: str) -> DataFrame:
    return posts.orphan_links(reliable_checkpoint(_current(spark, folder)))


def tag_answer_stats(spark: SparkSession, folder: str) -> DataFrame:
    return posts.tag_answer_stats(_current(spark, folder), _languages(spark, folder))


def reproducible_question_sample(spark: SparkSession, folder: str) -> DataFrame:
    q = posts.questions(_current(spark, folder)).select("id", "score", "tag")
    return posts.hash_sample(q, "id", ONE_PERCENT_OF_2_32, seed=42)


def approx_tag_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of the best answer score per known tag (rank error 1/10000)."""
    scored = posts.question_high_scores(_current(spark, folder))
    names = _languages(spark, folder).select("name").distinct()
    tagged = scored.join(names, scored["tag"] == names["name"]).select("name", "high_score")
    q = F.percentile_approx("high_score", [0.25, 0.5, 0.75], 10000)
    agg = tagged.groupBy("name").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("name", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


# Check SQL (DuckDB, over views named after the tables): the same results, stated in SQL, for the tests.
_INT = "(regexp_full_match({f}, '-?[0-9]+') AND try_cast({f} AS BIGINT) IS NOT NULL)"
POSTINGS_CTE = f"""
    split AS (
        SELECT line_id, landed_at, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM posting_lines
    ),
    checked AS (
        SELECT line_id, landed_at, f,
               coalesce(len(f) >= 5 AND {_INT.format(f='f[1]')} AND {_INT.format(f='f[2]')}
                        AND {_INT.format(f='f[5]')}
                        AND (f[3] = '' OR {_INT.format(f='f[3]')}) AND (f[4] = '' OR {_INT.format(f='f[4]')}),
                        false) AS ok
        FROM split
    ),
    parsed AS (
        SELECT line_id, landed_at, ok,
               CASE WHEN ok THEN try_cast(f[1] AS INTEGER) END AS posting_type,
               CASE WHEN ok THEN CAST(f[2] AS BIGINT) END AS id,
               CASE WHEN ok AND f[3] <> '' THEN CAST(f[3] AS BIGINT) END AS accepted_answer,
               CASE WHEN ok AND f[4] <> '' THEN CAST(f[4] AS BIGINT) END AS parent_id,
               CASE WHEN ok THEN CAST(f[5] AS BIGINT) END AS score,
               CASE WHEN ok AND len(f) >= 6 AND f[6] <> '' THEN f[6] END AS tag
        FROM checked
    ),
    cur AS (
        SELECT posting_type, id, accepted_answer, parent_id, score, tag, line_id AS last_line_id
        FROM parsed WHERE ok
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, line_id DESC) = 1
    ),
    q AS (SELECT * FROM cur WHERE posting_type = 1),
    a AS (SELECT * FROM cur WHERE posting_type = 2),
    stats AS (SELECT parent_id AS question_id, count(*) AS n_answers, max(score) AS high_score
              FROM a WHERE parent_id IS NOT NULL GROUP BY parent_id),
    high AS (SELECT q.id AS question_id, q.tag, q.score AS question_score, s.high_score
             FROM q JOIN stats s ON s.question_id = q.id),
    vocab AS (SELECT name, min(lang_index) AS idx FROM languages WHERE name IS NOT NULL GROUP BY name)
"""

PARSE_POSTING_LINES_SQL = f"""
    WITH {POSTINGS_CTE}
    SELECT line_id, ok, posting_type, id, accepted_answer, parent_id, score, tag FROM parsed
"""

INGEST_POSTING_LINES_SQL = f"WITH {POSTINGS_CTE} SELECT * FROM cur"

QUESTION_ANSWER_PAIRS_SQL = f"""
    WITH {POSTINGS_CTE}
    SELECT q.id AS question_id, q.score AS question_score, q.tag, a.id AS answer_id, a.score AS answer_score
    FROM q JOIN a ON a.parent_id = q.id
"""

QUESTION_HIGH_SCORES_SQL = f"WITH {POSTINGS_CTE} SELECT question_id, tag, question_score, high_score FROM high"

QUESTION_VECTORS_SQL = f"""
    WITH {POSTINGS_CTE}
    SELECT question_id, CAST(v.idx AS BIGINT) * 50000 AS x, high_score AS y FROM high JOIN vocab v ON v.name = high.tag
"""

DISTINCT_QUESTION_VECTORS_SQL = f"""
    WITH {POSTINGS_CTE}
    SELECT CAST(v.idx AS BIGINT) * 50000 AS x, high_score AS y, count(*) AS w
    FROM high JOIN vocab v ON v.name = high.tag GROUP BY ALL
"""

UNANSWERED_QUESTIONS_SQL = f"""
    WITH {POSTINGS_CTE}
    SELECT q.tag, count(*) FILTER (WHERE s.question_id IS NULL) AS n_questions, count(*) AS n_total
    FROM q LEFT JOIN stats s ON s.question_id = q.id
    GROUP BY q.tag HAVING count(*) FILTER (WHERE s.question_id IS NULL) > 0
"""

ORPHAN_ANSWERS_SQL = f"""
    WITH {POSTINGS_CTE}
    SELECT 'no_parent' AS problem, id, CAST(NULL AS BIGINT) AS ref FROM a WHERE parent_id IS NULL
    UNION ALL
    SELECT 'missing_parent', id, parent_id FROM a
    WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM q)
    UNION ALL
    SELECT 'bad_accepted', q.id, q.accepted_answer FROM q
    WHERE q.accepted_answer IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM a WHERE a.id = q.accepted_answer AND a.parent_id = q.id)
"""

TAG_ANSWER_STATS_SQL = f"""
    WITH {POSTINGS_CTE},
    tagged AS (SELECT q.tag, s.n_answers, s.high_score FROM q LEFT JOIN stats s ON s.question_id = q.id)
    SELECT v.name, count(t.tag) AS n_questions, count(t.n_answers) AS n_answered,
           CAST(coalesce(sum(t.n_answers), 0) AS BIGINT) AS n_answers,
           avg(t.high_score) AS mean_high, max(t.high_score) AS best_high
    FROM vocab v LEFT JOIN tagged t ON t.tag = v.name GROUP BY v.name
"""

REPRODUCIBLE_QUESTION_SAMPLE_SQL = f"""
    WITH {POSTINGS_CTE}
    SELECT id, score, tag FROM q WHERE substring(md5('42:' || CAST(id AS VARCHAR)), 1, 8) < '028f5c29'
"""

SEED_CENTRES_STRATIFIED_SQL = f"""
    WITH {POSTINGS_CTE},
    pts AS (SELECT DISTINCT CAST(v.idx AS BIGINT) * 50000 AS x, high_score AS y FROM high JOIN vocab v ON v.name = high.tag),
    chosen AS (SELECT x, y FROM pts
               QUALIFY row_number() OVER (PARTITION BY x ORDER BY md5('42:' || x || ':' || y), y) <= 3)
    SELECT CAST(row_number() OVER (ORDER BY x, y) - 1 AS INTEGER) AS cluster_id, x, y FROM chosen
"""

SPLIT_POSTINGS_SQL = f"""
    WITH {POSTINGS_CTE}
    SELECT 'question' AS role, id AS join_key, id, score, tag FROM q
    UNION ALL
    SELECT 'answer', parent_id, id, score, tag FROM a
"""

QUESTION_ANSWER_GROUPS_SQL = f"""
    WITH {POSTINGS_CTE}
    SELECT q.id AS question_id, q.tag, count(*) AS n_answers,
           list(a.id ORDER BY a.id, a.score) AS answer_ids, list(a.score ORDER BY a.id, a.score) AS answer_scores
    FROM q JOIN a ON a.parent_id = q.id GROUP BY q.id, q.tag
"""

_FIELD_INT = "CASE WHEN regexp_full_match(f[{i}], '-?[0-9]+') THEN try_cast(f[{i}] AS {t}) END"
TYPED_ROWS_FROM_FIELDS_SQL = f"""
    WITH s AS (SELECT line_id, string_split(value, ',') AS f FROM posting_lines)
    SELECT line_id, {_FIELD_INT.format(i=1, t='INTEGER')} AS posting_type, {_FIELD_INT.format(i=2, t='BIGINT')} AS id,
           {_FIELD_INT.format(i=3, t='BIGINT')} AS accepted_answer, {_FIELD_INT.format(i=4, t='BIGINT')} AS parent_id,
           {_FIELD_INT.format(i=5, t='BIGINT')} AS score, nullif(f[6], '') AS tag
    FROM s
"""

POST_STAGE_COUNTS_SQL = f"""
    WITH {POSTINGS_CTE}
    SELECT 'lines' AS stage, count(*) AS n FROM parsed
    UNION ALL SELECT 'bad_lines', count(*) FILTER (WHERE NOT ok) FROM parsed
    UNION ALL SELECT 'current_postings', count(*) FROM cur
    UNION ALL SELECT 'grouped', count(*) FROM high
    UNION ALL SELECT 'scored', count(*) FROM high
    UNION ALL SELECT 'vectors', count(*) FROM high JOIN vocab v ON v.name = high.tag
"""
