"""Jobs over the time-use survey: respondent summaries and cohort averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import survey as S
from quarry.sources.storage import run_folder, write_table
from quarry.sources.tables import table

SUMMARY_VIEW = "respondent summary"


def _survey(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "survey_responses")


def _summary(df: DataFrame, other: str = "documented", keep: tuple[str, ...] = ()) -> DataFrame:
    return S.summarize_respondents(df, S.classify_columns(df.columns, other), keep)


def time_use_by_life_period(spark: SparkSession, folder: str) -> DataFrame:
    return S.cohort_averages(_summary(_survey(spark, folder)))


def time_use_by_life_period_sql(spark: SparkSession, folder: str, view_name: str = SUMMARY_VIEW) -> DataFrame:
    return S.cohort_averages_sql(_summary(_survey(spark, folder)), view_name)


def time_use_typed(spark: SparkSession, folder: str) -> DataFrame:
    return S.cohort_averages_typed(_summary(_survey(spark, folder)))


def time_use_other_complement(spark: SparkSession, folder: str) -> DataFrame:
    return S.cohort_averages(_summary(_survey(spark, folder), other="complement"))


def activity_column_classes(spark: SparkSession, folder: str) -> DataFrame:
    return S.column_classes(spark, _survey(spark, folder).columns)


def respondent_activity_long(spark: SparkSession, folder: str) -> DataFrame:
    return S.activity_long(_survey(spark, folder))


def respondent_demographics(spark: SparkSession, folder: str) -> DataFrame:
    df = _survey(spark, folder).select("tucaseid", "telfs", "tesex", "teage")
    return S.one_per_respondent(df.selectExpr("tucaseid", *S.DEMOGRAPHICS_SQL))


def respondent_time_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _summary(_survey(spark, folder), keep=("tucaseid",))


def cohort_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    return S.cohort_activity_profile(_survey(spark, folder))


def weighted_cohort_averages(spark: SparkSession, folder: str) -> DataFrame:
    summary = _summary(_survey(spark, folder), keep=("tucaseid", "tufnwgtp"))
    return S.weighted_cohort_averages(S.one_per_respondent(summary))


def activity_participation(spark: SparkSession, folder: str) -> DataFrame:
    """For every activity and sex, the share of people who did it on the diary day and their hours, as a written table."""
    return write_table(S.activity_participation(_survey(spark, folder)), run_folder(spark, "activity_participation"))


def survey_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return S.quality_report(_survey(spark, folder))


def approx_cohort_hour_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and 90th percentile per cohort and hour measure (rank error 1/10000)."""
    summary = _summary(_survey(spark, folder))
    long = summary.unpivot(list(S.COHORT), list(S.HOUR_COLUMNS), "measure", "value").where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.25, 0.5, 0.75, 0.9], 10000)
    agg = long.groupBy(*S.COHORT, "measure").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(*S.COHORT, "measure", "n", *[F.col("q")[i].alias(c) for i, c in enumerate(["q25", "q50", "q75", "q90"])])


def survey_csv_inferred_types(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Column types inferred from a header CSV copy of the survey stored in ``csv_folder``."""
    df = spark.read.csv(csv_folder, header=True, inferSchema=True)
    return S.inferred_type_names(df)


# Check SQL (DuckDB, over views named after the tables): the same results, stated in SQL, for the tests.  Column
# classes are chosen by name pattern: primary needs, work, and the documented other
# activities (t18 without its primary and work codes).
SUMMARY_CTE = """
    r AS (
        SELECT tucaseid, tufnwgtp, telfs, tesex, teage,
               list_value(*COLUMNS('^t(01|03|11|1801|1803)')) AS p,
               list_value(*COLUMNS('^t(05|1805)')) AS w,
               list_value(*COLUMNS('^t(02|04|0[6-9]|10|1[2-6])|^t18(0[0246-9]|[1-9][0-9])')) AS o
        FROM survey_responses WHERE telfs <= 4
    ),
    summary AS (
        SELECT tucaseid, tufnwgtp,
               CASE WHEN telfs >= 1 AND telfs < 3 THEN 'working' ELSE 'not working' END AS working,
               CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex,
               CASE WHEN teage BETWEEN 15 AND 22 THEN 'young' WHEN teage BETWEEN 23 AND 55 THEN 'active'
                    ELSE 'elder' END AS age,
               CASE WHEN list_count(p) = len(p) THEN list_sum(p) / 60.0 END AS primary_needs,
               CASE WHEN list_count(w) = len(w) THEN list_sum(w) / 60.0 END AS work,
               CASE WHEN list_count(o) = len(o) THEN list_sum(o) / 60.0 END AS other
        FROM r
    )
"""

TIME_USE_BY_LIFE_PERIOD_SQL = f"""
    WITH {SUMMARY_CTE}
    SELECT working, sex, age, round(avg(primary_needs), 1) AS primary_needs, round(avg(work), 1) AS work,
           round(avg(other), 1) AS other
    FROM summary GROUP BY working, sex, age ORDER BY working, sex, age
"""

RESPONDENT_TIME_SUMMARY_SQL = f"""
    WITH {SUMMARY_CTE}
    SELECT tucaseid, working, sex, age, primary_needs, work, other FROM summary
"""

WEIGHTED_COHORT_AVERAGES_SQL = f"""
    WITH {SUMMARY_CTE},
    once AS (SELECT * FROM summary QUALIFY row_number() OVER (PARTITION BY tucaseid) = 1)
    SELECT working, sex, age,
           sum(tufnwgtp * primary_needs) / sum(tufnwgtp) FILTER (WHERE primary_needs IS NOT NULL) AS primary_needs,
           sum(tufnwgtp * work) / sum(tufnwgtp) FILTER (WHERE work IS NOT NULL) AS work,
           sum(tufnwgtp * other) / sum(tufnwgtp) FILTER (WHERE other IS NOT NULL) AS other,
           sum(tufnwgtp) AS total_weight
    FROM once GROUP BY working, sex, age
"""

TIME_USE_OTHER_COMPLEMENT_SQL = """
    WITH r AS (
        SELECT telfs, tesex, teage,
               list_value(*COLUMNS('^t(01|03|11|1801|1803)')) AS p,
               list_value(*COLUMNS('^t(05|1805)')) AS w,
               list_value(*COLUMNS(lambda c: NOT regexp_matches(c, '^t(01|03|11|1801|1803|05|1805)'))) AS o
        FROM survey_responses WHERE telfs <= 4
    ),
    s AS (
        SELECT CASE WHEN telfs >= 1 AND telfs < 3 THEN 'working' ELSE 'not working' END AS working,
               CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex,
               CASE WHEN teage BETWEEN 15 AND 22 THEN 'young' WHEN teage BETWEEN 23 AND 55 THEN 'active'
                    ELSE 'elder' END AS age,
               CASE WHEN list_count(p) = len(p) THEN list_sum(p) / 60.0 END AS primary_needs,
               CASE WHEN list_count(w) = len(w) THEN list_sum(w) / 60.0 END AS work,
               CASE WHEN list_count(o) = len(o) THEN list_sum(o) / 60.0 END AS other
        FROM r
    )
    SELECT working, sex, age, round(avg(primary_needs), 1) AS primary_needs, round(avg(work), 1) AS work,
           round(avg(other), 1) AS other
    FROM s GROUP BY working, sex, age ORDER BY working, sex, age
"""

RESPONDENT_DEMOGRAPHICS_SQL = """
    SELECT DISTINCT tucaseid,
           CASE WHEN telfs IS NULL THEN NULL WHEN telfs >= 1 AND telfs < 3 THEN 'working' ELSE 'not working' END AS working,
           CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex,
           CASE WHEN teage BETWEEN 15 AND 22 THEN 'young' WHEN teage BETWEEN 23 AND 55 THEN 'active'
                ELSE 'elder' END AS age
    FROM survey_responses
"""

RESPONDENT_ACTIVITY_LONG_SQL = """
    WITH once AS (SELECT DISTINCT * FROM survey_responses),
    long AS (UNPIVOT (SELECT tucaseid, COLUMNS('^t[0-9]{6}$') FROM once)
             ON COLUMNS('^t[0-9]{6}$') INTO NAME activity VALUE minutes)
    SELECT tucaseid, activity,
           CASE WHEN regexp_matches(activity, '^t(01|03|11|1801|1803)') THEN 'primary'
                WHEN regexp_matches(activity, '^t(05|1805)') THEN 'work'
                WHEN regexp_matches(activity, '^t(02|04|0[6-9]|10|1[2-6]|18)') THEN 'other' END AS class,
           minutes
    FROM long WHERE minutes > 0
"""

ACTIVITY_PARTICIPATION_SQL = """
    WITH once AS (SELECT DISTINCT ON (tucaseid) * FROM survey_responses),
    long AS (UNPIVOT (SELECT tufnwgtp AS w, CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex, COLUMNS('^t[0-9]{6}$') FROM once)
             ON COLUMNS('^t[0-9]{6}$') INTO NAME activity VALUE minutes),
    grouped AS (SELECT activity, minutes, w, unnest([sex, 'all']) AS grp FROM long)
    SELECT activity, grp, count(*) AS n_respondents, count(*) FILTER (WHERE minutes > 0) AS n_engaged,
           100 * coalesce(sum(w) FILTER (WHERE minutes > 0), 0) / nullif(sum(w), 0) AS pct_engaged,
           sum(w * minutes / 60) / nullif(sum(w), 0) AS avg_hours,
           sum(w * minutes / 60) FILTER (WHERE minutes > 0) / nullif(sum(w) FILTER (WHERE minutes > 0), 0) AS avg_hours_engaged
    FROM grouped GROUP BY ALL
"""

COHORT_ACTIVITY_PROFILE_SQL = """
    WITH once AS (SELECT DISTINCT * FROM survey_responses WHERE telfs <= 4),
    long AS (SELECT * FROM (SELECT tucaseid, telfs, tesex, teage, COLUMNS('^t[0-9]{6}$') FROM once)
             UNPIVOT INCLUDE NULLS (minutes FOR activity IN (COLUMNS('^t[0-9]{6}$')))),
    per AS (
        SELECT tucaseid,
               CASE WHEN telfs >= 1 AND telfs < 3 THEN 'working' ELSE 'not working' END AS working,
               CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex,
               CASE WHEN teage BETWEEN 15 AND 22 THEN 'young' WHEN teage BETWEEN 23 AND 55 THEN 'active'
                    ELSE 'elder' END AS age,
               left(activity, 3) AS major, sum(coalesce(minutes, 0)) AS m
        FROM long GROUP BY ALL
    )
    SELECT working, sex, age, major, avg(m) AS avg_minutes, count(*) AS n_respondents FROM per GROUP BY ALL
"""

SURVEY_QUALITY_REPORT_SQL = """
    WITH long AS (SELECT * FROM (SELECT COLUMNS(*)::DOUBLE FROM survey_responses)
                  UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
    checked AS (
        SELECT column_name, v,
               CASE WHEN column_name = 'telfs' THEN NOT (v BETWEEN 1 AND 5)
                    WHEN column_name = 'tesex' THEN NOT (v BETWEEN 1 AND 2)
                    WHEN column_name = 'teage' THEN NOT (v BETWEEN 15 AND 85)
                    WHEN regexp_full_match(column_name, 't[0-9]{6}') THEN NOT (v BETWEEN 0 AND 1440)
                    ELSE false END AS bad
        FROM long
    )
    SELECT column_name, count(*) FILTER (WHERE v IS NULL) AS n_null, count(*) FILTER (WHERE bad) AS n_invalid
    FROM checked GROUP BY column_name
    UNION ALL
    SELECT '_repeated_tucaseid', 0, count(*) - count(DISTINCT tucaseid) FROM survey_responses
"""
