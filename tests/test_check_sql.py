"""Each job against its check SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from quarry.plans import articles, clusters, files, interest, passwords, postings, survey, trends, users
from tests.conftest import assert_same, duck_views

CASES = [
    # (job, check SQL, result order matters)
    (articles.ingest_article_lines, articles.INGEST_ARTICLE_LINES_SQL, False),
    (articles.term_article_pairs, articles.TERM_ARTICLE_PAIRS_SQL, False),
    (articles.articles_mentioning_term, articles.ARTICLES_MENTIONING_SCALA_SQL, False),
    (articles.term_doc_count, articles.JAVA_DOC_COUNT_SQL, False),
    (articles.rank_terms_all, articles.RANK_TERMS_ALL_SQL, True),
    (articles.article_term_ranking, articles.RANK_TERMS_ALL_SQL, True),
    (articles.rank_terms_present, articles.RANK_TERMS_PRESENT_SQL, True),
    (articles.rank_terms_from_index, articles.RANK_TERMS_PRESENT_SQL, True),
    (articles.term_inverted_index, articles.TERM_INVERTED_INDEX_SQL, False),
    (articles.term_cooccurrence, articles.TERM_COOCCURRENCE_SQL, False),
    (articles.repeated_article_titles, articles.REPEATED_ARTICLE_TITLES_SQL, False),
    (articles.article_word_counts, articles.ARTICLE_WORD_COUNTS_SQL, True),
    (articles.article_top_ngrams, articles.ARTICLE_TOP_NGRAMS_SQL, True),
    (postings.parse_posting_lines, postings.PARSE_POSTING_LINES_SQL, False),
    (postings.split_postings, postings.SPLIT_POSTINGS_SQL, False),
    (postings.post_stage_counts, postings.POST_STAGE_COUNTS_SQL, False),
    (articles.term_rank_by_shard, articles.TERM_RANK_BY_SHARD_SQL, False),
    (interest.language_interest_comparison, interest.LANGUAGE_INTEREST_COMPARISON_SQL, False),
    (postings.question_answer_groups, postings.QUESTION_ANSWER_GROUPS_SQL, False),
    (postings.typed_rows_from_fields, postings.TYPED_ROWS_FROM_FIELDS_SQL, False),
    (survey.respondent_demographics, survey.RESPONDENT_DEMOGRAPHICS_SQL, False),
    (survey.cohort_activity_profile, survey.COHORT_ACTIVITY_PROFILE_SQL, False),
    (survey.survey_quality_report, survey.SURVEY_QUALITY_REPORT_SQL, False),
    (survey.respondent_activity_long, survey.RESPONDENT_ACTIVITY_LONG_SQL, False),
    (passwords.top_ngrams_by_length, passwords.TOP_NGRAMS_BY_LENGTH_SQL, False),
    (passwords.password_char_counts, passwords.PASSWORD_CHAR_COUNTS_SQL, False),
    (users.pwned_and_safe_users, users.PWNED_AND_SAFE_USERS_SQL, False),
    (postings.ingest_posting_lines, postings.INGEST_POSTING_LINES_SQL, False),
    (postings.question_answer_pairs, postings.QUESTION_ANSWER_PAIRS_SQL, False),
    (postings.question_high_scores, postings.QUESTION_HIGH_SCORES_SQL, False),
    (postings.question_vectors, postings.QUESTION_VECTORS_SQL, False),
    (postings.distinct_question_vectors, postings.DISTINCT_QUESTION_VECTORS_SQL, False),
    (postings.unanswered_questions, postings.UNANSWERED_QUESTIONS_SQL, False),
    (postings.orphan_answers, postings.ORPHAN_ANSWERS_SQL, False),
    (postings.tag_answer_stats, postings.TAG_ANSWER_STATS_SQL, False),
    (postings.reproducible_question_sample, postings.REPRODUCIBLE_QUESTION_SAMPLE_SQL, False),
    (users.user_password_lookup, users.USER_PASSWORD_LOOKUP_SQL, False),
    (users.pwned_users, users.PWNED_USERS_SQL, False),
    (users.safe_users, users.SAFE_USERS_SQL, True),
    (users.orphan_password_rows, users.ORPHAN_PASSWORD_ROWS_SQL, False),
    (users.current_user_passwords, users.CURRENT_USER_PASSWORDS_SQL, False),
    (users.shared_passwords, users.SHARED_PASSWORDS_SQL, False),
    (users.users_with_listed_passwords, users.USERS_WITH_LISTED_PASSWORDS_SQL, False),
    (users.email_domain_exposure, users.EMAIL_DOMAIN_EXPOSURE_SQL, False),
    (passwords.password_ngram_counts, passwords.PASSWORD_NGRAM_COUNTS_SQL, False),
    (passwords.password_top_ngrams, passwords.PASSWORD_TOP_NGRAMS_SQL, True),
    (passwords.approx_top_ngrams, passwords.PASSWORD_TOP_NGRAMS_SQL, True),
    (passwords.distinct_password_values, passwords.DISTINCT_PASSWORD_VALUES_SQL, False),
    (files.glob_file_lines, files.GLOB_FILE_LINES_SQL, False),
    (files.file_word_counts, files.FILE_WORD_COUNTS_SQL, False),
    (files.corpus_tokens, files.CORPUS_TOKENS_SQL, False),
    (files.word_counts_filtered, files.WORD_COUNTS_FILTERED_SQL, False),
    (survey.time_use_by_life_period, survey.TIME_USE_BY_LIFE_PERIOD_SQL, True),
    (survey.time_use_by_life_period_sql, survey.TIME_USE_BY_LIFE_PERIOD_SQL, True),
    (survey.time_use_typed, survey.TIME_USE_BY_LIFE_PERIOD_SQL, True),
    (survey.time_use_other_complement, survey.TIME_USE_OTHER_COMPLEMENT_SQL, True),
    (survey.respondent_time_summary, survey.RESPONDENT_TIME_SUMMARY_SQL, False),
    (survey.weighted_cohort_averages, survey.WEIGHTED_COHORT_AVERAGES_SQL, False),
    (users.account_password_risk, users.ACCOUNT_PASSWORD_RISK_SQL, False),
    (trends.posting_history, trends.POSTING_HISTORY_SQL, False),
    (trends.monthly_language_trends, trends.MONTHLY_LANGUAGE_TRENDS_SQL, False),
    (trends.tag_score_histogram, trends.TAG_SCORE_HISTOGRAM_SQL, False),
    (survey.activity_participation, survey.ACTIVITY_PARTICIPATION_SQL, False),
    (clusters.seed_centres_stratified, postings.SEED_CENTRES_STRATIFIED_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_check_sql(spark, data_root, scale, job, sql, ordered):
    folder = f"{data_root}/{scale}"
    got = job(spark, folder).collect()
    want = duck_views(folder).execute(sql).fetchall()
    assert_same(got, want, ordered)
