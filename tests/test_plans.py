"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import pytest

from quarry.plans import articles, passwords, postings, survey, users


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    articles.rank_terms_all, articles.term_cooccurrence, articles.article_word_counts, articles.article_top_ngrams,
    postings.question_high_scores, postings.question_answer_pairs, postings.question_answer_groups,
    postings.tag_answer_stats, postings.unanswered_questions, postings.orphan_answers,
    survey.time_use_by_life_period, survey.cohort_activity_profile, survey.survey_quality_report,
    passwords.password_top_ngrams, passwords.top_ngrams_by_length, passwords.password_char_counts,
    users.user_password_lookup, users.current_user_passwords, users.email_domain_exposure,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf_small, job):
    text = plan(job(spark, sf_small))
    assert "EvalPython" not in text and "PythonUDF" not in text and "MapInPandas" not in text


def test_ranking_scans_the_articles_once(spark, sf_small):
    text = plan(articles.rank_terms_all(spark, sf_small))
    assert text.count("article_lines.parquet") == 1


def test_top_k_needs_no_global_sort(spark, sf_small):
    text = plan(passwords.password_top_ngrams(spark, sf_small))
    assert "TakeOrderedAndProject" in text and "rangepartitioning" not in text


def test_question_statistics_read_the_feed_once(spark, sf_small):
    for job in (postings.question_high_scores, postings.question_answer_groups, postings.tag_answer_stats):
        assert plan(job(spark, sf_small)).count("posting_lines.parquet") == 1, job.__name__


def test_latest_revision_trims_before_the_shuffle(spark, sf_small):
    text = plan(postings.question_high_scores(spark, sf_small))
    assert "WindowGroupLimit" in text


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    text = plan(users.safe_users(spark, sf_small))
    assert "ReadSchema: struct<user_id:bigint>" in text or "user_id:bigint>" in text
