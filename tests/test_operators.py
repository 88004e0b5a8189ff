"""Operators on small hand-made inputs with results worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import clustering as K
from quarry.operators import joins, posts, survey, text
from quarry.sources.articles import good_articles, parse_articles
from quarry.sources.postings import POSTING_SCHEMA, current_postings, parse_postings, rows_from_fields

LANGS = ["JavaScript", "Java", "PHP", "Python", "C#", "C++", "Ruby", "CSS", "Objective-C", "Perl",
         "Scala", "Haskell", "MATLAB", "Clojure", "Groovy"]


def vocab(spark, names):
    return spark.createDataFrame(list(enumerate(names)), "lang_index int, name string")


def articles(spark, texts):
    return spark.createDataFrame([(i + 1, str(i + 1), t) for i, t in enumerate(texts)],
                                 "line_id bigint, title string, text string")


ARTICLE_TEXTS = [
    "Perl scripts still rotate our logs",
    "we moved the queue from Ruby to Scala",
    "Scala compiles slowly but Ruby starts slowly",
    "a Haskell parser feeds the Ruby service",
    "Ruby gems pin old versions",
]


def test_article_envelope(spark):
    # Made-up dump lines: one padded to the fixed widths, one without the separator.
    lines = spark.createDataFrame(
        [(1, "[<page><title>T</title><text>Scala rocks</text></page>];"), (2, "no separator"), (3, "")],
        "line_id bigint, value string",
    )
    rows = {r["line_id"]: r for r in parse_articles(lines).collect()}
    assert (rows[1]["title"], rows[1]["text"]) == ("T", "Scala rocks")
    assert not rows[2]["ok"] and not rows[3]["ok"]
    assert good_articles(lines).count() == 1


POSTING_LINES = [
    "1,1,,,5,Java", "2,2,,1,3,", "2,3,,1,7", "1,4,5,,0,Python", "2,5,,4,-2,", "2,6,,4,-4,",
    "1,7,,,9,Scala", "1,8,,,1,Erlang", "2,9,,8,6,", "2,10,,99,8,", "1,11,,,2,", "2,12,,11,1,",
]


def posting_frame(spark, values):
    rows = [(i + 1, f"f{i:03d}", i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, t long, value string")
    return df.select("line_id", "file_name", F.timestamp_seconds("t").alias("landed_at"), "value")


def test_question_answer_aggregates(spark):
    current = current_postings(posting_frame(spark, POSTING_LINES))
    assert posts.question_answer_pairs(current).count() == 6
    high = {r["question_id"]: r["high_score"] for r in posts.question_high_scores(current).collect()}
    assert high == {1: 7, 4: -2, 8: 6, 11: 1}
    v = vocab(spark, LANGS)
    vectors = {(r["x"], r["y"]) for r in posts.encode_vectors(posts.question_high_scores(current), v).collect()}
    assert vectors == {(50000, 7), (150000, -2)}


def test_parse_rules(spark):
    # Made-up dirty lines covering each parsing rule.
    values = ["1,1,,,5", "1,2,,,5,,,", "1,3,,,5,Java,extra", "1, 4,,,5", "1,5,,,99999999999999999999",
              "﻿1,6,,,5", "1;7;;;5", "", "2,8,x,,5", "1,9,,,-3, Java "]
    parsed = {r["line_id"]: r for r in parse_postings(posting_frame(spark, values)).collect()}
    assert [parsed[i]["ok"] for i in range(1, 11)] == [True, True, True, False, False, False, False, False, False, True]
    assert parsed[3]["tag"] == "Java" and parsed[2]["tag"] is None and parsed[10]["tag"] == " Java "
    assert parsed[10]["score"] == -3 and parsed[4]["id"] is None


def test_latest_revision_wins(spark):
    lines = posting_frame(spark, ["1,1,,,5,Java", "1,1,,,9,Java", "2,2,,1,1"])
    current = {r["id"]: r for r in current_postings(lines).collect()}
    assert current[1]["score"] == 9 and current[1]["last_line_id"] == 2


def test_rows_from_fields(spark):
    df = spark.createDataFrame([("1,2,,x,99999999999,Tag,more",), ("7",)], "value string")
    rows = df.select(*rows_from_fields(F.split("value", ","), POSTING_SCHEMA)).collect()
    assert tuple(rows[0]) == (1, 2, None, None, 99999999999, "Tag")
    assert tuple(rows[1]) == (7, None, None, None, None, None)


def points(spark, pts):
    return posts.distinct_points(spark.createDataFrame(pts, "x bigint, y bigint"))


def test_kmeans_truncates_toward_zero(spark):
    p = points(spark, [(0, 1), (0, 2), (0, 10), (0, 21), (50000, -3), (50000, -4)])
    start = [K.Centre(0, 0, 1), K.Centre(1, 0, 10), K.Centre(2, 50000, 0)]
    run = K.kmeans(p, start)
    assert [(c.x, c.y) for c in run.centres] == [(0, 1), (0, 15), (50000, -3)]
    totals = sorted({(t[0], t[-1]) for t in run.trace})
    assert totals == [(1, 34), (2, 0)] and run.iterations == 2
    summary = K.cluster_summary(K.assign_nearest(p, run.centres), vocab(spark, LANGS), 50000).collect()
    assert [(r["median_score"], r["size"], r["percent"]) for r in summary] == [(15, 2, 100.0), (1, 2, 100.0), (-3, 2, 100.0)]


def test_whole_percent_and_median(spark):
    p = points(spark, [(0, 1), (0, 5), (50000, 9)])
    summary = K.cluster_summary(K.assign_nearest(p, [K.Centre(0, 0, 0)]), vocab(spark, LANGS), 50000).collect()
    assert [(r["label"], r["percent"], r["size"], r["median_score"]) for r in summary] == [("JavaScript", 66.0, 3, 5)]


def test_distance_tie_and_empty_cluster(spark):
    p = points(spark, [(0, 5)])
    got = K.assign_nearest(p, [K.Centre(0, 0, 10), K.Centre(1, 0, 0)]).collect()[0]
    assert got["cluster_id"] == 0 and got["dist"] == 25
    step = K.centroid_step(spark, points(spark, [(0, 1)]), [K.Centre(0, 0, 0), K.Centre(1, 0, 100)]).collect()
    assert [(r["x"], r["y"], r["n"]) for r in step] == [(0, 1, 1), (0, 100, 0)]


def test_even_median_truncates(spark):
    p = points(spark, [(0, -3), (0, -4), (0, 7), (0, 7)])
    med = K.cluster_medians(K.assign_nearest(p, [K.Centre(0, 0, 0)])).collect()[0]
    assert med["size"] == 4 and med["median_score"] == 2
    p = points(spark, [(0, -3), (0, -4)])
    assert K.cluster_medians(K.assign_nearest(p, [K.Centre(0, 0, 0)])).collect()[0]["median_score"] == -3


SURVEY_ROWS = [
    (2, 1, 18, 90, 30, 240, 45, 15), (4, 2, 40, 600, 0, 0, 30, 60), (1, 2, 70, 15, 15, 90, 0, 90),
    (5, 1, 33, 10, 10, 10, 10, 10), (3, 1, 22, 60, 60, 30, 30, 30), (1, 1, 23, 45, 0, 15, 30, 0),
]


def test_respondent_summary(spark):
    df = spark.createDataFrame(SURVEY_ROWS, "telfs int, tesex int, teage int, p1 int, p2 int, w1 int, o1 int, o2 int")
    classes = {"primary": ["p1", "p2"], "work": ["w1"], "other": ["o1", "o2"]}
    got = [tuple(r) for r in survey.summarize_respondents(df, classes).collect()]
    assert got == [
        ("working", "male", "young", 2.0, 4.0, 1.0), ("not working", "female", "active", 10.0, 0.0, 1.5),
        ("working", "female", "elder", 0.5, 1.5, 1.5), ("not working", "male", "young", 2.0, 0.5, 1.0),
        ("working", "male", "active", 0.75, 0.25, 0.5),
    ]
    averaged = survey.cohort_averages(survey.summarize_respondents(df, classes)).collect()
    assert [tuple(r) for r in averaged] == [tuple(r) for r in survey.cohort_averages_sql(
        survey.summarize_respondents(df, classes), "odd `view` name").collect()]


def test_column_classes_of_full_width_header():
    names = ([f"id{i}" for i in range(24)] + [f"t01{i:04d}" for i in range(55)] + [f"t05{i:04d}" for i in range(23)]
             + [f"t02{i:04d}" for i in range(346)] + [f"t50{i:04d}" for i in range(7)])
    c = survey.classify_columns(names)
    assert (len(c["primary"]), len(c["work"]), len(c["other"])) == (55, 23, 346)
    assert len(survey.classify_columns(names, other="complement")["other"]) == 377
    assert survey.column_class("t180101") == "primary" and survey.column_class("t180501") == "work"
    assert survey.column_class("t180701") == "other" and survey.column_class("t500101") is None


def test_wide_sum_does_not_overflow_the_stack(spark):
    cols = [f"t02{i:04d}" for i in range(431)]
    df = spark.createDataFrame([tuple([1] * 431)], T.StructType([T.StructField(c, T.IntegerType()) for c in cols]))
    assert df.selectExpr(f"{survey.hours_sql(df, cols)} AS h").collect()[0]["h"] == pytest.approx(431 / 60)


def test_typed_summary_rejects_strings(spark):
    df = spark.createDataFrame([("w", "s", "a", "1", 1.0, 1.0)], "working string, sex string, age string, "
                               "primary_needs string, work double, other double")
    with pytest.raises(Exception):
        survey.typed_summary(df).collect()


def test_keyed_lookup_splits(spark):
    left = spark.createDataFrame([(i, f"u{i}@x.example") for i in range(1, 7)], "user_id bigint, email string")
    right = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "d"), (5, "e"), (5, "f")], "user_id bigint, pw string")
    lookup = joins.left_outer_lookup(left, right, "user_id").collect()
    assert len(lookup) == 7
    assert {r["user_id"] for r in lookup if r["matched"]} == {1, 2, 3, 4, 5}
    assert [r["user_id"] for r in joins.matched_rows(left, right, "user_id").orderBy("user_id").collect()] == [1, 2, 3, 4, 5, 5]
    assert [r["user_id"] for r in joins.unmatched_rows(left, right, "user_id").collect()] == [6]


def test_word_counts_filtered(spark):
    lines = spark.createDataFrame([("Where did the ferry go? To the island.",),
                                   ("Two FERRY#boats left the north%island late!!",)], "value string")
    got = {r["word"]: r["n"] for r in text.word_counts_filtered(
        lines, "#%?!. ", ["the", "to", "did"]).collect()}
    assert got == {"ferry": 2, "island": 2, "where": 1, "go": 1, "two": 1, "boats": 1, "left": 1, "north": 1, "late": 1}


def test_ngrams_and_word_counts(spark):
    lines = spark.createDataFrame([("Ban-ana1",), ("ab",), ("",)], "value string")
    assert {r["ngram"]: r["n"] for r in text.char_ngram_counts(lines, 3).collect()} == {"ana": 2, "ban": 1, "nan": 1}
    words = spark.createDataFrame([("a b",), ("b  c ",)], "value string")
    got = [tuple(r) for r in text.most_frequent_first(text.word_counts(words)).collect()]
    assert got == [("b", 2), ("a", 1), ("c", 1)]


def test_top_k_breaks_ties_by_key(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 3), ("d", 1)], "ngram string, n bigint")
    assert [(r["rank"], r["ngram"]) for r in text.top_k(counts, 3, "ngram").collect()] == [(1, "c"), (2, "a"), (3, "b")]


def test_results_do_not_depend_on_partitioning(spark):
    lines = posting_frame(spark, POSTING_LINES)
    a = sorted(tuple(r) for r in posts.question_high_scores(current_postings(lines)).collect())
    b = sorted(tuple(r) for r in posts.question_high_scores(current_postings(lines.repartition(7))).collect())
    assert a == b


def test_shard_rankings_add_up_to_the_overall_counts(spark, sf_small):
    from quarry.plans import articles as article_jobs

    per_shard = article_jobs.term_rank_by_shard(spark, sf_small).collect()
    totals = {}
    for r in per_shard:
        totals[r["name"]] = totals.get(r["name"], 0) + r["n_docs"]
    overall = {r["name"]: r["n_docs"] for r in article_jobs.rank_terms_present(spark, sf_small).collect()}
    assert totals == overall
    for shard in {r["file_name"] for r in per_shard}:
        ranks = sorted(r["rank"] for r in per_shard if r["file_name"] == shard)
        assert ranks == list(range(1, len(ranks) + 1))
