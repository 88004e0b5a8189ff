"""Joins with keys that hold a large share of all rows, and the keywords built on them."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from quarry.operators import text
from quarry.operators.joins import join_hot_keys
from quarry.plans import articles, postings
from quarry.sources.articles import good_articles
from quarry.sources.storage import reliable_checkpoint
from quarry.sources.tables import table


def test_rows_of_hot_keys_are_joined_once(spark):
    keys = [1] * 500 + [2] * 100 + [3, 4, None, None] + list(range(10, 60))
    many = reliable_checkpoint(spark.createDataFrame([(k, i % 400) for i, k in enumerate(keys)], "k int, v int"))
    one = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (5, "d"), (10, "e"), (10, "f"), (None, "g")], "k int, name string")
    want = Counter(map(tuple, many.join(one, "k").collect()))
    for parts in (1, 7, 1000):
        assert Counter(map(tuple, join_hot_keys(many, one, "k", parts).select("k", "v", "name").collect())) == want
    assert join_hot_keys(many.limit(0), one, "k").count() == 0


def test_answers_of_the_hot_question_are_spread(spark, data_root, monkeypatch):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        pairs = postings.question_answer_pairs(spark, os.path.join(data_root, "sf0.1")).where("question_id = 4")
        tasks = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(tasks) == 4 and max(tasks) < 0.5 * sum(tasks)


def test_keywords_match_a_plain_version(spark):
    rng = random.Random(6)
    words = ["the", "of", "Java", "java,", "é", "日本", "z", "Z", "rare1", "rare2"]
    texts = {i: " ".join(["the", *rng.choices(words, k=rng.randint(0, 14)), *(f"w{i}x{k}" for k in range(i % 5))]) for i in range(30)} | {30: "", 31: "  ", 32: "the"}
    counts = {i: Counter(w for w in t.split(" ") if w) for i, t in texts.items()}
    spread = Counter(w for c in counts.values() for w in c)
    want = set()
    for i, c in counts.items():
        scored = [(float(Decimal(repr(n * math.log(len(texts) / spread[w]))).quantize(Decimal("1e-6"), ROUND_HALF_UP)), w, n) for w, n in c.items()]
        want |= {(i, r, w, n, spread[w], s) for r, (s, w, n) in enumerate(sorted(scored, key=lambda x: (-x[0], x[1].encode()))[:10], 1)}
    rows = spark.createDataFrame(list(texts.items()), "line_id int, text string")
    got = text.keywords(reliable_checkpoint(text.word_counts(rows, "text", by=("line_id",))), len(texts), "line_id")
    assert {tuple(r) for r in got.collect()} == want


def test_keywords_of_the_dump(spark, sf_small):
    rows = articles.article_keywords(spark, sf_small).collect()
    ranks = defaultdict(list)
    for r in rows:
        ranks[r["line_id"]].append((r["rank"], -r["score"]))
    assert len(ranks) > 100 and all(sorted(found) == [(i + 1, s) for i, s in enumerate(sorted(s for _, s in found))] for found in ranks.values())
    n = good_articles(table(spark, sf_small, "article_lines")).count()
    assert all(r["score"] == pytest.approx(r["tf"] * math.log(n / r["df"]), abs=1e-6) for r in rows)
