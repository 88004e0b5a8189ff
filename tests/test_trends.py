"""Posting histories and score buckets on small made-up feeds."""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.plans import trends

LOW, HIGH = -2**63, 2**63 - 1


@pytest.fixture
def feed(spark, tmp_path):
    def write(values: list[str]) -> str:
        start = dt.datetime(2024, 1, 31, 12, tzinfo=dt.timezone.utc)
        rows = [(i, "f", start + dt.timedelta(days=i), v) for i, v in enumerate(values)]
        spark.createDataFrame(rows, "line_id bigint, file_name string, landed_at timestamp, value string").write.parquet(f"{tmp_path}/posting_lines.parquet")
        spark.createDataFrame([("Go", 0), ("C", 1)], "name string, lang_index int").write.parquet(f"{tmp_path}/languages.parquet")
        return str(tmp_path)
    return write


def test_score_buckets_reach_both_ends_of_64_bits(spark, feed):
    scores = [LOW, LOW + 1, -5, -1, 0, 1, 5, 7, 8, HIGH]
    folder = feed([line for i, s in enumerate(scores) for line in (f"1,{i},,,0,Go", f"2,{100 + i},,{i},{s}")])
    got = sorted(tuple(r)[1:] for r in trends.tag_score_histogram(spark, folder).collect())
    assert got == [(-64, LOW, LOW, 1), (-63, -HIGH, -2**62, 1), (-3, -7, -4, 1), (-1, -1, -1, 1), (0, 0, 0, 1),
                   (1, 1, 1, 1), (3, 4, 7, 2), (4, 8, 15, 1), (63, 2**62, HIGH, 1)]


def test_only_changes_begin_versions(spark, feed):
    folder = feed(["1,7,,,0,Go", "1,7,,,0,Go", "broken", "1,7,,,3,Go", "1,7,,,0,Go", "1,7,,,0"])
    got = sorted((r["version"], r["line_id"], r["score"], r["tag"], r["valid_to"] is None) for r in trends.posting_history(spark, folder).collect())
    assert got == [(1, 0, 0, "Go", False), (2, 3, 3, "Go", False), (3, 4, 0, "Go", False), (4, 5, 0, None, True)]


def test_a_question_stays_in_the_month_it_first_landed(spark, feed):
    folder = feed(["1,1,,,0,C", "1,2,,,0,Go", "1,3,,,0,Go", "1,1,,,9,C"])
    got = sorted(tuple(r) for r in trends.monthly_language_trends(spark, folder).collect())
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert got == [(january, "C", 1, 1.0, 1, None), (january, "Go", 0, 0.0, 2, None),
                   (february, "C", 0, 0.0, 2, -1), (february, "Go", 2, 1.0, 1, 1)]
