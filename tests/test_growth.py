"""Jobs that must behave alike at any size and survive a stop or a repeated run."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from quarry.operators import clustering as K
from quarry.operators import survey, text
from quarry.plans import passwords, users
from quarry.plans.pipelines import _in_file_order
from quarry.sources.files import scan_text_glob
from quarry.sources.postings import good_postings, parse_postings
from quarry.sources.storage import run_folder


def test_approximate_top_grams_stay_within_their_error(spark, sf_small):
    exact = {r["ngram"]: r["n"] for r in passwords.password_ngram_counts(spark, sf_small).where("length(ngram) = 10").collect()}
    total, ordered = sum(exact.values()), sorted(exact.values(), reverse=True)
    found = {r["ngram"]: r["est_n"] for r in passwords.approx_top_ngrams(spark, sf_small).collect()}
    assert len(found) == 50
    assert all(abs(n - exact[g]) <= 0.0005 * total for g, n in found.items())
    assert {g for g, n in exact.items() if n > ordered[49] + 0.001 * total} <= set(found)


def test_tags_may_hold_line_ends(spark):
    lines = spark.createDataFrame([(1, "1,1,,,5,Java\r"), (2, "1,2,,,5,a\nb,junk\n")], "line_id bigint, value string")
    assert [(r["ok"], r["tag"]) for r in parse_postings(lines).orderBy("line_id").collect()] == [(True, "Java\r"), (True, "a\nb")]


def test_clustering_without_centres_gives_no_rows(spark):
    points = spark.createDataFrame([(0, 1, 1)], "x bigint, y bigint, w bigint")
    run = K.kmeans(points, [])
    assert K.centres_frame(spark, run).count() == 0 and K.assign_nearest(points, run.centres).count() == 0


LINES = "line_id bigint, file_name string, landed_at timestamp, value string"


def landing(spark, first: int, last: int):
    rows = [(i, f"f{i:03d}", dt.datetime(2024, 1, 1, i), f"1,{i % 4},,,{i},Java" if i % 5 else "bad") for i in range(first, last)]
    return spark.createDataFrame(rows, LINES)


class Stopped(Exception):
    pass


def test_password_history_may_be_applied_twice(spark):
    mails = spark.createDataFrame([(1, "a@x.example"), (2, None)], "user_id bigint, email string")
    at = dt.datetime(2024, 5, 1)
    # Passwords made up for the test.
    rows = [(1, "old", at), (1, "new", at + dt.timedelta(days=1)), (1, None, at), (2, "b", at), (2, "a", at), (9, "x", at)]
    history = spark.createDataFrame(rows, "user_id bigint, pw string, changed_at timestamp")
    table_dir = run_folder(spark, "passwords")
    for _ in range(2):
        got = users.upsert_current_passwords(spark, mails, history, table_dir).collect()
        assert sorted((r["user_id"], r["pw"], r["n_versions"]) for r in got) == [(1, "new", 3), (2, "b", 2)]


def test_text_lines_keep_the_order_of_their_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text("first\n" * 3)
    (tmp_path / "b.txt").write_text("later\n" * 3000)
    rows = _in_file_order(spark.read.text(str(tmp_path))).orderBy("landed_at", "line_id").collect()
    assert [r["value"] for r in rows] == ["first"] * 3 + ["later"] * 3000


def test_each_posting_line_is_split_once(spark):
    lines = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), "2,5,,4,3"), (2, dt.datetime(2024, 1, 1), "1,4,,,3,Java"), (3, None, "x")],
                                  "line_id bigint, landed_at timestamp, value string")
    link = F.when(F.col("posting_type") == 2, F.col("parent_id")).otherwise(F.col("id"))
    found = good_postings(lines).where(F.col("posting_type").isin(1, 2) & link.isNotNull()).select("id", link.alias("question"))
    assert sorted(tuple(r) for r in found.collect()) == [(4, 4), (5, 4)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == plan.count("RLIKE") == 1


@pytest.mark.parametrize("job", [survey.activity_long, survey.activity_participation])
def test_wide_survey_rows_are_dealt_before_copies_are_dropped(spark, monkeypatch, job):
    # Answers made up for the test; respondent 3 is there twice.
    rows = [(i, 2.0, 1 + i % 2, 10 * i, None if i == 4 else 0) for i in (1, 2, 3, 3, 4)]
    answers = spark.createDataFrame(rows, "tucaseid bigint, tufnwgtp double, tesex int, t010101 int, t500101 int")
    whole = sorted(map(str, job(answers).collect()))
    monkeypatch.setattr(survey, "RESPONDENTS_PER_TASK", 1)
    found = job(answers)
    assert sorted(map(str, found.collect())) == whole and len(whole) == (4 if job is survey.activity_long else 6)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and "5), REPARTITION_BY_NUM" in plan


def test_empty_fields_of_a_posting_are_not_cast(spark):
    lines = spark.createDataFrame([(1, "1,4,,,3,Java"), (2, "2,5,,4,3"), (3, f"2,6,,{2**63},3")], "line_id bigint, value string")
    parsed = parse_postings(lines)
    assert [(r["ok"], r["accepted_answer"], r["parent_id"]) for r in parsed.orderBy("line_id").collect()] == [(True, None, None), (True, None, 4), (False, None, None)]
    guards = re.findall(r"WHEN ([^\n]{0,40}?) THEN (?:isnotnull\()?try_cast\(_f#\d+\[[23]\]", parsed._jdf.queryExecution().optimizedPlan().toString())
    assert guards and all("NOT (_f" in guard for guard in guards)


def test_files_are_not_listed_one_by_one(spark, tmp_path, monkeypatch):
    places = ["a", "a/_tmp", "a/_tmp/b/.c", "_day=1", "_day=1/.d", "x.txt", "."]
    for place in places:
        (tmp_path / place).mkdir(parents=True, exist_ok=True)
        for name in [*(f"{i}.txt" for i in range(150)), "_no.txt", ".no.txt", "no.TXT"]:
            (tmp_path / place / name).write_text("word\n")
    client, calls = spark.sparkContext._gateway._gateway_client, []
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda *args, **kwargs: calls.append(1) or send(*args, **kwargs))
    lines = scan_text_glob(spark, str(tmp_path))
    assert len(calls) < 150 * len(places)
    want = sorted((f"{place}/{i}.txt".removeprefix("./"), 1, "word") for place in places for i in range(150))
    assert sorted(tuple(r) for r in lines.collect()) == want


def test_windows_of_many_lines_are_counted_before_their_prefixes(spark, monkeypatch):
    # Words made up for the test.
    words = spark.createDataFrame([("abcde",), ("ABC-de",), ("bcd",), ("x",)], "value string")
    monkeypatch.setattr(text, "LINES_PER_TASK", 4 / (int(spark.conf.get("spark.sql.shuffle.partitions")) + 1))
    counts = text.ngram_counts_by_length(words, range(3, 5))
    assert sorted(map(tuple, counts.collect())) == [(3, "abc", 2), (3, "bcd", 3), (3, "cde", 2), (4, "abcd", 2), (4, "bcde", 2)]
    assert "REPARTITION_BY_NUM" in counts._jdf.queryExecution().executedPlan().toString()
