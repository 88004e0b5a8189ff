"""Jobs on lines and words that documents share, against check SQL and plain versions."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import pytest

from quarry.llm import divergence, lines, spelling


def run_sql(sql: str, documents) -> Counter:
    con = duckdb.connect()
    con.register("documents", documents.toPandas())
    return Counter(con.execute(sql).fetchall())


@pytest.fixture(scope="module")
def folder(tmp_path_factory, spark, docs):
    """The odd documents and more with common lines and words, as the table of a dataset folder."""
    rng = random.Random(8)
    words = ["Harbour", "window", "été", "señal", "ÉTÉ", "x", "don't", "日本", "a1b"]
    shared = ["  Subscribe NOW ", "subscribe now", "\tsubscribe Now\r", "© all rights", "", "seldom"]
    rows = [(1000 + i, "\n".join(rng.choice(shared[:5]) if rng.random() < 0.5 else " ".join(rng.choices(words[:3 + i % 7], k=rng.randint(0, 9))) for _ in range(rng.randint(1, 12))),
             rng.choice(["en", "fr", None, ""]), rng.choice(["hot", "hot", "s1", "s2", None])) for i in range(150)]
    rows += [(2000, "seldom\nseldom\nseldom", "xx", "s1"), (2001, "\n\n", "xx", "s2"), (2002, None, "yy", "s1")]
    made = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    path = tmp_path_factory.mktemp("shared-words")
    docs.select(*made.columns).union(made).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_common_lines_match_sql(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    got = Counter(map(tuple, lines.documents_without_common_lines(spark, folder).collect()))
    assert got == run_sql(lines.DOCUMENTS_WITHOUT_COMMON_LINES_SQL, documents)
    assert sum(r[2] for r in got) > 100


def test_text_without_common_lines_keeps_all_else(spark, no_docs):
    rows = [(i, f"Menu\n{i} \n\n menu", "x", 9) for i in range(3)] + [(None, "menu", "x", 4), (0, None, "x", 0), (9, "menu?\n", "x", 6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, place string, n_chars int")
    got = lines.without_common_lines(docs, least_documents=4)
    assert got.columns == docs.columns
    want = [(0, "0 \n", "x", 3), (1, "1 \n", "x", 3), (2, "2 \n", "x", 3), (None, "", "x", 0), (0, None, "x", None), (9, "menu?\n", "x", 6)]
    assert Counter(map(tuple, got.collect())) == Counter(want)
    assert lines.without_common_lines(docs, least_documents=5).where("text like '%enu%'").count() == 5
    assert lines.without_common_lines(no_docs).count() == 0


@pytest.mark.parametrize("sources_at_once", [1, 32])
def test_divergence_matches_sql(spark, folder, no_docs, monkeypatch, sources_at_once):
    monkeypatch.setattr(divergence, "SIDE_SOURCES", sources_at_once)
    monkeypatch.setattr(divergence, "LEVELS_AT_ONCE", 3)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    got = Counter(map(tuple, divergence.source_divergence(spark, folder).collect()))
    assert got == run_sql(divergence.SOURCE_DIVERGENCE_SQL, documents)
    assert any(r[2] == "pair" and r[4] > 0 for r in got) and any(r[2] == "pair" and r[4] == 0 for r in got)
    assert divergence.divergence(no_docs).count() == 0


def edits(word: str, alphabet: str) -> set[str]:
    cuts = range(len(word) + 1)
    return ({word[:i] + word[i + 1:] for i in cuts} | {word[:i] + c + word[i:] for i in cuts for c in alphabet}
            | {word[:i] + c + word[i + 1:] for i in cuts[:-1] for c in alphabet}) - {word}


def test_spelling_variants_match_all_edits(spark, no_docs):
    rng, alphabet = random.Random(4), "abé"
    counts = Counter({"".join(rng.choices(alphabet, k=rng.randint(4, 8))): rng.choice([1, 2, 3, 10, 60, 400]) for _ in range(900)})
    counts |= Counter({"aaaaaaaa": 3, "aaaaaaa": 20, "b" * 300: 5, "b" * 299: 2})
    rows = [(f"{word.upper() if k % 2 and 'é' not in word else word}, " * -(-n // 2) if k else f"{word}-" * (n // 2),) for word, n in counts.items() for k in range(2)]
    got = spelling.spelling_variants(spark.createDataFrame([*rows, (None,), ("",), ("abc 12",)], "text string"), 5, 2)
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 2}
    near = {w: sorted((x for x in edits(w, alphabet) if x in words), key=lambda x: (-words[x], x)) for w in words}
    form = {w: x[0] if x and words[x[0]] >= 5 * words[w] else None for w, x in near.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    assert {tuple(r) for r in got.collect()} == {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    assert spelling.spelling_variants(no_docs.limit(0)).count() == 0
