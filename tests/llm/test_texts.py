"""Jobs that compare texts, against plain versions over all pairs."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from quarry.llm import duplicates, fingerprints, language, repeats, templates
from quarry.llm.components import connected_components
from tests.llm.conftest import sentence


def shingle_set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(len(words) - 4)) if len(words) > 4 else frozenset([tuple(words)] if words else [])


def components(nodes, links) -> dict:
    name = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            name[a] = name[b] = min(name[a], name[b])
    return name


def test_near_duplicates_match_all_pairs(docs, no_docs, texts):
    sets = {i: shingle_set(t) for i, t in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    rows = duplicates.near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == components(sets, links)
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == {i: len(s) for i, s in sets.items()}
    assert duplicates.near_duplicate_groups(no_docs).count() == 0


def test_connected_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 90, 90: 90, 95: 90}


def test_repeated_words_match_a_dictionary_of_windows(docs, no_docs, texts):
    first, want = {}, {}
    for i in sorted(texts):
        words = (texts[i] or "").encode().split()
        gone = set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k:k + 13]), i) < i:
                gone |= set(range(k, k + 13))
        want[i] = [w for k, w in enumerate(words) if k not in gone]
    rows = repeats.without_repeats(docs).collect()
    assert {r["doc_id"]: (r["text"] or "").encode().split() for r in rows} == want
    assert all(r["n_chars"] == len(r["text"]) for r in rows if r["text"] is not None)
    assert repeats.without_repeats(no_docs).count() == 0


def test_surroundings_of_a_common_phrase_are_dealt_out(spark, docs, texts, monkeypatch):
    rng = random.Random(3)
    ends = [sentence(rng, 12) for _ in range(12)]
    rows = [(i, f"{sentence(rng, 12)} all rights are reserved by us {ends[i % 12]}") for i in range(1000, 1020)]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = lambda: {r["doc_id"]: sorted(r["windows"]) for r in repeats.repeated_windows(both).collect()}
    want, given, index = found(), [], repeats._indexed
    monkeypatch.setattr(repeats, "INDEX_SEGMENTS", 5)
    monkeypatch.setattr(repeats, "_indexed", lambda segments: given.append(segments) or index(segments))
    assert found() == want and any(i >= 1012 for i in want)
    assert given[0].groupBy("anchor").count().agg(F.max("count")).first()[0] <= 5


def test_sketches_estimate_overlap(spark, docs, texts):
    sketched = fingerprints.add_sketches(docs).select("doc_id", "sketch")
    other = sketched.select(F.col("doc_id").alias("other"), F.col("sketch").alias("b"))
    pair = sketched.where("doc_id = 11").join(other).select(
        "other", fingerprints.resemblance(F.col("sketch"), F.col("b")).alias("near"), fingerprints.distinct_shingles(F.col("b")).alias("n"),
        fingerprints.containment(F.col("b"), F.col("sketch")).alias("within"))
    mine = shingle_set(texts[11])
    for r in pair.collect():
        theirs = shingle_set(texts[r["other"]])
        assert r["near"] == pytest.approx(len(mine & theirs) / len(mine | theirs), abs=0.2)
        assert r["n"] == pytest.approx(len(theirs), rel=0.4)
        assert (r["within"] is None) == (not theirs)
    merged = fingerprints.merge_sketches(sketched.withColumn("k", F.lit(1)), ["k"]).first()["sketch"]
    assert merged == sorted({h for r in sketched.collect() for h in r["sketch"]})[:fingerprints.SIZE]


def test_benchmark_items_are_found_with_other_values(spark, docs, no_docs):
    item = "The train leaves with Anna at 9 km from town and meets the bus after 30 minutes when Anna calls for help"
    rows = [
        (1, f"some words before. {item}. and after"), (2, item.upper()), (4, None), (5, ""),
        (3, "So: " + item.replace("Anna", "Boris").replace("9", "12").replace("30", "45")),
        (6, item.replace("Anna", "Boris", 1).replace("9", "12")), (7, "the train leaves with the mail and nothing else happens here at all today"),
    ]
    bench = spark.createDataFrame([(70, item), (71, None), (72, "too short"), (None, item)], "item_id bigint, text string")
    found = templates.benchmark_matches(spark.createDataFrame(rows, "doc_id bigint, text string"), bench)
    # Document 6 gives one name of the item two different values.
    assert {(r["doc_id"], r["item_id"], r["kind"]) for r in found.collect()} == {(1, 70, "copy"), (2, 70, "copy"), (3, 70, "reparameterised")}
    assert templates.without_benchmark(docs, bench).count() == docs.count()
    assert templates.benchmark_matches(no_docs, bench).count() == 0


def test_benchmark_items_are_found_in_parts_and_with_words_added(spark):
    # Made up for the test, like all names in it.
    item = ("the old mill by the river grinds corn for the whole valley and when Anna brings 12 sacks in the morning "
            "the miller keeps 3 of them as pay while his son carries flour back to her cart before noon")
    words = item.split()
    other = "nothing of this was ever written about a mill or a valley and 7 people with Carla said so twice"
    rows = [
        (1, item.replace("Anna", "Mary Ann").replace("12", "15").replace("by the river", "near that lake")),
        (2, " ".join(words[:18] + ["always"] + words[18:])), (3, " ".join(words[:18] + words[19:])),
        (4, f"{other} {' '.join(words[2:16])} {other}"), (5, f"{other} {' '.join(words[2:11])} {other}"), (6, other),
        (7, f"{' '.join(words[:19])} and Anna saw 12 birds with Carla at 3 but 5 of them left"),
    ]
    bench = spark.createDataFrame([(70, item)], "item_id bigint, text string")
    found = {r["doc_id"]: r for r in templates.benchmark_matches(spark.createDataFrame(rows, "doc_id bigint, text string"), bench).collect()}
    assert found.keys() == {1, 2, 3, 4, 7}
    assert (found[1]["kind"], found[2]["kind"], found[4]["kind"]) == ("reparameterised", "copy", "copy")
    assert (found[2]["words"], found[3]["words"], found[4]["words"]) == (len(words), len(words) - 1, 14)


def test_short_benchmark_items_are_found_whole(spark):
    # Made up for the test.
    items = [(1, "Name the capital of Peru."), (2, "Anna 12 Boris 15 Carla 18 Dora 21 Emil 24"), (3, "too short")]
    rows = [(10, "quiz: name the capital of Peru, please"), (11, "name the capital of Chile"), (12, "it said Anna 12 Boris 15 Carla 18 Dora 21 Emil 24 there"),
            (13, "this is too short"), (14, "Anna 12 Boris 15 Carla 18 Dora 21 Emil 25"), (15, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = templates.benchmark_matches(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r["doc_id"], r["item_id"], r["kind"], r["share"]) for r in found.collect()} == {(10, 1, "copy", 1.0), (12, 2, "copy", 1.0)}


def test_unlearned_languages_are_rejected_and_clean_texts_stay(spark):
    rng = random.Random(2)
    letters = {"xx": "aeioumnl", "yy": "gkrstzow", "zz": "bcdfhjpq"}

    def text(lang: str) -> str:
        return " ".join("".join(rng.choices(letters[lang], k=rng.randint(3, 8))) for _ in range(30))

    learned = [(i, text(lang), lang) for i in range(200) for lang in ("xx", "yy")]
    model = language.train_language_model(spark.createDataFrame(learned, "doc_id bigint, text string, lang string"))
    new = spark.createDataFrame([(lang, text(lang)) for lang in letters for _ in range(50)], "lang string, text string")
    kept = new.where(language.predicted_language(F.col("text"), model, spark)["accepted"]).groupBy("lang").count()
    assert {r["lang"]: r["count"] for r in kept.collect()} == {"xx": 50, "yy": 50}


def test_all_readable_documents_stay_without_labels(docs):
    kept = language.with_known_language(docs.withColumn("lang", F.lit(None).cast("string")))
    assert kept.count() == docs.where(r"text rlike '\\p{L}'").count() > 0


def test_languages_are_told_apart(spark, no_docs):
    words = {"xx": "kalo miri tesu vano", "yy": "grumph schtark blorgt wrzt"}
    rows = [(i, " ".join(words[lang].split()[(i * 7 + k) % 4] for k in range(9)), lang) for i in range(120) for lang in ("xx", "yy")]
    model = language.train_language_model(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    odd = spark.createDataFrame([(1, "miri kalo"), (2, "Wrzt BLORGT"), (3, None), (4, ""), (5, "123 !?")], "doc_id bigint, text string")
    got = {r["doc_id"]: r["f"] for r in odd.select("doc_id", language.predicted_language(F.col("text"), model, spark).alias("f")).collect()}
    assert [got[i]["lang_pred"] for i in range(1, 6)] == ["xx", "yy", "und", "und", "und"]
    assert all(0 <= f["score"] <= 1 for f in got.values()) and not got[3]["accepted"]
    assert language.with_known_language(no_docs).count() == 0
