"""Clustering at both ends of 64 bits, with other settings, and several clusterings at once."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.operators import clustering as K
from quarry.plans import clusters, postings
from tests.test_kmeans_bruteforce import kmeans, nearest, seeds

LOW, HIGH = -2**63, 2**63 - 1


def test_nearest_centre_over_all_64_bits(spark):
    rng = random.Random(1)
    ys = [LOW, LOW + 1, -10**12, -7, 0, 1, 5, 6, 10**6, 10**18, HIGH - 1, HIGH]
    centres = [K.Centre(i, rng.choice([0, 50000, 100000]), rng.choice(ys) // rng.choice([1, 2, 3])) for i in range(20)]
    centres += [K.Centre(20, 0, 2), K.Centre(21, 0, 10), K.Centre(22, 0, 2)]
    points = {(x, y + d) for x in (0, 50000, 150000) for y in [*ys, *(c.y for c in centres), *((a.y + b.y) // 2 for a in centres for b in centres)] for d in (-1, 0, 1) if LOW <= y + d <= HIGH}
    spots = [(c.x, c.y) for c in centres]
    got = K.assign_nearest(spark.createDataFrame(sorted(points), "x bigint, y bigint"), centres)
    for x, y, cluster_id, dist in got.collect():
        want = nearest((x, y), spots)
        exact = (x - spots[want][0]) ** 2 + (y - spots[want][1]) ** 2
        assert (cluster_id, dist) == (want, exact if exact <= HIGH else None)


def test_clustering_of_extreme_scores(spark):
    points = [(0, LOW), (0, LOW + 9), (0, HIGH), (0, HIGH - 4), (0, 3), (50000, HIGH), (50000, LOW)]
    start = [(0, LOW), (0, 0), (50000, HIGH)]
    want, iterations = kmeans(points, start)
    run = K.kmeans(spark.createDataFrame([(x, y, 1) for x, y in points], "x bigint, y bigint, w bigint"), [K.Centre(i, *c) for i, c in enumerate(start)])
    assert ([(c.x, c.y) for c in run.centres], run.iterations) == (want, iterations)


def test_medians_of_many_values_and_ties(spark):
    rng = random.Random(3)
    rows = [(k, rng.choice([rng.randint(-50, 50), rng.randint(LOW, HIGH), 7]), rng.randint(1, 5)) for k in range(6) for _ in range(1 + 300 * (k % 3))]
    values = defaultdict(list)
    for k, y, w in rows:
        values[k] += [y] * w
    got = K.weighted_middle(spark.createDataFrame(rows, "k int, y bigint, w bigint"), "k", "y")
    assert {tuple(r) for r in got.collect()} == {(k, len(v), statistics.median_low(v), statistics.median_high(v)) for k, v in values.items()}


@pytest.fixture(scope="module")
def plain_points(spark, sf_small):
    return [(r["x"], r["y"]) for r in postings.question_vectors(spark, sf_small, 1).collect()]


def uniform_seeds(points, k):
    from hashlib import md5

    return sorted(sorted(set(points), key=lambda p: (md5(f"42:{p[0]}:{p[1]}".encode()).hexdigest(), p))[:k])


def test_small_spread_is_seeded_from_all_points(spark, sf_small, plain_points):
    points = [(x * 100, y) for x, y in plain_points]
    start = uniform_seeds(points, 45)
    assert [(r["x"], r["y"]) for r in clusters.seed_centres_uniform(spark, sf_small).orderBy("cluster_id").collect()] == start
    centres, _ = kmeans(points, start)
    sizes = Counter(nearest(p, centres) for p in points)
    assert {r["cluster_id"]: r["size"] for r in clusters.post_cluster_report_small_spread(spark, sf_small).collect()} == sizes


def test_settings_are_compared_like_single_runs(spark, sf_small, plain_points, monkeypatch):
    scans, sums = [], K._cluster_sums
    monkeypatch.setattr(K, "_cluster_sums", lambda points, runs: scans.append(len(runs)) or sums(points, runs))
    got = clusters.cluster_settings_comparison(spark, sf_small).collect()
    assert len(scans) == max(r["iterations"] for r in got) and scans[0] == 5
    for r, s in zip(got, clusters.COMPARED_SETTINGS, strict=True):
        points = [(x * s.spread, y) for x, y in plain_points if x < s.languages]
        start = uniform_seeds(points, s.k) if s.spread < 500 else seeds(points, s.k // s.languages)
        centres, iterations = kmeans(points, start, s.threshold, s.iterations)
        at = [nearest(p, centres) for p in points]
        dists = [(x - centres[c][0]) ** 2 + (y - centres[c][1]) ** 2 for (x, y), c in zip(points, at)]
        mix = defaultdict(Counter)
        for (x, _), c in zip(points, at):
            mix[c][x] += 1
        assert tuple(r)[1:8] == (s.languages, s.spread, s.k, iterations, len(mix), len(points), sum(max(m.values()) for m in mix.values()))
        assert (r["total_dist"], r["median_dist"]) == (pytest.approx(float(sum(dists))), pytest.approx(float(statistics.median(dists))))


def test_settings_without_vectors(spark, tmp_path):
    spark.createDataFrame([], "line_id bigint, file_name string, landed_at timestamp, value string").write.parquet(f"{tmp_path}/posting_lines.parquet")
    spark.createDataFrame([(0, "Java"), (1, "PHP")], "lang_index int, name string").write.parquet(f"{tmp_path}/languages.parquet")
    got = clusters.cluster_settings_comparison(spark, str(tmp_path), (clusters.Settings(2, k=4),)).collect()
    assert [tuple(r) for r in got] == [(1, 2, 50000, 4, 0, 0, 0, 0, None, None)]
