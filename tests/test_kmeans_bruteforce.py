"""The clustering jobs against a plain-Python k-means over the same (small) vectors."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from quarry.plans import clusters, postings
from quarry.sources.tables import table


def seeds(points, per_group=3):
    by_x = defaultdict(list)
    for x, y in sorted(set(points)):
        by_x[x].append(y)
    chosen = []
    for x, ys in by_x.items():
        ranked = sorted(ys, key=lambda y: (hashlib.md5(f"42:{x}:{y}".encode()).hexdigest(), y))
        chosen += [(x, y) for y in ranked[:per_group]]
    return sorted(chosen)


def nearest(p, centres):
    return min(range(len(centres)), key=lambda i: ((p[0] - centres[i][0]) ** 2 + (p[1] - centres[i][1]) ** 2, i))


def trunc_div(a, b):
    q = abs(a) // b
    return q if a >= 0 else -q


def kmeans(points, centres, eta=20, max_iter=120):
    it = 0
    while True:
        it += 1
        groups = defaultdict(list)
        for p in points:
            groups[nearest(p, centres)].append(p)
        new = []
        for i, c in enumerate(centres):
            rep = centres.index(c)
            g = groups.get(rep)
            new.append((trunc_div(sum(p[0] for p in g), len(g)), trunc_div(sum(p[1] for p in g), len(g))) if g else c)
        total = sum((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 for a, b in zip(centres, new))
        centres = new
        if total < eta or it >= max_iter:
            return centres, it


@pytest.fixture(scope="module")
def vectors(spark, sf_small):
    return [(r["x"], r["y"]) for r in postings.question_vectors(spark, sf_small).collect()]


def test_seeds(spark, sf_small, vectors):
    got = [(r["x"], r["y"]) for r in clusters.seed_centres_stratified(spark, sf_small).orderBy("cluster_id").collect()]
    assert got == seeds(vectors)


def test_centres_and_profile(spark, sf_small, vectors):
    want, iterations = kmeans(vectors, seeds(vectors))
    got = clusters.kmeans_centres(spark, sf_small).orderBy("cluster_id").collect()
    assert [(r["x"], r["y"]) for r in got] == want
    assert {r["iterations"] for r in got} == {iterations}

    members = defaultdict(list)
    for p in vectors:
        members[nearest(p, want)].append(p)
    names = {r["lang_index"]: r["name"] for r in table(spark, sf_small, "languages").collect()}
    expected = []
    for cid, ps in members.items():
        counts = Counter(p[0] for p in ps)
        top_x = min(counts, key=lambda x: (-counts[x], x))
        ys = sorted(p[1] for p in ps)
        n = len(ys)
        median = ys[n // 2] if n % 2 else trunc_div(ys[n // 2 - 1] + ys[n // 2], 2)
        expected.append((cid, names[top_x // 50000], float(counts[top_x] * 100 // n), n, median))
    expected.sort(key=lambda r: (-r[4], r[0]))
    report = [tuple(r) for r in clusters.post_cluster_report(spark, sf_small).collect()]
    assert report == expected


def test_language_mix_adds_up_to_cluster_sizes(spark, sf_small):
    mix = clusters.cluster_language_mix(spark, sf_small).collect()
    sizes = {r["cluster_id"]: r["size"] for r in clusters.cluster_median_score(spark, sf_small).collect()}
    totals = defaultdict(int)
    for r in mix:
        totals[r["cluster_id"]] += r["n"]
        assert r["label"] is not None
    assert dict(totals) == sizes
