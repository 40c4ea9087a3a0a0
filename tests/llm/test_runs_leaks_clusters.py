"""Periodic runs, benchmark leaks and vector clusters against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from fractions import Fraction

import pytest

from cladewise.llm import clustering, decontamination, periodic_runs


def brute_runs(words: list) -> list[tuple[int, int, int]]:
    """Every stretch of at least 6 words and 4 periods, by trying all periods."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = j + (j == i)
    return sorted((start, length, q) for (start, length), q in found.items())


def looping_text(rng: random.Random) -> str:
    words: list[str] = []
    while len(words) < rng.randrange(1, 90):
        words += [rng.choice("abé") for _ in range(rng.randrange(1, 6))] * (rng.randrange(1, 9) if rng.random() < 0.5 else 1)
    return rng.choice([" ", "\n", "\t "]).join(words)


def test_runs_against_all_periods(spark, monkeypatch):
    rng = random.Random(4)
    texts = [looping_text(rng) for _ in range(400)] + [None, "", " \n", "x " * 5, "x " * 6, "a b " * 6, "w " * 30000, "one two three " * 4000]
    monkeypatch.setattr(periodic_runs, "GROUP_WORDS", 300)
    docs = spark.createDataFrame([(i // 2, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    rows = periodic_runs.collapse_runs(docs).collect()
    want = []
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        found = brute_runs(words) if len(words) < 1000 else [(0, len(words), 1 if words[0] == b"w" else 3)]
        gone = {at for start, length, q in found for at in range(start + q, start + length)}
        best = min(found, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None)
        want.append((i // 2, len(words), str(found), str(best), b" ".join(w for at, w in enumerate(words) if at not in gone).decode()))
    got = [(r.doc_id, r.n_words, str([tuple(run) for run in r.runs]), str(r.strongest and tuple(r.strongest)), r.collapsed) for r in rows]
    assert sorted(got) == sorted(want)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
    assert periodic_runs.collapse_runs(docs.filter("doc_id = 203").coalesce(1)).count() == 2


def bench_words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_leaks(texts: list, items: list) -> list[tuple]:
    out = []
    for doc, text in texts:
        words, hit, named = bench_words(text), set(), set()
        for item, content in items:
            own = bench_words(content)
            m = min(10, len(own))
            windows = {tuple(own[i : i + m]) for i in range(len(own) - m + 1)} if m else ()
            for i in range(len(words) - m + 1):
                if tuple(words[i : i + m]) in windows:
                    hit.update(range(i, i + m))
                    named |= {str(item)} - {"None"}
        out.append((doc, len(words), len(hit), sorted(named)))
    return sorted(out, key=str)


@pytest.mark.parametrize("small_rows", [10**6, 0])
def test_leaks_against_all_windows(spark, monkeypatch, small_rows):
    monkeypatch.setattr(decontamination, "SMALL_ROWS", small_rows)
    rng = random.Random(8)
    prose = lambda n: " ".join(rng.choice("the old river runs by green hills and É wide ÄRA fields".split()) + rng.choice(["", "s", ",", "!"]) for _ in range(n))
    items = [(i, prose(n)) for i, n in enumerate([40, 25, 10, 11, 9, 6, 3])]
    items += [(0, prose(12)), (20, items[0][1]), (21, None), (22, "?!"), (None, prose(15)), (23, "zebra"), (24, "a b a b a b a b a b a b")]
    texts = [(i, prose(60)) for i in range(30)]
    texts += [(100 + i, f"{prose(20)} {text or ''} {prose(9)}") for i, (_, text) in enumerate(items)]
    whole = items[0][1].split()
    texts += [(200, items[0][1].upper()), (201, prose(30) + " " + " ".join(whole[5:15])), (202, " ".join(whole[5:14])), (203, None), (204, ""), (None, items[1][1])]
    texts += [(200, items[1][1]), (205, prose(3000) + " " + items[1][1] + " zebra"), (206, "a b " * 40), (206, "a b " * 40)]
    docs = spark.createDataFrame([(*t, "clash", 1) for t in texts], "doc_id long, text string, words string, start long").repartition(3)
    bench = spark.createDataFrame([(*t, "clash") for t in items], "item_id long, text string, length string")
    got = decontamination.find_leaks(docs, bench)
    assert sorted(map(tuple, got.collect()), key=str) == brute_leaks(texts, items)
    assert decontamination.find_leaks(docs.limit(0), bench).count() == 0
    assert {(r.n_hit, len(r["items"])) for r in decontamination.find_leaks(docs, bench.limit(0)).collect()} == {(0, 0)}


def brute_clusters(vectors: list, k: int, rounds: int) -> tuple[dict, list]:
    """Plain Lloyd over whole vectors."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in vectors if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    assign = lambda: {i: min((distance(v, c), n) for n, c in enumerate(centroids)) for i, v in kept}
    for _ in range(rounds):
        near = assign()
        for n in range(len(centroids)):
            if own := [v for i, v in kept if near[i][1] == n]:
                centroids[n] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    return assign(), centroids


def test_clusters_against_whole_vectors(spark, monkeypatch):
    monkeypatch.setattr(clustering, "BLOCK_ROWS", 37)
    rng = random.Random(2)
    vectors = [(i, [rng.gauss(i % 5, 1) for _ in range(64)]) for i in range(400)]
    vectors += [(500 + i, vectors[3][1]) for i in range(300)]
    odd = [None, [], [1.0] * 63, [1.0] * 65, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] + [0.0] * 63, [-1e-9] * 64, [3000.0] * 64]
    vectors += [(900 + i, v) for i, v in enumerate(odd)]
    rows = spark.createDataFrame([(*v, "clash") for v in vectors], "vec_id long, embedding array<double>, cluster string").repartition(4)
    for k, shards in ((16, 4), (3, 7)):
        assigned, clusters = clustering.cluster_vectors(rows, k=k, rounds=3, shards=shards)
        want, centroids = brute_clusters(vectors, k, 3)
        assert {r.vec_id: (r.distance, r.cluster) for r in assigned.collect()} == want
        for r in clusters.collect():
            own = [d for d, n in want.values() if n == r.cluster]
            assert (r.centroid, r.vectors, r.inertia) == (centroids[r.cluster], len(own), sum(own))
    assigned, clusters = clustering.cluster_vectors(rows.limit(0))
    assert (assigned.count(), clusters.count()) == (0, 0)
    repeated = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [5.0, 5.0])], "vec_id long, embedding array<float>")
    assigned, _ = clustering.cluster_vectors(repeated, k=16, dims=2)
    assert sorted((r.vec_id or 0, r.distance) for r in assigned.collect()) == [(0, 0), (1, 0), (1, 0)]
