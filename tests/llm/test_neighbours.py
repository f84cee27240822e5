"""Neighbours found by hashing are those of a comparison with all vectors, or nearly all of them."""

import numpy as np
from pyspark.sql import functions as F

from railfit.llm.neighbours import fit_tables, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, row int, score int"


def nearest(rows, k, every):
    """{query: [(distance, id), ...]} by brute force."""
    ids, points = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float32).astype(float)
    out = {}
    for query in sorted({i for i in ids.tolist() if i % every == 0}):
        best = {}
        for at in np.flatnonzero(ids == query):
            for i, d in zip(ids.tolist(), np.sqrt(((points - points[at]) ** 2).sum(1)).tolist()):
                if i != query:
                    best[i] = min(d, best.get(i, np.inf))
        out[query] = sorted((d, i) for i, d in best.items())[:k]
    return out


def search(spark, rows, k, every):
    table = spark.createDataFrame([(i, None if v is None else [x if x is None else float(x) for x in v], 0, 0)
                                   for i, v in rows], SCHEMA)
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % every == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(found[r.query_id])
    return found


def test_copies_ties_and_unusable_vectors(spark):
    rows = [(i, [1.0, 0.0, i % 3]) for i in range(40)] + [(i, [0.0, 2.0, 0.5]) for i in range(40, 45)]
    rows += [(3, rows[3][1]), (20, [0.0, 2.0, 0.25])]  # a repeated row, and an id with two vectors
    unusable = [(50, None), (60, []), (70, [0.0, 0.0, 0.0]), (80, [1.0, None, 0.0]), (90, [np.nan, 1.0, 1.0]),
                (91, [np.inf, 0.0, 0.0]), (None, [1.0, 0.0, 0.0])]
    assert search(spark, rows + unusable, 7, 10) == nearest(rows, 7, 10)
    assert search(spark, unusable, 7, 10) == {}


def test_few_candidates_and_other_lengths(spark):
    assert search(spark, [(0, [1.0, 2.0]), (1, [1.0, 3.0]), (2, [5.0])], 3, 1) == {0: [(1.0, 1)], 1: [(1.0, 0)]}


def test_recall_with_many_buckets(spark):
    random = np.random.default_rng(5)
    centres = random.standard_normal((40, 24))
    points = centres[random.integers(0, 40, 20_000)] + 0.3 * random.standard_normal((20_000, 24))
    points[:6_000] = centres[0] + 1e-3 * random.standard_normal((6_000, 24))  # one crowded bucket
    rows = list(enumerate(points.tolist()))
    got, want = search(spark, rows, 10, 500), nearest(rows, 10, 500)
    hits = sum(len({i for _, i in got[q]} & {i for _, i in want[q]}) for q in want)
    assert hits >= 0.95 * sum(map(len, want.values()))


def test_probes_come_in_order_of_chance_and_only_once():
    tables = fit_tables(np.random.default_rng(1).standard_normal((500, 8)), 1 << 20, 10)
    probes = tables.probes(tables.places(0, np.ones((1, 8)))[0])
    assert len(set(probes)) == len(probes) > 1
    assert probes[0] == tuple(np.floor(tables.places(0, np.ones((1, 8)))[0]).astype(int))
