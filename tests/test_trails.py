"""Trail stitching laws and simplification on made-up and real segments."""

import os
from collections import Counter

from railfit.operators import trails as trl

SCHEMA = ("latitude_start double, longitude_start double, latitude_end double, "
          "longitude_end double, gauge_label string, area_m2 double")


def _edge_multiset(rows):
    c = Counter()
    for r in rows:
        a, b = (r.longitude_start, r.latitude_start), (r.longitude_end, r.latitude_end)
        c[(r.gauge_label, frozenset([a, b]) if a != b else frozenset([a]))] += 1
    return c


def _trail_multiset(trails):
    c = Counter()
    for t in trails:
        pts = [(p.x, p.y) for p in t.line]
        for a, b in zip(pts, pts[1:]):
            c[(t.gauge_label, frozenset([a, b]) if a != b else frozenset([a]))] += 1
    return c


def _check(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    trails = trl.stitch_trails(df).collect()
    assert _trail_multiset(trails) == _edge_multiset(df.collect())
    return trails


def test_junction_triangle_and_reverse_pair(spark):
    t_junction = [(0.0, 0.0, 0.0, 1.0, "A", 1.0), (0.0, 1.0, 0.0, 2.0, "A", 1.0),
                  (0.0, 1.0, 1.0, 1.0, "A", 1.0)]
    assert len(_check(spark, t_junction)) == 2
    triangle = [(0.0, 0.0, 0.0, 1.0, "B", 1.0), (0.0, 1.0, 1.0, 1.0, "B", 1.0),
                (1.0, 1.0, 0.0, 0.0, "B", 1.0)]
    closed = _check(spark, triangle)
    assert len(closed) == 1 and closed[0].line[0] == closed[0].line[-1]
    pair = [(0.0, 0.0, 5.0, 5.0, "C", 2.0), (5.0, 5.0, 0.0, 0.0, "C", 2.0)]
    assert len(_check(spark, pair)) == 1
    loop = [(3.0, 3.0, 3.0, 3.0, "D", 1.0)]
    assert len(_check(spark, loop)) == 1


def test_ends_are_paired_without_joining_edges(spark):
    # Three edges meet at node 1: the first two continue into each other.
    edges = spark.createDataFrame([("A", 0, 1, 0), ("A", 1, 2, 1), ("A", 3, 1, 2)], "gauge_label string, a int, b int, eid long")
    elements = trl._directed_elements(edges)
    assert {r.code: r.succ for r in elements.collect()} == {0: 2, 1: None, 2: None, 3: 1, 4: None, 5: None}
    assert elements._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1  # the numbering's own


def test_long_chain_and_pieces(spark):
    chain = [(0.0, float(i), 0.0, float(i + 1), "E", 1.0) for i in range(300)]
    trails = _check(spark, chain)
    assert len(trails) == 1 and len(trails[0].line) == 301
    df = spark.createDataFrame(chain, SCHEMA)
    pieces = trl.stitch_trails(df, max_edges=64).collect()
    assert _trail_multiset(pieces) == _edge_multiset(df.collect())
    assert max(len(p.line) for p in pieces) <= 65


def test_simplify_rules():
    import numpy as np
    xs, ys = np.array([0.0, 1.0, 2.0]), np.array([0.0, 0.5, 0.0])
    assert trl._simplify_indices(xs, ys, 0.5, radial=False) == [1, 3]
    assert trl._simplify_indices(xs, ys, 0.25, radial=False) == [1, 2, 3]
    assert trl._simplify_indices(xs[:2], ys[:2], 10.0, radial=True) == [1, 2]


def test_simplify_is_subsequence(spark):
    line = [(float(i), float((i * 7) % 5)) for i in range(50)]
    df = spark.createDataFrame([("A", 1, line)],
                               "gauge_label string, trail_id long, line array<struct<x:double,y:double>>")
    out = trl.simplify_trails(df, tolerance=1.0).first().line
    pts = [(p.x, p.y) for p in out]
    assert pts[0] == line[0] and pts[-1] == line[-1]
    it = iter(line)
    assert all(p in it for p in pts)
