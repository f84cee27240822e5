"""Connected components equal a plain union-find."""

import random

import pytest

from railfit.operators import components
from railfit.operators.components import connected_components


@pytest.mark.parametrize("busy", [1000, 5])
def test_components(spark, monkeypatch, busy):
    monkeypatch.setattr(components, "BUSY_EDGES", busy)
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 260)]
    edges += [(rng.randrange(40), rng.randrange(40)) for _ in range(25)] + [(7, 7), (300, 300)]
    rng.shuffle(edges)
    label = {n: n for e in edges for n in e}
    for _ in label:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    df = spark.createDataFrame(edges + edges[:9] + [(None, 1), (2, None)], "a long, b long")
    assert {r.node: r.component for r in connected_components(df).collect()} == label


@pytest.mark.parametrize("busy", [1000, 5])
def test_large_graphs_shrink_until_one_task_can_finish(spark, monkeypatch, busy):
    monkeypatch.setattr(components, "BUSY_EDGES", busy)
    written = []
    store = components.store_stage
    monkeypatch.setattr(components, "store_stage", lambda df, name: written.append(store(df, name)) or written[-1])
    lines = [(i, i + 1) for i in range(400) if i % 100 != 99] + [(1000, i) for i in range(1001, 1040)] + [(1039, 399)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(lines, "a long, b long"), at_once=20).collect()}
    assert found == {n: min(n // 100 * 100, 300) for line in lines for n in line}
    left = [df.count() for df in written if sorted(df.columns) == ["u", "v"]]
    assert left == sorted(left, reverse=True) and left[0] == len(lines) and left[-1] <= 20


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
