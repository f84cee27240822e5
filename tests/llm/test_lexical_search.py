"""Ranked search gives the lists that scoring every document would give."""

import math
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from railfit.llm import lexical_search
from railfit.llm.impact_grid import Grid, pack_grid
from railfit.llm.lexical_search import search_index, write_index
from railfit.session import run_folder


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranked(docs, item, k):
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    scores = []
    for i, own in counts:
        m, score = 50 + 50 * sum(own.values()) * n // total, 0
        for term in set(terms(item)) & set(own):
            held = sum(term in c for _, c in counts)
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * held + 1)))
            score += weight * (10**9 * own[term] // (1000 * own[term] + 20 * m))
        if score > 0:
            scores.append((-score, i))
    return [(i, -s) for s, i in sorted(scores)[:k]]


def test_lists_equal_plain_scoring(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "é", "Ünder", "x1"]
    text = lambda n: " ".join(vocabulary[min(int(rng.expovariate(0.02)), len(vocabulary) - 1)] for _ in range(n))
    docs = [(i, text(rng.choice([3, 30, 200]))) for i in range(400)] + [(500, None), (501, ""), (502, " -- "), (503, "W1,w2;É")]
    docs += [(600 + i, docs[7][1]) for i in range(20)] + [(700, text(50_000))]
    items = [(1, text(20)), (2, docs[7][1].upper()), (3, None), (4, ""), (5, "unknown"), (6, "w0 W0 é"), (6, "w0 W0 é"), (None, "w5")]
    table = spark.createDataFrame([(*d, 0, 0) for d in docs], "doc_id long, text string, item int, score int").repartition(5)
    path = write_index(table, run_folder(spark, "index"))
    got = {}
    for r in search_index(spark, path, spark.createDataFrame(items, "item_id long, text string"), k=25).orderBy("item_id", "rank").collect():
        got.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r["rank"] == len(got[r.item_id])
    assert got == {i: found for i, t in items if (found := ranked(docs, t, 25))}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    path = write_index(empty, run_folder(spark, "index"))
    assert search_index(spark, path, items).count() == 0
    path = write_index(empty.union(spark.createDataFrame([(None, "a b"), (3, "a")], empty.schema)), run_folder(spark, "index"))
    assert search_index(spark, path, items.limit(0)).count() == 0
    assert [r.doc_id for r in search_index(spark, path, spark.createDataFrame([(1, "b")], items.schema)).collect()] == [None]


def test_blocks_of_an_index_are_read_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ROW_GROUP_BYTES", 1 << 18)
    texts = [(i, " ".join(f"{i}x{j}" for j in range(80_000))) for i in range(4)]
    path = write_index(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1), run_folder(spark, "index"))
    [file] = Path(path.removeprefix("file:")).glob("*.parquet")
    held = pq.ParquetFile(file).metadata
    assert (held.num_rows, held.num_row_groups) == (4, 4)


def test_grid_finds_the_highest_columns():
    random_ = np.random.default_rng(4)
    table = random_.integers(1, 1_000_000, (37, 900)) * (random_.random((37, 900)) < 0.1)
    rows, columns = np.nonzero(table)
    grid = Grid(*pack_grid(rows, columns, table[rows, columns]))
    chosen, weights, found = np.array([0, 5, 36]), np.array([3, 0, 20_000]), {}

    def take(at, scores):
        assert not found.keys() & set(at.tolist())
        found.update(zip(at.tolist(), scores.tolist()))
        return sorted(found.values())[-10:][0] if len(found) >= 10 else 1

    grid.search(chosen, weights, take, 1)
    scores = weights @ table[chosen]
    best = sorted(scores.tolist(), reverse=True)[:10]
    assert sorted(found.values(), reverse=True)[:10] == best and all(scores[c] == s for c, s in found.items())
