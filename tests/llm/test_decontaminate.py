"""Benchmark passages found by fingerprints equal a word-by-word search."""

import random
import re

from railfit.llm.decontaminate import find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(doc, items):
    w, hit, found = words(doc), set(), set()
    for item, text in items:
        v = words(text)
        n = min(13, len(v))
        windows = {tuple(v[i:i + n]) for i in range(len(v) - n + 1)} if n else set()
        for i in range(len(w) - n + 1):
            if n and tuple(w[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(item)
    return len(w), len(hit), found


def test_matches_word_by_word_search(spark):
    rng = random.Random(5)
    vocab = ["Rail", "gauge", "é1", "b", "c", "d", "zug", "x9"]
    say = lambda n: " ".join(rng.choice(vocab) + rng.choice(["", ",", "!"]) for _ in range(n))
    items = [(i, say(n)) for i, n in enumerate([30, 13, 14, 12, 7, 1, 40, 0])]
    items += [(8, None), (9, items[0][1]), (10, "a a a a a a a a a a a a a a a a")]
    items[5] = (5, "rare")
    docs = [None, "", "...", "rare", "A a A a a a a a a a a a a a a a a a", "a " * 12]
    for _ in range(60):
        text = items[rng.randrange(len(items))][1] or ""
        cut = text.split()[rng.randrange(4):][:rng.choice([5, 12, 13, 14, 40])]
        docs.append(say(rng.randrange(30)) + "\n" + " ".join(cut).upper().replace("É", "é")
                    + " " + say(rng.randrange(20)))
    docs.append(docs[-1])
    rows = [(i, t, "other") for i, t in enumerate(docs)] + [(3, docs[3], "repeated id")]
    got = find_benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string, item_id string"),
                                  spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(got) == len(rows)
    expected = {i: brute_force(t, items) for i, t in enumerate(docs)}
    for r in got:
        assert (r.n_words, r.n_hit, set(r.item_ids)) == expected[r.doc_id], docs[r.doc_id]
    assert sum(r.n_hit > 0 for r in got) > 20


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(docs, items).count() == 0
    one = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert [r.n_hit for r in find_benchmark_passages(one, items).collect()] == [0]


def test_repetitive_texts(spark):
    item = "x y " + "again " * 10_000 + "z"
    docs = ["again " * 100_000, "y " + "again " * 5 + "z " + "again " * 11, "tick tock " * 3000 + "x y " + "again " * 30]
    items = [(1, item), (2, "tick tock " * 400)]
    got = find_benchmark_passages(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                                  spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, sorted(r.item_ids)) for r in got} == {
        0: (100_000, 100_000, [1]), 1: (18, 0, []), 2: (6032, 6032, [1, 2])}
