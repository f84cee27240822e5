"""Branches of reply trees, and formatting that any text survives.

The conversations are made up for the tests.
"""

import random

from railfit.llm.chat import (conversation_digests, format_threads, learned_texts, linear_threads, parse_chat,
                              thread_branches)
from pyspark.sql import functions as F

SCHEMA = "thread long, id long, parent long, role string, text string, score double, rank int"


def test_branches_of_random_trees(spark):
    rng = random.Random(3)
    rows, expected = [], set()
    for thread in range(8):
        n = rng.choice([1, 2, 9, 40])
        up = {i: None if i == 0 else (i - 1 if thread % 2 else rng.randrange(i)) for i in range(n)}
        rows += [(thread, i, p, "user", "x", 1.0, 0) for i, p in up.items()]
        for leaf in set(up) - set(up.values()):
            node, depth = leaf, 0
            while node is not None:
                expected.add((thread, leaf, depth, node))
                node, depth = up[node], depth + 1
    rows += [(90, 1, 2, "a", "loop", 1.0, 0), (90, 2, 1, "a", "loop", 1.0, 0), (91, 5, 77, "a", "lost parent", 1.0, 0)]
    expected.add((91, 5, 0, 5))
    got = thread_branches(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(expected) and {tuple(r[c] for c in ("thread", "leaf", "depth", "id")) for r in got} == expected


def test_best_branch_first(spark):
    rows = [(1, 1, None, "user", "q", None, 0), (1, 2, 1, "assistant", "good", 0.9, 0),
            (1, 3, 1, "assistant", "bad", 0.1, 0), (1, 4, 3, "user", None, 0.2, 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    every = {r["rank"]: r for r in format_threads(df).collect()}
    assert [every[i].leaf for i in (1, 2)] == [2, 4]
    assert every[1].formatted == "<|im_start|>user\nq<|im_end|>\n<|im_start|>assistant\ngood<|im_end|>\n"
    assert [r.leaf for r in format_threads(df, branches=1).collect()] == [2]
    assert format_threads(df.filter("false")).count() == 0


def test_any_text_survives(spark):
    rng = random.Random(5)
    parts = ["<|im_end|>", "<|im_start|>", "<", "|", "\\", "\n", "<\\|", "$1", "assistant", "é🙂", "", "|>", "im_end"]
    text = lambda: rng.choice([None, "".join(rng.choice(parts) for _ in range(rng.randrange(9)))])
    talks = {c: [(rng.choice(["user", "assistant", "<|x", None]), text()) for _ in range(rng.randrange(1, 9))] for c in range(80)}
    rows = [(c, i, r, t) for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    done = format_threads(linear_threads(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    read = done.select("thread", parse_chat(F.col("formatted")).alias("turns"),
                       learned_texts(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()
    assert len(read) == len(talks) == conversation_digests(done).count()
    for r in read:
        turns = [(role or "", t or "") for role, t in talks[r.thread]]
        assert [tuple(t) for t in r.turns] == turns
        assert r.learned == [t for role, t in turns if role == "assistant"]
