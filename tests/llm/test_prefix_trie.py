"""The trie of conversations equals one built from all their starts, however they are dealt over tasks."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from railfit.llm.prefix_trie import prefix_trie


def plain_trie(conversations):
    """Rows of the trie from {conv_id: [(role, text), ...]}."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    for start in members:
        if start:
            children[start[:-1]].add(start)

    def below(start):
        parts = [below(c) for c in children[start]]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", start[-1][1])) if start else 0
        return sum(p[0] for p in parts) or 1, sum(p[1] for p in parts) + (len(members[start]) - 1) * words

    return sorted((
        min(own), len(start), min(members[start[:-1]]) if start else -1, len(own), len(children[start]), *below(start),
        hashlib.sha256(",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(start)).encode()).hexdigest())
        for start, own in members.items())


def found(trie):
    return sorted(tuple(-1 if v is None else v for v in row) for row in trie.collect())


@pytest.mark.parametrize("partitions", ["1", "3", "40"])
def test_equals_plain_trie(spark, partitions):
    rng = random.Random(3)
    # Made-up turns from few texts, so that many starts are shared.
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["a b", "", "c\x1cd é"])) for _ in range(rng.randrange(5))]
                     for c in range(60)}
    conversations |= {c: [("user", "same start"), ("assistant", "same end")] for c in range(100, 180)}
    conversations[7] = [("user", "long")] * 300
    rows = [(c, t, role or None, text or None, 0) for c, turns in conversations.items()
            for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    settings = {"spark.sql.shuffle.partitions": partitions, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        turns = spark.createDataFrame([*rows, (None, 0, "user", "lost", 0)], "conv_id long, turn int, role string, text string, depth int")
        every = spark.createDataFrame([(c,) for c in [*conversations, 5]], "conv_id long")
        assert found(prefix_trie(turns, every)) == plain_trie(conversations)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_order_of_turns_and_empty_table(spark):
    turns = spark.createDataFrame([(1, 2, "b", "x"), (1, None, "a", "x"), (2, 1, "a", "x"), (2, 1, "a", "x")],
                                  "conv_id long, turn int, role string, text string")
    assert found(prefix_trie(turns)) == plain_trie({1: [("a", "x"), ("b", "x")], 2: [("a", "x"), ("a", "x")]})
    assert prefix_trie(turns.limit(0)).count() == 0
