"""Repeated long strings are found exactly as by comparing every string."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from railfit.llm import repeats


def kept_bytes(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone = {j for i in range(len(r) - length + 1) if seen[r[i:i + length]] > 1 for j in range(i, i + length)}
        out.append(bytes(b for j, b in enumerate(r) if j not in gone))
    return out


def corpus():
    rng = random.Random(9)
    say = lambda n: "".join(rng.choice("abcdefgh éß\n") for _ in range(n))
    shared = [say(n) for n in (399, 400, 401, 700, 1500)]
    texts = [None, "", "short", "x" * 399, "x" * 400, "y" * 900, shared[0], say(3000)]
    texts += [say(rng.randrange(300)) + rng.choice(shared) + say(rng.randrange(300)) for _ in range(25)]
    texts += [shared[3] + say(50) + shared[3], "0123456789" * 100, texts[-1], texts[-1]]
    for _ in range(12):
        t = list(texts[7])
        t[rng.randrange(3000)] = "#"
        texts.append("".join(t))
    return texts


@pytest.mark.parametrize("block", [None, 3000])
def test_removed_bytes(spark, monkeypatch, block):
    if block:  # most anchors are then too large for an index
        monkeypatch.setattr(repeats, "MAX_BYTES", block)
    texts = corpus()
    docs = spark.createDataFrame([(i, t, i, 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, row long, repeats int").repartition(4)
    found = repeats.find_repeats(docs)
    assert found.columns == ["doc_id", "text", "row", "repeats"]
    got = {r.doc_id: r for r in found.withColumn("kept", repeats.without_repeats(F.col("text"), F.col("repeats"))).collect()}
    for i, expected in enumerate(kept_bytes(texts, repeats.LENGTH)):
        assert bytes(got[i].kept or b"") == expected, i
        spans = [tuple(s) for s in got[i].repeats]
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_long_texts_are_read_in_overlapping_pieces(monkeypatch):
    text = corpus()[7] * 3
    column = pa.array(["é" * 500, text, None, "x"])

    def filed(piece):
        """Anchor of every string, by text and start."""
        monkeypatch.setattr(repeats, "_PIECE", piece)
        found = list(repeats._text_segments(column, 400))
        return {(i, s["start"] + k): s["anchor"] for i, own in enumerate(found) for s in own
                for k in range(s["size"] - 399)}

    whole = filed(1 << 20)
    assert filed(700) == whole and len(whole) == 601 + len(text.encode()) - 399


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(str(i) for i in range(300))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text[:500])], "doc_id long, text string")
    assert [[tuple(s) for s in r.repeats] for r in repeats.find_repeats(docs.filter("doc_id = 1")).collect()] == [
        [(0, len(text))]] * 2
    assert repeats.find_repeats(docs.filter("false")).count() == 0


def test_only_short_texts(spark):
    docs = spark.createDataFrame([(i, "short text " * 3) for i in range(40)], "doc_id long, text string").coalesce(1)
    assert {len(r.repeats) for r in repeats.find_repeats(docs).collect()} == {0}
