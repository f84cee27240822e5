"""The streaming search finds the cheapest pieces, and decoding restores the text."""

import hashlib
import os
import random

import pytest

from railfit.llm.pieces import _BYTE_COST, decode_pieces, encode_pieces, load_pieces
from railfit.llm.queries import document_pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "  ", "\n", " a", "a ", "a  b", "Hello world.\nNew line\r\n\ttab", "é中文🙂 ñ", "x" * 3000, "ab " * 50,
       "▁", "a▁b", " " * 40 + "end", "0" * 50]


def cheapest(model, text):
    """Lowest total cost, by a search that keeps every boundary."""
    best = [0.0] + [float("inf")] * len(text)
    for end in range(1, len(text) + 1):
        best[end] = best[end - 1] + _BYTE_COST
        for start in range(max(0, end - model.longest), end):
            found = model.pieces.get(text[start:end])
            if found:
                best[end] = min(best[end], best[start] + found[0])
    return best[-1]


def cost(model, ids):
    known = {i: c for c, i in model.pieces.values()}
    total, need = 0.0, 0
    for i in ids:
        if i in known:
            total += known[i]
        elif need:
            need -= 1
        else:
            byte = model.bytes.index(i)
            total, need = total + _BYTE_COST, (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0)
    return total


def test_pieces_are_the_cheapest():
    model, rng = load_pieces(FILE), random.Random(8)
    parts = ["the ", "ing", "un", "é", "\n", "  ", "Straße", "7", "🙂", "zq", "ation ", "a", "s"]
    for text in ODD + ["".join(rng.choice(parts) for _ in range(rng.randrange(80))) for _ in range(300)]:
        ids = model.encode(text).tolist()
        normal = model.processor.normalize(text) if text else ""
        assert cost(model, ids) == pytest.approx(cheapest(model, normal))
        assert list(model.viterbi(normal)) == ids or cost(model, model.viterbi(normal)) == pytest.approx(cost(model, ids))


def test_round_trip(spark):
    texts = [None, *ODD, "a  b"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    coded = encode_pieces(docs, FILE)
    assert coded.columns == ["doc_id", "ids"]
    got = {r.doc_id: r.text for r in decode_pieces(coded, FILE).collect()}
    assert got == {i: (t or "").replace("▁", " ") for i, t in enumerate(texts)}
    assert encode_pieces(docs.filter("false"), FILE).count() == 0


def test_documents_decode_exactly(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    got = {r.doc_id: r.decoded_sha256 for r in document_pieces(spark, folder).collect()}
    assert got == {r.doc_id: hashlib.sha256((r.text or "").encode()).hexdigest() for r in texts}
