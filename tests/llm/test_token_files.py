"""Token ids equal the tokenizer's own, and survive packing and files."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from railfit.llm import simple8b
from railfit.llm.token_files import encode_text, read_token_files, with_starts, write_token_files
from railfit.session import run_folder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_simple8b_round_trip():
    rng = np.random.default_rng(1)
    for n in [0, 1, 2, 59, 60, 61, 1000, simple8b.BLOCK, simple8b.BLOCK + 7, 40_000]:
        for bits in (0, 1, 5, 16, 31, 60, 63):
            ids = rng.integers(0, 1 << bits, n, dtype=np.uint64, endpoint=True)
            ids[rng.random(n) < 0.5] >>= np.uint64(bits // 2)
            words, starts = simple8b.encode(ids)
            assert (simple8b.decode(words, starts) == ids).all() and len(starts) == -(-n // simple8b.BLOCK)
    assert len(simple8b.encode(np.ones(6000, np.uint64))[0]) == 100
    edge = np.array([0, 2**30 - 1, 2**30, 2**60 - 1, 2**60, 2**64 - 1], np.uint64)
    assert (simple8b.decode(*simple8b.encode(edge)) == edge).all()


def test_ids_equal_the_tokenizer():
    tokenizer = Tokenizer.from_file(FILE)
    rng = random.Random(3)
    parts = ["word", "Word,", "don't", "'s", "é", "ÉTÉ", "é", "ΣΑΣ", "İ", "12", "½", "²", "_", "<|endoftext|>", "<", "|>", ">", "<|",
             " ", "\n", "\t", "\x0b", "\x1c", "\x85", " ", "　", "!!", "…", "—", "中文", "🙂", "x@y.z", "ß", "̸", "ﬁ"]
    for _ in range(6000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert encode_text(text, FILE).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_files_hold_the_stream_in_order(spark):
    tokenizer = Tokenizer.from_file(FILE)
    texts = [None, "", "Some words, and more.", "a " * 20_000, "é", "Some words, and more."]
    ids = [9, 3, 7, 1, 12, 5]
    docs = spark.createDataFrame(list(zip(ids, texts, ids)), "doc_id long, text string, n_tokens int")
    path = write_token_files(docs.repartition(3), run_folder(spark, "tokens"), FILE, end_id=2)
    stream, rows = [], {r.doc_id: r for r in with_starts(read_token_files(spark, path), path).collect()}
    for i, text in sorted(zip(ids, texts)):
        assert rows[i].start == len(stream)
        assert rows[i].ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert rows[i].n_tokens == len(rows[i].ids)
        stream += rows[i].ids
    empty = write_token_files(docs.filter("false"), run_folder(spark, "tokens"), FILE, end_id=2)
    assert with_starts(read_token_files(spark, empty), empty).count() == 0
