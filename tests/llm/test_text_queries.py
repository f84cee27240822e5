"""The counts and digests that text queries return equal plain versions of them.

All texts, credentials and addresses are made up for the test.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from railfit.llm import queries

WORDS = "Rail gauge track signal bridge tunnel depot freight loading profile é1 #tag 10% yard".split()
ITEM = "the loading gauge of a line limits how high and how wide a train may be there"


def _texts():
    rng = random.Random(11)
    say = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    long = say(120)
    texts = [None, "", "  \n", "one two", long, long, long + " end", f"{say(3)} {ITEM.upper()} {say(4)}",
             f"{say(400)} {ITEM}", say(60) + "\n" + say(5) + "\n\n" + "same line\nsame line \nsame line",
             "é" * 150 + long[:450], "Mail a.b@x-y.example.org or c@d, call +44 (0)20 7946-0018, host 10.0.0.255 not 10.0.0.256",
             "card 4111 1111 1111 1111, not 4111 1111 1111 1112"]
    return dict(enumerate(texts + [say(rng.randrange(40, 90)) for _ in range(8)], 5))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(_texts().items()), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b10", ITEM), ("b9", ITEM + " too"), ("b1", None), ("b2", "one two")],
                          "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _rows(df, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in df.collect()}


def _sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_contamination(spark, tables):
    got = _rows(queries.benchmark_contamination(spark, tables), "n_hit", "n_items", "items_sha256", "contaminated")
    expected = {d: (0, 0, _sha(""), False) for d in got}
    expected[8] = (2, 1, _sha("b2"), True)
    expected[12] = (17, 2, _sha("b10,b9"), True)
    expected[13] = (17, 2, _sha("b10,b9"), False)
    assert got == expected


def test_token_stream(spark, tables):
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode
    start, expected = 0, {}
    for doc, text in sorted(_texts().items()):
        ids = encode(text or "", add_special_tokens=False).ids + [2]
        expected[doc] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert _rows(queries.token_stream(spark, tables), "start", "n_tokens", "ids_crc32") == expected


def test_simhash_groups(spark, tables):
    prints = {}
    for doc, text in _texts().items():
        w = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = [" ".join(w[i:i + 3]) for i in range(max(len(w) - 2, 1))] if w else []
        h = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    group = {d: d for d in prints}
    for _ in prints:
        group = {d: min(group[o] for o in prints if (prints[d] ^ prints[o]).bit_count() <= 2) for d in prints}
    assert _rows(queries.simhash_groups(spark, tables), "fingerprint", "component_id") == {
        d: (f"{p:016x}", group[d]) for d, p in prints.items()}


def test_personal_data(spark, tables):
    found = _texts()
    expected = {16: [("email", "a.b@x-y.example.org"), ("phone", "+44 (0)20 7946-0018"), ("ip", "10.0.0.255")],
                17: [("card", "4111 1111 1111 1111")]}
    for doc, (*counts, digest) in _rows(queries.personal_data_spans(spark, tables), "n_email", "n_ip", "n_card", "n_phone",
                                        "base_sha256").items():
        spans = expected.get(doc, [])
        assert counts == [sum(kind == k for k, _ in spans) for kind in ("email", "ip", "card", "phone")]
        at = [(found[doc].index(s), k, len(s)) for k, s in spans]
        assert digest == _sha(",".join(f"{k}:{i}:{i + n}" for i, k, n in at))


def test_quality_measurements(spark, tables):
    expected = {}
    for doc, text in _texts().items():
        w, lines = _words(text), [s for s in (text or "").split("\n") if _words(s)]
        grams = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        repeated = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
        expected[doc] = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                         len(repeated), len(w) < 50 or 100 * len(repeated) > 50 * len(w))
    assert _rows(queries.quality_verdicts(spark, tables), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                 "n_repeat_words", "base_failed") == expected


def test_repeated_strings(spark, tables):
    data = {d: (t or "").encode() for d, t in _texts().items()}
    seen = {}
    for d, b in data.items():
        for i in range(len(b) - 399):
            seen.setdefault(b[i:i + 400], []).append((d, i))
    cut = {d: set() for d in data}
    for places in seen.values():
        for d, i in places if len(places) > 1 else []:
            cut[d].update(range(i, i + 400))
    expected = {d: (len(b), len(cut[d]), sum(i - 1 not in cut[d] for i in cut[d]),
                    _sha(bytes(c for i, c in enumerate(b) if i not in cut[d]))) for d, b in data.items()}
    assert sum(bool(c) for c in cut.values()) >= 4
    assert _rows(queries.repeated_strings(spark, tables), "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected
