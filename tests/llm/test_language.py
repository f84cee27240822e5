"""Rank-order language profiles: held-out accuracy and a plain distance."""

import random
from collections import Counter

from railfit.llm.language import PROFILE_SIZE, identify_language, language_profiles

VOCAB = {
    "en": "the of and to in that with from this which were have not they would there about when your said",
    "de": "der die und das nicht eine mit auf für sich auch werden über schön nach wird durch können straße",
    "fr": "le les des est une dans que pour qui avec être à été même où après très français leur deux",
}


def corpus(n, seed):
    rng = random.Random(seed)
    return [(i, lang, " ".join(rng.choice(VOCAB[lang].split()) for _ in range(rng.randrange(8, 80))))
            for i, lang in enumerate(sorted(VOCAB) * n)]


def plain_grams(text):
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    out = Counter(c for w in words for c in w)
    for w in words:
        p = f" {w} "
        out.update(p[i:i + n] for n in (2, 3) for i in range(len(p) - n + 1))
    return out


def test_profiles_rank_by_frequency(spark):
    rows = corpus(15, 1)
    got = language_profiles(spark.createDataFrame(rows, "doc_id long, lang string, text string"), size=50).collect()
    for lang in VOCAB:
        counts = plain_grams(" | ".join(t for _, x, t in rows if x == lang))
        ranked = [r.gram for r in sorted((r for r in got if r.lang == lang), key=lambda r: r["rank"])]
        letters = [[g >> 21 * i & 0x1FFFFF for i in range(3)] for g in ranked]
        seen = [counts["".join(" " if c == 1 else chr(c) for c in g if c)] for g in letters]
        assert seen == sorted(counts.values(), reverse=True)[:50]


def test_held_out_accuracy_and_odd_rows(spark):
    schema = "doc_id long, lang string, text string"
    train = corpus(40, 2) + [(900, None, "nicht"), (901, "en", None)]
    profiles = language_profiles(spark.createDataFrame(train, schema))
    test = corpus(40, 3) + [(910, "en", None), (911, "en", ""), (912, "en", "12 + 3!"), (913, "de", "ÜBER")]
    got = identify_language(spark.createDataFrame(test, schema), profiles)
    assert got.columns == ["doc_id", "lang", "lang_pred", "score"]
    rows = got.collect()
    usual = [r for r in rows if r.doc_id < 900]
    assert sum(r.lang == r.lang_pred for r in usual) > 0.97 * len(usual)
    assert all(0 <= r.score <= 1 for r in rows)
    odd = {r.doc_id: r for r in rows if r.doc_id > 900}
    assert [odd[i].lang_pred for i in (910, 911, 912)] == ["und"] * 3 and odd[910].score == 0
    assert odd[913].lang_pred == "de"


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert identify_language(none, language_profiles(none)).count() == 0
    one = spark.createDataFrame([(1, "en", "the")], "doc_id long, lang string, text string")
    assert identify_language(one, language_profiles(none)).first().lang_pred == "und"
    assert PROFILE_SIZE > 0
