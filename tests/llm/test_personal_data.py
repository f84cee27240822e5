"""Personal data: strict formats equal a plain regex search, the trees hold up on unseen examples.

All addresses, numbers and credentials here are made up for the tests.
"""

import random
import re

import numpy as np

from railfit.llm.personal_data import (GENERATORS, KINDS, _features, find_personal_data, find_spans, labelled_examples, luhn,
                                       redacted, strict_spans, train_span_model)

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    out = [(*m.span(), "email") for m in re.finditer(EMAIL, text)]
    out += [(*m.span(), "ip") for m in re.finditer(IP, text) if all(int(p) <= 255 for p in m[0].split("."))]
    out += [(*m.span(), "card") for m in re.finditer(CARD, text) if 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    out += [(*m.span(), "phone") for m in re.finditer(PHONE, text) if 10 <= len(digits(m[0])) <= 15]
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def test_strict_spans_equal_a_plain_search():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    rng = random.Random(4)
    parts = ["a", "b@", "@", ".", "-", "%", "1", "27", "255.", "0001.", "+", "+1 ", " ", "(", "é", "٣", "c.de",
             "4111 1111 1111 1111", "4111111111111111", "+49 (30) 555-0199", "x@y.z", "\n"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(25)))
        assert strict_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    assert strict_spans("a" * 300_000 + "1" * 300_000) == []
    assert GENERATORS["secret"][1].search("1" * 300_000 + " " + "a-" * 150_000) is None
    assert [m.span() for m in GENERATORS["secret"][0].finditer("a1" * 150_000)] == [(0, 300_000)]


def test_long_tokens_are_redacted_whole():
    rng, model = random.Random(3), train_span_model()
    code = lambda k: "".join(rng.choices("abcdefghijkLMNOPQRSTUVWXYZ0123456789", k=k))
    for token in [code(201), code(300), code(5000), f"eyJ{code(33)}.{code(15)}.{code(43)}", f"eyJ{code(17)}.{code(700)}.{code(342)}"]:
        text = f'set token = "{token}" here'
        assert redacted(text, find_spans([text], model)[0][1]) == 'set token = "[SECRET]" here', len(token)


def test_trees_on_unseen_examples():
    model = train_span_model()
    unseen = labelled_examples(2000, seed=99)
    p = model.trees.probability(np.array([_features(*e[:4]) for e in unseen]))
    chosen = np.array([q >= model.thresholds[e[3]] for q, e in zip(p, unseen)])
    truth = np.array([e[4] for e in unseen])
    assert truth[chosen].mean() > 0.95 and chosen[truth].mean() > 0.8


def test_documents(spark):
    texts = [None, "", "no data here, page 12 of 300", "mail ann.lee@example.org or call (030) 555-0199 now",
             "é +1 (017) 555-7713!", "order 1234-5678"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts + texts[3:4])],
                                 "doc_id long, text string, spans string")
    rows = find_personal_data(docs).collect()
    assert len(rows) == 7
    by_id = {r.doc_id: r for r in rows}
    assert by_id[0].redacted is None and by_id[0].spans == []
    assert by_id[2].redacted == texts[2] and by_id[5].redacted == texts[5]
    assert by_id[3].redacted == "mail [EMAIL] or call [PHONE] now"
    assert [tuple(s) for s in by_id[4].spans] == [("phone", 2, 19, True)]
    assert find_personal_data(docs.filter("false")).count() == 0


def test_strict_spans_always_stay():
    text = "token 1.2.3.4 and x@y.org"
    strict, every = find_spans([text], train_span_model())[0]
    assert set(strict) <= set(every) and len(strict) == 2
