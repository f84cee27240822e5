"""Licence notices found by the joins equal a comparison of every passage with every wording."""

import random
import re

from railfit.llm.licences import NOTICES, SIMILARITY, find_licences

SHORT = [n for n in NOTICES if len(n[1]) < 120]
TEXTS = {licence: wording for licence, wording in NOTICES if len(wording) > 600}


def pairs(text):
    w = [(x, n) for n, line in enumerate(text.split("\n")) for x in re.sub(r"[\W_]+", " ", line.lower()).split()]
    return [((a, b), n) for (a, n), (b, _) in zip(w, w[1:])]


def closest(text, notices):
    """(line, licence, Dice) of the best passages that share no word."""
    own, found = pairs(text), []
    for licence, wording in notices:
        theirs = [p for p, _ in pairs(wording)]
        size, common = len(set(theirs)), [p in theirs for p, _ in own]
        for a in range(len(own)):
            for b in range(a, min(len(own), a + int(len(theirs) * (2 - SIMILARITY) / SIMILARITY + 1e-9))):
                if common[a] and common[b] and not (a and common[a - 1]) and not any(common[b + 1:b + 2]):
                    both = len({p for p, _ in own[a:b + 1]} & set(theirs))
                    total = both + common[a:b + 1].count(False) + size
                    if 2 * both / total >= SIMILARITY:
                        found.append((-(2 * both - SIMILARITY * total), licence, a, b, own[a][1], 2 * both / total))
    taken = []
    for p in sorted(found):
        if all(p[3] + 1 < t[2] or t[3] + 1 < p[2] for t in taken):
            taken.append(p)
    return sorted((line, licence, dice) for _, licence, _, _, line, dice in taken)


def test_every_passage_against_every_notice(spark):
    rng = random.Random(4)
    texts = [None, "", "\n\n", "license", "Some text.\nReleased under the MIT License.\nMore text."]
    for _ in range(150):
        w = rng.choice(SHORT)[1].split()
        for _ in range(rng.randrange(4)):
            w.insert(rng.randrange(len(w)), rng.choice(["the", "MIT", "under", "é", "*", "\n"]))
        if rng.random() < 0.3:
            del w[rng.randrange(len(w))]
        texts.append(rng.choice(["\n", " "]).join(
            ["first of the lines", " ".join(w).upper(), "  ".join(w) + " " + "word " * rng.randrange(9)]))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, licences int")
    got = {r.doc_id: [tuple(x) for x in r.licences] for r in find_licences(docs, SHORT).collect()}
    assert got == {i: closest(t or "", SHORT) for i, t in enumerate(texts)}
    assert got[4] == [(1, "MIT", 1.0)]


def test_notices_within_and_across_lines(spark):
    texts = ["Copyright 2020 Foo. Released under the MIT License.", "see\n# Released under\n# the MIT\n# License.",
             "Released under the MIT License. Released under the MIT License."]
    got = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[tuple(x) for x in r.licences] for r in got] == [
        [(0, "MIT", 1.0)], [(1, "MIT", 1.0)], [(0, "MIT", 1.0), (0, "MIT", 1.0)]]


def test_full_texts(spark):
    rng, texts = random.Random(5), []
    for wording in TEXTS.values():
        w = wording.split()
        for _ in range(len(w) // 50):
            w[rng.randrange(len(w))] = "changed"
        lines = [" ".join(w[i:i + 9]) for i in range(0, len(w), 9)]
        texts.append("\n".join(["A tool of the author.", "Copyright 2020 Foo", *lines, "The end of the file."]))
    docs = spark.createDataFrame(list(zip(TEXTS, texts)), "doc_id string, text string")
    got = {r.doc_id: [(x.line, x.licence) for x in r.licences] for r in find_licences(docs).collect()}
    assert got == {licence: [(2, licence)] for licence in TEXTS}


def test_repeated_ids_and_empty_inputs(spark):
    docs = spark.createDataFrame([(1, NOTICES[0][1]), (1, NOTICES[0][1]), (None, "x")], "doc_id long, text string")
    got = {r.doc_id: len(r.licences) for r in find_licences(docs).collect()}
    assert got == {1: 2, None: 0}
    assert find_licences(docs.filter("false")).count() == 0
    assert {len(r.licences) for r in find_licences(docs, notices=[("X", "one")]).collect()} == {0}
