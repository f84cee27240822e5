"""The quality ledger's measurements equal a plain count, and its bits the rules."""

import random
import re

from railfit.llm.quality import POLICIES, RULES, apply_policy, quality_ledger, rule_ablation, rule_bits


def measure(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {w for w in windows if windows.count(w) > 1}
    covered = {j for i, w in enumerate(windows) if w in repeated for j in range(i, i + 3)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text)), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(covered), "n_lines": len(lines),
            "n_capitals": len(re.findall("[A-Z]", text))}


def test_ledger_equals_plain_counts(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t\x0b", "a", "a b", "a a a a a", "é # Ü\n\x85\n", "x\n x\nx\nx"]
    texts += ["".join(rng.choice(["ab", "é", "Z", "#"]) + rng.choice([" ", "\n", "  ", "\r\n", " "])
                      for _ in range(rng.randrange(120))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "old", i) for i, t in enumerate(texts + texts[:9])],
                                 "doc_id long, text string, ledger string, n_words int")
    out = quality_ledger(docs)
    assert out.columns == ["doc_id", "text", "n_words", "ledger"]
    rows = out.collect()
    assert len(rows) == len(texts) + 9
    for r in rows:
        got = r.ledger.asDict()
        failed = got.pop("failed")
        assert got == measure(r.text), r.text
        rules = {"few_words": got["n_words"] < 50,
                 "repeated_windows": got["n_repeat_words"] * 2 > got["n_words"]}
        for name, fails in rules.items():
            assert bool(failed & rule_bits([name])) == fails


def test_policies_and_ablation(spark):
    few, symbols = "short text", "word# " * 40 + " ".join(f"w{i}#" for i in range(60))
    good = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, few), (2, symbols), (3, good), (4, None)], "doc_id long, text string")
    ledger = quality_ledger(docs)
    kept = {v: {r.doc_id for r in apply_policy(ledger, rules).filter("kept").collect()}
            for v, rules in POLICIES.items()}
    assert kept == {"base": {2, 3}, "v1": {3}}
    cost = {r.rule: (r.n_failed, r.n_only_this) for r in rule_ablation(ledger, POLICIES["v1"]).collect()}
    assert set(cost) == set(RULES)
    assert cost["few_words"] == (2, 2) and cost["symbols"] == (1, 1) and cost["long_words"] == (0, 0)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert quality_ledger(empty).count() == 0
