"""Quality rules evaluated once into a ledger of failure bits.

``quality_ledger`` measures every document and sets one bit for each rule it
fails. A policy is a version name and the rules it enforces, so a new policy, or
the question what a rule costs, is a bitwise test on the ledger and never reads
the texts again:

    ledger = quality_ledger(docs)
    kept = apply_policy(ledger, POLICIES["v1"]).filter("kept")
    cost = rule_ablation(ledger, POLICIES["v1"])

Everything is built-in column functions, within each document's own row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_capitals"]

# A rule's place in this list is its bit in the ledger: only ever append.
RULES: dict[str, Column | str] = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_dup_lines >= 3 and 2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 25 * n_words",
    "capitals": "2 * n_capitals > word_chars",
}
BASE = ["few_words", "repeated_windows"]
POLICIES: dict[str, list[str]] = {"base": BASE, "v1": list(RULES)}

_WHITE = " \t\n\x0b\f\r"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def rule_bits(names: Iterable[str]) -> int:
    """The ledger bits of the named rules."""
    order = list(RULES)
    return sum(1 << order.index(name) for name in set(names))


def _count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def _covered_words(starts: Column, width: int) -> Column:
    """How many words ascending windows of ``width`` words cover together."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))
    return F.aggregate(starts, zero, lambda s, p: F.struct(
        (s["n"] + width - F.greatest(F.lit(0), s["upto"] - p)).alias("n"),
        (p + width).alias("upto")))["n"]


def quality_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``ledger``: the measurements and ``failed`` bits.

    Words are split at ASCII white space. n_symbols counts ``#*$%&|<>``,
    n_dup_lines the lines with a word that equal an earlier line, n_repeat_words
    the words in three-word windows that occur twice or more. A null text
    measures as an empty one. All rows and columns are kept; a column already
    named ``ledger`` is replaced.
    """
    own = [c for c in docs.columns if c != "ledger"]
    names = {c: f"_in{i}" for i, c in enumerate(own)}
    df = docs.select(*[F.col(f"`{c}`").alias(names[c]) for c in own],
                     F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"))
    spaced = F.translate("_text", _WHITE[1:], " " * (len(_WHITE) - 1))
    df = df.withColumn("_words", F.array_remove(F.split(spaced, " "), ""))
    df = df.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: F.translate(x, _WHITE, "") != ""))
    df = df.withColumn("_windows", F.transform(
        F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))))
    # Only documents with a repeated window pay for sorting their windows.
    df = df.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))))
    same = lambda s, k: F.coalesce(F.get("_sorted", k)["h"] == s["h"], F.lit(False))
    df = df.withColumn("_repeats", F.array_sort(F.transform(
        F.filter("_sorted", lambda s, k: same(s, k - 1) | same(s, k + 1)), lambda s: s["at"])))
    df = df.select(*names.values(), F.inline(F.array(F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate("_text", _WHITE, "")).cast("long").alias("word_chars"),
        _count_of(F.col("_text"), "#*$%&|<>").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_covered_words(F.col("_repeats"), 3), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        _count_of(F.col("_text"), _CAPITALS).alias("n_capitals")))))
    # inline() above also keeps later filters from evaluating the measurements a second time.
    failed = sum((F.when(F.expr(rule), 1 << i).otherwise(0) for i, rule in enumerate(RULES.values())),
                 F.lit(0)).cast("long")
    return df.select(*[F.col(names[c]).alias(c) for c in own],
                     F.struct(*MEASURES, failed.alias("failed")).alias("ledger"))


def apply_policy(ledger: DataFrame, rules: Iterable[str]) -> DataFrame:
    """``ledger`` with ``kept``: true where a document fails none of the rules."""
    return ledger.withColumn("kept", F.col("ledger.failed").bitwiseAND(F.lit(rule_bits(rules))) == 0)


def rule_ablation(ledger: DataFrame, rules: Iterable[str]) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those only it rejects.

    The documents are reduced to counts per distinct bit pattern first.
    """
    rules = list(rules)
    mask = rule_bits(rules)
    patterns = ledger.groupBy(F.col("ledger.failed").bitwiseAND(F.lit(mask)).alias("bits")).count()
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_bits([r])).cast("long").alias("bit"))
                               for r in rules])).alias("r")
    n_if = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
    return patterns.select("bits", "count", each).groupBy(F.col("r.rule").alias("rule")).agg(
        n_if(F.col("bits").bitwiseAND(F.col("r.bit")) != 0).alias("n_failed"),
        n_if(F.col("bits") == F.col("r.bit")).alias("n_only_this"))
