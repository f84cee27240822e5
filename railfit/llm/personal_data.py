"""Find and redact personal data: strict formats, plus boosted trees for the rest.

E-mail addresses, IP addresses, payment cards and international phone numbers
that pass their format's own check are always taken. Other spellings ("ann at
example dot org", national phone numbers, mistyped cards, account numbers,
credentials) look like much that is harmless. For those, generators with high
recall propose overlapping spans, boosted trees score each span by its format
and the words around it, and a threshold per kind, calibrated on examples the
trees have not seen, selects what to redact.

The trees are trained on invented examples (see ``labelled_examples``), so no
text of the corpus enters the model and results don't depend on the corpus.
"""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from railfit.llm.boosting import BoostedTrees, fit_boosted_trees

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "account", "secret"]

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match that could start inside a run of digits could also start before it.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


def luhn(digits: str) -> bool:
    """The check-digit test of payment cards."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(s: str) -> str:
    return "".join(c for c in s if "0" <= c <= "9")


def _emails(text: str) -> list[tuple[int, int]]:
    """Addresses from left to right; looks around each @, so time is linear."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        start, domain = at, _DOMAIN.match(text, at + 1)
        while domain and start > free and text[start - 1] in _LOCAL:
            start -= 1
        if domain and start < at:
            out.append((start, free := domain.end()))
        at = text.find("@", max(at + 1, free))
    return out


def strict_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of data whose format proves it, by start and kind."""
    out = [(a, b, "email") for a, b in _emails(text)]
    if _DIGIT.search(text):
        out += [(*m.span(), "ip") for m in _IP.finditer(text)
                if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if 14 <= m.end() - m.start() and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
                out.append((*m.span(), "card"))
        out += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


# High recall: each proposes far more than it is right about.
GENERATORS = {
    "email": (re.compile(r"[\w.+-]{1,64} ?(?:\(at\)|\[at\]|\bat\b|@) ?[\w-]{1,63} ?(?:\(dot\)|\[dot\]|\bdot\b) ?"
                         r"[A-Za-z]{2,10}\b"), re.compile(r"dot[\])]?\W")),
    "ip": (re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){3,7}:?[0-9A-Fa-f]{1,4}(?![\w:])"), _DIGIT),
    "card": (re.compile(r"(?<![\w.])[0-9](?:[ -]?[0-9]){12,18}(?![\w-])"), _DIGIT),
    "phone": (re.compile(r"(?<![\w.])\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![\w-])"), _DIGIT),
    "account": (re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,4})?\b"
                           r"|\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"), _DIGIT),
    # Whole tokens of any length, and signed ones with all their parts. Starting only where a token starts takes
    # linear time.
    "secret": (re.compile(r"(?<![\w+/-])(?:eyJ[\w-]++(?:\.[\w-]++){2,4}|[\w+/-]{16,}+={0,2})(?!\w)"),
               re.compile(r"(?<![\w+/-])(?=[\w+/-]*?[0-9])(?=[\w+/-]*?[A-Za-z])")),
}

# Words whose presence just before a span speaks for or against a kind.
CUES = {
    "email": r"mail|contact|write|reach|address|reply",
    "ip": r"\bip\b|host|server|login|client|connect",
    "card": r"card|visa|master|credit|debit|pay|expir",
    "phone": r"phone|\btel|call|mobile|\bcell|fax|ring|whatsapp|sms",
    "account": r"iban|account|\bssn\b|social|insurance|bank",
    "secret": r"token|secret|passw|api.?key|credential|bearer|private",
    "none": r"order|invoice|isbn|version|part|page|serial|ticket|sku|ref|lines?\b|id\b|commit|hash|total",
}
_CUES = [re.compile(p, re.IGNORECASE) for p in CUES.values()]


def candidates(text: str) -> list[tuple[int, int, str]]:
    """Spans that may be personal data; they may overlap."""
    return [(*m.span(), kind) for kind, (pattern, hint) in GENERATORS.items() if hint.search(text)
            for m in pattern.finditer(text)]


def _features(text: str, start: int, end: int, kind: str) -> list[float]:
    span, digits = text[start:end], _digits(text[start:end])
    before = text[max(0, start - 30):start]
    letters = sum(c.isalpha() for c in span)
    groups = re.findall("[0-9]+", span)
    return [*(float(kind == k) for k in KINDS), len(span), len(digits), letters, len(span) - len(digits) - letters,
            len(groups), max(map(len, groups), default=0), len(set(span)) / len(span),
            float(13 <= len(digits) <= 19 and luhn(digits)), float("(" in span), float("dot" in span),
            float("[" in span or "(at" in span), float(before.rstrip().endswith((":", "=", '"'))),
            *(float(bool(cue.search(before))) for cue in _CUES),
            float(bool(cue_of(kind).search(before)))]


def cue_of(kind: str) -> re.Pattern:
    """The pattern of words that announce a kind."""
    return _CUES[list(CUES).index(kind)]


def labelled_examples(n: int, seed: int = 7) -> list[tuple[str, int, int, str, bool]]:
    """``n`` invented sentences: (text, start, end, kind, is personal data)."""
    rng = random.Random(seed)
    num = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    word = lambda: "".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randrange(2, 9)))
    hexa = lambda k: "".join(rng.choice("0123456789abcdef") for _ in range(k))
    code = lambda *k: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_", k=rng.choice(k)))
    made = {
        "email": lambda: f"{word()}{rng.choice([' at ', ' [at] ', '(at)'])}{word()}{rng.choice([' dot ', ' [dot] '])}"
                         + rng.choice(["com", "org", "net", "de"]),
        "ip": lambda: ":".join(hexa(4) for _ in range(8)),
        "card": lambda: rng.choice([" ", "-", ""]).join(num(4) for _ in range(4)),
        "phone": lambda: rng.choice([f"({num(3)}) {num(3)}-{num(4)}", f"{num(3)}-{num(3)}-{num(4)}", f"0{num(9)}",
                                     f"0{num(3)} {num(3)} {num(4)}"]),
        "account": lambda: rng.choice([f"DE{num(2)} " + " ".join(num(4) for _ in range(4)) + " " + num(2),
                                       f"{num(3)}-{num(2)}-{num(4)}"]),
        "secret": lambda: rng.choice([hexa(rng.choice([32, 40])), "sk-" + hexa(24), hexa(20) + word(),
                                      code(64, 128, 300, 1200), f"eyJ{code(17, 33)}.{code(12, 60, 300)}.{code(43, 86, 342)}"]),
    }
    said = {"email": ["contact", "mail me:", "write to"], "ip": ["from host", "client ip", "server"],
            "card": ["credit card", "visa", "paid by card"], "phone": ["call", "tel.", "phone:", "mobile"],
            "account": ["iban", "bank account", "ssn"], "secret": ['token = "', "password:", "api_key="]}
    harmless = ["order", "invoice no.", "isbn", "version", "part", "page", "ticket", "commit", "hash", "ref",
                "total", "", ""]
    out = []
    while len(out) < n:
        kind = rng.choice(KINDS)
        real = rng.random() < 0.5
        lead = rng.choice(said[kind] if real else harmless)
        span = made[kind]()
        if kind == "email" and not real:
            span = f"{word()} at {word()} dot {word()}"
        before = " ".join(word() for _ in range(rng.randrange(1, 6))) + " " + lead
        before += "" if before.endswith(('"', "=")) else " "
        text = before + span + " " + word()
        out += [(text, a, b, k, real and k == kind) for a, b, k in candidates(text)
                if a < len(before) + len(span) and b > len(before)]
    return out[:n]


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees and, per kind, the probability from which a span is redacted."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def train_span_model(n_examples: int = 6000, precision: float = 0.98) -> SpanModel:
    """Train on two thirds of the invented examples, set thresholds on the rest.

    A kind's threshold is the lowest at which ``precision`` holds on the unseen
    third; a kind that never reaches it is never added.
    """
    examples = labelled_examples(n_examples)
    x = np.array([_features(*e[:4]) for e in examples])
    y = np.array([e[4] for e in examples], float)
    kinds = np.array([e[3] for e in examples])
    unseen = np.arange(len(y)) % 3 == 0
    trees = fit_boosted_trees(x[~unseen], y[~unseen])
    p = trees.probability(x)
    thresholds = {}
    for kind in KINDS:
        own = unseen & (kinds == kind)
        order = np.argsort(-p[own], kind="stable")
        right = np.cumsum(y[own][order]) / np.arange(1, own.sum() + 1)
        good = np.flatnonzero(right >= precision)
        thresholds[kind] = float(max(0.5, p[own][order][good[-1]])) if len(good) else 2.0
    return SpanModel(trees, thresholds)


def find_spans(texts: list[str], model: SpanModel) -> list[tuple[list, list]]:
    """Per text: its strict spans, and those with the spans the model adds."""
    strict = [strict_spans(t) for t in texts]
    proposed = [(i, *c) for i, t in enumerate(texts) for c in candidates(t)]
    added: dict[int, list] = {}
    if proposed:
        p = model.trees.probability(np.array([_features(texts[i], a, b, k) for i, a, b, k in proposed]))
        for score, (i, a, b, kind) in zip(p.tolist(), proposed):
            if score >= model.thresholds[kind]:
                added.setdefault(i, []).append((-score, a, b, kind))
    out = []
    for i, own in enumerate(strict):
        taken = sorted(own)
        for _, a, b, kind in sorted(added.get(i, [])):
            if all(b <= s[0] or s[1] <= a for s in taken):
                taken.append((a, b, kind))
        out.append((own, sorted(taken, key=lambda s: (s[0], KINDS.index(s[2])))))
    return out


def redacted(text: str, spans: list[tuple[int, int, str]]) -> str:
    """``text`` with every span, overlapping ones merged, replaced by its kind in brackets."""
    out, upto = [], 0
    for start, end, kind in spans:
        if start >= upto:
            out += [text[upto:start], f"[{kind.upper()}]"]
        upto = max(upto, end)
    return "".join([*out, text[upto:]])


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_())])


def find_personal_data(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text",
                       model: SpanModel | None = None) -> DataFrame:
    """The columns ``keep`` of each document, with ``spans`` and the text ``redacted``.

    ``spans`` has kind, start, end (code points, end exclusive) and whether the
    format alone proves it; strict spans of different kinds may overlap, added
    ones overlap nothing. A null text has no spans and stays null. Rows that
    repeat each keep a row; an empty table gives none.
    """
    model = model or train_span_model()

    def scan(batches):
        for batch in batches:
            texts = batch.column(len(keep)).to_pylist()
            found = find_spans([t or "" for t in texts], model)
            spans = [[{"kind": k, "start": a, "end": b, "strict": (a, b, k) in own} for a, b, k in every]
                     for own, every in found]
            clean = [t if t is None else redacted(t, every) for t, (_, every) in zip(texts, found)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(spans, pa.list_(_SPAN)), pa.array(clean, pa.string())],
                [*keep, "spans", "redacted"])

    own = [F.col(f"`{c}`") for c in keep]
    schema = docs.select(*own).schema.add("spans", from_arrow_type(pa.list_(_SPAN))).add("redacted", "string")
    return docs.select(*own, F.col(f"`{text}`")).mapInArrow(scan, schema)
