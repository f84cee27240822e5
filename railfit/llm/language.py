"""Language identification by rank-order character n-gram profiles.

Method of Cavnar and Trenkle: a language's profile is the list of its most
frequent n-grams (one to three letters, word edges included), by rank. A
document gets the language whose profile is nearest by out-of-place distance:
the sum, over the document's own most frequent n-grams, of how far each stands
from its rank in the profile, an absent one counting as the profile's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 400
UNKNOWN = "und"
_AT_ONCE = 1 << 20  # characters counted together; longer texts are counted in pieces


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _grams(text: str) -> np.ndarray:
    """Codes of all n-grams of a text, 21 bits a character; 1 stands for a word edge."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.where(_letters()[points], points, 1).astype(np.uint64)
    letter = points != 1
    kept = np.concatenate([[True], letter[1:] | letter[:-1]])
    points, letter = points[kept], letter[kept]
    two = points[:-1] | points[1:] << np.uint64(21)
    three = two[:-1] | points[2:] << np.uint64(42)
    return np.concatenate([points[letter], two[letter[1:] | letter[:-1]], three[letter[1:-1]]])


def _counted(texts: Iterator[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of the texts and how often each occurs."""
    total: tuple[np.ndarray, np.ndarray] | None = None
    held, size = [], 0

    def merge(total):
        codes, n = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]), return_counts=True)
        if total is None:
            return codes, n
        both, place = np.unique(np.concatenate([total[0], codes]), return_inverse=True)
        return both, np.bincount(place, np.concatenate([total[1], n]), len(both)).astype(np.int64)

    for text in texts:
        for at in range(0, len(text), _AT_ONCE):
            held.append(_grams(text[at:at + _AT_ONCE]))
            size += len(held[-1])
            if size > 3 * _AT_ONCE:
                total, held[:], size = merge(total), [], 0
    return merge(total)


def language_profiles(docs: DataFrame, lang: str = "lang", text: str = "text",
                      size: int = PROFILE_SIZE) -> DataFrame:
    """(lang, gram, rank): each language's ``size`` most frequent n-grams, from all rows.

    Rows with a null language or text teach nothing.
    """
    def count(batches):
        for batch in batches:
            langs, texts = np.array(batch.column(0).to_pylist(), object), batch.column(1)
            for name in sorted(set(langs)):
                codes, n = _counted(texts[i].as_py() for i in np.flatnonzero(langs == name).tolist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(codes), pa.string()), pa.array(codes.view(np.int64)), pa.array(n, pa.int64())],
                    ["lang", "gram", "n"])

    counts = (docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
              .mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size).select(
        "lang", "gram", "rank")


def _nearest(text: str, names: list[str], known: np.ndarray, ranks: np.ndarray, size: int) -> tuple[str, float]:
    """The nearest language and 1 minus its distance as a share of the largest possible."""
    codes, n = _counted(iter([text]))
    if not len(codes) or not names:
        return UNKNOWN, 0.0
    if len(codes) > size:
        least = np.partition(n, len(n) - size)[len(n) - size]
        codes, n = codes[n >= least], n[n >= least]
    codes = codes[np.lexsort((codes.view(np.int64), -n))][:size]
    place = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    theirs = np.where((known[place] == codes)[:, None], ranks[place], 0)
    own = np.arange(1, len(codes) + 1)[:, None]
    distance = np.where(theirs > 0, np.abs(theirs - own), size).sum(0)
    best = int(distance.argmin())
    return names[best], float(1 - distance[best] / (size * len(codes)))


def identify_language(docs: DataFrame, profiles: DataFrame, text: str = "text",
                      size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` without its text, with ``lang_pred`` and ``score`` (0 to 1, higher is nearer).

    A null text, one without letters, or no profiles gives ``und`` and 0; ties go
    to the first language by name. Columns of these names are replaced. The
    profiles brought to the driver hold ``size`` rows a language.
    """
    table = profiles.collect()
    names = sorted({r["lang"] for r in table})
    known = np.unique(np.array([r["gram"] for r in table], np.int64).view(np.uint64))
    ranks = np.zeros((len(known), len(names)), np.int64)
    for r in table:
        ranks[np.searchsorted(known, np.uint64(r["gram"] % 2**64)), names.index(r["lang"])] = r["rank"]
    kept = [c for c in docs.columns if c not in (text, "lang_pred", "score")]

    def predict(batches):
        for batch in batches:
            found = [_nearest(t.as_py() or "", names, known, ranks, size) for t in batch.column(len(kept))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], [*kept, "lang_pred", "score"])

    out = docs.select(*[F.col(f"`{c}`") for c in kept])
    schema = out.schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`")).mapInArrow(predict, schema)
