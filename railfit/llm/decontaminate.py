"""Find benchmark passages inside training texts by winnowed fingerprints.

Both sides are cut into words and every ``K`` consecutive words are hashed. Of
each ``W`` neighbouring hashes only the smallest is kept (winnowing, Schleimer
et al.), so any ``K + W - 1 = 13`` words that a document shares with a
benchmark item keep at least one common fingerprint. Fingerprints are joined,
and each match is extended word by word in both directions; only a run of 13
equal words counts. An item shorter than 13 words is one fingerprint of its
own length. Equal fingerprints with equal words around them extend alike, so a text
joins with one for all its places: a word repeated 100,000 times is a few rows.

Document fingerprints that no item can have are dropped before they leave the
Python worker, by a bitmap of fixed size over the benchmark's hashes. The
bitmap only saves work: it never drops a match, whatever the benchmark's size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railfit.llm.text_blocks import IS_WORD, text_blocks, word_bounds, word_hashes
from railfit.sinks.files import store_stage

SPAN = 13  # words a document must share with an item
K = 6      # words in a fingerprint
W = SPAN - K + 1
FILTER_BITS = 22  # the bitmap has 2**22 bits: 512 KB

_BASE, _STEP = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
_ANCHOR = pa.struct([("need", pa.int32()), ("hash", pa.int64()),
                     ("runs", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                     ("before", pa.list_(pa.string())), ("words", pa.string()),
                     ("after", pa.list_(pa.string()))])
_ANCHOR_DDL = ("array<struct<need:int,hash:bigint,runs:array<struct<first:int,last:int>>,before:array<string>,words:string,"
               "after:array<string>>>")


def _grams(words: np.ndarray, k: int) -> np.ndarray:
    h = np.zeros(max(len(words) - k + 1, 0), np.uint64)
    for j in range(k):
        h = h * _STEP + words[j:j + len(h)]
    h = (h ^ (h >> np.uint64(32))) * np.uint64(_BASE)
    return h ^ (h >> np.uint64(31))


def _slide(pick, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _winnowed(hashes: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Mask of K-grams that are the smallest of some W neighbours within one text."""
    if len(text_of) < SPAN:
        return np.zeros(len(hashes), bool)
    least = _slide(np.minimum, hashes, W)
    least[text_of[:len(least)] != text_of[SPAN - 1:]] = 0
    padded = np.zeros(len(least) + 2 * (W - 1), np.uint64)
    padded[W - 1:W - 1 + len(least)] = least
    return (_slide(np.maximum, padded, W) == hashes) & (hashes != 0)


def _anchors(column: pa.Array, short: list[int] | None, keep: np.ndarray | None):
    """Per text: its number of words and its fingerprints with their context.

    ``short`` lists the lengths under SPAN at which every run of words is a
    fingerprint; None takes each text as a benchmark item instead, whose
    length decides. ``keep`` is the bitmap of hashes to keep. Places with the same
    words around are one fingerprint with several ``runs``; places in a run are so
    near each other that their matches leave no gap.
    """
    for _, data, offsets in text_blocks(column):
        starts, ends = word_bounds(IS_WORD[data], offsets)
        words = word_hashes(data, starts, ends) if len(starts) else np.zeros(0, np.uint64)
        first = np.searchsorted(starts, offsets)
        counts = np.diff(first)
        text_of = np.repeat(np.arange(len(counts)), counts)
        found: list[dict] = [{} for _ in counts]
        lengths = sorted({int(c) for c in counts if 0 < c < SPAN}) if short is None else short
        for need in [*lengths, SPAN]:
            k = min(need, K) if need == SPAN else need
            hashes = _grams(words, k)
            if not len(hashes):
                continue
            if need == SPAN:
                chosen = _winnowed(hashes, text_of)
            else:
                chosen = text_of[:len(hashes)] == text_of[k - 1:]
                if short is None:
                    chosen &= counts[text_of[:len(hashes)]] == need
            if keep is not None:
                slot = hashes & np.uint64((1 << FILTER_BITS) - 1)
                chosen &= (keep[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
            for i in np.flatnonzero(chosen).tolist():
                t = int(text_of[i])
                lo, hi = max(first[t], i - need + k), min(first[t + 1], i + need)
                w = [data[a:b].tobytes().lower().decode() for a, b in zip(starts[lo:hi], ends[lo:hi])]
                m, at = int(i - lo), int(i - first[t])
                anchor = found[t].setdefault((need, m, " ".join(w)), {
                    "need": need, "hash": int(hashes[i].view(np.int64)), "runs": [], "before": w[:m][::-1],
                    "words": " ".join(w[m:m + k]), "after": w[m + k:]})
                if anchor["runs"] and at - anchor["runs"][-1]["last"] <= need:
                    anchor["runs"][-1]["last"] = at
                else:
                    anchor["runs"].append({"first": at, "last": at})
        yield counts, [list(anchors.values()) for anchors in found]


def _scan(texts: DataFrame, key: str, text: str, short: list[int] | None, bitmap) -> DataFrame:
    """(row, key, n_words, anchors), one row per text, stored as a stage."""
    key_type = texts.schema[key].dataType.simpleString()

    def scan(batches):
        keep = None if bitmap is None else np.frombuffer(bitmap.value, np.uint8)
        for batch in batches:
            at = 0
            for counts, found in _anchors(batch.column(1), short, keep):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(counts)), pa.array(counts, pa.int64()),
                     pa.array(found, pa.list_(_ANCHOR))], ["key", "n_words", "anchors"])
                at += len(counts)

    rows = texts.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        scan, f"key {key_type}, n_words bigint, anchors {_ANCHOR_DDL}")
    return store_stage(rows.withColumn("row", F.monotonically_increasing_id()), "fingerprints")


def _bitmap(anchors: DataFrame):
    """Broadcast bitmap with a bit set for every benchmark hash; always 2**FILTER_BITS bits."""
    slot = F.col("hash").bitwiseAND((1 << FILTER_BITS) - 1)
    parts = anchors.groupBy(F.shiftright(slot, 3).alias("byte")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(hash & 7 as int))")).alias("bits")).collect()
    out = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for byte, bits in parts:
        out[byte] = bits
    return anchors.sparkSession.sparkContext.broadcast(out.tobytes())


def _equal_run(a: str, b: str):
    """How many leading elements two word arrays have in common."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    first_miss = F.array_position(same, False)
    return F.when(first_miss == 0, F.size(same)).otherwise(first_miss - 1).cast("int")


def find_benchmark_passages(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id",
                            item_id: str = "item_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, item_ids and hit spans.

    Words are runs of ASCII letters and digits and non-ASCII characters, with
    A-Z lower-cased. A word is hit when it lies in 13 consecutive words (or a
    whole shorter item) that also stand in a benchmark item; ``spans`` lists
    the matched runs as word positions, end exclusive, which may overlap, and
    ``item_ids`` the items they come from.

    A null or empty text has no words and is never hit; a null or wordless
    item matches nothing. Rows that repeat a doc_id are judged one by one, each
    with a row of its own. Empty tables give no rows or no hits. Other columns
    of either table are ignored.
    """
    bench = _scan(items, item_id, text, None, None)
    entries = bench.select(F.col("key").alias("item"), F.inline("anchors"))
    short = [r[0] for r in entries.filter(F.col("need") < SPAN).select("need").distinct().collect()]
    scanned = _scan(docs, doc_id, text, sorted(short), _bitmap(entries))
    theirs = entries.select("item", "need", "hash", "words", F.col("before").alias("item_before"),
                            F.col("after").alias("item_after"))
    matched = scanned.select("row", F.inline("anchors")).join(theirs, ["need", "hash", "words"])
    extended = matched.select(
        "row", "item", "need", "runs", _equal_run("before", "item_before").alias("left"),
        (_equal_run("after", "item_after")
         + F.when(F.col("need") == SPAN, K).otherwise(F.col("need"))).alias("right"),
    ).filter(F.col("left") + F.col("right") >= F.col("need"))
    spans = F.transform("runs", lambda r: F.struct((r["first"] - F.col("left")).alias("start"),
                                                   (r["last"] + F.col("right")).alias("end")))
    hits = extended.groupBy("row").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(spans)))).alias("spans"),
        F.collect_set("item").alias("item_ids"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda s, x: F.struct((s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["upto"], x["start"])))
                              .alias("n"), F.greatest(s["upto"], x["end"]).alias("upto")))["n"]
    return scanned.select("row", F.col("key").alias(doc_id), "n_words").join(hits, "row", "left").select(
        doc_id, "n_words", F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast(hits.schema["item_ids"].dataType)).alias("item_ids"),
        F.coalesce("spans", F.array().cast(hits.schema["spans"].dataType)).alias("spans"))
