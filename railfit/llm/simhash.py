"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A document's 64-bit fingerprint takes, bit by bit, the majority of the hashes
of its word shingles. Two documents are linked when their fingerprints differ
in at most ``distance`` bits, and linked documents form groups.

Links are found between distinct fingerprints, so exact copies cost nothing.
The 64 bits are cut into a ring of segments. By the pigeonring principle (Qin
and Xiao), two fingerprints within ``d`` bits have a segment from which every
chain of ``n`` consecutive segments differs in at most ``n * d / segments``
bits. The leading segments of that chain, whose budget is below one bit, must
be equal and serve as the join key; the longer chains prune candidates before
the full distance is computed.

Large groups of near copies share whole keys, where comparing all pairs would
grow with the square of the group. Fingerprints in such a bucket are linked
through the fingerprints around them instead: two values are within ``d`` bits
exactly when some value is within ``ceil(d/2)`` bits of one and ``floor(d/2)``
of the other. That finds the same groups with work in proportion to the bucket.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railfit.operators.components import connected_components
from railfit.sinks.files import store_stage

SHINGLE_WORDS = 3
DISTANCE = 2
SEED = 42
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as an unsigned 64-bit number; 0 if it has no words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(len(words) - shingle + 1, 1)
    last = ends[shingle - 1:].tolist() if len(words) >= shingle else [len(joined)]
    first, digest = starts[:n].tolist(), xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for lo in range(0, n, _HASHES_AT_ONCE):
        hi = min(lo + _HASHES_AT_ONCE, n)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first[lo:hi], last[lo:hi])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def with_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) per document; the fingerprint's bits as a signed long."""
    def scan(batches):
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)),
                                 np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints.view(np.int64))], [doc_id, "fingerprint"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(
        scan, f"`{doc_id}` {kind}, fingerprint bigint")


def _segments(distance: int) -> list[tuple[int, int]]:
    """(shift, width) of the ring's segments, three for each bit of distance."""
    n = 3 * distance if distance else 1
    cuts = [round(64 * i / n) for i in range(n + 1)]
    return [(64 - b, b - a) for a, b in zip(cuts, cuts[1:])]


def _mask(segments: list[tuple[int, int]]) -> int:
    """The chosen segments' bits, as a signed long."""
    bits = sum(((1 << width) - 1) << shift for shift, width in segments)
    return bits - (1 << 64) if bits >> 63 else bits


def _around(value, radius: int):
    """All values within ``radius`` bits of a fingerprint."""
    masks = [_mask([(i, 1) for i in flips]) for r in range(radius + 1)
             for flips in combinations(range(64), r)]
    return F.transform(F.array(*[F.lit(m).cast("long") for m in masks]),
                       lambda m: value.bitwiseXOR(m))


def link_fingerprints(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within ``distance`` bits.

    ``prints`` has distinct ``fingerprint`` longs, each with an ``id``. Pairs in
    ordinary buckets are linked directly, those in large ones through a common
    neighbour, so an edge joins fingerprints of one group, not always a pair
    within the distance.
    """
    ring = _segments(distance)
    n = len(ring)
    budget = [length * distance // n for length in range(1, n + 1)]
    equal = max(1, sum(b == 0 for b in budget))
    chain = lambda start, length: [ring[(start + i) % n] for i in range(length)]
    keyed = prints.select("id", "fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(_mask(chain(i, equal))) for i in range(n)])).alias("ring", "key"))
    # Beyond this size a member has more partners in its bucket than neighbours around it.
    radius = (distance + 1) // 2
    most = 2 * sum(comb(64, r) for r in range(radius + 1))
    sizes = keyed.groupBy("ring", "key").count().filter("count > 1")
    large = sizes.filter(F.col("count") > most)
    small = keyed.join(sizes.filter(F.col("count") <= most), ["ring", "key"])
    other = small.select("ring", "key", F.col("id").alias("b"), F.col("fingerprint").alias("other"))
    pairs = small.join(other, ["ring", "key"]).filter(F.col("fingerprint") < F.col("other"))
    differ = F.col("fingerprint").bitwiseXOR(F.col("other"))
    within = F.bit_count(differ) <= distance
    for start in range(n):
        for length in range(equal + 1, n):
            if budget[length - 1] < distance:
                within = ((F.col("ring") != start) | (F.bit_count(differ.bitwiseAND(
                    _mask(chain(start, length)))) <= budget[length - 1])) & within
    direct = pairs.filter(within).select(F.col("id").alias("a"), "b")
    crowded = keyed.join(large, ["ring", "key"], "left_semi").select("id", "fingerprint").distinct()
    near = crowded.select("id", F.explode(_around(F.col("fingerprint"), radius)).alias("point"))
    far = near if distance % 2 == 0 else crowded.select(
        "id", F.explode(_around(F.col("fingerprint"), distance // 2)).alias("point"))
    hubs = near.groupBy("point").agg(F.min("id").alias("a"), F.count("*").alias("n"))
    if distance % 2 == 0:
        through = near.join(hubs.filter("n > 1"), "point").filter("a != id").select("a", F.col("id").alias("b"))
    else:
        through = near.join(far.withColumnRenamed("id", "a"), "point").filter("a != id").select(
            "a", F.col("id").alias("b"))
    return direct.unionByName(through).distinct()


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    component_id is the smallest doc_id reachable over links of at most
    ``distance`` bits, the document's own included. Words are split at ASCII
    white space and lower-cased in A-Z. Null, empty and blank texts have
    fingerprint 0, which links like any other. A text shorter than a shingle is
    one shingle. Rows with a null doc_id take part through their fingerprint
    only: they get the component of an equal fingerprint, or null. Repeated rows
    each keep a row; an empty table gives none. Other columns are ignored.
    """
    marked = store_stage(with_fingerprints(docs, doc_id, text, shingle), "simhash")
    prints = store_stage(marked.groupBy("fingerprint").agg(F.min(doc_id).alias("id"))
                         .filter("id is not null"), "simhash-distinct")
    groups = connected_components(link_fingerprints(prints, distance))
    placed = prints.join(groups, prints["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return marked.join(placed, "fingerprint", "left").select(doc_id, "fingerprint", "component_id")
