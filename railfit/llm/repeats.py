"""Remove long strings that occur more than once in a corpus, byte for byte.

All occurrences of a repeated string have to meet in one place to be found. For
that, every string of ``length`` bytes is filed under its anchor: the position
in it whose next ``ANCHOR`` bytes hash lowest. Equal strings have equal anchors.
Consecutive strings with one anchor form a segment, so a text becomes a few
segments, and only segments with equal anchors can share a string.

* A segment whose anchor occurs once is unique, and is dropped.
* Where all segments of an anchor are copies of one text, they are repeated as a
  whole.
* The others are gathered by anchor, one copy of each, into blocks. A run-length
  Burrows-Wheeler index of the block gives matching statistics, which mark the
  strings that start anywhere else in it.
* An anchor with more different text than a block holds (a passage within very
  many pages) is settled by counting the hashes of its strings instead, which
  Spark pre-aggregates and spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railfit.llm.run_index import MAX_BYTES, matching_statistics
from railfit.llm.text_blocks import text_blocks
from railfit.sinks.files import store_stage

LENGTH = 400
ANCHOR = 32
_PIECE = 1 << 20
_AT = np.uint64((1 << 21) - 1)
_MIX, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_SEGMENT = pa.struct([("anchor", pa.int64()), ("body", pa.int64()), ("start", pa.int64()), ("size", pa.int32())])
_SPANS = "array<struct<start:bigint,end:bigint>>"


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each position."""
    n = len(data) - ANCHOR + 1
    eight = np.ndarray((len(data) - 7,), "<u8", data.tobytes(), strides=(1,))
    h = np.zeros(n, np.uint64)
    for i in range(0, ANCHOR, 8):
        h = (h ^ (h >> np.uint64(29))) * _MIX + eight[i:i + n]
    h = (h ^ (h >> np.uint64(32))) * _STEP
    return h ^ (h >> np.uint64(29))


def _segments(data: np.ndarray, offsets: np.ndarray, length: int):
    """(text, anchor hash, start, end) arrays of a block's segments, offsets into the block."""
    hashes = _anchor_hashes(data)
    # The position in the low bits makes the leftmost of equal hashes the least.
    least = (hashes & ~_AT) | np.arange(len(hashes), dtype=np.uint64)
    width, done = length - ANCHOR + 1, 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    starts = np.flatnonzero(np.arange(len(least)) + length <= offsets[1:][text_of])
    if not len(starts):  # only texts shorter than ``length``
        return (np.zeros(0, np.int64),) * 4
    at = (least[starts] & _AT).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(first[1:], len(at)) - 1
    return text_of[starts[first]], hashes[at[first]].view(np.int64), starts[first], starts[last] + length


def _text_segments(column: pa.Array, length: int) -> Iterator[list[dict]]:
    """Each text's segments, with a hash of their bytes."""
    for _, data, offsets in text_blocks(column, _PIECE):
        found: list[list[dict]] = [[] for _ in offsets[1:]]
        # A text longer than a piece is read in pieces that overlap by all but one start.
        for lo in range(0, max(len(data) - length + 1, 0), _PIECE):
            piece = data[lo:lo + _PIECE + length - 1] if len(offsets) == 2 else data
            bounds = np.array([0, len(piece)]) if len(offsets) == 2 else offsets
            raw = piece.tobytes()
            for text, anchor, a, b in zip(*(x.tolist() for x in _segments(piece, bounds, length))):
                found[text].append({"anchor": anchor, "size": b - a, "start": lo + a - int(offsets[text]),
                                    "body": xxhash.xxh3_64_intdigest(raw[a:b]) - (1 << 63)})
            if len(offsets) > 2:
                break
        yield from found


def _runs(marked: np.ndarray, length: int) -> list[dict]:
    """Spans of the strings that start at the marked positions."""
    edge = np.flatnonzero(np.diff(np.concatenate([[0], marked.astype(np.int8), [0]])))
    return [{"start": a, "end": b + length - 1} for a, b in zip(edge[::2].tolist(), edge[1::2].tolist())]


def _indexed(length: int):
    """mapInArrow function: repeated spans of segments that arrive sorted by anchor."""
    def flush(rows):
        stats = matching_statistics([text for _, _, text in rows])
        at, spans = 0, []
        for _, _, text in rows:
            spans.append(_runs(stats[at:at + len(text)] >= length, length))
            at += len(text) + 1
        anchors, bodies, _ = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(anchors, pa.int64()), pa.array(bodies, pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            ["anchor", "body", "spans"])

    def index(batches):
        block, group, held = [], [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if group and row[0] != group[0][0]:
                    block, group = block + group, []
                held += len(row[2]) + 1
                if held > MAX_BYTES and block:
                    yield flush(block)
                    block, held = [], sum(len(r[2]) + 1 for r in group) + len(row[2]) + 1
                group.append(row)
        if block or group:
            yield flush(block + group)

    return index


def _counted(crowded: DataFrame, length: int) -> DataFrame:
    """(anchor, body, spans) for segments of anchors too large for a block."""
    def strings(batches):
        for batch in batches:
            for anchor, body, text in zip(*(c.to_pylist() for c in batch.columns)):
                n = len(text) - length + 1
                codes = [xxhash.xxh3_64_intdigest(text[i:i + length]) - (1 << 63) for i in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([anchor] * n, pa.int64()), pa.array([body] * n, pa.int64()),
                     pa.array(range(n), pa.int64()), pa.array(codes, pa.int64())], ["anchor", "body", "at", "code"])

    each = crowded.mapInArrow(strings, "anchor bigint, body bigint, at bigint, code bigint")
    twice = each.groupBy("code").count().filter("count > 1")
    return each.join(twice, "code").groupBy("anchor", "body").agg(F.collect_list(
        F.struct(F.col("at").alias("start"), (F.col("at") + length).alias("end"))).alias("spans"))


def _merged(spans):
    """Sorted, overlapping or touching spans joined."""
    def add(done, s):
        last = F.element_at(done, -1)
        grown = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))))
        return F.when((F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= s["start"]), grown).otherwise(
            F.concat(done, F.array(s)))
    return F.aggregate(F.array_sort(spans), F.array().cast(_SPANS), add)


def find_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with ``repeats``: the UTF-8 byte spans covered by repeated strings.

    A string of ``length`` bytes is repeated when it also starts anywhere else,
    in the same text or another; every occurrence is marked, overlapping ones
    too. Spans are maximal, ascending and end exclusive. Null texts and texts
    shorter than ``length`` have none. All rows and columns are kept (a column
    named ``repeats`` is replaced); rows that repeat a whole text mark each other.
    """
    # Two hashes with different seeds: one of 64 bits would name two texts alike in a large corpus.
    own = [F.col(f"`{c}`") for c in (doc_id, text)]
    key = F.struct(F.xxhash64(*own).alias("a"), F.xxhash64(*own[::-1]).alias("b"))

    def scan(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(_text_segments(batch.column(1), length), pa.list_(_SEGMENT))],
                ["row", "segments"])

    cut = store_stage(docs.select(key.alias("row"), F.col(f"`{text}`")).mapInArrow(
        scan, "row struct<a:bigint,b:bigint>, segments array<struct<anchor:bigint,body:bigint,start:bigint,size:int>>")
        .filter(F.size("segments") > 0), "segments")
    found = cut.select("row", F.inline("segments"))
    # Copies are merged before anything is gathered by anchor, however many there are.
    bodies = store_stage(found.groupBy("anchor", "body").agg(
        F.count("*").alias("copies"), F.min("size").alias("size"),
        F.min(F.struct("row", "start")).alias("at")), "segment-texts")
    anchors = store_stage(bodies.groupBy("anchor").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("bodies"),
        F.sum(F.col("size") + 1).alias("bytes")).filter("copies > 1"), "anchors")

    # One copy of each segment that shares its anchor with another text.
    wanted = (bodies.join(anchors.filter("bodies > 1").select("anchor", "bytes"), "anchor")
              .groupBy("at.row").agg(F.collect_list(F.struct(
                  "anchor", "body", "at.start", "size", "bytes")).alias("wanted")))
    sources = docs.select(key.alias("row"), F.col(f"`{text}`").cast("binary").alias("_text")).join(wanted, "row")

    def extract(batches):
        for batch in batches:
            for raw, segments in zip(batch.column(0), batch.column(1).to_pylist()):
                raw = memoryview(raw.as_buffer())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([s[k] for s in segments], pa.int64()) for k in ("anchor", "body", "bytes")]
                    + [pa.array([bytes(raw[s["start"]:s["start"] + s["size"]]) for s in segments], pa.binary())],
                    ["anchor", "body", "bytes", "segment"])

    # A text on several rows gives its segments several times; they are one copy.
    shared = store_stage(sources.dropDuplicates(["row"]).select("_text", "wanted").mapInArrow(
        extract, "anchor bigint, body bigint, bytes bigint, segment binary"), "shared-segments")
    fits = F.col("bytes") <= MAX_BYTES
    searched = (shared.filter(fits).select("anchor", "body", "segment").repartition("anchor")
                .sortWithinPartitions("anchor").mapInArrow(_indexed(length), f"anchor bigint, body bigint, spans {_SPANS}"))
    counted = _counted(shared.filter(~fits).select("anchor", "body", "segment"), length)
    partly = searched.unionByName(counted).filter(F.size("spans") > 0)

    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("start"), F.col("size").cast("bigint").alias("end")))
    copied = bodies.filter("copies > 1").select("anchor", "body", whole.alias("spans"))
    spans = F.transform("spans", lambda s: F.struct(
        (s["start"] + F.col("start")).alias("start"), (s["end"] + F.col("start")).alias("end")))
    marks = (found.join(partly.unionByName(copied), ["anchor", "body"]).select("row", spans.alias("spans"))
             .groupBy("row").agg(_merged(F.flatten(F.collect_set("spans"))).alias("repeats")))
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "repeats"]
    return docs.select(*kept, key.alias("_row")).join(marks.withColumnRenamed("row", "_row"), "_row", "left").select(
        *kept, F.coalesce("repeats", F.array().cast(_SPANS)).alias("repeats"))


def without_repeats(text, repeats):
    """Column: the bytes of ``text`` outside the ascending spans ``repeats``."""
    raw = text.cast("binary")
    ends = F.concat(F.array(F.lit(0).cast("bigint")), F.transform(repeats, lambda s: s["end"]))
    starts = F.concat(F.transform(repeats, lambda s: s["start"]), F.array(F.octet_length(raw).cast("bigint")))
    parts = F.zip_with(ends, starts, lambda a, b: F.hex(F.substring(raw, (a + 1).cast("int"), (b - a).cast("int"))))
    return F.unhex(F.array_join(parts, ""))
