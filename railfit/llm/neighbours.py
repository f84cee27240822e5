"""Approximate nearest neighbours by multiprobe p-stable hashing.

A hash table projects vectors onto a few random normal directions and cuts each
projection into slots; the slots together name a bucket. How far a neighbour at
some distance lands from a query along a direction is normally distributed, so
the chance that it lies in a given bucket is known. A query visits buckets in
descending order of that chance until the chances add up to the wanted recall,
in each of several tables, and exact distances rank what it finds there.

Queries and vectors meet bucket by bucket. A crowded bucket is dealt over several
tasks and each compares its part as one block, keeping its nearest vectors only,
so pairs are never written out. Copies of a vector are looked at once.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railfit.sinks.files import store_stage

TABLES = 2
RECALL = 0.97
SAMPLE = 4096  # vectors from which neighbour distances are estimated
BUCKET = 2048  # vectors wanted in a bucket
BLOCK = 4096   # vectors of a bucket compared in one task
_SLOT_BITS = 1.5  # what one projection tells, with slots of one standard deviation and a half


@dataclass
class Tables:
    """Random projections of each hash table, and how far a query looks around itself."""

    directions: np.ndarray  # (tables, projections, dimensions)
    shifts: np.ndarray      # (tables, projections), in slots
    width: float            # of a slot
    radius: float           # distance of the farthest wanted neighbours
    share: float            # of those neighbours that one table has to find

    def places(self, table: int, vectors: np.ndarray) -> np.ndarray:
        """Where vectors lie along each direction, in slots."""
        return vectors @ self.directions[table].T / self.width + self.shifts[table]

    def probes(self, place: np.ndarray) -> list[tuple[int, ...]]:
        """Buckets around a query's place, likeliest first, until they hold enough neighbours."""
        options = [_slots(x, self.width / self.radius) if self.radius else [(1.0, math.floor(x))] for x in place]
        found, left = [], self.share
        # Each entry moves one direction of an earlier one to its next likely slot,
        # never one before the last moved, so no bucket comes twice.
        queue = [(-math.prod(o[0][0] for o in options), (0,) * len(options), 0)]
        while queue and left > 0:
            chance, ranks, moved = heapq.heappop(queue)
            found.append(tuple(o[r][1] for o, r in zip(options, ranks)))
            left += chance
            for i in range(moved, len(options)):
                r = ranks[i] + 1
                if r < len(options[i]):
                    heapq.heappush(queue, (chance * options[i][r][0] / options[i][r - 1][0],
                                           (*ranks[:i], r, *ranks[i + 1:]), i))
        return found


def _slots(x: float, steepness: float) -> list[tuple[float, int]]:
    """(chance, slot) along one direction, likeliest first; the rest has less than one in a million."""
    below = lambda edge: 0.5 * (1 + math.erf((edge - x) * steepness / math.sqrt(2)))
    reach = math.ceil(5 / steepness)
    slots = [(below(s + 1) - below(s), s) for s in range(math.floor(x) - reach, math.floor(x) + reach + 1)]
    return sorted((s for s in slots if s[0] > 1e-7), reverse=True)


def fit_tables(sample: np.ndarray, size: int, k: int, tables: int = TABLES, recall: float = RECALL,
               seed: int = 7) -> Tables:
    """Hash tables for ``size`` vectors like those of ``sample``, for the ``k`` nearest of each.

    The distance to look for is that of the neighbour in the sample that
    corresponds to the k-th among all vectors, for nineteen vectors in twenty.
    """
    n, dimensions = sample.shape
    nth = min(max(1, math.ceil(k * n / size)), n - 1)
    probe = sample[:512]
    squares = (probe ** 2).sum(1)[:, None] + (sample ** 2).sum(1) - 2 * probe @ sample.T
    nearest = np.sqrt(np.maximum(np.partition(squares, nth, axis=1)[:, nth], 0)) if n > 1 else np.zeros(1)
    random = np.random.default_rng(seed)
    projections = max(2, math.ceil(math.log2(max(size / BUCKET, 1)) / _SLOT_BITS))
    directions = random.standard_normal((tables, projections, dimensions))
    spread = float(np.sqrt(sample.var(0).sum())) or 1.0
    return Tables(directions, random.random((tables, projections)), 1.5 * spread,
                  float(np.quantile(nearest, 0.95)), 1 - (1 - recall) ** (1 / tables))


def _nearest(queries: np.ndarray, vectors: np.ndarray, ids: list[list[int]], k: int):
    """For each query the (distance, id) of its ``k`` nearest, all ids of a vector counted."""
    rough = (queries ** 2).sum(1)[:, None] + (vectors ** 2).sum(1) - 2 * queries @ vectors.T
    slack = 1e-9 * ((queries ** 2).sum(1) + (vectors ** 2).sum(1).max())
    nth = min(k, len(vectors)) - 1
    limit = np.partition(rough, nth, axis=1)[:, nth] + slack
    for query, row, most in zip(queries, rough, limit):
        near = np.flatnonzero(~(row > most))
        exact = np.sqrt(((vectors[near] - query) ** 2).sum(1)).tolist()
        yield heapq.nsmallest(k, ((d, i) for d, v in zip(exact, near.tolist()) for i in ids[v]))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 10, vec_id: str = "vec_id",
                       vector: str = "embedding", tables: int = TABLES, recall: float = RECALL) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors of each row where ``is_query`` holds.

    ``score`` is the Euclidean distance in double precision; equal ones rank by
    ascending id. A query's own id is no neighbour of it; all other rows are
    candidates, queries too. ``recall`` is the share of true neighbours to find.
    Rows with a null id and vectors that are null, empty, all zero or hold a null or
    non-finite number take no part, and vectors of different lengths never meet.
    Repeated rows count once; an id with several vectors is as near as its nearest.
    """
    own = F.col(f"`{vector}`").cast("array<double>")
    usable = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = (vectors.select(F.col(f"`{vec_id}`").cast("bigint").alias("id"), own.alias("v"), is_query.alias("asks"))
            .filter(F.col("id").isNotNull() & F.coalesce(usable, F.lit(False))))
    # Of equal vectors only the k + 1 smallest ids can be among anyone's nearest k.
    place = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    kept = rows.select("id", "v").distinct().withColumn("place", place).filter(F.col("place") <= k + 1)
    distinct = store_stage(kept.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids"))
                           .withColumn("row", F.monotonically_increasing_id()), "distinct-vectors")
    asked = store_stage(rows.filter("asks").select("id", "v").distinct().join(distinct.select("v", "row"), "v")
                        .select(F.col("id").alias("query_id"), "row"), "queries")
    found = None
    for length, size in distinct.groupBy(F.size("v")).count().collect():
        alike = distinct.filter(F.size("v") == length)
        part = _search(alike, asked.select("row").distinct(), size, k + 1, tables, recall)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    near = (asked.join(found, "row").filter("query_id != vec_id")
            .groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(distinct: DataFrame, asked: DataFrame, size: int, k: int, tables: int, recall: float) -> DataFrame:
    """(row, vec_id, score): up to ``k`` nearest in each part of a bucket, for the rows in ``asked``."""
    some = distinct.filter(F.pmod(F.xxhash64("v"), F.lit(size)) < SAMPLE).select("v").limit(SAMPLE).collect()
    hashing = fit_tables(np.array([r.v for r in some] or [distinct.first().v]), size, k, tables, recall)

    def hashed(probing):
        def apply(batches):
            for batch in batches:
                if not batch.num_rows:
                    continue
                flat = batch.column("v").flatten().to_numpy()
                matrix = flat.reshape(batch.num_rows, -1)
                for table in range(tables):
                    places = hashing.places(table, matrix)
                    buckets = [hashing.probes(p) for p in places] if probing else [
                        [tuple(p)] for p in np.floor(places).astype(int).tolist()]
                    at = np.repeat(np.arange(len(matrix)), [len(b) for b in buckets])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("row").take(pa.array(at)), pa.array([table] * len(at), pa.int32()),
                         pa.array([s for b in buckets for s in b], pa.list_(pa.int32()))], ["row", "table", "bucket"])
        return apply

    schema = "row bigint, table int, bucket array<int>"
    filed = store_stage(distinct.select("row", "v").mapInArrow(hashed(False), schema), "buckets")
    sizes = filed.groupBy("table", "bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    probes = (distinct.join(asked, "row", "left_semi").select("row", "v").mapInArrow(hashed(True), schema)
              .join(sizes, ["table", "bucket"])
              .select("row", "table", "bucket", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")))
    members = filed.join(sizes, ["table", "bucket"]).select(
        "row", "table", "bucket", F.pmod(F.xxhash64("row"), "parts").cast("int").alias("part"))

    packed = distinct.select("row", "v", "ids")
    both = (members.join(packed, "row").withColumn("asks", F.lit(False))
            .unionByName(probes.join(packed.select("row", "v", F.array().cast("array<bigint>").alias("ids")), "row")
                         .withColumn("asks", F.lit(True))))

    def compare(batches):
        block, here, vectors, ids = None, None, [], []
        for batch in batches:
            keys = list(zip(batch.column("table").to_pylist(), map(tuple, batch.column("bucket").to_pylist()),
                            batch.column("part").to_pylist(), batch.column("asks").to_pylist()))
            matrix = batch.column("v").flatten().to_numpy().reshape(batch.num_rows, -1)
            at = 0
            while at < len(keys):
                end = at + 1
                while end < len(keys) and keys[end] == keys[at]:
                    end += 1
                if keys[at][:3] != here:
                    here, vectors, ids, block = keys[at][:3], [], [], None
                if not keys[at][3]:
                    vectors.append(matrix[at:end])
                    ids += batch.column("ids").slice(at, end - at).to_pylist()
                elif vectors:
                    block = np.concatenate(vectors) if block is None else block
                    for lo in range(at, end, 256):
                        hi = min(lo + 256, end)
                        best = list(_nearest(matrix[lo:hi], block, ids, k))
                        counts = [len(b) for b in best]
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("row").slice(lo, hi - lo).take(pa.array(np.repeat(np.arange(hi - lo), counts))),
                             pa.array([i for b in best for _, i in b], pa.int64()),
                             pa.array([d for b in best for d, _ in b], pa.float64())], ["row", "vec_id", "score"])
                at = end

    keys = ["table", "bucket", "part"]
    near = (both.repartition(*keys).sortWithinPartitions(*keys, "asks")
            .mapInArrow(compare, "row bigint, vec_id bigint, score double"))
    return near.distinct()
