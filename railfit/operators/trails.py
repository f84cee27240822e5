"""Map lines: stitch labelled segments into trails, weigh and simplify them.

Stitching is an Euler partition of each label's undirected multigraph,
computed in parallel (after Atallah and Vishkin's pairing idea) instead of
walking one label's network in one process:

1. At each (label, node), the edge ends are numbered in edge order and paired
   1-2, 3-4, ...; an odd end stays unpaired and ends a trail there. The
   numbering splits a busy node over many tasks.
2. The pairing gives every directed edge at most one successor: arriving at
   a node through one end, leave through its partner end. Directed edges form
   chains (paths or cycles); every undirected edge appears in exactly two
   mirrored chains.
3. All chains are ranked together by list contraction (``chains.py``), which gives
   each edge its distance to the end of its chain and the chain's smallest edge. Of
   each mirrored pair, the chain that runs this edge forward is kept; a ring opens
   before it.
4. The points are collected in order per chain.

A trail is one row; a caller may set ``max_edges`` to split longer ones into
consecutive pieces, which still use every edge exactly once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railfit.functions.geometry import POINT_TYPE, squared_step_sum
from railfit.operators.chains import rank_chains
from railfit.operators.joins import number_within_groups
from railfit.sinks.files import store_stage

COORDS = ["latitude_start", "longitude_start", "latitude_end", "longitude_end"]


def _directed_elements(edges: DataFrame) -> DataFrame:
    """code = 2*eid + dir (dir 0: a->b), with the code of its successor.

    An end is 2*eid + side (side 0: a). Travelling forward arrives through side 1 and
    leaves through side 0, so an edge that arrives through an end has the code of its
    edge's other end, and one that leaves through an end has that end's own.
    """
    ends = (edges.select("gauge_label", F.col("a").alias("node"), (F.col("eid") * 2).alias("end"))
            .unionByName(edges.select("gauge_label", F.col("b").alias("node"), (F.col("eid") * 2 + 1).alias("end"))))
    pair = F.floor((F.col("_k") + 1) / 2).alias("_pair")
    pairs = (number_within_groups(ends, ["gauge_label", "node"], ["end"], "_k")
             .groupBy("gauge_label", "node", pair).agg(F.min("end").alias("e1"), F.max("end").alias("e2")))
    element = lambda arrives, leaves: F.struct(F.col(arrives).bitwiseXOR(1).alias("code"), leaves.alias("succ"))
    both = F.array(element("e1", F.col("e2")), element("e2", F.col("e1")))
    alone = F.array(element("e1", F.lit(None).cast("long")))
    return pairs.select(F.inline(F.when(F.col("e1") < F.col("e2"), both).otherwise(alone)))


def stitch_trails(segments: DataFrame, max_edges: int | None = None) -> DataFrame:
    """Chain each label's segments into trails that use every edge once.

    ``segments`` has the coordinate quadruple, gauge_label and area_m2 (one
    row per edge). Output: gauge_label, trail_id, line (points x = lon,
    y = lat), value (the label's area_m2), weight (sum of squared steps).
    """
    edges = store_stage(segments.select(
        "gauge_label",
        F.struct(F.col("longitude_start").alias("x"), F.col("latitude_start").alias("y")).alias("a"),
        F.struct(F.col("longitude_end").alias("x"), F.col("latitude_end").alias("y")).alias("b"),
        F.col("area_m2").alias("value"))
        .withColumn("eid", F.monotonically_increasing_id()), "trails")
    # Of a chain and its mirror image, one has its smallest edge forward.
    ranked = rank_chains(_directed_elements(edges)).filter(F.col("least") % 2 == 0)
    steps = (ranked.withColumn("eid", F.shiftright("code", 1)).join(edges, "eid")
             .withColumn("_fwd", F.col("code") % 2 == 0)
             .select("gauge_label", "code", "chain", "dist", "value",
                     F.when(F.col("_fwd"), F.col("a")).otherwise(F.col("b")).alias("p"),
                     F.when(F.col("_fwd"), F.col("b")).otherwise(F.col("a")).alias("q"))
             .withColumn("piece", F.lit(0) if max_edges is None
                         else (F.col("dist") / max_edges).cast("long")))
    trails = steps.groupBy("gauge_label", "chain", "piece").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("dist")).alias("k"), F.col("p").alias("p"))))
        .alias("_starts"),
        F.min_by("q", "dist").alias("_end"),
        F.min_by("code", "dist").alias("trail_id"),
        F.max("value").alias("value"))
    line = F.concat(F.transform("_starts", lambda s: s["p"]), F.array("_end"))
    return (trails.select("gauge_label", "trail_id", line.alias("line"), "value")
            .withColumn("weight", squared_step_sum(F.col("line"))))


def trail_weights(trails: DataFrame) -> DataFrame:
    """Sum of squared step lengths per trail, in square degrees."""
    return trails.select("gauge_label", "trail_id",
                         squared_step_sum(F.col("line")).alias("weight"))


def _simplify_indices(xs: np.ndarray, ys: np.ndarray, tol: float, radial: bool) -> list[int]:
    """1-based indices kept by the radial pass then Douglas-Peucker."""
    n = len(xs)
    if n <= 2:
        return list(range(1, n + 1))
    tol2 = tol * tol
    if radial:
        keep = [0]
        for i in range(1, n - 1):
            dx, dy = xs[i] - xs[keep[-1]], ys[i] - ys[keep[-1]]
            if dx * dx + dy * dy > tol2:
                keep.append(i)
        keep.append(n - 1)
    else:
        keep = list(range(n))
    idx = np.asarray(keep)
    px, py = xs[idx], ys[idx]
    m = len(idx)
    marked = np.zeros(m, dtype=bool)
    marked[0] = marked[-1] = True
    stack = [(0, m - 1)]
    while stack:
        first, last = stack.pop()
        if last - first < 2:
            continue
        ax, ay, bx, by = px[first], py[first], px[last], py[last]
        sx, sy = px[first + 1:last], py[first + 1:last]
        vx, vy = bx - ax, by - ay
        seg2 = vx * vx + vy * vy
        if seg2 > 0:
            t = np.clip(((sx - ax) * vx + (sy - ay) * vy) / seg2, 0.0, 1.0)
        else:
            t = np.zeros_like(sx)
        dx, dy = sx - (ax + t * vx), sy - (ay + t * vy)
        d2 = dx * dx + dy * dy
        j = int(np.argmax(d2))  # first index of the greatest distance
        if d2[j] > tol2:
            mid = first + 1 + j
            marked[mid] = True
            stack.append((first, mid))
            stack.append((mid, last))
    return [int(i) + 1 for i in idx[marked]]


def simplify_trails(trails: DataFrame, tolerance: float = 0.001,
                    radial: bool = True) -> DataFrame:
    """Thin each trail: radial-distance pass, then Douglas-Peucker.

    The per-line recursion runs in an Arrow-batched pandas UDF that returns
    the kept vertex positions; Spark then picks those vertices. Other columns stay.
    """
    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def kept(xs: pd.Series, ys: pd.Series) -> pd.Series:
        return pd.Series([_simplify_indices(np.asarray(x, dtype=float), np.asarray(y, dtype=float),
                                            tolerance, radial) for x, y in zip(xs, ys)])

    idx = kept(F.transform("line", lambda p: p["x"]), F.transform("line", lambda p: p["y"]))
    points = F.transform("_idx", lambda i: F.element_at("line", i)).cast(T.ArrayType(POINT_TYPE))
    return trails.withColumn("_idx", idx).withColumn("line", points).drop("_idx")
