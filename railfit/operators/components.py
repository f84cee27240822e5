"""Connected components of an undirected graph, as rounds of Spark joins.

Each round merges every node into one of its neighbours or itself, whichever comes first
in an order that is new in every round (Bögeholz et al., "In-database connected component
analysis"). About half of a long line's nodes go at once, and more where nodes have many
neighbours, so all rounds together cost a few times the first one. What is left at last
fits in one task. Then the rounds are played back, from merged nodes to those that they
stand for.

Nodes are numbered first, so rounds only move numbers. The few busiest nodes are looked
up by broadcast, where the edges already are, so neither a busy node nor a large component
has to fit in one task. Each round is written to the shared checkpoint folder, which cuts
lineage.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railfit.sinks.files import store_stage

AT_ONCE = 1 << 16  # so few edges are joined up by one task
BUSY_EDGES = 1000  # a node with more edges is busy
BUSY_NODES = 100_000  # there are never more busy nodes: with more edges, it takes more to be one


def _looked_up(rows: DataFrame, column: str, names: DataFrame, size: int) -> DataFrame:
    """``rows`` of two columns, with the ``id`` in ``column`` replaced by its ``name``; ``n`` rows have it."""
    other = next(c for c in rows.columns if c != column)
    busy = F.col("n") > max(BUSY_EDGES, size // BUSY_NODES)
    few = F.broadcast(names.filter(busy).select(F.col("id").alias(column), F.col("name").alias("_few")))
    rest = names.filter(~busy).select(F.col("id").alias(column), F.lit(0).alias("_spread"), F.col("name").alias("_name"))
    # Rows that have their name already match nothing else and spread over all tasks.
    spread = F.when(F.col("_few").isNull(), 0).otherwise(F.pmod(F.hash(other), F.lit(BUSY_NODES)) + 1)
    return (rows.join(few, column, "left").withColumn("_spread", spread).join(rest, [column, "_spread"], "left")
            .select(F.coalesce("_few", "_name").alias(column), other))


def _merged(links: DataFrame, turn: int) -> DataFrame:
    """(id, name, n) for every node: the one that it merges into and its number of edges."""
    rank = lambda c: F.xxhash64(F.col(c), F.lit(turn))
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    first = both.groupBy("u").agg(F.min_by("v", rank("v")).alias("near"), F.count("*").alias("n"))
    return first.select(F.col("u").alias("id"), F.when(rank("near") < rank("u"), F.col("near")).otherwise(F.col("u")).alias("name"), "n")


def _different(links: DataFrame) -> DataFrame:
    return links.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _join_rest(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each node of the last few edges with one node that stands for its component."""
    above = {}

    def top(node: int) -> int:
        while above.setdefault(node, node) != node:
            above[node] = node = above[above[node]]
        return node

    for part in parts:
        for u, v in zip(part["u"].tolist(), part["v"].tolist()):
            above[top(u)] = top(v)
    yield pd.DataFrame([(node, top(node)) for node in list(above)], columns=["name", "top"], dtype="int64")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b", at_once: int = AT_ONCE) -> DataFrame:
    """(node, component) for every node of an edge; component is its smallest node.

    Edges may be repeated, in either direction, or loops; an edge with a null
    end is ignored. A node that has only loops is its own component. No edges
    give no rows.
    """
    ends = store_stage(edges.filter(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "components")
    nodes = store_stage(ends.select(F.explode(F.array("u", "v")).alias("id")).groupBy("id").agg(F.count("*").alias("n"))
                        .withColumn("name", F.monotonically_increasing_id()), "components")
    size = 2 * ends.count()
    links = store_stage(_looked_up(_looked_up(ends.filter("u > v"), "u", nodes, size), "v", nodes, size), "components")
    rounds = []
    while (count := links.count()) > at_once:
        merged = store_stage(_merged(links, len(rounds)), "components")
        rounds.append(merged)
        links = store_stage(_different(_looked_up(_looked_up(links, "u", merged, 2 * count), "v", merged, 2 * count)), "components")
    tops = store_stage(links.coalesce(1).mapInPandas(_join_rest, "name bigint, top bigint"), "components")
    for merged in reversed(rounds):
        tops = store_stage(merged.select("id", "name").join(tops, "name", "left")
                           .select(F.col("id").alias("name"), F.coalesce("top", "name").alias("top")), "components")
    member = store_stage(nodes.join(tops, "name", "left").select(
        F.col("id").alias("node"), F.coalesce("top", "name").alias("component")), "components")
    least = member.groupBy(F.col("component").alias("id")).agg(F.min("node").alias("name"), F.count("*").alias("n"))
    return _looked_up(member, "component", store_stage(least, "components"), size).select("node", "component")
