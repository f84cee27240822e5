"""Rank the elements of many linked lists by contraction, as rounds of Spark aggregations.

Each round takes out the elements whose hash, new in every round, exceeds that of both
neighbours. No two neighbours go at once, and about a third of a long list goes. Those
that stay are linked across the gaps and remember how many steps a link has become, so
every round writes less than the one before. What is left at last fits in one task.
Then the rounds are played back: an element is as far from the end as the neighbour
that it pointed to, plus the steps between them. All rounds together read and write a
few times the size of the lists, however long a single list is.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railfit.sinks.files import store_stage

AT_ONCE = 1 << 16  # so few elements are ranked by one task
_NONE = -1
_PLACED = "code bigint, chain bigint, place bigint, least bigint, since bigint, size bigint"


def _neighbours(links: DataFrame) -> DataFrame:
    """Each element with both neighbours.

    ``steps`` lead from it to ``succ``. ``least`` is the smallest element between
    ``pred`` and here, this one included, and ``since`` its steps to here.
    """
    here = links.select("code", F.lit(None).cast("long").alias("pred"), F.col("succ").cast("long").alias("succ"))
    there = links.filter(F.col("succ").isNotNull()).select(
        F.col("succ").alias("code"), F.col("code").alias("pred"), F.lit(None).cast("long").alias("succ"))
    return here.unionByName(there).groupBy("code").agg(
        F.coalesce(F.max("pred"), F.lit(_NONE)).alias("pred"), F.coalesce(F.max("succ"), F.lit(_NONE)).alias("succ")
    ).select("code", "pred", "succ", F.lit(1).cast("long").alias("steps"), F.col("code").alias("least"),
             F.lit(0).cast("long").alias("since"))


def _alone() -> Column:
    """True for what is left of a whole list, or of a ring."""
    return (F.col("succ") == F.col("code")) | ((F.col("succ") == _NONE) & (F.col("pred") == _NONE))


def _leaves(turn: int) -> Column:
    """True for elements that this round takes out; the last of a list stays."""
    rank = lambda c: F.xxhash64(F.col(c), F.lit(turn))
    return (~_alone() & (F.col("succ") != _NONE) & (rank("code") > rank("succ"))
            & ((F.col("pred") == _NONE) | (rank("code") > rank("pred"))))


def _contracted(state: DataFrame, turn: int) -> DataFrame:
    """The elements that stay, linked across those that leave."""
    def row(code, **known):
        names = ("pred", "succ", "new_pred", "new_succ", "steps", "least", "since")
        return F.struct(F.col(code).alias("code"), *[known.get(n, F.lit(None)).cast("long").alias(n) for n in names])

    c = F.col
    stays = F.array(row("code", **{n: c(n) for n in ("pred", "succ", "steps", "least", "since")}))
    tells = F.array(row("pred", new_succ=c("succ"), steps=c("steps")),
                    row("succ", new_pred=c("pred"), least=c("least"), since=c("since") + c("steps")))
    told = state.filter(~_alone()).select(F.inline(F.when(_leaves(turn), tells).otherwise(stays)))
    return told.filter(c("code") != _NONE).groupBy("code").agg(
        F.coalesce(F.max("new_pred"), F.max("pred")).alias("pred"),
        F.coalesce(F.max("new_succ"), F.max("succ")).alias("succ"), F.sum("steps").alias("steps"),
        F.min("least").alias("least"), F.min_by("since", "least").alias("since"))


def _place_rest(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rank whole lists one after the other."""
    rows = {r.code: r for part in parts for r in part.itertuples(index=False)}
    out = []
    # Lists from their first element, then rings from any.
    for start in [c for c, r in rows.items() if r.pred == _NONE] + list(rows):
        walk = []
        while start in rows:
            walk.append(rows.pop(start))
            start = walk[-1].succ
        if not walk:
            continue
        ring = start != _NONE
        if ring:
            walk.append(walk.pop(0))
        place, places = 0, [0]
        for r in reversed(walk[:-1]):
            place += r.steps
            places.append(place)
        least, since = min((r.least, r.since + p) for r, p in zip(reversed(walk), places))
        size = place + walk[-1].steps if ring else None
        out += [(r.code, walk[-1].code, p, least, since, size) for r, p in zip(reversed(walk), places)]
    yield pd.DataFrame(out, columns=[c.split()[0] for c in _PLACED.split(", ")]).astype({"size": "Int64"})


def rank_chains(links: DataFrame, at_once: int = AT_ONCE) -> DataFrame:
    """(code, chain, least, dist) for every element of the lists in ``links``.

    ``links`` has one row per element: ``code``, 0 or more, and ``succ``, the element
    after it, or null at the end. No element comes after two others. ``chain`` is the same
    within a list, ``least`` its smallest element and ``dist`` the steps to its end.
    A ring is opened before its smallest element. No rows give no rows.
    """
    state, states = store_stage(_neighbours(links), "chains"), []
    while state.count() > at_once:
        states.append(state)
        state = store_stage(_contracted(state, len(states)), "chains")
    placed = store_stage(state.coalesce(1).mapInPandas(_place_rest, _PLACED), "chains")
    for turn in range(len(states), 0, -1):
        state = states[turn - 1]
        whole = state.filter(_alone()).select(
            "code", F.col("code").alias("chain"), F.lit(0).cast("long").alias("place"), "least", "since",
            F.when(F.col("succ") != _NONE, F.col("steps")).alias("size"))
        left = state.filter(_leaves(turn)).select(F.col("code").alias("own"), F.col("succ").alias("code"), "steps")
        back = left.join(placed, "code").select(
            F.col("own").alias("code"), "chain", (F.col("place") + F.col("steps")).alias("place"), "least", "since", "size")
        placed = store_stage(placed.unionByName(whole).unionByName(back), "chains")
    return placed.select("code", "chain", "least", F.when(F.col("size").isNull(), F.col("place")).otherwise(
        F.pmod(F.col("place") - F.col("since") - 1, F.col("size"))).alias("dist"))
