"""Rank documents for texts by the terms that they share.

``write_index`` stores every document in an index: Parquet rows that each hold a
block of documents as a K2-treap (``impact_grid``) over their terms.
``search_index`` finds the best documents for each of a table of items, an item's
terms weighing more the fewer documents hold them. All arithmetic but a weight's
logarithm is on integers, so scores are the same however the work is split.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railfit.llm.impact_grid import Grid, pack_grid
from railfit.llm.text_blocks import IS_WORD, text_blocks, word_bounds, word_hashes
from railfit.sinks.files import store_stage

BLOCK_TERMS = 1 << 16  # terms in a block of documents, unless its last text is longer
ROW_GROUP_BYTES = 4 << 20  # of the index; a task holds a whole row group, packed and unpacked
ITEM_BATCH_TERMS = 1 << 18  # terms of the items that are searched for together
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if IS_WORD[b] else 32 for b in range(256))
_NO_ID = np.iinfo(np.int64).min


def split_terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(_FOLDED).split()


def _totals(docs: DataFrame) -> tuple[int, int]:
    """How many documents hold a term, and how many terms they hold together."""
    def measure(batches):
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                starts, _ = word_bounds(IS_WORD[data], offsets)
                sizes = np.diff(np.searchsorted(starts, offsets))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int((sizes > 0).sum())]), pa.array([len(starts)])], ["docs", "terms"])

    found = docs.select("text").mapInArrow(measure, "docs bigint, terms bigint").agg(F.sum("docs"), F.sum("terms")).first()
    return found[0] or 0, found[1] or 0


def write_index(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> str:
    """Index whole texts of ``docs`` in the new folder ``path``; returns ``path``.

    ``doc_id`` is an integer column. Texts that are null or hold no term are in no
    list of results. Rows with equal or null doc_id are documents of their own.
    """
    docs = docs.select(F.col(f"`{doc_id}`").cast("bigint").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    n_docs, n_terms = _totals(docs)

    def packed(held):
        """One row of the index from (doc_ids, terms a text, term hashes, terms' texts) of several texts."""
        ids, sizes = (np.concatenate(x) for x in list(zip(*held))[:2])
        hashes, first, term = np.unique(np.concatenate([h for _, _, h, _ in held]), return_index=True, return_inverse=True)
        cells, tf = np.unique(term * len(ids) + np.repeat(np.arange(len(ids)), sizes), return_counts=True)
        term, column = np.divmod(cells, len(ids))
        held_by = np.bincount(term)
        order = np.argsort(-held_by, kind="stable")  # frequent terms in neighbouring rows
        row = np.empty(len(order), np.int64)
        row[order] = np.arange(len(order))
        length = 50 + 50 * sizes * n_docs // n_terms
        depth, quarters, gaps = pack_grid(row[term], column, 1_000_000_000 * tf // (1000 * tf + 20 * length[column]))
        ends = np.cumsum([0] + [len(h) for _, _, h, _ in held])
        first = first[order]
        part = np.searchsorted(ends, first, "right") - 1
        terms = [held[p][3](i) for p, i in zip(part.tolist(), (first - ends[part]).tolist())]
        return pa.RecordBatch.from_arrays(
            [pa.array([ids], pa.list_(pa.int64())), pa.array([terms], pa.list_(pa.binary())),
             pa.array([held_by[order]], pa.list_(pa.int64())), pa.array([depth], pa.int32()),
             pa.array([quarters], pa.binary()), pa.array([gaps], pa.binary())],
            ["doc_ids", "terms", "held_by", "depth", "quarters", "shortfalls"])

    def index(batches):
        held, size = [], 0
        for batch in batches:
            ids = batch.column(0).fill_null(_NO_ID).to_numpy()
            for at, data, offsets in text_blocks(batch.column(1)):
                starts, ends = word_bounds(IS_WORD[data], offsets)
                sizes = np.diff(np.searchsorted(starts, offsets))
                if not len(starts):
                    continue
                term = lambda i, data=data, starts=starts, ends=ends: data[starts[i]:ends[i]].tobytes().lower()
                own = np.flatnonzero(sizes)
                held.append((ids[at + own], sizes[own], word_hashes(data, starts, ends), term))
                size += len(starts)
                if size >= BLOCK_TERMS:
                    yield packed(held)
                    held, size = [], 0
        if held:
            yield packed(held)

    (docs.mapInArrow(
        index, "doc_ids array<bigint>, terms array<binary>, held_by array<bigint>, depth int, "
               "quarters binary, shortfalls binary")
     .write.options(**{"parquet.block.size": ROW_GROUP_BYTES,
                       # Blocks are large: by default, sizes are looked at after a hundred rows only.
                       "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1})
     .parquet(path))
    return path


class _Best:
    """The ``k`` best (score, doc_id) found so far for one item."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> int:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.k:
            self.least = max(1, int(self.scores[-1]))
        return self.least


def _searched(index: DataFrame, items: list[tuple[int, dict[bytes, int]]], k: int) -> DataFrame:
    """(item, doc_id, score): each task's best documents for items given as term weights."""
    names = sorted({term for _, weights in items for term in weights})
    place = {term: i for i, term in enumerate(names)}
    items = [(item, np.array([place[t] for t in weights]), np.array(list(weights.values()))) for item, weights in items]

    def search(batches):
        best, wanted = {item: _Best(k) for item, *_ in items}, pa.array(names, pa.binary())
        for batch in batches:
            for i in range(batch.num_rows):
                ids, terms, depth, quarters, gaps = (batch.column(c)[i] for c in range(5))
                ids, grid = ids.values.to_numpy(), Grid(depth.as_py(), quarters.as_py(), gaps.as_py())
                rows = pc.index_in(wanted, terms.values).fill_null(-1).to_numpy()
                for item, places, weights in items:
                    row = rows[places]
                    here = row >= 0
                    if here.any():
                        mine = best[item]
                        grid.search(row[here], weights[here], lambda c, s, mine=mine: mine.add(ids[c], s), mine.least)
        for item, mine in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([item] * len(mine.ids), pa.int64()), pa.array(mine.ids, mask=mine.ids == _NO_ID),
                 pa.array(mine.scores)], ["item", "doc_id", "score"])

    return index.select("doc_ids", "terms", "depth", "quarters", "shortfalls").mapInArrow(
        search, "item bigint, doc_id bigint, score bigint")


def search_index(spark: SparkSession, path: str, items: DataFrame, k: int = 50,
                 item_id: str = "item_id", text: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents that score highest for each item.

    Equal scores rank by ascending doc_id, a null one first; documents without a
    shared term of some weight are left out. Items go to all blocks of the index in
    batches of bounded size. Rows that repeat an item's id and text count once; an
    id with several texts has a list for each. A null text finds nothing.
    """
    index = spark.read.parquet(path)
    own = items.select(F.col(f"`{item_id}`").alias("item_id"), F.col(f"`{text}`").cast("binary").alias("text"))
    own = store_stage(own.distinct().withColumn("item", F.monotonically_increasing_id()), "search-items")

    def split(batches):
        for batch in batches:
            for item, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                terms = list(set(split_terms(value or b"")))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item] * len(terms), pa.int64()), pa.array(terms, pa.binary())], ["item", "term"])

    terms = own.select("item", "text").mapInArrow(split, "item bigint, term binary")
    n_docs = index.agg(F.sum(F.size("doc_ids"))).first()[0] or 0
    held = (index.select(F.explode(F.arrays_zip("terms", "held_by")).alias("t")).select("t.terms", "t.held_by")
            .join(terms.select(F.col("term").alias("terms")).distinct(), "terms", "left_semi")
            .groupBy("terms").agg(F.sum("held_by").alias("held_by")))
    weighed = store_stage(terms.join(held.withColumnRenamed("terms", "term"), "term").groupBy("item").agg(
        F.collect_list(F.struct("term", "held_by")).alias("terms")), "search-terms")

    found, batch, size = [], [], 0
    for row in weighed.toLocalIterator():
        if batch and size + len(row.terms) > ITEM_BATCH_TERMS:
            found.append(_searched(index, batch, k))
            batch, size = [], 0
        batch.append((row["item"], {bytes(t): math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
                                    for t, n in row.terms}))
        size += len(row.terms)
    found.append(_searched(index, batch, k))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    best = reduce(DataFrame.unionByName, found).withColumn("rank", rank).filter(F.col("rank") <= k)
    return best.join(own.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
