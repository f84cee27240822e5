"""K2-treap: a compressed quadtree over a term-document grid that keeps impact maxima.

A cell of the grid is one term in one document, with the impact that the term has
there. A quadtree halves rows (terms) and columns (documents) at each level and
stores only cells that hold something: four bits for which quarters do, and by
how much the largest impact inside falls short of that of the cell above.

A search walks down the rows of all its terms at once. A range of documents can
score no more than the sum of its terms' weighted maxima, so ranges are opened
in order of that bound until no open one can reach the results.
"""

from __future__ import annotations

import heapq
from itertools import count

import numpy as np

_BATCH = 128  # document ranges opened together


def _spread(x: np.ndarray) -> np.ndarray:
    """Put a zero bit before each of the low 31 bits of ``x``."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


def pack_grid(rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> tuple[int, bytes, bytes]:
    """(depth, quarters, shortfalls) of a grid; a (row, column) pair stands once at most."""
    depth = int(max(rows.max(initial=0), columns.max(initial=0), 1)).bit_length()
    cells = _spread(rows) << np.uint64(1) | _spread(columns)
    order = np.argsort(cells)
    cells, largest = cells[order], impacts[order].astype(np.int64)
    quarters, shortfalls = [], []
    for _ in range(depth):
        above = cells >> np.uint64(2)
        first = np.flatnonzero(np.diff(above, prepend=above[:1] + np.uint64(1)))
        most = np.maximum.reduceat(largest, first) if len(first) else largest
        sizes = np.diff(np.append(first, len(cells)))
        shortfalls.append((np.repeat(most, sizes) - largest).astype("<u4"))
        quarter = np.uint8(1) << (cells & np.uint64(3)).astype(np.uint8)
        quarters.append(np.bitwise_or.reduceat(quarter, first) if len(first) else quarter)
        cells, largest = above[first], most
    masks = np.concatenate(quarters[::-1])
    masks = np.append(masks, np.zeros(len(masks) % 2, np.uint8))
    # Bytes of equal significance stand together: the high ones are mostly zero, which compresses well.
    gaps = np.concatenate([largest.astype("<u4"), *shortfalls[::-1]])
    return depth, (masks[::2] | masks[1::2] << 4).tobytes(), gaps.view(np.uint8).reshape(-1, 4).T.tobytes()


class Grid:
    """A packed grid, opened for searches."""

    def __init__(self, depth: int, quarters: bytes, shortfalls: bytes):
        self.depth = depth
        packed = np.frombuffer(quarters, np.uint8)
        holds = (np.column_stack([packed & 15, packed >> 4]).reshape(-1, 1) >> np.arange(4, dtype=np.uint8)) & 1
        gaps = np.ascontiguousarray(np.frombuffer(shortfalls, np.uint8).reshape(4, -1).T).view("<u4").ravel()
        # ``below[4 * cell + quarter]`` is a cell of the next level. One more cell
        # at the end of each level stands for "nothing here".
        self.below, self.most = [], [np.append(gaps[:1], 0).astype(float)]
        at, size, seen = 0, len(gaps[:1]), len(gaps[:1])
        for _ in range(depth):
            held = holds[at:at + size].ravel().view(bool)
            at, size = at + size, int(held.sum())
            below = np.full(len(held) + 4, size, np.int32)
            below[:-4][held] = np.arange(size)
            self.below.append(below)
            above = np.repeat(self.most[-1][:-1], 4)[held]
            self.most.append(np.append(above - gaps[seen:seen + size], 0))
            seen += size

    def search(self, rows: np.ndarray, weights: np.ndarray, take, least: int) -> None:
        """Find the columns with the highest sum of ``weights`` times impacts in ``rows``.

        Calls ``take(columns, scores)`` for columns that reach the least score
        still wanted, which it returns; ``least`` is the one to start with. Sums
        must stay below 2**53, where floating point is exact.
        """
        order, weights = count(), weights.astype(float)  # the count settles equal bounds
        ranges = [(0, next(order), 0, np.zeros(1, np.int64), np.zeros((1, len(rows)), np.int32), np.array([np.inf]))]
        while ranges:
            best, _, level, columns, cells, bounds = heapq.heappop(ranges)
            if level and -best < least:
                return
            wanted = np.searchsorted(-bounds, -least, "right")
            columns = columns[:wanted]
            quarter = 4 * cells[:wanted] + 2 * (rows >> (self.depth - 1 - level) & 1).astype(np.int32)
            cells = np.concatenate([self.below[level].take(quarter), self.below[level].take(quarter + 1)])
            columns = np.concatenate([2 * columns, 2 * columns + 1])
            bounds = self.most[level + 1].take(cells) @ weights
            wanted = np.flatnonzero(bounds >= least)
            if level + 1 == self.depth:
                if len(wanted):
                    least = take(columns[wanted], bounds[wanted].astype(np.int64))
                continue
            wanted = wanted[np.argsort(-bounds[wanted], kind="stable")]
            for at in range(0, len(wanted), _BATCH):
                some = wanted[at:at + _BATCH]
                heapq.heappush(ranges, (-bounds[some[0]], next(order), level + 1, columns[some], cells[some], bounds[some]))
