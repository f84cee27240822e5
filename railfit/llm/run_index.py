"""Run-length index of a block of texts: where does a long string occur twice?

The index is the Burrows-Wheeler transform of the block. In repetitive text it
has few runs of equal symbols, and how far a position's text also occurs
elsewhere needs to be compared only at the ends of runs: inside a run the match
is that of the position before it in the text, one symbol shorter. Streaming
along the text from those samples gives the matching statistic everywhere.
"""

from __future__ import annotations

import numpy as np

MAX_BYTES = (1 << 21) - 1  # three ranks must fit in one 64-bit sort key
_BITS = np.uint64(21)


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, bool]:
    """Sort order, dense rank of each key, and whether all are distinct."""
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = np.diff(keys[order]) != 0
    rank = np.empty(len(keys), np.uint64)
    rank[order] = np.cumsum(new) - 1
    return order, rank, bool(new.all())


def _after(values: np.ndarray, step: int) -> np.ndarray:
    return np.concatenate([values[step:], np.zeros(min(step, len(values)), values.dtype)])


def matching_statistics(texts: list[bytes]) -> np.ndarray:
    """For each position of the joined texts, the longest string that also starts elsewhere.

    Strings never cross from one text into the next. Each text is followed by
    one position of its own in the result. The texts and their separators must
    not exceed ``MAX_BYTES``.
    """
    joined = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    symbols = joined.astype(np.uint64) + np.uint64(len(texts))
    symbols[ends] = np.arange(len(texts))  # no separator equals another
    levels, length = [symbols], 1
    while True:
        last = levels[-1]
        order, rank, distinct = _ranked(
            (last << _BITS | _after(last, length)) << _BITS | _after(last, 2 * length))
        if distinct:
            break
        levels.append(rank)
        length *= 3

    def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the texts at positions a and b."""
        total, size = np.zeros(len(a), np.int64), 3 ** (len(levels) - 1)
        for level in reversed(levels):
            for _ in range(2):
                x, y = np.minimum(a + total, len(symbols) - 1), np.minimum(b + total, len(symbols) - 1)
                total += size * (level[x] == level[y])
            size //= 3
        return total

    before = symbols[order - 1]
    longest = np.zeros(len(symbols), np.int64)
    for here, there in ((slice(1, None), slice(None, -1)), (slice(None, -1), slice(1, None))):
        edge = before[here] != before[there]
        at = order[here][edge]
        sample = np.full(len(symbols), -1)
        sample[at] = common(at, order[there][edge])
        # The first or last suffix has no neighbour on one side, and matches nothing there.
        sample[order[0] if here.start else order[-1]] = 0
        last = np.maximum.accumulate(np.where(sample >= 0, np.arange(len(symbols)), 0))
        np.maximum(longest, sample[last] - (np.arange(len(symbols)) - last), out=longest)
    return longest
