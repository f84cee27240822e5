"""Whole texts of an Arrow column as byte arrays, a bounded block at a time."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_codes = np.arange(256)
# Bytes of words: ASCII letters and digits, and all parts of other characters.
IS_WORD = (((_codes >= 0x30) & (_codes <= 0x39)) | ((_codes >= 0x41) & (_codes <= 0x5A))
           | ((_codes >= 0x61) & (_codes <= 0x7A)) | (_codes >= 0x80))
_LOWER = np.where((_codes >= 0x41) & (_codes <= 0x5A), _codes + 32, _codes).astype(np.uint64) + 1
_BASE, _STEP = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, data, offsets)`` for runs of consecutive texts.

    ``data`` is the UTF-8 text of the run; text ``i`` of it is
    ``data[offsets[i]:offsets[i + 1]]``. A run ends after ``block_bytes``; a
    longer text is a run of its own. A null counts as an empty text.
    """
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, n + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(bounds, bounds[row] + block_bytes, "right")) - 1
        end = min(max(end, row + 1), n)
        yield row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def word_bounds(is_word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of word bytes inside each text."""
    before = np.empty_like(is_word)
    before[:1], before[1:] = False, is_word[:-1]
    edges = offsets[:-1][offsets[:-1] < len(is_word)]
    before[edges] = False
    starts = np.flatnonzero(is_word & ~before)
    after = np.empty_like(is_word)
    after[-1:], after[:-1] = False, is_word[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    return starts, np.flatnonzero(is_word & ~after) + 1


@lru_cache(maxsize=4)
def _power_table(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: int, n: int) -> np.ndarray:
    return _power_table(base, max(20, n.bit_length()))[:n]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each lower-cased word, from one running sum over the bytes."""
    n = len(data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_LOWER[data] * _powers(_BASE, n), out=total[1:])
    back = _powers(pow(_BASE, -1, 1 << 64), n)
    h = (total[ends] - total[starts]) * back[starts]
    return (h ^ (h >> np.uint64(29))) * _STEP
