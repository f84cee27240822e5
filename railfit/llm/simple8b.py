"""Simple-8b: word-aligned packing of small unsigned integers.

A 64-bit word holds a 4-bit selector and 60 bits with as many numbers as fit in
equal fields (Anh and Moffat). Selector 15 is an escape: its word tells how
many 64-bit words with one plain number each follow. Numbers are coded in
blocks of ``BLOCK`` and each block starts at a known word, so blocks decode
independently, all words of one selector at once.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1 << 14
FIELDS = [60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1]  # numbers in a word, by selector
_WIDTHS = [60 // n for n in FIELDS]
_ESCAPE = 15


def _encode_block(ids: np.ndarray) -> np.ndarray:
    n = len(ids)
    width = np.ceil(np.log2(ids.astype(np.float64) + 1)).astype(np.int64)
    width[ids >= 1 << 50] = 64  # too wide for the logarithm to tell: escaped
    width = np.maximum(width, 1)
    selector = np.full(n, _ESCAPE)
    for s in reversed(range(len(FIELDS))):
        count = FIELDS[s]
        if count > n:
            continue
        wide = np.concatenate([[0], np.cumsum(width > _WIDTHS[s])])
        fits = wide[count:] == wide[:n - count + 1]
        if not fits.any():
            break  # then more numbers in narrower fields don't fit either
        selector[:n - count + 1][fits] = s
    # Near the end, fall back to the largest field count that is still there.
    step = np.where(selector == _ESCAPE, 1, np.array([*FIELDS, 1, 1])[selector]).tolist()
    at, heads = 0, []
    while at < n:
        heads.append(at)
        at += step[at]
    heads = np.array(heads, np.int64)
    chosen = selector[heads]
    escaped = chosen == _ESCAPE
    place = np.arange(len(heads)) + np.concatenate([[0], np.cumsum(escaped)])[:-1]
    words = np.zeros(len(heads) + int(escaped.sum()), np.uint64)
    for s in np.unique(chosen[~escaped]).tolist():
        of = np.flatnonzero(chosen == s)
        packed = np.full(len(of), s, np.uint64) << np.uint64(60)
        for i in range(FIELDS[s]):
            packed |= ids[heads[of] + i] << np.uint64(i * _WIDTHS[s])
        words[place[of]] = packed
    words[place[escaped]] = np.uint64(_ESCAPE << 60 | 1)
    words[place[escaped] + 1] = ids[heads[escaped]]
    return words


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words for unsigned ``ids`` and the word at which each block starts."""
    ids = ids.astype(np.uint64)
    blocks = [_encode_block(ids[i:i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    starts = np.cumsum([0, *(len(b) for b in blocks)])[:-1] if blocks else np.zeros(0, np.int64)
    return np.concatenate([np.zeros(0, np.uint64), *blocks]), starts.astype(np.int64)


def _decode_block(words: np.ndarray) -> np.ndarray:
    selector = (words >> np.uint64(60)).astype(np.int64)
    plain = np.zeros(len(words), bool)
    if (selector == _ESCAPE).any():
        at = 0
        while at < len(words):  # a plain word may look like any selector
            follow = int(words[at] & np.uint64((1 << 60) - 1)) if selector[at] == _ESCAPE else 0
            plain[at + 1:at + 1 + follow] = True
            at += 1 + follow
    counts = np.where(plain, 1, np.array([*FIELDS, 0, 0])[selector])
    first = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(first[-1], np.uint64)
    out[first[:-1][plain]] = words[plain]
    for s in np.unique(selector[~plain]).tolist():
        if s < len(FIELDS):
            of = np.flatnonzero(~plain & (selector == s))
            low = np.uint64((1 << _WIDTHS[s]) - 1)
            for i in range(FIELDS[s]):
                out[first[of] + i] = words[of] >> np.uint64(i * _WIDTHS[s]) & low
    return out


def decode(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The numbers behind ``encode``'s output."""
    ends = [*starts[1:].tolist(), len(words)]
    return np.concatenate([np.zeros(0, np.uint64),
                           *(_decode_block(words[a:b]) for a, b in zip(starts.tolist(), ends))])
