"""Token ids of words, remembered within a Python worker."""

from __future__ import annotations

from collections.abc import Callable

CACHE_WORDS = 1_000_000
LONGEST = 64


class WordCache(dict):
    """Maps a word to its ids as little-endian 32-bit integers.

    ``encode`` is called once for each new word. The cache starts afresh when it
    holds ``CACHE_WORDS`` words; very long words are not kept.
    """

    def __init__(self, encode: Callable[[bytes | str], bytes], limit: int = CACHE_WORDS):
        super().__init__()
        self.encode = encode
        self.limit = limit

    def __missing__(self, word: bytes | str) -> bytes:
        ids = self.encode(word)
        self.keep(word, ids)
        return ids

    def keep(self, word: bytes | str, ids: bytes) -> None:
        """Remember the ids of a word."""
        if len(word) <= LONGEST:
            if len(self) >= self.limit:
                self.clear()
            self[word] = ids
