"""SentencePiece encoding by streaming Viterbi search, and decoding.

A text is cut into the pieces of a SentencePiece model file so that their total
log-probability is highest. The search walks the text once. At each boundary
it keeps the best way to get there, and only boundaries within the longest
piece's length can still be extended. As soon as the best ways to all of those
run through one common boundary, everything before it is final: its ids are
committed and forgotten. So the window stays short however long the text is.

No piece spans the start of a word, so all ways meet there (and, in most models,
between letters and punctuation). The ids of such a stretch are remembered for
its next occurrence.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from railfit.llm.word_cache import WordCache

SPACE = "▁"  # stands for a space in pieces
ROWS = 512  # texts whose results are held before they go back to Spark
CACHE_WORDS = 400_000
_BYTE_COST = 30.0  # for a character without a piece, which becomes its UTF-8 bytes


class PieceModel:
    """The pieces of a SentencePiece model file, with their costs.

    Unigram files hold log-probabilities, used as they are. Files trained by
    byte-pair merging hold only the merge order; there a piece's probability is
    taken to fall with its rank by Zipf's law.
    """

    def __init__(self, file: str):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_file=file)
        p = self.processor
        normal = [i for i in range(p.get_piece_size())
                  if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i))]
        scores = {i: p.get_score(i) for i in normal}
        ranked = all(float(s).is_integer() and s <= 0 for s in scores.values())
        cost = (lambda s: math.log(2 - s)) if ranked else (lambda s: -s)
        self.pieces = {p.id_to_piece(i): (cost(scores[i]), i) for i in normal}
        self.longest = max(map(len, self.pieces), default=1)
        self.bytes = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.has_bytes = p.is_byte(self.bytes[0])
        self.unknown = p.unk_id()
        self.surface = [p.id_to_piece(i).replace(SPACE, " ").encode() for i in range(p.get_piece_size())]
        for b, i in enumerate(self.bytes):
            if self.has_bytes:
                self.surface[i] = bytes([b])
        inside = {c for piece in self.pieces if len(piece) > 1 for c in piece}
        # A word: its leading spaces and what follows up to the next one. A line
        # end stands alone unless some piece contains it.
        end = "" if "\n" in inside else "\n"
        whole = f"{SPACE}*[^{SPACE}{end}]+|{SPACE}+" + (f"|{end}" if end else "")
        marks = re.compile(r"[A-Za-z\u00C0-\u024F][!-/:-@]|[!-/:-@][A-Za-z\u00C0-\u024F]")
        letters = f"{SPACE}?[A-Za-z\u00C0-\u024F]+(?=[!-/:-@{SPACE}{end}]|$)"
        apart = f"{letters}|(?<=[A-Za-z\u00C0-\u024F])[!-/:-@]+(?=[{SPACE}{end}]|$)|"
        self.word = re.compile(("" if any(map(marks.search, self.pieces)) else apart) + whole)
        self.starts = {piece[:n] for piece in self.pieces for n in range(1, len(piece) + 1)}
        self.ids = WordCache(self._word_ids, CACHE_WORDS)

    def _word_ids(self, word: str) -> bytes:
        return array("I", self._short(word) if len(word) <= self.longest else self.viterbi(word)).tobytes()

    def _short(self, text: str) -> list[int]:
        """``viterbi`` for a text within the window, where nothing is committed before its end."""
        pieces, starts, n = self.pieces, self.starts, len(text)
        cost, way = [0.0] + [math.inf] * n, [(0, None)] * (n + 1)
        for at in range(n):
            so_far = cost[at]
            if so_far + _BYTE_COST < cost[at + 1]:
                cost[at + 1], way[at + 1] = so_far + _BYTE_COST, (at, None)
            for end in range(at + 1, n + 1):
                part = text[at:end]
                if part not in starts:
                    break
                found = pieces.get(part)
                if found and so_far + found[0] < cost[end]:
                    cost[end], way[end] = so_far + found[0], (at, found[1])
        return self._path(text, way, 0, n)

    def viterbi(self, text: str) -> Iterator[int]:
        """Yield the ids of the cheapest pieces of ``text`` as they become final."""
        pieces, longest = self.pieces, self.longest
        # Per open boundary: cost, the boundary before it, and the piece between.
        best: dict[int, tuple[float, int, int | None]] = {0: (0.0, 0, None)}
        done, check = 0, 2 * longest
        for at in range(len(text)):
            so_far = best[at][0]
            for end in range(at + 1, min(at + longest, len(text)) + 1):
                found = pieces.get(text[at:end])
                if found:
                    cost, piece = so_far + found[0], found[1]
                elif end == at + 1:
                    cost, piece = so_far + _BYTE_COST, None
                else:
                    continue
                if end not in best or cost < best[end][0]:
                    best[end] = (cost, at, piece)
            if at + 1 == len(text) or at - done >= check:
                live = sorted(b for b in best if b > at)
                while len(live) > 1:  # step the furthest one back until all have met
                    back = best[live.pop()][1]
                    if back not in live:
                        live = sorted([*live, back])
                met = live[0]
                if met > done:
                    yield from self._path(text, best, done, met)
                    best = {b: way for b, way in best.items() if b >= met}
                    done = met
                check = 2 * longest if met > at - longest else 2 * (at - done)

    def _path(self, text, best, done, end) -> list[int]:
        out = []
        while end > done:
            start, piece = best[end][-2:]
            if piece is not None:
                out.append(piece)
            elif self.has_bytes:
                out += [self.bytes[b] for b in reversed(text[start:end].encode())]
            else:
                out.append(self.unknown)
            end = start
        return out[::-1]

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text."""
        normal = self.processor.normalize(text) if text else ""
        return np.frombuffer(b"".join(map(self.ids.__getitem__, self.word.findall(normal))), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text behind ``ids``, without the space put before the first word."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode(errors="replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=2)
def load_pieces(model_file: str) -> PieceModel:
    """The model, read once in each Python process."""
    return PieceModel(model_file)


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", ids: str = "ids",
                  decoded: str | None = None) -> DataFrame:
    """``docs`` with the array column ``ids`` in place of its text.

    ``model_file`` must be readable on every executor. A null or empty text has
    an empty array. With ``decoded``, a column of that name has the text that the
    ids decode to. Columns already named so are replaced.
    """
    def encode(value):
        model = load_pieces(model_file)
        found = model.encode(value.as_py())
        return [found.view("<i4")] + ([model.decode(found)] if decoded else [])

    return _mapped(docs, text, {ids: pa.list_(pa.int32())} | ({decoded: pa.string()} if decoded else {}), encode)


def decode_pieces(coded: DataFrame, model_file: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``coded`` with the column ``text`` in place of its ids; null ids give an empty text."""
    def decode(value):
        # as_py() would make an object of each id.
        own = value.values.to_numpy(zero_copy_only=False) if value.is_valid else np.zeros(0, np.int64)
        return [load_pieces(model_file).decode(own)]

    return _mapped(coded, ids, {text: pa.string()}, decode)


def _mapped(df: DataFrame, source: str, targets: dict[str, pa.DataType], change) -> DataFrame:
    """``df`` with the columns ``targets``, made from each value of ``source``, in its place."""
    kept = [c for c in df.columns if c != source and c not in targets]

    def apply(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                made = zip(*(change(value) for value in part.column(len(kept))))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *(pa.array(list(v), kind) for v, kind in zip(made, targets.values()))],
                    [*kept, *targets])

    own = [F.col(f"`{c}`") for c in kept]
    schema = df.select(*own).schema
    for name, kind in targets.items():
        schema = schema.add(name, from_arrow_type(kind))
    return df.select(*own, F.col(f"`{source}`")).mapInArrow(apply, schema)
