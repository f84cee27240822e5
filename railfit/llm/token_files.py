"""Token files: documents as token ids, packed with Simple-8b, in doc_id order.

A token file is a Parquet folder. Each row holds a few consecutive documents:
``docs`` (doc_id and n_tokens of each), ``words`` (all their ids as little-endian
Simple-8b words), ``blocks`` (the word at which each block of ids starts) and
``shard``. Shards hold ascending ranges of doc_id, and documents ascend within a
shard, so a document's position in the whole id stream follows from the token
counts alone.
"""

from __future__ import annotations

import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from railfit.llm import simple8b
from railfit.llm.word_cache import LONGEST, WordCache

ROW_TOKENS = 1 << 16  # ids in a row, unless its one document is longer

# Letters with ASCII punctuation around them. The tokenizer never joins a letter
# to such a mark, so the three parts may be encoded apart. An apostrophe starts
# contractions and "<|" special tokens: such words are encoded whole.
_PARTS = re.compile(r"([!-&(-/:-@\[-`{-~]*)([^\W\d_]+)([!-&(-/:-@\[-`{-~]*)")


class _Words:
    """Ids of the words between ASCII white space, which the tokenizer drops."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocab = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self.ends_word[[i for token, i in vocab.items() if token.endswith("</w>")]] = True
        self.parts = WordCache(lambda s: self._encode([s])[0].tobytes())
        self.words = WordCache(lambda w: b"".join(map(self.parts.__getitem__, self.split(w))))

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    @staticmethod
    def split(word: bytes) -> list[str]:
        """Parts of a word that may be encoded apart."""
        if word.isalpha():  # ASCII letters alone
            return [word.decode().lower()]
        text = word.decode()
        found = None if "<|" in text else _PARTS.fullmatch(text)
        if not found:
            return [text]
        before, core, after = found.groups()
        if core.isascii():
            core = core.lower()
        elif not unicodedata.normalize("NFC", core).lower()[-1].isalnum():
            return [text]  # ends in a combining mark, which does join a following mark
        return [part for part in (before, core, after) if part]

    def learn(self, words: list[bytes]) -> None:
        """Encode the new words among ``words``, many at a time."""
        new = {word: self.split(word) for word in set(words) if word not in self.words and len(word) <= LONGEST}
        parts = list({part for own in new.values() for part in own if part not in self.parts and part.isalpha()})
        for at in range(0, len(parts), 256):
            some = parts[at:at + 256]
            ids = self._encode([" ".join(some)])[0]
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(some):  # one token ends each word
                data, bounds = ids.tobytes(), (ends * ids.itemsize).tolist()
                for part, start, end in zip(some, [0, *bounds], bounds):
                    self.parts.keep(part, data[start:end])
        for word, own in new.items():
            self.words.keep(word, b"".join(map(self.parts.__getitem__, own)))


@lru_cache(maxsize=2)
def _words(tokenizer_file: str) -> _Words:
    return _Words(tokenizer_file)


def encode_text(text: str | None, tokenizer_file: str) -> np.ndarray:
    """The ids of a whole text, without special tokens added."""
    known, words = _words(tokenizer_file), (text or "").encode().split()
    known.learn(words)
    return np.frombuffer(b"".join(map(known.words.__getitem__, words)), "<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      doc_id: str = "doc_id", text: str = "text") -> str:
    """Encode ``docs`` to token files in the new folder ``path``; returns ``path``.

    ``tokenizer_file`` is a word-level BPE file of the tokenizers library whose
    tokens never span white space, readable on every executor. ``end_id`` is
    appended to each document. A null or empty text is ``end_id`` alone. A null
    doc_id sorts first; rows with equal doc_id follow each other in any order.
    """
    def packed(held):
        ids = np.concatenate([ids for _, ids in held])
        words, blocks = simple8b.encode(ids)
        counts = pa.array([len(ids) for _, ids in held], pa.int64())
        own = pa.StructArray.from_arrays([pa.concat_arrays([i for i, _ in held]), counts], ["doc_id", "n_tokens"])
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays([0, len(held)], own), pa.array([words.astype("<u8").tobytes()], pa.binary()),
             pa.array([blocks], pa.list_(pa.int64()))], ["docs", "words", "blocks"])

    def encode(batches):
        held, size = [], 0
        for batch in batches:
            for i, value in enumerate(batch.column(1)):
                ids = np.append(encode_text(value.as_py(), tokenizer_file), np.uint32(end_id))
                if held and size + len(ids) > ROW_TOKENS:
                    yield packed(held)
                    held, size = [], 0
                held.append((batch.column(0).slice(i, 1), ids))
                size += len(ids)
        if held:
            yield packed(held)

    kind = docs.schema[doc_id].dataType.simpleString()
    (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, f"docs array<struct<doc_id:{kind},n_tokens:bigint>>, words binary, blocks array<bigint>")
     .withColumn("shard", F.spark_partition_id())
     .write.parquet(path))
    return path


def with_starts(read: DataFrame, path: str) -> DataFrame:
    """Add ``start``, how many ids stand before each document, to rows read from ``path``.

    Each shard sums its own counts; across shards only one total a shard is summed.
    """
    stored = read.sparkSession.read.parquet(path)
    totals = stored.select("shard", F.inline("docs")).groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("shard", F.coalesce(F.sum("total").over(
        Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    within = Window.partitionBy("shard").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (read.withColumn("start", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
            .join(before, "shard").withColumn("start", F.col("start") + F.col("before")).drop("before"))


def map_token_files(spark: SparkSession, path: str, summarise, column: str, column_type: pa.DataType) -> DataFrame:
    """(shard, doc_id, n_tokens, ``column``), the last being ``summarise(ids)``.

    ``summarise`` takes one document's ids as a numpy array of unsigned 32-bit
    integers and gives a value of ``column_type``.
    """
    stored = spark.read.parquet(path)

    def read(batches):
        for batch in batches:
            for shard, docs, words, blocks in zip(*(batch.column(c) for c in ("shard", "docs", "words", "blocks"))):
                ids = simple8b.decode(np.frombuffer(words.as_buffer(), "<u8"), np.array(blocks.as_py(), np.int64))
                own, counts = docs.values.field("doc_id"), docs.values.field("n_tokens").to_numpy()
                values = [summarise(part) for part in np.split(ids.astype("<u4"), np.cumsum(counts)[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard.as_py()] * len(own), pa.int32()), own, pa.array(counts), pa.array(values, column_type)],
                    ["shard", "doc_id", "n_tokens", column])

    schema = stored.select("shard", F.inline("docs")).schema.add(column, from_arrow_type(column_type))
    return stored.mapInArrow(read, schema)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(shard, doc_id, n_tokens, ids) for every document of a token file."""
    return map_token_files(spark, path, lambda ids: ids.astype(np.int32), "ids", pa.list_(pa.int32()))
