"""The text operators applied to the tables of a corpus folder.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame with one
row per document, reduced to counts and digests where the operator itself
returns texts, spans or files. Tokenizer files are looked up in the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railfit.llm.decontaminate import find_benchmark_passages
from railfit.llm.language import identify_language, language_profiles
from railfit.llm.lexical_search import search_index, write_index
from railfit.llm.licences import find_licences
from railfit.llm.neighbours import nearest_neighbours
from railfit.llm.personal_data import BASE_KINDS, find_personal_data
from railfit.llm.pieces import encode_pieces
from railfit.llm.quality import BASE, POLICIES, apply_policy, quality_ledger, rule_bits
from railfit.llm.repeats import find_repeats, without_repeats
from railfit.llm.simhash import near_duplicate_groups
from railfit.llm.token_files import map_token_files, with_starts, write_token_files
from railfit.session import run_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def contaminated() -> Column:
    """True where matched words make up a twentieth of a document or more."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each document's words stand in benchmark passages, and whose."""
    found = find_benchmark_passages(_table(spark, tables_dir, "documents"),
                                    _table(spark, tables_dir, "benchmark"))
    ids = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"))


def token_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files; read back each one's place and checksum."""
    path = write_token_files(_table(spark, tables_dir, "documents"), run_folder(spark, "token-files"),
                             _tokenizer("word_bpe_49k.json"), end_id=2)
    sums = map_token_files(spark, path, lambda ids: zlib.crc32(ids.tobytes()), "ids_crc32", pa.int64())
    return with_starts(sums, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near duplicates."""
    groups = near_duplicate_groups(_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices within each document."""
    return find_licences(_table(spark, tables_dir, "documents")).select(
        "doc_id", F.size("licences").cast("long").alias("n_notices"),
        F.array_sort(F.array_distinct(F.transform("licences", lambda x: x["licence"]))).alias("licence_ids"), "licences")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data; counts cover strictly checked formats."""
    found = find_personal_data(_table(spark, tables_dir, "documents"))
    strict = F.filter("spans", lambda s: s["strict"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(joined(strict), 256).alias("base_sha256"), joined("spans").alias("spans"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality measurements, failure bits and verdict."""
    ledger = quality_ledger(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return apply_policy(ledger, POLICIES["v1"]).select(
        "doc_id", "ledger.n_words", "ledger.word_chars", "ledger.n_symbols", "ledger.n_dup_lines",
        "ledger.n_repeat_words",
        (F.col("ledger.failed").bitwiseAND(F.lit(rule_bits(BASE))) != 0).alias("base_failed"), "kept",
        F.col("ledger.failed").alias("failed_bits"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once strings that occur elsewhere are removed."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return find_repeats(docs).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(F.when(F.size("repeats") == 0, F.col("text").cast("binary"))
               .otherwise(without_repeats(F.col("text"), F.col("repeats"))), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of the profiles."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    profiles = language_profiles(docs.filter(~held_out))
    return identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, with a digest of the text they decode to."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, _tokenizer("piece_bpe_32k.model"), decoded="decoded").select(
        "doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, k=10)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best, from an index of all documents."""
    path = write_index(_table(spark, tables_dir, "documents"), run_folder(spark, "lexical-index"))
    return search_index(spark, path, _table(spark, tables_dir, "benchmark"), k=50)
