"""From raw documents to token ids: the corpus pipeline.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps, with their columns; the last returns token ids. Stages are written as
Parquet in between, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railfit.llm.decontaminate import find_benchmark_passages
from railfit.llm.personal_data import find_personal_data
from railfit.llm.pieces import encode_pieces
from railfit.llm.quality import POLICIES, apply_policy, quality_ledger
from railfit.llm.queries import contaminated
from railfit.llm.simhash import near_duplicate_groups
from railfit.sinks.files import store_stage


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` as the one column ``document``, so that operators may add columns of any name."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))


def _numbered(docs: DataFrame) -> DataFrame:
    """(number, document, doc_id, text) with a stored number, so that rows with null or equal doc_ids are told apart."""
    stored = store_stage(_packed(docs).withColumn("number", F.monotonically_increasing_id()), "numbered-documents")
    return stored.select("number", "document", "document.doc_id", "document.text")


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, null and empty texts among them."""
    ledger = quality_ledger(_packed(docs).select("document", "document.doc_id", "document.text"))
    return apply_policy(ledger, POLICIES["v1"]).filter("kept").select("document.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row, that with the smallest doc_id, of each near-duplicate group.

    Null doc_ids come last; of repeated rows one stays. Texts without words are one group.
    """
    rows = _numbered(docs)
    groups = near_duplicate_groups(rows.select("number", "text"), doc_id="number").join(rows.select("number", "doc_id"), "number")
    first = groups.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "number")).alias("first"))
    return rows.join(first.select("first.number"), "number", "left_semi").select("document.*")


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop rows with benchmark passages in a twentieth of their words or more; null texts stay."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    rows = _numbered(docs)
    found = find_benchmark_passages(rows.select("number", "text"), items, doc_id="number").filter(contaminated())
    return rows.join(found.select("number"), "number", "left_anti").select("document.*")


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind in brackets; ``n_chars`` follows."""
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("document"), "text")
    made = {"text": F.col("redacted")}
    if "n_chars" in others:
        made["n_chars"] = F.length("redacted").cast(docs.schema["n_chars"].dataType)
    return find_personal_data(rows, keep=["document"]).select(
        *[made.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as SentencePiece ids."""
    return encode_pieces(docs.select("doc_id", "text"),
                         os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; returns (doc_id, ids)."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = store_stage(stage(spark, docs, tables_dir), name)
    return docs
