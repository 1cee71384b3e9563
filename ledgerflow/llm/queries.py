"""The corpus operators applied to the tables in a folder, one function per query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import byte_bpe, decontamination, language_model, licenses, line_spread, near_duplicates, passages, quality, suffixes, token_counts, toxicity

from ledgerflow.llm.anchors import removed_units


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again, as digests."""
    return byte_bpe.encoding_digests(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    return token_counts.token_counts(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the line-first quality rules keep it."""
    return quality.quality_reports(_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document.

    Labels give three grades: 0 for documents that aren't toxic, 1 for toxic ones, 2 for toxic
    ones of low quality as well.
    """
    labels = _table(spark, tables_dir, "labels")
    grade = F.when(F.col("toxic") == 1, F.when(F.col("quality") == 0, 2).otherwise(1)).when(F.col("toxic") == 0, 0)
    documents = _table(spark, tables_dir, "documents")
    return toxicity.severity(documents, toxicity.fit_on(documents, labels.select("doc_id", grade.alias("grade"))))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in ten-word windows of benchmark items."""
    hits = decontamination.benchmark_hits(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def cross_site_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, and how many go because many sites have them."""
    return line_spread.line_reports(_table(spark, tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names or grants."""
    return licenses.license_scan(_table(spark, tables_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near copies that every document belongs to."""
    return near_duplicates.duplicate_classes(_table(spark, tables_dir, "documents"))


def repeated_byte_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without byte strings of 400 that also start elsewhere."""
    found = suffixes.repeated_bytes(_table(spark, tables_dir, "documents"))
    n_spans = F.size("spans").cast("long")
    return found.select("doc_id", F.col("n_units").alias("n_bytes"), removed_units().alias("n_removed"), n_spans.alias("n_spans"), "kept_sha256")


def repeated_word_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 50-word passages of earlier documents."""
    found = passages.repeated_passages(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.col("n_units").alias("n_words"), removed_units().alias("n_removed"), "kept_sha256")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of them is held out from the counts."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.document_scores(_table(spark, tables_dir, "documents"), held_out)
