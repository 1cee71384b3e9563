"""Prepares a corpus for training a language model: from raw documents to token ids.

Each stage takes all documents that the stage before it kept. :func:`run` writes what a stage
returns as a Parquet table in the shared folder and reads it again for the next one, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm import byte_bpe, decontamination, line_spread, near_duplicates, quality
from ledgerflow.session import materialized


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that aren't running text, and documents that lose too much or repeat themselves."""
    return quality.clean_documents(docs)


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that many sites share from all documents but one."""
    return line_spread.drop_boilerplate(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text again."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_bpe.encode_documents(docs, ranks)


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", remove_boilerplate_lines),
    ("near-duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_documents),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in a folder; returns what the last one makes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, tables_dir), "corpus")
    return docs
