"""The distinct texts of a table, stored so that small tables can join them without moving text."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import new_run_folder


def text_key(text: str = "text") -> Column:
    """A 16-byte key of a text; a null text counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))


def bucketed(df: DataFrame, column: str, buckets: int, label: str) -> DataFrame:
    """``df`` as a table in the shared folder, bucketed by a column.

    Joining or grouping it by that column leaves its rows where they are. ``df`` should be
    partitioned by the column already, so that each bucket is one file.
    """
    spark = df.sparkSession
    name, path = f"{label}_{uuid.uuid4().hex}", new_run_folder(spark, label)
    df.write.format("parquet").option("compression", "zstd").option("path", path).bucketBy(buckets, column).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the entry only: the files stay, and the plan has read what it needs
    return table


def distinct_texts(documents: DataFrame) -> DataFrame:
    """One row per distinct text: text_key, text, first_doc (smallest doc_id) and copies.

    Exact copies are combined before the shuffle, so a page that a third of all rows repeat
    costs one row per task. The result is a table in the shared folder, bucketed by text_key: a
    join on that key leaves the texts where they are and moves only the other side. Null ids
    count as larger than all others.
    """
    spark = documents.sparkSession
    last = F.lit((1 << 63) - 1)
    rows = documents.select(text_key().alias("text_key"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("doc_id").cast("long"), last).alias("doc"))
    texts = rows.groupBy("text_key").agg(F.first("text").alias("text"), F.min("doc").alias("first_doc"), F.count(F.lit(1)).alias("copies"))
    return bucketed(texts, "text_key", int(spark.conf.get("spark.sql.shuffle.partitions")), "texts")
