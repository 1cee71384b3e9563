"""CSV, JSON and Parquet sinks, and typed CSV loads.

Outputs are folders of part files written by every task in parallel (one CSV or ZIP
file would force a single writer). Writes go through Spark's commit protocol, so a
failed or stopped job leaves no partial part files visible, and ``overwrite`` makes
a rerun replace the folder whole.
"""

from __future__ import annotations

import posixpath
import time

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import types as T

# Writer options that keep every field as it is: doubled quotes inside quoted fields,
# no trimming of leading or trailing white space, and empty strings distinct from null.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Reader options matching CSV_WRITE_OPTIONS; multiLine accepts quoted line breaks. An empty
# field without quotes is null and "" is empty text, as long as nullValue can't occur as text.
CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\u0001",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Overwrite ``path`` with headed, comma-separated UTF-8 CSV part files."""
    writer = df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def write_gzip_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with gzip-compressed headed CSV part files (Spark has no ZIP codec)."""
    write_csv(df, path, compression="gzip")


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV part files (plain or gzip) with a declared schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def write_sorted_csv(df: DataFrame, path: str, order: list) -> None:
    """Overwrite ``path`` with CSV part files whose concatenation is in ``order``.

    ``orderBy`` range-partitions the rows, so part i holds the i-th range and the files
    read in name order give the sorted table, written in parallel.
    """
    write_csv(df.orderBy(*order), path)


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the single string column of ``lines`` as text part files."""
    lines.write.mode("overwrite").text(path)


def _writer(df: DataFrame, partition_by: list[str] | None) -> DataFrameWriter:
    """A Parquet writer; rows of one partition folder are gathered first, so it gets few files.

    Spark splits a folder's rows over several tasks again if they are many.
    """
    return df.hint("rebalance", *partition_by).write.partitionBy(*partition_by) if partition_by else df.write


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with Parquet, optionally partitioned (one folder per value)."""
    _writer(df, partition_by).mode("overwrite").parquet(path)


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace the table at ``path`` in one step, whatever happens on the way; returns the version's path.

    The rows go to a new version folder below ``path``. It counts once its ``_SUCCESS`` file is
    there, which Spark writes last, so a stopped write leaves the table as it was. Older versions
    stay until the owner of the table removes them.
    """
    version = posixpath.join(path, "_versions", f"{time.time_ns():020d}")
    _writer(df, partition_by).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(version)
    return version


def published(spark: SparkSession, path: str) -> str:
    """Where the current contents of a table lie: its newest finished version, else ``path`` itself."""
    versions = spark._jvm.org.apache.hadoop.fs.Path(posixpath.join(path, "_versions", "*", "_SUCCESS"))
    found = versions.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(versions)
    return max((f.getPath().getParent().toString() for f in found or ()), default=path)


def load_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV by column position into ``schema``, failing on the first bad row.

    FAILFAST raises on a wrong field count or an unparseable value, so a load is all or
    nothing. enforceSchema binds by position, ignoring the header's names.
    """
    return (
        spark.read.schema(schema)
        .options(**CSV_READ_OPTIONS)
        .option("mode", "FAILFAST")
        .option("enforceSchema", "true")
        .csv(path)
    )
