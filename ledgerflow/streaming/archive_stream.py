"""Streaming ingest of downloaded archives: each url's latest fetch replaces its earlier rows."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import stored_table, stream_source
from ledgerflow.schemas import LEDGER_ARCHIVES, LEDGER_FIELDS
from ledgerflow.sources import archives
from ledgerflow.session import materialized


# Files taken per micro-batch: bounds a batch's size while files keep landing.
FILES_PER_TRIGGER = 1000


def read_archive_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive rows (url, fetched_at, content) as a stream of Parquet files."""
    folder, options = stream_source(path)
    reader = spark.readStream.schema(LEDGER_ARCHIVES).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def ingest_batch(batch: DataFrame, batch_id: int, lines_path: str, status_path: str) -> None:
    """Ingest one micro-batch of archive rows: the status of every fetch, and each url's latest lines.

    Both tables have one folder per batch, so a batch that is replayed rewrites its own folder and
    nothing else. Rows carry their fetch time; readers take the latest fetch of each url.
    """
    lines = materialized(archives.member_lines(archives.unique_fetches(batch)), "archive_lines")
    newest = lines.filter("line_no IS NULL").groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    rows = archives.parse_member_lines(lines.join(newest, ["url", "fetched_at"], "left_semi")).join(newest, "url")
    rows.write.mode("overwrite").parquet(posixpath.join(lines_path, f"batch={batch_id}"))
    archives.load_report(lines).write.mode("overwrite").parquet(posixpath.join(status_path, f"batch={batch_id}"))


def latest_lines(spark: SparkSession, lines_path: str, status_path: str) -> DataFrame:
    """Ingested rows of the latest fetch of every url; a latest fetch without rows gives none."""
    status, lines = stored_table(spark, status_path), stored_table(spark, lines_path)
    if status is None or lines is None:
        return spark.createDataFrame([], archives.INGESTED_SCHEMA)
    newest = status.groupBy("url").agg(F.max(F.struct("fetched_at", "batch")).alias("_n")).select("url", "_n.*")
    return lines.join(newest, ["url", "fetched_at", "batch"], "left_semi").select("url", "line_no", *LEDGER_FIELDS)


def run_archive_ingest(archive_stream: DataFrame, out_dir: str, available_now: bool = True):
    """Start the archive ingest stream; returns the query. Progress is checkpointed."""
    lines_path = posixpath.join(out_dir, "lines")
    status_path = posixpath.join(out_dir, "status")

    def each(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, lines_path, status_path)

    writer = archive_stream.writeStream.foreachBatch(each).option(
        "checkpointLocation", posixpath.join(out_dir, "checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_archive_ingest_from(spark: SparkSession, archives_path: str, out_dir: str) -> DataFrame:
    """Run the archive ingest stream to completion; return the ingested rows."""
    query = run_archive_ingest(read_archive_stream(spark, archives_path, FILES_PER_TRIGGER), out_dir)
    query.awaitTermination()
    return latest_lines(spark, posixpath.join(out_dir, "lines"), posixpath.join(out_dir, "status"))
