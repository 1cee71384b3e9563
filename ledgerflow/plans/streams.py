"""Streaming jobs run to completion over the tables folder (available-now triggers)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import new_run_folder
from ledgerflow.sources.tables import read_table, table_path
from ledgerflow.streaming import archive_stream, ledger_stream


def stream_ledger_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidate ledger rows as a stream into an append-only sink; the sink's rows."""
    return ledger_stream.stream_ledger_ingest_from(
        spark,
        table_path(tables_dir, "ledger_rows"),
        read_table(spark, tables_dir, "registry_rows"),
        new_run_folder(spark, "stream_ledger_ingest"),
    )


def stream_entity_quarter_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running expense totals per operator and quarter over a ledger stream."""
    return ledger_stream.stream_entity_quarter_totals_from(
        spark,
        table_path(tables_dir, "ledger_rows"),
        read_table(spark, tables_dir, "registry_rows"),
        new_run_folder(spark, "stream_entity_quarter_totals"),
    )


def stream_archive_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest downloaded archives as a stream; a url fetched again replaces its rows."""
    return archive_stream.stream_archive_ingest_from(
        spark, table_path(tables_dir, "ledger_archives"), new_run_folder(spark, "stream_archive_ingest")
    )


def stream_quarter_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-quarter quality counts kept up to date while ledger rows stream in."""
    return ledger_stream.stream_quarter_quality_from(
        spark,
        table_path(tables_dir, "ledger_rows"),
        read_table(spark, tables_dir, "registry_rows"),
        new_run_folder(spark, "stream_quarter_quality_report"),
    )
