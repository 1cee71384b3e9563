"""Jobs over the download side: raw text files, fetched listings and downloaded archives."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import ledger
from ledgerflow.plans.inputs import table
from ledgerflow.plans.outputs import export_consolidated
from ledgerflow.session import checkpointed, materialized, new_run_folder
from ledgerflow.sources import archives, files, ledger_files, listings


def ledger_file_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw ledger file: accepted, skipped (no amount column) or failed (no key column)."""
    return ledger_files.ledger_file_status(table(spark, tables_dir, "source_lines"))


def load_ledger_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed expense rows from the accepted raw ledger files, bound by header name.

    The per-file status report is written next to the run's outputs.
    """
    lines = table(spark, tables_dir, "source_lines")
    out = new_run_folder(spark, "load_ledger_files")
    files.write_parquet(ledger_files.ledger_file_status(lines), posixpath.join(out, "file_status"))
    return ledger_files.load_ledger_files(lines)


def load_registry_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current registry row per operator from the raw registry file."""
    return ledger_files.load_registry_file(table(spark, tables_dir, "source_lines"))


def extract_links(spark: SparkSession, tables_dir: str, suffix: str = ".zip") -> DataFrame:
    """File links ending with ``suffix`` on each fetched listing page."""
    return listings.extract_links(table(spark, tables_dir, "listing_pages"), suffix).select(
        "page_url", "position", "link"
    )


def locate_registry_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry CSV link picked on each listing page."""
    return listings.locate_registry_file(table(spark, tables_dir, "listing_pages"))


def archive_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per downloaded archive: whether it opens and which CSV member would be read."""
    return archives.archive_status(table(spark, tables_dir, "ledger_archives"))


def discover_ledger_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest three usable quarterly archives; the status of every archive tried is written too."""
    pages = table(spark, tables_dir, "listing_pages")
    candidates = checkpointed(listings.candidate_archives(pages))
    kept, tried = listings.discover_ledger_archives(candidates, _candidate_status(candidates, table(spark, tables_dir, "ledger_archives")))
    out = new_run_folder(spark, "discover_ledger_archives")
    files.write_parquet(tried, posixpath.join(out, "archive_status"))
    return kept


def ingest_ledger_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ledger rows read out of the main CSV member of every downloaded archive.

    Unreadable archives are reported in the status table written next to the run's
    outputs, and skipped.
    """
    out = new_run_folder(spark, "ingest_ledger_archives")
    rows, report = archives.ingest_with_report(table(spark, tables_dir, "ledger_archives"))
    files.write_parquet(report, posixpath.join(out, "archive_status"))
    return rows


def archive_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the ledger CSV of every downloaded archive could be read in full, and its line counts."""
    fetches = archives.unique_fetches(table(spark, tables_dir, "ledger_archives"))
    return archives.load_report(materialized(archives.member_lines(fetches), "archive_lines"))


def _candidate_status(candidates: DataFrame, fetched: DataFrame) -> DataFrame:
    """Status of the archives that the newest year folders link to; no others are opened."""
    links = candidates.select(F.col("link").alias("url")).distinct()
    return checkpointed(archives.archive_status(fetched.join(links.hint("shuffle_hash"), "url", "left_semi")))


def consolidate_latest_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole download-side job: newest three usable archives plus the registry file,
    consolidated into clean positive expense rows (also written as CSV and gzip CSV).

    Side outputs, written next to the exports: the located registry link and the
    status of every archive it linked to.
    """
    out = new_run_folder(spark, "consolidate_latest_archives")
    pages = table(spark, tables_dir, "listing_pages")
    all_archives = table(spark, tables_dir, "ledger_archives")
    files.write_parquet(listings.locate_registry_file(pages), posixpath.join(out, "registry_link"))
    candidates = checkpointed(listings.candidate_archives(pages))
    status = _candidate_status(candidates, all_archives)
    files.write_parquet(status, posixpath.join(out, "archive_status"))
    kept, _ = listings.discover_ledger_archives(candidates, status)
    chosen = all_archives.join(F.broadcast(kept.select(F.col("link").alias("url"))), "url", "left_semi")
    rows = archives.ingest_with_members(chosen).withColumnRenamed("member", "source_file")
    entities = ledger_files.load_registry_file(table(spark, tables_dir, "source_lines"))
    enriched = ledger.enrich_ledger_rows(ledger.typed_ledger_rows(rows), entities)
    return export_consolidated(
        ledger.consolidate(enriched), posixpath.join(out, "csv"), posixpath.join(out, "csv_gzip")
    )
