"""Loading the job inputs and the shared intermediate frames from a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import ledger, registry
from ledgerflow.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current registry rows (one per operator)."""
    return registry.current_operators(table(spark, tables_dir, "registry_rows"))


def typed_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.typed_ledger_rows(table(spark, tables_dir, "ledger_rows"))


def enriched_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.enrich_ledger_rows(typed_ledger(spark, tables_dir), entities(spark, tables_dir))


def consolidated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated rows plus the ledger description (used by the fact table)."""
    return ledger.consolidate(enriched_ledger(spark, tables_dir))
