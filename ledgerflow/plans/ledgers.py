"""Jobs over the raw registry (``registry_rows``) and ledger lines (``ledger_rows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import posixpath

from ledgerflow.operators import audits, ledger, registry, summary
from ledgerflow.plans import inputs
from ledgerflow.plans.inputs import table
from ledgerflow.session import new_run_folder
from ledgerflow.sources import files


def current_operators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current registry row per operator key, the last in file order winning."""
    return inputs.entities(spark, tables_dir)


def validate_registry_tax_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registry row with its tax-ID validity flag."""
    return registry.validate_registry_tax_ids(table(spark, tables_dir, "registry_rows"))


def registry_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version numbers of each operator's registry rows, marking the current one."""
    return registry.registry_history(table(spark, tables_dir, "registry_rows"))


def namesake_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct operators sharing a legal name and state."""
    return registry.namesake_groups(inputs.entities(spark, tables_dir))


def registry_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row quality profile of the raw registry."""
    return registry.registry_quality_report(table(spark, tables_dir, "registry_rows"))


def typed_ledger_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger row typed: stripped key, parsed amount, file quarter, balance date."""
    return inputs.typed_ledger(spark, tables_dir).select(
        "source_file", "line_no", "entity_id", "account", "amount", "period", "balance_date"
    )


def enrich_ledger_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows with registry attributes, or fixed defaults for unknown keys."""
    return inputs.enriched_ledger(spark, tables_dir).select(
        "source_file", "line_no", "entity_id", "amount", "period", "matched", "tax_id", "name", "segment", "state"
    )


def rejected_ledger_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows consolidation drops, with the reason, written as a quarantine table."""
    path = posixpath.join(new_run_folder(spark, "rejected_ledger_rows"), "quarantine")
    files.write_parquet(ledger.rejected_ledger_rows(inputs.enriched_ledger(spark, tables_dir)), path)
    return spark.read.parquet(path)


def unmatched_ledger_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger keys the registry does not know, with counts and amounts."""
    return ledger.unmatched_ledger_keys(inputs.typed_ledger(spark, tables_dir), inputs.entities(spark, tables_dir))


def repeated_ledger_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger lines loaded more than once."""
    return ledger.repeated_ledger_lines(table(spark, tables_dir, "ledger_rows"))


def misdated_ledger_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows whose balance date is in another quarter than their file."""
    return ledger.misdated_ledger_rows(inputs.typed_ledger(spark, tables_dir))


def quarter_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file quarter: arrived, matched, consolidated and misdated rows."""
    return ledger.quarter_quality_report(inputs.enriched_ledger(spark, tables_dir))


def account_quarter_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances per account code and quarter, before any filter."""
    return ledger.account_quarter_totals(inputs.typed_ledger(spark, tables_dir))


def consolidated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated expense rows in their published columns (nothing written)."""
    return inputs.consolidated(spark, tables_dir).select(*ledger.CONSOLIDATED_COLUMNS)


def expense_summary_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expense summary per (name, state), computed without writing."""
    return summary.expense_summary(inputs.consolidated(spark, tables_dir))


def state_quarter_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated expenses per state and quarter."""
    return summary.state_quarter_totals(inputs.consolidated(spark, tables_dir))


def top_entities_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five operators with the largest consolidated expenses in each state."""
    return summary.top_entities_by_state(inputs.consolidated(spark, tables_dir))


def quarterly_expense_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per operator: quarters, total, and mean and deviation over quarter totals."""
    return summary.quarterly_expense_summary(inputs.consolidated(spark, tables_dir))


def invalid_tax_id_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated expenses of operators with an invalid tax ID."""
    return summary.invalid_tax_id_exposure(inputs.consolidated(spark, tables_dir))


def operator_quarter_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarter-over-quarter change of each operator's consolidated expenses."""
    return summary.operator_quarter_changes(inputs.consolidated(spark, tables_dir))


def account_class_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated expenses per quarter and account class."""
    return summary.account_class_totals(inputs.consolidated(spark, tables_dir))


def registry_field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributes changed between consecutive registry versions of each operator."""
    return registry.registry_field_changes(table(spark, tables_dir, "registry_rows"))


def state_segment_quarter_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated expenses per state, business type and quarter."""
    return summary.state_segment_quarter_totals(inputs.consolidated(spark, tables_dir))


def operator_expense_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each operator's share of its state's consolidated total per quarter."""
    return summary.operator_expense_share(inputs.consolidated(spark, tables_dir))


def segment_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth per business type between the first and last consolidated quarter."""
    return summary.segment_growth(inputs.consolidated(spark, tables_dir))


def state_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth per state between the first and last consolidated quarter, with the operators in both."""
    return summary.state_growth(inputs.consolidated(spark, tables_dir))


def expense_overstatement_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each operator's consolidated quarter total, split into what counts twice and true expenses."""
    return audits.expense_overstatement_bridge(inputs.enriched_ledger(spark, tables_dir))


def filing_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of quarters for which a registered operator filed nothing."""
    return audits.filing_gaps(table(spark, tables_dir, "registry_rows"), inputs.typed_ledger(spark, tables_dir))


def reconcile_warehouse_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse facts against consolidated ledgers, for the quarters that both hold."""
    return audits.reconcile_warehouse_quarters(table(spark, tables_dir, "expense_entries"), inputs.consolidated(spark, tables_dir))


def misread_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated rows whose decimal point was read as a thousands separator."""
    return audits.misread_amounts(inputs.enriched_ledger(spark, tables_dir))


def operator_loss_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Care costs as a share of premium revenue per operator and quarter."""
    return audits.operator_loss_ratio(inputs.typed_ledger(spark, tables_dir), inputs.entities(spark, tables_dir))
