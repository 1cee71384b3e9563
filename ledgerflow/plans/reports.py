"""Report jobs over the expense summary (paging, dashboard totals, formatted and JSON exports)."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import reports, summary
from ledgerflow.plans import inputs
from ledgerflow.plans.outputs import write_summary_csv
from ledgerflow.session import new_run_folder
from ledgerflow.sources import files


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expense summary. Numbering its rows has already stored them, so report jobs can read
    it more than once without processing the ledgers again."""
    return summary.expense_summary(inputs.consolidated(spark, tables_dir))


def stored_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary as served: written as CSV, read back with its declared schema, missing values as 0."""
    out = new_run_folder(spark, "summary_store")
    stored = write_summary_csv(_summary(spark, tables_dir), posixpath.join(out, "summary_csv"))
    numeric = ["total", "mean", "stddev", "position"]
    text = ["name", "state"]
    return stored.fillna(0, subset=numeric).fillna("0", subset=text)


def list_entities(
    spark: SparkSession, tables_dir: str, page: int = 1, page_limit: int = 10, search: str | None = None
) -> DataFrame:
    """One page of the stored summary, optionally searched by legal name, with its counts."""
    return reports.list_entities(stored_summary(spark, tables_dir), page, page_limit, search)


def search_entities(spark: SparkSession, tables_dir: str, search: str = "sa[uú]de") -> DataFrame:
    """All summary rows whose legal name has a match for ``search``, ignoring case."""
    return reports.search_by_name(_summary(spark, tables_dir), search)


def expense_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grand total and per-state totals; the ordered state object is written as JSON too."""
    stats = reports.expense_statistics(_summary(spark, tables_dir))
    out = new_run_folder(spark, "expense_statistics")
    files.write_text_lines(reports.state_totals_json(stats), posixpath.join(out, "state_totals_json"))
    return stats


def state_chart_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten states with the largest summarised totals."""
    return reports.state_chart_top10(reports.expense_statistics(_summary(spark, tables_dir)))


def formatted_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary with totals and means as Brazilian currency text."""
    return reports.formatted_summary_report(_summary(spark, tables_dir))


def export_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON record per summary row, also written as JSON-lines files in position order."""
    records = reports.json_records(_summary(spark, tables_dir))
    out = new_run_folder(spark, "export_json_records")
    path = posixpath.join(out, "summary_json")
    files.write_text_lines(records.orderBy("position").select("json"), path)
    return records


def pareto_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary with running totals and cumulative share."""
    return reports.pareto_summary(_summary(spark, tables_dir))
