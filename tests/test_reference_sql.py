"""Each query against its DuckDB reference SQL over the sf0.01 tables, as multisets."""

from __future__ import annotations

import pytest

from ledgerflow.operators import analytics, audits, ledger, registry, reports, summary, warehouse
from ledgerflow.plans import ledgers, outputs
from ledgerflow.plans import reports as report_jobs
from ledgerflow.plans import warehouse as warehouse_jobs
from ledgerflow.plans import steps, streams
from ledgerflow.streaming import ledger_stream
from tests.helpers import duckdb_rows, multiset

CASES = [
    (ledgers.current_operators, registry.CURRENT_OPERATORS_SQL),
    (ledgers.validate_registry_tax_ids, registry.VALIDATE_REGISTRY_TAX_IDS_SQL),
    (ledgers.registry_history, registry.REGISTRY_HISTORY_SQL),
    (ledgers.namesake_groups, registry.NAMESAKE_GROUPS_SQL),
    (ledgers.registry_quality_report, registry.REGISTRY_QUALITY_REPORT_SQL),
    (ledgers.typed_ledger_rows, ledger.TYPED_LEDGER_ROWS_SQL),
    (ledgers.enrich_ledger_rows, ledger.ENRICH_LEDGER_ROWS_SQL),
    (ledgers.consolidated_rows, ledger.CONSOLIDATED_ROWS_SQL),
    (ledgers.rejected_ledger_rows, ledger.REJECTED_LEDGER_ROWS_SQL),
    (ledgers.misdated_ledger_rows, ledger.MISDATED_LEDGER_ROWS_SQL),
    (ledgers.repeated_ledger_lines, ledger.REPEATED_LEDGER_LINES_SQL),
    (ledgers.unmatched_ledger_keys, ledger.UNMATCHED_LEDGER_KEYS_SQL),
    (ledgers.account_quarter_totals, ledger.ACCOUNT_QUARTER_TOTALS_SQL),
    (ledgers.quarter_quality_report, ledger.QUARTER_QUALITY_REPORT_SQL),
    (ledgers.expense_overstatement_bridge, audits.EXPENSE_OVERSTATEMENT_BRIDGE_SQL),
    (ledgers.filing_gaps, audits.FILING_GAPS_SQL),
    (ledgers.reconcile_warehouse_quarters, audits.RECONCILE_WAREHOUSE_QUARTERS_SQL),
    (ledgers.misread_amounts, audits.MISREAD_AMOUNTS_SQL),
    (ledgers.operator_loss_ratio, audits.OPERATOR_LOSS_RATIO_SQL),
    (ledgers.expense_summary_rows, summary.EXPENSE_SUMMARY_SQL),
    (ledgers.quarterly_expense_summary, summary.QUARTERLY_EXPENSE_SUMMARY_SQL),
    (ledgers.state_quarter_totals, summary.STATE_QUARTER_TOTALS_SQL),
    (ledgers.top_entities_by_state, summary.TOP_ENTITIES_BY_STATE_SQL),
    (ledgers.invalid_tax_id_exposure, summary.INVALID_TAX_ID_EXPOSURE_SQL),
    (warehouse_jobs.entity_quarter_totals, analytics.ENTITY_QUARTER_TOTALS_SQL),
    (warehouse_jobs.quarter_mean_entity_total, analytics.QUARTER_MEAN_ENTITY_TOTAL_SQL),
    (warehouse_jobs.top_growth, analytics.TOP_GROWTH_SQL),
    (warehouse_jobs.growth_first_last_all, analytics.GROWTH_FIRST_LAST_ALL_SQL),
    (warehouse_jobs.state_distribution, analytics.STATE_DISTRIBUTION_SQL),
    (warehouse_jobs.state_segment_distribution, analytics.STATE_SEGMENT_DISTRIBUTION_SQL),
    (warehouse_jobs.above_mean_entities, analytics.ABOVE_MEAN_ENTITIES_SQL),
    (warehouse_jobs.above_mean_by_entity, analytics.ABOVE_MEAN_BY_ENTITY_SQL),
    (warehouse_jobs.audit_key_constraints, warehouse.AUDIT_KEY_CONSTRAINTS_SQL),
    (outputs.top_growth_from_ledgers, analytics.TOP_GROWTH_FROM_LEDGERS_SQL),
    (outputs.state_distribution_from_ledgers, analytics.STATE_DISTRIBUTION_FROM_LEDGERS_SQL),
    (outputs.above_mean_from_ledgers, analytics.ABOVE_MEAN_FROM_LEDGERS_SQL),
    (outputs.upsert_operator_registry, warehouse.UPSERT_OPERATOR_REGISTRY_SQL),
    (outputs.replace_quarter_partitions, warehouse.REPLACE_QUARTER_PARTITIONS_SQL),
    (outputs.consolidate_expenses, ledger.CONSOLIDATED_ROWS_SQL),
    (outputs.export_consolidated_csv, ledger.CONSOLIDATED_ROWS_SQL),
    (outputs.expense_summary, summary.EXPENSE_SUMMARY_SQL),
    (outputs.refresh_expense_warehouse_job, outputs.REFRESH_EXPENSE_WAREHOUSE_SQL),
    (report_jobs.expense_statistics, reports.EXPENSE_STATISTICS_SQL),
    (report_jobs.state_chart_top10, reports.STATE_CHART_TOP10_SQL),
    (report_jobs.list_entities, reports.LIST_ENTITIES_SQL),
    (report_jobs.search_entities, reports.SEARCH_ENTITIES_SQL),
    (report_jobs.formatted_summary_report, reports.FORMATTED_SUMMARY_REPORT_SQL),
    (report_jobs.pareto_summary, reports.PARETO_SUMMARY_SQL),
    (streams.stream_ledger_ingest, ledger_stream.STREAM_LEDGER_INGEST_SQL),
    (streams.stream_entity_quarter_totals, ledger_stream.STREAM_ENTITY_QUARTER_TOTALS_SQL),
    (ledgers.operator_quarter_changes, summary.OPERATOR_QUARTER_CHANGES_SQL),
    (ledgers.state_growth, summary.STATE_GROWTH_SQL),
    (ledgers.account_class_totals, summary.ACCOUNT_CLASS_TOTALS_SQL),
    (ledgers.registry_field_changes, registry.REGISTRY_FIELD_CHANGES_SQL),
    (ledgers.state_segment_quarter_totals, summary.STATE_SEGMENT_QUARTER_TOTALS_SQL),
    (ledgers.operator_expense_share, summary.OPERATOR_EXPENSE_SHARE_SQL),
    (ledgers.segment_growth, summary.SEGMENT_GROWTH_SQL),
    (steps.drop_unknown_entities, steps.DROP_UNKNOWN_ENTITIES_SQL),
    (steps.keep_positive, steps.KEEP_POSITIVE_SQL),
    (steps.flag_above_threshold, steps.FLAG_ABOVE_THRESHOLD_SQL),
    (steps.rows_at_period_bounds, steps.ROWS_AT_PERIOD_BOUNDS_SQL),
    (steps.group_stats, steps.GROUP_STATS_SQL),
    (steps.grand_total, steps.GRAND_TOTAL_SQL),
    (steps.total_by_state, steps.TOTAL_BY_STATE_SQL),
    (steps.page_metadata, steps.PAGE_METADATA_SQL),
    (steps.period_bounds, steps.PERIOD_BOUNDS_SQL),
    (steps.distinct_entities_by_state, steps.DISTINCT_ENTITIES_BY_STATE_SQL),
    (steps.parse_localized_amount, steps.PARSE_LOCALIZED_AMOUNT_SQL),
    (steps.trim_keys, steps.TRIM_KEYS_SQL),
    (steps.file_periods, steps.FILE_PERIODS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    df = job(spark, sf001)
    got = multiset(tuple(r) for r in df.collect())
    want = multiset(duckdb_rows(sql, sf001, df.columns))
    assert got == want


def test_json_records_parse_back_to_the_summary(spark, sf001):
    import json
    from decimal import Decimal

    records = report_jobs.export_json_records(spark, sf001).collect()
    parsed = {r["position"]: json.loads(r["json"], parse_float=Decimal) for r in records}
    assert all(list(v) == ["name", "state", "total", "mean", "stddev"] for v in parsed.values())
    summary_rows = ledgers.expense_summary_rows(spark, sf001).collect()
    assert {r["position"]: (r["name"], r["state"], r["total"], r["mean"], r["stddev"]) for r in summary_rows} == {
        p: (v["name"], v["state"], Decimal(v["total"]), Decimal(v["mean"]), Decimal(v["stddev"])) for p, v in parsed.items()
    }


def test_approximate_state_counts_are_within_ten_percent(spark, sf001):
    approx = {r["state"]: r for r in warehouse_jobs.approx_state_distribution(spark, sf001).collect()}
    exact = {r["state"]: r for r in warehouse_jobs.state_segment_distribution(spark, sf001).groupBy("state").sum("total").collect()}
    assert set(approx) == set(exact)
    counts = duckdb_rows(
        "SELECT o.uf AS state, count(DISTINCT e.registro_ans) AS n, CAST(sum(e.valor) AS DECIMAL(20,2)) AS total "
        "FROM expense_entries e JOIN operators o ON e.registro_ans = o.registro_ans GROUP BY o.uf",
        sf001,
        ["state", "n", "total"],
    )
    for state, n, total in counts:
        assert abs(approx[state]["entity_count"] - n) <= 0.1 * n
        assert approx[state]["total"] == total
