"""Reports on a handful of made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import parse_amount
from ledgerflow.operators import ledger, registry, reports, summary, warehouse
from ledgerflow.schemas import LEDGER_ROWS, REGISTRY_ROWS

Q1, Q2, Q3 = dt.date(2024, 1, 1), dt.date(2024, 4, 1), dt.date(2024, 7, 1)
# source_file, line_no, date, key, account, amount
LEDGER = [
    ("2024/1T2024.csv", 2, "2024-01-01", "1", "411", "10,00"),
    ("2024/1T2024.csv", 2, "2024-01-01", "1", "411", "10,00"),
    ("2024/1T2024.csv", 3, "2023-10-01", " 2", "311", "-4,00"),
    ("2024/1T2024.csv", 4, "2024-01-01", "9", "411", "7,00"),
    ("2024/3T2024.csv", 2, "2024-07-01", "1", None, "50,00"),
    ("2024/3T2024.csv", 3, "2024-07-01", "2", "411", "5,00"),
    ("2024/3T2024.csv", 4, None, "", "411", "1,00"),
]
# row_seq, key, tax id, name, type, state
REGISTRY = [
    (1, "1", "11222333000181", "Old", "Coop", "SP"),
    (2, "1", "11222333000181", "One", "Coop", "SP"),
    (3, "2", "123", "Two", "Coop", None),
    (4, "3", None, "Two", "Med", "RJ"),
]


@pytest.fixture(scope="module")
def entities(spark):
    rows = [(s, k, t, n, None, m, None, u, None, None) for s, k, t, n, m, u in REGISTRY]
    return registry.current_operators(spark.createDataFrame(rows, REGISTRY_ROWS))


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame([(f, n, d, k, a, None, None, v) for f, n, d, k, a, v in LEDGER], LEDGER_ROWS)


@pytest.fixture(scope="module")
def enriched(raw, entities):
    return ledger.enrich_ledger_rows(ledger.typed_ledger_rows(raw), entities)


@pytest.fixture(scope="module")
def consolidated(enriched):
    return ledger.consolidate(enriched)


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def same(df, columns, expected):
    assert rows(df, *columns.split()) == sorted(expected, key=str)


def test_ledger_reports(raw, enriched, entities):
    typed = ledger.typed_ledger_rows(raw)
    same(ledger.repeated_ledger_lines(raw), "source_file line_no copies", [("2024/1T2024.csv", 2, 2)])
    same(ledger.misdated_ledger_rows(typed), "entity_id line_no period balance_date", [("2", 3, Q1, dt.date(2023, 10, 1))])
    same(ledger.unmatched_ledger_keys(typed, entities), "entity_id rows amount_total periods", [("9", 1, D("7.00"), 1), ("", 1, D("1.00"), 1)])
    same(ledger.account_quarter_totals(typed), "period account rows amount_total positive_total", [
        (Q1, "411", 3, D("27.00"), D("27.00")), (Q1, "311", 1, D("-4.00"), D("0.00")), (Q3, None, 1, D("50.00"), D("50.00")), (Q3, "411", 2, D("6.00"), D("6.00"))])
    same(ledger.quarter_quality_report(enriched), "period rows distinct_entities unmatched_rows consolidated_rows consolidated_amount misdated_rows", [
        (Q1, 4, 3, 1, 2, D("20.00"), 1), (Q3, 3, 2, 1, 2, D("55.00"), 0)])


def test_summaries(consolidated):
    same(summary.state_quarter_totals(consolidated), "state period total rows entities", [("SP", Q1, D("20.00"), 2, 1), ("SP", Q3, D("50.00"), 1, 1), (None, Q3, D("5.00"), 1, 1)])
    same(summary.quarterly_expense_summary(consolidated), "entity_id quarters total quarterly_mean quarterly_stddev", [
        ("1", 2, D("70.00"), D("35.00"), D("21.21")), ("2", 1, D("5.00"), D("5.00"), D("0.00"))])
    same(summary.top_entities_by_state(consolidated), "state rank entity_id total", [("SP", 1, "1", D("70.00")), (None, 1, "2", D("5.00"))])
    same(summary.invalid_tax_id_exposure(consolidated), "entity_id tax_id rows total", [("2", "123", 1, D("5.00"))])
    same(summary.account_class_totals(consolidated), "period account_class rows entities total", [(Q1, "4", 2, 1, D("20.00")), (Q3, None, 1, 1, D("50.00")), (Q3, "4", 1, 1, D("5.00"))])
    same(summary.state_segment_quarter_totals(consolidated), "state segment period total", [("SP", "Coop", Q1, D("20.00")), ("SP", "Coop", Q3, D("50.00")), (None, "Coop", Q3, D("5.00"))])
    same(summary.operator_expense_share(consolidated), "entity_id period share", [("1", Q1, 1.0), ("1", Q3, 1.0), ("2", Q3, 1.0)])


def test_growth(consolidated):
    same(summary.segment_growth(consolidated), "rank segment first_total last_total growth_pct", [(1, "Coop", D("20.00"), D("55.00"), D("175.00"))])
    same(summary.state_growth(consolidated), "rank state first_total last_total growth_pct operators_both", [(1, "SP", D("20.00"), D("50.00"), D("150.00"), 1)])
    # no rows in the second quarter: the third has no previous one to grow from
    same(summary.operator_quarter_changes(consolidated), "entity_id period previous_period change_pct", [("1", Q1, None, None), ("1", Q3, None, None), ("2", Q3, None, None)])


def test_searching_the_summary(consolidated):
    found = reports.search_by_name(summary.expense_summary(consolidated), "^ON")
    assert [r["name"] for r in found.collect()] == ["One"]


def test_registry_reports(spark, entities):
    branch = entities.filter("entity_id = '3'").withColumn("entity_id", F.lit("4"))
    same(registry.namesake_groups(entities.unionByName(branch)), "name state entities entity_ids", [("Two", "RJ", 2, ["3", "4"])])
    before = spark.createDataFrame([("1", "x", "Before", "Coop", "SP"), ("7", None, "Retired", "Med", "RJ")], "registro_ans string, cnpj string, razao_social string, modalidade string, uf string")
    merged = warehouse.upsert_entities(warehouse.operators_as_entities(before), entities)
    same(merged, "entity_id name", [("1", "One"), ("2", "Two"), ("3", "Two"), ("7", "Retired")])


def test_an_exponent_far_below_a_cent_is_zero_at_once(spark):
    texts = ["1e-300000000", "1e-" + "9" * 60, "5e-3", "0,0000001e7", "1e2", "1e-1", "1e300000000"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_amount("t")).collect()]
    assert got == [D("0.00"), D("0.00"), D("0.01"), D("1.00"), D("100.00"), D("0.10"), D("0.00")]
