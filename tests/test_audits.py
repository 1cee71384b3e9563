"""Ledger audits on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerflow.operators import audits, ledger, registry
from ledgerflow.schemas import LEDGER_ROWS, REGISTRY_ROWS

Q1, Q2, Q3, Q4 = (dt.date(2024, month, 1) for month in (1, 4, 7, 10))


def file_of(quarter: int) -> str:
    return f"2024/{quarter}T2024.csv"


def ledger_rows(spark, rows):
    """Raw ledger rows from (quarter, line, key, account, amount)."""
    return spark.createDataFrame([(file_of(q), n, None, key, account, None, None, amount) for q, n, key, account, amount in rows], LEDGER_ROWS)


@pytest.fixture(scope="module")
def registry_rows(spark):
    rows = [(1, "1", "One", "2020-05-05"), (2, "2", "Two", "31/08/2024"), (3, "3", None, "soon"), (4, "1", "One", None)]
    return spark.createDataFrame([(seq, key, None, name, None, "Coop", None, "SP", None, since) for seq, key, name, since in rows], REGISTRY_ROWS)


def enriched(spark, registry_rows, rows):
    return ledger.enrich_ledger_rows(ledger.typed_ledger_rows(ledger_rows(spark, rows)), registry.current_operators(registry_rows))


def test_overstated_totals_fall_into_four_parts(spark, registry_rows):
    rows = [
        (1, 2, "1", "41", "100,00"), (1, 3, "1", "4111", "60,00"), (1, 3, "1", "4111", "60,00"), (1, 4, "1", "42", "5,00"),
        (1, 5, "1", "31", "900,00"), (1, 6, "1", None, "7,00"), (1, 7, "1", "4", "1,00"), (1, 8, "1", "", "2,00"),
        (2, 2, "1", "41", "9,00"), (2, 3, "1", "411", "-9,00"),  # a sub-account that isn't counted makes no subtotal
        (2, 4, "2", "411", "3,00"), (2, 5, "9", "41", "8,00"),
    ]
    columns = ["entity_id", "period", "total", "repeated", "other_accounts", "subtotals", "expenses"]
    found = audits.expense_overstatement_bridge(enriched(spark, registry_rows, rows))
    assert found.columns == columns
    got = {(r["entity_id"], r["period"]): tuple(r)[2:] for r in found.collect()}
    assert got == {
        ("1", Q1): (D("1135.00"), D("60.00"), D("909.00"), D("101.00"), D("65.00")),
        ("1", Q2): (D("9.00"), D("0.00"), D("0.00"), D("0.00"), D("9.00")),
        ("2", Q2): (D("3.00"), D("0.00"), D("0.00"), D("0.00"), D("3.00")),
    }
    assert all(total == sum(parts) for total, *parts in got.values())
    twice = audits.expense_overstatement_bridge(enriched(spark, registry_rows, rows * 2))
    assert {(r["entity_id"], r["period"]): tuple(r)[4:] for r in twice.collect()} == {key: row[2:] for key, row in got.items()}


def test_gaps_are_runs_of_expected_quarters(spark, registry_rows):
    typed = ledger.typed_ledger_rows(ledger_rows(spark, [(1, 2, "9", "4", "1"), (2, 2, " 1", "4", "n/d"), (3, 2, "2", "4", "1"), (4, 2, "9", "4", "1")]))
    found = {tuple(r) for r in audits.filing_gaps(registry_rows, typed).collect()}
    assert found == {
        ("1", Q1, Q1, "One", 1, False), ("1", Q3, Q4, "One", 2, True),  # the current row has no date: expected from the first quarter on
        ("2", Q4, Q4, "Two", 1, True),  # registered in the third quarter
        ("3", Q1, Q4, None, 4, True),
    }
    assert audits.filing_gaps(registry_rows, typed.limit(0)).count() == 0


def test_a_quarter_without_files_splits_no_gap(spark, registry_rows):
    typed = ledger.typed_ledger_rows(ledger_rows(spark, [(1, 2, "9", "4", "1"), (4, 2, "2", "4", "1")]))
    assert ("1", Q1, Q4, "One", 2, True) in {tuple(r) for r in audits.filing_gaps(registry_rows, typed).collect()}


def test_decimal_points_are_reported_with_the_likely_amount(spark, registry_rows):
    amounts = ["1234.56", "1.234", " 12.345 ", "1234.567", "+.5", "1.2.3", "10,50", "-7.25", "12.3456", "1e3", "5."]
    rows = enriched(spark, registry_rows, [(1, n, "1", "41", a) for n, a in enumerate(amounts)])
    got = {r["raw_amount"]: (r["amount"], r["likely_amount"], r["excess"]) for r in audits.misread_amounts(rows).collect()}
    assert got == {
        "1234.56": (D("123456.00"), D("1234.56"), D("122221.44")),
        "1234.567": (D("1234567.00"), D("1234.57"), D("1233332.43")),
        "+.5": (D("5.00"), D("0.50"), D("4.50")),
        "12.3456": (D("123456.00"), D("12.35"), D("123443.65")),
    }


def test_loss_ratio_uses_total_accounts_once(spark, registry_rows):
    rows = [
        (1, 2, "1", "41", "80,00"), (1, 2, "1", "41", "80,00"), (1, 3, "1", "411", "50,00"), (1, 4, "1", "31", "90,00"),
        (2, 2, "2", "41", "10,00"), (3, 2, "2", "31", "-5,00"), (3, 3, "2", "41", "1,00"), (1, 5, "9", "41", "1,00"),
    ]
    found = audits.operator_loss_ratio(ledger.typed_ledger_rows(ledger_rows(spark, rows)), registry.current_operators(registry_rows))
    assert {tuple(r) for r in found.collect()} == {
        ("1", Q1, "One", "Coop", D("80.00"), D("90.00"), D("88.89")),
        ("2", Q2, "Two", "Coop", D("10.00"), D("0.00"), None),
        ("2", Q3, "Two", "Coop", D("1.00"), D("-5.00"), None),
    }


def test_both_sides_of_a_shared_quarter_are_compared(spark, registry_rows):
    facts = [
        (1, "1", dt.date(2024, 2, 9), D("10.00")), (2, " 1", Q1, None), (3, "2", Q1, D("4.00")), (4, None, Q1, D("-1.00")), (5, None, Q1, D("1.00")),
        (6, "7", Q1, D("3.00")), (7, "1", Q4, D("5.00")), (8, "1", None, D("5.00")),
    ]
    stored = spark.createDataFrame([(i, key, day, value, None) for i, key, day, value in facts], "id long, registro_ans string, data_evento date, valor decimal(15,2), descricao_conta string")
    rows = ledger.consolidate(enriched(spark, registry_rows, [(1, 2, "1", "41", "10,00"), (1, 3, "2", "41", "5,00"), (1, 4, "3", "41", "2,00"), (2, 2, "1", "41", "9,00")]))
    found = audits.reconcile_warehouse_quarters(stored, rows)
    assert {tuple(r) for r in found.collect()} == {
        (Q1, "1", 2, 1, D("10.00"), D("10.00"), D("0.00"), "equal"),
        (Q1, "2", 1, 1, D("4.00"), D("5.00"), D("1.00"), "different"),
        (Q1, "3", 0, 1, D("0.00"), D("2.00"), D("2.00"), "ledger_only"),
        (Q1, "7", 1, 0, D("3.00"), D("0.00"), D("-3.00"), "warehouse_only"),
        (Q1, None, 2, 0, D("0.00"), D("0.00"), D("0.00"), "warehouse_only"),
    }
    assert audits.reconcile_warehouse_quarters(stored.filter("id = 7"), rows).count() == 0
