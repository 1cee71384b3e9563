"""Null and repeated-key semantics on small built rows (all rows made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerflow.operators import analytics, ledger, registry, summary
from ledgerflow.schemas import LEDGER_ROWS, REGISTRY_ROWS


def registry_rows(spark, rows):
    full = [(seq, key, cnpj, name, None, seg, None, uf, None, None) for seq, key, cnpj, name, seg, uf in rows]
    return spark.createDataFrame(full, REGISTRY_ROWS)


def test_latest_row_wins_whole_and_blank_keys_drop(spark):
    reg = registry_rows(spark, [
        (1, "000001", "11222333000181", "OLD NAME", "Seg", "SP"),
        (2, " 000001\t", None, None, "Seg", None),
        (3, "\u00a0", "11222333000181", "NO KEY", "Seg", "SP"),
        (4, None, "11222333000181", "NULL KEY", "Seg", "SP"),
        (5, "000002", "11222333000181", "B", "Seg", "RJ"),
        (6, "000002", "11222333000181", "B", "Seg", "RJ"),
    ])
    got = {r["entity_id"]: tuple(r)[1:] for r in registry.current_operators(reg).collect()}
    assert got == {"000001": (None, None, "Seg", None, False), "000002": ("11222333000181", "B", "Seg", "RJ", True)}
    hist = {r["row_seq"]: (r["version"], r["versions"], r["is_current"]) for r in registry.registry_history(reg).collect()}
    assert hist == {1: (1, 2, False), 2: (2, 2, True), 5: (1, 2, False), 6: (2, 2, True)}
    report = registry.registry_quality_report(reg).first()
    assert (report["blank_keys"], report["distinct_keys"], report["superseded_rows"]) == (2, 2, 2)
    assert report["repeated_content"] == 1


def test_null_name_survives_consolidation_but_not_the_summary(spark):
    reg = registry_rows(spark, [(1, "000001", "11222333000181", None, "Seg", "SP"), (2, "000002", "1", "DESCONHECIDO", "Seg", "SP")])
    rows = [
        ("2024/1T2024.csv", 2, "2024-01-01", "000001", "41", None, None, "10,00"),
        ("2024/1T2024.csv", 2, "2024-01-01", "000001", "41", None, None, "10,00"),
        ("2024/1T2024.csv", 3, "2024-01-01", "000002", "41", None, None, "5,00"),
        ("2024/1T2024.csv", 4, None, None, "41", None, None, None),
    ]
    led = spark.createDataFrame(rows, LEDGER_ROWS)
    enriched = ledger.enrich_ledger_rows(ledger.typed_ledger_rows(led), registry.current_operators(reg))
    kept = ledger.consolidate(enriched).collect()
    assert [(r["entity_id"], r["name"], r["amount"]) for r in kept] == [("000001", None, D("10.00"))] * 2
    reasons = sorted(r["reason"] for r in ledger.rejected_ledger_rows(enriched).collect())
    assert reasons == ["unknown_entity", "unknown_entity"]
    assert summary.expense_summary(ledger.consolidate(enriched)).count() == 0


def test_null_amounts_and_null_growth(spark):
    q1, q2 = dt.date(2024, 1, 1), dt.date(2024, 4, 1)
    dim = spark.createDataFrame([("A", "x", "A", "S", "SP"), ("B", "x", "B", "S", "RJ")], "registro_ans string, cnpj string, razao_social string, modalidade string, uf string")
    facts = spark.createDataFrame(
        [(1, "A", q1, D("10.00"), None), (2, "A", q2, None, None), (3, "B", q1, None, None), (4, "B", q2, None, None), (5, None, q1, D("1.00"), None)],
        "id bigint, registro_ans string, data_evento date, valor decimal(15,2), descricao_conta string",
    )
    growth = analytics.growth_first_last_all(facts, dim).collect()
    assert [(r["entity_id"], r["first_total"], r["last_total"], r["growth_pct"]) for r in growth] == [("A", D("10.00"), None, None)]
    states = {r["state"]: (r["total"], r["entity_count"]) for r in analytics.state_segment_distribution(facts, dim).collect()}
    assert states == {"SP": (D("10.00"), 1), "RJ": (None, 1)}
    totals = {(r["entity_id"], r["event_date"]): (r["total"], r["facts"]) for r in analytics.entity_quarter_totals(facts).collect()}
    assert totals[("B", q1)] == (None, 1) and totals[(None, q1)] == (D("1.00"), 1)
    means = {r["event_date"]: (r["entity_totals"], r["sum_totals"]) for r in analytics.quarter_mean_entity_total(facts).collect()}
    assert means == {q1: (2, D("11.00"))}
    assert analytics.above_mean_by_entity(facts, dim).filter(F.col("entity_id") == "B").count() == 0
