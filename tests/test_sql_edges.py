"""Star-schema queries on tiny facts that hit the edge cases: namesakes, zero and
negative first totals, a null state, and a total equal to the date mean."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerflow.operators import analytics

Q1, Q2 = dt.date(2024, 1, 1), dt.date(2024, 4, 1)


@pytest.fixture(scope="module")
def star(spark):
    # Made-up operators and amounts for the test.
    dim = spark.createDataFrame(
        [("A", "c1", "X", "Seg", "SP"), ("B", "c2", "X", "Seg", "SP"), ("C", "c3", "Y", "Seg", "RJ"), ("D", "c4", "Z", "Seg", None)],
        "registro_ans string, cnpj string, razao_social string, modalidade string, uf string",
    )
    amounts = {"A": ("100.00", "10.00"), "B": ("100.00", "10.00"), "C": ("0.00", "10.00"), "D": ("-20.00", "10.00")}
    rows = []
    for i, (k, (a1, a2)) in enumerate(sorted(amounts.items())):
        rows.append((2 * i, k, Q1, D(a1), "x"))
        rows.append((2 * i + 1, k, Q2, D(a2), "x"))
    facts = spark.createDataFrame(rows, "id bigint, registro_ans string, data_evento date, valor decimal(15,2), descricao_conta string")
    return facts, dim


def test_growth_guard(star):
    got = [(r["entity_id"], r["growth_pct"]) for r in analytics.top_growth(*star).orderBy("rank").collect()]
    assert got == [("A", D("-90.00")), ("B", D("-90.00"))]


def test_states(star):
    got = [tuple(r)[1:] for r in analytics.state_distribution(*star).orderBy("rank").collect()]
    assert got == [("SP", D("220.00"), 2, D("110.00")), ("RJ", D("10.00"), 1, D("10.00")), (None, D("-10.00"), 1, D("-10.00"))]


def test_equal_to_mean_is_not_above(star):
    assert [tuple(r) for r in analytics.above_mean_entities(*star).collect()] == [(1, "X", 2)]
    assert analytics.above_mean_by_entity(*star).count() == 0


def test_segments_sum_to_states(star):
    seg = analytics.state_segment_distribution(*star).groupBy("state").sum("total").collect()
    assert {r[0]: r[1] for r in seg} == {"SP": D("220.00"), "RJ": D("10.00"), None: D("-10.00")}
