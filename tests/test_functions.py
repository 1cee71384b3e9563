"""Column rules checked against fixed vectors and properties."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.functions import (
    div_round_half_away,
    format_brl,
    is_valid_cnpj,
    parse_amount,
    parse_balance_date,
    pct_change_round_half_away,
    period_from_path,
    strip_ws,
)


def column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def run(spark, values, fn, dtype="string"):
    return [r[0] for r in column(spark, values, dtype).select(fn(F.col("v"))).collect()]


# Made-up tax IDs for the test, chosen to pass or fail the check digits.
VALID_CNPJ = ["11222333000181", "11.222.333/0001-81", "00000000000191", "00000000000604", "00000000001830"]
INVALID_CNPJ = ["11222333000191", "11222333000182", "00000000000000", "11111111111111", "1122233300018",
                "112223330001810", "191", "", None]


def test_cnpj_vectors(spark):
    assert run(spark, VALID_CNPJ, is_valid_cnpj) == [True] * len(VALID_CNPJ)
    assert run(spark, INVALID_CNPJ, is_valid_cnpj) == [False] * len(INVALID_CNPJ)


def test_cnpj_exactly_one_valid_ending(spark):
    bases = ["112223330001", "407165380001", "000000000001", "987654321000"]
    rows = [(b, f"{b}{i:02d}") for b in bases for i in range(100)]
    df = spark.createDataFrame(rows, "base string, v string")
    counts = {r[0]: r[1] for r in df.groupBy("base").agg(F.sum(is_valid_cnpj("v").cast("int"))).collect()}
    assert counts == {b: 1 for b in bases}


def test_cnpj_punctuation_does_not_matter(spark):
    assert run(spark, ["40.716.538/0001-11", "40716538000111"], is_valid_cnpj) == [True, True]


def test_amount_vectors(spark):
    values = ["1.234,56", "-10,00", "  7,5  ", "1234.56", "1,005", "1e3", "\t12,00 ", "9.999.999.999.999,99"]
    expected = ["1234.56", "-10.00", "7.50", "123456.00", "1.01", "1000.00", "12.00", "9999999999999.99"]
    assert [str(v) for v in run(spark, values, parse_amount)] == expected


def test_amount_junk_is_zero(spark):
    junk = ["abc", "R$ 1,00", "(5,00)", "1,2,3", "inf", "0,004", "", None, "NA", "n/d", "99.999.999.999.999,99", "1e30"]
    assert run(spark, junk, parse_amount) == [Decimal("0.00")] * len(junk)


@settings(max_examples=30, deadline=None)
@given(st.decimals(min_value=Decimal("-9999999999999.99"), max_value=Decimal("9999999999999.99"), places=2))
def test_formatting_round_trips_through_the_amount_rule(spark, value):
    df = spark.createDataFrame([(value,)], "v decimal(15,2)")
    text = df.select(format_brl("v")).first()[0]
    assert text.startswith("R$ ")
    back = spark.createDataFrame([(text[3:],)], "v string").select(parse_amount("v")).first()[0]
    assert back == value


def test_format_vectors(spark):
    values = [Decimal("1234567.50"), Decimal("0"), Decimal("-1234.5")]
    assert run(spark, values, format_brl, "decimal(20,2)") == ["R$ 1.234.567,50", "R$ 0,00", "R$ -1.234,50"]


def test_rounded_ratio_rounds_once(spark):
    df = spark.createDataFrame([(Decimal("1234999999.90"), Decimal("100000000000.00"))], "a decimal(20,2), b decimal(20,2)")
    assert df.select(div_round_half_away(F.col("a") * 100, F.col("b"))).first()[0] == Decimal("1.23")


def test_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("0.05"), 2), (Decimal("-0.05"), 2), (Decimal("10.00"), 3), (Decimal("-10.00"), 3)],
        "a decimal(20,2), n bigint",
    )
    got = [r[0] for r in df.select(div_round_half_away(F.col("a"), F.col("n"))).collect()]
    assert got == [Decimal("0.03"), Decimal("-0.03"), Decimal("3.33"), Decimal("-3.33")]


def test_growth_percent(spark):
    df = spark.createDataFrame(
        [(Decimal("100.00"), Decimal("10.00")), (Decimal("1500.00"), Decimal("3000.00")), (Decimal("0.00"), Decimal("1.00"))],
        "f decimal(20,2), l decimal(20,2)",
    )
    got = [r[0] for r in df.select(pct_change_round_half_away(F.col("f"), F.col("l"))).collect()]
    assert got == [Decimal("-90.00"), Decimal("100.00"), None]


def test_period_and_dates(spark):
    import datetime as dt

    assert run(spark, ["x/2024/3T2024.csv", "x/y.csv", "a/1T2023_parcial.csv", "2T2023.CSV"], period_from_path) == [
        dt.date(2024, 7, 1), None, dt.date(2023, 1, 1), dt.date(2023, 4, 1)]
    assert run(spark, ["2024-01-31", "31/01/2024", "2024-02-30", " 2024-01-01", None, "01-01-2024"], parse_balance_date) == [
        dt.date(2024, 1, 31), dt.date(2024, 1, 31), None, None, None, None]


@pytest.mark.parametrize("raw", [" 001234", "001234\t", " 001234 ", "001234"])
def test_strip_keeps_zero_padding(spark, raw):
    assert run(spark, [raw], strip_ws) == ["001234"]
