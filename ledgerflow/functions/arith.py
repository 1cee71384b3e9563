"""Exact decimal arithmetic for ratios that must round half away from zero once."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(c: Column) -> Column:
    """A 2-place decimal as a whole number of cents, decimal(38,0)."""
    return (c * 100).cast("decimal(38,0)")


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for integers a >= 0, b > 0 held as decimal(38,0).

    Spark rounds a decimal quotient to a few fraction digits, which can lift a value
    just below an integer up to it; one comparison undoes that.
    """
    q0 = F.floor(a / b).cast("decimal(38,0)")
    return F.when(q0 * b > a, q0 - 1).otherwise(q0)


def div_round_half_away(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """numerator / denominator rounded half away from zero to ``scale`` places, exactly.

    Plain decimal division keeps only a few fraction digits and then rounds a second
    time (1234999999.90 / 100000000000 * 100 would become 1.24, not 1.23). Here both
    sides become integers n and d > 0 and sign(n) * floor((2|n| + d) / 2d) decides the
    last digit once. Null when the denominator is null or not positive.
    """
    factor = 10**scale
    n = (numerator * factor).cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    whole = _floor_div(F.abs(n) * 2 + d, d * 2)
    signed = F.when(n < 0, -whole).otherwise(whole)
    return F.when(d > 0, (signed / F.lit(factor)).cast(f"decimal(38,{scale})"))


def pct_change_round_half_away(first: Column, last: Column, scale: int = 2) -> Column:
    """(last - first) / first * 100, rounded half away from zero to ``scale`` places.

    Computed on whole cents so the only rounding is the final one. Null unless
    first > 0 and last is not null.
    """
    n = cents(last) - cents(first)
    return div_round_half_away(n * 100, cents(first), scale)
