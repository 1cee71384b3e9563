"""Brazilian-format money: parsing ledger text and formatting report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import strip_ws

# A plain decimal number once thousands dots are gone and the comma became a dot:
# optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_amount(c: Column | str) -> Column:
    """Parse a pt-BR amount ('1.234.567,89') into decimal(15,2); anything unusable is 0.

    Every '.' is removed and ',' becomes '.', so '1234.56' reads as 123456.00. The value
    is rounded half away from zero to cents, exactly (no floating point): '1,005' is 1.01.
    Null, junk ('R$ 1,00', '(5,00)', '1,2,3', 'inf'), and values too large for
    decimal(15,2) give 0.00.
    """
    col = F.col(c) if isinstance(c, str) else c
    normalized = F.translate(F.replace(strip_ws(col), F.lit("."), F.lit("")), ",", ".")
    # Casting text to decimal(15,2) rounds half away from zero on the exact digits and
    # gives null on overflow; the pattern keeps out what the rule does not call a number.
    # A value below half a cent is 0; an exponent that far down isn't worth expanding.
    exponent = F.regexp_extract(normalized, "[eE]([+-]?[0-9]+)$", 1).try_cast("decimal(38,0)")
    expandable = F.coalesce(exponent, F.lit(0)) >= -(F.length(normalized) + 3)
    tiny = normalized.rlike("[eE]-[0-9]{39,}$")
    return F.coalesce(
        F.when(normalized.rlike(NUMBER_PATTERN) & expandable & ~tiny, normalized.try_cast("decimal(15,2)")),
        F.lit(0).cast("decimal(15,2)"),
    )


def format_brl(c: Column | str) -> Column:
    """Format a decimal as Brazilian currency text: 1234567.5 -> 'R$ 1.234.567,50'.

    Thousands are grouped with '.', the two decimals follow ',', negatives carry a
    leading '-'. Removing 'R$ ' and applying :func:`parse_amount` gives the value back.
    """
    col = F.col(c) if isinstance(c, str) else c
    text = F.translate(F.format_number(col.cast("decimal(38,2)"), 2), ",.", ".,")
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.concat(F.lit("R$ "), text))
