"""Brazilian company tax ID (CNPJ) check-digit rule as a native column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Check-digit weights of the CNPJ rule: the first over digits 1-12, the second over 1-13.
FIRST_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def _digit(digits: Column, pos: int) -> Column:
    # ascii() - 48 turns a '0'-'9' character into its value and can never fail.
    return F.ascii(F.substring(digits, pos, 1)) - 48


def _check_digit(digits: Column, weights: tuple[int, ...]) -> Column:
    total = sum((_digit(digits, i + 1) * w for i, w in enumerate(weights)), F.lit(0))
    r = total % 11
    return F.when(r < 2, F.lit(0)).otherwise(11 - r)


def is_valid_cnpj(c: Column | str) -> Column:
    """True when a tax ID passes the 14-digit CNPJ rule; never null.

    Non-digits are removed first, so '40.716.538/0001-11' and '40716538000111' get the
    same answer. The rest must be exactly 14 digits, not all the same digit, and digits
    13 and 14 must equal the mod-11 check digits. Null or empty input is invalid.
    """
    col = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_replace(col, "[^0-9]", "")
    shaped = (F.length(digits) == 14) & ~digits.rlike(r"^([0-9])\1{13}$")
    checks = (_digit(digits, 13) == _check_digit(digits, FIRST_WEIGHTS)) & (
        _digit(digits, 14) == _check_digit(digits, SECOND_WEIGHTS)
    )
    return F.coalesce(F.when(shaped, checks), F.lit(False))
