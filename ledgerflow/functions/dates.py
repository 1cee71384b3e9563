"""Quarter and balance-date rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'QTYYYY' (quarter 1-4, 'T', four-digit year) anywhere in a file path; the greedy
# prefix makes the last occurrence win.
QUARTER_IN_PATH = r"^.*([1-4])T([0-9]{4})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_from_path(path: Column | str, pattern: str = QUARTER_IN_PATH) -> Column:
    """First day of the quarter named by the last 'QTYYYY' in a path; null if none.

    'demonstracoes_contabeis/2024/3T2024.csv' gives 2024-07-01. In-file dates are
    inconsistent, so the file name is the authority for a ledger row's quarter.
    """
    p = _col(path)
    quarter = F.regexp_extract(p, pattern, 1)
    year = F.regexp_extract(p, pattern, 2)
    return F.when(
        quarter != "", F.make_date(year.cast("int"), quarter.cast("int") * 3 - 2, F.lit(1))
    )


def parse_balance_date(c: Column | str) -> Column:
    """Read 'YYYY-MM-DD' or 'DD/MM/YYYY' into a date; anything else (or an invalid day) is null."""
    s = _col(c)
    return (
        F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(s, "dd/MM/yyyy"))
    )


def quarter_start(c: Column | str) -> Column:
    """First day of the quarter containing a date."""
    return F.trunc(_col(c), "quarter")
