"""Column-level rules, all built from native Spark SQL expressions."""

from ledgerflow.functions.amounts import format_brl, parse_amount
from ledgerflow.functions.arith import cents, div_round_half_away, pct_change_round_half_away
from ledgerflow.functions.dates import parse_balance_date, period_from_path, quarter_start
from ledgerflow.functions.tax_id import is_valid_cnpj
from ledgerflow.functions.text import NULL_TOKENS, WHITESPACE, null_if_token, strip_ws

__all__ = [
    "NULL_TOKENS",
    "WHITESPACE",
    "cents",
    "div_round_half_away",
    "format_brl",
    "is_valid_cnpj",
    "null_if_token",
    "parse_amount",
    "pct_change_round_half_away",
    "parse_balance_date",
    "period_from_path",
    "quarter_start",
    "strip_ws",
]
