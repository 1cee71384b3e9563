"""Text clean-up rules shared by every reader."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space around keys and amounts: ASCII white space, the
# information separators, NEL, no-break space and the other Unicode space separators.
WHITESPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Field values that delimited readers treat as missing, besides the empty field.
NULL_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A")


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and no-break spaces included.

    Keys are never zero-padded: '001234' and '1234' stay different.
    """
    return F.trim(F.col(c) if isinstance(c, str) else c, F.lit(WHITESPACE))


def null_if_token(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null for an empty field or one that reads exactly as a null token; else unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when((col == "") | col.isin(*tokens), F.lit(None).cast("string")).otherwise(col)
