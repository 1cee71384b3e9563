"""Delimited text files held as one row per text line: (file, line_no, line).

Each file carries its own header (quoted or not, any case, padded names, columns in any
order). Files with the same header text share a layout. Only the distinct layouts are read on
the driver; which file has which header stays a table. Each layout gets one scan that parses
its lines with Spark's CSV parser (``from_csv``) and binds the fields by name, and the parts are
unioned by name.

Parsing rules, matching a lenient CSV reader: ';'-separated, fields quoted with '"'
and doubled quotes inside; a line with more fields than its header is dropped, a
shorter one gets nulls; empty fields and the null tokens are null; other fields keep
their white space.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.text import NULL_TOKENS, null_if_token

# A quoted field, doubled quotes inside; a quote opens a field only at its start. Possessive
# quantifiers keep the match linear even for a long field whose closing quote is missing.
QUOTED_FIELD = r'(^|%s)"(?:[^"]++|"")*+"'


def split_header(line: str, sep: str = ";", quote: str = '"') -> list[str]:
    """Header names of a delimited file, unquoted, stripped and upper-cased."""
    row = next(csv.reader([line], delimiter=sep, quotechar=quote, doublequote=True), [])
    return [name.strip().upper() for name in row]


def field_count(line: Column | str, sep: str = ";") -> Column:
    """Number of fields in a line, separators inside quoted fields not counted."""
    text = F.col(line) if isinstance(line, str) else line
    bare = F.regexp_replace(text, QUOTED_FIELD % re.escape(sep), "$1")
    return F.length(bare) - F.length(F.replace(bare, F.lit(sep), F.lit(""))) + 1


def file_headers(lines: DataFrame, file_col: str = "path", line_no_col: str = "line_no", text_col: str = "line") -> DataFrame:
    """Each file with its header line (line 1): ``file_col`` and header."""
    return lines.filter(F.col(line_no_col) == 1).groupBy(file_col).agg(F.max(text_col).alias("header"))


def layouts(headers: DataFrame) -> list[str]:
    """The distinct header lines, sorted: one for each way in which files are laid out."""
    return sorted(row.header for row in headers.select("header").distinct().collect() if row.header is not None)


def describe_headers(headers: DataFrame, describe: Callable[[list[str]], tuple], schema: T.StructType) -> DataFrame:
    """Each file with what ``describe`` says about the names in its header, as further columns."""
    rows = [(header, *describe(split_header(header))) for header in layouts(headers)]
    table = headers.sparkSession.createDataFrame(rows, T.StructType([T.StructField("header", T.StringType()), *schema.fields]))
    return headers.join(table, "header").drop("header")


def parse_fields(
    lines: DataFrame,
    bind: Callable[[list[str]], dict[str, str] | None],
    file_col: str = "path",
    line_no_col: str = "line_no",
    text_col: str = "line",
    sep: str = ";",
    null_tokens: tuple[str, ...] = NULL_TOKENS,
) -> DataFrame:
    """The data lines (line_no > 1) of all files, each read by its own header, in one scan.

    ``bind`` gets the names in a header and returns which of them each output column takes, or
    None to leave such files out. Every line is split once; a small table tells for each file at
    which places its columns stand. Returns ``file_col``, ``line_no_col`` and the output columns
    as text, null where a file lacks one. Of repeated names the first counts. Lines with more
    fields than their header are dropped, shorter ones end with nulls.
    """
    headers = file_headers(lines, file_col, line_no_col, text_col)
    known = [(header, names, bound) for header in layouts(headers) if (bound := bind(names := split_header(header, sep))) is not None]
    columns = list(dict.fromkeys(column for *_, bound in known for column in bound))
    places = [(header, len(names), [names.index(bound[c]) if c in bound else None for c in columns]) for header, names, bound in known]
    by_file = headers.join(headers.sparkSession.createDataFrame(places, "header string, header_fields int, places array<int>"), "header").drop("header")
    width = max((len(names) for _, names, _ in known), default=1)
    schema = ", ".join(f"_c{i} string" for i in range(width))
    options = {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    body = lines.filter(F.col(line_no_col) > 1).select(file_col, line_no_col, F.col(text_col).alias("text")).join(by_file, file_col)
    fits = body.filter(field_count("text", sep) <= F.col("header_fields")).withColumn("row", F.from_csv("text", schema, options))
    fields = fits.select(file_col, line_no_col, "places", F.array(*(f"row._c{i}" for i in range(width))).alias("fields"))
    return fields.select(file_col, line_no_col, *(null_if_token(F.get("fields", F.get("places", F.lit(i))), null_tokens).alias(c) for i, c in enumerate(columns)))


def with_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with text columns of nulls for those of ``columns`` that it lacks."""
    return df.withColumns({c: F.lit(None).cast("string") for c in columns if c not in df.columns})


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by ``mapping``; other columns pass through and absent names are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def project_available(df: DataFrame, columns: list[str]) -> DataFrame:
    """The wanted columns that exist, in the wanted order."""
    return df.select(*[c for c in columns if c in df.columns])
