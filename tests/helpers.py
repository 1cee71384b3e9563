"""Helpers shared by tests: small frames from text and multiset comparison with DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["registry_rows", "ledger_rows", "source_lines", "ledger_archives", "listing_pages", "operators", "expense_entries"]


def source_lines(spark, files: dict[str, str]):
    """A source_lines frame (path, line_no, line) from file texts."""
    rows = []
    for path, text in files.items():
        for i, line in enumerate(text.strip("\n").split("\n"), start=1):
            rows.append((path, i, line))
    return spark.createDataFrame(rows, "path string, line_no bigint, line string")


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def multiset(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def duckdb_rows(sql: str, tables_dir: str, columns: list[str]):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    idx = [rel.columns.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]
