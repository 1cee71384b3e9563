"""Removal of boilerplate lines that turn up on many sites.

A HyperLogLog sketch of the sites is kept for every distinct line; sketches merge, so a line
that half of all pages share costs one small row per task. A sketch settles all lines that are
clearly above or below the threshold; the few near it get an exact distinct count. One
document keeps each such line: the one with the smallest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import materialized

#: Distinct sites from which on a line is boilerplate.
MIN_SITES = 10
#: Sketch precision: 2^12 registers estimate within 1.6 percent (one standard error).
SKETCH_BITS = 12
#: Share of the threshold within which an estimate isn't trusted: three standard errors.
MARGIN = 0.05


def _rows(documents: DataFrame, site: str) -> DataFrame:
    """Each document as one struct, with the columns used here beside it under names of their own."""
    return documents.select(
        F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"),
        F.col("doc_id").alias("doc"),
        F.xxhash64("doc_id", "text").alias("text_key"),
        F.col(f"`{site}`").alias("site"),
        F.split("text", "\n").alias("lines"),
    )


def _lines(rows: DataFrame) -> DataFrame:
    """Lines with text: document, position, and a key of the line without outer white space."""
    lines = rows.select("doc", "text_key", "site", F.posexplode("lines").alias("at", "line"))
    line = F.btrim("line", F.lit(" \t\r"))
    return lines.filter(line != "").select("doc", "text_key", "site", "at", F.xxhash64(line).alias("line_key"), F.length(line).alias("line_chars"))


def boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Keys of the lines on ``min_sites`` sites or more, and the document that keeps each."""
    key = ["line_key", "line_chars"]
    spread = lines.groupBy(*key).agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sites"), F.min("doc").alias("keeper"))
    spread = spread.select(*key, "keeper", F.hll_sketch_estimate("sites").alias("estimate"))
    likely = materialized(spread.filter(F.col("estimate") >= min_sites * (1 - MARGIN) - 1), "line-spread")
    near = likely.filter(F.col("estimate") <= min_sites * (1 + MARGIN) + 1)
    counted = lines.join(near.select(*key), key, "left_semi").groupBy(*key).agg(F.count_distinct("site").alias("exact"))
    decided = likely.join(counted, key, "left")
    return decided.filter(F.coalesce("exact", "estimate") >= min_sites).select(*key, "keeper")


def _with_removed(documents: DataFrame, site: str, min_sites: int) -> tuple[DataFrame, Column]:
    """Document rows with the positions of the lines to remove, and the text that is left."""
    rows = _rows(documents, site)
    lines = _lines(rows)
    found = lines.join(boilerplate_lines(lines, min_sites), ["line_key", "line_chars"])
    found = found.filter(~F.col("doc").eqNullSafe(F.col("keeper")))
    removed = found.groupBy(F.col("doc").alias("of"), F.col("text_key").alias("of_text")).agg(F.collect_set("at").alias("removed"))
    joined = rows.join(removed, F.col("doc").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("of_text")), "left")
    left = F.filter("lines", lambda line, at: ~F.array_contains("removed", at))
    return joined, F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n"))


def line_reports(documents: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """What the removal does to every document, one row per input row.

    Returns doc_id, n_lines, n_removed and kept_sha256 of the text that is left. A null text
    has no lines; lines without text are never removed; a null site counts for no line.
    """
    joined, text = _with_removed(documents, site, min_sites)
    return joined.select(
        F.col("doc").alias("doc_id"),
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("long").alias("n_removed"),
        F.sha2(F.coalesce(text, F.lit("")), 256).alias("kept_sha256"),
    )


def drop_boilerplate(documents: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """The documents with all their columns, without boilerplate lines in ``text``.

    A document of which nothing but white space is left is dropped.
    """
    joined, text = _with_removed(documents, site, min_sites)
    columns = {c: F.col("row").getField(c) for c in documents.columns} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.length(text).cast(documents.schema["n_chars"].dataType)
    kept = joined.filter(F.col("removed").isNull() | (F.btrim(text, F.lit(" \t\r\n")) != ""))
    return kept.select(*(column.alias(name) for name, column in columns.items()))
