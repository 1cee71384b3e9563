"""Raw ledger and registry files read from text lines: file status, typed ledger rows,
and the current registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.schemas import INT, STRING, STRING_LIST, struct
from ledgerflow.functions import is_valid_cnpj, parse_amount, period_from_path, strip_ws
from ledgerflow.operators.registry import latest_per_key
from ledgerflow.sources.delimited import describe_headers, field_count, file_headers, parse_fields, with_columns

LEDGER_FOLDER = "/demonstracoes_contabeis/"
REGISTRY_FOLDER = "/operadoras_ativas/"
KEY_COLUMN = "REG_ANS"
AMOUNT_COLUMN = "VL_SALDO_FINAL"

# Name fragments that locate the registry's columns, and the entity column each fills.
REGISTRY_TOKENS = (("REGISTRO", "entity_id"), ("CNPJ", "tax_id"), ("RAZAO", "name"), ("UF", "state"), ("MODALIDADE", "segment"))

FILE_STATUS_SCHEMA = struct(status=STRING, missing=STRING_LIST, header_fields=INT)


def classify_header(names: list[str]) -> tuple[str, list[str]]:
    """'skipped' without an amount column, else 'failed' without a key column, else 'accepted'."""
    missing = [c for c in (KEY_COLUMN, AMOUNT_COLUMN) if c not in names]
    if AMOUNT_COLUMN not in names:
        return "skipped", missing
    if KEY_COLUMN not in names:
        return "failed", missing
    return "accepted", missing


def ledger_lines(source_lines: DataFrame, folder: str = LEDGER_FOLDER) -> DataFrame:
    return source_lines.filter(F.col("path").contains(folder))


def ledger_file_status(source_lines: DataFrame, folder: str = LEDGER_FOLDER) -> DataFrame:
    """Per ledger file: status, missing required columns, data lines and kept lines.

    Files and their headers stay a table; line counts are one aggregation over the data lines.
    """
    lines = ledger_lines(source_lines, folder)
    table = describe_headers(file_headers(lines), lambda names: (*classify_header(names), len(names)), FILE_STATUS_SCHEMA)
    data = lines.filter(F.col("line_no") > 1).select("path", field_count("line").alias("_fields"))
    kept = (F.col("status") == "accepted") & (F.col("_fields") <= F.col("header_fields"))
    counts = (
        data.join(table.select("path", "status", "header_fields"), "path")
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("data_lines"), F.count_if(kept).alias("kept_lines"))
    )
    return table.join(counts, "path", "left").select(
        "path",
        "status",
        "missing",
        F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
        F.coalesce("kept_lines", F.lit(0)).cast("long").alias("kept_lines"),
    )


# Ledger columns that are read, and the names they get.
LEDGER_COLUMNS = {"REG_ANS": "entity_id", "CD_CONTA_CONTABIL": "account", "DESCRICAO": "description", "VL_SALDO_FINAL": "amount"}


def load_ledger_files(source_lines: DataFrame, folder: str = LEDGER_FOLDER) -> DataFrame:
    """Typed expense rows from every accepted ledger file, bound by header name.

    entity_id is REG_ANS stripped of white space, amount the pt-BR amount rule on
    VL_SALDO_FINAL, period the quarter named in the path. Absent columns are null.
    """
    def bind(names: list[str]) -> dict[str, str] | None:
        accepted = classify_header(names)[0] == "accepted"
        return {column: name for name, column in LEDGER_COLUMNS.items() if name in names} if accepted else None

    rows = with_columns(parse_fields(ledger_lines(source_lines, folder), bind), list(LEDGER_COLUMNS.values()))
    return rows.select(
        "path",
        "line_no",
        strip_ws("entity_id").alias("entity_id"),
        "account",
        "description",
        parse_amount("amount").alias("amount"),
        period_from_path("path").alias("period"),
    )


def bind_by_fragment(names: list[str], tokens=REGISTRY_TOKENS) -> dict[str, str]:
    """For each token, the first column (left to right) whose name contains it."""
    bound = {}
    for token, target in tokens:
        match = next((n for n in names if token in n), None)
        if match is None:
            raise ValueError(f"registry file has no column containing {token!r}: {names}")
        bound[target] = match
    return bound


def load_registry_file(source_lines: DataFrame, folder: str = REGISTRY_FOLDER) -> DataFrame:
    """One current row per operator from the raw registry file(s).

    Columns bind by name fragment; entity_id is the stripped REGISTRO field (blank
    lines dropped); the line with the highest line_no wins whole, nulls included.
    """
    parsed = parse_fields(source_lines.filter(F.col("path").contains(folder)), bind_by_fragment)
    rows = with_columns(parsed, [target for _, target in REGISTRY_TOKENS]).withColumn("entity_id", strip_ws("entity_id")).filter("entity_id <> ''")
    latest = latest_per_key(rows, "entity_id", ["line_no", "path"], ["tax_id", "name", "segment", "state"])
    return latest.withColumn("tax_id_valid", is_valid_cnpj(F.col("tax_id")))
