"""Ledger rows: typing, enrichment from the registry, consolidation and audits.

Everything up to consolidation is a narrow projection plus one lookup join against
the registry dimension. The dimension is tiny next to the ledgers, so Spark plans a
broadcast hash join when its size estimate is under ``spark.sql.autoBroadcastJoinThreshold``
(and adaptive execution re-checks the real size at run time); beyond that it falls
back to a sort-merge join whose skewed partitions (one operator holds ~10% of the
rows) adaptive skew handling splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import parse_amount, parse_balance_date, period_from_path, quarter_start, strip_ws
from ledgerflow.functions import sql_rules as _sql

UNKNOWN_NAME = "DESCONHECIDO"

# Values given to ledger rows whose key the registry does not know.
UNMATCHED_DEFAULTS = {"tax_id": "00000000000000", "name": UNKNOWN_NAME, "segment": "ND", "state": "ND"}


def typed_ledger_rows(ledger_rows: DataFrame) -> DataFrame:
    """Type every raw ledger row; one output row per input row.

    entity_id is the stripped key, amount the pt-BR amount rule, period the quarter
    named by the file, balance_date the row's own date. raw_amount and description
    ride along for the quarantine and fact tables and are pruned when unused.
    """
    return ledger_rows.select(
        "source_file",
        "line_no",
        strip_ws("reg_ans").alias("entity_id"),
        F.col("cd_conta_contabil").alias("account"),
        parse_amount("vl_saldo_final").alias("amount"),
        period_from_path("source_file").alias("period"),
        parse_balance_date("data").alias("balance_date"),
        F.col("vl_saldo_final").alias("raw_amount"),
        F.col("descricao").alias("description"),
    )


def enrich_ledger_rows(typed: DataFrame, entities: DataFrame) -> DataFrame:
    """Left lookup of each typed ledger row in the current registry.

    One output row per ledger row. ``matched`` says whether the key exists; matched
    rows keep the registry's attributes (nulls included), unmatched rows (empty and
    null keys too) get the fixed defaults. A default never replaces a matched null.
    """
    dim = entities.select(
        "entity_id",
        *[F.col(c).alias(f"_dim_{c}") for c in ("tax_id", "name", "segment", "state", "tax_id_valid")],
        F.lit(True).alias("_matched"),
    )
    joined = typed.join(dim, "entity_id", "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    attrs = [
        F.when(matched, F.col(f"_dim_{c}")).otherwise(F.lit(default)).alias(c)
        for c, default in UNMATCHED_DEFAULTS.items()
    ]
    rest = [c for c in typed.columns if c != "entity_id"]
    return joined.select(
        "entity_id",
        *rest,
        matched.alias("matched"),
        *attrs,
        (matched & F.coalesce(F.col("_dim_tax_id_valid"), F.lit(False))).alias("tax_id_valid"),
    )


def known_entity() -> Column:
    """True unless the name is exactly the sentinel 'DESCONHECIDO'; a null name is kept."""
    return ~F.col("name").eqNullSafe(UNKNOWN_NAME)


def positive(column: str = "amount") -> Column:
    """True for values strictly above zero (drops reversals, zeros and unparseable amounts)."""
    return F.col(column) > 0


def drop_unknown_entities(df: DataFrame) -> DataFrame:
    """Rows whose name is not the sentinel (unmatched keys and operators really so named go)."""
    return df.filter(known_entity())


def keep_positive(df: DataFrame, column: str = "amount") -> DataFrame:
    """Rows whose ``column`` is strictly positive."""
    return df.filter(positive(column))


def is_kept() -> Column:
    """Condition for a consolidated row: not the sentinel name (null survives) and amount > 0."""
    return known_entity() & positive()


def consolidate(enriched: DataFrame) -> DataFrame:
    """Clean, enriched, positive expense rows, with the tax-ID flag and quarter.

    Drops rows named 'DESCONHECIDO' (every unmatched row and any operator really so
    named; a null name survives) and rows with amount <= 0. Repeated ledger lines stay
    repeated. ``description`` and ``account`` are kept for the fact table and account
    reports and pruned elsewhere.
    """
    return keep_positive(drop_unknown_entities(enriched)).select(
        "tax_id", "name", "entity_id", "segment", "state", "amount", "tax_id_valid", "period", "description", "account"
    )


CONSOLIDATED_COLUMNS = ["tax_id", "name", "entity_id", "segment", "state", "amount", "tax_id_valid", "period"]


def rejected_ledger_rows(enriched: DataFrame) -> DataFrame:
    """The enriched rows consolidation drops, each with its reason.

    'unknown_entity' for the sentinel name, else 'non_positive'. Together with the
    consolidated rows they account for every ledger row exactly once.
    """
    return enriched.filter(~is_kept()).select(
        "source_file",
        "line_no",
        "entity_id",
        "raw_amount",
        "amount",
        F.when(F.col("name").eqNullSafe(UNKNOWN_NAME), F.lit("unknown_entity"))
        .otherwise(F.lit("non_positive"))
        .alias("reason"),
    )


def misdated_ledger_rows(typed: DataFrame) -> DataFrame:
    """Rows whose own balance date lies in another quarter than their file's."""
    return typed.filter(is_misdated()).select("source_file", "line_no", "entity_id", "period", "balance_date")


def repeated_ledger_lines(ledger_rows: DataFrame) -> DataFrame:
    """(source_file, line_no) pairs held by more than one row, with the copy count."""
    return (
        ledger_rows.groupBy("source_file", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def unmatched_ledger_keys(typed: DataFrame, entities: DataFrame) -> DataFrame:
    """Ledger keys the registry does not know, with row count, amount total and periods.

    Pre-aggregating per key before the anti join means only one row per distinct key
    meets the dimension, however many rows a hot key holds.
    """
    per_key = typed.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("amount").cast("decimal(20,2)").alias("amount_total"),
        F.count_distinct("period").alias("periods"),
    )
    return per_key.join(entities.select("entity_id"), "entity_id", "left_anti")


def account_quarter_totals(typed: DataFrame) -> DataFrame:
    """Balances per (period, account code) before any registry or sign filter."""
    return typed.groupBy("period", "account").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("amount").cast("decimal(20,2)").alias("amount_total"),
        F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0))
        .cast("decimal(20,2)")
        .alias("positive_total"),
    )


def is_misdated() -> Column:
    """True when a row's own balance date lies in another quarter than its file's."""
    return F.col("balance_date").isNotNull() & ~quarter_start("balance_date").eqNullSafe(F.col("period"))


def quarter_quality_report(enriched: DataFrame) -> DataFrame:
    """Per quarter of ledger files: arrived, distinct keys, unmatched, consolidated and misdated rows.

    One aggregation over the enriched rows computes every measure with conditional
    aggregates, so the ledgers are scanned and shuffled once.
    """
    kept = is_kept()
    misdated = is_misdated()
    return enriched.groupBy("period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(F.col("entity_id") != "", F.col("entity_id"))).alias("distinct_entities"),
        F.count_if(~F.col("matched")).alias("unmatched_rows"),
        F.count_if(kept).alias("consolidated_rows"),
        F.coalesce(F.sum(F.when(kept, F.col("amount"))), F.lit(0)).cast("decimal(20,2)").alias("consolidated_amount"),
        F.count_if(misdated).alias("misdated_rows"),
    )


# ---- Reference SQL (DuckDB, over the input tables as views), one per ledger query.

TYPED_LEDGER_ROWS_SQL = (
    _sql.ledger_ctes("typed")
    + "\nSELECT source_file, line_no, entity_id, account, amount, period, balance_date FROM typed"
)

ENRICH_LEDGER_ROWS_SQL = (
    _sql.ledger_ctes("enriched")
    + "\nSELECT source_file, line_no, entity_id, amount, period, matched, tax_id, name, segment, state FROM enriched"
)

CONSOLIDATED_ROWS_SQL = (
    _sql.ledger_ctes("consolidated")
    + "\nSELECT tax_id, name, entity_id, segment, state, amount, tax_id_valid, period FROM consolidated"
)

REJECTED_LEDGER_ROWS_SQL = _sql.ledger_ctes("enriched") + """
SELECT source_file, line_no, entity_id, raw_amount, amount,
       CASE WHEN name IS NOT DISTINCT FROM 'DESCONHECIDO' THEN 'unknown_entity' ELSE 'non_positive' END AS reason
FROM enriched WHERE name IS NOT DISTINCT FROM 'DESCONHECIDO' OR NOT amount > 0"""

MISDATED_LEDGER_ROWS_SQL = _sql.ledger_ctes("typed") + """
SELECT source_file, line_no, entity_id, period, balance_date FROM typed
WHERE balance_date IS NOT NULL AND date_trunc('quarter', balance_date) IS DISTINCT FROM period"""

REPEATED_LEDGER_LINES_SQL = """
SELECT source_file, line_no, count(*) AS copies FROM ledger_rows
GROUP BY source_file, line_no HAVING count(*) > 1"""

UNMATCHED_LEDGER_KEYS_SQL = _sql.ledger_ctes("typed") + """
SELECT entity_id, count(*) AS rows, CAST(sum(amount) AS DECIMAL(20,2)) AS amount_total, count(DISTINCT period) AS periods
FROM typed t WHERE NOT EXISTS (SELECT 1 FROM ops o WHERE o.entity_id = t.entity_id)
GROUP BY entity_id"""

ACCOUNT_QUARTER_TOTALS_SQL = _sql.ledger_ctes("typed") + """
SELECT period, account, count(*) AS rows, CAST(sum(amount) AS DECIMAL(20,2)) AS amount_total,
       CAST(coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS DECIMAL(20,2)) AS positive_total
FROM typed GROUP BY period, account"""

QUARTER_QUALITY_REPORT_SQL = _sql.ledger_ctes("enriched") + """
SELECT period, count(*) AS rows,
       count(DISTINCT CASE WHEN entity_id <> '' THEN entity_id END) AS distinct_entities,
       count(*) FILTER (WHERE NOT matched) AS unmatched_rows,
       count(*) FILTER (WHERE name IS DISTINCT FROM 'DESCONHECIDO' AND amount > 0) AS consolidated_rows,
       CAST(coalesce(sum(amount) FILTER (WHERE name IS DISTINCT FROM 'DESCONHECIDO' AND amount > 0), 0) AS DECIMAL(20,2)) AS consolidated_amount,
       count(*) FILTER (WHERE balance_date IS NOT NULL AND date_trunc('quarter', balance_date) IS DISTINCT FROM period) AS misdated_rows
FROM enriched GROUP BY period"""
