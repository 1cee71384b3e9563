"""Warehouse maintenance: key audits, registry upserts and quarter replacement.

Parquet tables do not enforce keys, so :func:`audit_key_constraints` reports what a
database would have rejected. Upserts and quarter merges are expressed as anti joins
plus unions (the dimension side is small; the quarter list is one row per quarter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import quarter_start
from ledgerflow.functions import sql_rules as _sql


def audit_key_constraints(
    operators: DataFrame, facts: DataFrame, dim_key: str = "registro_ans", fact_id: str = "id", fact_key: str = "registro_ans"
) -> DataFrame:
    """One row per primary- or foreign-key violation: null keys, duplicate keys, orphan facts.

    Columns: table_name, kind, key_value, rows. A null foreign key in the facts is
    allowed. Orphans are found after reducing the facts to one row per key, so the anti
    join sees distinct keys only.
    """

    def nulls(df: DataFrame, table: str, key: str) -> DataFrame:
        return (
            df.filter(F.col(key).isNull())
            .agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 0)
            .select(F.lit(table).alias("table_name"), F.lit("null_key").alias("kind"), F.lit(None).cast("string").alias("key_value"), "rows")
        )

    def duplicates(df: DataFrame, table: str, key: str) -> DataFrame:
        return (
            df.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("kind"), F.col(key).cast("string").alias("key_value"), "rows")
        )

    per_key = facts.filter(F.col(fact_key).isNotNull()).groupBy(fact_key).agg(F.count(F.lit(1)).alias("rows"))
    orphans = per_key.join(operators.select(F.col(dim_key).alias(fact_key)), fact_key, "left_anti").select(
        F.lit("expense_entries").alias("table_name"), F.lit("orphan_fact").alias("kind"), F.col(fact_key).alias("key_value"), "rows"
    )
    return (
        nulls(operators, "operators", dim_key)
        .unionByName(nulls(facts, "expense_entries", fact_id))
        .unionByName(duplicates(operators, "operators", dim_key))
        .unionByName(duplicates(facts, "expense_entries", fact_id))
        .unionByName(orphans)
    )


def warehouse_facts(expense_entries: DataFrame) -> DataFrame:
    """Existing warehouse facts in the merged layout, with their quarter."""
    return expense_entries.select(
        F.lit("warehouse").alias("source"),
        F.col("registro_ans").alias("entity_id"),
        F.col("data_evento").alias("event_date"),
        F.col("valor").alias("amount"),
        F.col("descricao_conta").alias("description"),
        quarter_start("data_evento").alias("quarter"),
    )


def ledger_facts(consolidated: DataFrame) -> DataFrame:
    """Newly consolidated ledger rows in the merged layout; event_date is the file's quarter."""
    return consolidated.select(
        F.lit("ledger").alias("source"),
        "entity_id",
        F.col("period").alias("event_date"),
        "amount",
        "description",
        F.col("period").alias("quarter"),
    )


def operators_as_entities(operators: DataFrame) -> DataFrame:
    """The warehouse dimension in entity layout (entity_id, tax_id, name, segment, state)."""
    return operators.select(
        F.col("registro_ans").alias("entity_id"),
        F.col("cnpj").alias("tax_id"),
        F.col("razao_social").alias("name"),
        F.col("modalidade").alias("segment"),
        F.col("uf").alias("state"),
    )


def upsert_entities(dimension: DataFrame, entities: DataFrame) -> DataFrame:
    """Upsert into a dimension already in entity layout (an 'origin' column is optional).

    Rows of ``entities`` replace or insert by exact key with origin 'registry'; other
    dimension rows keep their origin ('warehouse' when they had none).
    """
    from_registry = entities.select(
        "entity_id", "tax_id", "name", "segment", "state", F.lit("registry").alias("origin")
    )
    origin = F.col("origin") if "origin" in dimension.columns else F.lit("warehouse")
    kept = dimension.join(entities.select("entity_id"), "entity_id", "left_anti").select(
        "entity_id", "tax_id", "name", "segment", "state", origin.alias("origin")
    )
    return from_registry.unionByName(kept)


# ---- Reference SQL (DuckDB, over the warehouse tables as views).
AUDIT_KEY_CONSTRAINTS_SQL = """
SELECT 'operators' AS table_name, 'null_key' AS kind, CAST(NULL AS VARCHAR) AS key_value, count(*) AS rows
  FROM operators WHERE registro_ans IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'expense_entries', 'null_key', NULL, count(*) FROM expense_entries WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'operators', 'duplicate_key', registro_ans, count(*) FROM operators
  WHERE registro_ans IS NOT NULL GROUP BY registro_ans HAVING count(*) > 1
UNION ALL
SELECT 'expense_entries', 'duplicate_key', CAST(id AS VARCHAR), count(*) FROM expense_entries
  WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'expense_entries', 'orphan_fact', registro_ans, count(*) FROM expense_entries e
  WHERE registro_ans IS NOT NULL AND NOT EXISTS (SELECT 1 FROM operators o WHERE o.registro_ans = e.registro_ans)
  GROUP BY registro_ans"""

UPSERT_OPERATOR_REGISTRY_SQL = "WITH " + _sql.current_operators_cte() + """
SELECT entity_id, tax_id, name, segment, state, 'registry' AS origin FROM ops
UNION ALL
SELECT registro_ans, cnpj, razao_social, modalidade, uf, 'warehouse' FROM operators o
WHERE NOT EXISTS (SELECT 1 FROM ops WHERE ops.entity_id = o.registro_ans)"""

REPLACE_QUARTER_PARTITIONS_SQL = _sql.ledger_ctes("consolidated") + """,
newq AS (SELECT DISTINCT period FROM consolidated WHERE period IS NOT NULL)
SELECT 'warehouse' AS source, registro_ans AS entity_id, data_evento AS event_date, valor AS amount, descricao_conta AS description
FROM expense_entries e
WHERE data_evento IS NULL OR date_trunc('quarter', data_evento) NOT IN (SELECT period FROM newq)
UNION ALL
SELECT 'ledger', entity_id, period, amount, description FROM consolidated"""
