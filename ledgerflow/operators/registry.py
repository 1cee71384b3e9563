"""Operator registry: current rows, version history, tax-ID checks and quality profile.

The registry is a dimension (one row per operator, thousands of rows), so every
operator here is cheap; all of them still run as distributed aggregations and never
collect the registry to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import is_valid_cnpj, strip_ws
from ledgerflow.operators.ranking import with_positions
from ledgerflow.functions import sql_rules as _sql

# Attributes of a registry row, as (registry column, entity column).
REGISTRY_ATTRIBUTES = (("cnpj", "tax_id"), ("razao_social", "name"), ("modalidade", "segment"), ("uf", "state"))


def keyed_registry(registry_rows: DataFrame, key: str = "registro_ans") -> DataFrame:
    """Registry rows with ``entity_id`` = the key stripped of white space; blank keys dropped."""
    return registry_rows.withColumn("entity_id", strip_ws(key)).filter(
        F.col("entity_id").isNotNull() & (F.col("entity_id") != "")
    )


def latest_per_key(df: DataFrame, key: str, order: str | list[str], attributes: list[str]) -> DataFrame:
    """One row per ``key``: the row with the highest ``order`` replaces earlier ones whole.

    ``max_by`` over a struct keeps the winning row's nulls (a later row with a null
    field wins over an earlier value). It aggregates partially on the map side, so a
    key with many versions never lands whole in one task before the merge.
    """
    orders = [order] if isinstance(order, str) else list(order)
    order_col = F.struct(*orders) if len(orders) > 1 else F.col(orders[0])
    latest = df.groupBy(key).agg(F.max_by(F.struct(*attributes), order_col).alias("_row"))
    return latest.select(key, *[F.col(f"_row.{a}").alias(a) for a in attributes])


def current_operators(registry_rows: DataFrame) -> DataFrame:
    """One current row per operator key, the last row in file order winning.

    Columns: entity_id, tax_id, name, segment, state, tax_id_valid. Attributes are kept
    exactly as in the file (case, padding, punctuation); only the key is stripped.
    """
    keyed = keyed_registry(registry_rows)
    latest = latest_per_key(keyed, "entity_id", "row_seq", [src for src, _ in REGISTRY_ATTRIBUTES])
    return latest.select(
        "entity_id",
        *[F.col(src).alias(dst) for src, dst in REGISTRY_ATTRIBUTES],
        is_valid_cnpj(F.col("cnpj")).alias("tax_id_valid"),
    )


def validate_registry_tax_ids(registry_rows: DataFrame) -> DataFrame:
    """Every registry row with its tax ID and whether it passes the CNPJ rule; drops nothing."""
    return registry_rows.select("row_seq", "cnpj", is_valid_cnpj(F.col("cnpj")).alias("valid"))


def registry_history(registry_rows: DataFrame) -> DataFrame:
    """Versions of each operator's registry rows in file order, marking the current one.

    Versions are numbered with distributed per-key positions, so an operator with a
    very large number of versions spreads over several tasks instead of one.
    """
    keyed = keyed_registry(registry_rows).select("row_seq", "entity_id")
    ranked = with_positions(keyed, [F.col("row_seq").asc()], "version", partition_by=["entity_id"], group_size_col="versions")
    return ranked.select(
        "row_seq", "entity_id", "version", "versions", (F.col("version") == F.col("versions")).alias("is_current")
    )


def namesake_groups(entities: DataFrame) -> DataFrame:
    """Groups of two or more operators sharing the exact (name, state); null name or state left out.

    These groups merge into one row of the expense summary. The id list per group is
    bounded by the registry size, not by the ledgers.
    """
    return (
        entities.filter(F.col("name").isNotNull() & F.col("state").isNotNull())
        .groupBy("name", "state")
        .agg(F.count(F.lit(1)).alias("entities"), F.sort_array(F.collect_list("entity_id")).alias("entity_ids"))
        .filter(F.col("entities") >= 2)
    )


def registry_quality_report(registry_rows: DataFrame) -> DataFrame:
    """One-row quality profile of the raw registry.

    rows, blank_keys, distinct_keys, superseded_rows, repeated_content (rows equal to an
    earlier row in every column but row_seq), and over the current rows invalid_tax_ids,
    null_names and null_states. The secondary counts are scalar subqueries, so each is
    its own distributed aggregation and no cross join is needed.
    """
    key = strip_ws("registro_ans")
    blank = key.isNull() | (key == "")
    content_cols = [c for c in registry_rows.columns if c != "row_seq"]
    distinct_content = registry_rows.select(*content_cols).distinct().agg(F.count(F.lit(1))).scalar()
    current = current_operators(registry_rows)
    cur = current.agg(
        F.count_if(~F.col("tax_id_valid")).alias("invalid"),
        F.count_if(F.col("name").isNull()).alias("null_names"),
        F.count_if(F.col("state").isNull()).alias("null_states"),
    )
    base = registry_rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(blank).alias("blank_keys"),
        F.count_distinct(F.when(~blank, key)).alias("distinct_keys"),
    )
    return base.select(
        "rows",
        "blank_keys",
        "distinct_keys",
        (F.col("rows") - F.col("blank_keys") - F.col("distinct_keys")).alias("superseded_rows"),
        (F.col("rows") - distinct_content).alias("repeated_content"),
        cur.select("invalid").scalar().alias("invalid_tax_ids"),
        cur.select("null_names").scalar().alias("null_names"),
        cur.select("null_states").scalar().alias("null_states"),
    )



# Registry attributes compared between consecutive versions of an operator's row.
TRACKED_FIELDS = ("cnpj", "razao_social", "nome_fantasia", "modalidade", "cidade", "uf", "cep", "data_registro_ans")


def registry_field_changes(registry_rows: DataFrame, fields: tuple[str, ...] = TRACKED_FIELDS) -> DataFrame:
    """For every registry row after an operator's first, which attributes changed.

    One row per version >= 2 of a non-blank key: entity_id, row_seq, version, the
    previous row_seq, and ``changed``, the attributes (in column order) whose value
    differs from the previous version, nulls compared as values. Repeated rows give an
    empty list. Each version meets its predecessor through an equi-join on
    (entity_id, version), which spreads even a very large operator over many tasks.
    """
    keyed = keyed_registry(registry_rows).select("entity_id", "row_seq", *fields)
    versions = with_positions(keyed, [F.col("row_seq").asc()], "version", partition_by=["entity_id"])
    previous = versions.select(
        "entity_id",
        (F.col("version") + 1).alias("version"),
        F.col("row_seq").alias("previous_row_seq"),
        *[F.col(f).alias(f"_prev_{f}") for f in fields],
    )
    paired = versions.filter(F.col("version") >= 2).join(previous, ["entity_id", "version"])
    flags = [F.when(~F.col(f).eqNullSafe(F.col(f"_prev_{f}")), F.lit(f)) for f in fields]
    return paired.select(
        "entity_id",
        "row_seq",
        "version",
        "previous_row_seq",
        F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("changed"),
    )

# ---- Reference SQL (DuckDB, over the input tables as views), one per registry query.

CURRENT_OPERATORS_SQL = "WITH " + _sql.current_operators_cte() + "\nSELECT * FROM ops"

VALIDATE_REGISTRY_TAX_IDS_SQL = f"SELECT row_seq, cnpj, {_sql.cnpj_valid_sql('cnpj')} AS valid FROM registry_rows"

REGISTRY_HISTORY_SQL = f"""
SELECT row_seq, entity_id,
       CAST(row_number() OVER (PARTITION BY entity_id ORDER BY row_seq) AS INTEGER) AS version,
       CAST(count(*) OVER (PARTITION BY entity_id) AS INTEGER) AS versions,
       row_seq = max(row_seq) OVER (PARTITION BY entity_id) AS is_current
FROM (SELECT row_seq, {_sql.strip_sql('registro_ans')} AS entity_id FROM registry_rows) r
WHERE entity_id IS NOT NULL AND entity_id <> ''"""

NAMESAKE_GROUPS_SQL = "WITH " + _sql.current_operators_cte() + """
SELECT name, state, count(*) AS entities, list_sort(list(entity_id)) AS entity_ids
FROM ops WHERE name IS NOT NULL AND state IS NOT NULL
GROUP BY name, state HAVING count(*) >= 2"""

REGISTRY_QUALITY_REPORT_SQL = "WITH " + _sql.current_operators_cte() + f""",
k AS (SELECT *, {_sql.strip_sql('registro_ans')} AS key FROM registry_rows)
SELECT (SELECT count(*) FROM k) AS rows,
       (SELECT count(*) FROM k WHERE key IS NULL OR key = '') AS blank_keys,
       (SELECT count(DISTINCT key) FROM k WHERE key <> '') AS distinct_keys,
       (SELECT count(*) FROM k WHERE key <> '') - (SELECT count(DISTINCT key) FROM k WHERE key <> '') AS superseded_rows,
       (SELECT count(*) FROM registry_rows) - (SELECT count(*) FROM (SELECT DISTINCT registro_ans, cnpj, razao_social,
            nome_fantasia, modalidade, cidade, uf, cep, data_registro_ans FROM registry_rows) d) AS repeated_content,
       (SELECT count(*) FROM ops WHERE NOT tax_id_valid) AS invalid_tax_ids,
       (SELECT count(*) FROM ops WHERE name IS NULL) AS null_names,
       (SELECT count(*) FROM ops WHERE state IS NULL) AS null_states"""

REGISTRY_FIELD_CHANGES_SQL = f"""
WITH k AS (SELECT *, {_sql.strip_sql('registro_ans')} AS entity_id FROM registry_rows),
v AS (SELECT entity_id, row_seq,
             CAST(row_number() OVER (PARTITION BY entity_id ORDER BY row_seq) AS INTEGER) AS version,
             lag(row_seq) OVER (PARTITION BY entity_id ORDER BY row_seq) AS previous_row_seq,
             list_filter([{", ".join(f"CASE WHEN {f} IS DISTINCT FROM lag({f}) OVER (PARTITION BY entity_id ORDER BY row_seq) THEN '{f}' END" for f in TRACKED_FIELDS)}], lambda x: x IS NOT NULL) AS changed
      FROM k WHERE entity_id IS NOT NULL AND entity_id <> '')
SELECT * FROM v WHERE version >= 2"""
