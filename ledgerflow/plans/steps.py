"""Building-block jobs: each applies one step of the larger jobs to the input tables,
so every step can be run, inspected and timed on its own.

All take (spark, tables_dir) and read the given tables; none caps or samples rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import div_round_half_away, parse_amount, period_from_path, strip_ws
from ledgerflow.functions import sql_rules as _sql
from ledgerflow.operators import analytics, ledger, registry, reports, summary
from ledgerflow.plans import inputs
from ledgerflow.plans.inputs import table
from ledgerflow.schemas import STRING_LIST, STRING_MAP, struct
from ledgerflow.sources import delimited, ledger_files, listings


def latest_directories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three newest year folders on the ledger root listing, with their page URLs."""
    return listings.year_folders(table(spark, tables_dir, "listing_pages"))


def read_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw delimited file parsed by its own header and unioned by column name.

    All layouts are read in one scan; long lines dropped, short lines padded with nulls,
    empty fields and null tokens as null.
    """
    return delimited.parse_fields(table(spark, tables_dir, "source_lines"), lambda names: {name: name for name in names})


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw file's header names, unquoted, stripped and upper-cased, in file order."""
    lines = table(spark, tables_dir, "source_lines")
    return delimited.describe_headers(delimited.file_headers(lines), lambda names: (names,), struct(names=STRING_LIST))


def resolve_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each registry file, the column each name fragment binds to (first match, left to right)."""
    lines = table(spark, tables_dir, "source_lines").filter(F.col("path").contains(ledger_files.REGISTRY_FOLDER))
    bound = delimited.describe_headers(
        delimited.file_headers(lines), lambda names: (ledger_files.bind_by_fragment(names),), struct(bound=STRING_MAP)
    )
    return bound.select("path", F.explode("bound").alias("field", "column"))


def drop_blank_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows whose stripped key is not empty, with the stripped key."""
    return registry.keyed_registry(table(spark, tables_dir, "registry_rows"))


def drop_unknown_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched ledger rows without the sentinel name (a null name stays)."""
    return ledger.drop_unknown_entities(inputs.enriched_ledger(spark, tables_dir)).select(
        "source_file", "line_no", "entity_id", "name", "amount", "period"
    )


def keep_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched ledger rows with a strictly positive amount."""
    return ledger.keep_positive(inputs.enriched_ledger(spark, tables_dir)).select(
        "source_file", "line_no", "entity_id", "name", "amount", "period"
    )


def parse_localized_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger amount as text and as parsed decimal(15,2)."""
    rows = table(spark, tables_dir, "ledger_rows")
    return rows.select("source_file", "line_no", "vl_saldo_final", parse_amount("vl_saldo_final").alias("amount"))


def trim_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger key as text and stripped of surrounding white space."""
    rows = table(spark, tables_dir, "ledger_rows")
    return rows.select("source_file", "line_no", "reg_ans", strip_ws("reg_ans").alias("entity_id"))


def file_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ledger source file with the quarter its name gives."""
    files = table(spark, tables_dir, "ledger_rows").select("source_file").distinct()
    return files.select("source_file", period_from_path("source_file").alias("period"))


def period_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table's first and last non-null event dates (one row)."""
    facts = table(spark, tables_dir, "expense_entries")
    return facts.agg(F.min("data_evento").alias("first"), F.max("data_evento").alias("last"))


def rows_at_period_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts dated exactly on the fact table's first or last date."""
    facts = table(spark, tables_dir, "expense_entries")
    bounds = facts.agg(F.struct(F.min("data_evento").alias("f"), F.max("data_evento").alias("l"))).scalar()
    return facts.filter((F.col("data_evento") == bounds.getField("f")) | (F.col("data_evento") == bounds.getField("l")))


def join_first_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per operator with a dimension row and facts on both bounds: first and last totals and growth."""
    return analytics.growth_first_last(table(spark, tables_dir, "expense_entries"), table(spark, tables_dir, "operators"))


def join_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts inner-joined to the operator dimension on the exact key."""
    facts = table(spark, tables_dir, "expense_entries")
    dim = table(spark, tables_dir, "operators")
    return facts.join(dim, "registro_ans")


def join_period_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-operator totals per date next to that date's count and sum of totals."""
    totals = analytics.entity_quarter_totals(table(spark, tables_dir, "expense_entries")).filter(
        F.col("event_date").isNotNull()
    )
    means = analytics.quarter_mean_entity_total(table(spark, tables_dir, "expense_entries"))
    return totals.join(F.broadcast(means), "event_date")


def flag_above_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-operator totals per date with a 0/1 flag: strictly above the date's mean, exactly."""
    joined = join_period_mean(spark, tables_dir)
    above = F.col("total") * F.col("entity_totals") > F.col("sum_totals")
    return joined.withColumn("above", F.when(above, 1).otherwise(0))


def group_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, mean and sample deviation of consolidated amounts per (name, state), unordered."""
    return summary.group_stats(inputs.consolidated(spark, tables_dir), ["name", "state"])


def grand_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of all summary totals (0 for an empty summary), one row."""
    s = group_stats(spark, tables_dir)
    return s.agg(F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(20,2)").alias("grand_total"))


def total_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary totals re-aggregated per state."""
    s = group_stats(spark, tables_dir)
    return s.groupBy("state").agg(F.sum("total").cast("decimal(20,2)").alias("state_total"))


def page_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match count and page count of the first summary page (one row)."""
    return reports.page_metadata(group_stats(spark, tables_dir))


def distinct_entities_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state of joined facts: total, exact distinct operators and mean per operator, all states."""
    facts = table(spark, tables_dir, "expense_entries")
    dim = table(spark, tables_dir, "operators")
    per_key = facts.groupBy("registro_ans").agg(F.sum("valor").alias("total"))
    joined = per_key.join(dim.select("registro_ans", "uf"), "registro_ans")
    grouped = joined.groupBy(F.col("uf").alias("state")).agg(
        F.sum("total").cast("decimal(20,2)").alias("total"), F.count(F.lit(1)).alias("entity_count")
    )
    return grouped.withColumn("mean_per_entity", div_round_half_away(F.col("total"), F.col("entity_count")).cast("decimal(20,2)"))


# ---- Reference SQL (DuckDB, over the input tables as views) for the building blocks.
PERIOD_BOUNDS_SQL = 'SELECT min(data_evento) AS "first", max(data_evento) AS "last" FROM expense_entries'

ROWS_AT_PERIOD_BOUNDS_SQL = """
SELECT e.* FROM expense_entries e, (SELECT min(data_evento) AS f, max(data_evento) AS l FROM expense_entries) b
WHERE e.data_evento = b.f OR e.data_evento = b.l"""

PARSE_LOCALIZED_AMOUNT_SQL = f"SELECT source_file, line_no, vl_saldo_final, {_sql.amount_sql('vl_saldo_final')} AS amount FROM ledger_rows"

TRIM_KEYS_SQL = f"SELECT source_file, line_no, reg_ans, {_sql.strip_sql('reg_ans')} AS entity_id FROM ledger_rows"

FILE_PERIODS_SQL = f"SELECT source_file, {_sql.period_sql('source_file')} AS period FROM (SELECT DISTINCT source_file FROM ledger_rows) f"

DROP_UNKNOWN_ENTITIES_SQL = _sql.ledger_ctes("enriched") + """
SELECT source_file, line_no, entity_id, name, amount, period FROM enriched WHERE name IS DISTINCT FROM 'DESCONHECIDO'"""

KEEP_POSITIVE_SQL = _sql.ledger_ctes("enriched") + """
SELECT source_file, line_no, entity_id, name, amount, period FROM enriched WHERE amount > 0"""

GROUP_STATS_SQL = _sql.ledger_ctes("summary") + "\nSELECT name, state, total, mean, stddev FROM summary"

GRAND_TOTAL_SQL = _sql.ledger_ctes("summary") + "\nSELECT CAST(coalesce(sum(total), 0) AS DECIMAL(20,2)) AS grand_total FROM summary"

TOTAL_BY_STATE_SQL = _sql.ledger_ctes("summary") + "\nSELECT state, CAST(sum(total) AS DECIMAL(20,2)) AS state_total FROM summary GROUP BY state"

PAGE_METADATA_SQL = _sql.ledger_ctes("summary") + """
SELECT count(*) AS matches, 1 AS page, 10 AS page_limit, CAST(ceil(count(*) / 10.0) AS BIGINT) AS pages_total FROM summary"""

DISTINCT_ENTITIES_BY_STATE_SQL = f"""
WITH g AS (SELECT o.uf AS state, CAST(sum(e.valor) AS DECIMAL(20,2)) AS total, count(DISTINCT e.registro_ans) AS entity_count
           FROM expense_entries e JOIN operators o ON e.registro_ans = o.registro_ans GROUP BY o.uf)
SELECT state, total, entity_count, {_sql.div_round_sql('total', 'entity_count')} AS mean_per_entity FROM g"""

FLAG_ABOVE_THRESHOLD_SQL = f"""
WITH t AS (SELECT registro_ans AS entity_id, data_evento AS event_date, CAST(sum(valor) AS DECIMAL(20,2)) AS total, count(*) AS facts
           FROM expense_entries WHERE data_evento IS NOT NULL GROUP BY 1, 2),
m AS (SELECT event_date, count(total) AS entity_totals, CAST(sum(total) AS DECIMAL(20,2)) AS sum_totals FROM t WHERE total IS NOT NULL GROUP BY 1)
SELECT t.event_date, t.entity_id, t.total, t.facts, m.entity_totals, m.sum_totals,
       {_sql.div_round_sql('m.sum_totals', 'm.entity_totals')} AS mean_total,
       CASE WHEN t.total * m.entity_totals > m.sum_totals THEN 1 ELSE 0 END AS above
FROM t JOIN m USING (event_date)"""
