"""Jobs that write tables: consolidated exports, the summary file, the star tables, the
warehouse refresh, quarter replacement, registry upserts and typed CSV loads.

Each job has a library form that takes explicit output paths, and a (spark, tables_dir)
form that writes below a fresh folder in the shared checkpoint location. Tables that are
read again later are replaced by publishing a new version; other outputs are overwritten.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import sql_rules as _sql
from ledgerflow.operators import ledger, registry, summary, warehouse
from ledgerflow.plans import inputs
from ledgerflow.schemas import CONSOLIDATED, DATE, ENTITIES, EXPENSE_FACTS, MONEY, STRING, SUMMARY, SUMMARY_TABLE, struct
from ledgerflow.session import materialized, new_run_folder
from ledgerflow.sources import files
from ledgerflow.sources.tables import read_table, stored_table

SUMMARY_ORDER = ["position"]


# ---------------------------------------------------------------- library forms


def export_consolidated(consolidated: DataFrame, csv_path: str, gzip_path: str) -> DataFrame:
    """Write the consolidated rows as headed CSV and as a gzip export; return the rows.

    The rows are written once as a Parquet table in the shared folder, so the ledgers
    are processed once for both exports and the result no longer depends on the raw
    inputs' lineage.
    """
    stable = materialized(consolidated.select(*ledger.CONSOLIDATED_COLUMNS), "consolidated")
    files.write_csv(stable, csv_path)
    files.write_gzip_csv(stable, gzip_path)
    return stable


def write_summary_csv(summary_df: DataFrame, path: str) -> DataFrame:
    """Write the summary as headed CSV in position order; return it read back with its schema."""
    files.write_sorted_csv(summary_df.select(*SUMMARY.fieldNames()), path, SUMMARY_ORDER)
    return files.read_csv(summary_df.sparkSession, path, SUMMARY)


def fact_rows(consolidated: DataFrame) -> DataFrame:
    """Fact rows for the star schema: a unique 64-bit id plus entity, period, amount, description.

    ``monotonically_increasing_id`` is unique across the table (gaps allowed): each id
    carries its partition index, and a retried partition recomputes and rewrites all of
    its rows, so ids stay unique whichever attempt commits.
    """
    return consolidated.select(
        F.monotonically_increasing_id().alias("id"), "entity_id", "period", "amount", "description"
    )


def write_star_tables(
    entities: DataFrame, consolidated: DataFrame, out_dir: str, tables: tuple[str, ...] = ("entities", "expenses", "summary")
) -> dict[str, str]:
    """Write the dimension, the fact table partitioned by period, and the summary with a load time.

    Returns the path of each table written (``tables`` picks which). The consolidated
    rows are stored once (Parquet, shared folder) and feed both the facts and the summary.
    """
    paths = {t: posixpath.join(out_dir, t) for t in tables}
    # Stored once only when two tables read the rows; the facts alone read them once.
    stable = materialized(consolidated, "consolidated") if {"expenses", "summary"} <= set(paths) else consolidated
    if "entities" in paths:
        files.write_parquet(entities.select(*ENTITIES.fieldNames()), paths["entities"])
    if "expenses" in paths:
        files.write_parquet(fact_rows(stable), paths["expenses"], partition_by=["period"])
    if "summary" in paths:
        summary_df = summary.expense_summary(stable).withColumn("loaded_at", F.current_timestamp())
        files.write_parquet(summary_df, paths["summary"])
    return paths


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """The fact table written by :func:`write_star_tables`, in its declared column order."""
    return spark.read.schema(EXPENSE_FACTS).parquet(path).select(*EXPENSE_FACTS.fieldNames())


def refresh_expense_warehouse(registry_rows: DataFrame, ledger_rows: DataFrame, out_dir: str) -> DataFrame:
    """Consolidate, summarise and write the four tables; one row per table with its stored row count.

    Tables: 'consolidated', 'summary', 'entities', 'expenses'. Every table is replaced
    whole and in one step, so a stop midway leaves the old contents readable and a rerun
    gives the full result; empty ledgers still give all four tables.
    """
    spark = registry_rows.sparkSession
    entities = registry.current_operators(registry_rows)
    enriched = ledger.enrich_ledger_rows(ledger.typed_ledger_rows(ledger_rows), entities)
    stable = materialized(ledger.consolidate(enriched), "consolidated")
    paths = {t: posixpath.join(out_dir, t) for t in ("consolidated", "summary", "entities", "expenses")}
    files.publish(stable.select(*ledger.CONSOLIDATED_COLUMNS), paths["consolidated"])
    files.publish(summary.expense_summary(stable).withColumn("loaded_at", F.current_timestamp()), paths["summary"])
    files.publish(entities, paths["entities"])
    files.publish(fact_rows(stable), paths["expenses"], partition_by=["period"])
    schemas = {"consolidated": CONSOLIDATED, "summary": SUMMARY_TABLE, "entities": ENTITIES, "expenses": EXPENSE_FACTS}
    counts = [
        spark.read.schema(schemas[t]).parquet(files.published(spark, p)).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        for t, p in paths.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _quarter_key(quarter_col, source_col):
    return F.coalesce(F.date_format(quarter_col, "yyyy-MM-dd"), F.concat(F.lit("undated-"), source_col))


def merge_quarters(existing: DataFrame, new: DataFrame, table_path: str, initialize: bool = True) -> DataFrame:
    """Replace whole quarters of a fact table with new facts, rewriting only those partitions.

    Both inputs are in the merged layout (``warehouse.warehouse_facts`` / ``ledger_facts``).
    The table is partitioned by quarter; with dynamic partition overwrite, writing the
    new facts replaces exactly the quarters they cover and nothing else. Undated facts
    live in their own partition per source, so they are never replaced by ledger rows.
    Rerunning with the same input rewrites the same partitions with the same rows.
    """
    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumn("quarter_key", _quarter_key(F.col("quarter"), F.col("source"))).drop("quarter")

    if initialize:
        files.write_parquet(keyed(existing), table_path, ["quarter_key"])
    (
        keyed(new)
        .hint("rebalance", "quarter_key")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("quarter_key")
        .parquet(table_path)
    )
    return existing.sparkSession.read.parquet(table_path).select(
        "source", "entity_id", "event_date", "amount", "description"
    )


def upsert_dimension(entities: DataFrame, dimension_path: str) -> DataFrame:
    """Merge the current registry into the dimension table at ``dimension_path`` by key.

    The merge reads the current version and writes a new one, so a stopped write loses
    nothing. Applying it again with the same registry is a no-op.
    """
    spark = entities.sparkSession
    current = spark.read.parquet(files.published(spark, dimension_path))
    return spark.read.parquet(files.publish(warehouse.upsert_entities(current, entities), dimension_path))


def append_typed_csv(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    """Bulk-load a headed CSV of expense facts by position and append it with fresh ids.

    Columns (by position): registro_ans, data_evento, valor, descricao_conta. A wrong
    field count or an unparseable value fails the whole load before anything is
    appended. New ids start above the table's current maximum.
    """
    schema = struct(registro_ans=STRING, data_evento=DATE, valor=MONEY, descricao_conta=STRING)
    loaded = materialized(files.load_typed_csv(spark, csv_path, schema), "typed_load")
    existing = stored_table(spark, table_path)
    start = existing.agg(F.coalesce(F.max("id") + 1, F.lit(0))).first()[0] if existing is not None else 0
    with_ids = loaded.select((F.monotonically_increasing_id() + F.lit(start)).alias("id"), *schema.fieldNames())
    with_ids.write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path).select("id", *schema.fieldNames())


# ---------------------------------------------------------------- (spark, tables_dir) forms


def consolidate_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, enriched, positive expense rows, written as CSV and as a gzip export."""
    out = new_run_folder(spark, "consolidate_expenses")
    return export_consolidated(
        inputs.consolidated(spark, tables_dir), posixpath.join(out, "csv"), posixpath.join(out, "csv_gzip")
    )


def export_consolidated_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consolidated rows as gzip CSV part files, read back with their types."""
    out = new_run_folder(spark, "export_consolidated_csv")
    path = posixpath.join(out, "consolidated_gzip")
    files.write_gzip_csv(inputs.consolidated(spark, tables_dir).select(*ledger.CONSOLIDATED_COLUMNS), path)
    return files.read_csv(spark, path, CONSOLIDATED)


def expense_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, mean and deviation per legal name and state, written as sorted CSV."""
    out = new_run_folder(spark, "expense_summary")
    summary_df = summary.expense_summary(inputs.consolidated(spark, tables_dir))
    return write_summary_csv(summary_df, posixpath.join(out, "summary_csv"))


def write_star_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write dimension, facts (partitioned by period) and summary; return the facts written."""
    out = new_run_folder(spark, "write_star_tables")
    paths = write_star_tables(inputs.entities(spark, tables_dir), inputs.consolidated(spark, tables_dir), out)
    return read_facts(spark, paths["expenses"])


def refresh_expense_warehouse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run consolidation, summary and star-table writes in one go; row count per table."""
    out = new_run_folder(spark, "refresh_expense_warehouse")
    return refresh_expense_warehouse(
        read_table(spark, tables_dir, "registry_rows"), read_table(spark, tables_dir, "ledger_rows"), out
    )


def replace_quarter_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse facts with every quarter that the ledgers deliver replaced by the ledger rows."""
    out = new_run_folder(spark, "replace_quarter_partitions")
    existing = warehouse.warehouse_facts(read_table(spark, tables_dir, "expense_entries"))
    new = warehouse.ledger_facts(inputs.consolidated(spark, tables_dir))
    return merge_quarters(existing, new, posixpath.join(out, "facts"))


def upsert_operator_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse dimension after upserting the current registry into it."""
    out = new_run_folder(spark, "upsert_operator_registry")
    path = posixpath.join(out, "operators")
    dim = warehouse.operators_as_entities(read_table(spark, tables_dir, "operators")).withColumn(
        "origin", F.lit("warehouse")
    )
    files.write_parquet(dim, path)
    return upsert_dimension(inputs.entities(spark, tables_dir), path)


def _star_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    out = new_run_folder(spark, "star_tables")
    paths = write_star_tables(
        inputs.entities(spark, tables_dir), inputs.consolidated(spark, tables_dir), out, ("entities", "expenses")
    )
    return read_facts(spark, paths["expenses"]), spark.read.schema(ENTITIES).parquet(paths["entities"])


def top_growth_from_ledgers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five operators by growth, on the star tables written by the ledger job."""
    from ledgerflow.operators import analytics

    facts, dim = _star_inputs(spark, tables_dir)
    return analytics.top_growth(facts, dim, analytics.LEDGER_FACTS, analytics.LEDGER_DIM)


def state_distribution_from_ledgers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five states by consolidated expenses, on the written star tables."""
    from ledgerflow.operators import analytics

    facts, dim = _star_inputs(spark, tables_dir)
    return analytics.state_distribution(facts, dim, analytics.LEDGER_FACTS, analytics.LEDGER_DIM)


def above_mean_from_ledgers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legal names beating the quarter mean at least twice, on the written star tables."""
    from ledgerflow.operators import analytics

    facts, dim = _star_inputs(spark, tables_dir)
    return analytics.above_mean_entities(facts, dim, analytics.LEDGER_FACTS, analytics.LEDGER_DIM)


# Reference SQL (DuckDB): the row counts the warehouse refresh stores.
REFRESH_EXPENSE_WAREHOUSE_SQL = _sql.ledger_ctes("summary") + """
SELECT 'consolidated' AS table_name, (SELECT count(*) FROM consolidated) AS rows
UNION ALL SELECT 'summary', (SELECT count(*) FROM summary)
UNION ALL SELECT 'entities', (SELECT count(*) FROM ops)
UNION ALL SELECT 'expenses', (SELECT count(*) FROM consolidated)"""
