"""Streaming consolidation of ledger rows, and running totals per operator and quarter."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import sql_rules as _sql
from ledgerflow.operators import ledger, registry
from ledgerflow.sources.tables import stream_source
from ledgerflow.schemas import LEDGER_ROWS


# Files taken per micro-batch: bounds a batch's size while files keep landing.
FILES_PER_TRIGGER = 1000


def read_ledger_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ledger rows as a stream of Parquet files (declared schema; files picked up as they land)."""
    folder, options = stream_source(path)
    reader = spark.readStream.schema(LEDGER_ROWS).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def consolidated_stream(ledger_stream: DataFrame, entities: DataFrame) -> DataFrame:
    """The consolidation rules applied to a stream; the registry is a static lookup.

    A stream-static left join: each micro-batch is joined to the (small) registry, so
    no stream state is kept for the join.
    """
    enriched = ledger.enrich_ledger_rows(ledger.typed_ledger_rows(ledger_stream), entities)
    return ledger.consolidate(enriched).select(*ledger.CONSOLIDATED_COLUMNS)


def run_ledger_ingest(
    ledger_stream: DataFrame, entities: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool = True
):
    """Start the consolidation stream into an append-only Parquet sink; returns the query.

    The file sink records committed files in its own log, so a restart after a stop
    neither loses nor duplicates rows; readers of ``sink_path`` see committed files only.
    """
    writer = (
        consolidated_stream(ledger_stream, entities)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def entity_quarter_totals_stream(consolidated: DataFrame) -> DataFrame:
    """Running total and row count per (entity_id, period) over a consolidated stream.

    Partial aggregation runs inside each micro-batch before the state store update, so
    the hot operator is pre-reduced per task; the state holds one row per operator and
    quarter.
    """
    return consolidated.groupBy("entity_id", "period").agg(
        F.sum("amount").cast("decimal(20,2)").alias("total"), F.count(F.lit(1)).alias("rows")
    )


def run_entity_quarter_totals(
    ledger_stream: DataFrame, entities: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool = True
):
    """Keep the running totals in ``sink_path``; returns the query.

    Every micro-batch rewrites the full, small totals table from the checkpointed state
    (complete mode through foreachBatch), so replaying a batch after a restart writes
    the same table again and never counts a row twice.
    """
    totals = entity_quarter_totals_stream(consolidated_stream(ledger_stream, entities))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink_path)

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()



def quality_counts_stream(ledger_stream: DataFrame, entities: DataFrame) -> DataFrame:
    """Running quality counts per (period, entity_id) over a ledger stream.

    Streaming aggregations cannot count distinct values exactly, so the state keeps one
    row per quarter and operator key; rolling that small table up per quarter gives the
    distinct operators and every other count of the quarter report.
    """
    enriched = ledger.enrich_ledger_rows(ledger.typed_ledger_rows(ledger_stream), entities)
    kept = ledger.is_kept()
    return enriched.groupBy("period", "entity_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("matched")).alias("unmatched_rows"),
        F.count_if(kept).alias("consolidated_rows"),
        F.sum(F.when(kept, F.col("amount"))).alias("consolidated_amount"),
        F.count_if(ledger.is_misdated()).alias("misdated_rows"),
    )


def quarter_report_from_counts(counts: DataFrame) -> DataFrame:
    """The per-quarter quality report from per-(period, entity_id) counts."""
    return counts.groupBy("period").agg(
        F.sum("rows").alias("rows"),
        F.count_if(F.col("entity_id") != "").alias("distinct_entities"),
        F.sum("unmatched_rows").alias("unmatched_rows"),
        F.sum("consolidated_rows").alias("consolidated_rows"),
        F.coalesce(F.sum("consolidated_amount"), F.lit(0)).cast("decimal(20,2)").alias("consolidated_amount"),
        F.sum("misdated_rows").alias("misdated_rows"),
    )


def run_quarter_quality(
    ledger_stream: DataFrame, entities: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool = True
):
    """Keep the per-quarter quality report in ``sink_path``; returns the query.

    Each micro-batch rewrites the small report from the checkpointed per-key state, so a
    replayed batch after a restart writes the same report and counts nothing twice.
    """
    counts = quality_counts_stream(ledger_stream, entities)

    def publish(batch: DataFrame, batch_id: int) -> None:
        quarter_report_from_counts(batch).write.mode("overwrite").parquet(sink_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()

def stream_ledger_ingest_from(spark: SparkSession, ledger_path: str, registry_rows: DataFrame, out_dir: str) -> DataFrame:
    """Run the ledger ingest stream to completion over ``ledger_path``; return the sink's rows."""
    sink = posixpath.join(out_dir, "consolidated")
    query = run_ledger_ingest(
        read_ledger_stream(spark, ledger_path, FILES_PER_TRIGGER), registry.current_operators(registry_rows), sink,
        posixpath.join(out_dir, "checkpoint"),
    )
    query.awaitTermination()
    return spark.read.parquet(sink).select(*ledger.CONSOLIDATED_COLUMNS)


def stream_entity_quarter_totals_from(spark: SparkSession, ledger_path: str, registry_rows: DataFrame, out_dir: str) -> DataFrame:
    """Run the running-totals stream to completion over ``ledger_path``; return the totals."""
    sink = posixpath.join(out_dir, "totals")
    query = run_entity_quarter_totals(
        read_ledger_stream(spark, ledger_path, FILES_PER_TRIGGER), registry.current_operators(registry_rows), sink,
        posixpath.join(out_dir, "checkpoint"),
    )
    query.awaitTermination()
    return spark.read.parquet(sink).select("entity_id", "period", "total", "rows")


# Reference SQL (DuckDB): what the stream's sinks hold once the whole table has arrived.
STREAM_LEDGER_INGEST_SQL = (
    _sql.ledger_ctes("consolidated")
    + "\nSELECT tax_id, name, entity_id, segment, state, amount, tax_id_valid, period FROM consolidated"
)

STREAM_ENTITY_QUARTER_TOTALS_SQL = _sql.ledger_ctes("consolidated") + """
SELECT entity_id, period, CAST(sum(amount) AS DECIMAL(20,2)) AS total, count(*) AS rows
FROM consolidated GROUP BY entity_id, period"""


def stream_quarter_quality_from(spark: SparkSession, ledger_path: str, registry_rows: DataFrame, out_dir: str) -> DataFrame:
    """Run the quality-report stream to completion over ``ledger_path``; return the report."""
    sink = posixpath.join(out_dir, "report")
    query = run_quarter_quality(
        read_ledger_stream(spark, ledger_path, FILES_PER_TRIGGER), registry.current_operators(registry_rows), sink,
        posixpath.join(out_dir, "checkpoint"),
    )
    query.awaitTermination()
    return spark.read.parquet(sink).select(
        "period", "rows", "distinct_entities", "unmatched_rows", "consolidated_rows", "consolidated_amount", "misdated_rows"
    )
