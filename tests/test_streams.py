"""Streams split into several files match the batch results, also across a stop and restart."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow.operators import ledger, registry
from ledgerflow.plans import inputs
from ledgerflow.sources import archives
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming import archive_stream, ledger_stream
from tests.helpers import multiset


def split_into_files(df, folder: str, parts: int, order: str | None = None):
    """Write ``df`` as ``parts`` Parquet files, one file per batch, in order."""
    if order is None:
        part = F.abs(F.xxhash64(*df.columns)) % parts
    else:
        part = F.ntile(parts).over(Window.orderBy(order)) - 1
    rows = df.withColumn("_part", part)
    for i in range(parts):
        rows.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"batch_{i:03d}"))
    return [os.path.join(folder, f"batch_{i:03d}") for i in range(parts)]


def land(batch_dirs, target):
    """Copy written batch files into the watched folder, as files landing over time."""
    os.makedirs(target, exist_ok=True)
    for d in batch_dirs:
        for name in os.listdir(d):
            if name.endswith(".parquet"):
                shutil.copyfile(os.path.join(d, name), os.path.join(target, f"{os.path.basename(d)}_{name}"))


def test_ledger_stream_restart(spark, sf001, scratch):
    ledger_rows = read_table(spark, sf001, "ledger_rows")
    ents = registry.current_operators(read_table(spark, sf001, "registry_rows"))
    batches = split_into_files(ledger_rows, os.path.join(scratch, "staging"), 4)
    watched = os.path.join(scratch, "incoming")
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    land(batches[:2], watched)
    ledger_stream.run_ledger_ingest(ledger_stream.read_ledger_stream(spark, watched, 1), ents, sink, ckpt).awaitTermination()
    land(batches[2:], watched)
    ledger_stream.run_ledger_ingest(ledger_stream.read_ledger_stream(spark, watched, 1), ents, sink, ckpt).awaitTermination()
    ledger_stream.run_ledger_ingest(ledger_stream.read_ledger_stream(spark, watched, 1), ents, sink, ckpt).awaitTermination()
    got = spark.read.parquet(sink).select(*ledger.CONSOLIDATED_COLUMNS)
    want = inputs.consolidated(spark, sf001).select(*ledger.CONSOLIDATED_COLUMNS)
    assert multiset(got.collect()) == multiset(want.collect())


def test_totals_stream_restart(spark, sf001, scratch):
    ledger_rows = read_table(spark, sf001, "ledger_rows")
    ents = registry.current_operators(read_table(spark, sf001, "registry_rows"))
    batches = split_into_files(ledger_rows, os.path.join(scratch, "staging"), 3)
    watched = os.path.join(scratch, "incoming")
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    land(batches[:1], watched)
    ledger_stream.run_entity_quarter_totals(ledger_stream.read_ledger_stream(spark, watched, 1), ents, sink, ckpt).awaitTermination()
    land(batches[1:], watched)
    ledger_stream.run_entity_quarter_totals(ledger_stream.read_ledger_stream(spark, watched, 1), ents, sink, ckpt).awaitTermination()
    got = spark.read.parquet(sink)
    want = inputs.consolidated(spark, sf001).groupBy("entity_id", "period").agg(
        F.sum("amount").cast("decimal(20,2)").alias("total"), F.count(F.lit(1)).alias("rows"))
    assert multiset(got.select("entity_id", "period", "total", "rows").collect()) == multiset(want.collect())


def test_archive_stream_replaces_refetched_urls(spark, sf001, scratch):
    arch = read_table(spark, sf001, "ledger_archives")
    batches = split_into_files(arch, os.path.join(scratch, "staging"), 3, order="fetched_at")
    watched = os.path.join(scratch, "incoming")
    out = os.path.join(scratch, "out")
    land(batches[:2], watched)
    archive_stream.run_archive_ingest(archive_stream.read_archive_stream(spark, watched, 1), out).awaitTermination()
    land(batches[2:], watched)
    archive_stream.run_archive_ingest(archive_stream.read_archive_stream(spark, watched, 1), out).awaitTermination()
    stored = spark.read.parquet(os.path.join(out, "lines")).filter("line_no IS NOT NULL").drop("url_key")
    want = archives.ingest_ledger_archives(arch)
    assert multiset(stored.select(*want.columns).collect()) == multiset(want.collect())
    status = spark.read.parquet(os.path.join(out, "status"))
    assert status.count() == arch.select("url", "fetched_at").distinct().count()


def test_quality_stream_matches_batch_report(spark, sf001, scratch):
    ledger_rows = read_table(spark, sf001, "ledger_rows")
    ents = registry.current_operators(read_table(spark, sf001, "registry_rows"))
    batches = split_into_files(ledger_rows, os.path.join(scratch, "staging"), 3)
    watched = os.path.join(scratch, "incoming")
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    land(batches[:1], watched)
    ledger_stream.run_quarter_quality(ledger_stream.read_ledger_stream(spark, watched, 1), ents, sink, ckpt).awaitTermination()
    land(batches[1:], watched)
    ledger_stream.run_quarter_quality(ledger_stream.read_ledger_stream(spark, watched, 1), ents, sink, ckpt).awaitTermination()
    got = spark.read.parquet(sink)
    want = ledger.quarter_quality_report(inputs.enriched_ledger(spark, sf001))
    assert multiset(got.select(*want.columns).collect()) == multiset(want.collect())
