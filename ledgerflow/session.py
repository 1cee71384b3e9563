"""Spark session settings and the shared output folder for jobs that write tables."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings this library is tuned for; a cluster's own values win where already set.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str | None = None, app_name: str = "ledgerflow", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on and the Spark UI off (no server is opened)."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs write their tables and streaming checkpoints below it, so every executor can
    reach them and they outlive a lost executor. The setting is also made the context's
    checkpoint folder, so ``DataFrame.checkpoint()`` writes there. A local-mode session
    without the setting gets a fresh temporary folder (all tasks share the one machine);
    on a cluster the setting is required.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if base:
        return base
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    else:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialized in the shared checkpoint folder (eagerly), with its lineage cut.

    Used where one result feeds several writes or actions, so the upstream work runs
    once and a lost executor never forces a recompute from the raw inputs.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return posixpath.join(shared_folder(spark), "ledgerflow", job, uuid.uuid4().hex)


def materialized(df: DataFrame, label: str = "stage") -> DataFrame:
    """``df`` written once as a Parquet table in a fresh shared folder, and read back.

    For large intermediate results that feed several writes: the upstream work runs
    once, lineage stops at the table, and the stored copy is compressed and columnar
    (a checkpoint stores rows uncompressed). Use :func:`checkpointed` instead where the
    partition layout itself must be kept.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
