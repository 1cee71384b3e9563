"""Reading the input tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schemas import INPUT_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (a '<name>.parquet' file or folder)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table as Parquet, with its declared schema when it has one.

    Reading with a declared schema skips footer-based inference and fixes column
    types (keys and amounts stay text). Column pruning and filter pushdown still reach
    the Parquet scan, because downstream code only names the columns it needs.
    """
    reader = spark.read
    schema = INPUT_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def stream_source(path: str) -> tuple[str, dict[str, str]]:
    """(folder, options) for streaming a table's files with the file stream source.

    The file source watches a folder. A table stored as one local Parquet file is
    streamed by watching its folder with a glob filter on its name; a table folder
    (where new part files land) is watched as it is.
    """
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return os.path.dirname(local) or ".", {"pathGlobFilter": os.path.basename(local)}
    return path, {}


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none yet. Any other error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
