"""Ordering helpers: top-k, and global positions or running totals without one-task windows.

A window with ``orderBy`` but no ``partitionBy`` moves every row into a single task.
:func:`with_positions` instead range-partitions the rows on the order keys, numbers
them inside each partition, and adds each partition's offset from a tiny
per-partition count table (one row per partition, broadcast). Every step is
distributed; only the offsets (bounded by the partition count) are shared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows in ``order`` with a 1-based rank column.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its own top k
    and only those k rows per task reach the final merge. The rank window then runs
    over at most k rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def with_positions(
    df: DataFrame,
    order: list[Column],
    position_col: str = "position",
    running: dict[str, Column] | None = None,
    partition_by: list[str] | None = None,
    group_size_col: str | None = None,
) -> DataFrame:
    """Add 1-based positions in a total ``order``, and optional running sums, distributed.

    ``order`` must be a total order (break ties on keys) for the positions to be
    deterministic. ``running`` maps an output column to a numeric column whose sum
    over all rows up to and including this one is wanted. With ``partition_by``,
    positions (and sums) restart for every group, and ``group_size_col`` can add each
    group's row count.

    The rows are range-partitioned on the group keys and ``order`` (adaptive execution
    may coalesce the ranges), sorted within each partition and checkpointed, so
    partition i holds the i-th range for every later read. A large group simply spans
    several partitions. Each partition numbers its own rows per group, and a table of
    row counts and sums per (group, partition) supplies the offsets by a join. Without
    groups that table has one row per partition and is broadcast.
    """
    keys = list(partition_by or [])
    running = running or {}
    full_order = [F.col(k).asc() for k in keys] + list(order)
    ranged = checkpointed(df.repartitionByRange(*full_order).sortWithinPartitions(*full_order))
    # Read straight from the checkpoint, each partition streams its rows in sorted
    # order, so the increasing id minus the partition's base is the row's index within
    # its partition. No shuffle is needed to number the rows.
    part = F.spark_partition_id()
    tagged = ranged.select(
        "*",
        part.alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias("_idx"),
    )
    local = tagged
    if running:
        frame = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        for name, value in running.items():
            local = local.withColumn(f"_run_{name}", F.sum(value).over(frame))

    sizes = tagged.groupBy("_part", *keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_idx").alias("_first"),
        *[F.sum(v).alias(f"_sum_{name}") for name, v in running.items()],
    )
    # Per group, one row per partition the group spans: small even for a huge group.
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.sum("_n").over(Window.partitionBy(*keys)).alias("_group_size")] if group_size_col else []
    offsets = sizes.select(
        *[F.col(k).alias(f"_key_{k}") for k in keys],
        F.col("_part").alias("_opart"),
        F.col("_first"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        *[F.coalesce(F.sum(f"_sum_{name}").over(before), F.lit(0)).alias(f"_off_{name}") for name in running],
        *extra,
    )
    cond = F.col("_part") == F.col("_opart")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    out = local.join(F.broadcast(offsets) if not keys else offsets, cond)
    out = out.withColumn(position_col, (F.col("_offset") + F.col("_idx") - F.col("_first") + 1).cast("int"))
    for name in running:
        out = out.withColumn(name, F.col(f"_off_{name}") + F.col(f"_run_{name}"))
    if group_size_col:
        out = out.withColumn(group_size_col, F.col("_group_size").cast("int"))
    helper = (
        ["_part", "_opart", "_idx", "_first", "_offset", "_group_size"]
        + [f"_key_{k}" for k in keys]
        + [f"_run_{n}" for n in running]
        + [f"_off_{n}" for n in running]
    )
    return out.drop(*[h for h in helper if h in out.columns])
