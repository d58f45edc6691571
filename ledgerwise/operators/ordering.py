"""Ordered outputs: global positions and scalar attachments without one-task windows.

A window with no partition (``row_number() over (order by ...)``) moves every
row into a single task. ``with_ordinal`` instead range-partitions and sorts the
rows, numbers them within each partition, and adds each partition's offset,
computed from per-partition counts (one row per partition). The sorted rows are
checkpointed first, so the counts and the numbering see the same partitions
even if a task is retried on another executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.session import shared_dir


def with_ordinal(df: DataFrame, order: list[Column], name: str = "ordinal") -> DataFrame:
    """Add the 1-based position of each row in the given total order."""
    shared_dir(df.sparkSession)
    sorted_rows = (df.orderBy(*order)
                   .withColumn("_pid", F.spark_partition_id())
                   .withColumn("_mono", F.monotonically_increasing_id())
                   .checkpoint())
    # monotonically_increasing_id is (partition << 33) + index within the partition,
    # and the index follows the sort order inside a sorted partition.
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    counts = sorted_rows.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (sorted_rows.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + local + 1)
            .drop("_pid", "_mono", "_offset"))


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach a one-row aggregate (such as a grand total) to every row.

    The one-row side is broadcast through an equi-join on a constant key, so no
    row pairs are formed beyond one per input row.
    """
    key = "_one"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(totals.withColumn(key, F.lit(1))), key)
            .drop(key))
