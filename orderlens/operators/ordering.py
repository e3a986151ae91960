"""Numbering rows in a global order without funnelling them into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order: Sequence[Column], out: str = "position") -> DataFrame:
    """``df`` sorted by ``order`` with a 1-based ``out`` column numbering the rows.

    A window without partitions would move every row to one task.  Instead
    the rows are range-partitioned and sorted by Spark, each partition counts
    its rows, a running sum over those counts (one row per partition) gives
    each partition's offset, and a row's number is its partition's offset plus
    its index inside the partition.
    """
    ranked = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid")) - F.col("_cnt")).alias("_offset"),
    )
    # One row per partition of the sorted data.
    numbered = ranked.join(F.broadcast(offsets), "_pid")
    # monotonically_increasing_id puts the partition id in the upper 31 bits
    # and the row index inside the partition in the lower 33.
    index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return numbered.select(
        (F.col("_offset") + index + 1).cast("bigint").alias(out), *df.columns
    ).orderBy(out)
