"""Consecutive numbering of rows in a global order without a single-task window.

A window over the whole table would pull every row into one task.  Instead
the rows are range-partitioned and sorted, each partition numbers its own
rows, and a tiny table of per-partition counts (one row per partition)
turns those local numbers into global ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_index(df: DataFrame, order: list[Column], index_col: str = "row_index",
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``index_col``: 0, 1, 2, ... following ``order`` across the whole frame.

    ``order`` must be a total order up to identical rows (identical rows are
    interchangeable, so their relative numbering does not matter).  The
    sorted, locally numbered rows are checkpointed to the shared checkpoint
    folder so the counts and the rows come from the same evaluation.
    """
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    local = (df.repartitionByRange(parts, *order)
             .sortWithinPartitions(*order)
             .withColumn("_part", F.spark_partition_id())
             .withColumn("_local", F.monotonically_increasing_id()
                         - F.shiftleft(F.col("_part").cast("long"), 33))
             .checkpoint(eager=True))
    offsets = (local.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
               .withColumn("_offset", F.coalesce(
                   F.sum("_rows").over(Window.orderBy("_part").rowsBetween(
                       Window.unboundedPreceding, -1)), F.lit(0)))
               .select("_part", "_offset"))
    # At most one row per partition, so the broadcast is bounded by the partition count.
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(index_col, F.col("_offset") + F.col("_local"))
            .drop("_part", "_local", "_offset"))
