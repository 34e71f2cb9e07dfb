"""Exact order statistics without gathering all values in one place.

Spark's exact percentile aggregates keep every distinct value in one
buffer.  Here the distinct values (with their multiplicities) are cut into
value buckets at approximate quantile boundaries; bucket counts give each
bucket's rank range; only the bucket that holds a wanted position is sorted,
per position.  Every step is a grouped aggregate or a join against a table
of bounded size (one row per bucket or per wanted position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def values_at_positions(values: DataFrame, value_col: str, positions: DataFrame,
                        buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """The value at each wanted 0-based ascending position of ``value_col``.

    ``positions`` holds a few rows with columns ``_key`` (any label) and
    ``_pos`` (BIGINT).  Returns ``(_key, _pos, value)``; positions outside
    ``[0, n)`` get no row.  NULL values are ignored.
    """
    counts = (values.filter(F.col(value_col).isNotNull())
              .groupBy(value_col).agg(F.count(F.lit(1)).alias("_cnt")))
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = counts.agg(F.percentile_approx(value_col, fractions, 10_000).alias("_bounds"))
    bucketed = (counts.crossJoin(F.broadcast(bounds))
                .withColumn("_b", F.size(F.filter("_bounds", lambda b: b < F.col(value_col))))
                .drop("_bounds"))
    # One row per bucket: a bounded table, so a global window over it is cheap.
    ranges = (bucketed.groupBy("_b").agg(F.sum("_cnt").alias("_bcnt"))
              .withColumn("_end", F.sum("_bcnt").over(
                  Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_start", F.col("_end") - F.col("_bcnt")))
    targets = (positions.join(F.broadcast(ranges),
                              (F.col("_pos") >= F.col("_start")) & (F.col("_pos") < F.col("_end")))
               .select("_key", "_pos", "_b", "_start"))
    within = Window.partitionBy("_key").orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    candidates = (bucketed.join(F.broadcast(targets), "_b")
                  .withColumn("_upto", F.col("_start") + F.sum("_cnt").over(within)))
    return (candidates.filter((F.col("_pos") < F.col("_upto"))
                              & (F.col("_pos") >= F.col("_upto") - F.col("_cnt")))
            .select("_key", "_pos", F.col(value_col).alias("value")))
