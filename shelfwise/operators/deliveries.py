"""What tills delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.parsing import parse_amount


def repeat_deliveries(raw: DataFrame, key: str, amount: str, record_type: str) -> DataFrame:
    """Rows of each night (UTC), those that repeat an earlier row exactly, and those that change its amount.

    Among equal rows the earliest is the original.  An original counts as
    changed if an earlier row has the same key and another amount; amounts are
    compared as numbers, and those that can't be read equal each other.
    """
    night = lambda t: F.date_from_unix_date(F.floor(F.unix_seconds(t) / 86_400).cast("int"))
    arrived = raw.groupBy(night("load_timestamp").alias("night")).agg(F.count(F.lit(1)).alias("rows_arrived"))
    content = [c for c in raw.columns if c != "load_timestamp"]
    originals = raw.groupBy(*content).agg(F.min("load_timestamp").alias("_first")).select(
        key, "_first", F.coalesce(parse_amount(amount).cast("string"), F.lit("")).alias("_amount"))
    earlier = Window.partitionBy(key).orderBy(F.unix_micros("_first")).rangeBetween(Window.unboundedPreceding, -1)
    changed = F.col(key).isNotNull() & ((F.min("_amount").over(earlier) != F.col("_amount"))
                                        | (F.max("_amount").over(earlier) != F.col("_amount")))
    # Rows without a key are never changed re-sends; they stay out of the window, where they would be one group.
    judged = (originals.filter(F.col(key).isNotNull()).select("_first", changed.alias("_changed"))
              .union(originals.filter(F.col(key).isNull()).select("_first", F.lit(False))))
    first_seen = judged.groupBy(night("_first").alias("night")).agg(
        F.count(F.lit(1)).alias("_originals"), F.count_if("_changed").alias("_changed"))
    return arrived.join(first_seen, "night", "left").select(
        "night", F.lit(record_type).alias("record_type"), "rows_arrived",
        (F.col("rows_arrived") - F.coalesce("_originals", F.lit(0))).alias("exact_repeats"),
        F.coalesce("_changed", F.lit(0)).alias("changed_resends"))
