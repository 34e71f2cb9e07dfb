"""Customer segmentation by recency, frequency and monetary value (RFM).

Per-customer figures come from one partial aggregation of staged sales,
joined 1:1 to the customer master and the balances — all keyed by
customer_id.  The top-decile spend threshold is an exact order statistic
computed by bucketed ranking (see ``shelfwise.functions.ranks``), never by
sorting all customers in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.joins import one_row
from shelfwise.functions.ranks import values_at_positions

HIGH_SPENDERS = "High-Spenders"
AT_RISK = "At-Risk"
REGULAR = "Regular"
UNKNOWN_RECENCY_DAYS = 999
SUM_MONEY = "decimal(28,2)"


def rfm_metrics(customers: DataFrame, staged_headers: DataFrame, balances: DataFrame,
                fallback_as_of: dt.date | None = None) -> DataFrame:
    """Recency, frequency, spend and points for every customer, buyers or not.

    Recency counts days from the last purchase (latest staged sale, else the
    balance's last purchase date) to the date of the latest staged sale
    overall; it is 999 when the customer has no purchase date at all.
    """
    per_customer = (staged_headers.groupBy("customer_id")
                    .agg(F.max(F.to_date("transaction_date")).alias("_last_sale"),
                         F.count(F.lit(1)).alias("_frequency"),
                         F.sum("total_amount").alias("_spend")))
    as_of = staged_headers.agg(F.max(F.to_date("transaction_date")).alias("_as_of"))
    if fallback_as_of is not None:
        as_of = as_of.select(F.coalesce(F.col("_as_of"), F.lit(fallback_as_of)).alias("_as_of"))
    joined = (customers.select("customer_id")
              .join(per_customer, "customer_id", "left")
              .join(balances.select("customer_id", "total_loyalty_points",
                                    F.col("last_purchase_date").alias("_stored_last")),
                    "customer_id", "left")
              .crossJoin(one_row(as_of)))
    last = F.coalesce(F.col("_last_sale"), F.col("_stored_last"))
    return joined.select(
        "customer_id",
        last.alias("last_purchase"),
        F.when(last.isNull(), F.lit(UNKNOWN_RECENCY_DAYS))
        .otherwise(F.datediff(F.col("_as_of"), last)).cast("int").alias("recency_days"),
        F.coalesce(F.col("_frequency"), F.lit(0)).cast("long").alias("frequency"),
        F.coalesce(F.col("_spend"), F.lit(0)).cast(SUM_MONEY).alias("monetary_value"),
        F.coalesce(F.col("total_loyalty_points"), F.lit(0)).cast("long").alias("loyalty_points"))


def spend_threshold(rfm: DataFrame, top_share: float = 0.1) -> DataFrame:
    """Spend at 0-based position floor(n x top_share) in descending order; 0 with no customers."""
    n = rfm.agg(F.count(F.lit(1)).alias("customers"))
    positions = n.select(F.lit("t").alias("_key"),
                         (F.col("customers") - 1 - F.floor(F.col("customers") * top_share))
                         .cast("long").alias("_pos"))
    value = values_at_positions(rfm, "monetary_value", positions)
    return (n.crossJoin(one_row(positions.select("_key")))
            .join(value.select("_key", "value"), "_key", "left")
            .select("customers",
                    F.coalesce(F.col("value"), F.lit(0)).cast(SUM_MONEY).alias("spend_threshold")))


def approx_spend_threshold(rfm: DataFrame, top_share: float = 0.1,
                           accuracy: int = 10_000) -> DataFrame:
    """The same threshold in one pass with a quantile sketch (rank error about n/accuracy)."""
    return rfm.agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx("monetary_value", 1.0 - top_share, accuracy).alias("_v")
    ).select("customers", F.coalesce(F.col("_v"), F.lit(0)).cast(SUM_MONEY).alias("spend_threshold"))


def customer_segments(rfm: DataFrame, threshold: DataFrame, run_date: dt.date,
                      inactive_days: int = 60) -> DataFrame:
    """High-Spenders at or above the threshold; else At-Risk if inactive with points; else Regular."""
    segment = (F.when(F.col("monetary_value") >= F.col("spend_threshold"), F.lit(HIGH_SPENDERS))
               .when((F.col("recency_days") >= inactive_days) & (F.col("loyalty_points") > 0),
                     F.lit(AT_RISK))
               .otherwise(F.lit(REGULAR)))
    return (rfm.crossJoin(one_row(threshold.select("spend_threshold")))
            .select("customer_id", segment.alias("segment_name"), "recency_days", "frequency",
                    "monetary_value", "loyalty_points", F.lit(run_date).alias("segment_date")))


def updated_customer_master(customers: DataFrame, balances: DataFrame, segments: DataFrame) -> DataFrame:
    """The customer master with new balances, last purchase dates and segment names."""
    return (customers.select("customer_id", "first_name", "email", "loyalty_status")
            .join(balances, "customer_id", "left")
            .join(segments.select("customer_id", F.col("segment_name").alias("segment_id")),
                  "customer_id", "left")
            .select("customer_id", "first_name", "email", "loyalty_status",
                    "total_loyalty_points", "last_purchase_date", "segment_id"))


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Customers per segment and their share of all customers, largest first."""
    counts = segments.groupBy("segment_name").agg(F.count(F.lit(1)).alias("customer_count"))
    # At most three rows after aggregation, so the global window is trivial.
    total = F.sum("customer_count").over(Window.partitionBy())
    return (counts.withColumn("percentage", F.col("customer_count") / total * 100.0)
            .orderBy(F.desc("customer_count"), "segment_name"))


def segments_interpolated(rfm: DataFrame, balances: DataFrame, as_of: dt.date,
                          inactive_days: int = 60, share: float = 0.9) -> DataFrame:
    """Documented alternative: 'HS' strictly above the interpolated percentile, else 'AR'
    when the stored last purchase is more than ``inactive_days`` before ``as_of`` and
    points are positive, else NULL."""
    n = rfm.agg(F.count(F.lit(1)).alias("_n"))
    rank = (F.col("_n") - 1) * share
    positions = (n.filter(F.col("_n") > 0)
                 .select(F.floor(rank).cast("long").alias("_lo"),
                         F.ceil(rank).cast("long").alias("_hi"),
                         (rank - F.floor(rank)).alias("_frac")))
    wanted = (positions.select(F.lit("lo").alias("_key"), F.col("_lo").alias("_pos"))
              .unionByName(positions.select(F.lit("hi").alias("_key"), F.col("_hi").alias("_pos"))))
    vals = values_at_positions(rfm, "monetary_value", wanted)
    lo = vals.filter(F.col("_key") == "lo").select(F.col("value").cast("double").alias("_vlo"))
    hi = vals.filter(F.col("_key") == "hi").select(F.col("value").cast("double").alias("_vhi"))
    p90 = (positions.crossJoin(lo).crossJoin(hi)
           .select((F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias("p90")))
    cutoff = as_of - dt.timedelta(days=inactive_days)
    joined = (rfm.join(balances.select("customer_id", F.col("last_purchase_date").alias("_stored")),
                       "customer_id", "left")
              .crossJoin(one_row(p90)))
    seg = (F.when(F.col("monetary_value").cast("double") > F.col("p90"), F.lit("HS"))
           .when((F.col("_stored") < F.lit(cutoff)) & (F.col("loyalty_points") > 0), F.lit("AR")))
    return joined.select("customer_id", "monetary_value", "p90", seg.alias("segment"))
