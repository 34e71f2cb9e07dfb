"""Products that customers buy in the same transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.joins import one_row
from shelfwise.session import materialize


def products_bought_together(staged_lines: DataFrame) -> DataFrame:
    """Every pair of products that share a basket, and how much more often than chance they do.

    A basket is the set of products of one transaction.  Pairs are made within
    baskets, whose size a till bounds, and counted before they are shuffled.
    """
    baskets = materialize(staged_lines.groupBy("transaction_id").agg(F.collect_set("product_id").alias("items"))
                          .select("items"), "baskets")
    single = (baskets.select(F.explode("items").alias("product")).groupBy("product")
              .agg(F.count(F.lit(1)).alias("baskets")))
    pairs = (baskets.select("items", F.explode("items").alias("product_a"))
             .select("product_a", F.explode(F.filter("items", lambda p: p > F.col("product_a"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets_together")))
    n = baskets.agg(F.count(F.lit(1)).alias("_n"))
    expected = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return (pairs.join(single.select(F.col("product").alias("product_a"), F.col("baskets").alias("baskets_a")), "product_a")
            .join(single.select(F.col("product").alias("product_b"), F.col("baskets").alias("baskets_b")), "product_b")
            .crossJoin(one_row(n))
            .select("product_a", "product_b", "baskets_together", "baskets_a", "baskets_b",
                    (F.col("baskets_together").cast("double") * F.col("_n") / expected).alias("lift")))
