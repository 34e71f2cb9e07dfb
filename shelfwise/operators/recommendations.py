"""Which promotions to offer which customers, from how they responded so far.

A group's response to a promotion in a category is the share of its lines there
that carry the promotion.  Few lines say little, so a group's share is drawn
towards that of all customers: it counts as if the group had bought some more
lines at the common share.  How many more follows from the data.  Where groups
differ by no more than chance allows, only the common share counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.joins import one_row
from shelfwise.session import materialize


def promotion_response(staged_lines: DataFrame, staged_headers: DataFrame, products: DataFrame, segments: DataFrame) -> DataFrame:
    """Lines per ``segment_name``, ``category`` and ``promotion_id`` (NULL: without one).

    Lines are counted per customer first, so one who buys very often weighs no more in the joins.
    """
    per_customer = (staged_lines.join(staged_headers.select("transaction_id", "customer_id"), "transaction_id")
                    .groupBy("customer_id", "product_id", "promotion_id").agg(F.count(F.lit(1)).alias("lines")))
    return (per_customer.join(products.select("product_id", F.col("product_category").alias("category")), "product_id")
            .filter("category is not null").join(segments.select("customer_id", "segment_name"), "customer_id")
            .groupBy("segment_name", "category", "promotion_id").agg(F.sum("lines").alias("lines")))


def expected_response(response: DataFrame, promotions: DataFrame) -> DataFrame:
    """The share to expect of each segment, category and promotion that was ever used in the category.

    Returns also the segment's own ``lines`` with the promotion, its ``all_lines``, and the ``common_share``.
    """
    groups = response.groupBy("segment_name", "category").agg(F.sum("lines").alias("all_lines"))
    totals = response.groupBy("category").agg(F.sum("lines").alias("n"))
    common = (response.join(promotions.select("promotion_id", "promotion_name"), "promotion_id")
              .groupBy("category", "promotion_id", "promotion_name").agg(F.sum("lines").alias("m")).join(totals, "category")
              .select("category", "promotion_id", "promotion_name", (F.col("m") / F.col("n")).alias("common_share")))
    cells = (groups.join(common, "category").join(response, ["segment_name", "category", "promotion_id"], "left")
             .withColumn("lines", F.coalesce("lines", F.lit(0))))
    # Pearson's statistic is the sum of (1-p) * (n+k) / (1+k) if shares vary as k further lines would let them.
    p, n = F.col("common_share"), F.col("all_lines")
    spread = F.sum((F.col("lines") - n * p) ** 2 / (n * p))
    extra = cells.agg(((F.sum((1 - p) * n) - spread) / F.when(spread > F.sum(1 - p), spread - F.sum(1 - p))).alias("extra"))
    drawn = (F.col("lines") + F.greatest("extra", F.lit(0)) * p) / (n + F.greatest("extra", F.lit(0)))
    return cells.crossJoin(one_row(extra)).withColumn("expected_share", F.when(F.col("extra").isNull(), p).otherwise(drawn)).drop("extra")


def recommend_promotions(response: DataFrame, promotions: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` promotions to which each segment should respond best, per category; ties go by ``promotion_id``."""
    # As many rows as segments, categories and promotions allow, however many sales there are.
    expected = expected_response(materialize(response, "promotion-response"), promotions)
    best = Window.partitionBy("segment_name", "category").orderBy(F.desc("expected_share"), "promotion_id")
    return expected.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "segment_name", "category", "rank", "promotion_id", "promotion_name", "expected_share", "common_share", "lines")
