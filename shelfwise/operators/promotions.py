"""Promotion effectiveness: baseline and promoted sales, lift, rank and top three.

Staged lines are first aggregated per (promotion_id, product_id) — partial
aggregation before the shuffle, so a best-selling product costs one row per
task.  Only that aggregate (at most promotions x products rows) is joined
to the product and promotion masters, which is where categories come from.

Lift compares totals; it ignores promotion dates, discount and the
promotion's applicable category, and it is not a causal estimate.
``promotion_window_lift`` heeds dates and category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import materialize

SUM_MONEY = "decimal(28,2)"


def sales_by_promotion_product(staged_lines: DataFrame) -> DataFrame:
    """Units, revenue and product per (promotion_id, product_id); NULL promotion = baseline."""
    return (staged_lines.groupBy("promotion_id", "product_id")
            .agg(F.sum("quantity").alias("total_quantity"),
                 F.sum("line_item_amount").cast(SUM_MONEY).alias("total_revenue")))


def summed_lines(staged_lines: DataFrame) -> DataFrame:
    """One line per promotion and product, with the columns of staged lines; written, so that lines are read once."""
    return materialize(sales_by_promotion_product(staged_lines).select(
        "promotion_id", "product_id", F.col("total_quantity").alias("quantity"),
        F.col("total_revenue").alias("line_item_amount")), "promotion-product-sales")


def baseline_sales(staged_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Non-promoted units, revenue and distinct products per product category."""
    per_product = (sales_by_promotion_product(staged_lines.filter(F.col("promotion_id").isNull()))
                   .join(products.select("product_id", "product_category"), "product_id"))
    return (per_product.groupBy("product_category")
            .agg(F.sum("total_quantity").alias("total_quantity"),
                 F.sum("total_revenue").cast(SUM_MONEY).alias("total_revenue"),
                 F.count_distinct("product_id").alias("product_count")))


def promoted_sales(staged_lines: DataFrame, products: DataFrame, promotions: DataFrame) -> DataFrame:
    """Promoted units and revenue per (promotion_id, product_category).

    Lines whose promotion is not in the promotion master count nowhere.
    """
    promos = promotions.select("promotion_id", "promotion_name")
    per_product = (sales_by_promotion_product(staged_lines.filter(F.col("promotion_id").isNotNull()))
                   .join(promos, "promotion_id")
                   .join(products.select("product_id", "product_category"), "product_id"))
    return (per_product.groupBy("promotion_id", "promotion_name", "product_category")
            .agg(F.sum("total_quantity").alias("total_quantity"),
                 F.sum("total_revenue").cast(SUM_MONEY).alias("total_revenue")))


def _lift(promoted: DataFrame, baseline: DataFrame, value: str, out_col: str,
          baseline_col: str, promoted_col: str) -> DataFrame:
    base = baseline.select(F.col("product_category").alias("_cat"), F.col(value).alias("_base"))
    # A NULL category never matches a baseline.
    joined = promoted.join(base, promoted["product_category"] == base["_cat"], "left")
    zero = F.lit(0).cast(joined.schema["_base"].dataType)
    b = F.coalesce(F.col("_base"), zero)
    p = F.col(value)
    lift = F.when(b == 0, F.lit(0.0)).otherwise(
        (p.cast("double") - b.cast("double")) / b.cast("double") * 100.0)
    return joined.withColumns({baseline_col: b, promoted_col: p, out_col: lift}).drop("_cat", "_base")


def _rank_desc(df: DataFrame, value: str) -> DataFrame:
    """1 + number of rows with a strictly greater value (ties share a rank).

    The window spans the promotion x category aggregate, whose size is
    bounded by the masters, never by the number of sales.
    """
    return df.withColumn("rank", F.rank().over(Window.orderBy(F.desc(value))).cast("int"))


def promotion_lift(promoted: DataFrame, baseline: DataFrame) -> DataFrame:
    """Revenue lift of each promotion and category over the category's baseline, ranked."""
    lifted = _lift(promoted, baseline, "total_revenue", "sales_lift_percentage",
                   "baseline_sales", "promoted_sales")
    ranked = _rank_desc(lifted, "sales_lift_percentage")
    return ranked.select("promotion_id", "promotion_name",
                         F.col("product_category").alias("category"),
                         F.col("baseline_sales").cast(SUM_MONEY).alias("baseline_sales"),
                         F.col("promoted_sales").cast(SUM_MONEY).alias("promoted_sales"),
                         "sales_lift_percentage", "rank")


def category_totals(staged_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and revenue per (promotion_id, product_category); a NULL promotion is the baseline.

    Totals of separate lots of sales add up, so they can be kept and corrected instead of summed anew.
    """
    return (staged_lines.groupBy("promotion_id", "product_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("line_item_amount").alias("revenue"))
            .join(products.select("product_id", "product_category"), "product_id")
            .groupBy("promotion_id", "product_category")
            .agg(F.sum("lines").alias("lines"), F.sum("revenue").cast(SUM_MONEY).alias("total_revenue")))


def lift_of_totals(totals: DataFrame, promotions: DataFrame) -> DataFrame:
    """The :func:`promotion_lift` table from (summed) :func:`category_totals`."""
    sold = totals.filter("lines > 0")
    promoted = sold.join(promotions.select("promotion_id", "promotion_name"), "promotion_id")
    return promotion_lift(promoted, sold.filter("promotion_id is null"))


def promotion_window_lift(staged_lines: DataFrame, staged_headers: DataFrame, products: DataFrame,
                          promotions: DataFrame) -> DataFrame:
    """Revenue lift within each promotion's own dates and category, for promoted and baseline sales alike.

    A NULL start or end leaves that side open; category ``ALL`` covers every
    product and NULL covers none.  Lines shrink to one row per promotion,
    category and day before promotions are compared with days.
    """
    days = staged_headers.select("transaction_id", F.to_date("transaction_date").alias("day"))
    daily = materialize(
        staged_lines.join(days, "transaction_id").groupBy("promotion_id", "product_id", "day")
        .agg(F.sum("line_item_amount").alias("sales"))
        .join(products.select("product_id", F.col("product_category").alias("category")), "product_id")
        .groupBy("promotion_id", "category", "day").agg(F.sum("sales").alias("sales")), "daily-promotion-sales")
    in_window = ((F.col("start_date").isNull() | (F.col("day") >= F.col("start_date")))
                 & (F.col("end_date").isNull() | (F.col("day") <= F.col("end_date"))))
    covered = (F.col("applicable_category") == "ALL") | (F.col("applicable_category") == F.col("category"))
    promoted = (daily.join(promotions, "promotion_id").filter(in_window & covered)
                .groupBy("promotion_id", "promotion_name", "start_date", "end_date", "category")
                .agg(F.sum("sales").cast(SUM_MONEY).alias("promoted_sales")))
    baseline = (promoted.select("promotion_id", "category", "start_date", "end_date")
                .join(daily.filter("promotion_id is null").select("category", "day", "sales"), "category").filter(in_window)
                .groupBy("promotion_id", "category").agg(F.sum("sales").cast(SUM_MONEY).alias("_base")))
    base = F.coalesce("_base", F.lit(0).cast(SUM_MONEY))
    lift = F.when(base == 0, 0.0).otherwise(
        (F.col("promoted_sales").cast("double") - base.cast("double")) / base.cast("double") * 100.0)
    lifted = promoted.join(baseline, ["promotion_id", "category"], "left").select(
        "promotion_id", "promotion_name", "category", base.alias("baseline_sales"), "promoted_sales",
        lift.alias("sales_lift_percentage"))
    return _rank_desc(lifted, "sales_lift_percentage")


def top_promotions(lift: DataFrame, k: int = 3) -> DataFrame:
    """The first ``k`` rows by lift (then promotion_id, category with NULL last).

    Planned as a top-k (TakeOrderedAndProject): each task keeps k rows.
    """
    return lift.orderBy(F.desc("sales_lift_percentage"), F.asc("promotion_id"),
                        F.asc_nulls_last("category")).limit(k)


def promotion_volume_lift(promoted: DataFrame, baseline: DataFrame) -> DataFrame:
    """Unit-volume lift of each promotion and category over the category's baseline units."""
    lifted = _lift(promoted, baseline, "total_quantity", "volume_lift_percentage",
                   "baseline_units", "promoted_units")
    ranked = _rank_desc(lifted, "volume_lift_percentage")
    return ranked.select("promotion_id", F.col("product_category").alias("category"),
                         F.col("baseline_units").cast("long").alias("baseline_units"),
                         F.col("promoted_units").cast("long").alias("promoted_units"),
                         "volume_lift_percentage", "rank")


def baseline_per_product(baseline: DataFrame) -> DataFrame:
    """Average non-promoted revenue per product sold, per category."""
    return baseline.select(
        "product_category", "total_revenue", "product_count",
        F.when(F.col("product_count") != 0,
               F.col("total_revenue").cast("double") / F.col("product_count")).alias(
            "avg_revenue_per_product"))
