"""Inventory and lost sales for the best-selling products.

The top products are a top-k over a per-product partial aggregate, so the
only tables broadcast are bounded by k.  Sales of those products are
filtered by a broadcast semi-join before they meet the headers, and every
per-store figure is a grouped aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.joins import one_row

SUM_MONEY = "decimal(28,2)"


def top_products(staged_lines: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best sellers by units (ties by product_id), with revenue and master data."""
    totals = (staged_lines.groupBy("product_id")
              .agg(F.sum("quantity").alias("total_units"),
                   F.sum("line_item_amount").cast(SUM_MONEY).alias("total_revenue")))
    top = totals.orderBy(F.desc("total_units"), F.asc("product_id")).limit(k)
    # ``top`` has at most k rows by construction.
    return (products.join(F.broadcast(top), "product_id")
            .select("product_id", "product_name", "product_category", "total_units",
                    "total_revenue", "current_stock_level"))


def top_product_sales(staged_lines: DataFrame, staged_headers: DataFrame,
                      top: DataFrame) -> DataFrame:
    """Staged lines of the top products with their store and sale date."""
    ids = F.broadcast(top.select("product_id"))
    lines = staged_lines.join(ids, "product_id", "left_semi")
    return (lines.join(staged_headers.select("transaction_id", "store_id", "transaction_date"),
                       "transaction_id")
            .select("product_id", "store_id", F.to_date("transaction_date").alias("sale_date"),
                    "quantity"))


def product_store_sales(sales: DataFrame) -> DataFrame:
    """Selling days, units and mean units per line for each top product and store."""
    return (sales.groupBy("product_id", "store_id")
            .agg(F.count_distinct("sale_date").alias("days_with_sales"),
                 F.sum("quantity").alias("total_sold"),
                 F.avg("quantity").cast("double").alias("avg_daily_sales")))


def trading_days(staged_headers: DataFrame) -> DataFrame:
    """Distinct dates with any staged sale (at least 1)."""
    return staged_headers.agg(
        F.greatest(F.count_distinct(F.to_date("transaction_date")), F.lit(1)).cast("long")
        .alias("total_days"))


def inventory_analysis(store_sales: DataFrame, top: DataFrame, days: DataFrame,
                       run_date: dt.date) -> DataFrame:
    """Out-of-stock days and lost units per top product and store.

    A product counts as out of stock on the days its store did not sell it
    only when its chain-wide stock is exactly 0; lost units are the mean
    units per line times those days.
    """
    stock = F.broadcast(top.select("product_id", "current_stock_level"))
    joined = store_sales.join(stock, "product_id", "left").crossJoin(one_row(days))
    oos = F.when(F.col("current_stock_level") == 0,
                 F.col("total_days") - F.col("days_with_sales")).otherwise(F.lit(0)).cast("long")
    return (joined.withColumn("out_of_stock_days", oos)
            .select("product_id", "store_id", "total_days", "out_of_stock_days",
                    (F.col("out_of_stock_days") / F.col("total_days") * 100.0)
                    .alias("out_of_stock_percentage"),
                    (F.col("avg_daily_sales") * F.col("out_of_stock_days"))
                    .alias("estimated_lost_sales"),
                    F.lit(run_date).alias("analysis_date")))


def inventory_summary(analysis: DataFrame) -> DataFrame:
    """Products, product-store pairs, mean out-of-stock share and total lost units."""
    return analysis.agg(
        F.count_distinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("product_store_pairs"),
        F.avg("out_of_stock_percentage").alias("avg_out_of_stock_percentage"),
        F.coalesce(F.sum("estimated_lost_sales"), F.lit(0.0)).alias("total_estimated_lost_sales"))


def lost_revenue(analysis: DataFrame, products: DataFrame) -> DataFrame:
    """Lost units turned into money at the product's unit price."""
    wanted = products.join(F.broadcast(analysis.select("product_id").distinct()), "product_id",
                           "left_semi").select("product_id", "unit_price")
    return (analysis.join(wanted, "product_id", "left")
            .select("product_id", "store_id", "estimated_lost_sales", "unit_price",
                    (F.col("estimated_lost_sales") * F.col("unit_price").cast("double"))
                    .alias("estimated_lost_revenue")))


def top_product_snapshots(snapshots: DataFrame, top: DataFrame) -> DataFrame:
    """Daily snapshots of the top products, repeated rows counted once."""
    return (snapshots.join(F.broadcast(top.select("product_id")), "product_id", "left_semi")
            .select("store_id", "product_id", "snapshot_date", "stock_level").distinct())


def daily_units(sales: DataFrame) -> DataFrame:
    """Units of each top product sold per store and day."""
    return sales.groupBy("product_id", "store_id", "sale_date").agg(F.sum("quantity").alias("units"))


def stockout_from_snapshots(snapshots: DataFrame, sales: DataFrame) -> DataFrame:
    """Stock-out share and lost units per top product and store, from daily snapshots.

    ``snapshots`` are the de-duplicated top-product snapshots; ``sales`` the
    top-product sales.  The daily average is units sold over in-stock days
    within the snapshot period.
    """
    pairs = (snapshots.groupBy("product_id", "store_id")
             .agg(F.count(F.lit(1)).alias("snapshot_days"),
                  F.count_if(F.col("stock_level") == 0).alias("out_of_stock_days"),
                  F.count_if(F.col("stock_level").isNull()).alias("_unknown_days"),
                  F.min("snapshot_date").alias("_first"),
                  F.max("snapshot_date").alias("_last")))
    units = (pairs.select("product_id", "store_id", "_first", "_last")
             .join(daily_units(sales), ["product_id", "store_id"])
             .filter(F.col("sale_date").between(F.col("_first"), F.col("_last")))
             .groupBy("product_id", "store_id").agg(F.sum("units").alias("_units")))
    in_stock = F.col("snapshot_days") - F.col("out_of_stock_days") - F.col("_unknown_days")
    avg = F.when(in_stock != 0, F.col("units_sold") / in_stock)
    return (pairs.join(units, ["product_id", "store_id"], "left")
            .withColumn("units_sold", F.coalesce(F.col("_units"), F.lit(0)).cast("long"))
            .withColumn("avg_daily_sales", avg.cast("double"))
            .select("product_id", "store_id", "snapshot_days", "out_of_stock_days",
                    (F.col("out_of_stock_days") / F.col("snapshot_days") * 100.0)
                    .alias("out_of_stock_percentage"),
                    "units_sold", "avg_daily_sales",
                    (F.col("avg_daily_sales") * F.col("out_of_stock_days"))
                    .alias("estimated_lost_sales")))


def inventory_sales_correlation(snapshots: DataFrame, sales: DataFrame, top: DataFrame) -> DataFrame:
    """Pearson correlation of stock on hand and units sold per top product over store-days.

    NULL with fewer than two observations or when either side is constant.
    """
    obs = (snapshots.filter(F.col("stock_level").isNotNull())
           .join(daily_units(sales).withColumnRenamed("sale_date", "snapshot_date"),
                 ["product_id", "store_id", "snapshot_date"], "left")
           .select("product_id", F.col("stock_level").cast("double").alias("x"),
                   F.coalesce(F.col("units"), F.lit(0)).cast("double").alias("y")))
    stats = obs.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.corr("x", "y").alias("_r"),
        F.min("x").alias("_x0"), F.max("x").alias("_x1"),
        F.min("y").alias("_y0"), F.max("y").alias("_y1"))
    valid = (F.col("observations") >= 2) & (F.col("_x0") != F.col("_x1")) & (F.col("_y0") != F.col("_y1"))
    return (top.select("product_id").join(stats, "product_id", "left")
            .select("product_id",
                    F.coalesce(F.col("observations"), F.lit(0)).cast("long").alias("observations"),
                    F.when(valid, F.col("_r")).alias("correlation")))
