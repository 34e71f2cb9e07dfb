"""Stores compared by what they sold and by how often their shelves were empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def store_performance(stores: DataFrame, staged_headers: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row per store, with or without sales, ranked by revenue within its region.

    Stock days are distinct pairs of product and day with a known stock level.
    Stores without a region are ranked together.
    """
    sales = staged_headers.groupBy("store_id").agg(F.count(F.lit(1)).alias("_sales"), F.sum("total_amount").alias("_revenue"))
    stock = (snapshots.filter("stock_level is not null").groupBy("store_id", "product_id", "snapshot_date")
             .agg(F.min("stock_level").alias("stock_level")).groupBy("store_id")
             .agg(F.count(F.lit(1)).alias("_days"), F.count_if(F.col("stock_level") == 0).alias("_empty")))
    revenue = F.coalesce("_revenue", F.lit(0)).cast("decimal(28,2)")
    rank = F.rank().over(Window.partitionBy("store_region").orderBy(F.desc("revenue")))
    return (stores.join(sales, "store_id", "left").join(stock, "store_id", "left")
            .select("store_id", "store_name", "store_region", F.coalesce("_sales", F.lit(0)).alias("transactions"),
                    revenue.alias("revenue"), (F.col("_revenue").cast("double") / F.col("_sales")).alias("average_basket"),
                    F.coalesce("_days", F.lit(0)).alias("stock_days"),
                    (F.col("_empty") * 100.0 / F.col("_days")).alias("out_of_stock_percentage"))
            .withColumn("region_rank", rank.cast("int")))
