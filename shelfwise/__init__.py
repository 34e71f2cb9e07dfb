"""shelfwise: store sales analytics on Apache Spark.

The library turns raw till deliveries and master data into clean sales
tables and the analyses a store chain runs every night: data-quality
routing, promotion lift, loyalty accrual, customer segmentation, loyalty
notifications and stock-out losses.  Every operator is a function from
DataFrames to DataFrames, so Catalyst plans each job as a whole.
"""

__version__ = "0.1.0"
