"""Loads till deliveries that come as CSV files into the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwise.sources import tables
from shelfwise.sources.warehouse import Warehouse


def load_csv_delivery(wh: Warehouse, folder: str) -> tuple[DataFrame, DataFrame]:
    """Load headers and lines from ``folder`` and return both raw tables.

    The files lie in ``store_sales_header`` and ``store_sales_line_items``.
    Nothing is dropped, checked or corrected here: later steps need the rows as
    the tills sent them.
    """
    names = ("store_sales_header", "store_sales_line_items")
    headers, lines = (wh.publish(tables.read_table(wh.spark, folder, name, "csv").drop("load_timestamp"), "raw", name) for name in names)
    return headers, lines
