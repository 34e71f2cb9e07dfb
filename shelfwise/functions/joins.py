"""Hints for joins whose small side is small by construction; Spark sizes all others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(df: DataFrame) -> DataFrame:
    """Broadcast a frame that holds exactly one row by construction (a global aggregate)."""
    return F.broadcast(df)
