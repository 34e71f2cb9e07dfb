"""Ready-to-run stream jobs over a folder of delivered tables.

The delivered sales are laid out as the files that tills would have sent,
oldest first, and then read as streams until none is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.jobs import DEFAULT_RUN_TS
from shelfwise.session import new_run_folder
from shelfwise.sources import tables
from shelfwise.sources.warehouse import Warehouse
from shelfwise.streaming import sales_stream

# A micro-batch takes the files of so many months, however many files a large month has.
MONTHS_PER_BATCH = 4


def _months(rows: DataFrame) -> list[str]:
    """First days of the months in which ``rows`` arrived; one value per month comes to the driver."""
    first = F.date_format(F.date_trunc("month", "load_timestamp"), "yyyy-MM-dd")
    return sorted(m for (m,) in rows.select(first).distinct().collect() if m is not None)


def land_by_month(spark: SparkSession, base_dir: str, folder: str, months: int = 1) -> tuple[str, str]:
    """Write raw headers and lines by the month of their arrival, so many months at once; later months' files are newer.

    Rows without a time of arrival come first.
    """
    targets = []
    arrived = F.col("load_timestamp")
    for name in ("store_sales_header", "store_sales_line_items"):
        raw = tables.read_table(spark, base_dir, name)
        targets.append(f"{folder}/landing/{name}")
        starts = _months(raw)[months::months]
        for start, end in zip([None, *starts], [*starts, None]):
            rows = raw if start is None else raw.filter(arrived >= F.lit(start).cast("timestamp"))
            rows = rows if end is None else rows.filter(arrived.isNull() | (arrived < F.lit(end).cast("timestamp")))
            rows.write.mode("append").parquet(targets[-1])
    return targets[0], targets[1]


def files_per_batch(spark: SparkSession, folder: str) -> list[int]:
    """How many landed header and line files a micro-batch takes: batches follow the months, not the rows."""
    limits = []
    for name in ("store_sales_header", "store_sales_line_items"):
        landed = spark.read.parquet(f"{folder}/landing/{name}")
        batches = -(-len(_months(landed)) // MONTHS_PER_BATCH) or 1
        limits.append(-(-len(landed.inputFiles()) // batches) or 1)
    return limits


def settings(spark: SparkSession, base_dir: str, lift: bool = False, loyalty: bool = False) -> sales_stream.StreamSettings:
    masters = tables.read_masters(spark, base_dir, check_keys=True)
    return sales_stream.StreamSettings(masters.stores, masters.products, masters.customers, DEFAULT_RUN_TS,
                                       masters.promotions if lift else None, masters.loyalty_rules if loyalty else None)


def run_stream(spark: SparkSession, base_dir: str, lift: bool = False, loyalty: bool = False) -> sales_stream.SalesTables:
    """Stream all delivered sales into a new warehouse."""
    folder = new_run_folder(spark, "stream")
    header_dir, line_dir = land_by_month(spark, base_dir, folder, MONTHS_PER_BATCH)
    wh = Warehouse(spark, f"{folder}/warehouse")
    header_files, line_files = files_per_batch(spark, folder)
    sales_stream.start_sales_stream(spark, header_dir, line_dir, wh, f"{folder}/checkpoint", settings(spark, base_dir, lift, loyalty),
                                    max_files_per_trigger=header_files, max_line_files=line_files).awaitTermination()
    return sales_stream.SalesTables(wh)


def stream_ingest_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge and route sales as they arrive; row counts of the final tables."""
    tables_ = run_stream(spark, base_dir)
    judged = tables_.judged()
    tables_.publish(DEFAULT_RUN_TS, judged)
    return tables_.counts(judged)


def stream_promotion_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promotion lift after the last sale has arrived."""
    return run_stream(spark, base_dir, lift=True).lift()


def stream_loyalty_accrual(spark: SparkSession, base_dir: str) -> DataFrame:
    """The points ledger after the last sale has arrived."""
    return run_stream(spark, base_dir, loyalty=True).ledger()
