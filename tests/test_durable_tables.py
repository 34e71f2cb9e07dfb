"""Tables outlast a run, batches may be empty, and exports and reports are exact."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.functions.parsing import parse_amount, parse_sale_time
from shelfwise.operators.reports import percent
from shelfwise.session import new_run_folder
from shelfwise.sources import export
from shelfwise.sources.warehouse import Warehouse


def test_a_batch_without_rows_leaves_a_readable_table(spark):
    wh = Warehouse(spark, new_run_folder(spark, "batches"))
    rows = spark.createDataFrame([("T1",)], "transaction_id string")
    assert wh.write_batch(rows.limit(0), "loyalty", "keys", 1).count() == 0
    assert wh.write_batch(rows, "loyalty", "keys", 2).count() == 1
    assert wh.write_batch(rows.limit(0), "loyalty", "keys", 2).count() == 0  # a replay that has no rows any more


def test_values_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("12.00", "2025-01-02 10:11:12"), ("12.00\n", "2025-01-02 10:11:12\n")], "a string, t string")
    first, second = df.select(parse_sale_time("t").alias("t"), F.col("a")).collect()
    assert first.t == dt.datetime(2025, 1, 2, 10, 11, 12) and second.t is None
    assert df.limit(1).select(parse_amount("a")).first()[0] == Decimal("12.00")


@pytest.mark.parametrize("part, whole, expected", [(1, 3, 33.33), (2, 3, 66.67), (1, 8, 12.5), (12345, 100_000, 12.35), (123_449_999_996, 10**12, 12.34), (0, 0, 0.0), (5, 5, 100.0)])
def test_percent_rounds_once(spark, part, whole, expected):
    df = spark.createDataFrame([(part, whole)], "part long, whole long")
    assert df.select(percent(F.col("part"), F.col("whole"))).first()[0] == expected


def test_exported_rows_read_back_unchanged(spark):
    # Values made up for the test.
    rows = [(" padded ", "a,b"), ("two\nlines", 'a "quoted" word'), (None, ""), ("\\", '"')]
    path = new_run_folder(spark, "export")
    export.export_csv(spark.createDataFrame(rows, "x string, y string"), path)
    assert sorted(map(tuple, export.read_exported_csv(spark, path).collect()), key=str) == sorted(rows, key=str)


def test_reruns_give_the_same_tables(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first = {r.table_name: r.row_count for r in jobs.run_all_use_cases(spark, base).collect()}
    again = {r.table_name: r.row_count for r in jobs.run_all_use_cases(spark, base).collect()}
    assert first == again and first["loyalty_ledger"] > 0
    ledger = jobs.loyalty_ledger(spark, base)
    assert ledger.count() == first["loyalty_ledger"]
    assert jobs.delivery_warehouse(spark, base).read_batches("loyalty", "ledger").count() == ledger.count()
