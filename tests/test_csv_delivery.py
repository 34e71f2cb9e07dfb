"""CSV deliveries come back value by value."""

import csv
import os
import random

import pytest

from shelfwise.session import new_run_folder
from shelfwise.sources import tables
from shelfwise.sources.delivery import load_csv_delivery
from shelfwise.sources.warehouse import Warehouse

HEADER = ["transaction_id", "customer_id", "store_id", "transaction_date", "total_amount", "store_city", "store_region"]
LINE = ["line_item_id", "transaction_id", "product_id", "promotion_id", "quantity", "line_item_amount", "product_name", "product_category"]


def write(folder, name, number, names, rows):
    os.makedirs(f"{folder}/{name}", exist_ok=True)
    with open(f"{folder}/{name}/till-{number}.csv", "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, lineterminator="\n")
        out.writerow(names)
        out.writerows(row[:-2] if row[-2:] == [None, None] else row for row in rows)


def test_every_value_comes_back(spark):
    folder = new_run_folder(spark, "csv").removeprefix("file:")
    rng = random.Random(5)
    # Values made up for the test.
    texts = [None, "", " padded ", "n/a", "a,b", 'say "hi"', '"', '""', "two\nlines", "line\r\nends", "\n", "Öl", "\\", "\\\"", "#x", "'", "\t", ",", "\r"]
    headers = [[f"T{i}", *[rng.choice(texts) for _ in range(6)]] for i in range(300)]
    lines = [[rng.choice([None, i]), *[rng.choice(texts) for _ in range(3)], rng.choice([None, -1, 7]), *[rng.choice(texts) for _ in range(3)]]
             for i in range(1, 400)]
    lines += lines[:5]
    for number in range(3):
        write(folder, "store_sales_header", number, HEADER, headers[number::3])
        write(folder, "store_sales_line_items", number, LINE, lines[number::3])
    wh = Warehouse(spark, new_run_folder(spark, "warehouse"))
    loaded = load_csv_delivery(wh, folder)
    for table, names, rows in zip(loaded, (HEADER, LINE), (headers, lines)):
        assert table.columns == names
        assert sorted(map(tuple, table.collect()), key=str) == sorted((tuple(None if v == "" else v for v in row) for row in rows), key=str)
    assert wh.read("raw", "store_sales_header").count() == 300


def test_columns_in_another_order_bind_by_name(spark):
    folder = new_run_folder(spark, "csv").removeprefix("file:")
    write(folder, "store_sales_header", 0, HEADER[::-1], [["N", "C", "1.00", "d", "S1", "U1", "T1"]])
    row = tables.read_table(spark, folder, "store_sales_header", "csv").first()
    assert (row.transaction_id, row.total_amount, row.store_region) == ("T1", "1.00", "N")


def test_master_load_stops_on_bad_keys(spark):
    keys = spark.createDataFrame([("S1",), ("S1",), ("S2",)], "store_id string")
    with pytest.raises(tables.MasterKeyError, match="'S1' x2"):
        tables.check_master_keys({"stores": keys})
    with pytest.raises(tables.MasterKeyError):
        tables.check_master_keys({"stores": keys.selectExpr("nullif(store_id, 'S2') store_id").distinct()})
    tables.check_master_keys({"stores": keys.distinct()})
