"""Hand-checked figures for promotion windows, baskets, statements, stores, references and repeats."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import baskets, deliveries, loyalty, promotions, quality, stores
from shelfwise.plans import ingest as ingest_plan
from shelfwise.plans import nightly
from shelfwise.session import new_run_folder
from shelfwise.sources.tables import Masters
from shelfwise.sources.warehouse import Warehouse
from tests.fixture import LOAD, build, inputs, rows

RUN_TS = dt.datetime(2026, 1, 1, 2, 0, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def t(spark):
    return build(spark)


@pytest.fixture(scope="module")
def ing(t):
    return ingest_plan.ingest(inputs(t), run_ts=RUN_TS)


def test_window_lift_counts_only_covered_days_and_products(t, ing):
    promos = t["promotions"].drop("start_date", "end_date", "applicable_category").withColumns({
        "start_date": F.when(F.col("promotion_id") == "X", F.lit(dt.date(2024, 3, 1))),
        "end_date": F.when(F.col("promotion_id") == "X", F.lit(dt.date(2024, 3, 1))).otherwise(F.lit(dt.date(2024, 3, 2))),
        "applicable_category": F.when(F.col("promotion_id") == "X", "Tools").otherwise("ALL")})
    got = promotions.promotion_window_lift(ing.staged_lines, ing.staged_headers, t["products"], promos)
    # Y's only sale is a day too late; X sold 60.00 of tools on its day, against 40.00 without promotion.
    assert [tuple(r) for r in got.collect()] == [("X", "Promo X", "Tools", D("40.00"), D("60.00"), 50.0, 1)]


def test_baskets(ing):
    # Baskets: T1 and T2 hold A and B, T3 and T4 hold C.
    assert [tuple(r) for r in baskets.products_bought_together(ing.staged_lines).collect()] == [("A", "B", 2, 2, 2, 2.0)]


def test_statement_runs_over_days(t, ing):
    ledger = loyalty.loyalty_ledger(loyalty.match_loyalty_tier(ing.staged_headers, t["rules"]))
    same_day = ledger.filter("transaction_id = 'T2'").withColumn("transaction_id", F.lit("T0"))
    got = rows(loyalty.loyalty_statement(ledger.union(same_day), t["customers"]), "customer_id", "transaction_id",
               "balance_before", "balance_after", order=["customer_id", "balance_before"])
    assert got == [("U1", "T1", 10, 145), ("U1", "T0", 145, 205), ("U1", "T2", 205, 265), ("U2", "T3", 0, 30)]


def test_stores(spark, t, ing):
    snaps = spark.createDataFrame([("S1", "A", 1, 0), ("S1", "A", 1, 0), ("S1", "A", 2, 3), ("S1", "B", 2, None)],
                                  "store_id string, product_id string, day int, stock_level long").select(
        "store_id", "product_id", F.date_from_unix_date("day").alias("snapshot_date"), "stock_level")
    got = rows(stores.store_performance(t["stores"], ing.staged_headers, snaps), "store_id", "transactions", "revenue",
               "stock_days", "out_of_stock_percentage", "region_rank")
    assert got == [("S1", 2, D("160.01"), 2, 50.0, 1), ("S2", 2, D("35.00"), 0, None, 2)]


def test_missing_references(t):
    got = quality.foreign_key_violations([
        ("headers", t["headers"], {"customer_id": t["customers"], "store_id": t["stores"]}),
        ("lines", t["lines"], {"transaction_id": t["headers"], "promotion_id": t["promotions"]})])
    assert rows(got, "table_name", "column_name", "missing_value", "row_count") == [
        ("headers", "customer_id", "INVALID", 1), ("headers", "store_id", "S9", 1), ("lines", "transaction_id", "T9", 1)]


def test_repeats_and_changed_amounts(spark):
    at = lambda day: dt.datetime(2024, 3, day, 1, tzinfo=dt.timezone.utc)
    sent = [("T1", "5.0", at(1)), ("T1", "5.0", at(2)), ("T1", "5.00", at(2)), ("T1", "6.00", at(3)), ("T1", "6.00", at(3)),
            (None, "1.00", at(1)), (None, "2.00", at(2)), ("T2", "n/a", at(2)), ("T2", None, at(3)), ("T2", "1.00", at(3))]
    df = spark.createDataFrame(sent, "transaction_id string, total_amount string, load_timestamp timestamp")
    got = deliveries.repeat_deliveries(df, "transaction_id", "total_amount", "h")
    assert rows(got, "night", "rows_arrived", "exact_repeats", "changed_resends") == [
        (dt.date(2024, 3, 1), 2, 0, 0), (dt.date(2024, 3, 2), 4, 1, 0), (dt.date(2024, 3, 3), 4, 1, 2)]


def test_later_nights_keep_quarantine_and_notify_once(spark, t):
    wh = Warehouse(spark, new_run_folder(spark, "nights"))
    masters = Masters(t["stores"], t["products"], t["customers"], t["promotions"], t["rules"])
    counts = lambda df: {r.table_name: r.row_count for r in df.collect()}
    first = counts(nightly.run_all(wh, inputs(t), masters, RUN_TS, "2026-01-01"))
    assert first["notification_outbox"] == 3
    # T6 arrives with its total mended, but stays in quarantine, and its line stays held.
    t = t | {"headers": t["headers"].withColumn("total_amount", F.when(F.col("transaction_id") == "T6", "10.00").otherwise(F.col("total_amount")))}
    second = counts(nightly.run_all(wh, inputs(t), masters, RUN_TS, "2026-01-02"))
    assert second == first | {"notification_outbox": 0}
    assert wh.read_batches("outbox", "notifications").count() == 3
    staged = wh.read("staging", "staged_sales_headers").select("transaction_id")
    assert staged.join(wh.read("quarantine", "quarantined_sales_headers"), "transaction_id").count() == 0
