"""The stream's tables equal the batch load's, after restarts, replays and late corrections."""

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import loyalty_sql, promotions_sql, quality, quality_sql
from shelfwise.session import new_run_folder
from shelfwise.sources import tables
from shelfwise.sources.keyed_log import KeyedLog
from shelfwise.sources.warehouse import Warehouse
from shelfwise.streaming import jobs as stream_jobs
from shelfwise.streaming import sales_stream as ss
from tests.compare import assert_same, data_dir
from tests.fixture import build


@pytest.mark.parametrize("data", ["odd"])
def test_stopped_stream_equals_batch_load(spark, data):
    base = data_dir(data)
    folder = new_run_folder(spark, "stream")
    header_dir, line_dir = stream_jobs.land_by_month(spark, base, folder)
    wh = Warehouse(spark, folder + "/warehouse")
    settings = stream_jobs.settings(spark, base, lift=True, loyalty=True)

    class Interrupted(ss.SalesBatchWriter):
        """Fails in its second batch after all but the last write."""
        def accrue(self, staged, headers, touched, batch_id):
            super().accrue(staged, headers, touched, batch_id)
            if batch_id == 1:
                raise RuntimeError("lost")

    stream = ss.sales_stream(spark, header_dir, line_dir, 3).writeStream.option("checkpointLocation", folder + "/ckpt")
    with pytest.raises(Exception, match="lost"):
        stream.foreachBatch(Interrupted(wh, settings)).trigger(availableNow=True).start().awaitTermination()
    ss.start_sales_stream(spark, header_dir, line_dir, wh, folder + "/ckpt", settings, max_files_per_trigger=5).awaitTermination()

    found = ss.SalesTables(wh)
    assert_same(found.counts(), quality_sql.INGEST_SALES_SQL, base, label="counts")
    assert_same(found.lift(), promotions_sql.PROMOTION_LIFT_SQL, base, label="lift")
    assert_same(found.ledger(), loyalty_sql.LOYALTY_LEDGER_SQL, base, label="ledger")
    assert_same(found.balances(settings.customers), loyalty_sql.CUSTOMER_BALANCES_SQL, base, label="balances")
    found.publish(settings.run_ts)
    assert_same(wh.read("staging", "staged_sales_lines"), quality_sql.STAGED_SALES_LINES_SQL, base, label="lines")
    assert_same(wh.read("held", "held_sales_lines"), quality_sql.HELD_SALES_LINES_SQL, base, label="held")


def test_last_verdicts_are_found_once(spark, monkeypatch):
    """However many tables are published and counted, the logs are searched once; judged again, a sale has its last verdict."""
    tables_ = ss.SalesTables(Warehouse(spark, new_run_folder(spark, "stream")))
    searched, latest = [], KeyedLog.latest
    monkeypatch.setattr(KeyedLog, "latest", lambda log, *rest: searched.append(log.table) or latest(log, *rest))
    monkeypatch.setattr(stream_jobs, "run_stream", lambda *_: tables_)
    # Verdicts made up for the test; a row without an id belongs to no other row.
    for batch_id, sales in enumerate([[("A", "bad"), ("B", None), (None, "bad"), (None, "bad")], [("A", None), ("C", "bad"), ("C", "bad")], [(None, "bad")]]):
        headers = spark.createDataFrame(sales, "transaction_id string, rejection_reason string")
        for log in (tables_.headers, tables_.lines):
            rows = headers.withColumn("_header_staged", F.col("transaction_id") == "A")
            log.write(rows.withColumns({f.name: F.lit(None).cast(f.dataType) for f in log._columns() if f.name not in rows.columns}), batch_id)
    counts = sorted(map(tuple, stream_jobs.stream_ingest_sales(spark, "").collect()))
    assert counts == [("Header Records", 7, 2, 5, 0), ("Line Item Records", 7, 1, 5, 1)]
    assert sorted(searched) == ["sales_headers", "sales_lines"]
    sizes = {name: tables_.wh.read(layer, name).count() for layer, name in [
        ("staging", "staged_sales_headers"), ("staging", "staged_sales_lines"), ("held", "held_sales_lines"),
        ("quarantine", "quarantined_sales_headers"), ("quarantine", "quarantined_sales_lines")]}
    assert list(sizes.values()) == [2, 1, 1, 5, 5]


def test_micro_batches_follow_months(spark):
    """However many files a delivery has, its stream takes as many micro-batches."""
    base, folder = data_dir("sf0.001"), new_run_folder(spark, "delivery")
    for name in ("store_sales_header", "store_sales_line_items"):
        spark.read.parquet(f"{base}/{name}.parquet").repartition(5).write.parquet(f"{folder}/{name}.parquet")
    batches = []
    for source in (base, folder):
        run = new_run_folder(spark, "stream")
        landed = stream_jobs.land_by_month(spark, source, run)
        limits = stream_jobs.files_per_batch(spark, run)
        batches.append([-(-len(spark.read.parquet(f).inputFiles()) // n) for f, n in zip(landed, limits)])
    assert batches[0] == batches[1]


def test_months_land_together_and_in_order(spark):
    """Several months are written at once by all tasks, later ones to newer files, and no row is lost."""
    base, folder = data_dir("sf0.001"), new_run_folder(spark, "delivery")
    for name in ("store_sales_header", "store_sales_line_items"):
        rows = spark.read.parquet(f"{base}/{name}.parquet")
        untimed = rows.limit(3).withColumn("load_timestamp", F.lit(None).cast(rows.schema["load_timestamp"].dataType))
        rows.union(untimed).repartition(5).write.parquet(f"{folder}/{name}.parquet")
    for name, landed in zip(("store_sales_header", "store_sales_line_items"),
                            stream_jobs.land_by_month(spark, folder, new_run_folder(spark, "stream"), months=4)):
        raw, rows = tables.read_table(spark, folder, name), spark.read.parquet(landed)
        assert rows.count() == raw.count() and rows.exceptAll(raw).isEmpty()
        month = F.date_format("load_timestamp", "yyyy-MM-01")
        files = rows.groupBy("_metadata.file_path", "_metadata.file_modification_time").agg(F.max(month).alias("month")).collect()
        months = stream_jobs._months(raw)
        order = [months.index(f.month) // 4 for f in sorted(files, key=lambda f: f.file_modification_time)]
        assert order == sorted(order) and len(order) > order[-1] + 1 > 1


def test_look_ups_in_a_log_read_only_what_they_need(spark):
    """Keys of a batch are found in earlier ones from its folders' names, and the first batch looks up nothing."""
    log = KeyedLog(Warehouse(spark, new_run_folder(spark, "log")), "bronze", "things", "key", "key string, n long", 4)
    first = log.write(spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("b", 4)], "key string, n long"), 0)
    none = log.read(first, before=0, keys_of=0)
    assert none.columns == ["key", "n", "batch_id"] and first.join(none, "key", "left_semi").inputFiles() == []
    second = log.write(spark.createDataFrame([("a", 5), ("a", 6), (None, 7), ("c", 8)], "key string, n long"), 1)
    for found in (log.read(second, before=1, keys_of=1), log.read(second, before=1)):
        assert sorted(map(tuple, found.collect())) == [("a", 1, 0), ("a", 2, 0)]
    empty = log.write(second.limit(0), 2)
    assert log.read(empty, before=2, keys_of=2).isEmpty() and log.read().count() == 8


def test_only_sales_of_earlier_batches_are_looked_up(spark, monkeypatch):
    """Corrections follow a late line and a reused line id; sales that are new cost no look-up, and rules on headers read no lines."""
    read, facts = [], quality.header_facts
    monkeypatch.setattr(quality, "header_facts", lambda typed, *rest: read.extend(typed.inputFiles()) or facts(typed, *rest))
    t = build(spark)
    wh = Warehouse(spark, new_run_folder(spark, "stream"))
    looked_up = {}

    class Watched(ss.SalesBatchWriter):
        def correct_lift(self, staged, again, batch_id):
            looked_up[batch_id] = {r.transaction_id for r in again.collect()}
            super().correct_lift(staged, again, batch_id)

    def rows(headers, lines):
        # Sales made up for this test.
        names = [f.split()[0] for f in ss.ROWS.split(", ")]
        return spark.createDataFrame(
            [tuple({"_kind": "header", "transaction_id": h, "customer_id": "U1", "store_id": "S1", "transaction_date": "2025-01-01",
                    "total_amount": "5.00"}.get(n) for n in names) for h in headers]
            + [tuple({"_kind": "line", "line_item_id": i, "transaction_id": h, "product_id": "A", "quantity": 1,
                      "line_item_amount": "5.00"}.get(n) for n in names) for i, h in lines], ss.ROWS)

    write = Watched(wh, ss.StreamSettings(t["stores"], t["products"], t["customers"], stream_jobs.DEFAULT_RUN_TS, t["promotions"]))
    write(rows(["A", "B", "C"], [(1, "A"), (2, "B")]), 0)
    write(rows(["D", "E"], [(3, "C"), (2, "D"), (4, "E")]), 1)
    assert looked_up == {0: set(), 1: {"B", "C"}}
    assert read and all("typed-headers" in f for f in read)
    lines = {(r.line_item_id, r.transaction_id): r.rejection_reason for r in write.t.lines.latest().collect()}
    assert {k for k, reason in lines.items() if reason} == {(2, "B"), (2, "D")}
    assert {r.transaction_id for r in write.t.headers.latest().filter("rejection_reason is null").collect()} == set("ABCDE")
