"""Catching up on nights: what each nightly run over a growing delivery adds to one lasting warehouse.

All pending nights are judged in one pass over the delivery, and only the sales
of which a row arrived since the last finished night.  A run takes one or more
of these nights.  It reads the tables that earlier runs left, and writes its own
part of each table:

* ``quarantine/history``: sales rejected for the first time; they stay there for good
* ``loyalty/processed``: sales accrued for the first time, with their points
* ``master/customer_details``: the whole master with the balances after the run
* ``outbox/notifications``: one message per customer and number of points of a night
* ``log/nights``: what each night added

The log comes last, so a run that fails is not finished.  The next one starts
with the same night, which names its part of each table, and replaces what was
left.  Many nights at once give the same rows as one at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators import loyalty, notifications
from shelfwise.plans import incremental
from shelfwise.plans.ingest import SalesInputs
from shelfwise.session import materialize
from shelfwise.sources.warehouse import Warehouse

EPOCH = dt.date(1970, 1, 1)


def pending_nights(wh: Warehouse, inputs: SalesInputs) -> list[dt.date]:
    """Nights with new headers that no finished run covers, in order; one value per day comes to the driver."""
    nights = inputs.raw_headers.select(F.date_from_unix_date(incremental.utc_day(F.col("load_timestamp"))).alias("night")).distinct()
    log = wh.read_batches("log", "nights")
    return sorted(r.night for r in (nights if log is None else nights.join(log, "night", "left_anti")).collect())


def _earlier(wh: Warehouse, layer: str, table: str, run: str) -> DataFrame | None:
    """What finished runs wrote; a failed attempt at this run doesn't count."""
    rows = wh.read_batches(layer, table)
    return None if rows is None else rows.filter(F.col("batch_id") < run)


def _without(rows: DataFrame, known: DataFrame | None) -> DataFrame:
    return rows if known is None else rows.join(known.select("transaction_id"), "transaction_id", "left_anti")


def _judge(wh: Warehouse, inputs: SalesInputs, nights: list[dt.date]) -> tuple[DataFrame, DataFrame]:
    """Header rows per night, and the verdicts of ``nights`` on sales that got new rows."""
    first, last = (nights[0] - EPOCH).days, (nights[-1] - EPOCH).days
    headers, lines, header_rows = (rows.filter(F.col("_night") <= last) for rows in incremental.rows_by_header_night(inputs))
    headers = headers.filter("transaction_id is not null").select("transaction_id", "customer_id", "store_id", "transaction_ts", "total", "_night")
    new = F.col("_night") >= first
    if wh.has_folder("log", "nights"):  # else all rows are new
        touched = headers.filter(new).select("transaction_id").union(lines.filter(new).select("transaction_id")).distinct()
        headers, lines = (rows.join(touched, "transaction_id", "left_semi") for rows in (headers, lines))
    # Every look-up of the rules reads the headers.
    judged = incremental.verdicts(materialize(headers, "headers-by-night"), lines, inputs.stores, inputs.customers).filter(new)
    return header_rows.filter(new), materialize(judged, "verdicts")


def append_rejections(wh: Warehouse, judged: DataFrame, run: str) -> DataFrame:
    """Add sales rejected for the first time to the quarantine history; return the whole history."""
    new = _without(incremental.first_rejections(judged), _earlier(wh, "quarantine", "history", run))
    return wh.write_batch(new, "quarantine", "history", run)


def reject_pending(wh: Warehouse, inputs: SalesInputs) -> DataFrame:
    """Judge all pending nights at once and return the quarantine history; its own log of nights comes last."""
    nights = pending_nights(wh, inputs)
    if nights:
        run = nights[0].isoformat()
        header_rows, judged = _judge(wh, inputs, nights)
        append_rejections(wh, judged, run)
        wh.write_batch(header_rows.select(F.date_from_unix_date("_night").alias("night"), "header_rows"), "log", "nights", run)
    return wh.read_batches("quarantine", "history").drop("batch_id")


def _balances_by_night(ledger: DataFrame, customers: DataFrame) -> DataFrame:
    """Each rewarded customer's balance after each of the run's nights."""
    upto = Window.partitionBy("customer_id").orderBy("night").rowsBetween(Window.unboundedPreceding, 0)
    return (ledger.groupBy("customer_id", "night").agg(F.sum("points_earned").alias("points"))
            .withColumn("points", F.sum("points").over(upto))
            .join(customers.select("customer_id", F.coalesce("total_loyalty_points", F.lit(0)).alias("opening")), "customer_id")
            .select("customer_id", "night", (F.col("opening") + F.col("points")).alias("total_loyalty_points")))


def run_nights(wh: Warehouse, inputs: SalesInputs, rules: DataFrame, nights: list[dt.date],
               header_rows: DataFrame, judged: DataFrame) -> None:
    """One run over ``nights``, the next pending ones in order, of which all header rows and verdicts are given."""
    run = nights[0].isoformat()
    own = F.col("_night").between((nights[0] - EPOCH).days, (nights[-1] - EPOCH).days)
    header_rows, judged = header_rows.filter(own), judged.filter(own)
    history = append_rejections(wh, judged, run)

    # A sale is accrued the first night it passes, unless it is in quarantine by then.
    night = F.date_from_unix_date("_night")
    passed = (judged.filter("rejection_reason is null").groupBy("transaction_id")
              .agg(F.min_by("sale", "_night").alias("sale"), F.min(night).alias("night")))
    blocked = (passed["transaction_id"] == history["transaction_id"]) & (history["first_night"] <= passed["night"])
    sales = _without(passed.join(history, blocked, "left_anti"), _earlier(wh, "loyalty", "processed", run)).select("transaction_id", "night", "sale.*")
    accrued = wh.write_batch(loyalty.match_loyalty_tier(sales, rules).select(
        "transaction_id", "customer_id", F.col("total_amount").alias("transaction_amount"),
        F.when(F.col("rule_id").isNotNull(), loyalty.points_earned()).alias("points_earned"),
        F.col("rule_name").alias("rule_applied"), "transaction_date", "night"), "loyalty", "processed", run).filter(F.col("batch_id") == run)
    ledger = accrued.filter("points_earned is not null")

    masters = _earlier(wh, "master", "customer_details", run)
    last_run = None if masters is None else masters.agg(F.max("batch_id")).first()[0]
    customers = inputs.customers if last_run is None else masters.filter(F.col("batch_id") == last_run).drop("batch_id")
    wh.write_batch(loyalty.updated_master(customers, loyalty.customer_balances(customers, ledger)), "master", "customer_details", run)

    balances = _balances_by_night(ledger, customers)
    outbox = wh.write_batch(notifications.notification_outbox(
        notifications.notification_candidates(ledger, customers, balances, by=["night"]), F.col("night"), F.col("night").cast("string")),
        "outbox", "notifications", run).filter(F.col("batch_id") == run)

    counts = [header_rows.select(night.alias("night"), "header_rows"),
              history.filter(F.col("batch_id") == run).groupBy(F.col("first_night").alias("night")).agg(F.count(F.lit(1)).alias("quarantined")),
              accrued.groupBy("night").agg(F.count(F.lit(1)).alias("processed"), F.sum("points_earned").alias("points_awarded")),
              outbox.groupBy(F.to_date("created_timestamp").alias("night")).agg(F.count(F.lit(1)).alias("notifications"))]
    log = counts[0]
    for more in counts[1:]:
        log = log.join(more, "night", "left")
    wh.write_batch(log.na.fill(0), "log", "nights", run)


def catch_up(wh: Warehouse, inputs: SalesInputs, rules: DataFrame, nights_per_run: int = 1) -> DataFrame:
    """Run all pending nights and return the log of every night."""
    nights = pending_nights(wh, inputs)
    if nights:
        header_rows, judged = _judge(wh, inputs, nights)
    for start in range(0, len(nights), nights_per_run):
        run_nights(wh, inputs, rules, nights[start:start + nights_per_run], header_rows, judged)
    return wh.read_batches("log", "nights").select("night", "header_rows", "quarantined", "processed", "points_awarded", "notifications")
