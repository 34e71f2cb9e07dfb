"""The nightly job: ingest, then every analysis, each writing its result table.

Stages run in dependency order and each publishes its tables before the
next starts, so a failed stage leaves earlier tables intact.  Loyalty is
keyed by batch: the processed-key table is partitioned by ``batch_id`` and
a batch only considers sales not processed by *other* batches, so
replaying a batch (after a failure, or on purpose) replaces that batch's
rows and never awards points twice.  Balances are always derived as the
opening master balance plus the whole ledger.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import (inventory, loyalty, notifications, promotions, quality, reports,
                                 segments)
from shelfwise.plans import ingest as ingest_plan
from shelfwise.session import materialize
from shelfwise.sources.tables import Masters, check_master_keys
from shelfwise.sources.warehouse import Warehouse


@dataclass
class IngestTables:
    staged_headers: DataFrame
    staged_lines: DataFrame
    held_lines: DataFrame
    quarantined_headers: DataFrame
    quarantined_lines: DataFrame
    counts: DataFrame


def _new_only(new: DataFrame, existing: DataFrame | None, key: str, raw_cols: list[str]) -> DataFrame:
    """Rows of ``new`` not yet quarantined: by key, or by all raw fields for a NULL key."""
    if existing is None:
        return new
    keyed = new.filter(F.col(key).isNotNull()).join(
        existing.select(key).filter(F.col(key).isNotNull()).distinct(), key, "left_anti")
    unkeyed_old = existing.filter(F.col(key).isNull()).select(*raw_cols).distinct()
    unkeyed = new.filter(F.col(key).isNull())
    cond = None
    for c in raw_cols:
        e = unkeyed[c].eqNullSafe(unkeyed_old[c])
        cond = e if cond is None else cond & e
    unkeyed = unkeyed.join(unkeyed_old, cond, "left_anti")
    return keyed.unionByName(unkeyed)


def _keep_quarantined(tagged: DataFrame, existing: DataFrame | None, key: str) -> DataFrame:
    """Rows whose key was quarantined before stay rejected with their first reason, even if they pass now."""
    if existing is None:
        return tagged
    before = (existing.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min("rejection_reason").alias("_before")))
    return (tagged.join(before, key, "left")
            .withColumn("rejection_reason", F.coalesce("rejection_reason", "_before")).select(tagged.columns))


def run_ingest(wh: Warehouse, inputs: ingest_plan.SalesInputs, run_ts: dt.datetime,
               keep_quarantine: bool = True) -> IngestTables:
    """Validate and route one delivery into the warehouse's staging, quarantine and held layers.

    The tagged tables are written once and every output is derived from
    them, so the raw data is judged once.  With ``keep_quarantine`` an existing
    quarantine keeps its rows, its keys are never staged, and only new keys
    are added.
    """
    check_master_keys({"stores": inputs.stores, "products": inputs.products,
                       "customer_details": inputs.customers})
    old_qh = wh.read_or_none("quarantine", "quarantined_sales_headers") if keep_quarantine else None
    old_ql = wh.read_or_none("quarantine", "quarantined_sales_lines") if keep_quarantine else None
    lines = ingest_plan.normalized_lines(inputs.raw_lines)
    headers = quality.tag_headers(ingest_plan.header_facts(inputs, lines)).select(*quality.VALIDATED_HEADER_COLUMNS)
    tagged_h = wh.publish(_keep_quarantined(headers, old_qh, "transaction_id"), "work", "tagged_headers")
    judged = quality.tag_lines(quality.line_facts(lines, inputs.products, quality.staged_header_status(tagged_h)))
    tagged_l = wh.publish(_keep_quarantined(judged.select(
        *quality.VALIDATED_LINE_COLUMNS, "line_item_amount", "_header_staged"), old_ql, "line_item_id"), "work", "tagged_lines")
    staged_h = wh.publish(ingest_plan.staged_headers(tagged_h), "staging", "staged_sales_headers")
    staged_l = wh.publish(ingest_plan.staged_lines(tagged_l), "staging", "staged_sales_lines")
    held = wh.publish(ingest_plan.held_lines(tagged_l), "held", "held_sales_lines")

    new_qh = ingest_plan.quarantined_headers(tagged_h, run_ts)
    new_ql = ingest_plan.quarantined_lines(tagged_l, run_ts)
    qh_all = new_qh if old_qh is None else old_qh.unionByName(
        _new_only(new_qh, old_qh, "transaction_id", quality.RAW_HEADER_TEXT_COLUMNS))
    ql_all = new_ql if old_ql is None else old_ql.unionByName(
        _new_only(new_ql, old_ql, "line_item_id", quality.RULE_LINE_COLUMNS))
    qh = wh.publish(qh_all, "quarantine", "quarantined_sales_headers")
    ql = wh.publish(ql_all, "quarantine", "quarantined_sales_lines")

    counts = ingest_plan.ingest_counts(ingest_plan.IngestResult(
        typed_headers=tagged_h, normalized_lines=tagged_l, tagged_headers=tagged_h,
        tagged_lines=tagged_l))
    return IngestTables(staged_h, staged_l, held, qh, ql, counts)


def accrue(wh: Warehouse, staged_headers: DataFrame, rules: DataFrame, batch_id: str) -> DataFrame:
    """Mark one batch's sales as processed and add their points to the ledger, exactly once; return the whole ledger.

    The ledger's rows are taken from the processed ones as they were written,
    so both hold the same batch whatever fails in between and is run again.
    """
    done = wh.read_batches("loyalty", "processed_transactions")
    candidates = staged_headers
    if done is not None:
        # Written first, so the batch can replace its own part of the table it reads.
        earlier = materialize(done.filter(F.col("batch_id") != batch_id).select("transaction_id"), "processed-keys")
        candidates = loyalty.unprocessed(staged_headers, earlier)
    processed = wh.write_batch(loyalty.match_loyalty_tier(candidates, rules).select(
        "transaction_id", "customer_id", F.col("total_amount").alias("transaction_amount"),
        F.when(F.col("rule_id").isNotNull(), loyalty.points_earned()).alias("points_earned"),
        F.col("rule_name").alias("rule_applied"), "transaction_date",
        F.lit(True).alias("processed")), "loyalty", "processed_transactions", batch_id)
    earned = processed.filter((F.col("batch_id") == batch_id) & F.col("points_earned").isNotNull()).drop("processed")
    return wh.write_batch(earned, "loyalty", "ledger", batch_id)


def run_loyalty(wh: Warehouse, staged_headers: DataFrame, customers: DataFrame, rules: DataFrame,
                batch_id: str) -> tuple[DataFrame, DataFrame]:
    """Accrue one batch and publish all balances after it; return the whole ledger and the balances."""
    ledger = accrue(wh, staged_headers, rules, batch_id)
    return ledger, wh.publish(loyalty.customer_balances(customers, ledger), "results", "customer_balances")


def queue_notifications(wh: Warehouse, ledger: DataFrame, customers: DataFrame, balances: DataFrame, run_ts: dt.datetime,
                        batch_id: str, sent: DataFrame | None = None) -> DataFrame:
    """Queue and return the messages of one batch: only its own points are news.

    After an interrupted mailing, ``sent`` names the customers who have had theirs.
    The batch's queued messages are replaced, so none waits twice.
    """
    this_batch = F.col("batch_id") == batch_id
    candidates = notifications.notification_candidates(ledger.filter(this_batch), customers, balances, sent)
    return wh.write_batch(notifications.notification_outbox(candidates, run_ts, batch_id),
                          "outbox", "notifications", batch_id).filter(this_batch).drop("batch_id")


def run_all(wh: Warehouse, inputs: ingest_plan.SalesInputs, masters: Masters,
            run_ts: dt.datetime, batch_id: str) -> DataFrame:
    """The whole nightly run; returns (table_name, row_count) of every written result table."""
    check_master_keys(masters.as_dict())
    ing = run_ingest(wh, inputs, run_ts)

    lift = wh.publish(promotions.promotion_lift(
        promotions.promoted_sales(ing.staged_lines, masters.products, masters.promotions),
        promotions.baseline_sales(ing.staged_lines, masters.products)), "results", "promotion_lift")

    ledger, balances = run_loyalty(wh, ing.staged_headers, masters.customers, masters.loyalty_rules, batch_id)

    rfm = segments.rfm_metrics(masters.customers, ing.staged_headers, balances,
                               fallback_as_of=run_ts.date())
    rfm = wh.publish(rfm, "work", "rfm_metrics")
    segs = wh.publish(segments.customer_segments(rfm, segments.spend_threshold(rfm), run_ts.date()),
                      "results", "customer_segments")
    wh.publish(segments.updated_customer_master(masters.customers, balances, segs),
               "master", "customer_details")

    outbox = queue_notifications(wh, ledger, masters.customers, balances, run_ts, batch_id)

    top = inventory.top_products(ing.staged_lines, masters.products)
    sales = inventory.top_product_sales(ing.staged_lines, ing.staged_headers, top)
    inv = wh.publish(inventory.inventory_analysis(inventory.product_store_sales(sales), top,
                                                  inventory.trading_days(ing.staged_headers),
                                                  run_ts.date()), "results", "inventory_analysis")

    return reports.row_counts([
        ("", "staged_sales_headers", ing.staged_headers),
        ("", "staged_sales_lines", ing.staged_lines),
        ("", "quarantined_sales_headers", ing.quarantined_headers),
        ("", "quarantined_sales_lines", ing.quarantined_lines),
        ("", "held_sales_lines", ing.held_lines),
        ("", "promotion_lift", lift),
        ("", "loyalty_ledger", ledger),
        ("", "customer_balances", balances),
        ("", "customer_segments", segs),
        ("", "notification_outbox", outbox),
        ("", "inventory_analysis", inv),
    ]).select("table_name", F.col("rows").alias("row_count"))
