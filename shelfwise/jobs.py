"""Ready-to-run jobs over a folder of delivered tables.

Each function takes a session and the folder holding the delivery (one
Parquet file per table) and returns the job's result as a DataFrame.  They
compose the operators from raw delivery to answer, so every job's work
grows with the delivered tables.  Jobs that must persist tables write them
below the session's checkpoint folder (``spark.checkpoint.dir``), which a
cluster points at shared storage.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import (baskets, churn, deliveries, inventory, loyalty, normalize, notifications,
                                 promotions, quality, recommendations, reports, segments, stores)
from shelfwise.plans import backfill, incremental, nightly
from shelfwise.plans import ingest as ingest_plan
from shelfwise.session import checkpoint_root, materialize
from shelfwise.sources import export, tables
from shelfwise.sources.warehouse import Warehouse

# Run time stamped on quarantine, outbox and analysis rows when a job is
# run without an explicit one, so reruns of a job produce identical rows.
DEFAULT_RUN_TS = dt.datetime(2026, 1, 1, 2, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_RUN_DATE = DEFAULT_RUN_TS.date()
DEFAULT_BATCH = DEFAULT_RUN_DATE.isoformat()


def delivery_warehouse(spark: SparkSession, base_dir: str) -> Warehouse:
    """The one lasting warehouse of a delivery: every job on ``base_dir`` writes to it and later runs continue in it."""
    name = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]
    return Warehouse(spark, f"{checkpoint_root(spark)}/deliveries/{name}")


def _writes(layer: str, table: str):
    """The job's result becomes the next version of this table, in place of the last run's, and is read back."""
    def wrap(job: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
        @functools.wraps(job)
        def run(spark: SparkSession, base_dir: str, **judged: ingest_plan.StagedSales | None) -> DataFrame:
            return delivery_warehouse(spark, base_dir).publish(job(spark, base_dir, **judged), layer, table)
        return run
    return wrap


def _inputs(spark: SparkSession, base_dir: str) -> ingest_plan.SalesInputs:
    return ingest_plan.SalesInputs(
        raw_headers=tables.read_raw_headers(spark, base_dir),
        raw_lines=tables.read_raw_lines(spark, base_dir),
        stores=tables.read_table(spark, base_dir, "stores"),
        products=tables.read_table(spark, base_dir, "products"),
        customers=tables.read_table(spark, base_dir, "customer_details"),
    )


def _ingest(spark: SparkSession, base_dir: str, checkpoint: bool = False, lines_once: bool = False) -> ingest_plan.IngestResult:
    return ingest_plan.ingest(_inputs(spark, base_dir), run_ts=DEFAULT_RUN_TS, checkpoint=checkpoint, lines_once=lines_once)


def _staged_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged headers for jobs that don't need the lines."""
    return ingest_plan.staged_headers(ingest_plan.tagged_headers(_inputs(spark, base_dir)))


# --- typing and normalisation -------------------------------------------------

def typed_sales_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize.typed_sales_headers(tables.read_raw_headers(spark, base_dir))


def typed_sales_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize.typed_sales_lines(tables.read_raw_lines(spark, base_dir))


def split_products_allocate(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize.split_products_allocate_table(
        normalize.typed_lines(tables.read_raw_lines(spark, base_dir)))


def split_products_replicate(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize.split_products_replicate(
        normalize.typed_sales_lines(tables.read_raw_lines(spark, base_dir)))


def drop_partial_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize.drop_partial_dependencies(tables.read_raw_lines(spark, base_dir))


def drop_transitive_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize.drop_transitive_dependencies(tables.read_raw_headers(spark, base_dir))


def normalization_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize.normalization_audit(tables.read_raw_headers(spark, base_dir),
                                         tables.read_raw_lines(spark, base_dir))


# --- quality rules ------------------------------------------------------------

def _header_rule(spark: SparkSession, base_dir: str, number: int) -> DataFrame:
    facts = ingest_plan.header_facts(_inputs(spark, base_dir))
    return quality.rule_violations(facts, number, quality.RAW_HEADER_TEXT_COLUMNS)


def _line_rule(spark: SparkSession, base_dir: str, number: int) -> DataFrame:
    facts = ingest_plan.line_facts_unrouted(_inputs(spark, base_dir))
    return quality.rule_violations(facts, number, quality.RULE_LINE_COLUMNS)


def dq_missing_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return _header_rule(spark, base_dir, 1)


def dq_unknown_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return _header_rule(spark, base_dir, 2)


def dq_unknown_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return _header_rule(spark, base_dir, 3)


def dq_invalid_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return _header_rule(spark, base_dir, 4)


def dq_invalid_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return _header_rule(spark, base_dir, 5)


def dq_total_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return _header_rule(spark, base_dir, 10)


def dq_missing_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return _line_rule(spark, base_dir, 6)


def dq_unknown_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return _line_rule(spark, base_dir, 7)


def dq_invalid_line_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    return _line_rule(spark, base_dir, 8)


def dq_orphan_line(spark: SparkSession, base_dir: str) -> DataFrame:
    return _line_rule(spark, base_dir, 9)


def validate_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ingest(spark, base_dir).validated_headers


def validate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = _inputs(spark, base_dir)
    facts = ingest_plan.line_facts_unrouted(inputs)
    return quality.tag_lines(facts).select(*quality.VALIDATED_LINE_COLUMNS)


def key_constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = _inputs(spark, base_dir)
    return quality.key_constraint_violations(normalize.typed_headers(inputs.raw_headers),
                                             ingest_plan.normalized_lines(inputs.raw_lines))


def mismatch_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.mismatch_detail(ingest_plan.header_facts(_inputs(spark, base_dir)))


def foreign_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer, store, transaction, product and promotion ids in sales that don't exist."""
    inputs = _inputs(spark, base_dir)
    return quality.foreign_key_violations([
        ("store_sales_header", inputs.raw_headers, {"customer_id": inputs.customers, "store_id": inputs.stores}),
        ("store_sales_line_items", ingest_plan.normalized_lines(inputs.raw_lines),
         {"transaction_id": inputs.raw_headers, "product_id": inputs.products,
          "promotion_id": tables.read_table(spark, base_dir, "promotion_details")})])


def repeat_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per night, rows that tills sent again unchanged or with another amount."""
    return deliveries.repeat_deliveries(
        tables.read_raw_headers(spark, base_dir), "transaction_id", "total_amount", "Header Records").union(
        deliveries.repeat_deliveries(
            tables.read_raw_lines(spark, base_dir), "line_item_id", "line_item_amount", "Line Item Records"))


# --- routing ------------------------------------------------------------------

@_writes("staging", "staged_sales_headers")
def staged_sales_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ingest(spark, base_dir).staged_headers


@_writes("staging", "staged_sales_lines")
def staged_sales_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ingest(spark, base_dir).staged_lines


@_writes("held", "held_sales_lines")
def held_sales_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ingest(spark, base_dir).held_lines


@_writes("quarantine", "quarantined_sales_headers")
def quarantined_sales_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ingest(spark, base_dir).quarantined_headers


@_writes("quarantine", "quarantined_sales_lines")
def quarantined_sales_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ingest(spark, base_dir).quarantined_lines


# --- promotions ---------------------------------------------------------------

def _promotion_inputs(spark: SparkSession, base_dir: str, judged: ingest_plan.StagedSales | None = None):
    """Staged lines, summed by promotion and product, with the masters."""
    result = judged or _ingest(spark, base_dir)
    products = tables.read_table(spark, base_dir, "products")
    promos = tables.read_table(spark, base_dir, "promotion_details")
    return promotions.summed_lines(result.staged_lines), products, promos


def baseline_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    lines, products, _ = _promotion_inputs(spark, base_dir)
    return promotions.baseline_sales(lines, products)


def promoted_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    lines, products, promos = _promotion_inputs(spark, base_dir)
    return promotions.promoted_sales(lines, products, promos)


@_writes("results", "promotion_lift")
def promotion_lift(spark: SparkSession, base_dir: str, judged: ingest_plan.StagedSales | None = None) -> DataFrame:
    lines, products, promos = _promotion_inputs(spark, base_dir, judged)
    return promotions.promotion_lift(promotions.promoted_sales(lines, products, promos),
                                     promotions.baseline_sales(lines, products))


def promotion_window_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lift of each promotion counted only within its own dates and category."""
    result = ingest_plan.staged_sales(_inputs(spark, base_dir), ["transaction_date"])
    return promotions.promotion_window_lift(
        result.staged_lines, result.staged_headers, tables.read_table(spark, base_dir, "products"),
        tables.read_table(spark, base_dir, "promotion_details"))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products in the same basket, for joint promotions and shelf placement."""
    return baskets.products_bought_together(_ingest(spark, base_dir).staged_lines)


def top_promotions(spark: SparkSession, base_dir: str) -> DataFrame:
    return promotions.top_promotions(promotion_lift(spark, base_dir))


def promotion_volume_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    lines, products, promos = _promotion_inputs(spark, base_dir)
    return promotions.promotion_volume_lift(promotions.promoted_sales(lines, products, promos),
                                            promotions.baseline_sales(lines, products))


def baseline_per_product(spark: SparkSession, base_dir: str) -> DataFrame:
    lines, products, _ = _promotion_inputs(spark, base_dir)
    return promotions.baseline_per_product(promotions.baseline_sales(lines, products))


# --- quality reports ------------------------------------------------------------

def validation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.validation_summary(ingest_plan.count_delivery(_inputs(spark, base_dir)))


def rejection_reasons_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rejection_reasons(_ingest(spark, base_dir).quarantined_headers)


def rejection_reasons_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rejection_reasons(_ingest(spark, base_dir).quarantined_lines)


def rejection_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    result = _ingest(spark, base_dir, checkpoint=True, lines_once=True)
    return reports.rejection_examples(result.quarantined_headers, result.quarantined_lines)


def overall_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.overall_quality(ingest_plan.count_delivery(_inputs(spark, base_dir)))


def sample_records(spark: SparkSession, base_dir: str) -> DataFrame:
    result = _ingest(spark, base_dir, checkpoint=True, lines_once=True)
    return reports.sample_records(result.quarantined_headers, result.quarantined_lines,
                                  result.staged_headers)


def layer_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = _inputs(spark, base_dir)
    masters = tables.read_masters(spark, base_dir)
    entries = [
        ("raw", "store_sales_header", inputs.raw_headers),
        ("raw", "store_sales_line_items", inputs.raw_lines),
    ] + [("master", name, df) for name, df in masters.as_dict().items()]
    routed = materialize(ingest_plan.count_delivery(inputs), "delivery-counts")
    return reports.row_counts(entries).unionByName(reports.routed_counts(routed))


# --- loyalty ----------------------------------------------------------------------

class _Loyalty:
    """Lazy loyalty plans of one delivery, which is judged here unless it was before."""

    def __init__(self, spark: SparkSession, base_dir: str, judged: ingest_plan.StagedSales | None = None):
        self.customers = tables.read_table(spark, base_dir, "customer_details")
        self.rules = tables.read_table(spark, base_dir, "loyalty_rules")
        self.staged_headers = judged.staged_headers if judged else _staged_headers(spark, base_dir)
        self.matched = loyalty.match_loyalty_tier(self.staged_headers, self.rules)
        self.ledger = loyalty.loyalty_ledger(self.matched)
        self.balances = loyalty.customer_balances(self.customers, self.ledger)

    def rfm(self) -> DataFrame:
        return segments.rfm_metrics(self.customers, self.staged_headers, self.balances,
                                    fallback_as_of=DEFAULT_RUN_DATE)

    def segments(self) -> DataFrame:
        rfm = materialize(self.rfm(), "rfm-metrics")
        return segments.customer_segments(rfm, segments.spend_threshold(rfm), DEFAULT_RUN_DATE)


def match_loyalty_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    return _Loyalty(spark, base_dir).matched.select(
        "transaction_id", "customer_id", "total_amount", "rule_id", "rule_name")


def _accrue(spark: SparkSession, base_dir: str, judged: ingest_plan.StagedSales | None = None) -> tuple[Warehouse, DataFrame]:
    """The warehouse, and its whole ledger after this run's batch."""
    wh = delivery_warehouse(spark, base_dir)
    staged = judged.staged_headers if judged else _staged_headers(spark, base_dir)
    return wh, nightly.accrue(wh, staged, tables.read_table(spark, base_dir, "loyalty_rules"), DEFAULT_BATCH)


def loyalty_ledger(spark: SparkSession, base_dir: str, judged: ingest_plan.StagedSales | None = None) -> DataFrame:
    """Accrue the delivered sales; points per rewarded sale."""
    return _accrue(spark, base_dir, judged)[1].drop("batch_id")


def customer_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accrue the delivered sales and publish the customer master with the new balances and dates."""
    wh, ledger = _accrue(spark, base_dir)
    customers = tables.read_table(spark, base_dir, "customer_details")
    master = wh.publish(loyalty.updated_master(customers, loyalty.customer_balances(customers, ledger)), "master", "customer_details")
    return master.select("customer_id", "total_loyalty_points", "last_purchase_date")


def processed_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accrue the delivered sales; every sale that later runs skip."""
    wh, _ = _accrue(spark, base_dir)
    return wh.read_batches("loyalty", "processed_transactions").select("transaction_id", "customer_id", "points_earned", "processed")


def loyalty_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's rewarded sales with the balance before and after."""
    lo = _Loyalty(spark, base_dir)
    return loyalty.loyalty_statement(lo.ledger, lo.customers)


def loyalty_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    lo = _Loyalty(spark, base_dir)
    return loyalty.loyalty_summary(lo.ledger, lo.balances)


def unprocessed_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = _inputs(spark, base_dir)
    return incremental.last_night_additions(inputs)


def notification_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    lo = _Loyalty(spark, base_dir)
    return notifications.notification_candidates(lo.ledger, lo.customers, lo.balances)


def notification_outbox(spark: SparkSession, base_dir: str, sent: DataFrame | None = None,
                        judged: ingest_plan.StagedSales | None = None) -> DataFrame:
    """Accrue the delivered sales and queue a message for every customer with new points, except those in ``sent``."""
    wh, ledger = _accrue(spark, base_dir, judged)
    customers = tables.read_table(spark, base_dir, "customer_details")
    return nightly.queue_notifications(wh, ledger, customers, loyalty.customer_balances(customers, ledger), DEFAULT_RUN_TS, DEFAULT_BATCH, sent)


# --- segmentation -------------------------------------------------------------------

def rfm_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return _Loyalty(spark, base_dir).rfm()


def spend_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    return segments.spend_threshold(materialize(_Loyalty(spark, base_dir).rfm(), "rfm-metrics"))


def approx_spend_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    return segments.approx_spend_threshold(_Loyalty(spark, base_dir).rfm())


@_writes("results", "customer_segments")
def customer_segments(spark: SparkSession, base_dir: str, judged: ingest_plan.StagedSales | None = None) -> DataFrame:
    return _Loyalty(spark, base_dir, judged).segments()


@_writes("results", "updated_customer_master")
def updated_customer_master(spark: SparkSession, base_dir: str) -> DataFrame:
    lo = _Loyalty(spark, base_dir)
    return segments.updated_customer_master(lo.customers, lo.balances, lo.segments())


def churn_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each customer buys nothing in the nine weeks to come, with the points they hold."""
    lo = _Loyalty(spark, base_dir)
    until = lo.staged_headers.agg(F.max(F.to_date("transaction_date"))).first()[0] or DEFAULT_RUN_DATE
    return churn.churn_probabilities(lo.staged_headers, until).join(
        lo.balances.select("customer_id", F.coalesce("total_loyalty_points", F.lit(0)).alias("loyalty_points")), "customer_id")


def promotion_recommendation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three promotions to offer each customer segment in each category."""
    result = ingest_plan.staged_sales(_inputs(spark, base_dir), ["customer_id", "transaction_date", "total_amount"])
    response = recommendations.promotion_response(result.staged_lines, result.staged_headers,
                                                  tables.read_table(spark, base_dir, "products"),
                                                  _Loyalty(spark, base_dir, result).segments())
    return recommendations.recommend_promotions(response, tables.read_table(spark, base_dir, "promotion_details"))


def segment_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return segments.segment_distribution(_Loyalty(spark, base_dir).segments())


def segments_interpolated(spark: SparkSession, base_dir: str) -> DataFrame:
    lo = _Loyalty(spark, base_dir)
    return segments.segments_interpolated(materialize(lo.rfm(), "rfm-metrics"), lo.balances, as_of=dt.date(2026, 1, 1))


# --- inventory ----------------------------------------------------------------------

class _Inventory:
    """Lazy inventory plans of one delivery, which is judged here unless it was before."""

    def __init__(self, spark: SparkSession, base_dir: str, judged: ingest_plan.StagedSales | None = None):
        self.spark, self.base_dir = spark, base_dir
        result = judged or ingest_plan.staged_sales(_inputs(spark, base_dir), ["store_id", "transaction_date"],
                                                    ["product_id", "quantity", "line_item_amount"])
        self.products = tables.read_table(spark, base_dir, "products")
        self.staged_headers = result.staged_headers
        self.top = inventory.top_products(result.staged_lines, self.products)
        self.sales = inventory.top_product_sales(result.staged_lines, self.staged_headers, self.top)

    def analysis(self) -> DataFrame:
        return inventory.inventory_analysis(inventory.product_store_sales(self.sales), self.top,
                                            inventory.trading_days(self.staged_headers),
                                            DEFAULT_RUN_DATE)

    def snapshots(self) -> DataFrame:
        snaps = tables.read_table(self.spark, self.base_dir, "inventory_snapshots")
        return inventory.top_product_snapshots(snaps, self.top)


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return inventory.top_products(_ingest(spark, base_dir).staged_lines, tables.read_table(spark, base_dir, "products"))


def product_store_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return inventory.product_store_sales(_Inventory(spark, base_dir).sales)


def store_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales, revenue rank and empty shelves of every store."""
    return stores.store_performance(tables.read_table(spark, base_dir, "stores"), _staged_headers(spark, base_dir),
                                    tables.read_table(spark, base_dir, "inventory_snapshots"))


def trading_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return inventory.trading_days(_staged_headers(spark, base_dir))


@_writes("results", "inventory_analysis")
def inventory_analysis(spark: SparkSession, base_dir: str, judged: ingest_plan.StagedSales | None = None) -> DataFrame:
    return _Inventory(spark, base_dir, judged).analysis()


def inventory_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return inventory.inventory_summary(_Inventory(spark, base_dir).analysis())


def lost_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    inv = _Inventory(spark, base_dir)
    return inventory.lost_revenue(inv.analysis(), inv.products)


def stockout_from_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    inv = _Inventory(spark, base_dir)
    return inventory.stockout_from_snapshots(inv.snapshots(), inv.sales)


def inventory_sales_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    inv = _Inventory(spark, base_dir)
    return inventory.inventory_sales_correlation(inv.snapshots(), inv.sales, inv.top)


def quarantine_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the sales that each new night rejects to the lasting history, and return it."""
    return backfill.reject_pending(_nightly_warehouse(spark, base_dir, "rejections"), _inputs(spark, base_dir))


def replay_nightly_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catch up on all nights of the delivery, a quarter at a time; what each night added."""
    return backfill.catch_up(_nightly_warehouse(spark, base_dir, "nights"), _inputs(spark, base_dir),
                             tables.read_table(spark, base_dir, "loyalty_rules"), nights_per_run=90)


def _nightly_warehouse(spark: SparkSession, base_dir: str, name: str) -> Warehouse:
    return Warehouse(spark, f"{delivery_warehouse(spark, base_dir).root}/{name}")


def releasable_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales that pass every rule today although a past night rejected them."""
    return _staged_headers(spark, base_dir).join(incremental.quarantine_history(_inputs(spark, base_dir)), "transaction_id")


# --- jobs that write the warehouse ---------------------------------------------------

def ingest_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load, normalise, validate and route one delivery; a rerun replaces its staging tables."""
    tables.read_masters(spark, base_dir, check_keys=True)
    return nightly.run_ingest(delivery_warehouse(spark, base_dir), _inputs(spark, base_dir), DEFAULT_RUN_TS).counts


def run_all_use_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole nightly run; row counts of the result tables.

    After a failure a rerun continues in the same warehouse, and the batch id
    keeps it from awarding points twice.
    """
    masters = tables.read_masters(spark, base_dir)
    return nightly.run_all(delivery_warehouse(spark, base_dir), _inputs(spark, base_dir), masters, DEFAULT_RUN_TS,
                           batch_id=DEFAULT_BATCH)


def load_master_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the five masters with their schemas, check keys, publish them to the master layer."""
    wh = delivery_warehouse(spark, base_dir)
    masters = tables.read_masters(spark, base_dir, check_keys=True)
    out = None
    for name, df in masters.as_dict().items():
        written = wh.publish(df, "master", name)
        part = written.agg(F.count(F.lit(1)).alias("row_count"),
                           F.count_distinct(written.columns[0]).alias("distinct_keys")) \
            .select(F.lit(name).alias("table_name"), "row_count", "distinct_keys")
        out = part if out is None else out.unionByName(part)
    return out


def export_ingestion_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the nine ingestion outputs as CSV with header rows; rows written per data set."""
    inputs = _inputs(spark, base_dir)
    wh = delivery_warehouse(spark, base_dir)
    ing = nightly.run_ingest(wh, inputs, DEFAULT_RUN_TS)
    datasets = {
        "raw_sales_headers": inputs.raw_headers,
        "normalized_sales_lines": normalize.split_products_allocate_table(
            normalize.typed_lines(inputs.raw_lines)),
        "quarantined_sales_headers": ing.quarantined_headers,
        "quarantined_sales_lines": ing.quarantined_lines,
        "staged_sales_headers": ing.staged_headers,
        "staged_sales_lines": ing.staged_lines,
        "validation_summary": reports.validation_summary(ing.counts),
        "rejection_reasons_headers": reports.rejection_reasons(ing.quarantined_headers),
        "rejection_reasons_lines": reports.rejection_reasons(ing.quarantined_lines),
    }
    out = None
    for name, df in datasets.items():
        path = f"{wh.root}/exports/csv/{name}"
        export.export_csv(df, path)
        part = (export.read_exported_csv(spark, path).agg(F.count(F.lit(1)).alias("rows_written"))
                .select(F.lit(name).alias("dataset"), "rows_written"))
        out = part if out is None else out.unionByName(part)
    return out


def export_results_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the five analytics results as JSON lines; rows written per data set.  The delivery is judged once for all."""
    judged = ingest_plan.staged_sales(_inputs(spark, base_dir), ["customer_id", "store_id", "transaction_date", "total_amount"],
                                      ["product_id", "promotion_id", "quantity", "line_item_amount"])
    root = f"{delivery_warehouse(spark, base_dir).root}/exports/json"
    out = None
    for job in (promotion_lift, loyalty_ledger, customer_segments, notification_outbox, inventory_analysis):
        path = f"{root}/{job.__name__}"
        export.export_json(job(spark, base_dir, judged=judged), path)
        part = (spark.read.text(path).agg(F.count(F.lit(1)).alias("rows_written"))
                .select(F.lit(job.__name__).alias("dataset"), "rows_written"))
        out = part if out is None else out.unionByName(part)
    return out
