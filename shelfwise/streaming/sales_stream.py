"""Continuous ingestion of till deliveries with Structured Streaming.

Raw header and line files land in two folders.  Both are read as file
streams and unioned, so a micro-batch sees the headers and lines that arrived
together.  What a micro-batch costs follows its own rows, not all history:

* A sale's verdict can only change when one of its rows arrives, or when a line
  elsewhere repeats one of its line ids.  Only those sales are judged again,
  from their rows in the kept logs (:class:`KeyedLog`).  Most sales of a batch
  are new, so the logs are searched by id alone, and whole rows are looked up
  only for the few sales that earlier batches hold.
* Promotion lift keeps totals per promotion and category.  A batch adds what
  its sales now count, less what they counted before.
* Loyalty keeps each sale's points and each customer's points per day.  A sale
  whose verdict changes corrects both; customers hear of a sale's points once.

Every log is written batch by batch, and a batch reads only what earlier ones
left.  So a batch that failed between two writes, or is run again after a
restart, replaces its own rows with the same ones.  When all rows have
arrived, every table equals that of the batch load.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators import loyalty, normalize, notifications, promotions, quality
from shelfwise.plans import ingest as ingest_plan
from shelfwise.session import materialize
from shelfwise.sources.keyed_log import KeyedLog
from shelfwise.sources.tables import RAW_HEADER_SCHEMA, RAW_LINE_SCHEMA, conform
from shelfwise.sources.warehouse import Warehouse

HEADER_KIND = "header"
LINE_KIND = "line"

ROW_TYPES = {f.name: f.dataType.simpleString() for f in [*RAW_HEADER_SCHEMA, *RAW_LINE_SCHEMA]}
ROWS = "_kind string, " + ", ".join(f"{name} {kind}" for name, kind in ROW_TYPES.items())
HEADERS = ("transaction_id string, customer_id string, store_id string, transaction_date string, total_amount string, "
           "transaction_ts timestamp_ntz, total decimal(18,2), rejection_reason string")
LINES = ("line_item_id long, transaction_id string, product_id string, promotion_id string, quantity long, "
         "amount decimal(18,2), rejection_reason string, line_item_amount string, _header_staged boolean")
POINTS = ("transaction_id string, customer_id string, transaction_amount decimal(18,2), points_earned long, "
          "rule_applied string, transaction_date timestamp_ntz")


def _to_rows(df: DataFrame, kind: str) -> DataFrame:
    return df.select(F.lit(kind).alias("_kind"), *[
        (F.col(name) if name in df.columns else F.lit(None).cast(type_)).alias(name) for name, type_ in ROW_TYPES.items()])


def _lines(rows: DataFrame) -> DataFrame:
    """The normalised lines among raw rows of both kinds."""
    return ingest_plan.normalized_lines(conform(rows.filter(F.col("_kind") == LINE_KIND), RAW_LINE_SCHEMA))


def sales_stream(spark: SparkSession, header_dir: str, line_dir: str,
                 max_files_per_trigger: int = 1, max_line_files: int | None = None) -> DataFrame:
    """One streaming frame of raw header and line rows, tagged by ``_kind``; the oldest files come first.

    A trigger takes so many files of each kind, or ``max_line_files`` with lines.
    """
    def files(schema, folder, limit):
        return (spark.readStream.schema(schema).option("maxFilesPerTrigger", limit).parquet(folder))
    return _to_rows(files(RAW_HEADER_SCHEMA, header_dir, max_files_per_trigger), HEADER_KIND).unionByName(
        _to_rows(files(RAW_LINE_SCHEMA, line_dir, max_line_files or max_files_per_trigger), LINE_KIND))


@dataclass
class StreamSettings:
    """Masters and switches of the sales stream: with promotions it keeps lift, with rules it accrues points."""

    stores: DataFrame
    products: DataFrame
    customers: DataFrame
    run_ts: dt.datetime
    promotions: DataFrame | None = None
    loyalty_rules: DataFrame | None = None
    buckets: int = 16


class SalesTables:
    """The stream's tables in a warehouse, for its micro-batches and for readers."""

    def __init__(self, wh: Warehouse, buckets: int = 16):
        self.wh = wh
        self.rows = KeyedLog(wh, "bronze", "sales_rows", "transaction_id", ROWS, buckets)
        self.line_ids = KeyedLog(wh, "bronze", "line_ids", "line_item_id", "line_item_id long, transaction_id string", buckets)
        self.headers = KeyedLog(wh, "judged", "sales_headers", "transaction_id", HEADERS, buckets)
        self.lines = KeyedLog(wh, "judged", "sales_lines", "transaction_id", LINES, buckets)
        self.points = KeyedLog(wh, "loyalty", "processed_transactions", "transaction_id", POINTS, buckets)
        self.customer_days = KeyedLog(wh, "loyalty", "customer_days", "customer_id",
                                      "customer_id string, day date, sales long, points long", buckets)

    def judged(self) -> tuple[DataFrame, DataFrame]:
        """Headers and lines with their last verdicts, written for readers that need them more than once."""
        return materialize(self.headers.latest(), "judged-headers"), materialize(self.lines.latest(), "judged-lines")

    def counts(self, judged: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
        """Input, staged, quarantined and held rows per record type, from ``judged`` rows if they are at hand."""
        headers, lines = judged or (self.headers.latest(), self.lines.latest())
        return ingest_plan.ingest_counts(ingest_plan.IngestResult(headers, lines, headers, lines))

    def publish(self, run_ts: dt.datetime, judged: tuple[DataFrame, DataFrame] | None = None) -> None:
        """Write staging, quarantine and held as whole tables, for jobs that read the batch load's."""
        headers, lines = judged or self.judged()
        for layer, table, rows in [
                ("staging", "staged_sales_headers", ingest_plan.staged_headers(headers)),
                ("staging", "staged_sales_lines", ingest_plan.staged_lines(lines)),
                ("held", "held_sales_lines", ingest_plan.held_lines(lines)),
                ("quarantine", "quarantined_sales_headers", ingest_plan.quarantined_headers(headers, run_ts)),
                ("quarantine", "quarantined_sales_lines", ingest_plan.quarantined_lines(lines, run_ts))]:
            self.wh.publish(rows, layer, table)

    def lift(self) -> DataFrame:
        return self.wh.read("results", "promotion_lift")

    def ledger(self) -> DataFrame:
        """Points of every sale that is staged and meets a rule."""
        return self.points.latest().filter("points_earned is not null")

    def balances(self, customers: DataFrame, of: DataFrame | None = None, batch_id: int | None = None) -> DataFrame:
        """Balances and last purchase dates of ``customers``, or of those that ``of`` names: the customer days of a batch."""
        if of is not None:
            customers = customers.join(of.select("customer_id"), "customer_id", "left_semi")
        days = (self.customer_days.read(of, keys_of=batch_id).groupBy("customer_id", "day")
                .agg(F.sum("sales").alias("sales"), F.sum("points").alias("points_earned")).filter("sales > 0"))
        return loyalty.customer_balances(customers, days.withColumnRenamed("day", "transaction_date"))


class SalesBatchWriter:
    """The ``foreachBatch`` body."""

    def __init__(self, wh: Warehouse, settings: StreamSettings):
        self.t = SalesTables(wh, settings.buckets)
        self.s = settings

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.t.rows.write(batch, batch_id)
        ids = self.t.line_ids.write(_lines(rows).filter("line_item_id is not null"), batch_id)
        shared = materialize(self.t.line_ids.read(ids, before=batch_id, keys_of=batch_id), "shared-line-ids")
        again = self.sales_judged_again(rows, shared, batch_id)
        headers, lines = self.judge(rows, again, ids, shared, batch_id)
        if self.s.promotions is not None:
            self.correct_lift(ingest_plan.staged_lines(lines), again, batch_id)
        if self.s.loyalty_rules is not None:
            self.accrue(ingest_plan.staged_headers(headers), headers, again, batch_id)

    def sales_judged_again(self, rows: DataFrame, shared: DataFrame, batch_id: int) -> DataFrame:
        """Sales of earlier batches that have new rows, or ``shared`` lines: those with the id of a new line."""
        known = self.t.rows.read(rows.select("transaction_id"), before=batch_id, keys_of=batch_id)
        return materialize(known.select("transaction_id").union(shared.select("transaction_id"))
                           .filter("transaction_id is not null").distinct(), "sales-judged-again")

    def judge(self, rows: DataFrame, again: DataFrame, ids: DataFrame, shared: DataFrame,
              batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Judge the new rows, and with them the earlier rows of sales that are judged again."""
        earlier = materialize(self.t.rows.read(again, before=batch_id).drop("batch_id"), "earlier-rows")
        judged = rows.unionByName(earlier)
        # Every look-up of the header rules reads the headers, and without this the far more lines beside them.
        typed = materialize(normalize.typed_headers(conform(judged.filter(F.col("_kind") == HEADER_KIND), RAW_HEADER_SCHEMA)), "typed-headers")
        lines = _lines(judged)
        headers = self.t.headers.write(quality.tag_headers(
            quality.header_facts(typed, self.s.stores, self.s.customers, lines)), batch_id)
        # A line id repeats if another line has it, also one of a sale that is not judged now.
        looked_up = _lines(earlier).select("line_item_id").union(shared.select("line_item_id"))
        elsewhere = materialize(self.t.line_ids.read(looked_up, before=batch_id).select("line_item_id"), "earlier-line-ids")
        repeated = quality.repeated_keys(ids.select("line_item_id").union(elsewhere), "line_item_id")
        return headers, self.t.lines.write(quality.tag_lines(quality.line_facts(
            lines, self.s.products, quality.staged_header_status(headers), repeated)), batch_id)

    def correct_lift(self, staged: DataFrame, again: DataFrame, batch_id: int) -> None:
        """Add the judged sales' totals, take off what they counted before, and publish the lift anew."""
        before = promotions.category_totals(
            ingest_plan.staged_lines(self.t.lines.latest(again, before=batch_id)), self.s.products)
        changes = promotions.category_totals(staged, self.s.products).unionByName(
            before.withColumns({"lines": -F.col("lines"), "total_revenue": -F.col("total_revenue")}))
        self.t.wh.write_batch(changes, "results", "promotion_sales", batch_id)
        totals = (self.t.wh.read_batches("results", "promotion_sales").groupBy("promotion_id", "product_category")
                  .agg(F.sum("lines").alias("lines"), F.sum("total_revenue").alias("total_revenue")))
        self.t.wh.publish(promotions.lift_of_totals(totals, self.s.promotions), "results", "promotion_lift")

    def accrue(self, staged: DataFrame, headers: DataFrame, again: DataFrame, batch_id: int) -> None:
        """Note the points of every judged sale, correct its customer's, and tell of points that are new."""
        earlier = self.t.points.read(again, before=batch_id).filter("points_earned is not null")
        ledger = loyalty.loyalty_ledger(loyalty.match_loyalty_tier(staged, self.s.loyalty_rules))
        # A sale that has no points (any more) is noted too, or its earlier row would stay the latest.
        points = self.t.points.write(headers.filter("transaction_id is not null").select("transaction_id").distinct()
                                     .join(ledger, "transaction_id", "left"), batch_id)
        earned = points.filter("points_earned is not null")

        def days(rows: DataFrame, sign: int) -> DataFrame:
            return rows.select("customer_id", F.to_date("transaction_date").alias("day"), F.lit(sign).alias("sales"),
                               (F.col("points_earned") * sign).alias("points"))
        before = self.t.points.latest(again, before=batch_id).filter("points_earned is not null")
        changed = self.t.customer_days.write(days(earned, 1).union(days(before, -1)).groupBy("customer_id", "day").agg(
            F.sum("sales").alias("sales"), F.sum("points").alias("points")), batch_id)

        balances = self.t.wh.write_batch(self.t.balances(self.s.customers, changed, batch_id), "results", "customer_balances", batch_id)
        news = earned.join(earlier, "transaction_id", "left_anti")
        self.t.wh.write_batch(notifications.notification_outbox(
            notifications.notification_candidates(news, self.s.customers, balances.filter(F.col("batch_id") == str(batch_id))),
            self.s.run_ts, batch_id=str(batch_id)), "results", "notification_outbox", batch_id)


def start_sales_stream(spark: SparkSession, header_dir: str, line_dir: str, wh: Warehouse,
                       checkpoint_location: str, settings: StreamSettings,
                       available_now: bool = True, max_files_per_trigger: int = 1,
                       processing_time: str | None = None, max_line_files: int | None = None) -> StreamingQuery:
    """Start the sales stream; with ``available_now`` it processes what has landed and stops."""
    writer = (sales_stream(spark, header_dir, line_dir, max_files_per_trigger, max_line_files).writeStream
              .foreachBatch(SalesBatchWriter(wh, settings))
              .option("checkpointLocation", checkpoint_location))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
