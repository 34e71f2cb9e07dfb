"""Ingestion: normalise, validate and route raw sales.

``ingest`` composes the operators into one lazy plan per output table:

    raw headers --typed-------------------------------+--> tagged headers
    raw lines --typed--split--+--> line sums (rule 10) -+        |
                              |                        staged? per transaction
                              +--> tagged lines <-----------------+

Every header is judged once (rules 1-5, 10 and the key check); every
normalised line once (rules 6-9 and the key check).  A line is staged only
when its own rules pass and its header was staged; a good line under a
rejected header is *held*, never lost.  For every record type:
input rows = staged + quarantined + held.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import normalize, quality
from shelfwise.session import materialize

STAGED_HEADER_COLUMNS = ["transaction_id", "customer_id", "store_id", "transaction_date",
                         "total_amount"]
STAGED_LINE_COLUMNS = ["line_item_id", "transaction_id", "product_id", "promotion_id",
                       "quantity", "line_item_amount"]


@dataclass
class SalesInputs:
    """Raw sales and the masters the rules look up."""

    raw_headers: DataFrame
    raw_lines: DataFrame
    stores: DataFrame
    products: DataFrame
    customers: DataFrame


@dataclass
class IngestResult:
    """Lazy plans of every ingestion output."""

    typed_headers: DataFrame
    normalized_lines: DataFrame
    tagged_headers: DataFrame
    tagged_lines: DataFrame
    run_ts: dt.datetime | None = None
    existing_quarantine_headers: DataFrame | None = None
    existing_quarantine_lines: DataFrame | None = None
    _cache: dict = field(default_factory=dict)

    @property
    def validated_headers(self) -> DataFrame:
        return self.tagged_headers.select(*quality.VALIDATED_HEADER_COLUMNS)

    @property
    def validated_lines(self) -> DataFrame:
        return self.tagged_lines.select(*quality.VALIDATED_LINE_COLUMNS)

    @property
    def staged_headers(self) -> DataFrame:
        return staged_headers(self.tagged_headers)

    @property
    def staged_lines(self) -> DataFrame:
        return staged_lines(self.tagged_lines)

    @property
    def held_lines(self) -> DataFrame:
        return held_lines(self.tagged_lines)

    @property
    def quarantined_headers(self) -> DataFrame:
        return quarantined_headers(self.tagged_headers, self.run_ts, self.existing_quarantine_headers)

    @property
    def quarantined_lines(self) -> DataFrame:
        return quarantined_lines(self.tagged_lines, self.run_ts, self.existing_quarantine_lines)


def staged_headers(tagged_headers: DataFrame) -> DataFrame:
    """Headers that passed every rule, with parsed time and total."""
    return (tagged_headers.filter(F.col("rejection_reason").isNull())
            .select("transaction_id", "customer_id", "store_id",
                    F.col("transaction_ts").alias("transaction_date"),
                    F.col("total").alias("total_amount")))


def _good_lines(tagged_lines: DataFrame) -> DataFrame:
    return tagged_lines.filter(F.col("rejection_reason").isNull())


def staged_lines(tagged_lines: DataFrame) -> DataFrame:
    """Lines that passed every rule and whose header was staged."""
    return (_good_lines(tagged_lines).filter(F.col("_header_staged"))
            .select("line_item_id", "transaction_id", "product_id", "promotion_id", "quantity",
                    F.col("amount").alias("line_item_amount")))


def held_lines(tagged_lines: DataFrame) -> DataFrame:
    """Lines that passed every rule but whose header was rejected."""
    return (_good_lines(tagged_lines).filter(~F.coalesce(F.col("_header_staged"), F.lit(False)))
            .select("line_item_id", "transaction_id", "product_id", "promotion_id", "quantity",
                    F.col("amount").alias("line_item_amount")))


def _run_ts_col(run_ts: dt.datetime | None):
    if run_ts is None:
        return F.current_timestamp()
    return F.lit(run_ts).cast("timestamp")


def quarantined_headers(tagged_headers: DataFrame, run_ts: dt.datetime | None = None,
                        existing: DataFrame | None = None) -> DataFrame:
    """Rejected header rows in their original text with reason and run time.

    With an ``existing`` quarantine table only rows whose transaction_id is
    not yet quarantined are returned, so a rerun keeps the first reason.
    """
    out = (tagged_headers.filter(F.col("rejection_reason").isNotNull())
           .select(*quality.RAW_HEADER_TEXT_COLUMNS, "rejection_reason",
                   _run_ts_col(run_ts).alias("rejection_timestamp")))
    if existing is not None:
        out = out.join(existing.select("transaction_id").distinct(), "transaction_id", "left_anti")
    return out.select(*quality.RAW_HEADER_TEXT_COLUMNS, "rejection_reason", "rejection_timestamp")


def quarantined_lines(tagged_lines: DataFrame, run_ts: dt.datetime | None = None,
                      existing: DataFrame | None = None) -> DataFrame:
    """Rejected normalised lines with the raw amount text, reason and run time."""
    cols = quality.RULE_LINE_COLUMNS + ["rejection_reason", "rejection_timestamp"]
    out = (tagged_lines.filter(F.col("rejection_reason").isNotNull())
           .select(*quality.RULE_LINE_COLUMNS, "rejection_reason",
                   _run_ts_col(run_ts).alias("rejection_timestamp")))
    if existing is not None:
        out = out.join(existing.select("line_item_id").distinct(), "line_item_id", "left_anti")
    return out.select(*cols)


def normalized_lines(raw_lines: DataFrame) -> DataFrame:
    """Typed and split lines, with the raw amount text carried for quarantine."""
    return normalize.split_products_allocate(normalize.typed_lines(raw_lines))


def header_facts(inputs: SalesInputs, lines: DataFrame | None = None) -> DataFrame:
    lines = normalized_lines(inputs.raw_lines) if lines is None else lines
    return quality.header_facts(normalize.typed_headers(inputs.raw_headers), inputs.stores,
                                inputs.customers, lines)


def line_facts_unrouted(inputs: SalesInputs) -> DataFrame:
    """Line facts with rule 9 judged against raw header ids only (no routing)."""
    return quality.line_facts(normalized_lines(inputs.raw_lines), inputs.products,
                              quality.raw_header_status(inputs.raw_headers))


def tagged_headers(inputs: SalesInputs) -> DataFrame:
    """Headers judged once and written; lines are only summed, so jobs on headers alone never judge them."""
    return materialize(quality.tag_headers(header_facts(inputs)).select(*quality.VALIDATED_HEADER_COLUMNS),
                       "tagged-headers")


def ingest(inputs: SalesInputs, run_ts: dt.datetime | None = None,
           existing_quarantine_headers: DataFrame | None = None,
           existing_quarantine_lines: DataFrame | None = None,
           checkpoint: bool = False, lines_once: bool = False) -> IngestResult:
    """Normalise, validate and route one delivery; every output is a lazy plan.

    Only the few unknown and repeated keys are looked up and written at once.

    With ``checkpoint`` the tagged headers and lines are written once as
    Parquet below the session's checkpoint folder and every output reads
    them from there.
    Jobs that use several outputs (or one output several times) then judge
    the delivery once instead of once per branch of their plan.  With
    ``lines_once`` only headers are written, for jobs that use lines once.
    """
    lines = normalized_lines(inputs.raw_lines)
    tagged_h = quality.tag_headers(header_facts(inputs, lines))
    if checkpoint:
        tagged_h = materialize(tagged_h.select(*quality.VALIDATED_HEADER_COLUMNS), "tagged-headers")
    tagged_l = quality.tag_lines(
        quality.line_facts(lines, inputs.products, quality.staged_header_status(tagged_h)))
    if checkpoint and not lines_once:
        tagged_l = materialize(tagged_l.select(*quality.VALIDATED_LINE_COLUMNS, "line_item_amount",
                                               "_header_staged"), "tagged-lines")
    return IngestResult(
        typed_headers=normalize.typed_headers(inputs.raw_headers),
        normalized_lines=lines,
        tagged_headers=tagged_h,
        tagged_lines=tagged_l,
        run_ts=run_ts,
        existing_quarantine_headers=existing_quarantine_headers,
        existing_quarantine_lines=existing_quarantine_lines,
    )


@dataclass
class StagedSales:
    """What a delivery stages, for jobs that need neither rejected nor held rows."""

    staged_headers: DataFrame
    staged_lines: DataFrame


def staged_sales(inputs: SalesInputs, header_columns: list[str], line_columns: list[str] | None = None) -> StagedSales:
    """Judge a delivery and write its staged headers with their ids and these columns only.

    The same goes for lines with ``line_columns``.  Without, lines are judged
    where they are used, for jobs that use them once.
    """
    lines = normalized_lines(inputs.raw_lines)
    headers = materialize(staged_headers(quality.tag_headers(header_facts(inputs, lines))).select("transaction_id", *header_columns),
                          "staged-headers")
    # Staged ids are unique.  To the lines of any other header it makes no difference here why they aren't staged.
    status = headers.select("transaction_id", F.lit(True).alias("_header_staged"))
    staged = staged_lines(quality.tag_lines(quality.line_facts(lines, inputs.products, status)))
    if line_columns is not None:
        staged = materialize(staged.select("transaction_id", *line_columns), "staged-lines")
    return StagedSales(headers, staged)


def ingest_counts(result: IngestResult) -> DataFrame:
    """Input, staged, quarantined and held rows per record type, from the tagged tables.

    One aggregate pass per tagged table.
    """
    h = result.tagged_headers.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col("rejection_reason").isNull()).alias("staged"),
        F.count_if(F.col("rejection_reason").isNotNull()).alias("quarantined"),
    ).select(F.lit("Header Records").alias("record_type"), "input_rows", "staged", "quarantined",
             F.lit(0).cast("long").alias("held"))
    good = F.col("rejection_reason").isNull()
    staged_flag = F.coalesce(F.col("_header_staged"), F.lit(False))
    ln = result.tagged_lines.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(good & staged_flag).alias("staged"),
        F.count_if(~good).alias("quarantined"),
        F.count_if(good & ~staged_flag).alias("held"),
    ).select(F.lit("Line Item Records").alias("record_type"), "input_rows", "staged",
             "quarantined", "held")
    return h.unionByName(ln)


def count_delivery(inputs: SalesInputs) -> DataFrame:
    """:func:`ingest_counts` of a delivery that nothing else needs: of headers only the verdicts are written, of lines nothing."""
    lines = normalized_lines(inputs.raw_lines)
    headers = materialize(quality.tag_headers(header_facts(inputs, lines)).select("transaction_id", "rejection_reason"), "header-verdicts")
    tagged = quality.tag_lines(quality.line_facts(lines, inputs.products, quality.staged_header_status(headers)))
    return ingest_counts(IngestResult(headers, lines, headers, tagged))
