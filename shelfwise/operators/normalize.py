"""Typing and normalisation of raw sales.

* ``typed_headers`` / ``typed_lines`` give raw rows their declared types
  while keeping every row and the original texts.
* ``split_products_allocate`` brings lines to first normal form: a cell
  naming several products becomes one line per product, with quantity and
  amount allocated so the totals of each source row are kept.
* ``split_products_replicate`` is the alternative split that copies
  quantity and promotion and numbers new lines after the largest id.
* ``drop_partial_dependencies`` / ``drop_transitive_dependencies`` bring
  lines and headers to second and third normal form by dropping carried
  product, store and customer attributes.

All of them are narrow transformations (no shuffle) except the replicate
split, whose consecutive ids need one range-partitioned numbering pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numbering import consecutive_index
from shelfwise.functions.parsing import (floor_div, from_cents, parse_amount,
                                         parse_sale_time, to_cents)
from shelfwise.sources.tables import MONEY

HEADER_FIELDS = ["transaction_id", "customer_id", "store_id", "transaction_date", "total_amount"]
LINE_FIELDS = ["line_item_id", "transaction_id", "product_id", "promotion_id", "quantity",
               "line_item_amount"]

# Attributes that belong to the product master, not to a sales line (2NF).
PARTIAL_DEPENDENCY_COLUMNS = ["product_name", "product_category", "unit_price"]
# Attributes that belong to the store or customer master, not to a header (3NF).
TRANSITIVE_DEPENDENCY_COLUMNS = ["store_city", "store_region", "customer_name", "customer_email"]


def typed_headers(raw_headers: DataFrame) -> DataFrame:
    """Raw headers plus ``transaction_ts`` and ``total`` parsed from their texts.

    Every raw row is kept; unparsable values become NULL.  The raw texts
    stay alongside so quarantine can keep them unchanged.
    """
    return raw_headers.select(
        *HEADER_FIELDS,
        parse_sale_time("transaction_date").alias("transaction_ts"),
        parse_amount("total_amount").alias("total"),
        "load_timestamp")


def typed_sales_headers(raw_headers: DataFrame) -> DataFrame:
    """The typed header table: ids unchanged, parsed time and total, trailing fields dropped."""
    return typed_headers(raw_headers).select(
        "transaction_id", "customer_id", "store_id", "transaction_ts", "total", "load_timestamp")


def typed_lines(raw_lines: DataFrame) -> DataFrame:
    """Raw lines plus ``amount`` parsed from ``line_item_amount`` (text kept)."""
    return raw_lines.select(
        *LINE_FIELDS,
        parse_amount("line_item_amount").alias("amount"),
        "load_timestamp")


def typed_sales_lines(raw_lines: DataFrame) -> DataFrame:
    """The typed line table: ids and quantity unchanged, parsed amount, trailing fields dropped."""
    return typed_lines(raw_lines).select(
        "line_item_id", "transaction_id", "product_id", "promotion_id", "quantity", "amount",
        "load_timestamp")


def split_products_allocate(lines: DataFrame) -> DataFrame:
    """One line per product for cells that name several products.

    ``lines`` is the output of :func:`typed_lines` (extra columns are carried).
    A product cell with commas splits on every comma into n tokens, trimmed of
    blanks, empty tokens kept.  Token i becomes line ``id*1000+i`` without a
    promotion; quantity and amount (in whole cents) are divided by n with the
    remainder going one unit to each of the first tokens, so per source row
    the sums are kept exactly.  Rows without a comma pass unchanged.
    """
    multi = F.coalesce(F.col("product_id").contains(","), F.lit(False))
    tokens = F.when(multi, F.split(F.col("product_id"), ",", -1)).otherwise(
        F.array(F.col("product_id")))
    exploded = lines.select("*", F.posexplode(tokens).alias("_i", "_token"),
                            F.when(multi, F.size(tokens)).otherwise(F.lit(1)).alias("_n"))
    i = F.col("_i").cast("long")
    n = F.col("_n").cast("long")

    def allocate(total):
        base = floor_div(total, n)
        return base + F.when(i < total - n * base, F.lit(1)).otherwise(F.lit(0))

    cents = to_cents("amount")
    out = exploded.withColumns({
        "line_item_id": F.when(multi, F.col("line_item_id") * 1000 + i).otherwise(F.col("line_item_id")),
        "product_id": F.when(multi, F.trim(F.col("_token"))).otherwise(F.col("product_id")),
        "promotion_id": F.when(multi, F.lit(None).cast("string")).otherwise(F.col("promotion_id")),
        "quantity": F.when(multi, allocate(F.col("quantity"))).otherwise(F.col("quantity")),
        "amount": F.when(multi, from_cents(allocate(cents))).otherwise(F.col("amount")),
    })
    return out.drop("_i", "_token", "_n")


def split_products_allocate_table(lines: DataFrame) -> DataFrame:
    """The normalised line table with the typed columns only."""
    return split_products_allocate(lines).select(
        "line_item_id", "transaction_id", "product_id", "promotion_id", "quantity", "amount",
        "load_timestamp")


def split_products_replicate(lines: DataFrame) -> DataFrame:
    """The alternative split: copy quantity and promotion, number new lines after the largest id.

    ``lines`` is the output of :func:`typed_sales_lines`.  Tokens are stripped
    of blanks and double quotes; empty tokens are dropped but still count in
    n and use up an id.  Amounts are divided by n and rounded half up to
    cents.  Split source rows are taken in ascending (line_item_id, then
    every other column) order, NULLs last, and the k-th token overall gets
    ``max(line_item_id) + 1 + k``.  The numbering runs as a distributed
    range-partitioned pass (no single-partition window).
    """
    cols = lines.columns
    multi = F.coalesce(F.col("product_id").contains(","), F.lit(False))
    plain = lines.filter(~multi)
    max_id = lines.agg(F.max("line_item_id").alias("_max_id"))

    tokens = (lines.filter(multi)
              .select("*", F.posexplode(F.split(F.col("product_id"), ",", -1)).alias("_i", "_token"),
                      F.size(F.split(F.col("product_id"), ",", -1)).alias("_n")))
    order = [F.col(c).asc_nulls_last() for c in ["line_item_id"] + [c for c in cols if c != "line_item_id"]]
    order.append(F.col("_i").asc())
    numbered = consecutive_index(tokens, order, "_k")
    stripped = F.regexp_replace(F.regexp_replace(F.col("_token"), r"^\s+|\s+$", ""), r'^"+|"+$', "")
    split = (numbered.crossJoin(F.broadcast(max_id))
             .withColumn("_token", stripped)
             .filter(F.col("_token") != "")
             .withColumns({
                 "line_item_id": F.col("_max_id") + 1 + F.col("_k"),
                 "product_id": F.col("_token"),
                 "amount": F.round(F.col("amount") / F.col("_n"), 2).cast(MONEY),
             })
             .select(*cols))
    return plain.unionByName(split)


def drop_partial_dependencies(raw_lines: DataFrame) -> DataFrame:
    """Second normal form for lines: drop product attributes if any is present."""
    if any(c in raw_lines.columns for c in PARTIAL_DEPENDENCY_COLUMNS):
        keep = LINE_FIELDS + (["load_timestamp"] if "load_timestamp" in raw_lines.columns else [])
        return raw_lines.select(*keep)
    return raw_lines


def drop_transitive_dependencies(raw_headers: DataFrame) -> DataFrame:
    """Third normal form for headers: drop store and customer attributes if any is present."""
    if any(c in raw_headers.columns for c in TRANSITIVE_DEPENDENCY_COLUMNS):
        keep = HEADER_FIELDS + (["load_timestamp"] if "load_timestamp" in raw_headers.columns else [])
        return raw_headers.select(*keep)
    return raw_headers


def removed_columns(before: DataFrame, after: DataFrame) -> str:
    """Names of columns present before but not after, sorted and comma-joined."""
    return ",".join(sorted(set(before.columns) - set(after.columns)))


def normalization_audit(raw_headers: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """What normalisation changed, one row per sales table.

    Row counts before and after the split, product cells that still hold a
    comma, and the columns removed by the 2NF/3NF steps.  Each side is one
    aggregate pass over its table.
    """
    has_comma = F.coalesce(F.col("product_id").contains(","), F.lit(False))
    split = split_products_allocate(typed_lines(raw_lines))
    lines_before = raw_lines.agg(F.count(F.lit(1)).alias("rows_before"),
                                 F.count_if(has_comma).alias("multi_valued_before"))
    lines_after = split.agg(F.count(F.lit(1)).alias("rows_after"),
                            F.count_if(has_comma).alias("multi_valued_after"))
    lines_row = (lines_before.crossJoin(lines_after)
                 .select(F.lit("store_sales_line_items").alias("table_name"), "rows_before",
                         "rows_after", "multi_valued_before", "multi_valued_after",
                         F.lit(removed_columns(raw_lines, drop_partial_dependencies(raw_lines)))
                         .alias("removed_columns")))
    headers_row = (raw_headers.agg(F.count(F.lit(1)).alias("rows_before"))
                   .select(F.lit("store_sales_header").alias("table_name"), "rows_before",
                           F.col("rows_before").alias("rows_after"),
                           F.lit(0).cast("long").alias("multi_valued_before"),
                           F.lit(0).cast("long").alias("multi_valued_after"),
                           F.lit(removed_columns(raw_headers, drop_transitive_dependencies(raw_headers)))
                           .alias("removed_columns")))
    return lines_row.unionByName(headers_row)
