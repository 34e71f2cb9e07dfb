"""The ten sales quality rules, the staging key checks and row tagging.

A rule is a number, a reason and a Column predicate over a *facts* frame:
the typed rows plus the few lookups the rules need (is the store known, is
the customer known, the sum of the transaction's lines, how often the key
occurs).  Keys that a master lacks and keys that repeat are few, so they are
found from the key columns alone and written first.  Spark then knows how few
they are, and rows are shuffled once, by transaction.  What can be judged
before is, so only columns that are still needed take part.  Every lookup has
one row per key, so a hot store, customer or product never multiplies rows.

Tagging evaluates every rule in order in a single ``CASE`` chain, so each
raw row is read once and gets the first rule it breaks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialize

REJECTED_PREFIX = "REJECTED: "
KEY_VIOLATION = "Key constraint violation"
MISMATCH_TOLERANCE = "0.01"
KEYS_PER_TASK = 500_000  # that are counted together


@dataclass(frozen=True)
class Rule:
    """One quality rule: its number, the reason written to quarantine and its predicate."""

    number: int
    reason: str
    flag: str  # name of the boolean facts column that is true when the rule is broken

    @property
    def rejection(self) -> str:
        return REJECTED_PREFIX + self.reason


# Header rules in the order they are applied; the first broken one is recorded.
HEADER_RULES = [
    Rule(1, "Missing or NULL customer_id", "_breaks_1"),
    Rule(2, "Invalid store_id", "_breaks_2"),
    Rule(3, "Invalid customer_id", "_breaks_3"),
    Rule(4, "Invalid transaction_date", "_breaks_4"),
    Rule(5, "Invalid total_amount", "_breaks_5"),
    Rule(10, "Total amount mismatch", "_breaks_10"),
]

# Line rules in the order they are applied.
LINE_RULES = [
    Rule(6, "Missing product_id", "_breaks_6"),
    Rule(7, "Invalid product_id", "_breaks_7"),
    Rule(8, "Invalid line_item_amount", "_breaks_8"),
    Rule(9, "Invalid transaction_id", "_breaks_9"),
]

RULES_BY_NUMBER = {r.number: r for r in HEADER_RULES + LINE_RULES}


def _unknown_keys(rows: DataFrame, master: DataFrame, key: str) -> DataFrame:
    """Keys in ``rows`` that the master lacks, with a flag; written, as few as they are."""
    unknown = rows.filter(F.col(key).isNotNull()).select(key).distinct().join(master.select(key), key, "left_anti")
    return materialize(unknown, f"unknown-{key}").withColumn(f"_unknown_{key}", F.lit(True))


def repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keys that occur more than once, with ``_key_rows``; written, as few as they are.

    Nearly all keys differ, so a task's memory follows its number of keys.  The
    number of tasks follows the rows, as keys may be small when compressed.
    """
    tasks = rows.count() // KEYS_PER_TASK + 1
    return materialize(rows.filter(F.col(key).isNotNull()).select(key).repartition(tasks, key)
                       .groupBy(key).agg(F.count(F.lit(1)).alias("_key_rows")).filter("_key_rows > 1"), f"repeated-{key}")


def line_sums(normalized_lines: DataFrame) -> DataFrame:
    """Sum of parsed line amounts per transaction over every normalised line.

    Partial aggregation runs before the shuffle, so a transaction with very
    many lines costs one row per task, not one row per line.
    """
    return (normalized_lines.filter(F.col("transaction_id").isNotNull())
            .groupBy("transaction_id").agg(F.sum("amount").alias("_line_sum")))


def header_facts(typed: DataFrame, stores: DataFrame, customers: DataFrame,
                 normalized_lines: DataFrame) -> DataFrame:
    """Typed headers plus the lookups the header rules need, and one flag per rule."""
    total = F.col("total")
    judged = (typed
              .join(repeated_keys(typed, "transaction_id"), "transaction_id", "left")
              .join(_unknown_keys(typed, stores, "store_id"), "store_id", "left")
              .join(_unknown_keys(typed, customers, "customer_id"), "customer_id", "left")
              .withColumns({
                  "_breaks_1": F.col("customer_id").isNull() | F.col("customer_id").isin("", "INVALID"),
                  "_breaks_2": F.col("store_id").isNull() | F.col("_unknown_store_id").isNotNull(),
                  "_breaks_3": F.col("customer_id").isNull() | F.col("_unknown_customer_id").isNotNull(),
                  "_breaks_4": F.col("transaction_ts").isNull(),
                  "_breaks_5": total.isNull() | (total <= 0),
                  "_breaks_key": F.col("transaction_id").isNull() | F.col("_key_rows").isNotNull(),
              }))
    line_sum = F.coalesce(F.col("_line_sum"), F.lit(0).cast("decimal(28,2)"))
    return judged.join(line_sums(normalized_lines), "transaction_id", "left").withColumns({
        "_breaks_10": total.isNotNull() & (F.abs(total - line_sum) > F.lit(MISMATCH_TOLERANCE).cast("decimal(3,2)")),
        "_line_sum": line_sum,
    })


def line_facts(normalized_lines: DataFrame, products: DataFrame,
               header_status: DataFrame, repeated_ids: DataFrame | None = None) -> DataFrame:
    """Normalised lines plus the lookups the line rules need, and one flag per rule.

    ``header_status`` has one row per non-NULL raw transaction_id with a
    boolean ``_header_staged`` (NULL when staging is not yet decided).
    ``repeated_ids`` (as from :func:`repeated_keys`) is needed where
    ``normalized_lines`` are only a part of all lines.
    """
    if repeated_ids is None:
        repeated_ids = repeated_keys(normalized_lines, "line_item_id")
    amount = F.col("amount")
    judged = (normalized_lines
              .join(repeated_ids, "line_item_id", "left")
              .join(_unknown_keys(normalized_lines, products, "product_id"), "product_id", "left")
              .withColumns({
                  "_breaks_6": F.col("product_id").isNull() | (F.col("product_id") == ""),
                  "_breaks_7": F.col("product_id").isNull() | F.col("_unknown_product_id").isNotNull(),
                  "_breaks_8": amount.isNull() | (amount <= 0),
                  "_breaks_key": (F.col("line_item_id").isNull() | F.col("_key_rows").isNotNull()
                                  | F.col("quantity").isNull()),
              }))
    return (judged.join(header_status.withColumn("_header_exists", F.lit(True)), "transaction_id", "left")
            .withColumn("_breaks_9", F.col("_header_exists").isNull()))


def first_rejection(rules: list[Rule]) -> Column:
    """'REJECTED: <reason>' of the first broken rule, then the key check, else NULL."""
    chain = None
    for rule in rules:
        cond = F.col(rule.flag)
        chain = F.when(cond, F.lit(rule.rejection)) if chain is None else chain.when(cond, F.lit(rule.rejection))
    return chain.when(F.col("_breaks_key"), F.lit(REJECTED_PREFIX + KEY_VIOLATION))


def raw_header_status(raw_headers: DataFrame) -> DataFrame:
    """Distinct non-NULL transaction ids of the raw delivery, staging undecided."""
    return (raw_headers.select("transaction_id").filter(F.col("transaction_id").isNotNull())
            .distinct().withColumn("_header_staged", F.lit(None).cast("boolean")))


def staged_header_status(tagged_headers: DataFrame) -> DataFrame:
    """One row per non-NULL raw transaction_id: was any of its header rows staged."""
    return (tagged_headers.filter(F.col("transaction_id").isNotNull())
            .groupBy("transaction_id")
            .agg(F.max(F.col("rejection_reason").isNull()).alias("_header_staged")))


def tag_headers(facts: DataFrame) -> DataFrame:
    return facts.withColumn("rejection_reason", first_rejection(HEADER_RULES))


def tag_lines(facts: DataFrame) -> DataFrame:
    return facts.withColumn("rejection_reason", first_rejection(LINE_RULES))


VALIDATED_HEADER_COLUMNS = ["transaction_id", "customer_id", "store_id", "transaction_date",
                            "total_amount", "transaction_ts", "total", "rejection_reason"]
VALIDATED_LINE_COLUMNS = ["line_item_id", "transaction_id", "product_id", "promotion_id",
                          "quantity", "amount", "rejection_reason"]
RAW_HEADER_TEXT_COLUMNS = ["transaction_id", "customer_id", "store_id", "transaction_date",
                           "total_amount"]
RULE_LINE_COLUMNS = ["line_item_id", "transaction_id", "product_id", "promotion_id",
                     "quantity", "line_item_amount"]


def rule_violations(facts: DataFrame, number: int, columns: list[str]) -> DataFrame:
    """Rows that break rule ``number`` judged alone, other rules ignored."""
    return facts.filter(F.col(RULES_BY_NUMBER[number].flag)).select(*columns)


def mismatch_detail(header_facts_df: DataFrame) -> DataFrame:
    """Rule-10 headers with both amounts written into the reason."""
    def money_text(c: Column) -> Column:
        # A scale-2 decimal prints with exactly two decimals and a leading '-'.
        return c.cast("decimal(38,2)").cast("string")
    return (header_facts_df.filter(F.col("_breaks_10"))
            .select("transaction_id", "total",
                    F.col("_line_sum").cast("decimal(28,2)").alias("line_sum"))
            .withColumn("reason", F.concat(F.lit("Total mismatch: header="), money_text(F.col("total")),
                                           F.lit(", lines="), money_text(F.col("line_sum")))))


def key_constraint_violations(typed: DataFrame, normalized_lines: DataFrame) -> DataFrame:
    """Rows that would break staging's primary-key and NOT NULL constraints.

    One output row per (row, violation); every copy of a duplicated key is
    listed.  Key counts are grouped aggregates joined back on the key.
    """
    h = typed.join(repeated_keys(typed, "transaction_id"), "transaction_id", "left")
    header_violations = F.array_compact(F.array(
        F.when(F.col("transaction_id").isNull(), F.lit("NULL key")),
        F.when(F.col("_key_rows").isNotNull(), F.lit("duplicate key")),
        F.when(F.col("total").isNull(), F.lit("NULL total")),
        F.when(F.col("transaction_ts").isNull(), F.lit("NULL date"))))
    headers_out = h.select(F.lit("header").alias("record_type"),
                           F.col("transaction_id").alias("record_key"),
                           F.explode(header_violations).alias("violation"))
    ln = normalized_lines.join(repeated_keys(normalized_lines, "line_item_id"), "line_item_id", "left")
    line_violations = F.array_compact(F.array(
        F.when(F.col("line_item_id").isNull(), F.lit("NULL key")),
        F.when(F.col("_key_rows").isNotNull(), F.lit("duplicate key")),
        F.when(F.col("quantity").isNull(), F.lit("NULL quantity"))))
    lines_out = ln.select(F.lit("line").alias("record_type"),
                          F.col("line_item_id").cast("string").alias("record_key"),
                          F.explode(line_violations).alias("violation"))
    return headers_out.unionByName(lines_out)


def foreign_key_violations(references: list[tuple[str, DataFrame, dict[str, DataFrame]]]) -> DataFrame:
    """Values that sales refer to but that the referenced table lacks, with the rows holding them.

    Each reference is a table's name, its rows, and the table that each
    referring column points to (by that table's column of the same name).
    Every sales table is read once: its values are counted before any join.
    NULL is no violation, empty text is.
    """
    used, known = [], []
    for table, rows, targets in references:
        values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing_value")) for c in targets])
        used.append(rows.select(F.lit(table).alias("table_name"), F.inline(values)).filter("missing_value is not null")
                    .groupBy("table_name", "column_name", "missing_value").agg(F.count(F.lit(1)).alias("row_count")))
        known += [target.select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("missing_value"))
                  for c, target in targets.items()]
    return reduce(DataFrame.union, used).join(reduce(DataFrame.union, known), ["table_name", "column_name", "missing_value"], "left_anti")
