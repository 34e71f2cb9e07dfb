"""Loyalty accrual: pick one rule per sale, award points, update balances.

Rules are a handful of rows.  Their
thresholds become non-overlapping ``[lo, hi)`` spend bands, so matching a
sale is a broadcast range lookup with no shuffle of the sales.  Ledger
aggregation per customer uses partial aggregation, so a house account
that buys very often costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.joins import one_row


def spend_bands(rules: DataFrame) -> DataFrame:
    """Applicable rules as spend bands: the lowest rule_id per threshold, ``[lo, hi)``.

    Rules without a points rate never apply.  Rules never stack: a sale
    falls in exactly one band, the one with the highest threshold not above
    its amount.
    """
    usable = rules.filter(F.col("points_per_unit_spend").isNotNull()
                          & F.col("min_spend_threshold").isNotNull())
    first_per_threshold = (usable.withColumn("_n", F.row_number().over(
        Window.partitionBy("min_spend_threshold").orderBy("rule_id"))).filter(F.col("_n") == 1))
    return (first_per_threshold
            .withColumn("_hi", F.lead("min_spend_threshold").over(Window.orderBy("min_spend_threshold")))
            .select("rule_id", "rule_name", "points_per_unit_spend", "bonus_points",
                    F.col("min_spend_threshold").alias("_lo"), "_hi"))


def match_loyalty_tier(staged_headers: DataFrame, rules: DataFrame) -> DataFrame:
    """Each staged sale with the one rule its amount qualifies for (NULL if none)."""
    bands = spend_bands(rules)
    amount = F.col("total_amount")
    cond = (amount >= F.col("_lo")) & (F.col("_hi").isNull() | (amount < F.col("_hi")))
    return staged_headers.join(bands, cond, "left").drop("_lo", "_hi")


def points_earned() -> Column:
    """Points of a matched sale: floor(amount x rate) + bonus, in exact decimals; NULL without a rule."""
    return (F.floor(F.col("total_amount") * F.col("points_per_unit_spend")).cast("long")
            + F.coalesce(F.col("bonus_points"), F.lit(0)).cast("long"))


def loyalty_ledger(matched: DataFrame) -> DataFrame:
    """Points per matched sale."""
    return (matched.filter(F.col("rule_id").isNotNull())
            .select("transaction_id", "customer_id",
                    F.col("total_amount").alias("transaction_amount"),
                    points_earned().alias("points_earned"),
                    F.col("rule_name").alias("rule_applied"),
                    "transaction_date"))


def ledger_by_customer(ledger: DataFrame) -> DataFrame:
    """Points earned and latest purchase date per customer."""
    return (ledger.groupBy("customer_id")
            .agg(F.sum("points_earned").alias("_earned"),
                 F.max(F.to_date("transaction_date")).alias("_last_sale")))


def customer_balances(customers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every customer's balance and last purchase date after the ledger is accrued.

    The balance is the opening balance (NULL counts as 0) plus the ledger
    sum, so recomputing from the same opening master and ledger never
    double-counts.  Customers without ledger rows keep their stored values.
    """
    joined = customers.join(ledger_by_customer(ledger), "customer_id", "left")
    has = F.col("_earned").isNotNull()
    return joined.select(
        "customer_id",
        F.when(has, F.coalesce(F.col("total_loyalty_points"), F.lit(0)) + F.col("_earned"))
        .otherwise(F.col("total_loyalty_points")).alias("total_loyalty_points"),
        F.when(has, F.greatest(F.col("last_purchase_date"), F.col("_last_sale")))
        .otherwise(F.col("last_purchase_date")).alias("last_purchase_date"))


def updated_master(customers: DataFrame, balances: DataFrame) -> DataFrame:
    """The whole customer master with the balances and last purchase dates of ``balances``."""
    return (customers.drop("total_loyalty_points", "last_purchase_date").join(balances, "customer_id", "left")
            .select(customers.columns))


def loyalty_statement(ledger: DataFrame, customers: DataFrame) -> DataFrame:
    """Every ledger row with the customer's balance before and after it, by time and then transaction_id.

    Running sums are taken within a customer's day and over the days' totals,
    so a house account's sales spread over as many tasks as it has days.
    """
    day = F.to_date("transaction_date")
    upto = Window.partitionBy("customer_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (ledger.groupBy("customer_id", day.alias("_day")).agg(F.sum("points_earned").alias("_points"))
            .join(customers.select("customer_id", "total_loyalty_points"), "customer_id", "left")
            .select("customer_id", "_day", (F.coalesce("total_loyalty_points", F.lit(0))
                                            + F.coalesce(F.sum("_points").over(upto), F.lit(0))).alias("_opening")))
    in_day = (Window.partitionBy("customer_id", "_day").orderBy("transaction_date", "transaction_id")
              .rowsBetween(Window.unboundedPreceding, 0))
    after = F.col("_opening") + F.col("_so_far")
    return (ledger.withColumn("_day", day).withColumn("_so_far", F.sum("points_earned").over(in_day))
            .join(days, ["customer_id", "_day"])
            .select("customer_id", "transaction_id", "transaction_date", "rule_applied", "points_earned",
                    (after - F.col("points_earned")).alias("balance_before"), after.alias("balance_after")))


def processed_transactions(staged_headers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every staged sale marked processed, with its points (NULL when no rule matched)."""
    return (staged_headers.select("transaction_id", "customer_id")
            .join(ledger.select("transaction_id", "points_earned"), "transaction_id", "left")
            .select("transaction_id", "customer_id", "points_earned",
                    F.lit(True).alias("processed")))


def unprocessed(staged_headers: DataFrame, processed_keys: DataFrame) -> DataFrame:
    """Staged sales whose transaction_id is not among already processed keys."""
    return staged_headers.join(processed_keys.select("transaction_id").distinct(),
                               "transaction_id", "left_anti")


def loyalty_summary(ledger: DataFrame, balances: DataFrame) -> DataFrame:
    """Rewarded transactions, points awarded and customers holding points, in one row."""
    l = ledger.agg(F.count(F.lit(1)).alias("ledger_rows"),
                   F.coalesce(F.sum("points_earned"), F.lit(0)).cast("long").alias("points_awarded"))
    b = balances.agg(F.count_if(F.col("total_loyalty_points") > 0).alias("customers_with_points"))
    return l.crossJoin(one_row(b))
