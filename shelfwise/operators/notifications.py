"""Loyalty notifications: who to tell about points just earned, rendered into an outbox.

Nothing is sent here: messages land in an outbox table with status
``pending`` for a delivery service to pick up.  Each message id is a hash
of the customer and the points, so rerunning a batch yields the same ids
and an append keyed on them adds no second copy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUBJECT = "Your Loyalty Points Update"
# The e-mail body; {name}, {points_earned} and {total_points} are filled per customer.
BODY_TEMPLATE = (
    "Hi {name},\n\n"
    "Great news! You've earned {points_earned} loyalty points from your recent purchase!\n\n"
    "Your total loyalty points balance is now: {total_points} points\n\n"
    "Thank you for being a loyal customer!\n\n"
    "Best regards,\nRetail Team")
FALLBACK_NAME = "Valued Customer"


def notification_candidates(ledger: DataFrame, customers: DataFrame, balances: DataFrame,
                            sent: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Distinct (customer, contact, points earned, new balance) rows to notify.

    The ledger is reduced to distinct (customer, points) pairs before any
    join, so a customer with thousands of purchases contributes only its
    distinct point values.  Customers in ``sent``, a table of messages that went
    out, get no further one.  With ``by``, columns of both the ledger and the
    balances such as the night, each of their values has messages of its own.
    """
    pairs = ledger.select(*by, "customer_id", "points_earned").distinct()
    if sent is not None:
        pairs = pairs.join(sent.select("customer_id"), "customer_id", "left_anti")
    return (pairs
            .join(customers.select("customer_id", "email", "first_name"), "customer_id")
            .join(balances.select(*by, "customer_id", F.col("total_loyalty_points").alias("total_points")), ["customer_id", *by])
            .select(*by, "customer_id", "email", "first_name", "points_earned", "total_points"))


def render_body(template: str = BODY_TEMPLATE):
    """Column that fills the template; a NULL or empty first name becomes the fallback."""
    name = F.when(F.col("first_name").isNull() | (F.col("first_name") == ""), F.lit(FALLBACK_NAME)) \
        .otherwise(F.col("first_name"))
    parts = []
    rest = template
    fields = {"{name}": name,
              "{points_earned}": F.col("points_earned").cast("string"),
              "{total_points}": F.col("total_points").cast("string")}
    while rest:
        hits = [(rest.find(k), k) for k in fields if rest.find(k) >= 0]
        if not hits:
            parts.append(F.lit(rest))
            break
        pos, key = min(hits)
        if pos:
            parts.append(F.lit(rest[:pos]))
        parts.append(F.coalesce(fields[key], F.lit("")))
        rest = rest[pos + len(key):]
    return F.concat(*parts)


def notification_outbox(candidates: DataFrame, run_ts: dt.datetime | Column | None = None,
                        batch_id: str | Column = "") -> DataFrame:
    """One pending message per candidate, with a stable id and the run time."""
    created = F.lit(run_ts).cast("timestamp") if run_ts is not None else F.current_timestamp()
    nid = F.sha2(F.concat_ws("|", F.lit(batch_id), F.col("customer_id"),
                             F.col("points_earned").cast("string")), 256)
    return candidates.select(
        nid.alias("notification_id"), "customer_id", "email",
        F.lit(SUBJECT).alias("subject"), render_body().alias("body"),
        "points_earned", "total_points", F.lit("pending").alias("status"),
        created.alias("created_timestamp"))
