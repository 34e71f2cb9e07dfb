"""Night-by-night views of a growing delivery, computed in one pass.

A delivery accumulates night after night (rows carry their arrival time in
``load_timestamp``).  Rerunning validation once per night would scan the
whole history every night.  Instead these plans note that a transaction's
verdict can only change on a night when one of *its* rows arrives, so each
transaction is evaluated once per such night, with running sums per
transaction (a window partitioned by transaction id whose size is bounded
by the number of nights).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.joins import one_row
from shelfwise.operators import normalize, quality
from shelfwise.plans import ingest as ingest_plan
from shelfwise.session import materialize

SECONDS_PER_DAY = 86_400


def utc_day(ts: Column) -> Column:
    """Days since 1970-01-01 of a timestamp in UTC, independent of the session time zone."""
    return F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int")


def _arrived(rows: DataFrame) -> DataFrame:
    """Rows with a transaction id and the UTC day of their arrival as ``_night``."""
    return rows.filter(F.col("transaction_id").isNotNull()).withColumn("_night", utc_day(F.col("load_timestamp")))


def verdicts(headers: DataFrame, lines: DataFrame, stores: DataFrame, customers: DataFrame) -> DataFrame:
    """What each sale was judged to be on every night on which one of its rows arrived.

    ``headers`` are typed and ``lines`` normalised, both with the ``_night`` from
    which they count.  Returns ``transaction_id``, ``_night``, the smallest
    ``rejection_reason`` of the sale's headers or NULL, and the ``sale`` itself.
    Nights before the first header are left out.
    """
    # Row-local rules 1-5 need the masters but not the night.
    static = quality.header_facts(headers, stores, customers, lines.filter(F.lit(False)))
    reason = F.coalesce(*[F.when(F.col(rule.flag), F.lit(rule.rejection)) for rule in quality.HEADER_RULES if rule.number != 10])
    sale = F.struct("customer_id", "store_id", F.col("transaction_ts").alias("transaction_date"), F.col("total").alias("total_amount"))
    rows = static.select("transaction_id", F.col("_night").alias("_since"), "total", sale.alias("sale"), reason.alias("_static"))

    per_night = (headers.groupBy("transaction_id", "_night").agg(F.count(F.lit(1)).alias("_h"))
                 .join(lines.groupBy("transaction_id", "_night").agg(F.sum("amount").alias("_l")),
                       ["transaction_id", "_night"], "full"))
    upto = Window.partitionBy("transaction_id").orderBy("_night").rowsBetween(Window.unboundedPreceding, 0)
    state = (per_night
             .withColumn("_rows", F.sum(F.coalesce(F.col("_h"), F.lit(0))).over(upto))
             .withColumn("_sum", F.sum(F.coalesce(F.col("_l"), F.lit(0))).over(upto))
             .filter(F.col("_rows") > 0).drop("_h", "_l"))

    tolerance = F.lit(quality.MISMATCH_TOLERANCE).cast("decimal(3,2)")
    judged = rows.join(state, "transaction_id").filter(F.col("_night") >= F.col("_since")).withColumn("_reason", F.coalesce(
        F.col("_static"),
        F.when(F.col("total").isNotNull() & (F.abs(F.col("total") - F.col("_sum")) > tolerance), F.lit(quality.HEADER_RULES[-1].rejection)),
        F.when(F.col("_rows") > 1, F.lit(quality.REJECTED_PREFIX + quality.KEY_VIOLATION))))
    return judged.groupBy("transaction_id", "_night").agg(F.min("_reason").alias("rejection_reason"), F.min("sale").alias("sale"))


def last_night_additions(inputs: ingest_plan.SalesInputs) -> DataFrame:
    """Staged sales of the whole delivery that were not yet staged before its last night.

    The last night is the UTC date of the latest arrival in either sales
    table; "before" means loaded on an earlier UTC date.
    """
    cutoff = (inputs.raw_headers.select("load_timestamp")
              .unionByName(inputs.raw_lines.select("load_timestamp"))
              .agg(F.max(utc_day(F.col("load_timestamp"))).alias("_last")))
    judged = verdicts(_arrived(normalize.typed_headers(inputs.raw_headers)), _arrived(ingest_plan.normalized_lines(inputs.raw_lines)),
                      inputs.stores, inputs.customers)
    earlier = F.when(F.col("_night") < F.col("_last"), F.col("_night"))
    # A sale is staged if it was not rejected when last judged.
    passes = F.col("rejection_reason").isNull()
    return (judged.crossJoin(one_row(cutoff)).groupBy("transaction_id")
            .agg(F.max_by("sale", "_night").alias("sale"), F.max_by(passes, "_night").alias("now"),
                 F.max_by(passes, earlier).alias("before"))
            .filter(F.col("now") & ~F.coalesce("before", F.lit(False))).select("transaction_id", "sale.*"))


def rows_by_header_night(inputs: ingest_plan.SalesInputs) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Headers and lines with the ``_night`` from which they count: the first night with headers from their arrival on.

    The third frame has the ``header_rows`` of each night.  It is written, as
    lines look up their night in it and it has one row per night.
    """
    headers = normalize.typed_headers(inputs.raw_headers).withColumn("_night", utc_day(F.col("load_timestamp")))
    nights = materialize(headers.groupBy("_night").agg(F.count(F.lit(1)).alias("header_rows")), "header-nights")
    since = F.coalesce(F.lag("_night").over(Window.orderBy("_night")) + 1, F.col("_night"))
    calendar = (nights.withColumn("_since", since)
                .select("_night", F.explode(F.sequence("_since", "_night")).alias("_arrival")))
    first_night = nights.agg(F.min("_night").alias("_first_night"))
    lines = (ingest_plan.normalized_lines(inputs.raw_lines)
             .filter(F.col("transaction_id").isNotNull()).crossJoin(one_row(first_night))
             .withColumn("_arrival", F.greatest(utc_day(F.col("load_timestamp")), "_first_night"))
             .join(calendar, "_arrival"))
    return headers, lines, nights


def first_rejections(judged: DataFrame) -> DataFrame:
    """The first night's reason of every sale that was ever rejected."""
    return (judged.filter("rejection_reason is not null").groupBy("transaction_id")
            .agg(F.min_by("rejection_reason", "_night").alias("rejection_reason"),
                 F.date_from_unix_date(F.min("_night")).alias("first_night")))


def quarantine_history(inputs: ingest_plan.SalesInputs) -> DataFrame:
    """Rejected transaction ids with the reason and night of their first rejection.

    Nights are the UTC arrival dates of header rows.  On night d every
    header row loaded by d is judged with the lines loaded by d; a key
    enters the history the first night any of its rows is rejected, with
    the smallest reason of that night, and never leaves it.
    """
    headers, lines, _ = rows_by_header_night(inputs)
    return first_rejections(verdicts(headers.filter(F.col("transaction_id").isNotNull()), lines, inputs.stores, inputs.customers))
