"""Quality reports over the ingestion outputs.

Each report is an aggregate over the tagged or routed tables; nothing is
collected to the driver.  Example keys per reason use a row-number limit,
which Spark plans as a per-task group limit before the shuffle, so a
reason carried by millions of rows still ships only a few keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.parsing import floor_div
from shelfwise.operators.quality import HEADER_RULES, LINE_RULES
from shelfwise.session import materialize

HEADER_RECORDS = "Header Records"
LINE_RECORDS = "Line Item Records"


def percent(part: Column, whole: Column) -> Column:
    """part / whole x 100 rounded half up to 2 decimals once, in whole numbers; 0 when whole is 0."""
    hundredths = floor_div(part * 20_000 + whole, F.greatest(whole * 2, F.lit(1)))
    return F.when(whole == 0, F.lit(0.0)).otherwise(hundredths / 100)


def validation_summary(counts: DataFrame) -> DataFrame:
    """Total, valid and rejected rows and the validation rate per record type.

    ``counts`` is the ingestion count table (record_type, input_rows,
    staged, quarantined, held); held lines are neither valid nor rejected.
    """
    return counts.select(
        "record_type",
        F.col("input_rows").alias("total_records"),
        F.col("staged").alias("valid_records"),
        F.col("quarantined").alias("rejected_records"),
        percent(F.col("staged"), F.col("input_rows")).alias("validation_rate"))


def rejection_reasons(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per rejection reason."""
    return quarantine.groupBy("rejection_reason").agg(F.count(F.lit(1)).alias("count"))


def _rule_label() -> Column:
    chain = None
    for rule in HEADER_RULES + LINE_RULES:
        cond = F.col("rejection_reason") == F.lit(rule.rejection)
        label = F.lit(str(rule.number))
        chain = F.when(cond, label) if chain is None else chain.when(cond, label)
    return chain.otherwise(F.lit("Unknown"))


def rejection_examples(quarantined_headers: DataFrame, quarantined_lines: DataFrame,
                       k: int = 3) -> DataFrame:
    """Per (record type, reason): rule number, count and the ``k`` smallest distinct keys.

    Header keys sort as text; line keys as numbers.
    """
    keyed = (quarantined_headers.select(F.lit("header").alias("record_type"), "rejection_reason",
                                        F.col("transaction_id").alias("_key_text"),
                                        F.lit(None).cast("long").alias("_key_num"))
             .unionByName(quarantined_lines.select(
                 F.lit("line").alias("record_type"), "rejection_reason",
                 F.col("line_item_id").cast("string").alias("_key_text"),
                 F.col("line_item_id").alias("_key_num"))))
    keyed = materialize(keyed, "rejected-keys")
    counts = keyed.groupBy("record_type", "rejection_reason").agg(F.count(F.lit(1)).alias("count"))
    keys = keyed.filter(F.col("_key_text").isNotNull()).distinct()
    order = Window.partitionBy("record_type", "rejection_reason").orderBy("_key_num", "_key_text")
    firsts = (keys.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= k)
              .groupBy("record_type", "rejection_reason")
              .agg(F.array_sort(F.collect_list(F.struct("_n", "_key_text"))).alias("_firsts")))
    return (counts.join(firsts, ["record_type", "rejection_reason"], "left")
            .select("record_type", "rejection_reason", _rule_label().alias("rule"), "count",
                    F.coalesce(F.array_join(F.transform("_firsts", lambda s: s["_key_text"]), ", "),
                               F.lit("")).alias("examples")))


def overall_quality(counts: DataFrame) -> DataFrame:
    """Staged and quarantined shares of all header and line rows together."""
    totals = counts.agg(F.sum("input_rows").alias("_t"), F.sum("staged").alias("_s"),
                        F.sum("quarantined").alias("_q"))
    return totals.select(percent(F.col("_s"), F.col("_t")).alias("validation_rate"),
                         percent(F.col("_q"), F.col("_t")).alias("rejection_rate"))


def sample_records(quarantined_headers: DataFrame, quarantined_lines: DataFrame,
                   staged_headers: DataFrame) -> DataFrame:
    """The first rejected header, rejected line and valid header by key (NULL keys last)."""
    rh = (quarantined_headers.orderBy(F.asc_nulls_last("transaction_id"), "rejection_reason").limit(1)
          .select(F.lit("rejected_header").alias("sample_type"),
                  F.col("transaction_id").alias("record_key"), F.col("rejection_reason").alias("reason")))
    rl = (quarantined_lines.orderBy(F.asc_nulls_last("line_item_id"), "rejection_reason").limit(1)
          .select(F.lit("rejected_line").alias("sample_type"),
                  F.col("line_item_id").cast("string").alias("record_key"),
                  F.col("rejection_reason").alias("reason")))
    vh = (staged_headers.orderBy(F.asc_nulls_last("transaction_id")).limit(1)
          .select(F.lit("valid_header").alias("sample_type"),
                  F.col("transaction_id").alias("record_key"),
                  F.lit(None).cast("string").alias("reason")))
    return rh.unionByName(rl).unionByName(vh)


def routed_counts(counts: DataFrame) -> DataFrame:
    """(layer, table_name, rows) of staging, quarantine and held, from the ingestion count table; headers are never held."""
    kind = F.when(F.col("record_type") == HEADER_RECORDS, "headers").otherwise("lines")
    layers = F.array(*[F.struct(F.lit(layer).alias("layer"), F.concat(F.lit(f"{state}_sales_"), kind).alias("table_name"), F.col(state).alias("rows"))
                       for layer, state in (("staging", "staged"), ("quarantine", "quarantined"), ("held", "held"))])
    return counts.select(F.inline(layers)).filter("table_name != 'held_sales_headers'")


def row_counts(tables: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """(layer, table_name, rows) for each given table, evaluated as one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows")
             for layer, name, df in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
