"""Benchmark decontamination: find passages of test items in documents and take them out.

The windows of all test items (``window`` consecutive words; a shorter item
is one window) form a small table of hashes that is broadcast.  Documents are
scanned window by window inside generated code; a window whose hash is in the
table is compared word by word before it counts as a hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.columns import with_text

# Letters, digits and everything beyond ASCII make words; all else parts them.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Beyond this many benchmark windows (about 100 bytes each) the table is joined by a shuffle.
BROADCAST_WINDOWS = 200_000


def words(text: Column) -> Column:
    """Lower-cased words of a text, in order; NULL has none."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), GAP)
    return F.array_remove(parts, "")


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Distinct windows of the items: ``size``, ``window_words``, ``hash`` and the ``items`` they occur in."""
    items = benchmark.select(F.col("item_id"), words(F.col("text")).alias("w")).filter(F.size("w") > 0)
    size = F.least(F.size("w"), F.lit(window))
    starts = items.select("item_id", "w", size.alias("size"),
                          F.explode(F.sequence(F.lit(1), F.size("w") - size + 1)).alias("at"))
    return (starts.groupBy("size", F.slice("w", F.col("at"), F.col("size")).alias("window_words"))
            .agg(F.collect_set("item_id").alias("items"))
            .withColumn("hash", F.xxhash64("window_words")))


def find_hits(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Every place where a benchmark window begins: ``doc_id``, ``at`` (from 0), ``size``, ``items``."""
    windows = benchmark_windows(benchmark, window)
    # At most ``window`` rows: the sizes that occur and how many windows have them.
    counts = windows.groupBy("size").count().collect()
    if sum(r["count"] for r in counts) <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    scanned = (documents.select("doc_id", words(F.col("text")).alias("w"))
               # The outer form, as Spark would else split every text a second time to drop those without words.
               .select("doc_id", "w", F.posexplode_outer("w").alias("at", "_word")))
    sizes = [r["size"] for r in counts]
    if len(sizes) == 1:
        sized = scanned.withColumn("size", F.lit(sizes[0]))
    else:
        sized = scanned.withColumn("size", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")))
    part = F.slice("w", F.col("at") + 1, F.col("size"))
    return (sized.join(windows.withColumnRenamed("size", "_size"), F.xxhash64(part) == F.col("hash"))
            # As a range, for an equation would become part of the join's key.
            .filter((F.col("size") == F.col("_size")) & part.between(F.col("window_words"), F.col("window_words")))
            .select("doc_id", "at", "size", "items"))


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document with hits: ``hit_words`` (their positions, ascending) and ``item_ids``.

    A position counts once however many windows cover it.  An item without an
    id still marks words but is not listed; equal ids count once.
    """
    return (find_hits(documents, benchmark, window)
            .select("doc_id", "items", F.sequence(F.col("at"), F.col("at") + F.col("size") - 1).alias("covered"))
            .groupBy("doc_id")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("covered")))).alias("hit_words"),
                 F.array_distinct(F.flatten(F.collect_set("items"))).alias("item_ids")))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                        spans: bool = False) -> DataFrame:
    """``documents`` without the passages of ``benchmark``; the columns stay as they are.

    By default documents with a hit go.  With ``spans`` only the hit words go,
    each with what stands between it and the next word.  Documents without
    hits, NULL texts included, are kept unchanged.
    """
    if not spans:
        return documents.join(contamination(documents, benchmark, window), "doc_id", "left_anti")
    found = contamination(documents, benchmark, window).select("doc_id", F.col("hit_words").alias("_hit"))
    # Text = gap 0, word 0, gap 1, word 1, ..., last gap; gap 0 and the last one may be empty.
    # The columns are named by their table, as ``documents`` may have some of the same name.
    text = documents["text"]
    gaps, own = F.split(text, WORD), F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    kept = F.transform(own, lambda w, i: F.when(~F.array_contains(found["_hit"], i), F.concat(w, F.get(gaps, i + 1)))
                       .otherwise(""))
    clean = F.concat(F.get(gaps, F.lit(0)), F.array_join(kept, ""))
    return with_text(documents, found, F.when(found["_hit"].isNull(), text).otherwise(clean))
