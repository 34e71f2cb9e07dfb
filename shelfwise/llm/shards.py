"""Shuffle a dataset and cut it into shards of equal row counts, in two passes.

The first pass scatters the rows into buckets by a seeded hash of their key, so
that each bucket is an even sample of the whole and fits into a task's memory.
The second shuffles each bucket by Fisher-Yates (Spark's ``shuffle``) and
writes it.  Buckets follow each other, so a row's place in the whole order is
known from its place in the bucket, and shards are equal parts of that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import materialize

BUCKET_BYTES = 16 * 1024 * 1024


def write_shards(documents: DataFrame, path: str, shards: int = 16, seed: int = 1, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write ``documents`` to the new folder ``path``, one subfolder ``shard=N`` each.

    Files hold ``slot``, the row's place in its shard from 0 on without gaps, and
    ``record``, the row as it was, so no column's name can clash.  Row counts of
    shards differ by one at most; with fewer rows than shards some stay empty.
    Each file is an even sample, whatever order files are read in.

    Buckets are sized by the bytes of ``text`` (NULL has none); a longer text
    has a bucket larger than that.  ``doc_id`` is the key: rows that share one
    meet in one bucket.  The same seed gives the same buckets, and on equally
    many partitions the same order.
    """
    total = documents.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    if not total.n:
        # A partitioned write would leave no file, and so no columns to read.
        documents.select(F.lit(0).cast("long").alias("slot"), F.struct("*").alias("record")).write.parquet(f"{path}/shard=0")
        return
    buckets = 1 + (total.bytes or 0) // bucket_bytes
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(buckets))
    # One row per bucket: small beside the 16 MB that each stands for.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(documents.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
                         .select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")), "buckets")
    shuffled = (documents.select(bucket.alias("bucket"), F.col("doc_id").alias("key"), F.struct("*").alias("record"))
                .repartition("bucket").sortWithinPartitions("bucket", "key")
                .groupBy("bucket").agg(F.collect_list("record").alias("records"))
                .join(starts, "bucket")
                .select(F.col("start"), F.posexplode(F.shuffle("records", seed)).alias("at", "record")))
    (shuffled.withColumn("shard", F.expr(f"int(((start + at + 1) * {shards} - 1) div {total.n})"))
     .select("shard", F.expr(f"start + at - (shard * {total.n}L) div {shards}").alias("slot"), "record")
     .write.partitionBy("shard").parquet(path))
