"""Shards hold every row once, unchanged, evenly and in a random order."""

import random

from pyspark.sql import functions as F

from shelfwise.llm.shards import write_shards
from shelfwise.session import new_run_folder


def shards_of(spark, rows, **options):
    path = new_run_folder(spark, "shards")
    write_shards(rows, path, **options)
    return spark.read.parquet(path)


def slots(read):
    found = {}
    for r in read.select("shard", "slot").collect():
        found.setdefault(r.shard, []).append(r.slot)
    return {shard: sorted(places) for shard, places in found.items()}


def test_every_row_once_in_even_shards(spark):
    texts = [None, "", "wort " * 3, "é" * 40, "long " * 4000]
    # ``shard`` and ``slot`` are columns of the rows as well.
    rows = spark.createDataFrame([(i, texts[i % 5], "same", i) for i in range(1003)], "doc_id long, text string, shard string, slot int")
    read = shards_of(spark, rows, shards=16, bucket_bytes=100_000)  # about 40 buckets
    assert sorted(map(tuple, read.select("record.*").collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
    places = slots(read)
    assert sorted(places) == list(range(16)) and {len(p) for p in places.values()} == {62, 63}
    assert all(p == list(range(len(p))) for p in places.values())


def test_order_is_random_and_follows_the_seed(spark):
    rows = spark.createDataFrame([(i, "text") for i in range(4000)], "doc_id long, text string")

    def order(seed):
        return [r[0] for r in shards_of(spark, rows, shards=3, seed=seed, bucket_bytes=2000).orderBy("shard", "slot").select("record.doc_id").collect()]

    first = order(5)
    assert first == order(5) != order(6)
    # Neighbours are as often in rising as in falling order, and ids don't drift along the shards.
    rising = sum(a < b for a, b in zip(first, first[1:]))
    assert abs(rising - 2000) < 130 and abs(sum(first[:2000]) / 2000 - 2000) < 130


def test_fewer_rows_than_shards_and_repeated_ids(spark):
    one = spark.createDataFrame([(7, "a"), (7, "a"), (None, None)], "doc_id long, text string")
    assert sorted(len(p) for p in slots(shards_of(spark, one)).values()) == [1, 1, 1]
    assert shards_of(spark, one.limit(0)).count() == 0


def test_random_sizes_of_shards(spark):
    rng = random.Random(3)
    for _ in range(2):
        n, shards = rng.randrange(1, 300), rng.randrange(1, 20)
        rows = spark.range(n).select(F.col("id").alias("doc_id"), F.lit("x" * 50).alias("text"))
        sizes = [len(p) for p in slots(shards_of(spark, rows, shards=shards, bucket_bytes=500)).values()]
        assert sum(sizes) == n and len(sizes) == min(n, shards) and max(sizes) - min(sizes) <= 1
