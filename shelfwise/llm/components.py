"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialize


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id within reach, for all but the smallest itself.

    ``links`` has ids ``a`` and ``b`` (BIGINT) in any direction; repeated rows and
    loops don't matter, and an id without links has no row in the result.

    Every round hangs each node's larger neighbours, then its smaller ones, on
    the smallest of them, until only stars are left; that takes about as many
    rounds as the logarithm of the number of nodes.  Rounds are written to the
    shared folder, so lost executors cost one round at most.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a > b").distinct(), "links")
    state = _state(links)
    while True:
        both = links.union(links.select(F.col("b"), F.col("a")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.filter("b > a").join(smallest, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        parents = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(parents, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(parents.select("a", F.col("m").alias("b"))).filter("a != b").distinct())
        links, before = materialize(small, "links"), state
        state = _state(links)
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
