"""Documents whose word shingles mostly agree, by an exact join in the Jaccard metric.

Whole documents make poor pivots: nearly all others lie at distance 1 from any
of them.  The pivots here are sets of a single shingle.  A document of n
shingles is at distance 1 - 1/n from the pivots it holds, and at 1 from all
others, so its region is that of a pivot it holds; between equally near ones a
fixed order decides, rare shingles first.  If two documents are within the
threshold, at most a quarter of either's shingles lie outside the other.  By
the triangle inequality neither can then be farther from the other's region
than that many pivots, so each document is copied to the regions of its first
n/4 + 1 pivots, and any linked pair meets in one of them.

At the first pivot that two documents share, all pivots before it lie outside
the other document.  Pairs for which these are too many already are left out
there.  So documents that share a template, but differ too much besides, don't
meet, however many they are: the template's shingles come last in the order.

Large regions are divided first: their members are compared with the one that
meets most others, those linked with it become its class, and regions whose
members are all of one class are done.  A group of near copies so costs one
comparison for each of them.  What is left is compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.words import mix, shingle_sets
from shelfwise.session import materialize

SIZE = 5  # words in a shingle
# Pivots are taken in the order of their frequency.  That of the most frequent shingles is known to all tasks;
# the others come first.
COMMON = 500_000
# Regions of more members are divided, as long as their classes leave more pairs than this for each member.
SMALL = 8
# Rounds of that; whatever they leave is compared pair by pair.
ROUNDS = 2
# Pivots that a task hands on at once, so that its memory doesn't follow the texts in a batch.
PIECE = 100_000
# Bits that mark documents whose texts are needed: 8 MB, however many these are.
MARKS = 1 << 26


def _sets(texts: pd.Series) -> Iterator[np.ndarray]:
    return shingle_sets((t.encode() if t else b"" for t in texts), SIZE)


def _set_id(shingles: np.ndarray) -> int | None:
    """One number for equal sets; None for the empty one."""
    if not len(shingles):
        return None
    order = mix(np.arange(1, len(shingles) + 1, dtype=np.uint64))
    return int(mix(np.array([np.sum(mix(shingles ^ order) * order)], np.uint64))[0] >> np.uint64(1))


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for docs in batches:
        sizes, ids = zip(*((len(s), _set_id(s)) for s in _sets(docs.text))) if len(docs) else ((), ())
        yield pd.DataFrame({"doc_id": docs.doc_id, "n_shingles": np.array(sizes, np.int64), "set_id": pd.array(ids, "Int64")})


def _repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Shingles that occur in several documents of a batch, with their number."""
    for docs in batches:
        every = np.concatenate([*_sets(docs.text), np.zeros(0, np.uint64)])
        every.sort()
        found, again = np.unique(every[1:][every[1:] == every[:-1]], return_counts=True)
        yield pd.DataFrame({"shingle": found.view(np.int64), "n": again + 1})


def common_shingles(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, at most COMMON of them, sorted, and how frequent each is.

    They only decide in which order pivots are taken; the links don't depend on them.
    """
    counts = materialize(documents.select("doc_id", "text").mapInPandas(_repeated, "shingle long, n long")
                         .groupBy("shingle").agg(F.sum("n").alias("n")), "shingle-frequencies")
    # The least frequency that few enough shingles reach: one row per frequency comes to the driver, then only those shingles.
    least, found = None, 0
    for n, shingles in sorted(counts.groupBy("n").count().collect(), reverse=True):
        found += shingles
        if found > COMMON:
            break
        least = n
    top = counts.filter(F.col("n") >= (least or 2 ** 62)).toPandas()
    shingles, n = top.shingle.to_numpy(np.int64).view(np.uint64), top.n.to_numpy(np.int64)
    order = np.argsort(shingles)
    return shingles[order], n[order]


def _first_pivots(common: tuple[np.ndarray, np.ndarray]):
    known, frequency = np.append(common[0], np.uint64(2**64 - 1)), np.append(common[1], 0)

    def rows(ids: list[int], sizes: list[int], pivots: list[np.ndarray]) -> pd.DataFrame:
        taken = [len(p) for p in pivots]
        return pd.DataFrame({"pivot": np.concatenate(pivots).view(np.int64), "id": np.repeat(ids, taken), "size": np.repeat(sizes, taken),
                             "place": np.concatenate([np.arange(n) for n in taken])})

    def regions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            ids, sizes, pivots, waiting = [], [], [], 0
            for s in _sets(docs.text.drop_duplicates()):
                if len(s):
                    place = np.searchsorted(known, s)
                    n = np.where(known[place] == s, frequency[place], 0)
                    ids.append(_set_id(s))
                    sizes.append(len(s))
                    pivots.append(s[np.lexsort((s, n))[:len(s) // 4 + 1]])
                    waiting += len(pivots[-1])
                if waiting >= PIECE:
                    yield rows(ids, sizes, pivots)
                    ids, sizes, pivots, waiting = [], [], [], 0
            if ids:
                yield rows(ids, sizes, pivots)
    return regions


def _marked(texts: DataFrame, needed: DataFrame) -> DataFrame:
    """``texts`` without nearly all that aren't ``needed``, so that only few are shuffled to find the others."""
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))
    part, bit = F.bitmap_bucket_number(mark), F.bitmap_bit_position(mark)
    marks = (needed.select(part.alias("part"), bit.alias("bit")).repartition("part")
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("marks")))
    byte = F.conv(F.hex(F.substring("marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (texts.withColumn("part", part).join(F.broadcast(marks), "part")
            .filter(F.getbit(byte, (bit % 8).cast("int")) == 1).select(texts.columns))


def _as_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for docs in batches:
        yield pd.DataFrame({"id": docs.id, "shingles": [s.view(np.int64) for s in _sets(docs.text)]})


def _shared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` with the sizes of both sets, ``n_a`` and ``n_b``, and of their intersection, ``shared``."""
    x = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(x, "a").join(y, "b").select(
        *pairs.columns, F.size("x").alias("n_a"), F.size("y").alias("n_b"), F.size(F.array_intersect("x", "y")).alias("shared"))


def _compare(pairs: DataFrame, fetch: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The ``pairs`` for which 100 * intersection >= 75 * union."""
    pairs = materialize(pairs, "pairs")
    sets = fetch(pairs.select(F.explode(F.array("a", "b")).alias("id")))
    return materialize(_shared(pairs, sets).filter("100 * shared >= 75 * (n_a + n_b - shared)").select(pairs.columns), "links")


def _left(suffix: str) -> Column:
    """How many shingles both sets can share from this pivot on."""
    return F.least(F.col("size") - F.col("place"), F.col(f"size{suffix}") - F.col(f"place{suffix}"))


def _enough(shared: Column, suffix: str) -> Column:
    """Whether two sets with so many common shingles are linked: at least 3/4 of the union is 3/7 of both sizes."""
    return 7 * shared >= 3 * (F.col("size") + F.col(f"size{suffix}"))


def _link_sets(members: DataFrame, fetch: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links that join exactly the sets within reach of each other; ``members`` has pivot, id, size, place and met.

    ``fetch`` gets the sets for a table of ids.
    """
    regions = members
    small = members.filter(F.col("met") <= SMALL).select("pivot", "id", "size", "place", F.col("id").alias("class"))
    members = members.filter(F.col("met") > SMALL)
    # Texts near the middle of a group share most pivots with others, so they stand for it best.
    weight = F.sum("met").over(Window.partitionBy("id"))
    members = members.withColumn("weight", weight).drop("met").withColumn("class", F.col("id"))
    links = members.sparkSession.createDataFrame([], "a long, b long")
    for _ in range(ROUNDS):
        members = materialize(members, "members")
        large = materialize(
            members.groupBy("pivot", "class").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("weight", "id", "size", "place", "class")).alias("lead"))
            .groupBy("pivot").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("same"), F.max("lead").alias("lead"))
            .filter((F.col("n") > SMALL) & (F.col("n") * F.col("n") - F.col("same") > SMALL * F.col("n")))
            .select("pivot", F.col("lead.id").alias("lead"), F.col("lead.size").alias("size_lead"), F.col("lead.place").alias("place_lead"),
                    F.col("lead.class").alias("lead_class")), "large-regions")
        if large.isEmpty():
            break
        found = _compare(members.join(large, "pivot").filter((F.col("class") != F.col("lead_class")) & _enough(_left("_lead"), "_lead"))
                         .select(F.col("id").alias("a"), F.col("lead").alias("b"), "lead_class").distinct(), fetch)
        links = links.union(found.select("a", "b"))
        # Equal classes are connected, but what is connected need not be of one class yet.
        joined = found.groupBy(F.col("a").alias("id")).agg(F.min("lead_class").alias("joined"))
        members = (members.join(large.select("pivot", F.col("lead").alias("id")), ["pivot", "id"], "left_anti").join(joined, "id", "left")
                   .select("pivot", "id", "size", "place", "weight", F.coalesce("joined", "class").alias("class")))
    members = small.union(members.select("pivot", "id", "size", "place", "class"))
    other = members.select("pivot", *[F.col(c).alias(f"{c}_2") for c in ("id", "size", "place", "class")])
    met = members.join(other, "pivot").filter((F.col("id") < F.col("id_2")) & (F.col("class") != F.col("class_2")) & _enough(_left("_2"), "_2"))
    # If a shared pivot is met here, so are all shared ones before it.  After the last one, all that is left may be shared.
    rest = (met.groupBy(F.col("id").alias("a"), F.col("id_2").alias("b"), "size", "size_2")
            .agg(F.count(F.lit(1)).alias("shared"), F.min(_left("_2")).alias("left"))
            .filter(_enough(F.col("shared") - 1 + F.col("left"), "_2")).select("a", "b", "size", "size_2"))
    rest = materialize(rest, "candidates")
    # Their first pivots tell most of them apart.  Shingles beyond those of the set whose pivots end earlier may all be shared.
    ids = rest.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    # Gathered first, so that the join has a row for each set, not for each of its pivots.
    pivots = regions.groupBy("id").agg(F.collect_list("pivot").alias("shingles")).join(ids, "id")
    spare = F.greatest(*[F.col(n) - F.floor(F.col(n) / 4) for n in ("size", "size_2")]) - 1
    rest = _shared(rest, pivots).filter(_enough(F.col("shared") + spare, "_2")).select("a", "b")
    return links.union(_compare(rest, fetch))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Per ``doc_id``: ``n_shingles`` and ``component_id``, the smallest doc_id within reach by links.

    Two documents are linked if they share at least three quarters of their
    shingles, counted over both.  Texts with fewer than five words are one
    shingle.  NULL, empty and blank texts have none and are linked with nothing.
    Documents with equal sets are compared once.  ``doc_id`` must be unique;
    other columns are left out.
    """
    texts = documents.select("doc_id", "text")
    counted = materialize(texts.mapInPandas(_count, "doc_id long, n_shingles long, set_id long"), "shingle-counts")
    first = counted.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    common = documents.sparkSession.sparkContext.broadcast(common_shingles(documents))
    rows = texts.mapInPandas(lambda b: _first_pivots(common.value)(b), "pivot long, id long, size long, place int")
    met = F.count(F.lit(1)).over(Window.partitionBy("pivot"))
    members = materialize(rows.repartition("pivot").distinct().withColumn("met", met).filter("met > 1"), "regions")

    def fetch(ids: DataFrame) -> DataFrame:
        needed = materialize(ids.distinct().join(first.withColumnRenamed("set_id", "id"), "id"), "needed")
        return materialize(_marked(texts, needed).join(needed, "doc_id").select("id", "text").mapInPandas(
            _as_sets, "id long, shingles array<long>"), "sets")

    classes = connected_components(_link_sets(members, fetch)).select(
        F.col("id").alias("set_id"), F.col("component_id").alias("class"))
    of_class = F.coalesce("class", "set_id")
    joined = first.join(classes, "set_id", "left").select("set_id", "doc_id", of_class.alias("class"))
    smallest = joined.groupBy("class").agg(F.min("doc_id").alias("component"))
    components = joined.join(smallest, "class").select("set_id", "component")
    return (counted.join(components, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each group, that with the smallest doc_id."""
    others = near_duplicates(documents).filter("component_id != doc_id").select("doc_id")
    return documents.join(others, "doc_id", "left_anti").select(documents.columns)
