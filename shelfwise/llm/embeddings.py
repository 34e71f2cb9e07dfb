"""Near-duplicate vectors by passes over sorted projections.

Each pass draws random directions and notes on which side of each a vector
lies.  Sorted by these signs, taken one after the other, similar vectors come
to stand close together, and each is compared with its neighbours.  A pair
that one pass parts is found by another.

The sorted rows are numbered and cut into blocks of equal size.  Each block is
compared with itself and the one before it.  While a block still finds links,
it is compared with earlier and earlier ones, so groups larger than a block are
linked completely, however the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numbering import consecutive_index
from shelfwise.llm.components import connected_components
from shelfwise.session import materialize

PASSES = 10
SIGNS = 32
BLOCK = 256


def _sorting_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The id and label of each vector once per pass, with its signs as a number."""
    weights = 1 << np.arange(SIGNS - 1, -1, -1, dtype=np.int64)
    for vectors in batches:
        for size, same in vectors.groupby(vectors.embedding.str.len()):
            matrix = np.stack(same.embedding)
            for k in range(PASSES):
                directions = np.random.default_rng([k, size]).normal(size=(size, SIGNS))
                yield same[["vec_id", "label"]].assign(**{"pass": k, "signs": (matrix @ directions > 0) @ weights})


class _Block:
    def __init__(self, rows: pd.DataFrame):
        self.ids = rows.vec_id.to_numpy()
        sizes = rows.embedding.str.len().to_numpy(int)
        self.unit = np.zeros((len(rows), sizes.max(initial=0)))
        for i, v in enumerate(rows.embedding):
            self.unit[i, :len(v)] = v
        self.unit /= np.linalg.norm(self.unit, axis=1, keepdims=True)
        self.group = np.stack([rows.label.to_numpy(int), sizes], axis=1)

    def links(self, other: "_Block", threshold: float) -> pd.DataFrame:
        size = min(self.unit.shape[1], other.unit.shape[1])
        near = self.unit[:, :size] @ other.unit[:, :size].T >= threshold
        near &= (self.group[:, None] == other.group[None]).all(axis=2)
        near &= self.ids[:, None] != other.ids[None]  # where one pass ends, the next may begin with the same vector
        if self is other:
            near = np.triu(near)
        i, j = np.nonzero(near)
        a, b = self.ids[i], other.ids[j]
        return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _compare(threshold: float):
    """Compares a block with one before it, and with itself when that is its neighbour."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows.block == rows.later
        block, other = _Block(rows[own]), _Block(rows[~own])
        found = block.links(other, threshold)
        if rows.back.iloc[0] == 1:
            # Only links with the other block tell that the group may go on.
            within = block.links(block, threshold).assign(later=-1)
            return pd.concat([found.assign(later=rows.later.iloc[0]), within])
        return found.assign(later=rows.later.iloc[0])
    return compare


def similar_pairs(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Pairs ``a``, ``b`` of ``vec_id`` with equal label and a cosine of at least ``threshold``.

    ``vectors`` needs usable vectors and labels, without exact copies.
    """
    vectors = vectors.select("vec_id", "label", "embedding")
    keys = materialize(vectors.mapInPandas(_sorting_keys, "vec_id long, label int, pass int, signs long"), "signs")
    order = [F.col(c) for c in ("pass", "label", "signs", "vec_id")]
    places = materialize(consecutive_index(keys, order, "row").select(
        "vec_id", F.floor(F.col("row") / BLOCK).alias("block")), "blocks")

    def links(members: DataFrame) -> DataFrame:
        return materialize(members.join(vectors, "vec_id").groupBy("later", "back").applyInPandas(
            _compare(threshold), "a long, b long, later long"), "neighbours")

    found = links(places.withColumn("later", F.explode(F.array("block", F.col("block") + 1))).withColumn("back", F.lit(1)))
    pairs, reach = found, 1
    while True:  # the distance doubles, so the rounds grow with the logarithm of the largest group
        going_on = found.filter("later >= 0").select("later").distinct()
        if going_on.isEmpty():
            return pairs.select("a", "b").distinct()
        further = (going_on.withColumn("back", F.explode(F.sequence(F.lit(reach + 1), F.lit(2 * reach))))
                   .filter("back <= later")
                   .withColumn("block", F.explode(F.array("later", F.col("later") - F.col("back")))))
        found, reach = links(further.join(places, "block")), 2 * reach
        pairs = pairs.union(found)


def near_duplicates(embeddings: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Per ``vec_id``: ``n_links`` (vectors linked with it), ``component_id`` and ``kept``.

    Two vectors are linked if their labels are equal and their cosine is at
    least ``threshold``.  Rows without a label, and vectors that are NULL or
    zero or have a NULL or non-finite component, are linked with nothing.
    Exact copies are compared once and count as links of each other.
    ``vec_id`` must be unique.  Other columns are left out.
    """
    x = F.col("embedding")
    usable = F.coalesce(F.col("label").isNotNull() & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
                        & F.exists(x, lambda c: c != 0), F.lit(False))
    marked = embeddings.select("vec_id", "label", "embedding", usable.alias("usable"))
    copy = [F.xxhash64("label", "embedding").alias("k1"), F.hash("embedding", "label").alias("k2")]
    copies = materialize(marked.filter("usable").groupBy(*copy).agg(
        F.min(F.struct("vec_id", "label", "embedding")).alias("v"), F.count(F.lit(1)).alias("n")), "copies")
    pairs = materialize(similar_pairs(copies.select("v.*"), threshold), "pairs")
    both = pairs.union(pairs.select(F.col("b"), F.col("a")))
    sizes = copies.select(F.col("v.vec_id").alias("b"), "n")
    linked = both.join(sizes, "b").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    classes = (copies.select("k1", "k2", "n", F.col("v.vec_id").alias("id"))
               .join(linked, "id", "left").join(connected_components(pairs), "id", "left")
               .select("k1", "k2", F.coalesce("component_id", "id").alias("component"),
                       (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("links")))
    keys = [F.when(F.col("usable"), c).alias(n) for c, n in zip(copy, ("k1", "k2"))]
    component = F.coalesce("component", "vec_id")
    return (marked.select("vec_id", *keys).join(classes, ["k1", "k2"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (component == F.col("vec_id")).alias("kept")))
