"""A dataset manifest: one root hash that vouches for every document.

Documents of one language form a tree, ordered by ``doc_id``.  Every two
neighbours are hashed into a parent, a last one without a partner alone, until
one node is left.  The languages' top nodes form another tree in the same way,
and its top is the dataset's root.

Only every eighth level is stored.  A proof needs the nodes between them for a
moment only: each aligned subtree, 256 stored nodes at most, is hashed again,
gives its members their siblings, and is dropped.  So the manifest takes little
more room than the leaves, and no task ever holds more than a subtree.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.numbering import consecutive_index
from shelfwise.session import materialize

SPAN = 8
HASHED = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf(columns: list[str]) -> Column:
    """The hash of a row: each value as its UTF-8 byte count, a colon and the value, NULL as a dash."""
    texts = [F.col(c).cast("string") for c in columns]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]))


def _parents(nodes: Column) -> Column:
    pairs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int"))
    return F.transform(pairs, lambda i: digest(F.concat(F.get(nodes, 2 * i), F.coalesce(F.get(nodes, 2 * i + 1), F.lit("")))))


def _subtrees(nodes: DataFrame) -> DataFrame:
    """Aligned subtrees of a stored level: ``members`` by place, and all ``levels`` from them to the subtree's top."""
    rest = [c for c in nodes.columns if c not in ("tree", "size", "place")]
    steps = F.least(F.lit(SPAN), F.length(F.bin(F.col("size") - 1)))
    return (nodes.filter("size > 1").groupBy("tree", "size", F.shiftright("place", SPAN).alias("parent"))
            .agg(F.sort_array(F.collect_list(F.struct("place", *rest))).alias("members"))
            .withColumn("levels", F.aggregate(
                F.sequence(F.lit(1), steps), F.array("members.node"),
                lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))))))


def _grow(nodes: DataFrame, path: str) -> DataFrame:
    """Write ``nodes`` and every eighth level above them; return the top node of each tree."""
    spark, height, tops = nodes.sparkSession, 0, None
    while True:
        nodes.write.parquet(f"{path}/height={height}")
        stored = spark.read.parquet(f"{path}/height={height}")
        done = stored.filter("size = 1").select("tree", "node")
        tops = done if tops is None else tops.union(done)
        if stored.filter("size > 1").isEmpty():
            return tops
        nodes = _subtrees(stored).select(
            "tree", F.col("parent").alias("place"), F.shiftright(F.col("size") + (2 ** SPAN - 1), SPAN).alias("size"),
            F.element_at("levels", -1)[0].alias("node"))
        height += SPAN


def build(documents: DataFrame, path: str) -> None:
    """Write the manifest of ``documents`` to the new folder ``path``.

    Only the columns of HASHED are read.  NULL differs from empty text, and
    documents without a language form a tree of their own.  Rows with the same
    ``doc_id`` are leaves of their own, in the order of their hashes.  A table
    without rows gives a manifest without nodes.
    """
    leaves = materialize(documents.select("lang", "doc_id", leaf(HASHED).alias("node")), "leaves")
    rows = materialize(consecutive_index(leaves, [F.col(c) for c in ("lang", "doc_id", "node")], "row"), "numbered-leaves")
    trees = rows.groupBy(F.col("lang").alias("l")).agg(F.min("row").alias("tree"), F.count(F.lit(1)).alias("size"))
    tops = _grow(rows.join(trees, F.col("lang").eqNullSafe(F.col("l")))
                 .select("tree", (F.col("row") - F.col("tree")).alias("place"), "size", "node", "doc_id"), f"{path}/documents")
    places = materialize(consecutive_index(tops, [F.col("tree")], "place"), "languages")
    _grow(places.crossJoin(F.broadcast(places.agg(F.count(F.lit(1)).alias("size"))))
          .select(F.lit(0).cast("long").alias("tree"), "place", "size", "node", F.col("tree").alias("language")), f"{path}/languages")


def _stored_levels(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    height = 0
    yield (lowest := spark.read.parquet(f"{path}/height=0"))
    size = lowest.agg(F.max("size")).first()[0] or 0
    while size > 1:
        size, height = -(-size // 2 ** SPAN), height + SPAN
        yield spark.read.parquet(f"{path}/height={height}")


def _siblings(levels: Column, place: Column) -> Column:
    """The siblings on the way from one member of a subtree to its top."""
    def sibling(nodes: Column, height: Column) -> Column:
        at = F.call_function("shiftright", place, height)
        return F.struct(F.when(at % 2 == 1, F.get(nodes, at - 1)).alias("before"),
                        F.when(at % 2 == 0, F.get(nodes, at + 1)).alias("after"))
    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), sibling)


def _proofs(levels: list[DataFrame], start: DataFrame) -> DataFrame:
    """The lowest level's nodes with their ``proof`` and the ``tops`` above them, from the highest level down.

    ``start`` holds what lies above each tree's top node.
    """
    higher = None
    for nodes in reversed(levels):
        found = (nodes.filter("size = 1").join(start, "tree")
                 .withColumn("tops", F.concat(F.array("node"), "tops")))
        if higher is not None:
            below = (_subtrees(nodes).join(higher.select("tree", F.col("place").alias("parent"), "proof", "tops"), ["tree", "parent"])
                     .select("tree", "size", "levels", "proof", "tops", F.posexplode("members").alias("at", "member"))
                     .select("tree", "size", "member.*", "tops", F.concat(_siblings(F.col("levels"), F.col("at")), "proof").alias("proof")))
            found = found.unionByName(below)
        higher = found
    return higher


def verify(documents: DataFrame, path: str) -> DataFrame:
    """Check ``documents`` against the manifest in ``path``, one row per ``doc_id`` of either.

    ``leaf``, ``subroot`` (the top of its language), ``root`` and ``proof`` come
    from the manifest, ``folded_root`` from the given row and the stored
    siblings; the row is ``verified`` if it equals ``root``.  A step of
    ``proof`` holds the sibling ``before`` or ``after``, or neither.  A
    document that is gone has no ``folded_root``, a new one no ``leaf``;
    neither is verified.  Of given rows with one ``doc_id`` the one with the
    smallest hash is checked.  Only the columns of HASHED are read.
    """
    spark = documents.sparkSession
    languages = list(_stored_levels(spark, f"{path}/languages"))
    lowest, *higher = _stored_levels(spark, f"{path}/documents")
    given = (documents.select("doc_id", leaf(HASHED).alias("given")).groupBy(F.col("doc_id").alias("id"))
             .agg(F.min("given").alias("given")))
    both = materialize(lowest.join(given, F.col("doc_id").eqNullSafe(F.col("id")), "full")
                       .withColumn("doc_id", F.coalesce("doc_id", "id")).drop("id"), "checked-leaves")
    no_proof = F.array().cast("array<struct<before:string,after:string>>")
    whole = spark.range(1).select(F.col("id").alias("tree"), no_proof.alias("proof"), F.array().cast("array<string>").alias("tops"))
    start = _proofs(languages, whole).select(F.col("language").alias("tree"), "proof", F.slice("tops", -1, 1).alias("tops"))
    proven = _proofs([both, *higher], start).select("doc_id", "node", "given", "proof", "tops")
    new = both.filter("tree is null").select("doc_id", "node", "given", F.lit(None).alias("proof"), F.lit(None).alias("tops"))
    folded = F.aggregate("proof", F.col("given"), lambda node, step: digest(
        F.concat(F.coalesce(step["before"], F.lit("")), node, F.coalesce(step["after"], F.lit("")))))
    return (proven.union(new).select("doc_id", F.col("node").alias("leaf"), F.col("tops")[0].alias("subroot"),
                                     F.col("tops")[1].alias("root"), "proof", folded.alias("folded_root"))
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))
