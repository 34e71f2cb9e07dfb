"""Removal of strings that an earlier document already holds, by merged Burrows-Wheeler transforms.

Every string of LENGTH bytes is assigned to an anchor, the short string in it
with the smallest hash, so equal strings have equal anchors.  Neighbouring
strings with the same anchor form a passage.  Passages whose anchor occurs in
one document only cannot repeat and are dropped after one shuffle of hashes.
Where all passages of an anchor are equal, all but those of the first document
are repeats.  The others are compared string by string.  Anchors with more
passages than a task should hold have the hashes of their strings compared as
distributed rows.  Of all others, passages stay that share a longer anchor with
another document, as any repeat does, and these are merged:

The passages of a task are split into two shards, each with its own transform.
The transforms are merged by refining how their rows interleave: each step
sorts the rows, which are in order of their first h bytes, by the two bytes
before them, and that gives the order by h + 2 bytes.  Where these bytes or the
former group change, a new group begins, so after LENGTH / 2 steps each group is
the interval of one repeated string, and no suffix was sorted again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.words import PLACE, mix, powers
from shelfwise.session import materialize

LENGTH = 50
ANCHOR = 16
LONG_ANCHOR = 34
DOCUMENTS_AT_ONCE = 500  # whose passages are cut out together
MERGED_AT_ONCE = 500_000  # bytes of passages; anchors with more are not merged

_values = np.random.default_rng(21).integers(1, 1 << 63, 256, dtype=np.uint64)


def _smallest_in_windows(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    have, low = 1, x
    while have * 2 <= width:
        low, have = np.minimum(low[:-have], low[have:]), have * 2
    rest = width - have
    return np.minimum(low[:len(low) - rest], low[rest:]) if rest else low


def _hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes from each place on."""
    up, down = powers(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_values[data] * up[:len(data)])])
    return mix((sums[width:] - sums[:-width]) * down[:len(data) - width + 1])


def passages(text: bytes | np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, start and size of each passage of a text."""
    data = np.frombuffer(text, np.uint8)
    if len(data) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    up, down = powers(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_values[data] * up[:len(data)])])
    short = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[:len(data) - ANCHOR + 1])
    anchor = _smallest_in_windows(short, LENGTH - ANCHOR + 1)
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    ends = np.append(first[1:], len(anchor)) + LENGTH - 1
    size = ends - first
    content = mix((sums[ends] - sums[first]) * down[first] + size.astype(np.uint64) * PLACE[0])
    return anchor[first], content, first, size


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for docs in batches:
        rows, texts = [], [t.encode() if t else b"" for t in docs.text]
        for doc_id, text in zip(docs.doc_id, texts):
            rows.append((doc_id, *passages(text)))
        if rows:
            yield pd.DataFrame({
                "anchor": np.concatenate([r[1] for r in rows]).view(np.int64),
                "content": np.concatenate([r[2] for r in rows]).view(np.int64),
                "doc_id": np.repeat([r[0] for r in rows], [len(r[1]) for r in rows]),
                "at": np.concatenate([r[3] for r in rows]), "size": np.concatenate([r[4] for r in rows])})


def transform(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a shard in the order of their first LENGTH bytes: the two bytes before each, and its place.

    The texts are joined, each followed by a zero; places refer to that string.
    """
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    key, width = np.zeros(len(data), np.uint64), 7
    for k in range(width):
        key = key << np.uint64(8) | np.roll(data, -k)
    while True:  # doubling: pairs of ranks of ``width`` bytes rank twice as many
        order = np.argsort(key, kind="stable")
        new = np.diff(key[order], prepend=key[order[:1]]) != 0
        rank = np.empty(len(data), np.uint64)
        rank[order] = np.cumsum(new)
        if width >= LENGTH or new.sum() == len(data) - 1:
            break
        key, width = rank * np.uint64(len(data)) + np.roll(rank, -width), width * 2
    before = np.roll(data, 2).astype(np.uint16) << 8 | np.roll(data, 1)
    return before[order], order


def merge(first: np.ndarray, second: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave two shards: whether each merged row is of the second, and the number of its group of equal ``depth`` (even) bytes."""
    n = len(first) + len(second)
    of_second, group, before = np.arange(n) >= len(first), np.zeros(n, np.int32), np.empty(n, np.uint16)
    for _ in range(depth // 2):
        before[~of_second], before[of_second] = first, second
        order = np.argsort(before, kind="stable")
        sorted_before, old = before[order], group[order]
        starts = (sorted_before[1:] != sorted_before[:-1]) | (old[1:] != old[:-1])
        of_second = of_second[order]
        np.cumsum(starts, out=group[1:])
    return of_second, group


def covered(texts: list[bytes], doc_ids: np.ndarray) -> np.ndarray:
    """For each byte of the texts, joined with a zero after each, whether a string that begins there is in a smaller document."""
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    half = int(np.searchsorted(starts, starts[-1] // 2))
    (first, order), (second, other) = (transform(part) if part else (np.zeros(0, np.uint16), np.zeros(0, np.int64))
                                       for part in (texts[:half], texts[half:]))
    of_second, group = merge(first, second, LENGTH)
    place = np.empty(len(group), np.int64)
    place[~of_second], place[of_second] = order, other + starts[half]
    of_text = np.searchsorted(starts, place, side="right") - 1
    whole = place + LENGTH < starts[of_text + 1]
    place, group, doc = place[whole], group[whole], np.asarray(doc_ids)[of_text[whole]]
    smallest = np.minimum.reduceat(doc, np.flatnonzero(np.diff(group, prepend=-1))) if len(doc) else doc
    found = np.zeros(starts[-1], bool)
    found[place] = doc > np.repeat(smallest, np.unique(group, return_counts=True)[1])
    return found


def may_repeat(texts: list[bytes], doc_ids: np.ndarray) -> np.ndarray:
    """Whether each text, of LENGTH bytes or more, has a string whose longer anchor is in another document too."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    strings = np.array([len(t) - LENGTH + 1 for t in texts])
    text = np.repeat(np.arange(len(texts)), strings)
    # Each text has LENGTH - 1 places where no string of its own begins.
    anchor = _smallest_in_windows(_hashes(data, LONG_ANCHOR), LENGTH - LONG_ANCHOR + 1)[np.arange(len(text)) + text * (LENGTH - 1)]
    first = np.flatnonzero((np.diff(anchor, prepend=~anchor[:1]) != 0) | (np.diff(text, prepend=-1) != 0))
    first = first[np.argsort(anchor[first])]
    doc, starts = np.asarray(doc_ids)[text[first]], np.flatnonzero(np.diff(anchor[first], prepend=~anchor[first[:1]]))
    shared = np.minimum.reduceat(doc, starts) < np.maximum.reduceat(doc, starts)
    found = np.zeros(len(texts), bool)
    found[text[first[np.repeat(shared, np.diff(starts, append=len(first)))]]] = True
    return found


def runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edge = np.flatnonzero(np.diff(marked, prepend=False, append=False))
    return edge[::2], edge[1::2]


def _merge_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def spans(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows[may_repeat(list(rows.passage), rows.doc_id.to_numpy())]
        # Passages of different anchors can't share a string, so they are merged together.
        first, last = runs(covered(list(rows.passage), rows.doc_id.to_numpy()))
        starts = np.cumsum([0, *(len(p) + 1 for p in rows.passage)])
        of = np.searchsorted(starts, first, side="right") - 1
        at = rows["at"].to_numpy()[of] + first - starts[of]
        return pd.DataFrame({"doc_id": rows.doc_id.to_numpy()[of], "start": at, "end": at + last - first + LENGTH - 1})

    waiting = None
    for rows in batches:
        waiting = rows if waiting is None else pd.concat([waiting, rows])
        if waiting.passage.str.len().sum() > MERGED_AT_ONCE:
            whole = (waiting.anchor != waiting.anchor.iloc[-1]).to_numpy()
            if whole.any():
                yield spans(waiting[whole])
                waiting = waiting[~whole]
    if waiting is not None and len(waiting):
        yield spans(waiting)


def _slice(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for docs in batches:
        for i in range(0, len(docs), DOCUMENTS_AT_ONCE):
            some = docs[i:i + DOCUMENTS_AT_ONCE]
            yield pd.DataFrame({
                "anchor": np.concatenate(list(some.anchor)), "doc_id": np.repeat(some.doc_id.to_numpy(), some.anchor.map(len)),
                "at": np.concatenate(list(some["at"])),
                "passage": [data[a:a + n] for data, at, size in zip(map(str.encode, some.text), some["at"], some["size"])
                            for a, n in zip(at.tolist(), size.tolist())]})


def _strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash and place of each string of LENGTH bytes in the passages."""
    for docs in batches:
        for text, doc_id, starts, sizes in zip(docs.text, docs.doc_id, docs["at"], docs["size"]):
            strings = _hashes(np.frombuffer(text.encode(), np.uint8), LENGTH).view(np.int64)
            at = np.concatenate([np.arange(a, a + n - LENGTH + 1) for a, n in zip(starts, sizes)])
            yield pd.DataFrame({"string": strings[at], "doc_id": doc_id, "start": at})


def large_anchors(found: DataFrame) -> DataFrame:
    """Each ``anchor`` whose passages are more than a task should merge."""
    return found.groupBy("anchor").agg(F.sum("size").alias("bytes")).filter(F.col("bytes") > MERGED_AT_ONCE).select("anchor")


def _spans_by_hash(texts: DataFrame, parts: DataFrame) -> DataFrame:
    strings = materialize(texts.join(parts, "doc_id").mapInPandas(_strings, "string long, doc_id long, start int"), "strings")
    repeated = (strings.groupBy("string").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                .filter("first < last").select("string", "first"))
    return (strings.join(repeated, "string").filter("doc_id > first")
            .select("doc_id", "start", (F.col("start") + LENGTH).alias("end")))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc_id`` with ``start`` and ``end`` (bytes) of strings that an earlier document holds; they may overlap."""
    texts = documents.select("doc_id", "text")
    anchor, equal = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content")
    found = (texts.mapInPandas(_cut, "anchor long, content long, doc_id long, at int, size int").repartition("anchor")
             .withColumn("first", F.min("doc_id").over(equal))
             .withColumn("several", F.min("doc_id").over(anchor) < F.max("doc_id").over(anchor))
             .withColumn("differ", F.min("content").over(anchor) < F.max("content").over(anchor))
             .filter("several and (differ or doc_id > first)").drop("several", "differ"))
    found = materialize(found, "repeats")
    copies = found.filter("doc_id > first").select("doc_id", F.col("at").alias("start"), (F.col("at") + F.col("size")).alias("end"))
    # The first document with a passage may still share strings with other passages of the anchor.
    compared = found.filter("doc_id = first")
    by_document = lambda rows: (rows.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "at", "size")).alias("parts"))
                                .select("doc_id", "parts.anchor", "parts.at", "parts.size"))
    large = materialize(large_anchors(compared), "large-anchors")
    if not large.isEmpty():
        copies = copies.union(_spans_by_hash(texts, by_document(compared.join(large, "anchor", "left_semi"))))
        compared = compared.join(large, "anchor", "left_anti")
    cut = texts.join(by_document(compared), "doc_id").mapInPandas(_slice, "anchor long, doc_id long, at int, passage binary")
    others = cut.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_merge_task, "doc_id long, start int, end int")
    return copies.union(others)


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for docs in batches:
        out = []
        for text, starts, ends in zip(docs.text, docs.starts, docs.ends):
            data = np.frombuffer((text or "").encode(), np.uint8)
            steps = np.zeros(len(data) + 1, np.int64)
            if starts is not None:
                np.add.at(steps, starts, 1)
                np.add.at(steps, ends, -1)
            gone = np.cumsum(steps[:-1]) > 0
            out.append((len(data), int(gone.sum()), len(runs(gone)[0]), data[~gone].tobytes()))
        yield pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"]).assign(doc_id=docs.doc_id.to_numpy())


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Per ``doc_id``: ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes if it lies in a string of LENGTH bytes that also begins in a
    document with a smaller doc_id.  Strings are judged on the texts as given.
    NULL and empty texts keep nothing and lose nothing.  ``doc_id`` must be
    unique; other columns are left out.
    """
    by_doc = Window.partitionBy("doc_id").orderBy("start", "end")
    reach = F.max("end").over(by_doc.rowsBetween(Window.unboundedPreceding, -1))
    # Spans inside others go before they are gathered; what is left is bounded by the text's length.
    spans = (repeated_spans(documents).withColumn("reach", reach).filter("reach is null or end > reach")
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
             .select("doc_id", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends")))
    return (documents.select("doc_id", "text").join(spans, "doc_id", "left")
            .mapInPandas(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
