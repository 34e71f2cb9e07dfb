"""Text scores from a Katz backoff model of word triples.

The probability of a word is taken from the triples seen after the two words
before it, with counts up to CUTOFF discounted by Good and Turing's estimate.
The mass this frees goes to words not seen there, in proportion to their
probability after one word, which backs off to that of the word alone in the
same way.  Weights are such that after any context all words together, one
unknown word included, have probability 1.

Triples are dealt by their middle word, so a bucket holds all pairs and
triples that its contexts need.  The same table of buckets serves to count and
to score, and each token is shuffled once, as numbers in compressed blocks.  A
middle word with more tokens than a bucket should hold is split by the word
after it; the sums over its contexts are then added up across buckets.

All tasks hold the counts of common words only, so that table has a bounded
size.  The counts of the others are joined to the buckets that need them: a
bucket has those of every rare word that is last in one of its triples.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.words import PLACE, chunks, hash_words, mix
from shelfwise.session import materialize

CUTOFF = 5
END = np.uint64(0x5EED)  # stands for the end of a text, and for what comes before its first word
COMMON = 1 << 22  # a word is common if it is at least one in so many tokens, so there are no more than that
BUCKET = 1 << 20  # tokens that a bucket should hold
BLOCK = 1 << 20  # tokens that a task deals to buckets at once

SUMS = "context long, total double, kept double, lower double"
SUM_ROW = np.dtype([("context", np.int64), ("total", float), ("kept", float), ("lower", float)])
PARTS = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _tokens(docs: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all tokens, and the row that each is from, for some texts at a time."""
    at = 0
    for some in chunks(t.encode() if t else b"" for t in docs.text):
        found, starts = hash_words(some)
        yield np.insert(found, starts[1:], END), np.repeat(np.arange(at, at + len(some)), np.diff(starts) + 1)
        at += len(some)


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for docs in batches:
        for words, row in _tokens(docs):
            word, of = np.unique(words, return_inverse=True)
            training = docs.training.to_numpy(bool)[row]
            yield pd.DataFrame({"word": word.view(np.int64), "n": np.bincount(of, training).astype(np.int64), "every": np.bincount(of)})


def discounts(counts_of_counts: dict[int, int]) -> list[float]:
    """What remains of counts 1 to CUTOFF, as factors.

    Where too few were seen for the estimate to lie between 0 and 1, the
    factor is (r - 0.5) / r instead.
    """
    n = lambda r: counts_of_counts.get(r, 0)
    top = (CUTOFF + 1) * n(CUTOFF + 1) / n(1) if n(1) else 1.0
    factors = []
    for r in range(1, CUTOFF + 1):
        factor = ((r + 1) * n(r + 1) / n(r) / r - top) / (1 - top) if n(r) and top < 1 else 0.0
        factors.append(factor if 0 < factor < 1 else (r - 0.5) / r)
    return factors


class Vocabulary(NamedTuple):
    """Common words, numbered by frequency; any other word's number is negative and comes from its hash."""

    words: np.ndarray  # sorted hashes
    numbers: np.ndarray  # of these words
    n: np.ndarray  # training tokens by number
    parts: np.ndarray  # buckets by number for words that are split, else 0; the last entry is 0
    buckets: int  # for words that are not split
    tokens: int  # of all texts
    unit: float  # what one count adds to a probability

    def number(self, words: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.numbers[at], -1 - (words >> np.uint64(1)).view(np.int64))

    def alone(self, last: np.ndarray, numbers: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Probabilities of single words; ``n`` has the training tokens of those that aren't common, by sorted short ``numbers``."""
        numbers, n = np.append(numbers, 0), np.append(n, 0)
        at = np.searchsorted(numbers, np.minimum(last, 0))
        return (np.where(last < 0, np.where(numbers[at] == last, n[at], 0), np.append(self.n, 0)[np.maximum(last, -1)]) + 1) * self.unit

    def bucket(self, middle: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Buckets of split words are negative."""
        parts = self.parts[np.maximum(middle, -1)].astype(np.uint64)
        part = mix(last.view(np.uint64)) % np.maximum(parts, np.uint64(1))
        split = -1 - (np.cumsum(self.parts) - self.parts)[np.maximum(middle, -1)] - part.view(np.int64)
        return np.where(parts > 0, split, (mix(middle.view(np.uint64)) % np.uint64(self.buckets)).view(np.int64))


def _vocabulary(words: DataFrame, common: int, bucket: int) -> tuple[Vocabulary, int]:
    """The vocabulary and the number of training tokens.

    Buckets of several words are filled by half, as a frequent one may nearly fill the other half.
    """
    tokens, distinct, every = (x or 0 for x in words.agg(F.sum("n"), F.count_if(F.col("n") > 0), F.sum("every")).first())
    top = words.filter(F.col("every") * common >= every).toPandas().sort_values(["every", "word"], ascending=False)
    hashes, n, frequency = top.word.to_numpy(np.int64).view(np.uint64), top.n.to_numpy(np.int64), top.every.to_numpy(np.int64)
    unit = 1 / (tokens + distinct + 1)
    order = np.argsort(hashes)
    parts = np.append(np.where(frequency > bucket, frequency // bucket + 1, 0), 0)
    return Vocabulary(hashes[order], order, n, parts, 2 * every // bucket + 1, every, unit), tokens


def _pack(columns: np.ndarray, *near: int) -> bytes:
    """Compress columns, sorted by the last of those named; these hold what is added from row to row.

    Equal places of a column's numbers lie together.
    """
    order = np.argsort(columns[near[-1]], kind="stable")
    packer, parts = zstandard.ZstdCompressor(3).compressobj(size=columns.nbytes), []
    for i, column in enumerate(columns):
        column = np.diff(column[order], prepend=0) if i in near else column[order]
        parts.append(packer.compress(column.view(np.uint8).reshape(-1, 8).T.tobytes()))
    return b"".join([*parts, packer.flush()])


def _unpack(block: bytes, size: int, *near: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(block), np.uint8)
    columns = np.empty((size, len(planes) // (8 * size)), np.int64)
    for column, places in zip(columns, planes.reshape(size, 8, columns.shape[1])):
        column.view(np.uint8).reshape(-1, 8)[:] = places.T
    for i in near:
        np.cumsum(columns[i], out=columns[i])
    return columns


def _pack_tokens(tokens: np.ndarray) -> bytes:
    return _pack(tokens, 0, 3)


def _read(block: bytes) -> np.ndarray:
    return _unpack(block, 5, 0, 3)


def _pack_counts(counts: np.ndarray) -> bytes:
    return _pack(counts, 0)


def _read_counts(block: bytes) -> np.ndarray:
    return _unpack(block, 2, 0)


def _short(numbers: np.ndarray) -> np.ndarray:
    """Numbers of words that aren't common, cut to 48 bits; they only have to differ beside the same middle word."""
    return numbers >> np.where(numbers < 0, 15, 0)


def _by_bucket(bucket: np.ndarray, columns: np.ndarray, pack: Callable[[np.ndarray], bytes], name: str) -> pd.DataFrame:
    order = np.argsort(bucket, kind="stable")
    columns, (buckets, starts) = columns[:, order], np.unique(bucket[order], return_index=True)
    return pd.DataFrame({"bucket": buckets, "block": None, "counts": None}).assign(
        **{name: [pack(some) for some in np.split(columns, starts[1:], axis=1)]})


def _triples(known: Vocabulary, docs: pd.DataFrame) -> Iterator[tuple[np.ndarray, ...]]:
    """For each token its row, the numbers of the two words before it and its own, and its hash."""
    end = known.number(np.array([END]))
    for words, row in _tokens(docs):
        last = known.number(words)
        middle = np.concatenate([end, last[:-1]])
        yield row, np.where(np.diff(row, prepend=-1) > 0, end, np.concatenate([end, middle[:-1]])), middle, last, words


def _deal(vocabulary: Callable[[], Vocabulary]):
    """Blocks of tokens by bucket: doc_id, whether to learn from it, and the three words."""
    def flush(waiting: list[np.ndarray]) -> pd.DataFrame:
        tokens = np.concatenate(waiting, axis=1)
        waiting.clear()
        return _by_bucket(vocabulary().bucket(tokens[3], tokens[4]), tokens, _pack_tokens, "block")

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for docs in batches:
            ids, training = docs.doc_id.to_numpy(np.int64), docs.training.to_numpy(np.int64)
            for row, first, middle, last, _ in _triples(vocabulary(), docs):
                waiting.append(np.stack([ids[row], training[row], _short(first), middle, _short(last)]))
                size += len(row)
                if size >= BLOCK:
                    yield flush(waiting)
                    size = 0
        if waiting:
            yield flush(waiting)
    return deal


def _needed_counts(vocabulary: Callable[[], Vocabulary]):
    """Which buckets need the counts of which words that aren't common."""
    def needed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            for _, _, middle, last, words in _triples(vocabulary(), docs):
                rare = last < 0
                yield pd.DataFrame({"word": words[rare].view(np.int64), "bucket": vocabulary().bucket(middle[rare], _short(last[rare]))})
    return needed


def _deal_counts(vocabulary: Callable[[], Vocabulary]):
    """Blocks of those words' short numbers and counts by bucket."""
    def flush(waiting: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(waiting)
        numbers = _short(vocabulary().number(rows.word.to_numpy(np.int64).view(np.uint64)))
        return _by_bucket(rows.bucket.to_numpy(), np.stack([numbers, rows.n.to_numpy(np.int64)]), _pack_counts, "counts")

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for rows in batches:
            waiting.append(rows)
            size += len(rows)
            if size >= BLOCK:
                yield flush(waiting)
                waiting, size = [], 0
        if size:
            yield flush(waiting)
    return deal


def _key(*numbers: np.ndarray) -> np.ndarray:
    return mix(sum(x.view(np.uint64) * p for x, p in zip(numbers, PLACE))).view(np.int64)


def _pairs(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Context and whole pair of each token."""
    return tokens[3], _key(*tokens[3:])


def _threes(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Context and whole triple of each token."""
    return _key(*tokens[2:4]), _key(*tokens[2:])


def _gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each bucket, with how many pairs and triples were seen once, twice and so on."""
    def whole(bucket: int, blocks: list[np.ndarray], counts: list[np.ndarray]) -> pd.DataFrame:
        tokens = np.concatenate(blocks, axis=1)
        blocks.clear()
        seen = []
        for grams in (_pairs, _threes):
            n = np.unique(grams(tokens)[1][tokens[1] > 0], return_counts=True)[1]
            seen.append(np.bincount(n[n <= CUTOFF + 1], minlength=CUTOFF + 2)[1:])
        words = np.concatenate([np.zeros((2, 0), np.int64), *counts], axis=1)
        words = words[:, np.unique(words[0], return_index=True)[1]]
        return pd.DataFrame({"bucket": [bucket], "block": [_pack_tokens(tokens)], "counts": [_pack_counts(words)],
                             "pairs": [seen[0]], "triples": [seen[1]]})

    current, blocks, counts = None, [], []
    for rows in batches:
        for bucket, block, some in zip(rows.bucket, rows.block, rows.counts):
            if blocks and bucket != current:
                yield whole(current, blocks, counts)
                blocks, counts = [], []
            current = bucket
            if block is None:
                counts.append(_read_counts(some))
            else:
                blocks.append(_read(block))
    if blocks:
        yield whole(current, blocks, counts)


def _back_off(context: np.ndarray, gram: np.ndarray, training: np.ndarray, lower: np.ndarray, factors: np.ndarray,
              sums: pd.DataFrame | None = None) -> tuple[np.ndarray, pd.DataFrame]:
    """Each token's probability after its context, given that after the shorter one, and the sums over each context.

    ``sums`` replaces the sums of the contexts that it has.
    """
    _, at, of = np.unique(gram, return_index=True, return_inverse=True)
    n = np.bincount(of, training)
    left = n * factors[np.minimum(n, CUTOFF + 1).astype(int)]
    contexts, in_context = np.unique(context, return_inverse=True)
    add = lambda x: np.bincount(in_context[at], x, len(contexts))
    own = pd.DataFrame({"context": contexts, "total": add(n), "kept": add(left), "lower": add(np.where(n > 0, lower[at], 0))})
    if sums is not None and len(sums):
        own = sums.set_index("context").reindex(contexts).reset_index(names="context").fillna(own)
    kept, seen = own.kept.to_numpy(), own.total.to_numpy()
    # A context without rare successors has nothing discounted; one more count leaves room for unseen words.
    total = np.where(kept >= seen, seen + 1, seen)
    weight = np.where(seen > 0, (1 - kept / total) / (1 - own["lower"].to_numpy()), 1)
    return np.where(n[of] > 0, left[of] / total[in_context], weight[in_context] * lower), own


def _base(vocabulary: Callable[[], Vocabulary]):
    """Per document: its tokens, and what its common words add to the score by single words."""
    def base(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            for words, row in _tokens(docs):
                number, rows = vocabulary().number(words), np.arange(row[0], row[-1] + 1)
                n = np.append(vocabulary().n, 0)[np.maximum(number, -1)]
                add = lambda x: np.bincount(row - row[0], x)
                yield pd.DataFrame({"doc_id": docs.doc_id.to_numpy()[rows], "n_tokens": add(None), "n_known": add(n > 0).astype(np.int64),
                                    "base_score": add(np.where(number < 0, 0, np.log10((n + 1) * vocabulary().unit))), "score": 0.0})
    return base


def _other_words(tokens: np.ndarray, unit: float) -> tuple[np.ndarray, np.ndarray]:
    """For each middle word that isn't common, whether training had it, and its score alone.

    Every token is the middle of one triple (a text's end is that before its
    first word), and words that aren't common are never split over buckets.
    """
    _, of = np.unique(tokens[3], return_inverse=True)
    n, other = np.bincount(of, tokens[1])[of], tokens[3] < 0
    return other & (n > 0), np.where(other, np.log10((n + 1) * unit), 0)


def _pack_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sums of each bucket's contexts in one row; there are no more of them than tokens in the bucket."""
    waiting = None
    row = lambda rows: (rows.bucket.iloc[0], rows[list(SUM_ROW.names)].to_records(index=False).astype(SUM_ROW).tobytes())
    for rows in batches:
        waiting = rows if waiting is None else pd.concat([waiting, rows])
        ended = waiting.bucket != waiting.bucket.iloc[-1] if len(waiting) else []
        if any(ended):
            yield pd.DataFrame([row(some) for _, some in waiting[ended].groupby("bucket")], columns=["bucket", "sums"])
            waiting = waiting[~ended]
    if waiting is not None and len(waiting):
        yield pd.DataFrame([row(waiting)], columns=["bucket", "sums"])


def score(documents: DataFrame, training: Column, common: int = COMMON, bucket: int = BUCKET) -> DataFrame:
    """Score all documents by a model of those for which ``training`` is true.

    Per ``doc_id``: ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (of the whole model), and the log10 probability of the text
    by single words (``base_score``) and by the model (``score``).

    A text's end is a token; NULL and empty texts have only that.  ``doc_id``
    must be unique; other columns are left out.
    """
    context = documents.sparkSession.sparkContext
    docs = documents.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    words = materialize(docs.mapInPandas(_count_words, "word long, n long, every long").groupBy("word")
                        .agg(F.sum("n").alias("n"), F.sum("every").alias("every")), "words")
    known, train_tokens = _vocabulary(words, common, bucket)
    shared = context.broadcast(known)
    vocabulary = lambda: shared.value
    # Only words of the training texts have counts, and those of common words are in the vocabulary.
    rare = words.filter((F.col("n") > 0) & (F.col("every") * common < F.lit(known.tokens))).select("word", "n")
    counts = docs.mapInPandas(_needed_counts(vocabulary), "word long, bucket long").join(rare, "word")
    dealt = "bucket long, block binary, counts binary"
    buckets = materialize(docs.mapInPandas(_deal(vocabulary), dealt).union(counts.mapInPandas(_deal_counts(vocabulary), dealt))
                          .repartition("bucket").sortWithinPartitions("bucket")
                          .mapInPandas(_gather, f"{dealt}, pairs array<long>, triples array<long>"), "triples")
    seen = buckets.agg(*[F.coalesce(F.sum(F.col(c)[r]), F.lit(0)) for c in ("pairs", "triples") for r in range(CUTOFF + 1)]).first()
    factors = [np.array([0, *discounts(dict(enumerate(some, 1))), 1]) for some in (seen[:CUTOFF + 1], seen[CUTOFF + 1:])]

    def pairs(tokens: np.ndarray, counts: bytes, sums: pd.DataFrame | None) -> tuple[np.ndarray, pd.DataFrame]:
        alone = vocabulary().alone(tokens[4], *_read_counts(counts))
        return _back_off(*_pairs(tokens), tokens[1], alone, factors[0], sums)

    def pair_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for block, counts in zip(rows.block, rows.counts):
                yield pairs(_read(block), counts, None)[1]

    split = buckets.filter("bucket < 0").select("bucket", "block", "counts")
    added = lambda rows: rows.groupBy("context").agg(*[F.sum(c).alias(c) for c in ("total", "kept", "lower")])
    # One row for each split word, all of which are common.
    of_words = context.broadcast(added(split.mapInPandas(pair_sums, SUMS)).toPandas() if known.parts.any() else None)

    def triple_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for bucket, block, counts in zip(rows.bucket, rows.block, rows.counts):
                tokens = _read(block)
                lower = pairs(tokens, counts, of_words.value)[0]
                yield _back_off(*_threes(tokens), tokens[1], lower, factors[1])[1].assign(bucket=bucket)

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for block, counts, sums in zip(rows.block, rows.counts, rows.sums):
                tokens = _read(block)
                lower = pairs(tokens, counts, of_words.value)[0]
                whole = None if sums is None else pd.DataFrame(np.frombuffer(sums, SUM_ROW))
                p = _back_off(*_threes(tokens), tokens[1], lower, factors[1], whole)[0]
                known, base = _other_words(tokens, vocabulary().unit)
                ids, of = np.unique(tokens[0], return_inverse=True)
                yield pd.DataFrame({"doc_id": ids, "n_tokens": 0, "n_known": np.bincount(of, known).astype(np.int64),
                                    "base_score": np.bincount(of, base), "score": np.bincount(of, np.log10(p))})

    plain = buckets.filter("bucket >= 0").select("block", "counts", F.lit(None).cast("binary").alias("sums"))
    if known.parts.any():
        across = Window.partitionBy("context")
        sums = (split.mapInPandas(triple_sums, f"{SUMS}, bucket long")
                .select("bucket", "context", *[F.sum(c).over(across).alias(c) for c in ("total", "kept", "lower")])
                .repartition("bucket").sortWithinPartitions("bucket").mapInPandas(_pack_sums, "bucket long, sums binary"))
        plain = plain.union(split.join(sums, "bucket").select("block", "counts", "sums"))
    parts = docs.mapInPandas(_base(vocabulary), PARTS).union(plain.mapInPandas(scores, PARTS))
    return parts.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
        F.sum("base_score").alias("base_score"), F.sum("score").alias("score"))
