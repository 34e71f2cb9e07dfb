"""Scores equal those of a model counted in plain Python, and each context's probabilities add up to one."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import katz


def words_of(text):
    return [*(text or "").encode().lower().split(), None]


def plain_model(texts):
    """The same model over words themselves; returns the probability of a word after two others."""
    grams = [Counter(), Counter(), Counter()]
    for text in texts:
        w = words_of(text)
        for k in range(3):
            grams[k].update(zip(*[[None] * (k - i) + w[:len(w) - k + i] for i in range(k + 1)]))
    single = Counter({w: n for (w,), n in grams[0].items()})
    size = sum(single.values()) + len(single) + 1
    alone = lambda w: (single[w] + 1) / size
    after = [{}, {}, {}]
    left = [{}, {}, {}]
    for k in (1, 2):
        factors = katz.discounts(Counter(grams[k].values()))
        for gram, n in grams[k].items():
            after[k].setdefault(gram[:-1], []).append(gram)
            left[k][gram] = n * factors[n - 1] if n <= katz.CUTOFF else n
    weights = {}

    def p(*gram):
        k, context = len(gram) - 1, gram[:-1]
        if not k:
            return alone(*gram)
        if context not in after[k]:
            return p(*gram[1:])
        if context not in weights:
            n, kept = sum(grams[k][g] for g in after[k][context]), sum(left[k][g] for g in after[k][context])
            total = n + (kept >= n)
            weights[context] = total, (1 - kept / total) / (1 - sum(p(*g[1:]) for g in after[k][context]))
        total, weight = weights[context]
        return left[k][gram] / total if gram in left[k] else weight * p(*gram[1:])
    return single, size, after[2], p


@pytest.mark.parametrize("common, bucket", [(katz.COMMON, katz.BUCKET), (katz.COMMON, 300), (100, 500)])
def test_scores(spark, common, bucket):
    """With the usual sizes, with frequent words split over buckets, and with many rare words."""
    rng = random.Random(12)
    text = lambda: " ".join(rng.choices(["the", "The", "of", "é", "x", "rare%d" % rng.randrange(30), "now"], [9, 2, 6, 2, 2, 1, 1], k=rng.randint(0, 40)))
    rows = [(i, text()) for i in range(150)] + [(200, None), (201, " \n"), (202, "unheard of words"), (203, "the of " * 2000)]
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, word int").repartition(3)
    single, size, contexts, p = plain_model([t for i, t in rows if i % 3])
    for context in contexts:
        assert sum(p(*context, w) for w in [*single, "unknown"]) == pytest.approx(1)
    got = {r.doc_id: r for r in katz.score(df, F.col("doc_id") % 3 != 0, common, bucket).collect()}
    assert len(got) == len(rows)
    for i, t in rows:
        w = words_of(t)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(w), sum(x in single for x in w), sum(single.values()))
        assert got[i].base_score == pytest.approx(sum(math.log10((single[x] + 1) / size) for x in w))
        assert got[i].score == pytest.approx(sum(math.log10(p(*g)) for g in zip([None, None, *w], [None, *w], w)))


def test_no_documents(spark):
    assert katz.score(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).count() == 0
