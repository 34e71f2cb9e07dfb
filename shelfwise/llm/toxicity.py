"""Insulting or hateful texts, told by single words.

Words are hashed.  Only those that toxic texts hold more or less often than
others, beyond chance, take part in the classifier; the many rare words of a
sample would otherwise explain its labels without telling anything about new texts.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import DataFrame

from shelfwise.llm import sites

BUCKETS = 1 << 15
# Standard deviations by which a word's share of toxic texts must differ; few of all buckets do so by chance.
BEYOND_CHANCE = 4
STEPS = 200


def _words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Number of the text and bucket of each distinct word."""
    buckets = [{zlib.crc32(w.encode()) % BUCKETS for w in set(re.findall(r"\w+", (t or "").lower()))} for t in texts]
    return (np.repeat(np.arange(len(texts)), [len(b) for b in buckets]),
            np.fromiter((b for found in buckets for b in found), np.int64))


def fit(texts: list[str | None], toxic: np.ndarray) -> np.ndarray:
    """A weight for each bucket, and the intercept, of a logistic regression."""
    text, word = _words(texts)
    share, n = toxic.mean(), np.bincount(word, minlength=BUCKETS)
    differs = np.bincount(word, toxic[text], BUCKETS) - n * share
    telling = np.abs(differs) > BEYOND_CHANCE * np.sqrt(n * share * (1 - share) + 1)
    text, word = text[telling[word]], word[telling[word]]
    w, m, v = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for step in range(1, STEPS + 1):  # Adam, with a little shrinkage
        error = (1 / (1 + np.exp(-np.bincount(text, w[word], len(texts)) - w[-1])) - toxic) / len(texts)
        g = np.append(np.bincount(word, error[text], BUCKETS), error.sum()) + 1e-4 * w
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= 0.05 * m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return w


def learn(labelled: DataFrame) -> np.ndarray:
    """Fit to ``text`` and ``toxic`` (1 toxic, 0 not) of a sample.  Without any labels, no text counts as toxic."""
    texts, toxic = sites.sample(labelled, "toxic")
    return fit(texts, toxic) if texts else np.append(np.zeros(BUCKETS), -20.0)


def chances(texts: list[str | None], weights: np.ndarray) -> np.ndarray:
    """How likely each text is toxic, from its words alone."""
    text, word = _words(texts)
    return 1 / (1 + np.exp(-np.bincount(text, weights[word], len(texts)) - weights[-1]))
