"""Document quality from the text and from the site that it comes from.

A classifier looks at each text alone.  What it finds is then summed up by host
and by section of the host, and each section's share of good documents is
estimated by empirical Bayes: drawn towards its host, as the host is towards
all documents, the more so the fewer documents there are.  A document's final
score takes this share as its prior.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialize

# The classifier is fitted to this many labelled documents at most.
SAMPLE_DOCUMENTS = 4_000
STEPS = 400


def features(texts: list[str | None]) -> np.ndarray:
    """Shares of bytes (as roots), share of distinct words, and length, for each text."""
    rows = np.zeros((len(texts), 259))
    for row, text in zip(rows, texts):
        data = (text or "").encode()
        words = data.split()
        row[:256] = np.sqrt(np.bincount(np.frombuffer(data, np.uint8), minlength=256) / max(1, len(data)))
        row[256:] = len(set(words)) / max(1, len(words)), np.log1p(len(words)) / 10, 1
    return rows


def fit(texts: list[str | None], good: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression."""
    x, w = features(texts), np.zeros(259)
    m, v = np.zeros(259), np.zeros(259)
    for step in range(1, STEPS + 1):  # Adam, with a little shrinkage
        g = x.T @ (1 / (1 + np.exp(-x @ w)) - good) / max(1, len(good)) + 1e-4 * w
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= 0.1 * m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return w


def draw_labels(labels: DataFrame) -> DataFrame:
    """Up to SAMPLE_DOCUMENTS rows of ``labels``, drawn by a hash of ``doc_id``; small enough to broadcast.

    Labels are drawn before their texts are looked up, so no other text is moved.
    """
    share = int(1.2 * SAMPLE_DOCUMENTS / max(1, labels.count()) * 2 ** 30)
    return materialize(labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(2 ** 30)) < share).limit(SAMPLE_DOCUMENTS), "drawn-labels")


def sample(labelled: DataFrame, label: str) -> tuple[list[str | None], np.ndarray]:
    """Texts and labels of the rows with a label; ``labelled`` holds SAMPLE_DOCUMENTS rows at most."""
    rows = (labelled.filter(F.col(label).isNotNull()).select("text", F.col(label).alias("label"))
            .limit(SAMPLE_DOCUMENTS).collect())
    return [r.text for r in rows], np.array([r.label for r in rows], float)


def learn(labelled: DataFrame) -> np.ndarray:
    """Fit to ``text`` and ``quality`` (1 good, 0 not) of up to SAMPLE_DOCUMENTS rows.

    Rows without a label are left out.  Without any, all texts get even odds.
    """
    texts, good = sample(labelled, "quality")
    return fit(texts, good) if texts else np.zeros(259)


def chances(texts: list[str | None], weights: np.ndarray) -> np.ndarray:
    """How likely each text is good, from the text alone."""
    return 1 / (1 + np.exp(-features(texts) @ weights))


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, mean: float) -> float:
    """How many documents the prior is worth: from how much the groups' means differ beyond chance."""
    spread = F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - mean, F.lit(2)))
    k, n, between = groups.agg(F.count(F.lit(1)), F.sum("n"), spread).first()
    chance = mean * (1 - mean)
    if not n or k < 2 or n <= k:
        return 10.0
    beyond = (between - (k - 1) * chance) / n
    return float(np.clip(chance / max(beyond, 1e-9) - 1, 1.0, 1000.0))


def score(documents: DataFrame, weights: np.ndarray, host: str, section: str,
          chances: Callable[[list[str | None], np.ndarray], np.ndarray] = chances) -> DataFrame:
    """Per ``doc_id``: ``evidence`` (from the text alone), ``site_share`` and ``score``, the chance that it is good.

    ``host`` and ``section`` name columns of ``documents``; NULL is a site of
    its own.  A NULL text counts as an empty one.  ``doc_id`` must be unique.
    Another trait than being good is scored by its own ``chances`` and weights.
    """
    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            yield pd.DataFrame({"doc_id": docs.doc_id, "host": docs.host, "section": docs.section,
                                "p": chances(list(docs.text), weights)})

    texts = documents.select("doc_id", F.col(host).cast("string").alias("host"), F.col(section).cast("string").alias("section"), "text")
    judged = materialize(texts.mapInPandas(judge, "doc_id long, host string, section string, p double"), "judged")
    sections = materialize(judged.groupBy("host", "section").agg(F.count(F.lit(1)).alias("n"), F.sum("p").alias("good")), "sections")
    hosts = sections.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    mean = hosts.agg(F.coalesce(F.sum("good") / F.sum("n"), F.lit(0.5))).first()[0]
    of_host, of_section = _strength(hosts, mean), _strength(sections, mean)
    of_hosts = hosts.select(F.col("host").alias("_host"), F.col("n").alias("host_n"), F.col("good").alias("host_good"))
    shares = (sections.join(of_hosts, F.col("host").eqNullSafe(F.col("_host")))
              .select("_host", F.col("section").alias("_section"), "n", "good", "host_n", "host_good"))
    # The document itself is left out of its site, as its evidence counts anyway.
    host_share = (F.col("host_good") - F.col("p") + of_host * mean) / (F.col("host_n") - 1 + of_host)
    site_share = (F.col("good") - F.col("p") + of_section * host_share) / (F.col("n") - 1 + of_section)
    odds = _logit(F.col("p")) - _logit(F.lit(mean)) + _logit(F.col("site_share"))
    return (judged.join(shares, F.col("host").eqNullSafe(F.col("_host")) & F.col("section").eqNullSafe(F.col("_section")))
            .withColumn("site_share", site_share)
            .select("doc_id", F.col("p").alias("evidence"), "site_share", (1 / (1 + F.exp(-odds))).alias("score")))
