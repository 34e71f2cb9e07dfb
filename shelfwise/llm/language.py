"""Language identification by a bidirectional gated recurrent network over bytes.

A text is cut into windows of bytes.  In each window one network reads
forward and one backward; together they give every byte a probability for
each language.  A document's probabilities are the means over all its bytes,
so every part of the text counts, however long it is.

The network is trained by backpropagation through time in numpy, on a bounded
sample of labelled documents; applying it is a plain pass over the documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 64  # bytes; a window's ends are the only places that lack context
HIDDEN = 8
BATCH = 4096  # windows that are read side by side

# The sample: this many labelled documents of each language at most.
SAMPLE_DOCUMENTS = 120
PASSES = 8
STEPS = 500  # at least; a small sample is passed more often

UNKNOWN = "und"


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Reader:
    """One direction: a gated recurrent unit whose input weights are looked up by byte."""

    def __init__(self, rng: np.random.Generator):
        self.byte = rng.normal(0, 0.3, (256, 3 * HIDDEN)).astype(np.float32)
        self.state = rng.normal(0, HIDDEN ** -0.5, (HIDDEN, 3 * HIDDEN)).astype(np.float32)

    def read(self, x: np.ndarray, order: range, trace: list | None = None) -> np.ndarray:
        """States after each byte of ``x`` (time first), read in ``order``."""
        h = np.zeros((x.shape[1], HIDDEN), np.float32)
        states = np.empty((len(x), *h.shape), np.float32)
        for t in order:
            a, c = np.take(self.byte, x[t], axis=0), h @ self.state
            gates = sigmoid(a[:, :2 * HIDDEN] + c[:, :2 * HIDDEN])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(a[:, 2 * HIDDEN:] + r * c[:, 2 * HIDDEN:])
            if trace is not None:
                trace.append((t, h, c[:, 2 * HIDDEN:], z, r, new))
            h = new + z * (h - new)
            states[t] = h
        return states

    def gradients(self, x: np.ndarray, trace: list, d_states: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time; ``d_states`` is the loss by each state."""
        d_state, d_input = np.zeros_like(self.state), np.empty((*x.shape, 3 * HIDDEN), np.float32)
        d_h = np.zeros(d_states.shape[1:], np.float32)
        for t, h, c_new, z, r, new in reversed(trace):
            d_h = d_h + d_states[t]
            d_new = d_h * (1 - z) * (1 - new * new)
            d_z, d_r = d_h * (h - new) * z * (1 - z), d_new * c_new * r * (1 - r)
            d_input[t] = np.concatenate([d_z, d_r, d_new], axis=1)
            d_c = np.concatenate([d_z, d_r, d_new * r], axis=1)
            d_state += h.T @ d_c
            d_h = d_h * z + d_c @ self.state.T
        seen = np.zeros((x.size, 256), np.float32)
        seen[np.arange(x.size), x.ravel()] = 1
        return [seen.T @ d_input.reshape(x.size, -1), d_state]


class LanguageNetwork:
    """Probabilities of languages for every byte."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.forward, self.backward = Reader(rng), Reader(rng)
        self.out = rng.normal(0, 0.3, (2 * HIDDEN, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.forward.byte, self.forward.state, self.backward.byte, self.backward.state, self.out, self.bias]

    def label(self, x: np.ndarray, traces: tuple[list, list] | tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities (time, window, language), and the states that they come from."""
        ahead = self.forward.read(x, range(len(x)), traces[0])
        back = self.backward.read(x, range(len(x) - 1, -1, -1), traces[1])
        states = np.concatenate([ahead, back], axis=2)
        scores = states.reshape(-1, 2 * HIDDEN) @ self.out + self.bias
        p = np.exp(scores - scores.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        return p.reshape(*x.shape, -1), states

    def loss_gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy over all bytes that aren't padding, and its gradients."""
        traces: tuple[list, list] = [], []
        p, states = self.label(x, traces)
        real = (x > 0).astype(np.float32) / max(1, (x > 0).sum())
        loss = -(np.log(p[:, np.arange(len(y)), y] + 1e-12) * real).sum()
        d = p * real[..., None]
        d[:, np.arange(len(y)), y] -= real
        flat = d.reshape(-1, d.shape[2])
        d_states = (flat @ self.out.T).reshape(states.shape)
        return float(loss), [*self.forward.gradients(x, traces[0], d_states[..., :HIDDEN]),
                             *self.backward.gradients(x, traces[1], d_states[..., HIDDEN:]),
                             states.reshape(-1, 2 * HIDDEN).T @ flat, flat.sum(axis=0)]

    def train(self, texts: list[str], languages: list[str], seed: int = 0) -> "LanguageNetwork":
        windows, owner = cut([t.encode() for t in texts])
        x, y = windows.T, np.array([self.languages.index(lang) for lang in languages])[owner]
        rng, step = np.random.default_rng(seed), 0
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self.parameters()]
        for _ in range(max(PASSES, -(-STEPS * 256 // max(256, len(y))))):
            for part in np.array_split(rng.permutation(len(y)), max(1, len(y) // 256)):
                step += 1
                _, gradients = self.loss_gradients(x[:, part], y[part])
                for p, g, (m, v) in zip(self.parameters(), gradients, moments):  # Adam
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= 0.02 * m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return self

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities over each text's bytes; zeros for an empty text."""
        windows, owner = cut(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for a in range(0, len(windows), BATCH):
            x = np.ascontiguousarray(windows[a:a + BATCH].T)
            p, _ = self.label(x)
            np.add.at(sums, owner[a:a + BATCH], np.einsum("twl,tw->wl", p, (x > 0).astype(np.float32)))
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-12)


def cut(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Windows of all texts, padded with zeros, and the text that each belongs to."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts], np.int64)
    starts = np.concatenate([[0], np.cumsum(counts)]) * WINDOW
    flat = np.zeros(starts[-1], np.uint8)
    for text, start in zip(texts, starts):
        flat[start:start + len(text)] = np.frombuffer(text, np.uint8)
    return flat.reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), counts)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def learn(labelled: DataFrame, seed: int = 0) -> LanguageNetwork | None:
    """Train on whole texts with a ``lang``: up to SAMPLE_DOCUMENTS different ones of each language, drawn by a hash.

    Rows without a language or a letter are left out; NULL if none remains.
    """
    drawn = F.xxhash64("text")
    rows = labelled.filter(F.col("lang").isNotNull() & has_letter(F.col("text"))).select("lang", "text", drawn.alias("drawn"))
    # One row per language.  Counting different texts keeps a language of many copies from being missed.
    shares = rows.groupBy("lang").agg((F.lit(2 * SAMPLE_DOCUMENTS * 2 ** 30) / F.approx_count_distinct("drawn")).alias("share"))
    few = rows.join(shares, "lang").filter(F.pmod("drawn", F.lit(2 ** 30)) < F.col("share"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("drawn"))
    sample = (few.groupBy("lang", "drawn").agg(F.first("text").alias("text"))
              .withColumn("place", place).filter(F.col("place") <= SAMPLE_DOCUMENTS).select("lang", "text").collect())
    if not sample:
        return None
    network = LanguageNetwork(sorted({r.lang for r in sample}), seed)
    return network.train([r.text for r in sample], [r.lang for r in sample], seed)


def identify(documents: DataFrame, network: LanguageNetwork | None) -> DataFrame:
    """Adds ``language`` (struct of ``lang`` and ``score``, the mean probability) from ``text`` alone.

    A NULL text, one without a letter, and any text where there was nothing to
    learn from, is ``und`` with score 0.
    """
    @F.pandas_udf("lang string, score double")
    def predicted(text: pd.Series) -> pd.DataFrame:
        p = network.predict([t.encode() for t in text])
        return pd.DataFrame({"lang": np.array(network.languages, object)[p.argmax(axis=1)], "score": p.max(axis=1)})

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if network is None:
        return documents.withColumn("language", nothing)
    found = predicted.asNondeterministic()(F.coalesce("text", F.lit("")))
    return (documents.withColumn("language", found)
            .withColumn("language", F.when(has_letter(F.col("text")), F.col("language")).otherwise(nothing)))
