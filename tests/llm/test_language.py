"""Gradients are right, held-out documents are recognised, and odd texts have a defined result."""

import os

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm import jobs, language


def test_gradients_equal_differences():
    rng = np.random.default_rng(2)
    network = language.LanguageNetwork(["a", "b", "c"], 1)
    x, y = rng.integers(0, 256, (6, 5)).astype(np.uint8), np.array([0, 1, 2, 1, 0])
    for reader in (network.forward, network.backward):
        reader.byte, reader.state = reader.byte.astype(float), reader.state.astype(float)
    _, gradients = network.loss_gradients(x, y)
    for p, g in zip(network.parameters(), gradients):
        for at in [tuple(rng.integers(0, n) for n in p.shape) for _ in range(4)] + [np.unravel_index(np.abs(g).argmax(), g.shape)]:
            kept, losses = p[at], []
            for step in (0.01, -0.01):
                p[at] = kept + step
                losses.append(network.loss_gradients(x, y)[0])
            p[at] = kept
            assert abs((losses[0] - losses[1]) / 0.02 - g[at]) < 2e-3


def test_windows_cover_whole_texts():
    texts = [b"", b"a" * 64, b"b" * 65, b"c"]
    windows, owner = language.cut(texts)
    assert owner.tolist() == [1, 2, 2, 3]
    assert [b"".join(w.tobytes() for w in windows[owner == i]).rstrip(b"\0") for i in range(4)] == texts


def test_held_out_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    lang = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, base).join(lang, "doc_id").filter("held_out and lang is not null and lang_pred != 'und'")
    n, right = found.agg(F.count("*"), F.sum((F.col("lang") == F.col("lang_pred")).cast("int"))).first()
    assert n > 100 and right / n > 0.97


def test_odd_texts(spark):
    # Sentences made up for the test.
    rows = [("the cat and the dog in the house " * 3, "en"), ("der Hund und die Katze über das Haus " * 3, "de")] * 40
    rows += [("no label", None), (None, "en"), ("123 ...", "en")]
    network = language.learn(spark.createDataFrame(rows, "text string, lang string"))
    assert network.languages == ["de", "en"]
    texts = [(None, 1), ("", 2), ("12 - %", 3), ("the house and the cat", 4), ("die Katze und das Haus " * 3000, 5)]
    df = spark.createDataFrame(texts, "text string, score int")
    found = {r.score: r.language for r in language.identify(df, network).collect()}
    assert [found[i].lang for i in range(1, 6)] == ["und", "und", "und", "en", "de"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.learn(df.limit(0).withColumn("lang", F.lit("en"))) is None
    assert {r.language.lang for r in language.identify(df, None).collect()} == {"und"}
