"""Held-out labels are predicted, small sites are drawn towards the rest, and odd rows have a score."""

import os

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm import sites


def test_held_out_labels(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents = spark.read.parquet(f"{base}/documents.parquet")
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "quality")
    weights = sites.learn(documents.join(labels.filter("doc_id % 3 != 0"), "doc_id"))
    rows = sites.score(documents, weights, "source", "lang").join(labels.filter("doc_id % 3 = 0"), "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert len(bad) > 5 and np.mean(np.array(good) >= 0.5) > 0.97 and np.mean(np.array(bad) < 0.5) > 0.8


def test_shrinkage_and_odd_rows(spark):
    # Texts made up for the test: words are good, signs are not.
    good, bad = "some plain words in a row", "### %%% ###"
    w = sites.fit([good, bad] * 50, np.array([1.0, 0.0] * 50))
    rows = [(i, bad if i % 10 else good, "spam", "a") for i in range(200)] + [(1000 + i, good, "fine", "b") for i in range(200)]
    rows += [(2000, bad, "small", "a"), (3000, None, None, None), (3001, "", "fine", None), (3002, good * 9999, None, "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, host string, p string")
    got = {r.doc_id: r for r in sites.score(df, w, "host", "p").collect()}
    assert len(got) == len(rows)
    assert got[1].site_share < 0.25 < got[2000].site_share < 0.75 < got[1000].site_share
    assert all(0 <= r.score <= 1 for r in got.values())
    assert sites.score(df.limit(0), w, "host", "p").count() == 0
    assert not sites.learn(df.limit(0).withColumn("quality", F.lit(1))).any()
