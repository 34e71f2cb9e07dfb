"""The stages keep clean documents and their columns, and drop or mend the others."""

import os

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import benchmarks, secrets


@pytest.fixture
def corpus(spark, tmp_path):
    """Documents of the small corpus with columns whose names the stages use themselves, and rows made up for the test."""
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = spark.read.parquet(f"{base}/documents.parquet")
    benchmark = spark.read.parquet(f"{base}/benchmark.parquet").limit(20)
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    item = max((r.text or "" for r in benchmark.collect()), key=len)
    first = documents.filter("lang = 'en' and length(text) > 1500").orderBy("doc_id").first()
    rows = [(90001, None), (90002, ""), (90003, "12 34 56"), (90004, first.text), (90005, f"{first.text[::-1]} {item}"),
            (90006, "The house was quiet that evening, and password: hunter2hunter2 was written on the wall beside the door."),
            (90007, " ".join(f"the{i} house and the {i % 97} river" for i in range(60_000)))]
    more = spark.createDataFrame(rows, "doc_id long, text string").select(
        "doc_id", "text", F.lit(None).cast("string").alias("lang"), F.lit("made up").alias("source"), F.length("text").cast(documents.schema["n_chars"].dataType).alias("n_chars"))
    own = {c: F.lit(c) for c in ("language", "_end", "_cuts", "_hit", "row", "quality")}
    documents.select("doc_id", "text", "lang", "source", "n_chars").union(more).withColumns(own).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path), own, first.doc_id


def test_pipeline(spark, corpus):
    folder, own, first = corpus
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert not rows.keys() & {90001, 90002, 90003, 90004, 90005}
    assert {first, 90006, 90007} <= rows.keys() and all(r.token_ids for r in rows.values())
    assert "hunter2" not in rows[90006].text and rows[90006].n_chars == len(rows[90006].text)
    assert all(r[c] == c for r in rows.values() for c in own)


def test_spans_keep_columns_of_any_name(spark):
    documents = spark.createDataFrame([(1, "a b c d", "x"), (2, None, "y")], "doc_id long, text string, _hit string")
    items = spark.createDataFrame([(1, "b c")], "item_id long, text string")
    assert sorted(map(tuple, benchmarks.remove_contaminated(documents, items, spans=True).collect())) == [(1, "a d", "x"), (2, None, "y")]


def test_empty_table(spark, corpus, tmp_path):
    folder, _, _ = corpus
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, folder)
    assert empty.count() == 0 and secrets.redact(empty.drop("token_ids")).count() == 0
