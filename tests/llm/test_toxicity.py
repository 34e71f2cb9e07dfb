"""Toxic documents are told by labels of others, and are not kept."""

import os

from shelfwise.llm import jobs, toxicity


def test_held_out_toxic_documents_are_not_kept(spark, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    spark.read.parquet(f"{base}/documents.parquet").join(labels.select("doc_id"), "doc_id").write.parquet(f"{tmp_path}/documents.parquet")
    labels.filter("doc_id % 3 != 0").write.parquet(f"{tmp_path}/labels.parquet")
    rows = jobs.document_quality(spark, str(tmp_path)).join(labels.filter("doc_id % 3 = 0 and quality = 1"), "doc_id").collect()
    toxic, fine = ([r.kept for r in rows if r.toxic == t] for t in (1, 0))
    assert len(toxic) > 80 and sum(toxic) < 0.35 * len(toxic)
    assert sum(fine) > 0.95 * len(fine)


def test_without_labels_nothing_is_toxic(spark):
    none = toxicity.learn(spark.createDataFrame([("some text", None)], "text string, toxic int"))
    assert (toxicity.chances(["some text", "", None], none) < 0.01).all()
