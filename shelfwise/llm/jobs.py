"""Ready-to-run jobs of this subpackage: (spark, folder of tables) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (archives, benchmarks, embeddings, katz, language, repeats, secrets, shingles,
                           shards, sites, tokenize, toxicity, whitening)
from shelfwise.session import materialize, new_run_folder


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to Zstandard WARC files, read them back and list their records."""
    path = new_run_folder(spark, "archives")
    archives.write_archives(_table(spark, base_dir, "pages"), path)
    return (archives.read_archives(spark, path, keep_payload=False)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    codec = tokenize.codec(spark, tokenizer_file())
    return (_table(spark, base_dir, "documents").select("doc_id", codec.round_trip("text").alias("t"))
            .select("doc_id", F.size("t.token_ids").cast("long").alias("n_tokens"),
                    F.sha2(tokenize.ids_text("t.token_ids"), 256).alias("ids_sha256"),
                    F.sha2("t.decoded", 256).alias("decoded_sha256")))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document occurs in benchmark items, and in which."""
    documents = _table(spark, base_dir, "documents")
    found = benchmarks.contamination(documents, _table(spark, base_dir, "benchmark"))
    ids = F.coalesce(F.array_sort(F.col("item_ids").cast("array<string>")), F.array().cast("array<string>"))
    n_hit = F.coalesce(F.size("hit_words"), F.lit(0)).cast("long")
    return (documents.select("doc_id", F.size(benchmarks.words(F.col("text"))).cast("long").alias("n_words"))
            .join(found, "doc_id", "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
                    F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated")))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds secrets: counts by pattern, and all spans."""
    documents = _table(spark, base_dir, "documents")
    spans = F.coalesce("spans", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>"))
    n = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return (documents.select("doc_id").join(secrets.secrets_by_document(documents), "doc_id", "left")
            .select("doc_id", n(0).alias("n_assign"), n(1).alias("n_access"), n(2).alias("n_hex"),
                    F.sha2(secrets.spans_text(F.filter(spans, lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
                    secrets.spans_text(spans).alias("spans")))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the three quarters that aren't held out."""
    documents = _table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    network = language.learn(documents.filter(~held_out))
    return (language.identify(documents.select("doc_id", "text"), network)
            .select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score"))


def embedding_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and components of all vectors with the same label that nearly point the same way."""
    return embeddings.near_duplicates(_table(spark, base_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return shingles.near_duplicates(_table(spark, base_dir, "documents"))


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that earlier documents hold."""
    return (repeats.remove_repeats(_table(spark, base_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document by a model of those that aren't held out, one in seven."""
    documents = _table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = katz.score(documents, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is good, and toxic, from its text, its source and the source's part in its language.

    Those that are likely good and not toxic are kept.
    """
    documents = _table(spark, base_dir, "documents")
    labels = sites.draw_labels(_table(spark, base_dir, "labels").select("doc_id", "quality", "toxic"))
    labelled = materialize(documents.select("doc_id", "text").join(F.broadcast(labels), "doc_id"), "labelled-documents")
    good = sites.score(documents, sites.learn(labelled), "source", "lang")
    toxic = sites.score(documents, toxicity.learn(labelled), "source", "lang", toxicity.chances)
    return (good.join(toxic.select("doc_id", F.col("score").alias("toxicity")), "doc_id")
            .withColumn("kept", (F.col("score") >= 0.5) & (F.col("toxicity") < 0.5)))


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shuffle all documents into 16 shards of equal row counts, and list what the shards hold."""
    path = new_run_folder(spark, "shards")
    shards.write_shards(_table(spark, base_dir, "documents"), path)
    text = F.coalesce("record.text", F.lit(""))
    return spark.read.parquet(path).select(
        "record.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four leading whitened coordinates of every usable vector, one row each."""
    white = whitening.whiten(_table(spark, base_dir, "embeddings"))
    return (white.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("i", "c"))
            .select("vec_id", (F.col("i") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
                    "c.whitened", "c.explained", "identity_error"))
