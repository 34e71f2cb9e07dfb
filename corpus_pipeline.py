"""Prepares documents for training in a row of stages, each written before the next one reads it.

A stage takes documents and returns those that it keeps, with the same columns;
where it changes a text, ``n_chars`` follows.  The last stage adds ``token_ids``.

Documents with a NULL or empty text have no language, so the first stage drops
them.  Other columns pass unchanged, whatever their names, but for one named
``token_ids``.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import benchmarks, jobs, language, secrets, shingles, tokenize
from shelfwise.session import new_run_folder

# Below this mean probability a text is in no language that was learned.  Short texts of a
# known language often stay under a half.
SURE_LANGUAGE = 0.35


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without letters, or in no known language, go; a missing ``lang`` is filled in."""
    # The row is kept whole, so a column of its own named ``language`` stays what it is.
    found = language.identify(docs.select("text", F.struct("*").alias("row")), language.learn(docs))
    kept = found.filter((F.col("language.lang") != language.UNKNOWN) & (F.col("language.score") >= SURE_LANGUAGE))
    lang = F.coalesce("row.lang", "language.lang").alias("lang")
    return kept.select([lang if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that nearly agree, the one with the smallest doc_id stays."""
    return shingles.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item go."""
    return benchmarks.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Secrets in texts give way to a placeholder."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the token ids of every text."""
    return docs.withColumn("token_ids", tokenize.codec(spark, jobs.tokenizer_file()).encode("text"))


STAGES = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", redact_secrets),
    ("BPE encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return what the last one gives."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
