"""Session settings the jobs are written for, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall time, ANSI SQL and adaptive execution,
# which re-plans joins from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app_name: str = "shelfwise",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    ``spark.checkpoint.dir`` wins; without it the context's own checkpoint
    folder is used as it is.  Jobs write their durable tables below it, so an
    executor lost mid-job never takes a needed intermediate with it.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach, or pass an explicit warehouse path")
    if not context.getCheckpointDir():
        # Spark makes a new folder below the given one at each call, so set it once only.
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df, label: str = "table"):
    """Write ``df`` once as Parquet below the checkpoint root and return it read back.

    This cuts the lineage like ``checkpoint()`` but keeps the data columnar,
    so later readers get vectorised scans with column pruning and filter
    pushdown.  The folder lives on the shared storage the cluster names.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, f"materialized-{label}")
    df.write.parquet(path)
    return spark.read.parquet(path)
