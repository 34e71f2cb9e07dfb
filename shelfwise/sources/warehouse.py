"""A folder of layered tables where every write publishes a new version.

Layout: ``<root>/<layer>/<table>/v000001/`` (Parquet, with Spark's
``_SUCCESS`` marker).  A version counts only once its ``_SUCCESS`` marker
exists, so readers never see a half-written table, and a job never
overwrites files it is reading: it writes the next version instead.
Append-style tables (ledger, outbox, quarantine history) are partitioned by
batch, each in a folder of its own, so replaying a batch replaces exactly
that batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _committed_versions(spark: SparkSession, table_path: str) -> list[int]:
    fs, hpath = _fs(spark, table_path)
    if not fs.exists(hpath):
        return []
    versions = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            marker = status.getPath().suffix("/_SUCCESS")
            if fs.exists(marker):
                versions.append(int(name[1:]))
    return sorted(versions)


def _all_versions(spark: SparkSession, table_path: str) -> list[int]:
    fs, hpath = _fs(spark, table_path)
    if not fs.exists(hpath):
        return []
    return sorted(int(s.getPath().getName()[1:]) for s in fs.listStatus(hpath)
                  if s.isDirectory() and s.getPath().getName()[1:].isdigit())


@dataclass
class Warehouse:
    """Layered, versioned tables below ``root`` (shared storage on a cluster)."""

    spark: SparkSession
    root: str

    def table_path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def exists(self, layer: str, table: str) -> bool:
        return bool(_committed_versions(self.spark, self.table_path(layer, table)))

    def has_folder(self, layer: str, table: str) -> bool:
        fs, hpath = _fs(self.spark, self.table_path(layer, table))
        return fs.exists(hpath)

    def partitions(self, path: str) -> list[int]:
        """Numbers that the partitions in this folder have; their names tell, so no row is read."""
        fs, hpath = _fs(self.spark, path)
        names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
        return sorted(int(name.partition("=")[2]) for name in names if "=" in name)

    def publish(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Write ``df`` as the next version of the table and return it read back."""
        base = self.table_path(layer, table)
        taken = _all_versions(self.spark, base)
        version = (taken[-1] + 1) if taken else 1
        path = f"{base}/v{version:06d}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def read(self, layer: str, table: str) -> DataFrame:
        """The latest committed version of a table."""
        base = self.table_path(layer, table)
        versions = _committed_versions(self.spark, base)
        if not versions:
            raise FileNotFoundError(f"no committed version of {layer}/{table} below {self.root}")
        return self.spark.read.parquet(f"{base}/v{versions[-1]:06d}")

    def read_or_none(self, layer: str, table: str) -> DataFrame | None:
        return self.read(layer, table) if self.exists(layer, table) else None

    def write_batch(self, df: DataFrame, layer: str, table: str, batch_id: str | int,
                    batch_col: str = "batch_id") -> DataFrame:
        """Replace one batch of a batch-partitioned table, all others stay.

        The batch's own folder is written, so a batch without rows leaves an
        empty file with the table's columns, and clears what it held before.
        """
        path = self.table_path(layer, table)
        df.drop(batch_col).write.mode("overwrite").parquet(f"{path}/{batch_col}={batch_id}")
        return self._batches(layer, table, batch_col)

    def read_batches(self, layer: str, table: str, batch_col: str = "batch_id") -> DataFrame | None:
        return self._batches(layer, table, batch_col) if self.has_folder(layer, table) else None

    def _batches(self, layer: str, table: str, batch_col: str) -> DataFrame:
        """All batches with their ids as text: an id such as ``007`` keeps its zeros."""
        path = self.table_path(layer, table)
        rows = self.spark.read.parquet(path)
        schema = T.StructType([T.StructField(f.name, T.StringType() if f.name == batch_col else f.dataType) for f in rows.schema])
        return self.spark.read.schema(schema).parquet(path)
