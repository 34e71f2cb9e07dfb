"""Tables that grow batch by batch and can be asked for single keys.

Layout: ``<layer>/<table>/batch_id=N/bucket=K``.  Each batch has a folder of its
own, so a replayed batch replaces its rows and nothing else.  Within it, rows
lie in buckets by a hash of their key, so a look-up of some keys reads their
buckets only.  More buckets make a look-up finer and the files smaller; a
table keeps the number it began with.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources.warehouse import Warehouse

PLACE = [T.StructField("batch_id", T.LongType()), T.StructField("bucket", T.IntegerType())]


@dataclass
class KeyedLog:
    """Rows of one table by ``key``; a NULL key belongs to no other row."""

    wh: Warehouse
    layer: str
    table: str
    key: str
    schema: str | T.StructType
    buckets: int = 16

    @property
    def path(self) -> str:
        return self.wh.table_path(self.layer, self.table)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _columns(self) -> T.StructType:
        return self.schema if isinstance(self.schema, T.StructType) else T.StructType.fromDDL(self.schema)

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Make ``rows`` the batch's only content and return them read back."""
        columns, path = self._columns(), f"{self.path}/batch_id={batch_id}"
        (rows.select(*columns.names, self._bucket().alias("bucket")).repartition("bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(path))
        return self.wh.spark.read.schema(columns).parquet(path).select(*columns.names)

    def read(self, keys: DataFrame | None = None, before: int | None = None, keys_of: int | None = None) -> DataFrame:
        """All rows with their ``batch_id``, or those of ``keys``, or of batches ``before`` one.

        Where ``keys`` are all those of one batch of this log, ``keys_of`` names it.
        """
        schema = T.StructType(self._columns().fields + PLACE)
        if not any(before is None or batch < before for batch in self.wh.partitions(self.path)):
            # Spark reads nothing that is only looked up in an empty frame.
            return self.wh.spark.createDataFrame([], schema).drop("bucket").filter(F.lit(False))
        rows = self.wh.spark.read.schema(schema).parquet(self.path)
        if before is not None:
            rows = rows.filter(F.col("batch_id") < before)
        if keys is not None:
            if keys_of is not None:
                touched = self.wh.partitions(f"{self.path}/batch_id={keys_of}")
            else:  # At most one number per bucket comes to the driver.
                touched = [r[0] for r in keys.select(self._bucket()).distinct().collect()]
            rows = rows.filter(F.col("bucket").isin(touched)).join(keys.select(self.key), self.key, "left_semi")
        return rows.select(*self._columns().names, "batch_id")

    def latest(self, keys: DataFrame | None = None, before: int | None = None) -> DataFrame:
        """The rows that each key had in its last batch; rows without a key all stay."""
        rows = self.read(keys, before)
        newest = rows.groupBy(self.key).agg(F.max("batch_id").alias("_newest"))
        old = (rows[self.key] == newest[self.key]) & (rows["batch_id"] < newest["_newest"])
        return rows.join(newest, old, "left_anti").drop("batch_id")
