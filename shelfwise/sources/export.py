"""Exports for review and loads into external databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Blanks around values stay, and a quote inside a value is doubled.
_AS_WRITTEN = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header row, replacing an earlier export at ``path``.

    NULL becomes an empty field; an empty string is written as ``""`` so the
    two stay distinguishable when read back.
    """
    (df.write.mode("overwrite").option("header", True).option("nullValue", "")
     .option("emptyValue", '""').options(**_AS_WRITTEN).csv(path))


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back as text columns under its header row.

    An unquoted empty field reads as NULL and a quoted ``""`` as the empty
    string, mirroring :func:`export_csv`.
    """
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("nullValue", "\u0000").option("emptyValue", "").option("multiLine", True)
            .options(**_AS_WRITTEN).csv(path))


def export_json(df: DataFrame, path: str) -> None:
    """Write one JSON object per row, NULLs included, in place of an earlier export."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               batch_size: int = 10_000, num_partitions: int | None = None,
               properties: dict[str, str] | None = None) -> None:
    """Load ``df`` into a relational table over JDBC in batches of ``batch_size`` rows.

    Each Spark task opens its own connection and inserts its partition;
    ``num_partitions`` caps the number of concurrent connections.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = out.write.mode(mode).option("batchsize", str(batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.jdbc(url, table)


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, num_partitions: int = 8,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a relational table back, split into ranges of a numeric column when given."""
    reader = spark.read
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        return reader.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=num_partitions)
    return reader.jdbc(url, table)
