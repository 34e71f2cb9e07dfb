"""Declared schemas of the inputs and readers that enforce them.

Raw sales are read as delivered: ids, dates and amounts stay text, because
the quality rules must see the original values.  Masters are read with
their declared types and their keys are checked before any job uses them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(5, 2)

STORES_SCHEMA = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("store_city", T.StringType()),
    T.StructField("store_region", T.StringType()),
    T.StructField("opening_date", T.DateType()),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("unit_price", MONEY),
    T.StructField("current_stock_level", T.LongType()),
])

CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("loyalty_status", T.StringType()),
    T.StructField("total_loyalty_points", T.LongType()),
    T.StructField("last_purchase_date", T.DateType()),
    T.StructField("segment_id", T.StringType()),
])

PROMOTIONS_SCHEMA = T.StructType([
    T.StructField("promotion_id", T.StringType()),
    T.StructField("promotion_name", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("discount_percentage", RATE),
    T.StructField("applicable_category", T.StringType()),
])

LOYALTY_RULES_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("rule_name", T.StringType()),
    T.StructField("points_per_unit_spend", RATE),
    T.StructField("min_spend_threshold", MONEY),
    T.StructField("bonus_points", T.LongType()),
])

RAW_HEADER_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("total_amount", T.StringType()),
    T.StructField("store_city", T.StringType()),
    T.StructField("store_region", T.StringType()),
    T.StructField("load_timestamp", T.TimestampType()),
])

RAW_LINE_SCHEMA = T.StructType([
    T.StructField("line_item_id", T.LongType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("promotion_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("line_item_amount", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("load_timestamp", T.TimestampType()),
])

INVENTORY_SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("stock_level", T.LongType()),
])

MASTER_SCHEMAS = {
    "stores": STORES_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "customer_details": CUSTOMERS_SCHEMA,
    "promotion_details": PROMOTIONS_SCHEMA,
    "loyalty_rules": LOYALTY_RULES_SCHEMA,
}

SCHEMAS = dict(MASTER_SCHEMAS,
               store_sales_header=RAW_HEADER_SCHEMA,
               store_sales_line_items=RAW_LINE_SCHEMA,
               inventory_snapshots=INVENTORY_SNAPSHOT_SCHEMA)


class MasterKeyError(ValueError):
    """A master table has a NULL or repeated key."""


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and give them the declared types.

    Columns missing from the input become NULL; extra input columns are
    dropped.  Conversions use ``try_cast`` so one bad value cannot abort a
    load: it becomes NULL and the quality rules see it.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            source = df[field.name]
            if df.schema[field.name].dataType != field.dataType:
                source = source.try_cast(field.dataType)
            cols.append(source.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """All records of CSV files with a header row, every column as text.

    Records, not lines: a quoted field may hold line breaks.  Fields keep every
    other byte as well, blanks at either end included.  A record that ends
    early has NULL in the missing columns, and empty text is NULL too.  Files
    whose header names other columns stop the load.

    A file is read by one task, since only its beginning tells what is quoted;
    a large delivery should come in many files.
    """
    rows = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("enforceSchema", False).option("inferSchema", False).csv(path))
    return rows.select([F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in rows.columns])


def read_table(spark: SparkSession, base_dir: str, name: str,
               fmt: str = "parquet") -> DataFrame:
    """Read one delivered table from ``base_dir`` and conform it to its schema.

    Parquet is the normal delivery.  CSV columns are bound by the names in
    the header row, not by position.
    """
    if fmt == "parquet":
        df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    elif fmt == "csv":
        df = read_csv(spark, f"{base_dir.rstrip('/')}/{name}")
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return conform(df, SCHEMAS[name])


def read_raw_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw sales headers exactly as delivered, trailing columns included."""
    return read_table(spark, base_dir, "store_sales_header")


def read_raw_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw sales lines exactly as delivered, trailing columns included."""
    return read_table(spark, base_dir, "store_sales_line_items")


def key_problems(df: DataFrame, key: str) -> DataFrame:
    """One row per NULL or repeated value of ``key`` (empty when the key is sound)."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col(key).isNull() | (F.col("rows") > 1)))


def check_master_keys(masters: dict[str, DataFrame]) -> None:
    """Stop the run when any master's first column is NULL or repeats.

    Each check is one grouped aggregate over the master's key column,
    with partial aggregation before the shuffle; only the offending keys
    (at most a handful of rows) come back to the driver.
    """
    for name, df in masters.items():
        key = df.columns[0]
        bad = key_problems(df, key).limit(5).collect()
        if bad:
            raise MasterKeyError(
                f"{name}.{key} must be unique and non-NULL; offending keys: "
                + ", ".join(f"{r[key]!r} x{r['rows']}" for r in bad))


@dataclass
class Masters:
    """The five master tables of one load."""

    stores: DataFrame
    products: DataFrame
    customers: DataFrame
    promotions: DataFrame
    loyalty_rules: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"stores": self.stores, "products": self.products,
                "customer_details": self.customers,
                "promotion_details": self.promotions,
                "loyalty_rules": self.loyalty_rules}


def read_masters(spark: SparkSession, base_dir: str, check_keys: bool = False,
                 fmt: str = "parquet") -> Masters:
    """Read the five masters with their declared schemas.

    A missing table raises (Spark reports the absent path).  With
    ``check_keys`` the run stops on a NULL or repeated master key.
    """
    m = Masters(
        stores=read_table(spark, base_dir, "stores", fmt),
        products=read_table(spark, base_dir, "products", fmt),
        customers=read_table(spark, base_dir, "customer_details", fmt),
        promotions=read_table(spark, base_dir, "promotion_details", fmt),
        loyalty_rules=read_table(spark, base_dir, "loyalty_rules", fmt),
    )
    if check_keys:
        check_master_keys(m.as_dict())
    return m
