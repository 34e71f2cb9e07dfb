"""A hand-made delivery small enough to check every figure by hand.

All rows are made up for the tests.  Stores are S1 and S2; promotions X and
Y.  Line 3 names two products in one cell; T5 has the sentinel customer
and an unknown store; T6 is off by two cents; line 8 has no header.
"""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from shelfwise.plans.ingest import SalesInputs
from shelfwise.sources.tables import (CUSTOMERS_SCHEMA, LOYALTY_RULES_SCHEMA, PRODUCTS_SCHEMA,
                                      PROMOTIONS_SCHEMA, RAW_HEADER_SCHEMA, RAW_LINE_SCHEMA,
                                      STORES_SCHEMA)

LOAD = dt.datetime(2024, 3, 5, 1, 0, tzinfo=dt.timezone.utc)


def build(spark):
    stores = spark.createDataFrame([("S1", "One", None, None, None), ("S2", "Two", None, None, None)],
                                   STORES_SCHEMA)
    products = spark.createDataFrame([
        ("A", "Hammer", "Tools", D("10.00"), 0),
        ("B", "Saw", "Tools", D("20.00"), 5),
        ("C", "Bread", "Food", D("5.00"), 9)], PRODUCTS_SCHEMA)
    customers = spark.createDataFrame([
        ("U1", "Ada", "ada@example.com", "gold", 10, None, None),
        ("U2", "", "u2@example.com", "none", 0, None, None),
        ("U3", "Cy", "cy@example.com", "none", 40, dt.date(2024, 1, 3), None),
        ("U4", "Di", "di@example.com", "none", 0, None, None)], CUSTOMERS_SCHEMA)
    promotions = spark.createDataFrame([
        ("X", "Promo X", None, None, D("10.00"), "ALL"),
        ("Y", "Promo Y", None, None, D("15.00"), "ALL")], PROMOTIONS_SCHEMA)
    rules = spark.createDataFrame([
        (1, "Base", D("1.00"), D("10.00"), 0),
        (2, "Plus", D("1.15"), D("100.00"), 20)], LOYALTY_RULES_SCHEMA)
    headers = spark.createDataFrame([
        ("T1", "U1", "S1", "2024-03-01 10:00:00", "100.00", None, None, LOAD),
        ("T2", "U1", "S1", "2024-03-02 10:00:00", "60.01", None, None, LOAD),
        ("T3", "U2", "S2", "2024-03-03 10:00:00", "30.00", None, None, LOAD),
        ("T4", "U2", "S2", "2024-03-03 11:00:00", "5.00", None, None, LOAD),
        ("T5", "INVALID", "S9", "2024-03-03 12:00:00", "10.00", None, None, LOAD),
        ("T6", "U1", "S1", "2024-03-04 10:00:00", "10.02", None, None, LOAD)], RAW_HEADER_SCHEMA)
    lines = spark.createDataFrame([
        (1, "T1", "A", None, 4, "40.00", None, None, LOAD),
        (2, "T1", "B", "X", 3, "60.00", None, None, LOAD),
        (3, "T2", "A,B", "X", 3, "60.00", None, None, LOAD),
        (4, "T3", "C", "Y", 6, "30.00", None, None, LOAD),
        (5, "T4", "C", "X", 1, "5.00", None, None, LOAD),
        (6, "T5", "A", None, 1, "10.00", None, None, LOAD),
        (7, "T6", "A", None, 1, "10.00", None, None, LOAD),
        (8, "T9", "A", None, 1, "10.00", None, None, LOAD)], RAW_LINE_SCHEMA)
    return dict(stores=stores, products=products, customers=customers, promotions=promotions,
                rules=rules, headers=headers, lines=lines)


def inputs(t) -> SalesInputs:
    return SalesInputs(t["headers"], t["lines"], t["stores"], t["products"], t["customers"])


def rows(df, *cols, order=None):
    order = order or cols
    return [tuple(r) for r in df.select(*cols).orderBy(*[F.col(c).asc_nulls_last() for c in order]).collect()]
