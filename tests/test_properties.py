"""Brute-force, round-trip and restart checks of the building blocks and jobs."""

import datetime as dt
import random
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.functions.numbering import consecutive_index
from shelfwise.functions.ranks import values_at_positions
from shelfwise.operators import segments
from shelfwise.plans import ingest as ingest_plan
from shelfwise.plans import nightly
from shelfwise.sources import export
from shelfwise.sources.warehouse import Warehouse
from tests.compare import data_dir
from tests.fixture import build, inputs

RUN_TS = dt.datetime(2026, 1, 1, 2, 0, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("n,seed", [(1, 1), (7, 2), (50, 3), (333, 4), (2000, 5)])
def test_order_statistic_matches_sorting(spark, n, seed):
    rnd = random.Random(seed)
    # Heavy ties (many zeros) like real spend, plus a spread of other values.
    values = [0 if rnd.random() < 0.4 else rnd.randint(1, 50) * 7 for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    wanted = sorted({0, n // 3, n // 2, n - 1})
    pos = spark.createDataFrame([(str(p), p) for p in wanted], "_key string, _pos long")
    got = {r["_pos"]: r["value"] for r in values_at_positions(df, "v", pos, buckets=8).collect()}
    ordered = sorted(values)
    assert got == {p: ordered[p] for p in wanted}


@pytest.mark.parametrize("n", [1, 10, 50, 999])
def test_spend_threshold_brute_force(spark, n):
    rnd = random.Random(n)
    vals = [D(rnd.randint(0, 3) * rnd.randint(0, 20000)) / 100 for _ in range(n)]
    rfm = spark.createDataFrame([(f"C{i}", v) for i, v in enumerate(vals)],
                                "customer_id string, monetary_value decimal(28,2)")
    exact = segments.spend_threshold(rfm).first()
    want = sorted(vals, reverse=True)[int(n * 0.1)]
    assert (exact.customers, exact.spend_threshold) == (n, want)
    approx = segments.approx_spend_threshold(rfm).first().spend_threshold
    desc = sorted(vals, reverse=True)
    positions = [i for i, v in enumerate(desc) if v == approx]
    assert positions and min(abs(p - int(n * 0.1)) for p in positions) <= 0.01 * n


def test_consecutive_index_is_a_permutation_in_order(spark):
    rows = [(i % 17, i) for i in range(500)]
    df = spark.createDataFrame(rows, "a long, b long").repartition(5)
    out = consecutive_index(df, [F.col("a"), F.col("b")], "k", num_partitions=4).collect()
    got = sorted((r.k, r.a, r.b) for r in out)
    assert [g[0] for g in got] == list(range(500))
    assert [(g[1], g[2]) for g in got] == sorted((a, b) for a, b in rows)


def test_split_keeps_sums_per_source_row(spark):
    base = data_dir("odd")
    raw = jobs.typed_sales_lines(spark, base)
    multi = (raw.filter(F.col("product_id").contains(",") & F.col("line_item_id").isNotNull())
             .groupBy("line_item_id").count().filter("count = 1").join(raw, "line_item_id"))
    sources = {r.line_item_id: r for r in multi.collect()}
    assert sources
    parts = {}
    for r in jobs.split_products_allocate(spark, base).collect():
        if r.line_item_id is not None and r.line_item_id // 1000 in sources:
            parts.setdefault(r.line_item_id // 1000, []).append(r)
    for lid, src in sources.items():
        pieces = parts[lid]
        assert len(pieces) == src.product_id.count(",") + 1
        if src.quantity is not None:
            assert sum(p.quantity for p in pieces) == src.quantity
            assert max(p.quantity for p in pieces) - min(p.quantity for p in pieces) <= 1
        if src.amount is not None:
            assert sum(p.amount for p in pieces) == src.amount
            assert all(p.promotion_id is None for p in pieces)


def test_ingest_law_on_odd_data(spark):
    for r in jobs.ingest_sales(spark, data_dir("odd")).collect():
        assert r.input_rows == r.staged + r.quarantined + r.held


def test_rerun_into_same_warehouse_changes_nothing(spark):
    t = build(spark)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    first = nightly.run_ingest(wh, inputs(t), RUN_TS)
    q1 = sorted(map(tuple, first.quarantined_headers.collect()))
    s1 = sorted(map(tuple, first.staged_lines.collect()))
    second = nightly.run_ingest(wh, inputs(t), RUN_TS + dt.timedelta(days=1))
    assert sorted(map(tuple, second.quarantined_headers.collect())) == q1
    assert sorted(map(tuple, second.staged_lines.collect())) == s1


def test_loyalty_replay_never_awards_twice(spark):
    t = build(spark)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    staged = ingest_plan.ingest(inputs(t)).staged_headers

    def run(batch):
        ledger, bal = nightly.run_loyalty(wh, staged, t["customers"], t["rules"], batch)
        return ledger.count(), dict(map(tuple, bal.select("customer_id", "total_loyalty_points").collect()))

    first = run("b1")
    replay = run("b1")
    later = run("b2")
    assert first == replay == later == (3, {"U1": 205, "U2": 30, "U3": 40, "U4": 0})


def test_csv_export_round_trip(spark):
    t = build(spark)
    folder = tempfile.mkdtemp(prefix="csv-")
    df = t["customers"]
    export.export_csv(df, folder + "/c")
    back = export.read_exported_csv(spark, folder + "/c")
    assert back.count() == df.count()
    u2 = back.filter("customer_id = 'U2'").first()
    assert u2.first_name == "" and u2.last_purchase_date is None


def test_plans_stay_in_the_jvm_and_prune_columns(spark):
    base = data_dir("sf0.001")
    for name in ["top_promotions", "customer_segments", "inventory_analysis", "validate_lines"]:
        plan = getattr(jobs, name)(spark, base)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name
    plan = jobs.top_promotions(spark, base)._jdf.queryExecution().executedPlan().toString()
    # Trailing delivery columns never used by the query are pruned from the scans.
    assert "store_city" not in plan and "store_region" not in plan
