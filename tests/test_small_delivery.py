"""Hand-checked figures on a tiny delivery, one test per stage of the nightly job."""

import datetime as dt
from decimal import Decimal as D

import pytest

from shelfwise.operators import inventory, loyalty, notifications, promotions, segments
from shelfwise.plans import ingest as ingest_plan
from tests.fixture import build, inputs, rows

RUN_TS = dt.datetime(2026, 1, 1, 2, 0, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def t(spark):
    return build(spark)


@pytest.fixture(scope="module")
def ing(t):
    return ingest_plan.ingest(inputs(t), run_ts=RUN_TS)


def test_split_allocates_units_and_cents(ing):
    got = rows(ing.normalized_lines.filter("transaction_id = 'T2'"),
               "line_item_id", "product_id", "promotion_id", "quantity", "amount")
    assert got == [(3000, "A", None, 2, D("30.00")), (3001, "B", None, 1, D("30.00"))]


def test_header_routing(ing):
    reasons = dict(rows(ing.validated_headers, "transaction_id", "rejection_reason"))
    assert reasons["T5"] == "REJECTED: Missing or NULL customer_id"
    assert reasons["T6"] == "REJECTED: Total amount mismatch"
    assert [k for k, v in reasons.items() if v is None] == ["T1", "T2", "T3", "T4"]


def test_line_routing(ing):
    assert [r[0] for r in rows(ing.staged_lines, "line_item_id")] == [1, 2, 4, 5, 3000, 3001]
    assert [r[0] for r in rows(ing.held_lines, "line_item_id")] == [6, 7]
    assert rows(ing.quarantined_lines, "line_item_id", "rejection_reason") == [
        (8, "REJECTED: Invalid transaction_id")]


def test_law_input_equals_staged_quarantined_held(ing):
    for r in ing_counts(ing):
        assert r.input_rows == r.staged + r.quarantined + r.held


def ing_counts(ing):
    return ingest_plan.ingest_counts(ing).collect()


def test_promotion_lift_and_rank(t, ing):
    lift = promotions.promotion_lift(
        promotions.promoted_sales(ing.staged_lines, t["products"], t["promotions"]),
        promotions.baseline_sales(ing.staged_lines, t["products"]))
    got = rows(lift, "promotion_id", "category", "baseline_sales", "sales_lift_percentage", "rank")
    assert got == [("X", "Food", D("0.00"), 0.0, 1), ("X", "Tools", D("100.00"), -40.0, 3),
                   ("Y", "Food", D("0.00"), 0.0, 1)]


@pytest.fixture(scope="module")
def ledger(t, ing):
    return loyalty.loyalty_ledger(loyalty.match_loyalty_tier(ing.staged_headers, t["rules"]))


def test_points_use_exact_decimals(ledger):
    assert rows(ledger, "transaction_id", "points_earned", "rule_applied") == [
        ("T1", 135, "Plus"), ("T2", 60, "Base"), ("T3", 30, "Base")]


def test_balances_reconcile(t, ledger):
    bal = loyalty.customer_balances(t["customers"], ledger)
    got = dict((r[0], r[1]) for r in rows(bal, "customer_id", "total_loyalty_points"))
    assert got == {"U1": 205, "U2": 30, "U3": 40, "U4": 0}


@pytest.fixture(scope="module")
def rfm(t, ing, ledger):
    bal = loyalty.customer_balances(t["customers"], ledger)
    return segments.rfm_metrics(t["customers"], ing.staged_headers, bal)


def test_rfm(rfm):
    got = rows(rfm, "customer_id", "recency_days", "frequency", "monetary_value")
    assert got == [("U1", 1, 2, D("160.01")), ("U2", 0, 2, D("35.00")), ("U3", 60, 0, D("0.00")),
                   ("U4", 999, 0, D("0.00"))]


def test_segments(rfm):
    thr = segments.spend_threshold(rfm)
    assert rows(thr, "customers", "spend_threshold") == [(4, D("160.01"))]
    seg = segments.customer_segments(rfm, thr, dt.date(2026, 1, 1))
    assert rows(seg, "customer_id", "segment_name") == [
        ("U1", "High-Spenders"), ("U2", "Regular"), ("U3", "At-Risk"), ("U4", "Regular")]


def test_notifications(t, ledger):
    bal = loyalty.customer_balances(t["customers"], ledger)
    cand = notifications.notification_candidates(ledger, t["customers"], bal)
    out = notifications.notification_outbox(cand, RUN_TS)
    got = rows(out, "customer_id", "points_earned", "total_points")
    assert got == [("U1", 60, 205), ("U1", 135, 205), ("U2", 30, 30)]
    body = out.filter("customer_id = 'U2'").first().body
    assert body.startswith("Hi Valued Customer,\n\nGreat news! You've earned 30 loyalty points")
    assert out.select("notification_id").distinct().count() == 3


def test_inventory(t, ing):
    top = inventory.top_products(ing.staged_lines, t["products"])
    assert rows(top, "product_id", "total_units", order=["product_id"]) == [("A", 6), ("B", 4), ("C", 7)]
    sales = inventory.top_product_sales(ing.staged_lines, ing.staged_headers, top)
    analysis = inventory.inventory_analysis(inventory.product_store_sales(sales), top,
                                            inventory.trading_days(ing.staged_headers),
                                            dt.date(2026, 1, 1))
    a = rows(analysis.filter("product_id = 'A'"), "store_id", "total_days", "out_of_stock_days",
             "estimated_lost_sales")
    assert a == [("S1", 3, 1, 3.0)]
    lost = inventory.lost_revenue(analysis, t["products"]).filter("product_id = 'A'").first()
    assert lost.estimated_lost_revenue == pytest.approx(30.0)
