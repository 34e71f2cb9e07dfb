"""Nightly runs over a growing delivery, against plain Python that judges every night anew."""

import datetime as dt
import math
from decimal import Decimal as D

import pytest

from shelfwise.operators import reports_sql
from shelfwise.plans import backfill, incremental
from shelfwise.plans.ingest import SalesInputs
from shelfwise.session import new_run_folder
from shelfwise.sources.tables import RAW_HEADER_SCHEMA, RAW_LINE_SCHEMA
from shelfwise.sources.warehouse import Warehouse
from tests import fixture
from tests.compare import assert_same, data_dir


def at(day):
    return dt.datetime(2024, 3, day, 3, tzinfo=dt.timezone.utc)


# Sales made up for the test: (id, customer, total, night) and (line, sale, amount, night).
HEADERS = [("T1", "U1", "100.00", 1), ("T2", "U1", "20.00", 1), ("T3", "U2", "30.00", 1), ("T4", "U1", "100.00", 3),
           ("T1", "U1", "101.00", 4), ("T5", "INVALID", "10.00", 4), ("T6", "U3", "5.00", 6), (None, "U3", "5.00", 6)]
LINES = [(1, "T1", "100.00", 1), (2, "T2", "20.00", 1), (3, "T3", "20.00", 1), (4, "T3", "10.00", 2), (5, "T4", "100.00", 3),
         (6, "T5", "10.00", 4), (7, "T6", "5.00", 5), (8, "T2", "1.00", 9)]


def inputs(spark, t, nights=99):
    return SalesInputs(
        spark.createDataFrame([(i, c, "S1", "2024-03-01 10:00:00", total, None, None, at(n)) for i, c, total, n in HEADERS if n <= nights], RAW_HEADER_SCHEMA),
        spark.createDataFrame([(i, s, "A", None, 1, a, None, None, at(n)) for i, s, a, n in LINES if n <= nights], RAW_LINE_SCHEMA),
        t["stores"], t["products"], t["customers"])


def expected():
    history, processed, log = set(), {}, []
    for night in sorted({h[3] for h in HEADERS}):
        seen = [h for h in HEADERS if h[3] <= night and h[0]]
        bad = set()
        for sale, customer, total, _ in seen:
            lines = sum((D(a) for _, s, a, n in LINES if s == sale and n <= night), D(0))
            if customer == "INVALID" or abs(D(total) - lines) > D("0.01") or sum(h[0] == sale for h in seen) > 1:
                bad.add(sale)
        new_bad, history = bad - history, history | bad
        new = {h[0]: h for h in seen if h[0] not in history and h[0] not in processed}
        processed |= new
        points = []
        for _, customer, total, _ in new.values():
            rate, least, bonus = (D("1.15"), 100, 20) if D(total) >= 100 else (D(1), 10, 0)
            if D(total) >= least:
                points.append((customer, math.floor(D(total) * rate) + bonus))
        log.append((dt.date(2024, 3, night), sum(h[3] == night for h in HEADERS), len(new_bad), len(new), sum(p for _, p in points), len(set(points))))
    return log


@pytest.mark.parametrize("nights_per_run", [1, 3, 99])
def test_nights_in_any_portions(spark, nights_per_run):
    t = fixture.build(spark)
    wh = Warehouse(spark, new_run_folder(spark, "nights"))
    found = backfill.catch_up(wh, inputs(spark, t), t["rules"], nights_per_run)
    assert sorted(map(tuple, found.collect())) == expected()
    told = {(r.customer_id, r.points_earned, r.total_points) for r in wh.read_batches("outbox", "notifications").collect()}
    assert told == {("U1", 135, 165), ("U1", 20, 165), ("U1", 135, 300)}  # balances after night 1 and after night 3
    last = wh.read_batches("master", "customer_details")
    points = {r.customer_id: r.total_loyalty_points for r in last.collect() if r.batch_id == max(b.batch_id for b in last.select("batch_id").distinct().collect())}
    assert points == {"U1": 300, "U2": 0, "U3": 40, "U4": 0}


def test_a_stopped_night_is_run_again(spark, monkeypatch):
    t = fixture.build(spark)
    wh = Warehouse(spark, new_run_folder(spark, "nights"))
    backfill.catch_up(wh, inputs(spark, t, nights=2), t["rules"])
    write = Warehouse.write_batch

    def fails(self, df, layer, table, *rest):
        if layer == "outbox":
            raise RuntimeError("lost")
        return write(self, df, layer, table, *rest)
    monkeypatch.setattr(Warehouse, "write_batch", fails)
    with pytest.raises(RuntimeError, match="lost"):  # points are awarded by then, messages aren't queued
        backfill.catch_up(wh, inputs(spark, t), t["rules"], 2)
    monkeypatch.undo()
    assert sorted(map(tuple, backfill.catch_up(wh, inputs(spark, t), t["rules"]).collect())) == expected()
    assert backfill.pending_nights(wh, inputs(spark, t)) == []
    again = backfill.catch_up(wh, inputs(spark, t), t["rules"])
    assert sorted(map(tuple, again.collect())) == expected()


def test_pending_nights_are_judged_together(spark, monkeypatch):
    """However many runs the nights take, the delivery is judged once, from headers that are written once."""
    t = fixture.build(spark)
    wh = Warehouse(spark, new_run_folder(spark, "nights"))
    judged, verdicts = [], incremental.verdicts
    monkeypatch.setattr(incremental, "verdicts", lambda headers, *rest: judged.append(headers.inputFiles()) or verdicts(headers, *rest))
    backfill.catch_up(wh, inputs(spark, t, nights=3), t["rules"])
    found = backfill.catch_up(wh, inputs(spark, t), t["rules"])
    assert sorted(map(tuple, found.collect())) == expected()
    assert len(judged) == 2 and all("headers-by-night" in f for files in judged for f in files)


def test_rows_with_missing_values_keep_their_nights(spark):
    """Sales made up for the test: without an id, a total, a customer or a date, twice in one night, and lines without an id or amount."""
    t = fixture.build(spark)
    headers = [(None, "U1", "2024-03-01", "5.00", 1), (None, "U1", "2024-03-01", "5.00", 1), ("A", "U1", "2024-03-01", None, 1), ("B", None, "2024-03-01", "5.00", 2),
               ("C", "U1", None, "5.00", 2), ("D", "U1", "2024-03-01", "10.00", 3), ("E", "U1", "2024-03-01", "10.00", 4), ("E", "U1", "2024-03-01", "10.00", 4)]
    lines = [(1, None, "5.00", 1), (2, "B", "5.00", 2), (3, "C", "5.00", 2), (None, "D", "10.00", 3), (4, "D", None, 3), (5, "E", "10.00", 4)]
    rows = SalesInputs(spark.createDataFrame([(i, c, "S1", date, total, None, None, at(n)) for i, c, date, total, n in headers], RAW_HEADER_SCHEMA),
                       spark.createDataFrame([(i, s, "A", None, 1, a, None, None, at(n)) for i, s, a, n in lines], RAW_LINE_SCHEMA),
                       t["stores"], t["products"], t["customers"])
    for nights_per_run in (1, 9):
        found = backfill.catch_up(Warehouse(spark, new_run_folder(spark, "nights")), rows, t["rules"], nights_per_run)
        assert sorted(tuple(r)[1:] for r in found.collect()) == [(1, 0, 1, 10, 1), (2, 1, 0, 0, 0), (2, 2, 0, 0, 0), (3, 1, 0, 0, 0)]


def test_rejections_equal_sql_when_the_delivery_grows(spark):
    from pyspark.sql import functions as F

    from shelfwise import jobs
    base = data_dir("odd")
    all_rows = jobs._inputs(spark, base)
    early = F.col("load_timestamp") < "2025-06-01"
    wh = Warehouse(spark, new_run_folder(spark, "rejections"))
    backfill.reject_pending(wh, SalesInputs(all_rows.raw_headers.filter(early), all_rows.raw_lines.filter(early),
                                            all_rows.stores, all_rows.products, all_rows.customers))
    assert_same(backfill.reject_pending(wh, all_rows), reports_sql.QUARANTINE_HISTORY_SQL, base)
