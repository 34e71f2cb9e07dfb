"""Predictions hold on sales that the models have not seen."""

import datetime as dt
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.operators import churn, recommendations
from tests.compare import data_dir

HEADERS = "customer_id string, transaction_date timestamp"


def test_chances_of_all_histories_add_up_to_one():
    parameters = np.array([0.7, 3.0, 0.4, 5.0])
    for weeks in (0, 1, 5):
        kept = [(sum(h), max((i + 1 for i, b in enumerate(h) if b), default=0)) for h in product([0, 1], repeat=weeks)]
        bought, last = map(np.array, zip(*kept))
        assert np.isclose(churn.likelihood(parameters, bought, last, np.full(len(kept), weeks)).sum(), 1)


def test_histories(spark):
    sales = [("A", 1), ("A", 2), ("A", 30), ("B", 30), ("C", 31), ("A", 16)]  # days of January; C comes later
    rows = spark.createDataFrame([(c, dt.datetime(2025, 1, d, 12)) for c, d in sales], HEADERS)
    found = {tuple(r) for r in churn.histories(rows, dt.date(2025, 1, 30)).collect()}
    assert found == {("A", 2, 4, 4, 0), ("B", 0, 0, 0, 0)}
    assert churn.churn_probabilities(rows.limit(0), dt.date(2025, 1, 30)).count() == 0


def ranked(scores, churned):
    """How often someone who left has a higher score than someone who stayed."""
    order = scores.rank().to_numpy()
    n = churned.sum()
    return (order[churned].sum() - n * (n + 1) / 2) / (n * (~churned).sum())


def test_churn_beats_recency_on_later_months(spark):
    headers = jobs._staged_headers(spark, data_dir("sf0.01"))
    until = dt.date(2025, 6, 30)
    day = F.to_date("transaction_date")
    later = headers.filter((day > until) & (day <= until + dt.timedelta(weeks=9))).select("customer_id").distinct().toPandas()
    found = churn.churn_probabilities(headers, until).toPandas()
    churned = ~found.customer_id.isin(later.customer_id).to_numpy()
    assert abs(found.churn_probability.mean() - churned.mean()) < 0.05
    assert ranked(found.churn_probability, churned) > ranked(found.weeks_since_last, churned) + 0.02


def response(rng, lines, shares):
    """Lines made up for the test: per segment, how many of them carry each promotion."""
    rows = []
    for (segment, n), own in zip(lines.items(), shares):
        counts = rng.multinomial(n, own)
        rows += [(segment, "Food", p, int(k)) for p, k in zip(["P1", "P2", "P3", None], counts) if k]
    return rows


def test_thin_groups_are_drawn_to_the_common_response(spark):
    rng = np.random.default_rng(2)
    lines = {f"S{i}": n for i, n in enumerate([8, 12, 15, 20, 30, 3000, 5000, 4000])}
    common = np.array([0.1, 0.2, 0.3, 0.4])
    shares = rng.dirichlet(common * 60, size=len(lines))
    promotions = spark.createDataFrame([(p, f"{p} Days") for p in ("P1", "P2", "P3", "P9")], "promotion_id string, promotion_name string")
    schema = "segment_name string, category string, promotion_id string, lines long"
    expected = {(r.segment_name, r.promotion_id): r for r in recommendations.expected_response(
        spark.createDataFrame(response(rng, lines, shares), schema), promotions).collect()}
    assert len(expected) == 3 * len(lines)
    # Later sales follow each segment's true share: the drawn share comes nearer to it than the share seen so far.
    errors = np.zeros(2)
    for i, own in enumerate(shares[:5]):
        for j, p in enumerate(["P1", "P2", "P3"]):
            r = expected[f"S{i}", p]
            errors += (r.expected_share - own[j]) ** 2, (r.lines / r.all_lines - own[j]) ** 2
    assert errors[0] < 0.7 * errors[1]
    large = expected["S6", "P3"]
    assert abs(large.expected_share - large.lines / large.all_lines) < 0.01
    # Groups that don't differ at all get the common share.
    same = [(s, "Food", p, 10) for s in "AB" for p in ("P1", None)]
    assert {r.expected_share for r in recommendations.expected_response(spark.createDataFrame(same, schema), promotions).collect()} == {0.5}
    best = recommendations.recommend_promotions(spark.createDataFrame(same, schema), promotions).collect()
    assert [(r.segment_name, r["rank"], r.promotion_id) for r in sorted(best)] == [("A", 1, "P1"), ("B", 1, "P1")]
