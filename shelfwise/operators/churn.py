"""Which customers will stop buying: a model of purchases and of dropping out.

Time is cut into weeks.  In each week an active customer buys with a chance of
their own, and afterwards may drop out for good with another chance of their
own; both chances vary between customers by beta distributions.  All that counts
of a history is then how many weeks it has, in how many the customer bought, and
the last such week.  So the model is fitted to a table of equal histories with
their counts.  Its size depends on the number of weeks, not of customers.

The chance that a customer buys nothing for some weeks more is the likelihood of
their history with that many empty weeks added, divided by that of the history.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTORY = ["bought", "last", "weeks"]


def histories(staged_headers: DataFrame, until: dt.date) -> DataFrame:
    """Per customer with a sale up to ``until``: weeks since the first one, weeks with sales among them, and the last such week.

    The week of the first sale is week 0 and isn't counted.  Weeks end on the weekday of ``until``.
    """
    week = F.floor(F.date_diff(F.lit(until), F.to_date("transaction_date")) / 7).cast("int")
    return (staged_headers.filter(F.to_date("transaction_date") <= until)
            .groupBy("customer_id", week.alias("ago")).agg(F.count(F.lit(1)).alias("sales"))
            .groupBy("customer_id").agg((F.count(F.lit(1)) - 1).cast("int").alias("bought"), F.max("ago").alias("weeks"), F.min("ago").alias("since_last"))
            .select("customer_id", "bought", (F.col("weeks") - F.col("since_last")).alias("last"), "weeks", "since_last"))


def likelihood(parameters: np.ndarray, bought: np.ndarray, last: np.ndarray, weeks: np.ndarray) -> np.ndarray:
    """The chance of each history; ``parameters`` are those of the purchase and of the dropout chance."""
    a, b, c, d = parameters
    k = np.arange(weeks.max(initial=0) + 1)

    def rising(x: float) -> np.ndarray:
        """Logarithms of x, x * (x+1), ...: the beta function needs no more, as all else are whole numbers."""
        return np.concatenate([[0.0], np.cumsum(np.log(x + k))])
    buys, skips, both = rising(a), rising(b), rising(a + b)
    stays = rising(d) - rising(c + d)

    def purchases(active: np.ndarray) -> np.ndarray:
        return buys[bought] + skips[active - bought] - both[active]
    chance = np.exp(purchases(weeks) + stays[weeks])
    for more in range(int((weeks - last).max(initial=0))):  # dropped out after this many empty weeks
        active = np.minimum(last + more, weeks)
        chance += np.where(last + more < weeks, np.exp(purchases(active) + stays[active]) * c / (c + d + active), 0)
    return chance


def fit(counts: np.ndarray, bought: np.ndarray, last: np.ndarray, weeks: np.ndarray) -> np.ndarray:
    """The likeliest parameters, by steps along each axis that are halved where none helps."""
    def score(logs: np.ndarray) -> float:
        return float(counts @ np.log(likelihood(np.exp(logs), bought, last, weeks)))
    at, step = np.log([1.0, 5.0, 1.0, 20.0]), 1.0
    best = score(at)
    while step > 0.01:
        moves = [at + step * sign * axis for axis in np.eye(4) for sign in (1, -1)]
        scores = [score(move) if np.abs(move).max() < 12 else -np.inf for move in moves]
        if max(scores) > best:
            at, best = moves[int(np.argmax(scores))], max(scores)
        else:
            step /= 2
    return np.exp(at)


def churn_probabilities(staged_headers: DataFrame, until: dt.date, horizon_weeks: int = 9) -> DataFrame:
    """Per customer, the chance that no sale follows within ``horizon_weeks`` after ``until``.

    Customers without a sale up to ``until`` have no history and no row.
    """
    customers = histories(staged_headers, until)
    # One row per kind of history: 52 weeks allow 25,000 at most.
    table = customers.groupBy(*HISTORY).agg(F.count(F.lit(1)).alias("n")).toPandas()
    known = [table[c].to_numpy(int) for c in HISTORY]
    parameters = fit(table.n.to_numpy(float), *known)
    bought, last, weeks = known
    table["churn_probability"] = likelihood(parameters, bought, last, weeks + horizon_weeks) / likelihood(parameters, *known)
    chances = staged_headers.sparkSession.createDataFrame(
        table[[*HISTORY, "churn_probability"]], "bought int, last int, weeks int, churn_probability double")
    return customers.join(F.broadcast(chances), HISTORY).select(
        "customer_id", (F.col("bought") + 1).alias("active_weeks"), F.col("since_last").alias("weeks_since_last"), "churn_probability")
