"""Whitening of vectors, fitted on distinct ones.

Vectors are put on a grid, and equal ones are grouped with their count.  The
fit counts each group once, or as often as it occurs.  Tasks multiply their
centred groups into a matrix as large as the dimensions allow, Spark sums those,
and the driver takes the sum's eigenvectors.  Each distinct vector is whitened
once and joined back to its rows, so a vector that many rows share costs no more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialize

# An eigenvalue below this part of the largest one is rounding, not spread.
LEAST_SPREAD = 1e-12


@dataclass
class Fit:
    """What one length of vector was fitted to; ``sums`` and ``n`` are exact."""

    n: int
    sums: list[int]
    axes: np.ndarray | None = None
    values: np.ndarray | None = None
    trace: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def _sums(groups: DataFrame) -> dict[int, Fit]:
    """Number and sums of the vectors of each length, one row per length and dimension on the driver."""
    entries = groups.select(F.size("x").alias("length"), "weight", F.posexplode("x").alias("i", "v"))
    sums = entries.groupBy("length", "i").agg(F.sum("weight").alias("n"), F.sum(F.col("v").cast("decimal(20,0)") * F.col("weight")).alias("s"))
    fits: dict[int, Fit] = {}
    for r in sums.orderBy("length", "i").collect():
        fits.setdefault(r.length, Fit(int(r.n), [])).sums.append(int(r.s))
    return fits


def _by_length(column: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of each length, and their vectors as a matrix."""
    lengths = column.str.len().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, np.stack(column.iloc[rows].to_list())


def _scatter(groups: DataFrame, centres: dict[int, np.ndarray], column: str) -> dict[int, np.ndarray]:
    """The weighted sum of the centred vectors' outer products, for each length."""
    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        products = {length: np.zeros((length, length)) for length in centres}
        for batch in batches:
            weights = batch.weight.to_numpy(float)
            for rows, matrix in _by_length(batch[column]):
                centred = matrix - centres[matrix.shape[1]]
                products[matrix.shape[1]] += (centred * weights[rows, None]).T @ centred
        for length, product in products.items():
            if product.any():
                yield pd.DataFrame({"length": length, "i": range(length), "products": list(product)})

    parts = (groups.select(column, "weight").mapInPandas(multiply, "length int, i int, products array<double>")
             .select("length", "i", F.posexplode("products").alias("j", "v")).groupBy("length", "i", "j").agg(F.sum("v").alias("v")))
    found = {length: np.zeros((length, length)) for length in centres}
    for r in parts.collect():
        found[r.length][r.i, r.j] = r.v
    return found


def _whitener(fits: dict[int, Fit], components: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def whiten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, x in _by_length(batch.x):
                fit = fits[x.shape[1]]
                k = min(components, len(fit.values))
                white = (x - fit.mean) @ fit.axes[:, :k] / np.sqrt(fit.values[:k])
                # Whole numbers of any size, so no digit is lost.
                far = ((x.astype(object) * fit.n - np.array(fit.sums, object)) ** 2).sum(axis=1)
                yield batch.iloc[rows].assign(
                    n=fit.n, whitened=list(white), explained=[fit.values[:k] / fit.trace if k else []] * len(rows),
                    deviation=[Decimal(d) if d < 10 ** 38 else None for d in far])
    return whiten


def whiten(embeddings: DataFrame, components: int = 4, counted: bool = False, steps: int = 256) -> DataFrame:
    """Each usable vector on the leading axes of the fit, with unit variance on each.

    A vector's entries become ``floor(steps * entry)``.  The fit takes every
    distinct result once, or with ``counted`` as often as it occurs.  Returns
    ``vec_id``; ``n``, the size of the fit; ``deviation``, the sum over all
    dimensions of (n*x - S)^2 where S is the fit's sum (NULL beyond 38 digits);
    ``whitened`` and ``explained``, the coordinate and the share of the variance
    per component; and ``identity_error``, by how much the whitened vectors'
    covariance differs from the identity anywhere.

    Vectors that are NULL or empty, or hold a NULL, NaN or infinite entry, are left out.
    Axes without spread are left out too, so equal vectors alone have none.
    Vectors of different lengths are fitted apart.  Rows with the same
    ``vec_id`` stay rows of their own; other columns are left out.
    """
    x = F.col("embedding")
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size(x) > 0)
    points = embeddings.filter(usable).select("vec_id", F.transform(x, lambda c: F.floor(c.cast("double") * steps)).alias("x"))
    groups = materialize(points.groupBy("x").agg((F.count(F.lit(1)) if counted else F.lit(1).cast("long")).alias("weight")), "distinct-vectors")

    fits = _sums(groups)
    for length, product in _scatter(groups, {length: fit.mean for length, fit in fits.items()}, "x").items():
        values, axes = np.linalg.eigh(product / fits[length].n)
        spread = np.flatnonzero(values > LEAST_SPREAD * values.max())[::-1]
        fits[length].values, fits[length].axes, fits[length].trace = values[spread], axes[:, spread], float(np.trace(product)) / fits[length].n

    white = materialize(groups.mapInPandas(
        _whitener(fits, components),
        "x array<long>, weight long, n long, whitened array<double>, explained array<double>, deviation decimal(38,0)"), "whitened-vectors")
    error = 0.0
    for length, fit in fits.items():
        k = min(components, len(fit.values))
        measured = _scatter(white.filter(F.size("x") == length), {k: np.zeros(k)}, "whitened")[k] / fit.n
        error = max(error, np.abs(measured - np.eye(k)).max(initial=0.0))
    return (points.join(white, "x")
            .select("vec_id", "n", "deviation", "whitened", "explained", F.lit(float(error)).alias("identity_error")))
