"""Coordinates equal those that numpy finds for all distinct vectors at once."""

import numpy as np
import pytest

from shelfwise.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, n string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 0, "taken") for i, v in enumerate(vectors)], SCHEMA)


def vectors(seed=1, n=400, size=6):
    rng = np.random.default_rng(seed)
    spread = rng.normal(size=(n, size)) * [3, 2, 1.2, 0.7, 0.2, 0.1]
    rows = (spread @ np.linalg.qr(rng.normal(size=(size, size)))[0]).astype(np.float32).tolist()
    return rows + [rows[0]] * (n // 2)  # one vector holds a third of all rows


@pytest.mark.parametrize("counted", [False, True])
def test_whitening_equals_numpy(spark, counted):
    rows = vectors()
    found = sorted(whiten(table(spark, rows), counted=counted).collect())
    x = np.floor(np.array(rows, float) * 256).astype(int)
    fit = x if counted else np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = ((x - fit.mean(axis=0)) @ axes / np.sqrt(values))[:, ::-1][:, :4]
    got = np.array([r.whitened for r in found])
    signs = np.sign((got * expected).sum(axis=0))
    assert np.allclose(got, expected * signs, atol=1e-9)
    assert [r.vec_id for r in found] == list(range(len(rows))) and {r.n for r in found} == {len(fit)}
    assert [int(r.deviation) for r in found] == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose(found[0].explained, values[::-1][:4] / values.sum()) and found[0].identity_error < 1e-9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    left_out = [None, [], [nan] * 3, [1.0, None, 2.0], [inf, 0.0, 0.0]]
    rows = [*left_out, [0.0, 0.0, 1.0], [0.0, 1.0, 1.0], [0.0, 1.0, 1.0], [5.0], [5.0], [1e30, 0.0], [-1e30, 1.0]]
    found = {r.vec_id: r for r in whiten(table(spark, rows)).collect()}
    assert sorted(found) == list(range(5, 12))
    assert np.allclose(np.abs(found[6].whitened), [1]) and found[6].n == 2  # two distinct vectors span one axis
    assert found[8].whitened == [] and found[8].n == 1 and found[8].deviation == 0
    assert found[10].deviation is None
    assert whiten(table(spark, rows[:5])).count() == 0
    assert whiten(table(spark, rows).limit(0)).count() == 0
