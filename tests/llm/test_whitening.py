"""Whitening against the textbook formula, in plain numpy."""

import numpy as np
import pytest

from ledgerlens.llm.whitening import whiten


def _rows(count, size, seed=1):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(count, size)) @ rng.normal(size=(size, size)) + 3).tolist()


def test_equals_direct_computation(spark):
    vectors = _rows(400, 8)
    vectors += vectors[:50]
    odd = [None, [], [1.0] * 7 + [None], [1.0] * 7 + [float("nan")], [float("inf")] + [1.0] * 7, [1.0, 2.0]]
    table = [(k, v, k % 5) for k, v in enumerate(vectors)] + [(None, vectors[3], None)] + [(1000 + k, v, 0) for k, v in enumerate(odd)]
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>, whole int")
    got = {r.row.vec_id: r for r in whiten(df, components=5).collect()}
    assert set(got) == {*range(450), None}

    whole = np.floor(np.array(vectors) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(whole, axis=0)
    sums, n = fit.sum(0), len(fit)
    centred = fit - sums / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    white = (whole - sums / n) @ axes[:, ::-1] / np.sqrt(variances[::-1])
    share = variances[::-1] / variances.sum()
    for k in range(450):
        r = got[k]
        assert (r.row.whole, r.n, int(r.deviation)) == (k % 5, n, int(((n * whole[k] - sums) ** 2).sum()))
        assert np.allclose(np.abs(r.whitened), np.abs(white[k, :5]), atol=1e-6) and np.allclose(r.explained, share[:5])
        assert r.identity_error < 1e-6
    both = np.array([got[k].whitened for k in range(450)])
    assert np.allclose(np.abs((both * white[:, :5]).sum(0)), (white[:, :5] ** 2).sum(0))


def test_large_numbers_stay_exact(spark):
    vectors = [[float(2**25 * k), float(k % 3)] for k in range(40)]
    df = spark.createDataFrame([(k, v) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    whole = [[min(int(64 * v), 2**30) + 1_000_000 for v in row] for row in vectors]
    fit = [list(v) for v in {tuple(w) for w in whole}]
    sums = [sum(c) for c in zip(*fit)]
    for r in whiten(df).collect():
        assert int(r.deviation) == sum((len(fit) * x - s) ** 2 for x, s in zip(whole[r.row.vec_id], sums))


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 4])
def test_tables_without_variance(spark, vectors):
    df = spark.createDataFrame([(k, v) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    rows = whiten(df).collect()
    assert len(rows) == sum(v is not None for v in vectors) and all(r.whitened == [] and r.explained == [] for r in rows)
