"""Whitened components against numpy's dense eigenvectors over small, made-up vectors."""

import numpy as np
import pytest

from roadwatch.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x int, n string"


@pytest.mark.parametrize("size, wanted", [(3, 2), (40, 4), (150, 5)])
def test_eigenvectors_of_a_known_matrix(size, wanted):
    rng = np.random.default_rng(size)
    root = rng.standard_normal((size, size)) * rng.random(size)
    symmetric = root @ root.T
    values, vectors = whitening.leading_eigenvectors(lambda v: symmetric @ v, size, wanted)
    want = np.linalg.eigvalsh(symmetric)[::-1][:wanted]
    assert np.allclose(values, want, rtol=1e-12)
    assert np.linalg.norm(symmetric @ vectors - vectors * values) < 1e-12 * want[0]
    assert np.allclose(vectors.T @ vectors, np.eye(wanted), atol=1e-13)


def test_minres_solves_an_indefinite_system():
    rng = np.random.default_rng(1)
    root = rng.standard_normal((12, 12))
    symmetric, right = root + root.T, rng.standard_normal((12, 3))
    right[:, 2] = 0
    assert np.allclose(symmetric @ whitening.minres(lambda v: symmetric @ v, right, 14), right, atol=1e-8)


def odd_rows():
    rng = np.random.default_rng(3)
    spread = rng.standard_normal((9, 9))
    rows = [(i, v.tolist()) for i, v in enumerate((rng.standard_normal((300, 9)) @ spread).round(2))]
    rows += [(300 + i, rows[i][1]) for i in range(40)] * 2
    return rows + [(900, None), (901, [1.0] * 8 + [None]), (902, [float("nan")] + [0.0] * 8), (903, [float("inf")] * 9), (904, [1.0]), (905, []), (None, rows[5][1])]


def test_whitened_rows_match_dense_results(spark):
    rows = odd_rows()
    got = whitening.whiten(spark.createDataFrame([(i, v, 1, None) for i, v in rows], SCHEMA).repartition(5)).collect()
    valid = [(i, np.floor(np.float32(v).astype(float) * 256).astype(int)) for i, v in rows if v and len(v) == 9 and None not in v and np.isfinite(v).all()]
    distinct = np.unique([x for _, x in valid], axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    covariance = np.cov(distinct.T, bias=True)
    values, vectors = (a[..., ::-1] for a in np.linalg.eigh(covariance))
    assert len(got) == 4 * len(valid) and {r.n for r in got} == {n}
    assert max(r.identity_error for r in got) < 1e-10
    want = sorted((str(i), k + 1, int(((n * x - sums) ** 2).sum()), abs(float((x - sums / n) @ vectors[:, k] / values[k] ** 0.5))) for i, x in valid for k in range(4))
    have = sorted((str(r.vec_id), r.component, r.deviation, abs(r.whitened)) for r in got)
    assert [w[:3] for w in want] == [h[:3] for h in have]
    assert np.allclose([w[3] for w in want], [h[3] for h in have], atol=1e-9)
    assert all(abs(r.explained - values[r.component - 1] / np.trace(covariance)) < 1e-12 for r in got)
    signs = {k: {np.sign(r.whitened * ((dict(valid)[r.vec_id] - sums / n) @ vectors[:, k - 1])) for r in got if r.component == k and abs(r.whitened) > 1e-6} for k in range(1, 5)}
    assert all(len(s) == 1 for s in signs.values())


def test_few_directions_and_empty_tables(spark):
    flat = spark.createDataFrame([(i, [float(i), 0.0, 1.0], 1, None) for i in range(5)], SCHEMA)
    assert {r.component for r in whitening.whiten(flat).collect()} == {1}
    assert whitening.whiten(flat.filter("vec_id = 1")).count() == 0
    assert whitening.whiten(flat.filter("false")).count() == 0
    huge = spark.createDataFrame([(i, [3e15 * i, 1.0], 1, None) for i in range(3)], SCHEMA)
    assert {r.deviation for r in whitening.whiten(huge).collect()} == {None, 0}
