"""Whitened vectors against a plain eigendecomposition, with odd and ill-conditioned rows."""

import numpy as np
import pytest

from hangar.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, id string, x int"


def _got(df):
    rows = df.orderBy("vec_id", "component").collect()
    return rows, {k: np.array([r[k] for r in rows]) for k in ("vec_id", "component", "deviation", "whitened", "explained")}


@pytest.mark.parametrize("spread", [1.0, 1e-5])
def test_components_equal_those_of_the_covariance(spark, spread):
    rng = np.random.default_rng(1)
    # With a small spread two entries hardly differ, so that the covariance is close to singular.
    base = rng.normal(size=(300, 6)) * [900, 300, 100, 30, 10, 3]
    base[:, 5] = base[:, 0] + 1000 * spread * base[:, 5]
    vectors = base.astype(np.float32)
    rows = [(i, v.tolist(), "a", 1) for i, v in enumerate(vectors)]
    odd = [(900, None, "a", 1), (901, [1.0] * 5 + [None], "a", 1), (902, [float("nan")] * 6, "a", 1),
           (903, [float("inf")] * 6, "a", 1), (904, [1.0], "a", 1), (905, [], "a", 1)]
    got, columns = _got(whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), components=5))
    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    exact = [int(sum(int(d) ** 2 for d in n * row - sums)) for row in x]
    centred = x - x.mean(axis=0)
    _, sigma, right = np.linalg.svd(centred, full_matrices=False)
    expected = centred @ right[:5].T / sigma[:5] * np.sqrt(n)
    assert len(got) == 5 * n and columns["component"].tolist() == [1, 2, 3, 4, 5] * n
    assert columns["deviation"].tolist() == [d for d in exact for _ in range(5)]
    found = columns["whitened"].reshape(n, 5)
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-6)
    assert np.allclose(columns["explained"][:5], sigma[:5] ** 2 / (sigma**2).sum())
    assert np.abs(found.T @ found / n - np.eye(5)).max() < 1e-8
    assert got[0].identity_error < 1e-8 and got[0].n == n


def test_vectors_without_spread_give_no_rows(spark):
    for rows in ([], [(1, [1.0, 2.0], "a", 1)], [(i, [1.0, 2.0], "a", 1) for i in range(5)]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_constant_entries_and_few_rows_leave_out_components(spark):
    rows = [(1, [1.0, 0.0, 5.0], "a", 1), (2, [2.0, 0.0, 5.0], "a", 1), (2, [4.0, 1.0, 5.0], "a", 1)]
    got, columns = _got(whitening.whiten(spark.createDataFrame(rows, SCHEMA)))
    assert sorted(columns["component"].tolist()) == [1, 1, 1, 2, 2, 2]
    assert got[0].identity_error < 1e-9
