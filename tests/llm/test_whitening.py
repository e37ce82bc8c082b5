"""Whitened vectors against a dense eigendecomposition."""

import numpy as np
import pytest

from firstseen.llm.whitening import leading_eigenpairs, whiten, whitened_embeddings


def dense(x, k):
    """Distinct rows' count, exact sums, eigenvalues and eigenvectors."""
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    own = (n * fit - sums) / n
    values, axes = np.linalg.eigh(own.T @ own / n)
    return n, sums, values[::-1], axes[:, ::-1][:, :k]


def compare(got, vectors, k=16):
    usable = {i: v for i, v in vectors if v is not None and all(c is not None and np.isfinite(c) for c in v)}
    x = {i: np.floor(64 * np.array(v, np.float64)).astype(np.int64) + 1_000_000 for i, v in usable.items()}
    n, sums, values, axes = dense(np.array(list(x.values())), k)
    rows = {(r.vec_id, r.component): r for r in got}
    assert set(rows) == {(i, c + 1) for i in x for c in range(k)}
    own = {i: (n * v - sums) / n @ axes / np.sqrt(values[:k]) for i, v in x.items()}
    # Either sign is right, the same in all rows.
    signs = [np.sign(sum(own[i][c] * rows[i, c + 1].whitened for i in x)) for c in range(k)]
    for (i, c), r in rows.items():
        assert abs(r.whitened - signs[c - 1] * own[i][c - 1]) < 1e-9
        assert r.n == n and r.deviation == int(((n * x[i] - sums) ** 2).sum())
        assert r.explained == pytest.approx(values[c - 1] / values.sum(), rel=1e-9) and r.identity_error < 1e-9


def test_equal_to_a_dense_solution_with_odd_rows(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 20)) * np.linspace(3, 1, 20))]
    vectors += [(300, vectors[0][1]), (301, None), (302, [None] * 20), (303, [float("nan")] * 20), (304, [float("inf")] * 20)]
    docs = spark.createDataFrame([(*v, "clash") for v in vectors], "vec_id long, embedding array<double>, x string")
    other_length = spark.createDataFrame([(305, [1.0, 2.0], "")], docs.schema)
    compare(whiten(docs.unionByName(other_length).repartition(5)).collect(), vectors)


def test_whole_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    compare(whitened_embeddings(spark, folder).collect(), [tuple(r) for r in rows])


def test_few_and_equal_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).isEmpty()
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).isEmpty()
    got = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [1.0, 4.0])], schema)).collect()
    assert sorted((r.vec_id or 0, r.component, round(abs(r.whitened), 9)) for r in got) == [(0, 1, 1), (1, 1, 1), (1, 1, 1)]


def test_more_dimensions_than_the_search_space_holds():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(900, 240))
    matrix = x.T @ x / 900
    values, vectors = leading_eigenpairs(lambda block: matrix @ block, 240, 16)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:16], rtol=1e-13)
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() < 1e-13 * values[0]
    assert np.abs(vectors.T @ vectors - np.eye(16)).max() < 1e-14
