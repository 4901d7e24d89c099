"""Whitened vectors against a dense eigendecomposition."""

import numpy as np
import pytest

from tests.llm.tables import store
from tripmart.llm.queries import run_whitened_embeddings
from tripmart.llm.whitening import leading_pairs, whiten

SCHEMA = "vec_id long, embedding array<float>, deviation string, x int"


@pytest.mark.parametrize("dims, wanted", [(1, 1), (6, 6), (48, 32), (260, 12)])
def test_leading_pairs_equal_dense_decomposition(dims, wanted):
    rng = np.random.default_rng(dims)
    turn = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
    matrix = (turn * rng.gamma(1, 30, dims)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = leading_pairs(lambda m: matrix @ m, dims, wanted)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:wanted], rtol=1e-10)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11 * values[0]


def test_whitened_table_equals_plain_numpy(spark, tmp_path):
    rng = np.random.default_rng(3)
    good = (rng.standard_normal((150, 40)) * np.linspace(0.3, 3, 40)).astype(np.float32)
    good[20:70] = good[20]
    odd = [None, [None] + [0.0] * 39, [float("nan")] * 40, [float("inf")] + [0.0] * 39, [1.0, 2.0], []]
    rows = [(i, v, "old", 1) for i, v in enumerate([*map(lambda v: v.tolist(), good), *odd])]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = run_whitened_embeddings(spark, store(spark, tmp_path, embeddings=table)).toPandas()

    x = np.floor(64 * good.astype(float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = centred @ vectors[:, :32] / np.sqrt(values[:32])
    wide = got.pivot(index="vec_id", columns="component", values="whitened")
    assert list(wide.index) == list(range(n)) and list(wide.columns) == list(range(1, 33))
    signs = np.sign((wide.to_numpy() * expected).sum(axis=0))
    assert np.abs(wide.to_numpy() * signs - expected).max() < 1e-9
    assert dict(zip(got.vec_id, got.deviation)) == dict(enumerate(np.square(n * x - sums).sum(axis=1).tolist()))
    assert np.allclose(got.groupby("component").explained.first(), values[:32] / values.sum())
    assert set(got.n) == {n} and got.identity_error.max() < 1e-9


def test_tables_without_variance_have_no_components(spark, tmp_path):
    same = spark.createDataFrame([(1, [0.5, 1.0], "", 0)] * 5, SCHEMA)
    assert whiten(same)[1] is None
    assert run_whitened_embeddings(spark, store(spark, tmp_path, embeddings=same)).count() == 0
    assert run_whitened_embeddings(spark, store(spark, tmp_path / "none", embeddings=same.limit(0))).count() == 0
    flat = spark.createDataFrame([(i, [float(i), 2.0 * i, 7.0], "", 0) for i in range(9)], SCHEMA)
    rows, model = whiten(flat)
    assert len(model.values) == 1 and {len(r.whitened) for r in rows.collect()} == {1}
