"""Whitening against NumPy's own decompositions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from runcost.llm.bidiagonal import principal_directions
from runcost.llm.jobs import whiten_embeddings
from runcost.llm.whitening import fit_whitening, is_finite_vector, vector_size, whiten

RNG = np.random.default_rng(7)
TURN = np.linalg.qr(RNG.normal(size=(12, 12)))[0]


@pytest.mark.parametrize(
    "matrix",
    [
        RNG.normal(size=(30, 30)),
        np.eye(6),
        np.diag([3.0, 3, 3, 2, 2, 1]),
        np.diag([5.0] * 4 + [1] * 8) @ TURN,
        np.diag([1 + 1e-13 * i for i in range(12)]) @ TURN,
        np.diag([2.0**-i for i in range(12)]) @ TURN,
        np.diag([10.0, 5, 1] + [0] * 9) @ TURN,
        np.ones((4, 4)),
        np.zeros((3, 3)),
        np.array([[2.0]]),
    ],
)
def test_principal_directions_are_singular_vectors(matrix):
    values, vectors = principal_directions(matrix, len(matrix))
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert np.allclose(values, expected, rtol=1e-12, atol=1e-13 * expected[0])
    used = vectors[values > 0]
    assert np.allclose(used @ used.T, np.eye(len(used)), atol=1e-11)
    assert np.allclose(matrix.T @ (matrix @ used.T), used.T * values[values > 0], atol=1e-12 * max(1, expected[0]))


def test_whitened_vectors_are_uncorrelated_with_unit_variance(spark):
    matrix = 1e6 + RNG.normal(size=(500, 12)) @ (TURN * np.geomspace(100, 0.01, 12)[:, None])
    rows = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(matrix)], "id long, v array<double>, whitened string").repartition(7)
    model = fit_whitening(rows, "v", 12)
    white = np.array([r.whitened for r in whiten(rows, model, "v", ["id"]).orderBy("id").collect()])
    assert np.allclose(white.T @ white / 500, np.eye(12), atol=1e-6) and model.identity_error < 1e-6
    assert np.allclose(model.variances, np.linalg.eigvalsh(np.cov(matrix.T, ddof=0))[::-1], rtol=1e-6)
    assert abs(model.variances.sum() / model.total_variance - 1) < 1e-12


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [None, [], [1.0, None], [1.0, nan], [inf, 1.0], [1.0, 2.0, 3.0], [1.0, 2.0], [1.0, 2.0], [1e308, 0.0]]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "id long, v array<double>")
    usable = rows.where(is_finite_vector(F.col("v")))
    assert [r.id for r in usable.orderBy("id").collect()] == [5, 6, 7, 8] and vector_size(usable, "v") == 2
    same = rows.where("id in (6, 7)")
    model = fit_whitening(same, "v", 16)
    assert model.rows == 2 and [r.w for r in whiten(same, model, "v", ["id"], "w").collect()] == [[None, None]] * 2
    assert fit_whitening(rows.limit(0), "v", 16) is None


def test_embeddings_of_a_table(spark, scratch):
    """Vectors of a made-up table, repeated and unusable ones among them."""
    vectors = (RNG.normal(size=(40, 5)) * [3, 2, 1, 1, 0.5]).astype("float32").tolist()
    rows = [*enumerate(vectors), *((100 + i, vectors[0]) for i in range(30)), (200, None), (201, [None] * 5), (202, [float("nan")] * 5)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = whiten_embeddings(spark, scratch).toPandas()
    whole = np.floor(np.array([v for _, v in rows[:70]], dtype=float) * 64).astype(int) + 1_000_000
    fitted = np.unique(whole, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fitted.T, ddof=0))
    expected = (whole - sums / n) @ directions[:, ::-1] / np.sqrt(values[::-1])
    assert len(found) == 70 * 5 and set(found.n) == {n} and found.identity_error.max() < 1e-9
    white = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-8)
    assert found[found.component == 1].sort_values("vec_id").deviation.tolist() == ((n * whole - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(found[found.vec_id == 0].sort_values("component").explained, values[::-1] / values.sum())
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{scratch}/empty/embeddings.parquet")
    assert whiten_embeddings(spark, f"{scratch}/empty").count() == 0
