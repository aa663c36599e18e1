"""Whitened vectors against a full decomposition and exact sums."""

import numpy as np
import pytest

from labelscope.llm.whitening import fit_whitening, identity_error, leading_components, polar_factor, whiten, whitened_embeddings


def random_rotation(rng, n):
    return np.linalg.qr(rng.standard_normal((n, n)))[0]


@pytest.mark.parametrize("values", [
    np.arange(1.0, 41), 10.0 ** -np.arange(12), [5, 5, 5, 1, 1, 0, 0, 0], [3, 2, 1], [2, 2], [7], [0, 0, 0],
    [1, 1 + 1e-9, 1e-3, 0], [4, -4, 1, -1]])
def test_components_equal_a_full_decomposition(values):
    rng = np.random.default_rng(8)
    turn = random_rotation(rng, len(values))
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_components(matrix, 5)
    scale = max(1e-300, np.abs(values).max())
    assert np.abs(found - np.sort(values)[::-1][:5]).max() < 1e-13 * scale * len(values)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * scale * len(values)
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-13


def test_polar_factor_of_an_ill_conditioned_matrix():
    rng = np.random.default_rng(9)
    left, right = random_rotation(rng, 20), random_rotation(rng, 20)
    factor = polar_factor(left * 10.0 ** -np.linspace(0, 10, 20) @ right)
    assert np.abs(factor.T @ factor - np.eye(20)).max() < 1e-13


def test_embeddings(spark, tmp_path):
    rng = np.random.default_rng(10)
    vectors = (rng.standard_normal((300, 12)) * np.linspace(0.02, 0.3, 12)) @ random_rotation(rng, 12)
    vectors = np.vstack([vectors, vectors[:1]]).astype(np.float32)  # one row twice
    rows = [(min(i, 299), v.tolist(), "x") for i, v in enumerate(vectors)]
    bad = [(400, None, "x"), (401, [float("nan")] * 12, None), (402, [None] + [0.0] * 11, None), (403, [float("-inf")] * 12, None)]
    (spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, deviation string").repartition(3)
     .write.parquet(f"{tmp_path}/embeddings.parquet"))
    found = whitened_embeddings(spark, str(tmp_path)).toPandas()
    assert len(found) == 301 * 8 and (found["n"] == 301).all()

    x = np.floor(vectors.astype(float) * 1024).astype(int) + 100_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 301)
    for component in range(1, 9):
        own = found[found["component"] == component].sort_values("vec_id")
        expected = centred @ directions[:, -component] / np.sqrt(values[-component])
        expected = expected[np.argsort([r[0] for r in rows], kind="stable")]
        assert min(np.abs(own["whitened"] - expected).max(), np.abs(own["whitened"] + expected).max()) < 1e-8
        assert np.allclose(own["explained"], values[-component] / values.sum(), rtol=1e-10)
    exact = {i: sum((301 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for i, row in enumerate(x[:300])}
    assert dict(zip(found["vec_id"], found["deviation"])) == exact
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-9


def test_few_directions_and_no_rows(spark):
    frame = spark.createDataFrame([(1, [1, 0, 5]), (2, [-1, 0, 5]), (3, [0, 0, 5]), (4, None), (None, [1, 0, 5])], "vec_id long, vector array<long>")
    fitted = fit_whitening(frame)
    assert len(fitted.variances) == 1 and identity_error(frame, fitted) < 1e-12
    assert whiten(frame, fitted).count() == 4
    for rows in (frame.where("false"), frame.where("vec_id = 1"), frame.where("vec_id = 4")):
        fitted = fit_whitening(rows)
        assert len(fitted.variances) == 0 and identity_error(rows, fitted) == 0
        assert [r.whitened for r in whiten(rows, fitted).collect()] == [[]] * fitted.n


def test_deviation_beyond_a_long_is_null(spark):
    frame = spark.createDataFrame([(1, [1 << 31]), (2, [-(1 << 31)]), (3, [0])], "vec_id long, vector array<long>")
    found = {r.vec_id: r.deviation for r in whiten(frame, fit_whitening(frame)).collect()}
    assert found == {1: None, 2: None, 3: 0}
