"""Whitening against a dense solution of the same covariance."""

import numpy as np
import pytest

from formwatch.llm import bidiagonal, whitening

SCHEMA = "vec_id long, embedding array<float>, grid string"


def check(matrix, count):
    values, directions = bidiagonal.principal_directions(matrix, count)
    expected = np.linalg.svd(matrix, compute_uv=False)[:len(values)] ** 2
    assert np.allclose(values, expected, rtol=1e-12)
    assert np.allclose(directions @ directions.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix.T @ (matrix @ directions.T), directions.T * values, atol=1e-12 * expected.max(initial=0))
    return len(values)


def test_small_matrices():
    rnd = np.random.default_rng(2)
    left, right = (np.linalg.qr(rnd.normal(size=(40, 40)))[0] for _ in range(2))
    assert check(rnd.normal(size=(40, 40)), 40) == 40
    assert check(left, 6) == 6                                          # all values equal
    close = np.r_[[5, 5, 5 - 1e-9, 5 - 1e-6], np.linspace(1, 2, 36)]
    assert check(left @ np.diag(close) @ right, 6) == 6
    assert check(np.outer(left[0], right[0]), 4) == 1                   # one direction only
    assert check(np.diag([1.0, 0.0, 2.0, 0.0]), 4) == 2
    assert check(np.zeros((3, 3)), 4) == 0


def expected_columns(rows, count=4):
    """(vec_id, component, deviation) and the covariance's eigenvalues, worked out plainly."""
    good = [(i, v) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    grid = [tuple(int(np.floor(np.float64(np.float32(x)) * 256)) for x in v) for _, v in good]
    fit = np.array(sorted(set(grid)))
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    count = min(count, int((values > 1e-9 * values.max()).sum()))
    away = [sum((n * x - int(s)) ** 2 for x, s in zip(g, sums)) for g in grid]
    white = (np.array(grid) - sums / n) @ vectors[:, ::-1][:, :count] / np.sqrt(values[::-1][:count])
    return {(i, c + 1): (a, abs(w[c]), values[::-1][c] / values.sum())
            for (i, _), a, w in zip(good, away, white) for c in range(count)}, n


def found_columns(spark, rows, folder):
    spark.createDataFrame([(i, v, "clash") for i, v in rows], SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    found = whitening.whiten_embeddings(spark, str(folder))
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    return found.collect()


@pytest.mark.parametrize("dimensions", [2, 12])
def test_embeddings(spark, tmp_path, dimensions):
    rnd = np.random.default_rng(6)
    rows = [(i, (rnd.normal(size=dimensions) * np.arange(1, dimensions + 1)).tolist()) for i in range(3000)]
    rows += [(10_000 + i, rows[5][1]) for i in range(2000)]             # one very common vector
    rows += [(20_000, None), (20_001, [float("nan")] * dimensions), (20_002, [None] * dimensions),
             (20_003, [float("inf")] * dimensions), (20_004, [0.0] * dimensions)]
    expected, n = expected_columns(rows)
    found = found_columns(spark, [*rows, (20_005, [1.0]), (20_006, [])], tmp_path)
    assert {(r["vec_id"], r["component"]) for r in found} == set(expected)
    for r in found:
        deviation, size, share = expected[r["vec_id"], r["component"]]
        assert (r["n"], r["deviation"]) == (n, deviation)
        assert abs(r["whitened"]) == pytest.approx(size, abs=1e-9)
        assert r["explained"] == pytest.approx(share, rel=1e-9) and r["identity_error"] < 1e-9


def test_many_parts_are_reduced_in_groups(spark):
    rnd = np.random.default_rng(9)
    rows = [(i, rnd.normal(size=5).tolist(), "") for i in range(2000)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(40)
    placed = df.select(whitening.on_grid(df["embedding"]).alias("grid"))
    data = np.array([r["grid"] for r in placed.collect()], dtype=float)
    triangle = whitening._reduce(placed, data.mean(axis=0))
    centred = data - data.mean(axis=0)
    assert np.allclose(triangle.T @ triangle, centred.T @ centred)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [])]])
def test_nothing_to_whiten(spark, tmp_path, rows):
    assert found_columns(spark, rows, tmp_path) == []
