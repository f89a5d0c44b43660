"""Decline models on small generated data with a known answer."""

import numpy as np
import pytest

from formwatch.operators import models as M

COLS = ["a", "b", "c", "flat"]


def planted(spark, n=2000, seed=7, shuffle=False):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    logit = 2.0 * x[:, 0] - 1.5 * x[:, 1] - 2.5
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    if shuffle:
        y = rng.permutation(y)
    rows = [(i, float(x[i, 0]), float(x[i, 1]), float(x[i, 2]), 1.0, int(y[i])) for i in range(n)]
    # One missing value per column exercises mean imputation inside the pipeline.
    rows[0] = (0, None, rows[0][2], rows[0][3], 1.0, rows[0][5])
    return spark.createDataFrame(rows, "k long, a double, b double, c double, flat double, y int"), x, y


def numpy_logistic(x, y, c=1.0, iters=100):
    """Newton's method on 0.5 |w|^2 + C * sum_i s_i * logloss_i, balanced s_i, free intercept."""
    n = len(y)
    s = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    xb = np.hstack([x, np.ones((n, 1))])
    w = np.zeros(xb.shape[1])
    reg = np.eye(xb.shape[1])
    reg[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = reg @ w + c * xb.T @ (s * (p - y))
        hess = reg + c * (xb * (s * p * (1 - p))[:, None]).T @ xb
        w -= np.linalg.solve(hess, grad)
    return w


def test_logistic_regression_matches_independent_solve(spark):
    df, x, y = planted(spark)
    model = M.fit("logistic_regression", df, COLS, "y")
    x_imputed = x.copy()
    x_imputed[0, 0] = np.mean(x[1:, 0])
    full = np.hstack([x_imputed, np.ones((len(y), 1))])
    mean, sd = full.mean(axis=0), full.std(axis=0)
    z = np.where(sd > 0, (full - mean) / np.where(sd > 0, sd, 1), 0.0)
    expected = numpy_logistic(z, y)
    got = M.classifier(model).coefficients.toArray()
    assert np.allclose(got, expected[:4], atol=1e-4)
    assert M.classifier(model).intercept == pytest.approx(expected[4], abs=1e-4)
    assert got[3] == 0.0


def test_scoring_is_per_row(spark):
    df, _, _ = planted(spark, n=500)
    model = M.fit("logistic_regression", df, COLS, "y")
    alone = M.score(model, df.where("k = 5"), COLS, ["k"]).first()["probability"]
    together = M.score(model, df, COLS, ["k"]).where("k = 5").first()["probability"]
    assert alone == together


def test_importances_and_coefficients_are_ranked(spark):
    df, _, _ = planted(spark, n=800)
    forest = M.fit("random_forest", df, COLS, "y")
    imp = M.importances(forest, COLS, spark).orderBy("rank").collect()
    assert [r["rank"] for r in imp] == [1, 2, 3, 4]
    assert sum(r.importance for r in imp) == pytest.approx(1.0)
    assert imp[0].feature == "a"
    coef = M.coefficients(M.fit("logistic_regression", df, COLS, "y"), COLS, spark).collect()
    values = [r.coefficient for r in sorted(coef, key=lambda r: r["rank"])]
    assert values == sorted(values, reverse=True)


def test_all_null_feature_fails_by_name(spark):
    df = spark.createDataFrame([(1, None, 1.0), (2, None, 2.0)], "k long, a double, b double")
    with pytest.raises(ValueError, match="'a'"):
        M.impute_means(df, ["a", "b"], ["k"])


def test_integer_means_are_not_truncated(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, None)], "k long, v int")
    assert [r.v for r in M.impute_means(df, ["v"], ["k"]).orderBy("k").collect()] == [1.0, 2.0, 1.5]


def test_standardize_uses_population_deviation(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, 5.0)], "k long, v double, c double")
    out = M.standardize(df, ["v", "c"], ["k"]).orderBy("k").collect()
    assert [round(r.v, 6) for r in out] == [-1.224745, 0.0, 1.224745]
    assert [r.c for r in out] == [0.0, 0.0, 0.0]


def test_class_weights(spark):
    df = spark.createDataFrame([(i, 1 if i < 10 else 0) for i in range(100)], "k long, y int")
    w = {r.y: round(r.weight, 6) for r in M.class_weight_table(df, "y").collect()}
    assert w == {0: 0.555556, 1: 5.0}


@pytest.mark.parametrize("name", ["random_forest", "gradient_boosting"])
def test_trees_store_no_node_ids_per_row(spark, name):
    """They would take a number for every row and tree, stored anew at every level."""
    assert not M.build_pipeline(name, COLS, "y", 100, 100.0).getStages()[-1].getCacheNodeIds()
