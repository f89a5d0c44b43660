"""Modelling jobs: preparation, the three decline models, and their evaluation.

All jobs start from the modelling frame of :mod:`formwatch.plans.tables`,
keyed by (player_id, match_id) with the 18 features and the decline label.
The performance rows and the split are stored once per job in the shared
working folder, so model training iterates over stored rows rather than
recomputing the as-of join and history windows, and a lost executor does not
replay that lineage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwatch.operators import metrics
from formwatch.operators import models as M
from formwatch.operators.sampling import stratified_folds, stratified_split
from formwatch.operators.stats import column_means, grouped_describe, label_correlation
from formwatch.plans.batch import feature_frame, stored_tables
from formwatch.plans.tables import FEATURES_SQL
from formwatch.schemas import FEATURE_COLUMNS, LABEL_COLUMN, ROW_KEY
from formwatch.session import run_dir, stored

log = logging.getLogger(__name__)

TEST_FRACTION = 0.2
FOLDS = 3
SEED = 42


def stored_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The modelling frame, derived from performance rows stored in the shared folder.

    Nothing above the stored rows is shuffled, apart from the careers of split
    players; MLlib persists its own training data while it iterates.
    """
    return feature_frame(spark, source_dir)


def split_features(spark: SparkSession, source_dir: str, seed: int = SEED) -> DataFrame:
    """The modelling frame with ``is_test`` from the exact stratified split, stored."""
    feats = stored_features(spark, source_dir)
    return stored(stratified_split(feats, LABEL_COLUMN, ROW_KEY, TEST_FRACTION, seed), "split")


def mean_impute(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 18 features as doubles with NULLs replaced by each feature's overall mean."""
    return M.impute_means(stored_features(spark, source_dir), FEATURE_COLUMNS, ROW_KEY)


def assemble_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key, the 18 imputed features as one ordered array, and the label as double."""
    feats = stored_features(spark, source_dir)
    imputed = M.impute_means(feats, FEATURE_COLUMNS, [*ROW_KEY, LABEL_COLUMN])
    return imputed.select(*ROW_KEY, F.array(*[F.col(c) for c in FEATURE_COLUMNS]).alias("features"),
                          F.col(LABEL_COLUMN).cast("double").alias("label"))


def standardize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Imputed features as z-scores over all rows (population deviation)."""
    imputed = M.impute_means(stored_features(spark, source_dir), FEATURE_COLUMNS, ROW_KEY)
    return M.standardize(imputed, FEATURE_COLUMNS, ROW_KEY)


def numeric_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The numeric ones of all columns that describe an appearance, as doubles."""
    feats = stored_tables(spark, source_dir, keep=["match_date", "position"])["features"]
    return M.numeric_only(feats, ["match_date", "position", *FEATURE_COLUMNS], ROW_KEY)


def column_means_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and count of non-NULL values of every model feature."""
    return column_means(feature_frame(spark, source_dir), FEATURE_COLUMNS)


def class_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and balanced weight per decline class."""
    return M.class_weight_table(feature_frame(spark, source_dir), LABEL_COLUMN)


def label_correlation_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of the score and of the trailing average with the label (leakage check)."""
    return label_correlation(feature_frame(spark, source_dir),
                             ["performance_score", "rolling_avg_3"], LABEL_COLUMN)


def grouped_describe_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact description of the performance score per decline class."""
    return grouped_describe(feature_frame(spark, source_dir), LABEL_COLUMN, "performance_score")


def grouped_describe_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class description with approximate quartiles, for very large classes."""
    return grouped_describe(feature_frame(spark, source_dir), LABEL_COLUMN, "performance_score",
                            exact=False)


def stratified_split_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each row's membership in the 80/20 stratified split (seed 42)."""
    return split_features(spark, source_dir).select(*ROW_KEY, LABEL_COLUMN, "is_test")


def training_folds(split: DataFrame, seed: int = SEED) -> DataFrame:
    train = split.where(~F.col("is_test"))
    return stratified_folds(train, LABEL_COLUMN, ROW_KEY, FOLDS, seed)


def stratified_folds_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each training row's fold (0-2), class shares kept within one row."""
    folds = training_folds(split_features(spark, source_dir))
    return folds.select(*ROW_KEY, LABEL_COLUMN, "fold")


def fit_on_training(spark: SparkSession, source_dir: str, name: str,
                    settings: M.ModelSettings = M.DEFAULT_SETTINGS):
    split = split_features(spark, source_dir, settings.seed)
    model = M.fit(name, split.where(~F.col("is_test")), FEATURE_COLUMNS, LABEL_COLUMN, settings)
    return model, split


def test_predictions(spark: SparkSession, source_dir: str, name: str,
                     settings: M.ModelSettings = M.DEFAULT_SETTINGS) -> DataFrame:
    model, split = fit_on_training(spark, source_dir, name, settings)
    return M.score(model, split.where(F.col("is_test")), FEATURE_COLUMNS, ROW_KEY,
                   settings.threshold)


def random_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balanced random forest (100 trees, depth 10) scored on the test rows."""
    return test_predictions(spark, source_dir, "random_forest")


def gradient_boosting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gradient-boosted trees (100 rounds, depth 5) scored on the test rows."""
    return test_predictions(spark, source_dir, "gradient_boosting")


def logistic_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balanced L2 logistic regression on standardised features, scored on test rows."""
    return test_predictions(spark, source_dir, "logistic_regression")


def score_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fitted logistic regression applied to every feature row."""
    model, split = fit_on_training(spark, source_dir, "logistic_regression")
    return M.score(model, split, FEATURE_COLUMNS, ROW_KEY)


def compare_models(spark: SparkSession, source_dir: str,
                   settings: M.ModelSettings = M.DEFAULT_SETTINGS) -> DataFrame:
    """Test accuracy and exact AUC of the three models trained on one split."""
    split = split_features(spark, source_dir, settings.seed)
    train, test = split.where(~F.col("is_test")), split.where(F.col("is_test"))
    rows = []
    for name in M.MODEL_ORDER:
        model = M.fit(name, train, FEATURE_COLUMNS, LABEL_COLUMN, settings)
        scored = M.score(model, test, FEATURE_COLUMNS, [*ROW_KEY, LABEL_COLUMN], settings.threshold)
        rows.append(M.evaluate(name, scored, LABEL_COLUMN))
    return M.union_all(rows)


def cross_validate(spark: SparkSession, source_dir: str,
                   settings: M.ModelSettings = M.DEFAULT_SETTINGS) -> DataFrame:
    """AUC of each model on each of three stratified folds of the training rows."""
    folds = stored(training_folds(split_features(spark, source_dir, settings.seed), settings.seed), "folds")
    return M.cross_validate(folds, FEATURE_COLUMNS, LABEL_COLUMN, k=FOLDS, s=settings)


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fitted forest's impurity importances, ranked."""
    model, _ = fit_on_training(spark, source_dir, "random_forest")
    return M.importances(model, FEATURE_COLUMNS, spark)


def coefficient_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fitted logistic regression's coefficients, ranked by signed value."""
    model, _ = fit_on_training(spark, source_dir, "logistic_regression")
    return M.coefficients(model, FEATURE_COLUMNS, spark)


def decline_model_report(spark: SparkSession, source_dir: str,
                         settings: M.ModelSettings = M.DEFAULT_SETTINGS,
                         report_dir: str | None = None) -> DataFrame:
    """Train, test, cross-validate and rank the three models; explain the best.

    Returns one row per model. Side tables are written as Parquet below
    ``report_dir``: ``explanation`` (ranked importances or coefficients of the
    best model) and ``roc_curve`` (each model's test ROC points).
    """
    report_dir = report_dir or run_dir(spark, "decline_model_report")
    split = split_features(spark, source_dir, settings.seed)
    train, test = split.where(~F.col("is_test")), split.where(F.col("is_test"))
    fitted, tested, curves = {}, [], []
    for ordinal, name in enumerate(M.MODEL_ORDER):
        model = M.fit(name, train, FEATURE_COLUMNS, LABEL_COLUMN, settings)
        fitted[name] = model
        scored = stored(M.score(model, test, FEATURE_COLUMNS, [*ROW_KEY, LABEL_COLUMN],
                                settings.threshold), f"scored_{name}")
        tested.append(M.evaluate(name, scored, LABEL_COLUMN).withColumn("ordinal", F.lit(ordinal)))
        curves.append(metrics.roc_curve(scored, LABEL_COLUMN, "probability")
                      .select(F.lit(name).alias("model"), "*"))
    folds = stored(training_folds(split, settings.seed), "folds")
    cv = M.cross_validate(folds, FEATURE_COLUMNS, LABEL_COLUMN, k=FOLDS, s=settings)
    summary = metrics.fold_summary(cv, ["model"])
    results = (M.union_all(tested).join(summary, "model", "left")
               .select("model", F.col("auc").alias("test_auc"),
                       F.col("accuracy").alias("test_accuracy"),
                       F.col("mean_auc").alias("cv_auc_mean"),
                       F.col("spread").alias("cv_auc_spread"), "ordinal"))
    ranked = stored(metrics.pick_best(results, metric="test_auc"), "model_report")
    best = ranked.where("is_best").first()["model"]
    explain = (M.coefficients(fitted[best], FEATURE_COLUMNS, spark) if best == "logistic_regression"
               else M.importances(fitted[best], FEATURE_COLUMNS, spark))
    explain.withColumn("model", F.lit(best)).write.mode("errorifexists").parquet(
        f"{report_dir}/explanation")
    M.union_all(curves).write.mode("errorifexists").parquet(f"{report_dir}/roc_curve")
    log.info("decline model report written to %s; best model %s", report_dir, best)
    return ranked.orderBy("ordinal").select("model", "test_auc", "test_accuracy", "cv_auc_mean",
                                            "cv_auc_spread", "is_best")


# Checking SQL (DuckDB) over the raw tables, built on the modelling frame's SQL.

NUMERIC_FEATURES_SQL = f"""
SELECT player_id, match_id, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in FEATURE_COLUMNS)}
FROM ({FEATURES_SQL})
"""

MEAN_IMPUTE_SQL = f"""
SELECT player_id, match_id,
       {", ".join(f"COALESCE(CAST({c} AS DOUBLE), avg({c}) OVER ()) AS {c}" for c in FEATURE_COLUMNS)}
FROM ({FEATURES_SQL})
"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT player_id, match_id,
       [{", ".join(f"COALESCE(CAST({c} AS DOUBLE), avg({c}) OVER ())" for c in FEATURE_COLUMNS)}]
         AS features,
       CAST(decline_flag AS DOUBLE) AS label
FROM ({FEATURES_SQL})
"""

STANDARDIZE_SQL = f"""
SELECT player_id, match_id,
       {", ".join(f"CASE WHEN stddev_pop({c}) OVER () > 0 THEN ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () ELSE 0.0 END AS {c}" for c in FEATURE_COLUMNS)}
FROM ({MEAN_IMPUTE_SQL})
"""

COLUMN_MEANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, avg(CAST({c} AS DOUBLE)) AS mean, count({c}) AS non_null "
    f"FROM ({FEATURES_SQL})" for c in FEATURE_COLUMNS)

CLASS_WEIGHTS_SQL = f"""
SELECT decline_flag, count(*) AS rows,
       (SELECT count(*) FROM ({FEATURES_SQL}))
         / ((SELECT count(DISTINCT decline_flag) FROM ({FEATURES_SQL})) * count(*)) AS weight
FROM ({FEATURES_SQL}) GROUP BY decline_flag
"""

LABEL_CORRELATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature,
       CASE WHEN stddev_pop({c}) * stddev_pop(decline_flag) > 0
            THEN covar_pop({c}, decline_flag) / (stddev_pop({c}) * stddev_pop(decline_flag))
       END AS correlation
FROM (SELECT {c}, decline_flag FROM ({FEATURES_SQL})
      WHERE {c} IS NOT NULL AND decline_flag IS NOT NULL)"""
    for c in ["performance_score", "rolling_avg_3"])

GROUPED_DESCRIBE_SQL = f"""
SELECT decline_flag, count(performance_score) AS count, avg(performance_score) AS mean,
       stddev_samp(performance_score) AS std, min(performance_score) AS min,
       quantile_cont(performance_score, 0.25) AS q25,
       quantile_cont(performance_score, 0.5) AS median,
       quantile_cont(performance_score, 0.75) AS q75, max(performance_score) AS max
FROM ({FEATURES_SQL}) GROUP BY decline_flag
"""
