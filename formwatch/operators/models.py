"""Decline classifiers in MLlib pipelines, with preparation fitted on training rows only.

Each model is one ``pyspark.ml.Pipeline``: a mean imputer, a vector assembler,
for logistic regression a z-score scaler using the population deviation, and
the classifier. Fitting the whole pipeline on the training rows keeps
imputation means and scaling statistics out of the test rows and out of each
held-out fold. The fitted ``PipelineModel`` scores new rows one by one.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from formwatch.operators.metrics import accuracy, roc_auc
from formwatch.operators.trees import BoostingClassifier, ForestClassifier

MODEL_ORDER = ["random_forest", "gradient_boosting", "logistic_regression"]
WEIGHT = "_class_weight"
FEATURES = "features"


@dataclass(frozen=True)
class ModelSettings:
    """Settings of the three decline models.

    The forest has no "minimum rows to split" setting, as in MLlib; requiring
    ``min_rows_to_split / 2`` rows in each child is the nearest stand-in.
    """

    forest_trees: int = 100
    forest_depth: int = 10
    min_rows_to_split: int = 50
    boosting_rounds: int = 100
    boosting_depth: int = 5
    boosting_rate: float = 0.1
    boosting_sample: float = 0.8
    inverse_penalty: float = 1.0
    max_iter: int = 1000
    tol: float = 1e-10
    max_bins: int = 32
    seed: int = 42
    threshold: float = 0.5


DEFAULT_SETTINGS = ModelSettings()


def as_doubles(df: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    return df.select(*keep, *[F.col(c).cast("double").alias(c) for c in cols])


def numeric_only(df: DataFrame, requested: list[str], keep: list[str]) -> DataFrame:
    """The requested columns whose declared type is a number, as doubles, beside ``keep``.

    Values never decide: text made of digits is dropped, a number column without
    any value stays. A requested column that does not exist is an error.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in requested if c not in types]
    if missing:
        raise ValueError(f"requested features that do not exist: {missing}")
    return as_doubles(df, [c for c in requested if isinstance(types[c], NumericType)], keep)


def require_values(df: DataFrame, cols: list[str]) -> None:
    """Fail, naming the columns, when a feature has no non-NULL value at all."""
    counts = df.agg(*[F.count(c).alias(c) for c in cols]).first()
    empty = [c for c in cols if counts[c] == 0]
    if empty:
        raise ValueError(f"features without any value, cannot impute: {empty}")


def mean_imputer(cols: list[str]) -> Imputer:
    return Imputer(strategy="mean", inputCols=cols, outputCols=[f"_imp_{c}" for c in cols])


def impute_means(df: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    """Cast features to double and fill NULLs with each feature's mean over all rows."""
    doubles = as_doubles(df, cols, keep)
    require_values(doubles, cols)
    model = mean_imputer(cols).fit(doubles)
    filled = model.transform(doubles)
    return filled.select(*keep, *[F.col(f"_imp_{c}").alias(c) for c in cols])


def standardize(df: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    """Z-scores with each column's mean and population deviation; constants become 0.

    The statistics are one aggregate row joined back on a constant key, so
    nothing is collected to the driver.
    """
    stats = df.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols],
                   *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols]).withColumn("_g", F.lit(1))
    joined = df.withColumn("_g", F.lit(1)).join(F.broadcast(stats), "_g")
    return joined.select(*keep, *[
        F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
        .otherwise(F.lit(0.0)).alias(c) for c in cols])


def class_weight_table(df: DataFrame, label: str) -> DataFrame:
    """Rows per class and the balanced weight n / (k * rows)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.agg(F.sum("rows").alias("_n"), F.count(F.lit(1)).alias("_k")).withColumn("_g", F.lit(1))
    return (counts.withColumn("_g", F.lit(1)).join(F.broadcast(totals), "_g")
            .select(label, "rows", (F.col("_n") / (F.col("_k") * F.col("rows"))).alias("weight")))


def with_class_weights(df: DataFrame, label: str) -> tuple[DataFrame, float, int]:
    """Add each row's balanced class weight; return the frame, weight sum and row count.

    The per-class weights are a handful of numbers, collected and applied as
    a literal expression.
    """
    rows = class_weight_table(df, label).collect()
    expr = F.lit(None).cast("double")
    for r in rows:
        expr = F.when(F.col(label) == F.lit(r[label]), F.lit(float(r["weight"]))).otherwise(expr)
    total = sum(float(r["weight"]) * int(r["rows"]) for r in rows)
    return df.withColumn(WEIGHT, expr), total, sum(int(r["rows"]) for r in rows)


def build_pipeline(name: str, cols: list[str], label: str, n_train: int, weight_sum: float,
                   s: ModelSettings = DEFAULT_SETTINGS) -> Pipeline:
    # Cached node ids would take a number per row and tree, written anew at every
    # level; walking down the few levels of a tree instead gives the same trees.
    imputed = [f"_imp_{c}" for c in cols]
    stages = [mean_imputer(cols), VectorAssembler(inputCols=imputed, outputCol="_raw",
                                                  handleInvalid="error")]
    if name == "random_forest":
        stages.append(ForestClassifier(
            featuresCol="_raw", labelCol=label, weightCol=WEIGHT, numTrees=s.forest_trees,
            maxDepth=s.forest_depth, minInstancesPerNode=max(1, s.min_rows_to_split // 2),
            featureSubsetStrategy="sqrt", maxBins=s.max_bins, seed=s.seed, cacheNodeIds=False,
            maxMemoryInMB=512))
    elif name == "gradient_boosting":
        stages.append(BoostingClassifier(
            featuresCol="_raw", labelCol=label, maxIter=s.boosting_rounds,
            maxDepth=s.boosting_depth, stepSize=s.boosting_rate,
            subsamplingRate=s.boosting_sample, maxBins=s.max_bins, seed=s.seed,
            cacheNodeIds=False))
    elif name == "logistic_regression":
        # StandardScaler divides by the sample deviation; rescaling by
        # sqrt(n / (n - 1)) turns that into the population deviation.
        factor = math.sqrt(n_train / (n_train - 1)) if n_train > 1 else 1.0
        stages += [
            StandardScaler(inputCol="_raw", outputCol="_std", withMean=True, withStd=True),
            ElementwiseProduct(inputCol="_std", outputCol="_scaled",
                               scalingVec=Vectors.dense([factor] * len(cols))),
            LogisticRegression(
                featuresCol="_scaled", labelCol=label, weightCol=WEIGHT, elasticNetParam=0.0,
                regParam=1.0 / (s.inverse_penalty * weight_sum), standardization=False,
                fitIntercept=True, maxIter=s.max_iter, tol=s.tol)]
    else:
        raise ValueError(f"unknown model {name}")
    return Pipeline(stages=stages)


def fit(name: str, train: DataFrame, cols: list[str], label: str,
        s: ModelSettings = DEFAULT_SETTINGS) -> PipelineModel:
    """Fit one model's whole pipeline on training rows (label as double)."""
    prepared = as_doubles(train, cols, [label]).withColumn(label, F.col(label).cast("double"))
    weighted, weight_sum, n_train = with_class_weights(prepared, label)
    return build_pipeline(name, cols, label, n_train, weight_sum, s).fit(weighted)


def score(model: PipelineModel, df: DataFrame, cols: list[str], keep: list[str],
          threshold: float = 0.5) -> DataFrame:
    """Decline probability and predicted class (1 when probability >= threshold)."""
    prepared = as_doubles(df, cols, keep)
    out = model.transform(prepared)
    prob = vector_to_array(F.col("probability"))[1]
    return out.select(*keep, prob.alias("probability"),
                      F.when(prob >= F.lit(threshold), 1).otherwise(0).cast("int").alias("prediction"))


def classifier(model: PipelineModel):
    return model.stages[-1]


def feature_ranking(values: list[float], cols: list[str], value_name: str, spark) -> DataFrame:
    """Rank features by descending value; ties keep the feature order given."""
    rows = [(i, c, float(v)) for i, (c, v) in enumerate(zip(cols, values))]
    ranked = sorted(rows, key=lambda r: (-r[2], r[0]))
    return spark.createDataFrame([(k + 1, c, v) for k, (_, c, v) in enumerate(ranked)],
                                 f"rank int, feature string, {value_name} double")


def importances(model: PipelineModel, cols: list[str], spark) -> DataFrame:
    """Impurity importances of a fitted tree ensemble, summing to 1, ranked."""
    return feature_ranking(classifier(model).featureImportances.toArray().tolist(), cols,
                           "importance", spark)


def coefficients(model: PipelineModel, cols: list[str], spark) -> DataFrame:
    """Coefficients of a fitted logistic regression, ranked by signed value."""
    return feature_ranking(classifier(model).coefficients.toArray().tolist(), cols,
                           "coefficient", spark)


def evaluate(name: str, scored: DataFrame, label: str) -> DataFrame:
    """(model, accuracy, auc) of scored rows against the label."""
    acc = accuracy(scored, label, "prediction").select("accuracy").withColumn("_g", F.lit(1))
    auc = roc_auc(scored, label, "probability").withColumn("_g", F.lit(1))
    return acc.join(auc, "_g").select(F.lit(name).alias("model"), "accuracy", "auc")


def held_out_auc(name: str, data: DataFrame, held: Column, cols: list[str], label: str,
                 s: ModelSettings = DEFAULT_SETTINGS) -> float | None:
    """Exact AUC on the rows where ``held`` is true, of a model fitted on the others."""
    model = fit(name, data.where(~held), cols, label, s)
    return roc_auc(score(model, data.where(held), cols, [label], s.threshold), label, "probability").first()["auc"]


def at_once(work, tasks: list, parallelism: int = 3) -> list:
    """Run ``work`` on each task as concurrent Spark jobs, like ``CrossValidator(parallelism=...)``."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(work, tasks))


def cross_validate(data: DataFrame, cols: list[str], label: str, models: list[str] = MODEL_ORDER, k: int = 3,
                   s: ModelSettings = DEFAULT_SETTINGS, parallelism: int = 3) -> DataFrame:
    """AUC on each held-out fold of each model, refitted on the other folds.

    ``data`` has the fold number of each row in ``fold``.
    """
    tasks = [(name, fold) for name in models for fold in range(k)]
    found = at_once(lambda t: held_out_auc(t[0], data, F.col("fold") == t[1], cols, label, s), tasks, parallelism)
    return data.sparkSession.createDataFrame([(*t, auc) for t, auc in zip(tasks, found, strict=True)],
                                             "model string, fold int, auc double")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
