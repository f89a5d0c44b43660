"""Column statistics for model preparation and leakage checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwatch.operators.ordering import exact_quantiles

QUARTILES = [0.25, 0.5, 0.75]


def column_means(df: DataFrame, cols: list[str]) -> DataFrame:
    """(feature, mean, non_null) per column, from one aggregate over the table."""
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.count(c).alias(f"n_{c}")]
    wide = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("mean"),
                                 F.col(f"n_{c}").cast("long").alias("non_null")) for c in cols])
    return wide.select(F.inline(entries))


def pearson(x: str, y: str) -> F.Column:
    """Pearson correlation over rows where both are non-NULL; NULL if either is constant."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xv = F.when(both, F.col(x).cast("double"))
    yv = F.when(both, F.col(y).cast("double"))
    sd = F.stddev_pop(xv) * F.stddev_pop(yv)
    return F.when(sd > 0, F.covar_pop(xv, yv) / sd)


def label_correlation(df: DataFrame, cols: list[str], label: str) -> DataFrame:
    """(feature, correlation) of each column with the label, in one aggregate."""
    wide = df.agg(*[pearson(c, label).alias(c) for c in cols])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("correlation")) for c in cols])))


def grouped_describe(df: DataFrame, by: str, value: str, exact: bool = True,
                     accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of ``value`` per group.

    Exact quartiles interpolate linearly between order statistics and are
    computed without sorting any group in one task. The approximate form uses
    ``percentile_approx`` with rank error about 1 / ``accuracy``.
    """
    v = F.col(value)
    base = df.groupBy(by).agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"),
        *([] if exact else [F.percentile_approx(v, QUARTILES, accuracy).alias("_q")]))
    if exact:
        q = exact_quantiles(df, by, value, QUARTILES)
        base = base.join(q, on=by, how="left")
        quart = [F.col("q0"), F.col("q1"), F.col("q2")]
    else:
        quart = [F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]]
    return base.select(by, "count", "mean", "std", "min", quart[0].alias("q25"),
                       quart[1].alias("median"), quart[2].alias("q75"), "max")

