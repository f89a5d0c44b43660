"""Comparing distributions exactly, without bins and without sorting one in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwatch.operators.ordering import running_totals
from formwatch.session import stored


def drift_from_earlier(df: DataFrame, features: list[str], period_col: str, digits: int = 6) -> DataFrame:
    """How far each feature's distribution in a period lies from all earlier periods together.

    Returns (feature, period, values, earlier_values, drift) for each feature and
    each period but the first, periods being ordered by ``period_col``. ``drift`` is
    the largest distance between the two cumulative distributions (the two-sample
    Kolmogorov-Smirnov statistic) of values rounded to ``digits``; NULL if either
    has no values. NULL values and rows without a period are left out.

    Rows are counted per value and period first. One running total over the
    values, cut into ranges, then serves all periods. There are few of them.
    """
    periods = [r[0] for r in df.select(period_col).where(F.col(period_col).isNotNull()).distinct()
               .orderBy(period_col).collect()]
    if len(periods) < 2:
        kind = df.schema[period_col].dataType.simpleString()
        return df.sparkSession.createDataFrame(
            [], f"feature string, period {kind}, values long, earlier_values long, drift double")
    long = (df.where(F.col(period_col).isNotNull()).select(F.col(period_col).alias("period"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.round(F.col(c).cast("double"), digits).alias("value"))
        for c in features]))).where("value is not null"))
    in_period = [f"in_{i}" for i in range(len(periods))]
    counts = stored(long.groupBy("feature", "value").agg(
        *[F.count(F.when(F.col("period") == p, 1)).alias(n) for p, n in zip(periods, in_period, strict=True)],
        F.count("*").alias("rows")), "value-counts")
    totals = counts.groupBy("feature").agg(*[F.sum(n).alias(f"all_{n}") for n in in_period])
    reached = running_totals(counts, "value", in_period, group_cols=["feature"]).join(
        F.broadcast(totals), "feature")  # one row per feature

    def share(chosen: list[str]):
        """The part of the values in some periods that lies at or below this one."""
        upto, total = F.lit(0), F.lit(0)
        for n in chosen:
            upto, total = upto + F.col(n) + F.col(f"before_{n}"), total + F.col(f"all_{n}")
        return F.try_divide(upto, total)

    gaps = reached.groupBy("feature").agg(*[
        F.max(F.abs(share([in_period[i]]) - share(in_period[:i]))).alias(f"gap_{i}")
        for i in range(1, len(periods))])
    names = df.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    known = names.join(totals, "feature", "left").join(gaps, "feature", "left").fillna(0, [f"all_{n}" for n in in_period])
    return known.select("feature", F.inline(F.array(*[
        F.struct(F.lit(periods[i]).alias("period"), F.col(f"all_{in_period[i]}").alias("values"),
                 sum((F.col(f"all_{n}") for n in in_period[1:i]), F.col(f"all_{in_period[0]}")).alias("earlier_values"),
                 F.col(f"gap_{i}").alias("drift")) for i in range(1, len(periods))])))
