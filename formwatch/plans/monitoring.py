"""Watching scores and model features over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwatch.operators.distributions import drift_from_earlier
from formwatch.operators.history import DEFAULT_SPLIT, HotSplit
from formwatch.plans import tables as T
from formwatch.plans.batch import feature_frame, stored_tables
from formwatch.schemas import FEATURE_COLUMNS
from formwatch.session import run_dir, stored
from formwatch.sources.raw import read_raw

# Size of the daily summaries. The rank error of a merged one is about 0.3%.
SKETCH_SIZE = 1024
QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def _matches(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "match_raw").dropDuplicates(["id"]).select(
        F.col("id").alias("match_id"), "league_id", "season")


def feature_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per season, how far each model feature has moved from all earlier seasons."""
    seasons = _matches(spark, source_dir).drop("league_id")
    rows = stored(feature_frame(spark, source_dir).join(seasons, "match_id"), "features-by-season")
    return drift_from_earlier(rows, FEATURE_COLUMNS, "season").select(
        "feature", F.col("period").alias("season"), F.col("values").alias("season_values"), "earlier_values", "drift")


def daily_score_summaries(appearances: DataFrame, matches: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One row per league and match day: season, count, sum and a quantile sketch of the scores."""
    return (appearances.join(matches, "match_id").groupBy("league_id", "season", "match_date")
            .agg(F.count("performance_score").alias("appearances"), F.sum("performance_score").alias("total"),
                 F.kll_sketch_agg_double("performance_score", size).alias("sketch")))


def summarise_periods(days: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Monthly, seasonal and overall score distributions per league, from daily summaries alone."""
    periods = F.array(*[F.struct(F.lit(kind).alias("period_type"), value.alias("period")) for kind, value in {
        "month": F.date_format("match_date", "yyyy-MM"), "season": F.col("season"), "all": F.lit("all")}.items()])
    merged = (days.select("*", F.inline(periods)).groupBy("league_id", "period_type", "period")
              .agg(F.sum("appearances").alias("appearances"), F.sum("total").alias("total"),
                   F.kll_merge_agg_double("sketch", size).alias("sketch")))
    return merged.select(
        "league_id", "period_type", "period", "appearances", (F.col("total") / F.col("appearances")).alias("mean_score"),
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUARTILES.items()])


def score_distribution_by_period(spark: SparkSession, source_dir: str, split: HotSplit = DEFAULT_SPLIT,
                                 summary_dir: str | None = None) -> DataFrame:
    """How performance scores are spread per league in every month and season.

    The daily summaries are stored below ``summary_dir``; later days can be added
    to them, and any other period be derived, without reading appearances again.
    """
    path = summary_dir or run_dir(spark, "daily_scores")
    appearances = stored_tables(spark, source_dir, split)["appearances"]
    daily_score_summaries(appearances, _matches(spark, source_dir)).write.parquet(path)
    return summarise_periods(spark.read.parquet(path))


FEATURE_DRIFT_SQL = f"""
WITH f AS (SELECT * FROM ({T.FEATURES_SQL}) JOIN (SELECT DISTINCT id AS match_id, season FROM match_raw)
           USING (match_id)),
v AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS feature, season, round(CAST({c} AS DOUBLE), 6) AS v FROM f" for c in FEATURE_COLUMNS)}),
pairs AS (SELECT feature, s.season, v, v.season = s.season AS own
          FROM v JOIN (SELECT DISTINCT season FROM f) s ON v.season <= s.season
          WHERE s.season > (SELECT min(season) FROM f)),
counts AS (SELECT feature, season, v, count(v) FILTER (own) AS a, count(v) FILTER (NOT own) AS b
           FROM pairs GROUP BY feature, season, v),
reached AS (SELECT feature, season, v, sum(a) OVER w AS a, sum(b) OVER w AS b,
                   sum(a) OVER all_ AS n, sum(b) OVER all_ AS m
            FROM counts
            WINDOW w AS (PARTITION BY feature, season ORDER BY v NULLS LAST),
                   all_ AS (PARTITION BY feature, season))
SELECT feature, season, CAST(max(n) AS BIGINT) AS season_values, CAST(max(m) AS BIGINT) AS earlier_values,
       CASE WHEN max(n) > 0 AND max(m) > 0 THEN max(abs(a / n - b / m)) END AS drift
FROM reached GROUP BY feature, season
"""
