"""Pre-match decline alerts from information available before kick-off.

The performance score of an appearance is computed from the skills in force
on the match day. Before a match, the freshest skills known are those of the
latest snapshot dated strictly before the match day. Comparing the score
those skills imply with the player's score in their previous appearance
tells, before the match, which selected players are set to decline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwatch.functions.scores import SKILL_DEFAULTS, weighted_score, with_defaults
from formwatch.operators.asof import asof_join
from formwatch.operators.history import DEFAULT_SPLIT, HotSplit, decline_flag, history_context
from formwatch.operators.metrics import precision_recall
from formwatch.operators.reshape import appearances
from formwatch.plans import tables as T
from formwatch.session import stored
from formwatch.sources.raw import read_all_raw


def decline_alerts(match_raw: DataFrame, attributes_raw: DataFrame,
                   split: HotSplit = DEFAULT_SPLIT) -> DataFrame:
    """Every selected player, with an alert if the expected score is below their last one.

    Columns: match_id, match_date, player_id, position, previous_score (the
    player's score in their previous appearance), expected_score (from the
    snapshot known the day before), expected_change and alert. Players without
    a previous appearance are not alerted. ``decline_flag`` tells what happened:
    whether the score in the match itself was lower.
    """
    hot = T.hot_players(match_raw, attributes_raw, split)
    apps = appearances(match_raw)
    snaps = T.snapshot_days(attributes_raw, list(T.SNAPSHOT_SKILLS.values()))
    stats = T.player_match_stats_table(match_raw, attributes_raw, split, hot)
    scored = stats.withColumn("performance_score", weighted_score())
    history = history_context(scored.select("player_id", "match_id", "match_date",
                                            "performance_score"),
                              "player_id", T.HISTORY_ORDER, "performance_score", lags=1,
                              split=split, hot=hot)
    eve = apps.withColumn("eve", F.date_sub("match_date", 1))
    known = asof_join(eve, snaps, event_key="player_id", event_time="eve",
                      snap_key="player_api_id", snap_time="snap_day", snap_tie="snap_order",
                      payload=list(T.SNAPSHOT_SKILLS.values()), split=split, prefix="k_",
                      hot=hot)
    expected = with_defaults(known.select(
        "match_id", "player_id", "match_date", "position",
        *[F.col("k_" + src).alias(name) for name, src in T.SNAPSHOT_SKILLS.items()]),
        SKILL_DEFAULTS).withColumn("expected_score", weighted_score())
    joined = expected.join(history.select(
        "match_id", "player_id", F.col("h_lag_1").alias("previous_score"),
        decline_flag(F.col("performance_score"), F.col("h_lag_1")).alias("decline_flag")),
                           on=["match_id", "player_id"], how="inner")
    change = F.col("expected_score") - F.col("previous_score")
    return joined.select("match_id", "match_date", "player_id", "position", "previous_score",
                         "expected_score", change.alias("expected_change"),
                         (change < 0).alias("alert"), "decline_flag")


def pre_match_decline_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The alerted appearances: selected players expected to score below their last match."""
    raw = read_all_raw(spark, source_dir)
    return decline_alerts(raw["match_raw"], raw["player_attributes_raw"]).where("alert").drop("decline_flag")


def precision_recall_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every expected drop as threshold: declines caught, false alerts, precision and recall."""
    raw = read_all_raw(spark, source_dir)
    drops = decline_alerts(raw["match_raw"], raw["player_attributes_raw"]).select(
        F.round(F.col("previous_score") - F.col("expected_score"), 6).alias("drop"), "decline_flag")
    return precision_recall(stored(drops, "expected-drops"), "decline_flag", "drop")


_EXPECTED_SQL = f"""
WITH apps AS ({T.APPEARANCES_SQL}),
snaps AS (SELECT DISTINCT * FROM player_attributes_raw),
ranked AS (
  SELECT a.match_id, a.player_id, a.match_date, a.position, s.overall_rating, s.finishing,
         s.shot_power, s.dribbling, s.short_passing, s.long_passing, s.acceleration, s.stamina,
         row_number() OVER (PARTITION BY a.match_id, a.player_id
                            ORDER BY s.date DESC NULLS LAST, s.id DESC NULLS LAST) AS rn
  FROM apps a LEFT JOIN snaps s
    ON s.player_api_id = a.player_id AND CAST(s.date AS DATE) <= a.match_date - 1),
expected AS (
  SELECT match_id, player_id, match_date, position,
         (2 * COALESCE(overall_rating, 65.0) + 1.5 * COALESCE(finishing, 50.0)
          + COALESCE(shot_power, 50.0) + 1.5 * COALESCE(dribbling, 50.0)
          + COALESCE(short_passing, 50.0) + 1.5 * COALESCE(long_passing, 50.0)
          + COALESCE(acceleration, 50.0) + COALESCE(stamina, 50.0)) / 1000 * 100
           AS expected_score
  FROM ranked WHERE rn = 1),
previous AS (
  SELECT match_id, player_id,
         lag(performance_score) OVER (PARTITION BY player_id ORDER BY match_date, match_id)
           AS previous_score, decline_flag
  FROM ({T.PERFORMANCE_SQL}))
SELECT e.match_id, e.match_date, e.player_id, e.position, p.previous_score, e.expected_score,
       e.expected_score - p.previous_score AS expected_change,
       e.expected_score - p.previous_score < 0 AS alert, decline_flag
FROM expected e JOIN previous p ON p.match_id = e.match_id AND p.player_id = e.player_id
"""

PRE_MATCH_DECLINE_ALERTS_SQL = f"SELECT * EXCLUDE (decline_flag) FROM ({_EXPECTED_SQL}) WHERE alert"

PRECISION_RECALL_CURVE_SQL = f"""
WITH d AS (SELECT round(previous_score - expected_score, 6) AS fall, decline_flag FROM ({_EXPECTED_SQL})),
t AS (SELECT fall, sum(count(*) FILTER (decline_flag = 1)) OVER w AS tp,
             sum(count(*) FILTER (decline_flag = 0)) OVER w AS fp
      FROM d WHERE fall IS NOT NULL GROUP BY fall WINDOW w AS (ORDER BY fall DESC)),
every AS (SELECT count(*) FILTER (decline_flag = 1) AS p, count(*) FILTER (decline_flag = 0) AS n FROM d)
SELECT fall AS threshold, CAST(tp AS BIGINT) AS true_positives, CAST(fp AS BIGINT) AS false_positives,
       CAST(p - tp AS BIGINT) AS false_negatives, CAST(n - fp AS BIGINT) AS true_negatives,
       tp / (tp + fp) AS precision, CASE WHEN p > 0 THEN tp / p END AS recall
FROM t, every
"""
