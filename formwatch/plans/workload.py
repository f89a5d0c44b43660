"""How much players and teams had to play around each match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwatch.functions.context import AWAY, HOME
from formwatch.functions.dates import day_of, epoch_day
from formwatch.operators.calendar import DAY, active_days
from formwatch.operators.history import DEFAULT_SPLIT, HotSplit
from formwatch.plans import tables as T
from formwatch.plans.batch import stored_tables
from formwatch.sources.raw import read_raw

RECENT_DAYS = 30
CONGESTED_DAYS = 3


def rest_and_load(appearances: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Add ``rest_days`` and ``recent_matches`` to appearances of players.

    ``rest_days`` counts from the previous appearance in (match_date, match_id)
    order: 0 on the same day, NULL for the first. ``recent_matches`` counts those 1
    to ``recent_days`` days before. Only earlier appearances matter.
    """
    days = active_days(appearances, "player_id", "match_date", {"recent_matches": (-recent_days, -1)},
                       first_match=F.min("match_id"))
    first = F.col("match_id") == F.col("first_match")
    return (appearances.withColumn(DAY, epoch_day("match_date"))
            .join(days.drop("on_day"), ["player_id", DAY], "left")
            .withColumn("rest_days", F.when(first, F.col(DAY) - F.col("previous_day")).otherwise(0).cast("long"))
            .drop(DAY, "previous_day", "first_match"))


def player_workload(spark: SparkSession, source_dir: str, split: HotSplit = DEFAULT_SPLIT) -> DataFrame:
    """Each player's rest and recent matches at every appearance, beside the decline label."""
    return rest_and_load(stored_tables(spark, source_dir, split)["appearances"]).select(
        "player_id", "match_id", "match_date", "rest_days", "recent_matches", "decline_flag")


def congestion(match_raw: DataFrame, appearances: DataFrame, days: int = CONGESTED_DAYS) -> DataFrame:
    """Two rows per match, one for each side: the team's other matches nearby, and its declines."""
    matches = match_raw.dropDuplicates(["id"]).select(
        F.col("id").alias("match_id"), day_of("date").alias("match_date"), F.inline(F.array(*[
            F.struct(F.lit(side).alias("side"), F.col(f"{side}_team_api_id").alias("team_api_id"))
            for side in (HOME, AWAY)])))
    # A match counts once for its team, whatever the side.
    played = matches.dropDuplicates(["match_id", "team_api_id"])
    near = active_days(played, "team_api_id", "match_date",
                       {"matches_before": (-days, -1), "matches_after": (1, days)})
    players = appearances.groupBy("match_id", F.col("position").alias("side")).agg(
        F.count("*").alias("players"), F.sum("decline_flag").cast("long").alias("declines"))
    return (matches.withColumn(DAY, epoch_day("match_date")).join(near, ["team_api_id", DAY], "left")
            .join(players, ["match_id", "side"], "left").fillna(0, ["players", "declines"])
            .select("match_id", "side", "team_api_id", "match_date", "matches_before",
                    (F.col("on_day") - 1).alias("same_day"), "matches_after", "players", "declines"))


def fixture_congestion(spark: SparkSession, source_dir: str, split: HotSplit = DEFAULT_SPLIT) -> DataFrame:
    """How crowded a team's calendar is around each match, beside how many of its players declined."""
    return congestion(read_raw(spark, source_dir, "match_raw"),
                      stored_tables(spark, source_dir, split)["appearances"])


PLAYER_WORKLOAD_SQL = f"""
SELECT player_id, match_id, match_date,
       match_date - lag(match_date) OVER (PARTITION BY player_id ORDER BY match_date, match_id) AS rest_days,
       count(*) OVER (PARTITION BY player_id ORDER BY match_date
                      RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS recent_matches,
       decline_flag
FROM ({T.PERFORMANCE_SQL})
"""

FIXTURE_CONGESTION_SQL = f"""
WITH m AS (SELECT DISTINCT id AS match_id, CAST(date AS DATE) AS match_date, home_team_api_id, away_team_api_id
           FROM match_raw),
s AS (SELECT match_id, 'home' AS side, home_team_api_id AS team_api_id, match_date FROM m
      UNION ALL SELECT match_id, 'away', away_team_api_id, match_date FROM m),
near AS (
  SELECT s.match_id, s.side,
         count(DISTINCT o.match_id) FILTER (o.match_date < s.match_date) AS matches_before,
         count(DISTINCT o.match_id) FILTER (o.match_date = s.match_date) AS same_day,
         count(DISTINCT o.match_id) FILTER (o.match_date > s.match_date) AS matches_after
  FROM s LEFT JOIN s o ON o.team_api_id = s.team_api_id AND o.match_id <> s.match_id
                      AND o.match_date BETWEEN s.match_date - 3 AND s.match_date + 3
  GROUP BY s.match_id, s.side),
p AS (SELECT match_id, position AS side, count(*) AS players, sum(decline_flag) AS declines
      FROM ({T.PERFORMANCE_WITH_POSITION_SQL}) GROUP BY match_id, position)
SELECT s.match_id, s.side, s.team_api_id, s.match_date, matches_before, same_day, matches_after,
       COALESCE(players, 0) AS players, CAST(COALESCE(declines, 0) AS BIGINT) AS declines
FROM s JOIN near USING (match_id, side) LEFT JOIN p USING (match_id, side)
"""
