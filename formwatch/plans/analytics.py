"""Analytics over appearances and the performance history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formwatch.functions.context import AWAY, HOME, match_result, side_perspective
from formwatch.functions.dates import age_in_years
from formwatch.operators.history import DEFAULT_SPLIT, HotSplit, decline_flag, history_context
from formwatch.operators.reshape import appearances, lineup_slots, unpivot_slots
from formwatch.plans import tables as T
from formwatch.plans.tables import (APPEARANCES_SQL, HISTORY_ORDER, PERFORMANCE_SQL,
                                    PERFORMANCE_WITH_POSITION_SQL)
from formwatch.sources.raw import read_all_raw, read_raw


def lineup_slots_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each match's 22 line-up slots as rows, empty slots included."""
    return lineup_slots(read_raw(spark, source_dir, "match_raw"))


def player_appearance_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches per player, split into home and away appearances."""
    apps = appearances(read_raw(spark, source_dir, "match_raw"))
    home = F.when(F.col("position") == HOME, 1).otherwise(0)
    return apps.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("matches"), F.sum(home).cast("long").alias("home"),
        F.sum(1 - home).cast("long").alias("away"))


def side_perspective_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each appearance's match result from the player's side."""
    apps = appearances(read_raw(spark, source_dir, "match_raw"),
                       extra=["home_team_goal", "away_team_goal"])
    ctx = side_perspective("position", "home_team_goal", "away_team_goal")
    return apps.select("match_id", "player_id", *[c.alias(n) for n, c in ctx.items()])


def age_at_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each appearance with the player's age in completed years on the match day."""
    apps = appearances(read_raw(spark, source_dir, "match_raw"))
    body = T.player_body(read_raw(spark, source_dir, "player_raw"))
    return (apps.join(body, on="player_id", how="left")
            .select("match_id", "player_id", age_in_years("match_date", "birthday").alias("age")))


def team_match_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two rows per match, one per team, with goals for and against and the result."""
    matches = read_raw(spark, source_dir, "match_raw").dropDuplicates(["id"])
    sides = unpivot_slots(
        matches, [F.col("id").alias("match_id"), "home_team_goal", "away_team_goal"],
        sides={HOME: ["home_team_api_id"], AWAY: ["away_team_api_id"]}, member_col="team_api_id")
    teams = (read_raw(spark, source_dir, "team_raw").groupBy("team_api_id")
             .agg(F.min_by("team_long_name", "id").alias("team_long_name")))
    home = F.col("side") == HOME
    goals_for = F.when(home, F.col("home_team_goal")).otherwise(F.col("away_team_goal"))
    goals_against = F.when(home, F.col("away_team_goal")).otherwise(F.col("home_team_goal"))
    return (sides.join(teams, on="team_api_id", how="left")
            .select("match_id", "side", "team_api_id", "team_long_name",
                    goals_for.alias("goals_for"), goals_against.alias("goals_against"),
                    match_result(goals_for, goals_against).alias("result")))


def player_form_summary(spark: SparkSession, source_dir: str,
                        split: HotSplit = DEFAULT_SPLIT) -> DataFrame:
    """Per player: appearances, declines, decline rate, latest form and mean score."""
    return form_summary(T.build_all(read_all_raw(spark, source_dir), split)["performance"])


def form_summary(perf: DataFrame) -> DataFrame:
    """One aggregate per player; the latest row is picked with max_by, not a window."""
    last = F.max_by(F.struct("performance_score", "rolling_avg_3"),
                    F.struct(*HISTORY_ORDER))
    agg = perf.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.sum("decline_flag").cast("long").alias("declines"),
        last.alias("last"), F.avg("performance_score").alias("mean_score"))
    return agg.select("player_id", "appearances", "declines",
                      (F.col("declines") / F.col("appearances")).alias("decline_rate"),
                      F.col("last.performance_score").alias("last_score"),
                      F.col("last.rolling_avg_3").alias("last_rolling_avg_3"), "mean_score")


def next_decline_label(spark: SparkSession, source_dir: str,
                       split: HotSplit = DEFAULT_SPLIT) -> DataFrame:
    """Whether each appearance's next appearance scores strictly lower (no leakage)."""
    built = T.build_all(read_all_raw(spark, source_dir), split)
    ctx = history_context(built["performance"].select("player_id", "match_id", "match_date",
                                                      "performance_score"),
                          "player_id", HISTORY_ORDER, "performance_score", leads=1, split=split,
                          hot=built["hot"])
    nxt = F.col("h_lead_1")
    return ctx.select("player_id", "match_id",
                      decline_flag(nxt, F.col("performance_score")).alias("next_decline"),
                      nxt.isNotNull().alias("has_next"))


def past_only_profile(spark: SparkSession, source_dir: str,
                      split: HotSplit = DEFAULT_SPLIT) -> DataFrame:
    """Career count, mean and sample deviation over strictly earlier appearances."""
    built = T.build_all(read_all_raw(spark, source_dir), split)
    ctx = history_context(built["performance"].select("player_id", "match_id", "match_date",
                                                      "performance_score"),
                          "player_id", HISTORY_ORDER, "performance_score", past_moments=True,
                          split=split, hot=built["hot"])
    return ctx.select("player_id", "match_id", F.col("h_past_count").alias("past_games"),
                      F.col("h_past_mean").alias("past_avg_score"),
                      F.col("h_past_sd").alias("past_volatility"))


def decline_streaks(spark: SparkSession, source_dir: str,
                    split: HotSplit = DEFAULT_SPLIT) -> DataFrame:
    """Per player: the longest run of consecutive declines, and the run still open.

    A run is a maximal sequence of consecutive appearances with decline_flag 1.
    Each appearance is labelled by the number of non-declining appearances up
    to and including it (the running count below, taken from the skew-safe
    history operator); the declines sharing a label form one run, so the run
    lengths are plain aggregates and no window holds a whole player.
    """
    built = T.build_all(read_all_raw(spark, source_dir), split)
    perf = built["performance"].select(
        "player_id", "match_id", "match_date", "decline_flag",
        F.when(F.col("decline_flag") == 0, F.lit(1.0)).alias("_steady"))
    ctx = history_context(perf, "player_id", HISTORY_ORDER, "_steady", past_moments=True,
                          split=split, hot=built["hot"])
    labelled = ctx.withColumn(
        "_run", F.col("h_past_count") + F.when(F.col("decline_flag") == 0, 1).otherwise(0))
    runs = (labelled.where(F.col("decline_flag") == 1).groupBy("player_id", "_run")
            .agg(F.count(F.lit(1)).alias("_len")))
    longest = runs.groupBy("player_id").agg(F.max("_len").alias("longest_streak"))
    last = labelled.groupBy("player_id").agg(
        F.max_by(F.struct("decline_flag", "_run"), F.struct(*HISTORY_ORDER)).alias("_last"),
        F.count(F.lit(1)).alias("appearances"))
    open_run = last.join(runs, on=[last["player_id"] == runs["player_id"],
                                   F.col("_last._run") == runs["_run"]], how="left").select(
        last["player_id"], "appearances",
        F.when(F.col("_last.decline_flag") == 1, F.col("_len")).otherwise(F.lit(0))
        .cast("long").alias("current_streak"))
    return (open_run.join(longest, on="player_id", how="left")
            .select("player_id", "appearances",
                    F.coalesce(F.col("longest_streak"), F.lit(0)).cast("long").alias("longest_streak"),
                    "current_streak"))


def decline_rate_by_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appearances, declines and decline rate per age at the match (NULL age grouped)."""
    perf = T.build_all(read_all_raw(spark, source_dir))["performance"]
    return (perf.groupBy("age")
            .agg(F.count(F.lit(1)).alias("appearances"),
                 F.sum("decline_flag").cast("long").alias("declines"))
            .withColumn("decline_rate", F.col("declines") / F.col("appearances")))


def team_season_form(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per team and season: appearances, mean performance score and decline rate."""
    raw = read_all_raw(spark, source_dir)
    hot = T.hot_players(raw["match_raw"], raw["player_attributes_raw"])
    stats = T.player_match_stats_table(raw["match_raw"], raw["player_attributes_raw"], hot=hot)
    perf = T.performance_table(stats, raw["player_raw"], keep=["position"], hot=hot)
    matches = (raw["match_raw"].dropDuplicates(["id"])
               .select(F.col("id").alias("match_id"), "season", "home_team_api_id",
                       "away_team_api_id"))
    team = F.when(F.col("position") == HOME, F.col("home_team_api_id")).otherwise(
        F.col("away_team_api_id"))
    return (perf.join(matches, on="match_id", how="left")
            .groupBy(team.alias("team_api_id"), "season")
            .agg(F.count(F.lit(1)).alias("appearances"),
                 F.avg("performance_score").alias("mean_score"),
                 F.avg("decline_flag").alias("decline_rate")))


def top_decliners(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` players with the most declines, lower player id first on ties."""
    perf = T.build_all(read_all_raw(spark, source_dir))["performance"]
    per_player = perf.groupBy("player_id").agg(
        F.sum("decline_flag").cast("long").alias("declines"),
        F.count(F.lit(1)).alias("appearances"))
    top = per_player.orderBy(F.desc("declines"), F.asc("player_id")).limit(k)
    # The window runs over the k rows kept by the top-k, not over the players.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("declines"), F.asc("player_id"))).cast("int"))
    return ranked.select("rank", "player_id", "declines", "appearances")


LINEUP_SLOTS_SQL = """
WITH m AS (SELECT DISTINCT * FROM match_raw)
SELECT id AS match_id, 'home' AS side, slot::INTEGER AS slot, player_id
FROM (SELECT id, UNNEST(range(1, 12)) AS slot,
             UNNEST([home_player_1, home_player_2, home_player_3, home_player_4, home_player_5,
                     home_player_6, home_player_7, home_player_8, home_player_9,
                     home_player_10, home_player_11]) AS player_id FROM m)
UNION ALL
SELECT id, 'away', slot::INTEGER, player_id
FROM (SELECT id, UNNEST(range(1, 12)) AS slot,
             UNNEST([away_player_1, away_player_2, away_player_3, away_player_4, away_player_5,
                     away_player_6, away_player_7, away_player_8, away_player_9,
                     away_player_10, away_player_11]) AS player_id FROM m)
"""

PLAYER_APPEARANCE_COUNTS_SQL = f"""
SELECT player_id, count(*) AS matches,
       CAST(sum(CASE WHEN position = 'home' THEN 1 ELSE 0 END) AS BIGINT) AS home,
       CAST(sum(CASE WHEN position = 'home' THEN 0 ELSE 1 END) AS BIGINT) AS away
FROM ({APPEARANCES_SQL}) GROUP BY player_id
"""

SIDE_PERSPECTIVE_SQL = f"""
WITH m AS (SELECT DISTINCT id, home_team_goal, away_team_goal FROM match_raw)
SELECT a.match_id, a.player_id,
       CASE WHEN position = 'home' THEN 1 ELSE 0 END AS is_home,
       CASE WHEN position = 'home' THEN home_team_goal ELSE away_team_goal END AS own_goals,
       CASE WHEN position = 'home' THEN away_team_goal ELSE home_team_goal END AS opp_goals,
       CASE WHEN position = 'home' THEN home_team_goal - away_team_goal
            ELSE away_team_goal - home_team_goal END AS goal_difference,
       CASE WHEN (position = 'home' AND home_team_goal > away_team_goal)
              OR (position = 'away' AND away_team_goal > home_team_goal) THEN 1 ELSE 0 END
         AS team_won
FROM ({APPEARANCES_SQL}) a JOIN m ON m.id = a.match_id
"""

AGE_AT_MATCH_SQL = f"""
WITH body AS (SELECT player_api_id, arg_min(CAST(birthday AS DATE), id) AS birthday
              FROM player_raw GROUP BY player_api_id)
SELECT a.match_id, a.player_id,
       year(a.match_date) - year(b.birthday)
         - CASE WHEN month(a.match_date) * 100 + day(a.match_date)
                     < month(b.birthday) * 100 + day(b.birthday) THEN 1 ELSE 0 END AS age
FROM ({APPEARANCES_SQL}) a LEFT JOIN body b ON b.player_api_id = a.player_id
"""

TEAM_MATCH_RESULTS_SQL = """
WITH m AS (SELECT DISTINCT id, home_team_api_id, away_team_api_id, home_team_goal,
                           away_team_goal FROM match_raw),
t AS (SELECT team_api_id, arg_min(team_long_name, id) AS team_long_name
      FROM team_raw GROUP BY team_api_id),
s AS (
  SELECT id AS match_id, 'home' AS side, home_team_api_id AS team_api_id,
         home_team_goal AS goals_for, away_team_goal AS goals_against FROM m
  UNION ALL
  SELECT id, 'away', away_team_api_id, away_team_goal, home_team_goal FROM m)
SELECT s.match_id, s.side, s.team_api_id, t.team_long_name, goals_for, goals_against,
       CASE WHEN goals_for > goals_against THEN 'win'
            WHEN goals_for = goals_against THEN 'draw'
            WHEN goals_for < goals_against THEN 'loss' END AS result
FROM s LEFT JOIN t ON t.team_api_id = s.team_api_id
"""

PLAYER_FORM_SUMMARY_SQL = f"""
SELECT player_id, count(*) AS appearances, CAST(sum(decline_flag) AS BIGINT) AS declines,
       sum(decline_flag) / count(*) AS decline_rate,
       arg_max(performance_score, (match_date, match_id)) AS last_score,
       arg_max(rolling_avg_3, (match_date, match_id)) AS last_rolling_avg_3,
       avg(performance_score) AS mean_score
FROM ({PERFORMANCE_SQL}) GROUP BY player_id
"""

NEXT_DECLINE_LABEL_SQL = f"""
SELECT player_id, match_id,
       CASE WHEN lead(performance_score) OVER w < performance_score THEN 1 ELSE 0 END
         AS next_decline,
       lead(performance_score) OVER w IS NOT NULL AS has_next
FROM ({PERFORMANCE_SQL})
WINDOW w AS (PARTITION BY player_id ORDER BY match_date, match_id)
"""

PAST_ONLY_PROFILE_SQL = f"""
SELECT player_id, match_id, count(performance_score) OVER w AS past_games,
       avg(performance_score) OVER w AS past_avg_score,
       stddev_samp(performance_score) OVER w AS past_volatility
FROM ({PERFORMANCE_SQL})
WINDOW w AS (PARTITION BY player_id ORDER BY match_date, match_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

DECLINE_STREAKS_SQL = f"""
WITH p AS (
  SELECT player_id, match_date, match_id, decline_flag,
         row_number() OVER (PARTITION BY player_id ORDER BY match_date, match_id)
       - row_number() OVER (PARTITION BY player_id, decline_flag ORDER BY match_date, match_id)
         AS grp
  FROM ({PERFORMANCE_SQL})),
runs AS (SELECT player_id, grp, count(*) AS len FROM p WHERE decline_flag = 1
         GROUP BY player_id, grp),
last AS (SELECT player_id, count(*) AS appearances,
                arg_max(decline_flag, (match_date, match_id)) AS last_flag,
                arg_max(grp, (match_date, match_id)) AS last_grp
         FROM p GROUP BY player_id)
SELECT l.player_id, l.appearances,
       COALESCE((SELECT max(len) FROM runs r WHERE r.player_id = l.player_id), 0)
         AS longest_streak,
       CASE WHEN l.last_flag = 1 THEN (SELECT len FROM runs r WHERE r.player_id = l.player_id
                                          AND r.grp = l.last_grp) ELSE 0 END AS current_streak
FROM last l
"""

DECLINE_RATE_BY_AGE_SQL = f"""
SELECT age, count(*) AS appearances, CAST(sum(decline_flag) AS BIGINT) AS declines,
       sum(decline_flag) / count(*) AS decline_rate
FROM ({PERFORMANCE_SQL}) GROUP BY age
"""

TEAM_SEASON_FORM_SQL = f"""
WITH m AS (SELECT DISTINCT id, season, home_team_api_id, away_team_api_id FROM match_raw)
SELECT CASE WHEN position = 'home' THEN home_team_api_id ELSE away_team_api_id END
         AS team_api_id,
       season, count(*) AS appearances, avg(performance_score) AS mean_score,
       avg(decline_flag) AS decline_rate
FROM ({PERFORMANCE_WITH_POSITION_SQL}) p LEFT JOIN m ON m.id = p.match_id
GROUP BY 1, 2
"""

TOP_DECLINERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY declines DESC, player_id) AS INTEGER) AS rank,
       player_id, declines, appearances
FROM (SELECT player_id, CAST(sum(decline_flag) AS BIGINT) AS declines, count(*) AS appearances
      FROM ({PERFORMANCE_SQL}) GROUP BY player_id)
ORDER BY declines DESC, player_id LIMIT 5
"""
