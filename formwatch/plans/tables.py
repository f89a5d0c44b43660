"""The five-table batch: raw source tables to the modelling frame.

players and matches are cleaned dimensions. player_match_stats unpivots the
line-ups and attaches the skills in force on each match day. performance scores
every appearance and adds the player's running form and decline label.
features adds career profile and match context for modelling. Each builder
takes DataFrames and returns a lazy DataFrame; publishing is separate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formwatch.functions.context import side_perspective
from formwatch.functions.dates import age_in_years, day_of
from formwatch.functions.keys import composite_key
from formwatch.functions.scores import (SKILL_DEFAULTS, VOLATILITY_DEFAULT, weighted_score,
                                        with_defaults)
from formwatch.operators.asof import asof_join
from formwatch.operators.history import (BUCKET, DEFAULT_SPLIT, HotEntities, HotSplit, decline_flag,
                                         find_hot, history_context, mean_of, spread_over_buckets)
from formwatch.operators.reshape import appearances
from formwatch.schemas import AWAY_SLOTS, HOME_SLOTS, STAT_SKILLS

SLOT_COLUMNS = HOME_SLOTS + AWAY_SLOTS

# Snapshot column feeding each player_match_stats skill.
SNAPSHOT_SKILLS = {
    "rating": "overall_rating",
    "finishing": "finishing",
    "shot_power": "shot_power",
    "dribbling": "dribbling",
    "short_passing": "short_passing",
    "long_passing": "long_passing",
    "acceleration": "acceleration",
    "stamina": "stamina",
    "aggression": "aggression",
}
HISTORY_ORDER = ["match_date", "match_id"]
TRAILING_GAMES = 3
GOALS = ["home_team_goal", "away_team_goal"]
CAREER = ["career_avg_score", "career_volatility", "career_games_played"]


def players_table(player_raw: DataFrame) -> DataFrame:
    """One row per player row: ids renamed, birthday as a date, NULL body data as 0."""
    return player_raw.select(
        F.col("player_api_id").alias("player_id"),
        "player_name",
        day_of("birthday").alias("birthday"),
        F.coalesce(F.col("height"), F.lit(0.0)).alias("height"),
        F.coalesce(F.col("weight"), F.lit(0.0)).alias("weight"))


def matches_table(match_raw: DataFrame) -> DataFrame:
    """One row per match id with its day, teams and goals."""
    return (match_raw.dropDuplicates(["id"])
            .select(F.col("id").alias("match_id"), day_of("date").alias("date"),
                    "home_team_api_id", "away_team_api_id", "home_team_goal", "away_team_goal"))


def snapshot_days(attributes_raw: DataFrame, columns: list[str]) -> DataFrame:
    """Snapshots with their day, their order within it and the requested skill columns."""
    return attributes_raw.select("player_api_id", day_of("date").alias("snap_day"),
                                 F.struct("date", "id").alias("snap_order"), *columns)


def player_activity(match_raw: DataFrame, attributes_raw: DataFrame) -> DataFrame:
    """(player_id, day) for every filled line-up slot and every snapshot, from raw rows.

    A cheap column scan whose per-player counts bound those of appearances and
    snapshots, so it can pick the hot players for every later step at once.
    """
    slots = (match_raw.select("date", F.explode(F.array(*[F.col(c) for c in SLOT_COLUMNS]))
                              .alias("player_id"))
             .where(F.col("player_id").isNotNull()).select("player_id", day_of("date").alias("day")))
    snaps = attributes_raw.select(F.col("player_api_id").alias("player_id"),
                                  day_of("date").alias("day"))
    return slots.unionByName(snaps)


def hot_players(match_raw: DataFrame, attributes_raw: DataFrame,
                split: HotSplit = DEFAULT_SPLIT) -> HotEntities:
    """Players active enough to have their histories split into time buckets."""
    return find_hot(player_activity(match_raw, attributes_raw), "player_id", "day", split)


def player_match_stats_table(match_raw: DataFrame, attributes_raw: DataFrame,
                             split: HotSplit = DEFAULT_SPLIT,
                             hot: HotEntities | None = None,
                             keep_buckets: bool = False, extra: list[str] | None = None) -> DataFrame:
    """One row per (match, player) with the skills of the snapshot in force that day.

    The snapshot used is the player's latest dated on or before the match day,
    the highest id winning a tie; skills come from that snapshot alone and a
    NULL skill (or no snapshot) takes its default. ``keep_buckets`` keeps the
    as-of join's history buckets for a following per-player history, and
    ``extra`` names match columns to carry along.
    """
    hot = hot if hot is not None else hot_players(match_raw, attributes_raw, split)
    apps = appearances(match_raw, extra)
    snaps = snapshot_days(attributes_raw, list(SNAPSHOT_SKILLS.values()))
    joined = asof_join(apps, snaps, event_key="player_id", event_time="match_date",
                       snap_key="player_api_id", snap_time="snap_day", snap_tie="snap_order",
                       payload=list(SNAPSHOT_SKILLS.values()), split=split, prefix="snap_",
                       hot=hot, keep_buckets=keep_buckets)
    skills = {name: F.col("snap_" + src) for name, src in SNAPSHOT_SKILLS.items()}
    stats = joined.select(
        composite_key("match_id", "player_id").alias("id"), "match_id", "player_id",
        "match_date", "position", *[c.alias(n) for n, c in skills.items()], *(extra or []),
        *(["_bucket", "_hot"] if keep_buckets else []))
    return with_defaults(stats, SKILL_DEFAULTS)


def player_body(player_raw: DataFrame) -> DataFrame:
    """Birthday, height and weight per player id, NULL body data read as 0.

    If an id were listed twice, the row with the lowest source id is used, so
    the join below can never multiply appearances.
    """
    return (player_raw.groupBy(F.col("player_api_id").alias("player_id"))
            .agg(F.min_by(F.struct(
                F.col("birthday"),
                F.coalesce(F.col("height"), F.lit(0.0)).alias("height"),
                F.coalesce(F.col("weight"), F.lit(0.0)).alias("weight")), F.col("id")).alias("b"))
            .select("player_id", "b.birthday", "b.height", "b.weight"))


def performance_table(stats: DataFrame, player_raw: DataFrame, keep: list[str] | None = None,
                      split: HotSplit = DEFAULT_SPLIT,
                      hot: HotEntities | None = None, bucketed: bool = False) -> DataFrame:
    """Score each appearance and add running form, decline label, body data and age.

    Per player, appearances are ordered by (match_date, match_id). games_played
    is the 1-based position; rolling_avg_3 the mean score of up to three earlier
    appearances, or the row's own score for the first; decline_flag is 1 when
    the score is strictly below the previous appearance's. ``hot`` passes the
    hot players found once from raw rows; without it they are found from
    ``stats``. ``bucketed`` says ``stats`` still carries the as-of join's
    buckets for ``hot`` (see :func:`player_match_stats_table`), so the history
    window reuses that partitioning instead of shuffling again. ``keep`` may name
    ``_bucket``, the part of a hot player's history that a row lies in.
    """
    keep = keep or []
    hot = hot if hot is not None else find_hot(stats, "player_id", HISTORY_ORDER[0], split)
    scored = stats.withColumn("performance_score", weighted_score())
    ctx = history_context(scored, "player_id", HISTORY_ORDER, "performance_score",
                          lags=TRAILING_GAMES, split=split, hot=hot, bucketed=bucketed,
                          keep_buckets=True)
    earlier = [F.col(f"h_lag_{k}") for k in range(TRAILING_GAMES, 0, -1)]
    form = ctx.select(
        *[c for c in stats.columns if not c.startswith("_")], "performance_score",
        decline_flag(F.col("performance_score"), F.col("h_lag_1")).alias("decline_flag"),
        F.coalesce(mean_of(earlier), F.col("performance_score")).alias("rolling_avg_3"),
        F.col("h_seq").alias("games_played"), BUCKET)
    body = spread_over_buckets(player_body(player_raw), "player_id", hot, split)
    with_body = form.join(body, on=["player_id", BUCKET], how="left")
    return with_body.select(
        composite_key("player_id", "match_id").alias("performance_id"),
        "player_id", "match_id", "match_date", *STAT_SKILLS[:-1], "performance_score",
        "decline_flag", "rolling_avg_3", "games_played", "height", "weight",
        age_in_years("match_date", "birthday").alias("age"), *keep)


def career_profile(performance: DataFrame, entity: str = "player_id",
                   value: str = "performance_score") -> DataFrame:
    """Whole-history mean, sample deviation (0 for one row) and row count per entity.

    A plain aggregate: partial aggregation per task keeps hot entities cheap.
    """
    return performance.groupBy(entity).agg(
        F.avg(value).alias("career_avg_score"),
        F.coalesce(F.stddev_samp(value), F.lit(VOLATILITY_DEFAULT)).alias("career_volatility"),
        F.count(F.lit(1)).alias("career_games_played"))


def with_career(performance: DataFrame) -> DataFrame:
    """Add the career profile of each row's part of a player's history, the whole one for most players.

    A history is already kept together by (player, part), so no row is shuffled again.
    """
    own, score = Window.partitionBy("player_id", BUCKET), F.col("performance_score")
    return performance.withColumns({
        "career_avg_score": F.avg(score).over(own),
        "career_volatility": F.coalesce(F.stddev_samp(score).over(own), F.lit(VOLATILITY_DEFAULT)),
        "career_games_played": F.count(F.lit(1)).over(own)})


def _join_split_careers(performance: DataFrame, hot: HotEntities, split: HotSplit) -> DataFrame:
    """Give the players whose history lies in several parts the profile of their whole career."""
    few = hot.count <= split.max_hot_entities
    players = hot.table.select(F.col("entity").alias("player_id"))
    profile = career_profile(performance.join(F.broadcast(players) if few else players, "player_id", "left_semi"))
    whole = profile.select("player_id", F.struct(*CAREER).alias("_career"))
    joined = performance.join(F.broadcast(whole) if few else whole, "player_id", "left")
    return joined.withColumns({c: F.coalesce(F.col(f"_career.{c}"), F.col(c)) for c in CAREER}).drop("_career")


def features_table(performance: DataFrame, matches: DataFrame, hot: HotEntities,
                   split: HotSplit = DEFAULT_SPLIT, keep: list[str] | None = None,
                   known_careers: bool = False) -> DataFrame:
    """The modelling frame: performance rows with career profile and match context.

    ``performance`` must carry the appearance's ``position`` and ``_bucket``. Career
    values use all of the player's rows, later ones included, unless ``known_careers``
    says that it has its own. Rows that carry the match's goals need no join with
    ``matches``.
    ``keep`` names further columns to carry along.
    """
    if CAREER[0] not in performance.columns:
        performance = with_career(performance)
    if not (known_careers or hot.empty):
        performance = _join_split_careers(performance, hot, split)
    ctx = side_perspective("position", "home_team_goal", "away_team_goal")
    joined = performance if set(GOALS) <= set(performance.columns) else performance.join(
        matches.select("match_id", *GOALS), on="match_id", how="left")
    return joined.select(
        "player_id", "match_id", "performance_score", "rolling_avg_3", "games_played",
        "rating", "finishing", "dribbling", F.col("short_passing").alias("passing"),
        "height", "weight", "age", "career_avg_score", "career_volatility",
        "career_games_played", ctx["is_home"].alias("is_home"),
        ctx["own_goals"].alias("player_team_goals"), ctx["opp_goals"].alias("opponent_goals"),
        ctx["goal_difference"].alias("goal_difference"), ctx["team_won"].alias("team_won"),
        "decline_flag", *(keep or []))


def build_all(raw: dict[str, DataFrame], split: HotSplit = DEFAULT_SPLIT,
              hot: HotEntities | None = None, store=None,
              keep: list[str] | None = None) -> dict[str, DataFrame]:
    """All five tables from the raw tables, and ``appearances``: performance with the side.

    Hot players are found once from raw rows and shared by the as-of join and
    the history windows. ``store``, if given, is applied to the performance
    rows before the modelling frame is derived from them (for example to write
    them once for jobs that read the frame several times). ``keep`` names performance columns that the modelling frame has too.
    """
    hot = hot if hot is not None else hot_players(raw["match_raw"],
                                                  raw["player_attributes_raw"], split)
    stats = player_match_stats_table(raw["match_raw"], raw["player_attributes_raw"], split, hot,
                                     keep_buckets=True, extra=GOALS)
    matches = matches_table(raw["match_raw"])
    perf = performance_table(stats, raw["player_raw"], keep=["position", BUCKET, *GOALS], split=split, hot=hot,
                             bucketed=True)
    perf = with_career(perf)
    base = store(perf) if store else perf
    return {
        "players": players_table(raw["player_raw"]),
        "matches": matches,
        "player_match_stats": stats.drop("_bucket", "_hot", *GOALS),
        "appearances": base.drop(BUCKET, *GOALS, *CAREER),
        "performance": base.drop("position", BUCKET, *GOALS, *CAREER),
        "features": features_table(base, matches, hot, split, keep),
        "hot": hot,
    }


# Checking SQL (DuckDB dialect) over the raw tables registered under their own
# names. Each states the same result as the builder above in the most direct
# relational form, for cross-checking; the as-of step is written as "all earlier
# snapshots, keep the latest", which is simple but quadratic per player.

PLAYERS_SQL = """
SELECT player_api_id AS player_id, player_name, CAST(birthday AS DATE) AS birthday,
       COALESCE(height, 0.0) AS height, COALESCE(weight, 0.0) AS weight
FROM player_raw
"""

MATCHES_SQL = """
SELECT DISTINCT id AS match_id, CAST(date AS DATE) AS date, home_team_api_id,
       away_team_api_id, home_team_goal, away_team_goal
FROM match_raw
"""

APPEARANCES_SQL = """
WITH m AS (SELECT DISTINCT * FROM match_raw),
slots AS (
  SELECT id AS match_id, CAST(date AS DATE) AS match_date, 'home' AS side,
         UNNEST([home_player_1, home_player_2, home_player_3, home_player_4, home_player_5,
                 home_player_6, home_player_7, home_player_8, home_player_9, home_player_10,
                 home_player_11]) AS player_id
  FROM m
  UNION ALL
  SELECT id, CAST(date AS DATE), 'away',
         UNNEST([away_player_1, away_player_2, away_player_3, away_player_4, away_player_5,
                 away_player_6, away_player_7, away_player_8, away_player_9, away_player_10,
                 away_player_11])
  FROM m)
SELECT match_id, player_id, max(match_date) AS match_date,
       CASE WHEN bool_or(side = 'home') THEN 'home' ELSE 'away' END AS position
FROM slots WHERE player_id IS NOT NULL
GROUP BY match_id, player_id
"""

PLAYER_MATCH_STATS_SQL = f"""
WITH apps AS ({APPEARANCES_SQL}),
snaps AS (SELECT DISTINCT * FROM player_attributes_raw),
ranked AS (
  SELECT a.match_id, a.player_id, a.match_date, a.position, s.overall_rating, s.finishing,
         s.shot_power, s.dribbling, s.short_passing, s.long_passing, s.acceleration,
         s.stamina, s.aggression,
         row_number() OVER (PARTITION BY a.match_id, a.player_id
                            ORDER BY s.date DESC NULLS LAST, s.id DESC NULLS LAST) AS rn
  FROM apps a LEFT JOIN snaps s
    ON s.player_api_id = a.player_id AND CAST(s.date AS DATE) <= a.match_date)
SELECT CAST(match_id AS VARCHAR) || '_' || CAST(player_id AS VARCHAR) AS id, match_id,
       player_id, match_date, position,
       COALESCE(overall_rating, 65.0) AS rating, COALESCE(finishing, 50.0) AS finishing,
       COALESCE(shot_power, 50.0) AS shot_power, COALESCE(dribbling, 50.0) AS dribbling,
       COALESCE(short_passing, 50.0) AS short_passing,
       COALESCE(long_passing, 50.0) AS long_passing,
       COALESCE(acceleration, 50.0) AS acceleration, COALESCE(stamina, 50.0) AS stamina,
       COALESCE(aggression, 50.0) AS aggression
FROM ranked WHERE rn = 1
"""

PERFORMANCE_WITH_POSITION_SQL = f"""
WITH stats AS ({PLAYER_MATCH_STATS_SQL}),
scored AS (
  SELECT *, (2 * rating + 1.5 * finishing + shot_power + 1.5 * dribbling + short_passing
             + 1.5 * long_passing + acceleration + stamina) / 1000 * 100 AS performance_score
  FROM stats),
hist AS (
  SELECT *, lag(performance_score) OVER w AS prev_score,
         row_number() OVER w AS games_played,
         avg(performance_score) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS avg3
  FROM scored
  WINDOW w AS (PARTITION BY player_id ORDER BY match_date, match_id)),
body AS (
  SELECT player_api_id AS player_id, arg_min(CAST(birthday AS DATE), id) AS birthday,
         arg_min(COALESCE(height, 0.0), id) AS height,
         arg_min(COALESCE(weight, 0.0), id) AS weight
  FROM player_raw GROUP BY player_api_id)
SELECT CAST(h.player_id AS VARCHAR) || '_' || CAST(h.match_id AS VARCHAR) AS performance_id,
       h.player_id, h.match_id, h.match_date, rating, finishing, shot_power, dribbling,
       short_passing, long_passing, acceleration, stamina, performance_score,
       CASE WHEN performance_score < prev_score THEN 1 ELSE 0 END AS decline_flag,
       COALESCE(avg3, performance_score) AS rolling_avg_3, games_played, b.height, b.weight,
       year(h.match_date) - year(b.birthday)
         - CASE WHEN month(h.match_date) * 100 + day(h.match_date)
                     < month(b.birthday) * 100 + day(b.birthday) THEN 1 ELSE 0 END AS age,
       position
FROM hist h LEFT JOIN body b ON b.player_id = h.player_id
"""

PERFORMANCE_SQL = f"""
SELECT * EXCLUDE (position) FROM ({PERFORMANCE_WITH_POSITION_SQL})
"""

FEATURES_SQL = f"""
WITH perf AS ({PERFORMANCE_WITH_POSITION_SQL}),
matches AS ({MATCHES_SQL}),
career AS (
  SELECT player_id, avg(performance_score) AS career_avg_score,
         COALESCE(stddev_samp(performance_score), 0.0) AS career_volatility,
         count(*) AS career_games_played
  FROM perf GROUP BY player_id)
SELECT p.player_id, p.match_id, performance_score, rolling_avg_3, games_played, rating,
       finishing, dribbling, short_passing AS passing, height, weight, age,
       career_avg_score, career_volatility, career_games_played,
       CASE WHEN position = 'home' THEN 1 ELSE 0 END AS is_home,
       CASE WHEN position = 'home' THEN home_team_goal ELSE away_team_goal END
         AS player_team_goals,
       CASE WHEN position = 'home' THEN away_team_goal ELSE home_team_goal END
         AS opponent_goals,
       CASE WHEN position = 'home' THEN home_team_goal - away_team_goal
            ELSE away_team_goal - home_team_goal END AS goal_difference,
       CASE WHEN (position = 'home' AND home_team_goal > away_team_goal)
              OR (position <> 'home' AND away_team_goal > home_team_goal) THEN 1 ELSE 0 END
         AS team_won,
       decline_flag
FROM perf p JOIN career c ON c.player_id = p.player_id
LEFT JOIN matches m ON m.match_id = p.match_id
"""
