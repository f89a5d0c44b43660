"""Declared schemas of the raw source tables and the published tables."""

from __future__ import annotations

from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The 35 skill columns of a snapshot, in source order.
SKILL_COLUMNS = [
    "overall_rating", "potential", "crossing", "finishing", "heading_accuracy",
    "short_passing", "volleys", "dribbling", "curve", "free_kick_accuracy", "long_passing",
    "ball_control", "acceleration", "sprint_speed", "agility", "reactions", "balance",
    "shot_power", "jumping", "stamina", "strength", "long_shots", "aggression",
    "interceptions", "positioning", "vision", "penalties", "marking", "standing_tackle",
    "sliding_tackle", "gk_diving", "gk_handling", "gk_kicking", "gk_positioning", "gk_reflexes",
]

HOME_SLOTS = [f"home_player_{k}" for k in range(1, 12)]
AWAY_SLOTS = [f"away_player_{k}" for k in range(1, 12)]

LEAGUE_RAW = _struct(("id", LongType()), ("country_id", LongType()), ("name", StringType()))

TEAM_RAW = _struct(
    ("id", LongType()), ("team_api_id", LongType()), ("team_fifa_api_id", LongType()),
    ("team_long_name", StringType()), ("team_short_name", StringType()))

PLAYER_RAW = _struct(
    ("id", LongType()), ("player_api_id", LongType()), ("player_name", StringType()),
    ("player_fifa_api_id", LongType()), ("birthday", TimestampNTZType()),
    ("height", DoubleType()), ("weight", DoubleType()))

MATCH_RAW = _struct(
    ("id", LongType()), ("country_id", LongType()), ("league_id", LongType()),
    ("season", StringType()), ("stage", LongType()), ("date", TimestampNTZType()),
    ("match_api_id", LongType()), ("home_team_api_id", LongType()),
    ("away_team_api_id", LongType()), ("home_team_goal", LongType()),
    ("away_team_goal", LongType()),
    *[(slot, LongType()) for slot in HOME_SLOTS + AWAY_SLOTS],
    ("loaded_at", TimestampNTZType()))

PLAYER_ATTRIBUTES_RAW = _struct(
    ("id", LongType()), ("player_fifa_api_id", LongType()), ("player_api_id", LongType()),
    ("date", TimestampNTZType()), ("overall_rating", DoubleType()), ("potential", DoubleType()),
    ("preferred_foot", StringType()), ("attacking_work_rate", StringType()),
    ("defensive_work_rate", StringType()),
    *[(skill, DoubleType()) for skill in SKILL_COLUMNS[2:]],
    ("loaded_at", TimestampNTZType()))

RAW_SCHEMAS = {
    "player_raw": PLAYER_RAW,
    "match_raw": MATCH_RAW,
    "player_attributes_raw": PLAYER_ATTRIBUTES_RAW,
    "team_raw": TEAM_RAW,
    "league_raw": LEAGUE_RAW,
}

PLAYERS = _struct(
    ("player_id", LongType()), ("player_name", StringType()), ("birthday", DateType()),
    ("height", DoubleType()), ("weight", DoubleType()))

MATCHES = _struct(
    ("match_id", LongType()), ("date", DateType()), ("home_team_api_id", LongType()),
    ("away_team_api_id", LongType()), ("home_team_goal", LongType()),
    ("away_team_goal", LongType()))

# The eight skills that feed the score plus aggression, which is kept but unused.
STAT_SKILLS = ["rating", "finishing", "shot_power", "dribbling", "short_passing",
               "long_passing", "acceleration", "stamina", "aggression"]

PLAYER_MATCH_STATS = _struct(
    ("id", StringType()), ("match_id", LongType()), ("player_id", LongType()),
    ("match_date", DateType()), ("position", StringType()),
    *[(skill, DoubleType()) for skill in STAT_SKILLS])

PERFORMANCE = _struct(
    ("performance_id", StringType()), ("player_id", LongType()), ("match_id", LongType()),
    ("match_date", DateType()),
    *[(skill, DoubleType()) for skill in STAT_SKILLS[:-1]],
    ("performance_score", DoubleType()), ("decline_flag", IntegerType()),
    ("rolling_avg_3", DoubleType()), ("games_played", LongType()),
    ("height", DoubleType()), ("weight", DoubleType()), ("age", LongType()))

PUBLISHED_SCHEMAS = {
    "players": PLAYERS,
    "matches": MATCHES,
    "player_match_stats": PLAYER_MATCH_STATS,
    "performance": PERFORMANCE,
}

# The 18 model features, in the order the feature vector uses.
FEATURE_COLUMNS = [
    "performance_score", "rolling_avg_3", "games_played", "rating", "finishing", "dribbling",
    "passing", "height", "weight", "age", "career_avg_score", "career_volatility",
    "career_games_played", "is_home", "player_team_goals", "opponent_goals",
    "goal_difference", "team_won",
]
LABEL_COLUMN = "decline_flag"
ROW_KEY = ["player_id", "match_id"]
