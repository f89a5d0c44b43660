"""Counts of the raw-data problems the batch is built to survive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formwatch.plans.tables import SLOT_COLUMNS
from formwatch.sources.raw import read_raw


def _once(raw: DataFrame, columns: list[str]) -> DataFrame:
    """One row per id, with the number of further copies in ``copies``."""
    return (raw.groupBy("id").agg(F.any_value(F.struct(*columns)).alias("r"), (F.count("*") - 1).alias("copies"))
            .select("copies", "r.*"))


def _hits(rows: DataFrame, known: DataFrame, unknown: str, measures: list[str]) -> DataFrame:
    """(rule, rows) from partial counts per ``player_id``: ``refers`` counts if the player is not known."""
    per_player = rows.groupBy("player_id").agg(*[F.sum(c).alias(c) for c in ("refers", *measures)])
    joined = per_player.join(known, "player_id", "left")
    dangling = F.sum(F.when(F.col("is_known").isNull() & F.col("player_id").isNotNull(), F.col("refers")))
    total = joined.agg(dangling.alias(unknown), *[F.sum(c).alias(c) for c in measures])
    return total.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("rule"), F.coalesce(c, F.lit(0)).cast("long").alias("rows"))
        for c in (unknown, *measures)])))


def validate_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per rule with the number of rows it hits (0 when none).

    Each table is read once: every match or snapshot gives its own counts, which
    are added up per player it refers to and then over all players.
    """
    known = read_raw(spark, source_dir, "player_raw").select(
        F.col("player_api_id").alias("player_id")).distinct().withColumn("is_known", F.lit(True))
    matches = _once(read_raw(spark, source_dir, "match_raw"), ["home_team_goal", "away_team_goal", *SLOT_COLUMNS])
    slots = F.array(*SLOT_COLUMNS)
    filled = F.filter(slots, lambda p: p.isNotNull())
    own = {
        "repeated_match_rows": F.col("copies"),
        "empty_slots": F.size(slots) - F.size(filled),
        "repeated_lineup_players": (F.size(F.array_distinct(filled)) < F.size(filled)).cast("int"),
        "null_goal_matches": (F.col("home_team_goal").isNull() | F.col("away_team_goal").isNull()).cast("int"),
    }

    def entry(player: Column, refers: int, counts: dict[str, Column]) -> Column:
        return F.struct(player.alias("player_id"), F.lit(refers).alias("refers"),
                        *[c.cast("long").alias(n) for n, c in counts.items()])
    nothing = {n: F.lit(0) for n in own}
    entries = F.concat(F.transform(filled, lambda p: entry(p, 1, nothing)),
                       F.array(entry(F.lit(None).cast("long"), 0, own)))
    snapshots = _once(read_raw(spark, source_dir, "player_attributes_raw"), ["player_api_id", "overall_rating"]).select(
        F.col("player_api_id").alias("player_id"), F.lit(1).alias("refers"),
        F.col("copies").alias("repeated_snapshot_rows"),
        F.col("overall_rating").isNull().cast("int").alias("skillless_snapshots"))
    return (_hits(matches.select(F.inline(entries)), known, "unknown_slot_players", list(own))
            .union(_hits(snapshots, known, "unknown_snapshot_players", ["repeated_snapshot_rows", "skillless_snapshots"])))


VALIDATE_RAW_TABLES_SQL = """
WITH m AS (SELECT DISTINCT * FROM match_raw),
s AS (SELECT DISTINCT * FROM player_attributes_raw),
slots AS (
  SELECT id AS match_id, UNNEST([home_player_1, home_player_2, home_player_3, home_player_4,
         home_player_5, home_player_6, home_player_7, home_player_8, home_player_9,
         home_player_10, home_player_11, away_player_1, away_player_2, away_player_3,
         away_player_4, away_player_5, away_player_6, away_player_7, away_player_8,
         away_player_9, away_player_10, away_player_11]) AS player_id
  FROM m),
known AS (SELECT DISTINCT player_api_id FROM player_raw)
SELECT 'repeated_match_rows' AS rule,
       (SELECT count(*) FROM match_raw) - (SELECT count(*) FROM m) AS rows
UNION ALL SELECT 'repeated_snapshot_rows',
       (SELECT count(*) FROM player_attributes_raw) - (SELECT count(*) FROM s)
UNION ALL SELECT 'empty_slots', (SELECT count(*) FROM slots WHERE player_id IS NULL)
UNION ALL SELECT 'unknown_slot_players',
       (SELECT count(*) FROM slots WHERE player_id IS NOT NULL
          AND player_id NOT IN (SELECT player_api_id FROM known))
UNION ALL SELECT 'repeated_lineup_players',
       (SELECT count(DISTINCT match_id) FROM (SELECT match_id, player_id FROM slots
          WHERE player_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1))
UNION ALL SELECT 'unknown_snapshot_players',
       (SELECT count(*) FROM s WHERE player_api_id NOT IN (SELECT player_api_id FROM known))
UNION ALL SELECT 'skillless_snapshots', (SELECT count(*) FROM s WHERE overall_rating IS NULL)
UNION ALL SELECT 'null_goal_matches',
       (SELECT count(*) FROM m WHERE home_team_goal IS NULL OR away_team_goal IS NULL)
"""
