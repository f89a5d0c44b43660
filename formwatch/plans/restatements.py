"""Scores that were restated because skill snapshots arrived late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formwatch.functions.dates import day_of
from formwatch.functions.scores import SKILL_DEFAULTS, weighted_score
from formwatch.operators.asof import asof_join
from formwatch.operators.bitemporal import CHUNK, latest_known
from formwatch.operators.history import DEFAULT_SPLIT, HotSplit, history_context
from formwatch.operators.reshape import appearances
from formwatch.plans.tables import APPEARANCES_SQL, SNAPSHOT_SKILLS, hot_players
from formwatch.session import stored
from formwatch.sources.raw import read_raw


def _score(skill) -> Column:
    """The performance score of skills, with the usual defaults for missing ones."""
    return weighted_score({name: F.coalesce(skill(name), F.lit(default)) for name, default in SKILL_DEFAULTS.items()})


def restated_scores(match_raw: DataFrame, attributes_raw: DataFrame, split: HotSplit = DEFAULT_SPLIT,
                    chunk: int = CHUNK) -> DataFrame:
    """Appearances whose snapshot differs from the one known when the match was loaded.

    ``final_*`` comes from the snapshot now in force on the match day, ``first_*``
    from the one among those loaded no later than the match; no snapshot gives a
    NULL id and the score of the defaults.
    """
    hot = hot_players(match_raw, attributes_raw, split)
    scored = attributes_raw.select("id", "player_api_id", "date", "loaded_at",
                                   _score(lambda name: F.col(SNAPSHOT_SKILLS[name])).alias("score"))
    # Numbered once, for the snapshot in force and for the search among earlier ones.
    snapshots = stored(history_context(scored, "player_api_id", ["date", "id"], "score", distinct_on="id",
                                       split=split, hot=hot), "numbered-snapshots")
    now = asof_join(appearances(match_raw, extra=["loaded_at"]),
                    snapshots.withColumns({"day": day_of("date"), "order": F.struct("date", "id")}),
                    event_key="player_id", event_time="match_date", snap_key="player_api_id", snap_time="day",
                    snap_tie="order", payload=["id", "score", "loaded_at", "h_seq"], split=split, prefix="final_",
                    hot=hot)
    # If the final snapshot was there in time, it was also the first choice.
    late = stored(now.where("final_loaded_at > loaded_at"), "late-snapshots")
    players = late.select(F.col("player_id").alias("player_api_id")).distinct()
    known = latest_known(late.withColumn("before", F.col("final_h_seq") - 1),
                         snapshots.join(players, "player_api_id", "left_semi"),
                         event_key="player_id", upto="before", known_at="loaded_at", item_key="player_api_id",
                         position="h_seq", loaded_at="loaded_at", payload=["id", "score"], prefix="first_",
                         chunk=chunk)
    return known.select("match_id", "player_id", "match_date", F.col("first_id").alias("first_snapshot_id"),
                        F.col("final_id").alias("final_snapshot_id"),
                        F.coalesce("first_score", _score(lambda name: F.lit(None).cast("double"))).alias("first_score"),
                        "final_score")


def score_restatements(spark: SparkSession, source_dir: str, split: HotSplit = DEFAULT_SPLIT,
                       chunk: int = CHUNK) -> DataFrame:
    """Which performance scores have late snapshots changed since the match was loaded."""
    return restated_scores(read_raw(spark, source_dir, "match_raw"),
                           read_raw(spark, source_dir, "player_attributes_raw"), split, chunk)


_CHOSEN_SQL = """
SELECT match_id, player_id, max(match_date) AS match_date, max({{'date': s.date, 'id': s.id}}).id AS snapshot_id
FROM apps a LEFT JOIN snaps s
  ON s.player_api_id = a.player_id AND CAST(s.date AS DATE) <= a.match_date {known}
GROUP BY match_id, player_id
"""

SCORE_RESTATEMENTS_SQL = f"""
WITH loaded AS (SELECT DISTINCT id, loaded_at FROM match_raw),
apps AS (SELECT a.*, loaded_at FROM ({APPEARANCES_SQL}) a JOIN loaded ON id = match_id),
snaps AS (SELECT DISTINCT * FROM player_attributes_raw),
scores AS (
  SELECT id, (2 * COALESCE(overall_rating, 65.0) + 1.5 * COALESCE(finishing, 50.0)
              + COALESCE(shot_power, 50.0) + 1.5 * COALESCE(dribbling, 50.0)
              + COALESCE(short_passing, 50.0) + 1.5 * COALESCE(long_passing, 50.0)
              + COALESCE(acceleration, 50.0) + COALESCE(stamina, 50.0)) / 1000 * 100 AS score
  FROM snaps
  UNION ALL SELECT NULL, (2 * 65.0 + 8.5 * 50.0) / 1000 * 100),
final AS ({_CHOSEN_SQL.format(known="")}),
first AS ({_CHOSEN_SQL.format(known="AND s.loaded_at <= a.loaded_at")})
SELECT match_id, player_id, final.match_date, first.snapshot_id AS first_snapshot_id,
       final.snapshot_id AS final_snapshot_id, a.score AS first_score, b.score AS final_score
FROM final JOIN first USING (match_id, player_id)
JOIN scores a ON a.id IS NOT DISTINCT FROM first.snapshot_id
JOIN scores b ON b.id IS NOT DISTINCT FROM final.snapshot_id
WHERE first.snapshot_id IS DISTINCT FROM final.snapshot_id
"""
