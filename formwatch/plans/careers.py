"""Turning points of careers, and players who do better together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwatch.functions.context import side_perspective
from formwatch.operators.history import (BUCKET, DEFAULT_SPLIT, HotEntities, HotSplit, history_context,
                                         spread_over_buckets)
from formwatch.operators.reshape import appearances
from formwatch.plans import tables as T
from formwatch.plans.batch import stored_tables
from formwatch.session import stored
from formwatch.sources.raw import read_raw

SPREAD = 32     # parts over which the pairs of one player are spread


def decline_onsets(performance: DataFrame, hot: HotEntities, split: HotSplit = DEFAULT_SPLIT) -> DataFrame:
    """Per player, the appearance from which on the mean score fell most clearly.

    Every cut of a history into an earlier and a later part is weighed by the
    variance that it explains; only falls count, and the earliest of equal cuts
    wins. Running means come from the history operator and the rest of a cut from
    the player's totals, so no history is held whole.
    """
    totals = performance.groupBy("player_id").agg(F.count("*").alias("_n"), F.sum("performance_score").alias("_total"))
    rows = history_context(performance.select("player_id", "match_id", "match_date", "performance_score"),
                           "player_id", T.HISTORY_ORDER, "performance_score", past_moments=True, split=split, hot=hot,
                           keep_buckets=True)
    joined = rows.join(spread_over_buckets(totals, "player_id", hot, split), ["player_id", BUCKET])
    k, n, before = F.col("h_past_count"), F.col("_n"), F.col("h_past_mean")
    after = (F.col("_total") - k * before) / (n - k)
    weight = F.round(k * (n - k) / n * F.pow(before - after, 2), 6)
    cut = F.when((k > 0) & (after < before) & (weight > 0),
                 F.struct(weight.alias("weight"), (-k).alias("order"), "match_id", "match_date",
                          before.alias("before"), after.alias("after")))
    return joined.groupBy("player_id").agg(F.count("*").alias("appearances"), F.max(cut).alias("cut")).select(
        "player_id", "appearances", F.col("cut.match_id").alias("onset_match_id"),
        F.col("cut.match_date").alias("onset_date"), F.col("cut.before").alias("mean_before"),
        F.col("cut.after").alias("mean_after"))


def lasting_decline_onset(spark: SparkSession, source_dir: str, split: HotSplit = DEFAULT_SPLIT) -> DataFrame:
    """When each player's level dropped for good, if it did."""
    built = stored_tables(spark, source_dir, split)
    return decline_onsets(built["performance"], built["hot"], split)


def partnerships(match_raw: DataFrame, spread: int = SPREAD) -> DataFrame:
    """Win rates of all pairs of players on one side, together and apart."""
    context = side_perspective("position", "home_team_goal", "away_team_goal")
    played = stored(appearances(match_raw, ["home_team_goal", "away_team_goal"]).select(
        "match_id", "player_id", "position", context["team_won"].alias("won")), "line-ups")
    sides = played.groupBy("match_id", "position").agg(
        F.max("won").alias("won"), F.array_sort(F.collect_list("player_id")).alias("players"))
    pairs = (sides.select("won", "players", F.posexplode("players").alias("place", "player_id"))
             .select("won", "player_id", F.explode(F.expr("slice(players, place + 2, size(players))")).alias("partner_id"))
             .groupBy("player_id", "partner_id")
             .agg(F.count("*").alias("matches"), F.sum("won").cast("long").alias("wins")))
    # A player with very many partners meets a copy of their totals in each part.
    totals = (played.groupBy("player_id").agg(F.count("*").alias("all"), F.sum("won").alias("all_won"))
              .withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long")))))
    for who, other in (("player_id", "partner_id"), ("partner_id", "player_id")):
        own = totals.select(F.col("player_id").alias(who), "_part", F.col("all").alias(f"all_{who}"),
                            F.col("all_won").alias(f"won_{who}"))
        pairs = pairs.withColumn("_part", F.pmod(F.xxhash64(other), F.lit(spread))).join(own, [who, "_part"])
    apart = F.col("all_player_id") + F.col("all_partner_id") - 2 * F.col("matches")
    won_apart = F.col("won_player_id") + F.col("won_partner_id") - 2 * F.col("wins")
    return pairs.select("player_id", "partner_id", "matches", "wins", (F.col("wins") / F.col("matches")).alias("win_rate"),
                        F.try_divide(won_apart, apart).alias("apart_win_rate"))


def lineup_partnerships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pairs of players win more often together than apart."""
    return partnerships(read_raw(spark, source_dir, "match_raw"))


LASTING_DECLINE_ONSET_SQL = f"""
WITH p AS (
  SELECT player_id, match_id, match_date, count(*) OVER b AS k, avg(performance_score) OVER b AS before,
         count(*) OVER (PARTITION BY player_id) AS n, avg(performance_score) OVER a AS after
  FROM ({T.PERFORMANCE_SQL})
  WINDOW b AS (PARTITION BY player_id ORDER BY match_date, match_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         a AS (PARTITION BY player_id ORDER BY match_date, match_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
w AS (SELECT *, round(k * (n - k) / n * (before - after) ** 2, 6) AS weight FROM p),
best AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY weight DESC, k) AS place
         FROM w WHERE k > 0 AND after < before AND weight > 0)
SELECT p.player_id, count(*) AS appearances, max(best.match_id) AS onset_match_id, max(best.match_date) AS onset_date,
       max(before_) AS mean_before, max(after_) AS mean_after
FROM p LEFT JOIN (SELECT player_id, match_id, match_date, before AS before_, after AS after_ FROM best WHERE place = 1) best
  ON best.player_id = p.player_id
GROUP BY p.player_id
"""

LINEUP_PARTNERSHIPS_SQL = f"""
WITH m AS (SELECT DISTINCT id AS match_id, home_team_goal AS h, away_team_goal AS a FROM match_raw),
s AS (SELECT player_id, match_id, position,
             CASE WHEN position = 'home' AND h > a OR position = 'away' AND a > h THEN 1 ELSE 0 END AS won
      FROM ({T.APPEARANCES_SQL}) JOIN m USING (match_id)),
pairs AS (SELECT x.player_id, y.player_id AS partner_id, count(*) AS matches, sum(x.won) AS wins
          FROM s x JOIN s y ON x.match_id = y.match_id AND x.position = y.position AND x.player_id < y.player_id
          GROUP BY ALL),
own AS (SELECT player_id, count(*) AS n, sum(won) AS w FROM s GROUP BY player_id)
SELECT pairs.player_id, partner_id, matches, CAST(wins AS BIGINT) AS wins, wins / matches AS win_rate,
       CASE WHEN a.n + b.n > 2 * matches THEN (a.w + b.w - 2 * wins) / (a.n + b.n - 2 * matches) END AS apart_win_rate
FROM pairs JOIN own a ON a.player_id = pairs.player_id JOIN own b ON b.player_id = partner_id
"""
