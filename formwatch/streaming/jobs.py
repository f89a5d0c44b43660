"""Structured Streaming jobs that keep the published tables current.

Raw rows arrive as files in a landing folder (newest deliveries last). Every
job keeps its progress in a checkpoint folder, so stopping and restarting it
neither loses nor repeats rows: the file source remembers which files were
consumed, stateful operators restore their state, and sinks are either
Spark's exactly-once file sink or idempotent batch-keyed change logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwatch.operators.history import DEFAULT_SPLIT, HotSplit
from formwatch.plans import tables as T
from formwatch.schemas import MATCH_RAW, PLAYER_ATTRIBUTES_RAW
from formwatch.session import stored
from formwatch.streaming import changelog

# Most bytes of new files in one batch, and folders that players' histories are divided into.
BATCH_BYTES = 1 << 33
PLAYER_SLOTS = 64

MATCH_COLUMNS = ["match_id", "date", "home_team_api_id", "away_team_api_id", "home_team_goal",
                 "away_team_goal"]


def read_landing(spark: SparkSession, landing: str, schema, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stream over the Parquet files of a landing folder, oldest files first."""
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
            .option("recursiveFileLookup", "true").parquet(landing))


def _run(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_matches(spark: SparkSession, landing: str, out: str, checkpoint: str,
                   batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Keep the matches table current: each match id once, however late it is redelivered.

    ``dropDuplicates`` keeps the ids seen so far in the state store, so a
    redelivery is dropped before it reaches the sink; the file sink commits
    each batch exactly once. Returns the matches table read from ``out``.
    """
    rows = read_landing(spark, landing, MATCH_RAW, batch_bytes).dropDuplicates(["id"])
    matches = rows.select(F.col("id").alias("match_id"), F.to_date("date").alias("date"),
                          *MATCH_COLUMNS[2:])
    _run(matches.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)
    return spark.read.parquet(out).select(*MATCH_COLUMNS)


def stream_latest_snapshots(spark: SparkSession, landing: str, out: str, checkpoint: str,
                            batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Keep each player's current snapshot, decided by (date, id), never by arrival.

    A streaming aggregate keeps one candidate per player in state; a late row
    with an older date cannot win, and a redelivered row cannot change the
    maximum. Changed players are written per batch (update mode) to a change
    log, and the current table is the latest change per player.
    """
    rows = read_landing(spark, landing, PLAYER_ATTRIBUTES_RAW, batch_bytes)
    latest = rows.groupBy("player_api_id").agg(F.max_by(
        F.struct(F.col("id").alias("snapshot_id"), "date", "overall_rating", "potential"),
        F.struct("date", "id")).alias("s"))
    changes = latest.select("player_api_id", "s.snapshot_id", "s.date", "s.overall_rating",
                            "s.potential")
    _run(changes.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: changelog.write_batch(df, bid, out)), checkpoint)
    return current_snapshot_table(spark, out)


def current_snapshot_table(spark: SparkSession, out: str) -> DataFrame:
    log = changelog.read_log(spark, out)
    return changelog.current_rows(log, ["player_api_id"])


def _batch_players(batch_apps: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Snapshots of just the players appearing in a batch (a semi-join)."""
    players = batch_apps.select(F.col("player_id").alias("player_api_id")).distinct()
    return snapshots.join(players, on="player_api_id", how="left_semi")


def appearance_rows(batch: DataFrame, snapshots: DataFrame,
                    split: HotSplit = DEFAULT_SPLIT) -> DataFrame:
    """player_match_stats rows for the matches of one batch."""
    return T.player_match_stats_table(batch, _batch_players(
        batch.select(F.explode(F.array(*[F.col(c) for c in T.SLOT_COLUMNS])).alias("player_id")),
        snapshots), split)


def stream_appearances(spark: SparkSession, landing: str, attributes_raw: DataFrame, out: str,
                       checkpoint: str, split: HotSplit = DEFAULT_SPLIT,
                       batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Build player_match_stats as matches arrive, with the snapshot in force each day.

    Redelivered matches are dropped by the stateful dedupe; each new match's
    appearances are attached to snapshots with the as-of join, reading only
    the snapshots of that batch's players.
    """
    rows = read_landing(spark, landing, MATCH_RAW, batch_bytes).dropDuplicates(["id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = stored(batch, "new-matches")      # read several times below
        changelog.write_batch(appearance_rows(new, attributes_raw, split), batch_id, out)

    _run(rows.writeStream.outputMode("append").foreachBatch(handle), checkpoint)
    log = changelog.read_log(spark, out)
    return changelog.current_rows(log, ["match_id", "player_id"])


def stream_performance(spark: SparkSession, landing: str, attributes_raw: DataFrame,
                       player_raw: DataFrame, out: str, checkpoint: str,
                       split: HotSplit = DEFAULT_SPLIT, batch_bytes: int = BATCH_BYTES,
                       slots: int = PLAYER_SLOTS) -> DataFrame:
    """Keep performance current, revising a player's later rows when a match arrives late.

    Each batch appends its new appearances to an appearance log, then
    recomputes the full history of every player the batch touched (running
    count, trailing average and decline label all depend on earlier rows) and
    writes those players' rows to the performance change log. The current
    table takes, per player, the rows of the latest batch that touched them.
    The appearance log is divided by player, so a batch reads only the
    folders of its own players; ``slots`` must not change between runs.
    """
    rows = read_landing(spark, landing, MATCH_RAW, batch_bytes).dropDuplicates(["id"])
    apps_root = f"{out.rstrip('/')}/appearances"
    perf_root = f"{out.rstrip('/')}/performance"

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = appearance_rows(stored(batch, "new-matches"), attributes_raw, split)
        written = changelog.write_batch(new, batch_id, apps_root, "player_id", slots)
        touched_slots = changelog.slots_in(spark, written)
        if not touched_slots:       # redeliveries only
            return
        touched = spark.read.parquet(written).select("player_id").distinct()
        history = changelog.current_rows(changelog.read_log(spark, apps_root, touched_slots),
                                         ["match_id", "player_id"])
        affected = stored(history.join(touched, on="player_id", how="left_semi"), "touched-players")
        perf = T.performance_table(affected, player_raw.join(
            touched.select(F.col("player_id").alias("player_api_id")), "player_api_id",
            "left_semi"), split=split)
        changelog.write_batch(perf, batch_id, perf_root)

    _run(rows.writeStream.outputMode("append").foreachBatch(handle), checkpoint)
    return changelog.current_rows(changelog.read_log(spark, perf_root), ["player_id"])
