"""Batch jobs over a folder of raw source tables.

Each job takes the session and the folder holding the raw Parquet tables, and
returns a DataFrame. Jobs that publish write below the shared working folder
(see :func:`formwatch.session.work_dir`), replace each table atomically, log
the rows written, and return the committed table read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from formwatch.operators.history import DEFAULT_SPLIT, HotSplit
from formwatch.plans import tables as T
from formwatch.schemas import PERFORMANCE, PLAYER_MATCH_STATS, RAW_SCHEMAS
from formwatch.session import run_dir, stored, work_dir
from formwatch.sources import tables as store
from formwatch.sources.csv import read_csv
from formwatch.sources.raw import read_all_raw, read_raw

log = logging.getLogger(__name__)

PUBLISHED_ORDER = ["players", "matches", "player_match_stats", "performance"]


def published_root(spark: SparkSession) -> str:
    return work_dir(spark, "published")


def _publish(df: DataFrame, root: str, name: str, **kw) -> list[store.Written]:
    written = store.publish(df, root, name, **kw)
    for w in written:
        log.info("published %s as %s: %d rows, %d bytes", w.table_name, w.format, w.rows, w.bytes)
    return written


def publish_players(spark: SparkSession, source_dir: str, root: str) -> list[store.Written]:
    return _publish(T.players_table(read_raw(spark, source_dir, "player_raw")), root, "players")


def publish_matches(spark: SparkSession, source_dir: str, root: str) -> list[store.Written]:
    return _publish(T.matches_table(read_raw(spark, source_dir, "match_raw")), root, "matches")


def publish_player_match_stats(spark: SparkSession, source_dir: str, root: str,
                               split: HotSplit = DEFAULT_SPLIT) -> list[store.Written]:
    match_raw = read_raw(spark, source_dir, "match_raw")
    attributes_raw = read_raw(spark, source_dir, "player_attributes_raw")
    stats = T.player_match_stats_table(match_raw, attributes_raw, split)
    return _publish(stats, root, "player_match_stats")


def publish_performance(spark: SparkSession, source_dir: str, root: str,
                        split: HotSplit = DEFAULT_SPLIT) -> list[store.Written]:
    """Score the published player_match_stats and publish performance."""
    stats = store.read_published(spark, root, "player_match_stats")
    hot = T.hot_players(read_raw(spark, source_dir, "match_raw"),
                        read_raw(spark, source_dir, "player_attributes_raw"), split)
    perf = T.performance_table(stats, read_raw(spark, source_dir, "player_raw"), split=split,
                               hot=hot)
    written = _publish(perf, root, "performance")
    stats_rows = store.read_published(spark, root, "player_match_stats").count()
    if written[0].rows != stats_rows:
        raise RuntimeError(f"performance has {written[0].rows} rows but player_match_stats "
                           f"has {stats_rows}")
    return written


def build_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the player dimension, publish it as Parquet and CSV, return it."""
    root = published_root(spark)
    publish_players(spark, source_dir, root)
    return store.read_published(spark, root, "players")


def build_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Narrow the match table, publish it as Parquet and CSV, return it."""
    root = published_root(spark)
    publish_matches(spark, source_dir, root)
    return store.read_published(spark, root, "matches")


def build_player_match_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per appearance with the skills in force that day; published."""
    root = published_root(spark)
    publish_player_match_stats(spark, source_dir, root)
    return store.read_published(spark, root, "player_match_stats")


def build_performance(spark: SparkSession, source_dir: str,
                      split: HotSplit = DEFAULT_SPLIT) -> DataFrame:
    """Scores, running form, decline labels, body data and age, from the raw tables; published.

    The full rebuild (:func:`rebuild_all_tables`) reads the published
    player_match_stats instead; here the appearances are computed in the same
    job and only performance is written.
    """
    root = published_root(spark)
    perf = T.build_all(read_all_raw(spark, source_dir), split)["performance"]
    _publish(perf, root, "performance")
    return store.read_published(spark, root, "performance")


def feature_frame(spark: SparkSession, source_dir: str,
                  split: HotSplit = DEFAULT_SPLIT) -> DataFrame:
    """The modelling frame from the raw tables.

    The performance rows are stored once in the shared folder, with the career
    profile, so that jobs which read the frame several times build them once.
    """
    return stored_tables(spark, source_dir, split)["features"]


def stored_tables(spark: SparkSession, source_dir: str, split: HotSplit = DEFAULT_SPLIT,
                  keep: list[str] | None = None) -> dict:
    """All tables built from the raw ones, the performance rows among them stored once."""
    return T.build_all(read_all_raw(spark, source_dir), split, store=lambda df: stored(df, "performance"),
                       keep=keep)


def performance_frame(spark: SparkSession, source_dir: str,
                      split: HotSplit = DEFAULT_SPLIT) -> DataFrame:
    """The performance rows computed straight from the raw tables (lazy)."""
    return T.build_all(read_all_raw(spark, source_dir), split)["performance"]


def build_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Performance rows with career profile and match context."""
    return feature_frame(spark, source_dir)


def rebuild_all_tables(spark: SparkSession, source_dir: str, root: str | None = None,
                       split: HotSplit = DEFAULT_SPLIT) -> DataFrame:
    """Publish players, matches, player_match_stats and performance in order.

    Each table is replaced atomically, so rerunning after a stop part-way
    leaves exactly one complete copy of each table. Returns (table_name, rows)
    as counted while writing.
    """
    root = root or published_root(spark)
    written = []
    written += publish_players(spark, source_dir, root)
    written += publish_matches(spark, source_dir, root)
    written += publish_player_match_stats(spark, source_dir, root, split)
    written += publish_performance(spark, source_dir, root, split)
    rows = [(w.table_name, w.rows) for w in written if w.format == "parquet"]
    return spark.createDataFrame(rows, store.COUNT_SCHEMA)


def register_raw_tables(spark: SparkSession, source_dir: str,
                        database: str = "raw_sources") -> list[str]:
    """Register the raw tables as external catalog tables in their own database.

    The database lives below the shared working folder; tables point at the
    source files, nothing is copied. Re-registering replaces the location.
    """
    location = work_dir(spark, "catalog", f"{database}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for name in RAW_SCHEMAS:
        store.register(spark, f"{database}.{name}", f"{source_dir.rstrip('/')}/{name}.parquet")
    return [f"{database}.{name}" for name in RAW_SCHEMAS]


def table_inventory(spark: SparkSession, source_dir: str, database: str = "raw_sources") -> DataFrame:
    """Register the five raw tables, then list the database's tables with row counts."""
    register_raw_tables(spark, source_dir, database)
    return store.inventory(spark, database)


def export_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and bytes written per published table and format, after a full rebuild."""
    root = run_dir(spark, "export_audit")
    written = []
    written += publish_players(spark, source_dir, root)
    written += publish_matches(spark, source_dir, root)
    written += publish_player_match_stats(spark, source_dir, root)
    written += publish_performance(spark, source_dir, root)
    return store.audit_frame(spark, written)


def load_published_tables(spark: SparkSession, locations: dict[str, str]) -> DataFrame:
    """Register each Parquet location under its name and count its rows.

    A missing or unreadable location fails the job before anything else is
    registered under that name.
    """
    for name, path in locations.items():
        store.register(spark, name, path)
    return store.row_counts(spark, list(locations))


def load_published_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the published tables, then load them back from their locations."""
    root = published_root(spark)
    rebuild_all_tables(spark, source_dir, root)
    locations = {n: store.current_path(spark, root, n) for n in PUBLISHED_ORDER}
    return load_published_tables(spark, locations)


def parquet_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish players as Parquet, register that location as ``players``, read it."""
    root = published_root(spark)
    publish_players(spark, source_dir, root)
    store.register(spark, "players", store.current_path(spark, root, "players"))
    return spark.table("players")


def preview(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` players in player id order (a top-n, not a full sort)."""
    return T.players_table(read_raw(spark, source_dir, "player_raw")).orderBy("player_id").limit(n)


def csv_export(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish performance as CSV with a header, replacing the earlier export, and read it back.

    Parquet is written and committed first and the CSV is derived from it;
    each format's new version replaces the old one by an atomic pointer
    update. The rows are read back from the CSV with the declared schema.
    """
    root = root or run_dir(spark, "csv_export")
    _publish(performance_frame(spark, source_dir), root, "performance")
    back = store.read_published(spark, root, "performance", "csv", PERFORMANCE)
    return back.select("performance_id", "player_id", "match_id", "match_date",
                       "performance_score", "decline_flag", "rolling_avg_3", "games_played", "age")


def parquet_export(spark: SparkSession, source_dir: str, by_year: bool = True,
                   root: str | None = None) -> DataFrame:
    """Publish player_match_stats as Parquet, split into folders by match year, and read back.

    Splitting by year lets readers that filter on the year skip whole folders;
    the helper column is dropped again on read. A new version replaces the
    earlier one atomically.
    """
    root = root or run_dir(spark, "parquet_export")
    stats = T.player_match_stats_table(read_raw(spark, source_dir, "match_raw"),
                                       read_raw(spark, source_dir, "player_attributes_raw"))
    _publish(stats.withColumn("match_year", F.year("match_date")), root, "player_match_stats",
             formats=("parquet",), partition_by=["match_year"] if by_year else None)
    schema = StructType(PLAYER_MATCH_STATS.fields + [StructField("match_year", IntegerType())])
    back = spark.read.schema(schema).parquet(store.current_path(spark, root, "player_match_stats"))
    return back.select("id", "match_id", "player_id", "match_date", "position", "rating")


def csv_stage(spark: SparkSession, source_dir: str, staging_dir: str | None = None) -> DataFrame:
    """Stage player_raw as CSV with a header and read it back typed.

    A rerun into the same staging folder commits a new version that replaces
    the earlier one.
    """
    staging = staging_dir or run_dir(spark, "csv_stage")
    stage_tables({"player_raw": read_raw(spark, source_dir, "player_raw")}, staging)
    return store.read_published(spark, staging, "player_raw", "csv", RAW_SCHEMAS["player_raw"])


def stage_tables(sources: dict[str, DataFrame], staging_dir: str) -> DataFrame:
    """Stage each source table whole as a raw CSV table with a header.

    Nothing is cleaned: repeated rows and every column are kept. Each table is
    a new version below ``staging_dir/<name>/csv`` committed atomically, and
    is counted back after writing, so the reported rows are the rows that
    reached the staging area; a failed read or write raises.
    """
    counts = []
    spark = None
    for name, df in sources.items():
        spark = df.sparkSession
        w = store.write_version(df, staging_dir, name, "csv", rows=-1)
        rows = read_csv(spark, w.path, df.schema).count()
        store.commit(spark, w)
        counts.append((name, rows))
        log.info("staged %s: %d rows", name, rows)
    return spark.createDataFrame(counts, store.COUNT_SCHEMA)


def extract_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the five source tables whole and stage each as raw CSV.

    Here the Parquet tables of ``source_dir`` play the source database; use
    :func:`formwatch.sources.jdbc.read_partitioned` to read a real one.
    """
    staging = run_dir(spark, "extract")
    return stage_tables(read_all_raw(spark, source_dir), staging)


TABLE_INVENTORY_SQL = """
SELECT 'player_raw' AS table_name, count(*) AS rows FROM player_raw
UNION ALL SELECT 'match_raw', count(*) FROM match_raw
UNION ALL SELECT 'player_attributes_raw', count(*) FROM player_attributes_raw
UNION ALL SELECT 'team_raw', count(*) FROM team_raw
UNION ALL SELECT 'league_raw', count(*) FROM league_raw
"""

CSV_EXPORT_SQL = f"""
SELECT performance_id, player_id, match_id, match_date, performance_score, decline_flag,
       rolling_avg_3, games_played, age
FROM ({T.PERFORMANCE_SQL})
"""

PARQUET_EXPORT_SQL = f"""
SELECT id, match_id, player_id, match_date, position, rating FROM ({T.PLAYER_MATCH_STATS_SQL})
"""

CSV_STAGE_SQL = "SELECT * FROM player_raw"

PARQUET_LOAD_SQL = T.PLAYERS_SQL

EXTRACT_SOURCE_TABLES_SQL = TABLE_INVENTORY_SQL

PUBLISHED_COUNTS_SQL = f"""
SELECT 'players' AS table_name, count(*) AS rows FROM ({T.PLAYERS_SQL})
UNION ALL SELECT 'matches', count(*) FROM ({T.MATCHES_SQL})
UNION ALL SELECT 'player_match_stats', count(*) FROM ({T.PLAYER_MATCH_STATS_SQL})
UNION ALL SELECT 'performance', count(*) FROM ({T.PERFORMANCE_SQL})
"""
