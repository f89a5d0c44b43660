"""Batch-keyed change logs written from ``foreachBatch``.

Each micro-batch writes its rows into a new folder ``batch=<id>/attempt=<n>``.
If a batch is replayed after a failure (Structured Streaming re-runs the last
uncommitted batch with the same id and the same input), the replay writes a
new attempt and readers use only the latest attempt of each batch, so the log
holds every batch exactly once and nothing is ever deleted. Readers merge on
read: for every key, the rows of the latest batch that wrote that key are
current.

A log can be divided into slots by the hash of a column. Whoever needs the rows
of a few keys then reads the folders of their slots alone.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwatch.sources import fs

BATCH = "batch"
ATTEMPT = "attempt"
SLOT = "slot"


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH}={int(batch_id)}"


def write_batch(batch: DataFrame, batch_id: int, root: str, by: str | None = None, slots: int = 1) -> str:
    """Write one micro-batch as a new attempt folder; return its path.

    With ``by``, rows are divided into ``slots`` folders by that column's hash.
    """
    path = f"{batch_path(root, batch_id)}/{ATTEMPT}={time.time_ns()}"
    if by is None:
        batch.write.mode("errorifexists").parquet(path)
    else:
        divided = batch.withColumn(SLOT, F.pmod(F.xxhash64(by), F.lit(slots)).cast("int"))
        divided.repartition(SLOT).write.mode("errorifexists").partitionBy(SLOT).parquet(path)
    return path


def slots_in(spark: SparkSession, written: str) -> list[int]:
    """The slots that a written batch has rows in."""
    return [int(name.split("=")[1]) for name in fs.list_dirs(spark, written) if name.startswith(f"{SLOT}=")]


def read_log(spark: SparkSession, root: str, slots: list[int] | None = None) -> DataFrame:
    """The latest attempt of every batch of a change log, with its ``batch`` number.

    ``slots`` restricts a divided log to some of its folders; others are not read.
    """
    paths = [f"{root}/{batch}/{max(fs.list_dirs(spark, f'{root}/{batch}'))}" for batch in fs.list_dirs(spark, root)]
    if slots is not None:
        paths = [f"{path}/{SLOT}={slot}" for path in paths for slot in slots_in(spark, path) if slot in slots]
    if not paths:
        raise FileNotFoundError(f"no batches written under {root}")
    return spark.read.option("basePath", root).parquet(*paths).drop(ATTEMPT, SLOT)


def current_rows(log: DataFrame, key: list[str]) -> DataFrame:
    """Rows of the latest batch per key: one aggregate plus a join, no window per key.

    ``key`` identifies the unit that a batch rewrites as a whole (a player for
    a recomputed history, or the row key for plain upserts).
    """
    latest = log.groupBy(*key).agg(F.max(BATCH).alias("_latest"))
    return (log.join(latest, on=key, how="inner")
            .where(F.col(BATCH) == F.col("_latest"))
            .select(*[c for c in log.columns if c != BATCH]))
