"""Whiten embeddings: independent directions, each with unit variance.

Vectors are first laid on a grid of whole numbers, so that equal ones count
once and sums are exact. Every task reduces its centred vectors block by block
to one triangular matrix by QR; such matrices are reduced again in groups until
few are left. The last one has the covariance's directions and variances as its
right singular vectors and squared singular values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formwatch.llm.batches import read_table
from formwatch.llm.bidiagonal import principal_directions
from formwatch.session import stored

GRID = 256          # steps of the grid between two whole numbers
COMPONENTS = 4
BLOCK = 1024        # vectors reduced together
FAN_IN = 16         # triangular matrices reduced together


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` different grid vectors.

    ``directions`` has a unit vector for each component, the one with the most
    variance first; ``explained`` holds the shares of the whole variance.
    ``identity_error`` is the largest difference between the covariance of the
    whitened vectors and the identity matrix.
    """

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: list[float]
    identity_error: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        centred = vectors - np.array(self.sums, dtype=float) / self.n
        return centred @ self.directions.T / np.sqrt(self.variances)


def on_grid(vector: Column, grid: int = GRID) -> Column:
    """The vector in whole grid steps, rounded down; NULL if an entry is missing or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * grid).cast("long")))


def _blocks(stream: Iterator[pa.RecordBatch], length: int) -> Iterator[np.ndarray]:
    """The vectors of a task in blocks."""
    for batch in stream:
        for first in range(0, batch.num_rows, BLOCK):
            yield batch.column(0).slice(first, BLOCK).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _total(vectors: DataFrame, length: int, measure) -> dict[int, tuple]:
    """Sum what ``measure`` makes of each block, entry by entry, over all tasks."""
    def run(stream):
        total = None
        for block in _blocks(stream, length):
            made = measure(block)
            total = made if total is None else total + made
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                             ["place", "value"])
    kind = "long" if measure is _count_and_sum else "double"
    parts = vectors.mapInArrow(run, f"place long, value {kind}")
    return {r["place"]: r["value"] for r in parts.groupBy("place").agg(F.sum("value").alias("value")).collect()}


def _count_and_sum(block: np.ndarray) -> np.ndarray:
    return np.append(block.sum(axis=0), len(block))


def _triangle(rows: list[np.ndarray]) -> np.ndarray:
    return np.linalg.qr(np.concatenate(rows), mode="r")


def _reduce(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """One triangular matrix R with R'R equal to the centred vectors' sum of squares."""
    length = len(mean)
    schema = "part long, rows array<double>"

    def batch_of(part: int, triangle: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([triangle.ravel().tolist()])],
                                          ["part", "rows"])

    def first(stream):
        triangle = np.zeros((0, length))
        for block in _blocks(stream, length):
            triangle = _triangle([triangle, block - mean])
        if len(triangle):
            yield batch_of(TaskContext.get().partitionId(), triangle)

    def again(key, table):
        rows = [np.array(r).reshape(-1, length) for r in table.column("rows").to_pylist()]
        return pa.Table.from_batches([batch_of(key[0].as_py(), _triangle(rows))])

    triangles, parts = vectors.mapInArrow(first, schema), vectors.rdd.getNumPartitions()
    while parts > FAN_IN:
        parts = math.ceil(parts / FAN_IN)
        triangles = (triangles.withColumn("part", F.col("part") % parts).groupBy("part")
                     .applyInArrow(again, schema))
    rows = [np.array(r["rows"]).reshape(-1, length) for r in triangles.collect()]
    return _triangle([*rows, np.zeros((length, length))])


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from the column ``grid`` of equally long vectors; None without any.

    Equal vectors count once. Directions without variance are no components.
    """
    different = stored(vectors.select("grid").distinct(), "grid-vectors")
    first = different.first()
    length = len(first["grid"]) if first else 0
    if not length:
        return None
    sums = _total(different, length, _count_and_sum)
    n = sums.pop(length)
    sums = [sums[i] for i in range(length)]
    triangle = _reduce(different, np.array(sums, dtype=float) / n)
    squares, directions = principal_directions(triangle, components)
    # A vector and its opposite serve alike; take the one whose largest entry is positive.
    largest = np.abs(directions).argmax(axis=1)
    directions *= np.sign(directions[np.arange(len(squares)), largest])[:, None]
    variances = squares / n
    whole = float((triangle ** 2).sum()) / n
    found = Whitening(n, sums, directions, variances, [float(v) / whole for v in variances], 0.0)
    count = len(variances)

    def spread(block):
        white = found.apply(block)
        return np.concatenate([white.T @ white, white.sum(axis=0)[None]])

    if not count:
        return found
    moments = _total(different, length, spread)
    table = np.array([moments[i] for i in range((count + 1) * count)]).reshape(-1, count) / n
    error = np.abs(table[:-1] - np.outer(table[-1], table[-1]) - np.eye(count)).max()
    return Whitening(n, sums, directions, variances, found.explained, float(error))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = COMPONENTS, grid: int = GRID) -> tuple[DataFrame, Whitening | None]:
    """Fit on all vectors and whiten each: (id, ``grid``, ``whitened``), and what was learned.

    Rows are left out if their vector is NULL, has a missing or non-finite entry
    or another length than most (the greater length wins a tie). Rows that share
    an id all stay.
    """
    placed = vectors.select(F.col(id_col), on_grid(F.col(vector_col), grid).alias("grid")).where(
        F.col("grid").isNotNull())
    usual = (placed.groupBy(F.size("grid").alias("length")).count()
             .orderBy(F.desc("count"), F.desc("length")).first())
    placed = placed.where(F.size("grid") == (usual["length"] if usual else 0))
    model = fit(placed, components)

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for first in range(0, batch.num_rows, BLOCK):
                part = batch.slice(first, BLOCK)
                (block,) = _blocks(iter([part.select([1])]), len(model.sums))
                white = model.apply(block)
                ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))],
                    [*part.schema.names, "whitened"])

    none = F.array().cast("array<double>")
    out = placed.withColumn("whitened", none)
    return (placed.mapInArrow(run, out.schema) if model else out), model


def whiten_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main components of every embedding, one row each, with measures of the fit.

    ``deviation`` is the squared distance from the mean in grid steps times n
    squared, a whole number; NULL if it exceeds a long.
    """
    rows, model = whiten(read_table(spark, source_dir, "embeddings"))
    n, sums = (model.n, model.sums) if model else (0, [])
    away = F.zip_with("grid", F.array(*map(F.lit, sums)).cast("array<long>"),
                      lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(n)), s))
    squares = F.aggregate(away, F.lit(0).cast("long"), lambda a, x: F.try_add(a, F.try_multiply(x, x)))
    explained = F.array(*map(F.lit, model.explained if model else [])).cast("array<double>")
    return (rows.select("vec_id", squares.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("place")).alias("explained"),
                    F.lit(model.identity_error if model else 0.0).alias("identity_error")))
