"""Nearest neighbours with a permutation index.

Every vector is described by the order in which it sees a set of pivots. Vectors
with similar orders lie close together. A block of vectors is posted in one list
per pivot; a query adds up, over the lists of its own nearest pivots, how far
apart the pivots' places are (the footrule distance). The best share of every
block is then ranked by true distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from formwatch.llm.batches import read_table

PIVOTS = 512        # bounded sample of vectors that orders all others
PLACES = 32         # nearest pivots kept for each vector
SHARE = 0.25        # part of each block that is ranked by true distance
LEAST = 200         # ... but at least so many vectors
BLOCK = 4096        # vectors, or queries, handled together


def usable(vector: Column) -> Column:
    """True for vectors with a nonzero, and only finite, components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def pivot_places(vectors: np.ndarray, pivots: np.ndarray, places: int) -> np.ndarray:
    """The nearest ``places`` pivots of each vector, nearest first."""
    far = (pivots ** 2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(far, axis=1, kind="stable")[:, :places]


class BlockIndex:
    """Pivot lists over one block, its vectors in ascending id order."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, places: int = PLACES):
        self._vectors, self._pivots = vectors, pivots
        self._places = min(places, len(pivots))
        seen = pivot_places(vectors, pivots, self._places)
        order = np.argsort(seen, axis=None, kind="stable")
        self._posted = order // self._places
        self._place = order % self._places
        self._starts = np.searchsorted(seen.ravel()[order], np.arange(len(pivots) + 1))

    def candidates(self, queries: np.ndarray, count: int) -> Iterator[np.ndarray]:
        """For each query, ``count`` positions by footrule distance, ties in id order."""
        for seen in pivot_places(queries, self._pivots, self._places):
            # A pivot missing from a vector's list counts as the place behind the last.
            score = np.zeros(len(self._vectors), dtype=np.int32)
            for place, pivot in enumerate(seen.tolist()):
                part = slice(self._starts[pivot], self._starts[pivot + 1])
                own = self._place[part]
                gain = 2 * self._places - place - own - np.abs(place - own)
                score[self._posted[part]] += gain
            yield np.argsort(-score, kind="stable")[:count]


def _search(pivots: dict[int, np.ndarray], k: int, share: float, least: int, places: int):
    def run(key, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(rows):
            rows = rows.sort_values("vec_id", kind="stable")
            ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy())
            asked = np.stack(queries["vector"].to_numpy())
            count = min(len(ids), max(least, k + 1, math.ceil(share * len(ids))))
            # A length too rare for the sample is ordered by vectors of its own block.
            index = BlockIndex(vectors, pivots.get(int(key[0]), vectors[:PIVOTS]), places)
            for query_id, query, near in zip(queries["vec_id"].tolist(), asked,
                                             index.candidates(asked, count), strict=True):
                near = near[ids[near] != query_id]
                score = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], score))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best],
                                         "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame(
            {"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"),
             "score": pd.Series(dtype="float64")})
    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
            vector_col: str = "embedding", pivots: int = PIVOTS, places: int = PLACES,
            share: float = SHARE, least: int = LEAST, block: int = BLOCK) -> DataFrame:
    """The ``k`` nearest rows found for each query among all other rows.

    Returns (query_id, rank, vec_id, score), the score being the Euclidean
    distance; equal distances rank by id. Unusable vectors take no part, vectors
    of different lengths are never compared, and rows repeating an id count once.
    Rows and queries meet block by block: every pair of a vector block and a
    query block is one group of bounded size.
    """
    good = (vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                           F.col(vector_col).cast("array<double>").alias("vector"),
                           is_query.alias("asked"))
            .where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
            .withColumn("length", F.size("vector")))
    total, asked = good.agg(F.count("*"), F.coalesce(F.sum(F.col("asked").cast("long")), F.lit(0))).first()
    sample = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
    by_length = {n: np.array([r["vector"] for r in sample if r["length"] == n])
                 for n in {r["length"] for r in sample}}
    row_blocks, query_blocks = max(1, math.ceil(total / block)), max(1, math.ceil(asked / block))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    rows = dealt(good.drop("asked"), "row_block", row_blocks, "query_block", query_blocks)
    queries = dealt(good.where("asked").drop("asked"), "query_block", query_blocks, "row_block", row_blocks)
    keys = ["length", "row_block", "query_block"]
    found = (queries.groupBy(*keys).cogroup(rows.groupBy(*keys))
             .applyInPandas(_search(by_length, k, share, least, places),
                            "query_id long, vec_id long, score double"))
    once = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy("score", "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)
