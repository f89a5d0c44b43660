"""The permutation index against a full comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from formwatch.llm import neighbours


def exact(rows, query, k=10):
    far = sorted((float(np.sqrt(((np.array(v) - np.array(rows[query])) ** 2).sum())), i)
                 for i, v in rows.items() if i != query)
    return [i for _, i in far[:k]]


def test_recall_and_order(spark):
    rnd = np.random.default_rng(4)
    rows = {i: v.tolist() for i, v in enumerate(rnd.normal(size=(3000, 24)))}
    rows |= {i: rows[0] for i in range(1, 15)}      # ties
    df = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, F.col("vec_id") % 100 == 0, block=1000).collect()
    by_query = {}
    for row in sorted(found, key=lambda r: r["rank"]):
        by_query.setdefault(row["query_id"], []).append(row["vec_id"])
    assert by_query[0] == list(range(1, 11))
    hits = [len(set(ids) & set(exact(rows, q))) / 10 for q, ids in by_query.items()]
    assert len(hits) == 30 and np.mean(hits) >= 0.9


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 0.0]), (2, None), (3, [float("nan"), 1.0]), (4, [None, 1.0]),
            (5, [1.0, 1.0]), (5, [1.0, 1.0]), (6, [1.0, 2.0, 3.0]), (7, [float("inf"), 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, F.col("vec_id") % 100 == 0).collect()
    assert [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found] == [(0, 1, 5, pytest.approx(1.0))]
    assert neighbours.nearest(df.limit(0), F.lit(True)).count() == 0


def test_lengths_outside_the_pivot_sample(spark):
    rnd = np.random.default_rng(8)
    rows = {i: v.tolist() for i, v in enumerate(rnd.normal(size=(600, 8)))}
    df = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>")
    other = df.selectExpr("vec_id + 1000 as vec_id", "slice(embedding, 1, 1 + int(vec_id % 7)) as embedding")
    found = neighbours.nearest(df.union(other), F.col("vec_id") % 100 == 0, pivots=2).collect()
    assert {r["query_id"] for r in found} == set(range(0, 600, 100)) | set(range(1000, 1600, 100))
