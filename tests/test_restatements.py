"""Scores restated by late snapshots, and the two-time lookup behind them."""

import random

import pytest

from formwatch.operators.bitemporal import latest_known
from formwatch.operators.history import HotSplit
from formwatch.plans.restatements import SCORE_RESTATEMENTS_SQL, score_restatements
from tests.frames import check_against_sql, duck


@pytest.mark.parametrize("chunk", [4, 1 << 16])
def test_lookup_equals_a_search_through_all_pairs(spark, chunk):
    rnd = random.Random(2)
    sizes = {1: 300, 2: 1, 3: 17, 4: 64}
    items = [(k, p + 1, p + rnd.choice([0, 1, 1, 60, 500]), f"{k}-{p}") for k, n in sizes.items() for p in range(n)]
    events = [(i, rnd.choice([1, 1, 2, 3, 4, 5, None]), rnd.choice([0, 1, 5, 16, 40, 250, None]),
               rnd.choice([-1, 3, 30, 200, 900, None])) for i in range(500)]
    events = [(i, k, None if p is None else min(p, sizes.get(k, 9)), t) for i, k, p, t in events]
    found = latest_known(
        spark.createDataFrame(events, "event long, key long, upto long, known_at long"),
        spark.createDataFrame(items, "key long, position long, loaded_at long, name string"),
        event_key="key", upto="upto", known_at="known_at", item_key="key", position="position",
        loaded_at="loaded_at", payload=["name"], chunk=chunk).collect()
    best = {i: max(((p, name) for key, p, loaded, name in items
                    if None not in (k, upto, t) and key == k and p <= upto and loaded <= t), default=(0, None))[1]
            for i, k, upto, t in events}
    assert {r["event"]: r["name"] for r in found} == best and len(found) == len(events)


@pytest.mark.parametrize("chunk", [8, 1 << 16])
def test_query_matches_sql(spark, odd, chunk):
    split = HotSplit(hot_rows=40, bucket_rows=10) if chunk == 8 else HotSplit()
    assert check_against_sql(score_restatements(spark, odd, split, chunk), duck(odd), SCORE_RESTATEMENTS_SQL) > 0


def test_query_matches_sql_on_regular_rows(spark, sf001):
    assert check_against_sql(score_restatements(spark, sf001), duck(sf001), SCORE_RESTATEMENTS_SQL) > 0
