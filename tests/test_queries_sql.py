"""Each query against checking SQL in DuckDB, on regular and deliberately odd data.

The odd tables hold NULLs, repeated rows and repeated keys. Both data sets are
read whole.
"""

import pytest

from formwatch.plans import  modelling, tables
from tests.frames import check_against_sql, duck


@pytest.mark.parametrize("table,sql", [("player_match_stats", tables.PLAYER_MATCH_STATS_SQL),
                                       ("performance", tables.PERFORMANCE_SQL),
                                       ("features", tables.FEATURES_SQL)])
def test_tables_with_hot_players_split(spark, odd, table, sql):
    """With a tiny hot threshold most players are split into time buckets."""
    from formwatch.operators.history import HotSplit
    from formwatch.sources.raw import read_all_raw

    split = HotSplit(hot_rows=40, bucket_rows=10)
    built = tables.build_all(read_all_raw(spark, odd), split)
    assert built["hot"].count > 10
    assert check_against_sql(built[table], duck(odd), sql) > 0


def test_split_and_folds_on_the_modelling_frame(spark, sf001):
    import math

    split = modelling.split_features(spark, sf001)
    n = split.count()
    counts = {r.decline_flag: r["count"] for r in split.groupBy("decline_flag").count().collect()}
    tests = {r.decline_flag: r["count"] for r in split.where("is_test").groupBy("decline_flag").count().collect()}
    assert sum(tests.values()) == math.ceil(0.2 * n)
    for label, size in counts.items():
        assert abs(tests[label] - 0.2 * size) < 1
    folds = modelling.training_folds(split)
    sizes = {}
    for r in folds.groupBy("decline_flag", "fold").count().collect():
        sizes.setdefault(r.decline_flag, []).append(r["count"])
    assert all(len(v) == 3 and max(v) - min(v) <= 1 for v in sizes.values())
    assert folds.count() == n - sum(tests.values())


def test_grouped_describe_approx_within_one_percent(spark, sf001):
    feats = modelling.feature_frame(spark, sf001)
    approx = modelling.grouped_describe_approx(spark, sf001).collect()
    for row in approx:
        values = sorted(r.performance_score for r in
                        feats.where(f"decline_flag = {row.decline_flag}").select("performance_score").collect())
        n = len(values)
        for p, got in [(0.25, row.q25), (0.5, row.median), (0.75, row.q75)]:
            lo = values.index(got)
            hi = n - 1 - values[::-1].index(got)
            target = (n - 1) * p
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
