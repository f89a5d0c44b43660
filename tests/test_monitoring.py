"""Workload, drift and score distributions against checking SQL and plain versions."""

import random

import pytest
from pyspark.sql import functions as F

from formwatch.operators.distributions import drift_from_earlier
from formwatch.operators.history import HotSplit
from formwatch.plans import identities, modelling, monitoring, workload
from tests.frames import check_against_sql, duck

SPLIT = HotSplit(hot_rows=40, bucket_rows=10)
CASES = {
    "workload": (workload.player_workload, workload.PLAYER_WORKLOAD_SQL),
    "congestion": (workload.fixture_congestion, workload.FIXTURE_CONGESTION_SQL),
    "drift": (monitoring.feature_drift, monitoring.FEATURE_DRIFT_SQL),
    "identities": (identities.player_identities, identities.PLAYER_IDENTITIES_SQL),
    "numeric_features": (modelling.numeric_features, modelling.NUMERIC_FEATURES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, odd, sf001, name):
    query, sql = CASES[name]
    for folder in (odd, sf001):
        assert check_against_sql(query(spark, folder), duck(folder), sql) > 0


def test_split_players_get_the_same_workload(spark, odd):
    """With a low limit most players' histories are split."""
    assert check_against_sql(workload.player_workload(spark, odd, SPLIT), duck(odd), workload.PLAYER_WORKLOAD_SQL) > 0


def test_later_appearances_change_no_row(spark):
    days = [(1, m, f"2015-01-{d:02d}") for m, d in enumerate([1, 1, 3, 30, 31], 10)] + [(2, 10, "2015-01-05")]
    rows = spark.createDataFrame(days, "player_id long, match_id long, day string").withColumn(
        "match_date", F.to_date("day"))
    found = {(r["player_id"], r["match_id"]): (r["rest_days"], r["recent_matches"])
             for r in workload.rest_and_load(rows).collect()}
    assert found == {(1, 10): (None, 0), (1, 11): (0, 0), (1, 12): (2, 2), (1, 13): (27, 3), (1, 14): (1, 4),
                     (2, 10): (None, 0)}
    fewer = workload.rest_and_load(rows.where("match_id < 13")).collect()
    assert {(r["player_id"], r["match_id"]): (r["rest_days"], r["recent_matches"]) for r in fewer}.items() <= found.items()


def test_drift_of_missing_and_foreign_values(spark):
    rows = [("a", 1.0, None), ("a", 2.0, None), ("b", 2.0, 1), ("b", 1.0, 1), ("c", 9.0, None), (None, 5.0, 5)]
    found = drift_from_earlier(spark.createDataFrame(rows, "p string, x double, y long"), ["x", "y"], "p").collect()
    assert {(r["feature"], r["period"]): (r["values"], r["earlier_values"], r["drift"]) for r in found} == {
        ("x", "b"): (2, 2, 0.0), ("x", "c"): (1, 4, 1.0), ("y", "b"): (2, 0, None), ("y", "c"): (0, 2, None)}
    one = spark.createDataFrame(rows[:2], "p string, x double, y long")
    assert drift_from_earlier(one, ["x"], "p").collect() == []


def test_score_distribution(spark, sf001, tmp_path):
    """Ranks of the approximate quartiles are within 1% in every period."""
    found = monitoring.score_distribution_by_period(spark, sf001, summary_dir=str(tmp_path / "days")).collect()
    scores = {}
    from formwatch.plans.tables import PERFORMANCE_SQL
    for league, season, month, score in duck(sf001).sql(f"""
            SELECT league_id, season, strftime(match_date, '%Y-%m'), performance_score FROM ({PERFORMANCE_SQL})
            JOIN (SELECT DISTINCT id AS match_id, league_id, season FROM match_raw) USING (match_id)""").fetchall():
        for period in (("month", month), ("season", season), ("all", "all")):
            scores.setdefault((league, *period), []).append(score)
    assert {(r["league_id"], r["period_type"], r["period"]) for r in found} == set(scores)
    for r in found:
        own = scores[r["league_id"], r["period_type"], r["period"]]
        assert r["appearances"] == len(own) and r["mean_score"] == pytest.approx(sum(own) / len(own))
        assert r["q25"] <= r["median"] <= r["q75"]
        for q, value in ((0.25, r["q25"]), (0.5, r["median"]), (0.75, r["q75"])):
            assert value in own
            assert sum(x < value for x in own) <= (q + 0.01) * len(own)
            assert sum(x <= value for x in own) >= (q - 0.01) * len(own)


def test_names_of_one_person(spark):
    """Invented people."""
    names = ["Zoë  Lind", " zoë\tLIND ", "Zoe Lind", "Zoë-Lind", "ZOË LIND", "", "  ", None, "Zoë Lind"]
    born = ["1990-02-03"] * 8 + [None]
    rows = [(i, 100 - i, n, b) for i, (n, b) in enumerate(zip(names, born))]
    rows += [(50 + i, 500 + i, "Placeholder", "1970-01-01") for i in range(300)]
    random.Random(1).shuffle(rows)
    players = spark.createDataFrame(rows, "id long, player_api_id long, player_name string, birthday string")
    found = {r["id"]: (r["person_id"], r["registrations"]) for r in identities.same_person(players).collect()}
    assert [found[i] for i in range(9)] == [(96, 3), (96, 3), (98, 1), (97, 1), (96, 3), (95, 1), (94, 1), (93, 1), (92, 1)]
    assert {found[50 + i] for i in range(300)} == {(500, 300)} and len(found) == len(rows)
