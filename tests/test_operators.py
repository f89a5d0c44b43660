"""Operators on small hand-built inputs, including NULLs, ties and repeated keys."""

import datetime as dt
import statistics

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from formwatch.functions.context import side_perspective
from formwatch.functions.dates import age_in_years
from formwatch.functions.keys import composite_key
from formwatch.functions.scores import SKILL_DEFAULTS, weighted_score, with_defaults
from formwatch.operators.asof import asof_join, history_pairs
from formwatch.operators.history import HotSplit, decline_flag, history_context, mean_of
from formwatch.operators.reshape import appearances, lineup_slots
from formwatch.operators.stats import label_correlation
from formwatch.schemas import MATCH_RAW

D = dt.date
TINY = HotSplit(hot_rows=2, bucket_rows=1, max_hot_entities=1000)


def snapshots(spark):
    return spark.createDataFrame(
        [(1, 7, D(2020, 1, 1), 70.0, 60.0), (2, 7, D(2020, 2, 1), 72.0, None),
         (3, 7, D(2020, 3, 1), 68.0, 55.0), (4, 7, D(2020, 3, 1), 69.0, 56.0),
         (5, None, D(2020, 1, 1), 99.0, 99.0)],
        "id long, player long, day date, rating double, finishing double")


def events(spark):
    return spark.createDataFrame(
        [(1, 7, D(2019, 12, 31)), (2, 7, D(2020, 1, 1)), (3, 7, D(2020, 2, 15)),
         (4, 7, D(2020, 3, 5)), (5, 7, None), (6, 8, D(2020, 3, 5)), (7, None, D(2020, 3, 5))],
        "ev long, player long, day date")


EXPECTED_ASOF = {1: (65.0, 50.0), 2: (70.0, 60.0), 3: (72.0, 50.0), 4: (69.0, 56.0),
                 5: (65.0, 50.0), 6: (65.0, 50.0), 7: (65.0, 50.0)}


@pytest.mark.parametrize("split", [HotSplit(), TINY])
def test_asof_join_rules(spark, split):
    joined = asof_join(events(spark), snapshots(spark), event_key="player", event_time="day",
                       snap_key="player", snap_time="day", snap_tie="id",
                       payload=["rating", "finishing"], split=split)
    filled = with_defaults(joined, {"rating": 65.0, "finishing": 50.0})
    got = {r.ev: (r.rating, r.finishing) for r in filled.collect()}
    assert got == EXPECTED_ASOF


@pytest.mark.parametrize("split", [HotSplit(), TINY])
def test_history_pairs_are_all_earlier_snapshots(spark, split):
    pairs = history_pairs(events(spark), snapshots(spark), event_key="player", event_time="day",
                          snap_key="player", snap_time="day", snap_tie="id", snap_id="id",
                          split=split)
    got = sorted((r.ev, r.snapshot_id or 0) for r in pairs.collect())
    assert got == [(1, 0), (2, 1), (3, 1), (3, 2), (4, 1), (4, 2), (4, 3), (4, 4), (5, 0),
                   (6, 0), (7, 0)]


def history_rows(spark):
    scores = [60.0, 62.0, 62.0, 59.0, 65.0]
    return spark.createDataFrame(
        [(1, i, D(2020, 1, 1 + i), s) for i, s in enumerate(scores)] +
        [(2, 10, D(2020, 1, 1), 50.0)],
        "player long, match long, day date, score double")


@pytest.mark.parametrize("split", [HotSplit(), TINY])
def test_one_players_history(spark, split):
    ctx = history_context(history_rows(spark), "player", ["day", "match"], "score", lags=3,
                          leads=1, past_moments=True, split=split)
    out = ctx.select(
        "player", "match", "h_seq", "h_lag_1", "h_lead_1", "h_past_count", "h_past_sd",
        F.coalesce(mean_of([F.col("h_lag_3"), F.col("h_lag_2"), F.col("h_lag_1")]),
                   F.col("score")).alias("avg3"),
        decline_flag(F.col("score"), F.col("h_lag_1")).alias("flag")).orderBy("player", "match")
    rows = out.collect()
    assert [r.h_seq for r in rows] == [1, 2, 3, 4, 5, 1]
    assert [r.h_lag_1 for r in rows] == [None, 60.0, 62.0, 62.0, 59.0, None]
    assert [r.h_lead_1 for r in rows] == [62.0, 62.0, 59.0, 65.0, None, None]
    assert [r.flag for r in rows] == [0, 0, 0, 1, 0, 0]
    assert [round(r.avg3, 6) for r in rows] == [60.0, 60.0, 61.0, 61.333333, 61.0, 50.0]
    assert [r.h_past_count for r in rows] == [0, 1, 2, 3, 4, 0]
    assert rows[4].h_past_sd == pytest.approx(statistics.stdev([60, 62, 62, 59]))
    assert rows[0].h_past_sd is None and rows[1].h_past_sd is None


def test_hot_split_matches_plain_windows_on_real_rows(spark, sf001):
    from formwatch.sources.raw import read_raw
    snaps = read_raw(spark, sf001, "player_attributes_raw").select(
        "id", "player_api_id", "date", "overall_rating")
    args = dict(lags=3, leads=2, past_moments=True, distinct_on="id")
    plain = history_context(snaps, "player_api_id", ["date", "id"], "overall_rating", **args)
    split = history_context(snaps, "player_api_id", ["date", "id"], "overall_rating",
                            split=HotSplit(hot_rows=50, bucket_rows=20), **args)
    cols = ["id", "h_seq", "h_lag_1", "h_lag_2", "h_lag_3", "h_lead_1", "h_lead_2",
            "h_past_count"]
    assert plain.select(cols).exceptAll(split.select(cols)).count() == 0
    assert plain.count() == split.count() == snaps.dropDuplicates(["id"]).count()
    diff = plain.alias("a").join(split.alias("b"), "id").where(
        F.abs(F.coalesce(F.col("a.h_past_sd"), F.lit(-1.0)) - F.coalesce(F.col("b.h_past_sd"), F.lit(-1.0)))
        > 1e-9)
    assert diff.count() == 0


def test_lineup_unpivot_and_appearances(spark):
    slots = {f"home_player_{k}": None for k in range(1, 12)}
    slots.update({f"away_player_{k}": None for k in range(1, 12)})
    row = {f.name: None for f in MATCH_RAW.fields}
    row.update(slots)
    row.update({"id": 1, "date": dt.datetime(2020, 5, 1), "home_player_1": 1, "home_player_2": 2,
                "away_player_1": 2, "away_player_2": 3})
    df = spark.createDataFrame([Row(**row), Row(**row)], MATCH_RAW)
    assert lineup_slots(df).count() == 22
    apps = sorted((r.player_id, r.position) for r in appearances(df).collect())
    assert apps == [(1, "home"), (2, "home"), (3, "away")]


def test_side_perspective_rules(spark):
    df = spark.createDataFrame([("home", 3, 1), ("away", 3, 1), (None, 3, 1), ("home", 2, 2),
                                ("away", None, 1)], "side string, h long, a long")
    ctx = side_perspective("side", "h", "a")
    got = [tuple(r) for r in df.select(*[c.alias(n) for n, c in ctx.items()]).collect()]
    assert got == [(1, 3, 1, 2, 1), (0, 1, 3, -2, 0), (0, 1, 3, -2, 0), (1, 2, 2, 0, 0),
                   (0, 1, None, None, 0)]


def test_scalar_functions(spark):
    df = spark.createDataFrame([(1, None)], "a long, b long")
    assert df.select(composite_key("a", "b")).first()[0] == "1_"
    born = spark.createDataFrame([(D(1992, 2, 29), d) for d in
                                  [D(2011, 2, 28), D(2011, 3, 1), D(2012, 2, 29)]], "b date, d date")
    assert [r[0] for r in born.select(age_in_years("d", "b")).collect()] == [18, 19, 20]
    skills = spark.createDataFrame([tuple([None] * 8), tuple([100.0] * 8)],
                                   ", ".join(f"{c} double" for c in list(SKILL_DEFAULTS)[:8]))
    eight = {k: v for k, v in SKILL_DEFAULTS.items() if k != "aggression"}
    scores = [r[0] for r in with_defaults(skills, eight).select(weighted_score()).collect()]
    assert scores == [pytest.approx(55.5), pytest.approx(105.0)]
    golden = spark.createDataFrame([(74.0, 25.0, 58.0, 42.0, 65.0, 58.0, 62.0, 63.0)],
                                   ", ".join(f"{c} double" for c in eight))
    assert golden.select(weighted_score()).first()[0] == pytest.approx(58.35)


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 0), (1.0, 1), (1.0, 0)], "x double, y int")
    assert label_correlation(df, ["x"], "y").first()["correlation"] is None


def test_latest_time_of_a_day_wins_over_a_higher_id(spark):
    snaps = spark.sql("""
        SELECT 1L AS player, DATE'2015-01-01' AS day, struct(moment, id) AS turn, id
        FROM VALUES (TIMESTAMP'2015-01-01 06:00:00', 9L), (TIMESTAMP'2015-01-01 18:00:00', 3L) AS t(moment, id)""")
    matches = spark.sql("SELECT 1L AS player, DATE'2015-01-01' AS match_day")
    joined = asof_join(matches, snaps, event_key="player", event_time="match_day", snap_key="player",
                       snap_time="day", snap_tie="turn", payload=["id"])
    assert [r["id"] for r in joined.collect()] == [3]


@pytest.mark.parametrize("split", [HotSplit(), TINY])
def test_even_history_has_no_deviation(spark, split):
    rows = [(7, D(2020, 1, 1) + dt.timedelta(days=i), 63.7) for i in range(300)]
    df = spark.createDataFrame(rows, "player long, day date, value double")
    out = history_context(df, "player", ["day"], "value", past_moments=True, split=split).collect()
    assert sum(r["h_past_sd"] is None for r in out) == 2
    assert all(r["h_past_sd"] <= 1e-12 for r in out if r["h_past_sd"] is not None)
    assert all(r["h_past_mean"] == pytest.approx(63.7) for r in out if r["h_past_count"])
