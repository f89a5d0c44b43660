"""Physical plans keep the properties the jobs are designed around."""

import re

import pytest

from formwatch.operators.history import HotSplit
from formwatch.plans import tables
from formwatch.session import stored
from formwatch.sources.raw import read_all_raw


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_window_reuses_the_asof_shuffle(spark, sf001):
    built = tables.build_all(read_all_raw(spark, sf001))
    text = plan_text(built["performance"])
    keyed = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text)
    bucket_exchanges = [k for k in keyed if "_bucket" in k]
    assert len(bucket_exchanges) == 1, keyed
    assert "SortMergeJoin" not in text or "player_api_id" not in text.split("SortMergeJoin")[1][:200]


def test_no_python_evaluation_and_pruned_scans(spark, sf001):
    built = tables.build_all(read_all_raw(spark, sf001))
    text = plan_text(built["features"])
    assert "EvalPython" not in text and "PythonUDF" not in text
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    snapshot_scans = [s for s in schemas if "overall_rating" in s]
    assert snapshot_scans
    for s in snapshot_scans:
        assert "potential" not in s and "gk_reflexes" not in s and "crossing" not in s
    assert "PushedFilters: [IsNotNull(date), IsNotNull(player_api_id)]" in text


@pytest.fixture
def without_broadcasts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_split_players_stay_split_in_later_joins(spark, odd, without_broadcasts):
    """By player alone, only what has been added up per player before is shuffled."""
    built = tables.build_all(read_all_raw(spark, odd), HotSplit(hot_rows=40, bucket_rows=10),
                             store=lambda rows: stored(rows, "performance"))
    for name in ("performance", "features"):
        lines = plan_text(built[name]).split("\n")
        alone = [i for i, line in enumerate(lines) if re.search(r"Exchange hashpartitioning\(player_id#\d+L, \d+\)", line)]
        assert all("Aggregate" in lines[i + 1] for i in alone), name
    joined = plan_text(built["features"])
    assert not re.search(r"Exchange hashpartitioning\(player_id#\d+L, _bucket#\d+L, \d+\)", joined)
    assert "BroadcastHashJoin" in joined


def test_careers_need_no_second_shuffle(spark, odd, without_broadcasts):
    built = tables.build_all(read_all_raw(spark, odd), store=lambda rows: stored(rows, "performance"))
    assert "Exchange" not in plan_text(built["features"])


def test_goals_travel_with_the_appearances(spark, odd, without_broadcasts):
    """The modelling frame does not shuffle whole appearances by match to find their goals."""
    built = tables.build_all(read_all_raw(spark, odd), store=lambda rows: stored(rows, "performance"))
    assert not re.search(r"Exchange hashpartitioning\(match_id#", plan_text(built["features"]))
    for name in ("appearances", "performance", "player_match_stats"):
        assert not set(tables.GOALS) & set(built[name].columns), name


def test_split_players_summary_reads_their_snapshots_alone(spark, odd, without_broadcasts):
    """What a history's parts inherit is found without shuffling ordinary players' rows again."""
    built = tables.build_all(read_all_raw(spark, odd), HotSplit(hot_rows=40, bucket_rows=10))
    scans = [line for line in plan_text(built["performance"]).split("\n") if "FileScan" in line and "overall_rating" in line]
    assert len(scans) > 1
    assert sum("In(player_api_id" not in line for line in scans) == 1
