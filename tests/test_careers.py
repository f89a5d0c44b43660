"""Decline onsets, partnerships and alert thresholds against checking SQL."""

import pytest

from formwatch.operators.history import HotSplit
from formwatch.plans import alerts, careers
from tests.frames import check_against_sql, duck

CASES = {
    "onset": (careers.lasting_decline_onset, careers.LASTING_DECLINE_ONSET_SQL),
    "partnerships": (careers.lineup_partnerships, careers.LINEUP_PARTNERSHIPS_SQL),
    "thresholds": (alerts.precision_recall_curve, alerts.PRECISION_RECALL_CURVE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, odd, sf001, name):
    query, sql = CASES[name]
    for folder in (odd, sf001):
        assert check_against_sql(query(spark, folder), duck(folder), sql) > 0


def test_onsets_of_split_players(spark, odd):
    found = careers.lasting_decline_onset(spark, odd, HotSplit(hot_rows=40, bucket_rows=10))
    assert check_against_sql(found, duck(odd), careers.LASTING_DECLINE_ONSET_SQL) > 0
