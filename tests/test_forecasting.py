"""Model jobs run whole, with small models, and a search that finds a planted setting."""

from dataclasses import replace

import pytest

from formwatch.operators import models as M
from formwatch.plans import modelling
from formwatch.schemas import FEATURE_COLUMNS
from tests.test_models import planted

SMALL = replace(M.DEFAULT_SETTINGS, forest_trees=5, forest_depth=3, boosting_rounds=3, boosting_depth=2, max_iter=20,
                tol=1e-6)


def test_reports_on_all_models(spark, sf001, tmp_path):
    compared = modelling.compare_models(spark, sf001, SMALL).collect()
    assert [r["model"] for r in compared] == M.MODEL_ORDER and all(0.5 < r["auc"] < 1 for r in compared)
    folds = modelling.cross_validate(spark, sf001, SMALL).collect()
    assert sorted((r["model"], r["fold"]) for r in folds) == sorted((m, k) for m in M.MODEL_ORDER for k in range(3))
    report = modelling.decline_model_report(spark, sf001, SMALL, str(tmp_path)).collect()
    assert [r["model"] for r in report] == M.MODEL_ORDER
    tested = {r["model"]: r["auc"] for r in compared}
    for r in report:
        held = [f["auc"] for f in folds if f["model"] == r["model"]]
        assert r["test_auc"] == pytest.approx(tested[r["model"]], abs=1e-6)
        assert r["cv_auc_mean"] == pytest.approx(sum(held) / 3, abs=1e-6)
        assert r["is_best"] == (r["test_auc"] == max(x["test_auc"] for x in report))
    assert spark.read.parquet(f"{tmp_path}/explanation").count() == len(FEATURE_COLUMNS)
