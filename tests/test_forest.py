"""Forests on made-up rows, the queries that use them, and models after a table has changed."""

import numpy as np
import pytest
from tessera.plans import health


def made_up_rows(n=3000):
    r = np.random.default_rng(3)
    x = np.column_stack([r.normal(size=n), r.integers(0, 2, n), r.integers(0, 2, n), r.integers(0, 9, n)]).astype(float)
    return x, ((x[:, 0] > 0.3) ^ (x[:, 1] * (x[:, 3] > 4) > 0)).astype(int)


def test_forest_queries(spark, sf_small):
    ablation = health.diabetes_forest_ablation(spark, sf_small, trees=30).toPandas().sort_values("rank")
    assert list(ablation["rank"]) == list(range(1, 21)) and set(ablation.feature) == set(health.RAW_FEATURES)
    assert ablation.base_auc.nunique() == 1 and 0.65 < ablation.base_auc[0] < 1 and ablation["drop"].is_monotonic_decreasing
    test_rows = health.labelled(spark, sf_small).where("split = 'test'").count()
    risk = health.diabetes_lifestyle_risk(spark, sf_small, trees=30).toPandas()
    assert risk.respondents.sum() == test_rows and risk.mean_risk.between(0, 1).all()
    assert risk[risk.extreme == "high"].mean_risk.min() >= risk[risk.extreme.isna()].mean_risk.max()
    assert (risk.extreme == "low").sum() == 5
    models = health.diabetes_classifier_comparison(spark, sf_small, trees=30).toPandas().set_index("model")
    assert set(models.index) == {"baseline", "logistic", "svm", "tree", "forest"} and models.auc["baseline"] == 0.5
    assert (models.n == test_rows).all() and (models.tp + models.fn).nunique() == 1
    assert models.auc["forest"] == pytest.approx(ablation.base_auc[0])
