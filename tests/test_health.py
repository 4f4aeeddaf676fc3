"""Health-survey analyses: reference SQL, split and fold laws, and checks of
the classifier and its explanations against direct NumPy computations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import health as H
from tests.oracle import assert_matches_sql

SQL_CASES = [
    (H.class_balance_weights, H.CLASS_BALANCE_WEIGHTS_SQL, ["label"]),
    (H.health_describe, H.HEALTH_DESCRIBE_SQL, ["column_name"]),
    (H.health_correlation_matrix, H.HEALTH_CORRELATION_MATRIX_SQL, ["a", "b"]),
    (H.bmi_category_counts, H.BMI_CATEGORY_COUNTS_SQL, ["category"]),
    (H.bmi_score_roc_auc, H.BMI_SCORE_ROC_AUC_SQL, None),
    (H.bmi_score_roc_pr_curve, H.BMI_SCORE_ROC_PR_CURVE_SQL, ["threshold"]),
    (H.rule_classification_report, H.RULE_CLASSIFICATION_REPORT_SQL, ["label"]),
    (H.diabetes_null_model, H.DIABETES_NULL_MODEL_SQL, None),
]


@pytest.mark.parametrize("fn,sql,key", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_health_sql(spark, sf_small, fn, sql, key):
    assert_matches_sql(fn(spark, sf_small), sql, sf_small, key)


@pytest.mark.parametrize("fn,sql,key", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_health_sql_odd_rows(spark, odd_dir, fn, sql, key):
    assert_matches_sql(fn(spark, odd_dir), sql, odd_dir, key)


def test_split_and_fold_laws(spark, sf_small):
    a = H.stratified_split_folds(spark, sf_small, seed=1).toPandas()
    b = H.stratified_split_folds(spark, sf_small, seed=1).toPandas()
    c = H.stratified_split_folds(spark, sf_small, seed=2).toPandas()
    assert a.respondent_id.is_unique
    for lab, g in a.groupby("label"):
        assert (g.split == "test").sum() == int(np.ceil(0.2 * len(g) - 1e-9))
        sizes = g[g.split == "train"].fold.value_counts()
        assert sizes.max() - sizes.min() <= 1 and len(sizes) == 5
    merged = a.merge(b, on="respondent_id")
    assert (merged.split_x == merged.split_y).all() and (merged.fold_x.fillna(-1) == merged.fold_y.fillna(-1)).all()
    assert not (a.sort_values("respondent_id").split.values == c.sort_values("respondent_id").split.values).all()


def test_prep_lineage_and_saved_stats(spark, sf_small, tmp_path):
    prep = H.health_feature_prep(spark, sf_small, save_to=str(tmp_path / "prep")).toPandas()
    lin = H.health_feature_lineage(spark, sf_small).toPandas()
    assert prep.features.map(len).eq(len(lin)).all()
    assert "general_health_2" in set(lin.feature) and "general_health_1" not in set(lin.feature)
    from tessera.operators.features import Prep
    loaded = Prep.load(spark, str(tmp_path / "prep"))
    assert [f for f, _, _ in loaded.feature_names()] == list(lin.feature)
    train = np.stack(prep[prep.split == "train"].features.to_numpy())
    i = list(lin.feature).index("bmi")
    assert abs(train[:, i].mean()) < 1e-9 and abs(train[:, i].std() - 1) < 1e-9


def test_logistic_classifier_is_the_penalised_optimum(spark, sf_small):
    m = H.logistic_model(spark, sf_small)
    tr = H.prepared(spark, sf_small).where("split = 'train'").select("label", "features").toPandas()
    x = np.stack(tr.features.to_numpy())
    y = tr.label.to_numpy(float)
    p = 1 / (1 + np.exp(-(m.intercept + x @ m.coef)))
    # Gradient of sum log-loss + 0.5 |w|^2 vanishes at the optimum.
    grad_w = x.T @ (p - y) + m.coef
    grad_b = (p - y).sum()
    assert np.abs(grad_w).max() < 1e-3 and abs(grad_b) < 1e-3


def test_permutation_importance_laws(spark, sf_small):
    out = H.diabetes_permutation_importance(spark, sf_small).toPandas()
    auc = H.logistic_report(spark, sf_small).toPandas()["auc"].iloc[0]
    assert len(out) == 20 and np.allclose(out.base_auc, auc)
    again = H.diabetes_permutation_importance(spark, sf_small).toPandas()
    assert np.allclose(out.sort_values("feature").mean_drop, again.sort_values("feature").mean_drop)


def test_threshold_points_pick_nearest(spark, sf_small):
    out = H.diabetes_threshold_points(spark, sf_small).toPandas()
    scores = np.unique(H.diabetes_logistic_classifier(spark, sf_small).toPandas().score)
    for r in out.itertuples():
        d = np.abs(scores - r.requested)
        assert r.threshold == pytest.approx(scores[np.flatnonzero(d == d.min())[0]])
