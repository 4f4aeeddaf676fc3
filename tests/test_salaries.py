"""Salary analyses: reference SQL where the result is a query, NumPy brute
force for the fitted models, and laws for the resampling results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import linear
from tessera.plans import salaries as S
from tests.oracle import assert_matches_sql

SQL_CASES = [
    (S.company_name_normalize, S.COMPANY_NAME_NORMALIZE_SQL, ["company_key"]),
    (S.company_pay_extremes, S.COMPANY_PAY_EXTREMES_SQL, ["side", "rank"]),
    (S.salary_pay_by_company_title, S.SALARY_PAY_BY_COMPANY_TITLE_SQL, ["company", "title", "gender"]),
    (S.salary_note_features, S.SALARY_NOTE_FEATURES_SQL, ["record_id"]),
    (S.salary_binned_female_rate, S.SALARY_BINNED_FEMALE_RATE_SQL, ["bin"]),
    (S.salary_predictor_screen, S.SALARY_PREDICTOR_SCREEN_SQL, ["predictor"]),
]


@pytest.mark.parametrize("fn,sql,key", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_salary_sql(spark, sf_small, fn, sql, key):
    assert_matches_sql(fn(spark, sf_small), sql, sf_small, key)


@pytest.fixture(scope="module")
def design(spark, sf_small):
    rows = S.model_rows(spark, sf_small).toPandas()
    x = np.column_stack([np.ones(len(rows))] + [rows[c].to_numpy(float) for c in S.PREDICTORS])
    return rows, x, rows["total_comp"].to_numpy(float)


def test_ols_is_minimum_norm_least_squares(spark, sf_small, design):
    rows, x, y = design
    b = np.linalg.lstsq(x, y, rcond=None)[0]
    o = S.salary_ols_inference(spark, sf_small).toPandas()
    assert o["rank"][0] == np.linalg.matrix_rank(x)
    assert np.allclose(o["coef"].to_numpy(), b, rtol=1e-6, atol=1e-4 * np.abs(b).max())
    fitted = x @ b
    r2 = 1 - ((y - fitted) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert o["r2"][0] == pytest.approx(r2, rel=1e-8)


def test_ridge_loo_matches_explicit_hat_matrix(spark, sf_small, design):
    rows, x, y = design
    train = (rows["record_id"] % 5 != 0).to_numpy()
    out = S.salary_ridge_cv(spark, sf_small).toPandas().sort_values("alpha").reset_index(drop=True)
    z = x[train, 1:]
    mu, sd = z.mean(0), z.std(0)
    sd[sd == 0] = 1
    zs = (z - mu) / sd
    yt = y[train]
    n = len(yt)
    for i in (0, 50, 99):
        a = out["alpha"][i]
        h = np.ones((n, n)) / n + zs @ np.linalg.solve(zs.T @ zs + a * np.eye(zs.shape[1]), zs.T)
        e = yt - h @ yt
        loo = np.mean((e / (1 - np.diag(h))) ** 2)
        assert out["loo_mse"][i] == pytest.approx(loo, rel=1e-6)
    assert out["selected"].sum() == 1


def test_lasso_path_attains_optimum(spark, sf_small, design):
    rows, x, y = design
    z = x[:, 1:]
    mu, sd = z.mean(0), z.std(0)
    sd[sd == 0] = 1
    zs = (z - mu) / sd
    yc = y - y.mean()
    n = len(y)
    path = S.salary_lasso_path(spark, sf_small).toPandas()
    for a, g in list(path.groupby("alpha"))[::40]:
        w = g.set_index("feature").loc[S.PREDICTORS, "coef"].to_numpy()
        obj = 0.5 / n * ((yc - zs @ w) ** 2).sum() + a * np.abs(w).sum()
        assert g["objective"].iloc[0] == pytest.approx(obj, rel=1e-9)
        # Optimality: the subgradient condition holds at every coordinate.
        grad = zs.T @ (yc - zs @ w) / n
        assert np.all(np.abs(grad) <= a * (1 + 1e-6) + 1e-8)


def test_gender_logit_gradient_vanishes(spark, sf_small):
    out = S.salary_gender_logit(spark, sf_small).toPandas()
    s = spark.read.parquet(f"{sf_small}/salaries.parquet").where(F.col("gender").isin("Male", "Female")).toPandas()
    for model, feats in S.GENDER_MODELS.items():
        d = s.dropna(subset=feats)
        x = np.column_stack([np.ones(len(d))] + [d[f].to_numpy(float) for f in feats])
        y = (d["gender"] == "Female").to_numpy(float)
        b = out[out.model == model].set_index("term").loc[["intercept"] + feats, "coef"].to_numpy()
        p = 1 / (1 + np.exp(-x @ b))
        assert np.all(np.abs(x.T @ (y - p)) / (np.abs(x).sum(0)) < 1e-6)
        ll = (y * np.log(p) + (1 - y) * np.log(1 - p)).sum()
        assert out[out.model == model]["log_lik"].iloc[0] == pytest.approx(ll, rel=1e-9)


def test_bootstrap_median_interval_covers_median(spark, sf_small):
    out = S.salary_bootstrap_median(spark, sf_small).toPandas()
    assert set(out.gender) == {"Male", "Female"}
    assert (out.ci_low <= out["median"]).all() and (out["median"] <= out.ci_high).all()
    assert (out.replicates == 1000).all() and (out.se > 0).all()


def test_normality_statistic_in_range(spark, sf_small):
    out = S.salary_normality_test(spark, sf_small).toPandas()
    assert ((out.w > 0) & (out.w <= 1)).all()
    assert ((out.p_value >= 0) & (out.p_value <= 1)).all()


def test_gram_fold_subtraction_is_exact(spark, sf_small):
    rows = S.model_rows(spark, sf_small).withColumn("fold", F.pmod("record_id", F.lit(3)).cast("int"))
    folds = linear.gram(rows, S.PREDICTORS + ["total_comp"], by="fold")
    total = linear.gram(rows, S.PREDICTORS + ["total_comp"])[None]
    comb = linear.combine(list(folds.values()))
    assert comb.n == total.n
    assert np.allclose(comb.centered_cross(), total.centered_cross(), rtol=1e-9)


def test_model_diagnostics_against_numpy(spark, sf_small):
    got = S.salary_model_diagnostics(spark, sf_small).toPandas().iloc[0]
    rows = S.model_rows(spark, sf_small).toPandas().sort_values("record_id")
    x, y = np.column_stack([np.ones(len(rows)), rows[S.PREDICTORS]]).astype(float), rows[S.TARGET].to_numpy(float)
    beta, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    e = y - x @ beta
    rss, n = (e ** 2).sum(), len(y)
    m2, m3, m4 = (((e - e.mean()) ** k).mean() for k in (2, 3, 4))
    log_lik = -n / 2 * (np.log(2 * np.pi * rss / n) + 1)
    want = {"n": n, "df_model": rank - 1, "df_resid": n - rank, "f_stat": (((y - y.mean()) ** 2).sum() - rss) / (rank - 1) / (rss / (n - rank)),
            "log_lik": log_lik, "aic": 2 * rank - 2 * log_lik, "bic": rank * np.log(n) - 2 * log_lik, "skew": m3 / m2 ** 1.5, "kurtosis": m4 / m2 ** 2,
            "jarque_bera": n / 6 * (m3 ** 2 / m2 ** 3 + (m4 / m2 ** 2 - 3) ** 2 / 4), "durbin_watson": (np.diff(e) ** 2).sum() / rss}
    for name, value in want.items():
        assert got[name] == pytest.approx(value, rel=1e-6), name
    assert 0 <= got.f_p_value < 0.05
