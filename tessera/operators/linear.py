"""Linear and logistic models fitted from distributed summaries.

Spark makes every pass over the rows; the driver only holds p x p summaries:

* ``gram``: n, means and centred cross-products of [features, target] in one
  aggregation (optionally per fold), after a first pass for the centring
  means, which keeps the sums well conditioned.
* OLS and ridge solve small systems from the Gram matrix; the minimum-norm
  OLS solution uses an eigen pseudo-inverse with an explicit rank.
* Ridge leave-one-out errors for a whole grid of penalties come from one
  pass of a NumPy kernel inside ``mapInPandas`` returning partial sums.
* Lasso runs coordinate descent on the Gram matrices (covariance updates).
* Logistic regression runs Newton (IRLS) steps, one aggregation per step.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.distributions import f_sf, norm_sf2, t_ppf, t_sf2
from tessera.operators.neighbours import with_previous


@dataclass
class Gram:
    """Centred summaries of columns ``names`` (the last is the target when used for regression)."""
    names: list[str]
    n: float
    center: np.ndarray   # the shift used
    sums: np.ndarray     # sum of (v - center)
    cross: np.ndarray    # sum of (v - center)(v - center)'

    @property
    def mean(self) -> np.ndarray:
        return self.center + self.sums / self.n

    def centered_cross(self) -> np.ndarray:
        """Cross-products about the mean: sum (v - mean)(v - mean)'."""
        d = self.sums / self.n
        return self.cross - self.n * np.outer(d, d)

    def __sub__(self, other: "Gram") -> "Gram":
        assert np.allclose(self.center, other.center)
        return Gram(self.names, self.n - other.n, self.center, self.sums - other.sums, self.cross - other.cross)

    def raw_design(self) -> tuple[np.ndarray, np.ndarray, float]:
        """X'X and X'y of the design [1, features] (uncentred) and y'y."""
        m = self.mean
        c = self.centered_cross() + self.n * np.outer(m, m)
        k = len(self.names) - 1
        xtx = np.empty((k + 1, k + 1))
        xtx[0, 0] = self.n
        xtx[0, 1:] = xtx[1:, 0] = self.n * m[:k]
        xtx[1:, 1:] = c[:k, :k]
        xty = np.concatenate([[self.n * m[k]], c[:k, k]])
        return xtx, xty, c[k, k]


def gram(df: DataFrame, cols: Sequence[str], by: str | None = None) -> dict:
    """Gram summaries of ``cols`` over complete rows, overall or per value of ``by``.

    Returns ``{key: Gram}`` (key None without ``by``). Two passes: means, then
    shifted sums and cross-products, each a single aggregation.
    """
    cols = list(cols)
    v = df.select(*([F.col(by)] if by else []), *[F.col(c).cast("double").alias(c) for c in cols]).na.drop(subset=cols)
    means = v.agg(*[F.avg(c).alias(c) for c in cols]).collect()[0]
    center = np.array([means[c] if means[c] is not None else 0.0 for c in cols])
    sh = [(F.col(c) - float(center[i])) for i, c in enumerate(cols)]
    aggs = [F.count("*").alias("n")] + [F.sum(sh[i]).alias(f"s{i}") for i in range(len(cols))]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs.append(F.sum(sh[i] * sh[j]).alias(f"c{i}_{j}"))
    rows = (v.groupBy(by).agg(*aggs) if by else v.agg(*aggs)).collect()
    out = {}
    p = len(cols)
    for r in rows:
        cross = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                cross[i, j] = cross[j, i] = r[f"c{i}_{j}"] or 0.0
        out[r[by] if by else None] = Gram(cols, float(r["n"]), center, np.array([r[f"s{i}"] or 0.0 for i in range(p)]), cross)
    return out


def combine(grams: Sequence[Gram]) -> Gram:
    g0 = grams[0]
    return Gram(g0.names, sum(g.n for g in grams), g0.center, sum(g.sums for g in grams), sum(g.cross for g in grams))


def pinv_sym(a: np.ndarray, rel_tol: float = 1e-12) -> tuple[np.ndarray, int]:
    """Moore-Penrose pseudo-inverse and rank of a symmetric positive semi-definite matrix.

    Eigenvalues below ``rel_tol`` times the largest count as zero, so exactly
    collinear columns (rounding-level eigenvalues) drop out of the rank.
    """
    w, v = np.linalg.eigh(a)
    keep = w > rel_tol * max(w.max(), 1e-300)
    inv = (v[:, keep] / w[keep]) @ v[:, keep].T
    return inv, int(keep.sum())


@dataclass
class OlsFit:
    terms: list[str]
    coef: np.ndarray
    std_error: np.ndarray
    t: np.ndarray
    p_value: np.ndarray
    ci_low: np.ndarray
    ci_high: np.ndarray
    n: int
    rank: int
    r2: float
    adj_r2: float
    rss: float


def ols_from_gram(g: Gram) -> OlsFit:
    """Minimum-norm least squares with intercept, with classical inference."""
    xtx, xty, yty = g.raw_design()
    inv, rank = pinv_sym(xtx)
    beta = inv @ xty
    tss = g.centered_cross()[-1, -1]
    rss = max(yty - 2 * beta @ xty + beta @ xtx @ beta, 0.0)
    # Residual sum from centred quantities is more accurate: rss = tss - explained.
    k = len(g.names) - 1
    cc = g.centered_cross()
    b = beta[1:]
    rss_c = cc[k, k] - 2 * b @ cc[:k, k] + b @ cc[:k, :k] @ b
    rss = max(rss_c, 0.0)
    n = int(g.n)
    df_res = n - rank
    s2 = rss / df_res if df_res > 0 else float("nan")
    se = np.sqrt(np.clip(s2 * np.diag(inv), 0, None))
    t = np.where(se > 0, beta / np.where(se > 0, se, 1), np.nan)
    p = np.array([t_sf2(x, df_res) if not math.isnan(x) else float("nan") for x in t])
    tq = t_ppf(0.975, df_res) if df_res > 0 else float("nan")
    r2 = 1 - rss / tss if tss > 0 else 0.0
    adj = 1 - (1 - r2) * (n - 1) / df_res if df_res > 0 else float("nan")
    return OlsFit(["intercept"] + g.names[:-1], beta, se, t, p, beta - tq * se, beta + tq * se, n, rank, r2, adj, rss)


def simple_r2(g: Gram, feature: str) -> float:
    """R² of the one-predictor fit of the target on ``feature`` (0 for a constant predictor)."""
    i = g.names.index(feature)
    cc = g.centered_cross()
    sxx, syy, sxy = cc[i, i], cc[-1, -1], cc[i, -1]
    if sxx <= 1e-12 * max(1.0, abs(g.mean[i]) ** 2 * g.n) or syy <= 0:
        return 0.0
    return float(sxy * sxy / (sxx * syy))


def standardized_system(g: Gram) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, float]:
    """Standardise features by mean and population sd (1 when constant).

    Returns (Z'Z/n, Z'y_c/n, means, sds, ybar) with y centred.
    """
    k = len(g.names) - 1
    cc = g.centered_cross() / g.n
    mean = g.mean
    var = np.clip(np.diag(cc)[:k], 0, None)
    sd = np.sqrt(var)
    sd = np.where(sd > 1e-12 * np.maximum(1.0, np.abs(mean[:k])), sd, 1.0)
    zz = cc[:k, :k] / np.outer(sd, sd)
    zy = cc[:k, k] / sd
    return zz, zy, mean[:k], sd, float(mean[k])


def lasso_cd(zz: np.ndarray, zy: np.ndarray, alpha: float, w0: np.ndarray | None = None,
             tol: float = 1e-7, max_iter: int = 20_000) -> np.ndarray:
    """Minimise (1/2n) RSS + alpha |w|_1 on standardised, centred data.

    ``zz`` = Z'Z / n and ``zy`` = Z'y / n (covariance form). Coordinate descent
    (with the product G w kept up to date) finds the active set; the solution
    is then made exact by solving the optimality conditions on that set and
    checking the inactive ones, falling back to more descent if they fail.
    """
    p = len(zy)
    G = zz.tolist()
    c = zy.tolist()
    w = [0.0] * p if w0 is None else [float(x) for x in w0]
    q = [sum(G[j][k] * w[k] for k in range(p)) for j in range(p)]
    for rnd in range(50):
        for _ in range(max_iter):
            maxd = 0.0
            for j in range(p):
                gjj = G[j][j]
                if gjj <= 0.0:
                    continue
                rho = c[j] - q[j] + gjj * w[j]
                new = (rho - alpha if rho > alpha else (rho + alpha if rho < -alpha else 0.0)) / gjj
                d = new - w[j]
                if d != 0.0:
                    Gj = G[j]
                    for k in range(p):
                        q[k] += Gj[k] * d
                    w[j] = new
                    if abs(d) > maxd:
                        maxd = abs(d)
            if maxd < tol:
                break
        exact = _lasso_active_set(zz, zy, alpha, np.array(w))
        if exact is not None:
            return exact
        tol *= 0.01
    return np.array(w)


def _lasso_active_set(zz, zy, alpha, w, slack: float = 1e-9):
    """Exact lasso solution on the active set of ``w``, or None if it fails the optimality check."""
    act = np.flatnonzero(np.abs(w) > 0)
    out = np.zeros_like(w)
    if len(act):
        s = np.sign(w[act])
        sol, *_ = np.linalg.lstsq(zz[np.ix_(act, act)], zy[act] - alpha * s, rcond=1e-12)
        if np.any(np.sign(sol) != s) and np.any(np.abs(sol[np.sign(sol) != s]) > 1e-12):
            return None
        out[act] = sol
    grad = zy - zz @ out
    inactive = np.setdiff1d(np.arange(len(w)), act)
    if len(inactive) and np.any(np.abs(grad[inactive]) > alpha * (1 + slack) + 1e-14):
        return None
    return out


def lasso_objective(zz: np.ndarray, zy: np.ndarray, yy: float, w: np.ndarray, alpha: float) -> float:
    """(1/2n) RSS + alpha |w|_1 from covariance-form summaries (yy = y_c'y_c / n)."""
    return 0.5 * (yy - 2 * w @ zy + w @ zz @ w) + alpha * np.abs(w).sum()


def fold_mse(g_valid: Gram, intercept: float, beta: np.ndarray) -> float:
    """Mean squared error of ``intercept + x'beta`` on the rows summarised by ``g_valid``."""
    xtx, xty, yty = g_valid.raw_design()
    b = np.concatenate([[intercept], beta])
    return float((yty - 2 * b @ xty + b @ xtx @ b) / g_valid.n)


def ridge_loo_sums(df: DataFrame, features: Sequence[str], target: str, means: np.ndarray, sds: np.ndarray,
                   ybar: float, n: float, evecs: np.ndarray, evals: np.ndarray, proj_y: np.ndarray,
                   alphas: np.ndarray) -> DataFrame:
    """Sum over rows of (e_i / (1 - h_i))^2 for every ridge penalty, in one pass.

    With Z'Z = V diag(d) V' and c = V'Z'y, the fit for penalty a has
    h_i = 1/n + sum_j t_ij^2 / (d_j + a) and fitted = ybar + sum_j t_ij c_j / (d_j + a),
    where t_i = V'z_i. Each task evaluates all penalties for its rows with
    NumPy and returns one partial sum per penalty.
    """
    feats = list(features)

    def kernel(batches):
        inv = 1.0 / (evals[None, :] + alphas[:, None])            # (A, p)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            z = (pdf[feats].to_numpy(dtype=float) - means) / sds
            t = z @ evecs                                           # (b, p)
            y = pdf[target].to_numpy(dtype=float)
            h = 1.0 / n + (t * t) @ inv.T                           # (b, A)
            fit = ybar + (t * proj_y) @ inv.T
            e = (y[:, None] - fit) / (1.0 - h)
            yield pd.DataFrame({"k": np.arange(len(alphas)), "s": (e * e).sum(axis=0)})

    return df.select(*feats, target).mapInPandas(kernel, "k long, s double").groupBy("k").agg(F.sum("s").alias("s"))


@dataclass
class LogitFit:
    terms: list[str]
    coef: np.ndarray
    std_error: np.ndarray
    z: np.ndarray
    p_value: np.ndarray
    n: int
    log_lik: float
    null_log_lik: float
    iterations: int


def logit_irls(df: DataFrame, features: Sequence[str], label: str, max_iter: int = 50, tol: float = 1e-10) -> LogitFit:
    """Unpenalised logistic regression by Newton steps; each step is one aggregation.

    Standard errors come from the inverse observed information at the optimum.
    """
    feats = list(features)
    v = df.select(*[F.col(c).cast("double").alias(c) for c in feats], F.col(label).cast("double").alias("__y")) \
        .na.drop().cache()
    k = len(feats) + 1
    xs = [F.lit(1.0)] + [F.col(c) for c in feats]
    beta = np.zeros(k)
    it = 0
    info = None
    ll = float("nan")
    for it in range(1, max_iter + 1):
        eta = sum((xs[i] * float(beta[i]) for i in range(k)), F.lit(0.0))
        p = 1.0 / (1.0 + F.exp(-eta))
        w = p * (1.0 - p)
        aggs = [F.count("*").alias("n"),
                F.sum(F.when(F.col("__y") == 1, -F.log1p(F.exp(-eta))).otherwise(-F.log1p(F.exp(eta)))).alias("ll")]
        aggs += [F.sum(xs[i] * (F.col("__y") - p)).alias(f"g{i}") for i in range(k)]
        aggs += [F.sum(xs[i] * xs[j] * w).alias(f"h{i}_{j}") for i in range(k) for j in range(i, k)]
        r = v.agg(*aggs).collect()[0]
        grad = np.array([r[f"g{i}"] for i in range(k)])
        info = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                info[i, j] = info[j, i] = r[f"h{i}_{j}"]
        ll = r["ll"]
        n = r["n"]
        step = np.linalg.solve(info, grad)
        beta = beta + step
        if np.max(np.abs(step)) < tol * (1 + np.max(np.abs(beta))):
            break
    # Final log-likelihood and information at the converged coefficients.
    eta = sum((xs[i] * float(beta[i]) for i in range(k)), F.lit(0.0))
    p = 1.0 / (1.0 + F.exp(-eta))
    aggs = [F.sum(F.when(F.col("__y") == 1, -F.log1p(F.exp(-eta))).otherwise(-F.log1p(F.exp(eta)))).alias("ll"),
            F.avg("__y").alias("ybar"), F.count("*").alias("n")]
    aggs += [F.sum(xs[i] * xs[j] * p * (1.0 - p)).alias(f"h{i}_{j}") for i in range(k) for j in range(i, k)]
    r = v.agg(*aggs).collect()[0]
    for i in range(k):
        for j in range(i, k):
            info[i, j] = info[j, i] = r[f"h{i}_{j}"]
    v.unpersist()
    cov = np.linalg.inv(info)
    se = np.sqrt(np.diag(cov))
    z = beta / se
    n = int(r["n"])
    ybar = r["ybar"]
    null_ll = n * (ybar * math.log(ybar) + (1 - ybar) * math.log(1 - ybar)) if 0 < ybar < 1 else 0.0
    return LogitFit(["intercept"] + feats, beta, se, z, np.array([norm_sf2(x) for x in z]), n, float(r["ll"]), null_ll, it)


def univariate_screen(df: DataFrame, predictors: Sequence[str], target: str, min_pairs: int = 5) -> DataFrame:
    """Per predictor: pairs, Pearson r, R², slope and intercept of the one-variable fit, ranked by R².

    The predictors are unpivoted so one grouped aggregation of ``regr_*``
    statistics covers them all in a single scan.
    """
    from pyspark.sql import Window
    long = df.select(F.col(target).cast("double").alias("__y"),
                     *[F.col(c).cast("double").alias(c) for c in predictors]) \
        .unpivot(ids=["__y"], values=list(predictors), variableColumnName="predictor", valueColumnName="__x") \
        .where(F.col("__x").isNotNull() & F.col("__y").isNotNull())
    g = long.groupBy("predictor").agg(
        F.count("*").alias("n"), F.regr_sxx("__y", "__x").alias("sxx"), F.regr_syy("__y", "__x").alias("syy"),
        F.regr_sxy("__y", "__x").alias("sxy"), F.avg("__x").alias("mx"), F.avg("__y").alias("my"))
    g = g.where(F.col("n") >= min_pairs)
    const_x = F.col("sxx") <= 0
    r = F.when(const_x | (F.col("syy") <= 0), F.lit(0.0)).otherwise(F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    slope = F.when(const_x, None).otherwise(F.col("sxy") / F.col("sxx"))
    out = g.select("predictor", "n", r.alias("r"), slope.alias("slope"), "mx", "my") \
        .withColumn("r2", F.col("r") * F.col("r")) \
        .withColumn("intercept", F.col("my") - F.col("slope") * F.col("mx"))
    # One row per predictor: a bounded ranking window.
    out = out.withColumn("rank", F.row_number().over(Window.orderBy(F.col("r2").desc(), "predictor")).cast("int"))
    return out.select("predictor", "n", "r", "r2", "slope", "intercept", "rank")


def ols_table(fit: OlsFit, spark) -> DataFrame:
    rows = [(t, float(c), float(s), float(tt), float(p), float(lo), float(hi), fit.n, fit.rank, float(fit.r2), float(fit.adj_r2))
            for t, c, s, tt, p, lo, hi in zip(fit.terms, fit.coef, fit.std_error, fit.t, fit.p_value, fit.ci_low, fit.ci_high)]
    return spark.createDataFrame(rows, "term string, coef double, std_error double, t double, p_value double, "
                                       "ci_low double, ci_high double, n long, rank int, r2 double, adj_r2 double")


DIAGNOSTICS = ("n long, df_model int, df_resid long, f_stat double, f_p_value double, log_lik double, aic double, bic double, skew double, "
               "kurtosis double, jarque_bera double, jb_p_value double, durbin_watson double")


def residual_diagnostics(rows: DataFrame, order: str, rank: int) -> DataFrame:
    """One row of fit statistics from outcomes ``y`` and residuals ``e`` of a model of that rank.

    ``order`` is the sequence for the Durbin-Watson statistic. All but the
    first three columns are null if no degrees of freedom are left or the fit
    is perfect.
    """
    steps = with_previous(rows, [], [order], ["e"])
    means = rows.agg(F.avg("e").alias("mean_e"), F.avg("y").alias("mean_y"))
    d = F.col("e") - F.col("mean_e")
    s = steps.crossJoin(F.broadcast(means)).agg(
        F.count("*").alias("n"), F.sum(F.col("e") ** 2).alias("rss"), F.sum((F.col("y") - F.col("mean_y")) ** 2).alias("tss"),
        *[F.avg(d ** k).alias(f"m{k}") for k in (2, 3, 4)], F.sum((F.col("e") - F.col("previous.e")) ** 2).alias("steps")).first()
    n, free = s["n"], s["n"] - rank
    known = free > 0 and s["rss"] > 1e-20 * s["tss"]
    values = [None] * 10
    if known:
        f = (s["tss"] - s["rss"]) / (rank - 1) / (s["rss"] / free) if rank > 1 else None
        log_lik = -n / 2 * (math.log(2 * math.pi * s["rss"] / n) + 1)
        skew, kurtosis = s["m3"] / s["m2"] ** 1.5, s["m4"] / s["m2"] ** 2
        jb = n / 6 * (skew ** 2 + (kurtosis - 3) ** 2 / 4)
        values = [f, f_sf(f, rank - 1, free) if f is not None else None, log_lik, 2 * rank - 2 * log_lik, rank * math.log(n) - 2 * log_lik,
                  skew, kurtosis, jb, math.exp(-jb / 2), (s["steps"] or 0.0) / s["rss"]]
    return rows.sparkSession.createDataFrame([(n, rank - 1, free, *values)], DIAGNOSTICS)
