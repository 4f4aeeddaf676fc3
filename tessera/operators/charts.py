"""The statistics behind common charts, returned as tables.

Each function returns what a chart would draw (bin counts, a density curve,
box-plot fences, a fitted line with its band) and accepts ``by`` keys in place
of colour groups and facets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tessera.functions.distributions import norm_pdf_col, norm_ppf_col, t_ppf
from tessera.operators.quantiles import exact_quantiles, order_statistic


def _join_by(left: DataFrame, right: DataFrame, by: list[str], small_right: bool = True) -> DataFrame:
    if by:
        return left.join(right, on=by, how="inner")
    return left.crossJoin(F.broadcast(right) if small_right else right)


def histogram(df: DataFrame, value: str, bins: int = 30, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width right-closed bins between the minimum and maximum.

    Bin b covers (lo0 + (b-1) w, lo0 + b w]; the minimum falls in bin 1. Empty
    bins are included with count 0; ``density`` = count / (total * w).
    """
    by = list(by)
    v = df.select(*by, F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull())
    s = v.groupBy(*by).agg(F.min("x").alias("lo0"), ((F.max("x") - F.min("x")) / bins).alias("w"),
                           F.count("*").alias("total"))
    j = _join_by(v, s, by)
    b0 = F.when(F.col("w") == 0, F.lit(1)).otherwise(
        F.least(F.lit(bins), F.greatest(F.lit(1), F.ceil((F.col("x") - F.col("lo0")) / F.col("w")).cast("int"))))
    j = j.withColumn("b0", b0)
    # Correct the arithmetic bin against the explicit edges so boundary values land right-closed.
    fixed = (F.when((F.col("w") > 0) & (F.col("b0") > 1) & (F.col("x") <= F.col("lo0") + (F.col("b0") - 1) * F.col("w")), F.col("b0") - 1)
             .when((F.col("w") > 0) & (F.col("b0") < bins) & (F.col("x") > F.col("lo0") + F.col("b0") * F.col("w")), F.col("b0") + 1)
             .otherwise(F.col("b0")))
    counts = j.groupBy(*by, fixed.alias("bin")).agg(F.count("*").alias("count"))
    grid = s.select(*by, "lo0", "w", "total", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, on=[*by, "bin"], how="left")
    lo = F.col("lo0") + (F.col("bin") - 1) * F.col("w")
    hi = F.col("lo0") + F.col("bin") * F.col("w")
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    return out.select(*by, F.col("bin").cast("int"), lo.alias("lo"), hi.alias("hi"), ((lo + hi) / 2).alias("mid"),
                      cnt.alias("count"), F.try_divide(cnt, F.col("total") * F.col("w")).alias("density"))


def bandwidth_nrd0(sd: F.Column, iqr: F.Column, n: F.Column) -> F.Column:
    """Silverman's rule of thumb: 0.9 min(sd, IQR / 1.34) n^-1/5."""
    return 0.9 * F.least(sd, iqr / 1.34) * F.pow(n.cast("double"), -0.2)


def density(df: DataFrame, value: str, n_grid: int = 512, bw: float | None = None, cut: float = 3.0,
            by: Sequence[str] = ()) -> DataFrame:
    """Gaussian kernel density on an equally spaced grid from min - cut*h to max + cut*h.

    Values are first reduced to (distinct value, count) with a map-side
    combine, so the kernel sum runs over distinct values times grid points.
    """
    by = list(by)
    v = df.select(*by, F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull())
    basic = v.groupBy(*by).agg(F.count("*").alias("n"), F.min("x").alias("mn"), F.max("x").alias("mx"),
                               F.stddev_samp("x").alias("sd"))
    if bw is None:
        q = exact_quantiles(v, "x", [0.25, 0.75], by, names=["q1", "q3"]).drop("n")
        st = (basic.join(q, on=by) if by else basic.crossJoin(q))
        st = st.withColumn("h", bandwidth_nrd0(F.col("sd"), F.col("q3") - F.col("q1"), F.col("n")))
    else:
        st = basic.withColumn("h", F.lit(float(bw)))
    step = ((F.col("mx") + cut * F.col("h")) - (F.col("mn") - cut * F.col("h"))) / (n_grid - 1)
    grid = st.select(*by, "n", "h", F.explode(F.sequence(F.lit(1), F.lit(n_grid))).alias("k"),
                     (F.col("mn") - cut * F.col("h")).alias("g0"), step.alias("step")) \
        .withColumn("gx", F.col("g0") + (F.col("k") - 1) * F.col("step"))
    distinct = v.groupBy(*by, "x").agg(F.count("*").alias("c"))
    j = _join_by(distinct, grid.select(*by, "k", "gx", "n", "h"), by)
    z = (F.col("gx") - F.col("x")) / F.col("h")
    out = j.groupBy(*by, "k", "gx", "n", "h").agg(F.sum(F.col("c") * norm_pdf_col(z)).alias("s"))
    return out.select(*by, F.col("k").cast("int"), F.col("gx").alias("x"),
                      (F.col("s") / (F.col("n") * F.col("h"))).alias("density"), F.col("h").alias("bandwidth"))


def boxplot_stats(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Quartiles, whiskers at the most extreme values within 1.5 IQR, and outlier counts."""
    by = list(by)
    v = df.select(*by, F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull())
    q = exact_quantiles(v, "x", [0.25, 0.5, 0.75], by, names=["q1", "median", "q3"])
    j = _join_by(v, q, by)
    lo_f = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi_f = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    return j.groupBy(*by, "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("x") >= lo_f, F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= hi_f, F.col("x"))).alias("upper_whisker"),
        F.count_if((F.col("x") < lo_f) | (F.col("x") > hi_f)).alias("outliers"),
    ).select(*by, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def bar_stats(df: DataFrame, x: str, fill: str | None = None, weight: str | None = None,
              position: str = "stack") -> DataFrame:
    """Bar heights by category (and fill), with stack offsets for stacked bars."""
    from pyspark.sql import Window
    keys = [x] + ([fill] if fill else [])
    agg = F.count("*") if weight is None else F.sum(weight)
    bars = df.groupBy(*keys).agg(agg.alias("height"))
    if fill and position == "stack":
        w = Window.partitionBy(x).orderBy(F.col(fill).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
        bars = bars.withColumn("ymin", F.coalesce(F.sum("height").over(w), F.lit(0))) \
            .withColumn("ymax", F.col("ymin") + F.col("height"))
    return bars


def point_counts(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.groupBy(x, y).agg(F.count("*").alias("n"))


@F.pandas_udf(DoubleType())
def _t975(dfree: pd.Series) -> pd.Series:
    return dfree.map(lambda d: t_ppf(0.975, float(d)) if d and d > 0 else float("nan"))


def smooth_lm(df: DataFrame, x: str, y: str, by: Sequence[str] = (), n_grid: int = 80) -> DataFrame:
    """Least-squares line per group on an equally spaced grid, with a 95% confidence band."""
    by = list(by)
    v = df.select(*by, F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")) \
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    s = v.groupBy(*by).agg(
        F.count("*").alias("n"), F.avg("x").alias("mx"), F.min("x").alias("lo"), F.max("x").alias("hi"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_sxy("y", "x").alias("sxy"), F.regr_syy("y", "x").alias("syy"),
        F.avg("y").alias("my"))
    s = s.withColumn("b", F.col("sxy") / F.col("sxx")).withColumn("a", F.col("my") - F.col("b") * F.col("mx")) \
        .withColumn("s2", (F.col("syy") - F.col("b") * F.col("sxy")) / (F.col("n") - 2)) \
        .withColumn("tq", _t975((F.col("n") - 2).cast("double")))
    g = s.select("*", F.explode(F.sequence(F.lit(1), F.lit(n_grid))).alias("k")) \
        .withColumn("gx", F.col("lo") + (F.col("k") - 1) * (F.col("hi") - F.col("lo")) / (n_grid - 1))
    fit = F.col("a") + F.col("b") * F.col("gx")
    se = F.sqrt(F.col("s2") * (1.0 / F.col("n") + F.pow(F.col("gx") - F.col("mx"), 2) / F.col("sxx")))
    return g.select(*by, F.col("k").cast("int"), F.col("gx").alias("x"), fit.alias("fit"), se.alias("se"),
                    (fit - F.col("tq") * se).alias("lower"), (fit + F.col("tq") * se).alias("upper"))


def smooth_loess(df: DataFrame, x: str, y: str, n_grid: int = 80, span: float = 0.75) -> DataFrame:
    """Local quadratic fit with tricube weights at each grid point.

    For grid point x0 the radius d is the q-th smallest |x - x0|
    (q = floor(span n)), found by the exact order-statistic kernel per grid
    point. Weighted moments are partial aggregates per grid point and the
    3 x 3 normal equations are solved as column expressions.
    """
    v = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")) \
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    st = v.agg(F.count("*").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"))
    # Rows with equal x weigh alike, so one row for each x meets the grid.
    v = v.groupBy("x").agg(F.count("*").alias("times"), F.sum("y").alias("y"))
    grid = st.select("n", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(n_grid))).alias("k")) \
        .withColumn("x0", F.col("lo") + (F.col("k") - 1) * (F.col("hi") - F.col("lo")) / (n_grid - 1))
    pairs = v.crossJoin(F.broadcast(grid.select("k", "x0", "n"))).withColumn("dist", F.abs(F.col("x") - F.col("x0")))
    q = F.floor(F.lit(span) * F.col("n")).cast("long")
    rad = order_statistic(pairs.withColumn("__rank", q), "dist", "__rank", ["k"], name="d", weight="times")
    w = pairs.join(F.broadcast(rad), "k")
    u = F.col("dist") / F.col("d")
    wt = F.when(F.col("dist") < F.col("d"), F.pow(1 - F.pow(u, 3), 3)).otherwise(0.0)
    t = F.col("x") - F.col("x0")
    m = w.groupBy("k", "x0", "d").agg(
        *[F.sum(wt * F.col("times") * F.pow(t, F.lit(p))).alias(f"s{p}") for p in range(5)],
        F.sum(wt * F.col("y")).alias("t0"), F.sum(wt * t * F.col("y")).alias("t1"),
        F.sum(wt * t * t * F.col("y")).alias("t2"),
        F.max(F.when(F.col("dist") == 0, F.col("y") / F.col("times"))).alias("y_at"))
    s0, s1, s2, s3, s4 = (F.col(c) for c in ("s0", "s1", "s2", "s3", "s4"))
    t0, t1, t2 = F.col("t0"), F.col("t1"), F.col("t2")
    det = s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2)
    num = t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)
    fit = F.when(F.col("d") == 0, F.col("y_at")).otherwise(num / det)
    return m.select(F.col("k").cast("int"), F.col("x0").alias("x"), fit.alias("fit"))


def smooth_logistic(model_coefs: DataFrame, grid: DataFrame, x: str) -> DataFrame:
    """Fitted probability along a grid of one predictor, from (intercept, slope) columns."""
    z = F.col("intercept") + F.col("slope") * F.col(x)
    return grid.crossJoin(F.broadcast(model_coefs.select("intercept", "slope"))) \
        .withColumn("probability", 1.0 / (1.0 + F.exp(-z)))


def qq_normal(df: DataFrame, value: str) -> DataFrame:
    """Normal Q-Q points at Filliben plotting positions, with the fitted line."""
    from tessera.operators.resample import rank_by_value
    v = df.select(F.col(value).cast("double").alias("ordered")).where(F.col("ordered").isNotNull())
    r = rank_by_value(v, "ordered", "i")
    n = v.agg(F.count("*").alias("n"))
    r = r.crossJoin(F.broadcast(n))
    nn = F.col("n").cast("double")
    mn = F.pow(F.lit(0.5), 1.0 / nn)
    m = (F.when(F.col("i") == F.col("n"), mn).when(F.col("i") == 1, 1 - mn)
         .otherwise((F.col("i") - 0.3175) / (nn + 0.365)))
    pts = r.withColumn("theoretical", norm_ppf_col(m))
    fit = pts.agg(F.regr_slope("ordered", "theoretical").alias("slope"),
                  F.regr_intercept("ordered", "theoretical").alias("intercept"),
                  F.corr("ordered", "theoretical").alias("r"))
    return pts.crossJoin(F.broadcast(fit)).select(F.col("i").cast("long"), "theoretical", "ordered", "slope", "intercept", "r")


def smoother_rows(x: np.ndarray, at: np.ndarray, span: float) -> np.ndarray:
    """What each value of y adds to the local quadratic fit at ``at``: one row for each place; NaN where there is no fit."""
    out, q = np.full((len(at), len(x)), np.nan), int(span * len(x))
    for row, x0 in enumerate(at if q else []):
        t = x - x0
        d = np.partition(np.abs(t), q - 1)[q - 1]
        if d == 0:
            out[row] = (t == 0) / (t == 0).sum()
            continue
        w = np.where(np.abs(t) < d, (1 - np.abs(t / d) ** 3) ** 3, 0)
        design = np.vander(t / d, 3, increasing=True)
        normal = (design * w[:, None]).T @ design
        if np.linalg.matrix_rank(normal, hermitian=True) == 3:
            out[row] = np.linalg.solve(normal, np.eye(3)[0]) @ (design * w[:, None]).T
    return out


def smooth_series(spark: SparkSession, x: np.ndarray, y: np.ndarray, span: float = 0.75, block: int = 512) -> DataFrame:
    """Local quadratic smooth of a short series at its own places, with a 95% confidence band.

    For series that a driver can hold, such as one value a day. The smoother
    matrix L has a row for each place, so it's worked out in blocks, and the
    traces that give the degrees of freedom are sums over pairs of blocks.
    Returns ``x``, ``trend``, ``std_error``, ``lower`` and ``upper``; null
    where they are undefined.
    """
    x, y = np.asarray(x, float), np.asarray(y, float)
    starts = range(0, len(x), block)

    def left_over(first: int) -> np.ndarray:
        """Rows of I - L."""
        rows = -smoother_rows(x, x[first:first + block], span)
        rows[np.arange(len(rows)), first + np.arange(len(rows))] += 1
        return rows

    def traces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for a, b in zip(pdf.a, pdf.b):
                one = left_over(a)
                both = one @ (one if a == b else left_over(b)).T
                yield pd.DataFrame({"first": [np.trace(both) if a == b else 0.0], "second": [(both ** 2).sum() * (1 if a == b else 2)],
                                    "rss": [((one @ y) ** 2).sum() if a == b else 0.0]})

    def fits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for a in pdf.a:
                rows = smoother_rows(x, x[a:a + block], span)
                yield pd.DataFrame({"x": x[a:a + block], "trend": rows @ y, "size": np.sqrt((rows ** 2).sum(1))})
    spread = lambda rows, schema: spark.createDataFrame(rows, schema).repartition(max(1, min(len(rows), 200)))
    if not len(x):
        return spark.createDataFrame([], "x double, trend double, std_error double, lower double, upper double")
    sums = spread([(a, b) for a in starts for b in starts if a <= b], "a int, b int").mapInPandas(
        traces, "first double, second double, rss double").agg(
        *[F.sum(c) for c in ("first", "second", "rss")], F.count_if(F.coalesce(F.isnan("second") | F.col("second").isNull(), F.lit(True)))).first()
    *sums, without_fit = sums
    first, second, rss = (v or 0.0 for v in sums)
    known = not without_fit and first > 1e-9 and second > 0
    s, t = (math.sqrt(rss / first), t_ppf(0.975, first ** 2 / second)) if known else (math.nan, math.nan)
    points = spread([(a,) for a in starts], "a int").mapInPandas(fits, "x double, trend double, size double")
    error = F.col("size") * F.lit(s)
    columns = {"trend": F.col("trend"), "std_error": error, "lower": F.col("trend") - F.lit(t) * error, "upper": F.col("trend") + F.lit(t) * error}
    return points.select("x", *[F.nanvl(c, F.lit(None).cast("double")).alias(n) for n, c in columns.items()])
