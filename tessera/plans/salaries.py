"""Self-reported tech pay: cleaning, company normalisation, pay comparisons,
regression screens and penalised fits, logistic models and normality checks."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import in_set, is_unparseable_decimal, parse_decimal
from tessera.functions.strings import str_squish, str_trim, word_count
from tessera.operators import charts, linear
from tessera.operators.quantiles import exact_quantiles
from tessera.operators.summaries import missing_profile, mode_by
from tessera.sources.tables import read_table

# The 17 predictors of total compensation, in report order.
PREDICTORS = ["years_experience", "years_at_company", "deg_masters", "deg_bachelors", "deg_doctorate",
              "deg_highschool", "deg_somecollege", "race_asian", "race_white", "race_multi", "race_black",
              "race_hispanic", "age", "height_inches", "zodiac", "sat", "gpa"]
NUMERIC_TEXT = ["height_inches", "sat", "gpa"]
TARGET = "total_comp"


def typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salaries with the numeric text columns parsed as decimals (unparseable -> missing)."""
    s = read_table(spark, data_dir, "salaries")
    return s.withColumns({c: parse_decimal(c) for c in NUMERIC_TEXT})


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with the target and all 17 predictors present."""
    return typed(spark, data_dir).select("record_id", TARGET, *[F.col(c).cast("double") for c in PREDICTORS]) \
        .na.drop(subset=[TARGET, *PREDICTORS])


def company_key(c) -> F.Column:
    """Trimmed, white space collapsed, lower-cased, trailing ', inc.' / ' inc' removed."""
    k = F.lower(str_squish(c))
    return str_trim(F.regexp_replace(k, r"(, inc\.| inc)$", ""))


def company_name_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw company spellings grouped under one normalised key."""
    s = read_table(spark, data_dir, "salaries").select("company").withColumn("company_key", company_key("company")) \
        .where(F.col("company_key").isNotNull() & (F.col("company_key") != ""))
    per_spelling = s.groupBy("company_key", "company").agg(F.count("*").alias("c"))
    pick = F.min_by(F.col("company"), F.struct((-F.col("c")).alias("a"), F.col("company").alias("b")))
    g = per_spelling.groupBy("company_key").agg(F.sum("c").cast("long").alias("records"), F.count("*").alias("spellings"),
                                                pick.alias("display"))
    return g.withColumn("display", str_trim("display"))


WS_SQL = r"[\s\p{Z}\x{FEFF}]"
KEY_SQL = (f"regexp_replace(regexp_replace(lower(regexp_replace(regexp_replace(company, '{WS_SQL}+', ' ', 'g'), '^ | $', '', 'g')), "
           f"'(, inc\\.| inc)$', ''), '^{WS_SQL}+|{WS_SQL}+$', '', 'g')")

COMPANY_NAME_NORMALIZE_SQL = f"""
WITH s AS (SELECT company, {KEY_SQL} AS company_key FROM salaries),
k AS (SELECT company_key, company, count(*) AS c FROM s WHERE company_key IS NOT NULL AND company_key <> '' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY company_key ORDER BY c DESC, company) AS rn FROM k)
SELECT company_key, sum(c) AS records, count(*) AS spellings,
       regexp_replace(any_value(company) FILTER (WHERE rn = 1), '^{WS_SQL}+|{WS_SQL}+$', '', 'g') AS display
FROM r GROUP BY company_key
"""


def company_pay_extremes(spark: SparkSession, data_dir: str, min_records: int = 20, k: int = 10) -> DataFrame:
    """The k best- and worst-paying companies by mean pay, among companies with enough records."""
    s = read_table(spark, data_dir, "salaries").withColumn("company_key", company_key("company")) \
        .where(F.col("company_key").isNotNull() & (F.col("company_key") != ""))
    g = s.groupBy("company_key").agg(F.count("*").alias("records"), F.avg(TARGET).alias("mean_comp")) \
        .where(F.col("records") >= min_records)
    parts = []
    for side, order in (("top", F.col("mean_comp").desc()), ("bottom", F.col("mean_comp").asc())):
        top = g.orderBy(order, "company_key").limit(k)
        # At most k rows: a bounded window for the rank.
        parts.append(top.withColumn("rank", F.row_number().over(Window.orderBy(order, "company_key")).cast("int"))
                     .withColumn("side", F.lit(side)))
    return parts[0].unionByName(parts[1]).select("side", "rank", "company_key", "records", "mean_comp")


COMPANY_PAY_EXTREMES_SQL = f"""
WITH g AS (SELECT {KEY_SQL} AS company_key, count(*) AS records, avg(total_comp) AS mean_comp FROM salaries
           GROUP BY 1 HAVING count(*) >= 20 AND company_key IS NOT NULL AND company_key <> '')
SELECT * FROM (SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY mean_comp DESC, company_key) AS INT) AS rank,
                      company_key, records, mean_comp FROM g) t WHERE t.rank <= 10
UNION ALL
SELECT * FROM (SELECT 'bottom' AS side, CAST(row_number() OVER (ORDER BY mean_comp ASC, company_key) AS INT) AS rank,
                      company_key, records, mean_comp FROM g) b WHERE b.rank <= 10
"""

TITLES = ["software engineer", "data scientist", "product manager"]


def title_case_words(c) -> F.Column:
    """First letter of each space-separated word upper-cased, the rest lower."""
    return F.initcap(F.lower(c))


def salary_pay_by_company_title(spark: SparkSession, data_dir: str, companies: int = 4) -> DataFrame:
    """Mean, spread and count of pay by company, title and gender for the largest companies."""
    s = read_table(spark, data_dir, "salaries").withColumn("ck", F.lower(str_squish("company"))) \
        .withColumn("tk", F.lower(str_trim("title")))
    top = s.where(F.col("ck").isNotNull()).groupBy("ck").agg(F.count("*").alias("c")) \
        .orderBy(F.col("c").desc(), "ck").limit(companies).select("ck")
    k = s.join(F.broadcast(top), "ck", "left_semi").where(in_set("tk", TITLES) & in_set("gender", ["Male", "Female"]))
    return k.groupBy(title_case_words(F.col("ck")).alias("company"), title_case_words(F.col("tk")).alias("title"), "gender") \
        .agg(F.avg(TARGET).alias("mean_comp"), F.stddev_samp(TARGET).alias("sd_comp"), F.count("*").alias("n"))


def _title_sql(c: str) -> str:
    return f"array_to_string(list_transform(string_split({c}, ' '), lambda x: upper(x[1]) || lower(x[2:])), ' ')"


SALARY_PAY_BY_COMPANY_TITLE_SQL = f"""
WITH s AS (SELECT *, lower(regexp_replace(regexp_replace(company, '{WS_SQL}+', ' ', 'g'), '^ | $', '', 'g')) AS ck,
                  lower(regexp_replace(title, '^{WS_SQL}+|{WS_SQL}+$', '', 'g')) AS tk FROM salaries),
top AS (SELECT ck FROM s WHERE ck IS NOT NULL GROUP BY ck ORDER BY count(*) DESC, ck LIMIT 4)
SELECT {_title_sql('ck')} AS company, {_title_sql('tk')} AS title, gender,
       avg(total_comp) AS mean_comp, stddev_samp(total_comp) AS sd_comp, count(*) AS n
FROM s WHERE ck IN (SELECT ck FROM top) AND tk IN ('software engineer', 'data scientist', 'product manager')
  AND gender IN ('Male', 'Female') GROUP BY 1, 2, 3
"""


def salary_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column, and unparseable numeric text, in one scan."""
    s = read_table(spark, data_dir, "salaries")
    p = missing_profile(s, {c: is_unparseable_decimal(c) for c in NUMERIC_TEXT})
    return p.select("column_name", "rows", "missing", F.col("extra").alias("unparseable"),
                    F.try_divide("missing", "rows").alias("missing_share"))


def segment_vs_rest(spark: SparkSession, data_dir: str, title: str = "software engineer") -> DataFrame:
    """One job title against everyone else: pay, top location, share of women, and whether means differ."""
    s = read_table(spark, data_dir, "salaries").withColumn(
        "segment", F.when(F.lower(str_trim("title")) == title, title).otherwise("rest"))
    g = s.groupBy("segment").agg(
        F.count("*").alias("n"), F.avg(TARGET).alias("mean_comp"), F.stddev_samp(TARGET).alias("sd_comp"),
        F.try_divide(F.count_if(F.col("gender") == "Female"), F.count_if(in_set("gender", ["Male", "Female"]))).alias("female_share"))
    top = mode_by(s, "location", ["segment"], name="top_location")
    g = g.join(top, "segment", "left")
    se = F.sqrt(F.pow(F.first("sd_comp"), 2) / F.first("n") + F.pow(F.last("sd_comp"), 2) / F.last("n"))
    # Two rows: compare them through a one-row aggregate broadcast back.
    both = g.agg((F.abs(F.max("mean_comp") - F.min("mean_comp"))
                  > 1.96 * F.sqrt(F.sum(F.pow("sd_comp", 2) / F.col("n")))).alias("differ"))
    return g.crossJoin(F.broadcast(both)).select("segment", "n", "mean_comp", "sd_comp", "top_location", "female_share", "differ")


def salary_note_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count, keyword flags, first number and RSU mentions from free-text notes."""
    s = read_table(spark, data_dir, "salaries").where(F.col("other_details").isNotNull())
    t = F.col("other_details")
    return s.select("record_id", word_count(t).cast("int").alias("words"),
                    t.rlike(r"(?i)\bremote\b").alias("mentions_remote"),
                    F.regexp_substr(t, F.lit("[0-9]+")).alias("first_number"),
                    F.regexp_count(t, F.lit("(?i)rsu")).cast("int").alias("rsu_count"),
                    F.char_length(t).cast("int").alias("chars"))


SALARY_NOTE_FEATURES_SQL = r"""
SELECT record_id, CAST(len(regexp_extract_all(other_details, '[^\s\p{Z}]+')) AS INT) AS words,
       regexp_matches(other_details, '(?i)\bremote\b') AS mentions_remote,
       nullif(regexp_extract(other_details, '[0-9]+'), '') AS first_number,
       CAST(len(regexp_extract_all(other_details, '(?i)rsu')) AS INT) AS rsu_count,
       CAST(length(other_details) AS INT) AS chars
FROM salaries WHERE other_details IS NOT NULL
"""


def salary_binned_female_rate(spark: SparkSession, data_dir: str, bins: int = 24) -> DataFrame:
    """Share of women and mean pay within equal-frequency bins of pay."""
    from tessera.functions.columns import bin_by_edges
    s = read_table(spark, data_dir, "salaries").where(in_set("gender", ["Male", "Female"])).select(TARGET, "gender")
    probs = [k / bins for k in range(bins + 1)]
    names = [f"e{k}" for k in range(bins + 1)]
    q = exact_quantiles(s, TARGET, probs, names=names).select(F.array(*names).alias("edges"))
    b = s.crossJoin(F.broadcast(q)).withColumn("bin", bin_by_edges(TARGET, F.col("edges")))
    g = b.where(F.col("bin").isNotNull()).groupBy("bin", "edges").agg(
        F.count("*").alias("n"), F.avg(TARGET).alias("mean_comp"),
        (F.count_if(F.col("gender") == "Female") / F.count("*")).alias("female_share"))
    return g.select(F.col("bin").cast("int"), F.element_at("edges", F.col("bin")).alias("lo"),
                    F.element_at("edges", F.col("bin") + 1).alias("hi"), "n", "mean_comp", "female_share")


SALARY_BINNED_FEMALE_RATE_SQL = f"""
WITH s AS (SELECT total_comp, gender FROM salaries WHERE gender IN ('Male', 'Female')),
e AS (SELECT [{", ".join(f"quantile_cont(total_comp, {k / 24!r})" for k in range(25))}] AS edges FROM s),
b AS (SELECT s.*, edges, CASE WHEN total_comp = edges[1] THEN 1
                              ELSE len(list_filter(edges, lambda x: x < total_comp)) END AS bin FROM s, e)
SELECT CAST(bin AS INT) AS bin, edges[bin] AS lo, edges[bin + 1] AS hi, count(*) AS n, avg(total_comp) AS mean_comp,
       count(*) FILTER (WHERE gender = 'Female') / count(*) AS female_share
FROM b GROUP BY bin, edges
"""


def salary_qq_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal Q-Q points of total compensation with the fitted reference line."""
    return charts.qq_normal(read_table(spark, data_dir, "salaries"), TARGET)


def comp_experience_smooth_lm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gender, the straight-line fit of pay on experience along a grid, with a 95% band."""
    s = read_table(spark, data_dir, "salaries").where(in_set("gender", ["Male", "Female"]))
    return charts.smooth_lm(s, "years_experience", TARGET, by=["gender"], n_grid=80)


def comp_experience_loess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local quadratic smooth of pay on experience, span 0.75, tricube weights."""
    return charts.smooth_loess(read_table(spark, data_dir, "salaries"), "years_experience", TARGET, n_grid=80, span=0.75)


def salary_bootstrap_median(spark: SparkSession, data_dir: str, replicates: int = 1000, seed: int = 11) -> DataFrame:
    """Bootstrap standard error and percentile interval of median pay for men and for women."""
    from tessera.operators.resample import bootstrap_summary
    s = read_table(spark, data_dir, "salaries").where(in_set("gender", ["Male", "Female"])).select("gender", TARGET)
    med = exact_quantiles(s, TARGET, [0.5], ["gender"], names=["median"])
    bs = bootstrap_summary(s, TARGET, replicates, seed, by=["gender"], stat="median")
    return med.join(bs, "gender").select("gender", "n", "median", "se", "ci_low", "ci_high", "replicates")


def salary_predictor_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each predictor's one-variable linear fit of pay, ranked by R squared."""
    return linear.univariate_screen(typed(spark, data_dir), PREDICTORS, TARGET)


SALARY_PREDICTOR_SCREEN_SQL = "WITH " + ", ".join(
    f"""p{i} AS (SELECT '{c}' AS predictor, count(*) AS n, regr_sxx(total_comp, x) AS sxx, regr_syy(total_comp, x) AS syy,
       regr_sxy(total_comp, x) AS sxy, avg(x) AS mx, avg(total_comp) AS my FROM (SELECT total_comp,
       {f"CASE WHEN regexp_matches(trim({c}), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim({c}) AS DOUBLE) END" if c in NUMERIC_TEXT else f"CAST({c} AS DOUBLE)"} AS x
       FROM salaries) WHERE x IS NOT NULL AND total_comp IS NOT NULL)""" for i, c in enumerate(PREDICTORS)) + """,
a AS (""" + " UNION ALL ".join(f"SELECT * FROM p{i}" for i in range(len(PREDICTORS))) + """),
b AS (SELECT predictor, n, CASE WHEN sxx <= 0 OR syy <= 0 THEN 0.0 ELSE sxy / sqrt(sxx * syy) END AS r,
             CASE WHEN sxx <= 0 THEN NULL ELSE sxy / sxx END AS slope, mx, my FROM a WHERE n >= 5)
SELECT predictor, n, r, r * r AS r2, slope, my - slope * mx AS intercept,
       CAST(row_number() OVER (ORDER BY r * r DESC, predictor) AS INT) AS rank FROM b
"""


def _model_gram(spark, data_dir):
    return linear.gram(model_rows(spark, data_dir), PREDICTORS + [TARGET])[None]


def salary_ols_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiple regression of pay on the 17 predictors with minimum-norm coefficients and inference."""
    fit = linear.ols_from_gram(_model_gram(spark, data_dir))
    return linear.ols_table(fit, spark)


def salary_model_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """F test, likelihood, shape of the residuals and their autocorrelation for the 17-predictor regression."""
    fit = linear.ols_from_gram(_model_gram(spark, data_dir))
    rows = model_rows(spark, data_dir)
    error = F.col(TARGET) - F.lit(float(fit.coef[0])) - sum((F.col(c) * F.lit(float(b)) for c, b in zip(PREDICTORS, fit.coef[1:])), F.lit(0.0))
    return linear.residual_diagnostics(rows.select("record_id", F.col(TARGET).alias("y"), error.alias("e")), "record_id", fit.rank)


def salary_incremental_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """R squared of the full model over that of the best single predictor, on the same rows."""
    g = _model_gram(spark, data_dir)
    full = linear.ols_from_gram(g).r2
    singles = sorted(((-linear.simple_r2(g, c), c) for c in PREDICTORS))
    best_r2, best = -singles[0][0], singles[0][1]
    return spark.createDataFrame([(best, float(best_r2), float(full), float(full - best_r2), int(g.n))],
                                 "best_predictor string, best_r2 double, full_r2 double, increment double, n long")


def log_grid(lo: float, hi: float, n: int) -> np.ndarray:
    return np.logspace(math.log10(lo), math.log10(hi), n)


def salary_ridge_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge penalty chosen from 100 values by leave-one-out error, scored on held-out rows."""
    rows = model_rows(spark, data_dir)
    train = rows.where(F.pmod("record_id", F.lit(5)) != 0)
    test = rows.where(F.pmod("record_id", F.lit(5)) == 0)
    g = linear.gram(train, PREDICTORS + [TARGET])[None]
    zz, zy, means, sds, ybar = linear.standardized_system(g)
    n = g.n
    evals, evecs = np.linalg.eigh(zz * n)
    evals = np.clip(evals, 0, None)
    proj = evecs.T @ (zy * n)
    alphas = log_grid(1e-3, 1e3, 100)
    sums = {r["k"]: r["s"] for r in linear.ridge_loo_sums(train, PREDICTORS, TARGET, means, sds, ybar, n, evecs, evals,
                                                           proj, alphas).collect()}
    loo = np.array([sums[k] / n for k in range(len(alphas))])
    best = int(np.argmin(loo))
    w = evecs @ (proj / (evals + alphas[best]))
    beta = w / sds
    icpt = ybar - beta @ means
    tss = g.centered_cross()[-1, -1]
    train_r2 = 1 - linear.fold_mse(g, icpt, beta) * n / tss
    gt = linear.gram(test, PREDICTORS + [TARGET])[None]
    test_r2 = 1 - linear.fold_mse(gt, icpt, beta) * gt.n / gt.centered_cross()[-1, -1]
    out = [(float(a), float(l), i == best, float(train_r2) if i == best else None, float(test_r2) if i == best else None)
           for i, (a, l) in enumerate(zip(alphas, loo))]
    return spark.createDataFrame(out, "alpha double, loo_mse double, selected boolean, train_r2 double, test_r2 double")


def salary_lasso_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso penalty chosen by 5-fold cross-validated squared error, one Gram matrix per fold."""
    rows = model_rows(spark, data_dir).where(F.pmod("record_id", F.lit(5)) != 0) \
        .withColumn("fold", F.pmod(F.floor(F.col("record_id") / 5), F.lit(5)).cast("int"))
    folds = linear.gram(rows, PREDICTORS + [TARGET], by="fold")
    alphas = log_grid(1e-4, 1e2, 200)
    errs = np.zeros((len(alphas), len(folds)))
    for fi, (fk, gv) in enumerate(sorted(folds.items())):
        gtr = linear.combine([g for k, g in folds.items() if k != fk])
        zz, zy, means, sds, ybar = linear.standardized_system(gtr)
        w = None
        for ai in np.argsort(-alphas):
            w = linear.lasso_cd(zz, zy, alphas[ai], w)
            beta = w / sds
            errs[ai, fi] = linear.fold_mse(gv, ybar - beta @ means, beta)
    cv = errs.mean(axis=1)
    best = min(range(len(alphas)), key=lambda i: (cv[i], -alphas[i]))
    return spark.createDataFrame([(float(a), float(c), i == best) for i, (a, c) in enumerate(zip(alphas, cv))],
                                 "alpha double, cv_mse double, selected boolean")


def salary_lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso coefficients of the standardised predictors along 200 penalties, with the objective."""
    g = _model_gram(spark, data_dir)
    zz, zy, means, sds, ybar = linear.standardized_system(g)
    yy = g.centered_cross()[-1, -1] / g.n
    alphas = log_grid(1e-4, 1e2, 200)
    out, w = [], None
    for a in sorted(alphas, reverse=True):
        w = linear.lasso_cd(zz, zy, a, w)
        obj = linear.lasso_objective(zz, zy, yy, w, a)
        out += [(float(a), f, float(c), float(obj)) for f, c in zip(PREDICTORS, w)]
    return spark.createDataFrame(out, "alpha double, feature string, coef double, objective double")


GENDER_MODELS = {"A": ["total_comp"], "B": ["total_comp", "years_experience", "years_at_company"]}


def _gender_rows(spark, data_dir, feats):
    s = read_table(spark, data_dir, "salaries").where(in_set("gender", ["Male", "Female"]))
    return s.select(*feats, (F.col("gender") == "Female").cast("int").alias("female")).na.drop()


def salary_gender_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logit of reporting female on pay, alone (A) and with experience controls (B)."""
    out = []
    for name, feats in GENDER_MODELS.items():
        fit = linear.logit_irls(_gender_rows(spark, data_dir, feats), feats, "female")
        k = len(fit.terms)
        aic = 2 * k - 2 * fit.log_lik
        bic = k * math.log(fit.n) - 2 * fit.log_lik
        mcf = 1 - fit.log_lik / fit.null_log_lik if fit.null_log_lik else float("nan")
        for t, c, se, z, p in zip(fit.terms, fit.coef, fit.std_error, fit.z, fit.p_value):
            out.append((name, t, float(c), float(se), float(z), float(p), float(math.exp(c)), fit.n, fit.log_lik,
                        float(aic), float(bic), float(mcf)))
    return spark.createDataFrame(out, "model string, term string, coef double, std_error double, z double, p_value double, "
                                      "odds_ratio double, n long, log_lik double, aic double, bic double, mcfadden_r2 double")


def female_probability_curve(spark: SparkSession, data_dir: str, points: int = 300) -> DataFrame:
    """Probability of reporting female along pay, other predictors held at their medians."""
    feats = GENDER_MODELS["B"]
    rows = _gender_rows(spark, data_dir, feats)
    fit = linear.logit_irls(rows, feats, "female")
    meds = exact_quantiles(rows.select(F.lit(1).alias("g"), *feats).unpivot(["g"], feats[1:], "v", "x"), "x", [0.5], ["v"],
                           names=["m"])
    rng = rows.agg(F.min("total_comp").alias("lo"), F.max("total_comp").alias("hi"))
    c = {t: float(b) for t, b in zip(fit.terms, fit.coef)}
    m = meds.groupBy().pivot("v", feats[1:]).agg(F.first("m"))
    grid = rng.crossJoin(m).select("*", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("k")) \
        .withColumn("total_comp", F.col("lo") + (F.col("k") - 1) * (F.col("hi") - F.col("lo")) / (points - 1))
    eta = F.lit(c["intercept"]) + sum((F.lit(c[f]) * F.col(f) for f in feats), F.lit(0.0))
    return grid.select(F.col("k").cast("int"), "total_comp", (1.0 / (1.0 + F.exp(-eta))).alias("probability"))


def salary_normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk W and p-value for pay and for the residuals of the 17-predictor regression."""
    from tessera.operators.resample import shapiro_wilk
    s = read_table(spark, data_dir, "salaries")
    comp = shapiro_wilk(s, TARGET).withColumn("variable", F.lit("total_comp"))
    rows = model_rows(spark, data_dir)
    fit = linear.ols_from_gram(linear.gram(rows, PREDICTORS + [TARGET])[None])
    pred = F.lit(float(fit.coef[0])) + sum((F.lit(float(b)) * F.col(c) for b, c in zip(fit.coef[1:], PREDICTORS)), F.lit(0.0))
    res = shapiro_wilk(rows.select((F.col(TARGET) - pred).alias("residual")), "residual").withColumn("variable", F.lit("residual"))
    return comp.unionByName(res).select("variable", "n", "w", "p_value", "reliable")
