"""Health-survey analyses: preparation, descriptive statistics, screening
rules, ROC analysis and the diabetes classifiers with their explanations.

Rows are the distinct survey rows with a known label; respondents whose id is
a multiple of five form the test set. Every model reuses one fitted
preparation (imputation, scaling and level dummies learned on training rows).
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier, LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import cut_breaks
from tessera.operators import evaluate, forest, linear
from tessera.operators.features import Prep, class_weights, fit_prep
from tessera.operators.quantiles import exact_quantiles
from tessera.operators.resample import kfold, pearson, stratified_split
from tessera.operators.summaries import describe
from tessera.session import scratch_path
from tessera.sources.tables import read_table, table_path, table_version
from tessera.streaming.scoring import score_stream

# Survey answers in table order: twelve yes/no answers, three counts, five codes.
BINARY = ["high_bp", "high_chol", "smoker", "stroke", "myocardial", "phys_activity", "fruit", "vegetables",
          "heavy_drinker", "has_healthcare", "not_able_to_afford_doctor", "hard_to_climb_stairs"]
NUMERIC = ["bmi", "mental_health", "physical_health"]
CATEGORICAL = ["biological_sex", "general_health", "age_bracket", "education_bracket", "income_bracket"]
RAW_FEATURES = BINARY + NUMERIC + CATEGORICAL
LABEL = "diabetes"


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct survey rows with a label, and their split."""
    h = read_table(spark, data_dir, "health_survey").distinct().where(F.col(LABEL).isNotNull())
    return h.withColumn("split", F.when(F.pmod("respondent_id", F.lit(5)) == 0, "test").otherwise("train"))


@lru_cache(maxsize=8)
def _prep_of(spark: SparkSession, data_dir: str, version: str) -> Prep:
    return fit_prep(labelled(spark, data_dir).where("split = 'train'"), BINARY, NUMERIC, CATEGORICAL)


def prep_for(spark: SparkSession, data_dir: str) -> Prep:
    """The preparation for the survey as it is now; fitted once for each version of the table."""
    return _prep_of(spark, data_dir, table_version(spark, data_dir, "health_survey"))


def prepared(spark: SparkSession, data_dir: str, prep: Prep | None = None) -> DataFrame:
    """respondent_id, split, label, features (array<double>) with the raw answers kept."""
    p = prep or prep_for(spark, data_dir)
    h = labelled(spark, data_dir)
    return h.select("respondent_id", "split", F.col(LABEL).cast("int").alias("label"), p.transform(h), *RAW_FEATURES)


def health_feature_prep(spark: SparkSession, data_dir: str, save_to: str | None = None) -> DataFrame:
    """Prepared features for every labelled respondent; the fitted statistics are saved."""
    p = prep_for(spark, data_dir)
    p.save(spark, save_to or scratch_path(spark, "health-prep"))
    return prepared(spark, data_dir, p).select("respondent_id", "split", "label", "features")


def health_feature_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, source column and kind of every prepared feature, in order."""
    names = prep_for(spark, data_dir).feature_names()
    return spark.createDataFrame([(i, f, p, k) for i, (f, p, k) in enumerate(names)],
                                 "index int, feature string, parent string, kind string")


def stratified_split_folds(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Seeded 80/20 split preserving label shares, and five stratified folds of the training rows."""
    h = read_table(spark, data_dir, "health_survey").distinct().where(F.col(LABEL).isNotNull()) \
        .select("respondent_id", F.col(LABEL).cast("int").alias("label"))
    s = stratified_split(h, "respondent_id", "label", 0.2, seed)
    tr = kfold(s.where("split = 'train'"), "respondent_id", 5, seed, by=["label"])
    te = s.where("split = 'test'").withColumn("fold", F.lit(None).cast("int"))
    return tr.unionByName(te).select("respondent_id", "label", "split", "fold")


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights for the label on training rows."""
    tr = labelled(spark, data_dir).where("split = 'train'").select(F.col(LABEL).cast("int").alias(LABEL))
    return class_weights(tr, LABEL).select(F.col("label").cast("int"), "n", "weight")


CLASS_BALANCE_WEIGHTS_SQL = """
WITH t AS (SELECT DISTINCT * FROM health_survey), r AS (SELECT diabetes FROM t WHERE diabetes IS NOT NULL AND respondent_id % 5 <> 0)
SELECT CAST(diabetes AS INT) AS label, count(*) AS n,
       (SELECT count(*) FROM r) / ((SELECT count(DISTINCT diabetes) FROM r) * count(*)) AS weight FROM r GROUP BY diabetes
"""


def health_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, missing, mean, sd, min, exact quartiles and max of every survey column."""
    h = read_table(spark, data_dir, "health_survey")
    return describe(h, [c for c in h.columns if c != "respondent_id"])


def _describe_sql() -> str:
    cols = [LABEL] + RAW_FEATURES + ["zodiac"]
    parts = [f"""SELECT '{c}' AS column_name, count({c}) AS n, count(*) - count({c}) AS missing, avg({c}) AS mean,
       stddev_samp({c}) AS sd, CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q1,
       quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3, CAST(max({c}) AS DOUBLE) AS max FROM health_survey"""
             for c in cols]
    return "\nUNION ALL\n".join(parts)


HEALTH_DESCRIBE_SQL = _describe_sql()


def health_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation for every pair of answers and the label.

    Each row emits one (pair, x, y) record per pair, so a single grouped
    aggregation computes every correlation in one scan.
    """
    h = read_table(spark, data_dir, "health_survey").distinct()
    cols = sorted(c for c in h.columns if c not in ("respondent_id", "zodiac"))
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    recs = F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).cast("double").alias("x"),
                                        F.col(b).cast("double").alias("y")) for a, b in pairs])).alias("p")
    long = h.select(recs).select("p.*")
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    return long.groupBy("a", "b").agg(F.count_if(both).alias("n"), pearson("x", "y").alias("r"))


def _corr_sql() -> str:
    cols = sorted([LABEL] + RAW_FEATURES)
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            parts.append(f"""SELECT '{a}' AS a, '{b}' AS b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
  coalesce(CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) < 2 THEN 0.0
       WHEN stddev_pop({a}) FILTER (WHERE {b} IS NOT NULL) * stddev_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0
       THEN covar_pop({a}, {b}) / (stddev_pop({a}) FILTER (WHERE {b} IS NOT NULL) * stddev_pop({b}) FILTER (WHERE {a} IS NOT NULL))
       ELSE 0.0 END, 0.0) AS r FROM t""")
    return "WITH t AS (SELECT DISTINCT * FROM health_survey)\n" + "\nUNION ALL\n".join(parts)


HEALTH_CORRELATION_MATRIX_SQL = _corr_sql()

# Body-mass categories: right-closed bins (0, 18.5], (18.5, 25], (25, 30], (30, 100].
BMI_BREAKS = [0.0, 18.5, 25.0, 30.0, 100.0]
BMI_LABELS = ["under", "normal", "over", "obese"]


def bmi_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and diabetes rate by body-mass category."""
    h = read_table(spark, data_dir, "health_survey").distinct()
    c = h.withColumn("category", cut_breaks("bmi", BMI_BREAKS, BMI_LABELS))
    return c.groupBy("category").agg(F.count("*").alias("n"), F.count(LABEL).alias("with_label"),
                                     F.avg(LABEL).alias("diabetes_rate"))


BMI_CATEGORY_COUNTS_SQL = """
WITH t AS (SELECT DISTINCT * FROM health_survey),
c AS (SELECT *, CASE WHEN bmi > 0 AND bmi <= 18.5 THEN 'under' WHEN bmi > 18.5 AND bmi <= 25 THEN 'normal'
                     WHEN bmi > 25 AND bmi <= 30 THEN 'over' WHEN bmi > 30 AND bmi <= 100 THEN 'obese' END AS category FROM t)
SELECT category, count(*) AS n, count(diabetes) AS with_label, avg(diabetes) AS diabetes_rate FROM c GROUP BY category
"""


def _bmi_scores(spark, data_dir):
    return read_table(spark, data_dir, "health_survey").distinct().where(F.col("bmi").isNotNull() & F.col(LABEL).isNotNull())


def bmi_score_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of body-mass index as a diabetes score (ties one half)."""
    return evaluate.roc_auc(_bmi_scores(spark, data_dir), LABEL, "bmi")


BMI_SCORE_ROC_AUC_SQL = """
WITH t AS (SELECT DISTINCT * FROM health_survey WHERE bmi IS NOT NULL AND diabetes IS NOT NULL),
c AS (SELECT bmi, count(*) FILTER (WHERE diabetes = 1) AS pos, count(*) FILTER (WHERE diabetes <> 1) AS neg FROM t GROUP BY bmi),
k AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY bmi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c)
SELECT CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       sum(pos * below + 0.5 * pos * neg) / (sum(pos) * sum(neg)) AS auc FROM k
"""


def bmi_score_roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and precision-recall points of body-mass index at every distinct threshold."""
    return evaluate.roc_points(_bmi_scores(spark, data_dir), LABEL, "bmi")


BMI_SCORE_ROC_PR_CURVE_SQL = """
WITH t AS (SELECT DISTINCT * FROM health_survey WHERE bmi IS NOT NULL AND diabetes IS NOT NULL),
c AS (SELECT bmi, count(*) FILTER (WHERE diabetes = 1) AS pos, count(*) FILTER (WHERE diabetes <> 1) AS neg FROM t GROUP BY bmi),
tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM c),
k AS (SELECT bmi AS threshold, CAST(sum(pos) OVER (ORDER BY bmi DESC) AS BIGINT) AS tp,
             CAST(sum(neg) OVER (ORDER BY bmi DESC) AS BIGINT) AS fp FROM c
      UNION ALL SELECT NULL, 0, 0)
SELECT threshold, tp, fp, tp / P AS tpr, fp / N AS fpr, CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
       tp / P AS recall FROM k, tot
"""


def rule_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and per-class precision, recall and F1 of a fixed screening rule."""
    h = read_table(spark, data_dir, "health_survey").distinct().where(F.col(LABEL).isNotNull())
    rule = F.coalesce(((F.col("high_bp") == 1) & (F.col("bmi") >= 30)).cast("int"), F.lit(0))
    return evaluate.classification_report(h.withColumn("pred", rule), LABEL, "pred", [0, 1])


RULE_CLASSIFICATION_REPORT_SQL = """
WITH t AS (SELECT DISTINCT * FROM health_survey WHERE diabetes IS NOT NULL),
p AS (SELECT diabetes AS y, CASE WHEN high_bp = 1 AND bmi >= 30 THEN 1 ELSE 0 END AS yhat FROM t),
c AS (SELECT k AS c, count(*) FILTER (WHERE y = k AND yhat = k) AS tp, count(*) FILTER (WHERE yhat = k) AS pp,
             count(*) FILTER (WHERE y = k) AS sup FROM p, (VALUES (0), (1)) v(k) GROUP BY k),
m AS (SELECT c, tp, pp, sup, CASE WHEN pp = 0 THEN 0 ELSE tp / pp END AS pr, CASE WHEN sup = 0 THEN 0 ELSE tp / sup END AS rc FROM c),
f AS (SELECT *, CASE WHEN pr + rc = 0 THEN 0 ELSE 2 * pr * rc / (pr + rc) END AS f1 FROM m),
a AS (SELECT count(*) FILTER (WHERE y = yhat) / count(*) AS acc FROM p)
SELECT CAST(c AS VARCHAR) AS label, tp AS tp_count, pp AS predicted_count, sup AS support, pr AS precision, rc AS recall, f1,
       acc AS accuracy FROM f, a
UNION ALL SELECT 'macro', NULL, NULL, NULL, avg(pr), avg(rc), avg(f1), any_value(acc) FROM f, a
UNION ALL SELECT 'weighted', NULL, NULL, NULL, sum(pr * sup) / sum(sup), sum(rc * sup) / sum(sup), sum(f1 * sup) / sum(sup),
                 any_value(acc) FROM f, a
"""


def diabetes_null_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept-only baseline: training log-odds, majority class and its test accuracy."""
    h = labelled(spark, data_dir)
    tr = h.where("split = 'train'").agg(F.count("*").alias("train_n"), F.avg(LABEL).alias("p"))
    tr = tr.withColumn("intercept", F.log(F.col("p") / (1 - F.col("p")))) \
        .withColumn("majority", F.when(F.col("p") > 0.5, 1).otherwise(0))
    te = h.where("split = 'test'").crossJoin(F.broadcast(tr.select("majority"))).agg(
        F.count("*").alias("test_n"), F.avg((F.col(LABEL) == F.col("majority")).cast("double")).alias("test_accuracy"))
    return tr.crossJoin(te).select("train_n", "p", "intercept", F.col("majority").cast("int"), "test_n", "test_accuracy")


DIABETES_NULL_MODEL_SQL = """
WITH t AS (SELECT DISTINCT * FROM health_survey WHERE diabetes IS NOT NULL),
tr AS (SELECT count(*) AS train_n, avg(diabetes) AS p FROM t WHERE respondent_id % 5 <> 0),
m AS (SELECT *, ln(p / (1 - p)) AS intercept, CAST(CASE WHEN p > 0.5 THEN 1 ELSE 0 END AS INT) AS majority FROM tr)
SELECT train_n, p, intercept, majority, (SELECT count(*) FROM t WHERE respondent_id % 5 = 0) AS test_n,
       (SELECT avg(CASE WHEN diabetes = majority THEN 1.0 ELSE 0.0 END) FROM t WHERE respondent_id % 5 = 0) AS test_accuracy FROM m
"""


def diabetes_bmi_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-predictor logit of diabetes on body-mass index, and its fitted curve from 15 to 65."""
    tr = labelled(spark, data_dir).where("split = 'train'").where((F.col("bmi") > 0) & (F.col("bmi") <= 100))
    fit = linear.logit_irls(tr, ["bmi"], LABEL)
    b0, b1 = float(fit.coef[0]), float(fit.coef[1])
    grid = spark.range(101).select((15 + F.col("id") * 0.5).alias("bmi"))
    return grid.select("bmi", (1 / (1 + F.exp(-(F.lit(b0) + F.lit(b1) * F.col("bmi"))))).alias("probability"),
                       F.lit(b0).alias("intercept"), F.lit(b1).alias("slope"), F.lit(fit.n).cast("long").alias("n"))


# ---------------------------------------------------------------- logistic classifier
class LogisticModel:
    """Coefficients of the L2-penalised logistic classifier on the prepared features."""

    def __init__(self, prep: Prep, intercept: float, coef: np.ndarray, path: str | None = None):
        self.prep, self.intercept, self.coef, self.path = prep, intercept, coef, path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        """A saved classifier with its preparation."""
        model = LogisticRegressionModel.load(f"{path}/model")
        return cls(Prep.load(spark, f"{path}/prep"), float(model.intercept), np.array(model.coefficients.toArray()), path)

    def margin(self, features: str = "features") -> F.Column:
        return F.aggregate(F.zip_with(F.col(features), F.array(*[F.lit(float(c)) for c in self.coef]), lambda a, b: a * b),
                           F.lit(self.intercept), lambda acc, t: acc + t)

    def score(self, features: str = "features") -> F.Column:
        return 1.0 / (1.0 + F.exp(-self.margin(features)))


@lru_cache(maxsize=8)
def _logistic_of(spark: SparkSession, data_dir: str, version: str) -> LogisticModel:
    prep = prep_for(spark, data_dir)
    tr = prepared(spark, data_dir, prep).where("split = 'train'").select("label", array_to_vector("features").alias("fv"))
    n = tr.count()
    # sum of log-losses + 0.5 |w|^2 equals n * (mean log-loss + (1 / (2 n)) |w|^2): regParam = 1 / n.
    lr = LogisticRegression(featuresCol="fv", labelCol="label", regParam=1.0 / n, elasticNetParam=0.0,
                            standardization=False, maxIter=1000, tol=1e-12, fitIntercept=True)
    m = lr.fit(tr)
    path = scratch_path(spark, "diabetes-logistic")
    m.write().overwrite().save(f"{path}/model")
    prep.save(spark, f"{path}/prep")
    return LogisticModel(prep, float(m.intercept), np.array(m.coefficients.toArray()), path)


def logistic_model(spark: SparkSession, data_dir: str) -> LogisticModel:
    return _logistic_of(spark, data_dir, table_version(spark, data_dir, "health_survey"))


def scored_test(spark: SparkSession, data_dir: str) -> DataFrame:
    m = logistic_model(spark, data_dir)
    return prepared(spark, data_dir, m.prep).where("split = 'test'").withColumn("score", m.score())


def diabetes_logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1) on the prepared features; one scored row per test respondent."""
    s = scored_test(spark, data_dir)
    return s.select("respondent_id", "label", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def diabetes_stream_scoring(spark: SparkSession, data_dir: str, work_dir: str | None = None, model_path: str | None = None) -> DataFrame:
    """Predicted risk of every respondent without a label, scored once as the survey's files arrive.

    The saved classifier (by default the one of the labelled rows) is loaded
    and never refitted. ``work_dir`` keeps the scores and the progress, so a
    stopped job goes on where it was.
    """
    model = LogisticModel.load(spark, model_path or logistic_model(spark, data_dir).path)
    work, source = work_dir or scratch_path(spark, "diabetes-scores"), table_path(data_dir, "health_survey")

    def score(rows: DataFrame) -> DataFrame:
        scored = rows.select("respondent_id", model.prep.transform(rows)).withColumn("score", model.score())
        return scored.select("respondent_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
    return score_stream(spark, source, spark.read.parquet(source).schema, "respondent_id", F.col(LABEL).isNull(), score,
                        f"{work}/scores", f"{work}/_checkpoint", max_files=1000)


def logistic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUC, accuracy and the classification report of the logistic classifier."""
    s = diabetes_logistic_classifier(spark, data_dir)
    auc = evaluate.roc_auc(s, "label", "score").select("auc")
    rep = evaluate.classification_report(s, "label", "predicted", [0, 1])
    return rep.crossJoin(auc)


def diabetes_coefficient_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier coefficients ranked by magnitude and rolled up to their source columns."""
    m = logistic_model(spark, data_dir)
    names = m.prep.feature_names()
    rows = [(f, p, float(c)) for (f, p, _), c in zip(names, m.coef)]
    t = spark.createDataFrame(rows, "feature string, parent string, coef double")
    # One row per feature: bounded windows.
    t = t.withColumn("abs_rank", F.row_number().over(Window.orderBy(F.abs("coef").desc(), "feature")).cast("int"))
    w = Window.partitionBy("parent")
    return t.select("feature", "parent", "coef", "abs_rank", F.sum("coef").over(w).alias("parent_sum"),
                    F.avg(F.abs("coef")).over(w).alias("parent_mean_abs"), F.count("*").over(w).cast("int").alias("parent_features"))


def diabetes_partial_dependence(spark: SparkSession, data_dir: str, points: int = 50) -> DataFrame:
    """Mean predicted risk with body-mass index forced to each grid value, and general health to each level."""
    m = logistic_model(spark, data_dir)
    base = prepared(spark, data_dir, m.prep).where("split = 'test'")
    tr_bmi = labelled(spark, data_dir).where("split = 'train'").select("bmi")
    q = exact_quantiles(tr_bmi, "bmi", [0.01, 0.99], names=["lo", "hi"])
    grid = q.select(F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"), "lo", "hi") \
        .select(F.lit("bmi").alias("feature"), (F.col("lo") + F.col("k") * (F.col("hi") - F.col("lo")) / (points - 1)).alias("value"))
    levels = spark.createDataFrame([("general_health", float(v)) for v in m.prep.levels["general_health"]], "feature string, value double")
    grid = grid.unionByName(levels)
    j = base.crossJoin(F.broadcast(grid))
    over_bmi = m.prep.transform(j, "f_bmi", {"bmi": F.col("value")})
    over_gh = m.prep.transform(j, "f_gh", {"general_health": F.col("value")})
    j = j.withColumn("f2", F.when(F.col("feature") == "bmi", over_bmi).otherwise(over_gh))
    return j.withColumn("p", m.score("f2")).groupBy("feature", "value").agg(F.avg("p").alias("mean_probability"))


def diabetes_risk_surface(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Mean predicted risk by age bracket and body-mass bin (between the 1st and 99th percentile)."""
    s = scored_test(spark, data_dir)
    q = exact_quantiles(s.select("bmi"), "bmi", [0.01, 0.99], names=["lo", "hi"]).drop("n")
    j = s.where(F.col("bmi").isNotNull() & F.col("age_bracket").isNotNull()).crossJoin(F.broadcast(q))
    w = (F.col("hi") - F.col("lo")) / bins
    b0 = F.greatest(F.lit(1), F.ceil((F.col("bmi") - F.col("lo")) / w).cast("int"))
    fixed = (F.when((b0 > 1) & (F.col("bmi") <= F.col("lo") + (b0 - 1) * w), b0 - 1)
             .when(F.col("bmi") > F.col("lo") + b0 * w, b0 + 1).otherwise(b0))
    j = j.where((F.col("bmi") >= F.col("lo")) & (F.col("bmi") <= F.col("hi"))).withColumn("bin", F.least(fixed, F.lit(bins)))
    return j.groupBy("age_bracket", "bin", "lo", "hi").agg(F.count("*").alias("n"), F.avg("score").alias("mean_score")) \
        .select("age_bracket", F.col("bin").cast("int"), (F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / bins).alias("lo"),
                (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / bins).alias("hi"), "n", "mean_score")


def diabetes_prediction_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each prepared feature with the predicted probability on test rows."""
    m = logistic_model(spark, data_dir)
    names = [f for f, _, _ in m.prep.feature_names()]
    s = scored_test(spark, data_dir)
    wide = s.agg(*[pearson(F.col("features")[i], "score").alias(f"r{i}") for i in range(len(names))])
    long = wide.select(F.inline(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"r{i}").alias("r"))
                                          for i, n in enumerate(names)])))
    return long.withColumn("rank", F.row_number().over(Window.orderBy(F.abs("r").desc(), "feature")).cast("int"))


def diabetes_threshold_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC point of the logistic classifier nearest each requested probability threshold."""
    pts = evaluate.roc_points(diabetes_logistic_classifier(spark, data_dir), "label", "score", with_origin=False)
    return evaluate.threshold_points(pts, [round(0.1 * k, 1) for k in range(1, 10)])


def diabetes_permutation_importance(spark: SparkSession, data_dir: str, repeats: int = 10, seed: int = 5) -> DataFrame:
    """Drop in test AUC when each raw column is shuffled among test rows, over seeded repeats.

    A permutation pairs the i-th test row in respondent order with the i-th
    row in hash order (both positions from the distributed rank kernel). Each
    repeat draws one permutation, which all columns share, so a test row meets
    one donor a repeat; its copies, one for each column, are made and scored
    where they are.
    """
    from tessera.operators.resample import dense_row_index, fast_uniform, rank_uniform
    m = logistic_model(spark, data_dir)
    base = labelled(spark, data_dir).where("split = 'test'").select("respondent_id", F.col(LABEL).cast("int").alias("label"), *RAW_FEATURES)
    pos = dense_row_index(base, ["respondent_id"], "pos")
    reps = F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("rep")
    keyed = base.select("respondent_id", F.struct(*RAW_FEATURES).alias("donor"), reps).withColumn("u", fast_uniform(seed, "rep", "respondent_id"))
    donors = rank_uniform(keyed, "u", "pos", by=["rep"], tie_cols=["respondent_id"]).select("rep", "pos", "donor")
    paired = pos.select("*", reps).join(donors, ["rep", "pos"])
    stacked = paired.select("*", F.explode(F.array(*map(F.lit, range(len(RAW_FEATURES))))).alias("place"))
    cols = {c: F.when(F.col("place") == k, F.col("donor")[c]).otherwise(F.col(c)).cast("double") for k, c in enumerate(RAW_FEATURES)}
    scored = stacked.select("place", "rep", "label", m.prep.transform(stacked, "f", cols)).withColumn("score", m.score("f"))
    known = scored_test(spark, data_dir).select("score")
    parts = known.count() // 50_000 + 1
    edges = sorted(set(known.approxQuantile("score", [k / parts for k in range(1, parts)], 0.1 / parts))) if parts > 1 else []
    column = F.element_at(F.array(*map(F.lit, RAW_FEATURES)), F.col("place") + 1).alias("column")
    aucs = evaluate.roc_auc_of_many(scored, "label", "score", ["place", "rep"], edges).select(column, "rep", "auc")
    base_auc = evaluate.roc_auc(scored_test(spark, data_dir), "label", "score").select(F.col("auc").alias("base_auc"))
    d = aucs.crossJoin(F.broadcast(base_auc)).withColumn("drop", F.col("base_auc") - F.col("auc"))
    g = d.groupBy("column", "base_auc").agg(F.avg("drop").alias("mean_drop"), F.stddev_pop("drop").alias("sd_drop"))
    return g.select(F.col("column").alias("feature"), "base_auc", "mean_drop", "sd_drop",
                    F.row_number().over(Window.orderBy(F.col("mean_drop").desc(), "column")).cast("int").alias("rank"))


# ---------------------------------------------------------------- trees
ORIGINAL_UNITS = NUMERIC


def _tree_of(spark: SparkSession, data_dir: str, max_depth: int = 10, seed: int = 17) -> DecisionTreeClassificationModel:
    tr = prepared(spark, data_dir).where("split = 'train'").select("label", array_to_vector("features").alias("fv"))
    return DecisionTreeClassifier(featuresCol="fv", labelCol="label", maxDepth=max_depth, impurity="gini", maxBins=64, seed=seed).fit(tr)


def diabetes_decision_tree(spark: SparkSession, data_dir: str, max_depth: int = 10, seed: int = 17) -> DataFrame:
    """Gini decision tree (depth at most 10) as a node table, thresholds of counts in original units."""
    from tessera.operators.classify import tree_nodes
    prep = prep_for(spark, data_dir)
    model = _tree_of(spark, data_dir, max_depth, seed)
    names = prep.feature_names()
    rows = []
    for nd in tree_nodes(model._java_obj):
        fi = nd["feature_index"]
        feat, src, thr = (None, None, None)
        if fi is not None:
            feat, src, _ = names[fi]
            thr = nd["threshold"]
            if feat in ORIGINAL_UNITS:
                thr = thr * prep.sd[feat] + prep.mean[feat]
        rows.append((nd["node_id"], nd["parent_id"], nd["depth"], feat, src, thr, nd["n"], nd["positive_share"]))
    return spark.createDataFrame(rows, "node_id int, parent_id int, depth int, feature string, source string, "
                                       "threshold double, n long, positive_share double")


FOREST_TREES = 500


@lru_cache(maxsize=8)
def _forest_of(spark: SparkSession, data_dir: str, version: str, trees: int, seed: int) -> forest.Forest:
    prep = prep_for(spark, data_dir)
    train = prepared(spark, data_dir, prep).where("split = 'train'").select("label", "features")
    return forest.fit_forest(train, "features", "label", _number_places(prep), len(prep.feature_names()), trees, seed)


def _number_places(prep: Prep) -> list[int]:
    return [k for k, (_, _, kind) in enumerate(prep.feature_names()) if kind == "numeric"]


def forest_scores(spark: SparkSession, data_dir: str, rows: DataFrame, key: str, trees: int = FOREST_TREES, seed: int = 23) -> DataFrame:
    """``key`` and ``probability`` of rows with ``features``, by the forest; grown once for each version of the survey."""
    model = _forest_of(spark, data_dir, table_version(spark, data_dir, "health_survey"), trees, seed)
    return forest.predict_forest(model, rows, "features", _number_places(prep_for(spark, data_dir)), key)


def diabetes_forest_ablation(spark: SparkSession, data_dir: str, trees: int = FOREST_TREES) -> DataFrame:
    """Random forest of 500 trees, and the AUC lost when each raw column is set to its training median or mode.

    The test rows and their 20 changed copies are scored together; AUCs come
    from one grouped aggregation.
    """
    prep = prep_for(spark, data_dir)
    test = prepared(spark, data_dir, prep).where("split = 'test'").drop("features")
    variants = F.explode(F.sequence(F.lit(0), F.lit(len(RAW_FEATURES)))).alias("variant")
    stacked = test.select("*", variants)
    over = {c: F.when(F.col("variant") == k, F.lit(float(prep.fill[c]))).otherwise(F.col(c).cast("double")) for k, c in enumerate(RAW_FEATURES, 1)}
    stacked = stacked.select((F.col("respondent_id") * (len(RAW_FEATURES) + 1) + F.col("variant")).alias("copy"), "variant", "label",
                             prep.transform(stacked, "features", over))
    scored = forest_scores(spark, data_dir, stacked.select("copy", "features"), "copy", trees).join(stacked.select("copy", "variant", "label"), "copy")
    auc = evaluate.roc_auc(scored, "label", "probability", by=["variant"])
    base = auc.where("variant = 0").select(F.col("auc").alias("base_auc"))
    name = F.element_at(F.array(*map(F.lit, RAW_FEATURES)), F.col("variant"))
    out = auc.where("variant > 0").crossJoin(F.broadcast(base)).select(
        name.alias("feature"), "base_auc", F.col("auc").alias("ablated_auc"), (F.col("base_auc") - F.col("auc")).alias("drop"))
    return out.withColumn("rank", F.row_number().over(Window.orderBy(F.col("drop").desc(), "feature")).cast("int"))


AGE_LABELS = ["18-24", *[f"{a}-{a + 4}" for a in range(25, 80, 5)], "80+"]


def diabetes_lifestyle_risk(spark: SparkSession, data_dir: str, trees: int = FOREST_TREES) -> DataFrame:
    """Mean risk by age and by exercise, fruit and vegetables, with the five riskiest and the five safest groups marked."""
    test = prepared(spark, data_dir).where("split = 'test'")
    age = F.coalesce(F.get(F.array(*map(F.lit, AGE_LABELS)), F.col("age_bracket").cast("int") - 1), F.lit("other"))
    lifestyle = F.concat_ws("_", *[F.coalesce(F.col(c).cast("string"), F.lit("NA")) for c in ("phys_activity", "fruit", "vegetables")])
    groups = test.select("respondent_id", age.alias("age_label"), lifestyle.alias("lifestyle")).join(
        forest_scores(spark, data_dir, test.select("respondent_id", "features"), "respondent_id", trees), "respondent_id").groupBy(
        "age_label", "lifestyle").agg(F.count("*").alias("respondents"), F.avg("probability").alias("mean_risk"))
    # At most 14 ages by 27 lifestyles.
    high, low = (F.row_number().over(Window.orderBy(o, "age_label", "lifestyle")) for o in (F.desc("mean_risk"), F.asc("mean_risk")))
    return groups.withColumns({"high": high, "low": low}).select(
        "age_label", "lifestyle", "respondents", "mean_risk", F.when(F.col("high") <= 5, "high").when(F.col("low") <= 5, "low").alias("extreme"))


def diabetes_classifier_comparison(spark: SparkSession, data_dir: str, trees: int = FOREST_TREES) -> DataFrame:
    """Every classifier's confusion counts, rates and AUC on the same test respondents."""
    test = prepared(spark, data_dir).where("split = 'test'")
    share = labelled(spark, data_dir).where("split = 'train'").agg(F.avg(LABEL).alias("probability"))
    answers = test.select("respondent_id", "label")
    scored = {
        "baseline": answers.crossJoin(F.broadcast(share)),
        "logistic": diabetes_logistic_classifier(spark, data_dir).withColumnRenamed("score", "probability"),
        "svm": diabetes_svm_calibrated(spark, data_dir),
        "tree": _tree_of(spark, data_dir).transform(test.select("label", array_to_vector("features").alias("fv"))).withColumn(
            "probability", vector_to_array("probability")[1]),
        "forest": answers.join(forest_scores(spark, data_dir, test.select("respondent_id", "features"), "respondent_id", trees), "respondent_id"),
    }
    rows = None
    for model, df in scored.items():
        one = df.select(F.lit(model).alias("model"), F.col("label").cast("int").alias("label"), F.col("probability").cast("double").alias("probability"))
        rows = one if rows is None else rows.unionByName(one)
    yes, said = F.col("label") == 1, F.col("probability") >= 0.5
    counts = rows.groupBy("model").agg(F.count("*").alias("n"), F.count_if(yes & said).alias("tp"), F.count_if(~yes & said).alias("fp"),
                                       F.count_if(yes & ~said).alias("fn"), F.count_if(~yes & ~said).alias("tn"))
    rate = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
    auc = evaluate.roc_auc(rows, "label", "probability", by=["model"]).select("model", F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0), F.col("auc")).alias("auc"))
    return counts.join(auc, "model").select(
        "model", "n", "tp", "fp", "fn", "tn", ((F.col("tp") + F.col("tn")) / F.col("n")).alias("accuracy"),
        rate(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"), rate(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        rate(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"), "auc",
        F.rank().over(Window.orderBy(F.desc_nulls_last("auc"))).cast("int").alias("auc_rank"))


# ---------------------------------------------------------------- SVM and perceptron
def diabetes_svm_calibrated(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 29) -> DataFrame:
    """Linear SVM (squared hinge, C = 1) with sigmoid calibration over five stratified folds."""
    from tessera.operators.classify import platt_fit, svm_squared_hinge_folds
    prep = prep_for(spark, data_dir)
    data = prepared(spark, data_dir, prep)
    p = len(prep.feature_names())
    tr = kfold(data.where("split = 'train'"), "respondent_id", folds, seed, by=["label"]).select("respondent_id", "features", "label", "fold")
    w = svm_squared_hinge_folds(tr, folds, p)

    def decision(m):
        return F.aggregate(F.zip_with(F.col("features"), F.array(*[F.lit(float(x)) for x in w[m, :p]]), lambda a, b: a * b),
                           F.lit(float(w[m, p])), lambda acc, t: acc + t)
    held = tr.withColumn("s", F.coalesce(*[F.when(F.col("fold") == m, decision(m)) for m in range(folds)]))
    ab = platt_fit(held, "fold")
    te = data.where("split = 'test'")
    probs = [1.0 / (1.0 + F.exp(F.lit(float(ab[m][0])) * decision(m) + F.lit(float(ab[m][1])))) for m in range(folds)]
    prob = sum(probs, F.lit(0.0)) / folds
    return te.select("respondent_id", "label", prob.alias("probability"), (prob >= 0.5).cast("int").alias("predicted"))


def diabetes_perceptron(spark: SparkSession, data_dir: str, seed: int = 31) -> DataFrame:
    """Class-weighted perceptron (constant rate 0.01, no penalty), scoring test respondents."""
    from tessera.operators.classify import perceptron
    prep = prep_for(spark, data_dir)
    data = prepared(spark, data_dir, prep)
    cw = {r["label"]: r["weight"] for r in class_balance_weights(spark, data_dir).collect()}
    p = len(prep.feature_names())
    w, _ = perceptron(data.where("split = 'train'"), p, cw, eta=0.01, seed=seed)
    s = F.aggregate(F.zip_with(F.col("features"), F.array(*[F.lit(float(x)) for x in w[:p]]), lambda a, b: a * b),
                    F.lit(float(w[p])), lambda acc, t: acc + t)
    return data.where("split = 'test'").select("respondent_id", "label", s.alias("score"), (s > 0).cast("int").alias("predicted"))


# ---------------------------------------------------------------- networks
def _net_frames(spark, data_dir, holdout: float, seed: int):
    from tessera.functions.hashing import hash_uniform
    d = prepared(spark, data_dir).select(F.col("respondent_id").alias("key"), "split", F.col("label").cast("double").alias("y"),
                                         F.col("features").alias("x"), "bmi")
    tr = d.where("split = 'train'").withColumn("u", hash_uniform(f"{seed}:holdout", "key"))
    return tr.where(F.col("u") >= holdout), tr.where(F.col("u") < holdout), d.where("split = 'test'")


SWEEP = [(0, "none"), (1, "relu"), (1, "sigmoid"), (1, "linear")]


def diabetes_network_sweep(spark: SparkSession, data_dir: str, seed: int = 41, max_epochs: int = 100) -> DataFrame:
    """Class-weighted feed-forward classifiers over depth and activation, ranked by test AUC."""
    from tessera.operators.neural import NetConfig, evaluate_net, train_network
    cw = {r["label"]: r["weight"] for r in class_balance_weights(spark, data_dir).collect()}
    train, valid, test = _net_frames(spark, data_dir, 0.1, seed)
    p = len(prep_for(spark, data_dir).feature_names())
    rows = []
    for layers, act in SWEEP:
        cfg = NetConfig(hidden=[64] * layers, activation=act if layers else "linear", batch_norm=layers > 0,
                        dropout=0.2 if layers else 0.0, class_weight=cw)
        st, _, epochs, _, _ = train_network(train, valid, cfg, p, max_epochs=max_epochs, patience=8, monitor="auc", seed=seed)
        rows.append((layers, act, epochs, float(evaluate_net(test, st, cfg)["auc"])))
    out = spark.createDataFrame(rows, "hidden_layers int, activation string, epochs_run int, test_auc double")
    return out.withColumn("rank", F.row_number().over(Window.orderBy(F.col("test_auc").desc(), "hidden_layers", "activation")).cast("int"))


def diabetes_training_history(spark: SparkSession, data_dir: str, seed: int = 43, max_epochs: int = 100) -> DataFrame:
    """Per-epoch loss, validation loss and AUC of a 64-32 network stopped early on validation AUC."""
    from tessera.operators.neural import NetConfig, train_network
    train, valid, _ = _net_frames(spark, data_dir, 0.2, seed)
    p = len(prep_for(spark, data_dir).feature_names())
    cfg = NetConfig(hidden=[64, 32], activation="relu", batch_norm=True, dropout=0.0)
    _, hist, _, best, _ = train_network(train, valid, cfg, p, max_epochs=max_epochs, patience=10, monitor="auc", seed=seed)
    rows = [(h["epoch"], float(h["loss"]), float(h["val_loss"]), float(h["val_auc"]), h["epoch"] == best) for h in hist]
    return spark.createDataFrame(rows, "epoch int, loss double, val_loss double, val_auc double, best boolean")


def bmi_network_regressor(spark: SparkSession, data_dir: str, seed: int = 47, max_epochs: int = 100) -> DataFrame:
    """Feed-forward regression of body-mass index on the other prepared answers, against a mean baseline."""
    from tessera.operators.neural import NetConfig, evaluate_net, train_network
    prep = prep_for(spark, data_dir)
    keep = [i for i, (_, parent, _) in enumerate(prep.feature_names()) if parent != "bmi"]
    sel = F.array(*[F.col("x")[i] for i in keep])
    train, valid, test = _net_frames(spark, data_dir, 0.1, seed)

    def target(df):
        return df.where((F.col("bmi") > 0) & (F.col("bmi") <= 100)).select("key", sel.alias("x"), F.col("bmi").cast("double").alias("y"))
    train, valid, test = target(train), target(valid), target(test)
    cfg = NetConfig(hidden=[64, 32], activation="relu", batch_norm=False, dropout=0.0, task="regress")
    st, _, _, _, (shift, scale) = train_network(train, valid, cfg, len(keep), max_epochs=max_epochs, patience=10,
                                                monitor="loss", seed=seed)
    ev = evaluate_net(test, st, cfg, shift, scale)
    both = train.unionByName(valid)
    mean_y = both.agg(F.avg("y")).first()[0]
    stats = test.agg(F.count("*").alias("n"), F.sqrt(F.avg(F.pow(F.col("y") - F.lit(mean_y), 2))).alias("b")).first()
    return spark.createDataFrame([(both.count(), int(stats["n"]), float(ev["rmse"]), float(ev["r2"]), float(stats["b"]))],
                                 "train_n long, test_n long, test_rmse double, test_r2 double, baseline_rmse double")
