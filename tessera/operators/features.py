"""Feature preparation learned on training rows and applied to any rows.

Statistics (modes, medians, means, population standard deviations and
sorted levels) are computed by Spark aggregations over the training rows;
the fitted preparation is a small parameter object that builds one array
column of features with plain column expressions, so scoring new rows is a
projection. It can be saved and loaded as a one-table Parquet folder.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.quantiles import exact_quantiles
from tessera.operators.summaries import mode_by


def _level_text(v) -> str:
    return str(int(v)) if float(v).is_integer() else str(v)


@dataclass
class Prep:
    binary: list[str]
    numeric: list[str]
    categorical: list[str]
    fill: dict = field(default_factory=dict)       # column -> imputation value
    mean: dict = field(default_factory=dict)       # numeric column -> mean after imputation
    sd: dict = field(default_factory=dict)         # numeric column -> population sd (1 if constant)
    levels: dict = field(default_factory=dict)     # categorical column -> sorted training levels

    def feature_names(self) -> list[tuple[str, str, str]]:
        """(feature, parent, kind) in feature order."""
        out = [(c, c, "binary") for c in self.binary] + [(c, c, "numeric") for c in self.numeric]
        for c in self.categorical:
            out += [(f"{c}_{_level_text(lv)}", c, "level") for lv in self.levels[c][1:]]
        return out

    def feature_columns(self, overrides: dict[str, Column] | None = None) -> list[Column]:
        """One expression per feature; ``overrides`` replaces a raw column's value first."""
        ov = overrides or {}

        def raw(c):
            return ov.get(c, F.col(c))
        cols = [F.coalesce(raw(c).cast("double"), F.lit(float(self.fill[c]))) for c in self.binary]
        for c in self.numeric:
            x = F.coalesce(raw(c).cast("double"), F.lit(float(self.fill[c])))
            cols.append((x - F.lit(self.mean[c])) / F.lit(self.sd[c]))
        for c in self.categorical:
            x = F.coalesce(raw(c).cast("double"), F.lit(float(self.fill[c])))
            cols += [(x == F.lit(float(lv))).cast("double") for lv in self.levels[c][1:]]
        return cols

    def transform(self, df: DataFrame, name: str = "features", overrides: dict[str, Column] | None = None) -> Column:
        return F.array(*self.feature_columns(overrides)).alias(name)

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(json.dumps(asdict(self)),)], "prep string").coalesce(1).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Prep":
        d = json.loads(spark.read.parquet(path).first()["prep"])
        return Prep(**d)


def fit_prep(train: DataFrame, binary: Sequence[str], numeric: Sequence[str], categorical: Sequence[str]) -> Prep:
    """Learn imputation, scaling and levels from the training rows (three aggregations)."""
    binary, numeric, categorical = list(binary), list(numeric), list(categorical)
    modal = binary + categorical
    long = train.select(*[F.col(c).cast("double").alias(c) for c in modal]) \
        .unpivot(ids=[], values=modal, variableColumnName="column", valueColumnName="value")
    modes = {r["column"]: r["mode"] for r in mode_by(long, "value", ["column"]).collect()}
    nlong = train.select(*[F.col(c).cast("double").alias(c) for c in numeric]) \
        .unpivot(ids=[], values=numeric, variableColumnName="column", valueColumnName="value")
    med = {r["column"]: r["median"] for r in exact_quantiles(nlong, "value", [0.5], ["column"], names=["median"]).collect()}
    prep = Prep(binary, numeric, categorical)
    prep.fill = {**{c: float(modes[c]) for c in modal}, **{c: float(med[c]) for c in numeric}}
    imputed = train.select(*[F.coalesce(F.col(c).cast("double"), F.lit(prep.fill[c])).alias(c) for c in numeric + categorical])
    aggs = []
    for c in numeric:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    aggs += [F.sort_array(F.collect_set(c)).alias(f"l_{c}") for c in categorical]
    r = imputed.agg(*aggs).collect()[0]
    for c in numeric:
        prep.mean[c] = float(r[f"m_{c}"])
        sd = r[f"s_{c}"]
        prep.sd[c] = float(sd) if sd and sd > 1e-12 else 1.0
    prep.levels = {c: [float(x) for x in r[f"l_{c}"]] for c in categorical}
    return prep


def impute_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill numeric gaps with each column's exact median."""
    long = df.select(*[F.col(c).cast("double") for c in cols]).unpivot([], list(cols), "column", "value")
    med = {r["column"]: r["m"] for r in exact_quantiles(long, "value", [0.5], ["column"], names=["m"]).collect()}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(med[c])) for c in cols})


def impute_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill gaps with each column's most frequent value (ties to the smallest)."""
    long = df.select(*[F.col(c).cast("string") for c in cols]).unpivot([], list(cols), "column", "value")
    modes = {r["column"]: r["mode"] for r in mode_by(long, "value", ["column"]).collect()}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(modes[c]).cast(df.schema[c].dataType)) for c in cols})


def standardize(df: DataFrame, cols: Sequence[str], suffix: str = "") -> DataFrame:
    """z-scores with the population sd (scale 1 for a constant column), stats broadcast as one row."""
    st = df.agg(*[F.avg(c).alias(f"__m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"__s_{c}") for c in cols])
    out = df.crossJoin(F.broadcast(st))
    for c in cols:
        sd = F.when(F.col(f"__s_{c}") > 1e-12, F.col(f"__s_{c}")).otherwise(F.lit(1.0))
        out = out.withColumn(f"{c}{suffix}", (F.col(c) - F.col(f"__m_{c}")) / sd)
    return out.drop(*[f"__m_{c}" for c in cols], *[f"__s_{c}" for c in cols])


def one_hot(df: DataFrame, col: str, levels: Sequence | None = None, drop_first: bool = True) -> DataFrame:
    """0/1 columns per sorted level (the first dropped); unseen levels are all zeros."""
    lv = sorted(levels) if levels is not None else sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)
    keep = lv[1:] if drop_first else lv
    return df.withColumns({f"{col}_{v}": (F.col(col) == F.lit(v)).cast("int") for v in keep})


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Balanced weights n / (classes * n_class) per label value."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count("*").alias("n"))
    tot = counts.agg(F.sum("n").alias("__N"), F.count("*").alias("__k"))
    return counts.crossJoin(F.broadcast(tot)).select(
        F.col(label).alias("label"), "n", (F.col("__N") / (F.col("__k") * F.col("n"))).alias("weight"))
