"""Counts, sums, means, spreads, modes and profiles, global or grouped.

Missing values are skipped; a sum over nothing is 0; a distinct count can
include the missing value as a level. Every grouped statistic is one
``groupBy().agg`` so Spark combines partial aggregates before the shuffle;
medians and quartiles use the scalable exact kernel in ``quantiles``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tessera.functions.columns import col, safe_ratio
from tessera.operators.quantiles import exact_quantiles


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count("*").alias("n"), F.lit(len(df.columns)).alias("columns"))


def count_by(df: DataFrame, *by: str, name: str = "n") -> DataFrame:
    return df.groupBy(*by).agg(F.count("*").alias(name))


def crosstab(df: DataFrame, a: str, b: str, name: str = "n") -> DataFrame:
    """Counts for every pair of levels of ``a`` and ``b``, zero where absent.

    The grid is the product of the two distinct-level lists; its size is the
    size of the answer. Level lists are joined without shuffling the rows.
    """
    counts = df.groupBy(a, b).agg(F.count("*").alias(name))
    la = counts.select(a).distinct()
    lb = counts.select(b).distinct()
    grid = la.crossJoin(F.broadcast(lb))
    return (grid.join(counts, on=[a, b], how="left")
            .select(a, b, F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)))


def sum_by(df: DataFrame, value: str, by: Sequence[str] = (), name: str | None = None,
           na_rm: bool = True) -> DataFrame:
    """Sum skipping missing values (0 when all are missing); ``na_rm=False``
    gives missing when any value is missing."""
    name = name or f"sum_{value}"
    s = F.coalesce(F.sum(value), F.lit(0))
    if not na_rm:
        s = F.when(F.count_if(F.col(value).isNull()) > 0, None).otherwise(s)
    return df.groupBy(*by).agg(s.alias(name))


def mean_by(df: DataFrame, value: str, by: Sequence[str | Column] = (), name: str | None = None,
            na_rm: bool = True) -> DataFrame:
    name = name or f"mean_{value}"
    m = F.avg(value)
    if not na_rm:
        m = F.when(F.count_if(F.col(value).isNull()) > 0, None).otherwise(m)
    return df.groupBy(*by).agg(m.alias(name))


def median_by(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "median") -> DataFrame:
    return exact_quantiles(df, value, [0.5], by, names=[name]).drop("n")


def quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
              names: Sequence[str] | None = None, approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Interpolated quantiles, exact by default, ``approx=True`` for a sketch."""
    if approx:
        names = list(names) if names else [f"q_{str(p).replace('.', '_')}" for p in probs]
        q = F.percentile_approx(value, F.array(*[F.lit(float(p)) for p in probs]), accuracy)
        out = df.groupBy(*by).agg(F.count(value).alias("n"), q.alias("__q"))
        return out.select(*by, "n", *[F.col("__q")[i].cast("double").alias(n) for i, n in enumerate(names)])
    return exact_quantiles(df, value, probs, by, names=names)


def sd_by(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    return df.groupBy(*by).agg(F.avg(value).alias("mean"), F.stddev_samp(value).alias("sd"),
                               F.count(value).alias("n"))


def min_max_by(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    return df.groupBy(*by).agg(F.min(value).alias("min"), F.max(value).alias("max"))


def n_distinct(c: str | Column, count_missing: bool = True) -> Column:
    """Distinct values; the missing value counts as one more level by default."""
    x = col(c)
    d = F.count_distinct(x)
    return d + F.max(x.isNull().cast("int")) if count_missing else d


def distinct_values(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(*cols).distinct()


def mode_by(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "mode",
            count_name: str | None = None) -> DataFrame:
    """Most frequent non-missing value per group; ties go to the smallest value.

    Counts per (group, value) first, then one ``min_by`` per group over
    (negated count, value): two partial aggregations, no per-group value map.
    """
    by = list(by)
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count("*").alias("__c"))
    pick = F.min_by(F.struct(F.col(value), F.col("__c")), F.struct((-F.col("__c")).alias("a"), F.col(value).alias("b")))
    out = counts.groupBy(*by).agg(pick.alias("__m"))
    cols = [*by, F.col("__m")[value].alias(name)]
    if count_name:
        cols.append(F.col("__m")["__c"].alias(count_name))
    return out.select(*cols)


def count_if(cond: Column) -> Column:
    return F.count_if(cond)


def proportion(cond: Column) -> Column:
    """Share of rows meeting a condition; rows where it is missing stay in the denominator."""
    return F.count_if(cond) / F.count("*")


def proportion_by(df: DataFrame, cond: Column, by: Sequence[str] = (), name: str = "prop") -> DataFrame:
    return df.groupBy(*by).agg(F.count("*").alias("n"), F.count_if(cond).alias("hits"),
                               proportion(cond).alias(name))


def ratio_of_sums(df: DataFrame, num: str, den: str, by: Sequence[str] = (), name: str = "ratio") -> DataFrame:
    """Pooled rate: sum(num) / sum(den), missing when the denominator sums to 0."""
    return df.groupBy(*by).agg(F.sum(num).alias(f"sum_{num}"), F.sum(den).alias(f"sum_{den}")) \
        .withColumn(name, safe_ratio(f"sum_{num}", f"sum_{den}"))


def threshold_leaders(df: DataFrame, key: str, measures: dict[str, str], thresholds: dict[str, float],
                      lookup: DataFrame | None = None, lookup_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate per key, keep keys whose totals reach every threshold, then look up names.

    ``measures`` maps output name to input column (summed, missing as 0).
    Aggregating first means the lookup join sees one row per qualifying key.
    """
    aggs = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(n) for n, c in measures.items()]
    totals = df.groupBy(key).agg(*aggs)
    cond = None
    for n, t in thresholds.items():
        e = F.col(n) >= t
        cond = e if cond is None else cond & e
    kept = totals.filter(cond)
    if lookup is None:
        return kept
    look = lookup.select(key, *lookup_cols)
    return kept.join(look, on=key, how="left").select(key, *lookup_cols, *measures.keys())


def first_last_by(df: DataFrame, value: str, order: str, by: Sequence[str]) -> DataFrame:
    """First and last value of each group by an explicit order key."""
    return df.groupBy(*by).agg(F.min_by(value, order).alias("first"), F.max_by(value, order).alias("last"))


def summarise_across(df: DataFrame, cols: Sequence[str], fn=F.avg, by: Sequence[str] = (),
                     suffix: str = "") -> DataFrame:
    """One aggregate applied to many columns in a single pass."""
    return df.groupBy(*by).agg(*[fn(c).alias(f"{c}{suffix}") for c in cols])


def missing_profile(df: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Missing count per column in one scan, returned long.

    ``extra`` maps a column name to an extra per-row condition (for example
    unparseable text) counted alongside as ``extra``.
    """
    extra = extra or {}
    aggs = [F.count("*").alias("__rows")]
    for c in df.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"m__{c}"))
        aggs.append((F.count_if(extra[c]) if c in extra else F.lit(0).cast("long")).alias(f"u__{c}"))
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"m__{c}").alias("missing"),
                        F.col(f"u__{c}").alias("extra")) for c in df.columns]
    return wide.select(F.col("__rows").alias("rows"), F.inline(F.array(*structs)))


def long_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns to (column_name, value double), missing kept."""
    return df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        ids=[], values=list(cols), variableColumnName="column_name", valueColumnName="value")


def describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: n, missing, mean, sd, min, quartiles, max (exact quartiles)."""
    cols = list(cols) if cols else [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    long = long_numeric(df, cols)
    basic = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.count_if(F.col("value").isNull()).alias("missing"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    qs = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["column_name"], names=["q1", "median", "q3"]).drop("n")
    return (basic.join(qs, "column_name", "left")
            .select("column_name", "n", "missing", "mean", "sd", "min", "q1", "median", "q3", "max"))


def column_differences(a: DataFrame, b: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Per column, the sum of a - b over rows aligned by key, plus a grand total row."""
    j = a.select(key, *[F.col(c).alias(f"a__{c}") for c in cols]).join(
        b.select(key, *[F.col(c).alias(f"b__{c}") for c in cols]), key)
    wide = j.agg(*[F.sum(F.col(f"a__{c}") - F.col(f"b__{c}")).alias(c) for c in cols])
    long = wide.unpivot(ids=[], values=list(cols), variableColumnName="column_name", valueColumnName="difference")
    total = wide.select(F.lit("total").alias("column_name"), sum((F.col(c) for c in cols), F.lit(0.0)).alias("difference"))
    return long.unionByName(total)


def top_group(df: DataFrame, key: str, value: str, by: Sequence[str] = (), name: str = "total") -> DataFrame:
    """The group with the largest total (ties to the smallest key), per scope ``by``."""
    by = list(by)
    totals = df.groupBy(*by, key).agg(F.sum(value).alias(name))
    pick = F.min_by(F.struct(key, name), F.struct((-F.col(name)).alias("a"), F.col(key).alias("b")))
    return totals.groupBy(*by).agg(pick.alias("__t"), F.count("*").alias("groups")) \
        .select(*by, F.col(f"__t.{key}").alias(key), F.col(f"__t.{name}").alias(name), "groups")


def period_mean(df: DataFrame, value: str, period: Column, name: str = "period") -> DataFrame:
    return df.groupBy(period.alias(name)).agg(F.avg(value).alias("mean"), F.count(value).alias("n"))


def share_of_total(counts: DataFrame, count_col: str = "n", name: str = "share") -> DataFrame:
    """Each row's count over the total of all rows.

    The total is a one-row aggregate broadcast back, not a global window.
    """
    tot = counts.agg(F.sum(count_col).alias("__tot"))
    return counts.crossJoin(F.broadcast(tot)).withColumn(name, F.col(count_col) / F.col("__tot")).drop("__tot")


def top_n_per_group(df: DataFrame, n: int, by: Sequence[str], order: Sequence[Column],
                    rank_name: str = "rank") -> DataFrame:
    """Best n rows of each group. Spark limits each partition's candidates
    before the shuffle (WindowGroupLimit), so hot groups stay cheap."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= n)


def largest_drop(df: DataFrame, key: Sequence[str], period: str, value: str) -> DataFrame:
    """Most negative relative change between consecutive listed periods per key.

    Returns ``max_drop`` and the later period of the pair attaining it (earliest on ties).
    """
    key = list(key)
    w = Window.partitionBy(*key).orderBy(period)
    ch = df.withColumn("__prev", F.lag(value).over(w)) \
        .withColumn("__chg", safe_ratio(F.col(value) - F.col("__prev"), F.col("__prev")))
    pick = F.min_by(F.struct(F.col("__chg").alias("c"), F.col(period).alias("p")),
                    F.struct(F.col("__chg").alias("c"), F.col(period).alias("p")))
    return ch.where(F.col("__chg").isNotNull()).groupBy(*key).agg(pick.alias("__m")) \
        .select(*key, F.col("__m.c").alias("max_drop"), F.col("__m.p").alias("drop_period"))


def min_max_scale(df: DataFrame, value: str, name: str = "scaled", eps: float = 1e-12) -> DataFrame:
    """(x - min) / (max - min + eps) with min and max over all rows (one-row broadcast)."""
    mm = df.agg(F.min(value).alias("__mn"), F.max(value).alias("__mx"))
    return df.crossJoin(F.broadcast(mm)).withColumn(
        name, (F.col(value) - F.col("__mn")) / (F.col("__mx") - F.col("__mn") + eps)).drop("__mn", "__mx")
