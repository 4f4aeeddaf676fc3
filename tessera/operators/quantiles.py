"""Exact quantiles for groups of any size.

Rows are counted per group and value first, so a frequent value is one row.
The counted values are dealt over tasks by range, and the sizes of the ranges
tell which of them holds a wanted rank. Only those ranges are sorted, each in
its own task, and their running counts lead to the value at the rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def _values_at(rows: DataFrame, by: Sequence[str], ranks: Sequence[Column]) -> DataFrame:
    """Per group: ``__n`` and the values ``__at0``, ``__at1``... at the 1-based ``ranks``.

    ``rows`` has the columns ``by``, ``__v``, ``__w`` (how often the value
    counts) and ``__k``, a constant of each group. Ranks are expressions of ``__k`` and of ``__n``, the group's size.
    """
    checkpoint_root(rows.sparkSession)
    counted = rows.groupBy(*by, "__v").agg(F.sum("__w").alias("__m"), F.max("__k").alias("__k"))
    # Written down, because the ranges of a second run could have other limits.
    placed = counted.repartitionByRange(*by, "__v").withColumn("__range", F.spark_partition_id()).checkpoint()
    group = Window.partitionBy(*by)
    ranges = (placed.groupBy(*by, "__range").agg(F.sum("__m").alias("__size"), F.max("__k").alias("__k"))
              .withColumn("__n", F.sum("__size").over(group))
              .withColumn("__before", F.sum("__size").over(group.orderBy("__range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("__size")))
    holds = F.lit(False)
    for rank in ranks:
        holds = holds | ((F.col("__before") < rank) & (rank <= F.col("__before") + F.col("__size")))
    ranges = ranges.where(holds).select(*[F.col(c).alias(f"__by{i}") for i, c in enumerate(by)],
                                        F.col("__range").alias("__in"), "__n", "__before")
    match = F.col("__range") == F.col("__in")
    for i, c in enumerate(by):
        match = match & F.col(c).eqNullSafe(F.col(f"__by{i}"))
    order = Window.partitionBy(*by, "__range").orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    upto = placed.join(ranges, match).withColumn("__upto", F.col("__before") + F.sum("__m").over(order))
    reached = lambda rank: (F.col("__upto") - F.col("__m") < rank) & (rank <= F.col("__upto"))
    return upto.groupBy(*by).agg(F.max("__n").alias("__n"), *[
        F.max(F.when(reached(rank), F.col("__v"))).alias(f"__at{i}") for i, rank in enumerate(ranks)])


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    names: Sequence[str] | None = None, count_name: str = "n") -> DataFrame:
    """Per group: the non-missing count and the quantile at each probability.

    The quantile lies at position ``1 + p (n - 1)``, between two values if
    need be. Output columns: ``by``, ``count_name``, then one double column per
    probability named by ``names`` (default ``q_<p>``). Groups without values
    are left out; without ``by``, the one row then has missing quantiles.
    """
    by = list(by)
    names = list(names) if names else [f"q_{str(float(p)).replace('.', '_')}" for p in probs]
    rows = df.select(*by, F.col(value).cast("double").alias("__v"), F.lit(1).alias("__w"), F.lit(0).alias("__k")).where("__v is not null and not isnan(__v)")
    position = [F.lit(float(p)) * (F.col("__n") - 1) + 1 for p in probs]
    found = _values_at(rows, by, [edge(h) for h in position for edge in (F.floor, F.ceil)])
    between = [F.col(f"__at{2 * i}") + (h - F.floor(h)) * (F.col(f"__at{2 * i + 1}") - F.col(f"__at{2 * i}"))
               for i, h in enumerate(position)]
    return found.select(*by, F.coalesce("__n", F.lit(0)).cast("long").alias(count_name),
                        *[q.alias(name) for q, name in zip(between, names)])


def order_statistic(df: DataFrame, value: str, rank_col: str, by: Sequence[str], name: str = "value",
                    weight: str | None = None) -> DataFrame:
    """Per group, the ``rank``-th smallest value (1-based), ``rank`` a per-group constant column.

    With ``weight``, a whole number of each row, the row counts that often.
    """
    rows = df.select(*by, F.col(value).cast("double").alias("__v"), (F.col(weight) if weight else F.lit(1)).alias("__w"),
                     F.col(rank_col).cast("long").alias("__k")).where("__v is not null")
    return _values_at(rows, list(by), [F.col("__k")]).select(*by, F.col("__at0").alias(name))
