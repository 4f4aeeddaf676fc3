"""Stacking, long/wide reshaping, nesting and unnesting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack by column name, keeping duplicates; missing columns are filled with nulls."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def pivot_longer(df: DataFrame, cols: Sequence[str], names_to: str = "name", values_to: str = "value",
                 ids: Sequence[str] | None = None, value_type: str | None = None,
                 names_transform=None) -> DataFrame:
    """Wide to long, missing values kept. Values are cast to one common type first."""
    ids = list(ids) if ids is not None else [c for c in df.columns if c not in cols]
    src = df
    if value_type:
        src = df.select(*ids, *[F.col(c).cast(value_type).alias(c) for c in cols])
    out = src.unpivot(ids=ids, values=list(cols), variableColumnName=names_to, valueColumnName=values_to)
    if names_transform is not None:
        out = out.withColumn(names_to, names_transform(F.col(names_to)))
    return out


def pivot_wider(df: DataFrame, id_cols: Sequence[str], names_from: str, values_from: str,
                levels: Sequence | None = None, check_unique: bool = True) -> DataFrame:
    """Long to wide with one value per cell; absent cells are missing.

    With ``check_unique`` a duplicated cell raises instead of being silently
    aggregated. Passing ``levels`` avoids the extra job that finds them.
    """
    id_cols = list(id_cols)
    if check_unique:
        dup = df.groupBy(*id_cols, names_from).count().where(F.col("count") > 1).limit(1).count()
        if dup:
            raise ValueError("pivot_wider: more than one value for a cell")
    g = df.groupBy(*id_cols)
    g = g.pivot(names_from, list(levels)) if levels is not None else g.pivot(names_from)
    return g.agg(F.first(values_from, ignorenulls=True))


def pivot_mean(df: DataFrame, row: str, column: str, value: str, levels: Sequence | None = None) -> DataFrame:
    """Two-way table of means (the data of a heat map). Every listed level gets a column."""
    g = df.groupBy(row)
    g = g.pivot(column, list(levels)) if levels is not None else g.pivot(column)
    return g.agg(F.avg(value))


def transpose(df: DataFrame, index_column: str | None = None) -> DataFrame:
    """Swap the axes of a small summary table."""
    return df.transpose(F.col(index_column)) if index_column else df.transpose()


def nest(df: DataFrame, by: Sequence[str], name: str = "data", order_by: Sequence[str] = ()) -> DataFrame:
    """One row per group holding its rows as an array of structs.

    Each group's rows are gathered into one value, so use it only when
    groups are bounded in size; grouped statistics should use ``groupBy`` directly.
    """
    by = list(by)
    rest = [c for c in df.columns if c not in by]
    keys = list(order_by) + [c for c in rest if c not in order_by]
    packed = F.struct(*[F.col(c) for c in keys])
    return df.groupBy(*by).agg(F.sort_array(F.collect_list(packed)).alias(name))


def unnest(df: DataFrame, column: str) -> DataFrame:
    """Expand an array-of-structs column into rows and columns."""
    keep = [c for c in df.columns if c != column]
    return df.select(*keep, F.inline(column))
