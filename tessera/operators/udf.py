"""User functions: per value, per nested group, per group as a reducer, and
per group as a table-to-table function.

Prefer column expressions; these wrappers use Arrow-batched pandas UDFs,
never row-at-a-time Python UDFs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def map_scalar(fn: Callable[[pd.Series], pd.Series], return_type: DataType | str) -> Callable[..., Column]:
    """A vectorised function of one or more columns, applied batch by batch."""
    return F.pandas_udf(fn, return_type)


def map_nested(df: DataFrame, array_col: str, fn: Callable[[Column], Column], name: str) -> DataFrame:
    """Apply a column function to every element of an array column (e.g. a nested table)."""
    return df.withColumn(name, F.transform(F.col(array_col), fn))


def custom_aggregate(fn: Callable[[pd.Series], float], return_type: DataType | str = "double") -> Callable[..., Column]:
    """A grouped reducer over a column (a grouped-aggregate pandas UDF); use it in ``groupBy().agg``."""
    return F.pandas_udf(fn, return_type)


def mean_abs(c: str | Column) -> Column:
    """Mean absolute value, written with built-ins (the fast path for a custom reducer)."""
    return F.avg(F.abs(F.col(c) if isinstance(c, str) else c))


def group_modify(df: DataFrame, by: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """A table-to-table function per group. Each group is handed to one task,
    so use it only for groups known to be bounded in size."""
    return df.groupBy(*by).applyInPandas(fn, schema)
