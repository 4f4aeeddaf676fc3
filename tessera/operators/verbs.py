"""Column selection, row filters, sorting and limits.

Selectors resolve against the schema when the plan is built. Sorting puts
missing values last in both directions. Limits always carry an explicit order,
so results do not depend on partition layout.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tessera.functions.columns import col


def select_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.select(*names)


def pull(df: DataFrame, name: str) -> DataFrame:
    """One column as a one-column table (the distributed form of a vector)."""
    return df.select(name)


def columns_matching(df: DataFrame, starts_with: str | None = None, ends_with: str | None = None,
                     contains: str | None = None, matches: str | None = None) -> list[str]:
    """Column names chosen by prefix, suffix, substring or regex, case-insensitively."""
    out = []
    for c in df.columns:
        lc = c.lower()
        if starts_with is not None and not lc.startswith(starts_with.lower()):
            continue
        if ends_with is not None and not lc.endswith(ends_with.lower()):
            continue
        if contains is not None and contains.lower() not in lc:
            continue
        if matches is not None and not re.search(matches, c, flags=re.IGNORECASE):
            continue
        out.append(c)
    return out


def select_by_pattern(df: DataFrame, **kw) -> DataFrame:
    return df.select(*columns_matching(df, **kw))


def select_by_range(df: DataFrame, start: int | str, end: int | str) -> DataFrame:
    """Inclusive range by 1-based position or by first and last name."""
    cols = df.columns
    i = start - 1 if isinstance(start, int) else cols.index(start)
    j = end - 1 if isinstance(end, int) else cols.index(end)
    return df.select(*cols[i:j + 1])


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def select_by_type(df: DataFrame) -> DataFrame:
    return df.select(*numeric_columns(df))


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None,
                   positions: dict[int, str] | None = None) -> DataFrame:
    """Rename by old name, or by 1-based position."""
    mapping = dict(mapping or {})
    for pos, new in (positions or {}).items():
        mapping[df.columns[pos - 1]] = new
    return df.withColumnsRenamed(mapping)


def mutate(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add or replace columns in order; later ones may use earlier ones."""
    for name, e in exprs.items():
        df = df.withColumn(name, e)
    return df


def filter_rows(df: DataFrame, cond: Column) -> DataFrame:
    """Keep rows where the condition is true (missing counts as false)."""
    return df.filter(cond)


def drop_na(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Complete cases over all or the given columns (NaN counts as missing)."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def filter_by_scalar(df: DataFrame, column: str, op: str, scalar_df: DataFrame) -> DataFrame:
    """Compare each row with a single value computed by another query.

    The other query must return at most one row; more raise an error, and
    without a row nothing passes.
    """
    ops = {">": lambda a, b: a > b, ">=": lambda a, b: a >= b, "<": lambda a, b: a < b,
           "<=": lambda a, b: a <= b, "==": lambda a, b: a == b, "!=": lambda a, b: a != b}
    return df.filter(ops[op](F.col(column), scalar_df.select(scalar_df.columns[0]).scalar()))


def filter_at_extreme(df: DataFrame, column: str, by: Sequence[str] = (), largest: bool = True) -> DataFrame:
    """All rows at the group maximum (or minimum), ties kept.

    The extreme is an aggregate joined back on the group keys (a broadcast of
    one row when there are no keys), not a global window.
    """
    agg = (F.max if largest else F.min)(column).alias("__ext")
    by = list(by)
    if by:
        ext = df.groupBy(*by).agg(agg)
        return df.join(ext, on=by).filter(F.col(column) == F.col("__ext")).drop("__ext")
    ext = df.agg(agg)
    return df.crossJoin(F.broadcast(ext)).filter(F.col(column) == F.col("__ext")).drop("__ext")


def sort_key(c: str | Column, descending: bool = False) -> Column:
    c = col(c)
    return c.desc_nulls_last() if descending else c.asc_nulls_last()


def arrange(df: DataFrame, *keys: str | Column, descending: Sequence[bool] | bool = False,
            by_magnitude: bool = False) -> DataFrame:
    """Sort; missing values go last. ``by_magnitude`` sorts by absolute value."""
    desc = [descending] * len(keys) if isinstance(descending, bool) else list(descending)
    ks = [F.abs(col(k)) if by_magnitude else col(k) for k in keys]
    return df.orderBy(*[sort_key(k, d) for k, d in zip(ks, desc)])


def head_tail(df: DataFrame, n: int, order_by: Sequence[str], tail: bool = False) -> DataFrame:
    """First (or last) n rows in the given order."""
    keys = [sort_key(k, descending=tail) for k in order_by]
    return df.orderBy(*keys).limit(n)


def slice_rows(df: DataFrame, start: int, end: int, order_by: Sequence[str]) -> DataFrame:
    """Rows at 1-based positions start..end in the given order."""
    return df.orderBy(*[sort_key(k) for k in order_by]).offset(start - 1).limit(end - start + 1)


def top_k(df: DataFrame, k: int, column: str, tie_keys: Sequence[str] = (), largest: bool = True) -> DataFrame:
    keys = [sort_key(column, descending=largest)] + [sort_key(t) for t in tie_keys]
    return df.orderBy(*keys).limit(k)


def extreme_groups(df: DataFrame, k: int, column: str, tie_keys: Sequence[str] = ()) -> DataFrame:
    """The k highest and k lowest rows together, with a ``side`` and ``rank`` column."""
    from pyspark.sql import Window
    out = []
    for side, largest in (("top", True), ("bottom", False)):
        keys = [sort_key(column, descending=largest)] + [sort_key(t) for t in tie_keys]
        part = df.orderBy(*keys).limit(k)
        # The limited part has at most k rows, so an unpartitioned window over it is bounded.
        part = part.withColumn("rank", F.row_number().over(Window.orderBy(*keys)))
        out.append(part.withColumn("side", F.lit(side)))
    return out[0].unionByName(out[1])


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Keep, for every key, the row with the greatest ``version_col``.

    Written as a grouped ``max`` over a struct led by the version, so Spark
    aggregates partially before the shuffle and a key's versions never have
    to be sorted together. Exact ties are broken by the remaining columns,
    which makes the choice deterministic.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != version_col]
    packed = F.max(F.struct(F.col(version_col), *[F.col(c) for c in rest])).alias("__v")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in [version_col] + rest]).select(*df.columns)
