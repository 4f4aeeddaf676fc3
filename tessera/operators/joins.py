"""Equi-joins with tidy conventions: one key column kept, clashing columns
suffixed, optional missing-matches-missing keys, and audits of what matched.

Catalyst chooses broadcast, shuffled-hash or sort-merge; the only explicit
broadcasts are of inputs whose size is bounded by construction (a top-k list,
a one-row aggregate).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pairs(by) -> list[tuple[str, str]]:
    if isinstance(by, str):
        return [(by, by)]
    if isinstance(by, dict):
        return list(by.items())
    return [(b, b) if isinstance(b, str) else tuple(b) for b in by]


def join(x: DataFrame, y: DataFrame, by, how: str = "inner", na_matches: bool = False,
         suffix: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Join on shared or differently named keys, keeping one key column.

    ``by`` is a name, a list of names, or a mapping ``{left_name: right_name}``.
    Non-key columns present on both sides get the suffixes. With
    ``na_matches`` missing keys match each other (null-safe equality, still a
    hash join). For right and full joins the key is taken from whichever side
    has it.
    """
    pairs = _pairs(by)
    lkeys = [a for a, _ in pairs]
    rkeys = [b for _, b in pairs]
    clash = (set(x.columns) - set(lkeys)) & (set(y.columns) - set(rkeys))
    xr = x.select(*[F.col(c).alias(f"{c}{suffix[0]}" if c in clash else c) for c in x.columns])
    yr = y.select(*[F.col(c).alias(f"__r_{c}" if c in rkeys else (f"{c}{suffix[1]}" if c in clash else c))
                    for c in y.columns])
    cond = None
    for a, b in pairs:
        e = xr[a].eqNullSafe(yr[f"__r_{b}"]) if na_matches else (xr[a] == yr[f"__r_{b}"])
        cond = e if cond is None else cond & e
    j = xr.join(yr, cond, how)
    keep = []
    for c in xr.columns:
        if c in lkeys:
            b = rkeys[lkeys.index(c)]
            keep.append(F.coalesce(xr[c], yr[f"__r_{b}"]).alias(c) if how in ("right", "full", "outer", "right_outer", "full_outer") else xr[c])
        else:
            keep.append(xr[c])
    keep += [yr[c] for c in yr.columns if not c.startswith("__r_")]
    if how in ("left_semi", "semi", "left_anti", "anti"):
        return j
    return j.select(*keep)


def inner_join(x, y, by, **kw):
    return join(x, y, by, "inner", **kw)


def left_join(x, y, by, **kw):
    return join(x, y, by, "left", **kw)


def right_join(x, y, by, **kw):
    return join(x, y, by, "right", **kw)


def full_join(x, y, by, **kw):
    return join(x, y, by, "full", **kw)


def natural_join(x: DataFrame, y: DataFrame, how: str = "left") -> DataFrame:
    """Join on every shared column."""
    shared = [c for c in x.columns if c in y.columns]
    if not shared:
        raise ValueError("no shared columns to join on")
    return join(x, y, shared, how)


def semi_join_top_k(df: DataFrame, key: str, k: int, weight: str | None = None) -> DataFrame:
    """Rows whose key is among the k most frequent (or heaviest) keys.

    The top-k list has at most k rows, so broadcasting it is bounded.
    """
    agg = F.count("*") if weight is None else F.sum(weight)
    top = (df.groupBy(key).agg(agg.alias("__w"))
           .orderBy(F.col("__w").desc(), F.col(key).asc_nulls_last()).limit(k).select(key))
    return df.join(F.broadcast(top), on=key, how="left_semi")


def join_audit(x: DataFrame, y: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows returned by inner, left, right and full joins, split into matched
    pairs and unmatched rows on each side.

    Both sides are reduced to per-key counts first, then full-joined, so the
    audit never materialises the joined rows.
    """
    lc = x.groupBy(F.col(left_key).alias("__k")).agg(F.count("*").alias("nl"))
    rc = y.groupBy(F.col(right_key).alias("__k")).agg(F.count("*").alias("nr"))
    # Missing keys never match, so they are counted as unmatched on their side.
    j = lc.join(rc, lc["__k"] == rc["__k"], "full")
    tot = j.agg(
        F.coalesce(F.sum(F.when(lc["__k"].isNotNull() & rc["__k"].isNotNull(), F.col("nl") * F.col("nr"))), F.lit(0)).alias("matched"),
        F.coalesce(F.sum(F.when(rc["__k"].isNull(), F.col("nl"))), F.lit(0)).alias("left_only"),
        F.coalesce(F.sum(F.when(lc["__k"].isNull(), F.col("nr"))), F.lit(0)).alias("right_only"),
    )
    kinds = F.explode(F.array(*[F.lit(k) for k in ("inner", "left", "right", "full")])).alias("join_type")
    t = tot.select(kinds, "matched", "left_only", "right_only")
    total = (F.when(F.col("join_type") == "inner", F.col("matched"))
             .when(F.col("join_type") == "left", F.col("matched") + F.col("left_only"))
             .when(F.col("join_type") == "right", F.col("matched") + F.col("right_only"))
             .otherwise(F.col("matched") + F.col("left_only") + F.col("right_only")))
    return t.select("join_type", total.cast("long").alias("total_rows"), F.col("matched").cast("long").alias("matched_rows"),
                    F.col("left_only").cast("long"), F.col("right_only").cast("long"))


def key_coverage(x: DataFrame, y: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Distinct keys on each side, unmatched keys by a true anti join, and the
    naive difference of distinct counts."""
    lk = x.select(F.col(left_key).alias("k")).where(F.col("k").isNotNull()).distinct()
    rk = y.select(F.col(right_key).alias("k")).where(F.col("k").isNotNull()).distinct()
    flown = lk.agg(F.count("*").alias("left_keys"))
    reg = rk.agg(F.count("*").alias("right_keys"))
    un_l = lk.join(rk, "k", "left_anti").agg(F.count("*").alias("left_unmatched"))
    un_r = rk.join(lk, "k", "left_anti").agg(F.count("*").alias("right_unmatched"))
    return (flown.crossJoin(reg).crossJoin(un_l).crossJoin(un_r)
            .withColumn("distinct_gap", F.col("left_keys") - F.col("right_keys")))


def cross_join(x: DataFrame, y: DataFrame) -> DataFrame:
    """Every pair of rows; meant for a short ``y``, such as a grid of settings."""
    return x.crossJoin(y)


def bind_cols(x: DataFrame, y: DataFrame, row_key: str) -> DataFrame:
    """Attach columns row by row, matched on an explicit row key."""
    return x.join(y, on=row_key, how="inner")
