"""Conditionals, safe arithmetic, type coercion, categories and bins.

Missing-value rules follow the tidy conventions the analyses were written in:
a comparison with a missing value is missing, ``if_else`` propagates a missing
test, membership of a missing value is false, and division by zero follows an
explicit policy instead of raising.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: str | Column, den: str | Column, on_zero: str = "null") -> Column:
    """num / den with a zero-denominator policy: 'null', 'zero' or 'inf'.

    A missing numerator or denominator always gives a missing result.
    """
    n, d = col(num).cast("double"), col(den).cast("double")
    q = F.try_divide(n, d)
    if on_zero == "null":
        return q
    if on_zero == "zero":
        return F.when(d == 0, F.lit(0.0)).otherwise(q)
    if on_zero == "inf":
        signed = F.when(n > 0, F.lit(float("inf"))).when(n < 0, F.lit(float("-inf"))).otherwise(F.lit(float("nan")))
        return F.when(d == 0, signed).otherwise(q)
    raise ValueError(f"unknown zero policy {on_zero!r}")


def indicator(cond: Column, as_int: bool = True) -> Column:
    """A predicate as 0/1 (or boolean); a missing test stays missing."""
    return cond.cast("int") if as_int else cond


def if_else(cond: Column, yes: Any, no: Any) -> Column:
    """Two-way conditional where a missing test gives a missing value."""
    return F.when(cond, yes).when(~cond, no)


def case_when(*branches: tuple[Column, Any], default: Any = None) -> Column:
    """First matching condition wins; no match gives ``default`` (missing by default)."""
    if not branches:
        raise ValueError("case_when needs at least one branch")
    cond, val = branches[0]
    expr = F.when(cond, val)
    for cond, val in branches[1:]:
        expr = expr.when(cond, val)
    return expr.otherwise(default) if default is not None else expr


def recode(c: str | Column, mapping: dict) -> Column:
    """Map values through a dictionary; unknown keys become missing."""
    if not mapping:
        return F.lit(None)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col(c))


def in_set(c: str | Column, values: Sequence, lower: bool = False) -> Column:
    """Membership that is false, not missing, for a missing value."""
    x = F.lower(col(c)) if lower else col(c)
    vals = [v.lower() if lower and isinstance(v, str) else v for v in values]
    return F.coalesce(x.isin(vals), F.lit(False))


# Decimal number text: optional sign, digits with an optional dot fraction, or a
# leading-dot fraction, with an optional exponent. A dot is the only decimal mark.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal(c: str | Column) -> Column:
    """Parse trimmed text as a double; anything else becomes missing, never an error."""
    s = F.trim(col(c).cast("string"))
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def is_unparseable_decimal(c: str | Column) -> Column:
    """True for present values that are not decimal-number text."""
    s = F.trim(col(c).cast("string"))
    return col(c).isNotNull() & ~F.coalesce(s.rlike(DECIMAL_PATTERN), F.lit(False))


def coerce_number(c: str | Column) -> Column:
    """Convert to double; failures become missing."""
    return parse_decimal(c)


def coerce_integer(c: str | Column) -> Column:
    """Convert to integer by truncating the parsed double; failures become missing."""
    d = parse_decimal(c)
    return F.when(d.between(-2147483648.0, 2147483647.0), d.cast("int"))


def coerce_text(c: str | Column) -> Column:
    return col(c).cast("string")


def factor_code(c: str | Column, levels: Sequence) -> Column:
    """1-based level code in the given order; unlisted values give missing."""
    arr = F.array(*[F.lit(v) for v in levels])
    return F.nullif(F.array_position(arr, col(c)), F.lit(0)).cast("int")


def factor(c: str | Column, levels: Sequence) -> Column:
    """Keep only listed levels; the rest become missing. Sort with ``factor_code``."""
    return F.when(factor_code(c, levels).isNotNull(), col(c))


def cut_breaks(c: str | Column, breaks: Sequence[float], labels: Sequence | None = None,
               include_lowest: bool = False, right: bool = True) -> Column:
    """Label bins between consecutive breaks; out of range is missing.

    Bins are right-closed ``(lo, hi]`` by default (left-closed with
    ``right=False``). With ``include_lowest`` the first edge belongs to bin 1.
    Without labels the result is the 1-based bin number.
    """
    x = col(c).cast("double")
    edges = [float(b) for b in breaks]
    labels = list(labels) if labels is not None else list(range(1, len(edges)))
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per bin")
    branches = []
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        if right:
            cond = (x > lo) & (x <= hi)
            if include_lowest and i == 0:
                cond = (x >= lo) & (x <= hi)
        else:
            cond = (x >= lo) & (x < hi)
            if include_lowest and i == len(edges) - 2:
                cond = (x >= lo) & (x <= hi)
        branches.append((cond, F.lit(labels[i])))
    return case_when(*branches)


def bin_by_edges(x: str | Column, edges: Column, include_lowest: bool = True) -> Column:
    """1-based right-closed bin of ``x`` for an array column of sorted edges.

    The bin is the number of edges strictly below ``x`` (so ``(e[b-1], e[b]]``);
    with ``include_lowest`` the first edge itself falls in bin 1. Values outside
    ``[e[0], e[last]]`` get no bin. Works with edges computed by an aggregate and
    attached with a one-row join, so no driver round trip is needed.
    """
    v = col(x).cast("double")
    below = F.size(F.filter(edges, lambda e: e < v))
    last = F.element_at(edges, -1)
    first = F.element_at(edges, 1)
    b = F.when(v.isNull(), None).when((v < first) | (v > last), None)
    if include_lowest:
        b = b.when(v == first, F.lit(1))
    else:
        b = b.when(v == first, None)
    return b.otherwise(below)


def r_mod(a: str | Column, b: str | Column) -> Column:
    """Modulus with the sign of the divisor: ``a - b * floor(a / b)``."""
    a, b = col(a), col(b)
    return a - b * F.floor(a / b)


def r_round(c: str | Column, digits: int = 0) -> Column:
    """Round half to even."""
    return F.bround(col(c), digits)


def inv_logit(z: str | Column) -> Column:
    return 1.0 / (1.0 + F.exp(-col(z)))


def nan_to_null(c: str | Column) -> Column:
    x = col(c)
    return F.when(~F.isnan(x), x)
