"""String functions with tidy-text semantics: 1-based inclusive substrings,
first-match extraction that is missing (not empty) on no match, whitespace
trimming that includes tabs and newlines, and paste-style concatenation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.columns import col

# Unicode white space as the Java regex engine understands it.
WS = r"[\s\p{Z}\x{FEFF}]"


def str_length(s) -> Column:
    """Number of characters (code points)."""
    return F.char_length(col(s))


def str_to_lower(s) -> Column:
    return F.lower(col(s))


def str_to_upper(s) -> Column:
    return F.upper(col(s))


def str_to_title(s, word_sep: str = r"[^\p{L}]") -> Column:
    """Upper-case the first letter of every word, lower-case the rest.

    Words are split on ``word_sep`` (non-letters by default, the convention of
    Python's ``str.title``); pass ``' '`` to split on spaces only.
    """
    low = F.lower(col(s))
    # Spark's initcap splits on spaces only, so mark other separators with a space,
    # capitalise, then restore the original separators by position.
    if word_sep == " ":
        return F.initcap(low)
    marked = F.regexp_replace(low, f"({word_sep})", "$1 ")
    capped = F.initcap(marked)
    return F.regexp_replace(capped, f"({word_sep}) ", "$1")


def str_detect(s, pattern: str) -> Column:
    return col(s).rlike(pattern)


def str_count(s, pattern: str) -> Column:
    return F.regexp_count(col(s), F.lit(pattern))


def str_extract(s, pattern: str) -> Column:
    """First match, or missing when there is none."""
    return F.regexp_substr(col(s), F.lit(pattern))


def str_extract_all(s, pattern: str) -> Column:
    return F.regexp_extract_all(col(s), F.lit(pattern), 0)


def str_replace(s, pattern: str, replacement: str) -> Column:
    """Replace the first match only."""
    x = col(s)
    pos = F.regexp_instr(x, F.lit(pattern))
    m = F.regexp_substr(x, F.lit(pattern))
    return F.when((pos > 0) & m.isNotNull(),
                  F.overlay(x, F.lit(replacement), pos, F.char_length(m))).otherwise(x)


def str_replace_all(s, pattern: str, replacement: str) -> Column:
    return F.regexp_replace(col(s), pattern, replacement)


def str_split(s, pattern: str) -> Column:
    return F.split(col(s), pattern)


def str_trim(s) -> Column:
    """Strip all leading and trailing Unicode white space."""
    return F.regexp_replace(col(s), f"^{WS}+|{WS}+$", "")


def str_squish(s) -> Column:
    """Trim and collapse inner runs of white space to one space."""
    return str_trim(F.regexp_replace(col(s), f"{WS}+", " "))


def str_c(*parts, sep: str = "") -> Column:
    """Concatenate; any missing part gives a missing result."""
    cols = [col(p) if not isinstance(p, Column) else p for p in parts]
    if sep:
        inter = []
        for i, c in enumerate(cols):
            if i:
                inter.append(F.lit(sep))
            inter.append(c)
        cols = inter
    return F.concat(*cols)


def paste(*parts, sep: str = " ") -> Column:
    """Concatenate, printing a missing part as 'NA'."""
    return F.concat_ws(sep, *[F.coalesce(col(p).cast("string"), F.lit("NA")) for p in parts])


def str_sub(s, start: int, end: int) -> Column:
    """Substring from ``start`` to ``end``, 1-based and inclusive."""
    return F.substring(col(s), start, end - start + 1)


def word_count(s) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.regexp_count(col(s), F.lit(r"[^\s\p{Z}]+"))
