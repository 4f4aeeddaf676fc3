"""Removing passages of three lines that an earlier document already has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          window: int = WINDOW) -> DataFrame:
    """Remove later occurrences of every run of ``window`` lines found before.

    Every run of ``window`` consecutive lines (split at ``\\n``) is hashed. Of
    equal runs, the one in the smallest (id, text, position) stays whole; the
    lines of all others are removed, overlapping runs merged. Returns ``row``
    (the input columns), ``n_lines``, ``n_removed`` and ``kept_text``.

    Rows with the same id and the same text are one document: each gets the
    same result. A document with fewer lines than a window keeps them all, and
    so does a run of blank lines. A null text stays null, with 0 lines. A null
    id sorts before all others.
    """
    lines = F.split(F.col("row")[text], "\n")
    size = F.coalesce(F.size(F.split(F.col("row")[text], "\n")), F.lit(0))
    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                         F.col(f"`{doc_id}`").alias("id"), F.xxhash64(F.col(f"`{text}`")).alias("version"))
    run = lambda i: [F.get("lines", i + k) for k in range(window)]
    # Two 64-bit hashes, so that no two runs of even a very large corpus meet by chance.
    digest = lambda i: F.struct(F.xxhash64(*run(i)).alias("h1"), F.xxhash64(F.lit(window), *run(i)[::-1]).alias("h2"),
                                i.alias("at"), F.concat(*run(i)).rlike("\\S").alias("some"))
    split = source.select("id", "version", lines.alias("lines")).where(F.size("lines") >= window)
    runs = (split.select("id", "version", F.explode(F.transform(F.sequence(F.lit(0), F.size("lines") - window), digest)).alias("w"))
            .where("w.some").select("id", "version", "w.h1", "w.h2", "w.at"))
    first = (runs.groupBy("h1", "h2").agg(F.min(F.struct("id", "version", "at")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("h1", "h2", "first"))
    later = (runs.join(first, ["h1", "h2"])
             .withColumn("same", F.col("id").eqNullSafe(F.col("first.id")) & (F.col("version") == F.col("first.version")))
             .where(~F.col("same") | (F.col("at") != F.col("first.at"))))
    # A run that overlaps the first one in the same text leaves the first one whole.
    begin = F.when(F.col("same"), F.greatest("at", F.col("first.at") + window)).otherwise(F.col("at"))
    covered = (later.select("id", "version", F.explode(F.sequence(begin, F.col("at") + window - 1)).alias("line"))
               .groupBy("id", "version").agg(F.collect_set("line").alias("gone"))
               .select(F.col("id").alias("gone_id"), F.col("version").alias("gone_version"), "gone"))
    match = F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("version") == F.col("gone_version"))
    joined = source.join(covered.hint("shuffle_hash"), match, "left")
    kept = F.when(F.col("gone").isNull(), F.col("row")[text]).otherwise(F.array_join(
        F.filter(F.transform(lines, lambda x, i: F.when(~F.array_contains("gone", i), x)), lambda x: x.isNotNull()), "\n"))
    return joined.select("row", size.cast("long").alias("n_lines"),
                         F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"), kept.alias("kept_text"))
