"""Delimited text files with declared columns, where damaged records are set aside."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import scratch_path


class Imported(NamedTuple):
    """``rejects`` has ``source_file``, ``record`` (its text) and ``reason`` of each record that is not in ``rows``."""
    rows: DataFrame
    rejects: DataFrame


def import_delimited(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType | str, missing: Sequence[str] = ("NA", ""),
                     delimiter: str = ",", header: bool = False, line_end: str = "\n", out_dir: str | None = None) -> Imported:
    """Read files as one table with the given names and types, and write it and its rejects to ``out_dir``.

    Fields may be quoted; a quoted field may hold delimiters, line breaks and
    doubled quotes, and keeps its outer spaces. ``line_end`` stands behind each
    record. A field that is exactly one of
    ``missing`` is null. A record is damaged if it has too few or too many
    fields, or one that its column's type can't hold. Since a line break may
    stand inside a field, each file is read by one task; deliver large tables
    as many files.
    """
    fields = (schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)).fields
    out = out_dir or scratch_path(spark, "imported")
    texts = T.StructType([T.StructField(f"f{k}", T.StringType()) for k in range(len(fields))] + [T.StructField("damaged", T.StringType())])
    raw = (spark.read.schema(texts).options(
        sep=delimiter, lineSep=line_end, header=header, multiLine=True, quote='"', escape='"', mode="PERMISSIVE", columnNameOfCorruptRecord="damaged",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, maxCharsPerColumn=-1, columnPruning=False)
        .csv(paths if isinstance(paths, str) else list(paths)).withColumn("source_file", F.col("_metadata.file_name")))
    given = {f"f{k}": F.when(~F.col(f"f{k}").isin(*missing), F.col(f"f{k}")) for k in range(len(fields))}
    typed = {f"v{k}": F.col(f"f{k}").try_cast(f.dataType) for k, f in enumerate(fields)}
    misfit = F.concat_ws(", ", *[F.when(F.col(f"f{k}").isNotNull() & F.col(f"v{k}").isNull(), F.lit(f.name)) for k, f in enumerate(fields)])
    reason = F.when(F.col("damaged").isNotNull(), "number of fields").when(misfit != "", F.concat(F.lit("type of "), misfit))
    record = F.coalesce("damaged", F.to_csv(F.struct(*[F.col(f"f{k}") for k in range(len(fields))])))
    judged = raw.withColumns(given).withColumns(typed).withColumns({"reason": reason, "record": record})
    judged.select((F.col("reason").isNull()).alias("good"), "source_file", "reason", F.when(F.col("reason").isNotNull(), F.col("record")).alias("record"),
                  *typed).write.mode("overwrite").partitionBy("good").parquet(out)
    stored = spark.read.schema(T.StructType([T.StructField("good", T.BooleanType()), *[T.StructField(c, T.StringType()) for c in ("source_file", "reason", "record")],
                                             *[T.StructField(f"v{k}", f.dataType) for k, f in enumerate(fields)]])).parquet(out)
    return Imported(stored.where("good").select(*[F.col(f"v{k}").alias(f.name) for k, f in enumerate(fields)]),
                    stored.where("not good").select("source_file", "record", "reason"))
