"""File and database sources: CSV with missing-value markers, header repair,
row validation, many files at once, JDBC tables and queries, literal and
sequence tables."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import parse_decimal


def csv_scan(spark: SparkSession, path: str | list[str], schema: T.StructType | str | None = None,
             na: str = "NA") -> DataFrame:
    """Headed CSV; empty cells and ``na`` are missing. Pass a schema at scale
    (inference reads the data twice)."""
    r = spark.read.option("header", True).option("nullValue", na).option("emptyValue", None)
    r = r.schema(schema) if schema is not None else r.option("inferSchema", True)
    return r.csv(path)


def csv_scan_named(spark: SparkSession, path: str, names: Sequence[str], header: bool = False,
                   trim: bool = True, na: str = "NA") -> DataFrame:
    """CSV whose columns get the given names (replacing a header if present); cells trimmed, empty ones and ``na`` missing."""
    r = spark.read.option("header", header).option("inferSchema", True).option("nullValue", na) \
        .option("ignoreLeadingWhiteSpace", trim).option("ignoreTrailingWhiteSpace", trim)
    df = r.csv(path)
    if len(df.columns) != len(names):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)


def csv_scan_valid_rows(spark: SparkSession, path: str, numeric: Sequence[str]) -> DataFrame:
    """Read every column as text, parse ``numeric`` columns as doubles, and keep
    only rows where all of them parse (independent of column pruning)."""
    df = spark.read.option("header", True).csv(path)
    parsed = df.withColumns({c: parse_decimal(c) for c in numeric})
    return parsed.na.drop(subset=list(numeric))


def csv_scan_many(spark: SparkSession, paths: Sequence[str], schema: T.StructType | str | None = None) -> DataFrame:
    """One table from many CSV files, with the source file name of each row."""
    return csv_scan(spark, list(paths), schema).withColumn("source_file", F.col("_metadata.file_name"))


def repair_names(names: Sequence[str], syntactic: bool = False) -> list[str]:
    """Unique header names: repeats become ``name_<position>`` (1-based); with
    ``syntactic`` non-alphanumerics become underscores (dots would mean field access)."""
    base = [re.sub(r"[^0-9A-Za-z_]", "_", n) if syntactic else n for n in names]
    counts = {n: base.count(n) for n in base}
    return [f"{n}_{i + 1}" if counts[n] > 1 else n for i, n in enumerate(base)]


def clean_names(names: Sequence[str]) -> list[str]:
    """Unique snake_case names."""
    out = []
    for n in names:
        s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", n)
        s = re.sub(r"[^0-9a-zA-Z]+", "_", s).strip("_").lower() or "x"
        if s[0].isdigit():
            s = "x" + s
        out.append(s)
    seen: dict[str, int] = {}
    res = []
    for s in out:
        seen[s] = seen.get(s, 0) + 1
        res.append(s if out.count(s) == 1 else f"{s}_{seen[s]}")
    return res


def with_clean_names(df: DataFrame) -> DataFrame:
    return df.toDF(*clean_names(df.columns))


def jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               partitions: int = 8) -> DataFrame:
    """Read a database table, split into parallel range reads when a numeric partition column is given."""
    r = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    if partition_column:
        r = r.option("partitionColumn", partition_column).option("lowerBound", lower) \
            .option("upperBound", upper).option("numPartitions", partitions)
    return r.load()


def jdbc_list_tables(spark: SparkSession, url: str, properties: dict | None = None,
                     catalog_query: str = "SELECT table_name FROM information_schema.tables") -> DataFrame:
    """Table names from the database's own catalog."""
    return jdbc_query(spark, url, catalog_query, properties)


def jdbc_query(spark: SparkSession, url: str, query: str, properties: dict | None = None) -> DataFrame:
    """Run a query inside the database and fetch its rows (filters and joins execute there)."""
    r = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    return r.load()


def inline_table(spark: SparkSession, rows: Sequence[tuple], schema: str | T.StructType) -> DataFrame:
    """A small lookup table from literal rows."""
    return spark.createDataFrame(list(rows), schema)


def sequence_table(spark: SparkSession, kind: str, start: float, stop: float, n: int | None = None,
                   step: float | None = None, name: str = "value") -> DataFrame:
    """Integer ranges ('int'), linear ('linear') and logarithmic ('log') grids as one-column tables."""
    if kind == "int":
        return spark.range(int(start), int(stop) + 1, int(step or 1)).select(F.col("id").alias(name))
    if n is None or n < 2:
        raise ValueError("grids need n >= 2")
    i = F.col("id").cast("double")
    if kind == "linear":
        return spark.range(n).select((F.lit(float(start)) + i * (float(stop) - float(start)) / (n - 1)).alias(name))
    if kind == "log":
        return spark.range(n).select(F.pow(F.lit(10.0), F.lit(float(start)) + i * (float(stop) - float(start)) / (n - 1)).alias(name))
    raise ValueError(f"unknown sequence kind {kind!r}")


def repeat_values(df: DataFrame, column: str, times: int) -> DataFrame:
    """Each row repeated ``times`` times."""
    return df.withColumn("__rep", F.explode(F.sequence(F.lit(1), F.lit(times)))).drop("__rep")
