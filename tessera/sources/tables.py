"""Reading the analysis tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Changes whenever a file of the table is added, removed or written again; only the folder's listing is read.

    What was fitted on a table may be reused as long as this stays the same.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(data_dir, name))
    marks = F.xxhash64("path", "length", F.unix_micros("modificationTime")).cast("decimal(20,0)")
    return str(tuple(files.agg(F.count("*"), F.sum(marks)).first()))


def register_views(spark: SparkSession, data_dir: str, names: list[str]) -> None:
    """Register tables as temporary views under their own names, for SQL jobs."""
    for n in names:
        read_table(spark, data_dir, n).createOrReplaceTempView(n)
