"""Keeping the current version of every record as deliveries arrive.

``merge_latest`` is an upsert (a MERGE keyed by the natural key, won by the
greatest version timestamp). Nothing that a reader may use is ever changed:
a batch writes the partitions that it touches to a new folder, and then a
list of which folder holds which partition. Readers take the newest complete
list. A job that stops anywhere in between leaves the table as it was, and
its batch is merged again after the restart, with the same result.

Folders that no list names any more stay until someone removes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.verbs import latest_per_key


def _file_system(spark: SparkSession, path: str) -> tuple:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def places(spark: SparkSession, target: str, before: int | None = None) -> dict:
    """Which batch's folder holds each partition, by the newest complete list (of a batch below ``before``)."""
    lists = f"{target}/lists"
    if not _is_dir(spark, lists):
        return {}
    fs, hpath = _file_system(spark, lists)
    done = [int(s.getPath().getName()) for s in fs.listStatus(hpath) if _complete(spark, str(s.getPath()))]
    done = [b for b in done if before is None or b < before]
    return {r["part"]: r["batch"] for r in spark.read.parquet(f"{lists}/{max(done)}").collect()} if done else {}


def _complete(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, f"{path}/_SUCCESS")
    return fs.exists(hpath)


def read_current(spark: SparkSession, target: str, partition: str, parts: Sequence | None = None, before: int | None = None) -> DataFrame | None:
    """The table as the newest complete list has it, or some of its partitions; None if there is nothing yet."""
    found = {p: b for p, b in places(spark, target, before).items() if parts is None or p in parts}
    frames = [spark.read.option("basePath", f"{target}/data/{batch}").parquet(
        *[f"{target}/data/{batch}/{partition}={p}" for p, b in sorted(found.items()) if b == batch]) for batch in sorted(set(found.values()))]
    out = None
    for frame in frames:
        out = frame if out is None else out.unionByName(frame)
    return out


def merge_latest(spark: SparkSession, batch: DataFrame, target: str, key: Sequence[str], version: str,
                 partition: str, batch_id: int) -> list:
    """Merge a batch into the target table; returns the partition values rewritten.

    The target keeps, per key, the row with the greatest ``version`` and the
    array of distinct versions seen (``seen_versions``). ``batch_id`` rises
    from batch to batch; a repeated one replaces what it wrote before.
    """
    key = list(key)
    b = batch.withColumn("seen_versions", F.array(F.col(version)))
    touched = [r[0] for r in b.select(partition).distinct().collect()]
    if not touched:
        return []
    old = read_current(spark, target, partition, touched, before=batch_id)
    both = b if old is None else old.select(*b.columns).unionByName(b)
    seen = both.groupBy(*key).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen_versions")))).alias("__seen"))
    latest = latest_per_key(both.drop("seen_versions"), key, version)
    merged = latest.join(seen, key).withColumnRenamed("__seen", "seen_versions")
    merged.write.mode("overwrite").partitionBy(partition).parquet(f"{target}/data/{batch_id}")
    switch(spark, target, places(spark, target, batch_id) | dict.fromkeys(touched, batch_id), batch_id)
    return touched


def switch(spark: SparkSession, target: str, where: dict, batch_id: int) -> None:
    """Make ``where`` (partition to batch) the table that readers see."""
    rows = spark.createDataFrame([(int(p), int(b)) for p, b in where.items()], "part long, batch long")
    rows.coalesce(1).write.mode("overwrite").parquet(f"{target}/lists/{batch_id}")
