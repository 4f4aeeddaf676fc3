"""Streaming analyses of the flight and inspection feeds.

Both read the delivered files as a stream (a file or a folder of files),
checkpoint their progress under the shared checkpoint folder, and write
their results as tables, so a stopped query resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import date_from_parts, parse_mdy
from tessera.sources.ingest import FLIGHT_KEY, FLIGHTS_SCHEMA, INSPECTIONS_SCHEMA, validate_flights
from tessera.streaming.current import _is_dir, merge_latest, read_current


def read_stream(spark: SparkSession, schema, source: str, max_files: int | None = None) -> DataFrame:
    """Stream Parquet files with a declared schema from a folder, or one named file in its folder."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, source):
        return reader.parquet(source)
    folder, name = source.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_available(query) -> None:
    """Wait for a query that stops by itself, and raise what it failed with."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_current_flights(spark: SparkSession, source: str, target: str, checkpoint: str,
                           daily: str | None = None, exclude_invalid: bool = True,
                           max_files: int | None = None) -> None:
    """Merge every delivered flight record into ``target`` (current versions,
    partitioned by flight month) and, if ``daily`` is given, refresh the
    per-origin daily counts of the months each batch touched.

    Processes all files available now and stops; rerunning with the same
    checkpoint picks up only new files.
    """
    raw = read_stream(spark, FLIGHTS_SCHEMA, source, max_files)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        v = validate_flights(batch)
        if exclude_invalid:
            v = v.where("valid")
        v = v.drop("valid", "reason").withColumn("flight_month", F.col("year") * 100 + F.col("month"))
        touched = merge_latest(spark, v, target, FLIGHT_KEY, "loaded_at", "flight_month", batch_id)
        if daily and touched:
            cur = read_current(spark, target, "flight_month", touched)
            agg = cur.groupBy("flight_month", "origin", date_from_parts("year", "month", "day").alias("flight_date")).agg(
                F.count("*").alias("flights"), F.count_if(F.col("dep_time").isNull()).alias("cancelled"),
                F.avg("dep_delay").alias("mean_dep_delay"))
            agg.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("flight_month").parquet(daily)

    q = raw.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_available(q)


def current_flights_table(spark: SparkSession, target: str) -> DataFrame:
    """The current flights, with the number of versions delivered of each; no rows if none was delivered."""
    t = read_current(spark, target, "flight_month")
    cols = [f.name for f in FLIGHTS_SCHEMA.fields]
    if t is None:
        return spark.createDataFrame([], FLIGHTS_SCHEMA).withColumn("versions", F.lit(0).cast("long"))
    return t.select(*cols, F.size("seen_versions").cast("long").alias("versions"))


def daily_origin_table(spark: SparkSession, daily: str) -> DataFrame:
    schema = "flight_month int, origin string, flight_date date, flights long, cancelled long, mean_dep_delay double"
    if not _is_dir(spark, daily):
        return spark.createDataFrame([], schema).drop("flight_month")
    return spark.read.schema(schema).parquet(daily).select("origin", F.col("flight_date").cast("date"), "flights", "cancelled", "mean_dep_delay")


def stream_inspection_results(spark: SparkSession, source: str, out: str, checkpoint: str,
                              max_files: int | None = None) -> None:
    """Count results per year, each inspection_id once across all batches.

    Deduplication keeps the ids seen so far in the stream's state store;
    the running counts are rewritten as a small table after every batch.
    """
    raw = read_stream(spark, INSPECTIONS_SCHEMA, source, max_files)
    dated = raw.dropDuplicates(["inspection_id"]).withColumn("date", parse_mdy("inspection_date")) \
        .where(F.col("date").isNotNull())
    counts = dated.groupBy(F.year("date").alias("year"), "results").agg(F.count("*").alias("inspections"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    q = counts.writeStream.outputMode("complete").foreachBatch(on_batch) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_available(q)


def inspection_results_table(spark: SparkSession, out: str) -> DataFrame:
    t = spark.read.parquet(out)
    tot = t.groupBy("year").agg(F.sum("inspections").alias("__tot"))
    return t.join(tot, "year").select(F.col("year").cast("int"), "results", F.col("inspections").cast("long"),
                                      (F.col("inspections") / F.col("__tot")).alias("share"))
