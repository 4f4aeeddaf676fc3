"""The feed jobs as named analyses over a folder of tables.

Each run writes into a fresh folder under the session's checkpoint root
(``spark.checkpoint.dir``), which is shared storage on a cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import scratch_path
from tessera.streaming import feeds


def flights_upsert_current(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Current-flights table built by merging the delivered records, restartable."""
    work = work_dir or scratch_path(spark, "flights-current")
    feeds.stream_current_flights(spark, f"{data_dir.rstrip('/')}/flights.parquet", f"{work}/current", f"{work}/_checkpoint")
    return feeds.current_flights_table(spark, f"{work}/current")


def flights_stream_daily_origin(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-origin, per-day departures and mean delay from the flight stream, corrections applied."""
    work = work_dir or scratch_path(spark, "flights-daily")
    feeds.stream_current_flights(spark, f"{data_dir.rstrip('/')}/flights.parquet", f"{work}/current",
                                 f"{work}/_checkpoint", daily=f"{work}/daily", exclude_invalid=False)
    return feeds.daily_origin_table(spark, f"{work}/daily")


def inspections_stream_result_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Streaming counts of inspection results per year, each inspection once."""
    work = work_dir or scratch_path(spark, "inspection-results")
    feeds.stream_inspection_results(spark, f"{data_dir.rstrip('/')}/inspections.parquet", f"{work}/counts", f"{work}/_checkpoint")
    return feeds.inspection_results_table(spark, f"{work}/counts")


FLIGHTS_STREAM_DAILY_ORIGIN_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE (upper(trim(carrier)) AS carrier),
           row_number() OVER (PARTITION BY year, month, day, upper(trim(carrier)), flight, origin ORDER BY loaded_at DESC) AS rn
    FROM flights) WHERE rn = 1)
SELECT origin, make_date(year, month, day) AS flight_date, count(*) AS flights,
       count(*) FILTER (WHERE dep_time IS NULL) AS cancelled, avg(dep_delay) AS mean_dep_delay
FROM cur GROUP BY 1, 2
"""

INSPECTIONS_STREAM_RESULT_COUNTS_SQL = """
WITH d AS (SELECT inspection_id, any_value(inspection_date) AS inspection_date, any_value(results) AS results
           FROM inspections GROUP BY inspection_id),
p AS (SELECT CAST(year(CASE WHEN regexp_full_match(trim(inspection_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                         THEN try_strptime(trim(inspection_date), '%m/%d/%Y')::DATE END) AS INT) AS year, results FROM d),
c AS (SELECT year, results, count(*) AS inspections FROM p WHERE year IS NOT NULL GROUP BY 1, 2)
SELECT year, results, inspections, inspections / sum(inspections) OVER (PARTITION BY year) AS share FROM c
"""

FLIGHTS_UPSERT_CURRENT_SQL = """
WITH f AS (SELECT * REPLACE (upper(trim(carrier)) AS carrier) FROM flights
           WHERE try_cast(make_date(year, month, day) AS DATE) IS NOT NULL
             AND NOT (coalesce(NOT (sched_dep_time BETWEEN 0 AND 2400 AND sched_dep_time % 100 < 60), false)
                   OR coalesce(NOT (sched_arr_time BETWEEN 0 AND 2400 AND sched_arr_time % 100 < 60), false)
                   OR coalesce(NOT (dep_time BETWEEN 0 AND 2400 AND dep_time % 100 < 60), false)
                   OR coalesce(NOT (arr_time BETWEEN 0 AND 2400 AND arr_time % 100 < 60), false))
             AND origin <> dest AND coalesce(length(carrier), 0) > 0 AND NOT coalesce(distance <= 0, false)),
v AS (SELECT year, month, day, carrier, flight, origin, count(DISTINCT loaded_at) AS versions FROM f GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY year, month, day, carrier, flight, origin ORDER BY loaded_at DESC) AS rn FROM f)
SELECT r.year, r.month, r.day, dep_time, sched_dep_time, dep_delay, arr_time, sched_arr_time, arr_delay, r.carrier, r.flight,
       tailnum, r.origin, dest, air_time, distance, hour, minute, time_hour, loaded_at, versions
FROM r JOIN v USING (year, month, day, carrier, flight, origin) WHERE rn = 1
"""
