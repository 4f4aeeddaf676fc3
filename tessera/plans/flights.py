"""Flight-status analyses.

The feed delivers re-sent corrections, so most analyses start from the
*current* flights: carrier trimmed and upper-cased, and for each natural key
(year, month, day, carrier, flight, origin) only the version with the latest
``loaded_at``. Airports and airlines are small fixed dimensions; Spark's
size-checked broadcast joins them without shuffling the flights.

Each ``*_SQL`` constant is an equivalent DuckDB query over the same tables,
used by the tests as a reference answer.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import dates as D
from tessera.functions.columns import safe_ratio
from tessera.operators import charts, joins, summaries
from tessera.operators.neighbours import with_previous
from tessera.operators.quantiles import exact_quantiles
from tessera.operators.resample import dense_row_index
from tessera.operators.verbs import latest_per_key
from tessera.sources.tables import read_table

NATURAL_KEY = ["year", "month", "day", "carrier", "flight", "origin"]


def normalise_carrier(flights: DataFrame) -> DataFrame:
    return flights.withColumn("carrier", F.upper(F.trim("carrier")))


def load_current(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Latest version of every flight, carrier normalised: the natural key, ``loaded_at`` and ``columns``.

    Finding the latest version packs a row's columns into one value, so Spark
    can't leave out unused ones by itself.
    """
    flights = read_table(spark, data_dir, "flights").select(*NATURAL_KEY, "loaded_at", *columns)
    return latest_per_key(normalise_carrier(flights), NATURAL_KEY, "loaded_at")


CURRENT_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE (upper(trim(carrier)) AS carrier),
           row_number() OVER (PARTITION BY year, month, day, upper(trim(carrier)), flight, origin
                              ORDER BY loaded_at DESC) AS rn
    FROM flights) WHERE rn = 1)
"""


# ---------------------------------------------------------------- monthly means
def monthly_delay_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure and arrival delay per month, ranked to show the worst month."""
    m = load_current(spark, data_dir, "dep_delay", "arr_delay").groupBy("month").agg(
        F.count("*").alias("flights"), F.avg("dep_delay").alias("dep_mean"), F.avg("arr_delay").alias("arr_mean"))
    # At most twelve aggregated rows: an unpartitioned window here is bounded.
    return (m.withColumn("dep_rank", F.rank().over(Window.orderBy(F.col("dep_mean").desc_nulls_last())))
             .withColumn("arr_rank", F.rank().over(Window.orderBy(F.col("arr_mean").desc_nulls_last())))
             .select("month", "flights", "dep_mean", "arr_mean",
                     F.col("dep_rank").cast("int"), F.col("arr_rank").cast("int")))


MONTHLY_DELAY_MEANS_SQL = f"""
WITH {CURRENT_CTE}, m AS (
  SELECT month, count(*) AS flights, avg(dep_delay) AS dep_mean, avg(arr_delay) AS arr_mean FROM cur GROUP BY month)
SELECT month, flights, dep_mean, arr_mean,
       CAST(rank() OVER (ORDER BY dep_mean DESC NULLS LAST) AS INT) AS dep_rank,
       CAST(rank() OVER (ORDER BY arr_mean DESC NULLS LAST) AS INT) AS arr_rank
FROM m
"""


# ---------------------------------------------------------------- airport shares
def airport_delay_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of delayed departures per origin and late arrivals per destination.

    One scan emits both roles per flight, so a single aggregation covers them.
    """
    cur = load_current(spark, data_dir, "dest", "dep_delay", "arr_delay")
    roles = F.explode(F.array(
        F.struct(F.lit("origin").alias("role"), F.col("origin").alias("airport"), (F.col("dep_delay") > 0).alias("late")),
        F.struct(F.lit("dest").alias("role"), F.col("dest").alias("airport"), (F.col("arr_delay") > 0).alias("late")),
    )).alias("r")
    g = cur.select(roles).select("r.*").groupBy("role", "airport").agg(
        F.count("*").alias("flights"), F.count_if("late").alias("delayed"))
    ap = read_table(spark, data_dir, "airports").select(F.col("faa").alias("airport"), F.col("name").alias("airport_name"))
    return (g.join(ap, "airport", "left")
             .select("role", "airport", "airport_name", "flights", "delayed",
                     (F.col("delayed") / F.col("flights")).alias("share")))


AIRPORT_DELAY_SHARES_SQL = f"""
WITH {CURRENT_CTE}, r AS (
  SELECT 'origin' AS role, origin AS airport, dep_delay > 0 AS late FROM cur
  UNION ALL SELECT 'dest', dest, arr_delay > 0 FROM cur)
SELECT role, airport, a.name AS airport_name, count(*) AS flights, count(*) FILTER (WHERE late) AS delayed,
       count(*) FILTER (WHERE late) / count(*) AS share
FROM r LEFT JOIN airports a ON a.faa = r.airport GROUP BY role, airport, a.name
"""


# ---------------------------------------------------------------- join audit
def flight_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What inner, left, right and full joins of flights to airports on destination return."""
    return joins.join_audit(load_current(spark, data_dir, "dest"), read_table(spark, data_dir, "airports"), "dest", "faa")


FLIGHT_JOIN_AUDIT_SQL = f"""
WITH {CURRENT_CTE},
m AS (SELECT count(*) AS matched FROM cur JOIN airports a ON cur.dest = a.faa),
l AS (SELECT count(*) AS left_only FROM cur WHERE NOT EXISTS (SELECT 1 FROM airports a WHERE a.faa = cur.dest)),
r AS (SELECT count(*) AS right_only FROM airports a WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.dest = a.faa)),
t AS (SELECT * FROM m, l, r)
SELECT j AS join_type,
       CASE j WHEN 'inner' THEN matched WHEN 'left' THEN matched + left_only
              WHEN 'right' THEN matched + right_only ELSE matched + left_only + right_only END AS total_rows,
       matched AS matched_rows, left_only, right_only
FROM t, (VALUES ('inner'), ('left'), ('right'), ('full')) v(j)
"""


# ---------------------------------------------------------------- plane coverage
def flight_plane_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail numbers flown against the plane register, by true anti joins."""
    cur = load_current(spark, data_dir, "tailnum").select("tailnum")
    planes = read_table(spark, data_dir, "planes").select("tailnum")
    cov = joins.key_coverage(cur, planes, "tailnum", "tailnum")
    rows = cur.join(planes.withColumn("__reg", F.lit(True)), "tailnum", "left").agg(
        F.count_if(F.col("tailnum").isNotNull() & F.col("__reg").isNull()).alias("unmatched_rows"),
        F.count_if(F.col("tailnum").isNull()).alias("null_tailnum_rows"))
    return cov.crossJoin(rows).select(
        F.col("left_keys").alias("flown_tailnums"), F.col("right_keys").alias("registered_tailnums"),
        F.col("left_unmatched").alias("unmatched_tailnums"), F.col("right_unmatched").alias("unused_planes"),
        "distinct_gap", "unmatched_rows", "null_tailnum_rows")


FLIGHT_PLANE_COVERAGE_SQL = f"""
WITH {CURRENT_CTE}
SELECT (SELECT count(DISTINCT tailnum) FROM cur) AS flown_tailnums,
       (SELECT count(DISTINCT tailnum) FROM planes) AS registered_tailnums,
       (SELECT count(DISTINCT tailnum) FROM cur WHERE tailnum IS NOT NULL AND tailnum NOT IN (SELECT tailnum FROM planes)) AS unmatched_tailnums,
       (SELECT count(DISTINCT tailnum) FROM planes WHERE tailnum NOT IN (SELECT tailnum FROM cur WHERE tailnum IS NOT NULL)) AS unused_planes,
       (SELECT count(DISTINCT tailnum) FROM cur) - (SELECT count(DISTINCT tailnum) FROM planes) AS distinct_gap,
       (SELECT count(*) FROM cur WHERE tailnum IS NOT NULL AND tailnum NOT IN (SELECT tailnum FROM planes)) AS unmatched_rows,
       (SELECT count(*) FROM cur WHERE tailnum IS NULL) AS null_tailnum_rows
"""


# ---------------------------------------------------------------- carrier summary
def carrier_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airline: flights, cancellations, mean delays, on-time share, exact median delay."""
    cur = load_current(spark, data_dir, "dep_time", "dep_delay", "arr_delay")
    basic = cur.groupBy("carrier").agg(
        F.count("*").alias("flights"), F.count_if(F.col("dep_time").isNull()).alias("cancelled"),
        F.avg("dep_delay").alias("mean_dep_delay"), F.avg("arr_delay").alias("mean_arr_delay"),
        (F.count_if(F.col("arr_delay") <= 0) / F.count("*")).alias("on_time_share"))
    med = exact_quantiles(cur, "arr_delay", [0.5], ["carrier"], names=["median_arr_delay"]).drop("n")
    names = read_table(spark, data_dir, "airlines").select("carrier", F.trim("name").alias("name"))
    return (basic.join(med, "carrier", "left").join(names, "carrier", "left")
            .select("carrier", "name", "flights", "cancelled", "mean_dep_delay", "mean_arr_delay",
                    "on_time_share", "median_arr_delay"))


CARRIER_DELAY_SUMMARY_SQL = f"""
WITH {CURRENT_CTE}
SELECT c.carrier, trim(a.name) AS name, count(*) AS flights, count(*) FILTER (WHERE dep_time IS NULL) AS cancelled,
       avg(dep_delay) AS mean_dep_delay, avg(arr_delay) AS mean_arr_delay,
       count(*) FILTER (WHERE arr_delay <= 0) / count(*) AS on_time_share,
       quantile_cont(arr_delay, 0.5) AS median_arr_delay
FROM cur c LEFT JOIN airlines a ON a.carrier = c.carrier GROUP BY c.carrier, a.name
"""


# ---------------------------------------------------------------- timestamps
def flight_departure_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled, actual and clock departure timestamps, arrival timestamp and block minutes."""
    cur = load_current(spark, data_dir, "sched_dep_time", "dep_time", "arr_time", "dep_delay")
    midnight = F.try_make_timestamp_ntz("year", "month", "day", F.lit(0), F.lit(0), F.lit(0))
    sched_dep = F.timestamp_add("MINUTE", D.clock_minutes("sched_dep_time"), midnight)
    dep_ts = D.add_minutes(sched_dep, F.col("dep_delay"))
    clock_dep = F.timestamp_add("MINUTE", D.clock_minutes("dep_time"), midnight)
    dm, am = D.clock_minutes("dep_time"), D.clock_minutes("arr_time")
    block = F.when(am - dm < 0, am - dm + 1440).otherwise(am - dm)
    arr_ts = F.timestamp_add("MINUTE", block, dep_ts)
    return cur.select(*NATURAL_KEY, sched_dep.alias("sched_dep"), dep_ts.alias("dep_ts"),
                      clock_dep.alias("clock_dep"), arr_ts.alias("arr_ts"),
                      F.when(arr_ts.isNotNull(), block.cast("double")).alias("block_minutes"))


def _clock_sql(t: str) -> str:
    return f"(CASE WHEN {t} BETWEEN 0 AND 2400 AND {t} % 100 < 60 THEN ({t} // 100) * 60 + {t} % 100 END)"


FLIGHT_DEPARTURE_TIMESTAMPS_SQL = f"""
WITH {CURRENT_CTE}, b AS (
  SELECT *, CAST(make_date(year, month, day) AS TIMESTAMP) AS midnight,
         {_clock_sql('sched_dep_time')} AS sm, {_clock_sql('dep_time')} AS dm, {_clock_sql('arr_time')} AS am FROM cur),
c AS (SELECT *, midnight + to_minutes(sm) AS sched_dep,
             CASE WHEN am - dm < 0 THEN am - dm + 1440 ELSE am - dm END AS blk FROM b),
d AS (SELECT *, sched_dep + to_microseconds(CAST(round(dep_delay * 60000000) AS BIGINT)) AS dep_ts FROM c)
SELECT year, month, day, carrier, flight, origin, sched_dep, dep_ts, midnight + to_minutes(dm) AS clock_dep,
       dep_ts + to_minutes(blk) AS arr_ts, CASE WHEN dep_ts IS NOT NULL THEN CAST(blk AS DOUBLE) END AS block_minutes
FROM d
"""


# ---------------------------------------------------------------- weekday profile
def weekday_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay and flights per weekday (Sunday = 1), with distinct weeks."""
    cur = load_current(spark, data_dir, "arr_delay")
    d = D.date_from_parts("year", "month", "day")
    g = cur.select(d.alias("d"), "arr_delay").where(F.col("d").isNotNull()).groupBy(D.weekday("d").alias("weekday")).agg(
        F.count("*").alias("flights"), F.avg("arr_delay").alias("mean_arr_delay"),
        F.count_distinct(D.floor_week("d")).alias("weeks"))
    labels = F.array(*[F.lit(x) for x in D.WEEKDAY_ABBR])
    return g.select(F.col("weekday").cast("int"), F.element_at(labels, F.col("weekday")).alias("weekday_label"),
                    "flights", "mean_arr_delay", "weeks")


WEEKDAY_DELAY_PROFILE_SQL = f"""
WITH {CURRENT_CTE}, d AS (SELECT make_date(year, month, day) AS d, arr_delay FROM cur)
SELECT CAST(dayofweek(d) + 1 AS INT) AS weekday,
       ['Sun','Mon','Tue','Wed','Thu','Fri','Sat'][dayofweek(d) + 1] AS weekday_label,
       count(*) AS flights, avg(arr_delay) AS mean_arr_delay,
       count(DISTINCT d - CAST(dayofweek(d) AS INTEGER)) AS weeks
FROM d GROUP BY 1, 2
"""


# ---------------------------------------------------------------- plane age
def plane_age_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delays of planes built 2000-2010 flying in March, May or September."""
    cur = load_current(spark, data_dir, "tailnum", "dep_delay", "arr_delay")
    planes = read_table(spark, data_dir, "planes").select("tailnum", "year")
    j = joins.inner_join(cur, planes, "tailnum")
    k = j.filter(F.col("year_y").between(2000, 2010) & F.col("month").isin(3, 5, 9))
    return k.groupBy("year_y", "month").agg(
        F.count("*").alias("flights"), F.count_distinct("tailnum").alias("planes"),
        F.avg("dep_delay").alias("mean_dep_delay"), F.avg("arr_delay").alias("mean_arr_delay"),
        F.count_distinct("year_x").alias("year_x_values"))


PLANE_AGE_DELAY_SQL = f"""
WITH {CURRENT_CTE}
SELECT p.year AS year_y, c.month, count(*) AS flights, count(DISTINCT c.tailnum) AS planes,
       avg(dep_delay) AS mean_dep_delay, avg(arr_delay) AS mean_arr_delay, count(DISTINCT c.year) AS year_x_values
FROM cur c JOIN planes p ON c.tailnum = p.tailnum
WHERE p.year BETWEEN 2000 AND 2010 AND c.month IN (3, 5, 9) GROUP BY p.year, c.month
"""


# ---------------------------------------------------------------- boxplot
def top_carrier_delay_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of departure delay for the five busiest airlines, by half-day."""
    cur = load_current(spark, data_dir, "sched_dep_time", "dep_delay")
    top = joins.semi_join_top_k(cur, "carrier", 5)
    x = top.select("carrier", F.when(F.col("sched_dep_time") > 1200, "afternoon").otherwise("beforenoon").alias("period"),
                   "dep_delay")
    return charts.boxplot_stats(x, "dep_delay", ["carrier", "period"])


TOP_CARRIER_DELAY_BOXPLOT_SQL = f"""
WITH {CURRENT_CTE},
top AS (SELECT carrier FROM cur GROUP BY carrier ORDER BY count(*) DESC, carrier LIMIT 5),
x AS (SELECT carrier, CASE WHEN sched_dep_time > 1200 THEN 'afternoon' ELSE 'beforenoon' END AS period, dep_delay
      FROM cur WHERE carrier IN (SELECT carrier FROM top) AND dep_delay IS NOT NULL),
q AS (SELECT carrier, period, count(*) AS n, quantile_cont(dep_delay, 0.25) AS q1, quantile_cont(dep_delay, 0.5) AS median,
             quantile_cont(dep_delay, 0.75) AS q3 FROM x GROUP BY 1, 2)
SELECT q.carrier, q.period, n, q1, median, q3,
       min(dep_delay) FILTER (WHERE dep_delay >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(dep_delay) FILTER (WHERE dep_delay <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE dep_delay < q1 - 1.5 * (q3 - q1) OR dep_delay > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN x USING (carrier, period) GROUP BY q.carrier, q.period, n, q1, median, q3
"""


# ---------------------------------------------------------------- carrier share
def carrier_flight_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airline's flights and share of all flights, ranked."""
    counts = summaries.count_by(load_current(spark, data_dir), "carrier", name="flights")
    s = summaries.share_of_total(counts, "flights")
    # One row per carrier: a bounded, unpartitioned ranking window.
    return s.withColumn("rank", F.row_number().over(Window.orderBy(F.col("flights").desc(), "carrier")).cast("int"))


CARRIER_FLIGHT_SHARE_SQL = f"""
WITH {CURRENT_CTE}, c AS (SELECT carrier, count(*) AS flights FROM cur GROUP BY carrier)
SELECT carrier, flights, flights / sum(flights) OVER () AS share,
       CAST(row_number() OVER (ORDER BY flights DESC, carrier) AS INT) AS rank FROM c
"""


# ---------------------------------------------------------------- crosstab
def carrier_month_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per airline and month, with zero cells for pairs that never occur."""
    return summaries.crosstab(load_current(spark, data_dir), "carrier", "month", name="flights")


CARRIER_MONTH_CROSSTAB_SQL = f"""
WITH {CURRENT_CTE}
SELECT c.carrier, m.month, count(cur.carrier) AS flights
FROM (SELECT DISTINCT carrier FROM cur) c CROSS JOIN (SELECT DISTINCT month FROM cur) m
LEFT JOIN cur ON cur.carrier = c.carrier AND cur.month = m.month GROUP BY c.carrier, m.month
"""


# ---------------------------------------------------------------- wide table
def carrier_month_delay_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay with one row per airline and one column per month."""
    from tessera.operators.reshape import pivot_mean
    wide = pivot_mean(load_current(spark, data_dir, "arr_delay"), "carrier", "month", "arr_delay", levels=list(range(1, 13)))
    return wide.select("carrier", *[F.col(str(m)).alias(f"m{m:02d}") for m in range(1, 13)])


CARRIER_MONTH_DELAY_WIDE_SQL = f"""
WITH {CURRENT_CTE}
SELECT carrier, {", ".join(f"avg(arr_delay) FILTER (WHERE month = {m}) AS m{m:02d}" for m in range(1, 13))}
FROM cur GROUP BY carrier
"""


# ---------------------------------------------------------------- route distance
EARTH_RADIUS_MILES = 3958.8


def route_distance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distance of every route against the most common reported distance."""
    from tessera.operators.spatial import haversine
    fl = read_table(spark, data_dir, "flights").select("origin", "dest", "distance").where(F.col("origin") != F.col("dest"))
    routes = fl.groupBy("origin", "dest").agg(F.count("*").alias("flights"))
    reported = summaries.mode_by(fl, "distance", ["origin", "dest"], name="reported_miles")
    ap = read_table(spark, data_dir, "airports").select("faa", "lat", "lon")
    o = ap.select(F.col("faa").alias("origin"), F.col("lat").alias("lat1"), F.col("lon").alias("lon1"))
    d = ap.select(F.col("faa").alias("dest"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    r = routes.join(reported, ["origin", "dest"]).join(o, "origin").join(d, "dest")
    gc = haversine("lat1", "lon1", "lat2", "lon2", EARTH_RADIUS_MILES)
    return r.select("origin", "dest", "flights", "reported_miles", gc.alias("great_circle_miles")) \
        .withColumn("abs_diff", F.abs(F.col("great_circle_miles") - F.col("reported_miles")))


ROUTE_DISTANCE_CHECK_SQL = """
WITH f AS (SELECT origin, dest, distance FROM flights WHERE origin <> dest),
r AS (SELECT origin, dest, count(*) AS flights FROM f GROUP BY 1, 2),
m AS (SELECT origin, dest, distance AS reported_miles FROM (
        SELECT origin, dest, distance, row_number() OVER (PARTITION BY origin, dest ORDER BY count(*) DESC, distance) AS rn
        FROM f WHERE distance IS NOT NULL GROUP BY 1, 2, 3) WHERE rn = 1),
g AS (SELECT r.origin, r.dest, flights, reported_miles,
             2 * 3958.8 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) AS great_circle_miles
      FROM r JOIN m USING (origin, dest) JOIN airports a ON a.faa = r.origin JOIN airports b ON b.faa = r.dest)
SELECT *, abs(great_circle_miles - reported_miles) AS abs_diff FROM g
"""


# ---------------------------------------------------------------- SQL search
REGIONAL_ROUTE_SEARCH_SPARK_SQL = """
SELECT upper(trim(f.carrier)) AS carrier, trim(l.name) AS airline, f.dest, a.name AS airport,
       count(*) AS flights, avg(f.arr_delay) AS avg_arr_delay
FROM flights f
JOIN airports a ON f.dest = a.faa
JOIN airlines l ON upper(trim(f.carrier)) = l.carrier
WHERE a.name ILIKE :pattern
GROUP BY upper(trim(f.carrier)), trim(l.name), f.dest, a.name
ORDER BY flights DESC, carrier, dest
"""


def sql_regional_route_search(spark: SparkSession, data_dir: str, pattern: str = "%regional%") -> DataFrame:
    """A parameterised SQL query over the three tables registered as views."""
    from tessera.sources.tables import register_views
    register_views(spark, data_dir, ["flights", "airports", "airlines"])
    return spark.sql(REGIONAL_ROUTE_SEARCH_SPARK_SQL, args={"pattern": pattern})


SQL_REGIONAL_ROUTE_SEARCH_SQL = REGIONAL_ROUTE_SEARCH_SPARK_SQL.replace(":pattern", "'%regional%'")


# ---------------------------------------------------------------- histogram
def arr_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay in 30 equal-width right-closed bins, empty bins included."""
    return charts.histogram(load_current(spark, data_dir, "arr_delay"), "arr_delay", bins=30)


ARR_DELAY_HISTOGRAM_SQL = f"""
WITH {CURRENT_CTE}, v AS (SELECT arr_delay AS x FROM cur WHERE arr_delay IS NOT NULL),
s AS (SELECT min(x) AS lo0, (max(x) - min(x)) / 30 AS w, count(*) AS total FROM v),
b AS (SELECT CASE WHEN w = 0 THEN 1 ELSE LEAST(30, GREATEST(1, CAST(ceil((x - lo0) / w) AS INT))) END AS b0, x, lo0, w FROM v, s),
c AS (SELECT CASE WHEN w > 0 AND b0 > 1 AND x <= lo0 + (b0 - 1) * w THEN b0 - 1
                  WHEN w > 0 AND b0 < 30 AND x > lo0 + b0 * w THEN b0 + 1 ELSE b0 END AS bin FROM b),
k AS (SELECT bin, count(*) AS cnt FROM c GROUP BY bin)
SELECT CAST(g.bin AS INT) AS bin, lo0 + (g.bin - 1) * w AS lo, lo0 + g.bin * w AS hi,
       (lo0 + (g.bin - 1) * w + lo0 + g.bin * w) / 2 AS mid, coalesce(cnt, 0) AS count,
       coalesce(cnt, 0) / (total * w) AS density
FROM s, range(1, 31) g(bin) LEFT JOIN k ON k.bin = g.bin
"""


# ---------------------------------------------------------------- density
def dep_delay_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of departure delay on 512 points, rule-of-thumb bandwidth."""
    return charts.density(load_current(spark, data_dir, "dep_delay"), "dep_delay", n_grid=512)


DEP_DELAY_DENSITY_SQL = f"""
WITH {CURRENT_CTE}, v AS (SELECT dep_delay AS x FROM cur WHERE dep_delay IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS mn, max(x) AS mx,
             0.9 * least(stddev_samp(x), (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) / 1.34) * pow(count(*), -0.2) AS h FROM v),
g AS (SELECT CAST(k AS INT) AS k, mn - 3 * h + (k - 1) * ((mx + 3 * h) - (mn - 3 * h)) / 511 AS gx, n, h FROM s, range(1, 513) t(k))
SELECT k, gx AS x, sum(exp(-0.5 * pow((gx - x) / h, 2)) / sqrt(2 * pi())) / (n * h) AS density, h AS bandwidth
FROM g, v GROUP BY k, gx, n, h
"""


# ---------------------------------------------------------------- approximate stats
def delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median, 90th and 99th percentile of arrival delay per origin."""
    q = summaries.quantiles(load_current(spark, data_dir, "arr_delay"), "arr_delay", [0.5, 0.9, 0.99], ["origin"],
                            names=["p50", "p90", "p99"], approx=True, accuracy=10_000)
    return q.select("origin", F.col("n").cast("long"), "p50", "p90", "p99")


def tailnum_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct aircraft per airline, with exact row counts."""
    fl = normalise_carrier(read_table(spark, data_dir, "flights"))
    return fl.groupBy("carrier").agg(F.count("*").alias("rows"),
                                     F.approx_count_distinct("tailnum", rsd=0.01).cast("long").alias("approx_planes"))


# ---------------------------------------------------------------- sampling
def sampling_distribution_arr_delay(spark: SparkSession, data_dir: str, replicates: int = 10_000,
                                    size: int = 100, seed: int = 2023) -> DataFrame:
    """Means of many random samples (without replacement) of arrival delays.

    Rows get a dense index by the distributed rank kernel; each replicate's
    distinct indices are drawn in parallel from a generator seeded by
    (seed, replicate); the draws are joined to the indexed population.
    """
    from tessera.operators.resample import sampling_distribution
    pop = read_table(spark, data_dir, "flights").where(F.col("arr_delay").isNotNull())
    return sampling_distribution(pop, "arr_delay", replicates=replicates, size=size, seed=seed,
                                 order_cols=["year", "month", "day", "carrier", "flight", "origin", "loaded_at", "arr_delay"],
                                 value_name="sample_mean")


# ---------------------------------------------------------------- planes
def manufacturer_seat_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plane maker (as spelled): seat and build-year statistics."""
    p = read_table(spark, data_dir, "planes")
    return p.groupBy("manufacturer").agg(
        F.count("*").alias("planes"), F.avg("seats").alias("mean_seats"), F.stddev_samp("seats").alias("sd_seats"),
        F.min("seats").alias("min_seats"), F.max("seats").alias("max_seats"), F.avg("year").alias("mean_year"),
        F.count_if(F.col("year").isNull()).alias("missing_year"))


MANUFACTURER_SEAT_STATS_SQL = """
SELECT manufacturer, count(*) AS planes, avg(seats) AS mean_seats, stddev_samp(seats) AS sd_seats,
       min(seats) AS min_seats, max(seats) AS max_seats, avg(year) AS mean_year,
       count(*) FILTER (WHERE year IS NULL) AS missing_year
FROM planes GROUP BY manufacturer
"""


# ---------------------------------------------------------------- flights in order
def departure_delay_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin, how the delay of a departure goes with the delay of the one before it."""
    kept = load_current(spark, data_dir, "sched_dep_time", "dep_delay").where("dep_delay is not null")
    order = ["year", "month", "day", "sched_dep_time", "carrier", "flight"]
    pairs = with_previous(kept.select("origin", *order, "dep_delay"), ["origin"], order, ["dep_delay"]).select(
        "origin", F.col("dep_delay").alias("y"), F.col("previous.dep_delay").alias("x"))
    both = lambda c: F.when(F.col("x").isNotNull(), F.col(c))
    varies = (F.min(both("x")) < F.max(both("x"))) & (F.min(both("y")) < F.max(both("y")))
    return pairs.groupBy("origin").agg(
        F.count("x").alias("pairs"), F.avg(F.when(F.col("x") > 0, F.col("y"))).alias("after_late"),
        F.avg(F.when(F.col("x") <= 0, F.col("y"))).alias("after_on_time"), F.when(varies, F.corr(both("x"), both("y"))).alias("correlation"))


DEPARTURE_DELAY_CARRYOVER_SQL = f"""
WITH {CURRENT_CTE},
p AS (SELECT origin, dep_delay AS y, lag(dep_delay) OVER (PARTITION BY origin ORDER BY year, month, day, sched_dep_time, carrier, flight) AS x
      FROM cur WHERE dep_delay IS NOT NULL)
SELECT origin, count(x) AS pairs, avg(y) FILTER (WHERE x > 0) AS after_late, avg(y) FILTER (WHERE x <= 0) AS after_on_time,
       CASE WHEN min(x) < max(x) AND min(y) FILTER (WHERE x IS NOT NULL) < max(y) FILTER (WHERE x IS NOT NULL) THEN corr(y, x) END AS correlation
FROM p GROUP BY origin
"""


def daily_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and mean arrival delay of every day, with a local smooth and its 95% confidence band."""
    days = load_current(spark, data_dir, "arr_delay").withColumn("flight_date", D.date_from_parts("year", "month", "day")).where(
        "flight_date is not null").groupBy("flight_date").agg(F.count("*").alias("flights"), F.avg("arr_delay").alias("mean_delay"))
    known = days.where("mean_delay is not null").select(F.unix_date("flight_date").alias("x"), "mean_delay").orderBy("x").collect()  # a row for each day
    trend = charts.smooth_series(spark, [r[0] for r in known], [r[1] for r in known])
    return days.join(trend, F.unix_date("flight_date") == F.col("x"), "left").select(
        "flight_date", "flights", "mean_delay", "trend", "std_error", "lower", "upper")


CORRECTED = ["dep_time", "sched_dep_time", "dep_delay", "arr_time", "sched_arr_time", "arr_delay", "tailnum", "dest", "air_time", "distance",
             "hour", "minute", "time_hour"]
MEASURES = ("dep_delay", "arr_delay", "air_time", "distance")


def flight_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the feed, what the latest delivery of a flight changed against the earliest."""
    flights = normalise_carrier(read_table(spark, data_dir, "flights"))
    row = F.struct("loaded_at", *CORRECTED)
    ends = flights.groupBy(*NATURAL_KEY).agg(F.min(row).alias("old"), F.max(row).alias("new")).where("old.loaded_at < new.loaded_at")
    sums = []
    for c in CORRECTED:
        old, new = F.col(f"old.{c}"), F.col(f"new.{c}")
        moved = new - old if c in MEASURES else None
        total = lambda v: F.coalesce(F.sum(v), F.lit(0.0)) if moved is not None else F.lit(None).cast("double")
        sums.append(F.struct(F.lit(c).alias("column_name"), F.count("*").alias("flights"), F.count_if(~old.eqNullSafe(new)).alias("changed"),
                             F.count_if(old.isNull() & new.isNotNull()).alias("filled"), F.count_if(old.isNotNull() & new.isNull()).alias("emptied"),
                             total(moved).alias("net_change"), total(F.abs(moved) if moved is not None else None).alias("abs_change")))
    return ends.agg(F.array(*sums).alias("columns")).select(F.inline("columns"))


FLIGHT_CORRECTION_IMPACT_SQL = """
WITH f AS (SELECT * REPLACE (upper(trim(carrier)) AS carrier) FROM flights),
e AS (SELECT """ + ", ".join(f"arg_min({{'v': {c}}}, loaded_at).v AS old_{c}, arg_max({{'v': {c}}}, loaded_at).v AS new_{c}" for c in CORRECTED) + """
      FROM f GROUP BY year, month, day, carrier, flight, origin HAVING count(DISTINCT loaded_at) > 1)
""" + " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, count(*) AS flights, count(*) FILTER (WHERE old_{c} IS DISTINCT FROM new_{c}) AS changed,
       count(*) FILTER (WHERE old_{c} IS NULL AND new_{c} IS NOT NULL) AS filled, count(*) FILTER (WHERE old_{c} IS NOT NULL AND new_{c} IS NULL) AS emptied,
       {f'coalesce(sum(new_{c} - old_{c}), 0)' if c in MEASURES else 'NULL'}::DOUBLE AS net_change,
       {f'coalesce(sum(abs(new_{c} - old_{c})), 0)' if c in MEASURES else 'NULL'}::DOUBLE AS abs_change
FROM e""" for c in CORRECTED)
