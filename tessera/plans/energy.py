"""Utility-use analyses over wide monthly electricity (kWh) and gas (therm) columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import safe_ratio
from tessera.functions.dates import MONTH_ABBR, month_label
from tessera.operators.resample import bootstrap_summary
from tessera.operators.summaries import min_max_scale, top_group
from tessera.sources.tables import read_table

MONTHS = list(range(1, 13))
# Energy content of one kWh and one therm, in megajoules.
MJ_PER_KWH = 3.6
MJ_PER_THERM = 105.5


def energy_monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean kWh and therms for each calendar month in one scan, as a long table."""
    e = read_table(spark, data_dir, "energy_usage")
    aggs = []
    for m in MONTHS:
        aggs += [F.avg(f"kwh_{m}").alias(f"mk{m}"), F.count(f"kwh_{m}").alias(f"nk{m}"),
                 F.avg(f"therm_{m}").alias(f"mt{m}"), F.count(f"therm_{m}").alias(f"nt{m}")]
    wide = e.agg(*aggs)
    rows = [F.struct(F.lit(m).alias("month"), F.col(f"mk{m}").alias("mean_kwh"), F.col(f"nk{m}").alias("kwh_n"),
                     F.col(f"mt{m}").alias("mean_therm"), F.col(f"nt{m}").alias("therm_n")) for m in MONTHS]
    long = wide.select(F.inline(F.array(*rows)))
    return long.select("month", month_label("month").alias("month_label"), "mean_kwh", "kwh_n", "mean_therm", "therm_n")


ENERGY_MONTHLY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {m} AS month, '{MONTH_ABBR[m - 1]}' AS month_label, avg(kwh_{m}) AS mean_kwh, count(kwh_{m}) AS kwh_n, "
    f"avg(therm_{m}) AS mean_therm, count(therm_{m}) AS therm_n FROM energy_usage" for m in MONTHS)


def energy_monthly_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record and month with that month's kWh and therms (missing kept)."""
    e = read_table(spark, data_dir, "energy_usage")
    rows = [F.struct(F.lit(m).alias("month"), F.col(f"kwh_{m}").alias("kwh"), F.col(f"therm_{m}").alias("therm"))
            for m in MONTHS]
    return e.select("census_block", "building_type", "building_subtype", F.inline(F.array(*rows)))


ENERGY_MONTHLY_LONG_SQL = "\nUNION ALL\n".join(
    f"SELECT census_block, building_type, building_subtype, {m} AS month, kwh_{m} AS kwh, therm_{m} AS therm "
    f"FROM energy_usage" for m in MONTHS)


def energy_use_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """kWh per occupied unit (missing for zero units) and its min-max scaling across records."""
    e = read_table(spark, data_dir, "energy_usage")
    r = e.select("census_block", "building_type", safe_ratio("total_kwh", "occupied_units").alias("kwh_per_unit"))
    return min_max_scale(r, "kwh_per_unit", "scaled")


ENERGY_USE_PER_UNIT_SQL = """
WITH r AS (SELECT census_block, building_type,
                  CASE WHEN occupied_units = 0 THEN NULL ELSE total_kwh / occupied_units END AS kwh_per_unit FROM energy_usage),
m AS (SELECT min(kwh_per_unit) AS mn, max(kwh_per_unit) AS mx FROM r)
SELECT census_block, building_type, kwh_per_unit, (kwh_per_unit - mn) / (mx - mn + 1e-12) AS scaled FROM r, m
"""


def energy_top_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community with the largest total energy (MJ), overall and per building type."""
    e = read_table(spark, data_dir, "energy_usage").withColumn("community", F.upper(F.trim("community_area_name"))) \
        .where(F.col("community").isNotNull())
    mj = MJ_PER_KWH * F.coalesce(F.col("total_kwh"), F.lit(0.0)) + MJ_PER_THERM * F.coalesce(F.col("total_therms"), F.lit(0.0))
    # Each row counts in its own building type and in the overall scope.
    scoped = e.select(F.explode(F.array(F.lit("ALL"), F.col("building_type"))).alias("scope"), "community",
                      "total_kwh", "total_therms", mj.alias("energy_mj"))
    totals = scoped.groupBy("scope", "community").agg(
        F.sum("total_kwh").alias("total_kwh"), F.sum("total_therms").alias("total_therms"), F.sum("energy_mj").alias("energy_mj"))
    pick = F.min_by(F.struct("community", "total_kwh", "total_therms", "energy_mj"),
                    F.struct((-F.col("energy_mj")).alias("a"), F.col("community").alias("b")))
    return totals.groupBy("scope").agg(pick.alias("t"), F.count("*").alias("communities")) \
        .select("scope", "t.community", "t.total_kwh", "t.total_therms", "t.energy_mj", "communities")


ENERGY_TOP_COMMUNITY_SQL = """
WITH e AS (SELECT upper(trim(community_area_name)) AS community, building_type, total_kwh, total_therms,
                  3.6 * coalesce(total_kwh, 0) + 105.5 * coalesce(total_therms, 0) AS energy_mj
           FROM energy_usage WHERE community_area_name IS NOT NULL),
s AS (SELECT 'ALL' AS scope, * FROM e UNION ALL SELECT building_type AS scope, * FROM e),
t AS (SELECT scope, community, sum(total_kwh) AS total_kwh, sum(total_therms) AS total_therms, sum(energy_mj) AS energy_mj
      FROM s GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY scope ORDER BY energy_mj DESC, community) AS rn,
             count(*) OVER (PARTITION BY scope) AS communities FROM t)
SELECT scope, community, total_kwh, total_therms, energy_mj, communities FROM r WHERE rn = 1
"""


def energy_bootstrap_by_type(spark: SparkSession, data_dir: str, replicates: int = 1000, seed: int = 7) -> DataFrame:
    """Bootstrap standard error of mean yearly kWh within each building type."""
    e = read_table(spark, data_dir, "energy_usage").select("building_type", "total_kwh").where(F.col("total_kwh").isNotNull())
    basic = e.groupBy("building_type").agg(F.count("*").alias("n"), F.avg("total_kwh").alias("mean"))
    bs = bootstrap_summary(e, "total_kwh", replicates, seed, by=["building_type"], stat="mean")
    return basic.join(bs, "building_type").select("building_type", "n", "mean", "se", "replicates")
