"""Batting analyses over player seasons.

Stints of a season (a player traded mid-season) are summed before anything
else, and names are looked up only after aggregation, so the people join
sees one row per qualifying player.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import safe_ratio
from tessera.operators.summaries import threshold_leaders
from tessera.operators.verbs import filter_at_extreme
from tessera.sources.tables import read_table


def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people").select("playerID", "nameFirst", "nameLast")


def batting_elite_leaders(spark: SparkSession, data_dir: str, min_hr: int = 300, min_sb: int = 300) -> DataFrame:
    """Players whose career totals reach both home-run and stolen-base thresholds."""
    return threshold_leaders(read_table(spark, data_dir, "batting"), "playerID",
                             {"home_runs": "HR", "stolen_bases": "SB"},
                             {"home_runs": min_hr, "stolen_bases": min_sb},
                             lookup=read_table(spark, data_dir, "people"), lookup_cols=["nameFirst", "nameLast"])


BATTING_ELITE_LEADERS_SQL = """
WITH t AS (SELECT playerID, CAST(coalesce(sum(HR), 0) AS BIGINT) AS home_runs,
                  CAST(coalesce(sum(SB), 0) AS BIGINT) AS stolen_bases
           FROM batting GROUP BY playerID)
SELECT t.playerID, p.nameFirst, p.nameLast, home_runs, stolen_bases
FROM t LEFT JOIN people p USING (playerID) WHERE home_runs >= 300 AND stolen_bases >= 300
"""


def player_seasons(batting: DataFrame) -> DataFrame:
    """One row per (playerID, yearID), stints summed."""
    return batting.groupBy("playerID", "yearID").agg(
        F.sum("HR").cast("long").alias("home_runs"), F.sum("H").cast("long").alias("hits"),
        F.sum("AB").cast("long").alias("at_bats"))


def season_power_average(spark: SparkSession, data_dir: str, min_hr: int = 50) -> DataFrame:
    """Player-seasons with at least ``min_hr`` home runs, ranked from the lowest batting average."""
    s = player_seasons(read_table(spark, data_dir, "batting")).filter(F.col("home_runs") >= min_hr)
    s = s.withColumn("batting_avg", safe_ratio("hits", "at_bats"))
    # Ranking the few qualifying seasons: competition rank, missing averages last and tied.
    s = s.withColumn("avg_rank", F.rank().over(Window.orderBy(F.col("batting_avg").asc_nulls_last())).cast("int"))
    return s.join(_names(spark, data_dir), "playerID", "left").select(
        "playerID", "yearID", "nameFirst", "nameLast", "home_runs", "hits", "at_bats", "batting_avg", "avg_rank")


SEASON_POWER_AVERAGE_SQL = """
WITH s AS (SELECT playerID, yearID, CAST(sum(HR) AS BIGINT) AS home_runs, CAST(sum(H) AS BIGINT) AS hits,
                  CAST(sum(AB) AS BIGINT) AS at_bats FROM batting GROUP BY 1, 2 HAVING sum(HR) >= 50),
a AS (SELECT *, CASE WHEN at_bats = 0 THEN NULL ELSE hits / at_bats END AS batting_avg FROM s)
SELECT a.playerID, yearID, nameFirst, nameLast, home_runs, hits, at_bats, batting_avg,
       CAST(rank() OVER (ORDER BY batting_avg ASC NULLS LAST) AS INT) AS avg_rank
FROM a LEFT JOIN people p USING (playerID)
"""


def team_batting_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled batting average (a ratio of sums) and home runs per team and season."""
    b = read_table(spark, data_dir, "batting")
    g = b.groupBy("teamID", "yearID").agg(
        F.count_distinct("playerID").alias("players"), F.sum("AB").cast("long").alias("at_bats"),
        F.sum("H").cast("long").alias("hits"), F.sum("HR").cast("long").alias("home_runs"))
    return g.withColumn("batting_avg", safe_ratio("hits", "at_bats"))


TEAM_BATTING_AVERAGE_SQL = """
SELECT teamID, yearID, count(DISTINCT playerID) AS players, CAST(sum(AB) AS BIGINT) AS at_bats,
       CAST(sum(H) AS BIGINT) AS hits, CAST(sum(HR) AS BIGINT) AS home_runs,
       CASE WHEN sum(AB) = 0 THEN NULL ELSE sum(H) / sum(AB) END AS batting_avg
FROM batting GROUP BY teamID, yearID
"""


def player_career_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last season of every player, home runs in each, seasons and career total."""
    s = player_seasons(read_table(spark, data_dir, "batting"))
    return s.groupBy("playerID").agg(
        F.min("yearID").alias("first_year"), F.max("yearID").alias("last_year"),
        F.count("*").alias("seasons"), F.min_by("home_runs", "yearID").alias("first_hr"),
        F.max_by("home_runs", "yearID").alias("last_hr"), F.sum("home_runs").cast("long").alias("career_hr"))


PLAYER_CAREER_SPAN_SQL = """
WITH s AS (SELECT playerID, yearID, sum(HR) AS hr FROM batting GROUP BY 1, 2)
SELECT playerID, min(yearID) AS first_year, max(yearID) AS last_year, count(*) AS seasons,
       CAST(arg_min(hr, yearID) AS BIGINT) AS first_hr, CAST(arg_max(hr, yearID) AS BIGINT) AS last_hr,
       CAST(sum(hr) AS BIGINT) AS career_hr
FROM s GROUP BY playerID
"""


def season_hr_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every season's home-run leader or leaders, ties kept; seasons topping at 0 left out."""
    s = player_seasons(read_table(spark, data_dir, "batting")).select("playerID", "yearID", "home_runs")
    lead = filter_at_extreme(s, "home_runs", by=["yearID"]).filter(F.col("home_runs") > 0)
    return lead.join(_names(spark, data_dir), "playerID", "left").select(
        "yearID", "playerID", "nameFirst", "nameLast", "home_runs")


SEASON_HR_LEADERS_SQL = """
WITH s AS (SELECT playerID, yearID, CAST(sum(HR) AS BIGINT) AS home_runs FROM batting GROUP BY 1, 2),
m AS (SELECT yearID, max(home_runs) AS mx FROM s GROUP BY 1)
SELECT s.yearID, s.playerID, nameFirst, nameLast, home_runs
FROM s JOIN m ON s.yearID = m.yearID AND s.home_runs = m.mx LEFT JOIN people p ON p.playerID = s.playerID
WHERE mx > 0
"""
