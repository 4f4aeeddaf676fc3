"""Film credits: careers of performers and names of characters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

FILM, ACTOR, ACTRESS = 1, 1, 2


def film_credits(spark: SparkSession, data_dir: str, credits: DataFrame) -> DataFrame:
    """Credits in films with ``production_year`` and ``name_key``, the character's name without case and outer spaces (or null)."""
    films = read_table(spark, data_dir, "title").where(F.col("kind_id") == FILM).select(F.col("id").alias("movie_id"), "production_year")
    names = read_table(spark, data_dir, "char_name").select(F.col("id").alias("person_role_id"), F.nullif(F.lower(F.trim("name")), F.lit("")).alias("name_key"))
    return credits.join(films, "movie_id").join(names, "person_role_id", "left")


def film_performer_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every performer's films, years, characters and appearances as themselves."""
    cast = read_table(spark, data_dir, "cast_info").where(F.col("role_id").isin(ACTOR, ACTRESS)).select("person_id", "movie_id", "person_role_id")
    credits = film_credits(spark, data_dir, cast).select("person_id", "movie_id", "production_year", "name_key").distinct()
    oneself = F.col("name_key").rlike("^(himself|herself)( |$)")
    careers = credits.groupBy("person_id", "movie_id", "production_year").agg(F.max(oneself).alias("oneself")).groupBy("person_id").agg(
        F.count("*").alias("films"), F.min("production_year").alias("first_year"), F.max("production_year").alias("last_year"),
        F.count_if("oneself").alias("self_films"))
    characters = credits.where("name_key is not null").groupBy("person_id", "name_key").agg(F.count("*").alias("n")).groupBy("person_id").agg(
        F.count("*").alias("characters"), F.min_by("name_key", F.struct(-F.col("n"), "name_key")).alias("top_character"))
    # The rank needs only how many performers have each number of films.
    ranks = careers.groupBy("self_films").agg(F.count("*").alias("people")).select(
        "self_films", (1 + F.sum("people").over(Window.orderBy(F.desc("self_films"))) - F.col("people")).cast("int").alias("self_rank"))
    return careers.join(characters, "person_id", "left").join(ranks, "self_films").select(
        "person_id", "films", "first_year", "last_year", F.coalesce("characters", F.lit(0)).alias("characters"), "top_character", "self_films", "self_rank")


CREDITS_CTE = """
credits AS (
    SELECT person_id, role_id, t.id AS movie_id, production_year, nullif(lower(trim(n.name)), '') AS name_key
    FROM cast_info c JOIN title t ON t.id = c.movie_id AND t.kind_id = 1 LEFT JOIN char_name n ON n.id = c.person_role_id)
"""

FILM_PERFORMER_CAREERS_SQL = f"""
WITH {CREDITS_CTE},
mine AS (SELECT * FROM credits WHERE role_id IN (1, 2)),
top AS (SELECT person_id, name_key, row_number() OVER (PARTITION BY person_id ORDER BY count(DISTINCT movie_id) DESC, name_key) AS place
        FROM mine WHERE name_key IS NOT NULL GROUP BY person_id, name_key),
careers AS (SELECT person_id, count(DISTINCT movie_id) AS films, min(production_year) AS first_year, max(production_year) AS last_year,
                   count(DISTINCT name_key) AS characters,
                   count(DISTINCT movie_id) FILTER (WHERE name_key IN ('himself', 'herself') OR name_key LIKE 'himself %' OR name_key LIKE 'herself %') AS self_films
            FROM mine GROUP BY person_id)
SELECT person_id, films, first_year, last_year, characters, name_key AS top_character, self_films, rank() OVER (ORDER BY self_films DESC)::INT AS self_rank
FROM careers LEFT JOIN (SELECT * FROM top WHERE place = 1) USING (person_id)
"""


def film_character_names_by_decade(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The character names that most films of each decade have, ties kept."""
    cast = read_table(spark, data_dir, "cast_info").select("movie_id", "person_role_id")
    named = film_credits(spark, data_dir, cast).where("name_key is not null and production_year is not null").select(
        (10 * F.floor(F.col("production_year") / 10)).cast("int").alias("decade"), "movie_id", "name_key").distinct()
    all_films = named.select("decade", "movie_id").distinct().groupBy("decade").agg(F.count("*").alias("all_films"))
    counts = named.groupBy("decade", "name_key").agg(F.count("*").alias("films"))
    ranked = counts.withColumn("name_rank", F.rank().over(Window.partitionBy("decade").orderBy(F.desc("films")))).where(F.col("name_rank") <= top)
    return ranked.join(all_films, "decade").select("decade", "name_key", "films", "name_rank", (F.col("films") / F.col("all_films")).alias("share"))


FILM_CHARACTER_NAMES_BY_DECADE_SQL = f"""
WITH {CREDITS_CTE},
named AS (SELECT DISTINCT (10 * floor(production_year / 10))::INT AS decade, movie_id, name_key FROM credits
          WHERE name_key IS NOT NULL AND production_year IS NOT NULL)
SELECT decade, name_key, count(*) AS films, rank() OVER (PARTITION BY decade ORDER BY count(*) DESC)::INT AS name_rank, count(*) / any_value(all_films) AS share
FROM named JOIN (SELECT decade, count(DISTINCT movie_id) AS all_films FROM named GROUP BY decade) USING (decade)
GROUP BY decade, name_key QUALIFY name_rank <= 10
"""
