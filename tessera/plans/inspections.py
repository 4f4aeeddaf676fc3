"""Food-safety inspections: dates, weekly counts, and failure rates by
community area through a point-in-polygon join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import WEEKDAY_ABBR, floor_week, parse_mdy, weekday
from tessera.functions.strings import str_trim
from tessera.operators.neighbours import with_previous
from tessera.operators.spatial import boundary_summary, points_from_coords, spatial_join_within
from tessera.sources.tables import read_table


def dated_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct inspection rows whose date parses as month/day/four-digit year."""
    i = read_table(spark, data_dir, "inspections").distinct()
    return i.withColumn("date", parse_mdy("inspection_date")).where(F.col("date").isNotNull())


def inspection_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One point per distinct inspection with both coordinates."""
    i = read_table(spark, data_dir, "inspections").select("inspection_id", "latitude", "longitude").distinct()
    return points_from_coords(i, "longitude", "latitude", crs="WGS84").select("inspection_id", "point")


def inspection_point_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The community area whose polygon strictly contains each inspection location."""
    areas = read_table(spark, data_dir, "community_areas")
    j = spatial_join_within(inspection_points(spark, data_dir), areas, area_cols=("area_number", "community"))
    return j.select("inspection_id", "area_number", "community")


def inspection_area_fail_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of failed inspections per area and year, with the area boundary for a map."""
    dated = dated_inspections(spark, data_dir).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    areas = read_table(spark, data_dir, "community_areas")
    pts = points_from_coords(dated, "longitude", "latitude")
    located = spatial_join_within(pts, areas, area_cols=("area_number",))
    g = located.groupBy("area_number", F.year("date").alias("year")).agg(
        F.count("*").alias("inspections"), F.count_if(F.col("results") == "Fail").alias("fails"))
    g = g.withColumn("prop_fail", F.col("fails") / F.col("inspections"))
    return g.join(areas.select("area_number", "community", "boundary"), "area_number", "left").select(
        "area_number", "community", "year", "inspections", "fails", "prop_fail", "boundary")


def area_boundary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts, rings, holes, vertices, bounding box and planar area of each area's boundary."""
    areas = read_table(spark, data_dir, "community_areas")
    return boundary_summary(areas.select("area_number", "community", "boundary")).drop("boundary")


def weekly_inspection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections and failures per Sunday-started week, with each week's busiest weekday."""
    d = dated_inspections(spark, data_dir).select(floor_week("date").alias("week_start"), weekday("date").alias("wd"), "results")
    per_day = d.groupBy("week_start", "wd").agg(F.count("*").alias("c"), F.count_if(F.col("results") == "Fail").alias("f"))
    busiest = F.min_by(F.col("wd"), F.struct((-F.col("c")).alias("a"), F.col("wd").alias("b")))
    w = per_day.groupBy("week_start").agg(F.sum("c").alias("inspections"), F.sum("f").alias("fails"), busiest.alias("wd"))
    labels = F.array(*[F.lit(x) for x in WEEKDAY_ABBR])
    return w.select("week_start", F.col("inspections").cast("long"), F.col("fails").cast("long"),
                    (F.col("fails") / F.col("inspections")).alias("fail_share"),
                    F.element_at(labels, F.col("wd")).alias("busiest_weekday"))


_MDY_SQL = ("CASE WHEN regexp_full_match(trim(inspection_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
            "THEN try_strptime(trim(inspection_date), '%m/%d/%Y')::DATE END")

WEEKLY_INSPECTION_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM inspections),
p AS (SELECT {_MDY_SQL} AS dt, results FROM d),
q AS (SELECT dt - CAST(dayofweek(dt) AS INTEGER) AS week_start, dayofweek(dt) + 1 AS wd, results FROM p WHERE dt IS NOT NULL),
c AS (SELECT week_start, wd, count(*) AS c, count(*) FILTER (WHERE results = 'Fail') AS f FROM q GROUP BY 1, 2),
b AS (SELECT week_start, wd, row_number() OVER (PARTITION BY week_start ORDER BY c DESC, wd) AS rn FROM c)
SELECT c.week_start, sum(c) AS inspections, sum(f) AS fails, sum(f) / sum(c) AS fail_share,
       ['Sun','Mon','Tue','Wed','Thu','Fri','Sat'][any_value(b.wd)] AS busiest_weekday
FROM c JOIN b ON b.week_start = c.week_start AND b.rn = 1 GROUP BY c.week_start
"""



COMMENTS = " - Comments:"


def violation_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbered findings of every inspection: code, title and the inspector's comment."""
    once = read_table(spark, data_dir, "inspections").select("inspection_id", "violations").distinct()
    pieces = once.select("inspection_id", F.posexplode(F.split("violations", r" \| ", -1)).alias("at", "piece"))
    code = F.nullif(F.regexp_extract("piece", r"^([0-9]+)\. ", 1), F.lit(""))
    pieces = pieces.withColumn("code", code).withColumn("rest", F.when(code.isNull(), F.col("piece")).otherwise(
        F.substring("piece", F.length("code") + 3, F.length("piece"))))
    mark = F.instr("rest", F.lit(COMMENTS))
    text = lambda c: F.nullif(str_trim(c), F.lit(""))
    return pieces.select("inspection_id", (F.col("at") + 1).alias("position"), "code",
                         text(F.when(mark > 0, F.substring("rest", F.lit(1), mark - 1)).otherwise(F.col("rest"))).alias("title"),
                         text(F.when(mark > 0, F.substring("rest", mark + len(COMMENTS), F.length("rest")))).alias("comment"))


FINDINGS_CTE = r"""
once AS (SELECT DISTINCT inspection_id, violations FROM inspections WHERE violations IS NOT NULL),
piece AS (SELECT inspection_id, unnest(string_split(violations, ' | ')) AS piece, generate_subscripts(string_split(violations, ' | '), 1) AS position FROM once),
coded AS (SELECT *, nullif(regexp_extract(piece, '^([0-9]+)\. ', 1), '') AS code FROM piece),
rest AS (SELECT *, CASE WHEN code IS NULL THEN piece ELSE substring(piece, length(code) + 3) END AS rest, instr(rest, ' - Comments:') AS mark FROM coded),
findings AS (
    SELECT inspection_id, position::INT AS position, code,
           nullif(regexp_replace(CASE WHEN mark > 0 THEN left(rest, mark - 1) ELSE rest END, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS title,
           nullif(regexp_replace(CASE WHEN mark > 0 THEN substring(rest, mark + 12) END, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS comment
    FROM rest)
"""
VIOLATION_FINDINGS_SQL = f"WITH {FINDINGS_CTE} SELECT * FROM findings"


def repeat_violation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per violation code, how often a business cited for it is cited again at its next visit, and how soon that is."""
    codes = violation_findings(spark, data_dir).where("code is not null").groupBy("inspection_id").agg(F.collect_set("code").alias("codes"))
    visits = dated_inspections(spark, data_dir).where("license_no is not null").select("license_no", "date", "inspection_id").distinct()
    visits = visits.join(codes, "inspection_id", "left").select("license_no", "date", "inspection_id", F.coalesce("codes", F.array().cast("array<string>")).alias("codes"))
    rows = with_previous(visits, ["license_no"], ["date", "inspection_id"], ["date", "codes"])
    cited = rows.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count("*").alias("citations"))
    later = rows.select(F.explode("previous.codes").alias("code"), "codes", F.date_diff("date", "previous.date").alias("days"))
    again = later.groupBy("code").agg(F.count("*").alias("followed"), F.count_if(F.array_contains("codes", F.col("code"))).alias("repeated"),
                                      F.avg("days").alias("mean_days"))
    return cited.join(again, "code", "left").na.fill(0, ["followed", "repeated"]).select(
        "code", "citations", "followed", "repeated", F.try_divide("repeated", "followed").alias("repeat_rate"), "mean_days")


REPEAT_VIOLATION_RATES_SQL = rf"""
WITH {FINDINGS_CTE},
dated AS (SELECT DISTINCT inspection_id, license_no, CASE WHEN regexp_full_match(trim(inspection_date), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                 THEN try_strptime(trim(inspection_date), '%m/%d/%Y')::DATE END AS date FROM inspections),
visits AS (SELECT *, lead(inspection_id) OVER w AS next_id, lead(date) OVER w AS next_date FROM dated
           WHERE license_no IS NOT NULL AND date IS NOT NULL WINDOW w AS (PARTITION BY license_no ORDER BY date, inspection_id)),
cited AS (SELECT DISTINCT inspection_id, code FROM findings WHERE code IS NOT NULL)
SELECT c.code, count(*) AS citations, count(next_id) AS followed, count(n.code) AS repeated,
       CASE WHEN count(next_id) > 0 THEN count(n.code) / count(next_id) END AS repeat_rate, avg(next_date - date) AS mean_days
FROM visits v JOIN cited c USING (inspection_id) LEFT JOIN cited n ON n.inspection_id = v.next_id AND n.code = c.code GROUP BY c.code
"""
