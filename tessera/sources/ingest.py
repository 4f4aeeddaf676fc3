"""Validated ingest of raw feeds: declared schemas, reason codes,
quarantine folders and partitioned output tables.

Each job reads its files with a fixed schema (never inferred), records the
source file of every row, writes valid rows as a partitioned Parquet table
and invalid rows with their reason to a quarantine folder. Writes overwrite
their own folders, so rerunning on the same files writes the same output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import in_set, is_unparseable_decimal, parse_decimal
from tessera.functions.dates import clock_is_valid, date_from_parts, parse_mdy
from tessera.functions.strings import str_squish, str_trim
from tessera.session import scratch_path

FLIGHTS_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()), T.StructField("dep_time", T.IntegerType()),
    T.StructField("sched_dep_time", T.IntegerType()), T.StructField("dep_delay", T.DoubleType()),
    T.StructField("arr_time", T.IntegerType()), T.StructField("sched_arr_time", T.IntegerType()),
    T.StructField("arr_delay", T.DoubleType()), T.StructField("carrier", T.StringType()),
    T.StructField("flight", T.IntegerType()), T.StructField("tailnum", T.StringType()),
    T.StructField("origin", T.StringType()), T.StructField("dest", T.StringType()),
    T.StructField("air_time", T.DoubleType()), T.StructField("distance", T.DoubleType()),
    T.StructField("hour", T.IntegerType()), T.StructField("minute", T.IntegerType()),
    T.StructField("time_hour", T.TimestampNTZType()), T.StructField("loaded_at", T.TimestampNTZType()),
])

INSPECTIONS_SCHEMA = T.StructType([
    T.StructField("inspection_id", T.LongType()), T.StructField("dba_name", T.StringType()),
    T.StructField("license_no", T.LongType()), T.StructField("facility_type", T.StringType()),
    T.StructField("risk", T.StringType()), T.StructField("address", T.StringType()),
    T.StructField("zip", T.StringType()), T.StructField("inspection_date", T.StringType()),
    T.StructField("inspection_type", T.StringType()), T.StructField("results", T.StringType()),
    T.StructField("violations", T.StringType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

SALARIES_SCHEMA = (
    "record_id long, submitted_at timestamp_ntz, company string, title string, location string, total_comp double, base_salary double, "
    "stock_grants double, bonus double, years_experience double, years_at_company double, gender string, deg_masters int, deg_bachelors int, "
    "deg_doctorate int, deg_highschool int, deg_somecollege int, race_asian int, race_white int, race_multi int, race_black int, "
    "race_hispanic int, race string, education string, age int, height_inches string, zodiac int, sat string, gpa string, other_details string")

FLIGHT_KEY = ["year", "month", "day", "carrier", "flight", "origin"]


def read_with_schema(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet files read with a declared schema, plus the source file name of each row."""
    return spark.read.schema(schema).parquet(path).withColumn("source_file", F.col("_metadata.file_name"))


def flight_reason(df: DataFrame) -> Column:
    """First failing check of a flight record, or null when it is valid."""
    clocks = ["sched_dep_time", "sched_arr_time", "dep_time", "arr_time"]
    bad_clock = None
    for c in clocks:
        e = F.col(c).isNotNull() & ~clock_is_valid(c)
        bad_clock = e if bad_clock is None else bad_clock | e
    return (F.when(date_from_parts("year", "month", "day").isNull(), "bad_date")
            .when(bad_clock, "bad_clock")
            .when(F.col("origin") == F.col("dest"), "same_airport")
            .when(F.coalesce(F.length(F.trim("carrier")), F.lit(0)) == 0, "bad_carrier")
            .when(F.col("distance") <= 0, "bad_distance"))


def validate_flights(raw: DataFrame) -> DataFrame:
    """Every record with its reason code, carrier normalised."""
    return raw.withColumn("reason", flight_reason(raw)).withColumn("carrier", F.upper(F.trim("carrier"))) \
        .withColumn("valid", F.col("reason").isNull())


def ingest_flights(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Validate raw flight files and write the table (by month) and the quarantine.

    Returns the validation result read back from what was written.
    """
    v = validate_flights(read_with_schema(spark, source, FLIGHTS_SCHEMA))
    v.where("valid").drop("reason", "valid").write.mode("overwrite").partitionBy("month").parquet(f"{out_dir}/table")
    v.where("not valid").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    good = spark.read.schema(v.drop("reason", "valid").schema).parquet(f"{out_dir}/table").withColumn("valid", F.lit(True)).withColumn("reason", F.lit(None).cast("string"))
    bad = spark.read.schema(v.schema).parquet(f"{out_dir}/quarantine")
    cols = [*FLIGHT_KEY, "loaded_at", "valid", "reason"]
    return good.select(*cols).unionByName(bad.select(*cols))


def flight_feed_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the flights table files into a validated table and a quarantine."""
    out = out_dir or scratch_path(spark, "flight-ingest")
    return ingest_flights(spark, f"{data_dir.rstrip('/')}/flights.parquet", out)


def count_findings(violations: Column) -> Column:
    """Number of ' | '-separated findings; 0 when there are none."""
    return F.when(violations.isNull(), F.lit(0)).otherwise(F.size(F.split(violations, r" \| ")))


def ingest_inspections(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Distinct inspection exports with parsed dates, by year; unparseable dates quarantined."""
    raw = spark.read.schema(INSPECTIONS_SCHEMA).parquet(source).distinct() \
        .withColumn("source_file", F.lit(source.rsplit("/", 1)[-1]))
    parsed = raw.withColumn("date", parse_mdy("inspection_date"))
    clean = parsed.where(F.col("date").isNotNull()).select(
        "inspection_id", F.col("date").alias("inspection_date"), F.year("date").alias("year"), "results",
        F.lower(F.trim("facility_type")).alias("facility_type"),
        (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("has_point"),
        count_findings(F.col("violations")).cast("int").alias("violation_count"))
    clean.write.mode("overwrite").partitionBy("year").parquet(f"{out_dir}/table")
    parsed.where(F.col("date").isNull()).drop("date").withColumn("reason", F.lit("bad_date")) \
        .write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.schema(clean.schema).parquet(f"{out_dir}/table").select(
        "inspection_id", "inspection_date", F.col("year").cast("int"), "results", "facility_type", "has_point", "violation_count")


def inspection_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or scratch_path(spark, "inspection-ingest")
    return ingest_inspections(spark, f"{data_dir.rstrip('/')}/inspections.parquet", out)


INSPECTION_INGEST_SQL = """
WITH d AS (SELECT DISTINCT * FROM inspections),
p AS (SELECT *, CASE WHEN regexp_full_match(trim(inspection_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                     THEN try_strptime(trim(inspection_date), '%m/%d/%Y')::DATE END AS dt FROM d)
SELECT inspection_id, dt AS inspection_date, CAST(year(dt) AS INT) AS year, results,
       lower(trim(facility_type)) AS facility_type, latitude IS NOT NULL AND longitude IS NOT NULL AS has_point,
       CAST(CASE WHEN violations IS NULL THEN 0 ELSE len(string_split(violations, ' | ')) END AS INT) AS violation_count
FROM p WHERE dt IS NOT NULL
"""

SALARY_GENDERS = ["Male", "Female", "Other"]


def clean_salaries(raw: DataFrame) -> DataFrame:
    """Typed, normalised salary records (total_comp > 0 only)."""
    return raw.where(F.col("total_comp") > 0).select(
        "record_id", F.lower(str_squish("company")).alias("company"), F.lower(str_trim("title")).alias("title"),
        "total_comp", "years_experience", "years_at_company",
        F.when(in_set("gender", SALARY_GENDERS), F.col("gender")).alias("gender"), "age",
        parse_decimal("height_inches").alias("height_inches"), parse_decimal("sat").alias("sat"),
        parse_decimal("gpa").alias("gpa"))


def ingest_salaries(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    raw = spark.read.parquet(source)
    clean_salaries(raw).write.mode("overwrite").parquet(f"{out_dir}/table")
    raw.where(~F.coalesce(F.col("total_comp") > 0, F.lit(False))) \
        .withColumn("reason", F.when(F.col("total_comp").isNull(), "missing_total_comp").otherwise("non_positive_total_comp")) \
        .write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/table")


def salary_ingest_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coerce, normalise and write the salary analysis table; quarantine unusable rows."""
    out = out_dir or scratch_path(spark, "salary-ingest")
    return ingest_salaries(spark, f"{data_dir.rstrip('/')}/salaries.parquet", out)


_DEC = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _dec_sql(c: str) -> str:
    return f"CASE WHEN regexp_matches(trim({c}), {_DEC}) THEN TRY_CAST(trim({c}) AS DOUBLE) END"


SALARY_INGEST_CLEAN_SQL = f"""
SELECT record_id,
       lower(regexp_replace(regexp_replace(company, '[\\s\\p{{Z}}\\x{{FEFF}}]+', ' ', 'g'), '^ | $', '', 'g')) AS company,
       lower(regexp_replace(title, '^[\\s\\p{{Z}}\\x{{FEFF}}]+|[\\s\\p{{Z}}\\x{{FEFF}}]+$', '', 'g')) AS title,
       total_comp, years_experience, years_at_company,
       CASE WHEN gender IN ('Male', 'Female', 'Other') THEN gender END AS gender, age,
       {_dec_sql('height_inches')} AS height_inches, {_dec_sql('sat')} AS sat, {_dec_sql('gpa')} AS gpa
FROM salaries WHERE total_comp > 0
"""


def flight_feed_reasons_sql() -> str:
    """DuckDB twin of the flight validation, for tests."""
    def bad(c):
        return f"({c} IS NOT NULL AND NOT ({c} BETWEEN 0 AND 2400 AND {c} % 100 < 60))"
    clock = " OR ".join(bad(c) for c in ["sched_dep_time", "sched_arr_time", "dep_time", "arr_time"])
    return f"""
SELECT year, month, day, upper(trim(carrier)) AS carrier, flight, origin, loaded_at,
       reason IS NULL AS valid, reason FROM (
  SELECT *, CASE WHEN try_cast(make_date(year, month, day) AS DATE) IS NULL
                   OR NOT (month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31) THEN 'bad_date'
                 WHEN {clock} THEN 'bad_clock'
                 WHEN origin = dest THEN 'same_airport'
                 WHEN coalesce(length(trim(carrier)), 0) = 0 THEN 'bad_carrier'
                 WHEN distance <= 0 THEN 'bad_distance' END AS reason
  FROM flights)
"""
