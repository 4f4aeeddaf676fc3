"""Ingest and streaming jobs: reference SQL, order independence and restart."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.plans import feeds, health
from tessera.sources import ingest
from tessera.streaming import current
from tessera.streaming import feeds as stream
from tests.oracle import assert_matches_sql, assert_same_rows

KEY = ["year", "month", "day", "carrier", "flight", "origin"]


def test_ingest_jobs_match_sql(spark, sf_small, tmp_path):
    assert_matches_sql(ingest.inspection_ingest(spark, sf_small, str(tmp_path / "i")), ingest.INSPECTION_INGEST_SQL,
                       sf_small, ["inspection_id"])
    assert_matches_sql(ingest.salary_ingest_clean(spark, sf_small, str(tmp_path / "s")), ingest.SALARY_INGEST_CLEAN_SQL,
                       sf_small, ["record_id"])
    out = ingest.flight_feed_ingest(spark, sf_small, str(tmp_path / "f"))
    assert_matches_sql(out, ingest.flight_feed_reasons_sql(), sf_small)


def test_ingest_rerun_is_identical(spark, sf_tiny, tmp_path):
    a = ingest.flight_feed_ingest(spark, sf_tiny, str(tmp_path / "f")).toPandas()
    b = ingest.flight_feed_ingest(spark, sf_tiny, str(tmp_path / "f")).toPandas()
    assert_same_rows(a, b)
    q = spark.read.parquet(str(tmp_path / "f" / "quarantine"))
    assert "source_file" in q.columns and q.where(F.col("reason").isNull()).count() == 0


def test_streams_match_sql(spark, sf_small, tmp_path):
    assert_matches_sql(feeds.flights_upsert_current(spark, sf_small, str(tmp_path / "u")),
                       feeds.FLIGHTS_UPSERT_CURRENT_SQL, sf_small, KEY)
    assert_matches_sql(feeds.inspections_stream_result_counts(spark, sf_small, str(tmp_path / "r")),
                       feeds.INSPECTIONS_STREAM_RESULT_COUNTS_SQL, sf_small, ["year", "results"])


def test_upsert_survives_restart_and_any_delivery_order(spark, sf_small, tmp_path):
    # Split the feed into three delivery files in shuffled order (newer versions may arrive first).
    landing = tmp_path / "landing"
    raw = spark.read.parquet(os.path.join(sf_small, "flights.parquet"))
    parts = raw.withColumn("__p", F.pmod(F.xxhash64(*raw.columns), F.lit(3)))
    staged = tmp_path / "staged"
    parts.write.partitionBy("__p").parquet(str(staged))
    landing.mkdir()
    files = []
    for p in range(3):
        d = staged / f"__p={p}"
        for f in sorted(os.listdir(d)):
            if f.endswith(".parquet"):
                files.append(d / f)
    work = tmp_path / "work"
    # First run sees one file, then the query stops; the rest arrive and the same checkpoint resumes.
    shutil.copy(files[0], landing / "a.parquet")
    stream.stream_current_flights(spark, str(landing), str(work / "cur"), str(work / "ck"), daily=str(work / "daily"),
                                  exclude_invalid=False, max_files=1)
    for i, f in enumerate(files[1:]):
        shutil.copy(f, landing / f"b{i}.parquet")
    stream.stream_current_flights(spark, str(landing), str(work / "cur"), str(work / "ck"), daily=str(work / "daily"),
                                  exclude_invalid=False, max_files=1)
    # Running again with nothing new changes nothing.
    stream.stream_current_flights(spark, str(landing), str(work / "cur"), str(work / "ck"), daily=str(work / "daily"),
                                  exclude_invalid=False, max_files=1)
    assert_matches_sql(stream.daily_origin_table(spark, str(work / "daily")), feeds.FLIGHTS_STREAM_DAILY_ORIGIN_SQL,
                       sf_small, ["origin", "flight_date"])


@pytest.mark.parametrize("stop_before", ["writing", "switching"])
def test_stopped_merge_loses_nothing(spark, sf_tiny, tmp_path, monkeypatch, stop_before):
    """The job stops in its second batch, either before any file is written or before readers see the new ones."""
    raw = spark.read.parquet(os.path.join(sf_tiny, "flights.parquet"))
    landing, work = tmp_path / "landing", tmp_path / "work"
    raw.repartition(3).write.parquet(str(landing))
    run = lambda: stream.stream_current_flights(spark, str(landing), str(work / "cur"), str(work / "ck"), max_files=1)
    name = {"writing": "latest_per_key", "switching": "switch"}[stop_before]
    real, calls = getattr(current, name), []

    def stops(*args):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped by the test")
        return real(*args)
    monkeypatch.setattr(current, name, stops)
    with pytest.raises(Exception, match="stopped by the test"):
        run()
    before = stream.current_flights_table(spark, str(work / "cur")).count()
    assert before > 0
    run()
    assert_matches_sql(stream.current_flights_table(spark, str(work / "cur")), feeds.FLIGHTS_UPSERT_CURRENT_SQL, sf_tiny, KEY)


def test_scores_do_not_depend_on_batches_or_restarts(spark, sf_small, tmp_path):
    survey = spark.read.parquet(os.path.join(sf_small, "health_survey.parquet"))
    model = health.logistic_model(spark, sf_small)
    want = health.diabetes_stream_scoring(spark, sf_small).toPandas().sort_values("respondent_id")
    open_rows = survey.where("diabetes is null").select("respondent_id").distinct().count()
    assert len(want) == open_rows > 0 and (want.predicted == (want.score >= 0.5)).all()
    unlabelled = survey.where("diabetes is null").dropDuplicates(["respondent_id"])
    direct = unlabelled.select("respondent_id", model.prep.transform(unlabelled)).select("respondent_id", model.score().alias("score"))
    assert_same_rows(direct.toPandas(), want[["respondent_id", "score"]], ["respondent_id"])
    # The same rows in other files, half of them after a restart, some of them twice.
    parts, folder = tmp_path / "parts", tmp_path / "data" / "health_survey.parquet"
    survey.union(survey.limit(50)).repartition(4).write.parquet(str(parts))
    files = sorted(parts.glob("*.parquet"))
    folder.mkdir(parents=True)
    for some in (files[:2], files[2:], []):
        for f in some:
            shutil.copy(f, folder)
        got = health.diabetes_stream_scoring(spark, str(tmp_path / "data"), str(tmp_path / "work"), model.path)
    assert_same_rows(got.toPandas(), want, ["respondent_id"])
