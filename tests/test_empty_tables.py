"""Queries on tables without rows."""

import pytest

from tessera.plans import  flights, health, inspections, salaries

TABLES = ["flights", "inspections", "salaries", "health_survey", "babynames", "title", "char_name", "cast_info"]


@pytest.fixture(scope="module")
def empty(spark, sf_tiny, tmp_path_factory):
    path = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        spark.read.parquet(f"{sf_tiny}/{name}.parquet").limit(0).coalesce(1).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_counts_of_nothing(spark, empty):
    report = health.rule_classification_report(spark, empty).collect()
    assert len(report) == 4 and all(r.accuracy is None for r in report)
    assert {r.changed for r in flights.flight_correction_impact(spark, empty).collect()} == {0}
