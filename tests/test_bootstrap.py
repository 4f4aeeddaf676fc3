"""Resampled statistics against draws by NumPy, on made-up values with a frequent one."""

import numpy as np
import pytest
from tessera.plans import energy, salaries


def test_bootstrap_queries(spark, sf_small):
    types = energy.energy_bootstrap_by_type(spark, sf_small).toPandas()
    values = spark.read.parquet(f"{sf_small}/energy_usage.parquet").toPandas()
    for row in types.itertuples():
        own = values[values.building_type == row.building_type].total_kwh.dropna()
        assert row.n == len(own) and row.replicates == 1000
        if row.n >= 30:
            assert row.se == pytest.approx(own.std(ddof=0) / np.sqrt(len(own)), rel=0.1)
    pay = spark.read.parquet(f"{sf_small}/salaries.parquet").toPandas()
    for row in salaries.salary_bootstrap_median(spark, sf_small).toPandas().itertuples():
        own = pay[pay.gender == row.gender].total_comp.to_numpy()
        want = np.median(np.random.default_rng(1).choice(own, (5000, len(own))), axis=1)
        assert row.median == np.median(own) and row.ci_low <= row.median <= row.ci_high and row.se == pytest.approx(want.std(), rel=0.15)


def test_normal_points_and_test(spark, sf_small):
    points = salaries.salary_qq_normal(spark, sf_small).toPandas().sort_values("i")
    pay = np.sort(spark.read.parquet(f"{sf_small}/salaries.parquet").toPandas().total_comp.dropna())
    assert np.array_equal(points.ordered, pay) and list(points.i) == list(range(1, len(pay) + 1)) and points.theoretical.is_monotonic_increasing
    assert np.allclose(np.polyfit(points.theoretical, points.ordered, 1), [points.slope.iloc[0], points.intercept.iloc[0]])
