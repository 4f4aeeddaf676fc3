"""Rows in order, and smooths of short series, against plain Python and NumPy."""

import numpy as np
import pytest

from tessera.operators.charts import smooth_series


@pytest.mark.parametrize("block", [512, 11])
def test_smooth_and_its_band_against_numpy(spark, block):
    r = np.random.default_rng(5)
    x = np.sort(r.choice(60, 40, replace=False)).astype(float)
    y = np.sin(x / 9) + r.normal(scale=0.2, size=40)
    smoother = np.zeros((40, 40))
    for i, x0 in enumerate(x):
        d = np.sort(abs(x - x0))[29]
        w = np.where(abs(x - x0) < d, (1 - (abs(x - x0) / d) ** 3) ** 3, 0)
        design = np.column_stack([np.ones(40), x - x0, (x - x0) ** 2]) * np.sqrt(w)[:, None]
        smoother[i] = (np.linalg.pinv(design) * np.sqrt(w))[0]
    m = (np.eye(40) - smoother) @ (np.eye(40) - smoother).T
    s = np.sqrt(((y - smoother @ y) ** 2).sum() / np.trace(m))
    got = smooth_series(spark, x, y, block=block).toPandas().sort_values("x")
    assert np.allclose(got.trend, smoother @ y) and np.allclose(got.std_error, s * np.sqrt((smoother ** 2).sum(1)))
    width = (got.upper - got.trend) / got.std_error
    assert np.allclose(width, width.iloc[0]) and 1.96 < width.iloc[0] < 2.1 and np.allclose(got.trend - got.lower, got.upper - got.trend)


def test_series_too_short_for_a_fit(spark):
    assert [tuple(r) for r in smooth_series(spark, [1.0], [3.0]).collect()] == [(1.0, None, None, None, None)]
    two = smooth_series(spark, [1.0, 2.0], [3.0, 4.0]).orderBy("x").collect()  # each is the only one within its own radius
    assert [tuple(r) for r in two] == [(1.0, 3.0, None, None, None), (2.0, 4.0, None, None, None)]
    assert smooth_series(spark, [], []).count() == 0
