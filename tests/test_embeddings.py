"""Embedding analyses against direct NumPy computations on the same vectors."""

import numpy as np
import pytest


@pytest.fixture(scope="module")
def vecs(spark, sf_tiny):
    pdf = spark.read.parquet(f"{sf_tiny}/embeddings.parquet").toPandas().sort_values("vec_id")
    x = np.stack(pdf.embedding.to_numpy()).astype(float)
    return pdf, x


def _standardized(x):
    sd = x.std(0)
    sd[sd == 0] = 1
    return (x - x.mean(0)) / sd


def test_kmeans_ends_with_centres_at_the_means_of_their_points(spark):
    from tessera.operators.cluster import assign, kmeans_runs
    rng = np.random.default_rng(4)
    xy = np.concatenate([rng.normal(c, 0.3, (40, 2)) for c in (0, 3, 7)])
    pts = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(xy)], "id int, x double, y double")
    centres, steps = kmeans_runs(pts, "id", ["x", "y"], [2, 3], starts=2)
    assert set(steps) == {(2, 0), (2, 1), (3, 0), (3, 1)} and max(steps.values()) < 50
    own = assign(pts, centres, ["x", "y"]).toPandas().groupby(["k", "start", "cluster"])[["x", "y"]].mean()
    end = centres.toPandas().set_index(["k", "start", "cluster"]).loc[own.index]
    assert np.allclose(own, end[["c0", "c1"]])
