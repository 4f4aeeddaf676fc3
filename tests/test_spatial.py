"""Point-in-polygon and boundary summaries against a plain Python version of
the even-odd rule, on the real boundaries and on made-up shapes with a hole,
a concave edge and points exactly on the boundary."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators.spatial import boundary_summary, spatial_join_within
from tessera.plans import inspections


def _on_segment(px, py, a, b):
    cross = (b[0] - a[0]) * (py - a[1]) - (b[1] - a[1]) * (px - a[0])
    return cross == 0 and min(a[0], b[0]) <= px <= max(a[0], b[0]) and min(a[1], b[1]) <= py <= max(a[1], b[1])


def _crossings(px, py, ring):
    c = 0
    for a, b in zip(ring[:-1], ring[1:]):
        if (a[1] > py) != (b[1] > py):
            xint = a[0] + (py - a[1]) * (b[0] - a[0]) / (b[1] - a[1])
            if px < xint:
                c += 1
    return c


def brute_within(px, py, boundary):
    inside = False
    for poly in boundary:
        rings = [[(p["x"], p["y"]) for p in r] for r in poly]
        for r in rings:
            if any(_on_segment(px, py, a, b) for a, b in zip(r[:-1], r[1:])):
                return False
        if _crossings(px, py, rings[0]) % 2 == 1 and all(_crossings(px, py, h) % 2 == 0 for h in rings[1:]):
            inside = True
    return inside


def test_point_area_matches_brute_force(spark, sf_small):
    got = inspections.inspection_point_area(spark, sf_small).toPandas()
    areas = spark.read.parquet(f"{sf_small}/community_areas.parquet").toPandas()
    pts = spark.read.parquet(f"{sf_small}/inspections.parquet").select("inspection_id", "latitude", "longitude") \
        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).distinct().toPandas()
    assert len(got) == len(pts)
    expect = {}
    for r in pts.itertuples():
        hits = [a.area_number for a in areas.itertuples() if brute_within(r.longitude, r.latitude, a.boundary)]
        assert len(hits) <= 1
        expect[r.inspection_id] = hits[0] if hits else None
    for r in got.itertuples():
        e = expect[r.inspection_id]
        assert (None if pd.isna(r.area_number) else int(r.area_number)) == e, r.inspection_id


def test_made_up_shapes(spark):
    # A square with a square hole, and a concave L-shape; points inside, in the hole, on edges and vertices.
    sq = [[{"x": 0.0, "y": 0.0}, {"x": 4.0, "y": 0.0}, {"x": 4.0, "y": 4.0}, {"x": 0.0, "y": 4.0}, {"x": 0.0, "y": 0.0}],
          [{"x": 1.0, "y": 1.0}, {"x": 2.0, "y": 1.0}, {"x": 2.0, "y": 2.0}, {"x": 1.0, "y": 2.0}, {"x": 1.0, "y": 1.0}]]
    ell = [[{"x": 10.0, "y": 0.0}, {"x": 12.0, "y": 0.0}, {"x": 12.0, "y": 1.0}, {"x": 11.0, "y": 1.0},
            {"x": 11.0, "y": 3.0}, {"x": 10.0, "y": 3.0}, {"x": 10.0, "y": 0.0}]]
    areas = spark.createDataFrame([(1, [sq]), (2, [ell])], "area_number int, boundary array<array<array<struct<x:double,y:double>>>>")
    pts = [(1, 3.0, 3.0), (2, 1.5, 1.5), (3, 4.0, 2.0), (4, 0.0, 0.0), (5, 1.0, 1.5), (6, 10.5, 2.5),
           (7, 11.5, 2.0), (8, 11.5, 0.5), (9, 50.0, 50.0), (10, 11.0, 2.0)]
    points = spark.createDataFrame(pts, "id int, x double, y double").select("id", F.struct("x", "y").alias("point"))
    got = {r.id: r.area_number for r in spatial_join_within(points, areas, area_cols=("area_number",), cell=1.0).collect()}
    assert got == {1: 1, 2: None, 3: None, 4: None, 5: None, 6: 2, 7: None, 8: 2, 9: None, 10: None}
    summ = {r.area_number: r for r in boundary_summary(areas).collect()}
    assert summ[1].parts == 1 and summ[1].rings == 2 and summ[1].holes == 1 and summ[1].vertices == 8
    assert summ[1].area == pytest.approx(15.0)
    assert summ[2].area == pytest.approx(4.0) and summ[2].vertices == 6
    assert (summ[2].min_x, summ[2].max_y) == (10.0, 3.0)


def test_boundary_summary_matches_python(spark, sf_small):
    got = {r.area_number: r for r in inspections.area_boundary_summary(spark, sf_small).collect()}
    areas = spark.read.parquet(f"{sf_small}/community_areas.parquet").toPandas()

    def shoelace(r):
        return sum(a["x"] * b["y"] - b["x"] * a["y"] for a, b in zip(r[:-1], r[1:])) / 2

    for a in areas.itertuples():
        area = sum(abs(shoelace(p[0])) - sum(abs(shoelace(h)) for h in p[1:]) for p in a.boundary)
        g = got[a.area_number]
        assert g.area == pytest.approx(area, rel=1e-9)
        assert g.parts == len(a.boundary)
        assert g.vertices == sum(len(r) - 1 for p in a.boundary for r in p)
