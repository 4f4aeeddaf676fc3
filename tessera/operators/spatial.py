"""Points, polygon boundaries, point-in-polygon joins and distances.

Polygons are ``array<array<array<struct<x, y>>>>``: polygons, each a list of
closed rings (first the outer ring, then holes). Containment is planar with
the even-odd rule; a point on an edge or vertex is not within. The join is a
grid-cell equi-join: each polygon is listed under every grid cell its
bounding box touches, each point computes its one cell, and only candidates
sharing a cell run the exact ring test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import col


def haversine(lat1, lon1, lat2, lon2, radius: float) -> Column:
    """Great-circle distance between two (lat, lon) degree pairs on a sphere."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dp = F.radians(col(lat2) - col(lat1))
    dl = F.radians(col(lon2) - col(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * radius * F.asin(F.sqrt(a))


def point_distance(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str,
                   radius: float = 6371008.8, name: str = "distance") -> DataFrame:
    """Distance in the radius' unit (metres by default) between two points per row."""
    return df.withColumn(name, haversine(lat1, lon1, lat2, lon2, radius))


def points_from_coords(df: DataFrame, x: str, y: str, crs: str | None = None, name: str = "point") -> DataFrame:
    """Drop rows with missing coordinates and add a ``struct<x, y>`` point column."""
    pt = F.struct(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    meta = {"crs": crs} if crs else {}
    return df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).withColumn(name, pt.alias(name, metadata=meta))


def _ring_area(ring: Column) -> Column:
    """Signed shoelace area of a closed ring (last point repeats the first)."""
    n = F.size(ring)
    idx = F.sequence(F.lit(1), n - 1)
    terms = F.transform(idx, lambda i: F.element_at(ring, i)["x"] * F.element_at(ring, i + 1)["y"]
                        - F.element_at(ring, i + 1)["x"] * F.element_at(ring, i)["y"])
    return F.aggregate(terms, F.lit(0.0), lambda a, t: a + t) / 2


def boundary_summary(areas: DataFrame, boundary: str = "boundary") -> DataFrame:
    """Parts, rings, holes, vertices, bounding box and planar area of each boundary."""
    b = F.col(boundary)
    rings = F.flatten(b)
    pts = F.flatten(rings)
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    poly_area = F.transform(b, lambda poly: F.abs(_ring_area(F.element_at(poly, 1)))
                            - F.aggregate(F.transform(F.slice(poly, 2, F.greatest(F.size(poly) - 1, F.lit(0))),
                                                      lambda r: F.abs(_ring_area(r))), F.lit(0.0), lambda a, t: a + t))
    return areas.select(
        "*",
        F.size(b).cast("int").alias("parts"),
        F.size(rings).cast("int").alias("rings"),
        (F.size(rings) - F.size(b)).cast("int").alias("holes"),
        F.aggregate(F.transform(rings, lambda r: F.size(r) - 1), F.lit(0), lambda a, t: a + t).cast("int").alias("vertices"),
        F.array_min(xs).alias("min_x"), F.array_min(ys).alias("min_y"),
        F.array_max(xs).alias("max_x"), F.array_max(ys).alias("max_y"),
        F.aggregate(poly_area, F.lit(0.0), lambda a, t: a + t).alias("area"))


def boundary_table(vertices: DataFrame, area: str = "area", part: str = "part", ring: str = "ring",
                   seq: str = "seq", x: str = "x", y: str = "y") -> DataFrame:
    """Assemble a polygon column from a vertex table (area, part, ring, seq, x, y)."""
    r = vertices.groupBy(area, part, ring).agg(
        F.sort_array(F.collect_list(F.struct(F.col(seq).alias("s"), F.struct(F.col(x).alias("x"), F.col(y).alias("y")).alias("p")))).alias("v"))
    r = r.select(area, part, ring, F.transform("v", lambda e: e["p"]).alias("pts"))
    p = r.groupBy(area, part).agg(F.sort_array(F.collect_list(F.struct(F.col(ring).alias("r"), F.col("pts")))).alias("rs"))
    p = p.select(area, part, F.transform("rs", lambda e: e["pts"]).alias("rings"))
    return p.groupBy(area).agg(F.sort_array(F.collect_list(F.struct(F.col(part).alias("k"), F.col("rings")))).alias("ps")) \
        .select(area, F.transform("ps", lambda e: e["rings"]).alias("boundary"))


def _ring_crossings_and_touch(ring: Column, px: Column, py: Column) -> tuple[Column, Column]:
    """Number of ray crossings to the right of the point, and whether the point is on the ring."""
    n = F.size(ring)
    idx = F.sequence(F.lit(1), n - 1)

    def seg(i):
        a = F.element_at(ring, i)
        b = F.element_at(ring, i + 1)
        return a["x"], a["y"], b["x"], b["y"]

    def crosses(i):
        x1, y1, x2, y2 = seg(i)
        straddle = (y1 > py) != (y2 > py)
        xint = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
        return F.when(straddle & (px < xint), F.lit(1)).otherwise(F.lit(0))

    def touches(i):
        x1, y1, x2, y2 = seg(i)
        cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
        within = (px >= F.least(x1, x2)) & (px <= F.greatest(x1, x2)) & (py >= F.least(y1, y2)) & (py <= F.greatest(y1, y2))
        return (cross == 0) & within

    c = F.aggregate(F.transform(idx, crosses), F.lit(0), lambda a, t: a + t)
    t = F.exists(idx, touches)
    return c, t


def polygon_contains(boundary: Column, point: Column) -> Column:
    """Strict containment of a point in a multipolygon (holes excluded, boundary excluded)."""
    px, py = point["x"], point["y"]

    def ring_flag(r):
        c, t = _ring_crossings_and_touch(r, px, py)
        return F.struct(c.alias("c"), t.alias("t"))

    def in_poly(poly):
        ring_flags = F.transform(poly, ring_flag)
        on_edge = F.exists(ring_flags, lambda f: f["t"])
        outer_in = F.pmod(F.element_at(ring_flags, 1)["c"], F.lit(2)) == 1
        in_hole = F.exists(F.slice(ring_flags, 2, F.greatest(F.size(ring_flags) - 1, F.lit(0))),
                           lambda f: F.pmod(f["c"], F.lit(2)) == 1)
        return F.struct(on_edge.alias("edge"), (outer_in & ~in_hole).alias("inside"))

    flags = F.transform(boundary, in_poly)
    return ~F.exists(flags, lambda f: f["edge"]) & F.exists(flags, lambda f: f["inside"])


def spatial_join_within(points: DataFrame, areas: DataFrame, point: str = "point",
                        boundary: str = "boundary", area_cols: tuple[str, ...] = (), cell: float = 0.01) -> DataFrame:
    """Left join of points to the polygons that strictly contain them.

    Polygons are exploded into the grid cells their bounding boxes cover;
    points join on their own cell, so each point meets only nearby polygons
    and the point side is never replicated. Each place is looked up once,
    however many points it has. Points inside no polygon keep missing area
    columns.
    """
    inv = 1.0 / cell
    summ = boundary_summary(areas.select(*area_cols, boundary), boundary) \
        .select(*area_cols, boundary, "min_x", "min_y", "max_x", "max_y")
    cells = summ.select(
        *area_cols, boundary, "min_x", "min_y", "max_x", "max_y",
        F.explode(F.sequence(F.floor(F.col("min_x") * inv).cast("long"), F.floor(F.col("max_x") * inv).cast("long"))).alias("cx")) \
        .select("*", F.explode(F.sequence(F.floor(F.col("min_y") * inv).cast("long"), F.floor(F.col("max_y") * inv).cast("long"))).alias("cy"))
    px, py = F.col("__x"), F.col("__y")
    p = (points.select(F.col(point)["x"].alias("__x"), F.col(point)["y"].alias("__y")).distinct()
         .select("__x", "__y", F.floor(px * inv).cast("long").alias("cx"), F.floor(py * inv).cast("long").alias("cy")))
    cand = p.join(cells, ["cx", "cy"], "inner").where(
        (px >= F.col("min_x")) & (px <= F.col("max_x")) & (py >= F.col("min_y")) & (py <= F.col("max_y")))
    hits = cand.where(polygon_contains(F.col(boundary), F.struct(px.alias("x"), py.alias("y")))).select("__x", "__y", *area_cols)
    return points.join(hits, (F.col(point)["x"] == px) & (F.col(point)["y"] == py), "left").drop("__x", "__y")


def area_rate(df: DataFrame, cond: Column, by: list[str]) -> DataFrame:
    """Share of rows meeting a condition per area (and further keys)."""
    return df.groupBy(*by).agg(F.count("*").alias("n"), F.count_if(cond).alias("hits"),
                               (F.count_if(cond) / F.count("*")).alias("rate"))

