"""Near copies among vectors by counting collisions of one-dimensional projections.

Vectors are projected onto many random directions. On each, a window around a
query holds nearly all vectors as close as the threshold, and few others; a
pair that falls into enough of the windows is verified by its exact cosine.
The window and the count follow from the recall asked for. The widest
projection is sorted and cut into strips, and only strips within its window of
each other meet, in tasks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import saved
from tessera.llm.components import components

DIRECTIONS = 16
WINDOW = 2.0  # half-width in standard deviations of what a pair at the threshold differs by
MISSED = 1e-4  # share of pairs at the threshold that may fall short of the count
STRIP = 6000  # vectors
ROWS = 256  # queries compared at a time


def needed_collisions(directions: int = DIRECTIONS, window: float = WINDOW, missed: float = MISSED) -> int:
    """The largest count that a pair at the threshold reaches with a probability of 1 - ``missed``."""
    inside = math.erf(window / math.sqrt(2))
    below = 0.0
    for k in range(directions + 1):
        below += math.comb(directions, k) * inside ** k * (1 - inside) ** (directions - k)
        if below > missed:
            return k
    return directions


def project(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """Unit vectors as packed doubles with their projections; vectors that can't be compared are left out."""
    def one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, value in zip(batch.column(0), batch.column(1)):
                if not value.is_valid or not key.is_valid or value.values.null_count or not len(value.values):
                    continue
                vector = value.values.to_numpy(zero_copy_only=False).astype(np.float64)
                top = np.abs(vector).max()
                if not np.isfinite(top) or top == 0:
                    continue
                vector = vector / top
                vector /= np.sqrt(vector @ vector)
                size = len(vector)
                if size not in directions:
                    axes = np.random.default_rng(size).standard_normal((DIRECTIONS, size))
                    directions[size] = axes / np.linalg.norm(axes, axis=1)[:, None] * math.sqrt(size)
                rows.append((key.as_py(), size, vector.tobytes(), (directions[size] @ vector).tolist()))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.float64())))],
                                             ["vec_id", "size", "unit", "places"])
    directions: dict[int, np.ndarray] = {}
    return vectors.select(F.col(f"`{vec_id}`").cast("long"), F.col(f"`{embedding}`")).mapInArrow(
        one, "vec_id long, size int, unit binary, places array<double>")


def link_block(rows: pa.Table, cosine: float, width: float) -> pa.Table:
    """The links between two strips, or within one: how many each vector has, and the smallest vector it hangs on to."""
    left, right = (rows.filter(pa.array(np.asarray(rows["side"]) == s)) for s in (0, 1))
    same = not len(right)
    right = left if same else right
    read = lambda t: (t["vec_id"].to_numpy(), t["copies"].to_numpy(), np.frombuffer(b"".join(t["unit"].to_pylist()), np.float64).reshape(len(t), -1),
                      np.array(t["places"].to_pylist(), np.float32).reshape(len(t), -1).T.copy())
    if not len(left):
        return pa.table({"vec_id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "low": pa.array([], pa.int64())})
    (a_id, a_n, a, a_at), (b_id, b_n, b, b_at) = read(left), read(right)
    least, pairs = needed_collisions(), []
    for k in range(0, len(a), ROWS):
        count = np.zeros((len(a[k:k + ROWS]), len(b)), np.uint8)
        gap = np.empty(count.shape, np.float32)
        for x, y in zip(a_at, b_at):
            np.subtract(x[k:k + ROWS, None], y[None, :], out=gap)
            np.abs(gap, out=gap)
            count += gap <= width
        i, j = np.nonzero(count >= least)
        i += k
        if same:
            i, j = i[i < j], j[i < j]
        for m in range(0, len(i), 100_000):
            p, q = i[m:m + 100_000], j[m:m + 100_000]
            ok = np.einsum("ij,ij->i", a[p], b[q]) >= cosine
            pairs.append(np.stack([p[ok], q[ok]]))
    i, j = np.concatenate(pairs, 1)
    ids = np.concatenate([a_id, b_id]) if not same else a_id
    j = j if same else j + len(a)
    copies = np.concatenate([a_n, b_n]) if not same else a_n
    links = (np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))).astype(np.int64)
    low, before = ids.copy(), None
    while before is None or (low != before).any():  # a forest is enough to join the blocks' components
        before = low.copy()
        np.minimum.at(low, i, before[j])
        np.minimum.at(low, j, before[i])
    keep = links > 0
    return pa.table({"vec_id": ids[keep], "links": links[keep], "low": low[keep]})


def near_vectors(vectors: DataFrame, cosine: float = 0.95, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Link vectors with a cosine of at least ``cosine``, in double precision.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id that links reach) and ``kept`` (whether
    that is its own). Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, and neither do vectors of
    different lengths. Equal directions are compared once, for all that have
    them. A row without an id has no component and is kept.
    """
    placed = saved(project(vectors, vec_id, embedding), "vectors")
    same = saved(placed.groupBy("unit").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "same")
    named = saved(placed.join(same, "unit").select("vec_id", "first", "copies"), "named")
    single = same.select(F.col("first").alias("vec_id"), "copies").join(placed.dropDuplicates(["vec_id"]), "vec_id")
    spread = single.agg(*[F.stddev(F.get("places", F.lit(k))) for k in range(DIRECTIONS)], F.count("*")).first()
    widest = max(range(DIRECTIONS), key=lambda k: spread[k] or 0)
    width = WINDOW * math.sqrt(2 - 2 * cosine)  # a direction's difference has the vectors' distance as standard deviation
    strips = max(1, -(-spread[DIRECTIONS] // STRIP))
    place = F.get("places", F.lit(widest))
    edges = single.agg(F.percentile_approx(place, [k / strips for k in range(1, strips)] or [0.5], 10_000)).first()[0] or []
    edges = np.unique(edges)[:strips - 1]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector to its own strip, and to every pair of strips that its window can tie together."""
        reach = 2.5 * width  # five standard deviations
        for batch in batches:
            at = np.array([p[widest] for p in batch["places"].to_pylist()], float)
            own = np.searchsorted(edges, at, "right")
            rows = [(np.arange(len(at)), own, own, np.zeros(len(at), int))]
            for strip in range(len(edges) + 1):
                begin, end = (edges[strip - 1] if strip else -np.inf), (edges[strip] if strip < len(edges) else np.inf)
                up, down = np.flatnonzero((own < strip) & (at + reach >= begin)), np.flatnonzero((own > strip) & (at - reach <= end))
                rows += [(up, own[up], np.full(len(up), strip), np.zeros(len(up), int)), (down, np.full(len(down), strip), own[down], np.ones(len(down), int))]
            row, low, high, side = (np.concatenate(c) for c in zip(*rows))
            yield pa.RecordBatch.from_arrays([*(batch[c].take(pa.array(row)) for c in ("vec_id", "copies", "size", "unit", "places")),
                                              *(pa.array(c.astype(np.int32)) for c in (low, high, side))], names)
    names = ["vec_id", "copies", "size", "unit", "places", "low_strip", "high_strip", "side"]
    dealt = single.select(*names[:5]).mapInArrow(
        deal, "vec_id long, copies long, size int, unit binary, places array<double>, low_strip int, high_strip int, side int")
    links = saved(dealt.groupBy("size", "low_strip", "high_strip").applyInArrow(
        lambda t: link_block(t, cosine, width) if t["low_strip"][0].as_py() == t["high_strip"][0].as_py() or len(set(t["side"].to_pylist())) == 2
        else link_block(t.slice(0, 0), cosine, width), "vec_id long, links long, low long"), "links")
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    roots = components(links.select(F.col("vec_id").alias("a"), F.col("low").alias("b")))
    found = (named.join(counts.withColumnRenamed("vec_id", "first"), "first", "left").join(roots, F.col("first") == F.col("node"), "left")
             .select(F.col("vec_id").alias("found_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("root", "first").alias("component_id")).dropDuplicates(["found_id"]))
    own = F.col("vec_id")
    out = vectors.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id")).join(found, own == F.col("found_id"), "left")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", own).alias("component_id"),
                      F.coalesce(F.coalesce("component_id", own) == own, F.lit(True)).alias("kept"))
