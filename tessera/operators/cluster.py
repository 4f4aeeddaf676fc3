"""k-means for many (k, start) runs at once, centroid distances and
silhouettes.

All runs advance together: each Lloyd step is one job in which every task
assigns its points to their nearest centres in every run and returns a count
and sums per (run, cluster). Runs stop when
no point changes its cluster; final centres are the means of their points.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tessera.functions.hashing import hash_uniform


def _nearest(cols: Sequence[str]) -> F.Column:
    """Index and squared distance of the nearest centre in the ``centres`` array column."""
    def d2(c):
        return sum(((F.col(x) - c[f"c{i}"]) * (F.col(x) - c[f"c{i}"]) for i, x in enumerate(cols)), F.lit(0.0))
    scored = F.transform(F.col("centres"), lambda c: F.struct(d2(c).alias("d"), c["cluster"].alias("cluster")))
    return F.array_min(scored)


def _lloyd_step(centres: dict[tuple[int, int], list], cols: Sequence[str]):
    """Count, sums and a mark of the members for each run's clusters among a task's points."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in batches:
            x, marks = [batch[c].to_numpy() for c in cols], batch["__mark"].to_numpy()
            for key, own in centres.items():
                near = sum(np.subtract.outer(v, c) ** 2 for v, c in zip(x, np.array(own).T)).argmin(1)
                mark = np.zeros(len(own), np.int64)
                np.bitwise_xor.at(mark, near, marks)
                n, sums = np.bincount(near, minlength=len(own)), [np.bincount(near, v, len(own)) for v in x]
                old = total.get(key)
                total[key] = (n, mark, *sums) if old is None else (old[0] + n, old[1] ^ mark, *(a + b for a, b in zip(old[2:], sums)))
        rows = [(*key, c, *values) for key, columns in total.items() for c, values in enumerate(zip(*columns)) if values[0]]
        if rows:
            k, start, cluster, *rest = (np.array(c) for c in zip(*rows))
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int32()) for c in (k, start, cluster)), *map(pa.array, rest)],
                                             ["k", "start", "cluster", "n", "members", *(f"c{i}" for i in range(len(cols)))])
    return run


def kmeans_runs(points: DataFrame, id_col: str, cols: Sequence[str], ks: Sequence[int], starts: int = 10,
                seed: int = 0, max_iter: int = 300) -> tuple[DataFrame, dict]:
    """Lloyd's algorithm for every k in ``ks`` and every start, run jointly.

    Starts pick k distinct points by seeded hash order. Returns the final
    centres as a DataFrame (k, start, cluster, c0.., n) and, per (k, start),
    the number of iterations used.
    """
    spark: SparkSession = points.sparkSession
    cols = list(cols)
    pts = points.select(id_col, F.xxhash64(id_col).alias("__mark"), *[F.col(c).cast("double").alias(c) for c in cols]).cache()
    runs = spark.createDataFrame([(k, s) for k in ks for s in range(starts)], "k int, start int")
    cand = pts.crossJoin(F.broadcast(runs)).withColumn("u", hash_uniform(seed, "k", "start", id_col))
    w = Window.partitionBy("k", "start").orderBy("u", id_col)
    init = cand.withColumn("r", F.row_number().over(w)).where((F.col("r") <= F.col("k")) & (F.col("r") <= max(ks))) \
        .select("k", "start", (F.col("r") - 1).cast("int").alias("cluster"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(cols)])
    centres = init.collect()
    iters, members = {}, {}
    sums = ", ".join(f"c{i} double" for i in range(len(cols)))
    active = {(r["k"], r["start"]) for r in centres}
    table = {(r["k"], r["start"], r["cluster"]): [r[f"c{i}"] for i in range(len(cols))] for r in centres}
    for it in range(1, max_iter + 1):
        if not active:
            break
        found = pts.select("__mark", *cols).mapInArrow(_lloyd_step({run: [table[*run, c] for c in range(run[0]) if (*run, c) in table] for run in active}, cols),
                                                       f"k int, start int, cluster int, n long, members long, {sums}")
        new = found.groupBy("k", "start", "cluster").agg(*[(F.sum(f"c{i}") / F.sum("n")).alias(f"c{i}") for i in range(len(cols))],
                                                         F.bit_xor("members").alias("members")).collect()
        now = {}
        for r in new:
            key = (r["k"], r["start"], r["cluster"])
            table[key] = [r[f"c{i}"] for i in range(len(cols))]
            now.setdefault(key[:2], {})[r["cluster"]] = r["members"]
        for run in list(active):
            if now.get(run) == members.get(run):
                active.discard(run)
                iters[run] = it
        members = now
    for run in active:
        iters[run] = max_iter
    rows = [(k, s, c, *v) for (k, s, c), v in table.items()]
    return spark.createDataFrame(rows, "k int, start int, cluster int, " + ", ".join(f"c{i} double" for i in range(len(cols)))), iters


def assign(points: DataFrame, centres: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Nearest centre per point and run, with the squared and plain distances."""
    packed = centres.groupBy("k", "start").agg(
        F.collect_list(F.struct("cluster", *[f"c{i}" for i in range(len(cols))])).alias("centres"))
    a = points.crossJoin(F.broadcast(packed)).withColumn("near", _nearest(cols))
    return a.select("*", F.col("near.cluster").alias("cluster"), F.col("near.d").alias("d2")).drop("near", "centres")


def centroid_distance(df: DataFrame, vec: str, label: str) -> DataFrame:
    """Per label: n and the sum, mean and max of unsquared distances to the label's centroid."""
    d = df.select(label, F.posexplode(vec).alias("pos", "x"))
    cent = d.groupBy(label, "pos").agg(F.avg("x").alias("m")) \
        .groupBy(label).agg(F.sort_array(F.collect_list(F.struct("pos", "m"))).alias("c")) \
        .select(label, F.transform("c", lambda e: e["m"]).alias("centroid"))
    j = df.join(cent, label)
    dist = F.sqrt(F.aggregate(F.zip_with(F.col(vec).cast("array<double>"), F.col("centroid"), lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, t: acc + t))
    return j.groupBy(label).agg(F.count("*").alias("n"), F.sum(dist).alias("sum_distance"),
                                F.avg(dist).alias("mean_distance"), F.max(dist).alias("max_distance"))
