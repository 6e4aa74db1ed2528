"""Lloyd's k-means from given centroids, and nearest-centroid assignment.

Centroids are few while points are many. The nearest centroid of every point is found by
``mapInArrow``: each task receives Arrow batches of points and compares them with all
centroids, through a k-d tree where these are many, keeping the first (lowest-cid) centroid
at the smallest distance. That is one pass over the points with no join, no cross product
and no shuffle of points. More than ``CENTROIDS_AT_ONCE`` centroids take one pass for each so many.
Spark's own expressions for the same job would need one generated expression per
centroid, which compiles again every round and runs slower by an order of magnitude.

The per-round update is one grouped aggregate by cid, combined partially before its
shuffle, so only k rows per partition move and only k rows return to the driver.
Centroids without points drop out. Centroids and the round's cost are saved after each
round; a rerun resumes from the last saved round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.centroid_tree import CentroidTree
from tessera.state import RoundStore

#: Centroids that pass through the driver to the tasks at once, of some 24 bytes each.
CENTROIDS_AT_ONCE = 1 << 20
# Centroids per numpy block, bounding a task's memory at batch rows x block doubles.
CENTROID_BLOCK = 256
# Points compared at once, so that their distances stay in the processor's cache.
POINT_BLOCK = 256
#: Elements of distance lists that a task holds at once.
LIST_ITEMS = 1 << 20


def sorted_centroids(rows) -> list[tuple[int, float, float]]:
    return sorted((int(c["cid"]), float(c["x"]), float(c["y"])) for c in rows)


def _centroid_blocks(centroids: DataFrame) -> Iterator[list[tuple[int, float, float]]]:
    """All centroids ``(cid, x, y)`` in blocks of about ``CENTROIDS_AT_ONCE``, each sorted by cid."""
    columns = centroids.select("cid", "x", "y")
    rows = columns.limit(CENTROIDS_AT_ONCE + 1).collect()
    if len(rows) <= CENTROIDS_AT_ONCE:
        yield sorted_centroids(rows)
        return
    blocks = math.ceil(centroids.count() / CENTROIDS_AT_ONCE)
    for number in range(blocks):
        yield sorted_centroids(columns.filter(F.pmod(F.xxhash64("cid"), F.lit(blocks)) == number).collect())


def assign(points: DataFrame, cents: list[tuple[int, float, float]], id_col: str = "point_id",
           x: str = "x", y: str = "y", before: list[tuple[int, float, float]] | None = None) -> DataFrame:
    """``(id, x, y, cid, distance, cx, cy, moved)``: each point with its nearest centroid.

    ``points`` must have non-null coordinates. Ties go to the lowest cid. ``moved`` tells
    whether the nearest of the centroids ``before`` had another cid; without them every
    point counts as moved.
    """
    if not cents:
        raise ValueError("the centroid table is empty")

    def columns(rows):
        return (np.array([c[0] for c in rows], dtype=np.int64), np.array([c[1] for c in rows], dtype=np.float64),
                np.array([c[2] for c in rows], dtype=np.float64))

    cid, cx, cy = columns(cents)
    old = columns(before) if before else None
    block = CENTROID_BLOCK

    trees = {}

    # Both run in the tasks, which build a tree of their own at most once.
    def nearest(px, py, cx, cy):
        if cx.shape[0] > 4 * block:
            tree = trees.get(id(cx)) or trees.setdefault(id(cx), CentroidTree(cx, cy))
            return tree.nearest(px, py)
        some = [nearest_of_few(px[lo:lo + POINT_BLOCK], py[lo:lo + POINT_BLOCK], cx, cy)
                for lo in range(0, max(1, px.shape[0]), POINT_BLOCK)]
        return tuple(map(np.concatenate, zip(*some)))

    def nearest_of_few(px, py, cx, cy):
        d = np.full(px.shape[0], np.inf)
        i = np.zeros(px.shape[0], dtype=np.int64)
        rows = np.arange(px.shape[0])
        for lo in range(0, cx.shape[0], block):
            dx = px[:, None] - cx[None, lo:lo + block]
            dy = py[:, None] - cy[None, lo:lo + block]
            dist = np.sqrt(dx * dx + dy * dy)
            j = dist.argmin(axis=1)
            dj = dist[rows, j]
            # Strictly smaller only: an equal distance in a later block (higher cid) loses.
            better = dj < d
            d = np.where(better, dj, d)
            i = np.where(better, j + lo, i)
        return i, d

    def nearest_batches(batches):
        for b in batches:
            px = b.column(1).to_numpy(zero_copy_only=False).astype(np.float64)
            py = b.column(2).to_numpy(zero_copy_only=False).astype(np.float64)
            i, d = nearest(px, py, cx, cy)
            moved = np.ones(b.num_rows, bool) if old is None else cid[i] != old[0][nearest(px, py, *old[1:])[0]]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), b.column(2), pa.array(cid[i]), pa.array(d),
                 pa.array(cx[i]), pa.array(cy[i]), pa.array(moved)],
                names=[id_col, x, y, "cid", "distance", "cx", "cy", "moved"],
            )

    schema = (f"`{id_col}` bigint, `{x}` double, `{y}` double, cid bigint, distance double, "
              "cx double, cy double, moved boolean")
    return points.select(id_col, F.col(x).cast("double").alias(x), F.col(y).cast("double").alias(y)) \
        .mapInArrow(nearest_batches, schema)


def usable_points(points: DataFrame, id_col: str = "point_id", x: str = "x", y: str = "y") -> DataFrame:
    """Points with both coordinates present."""
    return points.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(id_col, x, y)


def nearest_centroid(points: DataFrame, centroids: DataFrame, id_col: str = "point_id",
                     x: str = "x", y: str = "y") -> DataFrame:
    """``(point_id, cid, distance)`` for every point with both coordinates.

    The number of centroids has no limit. Each block of them finds its nearest, and a point
    keeps the best of those, the lowest cid of equally near ones.
    """
    usable = usable_points(points, id_col, x, y)
    found = [assign(usable, cents, id_col, x, y).select(id_col, "cid", "distance") for cents in _centroid_blocks(centroids)]
    if len(found) == 1:
        return found[0]
    # Blocks run one after another within a task, so it holds the tree of one of them at a time.
    best = F.min(F.struct("distance", "cid")).alias("best")
    return reduce(DataFrame.unionByName, found).groupBy(id_col).agg(best).select(id_col, "best.cid", "best.distance")


def centroid_distances(points: DataFrame, centroids: DataFrame, id_col: str = "point_id",
                       x: str = "x", y: str = "y") -> DataFrame:
    """Each point with the list of all centroids and their distance, nearest first.

    The list is sorted by distance, then centroid x, then centroid y; equal centroids
    appear as equal elements. Lists are built as Arrow arrays straight from numpy.
    """
    cents = sorted_centroids(centroids.select("cid", "x", "y").collect())  # as many as a list of the result holds
    if not cents:
        raise ValueError("the centroid table is empty")
    cx = np.array([c[1] for c in cents], dtype=np.float64)
    cy = np.array([c[2] for c in cents], dtype=np.float64)
    k = cx.shape[0]
    item = pa.struct([("distance", pa.float64()), ("x", pa.float64()), ("y", pa.float64())])

    def distance_lists(batches):
        most = max(1, LIST_ITEMS // k)
        for b in (batch.slice(start, most) for batch in batches for start in range(0, batch.num_rows, most)):
            n = b.num_rows
            px = b.column(1).to_numpy(zero_copy_only=False).astype(np.float64)
            py = b.column(2).to_numpy(zero_copy_only=False).astype(np.float64)
            dx = px[:, None] - cx[None, :]
            dy = py[:, None] - cy[None, :]
            d = np.sqrt(dx * dx + dy * dy)
            gx = np.broadcast_to(cx, (n, k))
            gy = np.broadcast_to(cy, (n, k))
            order = np.lexsort((gy, gx, d), axis=-1)
            rows = np.arange(n)[:, None]
            values = pa.StructArray.from_arrays(
                [pa.array(d[rows, order].ravel()), pa.array(gx[rows, order].ravel()),
                 pa.array(gy[rows, order].ravel())],
                fields=list(item),
            )
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, n * k + 1, k, dtype=np.int32)), values)
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), b.column(2), lists],
                                             names=[id_col, x, y, "centroids"])

    schema = (f"`{id_col}` bigint, `{x}` double, `{y}` double, "
              "centroids array<struct<distance:double,x:double,y:double>>")
    return usable_points(points, id_col, x, y) \
        .select(id_col, F.col(x).cast("double").alias(x), F.col(y).cast("double").alias(y)) \
        .mapInArrow(distance_lists, schema)


def _round_stats(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("cid").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg("x").alias("x"),
        F.avg("y").alias("y"),
        F.sum((F.col("x") - F.col("cx")) * (F.col("x") - F.col("cx"))
              + (F.col("y") - F.col("cy")) * (F.col("y") - F.col("cy"))).alias("cost"),
        F.count_if("moved").alias("n_moved"),
    )


ROUND_SCHEMA = "cid bigint, n_points bigint, x double, y double, cost double, n_moved bigint"


def kmeans(spark: SparkSession, points: DataFrame, centroids: DataFrame, state_dir: str,
           rounds: int | None = 5, until_stable: bool = False, max_rounds: int = 100,
           id_col: str = "point_id", x: str = "x", y: str = "y") -> tuple[DataFrame, DataFrame]:
    """Run Lloyd's rounds from ``centroids``; returns ``(final_centroids, rounds_table)``.

    ``final_centroids`` is ``(cid, x, y, n_points)`` of the centroids that kept points in
    the last round, placed at the means of those points. ``rounds_table`` is
    ``(round, n_centroids, cost)``: how many centroids the round started from and the
    sum of squared distances of the points to the centroid they were assigned to.

    With ``until_stable``, rounds repeat until a round assigns every point to the same
    centroid as the round before, or ``max_rounds`` have run; each pass then finds a
    point's centroid of both rounds and counts the points that moved. Otherwise exactly
    ``rounds`` rounds run. An empty centroid table is an error.
    """
    store = RoundStore(spark, state_dir)
    pts = usable_points(points, id_col, x, y).select(
        F.col(id_col), F.col(x).alias("x"), F.col(y).alias("y"))
    limit = max_rounds if until_stable else rounds
    if not store.done("centroids", 0):
        start = centroids.select(F.col("cid").cast("bigint").alias("cid"),
                                 F.col("x").cast("double").alias("x"),
                                 F.col("y").cast("double").alias("y"))
        if start.isEmpty():
            raise ValueError("the centroid table is empty")
        store.save("centroids", 0, start.withColumn("n_points", F.lit(None).cast("bigint"))
                   .withColumn("cost", F.lit(None).cast("double"))
                   .withColumn("n_moved", F.lit(None).cast("bigint")))

    r = store.last_done("centroids", limit) or 0
    saved = store.load("centroids", r).collect()
    before = sorted_centroids(store.load("centroids", r - 1).collect()) if until_stable and r > 0 else None
    while r < limit and not (until_stable and r > 1 and not any(w["n_moved"] for w in saved)):
        cents = sorted_centroids(saved)
        if not cents:
            raise ValueError("no centroid left")
        # One job computes the round; its k result rows come back and are saved as the round.
        rows = _round_stats(assign(pts, cents, id_col, before=before)).collect()
        table = spark.createDataFrame(rows, ROUND_SCHEMA) \
            .withColumn("n_centroids", F.lit(len(cents))).withColumn("round", F.lit(r + 1))
        table.coalesce(1).write.mode("overwrite").parquet(store.folder("centroids", r + 1))
        r += 1
        saved = rows
        before = cents if until_stable else None
    if r == 0:
        raise ValueError("no rounds to run")
    history = spark.read.parquet(*[store.folder("centroids", i) for i in range(1, r + 1)])
    rounds_table = history.groupBy(F.col("round").cast("int").alias("round")).agg(
        F.first("n_centroids").cast("bigint").alias("n_centroids"),
        F.sum("cost").alias("cost"),
    )
    final = store.load("centroids", r).select("cid", "x", "y", "n_points") \
        .withColumn("rounds", F.lit(r))
    return final, rounds_table


def random_init_kmeans(points: DataFrame, k: int = 100, seed: int = 7,
                       id_col: str = "point_id", x: str = "x", y: str = "y") -> DataFrame:
    """``(cid, x, y, n_points)``: k-means with k-means|| seeding chosen from the points.

    Uses Spark ML's distributed k-means until no centre moves by more than what the order of
    a sum can change; cids number the clusters from 0.
    """
    from pyspark.ml.clustering import KMeans as SparkKMeans
    from pyspark.ml.feature import VectorAssembler

    pts = usable_points(points, id_col, x, y)
    vec = VectorAssembler(inputCols=[x, y], outputCol="features").transform(pts)
    model = SparkKMeans(k=k, seed=seed, maxIter=2**31 - 1, tol=1e-9, initMode="k-means||",
                        featuresCol="features", predictionCol="cid").fit(vec)
    return model.transform(vec).groupBy(F.col("cid").cast("bigint").alias("cid")).agg(
        F.avg(x).alias("x"), F.avg(y).alias("y"), F.count(F.lit(1)).alias("n_points")
    )
