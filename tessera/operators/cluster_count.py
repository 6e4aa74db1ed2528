"""Comparing k-means results for several numbers of clusters.

All numbers are run together: every round is one pass over the points, in which each task
sums, per number and cluster, how far its points lie from their centroid. Only these sums
leave the task, one row per cluster and batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Centroids = dict[int, np.ndarray]
"""For each number of clusters, its centroids as rows ``(x, y)`` in tie order."""


def _offsets(points: DataFrame, sets: Centroids) -> Centroids:
    """Per number of clusters, one row ``(points, sum dx, sum dy, sum squared distance)``
    for each centroid, over the points nearest to it."""

    def run(batches):
        for b in batches:
            p = np.column_stack([c.to_numpy(zero_copy_only=False) for c in b.columns])
            for k, cents in sets.items():
                if len(p) == 0 or len(cents) == 0:
                    continue
                gap = p[:, None, :] - cents[None, :, :]
                own = np.sqrt((gap ** 2).sum(axis=2)).argmin(axis=1)
                d = gap[np.arange(len(p)), own]
                parts = [np.bincount(own, w, len(cents)) for w in (None, d[:, 0], d[:, 1], (d ** 2).sum(axis=1))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(cents), k, np.int32)), pa.array(np.arange(len(cents), dtype=np.int32)),
                     *[pa.array(v.astype(np.float64)) for v in parts]], ["k", "at", "n", "dx", "dy", "cost"])

    sums = points.mapInArrow(run, "k int, at int, n double, dx double, dy double, cost double") \
        .groupBy("k", "at").agg(*[F.sum(c) for c in ("n", "dx", "dy", "cost")])
    out = {k: np.zeros((len(cents), 4)) for k, cents in sets.items()}
    for k, at, *values in sums.collect():  # one row per centroid
        out[k][at] = values
    return out


def _silhouettes(points: DataFrame, sets: Centroids, stats: Centroids) -> dict[int, float]:
    """Mean silhouette by squared distance for each number of clusters.

    A point's mean squared distance to a cluster is its squared distance to the cluster's
    mean plus the cluster's variance, so no pair of points is compared.
    """
    clusters = {}
    for k, cents in sets.items():
        n, shift = stats[k][:, 0], stats[k][:, 1:3] / np.maximum(stats[k][:, :1], 1)
        clusters[k] = (cents, n, cents + shift, stats[k][:, 3] / np.maximum(n, 1) - (shift ** 2).sum(axis=1))

    def run(batches):
        for b in batches:
            p = np.column_stack([c.to_numpy(zero_copy_only=False) for c in b.columns])
            for k, (cents, n, means, spread) in clusters.items():
                if len(p) == 0 or np.count_nonzero(n) < 2:
                    continue
                rows = np.arange(len(p))
                own = np.sqrt(((p[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)).argmin(axis=1)
                apart = ((p[:, None, :] - means[None, :, :]) ** 2).sum(axis=2) + np.maximum(spread, 0)
                apart[:, n == 0] = np.inf
                a = apart[rows, own] * n[own] / np.maximum(n[own] - 1, 1)
                apart[rows, own] = np.inf
                other = apart.min(axis=1)
                most = np.maximum(a, other)
                s = np.where((n[own] > 1) & (most > 0), (other - a) / np.where(most > 0, most, 1), 0.0)
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([s.sum()])], ["k", "total"])

    totals = points.mapInArrow(run, "k int, total double").groupBy("k").agg(F.sum("total")).collect()
    return {k: 0.0 for k in sets} | {k: total / stats[k][:, 0].sum() for k, total in totals}


def compare_cluster_counts(spark: SparkSession, points: DataFrame, centroids: DataFrame, counts: list[int],
                           rounds: int = 5) -> DataFrame:
    """``(k, n_clusters, cost, silhouette)`` for each of ``counts`` that ``centroids`` allows.

    Each k starts from the k centroids with the lowest ``cid`` and runs ``rounds`` Lloyd
    rounds, in which a centroid without points goes. The figures describe the clusters
    around the resulting centroids. Points without a coordinate are left out; without any
    point there are no clusters and the silhouette is null.
    """
    pts = points.filter("x IS NOT NULL AND y IS NOT NULL").select(F.col("x").cast("double"), F.col("y").cast("double"))
    start = np.array([(r.x, r.y) for r in centroids.orderBy("cid").select("x", "y").limit(max(counts)).collect()],
                     np.float64).reshape(-1, 2)
    sets = {k: start[:k] for k in counts if k <= len(start)}
    for _ in range(rounds):
        found = _offsets(pts, sets)
        sets = {k: (cents + found[k][:, 1:3] / np.maximum(found[k][:, :1], 1))[found[k][:, 0] > 0]
                for k, cents in sets.items()}
    stats = _offsets(pts, sets)
    silhouettes = _silhouettes(pts, sets, stats)
    return spark.createDataFrame(
        [(k, int(np.count_nonzero(stats[k][:, 0])), float(stats[k][:, 3].sum()),
          float(silhouettes[k]) if len(sets[k]) else None) for k in sets],
        "k int, n_clusters bigint, cost double, silhouette double")
