"""K-means rounds, ties, empty clusters and resumption."""

import numpy as np
import pytest

from tessera.operators import kmeans as km
from tessera.operators.centroid_tree import CentroidTree

from helpers import rows, same_rows


def pts(spark, coords):
    return spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(coords)],
                                 "point_id bigint, x double, y double")


def cents(spark, coords, start=1):
    return spark.createDataFrame([(i + start, float(x), float(y)) for i, (x, y) in enumerate(coords)],
                                 "cid bigint, x double, y double")


def test_ties_and_vanishing_centroid(spark, scratch):
    p = pts(spark, [(0, 0), (2, 0), (4, 0), (10, 0)])
    c = cents(spark, [(1, 0), (3, 0), (100, 100)])
    one, _ = km.kmeans(spark, p, c, f"{scratch}/r1", rounds=1)
    assert sorted((cid, x, y, n) for cid, x, y, n, _ in rows(one)) == [(1, 1.0, 0.0, 2), (2, 7.0, 0.0, 2)]
    two, history = km.kmeans(spark, p, c, f"{scratch}/r2", rounds=2)
    assert sorted((cid, x, y, n) for cid, x, y, n, _ in rows(two)) == [(1, 2.0, 0.0, 3), (2, 10.0, 0.0, 1)]
    assert sorted((r, n) for r, n, _ in rows(history)) == [(1, 3), (2, 2)]


def test_equal_centroids_lowest_cid_wins(spark):
    p = pts(spark, [(0, 0), (5, 5)])
    c = spark.createDataFrame([(9, 1.0, 1.0), (4, 1.0, 1.0), (7, 6.0, 6.0)], "cid bigint, x double, y double")
    assert dict((i, cid) for i, cid, _ in rows(km.nearest_centroid(p, c))) == {0: 4, 1: 7}


def test_nulls_ignored_and_empty_centroids_rejected(spark, scratch):
    p = spark.createDataFrame([(1, None, 1.0), (2, 1.0, None), (3, 1.0, 1.0)], "point_id bigint, x double, y double")
    c = cents(spark, [(0, 0)])
    assert [r[0] for r in rows(km.nearest_centroid(p, c))] == [3]
    with pytest.raises(ValueError):
        km.kmeans(spark, p, c.limit(0), f"{scratch}/empty", rounds=2)


def lloyd(points, centroids, rounds=None, until_stable=False):
    c = dict(centroids)
    prev = None
    r = 0
    while True:
        ids = sorted(c)
        cx = np.array([c[i][0] for i in ids])
        cy = np.array([c[i][1] for i in ids])
        d = np.sqrt((points[:, :1] - cx) ** 2 + (points[:, 1:] - cy) ** 2)
        a = np.array([ids[j] for j in d.argmin(axis=1)])
        c = {k: (points[a == k, 0].mean(), points[a == k, 1].mean()) for k in sorted(set(a))}
        r += 1
        if until_stable and prev is not None and (prev == a).all():
            return c, r
        prev = a
        if not until_stable and r == rounds:
            return c, r
        if r == 100:
            return c, r


def test_against_numpy_lloyd_and_resume(spark, scratch):
    rng = np.random.default_rng(4)
    points = np.vstack([rng.normal(m, 1.0, size=(60, 2)) for m in (0, 6, 12)]).round(3)
    start = [(1, (0.5, 0.5)), (2, (1.0, 1.0)), (3, (6.0, 6.5)), (4, (11.0, 11.0)), (5, (50.0, 50.0))]
    p = pts(spark, points.tolist())
    c = spark.createDataFrame([(k, *xy) for k, xy in start], "cid bigint, x double, y double")
    expected, _ = lloyd(points, start, rounds=5)
    km.kmeans(spark, p, c, f"{scratch}/resume", rounds=2)
    final, history = km.kmeans(spark, p, c, f"{scratch}/resume", rounds=5)
    got = {cid: (x, y) for cid, x, y, _, _ in rows(final)}
    assert got.keys() == expected.keys()
    for k in got:
        assert got[k] == pytest.approx(expected[k], rel=1e-9)
    costs = [cost for _, _, cost in sorted(rows(history))]
    assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))
    conv_expected, conv_rounds = lloyd(points, start, until_stable=True)
    conv, _ = km.kmeans(spark, p, c, f"{scratch}/conv", until_stable=True)
    conv_rows = rows(conv)
    assert {r[4] for r in conv_rows} == {conv_rounds}
    for cid, x, y, _, _ in conv_rows:
        assert (x, y) == pytest.approx(conv_expected[cid], rel=1e-9)
    # Resumed midway, and once more after its end, it stops after the same round.
    km.kmeans(spark, p, c, f"{scratch}/conv-resumed", until_stable=True, max_rounds=2)
    for _ in range(2):
        resumed, _ = km.kmeans(spark, p, c, f"{scratch}/conv-resumed", until_stable=True)
        assert same_rows(resumed.collect(), conv.collect())


def test_random_seeding_finds_separate_clusters(spark):
    blobs = [(20.0 * b + dx, 20.0 * b + dy) for b in range(4) for dx in (0, 1, 2) for dy in (0, 1, 2)]
    got = sorted((x, y, n) for _, x, y, n in rows(km.random_init_kmeans(pts(spark, blobs), k=4)))
    assert sum(n for *_, n in got) == len(blobs) and len(got) == 4
    # Every centre is the mean of the points that are nearest to it.
    centres, points = np.array([g[:2] for g in got]), np.array(blobs)
    own = np.linalg.norm(points[:, None] - centres, axis=2).argmin(axis=1)
    for k in range(4):
        assert centres[k] == pytest.approx(points[own == k].mean(axis=0))


def test_distance_lists_sorted(spark):
    p = pts(spark, [(0, 0)])
    c = cents(spark, [(3, 4), (0, 1), (0, -1), (3, 4)])
    (row,) = km.centroid_distances(p, c).collect()
    assert [tuple(e) for e in row.centroids] == [(1.0, 0.0, -1.0), (1.0, 0.0, 1.0), (5.0, 3.0, 4.0), (5.0, 3.0, 4.0)]


def test_tree_finds_the_first_of_the_nearest_centroids():
    rng = np.random.default_rng(3)
    cx, cy = np.round(rng.normal(0, 5, (2, 3000)), 1)  # many share a place
    cx[:200], cy[:200] = 1.0, 1.0
    cx[-1], cy[-1] = 1e7, -1e7
    px, py = np.round(rng.normal(0, 6, (2, 400)), 2)
    px[:3], py[:3] = (1.0, 9e6, -1e9), (1.0, -9e6, 1e9)
    away = np.sqrt((px[:, None] - cx) ** 2 + (py[:, None] - cy) ** 2)
    found, distance = CentroidTree(cx, cy).nearest(px, py)
    assert (found == away.argmin(axis=1)).all() and (distance == away.min(axis=1)).all()


@pytest.mark.parametrize("at_once", [1 << 20, 30_000])
def test_nearest_of_more_centroids_than_a_short_integer_counts(spark, monkeypatch, at_once):
    monkeypatch.setattr(km, "CENTROIDS_AT_ONCE", at_once)
    # A lattice of 300 x 300 centroids; the point's nearest one follows from rounding.
    centroids = spark.range(90_000).selectExpr("id cid", "cast(id % 300 as double) x", "cast(id div 300 as double) y")
    points = spark.range(3000).selectExpr("id point_id", "(id * 37 % 2990) / 10.0 + 0.01 x", "(id * 71 % 2990) / 10.0 + 0.02 y")
    got = km.nearest_centroid(points, centroids).join(points, "point_id") \
        .selectExpr("count(*) n", "count_if(cid = round(x) + 300 * round(y)) good").first()
    assert tuple(got) == (3000, 3000)


def test_distance_lists_of_more_points_than_one_batch_holds(spark):
    p = spark.range(25_000).coalesce(1).selectExpr("id AS point_id", "double(id) AS x", "0D AS y")
    lists = km.centroid_distances(p, cents(spark, [(0, 0), (3, 0)]))
    assert lists.filter("size(centroids) = 2 AND centroids[0].distance = least(x, abs(x - 3))").count() == 25_000
