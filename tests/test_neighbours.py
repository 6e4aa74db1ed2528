"""Nearest neighbours against a brute-force version, on points made up for the tests and on whole tables."""

import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tessera.operators import neighbours
from tessera.plans import cluster


def check(got, rows, k):
    """Every rank's distance is right, and its neighbour lies there and occurs once."""
    rows = [r for r in rows if r[1] is not None and r[2] is not None]
    ids, xy = np.array([r[0] for r in rows]), np.array([r[1:] for r in rows], float).reshape(-1, 2)
    where = dict(zip(ids.tolist(), xy))
    found = defaultdict(list)
    for point, rank, other, distance in sorted(tuple(r) for r in got):
        assert point != other and distance == pytest.approx(np.hypot(*(where[point] - where[other])), rel=1e-9)
        found[point].append((rank, other, distance))
    for i, point in enumerate(ids.tolist()):
        apart = np.sort(np.delete(np.hypot(*(xy - xy[i]).T), i))[:k]
        ranks, others, distances = zip(*found.pop(point)) if len(apart) else ((), (), ())
        assert list(ranks) == list(range(1, len(apart) + 1)) and len(set(others)) == len(others)
        assert np.allclose(distances, apart, rtol=1e-9, atol=0)
    assert not found


@pytest.mark.parametrize("cell_points, k", [(50_000, 3), (40, 3), (40, 10)])
def test_neighbours_match_brute_force(spark, scratch, monkeypatch, cell_points, k):
    monkeypatch.setattr(neighbours, "CELL_POINTS", cell_points)
    monkeypatch.setattr(neighbours, "BOX_POINTS", 8)
    rnd = random.Random(9)
    ids = iter(rnd.sample(range(10_000), 1500))
    rows = [(next(ids), round(rnd.gauss(0, 1), 2), round(rnd.gauss(0, 1), 2)) for _ in range(500)]
    rows += [(next(ids), 0.25, 0.25) for _ in range(150)] + [(next(ids), 3.0, 0.0) for _ in range(4)]
    rows += [(next(ids), 2.0, i / 50) for i in range(150)]  # many on one vertical line
    rows += [(next(ids), 1e5, -1e5), (next(ids), -0.0, 0.0), (next(ids), 0.0, -0.0), (next(ids), None, 1.0), (next(ids), 1.0, None)]
    df = spark.createDataFrame(rows, "point_id long, x double, y double")
    check(neighbours.nearest_neighbours(spark, df, scratch, k).collect(), rows, k)


def test_few_points_have_few_neighbours(spark, scratch):
    for rows in ([(1, None, None)], [(1, 2.0, 3.0)], [(1, 2.0, 3.0), (2, 2.0, 4.0)]):
        df = spark.createDataFrame(rows, "point_id long, x double, y double")
        check(neighbours.nearest_neighbours(spark, df, f"{scratch}/{len(rows)}-{rows[0][1]}").collect(), rows, 10)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_point_tables_match_brute_force(spark, data_root, folder):
    rows = [tuple(r.values()) for r in pq.read_table(data_root / folder / "points.parquet", columns=["point_id", "x", "y"]).to_pylist()]
    check(cluster.nearest_neighbours(spark, str(data_root / folder)).collect(), rows, 10)
