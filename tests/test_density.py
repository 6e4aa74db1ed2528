"""Density clusters against a brute-force version, on points made up for the tests and on whole tables."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tessera.operators import density
from tessera.plans import cluster


def brute_force(rows, radius, min_points):
    rows = sorted(r for r in rows if r[1] is not None and r[2] is not None)
    ids = np.array([r[0] for r in rows])
    xy = np.array([r[1:] for r in rows], float).reshape(-1, 2)
    close = [np.flatnonzero(np.sqrt(((xy - p) ** 2).sum(axis=1)) <= radius) for p in xy]
    core = np.array([len(c) >= min_points for c in close])
    name = {}
    for start in np.flatnonzero(core):  # ascending ids, so each cluster is first met at its name
        todo = [start] if start not in name else []
        while todo:
            i = todo.pop()
            if i not in name:
                name[i] = int(ids[start])
                todo += [j for j in close[i] if core[j] and j not in name]
    return {(int(ids[i]), min((name[j] for j in close[i] if core[j]), default=None), bool(core[i])) for i in range(len(ids))}


def clusters(spark, rows, folder, radius, min_points):
    df = spark.createDataFrame(rows, "point_id long, x double, y double")
    got = [tuple(r) for r in density.density_clusters(spark, df, folder, radius, min_points).collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.mark.parametrize("few_pairs", [256, 0])
def test_clusters_match_brute_force(spark, scratch, monkeypatch, few_pairs):
    monkeypatch.setattr(density, "FEW_PAIRS", few_pairs)
    rnd = random.Random(8)
    ids = iter(rnd.sample(range(10_000), 1500))
    spots = [(rnd.uniform(-3, 3), rnd.uniform(-3, 3)) for _ in range(12)]
    rows = [(next(ids), *(round(rnd.gauss(c, 0.25), 2) for c in rnd.choice(spots))) for _ in range(900)]
    rows += [(next(ids), round(rnd.uniform(-4, 4), 2), round(rnd.uniform(-4, 4), 2)) for _ in range(150)]
    rows += [(next(ids), 7.0, 7.0) for _ in range(60)]  # one spot
    rows += [(next(ids), 7.0 + 0.2004 * (i % 2), 9.0 + 0.001 * i) for i in range(60)]  # two lines just close enough
    rows += [(next(ids), 12.0 + 0.2006 * (i % 2), 9.0 + 0.00001 * i) for i in range(60)]  # and just too far apart
    rows += [(next(ids), 1e6, -1e6), (next(ids), None, 1.0), (next(ids), 1.0, None)]
    expected = brute_force(rows, 0.2005, 6)
    assert clusters(spark, rows, scratch, 0.2005, 6) == expected
    assert {None} < {c for _, c, _ in expected} and any(c is not None and not core for _, c, core in expected)


def test_close_points_are_counted_by_cell(spark, scratch, monkeypatch):
    monkeypatch.setattr(density, "PAIRS_AT_ONCE", 1000)
    rnd = random.Random(3)
    rows = [(i, round(rnd.uniform(-1, 1), 3), round(rnd.uniform(-1, 1), 3)) for i in range(1000)]
    assert clusters(spark, rows, scratch, 0.5, 150) == brute_force(rows, 0.5, 150)
    # A row for every pair of close points would be about 150 for each point.
    assert spark.read.parquet(f"{scratch}/near").count() <= 25 * len(rows)


def test_no_points_make_no_clusters(spark, scratch):
    assert clusters(spark, [(1, None, None)], scratch, 1.0, 2) == set()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_point_tables_match_brute_force(spark, data_root, folder):
    table = pq.read_table(data_root / folder / "points.parquet", columns=["point_id", "x", "y"])
    expected = brute_force([tuple(r.values()) for r in table.to_pylist()], 0.3005, 10)
    assert {tuple(r) for r in cluster.density_clusters(spark, str(data_root / folder)).collect()} == expected
