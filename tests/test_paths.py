"""Shortest paths and earliest arrivals against plain searches in Python."""

import heapq
import math
import random
from collections import Counter, defaultdict
from datetime import timezone

import pyarrow.parquet as pq
import pytest

from tessera.operators import paths
from tessera.plans import graph


def dijkstra(links, seeds):
    """Distance from the nearest seed; ``links`` maps (src, dst) to a length."""
    out, best, queue = defaultdict(list), {}, [(0.0, s) for s in seeds]
    for (a, b), length in links.items():
        out[a].append((b, length))
    while queue:
        d, v = heapq.heappop(queue)
        if v not in best:
            best[v] = d
            for b, length in out[v]:
                heapq.heappush(queue, (d + length, b))
    return best


def edge_rows(folder):
    table = pq.read_table(folder / "graph_edges.parquet", columns=["src", "dst", "seen_at"]).to_pylist()
    return [(r["src"], r["dst"], r["seen_at"]) for r in table if r["src"] is not None and r["dst"] is not None]


def busiest(rows):
    return [v for v, _ in sorted(Counter(a for a, _, _ in rows).items(), key=lambda item: (-item[1], item[0]))[:10]]


@pytest.mark.parametrize("step", [None, 0.4])
def test_distances_equal_a_plain_search(spark, scratch, step):
    rnd = random.Random(2)
    links = {(rnd.randrange(60), rnd.randrange(80)): rnd.choice((0.0, 0.25, 1.0, 3.5)) for _ in range(200)}
    links |= {(k, k + 1): 0.01 for k in range(100, 112)}  # a chain of many short links
    df = spark.createDataFrame([(a, b, w) for (a, b), w in links.items()], "src long, dst long, weight double")
    seeds = spark.createDataFrame([(3,), (7,), (100,), (100,), (999,)], "id long")
    got = paths.shortest_paths(spark, df, seeds, scratch, step).collect()
    expected = dijkstra(links, [3, 7, 100, 999])
    assert {r.id for r in got} == set(expected) and len(got) == len(expected)
    assert all(math.isclose(r.distance, expected[r.id], abs_tol=1e-12) for r in got)
    assert all(math.isclose(dijkstra(links, [r.seed])[r.id], r.distance, abs_tol=1e-12) for r in got)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_edge_tables(spark, data_root, scratch, folder):
    rows = edge_rows(data_root / folder)
    expected = dijkstra({link: 1 / n for link, n in Counter((a, b) for a, b, _ in rows).items()}, busiest(rows))
    got = {r.id: r.distance for r in graph.weighted_shortest_paths(spark, str(data_root / folder)).collect()}
    assert got.keys() == expected.keys() and all(math.isclose(got[v], expected[v]) for v in got)

    seeds, reached = set(busiest(rows)), {}
    for a, b, t in sorted(rows, key=lambda r: r[2]):
        if (a in seeds or reached.get(a, t) < t) and b not in seeds:
            reached.setdefault(b, t)
    run = graph.earliest_arrival(spark, str(data_root / folder), scratch)
    utc = lambda df: {r.id: r.t for r in df.selectExpr("id", "unix_micros(reached_at) t").collect()}
    assert utc(run) == {v: round(t.replace(tzinfo=timezone.utc).timestamp() * 1e6) for v, t in reached.items()}


def test_stopped_search_continues(spark, scratch, monkeypatch):
    df = spark.createDataFrame([(k, k + 1, 1.0) for k in range(8)], "src long, dst long, weight double")
    seeds = spark.createDataFrame([(0,)], "id long")
    save, calls = paths.RoundStore.save_observed, []

    def stop(self, *args, **kwargs):
        calls.append(1)
        if len(calls) == 4:
            raise KeyboardInterrupt
        return save(self, *args, **kwargs)

    monkeypatch.setattr(paths.RoundStore, "save_observed", stop)
    with pytest.raises(KeyboardInterrupt):
        paths.shortest_paths(spark, df, seeds, scratch)
    got = paths.shortest_paths(spark, df, seeds, scratch)
    assert {r.id: r.distance for r in got.collect()} == {k: float(k) for k in range(9)}
    assert len(calls) < 14
