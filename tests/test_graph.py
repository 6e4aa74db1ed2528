"""Graph operators on small hand-made graphs, against answers worked by hand or brute force."""

import collections
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import adjacency as adj
from tessera.operators import components, degrees, partition

from helpers import rows


def adjacency_df(spark, lines):
    data = [("adjacency/a.txt", i + 1, ids[0], ids[1:]) for i, ids in enumerate(lines)]
    return spark.createDataFrame(data, "file string, line_no bigint, id bigint, adjacent array<bigint>")


# Vertex 3 is reached from both seeds at one hop, 9 has no line, 6 is isolated,
# 7 is unreachable.
VARIANTS = [[1, 3, 4], [2, 3], [3, 5], [4, 9], [5], [6], [7, 1]]


def seeds(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "id bigint")


def test_partition_variants_differ_as_specified(spark, scratch):
    a = adjacency_df(spark, VARIANTS)
    s = seeds(spark, [1, 2])
    bfs = {r.id: (r.label, r.depth) for r in partition.bfs_partition(spark, a, s, f"{scratch}/g3").collect()}
    assert bfs == {1: (1, 0), 3: (1, 1), 4: (1, 1), 5: (1, 2), 9: (1, 2), 2: (2, 0),
                   6: (None, None), 7: (None, None)}
    ml = dict(rows(partition.max_label_partition(spark, a, s, f"{scratch}/g4")))
    assert ml == {1: 1, 4: 1, 2: 2, 3: 2, 5: 2, 6: None, 7: None}
    edges = adj.adjacency_to_edges(a)
    ep = dict(rows(partition.edge_partition(spark, edges, s, f"{scratch}/g5")))
    assert ep == {1: 1, 4: 1, 9: 1, 2: 2, 3: 2, 5: 2, 7: None}
    sizes = dict(rows(partition.partition_sizes(
        partition.bfs_partition(spark, a, s, f"{scratch}/g3"))))
    assert sizes == {1: 5, 2: 1, -1: 2}


def test_round_limits_on_a_chain(spark, scratch):
    chain = [[i, i + 1] for i in range(11)] + [[11]]
    a = adjacency_df(spark, chain)
    s = seeds(spark, [0])
    bfs = rows(partition.bfs_partition(spark, a, s, f"{scratch}/b"))
    assert sum(1 for _, label, _ in bfs if label is not None) == 9
    ml = rows(partition.max_label_partition(spark, a, s, f"{scratch}/m"))
    assert sum(1 for _, label in ml if label is not None) == 7
    ep = rows(partition.edge_partition(spark, adj.adjacency_to_edges(a), s, f"{scratch}/e"))
    assert sum(1 for _, label in ep if label is not None) == 7


def test_bfs_resumes_from_saved_rounds(spark, scratch):
    rnd = random.Random(3)
    lines = [[v] + [rnd.randrange(60) for _ in range(rnd.randrange(3))] for v in range(50)]
    a = adjacency_df(spark, lines)
    s = seeds(spark, [0, 7, 13])
    edges = adj.adjacency_to_edges(a)
    partial = f"{scratch}/resumed"
    partition.seeded_bfs(spark, edges, s, partial, max_hops=2, prefer="min").collect()
    resumed = rows(partition.seeded_bfs(spark, edges, s, partial, max_hops=8, prefer="min"))
    fresh = rows(partition.seeded_bfs(spark, edges, s, f"{scratch}/fresh", max_hops=8, prefer="min"))
    assert sorted(resumed) == sorted(fresh)
    # Brute force: shortest distance to the seed set, smallest seed among the nearest.
    out = collections.defaultdict(list)
    for line in lines:
        out[line[0]].extend(line[1:])
    best = {}
    for seed in (0, 7, 13):
        dist = {seed: 0}
        frontier = [seed]
        while frontier:
            nxt = []
            for u in frontier:
                for v in out.get(u, []):
                    if v not in dist:
                        dist[v] = dist[u] + 1
                        nxt.append(v)
            frontier = nxt
        for v, d in dist.items():
            if d <= 8 and (v not in best or (d, seed) < best[v]):
                best[v] = (d, seed)
    assert {i: (label, depth) for i, label, depth in fresh} == {v: (s_, d) for v, (d, s_) in best.items()}


def test_degrees_and_distribution(spark):
    e = spark.createDataFrame([(1, 2), (1, 2), (1, 1), (2, 3), (None, 4)], "src bigint, dst bigint")
    assert dict(rows(degrees.degree_distribution(e))) == {3: 1, 1: 1}
    assert dict(rows(degrees.in_degrees(e))) == {2: 2, 1: 1, 3: 1, 4: 1}
    lenient = dict(rows(degrees.degree_distribution_with_unreadable(e)))
    assert lenient == {3: 1, 1: 1, 0: 0}


def test_two_hop_walks_brute_force(spark):
    rnd = random.Random(5)
    pairs = [(rnd.randrange(8), rnd.randrange(8)) for _ in range(40)] + [(s, 3) for s in range(20)] * 3
    e = spark.createDataFrame(pairs, "src bigint, dst bigint")
    expected = collections.Counter((a, d) for a, b in pairs for c, d in pairs if b == c)
    assert {(s, d): n for s, d, n in rows(adj.two_hop_walks(spark, e))} == dict(expected)


def test_connected_components_brute_force(spark, scratch):
    rnd = random.Random(11)
    pairs = [(rnd.randrange(200), rnd.randrange(200)) for _ in range(150)] + [(500, 500), (7, 7), (7, 7)]
    chain = [(1000 + i + 1, 1000 + i) for i in range(40)]
    pairs += chain
    e = spark.createDataFrame(pairs + [(None, 3), (4, None)], "src bigint, dst bigint")
    got = dict(rows(components.connected_components(spark, e, f"{scratch}/cc")))
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(list)
    for v in {x for p in pairs for x in p}:
        members[find(v)].append(v)
    expected = {v: min(vs) for vs in members.values() for v in vs}
    assert got == expected


def test_pagerank_matches_power_iteration(spark, scratch):
    pairs = [(0, 1), (0, 1), (1, 2), (2, 0), (2, 3), (3, 3), (4, 0), (1, 5)]
    e = spark.createDataFrame(pairs, "src bigint, dst bigint")
    got = dict(rows(components.pagerank(spark, e, f"{scratch}/pr", iterations=20)))
    ids = sorted({x for p in pairs for x in p})
    n = len(ids)
    outw = collections.Counter(a for a, _ in pairs)
    r = np.full(n, 1.0 / n)
    for _ in range(20):
        new = np.zeros(n)
        for a, b in pairs:
            new[ids.index(b)] += r[ids.index(a)] / outw[a]
        dangling = sum(r[ids.index(v)] for v in ids if outw[v] == 0)
        r = 0.15 / n + 0.85 * (new + dangling / n)
    assert got.keys() == set(ids)
    for v in ids:
        assert got[v] == pytest.approx(r[ids.index(v)], rel=1e-9)
    assert sum(got.values()) == pytest.approx(1.0)


def test_first_rows_per_group(spark):
    df = spark.createDataFrame([(f, n, n * 10) for f in ("a", "b") for n in range(20, 0, -1)],
                               "file string, line_no bigint, id bigint")
    got = rows(partition.first_rows_per_group(df, 5, "file", ["line_no"]).select("file", "line_no"))
    assert sorted(got) == [(f, n) for f in ("a", "b") for n in range(1, 6)]


def test_propagate_max_reach(spark, scratch):
    e = spark.createDataFrame([(5, 1), (1, 2), (2, 3), (3, 4)], "src bigint, dst bigint")
    v = degrees.edge_vertices(e).select("id", F.col("id").alias("value"))
    out = dict(rows(partition.propagate(spark, v, e, lambda x: x, F.max,
                                        lambda old, msg: F.greatest(old, F.coalesce(msg, old)),
                                        2, f"{scratch}/mp")))
    assert out == {5: 5, 1: 5, 2: 5, 3: 3, 4: 4}
