"""The bounds that a balanced partition keeps, on made-up graphs and on whole tables."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tessera.operators import balance
from tessera.plans import graph, inputs, jobs
from tessera.state import RoundStore


def judge(parts, links, n_parts=10, slack=0.05):
    """Assert that parts are balanced; the share of vertices that another part with room would suit better."""
    part = dict(parts)
    assert len(part) == len(parts) and set(part.values()) <= set(range(n_parts))
    limit = math.ceil(round((1 + slack) * len(part) / n_parts, 6))
    size = Counter(part.values())
    assert max(size.values(), default=0) <= limit
    near = defaultdict(Counter)
    for a, b in links:
        near[a][part[b]] += 1
    unhappy = sum(any(n > near[v][part[v]] and size[k] < limit for k, n in near[v].items()) for v in part)
    return unhappy / max(1, len(part))


def test_planted_groups_are_found(spark, scratch):
    rnd = random.Random(9)
    ids = rnd.sample(range(100_000), 600)
    pairs = {frozenset(rnd.sample(range(600), 2)) for _ in range(500)}
    pairs |= {frozenset((60 * g + i, 60 * g + j)) for g in range(10) for i, j in (rnd.sample(range(60), 2) for _ in range(500))}
    edges = spark.createDataFrame([(ids[a], ids[b]) for a, b in map(tuple, pairs)] + [(ids[0], ids[0]), (ids[1], 200_000)],
                                  "src long, dst long")
    vertices = spark.createDataFrame([(i,) for i in ids + [200_001]], "id long")
    links = balance.mutual_links(vertices, edges)
    parts = balance.balanced_partition(spark, vertices, links, scratch)
    both = [tuple(r) for r in links.collect()]
    assert len(both) == len(set(both)) == 2 * len(pairs)
    assert judge([tuple(r) for r in parts.collect()], both) <= 0.01
    within, between = balance.links_within_and_between(links, parts).first()
    assert within + between == len(pairs) and within > between  # 1 to 9 by chance


def test_full_parts_admit_exactly_as_many_as_fit(spark):
    wishes = spark.range(5000).selectExpr("0 part", "cast(id % 2 + 1 as int) target",
                                          "case when id % 5 > 0 then (id * 7919) % 4000 * 1000003 end rank")
    bound, sizes = balance.admit(wishes, [5000, 10, 0], 1500)
    assert sizes == [5000 - 1490 - 1500, 1500, 1500]
    entered = Counter(r.target for r in wishes.collect() if r["rank"] is not None and r["rank"] < bound[r.target])
    assert entered == {1: 1490, 2: 1500}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_adjacency_tables_keep_both_bounds(spark, data_root, scratch, folder):
    tables = str(data_root / folder)
    parts = {tuple(r) for r in graph.balanced_partition(spark, tables, scratch).collect()}
    links = [tuple(r) for r in RoundStore(spark, f"{scratch}/balance").load("links", 0).collect()]
    assert {v for v, _ in parts} == {r.id for r in inputs.adjacency(spark, tables).select("id").collect()}
    assert judge(list(parts), links) <= 0.01
    # A second run only reads what the first one saved.
    assert {tuple(r) for r in graph.balanced_partition(spark, tables, scratch).collect()} == parts


def test_stopped_run_ends_like_an_unbroken_one(spark, data_root, scratch, monkeypatch):
    tables = str(data_root / "sf0.001")
    whole = graph.balanced_partition(spark, tables, f"{scratch}/whole").collect()
    admit, calls = balance.admit, []

    def stop(*args):
        calls.append(1)
        if len(calls) == 3:
            raise KeyboardInterrupt
        return admit(*args)

    monkeypatch.setattr(balance, "admit", stop)
    with pytest.raises(KeyboardInterrupt):
        graph.balanced_partition(spark, tables, f"{scratch}/stopped")
    assert sorted(graph.balanced_partition(spark, tables, f"{scratch}/stopped").collect()) == sorted(whole)


def test_runner_reports_links(spark, data_root, scratch):
    report = jobs.run("balanced_partition", spark, str(data_root / "sf0.001"), f"{scratch}/out", f"{scratch}/state")
    assert report["n_within"] > 0 and report["n_between"] > 0
