"""Graph structure and cluster counts on small made-up inputs, against brute force."""

import random

import numpy as np
import pytest

from tessera.operators import structure
from tessera.operators.cluster_count import compare_cluster_counts
from tessera.plans import jobs
from tessera.state import RoundStore

EDGES = "src bigint, dst bigint"


def random_edges(seed, n=30, m=55):
    r = random.Random(seed)
    edges = [(r.randrange(n), r.randrange(n)) for _ in range(m)]
    return edges + edges[:5] + [(99, 99), (None, 1), (2, None)]


def cores(edges):
    near = {v: set() for e in edges if None not in e for v in e}
    for a, b in edges:
        if None not in (a, b) and a != b:
            near[a].add(b)
            near[b].add(a)
    out, k = {}, 0
    while near:
        low = [v for v in near if len(near[v]) <= k]
        k += not low
        for v in low:
            out[v] = k
            for w in near.pop(v):
                near[w].discard(v)
    return out


def strong(edges):
    out = {v: {v} for e in edges if None not in e for v in e}
    for _ in out:
        for a, b in edges:
            if None not in (a, b):
                out[a] = out[a] | out[b]
    return {v: min(w for w in out[v] if v in out[w]) for v in out}


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("job, expected", [(structure.core_numbers, cores),
                                           (structure.strongly_connected_components, strong)])
def test_stopped_run_resumes_to_the_brute_force_answer(spark, scratch, monkeypatch, job, expected, seed):
    edges = random_edges(seed)
    df = spark.createDataFrame(edges, EDGES)
    write, calls = RoundStore.write_note, []

    def stop_at_third(self, name, text):
        calls.append(name)
        if len(calls) == 3:
            raise InterruptedError
        write(self, name, text)

    monkeypatch.setattr(RoundStore, "write_note", stop_at_third)
    with pytest.raises(InterruptedError):
        job(spark, df, scratch)
    monkeypatch.setattr(RoundStore, "write_note", write)
    assert dict(job(spark, df, scratch).collect()) == expected(edges)
    assert dict(job(spark, df, scratch).collect()) == expected(edges)


def test_empty_graph(spark, scratch):
    df = spark.createDataFrame([(None, 1)], EDGES)
    for name in ("triangle_counts", "core_numbers", "strongly_connected_components"):
        assert getattr(structure, name)(spark, df, f"{scratch}/{name}").collect() == []


def test_cluster_counts_match_pairwise_distances(spark):
    rng = np.random.default_rng(5)
    p = np.r_[rng.normal(0, 1, (40, 2)), rng.normal(8, 1, (30, 2)), [[500.0, 500.0]]]
    start = np.array([[0, 0], [7, 7], [400, 400], [-900, 0]], float)
    points = spark.createDataFrame([(float(x), float(y)) for x, y in p] + [(None, 1.0)], "x double, y double")
    centroids = spark.createDataFrame([(i, *map(float, c)) for i, c in enumerate(start)], "cid int, x double, y double")
    got = {r.k: r for r in compare_cluster_counts(spark, points, centroids, [1, 2, 3, 4, 5]).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    for k, row in got.items():
        c = start[:k]
        for _ in range(5):
            own = ((p[:, None] - c) ** 2).sum(2).argmin(1)
            c = np.array([p[own == i].mean(0) for i in range(len(c)) if (own == i).any()])
        own = ((p[:, None] - c) ** 2).sum(2).argmin(1)
        apart = ((p[:, None] - p) ** 2).sum(2)
        s = []
        for i in range(len(p)):
            mine = own == own[i]
            others = [apart[i, own == j].mean() for j in set(own) - {own[i]}]
            a = apart[i, mine].sum() / max(1, mine.sum() - 1)
            s.append((min(others) - a) / max(a, min(others)) if others and mine.sum() > 1 else 0)
        assert row.n_clusters == len(set(own))
        assert row.cost == pytest.approx(((p - c[own]) ** 2).sum())
        assert row.silhouette == pytest.approx(np.mean(s))


def test_cluster_counts_without_points(spark):
    none = spark.createDataFrame([], "x double, y double")
    one = spark.createDataFrame([(1, 0.0, 0.0)], "cid int, x double, y double")
    assert [tuple(r) for r in compare_cluster_counts(spark, none, one, [1]).collect()] == [(1, 0, 0.0, None)]


@pytest.mark.parametrize("name", ["degree_distribution_from_text_strict", "employee_department_from_text",
                                  "kmeans_from_text"])
def test_jobs_on_raw_lines_write_text_and_a_quarantine(spark, data_root, scratch, name):
    report = jobs.run(name, spark, str(data_root / "odd"), scratch)
    bad = spark.read.parquet(f"{scratch}/{name}_quarantine")
    assert bad.columns == ["file", "line_no", "line"] and bad.count() == report["quarantined"]
    lines = [r.value for r in spark.read.text(f"{scratch}/{name}").collect()]
    assert lines and all(line.startswith("(") if name == "kmeans_from_text" else "\t" in line for line in lines)
