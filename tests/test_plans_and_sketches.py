"""Plan shapes of the jobs, and the error bounds of the approximate ones."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.plans import cluster, graph, matrix, relational, sketch, text

from helpers import rows

PLANNED = [
    graph.degree_distribution, graph.degree_distribution_text, graph.out_degrees, graph.in_degree_distribution,
    graph.weekly_degree_distribution, graph.edges_to_adjacency, graph.two_hop_path_counts,
    graph.first_seeds, graph.first_seeds_per_file, graph.dangling_targets, graph.isolated_vertices,
    text.text_line_quality_report, matrix.sparse_matrix_multiply, matrix.matrix_product_row_sums,
    relational.employee_department_join, relational.grouped_mean, relational.measure_summary,
    cluster.nearest_centroid, sketch.approx_top_sources, sketch.approx_distinct_vertices,
]


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLANNED, ids=lambda f: f.__name__)
def test_no_cartesian_product_and_no_row_udf(spark, data_root, job):
    plan = physical(job(spark, str(data_root / "sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    plan = physical(graph.degree_distribution(spark, str(data_root / "sf0.001")))
    assert "ReadSchema: struct<src:bigint>" in plan
    assert "PushedFilters: [IsNotNull(src)]" in plan
    plan = physical(matrix.sparse_matrix_multiply(spark, str(data_root / "sf0.001")))
    assert "EqualTo(matrix,M)" in plan and "EqualTo(matrix,N)" in plan


def test_results_do_not_depend_on_partitioning(spark, data_root):
    folder = str(data_root / "sf0.001")
    base = sorted(rows(graph.degree_distribution(spark, folder)))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert sorted(rows(graph.degree_distribution(spark, folder))) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    total = spark.read.parquet(f"{folder}/graph_edges.parquet").filter("src IS NOT NULL").count()
    assert sum(d * n for d, n in base) == total


def test_approximations_within_bounds(spark, data_root):
    folder = str(data_root / "sf0.01")
    e = spark.read.parquet(f"{folder}/graph_edges.parquet")
    exact_v = e.select(F.explode(F.array("src", "dst")).alias("id")).filter("id IS NOT NULL").distinct().count()
    (est,) = rows(sketch.approx_distinct_vertices(spark, folder))
    assert abs(est[0] - exact_v) <= 0.02 * exact_v
    exact_daily = dict(rows(e.filter("src IS NOT NULL").groupBy(F.to_date("seen_at").alias("d"))
                            .agg(F.countDistinct("src"))))
    for day, n in rows(sketch.approx_daily_distinct_sources(spark, folder)):
        assert abs(n - exact_daily[day]) <= 0.02 * exact_daily[day]
    degs = sorted(r[0] for r in rows(graph.out_degrees(spark, folder).select("degree")))
    n = len(degs)
    qs = rows(sketch.approx_out_degree_quantiles(spark, folder))
    assert [q for q, _ in qs] == [0.5, 0.9, 0.99, 0.999]
    for q, d in qs:
        lo = degs.index(int(d)) + 1
        hi = n - degs[::-1].index(int(d))
        assert lo - 0.001 * n - 1 <= q * n <= hi + 0.001 * n + 1
    top = rows(sketch.approx_top_sources(spark, folder))
    exact = dict(rows(graph.out_degrees(spark, folder)))
    assert len(top) == 100 and all(exact[s] == c for s, c in top)
    m = spark.read.parquet(f"{folder}/measures.parquet").filter("key IS NOT NULL AND value IS NOT NULL")
    values = {}
    for k, v in rows(m):
        values.setdefault(k, []).append(v)
    for k, med in rows(relational.approx_measure_median(spark, folder)):
        vs = sorted(values[k])
        ranks = [i + 1 for i, v in enumerate(vs) if v == med]
        assert any(abs(r - len(vs) / 2) <= 0.01 * len(vs) + 1 for r in ranks)


def test_sample_is_repeatable_and_sized(spark, data_root):
    folder = str(data_root / "sf0.1")
    n = spark.read.parquet(f"{folder}/graph_edges.parquet").count()
    a = sketch.edge_sample(spark, folder, seed=3)
    b = sketch.edge_sample(spark, folder, seed=3)
    got = a.count()
    assert abs(got - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
