"""The jobs on raw text, run on files; the figures are worked out by hand."""

from pathlib import Path

import pytest

from tessera.plans import cluster, graph, jobs, matrix, relational
from tessera.sources import records


def files(folder, **texts):
    made = []
    for name, text in texts.items():
        path = Path(folder) / name
        path.mkdir()
        (path / "part.txt").write_text(text)
        made.append(str(path))
    return made


def test_lenient_rows_come_from_one_scan(spark, scratch):
    (path,) = files(scratch, edges="1,2\nx,3\n")
    plan = records.read_lenient(spark, path, records.EDGE_SCHEMA)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan text") == 1 and "Exchange" not in plan and "Join" not in plan
    rows, bad = records.read_edges(spark, path, on_error="quarantine")
    assert rows._jdf.queryExecution().executedPlan().toString().count("FileScan text") == 1
    assert [(r.line_no, r.line) for r in bad.collect()] == [(2, "x,3")]
    with pytest.raises(ValueError, match="bad line 2"):
        records.read_edges(spark, path)


def test_line_numbers_count_over_the_parts_of_a_file(spark, scratch):
    (path,) = files(scratch, edges="".join(f"{i},{i}\n" if i % 1000 else f"bad {i}\n" for i in range(1, 5001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        rows, bad = records.read_edges(spark, path, on_error="quarantine")
        assert rows.rdd.getNumPartitions() > 3
        assert {(r.line_no, r.line) for r in bad.collect()} == {(k, f"bad {k}") for k in range(1000, 5001, 1000)}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_jobs_read_given_files(spark, data_root, scratch):
    edges, m, n, staff, departments, points, lists = files(
        scratch, edges="1,2\n1,3\n2,1\nbad\n", m="0,0,2\n0,1,1\nx\n1,1,-1\n", n="0,0,3\n1,0,4\n1,1,0.5\n",
        staff="Ann,1,Main Street\nBob,2,Side Street\nnobody\n", departments="Sales,1\nOps,2\n",
        points="1.5,2\n1.5,4\n?,?\n", lists="1,2,3\n2\n3,1\n")
    tables = str(data_root / "sf0.001")
    assert {tuple(r) for r in graph.degree_distribution_from_text_strict(spark, tables, edges).collect()} == {(2, 1), (1, 1)}
    product = {tuple(r) for r in matrix.matrix_multiply_from_text(spark, tables, m, n).collect()}
    assert product == {(0, 0, 10.0), (0, 1, 0.5), (1, 0, -4.0), (1, 1, -0.5)}
    joined = relational.employee_department_from_text(spark, tables, staff, departments).collect()
    assert {tuple(r) for r in joined} == {(1, "Ann", "Sales"), (2, "Bob", "Ops")}
    assert sum(r.n_points for r in cluster.kmeans_from_text(spark, tables, files=points).collect()) == 2
    labels = {r.id: r.label for r in graph.bfs_partition_labels(spark, tables, files=lists).collect()}
    assert labels == {1: 1, 2: 2, 3: 3}

    report = jobs.run("employee_department_from_text", spark, tables, f"{scratch}/out", files=[staff, departments])
    assert report["quarantined"] == 1
    bad = spark.read.parquet(f"{scratch}/out/employee_department_from_text_quarantine").first()
    assert (bad.line_no, bad.line) == (3, "nobody")
    jobs.run("degree_distribution_from_text_strict", spark, tables, f"{scratch}/out", files=[edges])
    lines = spark.read.text(f"{scratch}/out/degree_distribution_from_text_strict").collect()
    assert {r.value for r in lines} == {"2\t1", "1\t1"}
    with pytest.raises(ValueError):
        jobs.run("out_degrees", spark, tables, f"{scratch}/out", files=[edges])
