"""Strict, lenient and quarantining readers on small hand-made lines."""

from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.sources import sinks
from tessera.sources.records import parse_records
from tessera.sources.text import (
    adjacency_valid,
    edge_valid,
    matrix_valid,
    measure_valid,
    point_valid,
    accepted,
    adjacency_lines,
    edge_lines,
    lenient_edge_lines,
    matrix_lines,
    measure_lines,
    point_lines,
    read_text_files,
    rejected,
)


def lines(spark, file, texts):
    return spark.createDataFrame([(file, i + 1, t) for i, t in enumerate(texts)],
                                 "file string, line_no bigint, line string")


def test_edges_strict_and_lenient(spark):
    df = lines(spark, "edges/a.txt", ["1,2", "x,3", "4", "5,6,7", " 8 , 9", "10,11\r",
                                      "", "9223372036854775808,1", "+3,-4", "1,2,", "#junk"])
    parsed = edge_lines(df)
    good = {(r.line_no, r.src, r.dst) for r in accepted(parsed, "src", "dst").collect()}
    assert good == {(1, 1, 2), (4, 5, 6), (6, 10, 11), (9, 3, -4), (10, 1, 2)}
    bad = {r.line_no for r in rejected(parsed).collect()}
    assert bad == {2, 3, 5, 7, 8, 11}
    lenient = {r.line_no: (r.src, r.dst) for r in lenient_edge_lines(df).collect()}
    assert lenient[2] == (None, 3)
    assert lenient[3] == (4, None)
    assert lenient[4] == (5, 6)
    assert lenient[5] == (8, 9)
    assert lenient[7] == (None, None)
    assert lenient[8] == (None, 1)


def test_adjacency_lines(spark):
    df = lines(spark, "adjacency/a.txt", ["1,3,4", "2", "3,5,5,3,", "4,,5", " 5", "6,x", "7,1\r",
                                          "", "8,9,,", "0"])
    parsed = adjacency_lines(df)
    good = {r.line_no: (r.id, list(r.adjacent)) for r in accepted(parsed, "id", "adjacent").collect()}
    assert good == {1: (1, [3, 4]), 2: (2, []), 3: (3, [5, 5, 3]), 7: (7, [1]), 9: (8, [9]), 10: (0, [])}
    assert {r.line_no for r in rejected(parsed).collect()} == {4, 5, 6, 8}


def test_matrix_points_measures(spark):
    m = matrix_lines(lines(spark, "matrix/M-0.txt", ["1,2,0.5", "1,2,1e400", "1,2,NaN", "1,2", "1,2,-3.25,x",
                                                     "1, 2,3", "1,2,.5", "4,5,2E3\r"]))
    assert {(r.matrix, r.i, r.j, r.v) for r in accepted(m, "matrix", "i", "j", "v").collect()} == {
        ("M", 1, 2, 0.5), ("M", 1, 2, -3.25), ("M", 4, 5, 2000.0)}
    p = point_lines(lines(spark, "points/p.txt", ["1.5,2", "1.5,x2", "3,4,extra field", "-1e2,+2.0"]))
    assert {(r.x, r.y) for r in accepted(p, "x", "y").collect()} == {(1.5, 2.0), (3.0, 4.0), (-100.0, 2.0)}
    s = measure_lines(lines(spark, "measures/m.txt", ["1,2.5", " 1,2.5", "2147483648,1", "3,4,a b", "-7,-0.5"]))
    assert {(r.key, r.value) for r in accepted(s, "key", "value").collect()} == {(1, 2.5), (-7, -0.5)}


def test_quarantine_and_rows_partition_every_line(spark, data_root):
    from tessera.plans import inputs
    folder = str(data_root / "odd")
    for family, parsed in [("adjacency", inputs.parsed_adjacency(spark, folder)),
                           ("edges", inputs.parsed_edges(spark, folder))]:
        total = inputs.raw_lines(spark, folder, family).count()
        assert parsed.filter("valid").count() + rejected(parsed).count() == total


def test_read_text_files_numbers_lines(spark, scratch):
    folder = Path(scratch) / "in"
    folder.mkdir()
    texts = {"a.txt": [f"{i},{i + 1}" for i in range(2000)], "b.txt": ["x", "", "1,2"]}
    for name, body in texts.items():
        (folder / name).write_text("\n".join(body) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_files(spark, str(folder)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(Path(r.file).name, {})[r.line_no] = r.line
    for name, body in texts.items():
        assert by_file[name] == {i + 1: t for i, t in enumerate(body)}


def test_sinks_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, 2, 0.5, "a b"), (3, None, -1.0, None)],
                               "i bigint, j bigint, v double, s string")
    sinks.write_keyed_text(df, f"{scratch}/keyed", ["i", "j"], ["v"])
    assert sorted(r.value for r in spark.read.text(f"{scratch}/keyed").collect()) == ["1 2\t0.5", "3 \t-1.0"]
    sinks.write_delimited(df, f"{scratch}/csv")
    assert sorted(r.value for r in spark.read.text(f"{scratch}/csv").collect()) == ["1,2,0.5,a b", "3,,-1.0,"]
    sinks.write_lines(df.filter(F.col("j").isNotNull()), f"{scratch}/lines", "(%s,%s)", ["i", "j"])
    assert [r.value for r in spark.read.text(f"{scratch}/lines").collect()] == ["(1,2)"]
    back = sinks.snapshot(spark, df, f"{scratch}/snap")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_job_runner_writes_text_and_quarantine(spark, data_root, scratch):
    import pytest
    from tessera.plans.jobs import run
    folder = str(data_root / "sf0.001")
    run("degree_distribution", spark, folder, scratch)
    lines_out = [r.value for r in spark.read.text(f"{scratch}/degree_distribution").collect()]
    assert lines_out and all(len(v.split("\t")) == 2 for v in lines_out)
    report = run("ingest_edge_lines", spark, str(data_root / "odd"), scratch)
    assert report["quarantined"] > 0
    with pytest.raises(ValueError):
        run("ingest_edge_lines", spark, str(data_root / "odd"), f"{scratch}/strict", strict=True)
    run("kmeans", spark, folder, scratch)
    assert all(v.startswith("(") for v in (r.value for r in spark.read.text(f"{scratch}/kmeans").collect()))
    run("bfs_partition", spark, folder, scratch)
    sizes = dict(v.split("\t") for v in (r.value for r in spark.read.text(f"{scratch}/bfs_partition").collect()))
    assert sum(map(int, sizes.values())) == spark.read.parquet(f"{scratch}/bfs_partition_labels").count()


def test_records_strict_and_lenient_from_files(spark, scratch):
    import pytest
    from tessera.sources import records
    folder = Path(scratch) / "e"
    folder.mkdir()
    (folder / "part.txt").write_text("1,2\nx,3\n4\n5,6,7\n")
    with pytest.raises(ValueError):
        records.read_edges(spark, str(folder))
    rows, bad = records.read_edges(spark, str(folder), on_error="quarantine")
    assert sorted(map(tuple, rows.collect())) == [(1, 2), (5, 6)]
    assert sorted(r.line_no for r in bad.collect()) == [2, 3]
    lenient = records.read_lenient(spark, str(folder), records.EDGE_SCHEMA)
    assert sorted(map(tuple, lenient.collect()), key=repr) == sorted([(1, 2), (None, 3), (4, None), (5, 6)], key=repr)
    adj = Path(scratch) / "a"
    adj.mkdir()
    (adj / "g.txt").write_text("1,2,3\n2\n3,1,\n")
    got = {r.id: list(r.adjacent) for r in records.read_adjacency(spark, str(adj)).collect()}
    assert got == {1: [2, 3], 2: [], 3: [1]}
    m = Path(scratch) / "m"
    m.mkdir()
    (m / "M.txt").write_text("0,0,1.5\n1,2,-2\n")
    assert sorted(map(tuple, records.read_matrix(spark, str(m), "M").select("matrix", "i", "j", "v").collect())) == [
        ("M", 0, 0, 1.5), ("M", 1, 2, -2.0)]
    p = Path(scratch) / "p"
    p.mkdir()
    (p / "pts.txt").write_text("1.2,1.2\n3.2,1.2\n")
    assert records.read_points(spark, str(p)).count() == 2


def test_only_one_trailing_carriage_return_is_dropped(spark):
    """Made-up lines: a second carriage return, or one inside a line, spoils a number."""
    made = ["1,2,3\r", "1,2,3\r\r", "1\r,2,3", "1,2\r,3"]
    lines = spark.createDataFrame([("f", i, line) for i, line in enumerate(made)], "file string, line_no long, line string")
    for check in (adjacency_valid, matrix_valid, edge_valid):
        assert [r[0] for r in lines.orderBy("line_no").select(check(F.col("line"))).collect()][:3] == [True, check is edge_valid, False]
    pairs = lines.withColumn("line", F.regexp_replace("line", ",3", ""))
    for check in (edge_valid, point_valid, measure_valid):
        assert [r[0] for r in pairs.orderBy("line_no").select(check(F.col("line"))).collect()] == [True, False, False, True]


def test_numbers_beyond_a_smallint_are_bad_fields(spark):
    lines = spark.createDataFrame([("f", 1, "40000"), ("f", 2, "7"), ("f", 3, "7\r\r")], "file string, line_no long, line string")
    got = parse_records(lines, StructType.fromDDL("n smallint")).orderBy("line_no").select("n", "valid").collect()
    assert [tuple(r) for r in got] == [(None, False), (7, True), (None, False)]
