"""Run a job and write its outputs.

``python -m tessera.plans.jobs NAME --tables DIR --out DIR [--state DIR] [--files PATH ...] [--strict]``

With ``--files`` a job on raw text reads those files instead of a table of lines. A job on two
kinds of files takes one path for each, in the order of its parameters.

Text results follow the line formats of the original programs: ``key<TAB>value`` for
the degree, matrix, join and mean results, comma-separated lines for delimited
outputs, and ``(x,y)`` lines for centroids. Parsed rows and their quarantines are
written as Parquet. Iterative jobs keep their rounds under ``--state`` (or a fresh
folder under the checkpoint folder) and resume from it when run again.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import partition
from tessera.plans import cluster, graph, incremental, matrix, relational, sketch, text
from tessera.sources import sinks
from tessera.sources.text import rejected
from tessera.state import new_state_dir
from tessera.streaming import jobs as streaming

# Where a job exists both as a stream and as a batch, its name means the stream.
MODULES = [streaming, graph, text, matrix, cluster, relational, sketch, incremental]


def find_job(name: str):
    for m in MODULES:
        f = getattr(m, name, None)
        if callable(f) and getattr(f, "__module__", "") == m.__name__:
            return f
    raise KeyError(f"no job named {name}")


def _call(name: str, spark: SparkSession, tables: str, state: str | None, files: list[str] | None = None) -> DataFrame:
    f = find_job(name)
    takes = [p for p in inspect.signature(f).parameters if p.endswith("files")]
    if files and not takes:
        raise ValueError(f"{name} reads no text files")
    given = dict(zip(takes, [files] if len(takes) == 1 else files or []))
    if state is not None and "state_dir" in inspect.signature(f).parameters:
        given["state_dir"] = state
    return f(spark, tables, **given)


def _parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def run(name: str, spark: SparkSession, tables: str, out: str, state: str | None = None,
        strict: bool = False, files: list[str] | None = None) -> dict:
    """Run job ``name`` over ``tables`` and write its outputs under ``out``; returns a report."""
    out = out.rstrip("/")
    report: dict = {"job": name}
    keyed = {
        "degree_distribution": (["degree"], ["n_vertices"]),
        "grouped_mean": (["key"], ["mean"]),
        "employee_department_join": (["dno"], ["ename", "dname"]),
        "degree_distribution_from_text_strict": (["degree"], ["n_vertices"]),
        "employee_department_from_text": (["dno"], ["ename", "dname"]),
    }
    # Jobs that compute from raw lines, with the parsed lines they leave the bad ones out of.
    from_lines = {
        "degree_distribution_from_text_strict": [text.inputs.parsed_edges],
        "employee_department_from_text": [text.inputs.parsed_employees, text.inputs.parsed_departments],
        "kmeans_from_text": [text.inputs.parsed_points],
        "matrix_multiply_from_text": [text.inputs.parsed_matrix],
    }
    quarantined = {
        "parse_adjacency_lines": text.inputs.parsed_adjacency,
        "ingest_edge_lines": text.inputs.parsed_edges,
        "parse_matrix_lines": text.inputs.parsed_matrix,
        "parse_point_lines": text.inputs.parsed_points,
        "parse_measure_lines": text.inputs.parsed_measures,
    }
    if name in from_lines:
        readers = from_lines[name]
        paths = [files] if len(readers) == 1 else files or [None] * len(readers)
        bad = [text.inputs.bad_lines(spark, parsed(spark, tables, own), own) for parsed, own in zip(readers, paths)]
        _parquet(reduce(DataFrame.unionByName, bad), f"{out}/{name}_quarantine")
        report["quarantined"] = spark.read.parquet(f"{out}/{name}_quarantine").count()
    if name in keyed:
        keys, values = keyed[name]
        sinks.write_keyed_text(_call(name, spark, tables, state, files), f"{out}/{name}", keys, values)
    elif name in ("sparse_matrix_multiply", "matrix_multiply_from_text"):
        cells = _call(name, spark, tables, state, files).orderBy("i", "j")
        sinks.write_keyed_text(cells, f"{out}/{name}", ["i", "j"], ["v"])
    elif name in ("degree_distribution_text", "employee_department_address"):
        sinks.write_delimited(_call(name, spark, tables, state, files), f"{out}/{name}")
    elif name == "employee_department_lines":
        _call(name, spark, tables, state, files).write.mode("overwrite").text(f"{out}/{name}")
    elif name == "edges_to_adjacency":
        adj = _call(name, spark, tables, state, files)
        adj.select(F.concat_ws(",", F.col("src").cast("string"),
                               F.array_join(F.col("adjacent").cast("array<string>"), ",")).alias("value")) \
            .write.mode("overwrite").text(f"{out}/{name}")
    elif name in ("bfs_partition", "max_label_partition", "edge_partition"):
        labels = _call(f"{name}_labels", spark, tables, state, files)
        _parquet(labels, f"{out}/{name}_labels")
        labels = spark.read.parquet(f"{out}/{name}_labels")
        sinks.write_keyed_text(partition.partition_sizes(labels), f"{out}/{name}", ["label"], ["size"])
        report["invalid_lines"] = rejected(text.inputs.parsed_adjacency(spark, tables, files)).count()
    elif name == "balanced_partition":
        state = state or new_state_dir(spark, name)
        _parquet(_call(name, spark, tables, state, files), f"{out}/{name}")
        report |= graph.balanced_partition_links(spark, tables, state).first().asDict()
    elif name == "truncated_svd":
        _parquet(_call(name, spark, tables, state), f"{out}/{name}")
        rows = spark.read.parquet(f"{out}/{name}").filter("side = 'row'").select(F.posexplode("factors").alias("k", "x"))
        lengths = rows.groupBy((F.col("k") + 1).alias("component")).agg(F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("value"))
        sinks.write_keyed_text(lengths.orderBy("component"), f"{out}/singular_values", ["component"], ["value"])
    elif name in ("kmeans", "kmeans_from_text"):
        final = _call(name, spark, tables, state, files)
        sinks.write_lines(final.orderBy("cid"), f"{out}/{name}", "(%s,%s)", ["x", "y"])
    elif name in quarantined:
        parsed = quarantined[name](spark, tables)
        bad = rejected(parsed)
        _parquet(bad, f"{out}/{name}_quarantine")
        n_bad = spark.read.parquet(f"{out}/{name}_quarantine").count()
        report["quarantined"] = n_bad
        if strict and n_bad:
            raise ValueError(f"{n_bad} lines failed the strict reader; see {out}/{name}_quarantine")
        _parquet(_call(name, spark, tables, state, files), f"{out}/{name}")
    else:
        _parquet(_call(name, spark, tables, state, files), f"{out}/{name}")
    return report


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("name")
    ap.add_argument("--tables", required=True)
    ap.add_argument("--out", required=True)
    ap.add_argument("--state")
    ap.add_argument("--files", nargs="+")
    ap.add_argument("--strict", action="store_true")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName(f"tessera-{args.name}").getOrCreate()
    print(run(args.name, spark, args.tables, args.out, args.state, args.strict, args.files))


if __name__ == "__main__":
    main(sys.argv[1:])
