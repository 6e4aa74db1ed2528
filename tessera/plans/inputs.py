"""Typed inputs the jobs share, derived from the raw tables with Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.adjacency import adjacency_to_edges
from tessera.sources.tables import read_table
from tessera.sources.text import (
    accepted,
    adjacency_lines,
    department_lines,
    edge_lines,
    employee_lines,
    family_lines,
    lenient_edge_lines,
    matrix_lines,
    measure_lines,
    number_lines,
    point_lines,
    rejected,
    scan_text_files,
)


#: Paths of raw text files that a job reads instead of a table of lines.
Files = str | list[str] | None


def raw_lines(spark: SparkSession, tables_dir: str, family: str, files: Files = None,
              table: str = "text_lines") -> DataFrame:
    """``(file, line_no, line)`` of the text files in ``files``, or of one family in a table of lines."""
    if files:
        return scan_text_files(spark, files)
    return family_lines(read_table(spark, tables_dir, table).select("file", "line_no", "line"), family)


def bad_lines(spark: SparkSession, parsed: DataFrame, files: Files = None) -> DataFrame:
    """The lines of ``parsed`` that do not parse, numbered if they were read from ``files``."""
    bad = rejected(parsed)
    return number_lines(scan_text_files(spark, files), bad) if files else bad


def parsed_adjacency(spark: SparkSession, tables_dir: str, files: Files = None) -> DataFrame:
    return adjacency_lines(raw_lines(spark, tables_dir, "adjacency", files))


def adjacency(spark: SparkSession, tables_dir: str, files: Files = None) -> DataFrame:
    """``(file, line_no, id, adjacent)`` of the valid adjacency lines."""
    return accepted(parsed_adjacency(spark, tables_dir, files), "id", "adjacent")


def adjacency_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, dst)``: one edge per listed neighbour of every valid adjacency line."""
    return adjacency_to_edges(adjacency(spark, tables_dir))


def parsed_edges(spark: SparkSession, tables_dir: str, files: Files = None) -> DataFrame:
    return edge_lines(raw_lines(spark, tables_dir, "edges", files))


def lenient_edges(spark: SparkSession, tables_dir: str, files: Files = None) -> DataFrame:
    return lenient_edge_lines(raw_lines(spark, tables_dir, "edges", files))


def parsed_matrix(spark: SparkSession, tables_dir: str, files: Files = None) -> DataFrame:
    return matrix_lines(raw_lines(spark, tables_dir, "matrix", files))


def parsed_points(spark: SparkSession, tables_dir: str, files: Files = None) -> DataFrame:
    return point_lines(raw_lines(spark, tables_dir, "points", files))


def parsed_measures(spark: SparkSession, tables_dir: str, files: Files = None) -> DataFrame:
    return measure_lines(raw_lines(spark, tables_dir, "measures", files))


def parsed_employees(spark: SparkSession, tables_dir: str, files: Files = None) -> DataFrame:
    return employee_lines(raw_lines(spark, tables_dir, "employees", files, "staff_lines"))


def parsed_departments(spark: SparkSession, tables_dir: str, files: Files = None) -> DataFrame:
    return department_lines(raw_lines(spark, tables_dir, "departments", files, "staff_lines"))


def graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "graph_edges")


def usable_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed edges with both ends present."""
    return graph_edges(spark, tables_dir).select("src", "dst") \
        .filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
