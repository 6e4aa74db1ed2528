"""Ingest jobs for the raw text files: typed rows plus a quarantine of bad lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import inputs
from tessera.sources.text import FAMILY_CHECKS, accepted, rejected


def parse_adjacency_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid adjacency lines as ``(file, line_no, id, adjacent)``."""
    return inputs.adjacency(spark, tables_dir)


def adjacency_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacency lines the strict reader rejects, unchanged."""
    return rejected(inputs.parsed_adjacency(spark, tables_dir))


def ingest_edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid edge lines as ``(file, line_no, src, dst)``."""
    return accepted(inputs.parsed_edges(spark, tables_dir), "src", "dst")


def edge_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge lines the strict reader rejects, unchanged."""
    return rejected(inputs.parsed_edges(spark, tables_dir))


def lenient_edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edge line, with unreadable fields as null."""
    return inputs.lenient_edges(spark, tables_dir)


def parse_matrix_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid coordinate lines as ``(file, line_no, matrix, i, j, v)``."""
    return accepted(inputs.parsed_matrix(spark, tables_dir), "matrix", "i", "j", "v")


def parse_point_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid point lines as ``(file, line_no, x, y)``."""
    return accepted(inputs.parsed_points(spark, tables_dir), "x", "y")


def parse_measure_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid measure lines as ``(file, line_no, key, value)``."""
    return accepted(inputs.parsed_measures(spark, tables_dir), "key", "value")


def text_line_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file family: files, lines, and how many lines the strict reader accepts and rejects.

    One pass over the lines table: each line is checked by its own family's rule in a
    single projection, then one grouped count gives every family's row.
    """
    lines = inputs.read_table(spark, tables_dir, "text_lines").select("file", "line")
    family = F.substring_index(F.col("file"), "/", 1)
    check = None
    for name, rule in FAMILY_CHECKS.items():
        cond = family == F.lit(name)
        check = F.when(cond, rule(F.col("line"))) if check is None else check.when(cond, rule(F.col("line")))
    flagged = lines.select(family.alias("family"), "file", check.alias("valid")) \
        .filter(F.col("family").isin(*FAMILY_CHECKS))
    return flagged.groupBy("family").agg(
        F.countDistinct("file").alias("n_files"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("valid").cast("bigint")).alias("n_valid"),
        F.sum((~F.col("valid")).cast("bigint")).alias("n_rejected"),
    )
