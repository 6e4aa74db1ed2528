"""Vertex degrees and their distributions over an edge table ``(src, dst)``.

All of these are one or two ``groupBy().count()`` steps. Spark counts partially before
each shuffle (a map-side combine), so a hub vertex holding a large share of the rows
sends one partial count per input partition, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def out_degrees(edges: DataFrame, src: str = "src") -> DataFrame:
    """``(src, degree)``: edge rows per non-null source, repeats and self-loops included."""
    return (
        edges.filter(F.col(src).isNotNull())
        .groupBy(src)
        .agg(F.count(F.lit(1)).alias("degree"))
    )


def in_degrees(edges: DataFrame, dst: str = "dst") -> DataFrame:
    """``(dst, degree)``: edge rows per non-null target."""
    return (
        edges.filter(F.col(dst).isNotNull())
        .groupBy(dst)
        .agg(F.count(F.lit(1)).alias("degree"))
    )


def value_histogram(df: DataFrame, column: str, count_alias: str = "n") -> DataFrame:
    """``(column, n)``: rows per exact value of ``column``."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_alias))


def degree_distribution(edges: DataFrame, src: str = "src") -> DataFrame:
    """``(degree, n_vertices)``: how many sources have each out-degree; no degree-0 row."""
    return value_histogram(out_degrees(edges, src), "degree", "n_vertices")


def in_degree_distribution(edges: DataFrame, dst: str = "dst") -> DataFrame:
    """``(degree, n_vertices)``: how many targets have each in-degree; no degree-0 row."""
    return value_histogram(in_degrees(edges, dst), "degree", "n_vertices")


def degree_distribution_with_unreadable(edges: DataFrame, src: str = "src") -> DataFrame:
    """Out-degree distribution of leniently read edges.

    Lines whose source could not be read have a null ``src``. When there is at least
    one, the result carries one extra row ``(0, 0)``, the mark that a count over a
    null group leaves; otherwise there is no degree-0 row.
    """
    dist = degree_distribution(edges, src)
    unreadable = (
        edges.filter(F.col(src).isNull())
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 0)
        .select(F.lit(0).cast("bigint").alias("degree"), F.lit(0).cast("bigint").alias("n_vertices"))
    )
    return dist.unionByName(unreadable)


def edge_vertices(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(id)``: every distinct non-null vertex occurring as a source or a target."""
    both = edges.select(F.col(src).alias("id")).unionByName(edges.select(F.col(dst).alias("id")))
    return both.filter(F.col("id").isNotNull()).distinct()
