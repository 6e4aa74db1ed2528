"""Approximate and sampling jobs over the observed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import sketches
from tessera.plans import inputs


def approx_distinct_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct vertices."""
    return sketches.approx_distinct_vertices(inputs.graph_edges(spark, tables_dir).select("src", "dst"))


def approx_daily_distinct_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active sources per UTC day."""
    return sketches.approx_daily_distinct_sources(
        inputs.graph_edges(spark, tables_dir).select("src", "seen_at"))


def approx_out_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th, 99th and 99.9th percentiles of the out-degrees."""
    return sketches.approx_degree_quantiles(inputs.graph_edges(spark, tables_dir).select("src"))


def approx_top_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 busiest sources and their edge counts."""
    return sketches.top_sources(inputs.graph_edges(spark, tables_dir).select("src"), 100)


def edge_sample(spark: SparkSession, tables_dir: str, seed: int = 17) -> DataFrame:
    """A repeatable one-percent Bernoulli sample of the edge observations."""
    return sketches.bernoulli_sample(
        inputs.graph_edges(spark, tables_dir).select("src", "dst", "seen_at"), 0.01, seed)
