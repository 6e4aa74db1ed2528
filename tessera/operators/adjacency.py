"""Adjacency lists and the edges they describe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.skew import join_splits, split_join


def adjacency_to_edges(adjacency: DataFrame, id_col: str = "id",
                       adjacent_col: str = "adjacent") -> DataFrame:
    """``(src, dst)``: one edge per list element; repeats and self-loops kept, empty lists give none."""
    return adjacency.select(
        F.col(id_col).alias("src"), F.explode(adjacent_col).alias("dst")
    )


def listed_ids(adjacency: DataFrame, id_col: str = "id") -> DataFrame:
    """``(id)``: distinct ids that have a line of their own."""
    return adjacency.select(F.col(id_col).alias("id")).distinct()


def merge_adjacency(adjacency: DataFrame) -> DataFrame:
    """``(id, adjacent, n_lines)``: lines sharing an id merged, neighbours sorted, repeats kept."""
    return adjacency.groupBy("id").agg(
        F.sort_array(F.flatten(F.collect_list("adjacent"))).alias("adjacent"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def edges_to_adjacency(edges: DataFrame) -> DataFrame:
    """``(src, adjacent)``: the distinct targets of each source in ascending order.

    Distinct pairs are taken first, shuffled on both columns, so a hub source's
    repeated rows collapse before its list is gathered.
    """
    pairs = edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull()) \
        .select("src", "dst").distinct()
    return pairs.groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("adjacent"))


def dangling_targets(edges: DataFrame, listed: DataFrame) -> DataFrame:
    """``(id, n_in)``: targets without a line of their own and how many edges reach them."""
    return (
        edges.join(listed, edges["dst"] == listed["id"], "left_anti")
        .groupBy(F.col("dst").alias("id"))
        .agg(F.count(F.lit(1)).alias("n_in"))
    )


def isolated_vertices(edges: DataFrame, listed: DataFrame) -> DataFrame:
    """``(id)``: listed ids that are neither the source nor the target of any edge."""
    touched = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    return listed.join(touched, "id", "left_anti")


def two_hop_walks(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``(src, dst, n_walks)``: walks src→m→dst of two edges, repeated edges multiplying.

    Edges are first counted per distinct pair, so the join multiplies multiplicities
    instead of repeated rows. Midpoints with far more walks than the rest are split on
    both sides, so a hub's walks are produced by several tasks. The per-(src, dst) sum then
    aggregates partially before its shuffle.
    """
    weighted = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))
    first = weighted.select(F.col("src"), F.col("dst").alias("mid"), F.col("w").alias("w1"))
    second = weighted.select(F.col("src").alias("mid"), F.col("dst"), F.col("w").alias("w2"))
    return (
        split_join(first, second, "mid", join_splits(spark, first, second, "mid"), ["src"], ["dst"])
        .groupBy("src", "dst")
        .agg(F.sum(F.col("w1") * F.col("w2")).alias("n_walks"))
    )


def link_recommendations(spark: SparkSession, edges: DataFrame, most: int = 10) -> DataFrame:
    """``(id, rank, other, n_common)``: vertices to suggest to each vertex as new neighbours.

    ``other`` is listed by ``n_common`` neighbours of ``id``, but not by itself. The first ``most``
    are kept, those with the most common neighbours first and the smaller id of equal ones.
    Spark keeps no more per vertex in each partition before it shuffles them.
    """
    links = edges.filter("src <> dst").distinct()
    fresh = two_hop_walks(spark, links).filter("src <> dst").join(links, ["src", "dst"], "left_anti")
    order = Window.partitionBy("src").orderBy(F.col("n_walks").desc(), "dst")
    return fresh.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most) \
        .select(F.col("src").alias("id"), "rank", F.col("dst").alias("other"), F.col("n_walks").alias("n_common"))
