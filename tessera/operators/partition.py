"""Seeded graph partitioning by breadth-first label spreading.

A vertex within ``max_hops`` directed hops of some seed takes the label of a seed
nearest to it; among equally near seeds the smallest (``prefer="min"``) or largest
(``prefer="max"``) seed id wins. Labels are final once given, so each round only the
vertices labelled in the previous round send messages, and the loop ends early when a
round labels nothing.

Every round is saved under a state folder (see :class:`tessera.state.RoundStore`);
the labelled vertices of round ``d`` are exactly those at depth ``d``. A rerun with
the same folder skips finished rounds and continues from the last one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.layout import keyed_cache, partitions_for
from tessera.operators.skew import copy_per_salt, hot_keys, salt_rows
from tessera.state import RoundStore


def first_rows(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-k, merged from per-partition top-k)."""
    return df.orderBy(*order_by).limit(n)


def first_rows_per_group(df: DataFrame, n: int, group: str, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows of each group in ``order_by`` order.

    Spark keeps at most ``n`` rows per group in each partition before the shuffle,
    so a group holding most of the rows still moves only ``n`` rows per partition.
    """
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") <= n).drop("_rank")


def seeded_bfs(spark: SparkSession, edges: DataFrame, seeds: DataFrame, state_dir: str,
               max_hops: int | None, prefer: str = "min") -> DataFrame:
    """``(id, label, depth)`` of every vertex reached from a seed within ``max_hops``.

    ``edges`` is ``(src, dst)``; ``seeds`` is ``(id)``. ``max_hops=None`` runs until no
    new vertex is reached. Seeds label themselves at depth 0.
    """
    if prefer not in ("min", "max"):
        raise ValueError("prefer must be 'min' or 'max'")
    pick = F.min if prefer == "min" else F.max
    store = RoundStore(spark, state_dir)

    if not store.done("edges", 0):
        store.save("edges", 0, edges.select("src", "dst").filter(
            F.col("src").isNotNull() & F.col("dst").isNotNull()))
    saved = store.load("edges", 0)
    parts = partitions_for(store.size("edges", 0))
    if not store.done("hubs", 0):
        store.save("hubs", 0, hot_keys(spark, saved, "src", partitions=parts).withColumnRenamed("src", "id"))
    hubs = store.load("hubs", 0)
    graph = keyed_cache(spark, salt_rows(saved.withColumnRenamed("src", "id"), "id", hubs, ["dst"]),
                        ["id", "salt"], parts)

    if not store.done("labels", 0):
        store.save("labels", 0, seeds.select("id").filter(F.col("id").isNotNull()).distinct()
                   .select("id", F.col("id").alias("label"), F.lit(0).alias("depth")))

    hop = 0
    reached_last = None  # rows of round `hop`, when this run wrote it
    while max_hops is None or hop < max_hops:
        if store.done("labels", hop + 1):
            hop += 1
            reached_last = None
            continue
        if hop > 0:
            if reached_last is None:
                reached_last = 0 if store.load("labels", hop).isEmpty() else 1
            if reached_last == 0:
                break
        frontier = store.load("labels", hop)
        hop += 1
        visited = spark.read.parquet(*[store.folder("labels", r) for r in range(hop)])
        # A hub's edges lie in several salted partitions; its frontier row visits each.
        candidates = (
            copy_per_salt(frontier, "id", hubs).join(graph, ["id", "salt"])
            .groupBy(F.col("dst").alias("id"))
            .agg(pick("label").alias("label"))
        )
        reached = candidates.join(visited.select("id"), "id", "left_anti") \
            .withColumn("depth", F.lit(hop))
        # Count the round's rows while writing it; an empty round ends the search.
        reached_last = store.save_observed("labels", hop, reached, n=F.count(F.lit(1)))["n"]
        if reached_last == 0:
            break

    graph.unpersist()
    last = hop
    return spark.read.parquet(*[store.folder("labels", r) for r in range(last + 1)]) \
        .select("id", "label", F.col("depth").cast("int").alias("depth"))


def partition_sizes(labels: DataFrame) -> DataFrame:
    """``(label, size)``: vertices per label, unassigned vertices counted under -1."""
    return labels.groupBy(F.coalesce(F.col("label"), F.lit(-1).cast("bigint")).alias("label")) \
        .agg(F.count(F.lit(1)).alias("size"))


def bfs_partition(spark: SparkSession, adjacency: DataFrame, seeds: DataFrame, state_dir: str,
                  max_hops: int = 8) -> DataFrame:
    """``(id, label, depth)``: breadth-first partition, smallest nearest seed winning.

    Vertices are the listed ids plus the unlisted targets reached within ``max_hops``;
    listed vertices no seed reaches keep a null label and depth.
    """
    edges = adjacency.select("id", F.explode("adjacent").alias("dst")) \
        .select(F.col("id").alias("src"), "dst")
    reached = seeded_bfs(spark, edges, seeds, state_dir, max_hops, "min")
    listed = adjacency.select("id").distinct()
    return listed.join(reached, "id", "full")


def max_label_partition(spark: SparkSession, adjacency: DataFrame, seeds: DataFrame,
                        state_dir: str, max_hops: int = 6) -> DataFrame:
    """``(id, label)``: label spreading over listed vertices only, largest nearest seed winning.

    Edges to ids without a line are dropped; listed vertices without edges stay, unlabelled
    unless they are seeds.
    """
    listed = adjacency.select("id").distinct()
    edges = adjacency.select(F.col("id").alias("src"), F.explode("adjacent").alias("dst")) \
        .join(listed.withColumnRenamed("id", "dst"), "dst", "left_semi")
    reached = seeded_bfs(spark, edges, seeds, state_dir, max_hops, "max")
    return listed.join(reached.select("id", "label"), "id", "left")


def edge_partition(spark: SparkSession, edges: DataFrame, seeds: DataFrame, state_dir: str,
                   max_hops: int = 6) -> DataFrame:
    """``(id, label)``: label spreading over every edge endpoint, largest nearest seed winning.

    Vertices are exactly the endpoints of ``edges``; seeds that are not endpoints are dropped.
    """
    vertices = edges.select(F.col("src").alias("id")) \
        .unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    seeds = seeds.select("id").join(vertices, "id", "left_semi")
    reached = seeded_bfs(spark, edges, seeds, state_dir, max_hops, "max")
    return vertices.join(reached.select("id", "label"), "id", "left")


def edge_cut(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """``(src_label, dst_label, n_edges)``: edges counted by the labels of their ends (-1 if none)."""
    lab = labels.select("id", F.coalesce("label", F.lit(-1).cast("bigint")).alias("label"))
    return (
        edges.join(lab.select(F.col("id").alias("src"), F.col("label").alias("src_label")), "src")
        .join(lab.select(F.col("id").alias("dst"), F.col("label").alias("dst_label")), "dst")
        .groupBy("src_label", "dst_label")
        .agg(F.count(F.lit(1)).alias("n_edges"))
    )


def propagate(spark: SparkSession, vertices: DataFrame, edges: DataFrame,
              send: Callable[[Column], Column],
              merge: Callable[[Column], Column],
              update: Callable[[Column, Column], Column],
              rounds: int, state_dir: str) -> DataFrame:
    """Bounded message passing: ``(id, value)`` after ``rounds`` rounds.

    Each round, every edge ``src → dst`` carries ``send(value of src)`` to ``dst``;
    ``merge`` is an aggregate that combines a vertex's incoming messages (e.g. ``F.max``);
    ``update(old value, merged message)`` gives the new value, where the message is null
    for a vertex that received none. All three are Column expressions, so the loop stays
    a join, a partial aggregation and a left join per round, each round saved to
    ``state_dir``.
    """
    store = RoundStore(spark, state_dir)
    if not store.done("edges", 0):
        store.save("edges", 0, edges.select("src", "dst"))
    saved = store.load("edges", 0)
    parts = partitions_for(store.size("edges", 0))
    if not store.done("hubs", 0):
        store.save("hubs", 0, hot_keys(spark, saved, "src", partitions=parts).withColumnRenamed("src", "id"))
    hubs = store.load("hubs", 0)
    graph = keyed_cache(spark, salt_rows(saved.withColumnRenamed("src", "id"), "id", hubs, ["dst"]),
                        ["id", "salt"], parts)
    if not store.done("values", 0):
        store.save("values", 0, vertices.select("id", "value"))
    for r in range(1, rounds + 1):
        if store.done("values", r):
            continue
        state = store.load("values", r - 1)
        messages = (
            copy_per_salt(state, "id", hubs).join(graph, ["id", "salt"])
            .select(F.col("dst").alias("id"), send(F.col("value")).alias("msg"))
            .groupBy("id").agg(merge(F.col("msg")).alias("msg"))
        )
        nxt = state.join(messages, "id", "left") \
            .select("id", update(F.col("value"), F.col("msg")).alias("value"))
        store.save("values", r, nxt)
    graph.unpersist()
    return store.load("values", rounds)
