"""Graph jobs over the observed edge table and the adjacency text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import iso_week_start, utc_day
from tessera.operators import adjacency as adj
from tessera.operators import balance, components, degrees, partition, paths, sketches, structure, timeline
from tessera.plans import inputs
from tessera.sources.text import accepted
from tessera.state import RoundStore, new_state_dir


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many source vertices have each out-degree (no degree-0 row)."""
    return degrees.degree_distribution(inputs.graph_edges(spark, tables_dir).select("src"))


def degree_distribution_text(spark: SparkSession, tables_dir: str, files: inputs.Files = None) -> DataFrame:
    """Out-degree distribution of the raw edge files read leniently.

    Lines whose source field cannot be read add one ``(0, 0)`` row, the mark a count
    over a null group leaves.
    """
    return degrees.degree_distribution_with_unreadable(inputs.lenient_edges(spark, tables_dir, files))


def degree_distribution_from_text_strict(spark: SparkSession, tables_dir: str, files: inputs.Files = None) -> DataFrame:
    """Out-degree distribution of the raw edge files; lines that do not parse count nowhere."""
    return degrees.degree_distribution(accepted(inputs.parsed_edges(spark, tables_dir, files), "src"))


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge rows leaving each source."""
    return degrees.out_degrees(inputs.graph_edges(spark, tables_dir).select("src"))


def in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge rows entering each target."""
    return degrees.in_degrees(inputs.graph_edges(spark, tables_dir).select("dst"))


def in_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many target vertices have each in-degree."""
    return degrees.in_degree_distribution(inputs.graph_edges(spark, tables_dir).select("dst"))


def weekly_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-degree distribution within each ISO week (Monday start, UTC)."""
    edges = inputs.graph_edges(spark, tables_dir).filter(F.col("src").isNotNull())
    per_source = edges.groupBy(iso_week_start(F.col("seen_at")).alias("week_start"), "src") \
        .agg(F.count(F.lit(1)).alias("degree"))
    return per_source.groupBy("week_start", "degree").agg(F.count(F.lit(1)).alias("n_vertices"))


def edge_vertex_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct vertex occurring as a source or a target."""
    return degrees.edge_vertices(inputs.graph_edges(spark, tables_dir))


def edges_to_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacency lists (distinct targets, ascending) of the observed edges."""
    return adj.edges_to_adjacency(inputs.graph_edges(spark, tables_dir).select("src", "dst"))


def adjacency_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One edge per listed neighbour of every valid adjacency line."""
    return inputs.adjacency_edges(spark, tables_dir)


def merged_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed id, merging its lines."""
    return adj.merge_adjacency(inputs.adjacency(spark, tables_dir))


def dangling_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets without a line of their own, with their number of incoming edges."""
    a = inputs.adjacency(spark, tables_dir)
    return adj.dangling_targets(adj.adjacency_to_edges(a), adj.listed_ids(a))


def isolated_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed ids with no edge in either direction."""
    a = inputs.adjacency(spark, tables_dir)
    return adj.isolated_vertices(adj.adjacency_to_edges(a), adj.listed_ids(a))


def two_hop_path_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-step walks between each pair of vertices of the adjacency graph."""
    return adj.two_hop_walks(spark, inputs.adjacency_edges(spark, tables_dir))


def first_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten valid adjacency lines by file, then line number."""
    return partition.first_rows(inputs.adjacency(spark, tables_dir), 10, ["file", "line_no"]) \
        .select("file", "line_no", "id")


def first_seeds_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five valid adjacency lines of each file."""
    return partition.first_rows_per_group(inputs.adjacency(spark, tables_dir), 5, "file",
                                          ["line_no"]).select("file", "line_no", "id")


def _adjacency_run(spark: SparkSession, tables_dir: str, job: str, state_dir: str | None, files: inputs.Files = None):
    """A run folder plus the valid adjacency lines parsed once and saved in it.

    Seeds, edges and vertex sets of a run all come from this one saved copy, so the
    text is parsed once per run and a resumed run sees exactly the same input.
    """
    state_dir = state_dir or new_state_dir(spark, job)
    store = RoundStore(spark, state_dir)
    if not store.done("adjacency", 0):
        store.save("adjacency", 0, inputs.adjacency(spark, tables_dir, files))
    return state_dir, store.load("adjacency", 0)


def _seeds(adjacency: DataFrame, n: int) -> DataFrame:
    return partition.first_rows_per_group(adjacency, n, "file", ["line_no"]).select("id").distinct()


def bfs_partition_labels(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                         files: inputs.Files = None) -> DataFrame:
    """Each vertex's breadth-first seed label and depth (8 hops, smallest nearest seed)."""
    state_dir, a = _adjacency_run(spark, tables_dir, "bfs_partition", state_dir, files)
    return partition.bfs_partition(spark, a, _seeds(a, 10), f"{state_dir}/bfs", max_hops=8)


def bfs_partition(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Sizes of the breadth-first partitions, unassigned vertices under -1."""
    return partition.partition_sizes(bfs_partition_labels(spark, tables_dir, state_dir))


def max_label_partition_labels(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                               files: inputs.Files = None) -> DataFrame:
    """Each listed vertex's label from spreading over listed vertices (6 hops, largest seed)."""
    state_dir, a = _adjacency_run(spark, tables_dir, "max_label_partition", state_dir, files)
    return partition.max_label_partition(spark, a, _seeds(a, 5), f"{state_dir}/spread", max_hops=6)


def max_label_partition(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Sizes of the listed-vertex partitions, unassigned vertices under -1."""
    return partition.partition_sizes(max_label_partition_labels(spark, tables_dir, state_dir))


def edge_partition_labels(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                          files: inputs.Files = None) -> DataFrame:
    """Each edge endpoint's label from spreading over all endpoints (6 hops, largest seed)."""
    state_dir, a = _adjacency_run(spark, tables_dir, "edge_partition", state_dir, files)
    return partition.edge_partition(spark, adj.adjacency_to_edges(a), _seeds(a, 5),
                                    f"{state_dir}/spread", max_hops=6)


def edge_partition(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Sizes of the edge-endpoint partitions, unassigned vertices under -1."""
    return partition.partition_sizes(edge_partition_labels(spark, tables_dir, state_dir))


def partition_edge_cut(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Edges within and between the listed-vertex partitions."""
    state_dir, a = _adjacency_run(spark, tables_dir, "partition_edge_cut", state_dir)
    listed = adj.listed_ids(a)
    edges = adj.adjacency_to_edges(a).join(listed.withColumnRenamed("id", "dst"), "dst", "left_semi")
    labels = partition.max_label_partition(spark, a, _seeds(a, 5), f"{state_dir}/spread", max_hops=6)
    return partition.edge_cut(edges, labels)


def balanced_partition(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                       files: inputs.Files = None) -> DataFrame:
    """The listed vertices in ten parts of nearly equal size with few links between them."""
    state_dir, a = _adjacency_run(spark, tables_dir, "balanced_partition", state_dir, files)
    listed = adj.listed_ids(a)
    return balance.balanced_partition(spark, listed, balance.mutual_links(listed, adj.adjacency_to_edges(a)),
                                      f"{state_dir}/balance", parts=10)


def balanced_partition_links(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """How many links of the adjacency graph run within and between its ten balanced parts."""
    state_dir = state_dir or new_state_dir(spark, "balanced_partition")
    parts = balanced_partition(spark, tables_dir, state_dir)
    links = RoundStore(spark, f"{state_dir}/balance").load("links", 0)
    return balance.links_within_and_between(links, parts)


def seeded_hop_distance(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Breadth-first search from the partition seeds run to completion."""
    state_dir, a = _adjacency_run(spark, tables_dir, "seeded_hop_distance", state_dir)
    return partition.seeded_bfs(spark, adj.adjacency_to_edges(a), _seeds(a, 10), f"{state_dir}/bfs",
                                max_hops=None, prefer="min")


def connected_components(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Weakly connected components of the observed edges, named by their smallest id."""
    return components.connected_components(
        spark, inputs.usable_edges(spark, tables_dir),
        state_dir or new_state_dir(spark, "connected_components"),
    )


def pagerank(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """PageRank of the observed edge graph after 20 iterations."""
    return components.pagerank(
        spark, inputs.usable_edges(spark, tables_dir),
        state_dir or new_state_dir(spark, "pagerank"), iterations=20,
    )


def triangle_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Links, triangles and local clustering coefficient of every vertex."""
    return structure.triangle_counts(spark, inputs.usable_edges(spark, tables_dir),
                                     state_dir or new_state_dir(spark, "triangle_counts"))


def core_numbers(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Core number of every vertex, high in the dense centre and low at the fringe."""
    return structure.core_numbers(spark, inputs.usable_edges(spark, tables_dir),
                                  state_dir or new_state_dir(spark, "core_numbers"))


def strongly_connected_components(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Groups of vertices that can all reach each other along directed edges."""
    return structure.strongly_connected_components(spark, inputs.usable_edges(spark, tables_dir),
                                                   state_dir or new_state_dir(spark, "strong_components"))


def generic_message_passing(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Message passing with user rules, here: the largest id that reaches each vertex in 3 hops.

    Every vertex of the observed edge graph starts with its own id; each round it sends
    its value along its out-edges, keeps the largest message, and takes the larger of
    that and its own value. ``(id, value)`` after three rounds.
    """
    edges = inputs.usable_edges(spark, tables_dir)
    vertices = degrees.edge_vertices(edges).select("id", F.col("id").alias("value"))
    return partition.propagate(
        spark, vertices, edges,
        send=lambda v: v,
        merge=F.max,
        update=lambda old, msg: F.greatest(old, F.coalesce(msg, old)),
        rounds=3,
        state_dir=state_dir or new_state_dir(spark, "message_passing"),
    )


def daily_new_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices whose first sighting falls on each UTC day."""
    e = inputs.graph_edges(spark, tables_dir)
    seen = e.select(F.col("src").alias("id"), "seen_at").unionByName(e.select(F.col("dst").alias("id"), "seen_at"))
    first = seen.filter(F.col("id").isNotNull()).groupBy("id").agg(F.min("seen_at").alias("first"))
    return first.groupBy(utc_day(F.col("first")).alias("day")).agg(F.count(F.lit(1)).alias("n_new"))


def triggering_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edge observation with the latest earlier one that reached its source from elsewhere."""
    edges = inputs.graph_edges(spark, tables_dir).select("src", "dst", "seen_at").filter("src is not null and dst is not null")
    arrivals = edges.filter("src <> dst").select(F.col("dst").alias("src"), "seen_at", F.col("src").alias("from_id"))
    return timeline.latest_before(edges, arrivals, "src", "seen_at").select(
        "src", "dst", "seen_at", "mark.from_id", F.col("mark.seen_at").alias("from_seen_at"))


def joint_activity(spark: SparkSession, tables_dir: str, minutes: int = 30) -> DataFrame:
    """How long linked vertices are active at once, each for ``minutes`` after every edge it sends."""
    edges = inputs.graph_edges(spark, tables_dir)
    pairs = edges.filter("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    seen = edges.filter("src is not null").select(F.col("src").alias("id"), F.col("seen_at").alias("at"))
    return timeline.joint_activity(pairs, timeline.active_stretches(seen, minutes * 60_000_000))


def link_recommendations(spark: SparkSession, tables_dir: str, files: inputs.Files = None) -> DataFrame:
    """Up to ten new neighbours for each vertex of the adjacency graph, by common neighbours."""
    return adj.link_recommendations(spark, adj.adjacency_to_edges(inputs.adjacency(spark, tables_dir, files)))


def _busiest(edges: DataFrame, seeds: list[int] | None) -> DataFrame:
    """``(id)``: the given seeds, or the ten vertices that send the most edges."""
    if seeds is not None:
        return edges.sparkSession.createDataFrame([(s,) for s in seeds], "id bigint")
    return sketches.top_sources(edges, 10).select(F.col("src").alias("id"))


def weighted_shortest_paths(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                            seeds: list[int] | None = None) -> DataFrame:
    """Distance of each vertex from the nearest seed, where a link seen n times is 1/n long."""
    edges = inputs.usable_edges(spark, tables_dir)
    links = edges.groupBy("src", "dst").agg((1.0 / F.count(F.lit(1))).alias("weight"))
    return paths.shortest_paths(spark, links, _busiest(edges, seeds), state_dir or new_state_dir(spark, "shortest_paths"))


def earliest_arrival(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                     seeds: list[int] | None = None) -> DataFrame:
    """When something that starts at the seeds can first reach each vertex along edges in time order."""
    edges = inputs.graph_edges(spark, tables_dir).filter("src is not null and dst is not null")
    return paths.earliest_arrivals(spark, edges, _busiest(edges, seeds), state_dir or new_state_dir(spark, "earliest_arrival"))
