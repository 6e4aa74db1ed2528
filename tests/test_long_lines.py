"""Jobs on an adjacency line with so many neighbours that parsing must not recurse per field."""

import pytest

from tessera.plans import graph, text
from tessera.streaming import jobs

N = 20_000


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("long-lines")
    lines = [",".join(map(str, range(N + 1))), "1,0", "-5", "x"]
    spark.createDataFrame([("adjacency/a.txt", i + 1, line) for i, line in enumerate(lines)],
                          "file string, line_no bigint, line string").write.parquet(f"{folder}/text_lines.parquet")
    return str(folder)


@pytest.mark.parametrize("job, n_rows", [
    (graph.adjacency_edges, N + 1),
    (graph.balanced_partition, 3),
    (text.adjacency_line_rejects, 1),
    (graph.bfs_partition_labels, N + 2),
    (graph.bfs_partition, 3),
    (graph.dangling_targets, N - 1),
    (graph.edge_partition, 2),
    (graph.edge_partition_labels, N + 1),
    (graph.first_seeds, 3),
    (graph.first_seeds_per_file, 3),
    (graph.isolated_vertices, 1),
    (graph.link_recommendations, 10),
    (graph.max_label_partition, 3),
    (graph.max_label_partition_labels, 3),
    (graph.merged_adjacency, 3),
    (text.parse_adjacency_lines, 3),
    (graph.partition_edge_cut, 2),
    (graph.seeded_hop_distance, N + 2),
    (jobs.streaming_adjacency_ingest, 3),
    (text.text_line_quality_report, 1),
    (graph.two_hop_path_counts, N + 1),
])
def test_a_line_of_many_neighbours(spark, tables, job, n_rows):
    assert job(spark, tables).count() == n_rows
