"""Streams over rows landing in several files, stopped and restarted from their checkpoint."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.plans import graph, incremental
from tessera.streaming import jobs
from tessera.operators.merge import MergedTable
from tessera.plans.incremental import DEGREE_COMBINE, merge_degree_batch

from helpers import same_rows


@pytest.fixture()
def landing(data_root, scratch):
    """A tables folder whose graph_edges and measures arrive as several files, in two waves."""
    src = data_root / "odd"
    out = {}
    for name in ("graph_edges", "measures"):
        table = pq.read_table(src / f"{name}.parquet")
        folder = f"{scratch}/tables/{name}.parquet"
        os.makedirs(folder)
        # Reverse order, so late rows arrive first and early rows later.
        chunks = [table.slice(i, 4000) for i in range(0, table.num_rows, 4000)][::-1]
        out[name] = (folder, chunks)
    return f"{scratch}/tables", out


def land(landing, wave):
    tables, parts = landing
    for name, (folder, chunks) in parts.items():
        half = len(chunks) // 2
        picked = chunks[:half] if wave == 0 else chunks[half:]
        for k, chunk in enumerate(picked):
            pq.write_table(chunk, f"{folder}/part-{wave}-{k:04d}.parquet")


@pytest.mark.parametrize("name, batch", [
    ("streaming_degree_distribution", graph.degree_distribution),
    ("daily_new_vertices", graph.daily_new_vertices),
])
def test_restart_counts_every_row_once(spark, landing, scratch, data_root, name, batch):
    tables, _ = landing
    state = f"{scratch}/state-{name}"
    land(landing, 0)
    getattr(jobs, name)(spark, tables, state).collect()
    land(landing, 1)
    got = getattr(jobs, name)(spark, tables, state).collect()
    again = getattr(jobs, name)(spark, tables, state).collect()
    expected = batch(spark, str(data_root / "odd")).collect()
    assert same_rows(got, expected)
    assert same_rows(again, expected)


def test_dedup_and_hourly_after_restart(spark, landing, scratch, data_root):
    tables, _ = landing
    land(landing, 0)
    jobs.streaming_edge_dedup(spark, tables, f"{scratch}/dedup").collect()
    jobs.hourly_edge_counts(spark, tables, f"{scratch}/hourly").collect()
    jobs.streaming_grouped_mean(spark, tables, f"{scratch}/mean").collect()
    land(landing, 1)
    dedup = jobs.streaming_edge_dedup(spark, tables, f"{scratch}/dedup").collect()
    hourly = jobs.hourly_edge_counts(spark, tables, f"{scratch}/hourly").collect()
    mean = jobs.streaming_grouped_mean(spark, tables, f"{scratch}/mean").collect()
    e = spark.read.parquet(str(data_root / "odd" / "graph_edges.parquet"))
    e.createOrReplaceTempView("edges_all")
    m = spark.read.parquet(str(data_root / "odd" / "measures.parquet"))
    m.createOrReplaceTempView("measures_all")
    assert same_rows(dedup, spark.sql(
        "SELECT src, dst, min(seen_at) FROM edges_all WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY 1, 2").collect())
    assert same_rows(hourly, spark.sql(
        "SELECT timestamp_seconds(floor(unix_seconds(seen_at) / 3600) * 3600), count(*), count(DISTINCT src) "
        "FROM edges_all GROUP BY 1").collect())
    assert same_rows(mean, spark.sql(
        "SELECT key, avg(value) FROM measures_all WHERE key IS NOT NULL GROUP BY key").collect())


def test_dedup_appends_only_what_a_batch_changes(spark, landing, scratch):
    tables, _ = landing
    land(landing, 0)
    spark.conf.set("spark.tessera.maxFilesPerTrigger", 1)
    try:
        jobs.streaming_edge_dedup(spark, tables, f"{scratch}/dedup")
        land(landing, 1)
        jobs.streaming_edge_dedup(spark, tables, f"{scratch}/dedup")
    finally:
        spark.conf.unset("spark.tessera.maxFilesPerTrigger")
    appended = spark.read.parquet(f"{scratch}/dedup/sightings")
    assert appended.select("batch_id").distinct().count() > 1
    assert appended.count() == appended.select("src", "dst", "first_seen").distinct().count()


def test_merged_table_is_idempotent_and_order_free(spark, scratch, data_root):
    edges = spark.read.parquet(str(data_root / "sf0.001" / "graph_edges.parquet"))
    days = sorted(r[0] for r in edges.selectExpr("to_date(seen_at) AS d").distinct().collect())[:6]
    table = MergedTable(spark, f"{scratch}/deg", ["src"], DEGREE_COMBINE)
    for d in reversed(days):
        assert merge_degree_batch(table, edges.filter(f"to_date(seen_at) = '{d}'"), str(d))
    assert not merge_degree_batch(table, edges.filter(f"to_date(seen_at) = '{days[0]}'"), str(days[0]))
    subset = edges.filter(f"to_date(seen_at) <= '{days[-1]}'").filter("src IS NOT NULL")
    subset.createOrReplaceTempView("subset_edges")
    expected = spark.sql("SELECT src, count(*), min(seen_at), max(seen_at) FROM subset_edges GROUP BY src").collect()
    assert same_rows(table.read().select("src", "degree", "first_seen", "last_seen").collect(), expected)
    whole = incremental.daily_out_degree_upsert(spark, str(data_root / "sf0.001"), f"{scratch}/whole")
    assert whole.count() == edges.filter("src IS NOT NULL").select("src").distinct().count()


def test_interrupted_merges_neither_lose_nor_repeat_batches(spark, scratch):
    def batch(n):
        return spark.createDataFrame([(1, n), (n, 1)], "k long, n long").groupBy("k").agg(F.sum("n").alias("n"))

    table = MergedTable(spark, f"{scratch}/t", ["k"], {"n": F.sum}, compact_after=3)
    for n in range(2, 9):
        # A merge or a compaction that stopped midway leaves a folder without its end marker.
        left = [table._folder(str(n)), table.store.folder("base", table._base()[0] + 1)]
        for folder in left:
            spark.range(5).write.parquet(folder)
            Path(folder, "_SUCCESS").rename(Path(folder, "_STOPPED"))
        assert table.merge(batch(n), str(n)) and not table.merge(batch(n), str(n))
        assert {r.k: r.n for r in table.read().collect()} == {1: sum(range(2, n + 1))} | {k: 1 for k in range(2, n + 1)}
        assert table.merged_batches() == {str(k) for k in range(2, n + 1)}
        left = Path(table.store.folder("base", table._base()[0] + 1))
        if left.exists():
            left.rename(f"{scratch}/left-{n}")
