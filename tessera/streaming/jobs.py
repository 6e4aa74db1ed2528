"""Streaming jobs over the edge, line, point and measure tables.

Each job reads a table folder as a file stream (all new files per micro-batch, or at most
as many as the session setting ``spark.tessera.maxFilesPerTrigger`` says),
keeps its running state in Spark's state store under ``<state_dir>/checkpoint`` and
writes its result under ``<state_dir>``. The functions here run the stream with an
``availableNow`` trigger, which processes everything present and stops; the same
query with a processing-time trigger runs continuously. A restarted query resumes
from its checkpoint with no row lost or counted twice:

* aggregates whose result is small next to their input (a distribution, per-hour
  counts, per-key means) are written in ``complete`` mode and each batch overwrites the
  result folder, so replaying a batch rewrites the same result;
* per-row outputs are appended through the file sink, whose commit log makes each
  batch's files visible exactly once, or through ``foreachBatch`` into a folder per
  batch id, which a replay overwrites.

No watermark is set: late rows must count however late they are, so state is kept for
every key. On a cluster, use the RocksDB state store provider for large state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import utc_day, utc_hour_start
from tessera.operators import kmeans as km
from tessera.sources.tables import read_table
from tessera.sources.text import accepted, adjacency_lines, edge_lines, family_lines, rejected
from tessera.state import is_folder, new_state_dir


def read_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream the rows of the table ``<tables_dir>/<name>.parquet``.

    When that path is a folder, every Parquet file landing in it is a new part of the
    stream; when it is a single file, the stream holds that file.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if most := spark.conf.get("spark.tessera.maxFilesPerTrigger", None):
        reader = reader.option("maxFilesPerTrigger", most)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _run(writer, state_dir: str) -> None:
    query = writer.option("checkpointLocation", f"{state_dir}/checkpoint") \
        .trigger(availableNow=True).start()
    query.awaitTermination()


def _complete_into(agg: DataFrame, state_dir: str, result: Callable[[DataFrame], DataFrame]) -> str:
    """Run a complete-mode aggregate; every batch overwrites ``<state_dir>/result``."""
    out = f"{state_dir}/result"

    def write_result(batch: DataFrame, batch_id: int) -> None:
        result(batch).write.mode("overwrite").parquet(out)

    _run(agg.writeStream.outputMode("complete").foreachBatch(write_result), state_dir)
    return out


def streaming_degree_distribution(spark: SparkSession, tables_dir: str,
                                  state_dir: str | None = None) -> DataFrame:
    """Out-degree distribution over a stream of edges; per-source counts are the state."""
    state_dir = state_dir or new_state_dir(spark, "streaming_degree_distribution")
    per_source = read_stream(spark, tables_dir, "graph_edges").filter(F.col("src").isNotNull()) \
        .groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    out = _complete_into(
        per_source, state_dir,
        lambda b: b.groupBy("degree").agg(F.count(F.lit(1)).alias("n_vertices")),
    )
    return spark.read.parquet(out)


def hourly_edge_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Rows and distinct sources per UTC hour; late rows update the hours already written.

    The state is one count per (hour, source), with null sources kept as their own
    group so that their rows still count toward the hour's total.
    """
    state_dir = state_dir or new_state_dir(spark, "hourly_edge_counts")
    per_hour_source = read_stream(spark, tables_dir, "graph_edges") \
        .groupBy(utc_hour_start(F.col("seen_at")).alias("hour_start"), "src") \
        .agg(F.count(F.lit(1)).alias("n"))
    out = _complete_into(
        per_hour_source, state_dir,
        lambda b: b.groupBy("hour_start").agg(
            F.sum("n").alias("n_rows"), F.count("src").alias("n_sources")),
    )
    return spark.read.parquet(out)


def daily_new_vertices(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Vertices first seen on each UTC day; a late, earlier sighting moves a vertex back."""
    state_dir = state_dir or new_state_dir(spark, "daily_new_vertices")
    edges = read_stream(spark, tables_dir, "graph_edges")
    seen = edges.select(F.explode(F.array("src", "dst")).alias("id"), "seen_at") \
        .filter(F.col("id").isNotNull())
    first = seen.groupBy("id").agg(F.min("seen_at").alias("first_seen"))
    out = _complete_into(
        first, state_dir,
        lambda b: b.groupBy(utc_day(F.col("first_seen")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n_new")),
    )
    return spark.read.parquet(out)


def streaming_grouped_mean(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running mean per key; the state is each key's count and sum of non-null values."""
    state_dir = state_dir or new_state_dir(spark, "streaming_grouped_mean")
    sums = read_stream(spark, tables_dir, "measures").filter(F.col("key").isNotNull()) \
        .groupBy("key").agg(F.count("value").alias("n"), F.sum("value").alias("total"))
    out = _complete_into(
        sums, state_dir,
        lambda b: b.select("key", F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("mean")),
    )
    return spark.read.parquet(out)


def streaming_edge_dedup(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """First sighting of each distinct edge, appended as edges appear.

    The state keeps the earliest ``seen_at`` per edge and when the batch that brought it
    started; each batch appends the edges whose earliest sighting it brought itself, so a
    late, earlier-dated row appends a correction and a repeated edge appends nothing. The
    result takes the earliest appended value per edge.
    """
    state_dir = state_dir or new_state_dir(spark, "streaming_edge_dedup")
    out = f"{state_dir}/sightings"
    first = read_stream(spark, tables_dir, "graph_edges") \
        .filter(F.col("src").isNotNull() & F.col("dst").isNotNull()) \
        .withColumn("arrived", F.current_timestamp()) \
        .groupBy("src", "dst").agg(
            F.min(F.struct(F.col("seen_at").isNull().alias("unknown"), "seen_at", "arrived")).alias("first"),
            F.max("arrived").alias("latest"))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.filter("first.arrived = latest").select("src", "dst", F.col("first.seen_at").alias("first_seen")) \
            .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    _run(first.writeStream.outputMode("update").foreachBatch(append), state_dir)
    return spark.read.parquet(out).groupBy("src", "dst").agg(F.min("first_seen").alias("first_seen"))


def _ingest(spark: SparkSession, tables_dir: str, family: str, parse, columns: list[str],
            state_dir: str) -> DataFrame:
    lines = family_lines(read_stream(spark, tables_dir, "text_lines")
                         .select("file", "line_no", "line"), family)
    good = f"{state_dir}/rows"
    bad = f"{state_dir}/quarantine"

    def split(batch: DataFrame, batch_id: int) -> None:
        parsed = parse(batch).persist()
        accepted(parsed, *columns).write.mode("overwrite").parquet(f"{good}/batch_id={batch_id}")
        rejected(parsed).write.mode("overwrite").parquet(f"{bad}/batch_id={batch_id}")
        parsed.unpersist()

    _run(lines.writeStream.foreachBatch(split), state_dir)
    return spark.read.parquet(good).select("file", "line_no", *columns)


def streaming_edge_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Typed edges from raw edge lines as they land; bad lines go to the quarantine."""
    return _ingest(spark, tables_dir, "edges", edge_lines, ["src", "dst"],
                   state_dir or new_state_dir(spark, "streaming_edge_ingest"))


def streaming_adjacency_ingest(spark: SparkSession, tables_dir: str,
                               state_dir: str | None = None) -> DataFrame:
    """Typed adjacency rows from raw adjacency lines as they land; bad lines are quarantined."""
    return _ingest(spark, tables_dir, "adjacency", adjacency_lines, ["id", "adjacent"],
                   state_dir or new_state_dir(spark, "streaming_adjacency_ingest"))


def streaming_nearest_centroid(spark: SparkSession, tables_dir: str,
                               state_dir: str | None = None) -> DataFrame:
    """Nearest fixed centroid of each arriving point, appended through the file sink."""
    state_dir = state_dir or new_state_dir(spark, "streaming_nearest_centroid")
    out = f"{state_dir}/assignments"
    cents = km.sorted_centroids(read_table(spark, tables_dir, "centroids").collect())
    points = km.usable_points(read_stream(spark, tables_dir, "points"))
    assigned = km.assign(points, cents).select("point_id", "cid", "distance")
    _run(assigned.writeStream.format("parquet").option("path", out).outputMode("append"), state_dir)
    return spark.read.parquet(out)
