"""Stored tables kept current by merging batches of edge observations.

The edge table is cut into batches by calendar period (UTC) and each batch, first
aggregated to one row per key, is merged into a :class:`~tessera.operators.merge.MergedTable`.
Merging a batch twice changes nothing, a stopped run reruns to the same table, and the
combining aggregates (sum, min, max) make the result independent of batch order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import iso_week_start, utc_day
from tessera.operators.merge import MergedTable
from tessera.operators.sketches import distinct_in_last_days, source_sketches
from tessera.plans import inputs
from tessera.state import new_state_dir

MULTIPLICITY_COMBINE = {"n": F.sum, "first_seen": F.min, "last_seen": F.max}
DEGREE_COMBINE = {"degree": F.sum, "first_seen": F.min, "last_seen": F.max}


def _periods(edges: DataFrame, period) -> list:
    # One value per calendar period present: a small, bounded list (days or weeks).
    return sorted(r[0] for r in edges.select(period.alias("p")).distinct().collect())


def _within(start: dt.date, days: int) -> Column:
    """``seen_at`` inside ``days`` UTC days from ``start``, as bounds the Parquet scan can use.

    Literal bounds (unlike a function of the column) are pushed into the scan, so a
    batch reads only the row groups whose time range overlaps it.
    """
    lo = dt.datetime(start.year, start.month, start.day, tzinfo=dt.timezone.utc)
    hi = lo + dt.timedelta(days=days)
    return (F.col("seen_at") >= F.lit(lo)) & (F.col("seen_at") < F.lit(hi))


def merge_edge_batch(table: MergedTable, batch: DataFrame, batch_id: str) -> bool:
    """Merge raw edge rows into an ``(src, dst)`` multiplicity table."""
    agg = batch.filter(F.col("src").isNotNull() & F.col("dst").isNotNull()) \
        .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"),
                                   F.min("seen_at").alias("first_seen"),
                                   F.max("seen_at").alias("last_seen"))
    return table.merge(agg, batch_id)


def merge_degree_batch(table: MergedTable, batch: DataFrame, batch_id: str) -> bool:
    """Merge raw edge rows into a per-source out-degree table."""
    agg = batch.filter(F.col("src").isNotNull()).groupBy("src").agg(
        F.count(F.lit(1)).alias("degree"), F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"))
    return table.merge(agg, batch_id)


def edge_multiplicities(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Distinct edges with count, first and last sighting, merged week by week."""
    table = MergedTable(spark, state_dir or new_state_dir(spark, "edge_multiplicities"),
                        ["src", "dst"], MULTIPLICITY_COMBINE)
    edges = inputs.graph_edges(spark, tables_dir).select("src", "dst", "seen_at")
    week = iso_week_start(F.col("seen_at"))
    for w in _periods(edges, week):
        merge_edge_batch(table, edges.filter(_within(w, 7)), f"week={w.isoformat()}")
    return table.read().select("src", "dst", "n", "first_seen", "last_seen")


def daily_out_degree_upsert(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per-source out-degree with first and last sighting, upserted one UTC day at a time."""
    table = MergedTable(spark, state_dir or new_state_dir(spark, "daily_out_degree"),
                        ["src"], DEGREE_COMBINE)
    edges = inputs.graph_edges(spark, tables_dir).select("src", "seen_at")
    day = utc_day(F.col("seen_at"))
    for d in _periods(edges, day):
        merge_degree_batch(table, edges.filter(_within(d, 1)), f"day={d.isoformat()}")
    return table.read().select("src", "degree", "first_seen", "last_seen")


def daily_source_sketches(spark: SparkSession, state_dir: str) -> MergedTable:
    """The stored summaries of each day's sources. Late rows merge into the summary of their own day."""
    return MergedTable(spark, state_dir, ["day"], {"sketch": F.hll_union_agg})


def rolling_active_sources(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Estimated distinct sources of the last 7 and 28 days, for every day, from stored daily summaries.

    With the same ``state_dir`` the edges are not read again. To add rows that came later, merge
    their :func:`~tessera.operators.sketches.source_sketches` into :func:`daily_source_sketches`.
    """
    table = daily_source_sketches(spark, state_dir or new_state_dir(spark, "source_sketches"))
    if not table.merged_batches():
        table.merge(source_sketches(inputs.graph_edges(spark, tables_dir).select("src", "seen_at")), "first")
    return distinct_in_last_days(table.read(), (7, 28))
