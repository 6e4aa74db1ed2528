"""Best arrivals from a few seeds along links, such as shortest paths or earliest arrivals.

Vertices that got a better value pass it on in the next round. A step width keeps back those
whose value is far above the smallest one still waiting, as later rounds will often improve
it before it is passed on; without one, each round lets all of them go. The result is the same.
Each round is saved, and a rerun with the same folder continues from the last one.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.layout import keyed_cache, partitions_for
from tessera.operators.skew import copy_per_salt, hot_keys, salt_rows
from tessera.state import RoundStore


def best_arrivals(spark: SparkSession, links: DataFrame, seeds: DataFrame, arrive: Callable[[Column, Column], Column],
                  state_dir: str, step: float | None = None) -> DataFrame:
    """``(id, value, seed)``: the smallest value with which anything from a seed reaches each vertex.

    ``links`` is ``(src, dst, weight)`` and ``seeds`` is ``(id, value)``. ``arrive`` gives the
    value at a link's end from the value at its start and its weight, or null where the link
    leads nowhere; it must never be below the value at the start, and never fall as that grows.
    Vertices that nothing reaches have no row. ``seed`` is one that the value comes from.
    """
    store = RoundStore(spark, state_dir)
    if not store.done("links", 0):
        store.save("links", 0, links.select("src", "dst", F.col("weight").cast("double").alias("weight")))
    saved = store.load("links", 0)
    parts = partitions_for(store.size("links", 0))
    if not store.done("hubs", 0):
        store.save("hubs", 0, hot_keys(spark, saved, "src", partitions=parts))
    hubs = store.load("hubs", 0)
    graph = keyed_cache(spark, salt_rows(saved, "src", hubs, ["dst", "weight"]), ["src", "salt"], parts)
    if not store.done("values", 0):
        store.save("values", 0, seeds.groupBy("id").agg(F.min(F.col("value").cast("double")).alias("value"))
                   .select("id", "value", F.col("id").alias("seed"), F.lit(True).alias("waits")))

    r = 0
    while store.read_note(f"waiting-{r + 1:05d}") is not None:
        r += 1
    note = store.read_note(f"waiting-{r:05d}")
    least = json.loads(note) if note else float("-inf")
    while least is not None:
        state = store.load("values", r)
        goes = F.col("waits")
        if step is not None and least > float("-inf"):
            goes = goes & (F.col("value") <= least + step)
        senders = state.filter(goes).select(F.col("id").alias("src"), "value", "seed")
        reached = copy_per_salt(senders, "src", hubs).join(graph, ["src", "salt"]) \
            .select(F.col("dst").alias("id"), arrive(F.col("value"), F.col("weight")).alias("value"), "seed") \
            .filter("value is not null").withColumns({"old": F.lit(None).cast("double"), "waits": F.lit(False)})
        # Old values and arrivals meet in one aggregate, which saves a join per round.
        kept = state.select("id", "value", "seed", F.col("value").alias("old"), (F.col("waits") & ~goes).alias("waits"))
        best = kept.unionByName(reached).groupBy("id").agg(
            F.min("value").alias("value"), F.min_by("seed", "value").alias("seed"), F.min("old").alias("old"), F.max("waits").alias("waits"))
        better = F.col("old").isNull() | (F.col("value") < F.col("old"))
        seen = store.save_observed("values", r + 1, best.select("id", "value", "seed", (better | F.col("waits")).alias("waits")),
                                   least=F.min(F.when(F.col("waits"), F.col("value"))))
        least, r = seen["least"], r + 1
        store.write_note(f"waiting-{r:05d}", json.dumps(least))
    graph.unpersist()
    return store.load("values", r).select("id", "value", "seed")


def shortest_paths(spark: SparkSession, links: DataFrame, seeds: DataFrame, state_dir: str,
                   step: float | None = None) -> DataFrame:
    """``(id, distance, seed)``: length of the shortest path from the nearest of ``seeds`` ``(id)``.

    ``links`` is ``(src, dst, weight)`` with lengths that are not negative.
    """
    found = best_arrivals(spark, links, seeds.select("id", F.lit(0.0).alias("value")), lambda value, weight: value + weight,
                          state_dir, step)
    return found.withColumnRenamed("value", "distance")


def earliest_arrivals(spark: SparkSession, edges: DataFrame, seeds: DataFrame, state_dir: str) -> DataFrame:
    """``(id, reached_at)``: when something that is at ``seeds`` from the start can first reach each other vertex.

    It follows the rows ``(src, dst, seen_at)`` in time order; a row passes on only what
    reached its ``src`` at a strictly earlier time.
    """
    # Microseconds since 1970 are exact as doubles for some 280 years.
    timed = edges.select("src", "dst", F.unix_micros("seen_at").alias("weight")).distinct()
    found = best_arrivals(spark, timed, seeds.select("id", F.lit(float("-inf")).alias("value")),
                          lambda value, weight: F.when(weight > value, weight), state_dir)
    return found.filter(F.col("value") > float("-inf")) \
        .select("id", F.timestamp_micros(F.col("value").cast("bigint")).alias("reached_at"))
