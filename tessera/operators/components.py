"""Whole-graph iterative algorithms: connected components and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.layout import keyed_cache, partitions_for
from tessera.operators.skew import copy_per_salt, hot_keys, salt_rows
from tessera.state import RoundStore


def connected_components(spark: SparkSession, edges: DataFrame, state_dir: str) -> DataFrame:
    """``(id, component)``: weakly connected components named by their smallest id.

    Alternating star contraction: links run from a larger id to a smaller one, and each
    round first points every larger neighbour of a vertex, then every smaller one, at the
    smallest id the vertex knows. Ids only fall and stay inside their component, and the
    number of rounds is bounded by the squared logarithm of the number of vertices. The
    end is exact: every link already led to the smallest id. Each round is saved, and a
    rerun resumes from the last saved one.

    In late rounds one vertex can hold most links. Its smallest neighbour is found by a
    partial aggregate and saved, so the join that hands it out reads one row per vertex
    on one side and adaptive execution can split the other.
    """
    store = RoundStore(spark, state_dir)
    if not store.done("loops", 0):
        pairs = edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
        store.save("links", 0, pairs.filter("src <> dst").select(
            F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct())
        store.save("loops", 0, pairs.filter("src = dst").select(F.col("src").alias("id")).distinct())

    r = 0
    while store.read_note(f"moved-{r + 1:05d}"):
        r += 1
    while store.read_note(f"moved-{r:05d}") != "0":
        links = store.load("links", r)
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")) \
            .unionByName(links.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        smallest = store.save("smallest", r, both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")))
        larger = both.filter("v > u").join(smallest, "u")
        seen = store.save_observed("larger", r, larger.select(F.col("v").alias("hi"), F.col("m").alias("lo"),
                                                              (F.col("m") != F.col("u")).alias("moved")),
                                   moved=F.count_if("moved"))
        moved = seen["moved"]
        pointed = store.load("larger", r).select("hi", "lo").distinct()
        least = store.save("least", r, pointed.groupBy("hi").agg(F.min("lo").alias("m")))
        smaller = store.load("larger", r).join(least, "hi").filter("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        seen = store.save_observed("links", r + 1, smaller.withColumn("moved", F.lit(True)).unionByName(
            least.select("hi", F.col("m").alias("lo"), F.lit(False).alias("moved"))).groupBy("hi", "lo")
            .agg(F.max("moved").alias("moved")), moved=F.count_if("moved"))
        moved += seen["moved"]
        store.write_note(f"moved-{r + 1:05d}", str(moved))
        r += 1

    links = store.load("links", r)
    roots = links.select(F.col("lo").alias("id")).unionByName(store.load("loops", 0)).distinct() \
        .join(links.select(F.col("hi").alias("id")), "id", "left_anti")
    return links.select(F.col("hi").alias("id"), F.col("lo").alias("component")) \
        .unionByName(roots.select("id", F.col("id").alias("component")))


def pagerank(spark: SparkSession, edges: DataFrame, state_dir: str, iterations: int = 20,
             damping: float = 0.85) -> DataFrame:
    """``(id, rank)``: PageRank with dangling mass spread evenly, ranks summing to 1.

    Repeated rows are counted once per pair with a weight, so the join per iteration
    moves one row per distinct link. The dangling total and vertex count are single
    numbers computed by Spark aggregates. Ranks are saved after every iteration and
    a rerun resumes from the last saved one.
    """
    store = RoundStore(spark, state_dir)
    if not store.done("links", 0):
        pairs = edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
        weighted = pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))
        out = weighted.groupBy("src").agg(F.sum("w").alias("out_w"))
        store.save("links", 0, weighted.join(out, "src")
                   .select("src", "dst", (F.col("w") / F.col("out_w")).alias("share")))
    saved = store.load("links", 0)
    parts = partitions_for(store.size("links", 0))
    if not store.done("hubs", 0):
        store.save("hubs", 0, hot_keys(spark, saved, "src", partitions=parts))
    hubs = store.load("hubs", 0)
    links = keyed_cache(spark, salt_rows(saved, "src", hubs, ["dst"]), ["src", "salt"], parts)
    if not store.done("ranks", 0):
        vertices = links.select(F.col("src").alias("id")) \
            .unionByName(links.select(F.col("dst").alias("id"))).distinct()
        has_out = links.select(F.col("src").alias("id"), F.lit(True).alias("has_out")).distinct()
        vertices = vertices.join(has_out, "id", "left") \
            .select("id", F.coalesce("has_out", F.lit(False)).alias("has_out"))
        vertices = store.save("vertices", 0, vertices)
        n = vertices.count()
        store.save("ranks", 0, vertices.select("id", "has_out", F.lit(1.0 / n).alias("rank")))
    n = store.load("ranks", 0).count()
    dangling = None
    for it in range(1, iterations + 1):
        if store.done("ranks", it):
            dangling = None
            continue
        ranks = store.load("ranks", it - 1)
        if dangling is None:
            dangling = ranks.filter(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
        incoming = (
            copy_per_salt(ranks.select(F.col("id").alias("src"), "rank"), "src", hubs)
            .join(links, ["src", "salt"])
            .select(F.col("dst").alias("id"), F.lit(None).cast("boolean").alias("has_out"),
                    (F.col("rank") * F.col("share")).alias("inflow"))
        )
        base = (1.0 - damping) / n
        # Old rows and messages meet in one aggregate, which saves a join per iteration.
        nxt = ranks.select("id", "has_out", F.lit(0.0).alias("inflow")).unionByName(incoming) \
            .groupBy("id").agg(F.max("has_out").alias("has_out"), F.sum("inflow").alias("inflow")) \
            .select("id", "has_out",
                    (F.lit(base) + F.lit(damping) * (F.col("inflow") + F.lit(dangling / n))).alias("rank"))
        # The next iteration's dangling total is gathered while this one is written.
        seen = store.save_observed(
            "ranks", it, nxt,
            dangling=F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)))
        dangling = seen["dangling"]
    links.unpersist()
    return store.load("ranks", iterations).select("id", "rank")
