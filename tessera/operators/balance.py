"""Splitting a graph into parts of nearly equal size with few links between them.

Vertices start in arbitrary parts of equal size and then move, round by round, to the part
that holds most of their neighbours. A part's size is limited, so moves into it are admitted
by their gain, the largest first, as far as there is room. Who is admitted follows from a
histogram of the wishes, a table of bounded size, so no part's candidates are ever sorted or
gathered in one place. Only a changing share of the vertices may move at a time, which keeps
neighbours from forever changing places.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.layout import keyed_cache, partitions_for
from tessera.operators.skew import copy_per_salt, hot_keys, salt_rows
from tessera.state import RoundStore

#: A rank is the size of the gain and 32 random bits. It is counted in ranges of two to these powers.
RANGES = (26, 19, 12, 6, 0)
#: Pieces, for each part, that the vertices are first cut into.
PIECES = 200


def mutual_links(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, other)``: both directions of every pair of different ``vertices`` that ``edges`` join."""
    one = edges.filter("src <> dst").select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct()
    known = one.join(vertices.select(F.col("id").alias("a")), "a", "left_semi") \
        .join(vertices.select(F.col("id").alias("b")), "b", "left_semi")
    return known.select(F.col("a").alias("id"), F.col("b").alias("other")) \
        .unionByName(known.select(F.col("b").alias("id"), F.col("a").alias("other")))


def links_within_and_between(links: DataFrame, parts: DataFrame) -> DataFrame:
    """``(n_within, n_between)``: links whose ends share a part, and links whose ends do not."""
    ends = links.filter("id < other").join(parts, "id") \
        .join(parts.select(F.col("id").alias("other"), F.col("part").alias("other_part")), "other")
    same = F.col("part") == F.col("other_part")
    return ends.agg(F.count_if(same).alias("n_within"), F.count_if(~same).alias("n_between"))


def even_start(vertices: DataFrame, parts: int) -> tuple[DataFrame, list[int]]:
    """``(id, part)`` with parts of equal size but for single pieces, and the sizes."""
    piece = F.pmod(F.xxhash64("id"), F.lit(parts * PIECES)).cast("int")
    counts = dict(vertices.groupBy(piece.alias("piece")).count().collect())
    sizes, part_of = [0] * parts, [0] * (parts * PIECES)
    for number, n in sorted(counts.items(), key=lambda item: (-item[1], item[0])):
        part_of[number] = min(range(parts), key=lambda k: (sizes[k], k))
        sizes[part_of[number]] += n
    return vertices.select("id", F.get(F.lit(part_of), piece).alias("part")), sizes


def admit(wishes: DataFrame, sizes: list[int], limit: int) -> tuple[list[int], list[int]]:
    """Below which rank each part admits those who wish to enter it, and the new sizes.

    ``wishes`` has ``part``, ``target`` and ``rank``. Ranks are counted in ranges; where only
    some of a range find room, it is counted again in smaller ones. Whoever leaves makes room
    for others in the same round, so a part that many wish to enter stays full. All move at
    once, and no part exceeds ``limit`` afterwards.
    """
    bound, sizes = [0] * len(sizes), list(sizes)
    asked = wishes.filter("rank is not null")
    for shift in RANGES:
        queues: dict[int, dict[int, list]] = {}
        for part, target, number, n in asked.groupBy("part", "target", F.shiftright("rank", shift)).count().collect():
            queues.setdefault(target, {}).setdefault(number, []).append((part, n))
        waiting = {target: sorted(ranges, reverse=True) for target, ranges in queues.items()}
        moved = True
        while moved:
            moved = False
            for target, numbers in sorted(waiting.items()):
                while numbers and sizes[target] + sum(n for _, n in queues[target][numbers[-1]]) <= limit:
                    number, moved = numbers.pop(), True
                    bound[target] = (number + 1) << shift
                    for part, n in queues[target][number]:
                        sizes[target] += n
                        sizes[part] -= n
        divided = [(waiting.get(target) or [-1])[-1] for target in range(len(sizes))]
        if max(divided) < 0:
            break
        asked = asked.filter(F.shiftright("rank", shift) == F.get(F.lit(divided), "target"))
    return bound, sizes


def balanced_partition(spark: SparkSession, vertices: DataFrame, links: DataFrame, state_dir: str, parts: int = 10,
                       slack: float = 0.05, unsettled: float = 0.01) -> DataFrame:
    """``(id, part)``: the distinct ``vertices`` in ``parts`` parts, numbered from 0.

    No part holds more than ``1 + slack`` times its share of the vertices, rounded up. At most
    the share ``unsettled`` of them have more neighbours in another part that has room than
    in their own. ``links`` is ``(id, other)`` in both directions without repeats. Each round is
    saved, and a rerun with the same folder goes on from the last one.
    """
    store = RoundStore(spark, state_dir)
    if not store.done("links", 0):
        store.save("links", 0, links)
    saved = store.load("links", 0).withColumnRenamed("other", "key")
    count = partitions_for(store.size("links", 0))
    if not store.done("hubs", 0):
        store.save("hubs", 0, hot_keys(spark, saved, "key", partitions=count))
    hubs = store.load("hubs", 0)
    graph = keyed_cache(spark, salt_rows(saved, "key", hubs, ["id"]), ["key", "salt"], count)

    note = store.read_note("sizes-00000")
    if note is None:
        start, sizes = even_start(vertices.select("id").distinct(), parts)
        store.save("start", 0, start)
        note = json.dumps({"sizes": sizes, "bound": [0] * parts})
        store.write_note("sizes-00000", note)
    total = sum(json.loads(note)["sizes"])
    limit = math.ceil(round((1 + slack) * total / parts, 6))

    def entered(bound: list[int]) -> Column:
        return F.coalesce(F.col("rank") < F.get(F.lit(bound), "target"), F.lit(False))

    r = 0
    while (later := store.read_note(f"sizes-{r + 1:05d}")) is not None:
        r, note = r + 1, later
    while True:
        sizes, bound = (json.loads(note)[key] for key in ("sizes", "bound"))
        state = store.load("start", 0) if r == 0 else store.load("wishes", r - 1).select(
            "id", F.when(entered(bound), F.col("target")).otherwise(F.col("part")).alias("part"))
        near = copy_per_salt(state.withColumnRenamed("id", "key"), "key", hubs).join(graph, ["key", "salt"]) \
            .groupBy("id").agg(F.array(*[F.count_if(F.col("part") == k) for k in range(parts)]).alias("near"))
        choices = [F.struct(F.get("near", F.lit(k)).alias("n"), F.lit(k).alias("target")) for k in range(parts) if sizes[k] < limit]
        best = F.array_max(F.filter(F.array(*choices), lambda c: c.target != F.col("part")))
        gain = F.col("best.n") - F.get("near", "part")
        # More and more vertices wait for a later round, so the last ones move one by one.
        turn = F.pmod(F.xxhash64("id", F.lit(r)), F.lit(2 + r // 10)) == 0
        rank = (63 - F.floor(F.log2("gain"))) * 2**32 + F.pmod(F.xxhash64(F.lit(r), "id"), F.lit(2**32))
        wishes = state.join(near, "id", "left").withColumn("best", best).withColumn("gain", gain).select(
            "id", "part", F.when(F.col("gain") > 0, F.col("best.target")).alias("target"),
            F.when((F.col("gain") > 0) & turn, rank).cast("bigint").alias("rank"))
        unhappy = store.save_observed("wishes", r, wishes, n=F.count("target"))["n"]
        if unhappy <= unsettled * total:
            break
        bound, sizes = admit(store.load("wishes", r), sizes, limit)
        r += 1
        note = json.dumps({"sizes": sizes, "bound": bound})
        store.write_note(f"sizes-{r:05d}", note)
    graph.unpersist()
    return store.load("wishes", r).select("id", "part")
