"""Density clusters: groups of points of any shape, found without knowing their number.

Points are dealt into square cells whose diagonal is just under the radius, so all points of
one cell are close to each other. This settles most of the work by counting:

* A *full* cell, with at least ``min_points`` points, holds core points only. No pair inside
  it is ever looked at, however crowded it is.
* Any other cell has fewer than ``min_points`` points. Each of these points is compared with the
  points of the cells around it, square by square of many cells, and only the number of close
  points in each cell goes on.
* Two full cells are linked if any two of their points are close. Their bounding boxes tell
  this in most cases; where they do not, both cells are divided into sixteen parts and
  only pairs of parts that could still matter go on, down to parts with few points.

Clusters are the connected components of the linked cells, each known by its smallest core
point, so the component search names the clusters as well.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.components import connected_components
from tessera.operators.skew import copy_per_salt, hot_keys, salt_rows
from tessera.state import RoundStore

#: Parts of two full cells are compared point by point once they make at most so many pairs.
FEW_PAIRS = 256
#: After so many divisions two parts differ by less than a double can tell.
MOST_LEVELS = 26
#: Squares of 2**SQUARE by 2**SQUARE cells are compared with the points around them in one go.
SQUARE = 4
#: About so many pairs of points are held in memory at once.
PAIRS_AT_ONCE = 1_000_000


def distance(ax: str, ay: str, bx: str, by: str) -> Column:
    dx, dy = F.col(ax) - F.col(bx), F.col(ay) - F.col(by)
    return F.sqrt(dx * dx + dy * dy)


def around(cell: str, reach: int, later_only: bool = False) -> Column:
    """The cells up to ``reach`` steps from ``cell``; of each two neighbours only one sees the other if so asked."""
    steps = [(i, j) for i in range(-reach, reach + 1) for j in range(-reach, reach + 1) if not later_only or (i, j) > (0, 0)]
    return F.explode(F.array(*[F.struct((F.col(f"{cell}.cx") + i).alias("cx"), (F.col(f"{cell}.cy") + j).alias("cy"))
                               for i, j in steps]))


def part(level: int) -> Column:
    """The part of its cell that a point lies in after ``level`` divisions into sixteen."""
    return F.struct(*[F.floor(F.col(c) * float(4 ** level)).alias(f"c{axis}") for c, axis in (("u", "x"), ("v", "y"))])


def boxes(points: DataFrame, level: int) -> DataFrame:
    """``(part, n, x0, x1, y0, y1)``: number and bounding box of the points in each part."""
    return points.groupBy(part(level).alias("part")).agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))


def box_distances(pairs: DataFrame) -> DataFrame:
    """``pairs`` with the least and largest distance that points of boxes ``a`` and ``b`` can have."""
    zero, gaps, spans = F.lit(0.0), [], []
    for low, high in (("x0", "x1"), ("y0", "y1")):
        gaps.append(F.greatest(zero, F.col(f"a.{low}") - F.col(f"b.{high}"), F.col(f"b.{low}") - F.col(f"a.{high}")))
        spans.append(F.greatest(F.col(f"a.{high}") - F.col(f"b.{low}"), F.col(f"b.{high}") - F.col(f"a.{low}")))
    return pairs.withColumns({"least": F.sqrt(gaps[0] * gaps[0] + gaps[1] * gaps[1]),
                              "largest": F.sqrt(spans[0] * spans[0] + spans[1] * spans[1])})


def linked_full_cells(store: RoundStore, full: DataFrame, radius: float) -> DataFrame:
    """``(one, two)``: pairs of neighbouring full cells with points within ``radius`` of each other.

    ``full`` are the points of all full cells.
    """
    top = store.save("boxes", 0, boxes(full, 0))
    box = F.struct("part", "n", "x0", "x1", "y0", "y1")
    pairs = top.select(F.col("part").alias("one"), box.alias("a"), around("part", 2, later_only=True).alias("two")) \
        .join(top.select(F.col("part").alias("two"), box.alias("b")), "two")
    level, links = 0, []
    while True:
        # A pair of cells needs one link; "least" rules pairs of parts out, "largest" settles them.
        seen = store.save("pairs", level, box_distances(pairs).filter(F.col("least") <= radius))
        settled = F.col("largest") <= radius if level < MOST_LEVELS else F.lit(True)
        links.append(seen.filter(settled).select("one", "two").distinct())
        undecided = seen.join(links[-1], ["one", "two"], "left_anti")
        few = F.col("a.n") * F.col("b.n") <= FEW_PAIRS
        here = full.select(part(level).alias("part"), "x", "y")
        compared = undecided.filter(few).select("one", "two", F.col("a.part").alias("part"), F.col("b.part").alias("other")) \
            .join(here.withColumnsRenamed({"x": "ax", "y": "ay"}), "part").drop("part").withColumnRenamed("other", "part") \
            .join(here.withColumnsRenamed({"x": "bx", "y": "by"}), "part") \
            .filter(distance("ax", "ay", "bx", "by") <= radius).select("one", "two").distinct()
        links.append(store.save("links", level, compared))
        large = store.save("large", level, undecided.filter(~few).join(links[-1], ["one", "two"], "left_anti")
                           .select("one", "two", F.col("a.part").alias("a_part"), F.col("b.part").alias("b_part")))
        if large.isEmpty():
            break
        parents = large.select(F.col("a_part").alias("up")).union(large.select("b_part")).distinct()
        level += 1
        inside = full.withColumn("up", part(level - 1)).join(parents, "up", "left_semi")
        smaller = store.save("boxes", level, boxes(inside, level))
        up = F.struct(*[F.floor(F.col(f"part.{c}") / 4).alias(c) for c in ("cx", "cy")])
        pairs = large.join(smaller.select(up.alias("a_part"), box.alias("a")), "a_part") \
            .join(smaller.select(up.alias("b_part"), box.alias("b")), "b_part").select("one", "two", "a", "b")
    found = links[0]
    for more in links[1:]:
        found = found.unionByName(more)
    return found.distinct()


def count_close(rows: pa.Table, radius: float) -> pa.RecordBatch:
    """``(id, cx, cy, full, n)`` for each asking point and each cell of its square with ``n > 0`` points close to it.

    ``rows`` are whole squares, one after the other.
    """
    col = {name: rows[name].to_numpy() for name in rows.column_names if name != "id"}
    square = np.stack([col["sx"], col["sy"], col["salt"]])
    number = np.concatenate([[0], np.cumsum((square[:, 1:] != square[:, :-1]).any(axis=0))])
    # Cells are numbered inside their square, with a margin of two cells for the points around it.
    inner, width = 1 << SQUARE, (1 << SQUARE) + 4
    px, py = (col[c] - (col[s] << SQUARE) + 2 for c, s in (("cx", "sx"), ("cy", "sy")))
    code = (number * width + px) * width + py
    asks = np.flatnonzero(col["asks"])
    there = np.flatnonzero(~col["asks"])
    there = there[np.argsort(code[there], kind="stable")]
    codes, found = code[there], []
    for i in range(-2, 3):
        for j in range(-2, 3):
            x, y = px[asks] + i, py[asks] + j
            p = asks[(x >= 2) & (x < inner + 2) & (y >= 2) & (y < inner + 2)]
            cell = code[p] + i * width + j
            found.append((p, np.searchsorted(codes, cell), np.searchsorted(codes, cell, "right")))
    p, first, end = (np.concatenate(part) for part in zip(*found))
    some = end > first
    p, first, size = p[some], first[some], (end - first)[some]
    n, total, start = np.zeros(len(p), np.int64), np.cumsum(size), 0
    while start < len(p):
        done = total[start] - size[start]
        stop = max(start + 1, int(np.searchsorted(total, done + PAIRS_AT_ONCE, "right")))
        pair = np.repeat(np.arange(start, stop), size[start:stop])
        other = there[np.arange(len(pair)) + done - (total - size)[pair] + first[pair]]
        dx, dy = (col[c][p[pair]] - col[c][other] for c in ("x", "y"))
        n[start:stop] = np.bincount(pair[np.sqrt(dx * dx + dy * dy) <= radius] - start, minlength=stop - start)
        start = stop
    p, cell, n = p[n > 0], there[first[n > 0]], n[n > 0]
    ids = rows["id"].combine_chunks().take(pa.array(p))
    return pa.RecordBatch.from_arrays([ids, *map(pa.array, (col["cx"][cell], col["cy"][cell], col["full"][cell], n))],
                                      ["id", "cx", "cy", "full", "n"])


def close_cells(points: DataFrame, asking: DataFrame, hot: DataFrame, radius: float) -> DataFrame:
    """``(id, cell, full, n)``: how many ``points`` of each cell are close to each point of ``asking``.

    ``hot`` are the squares with very many points. Their cells are spread whole, except for those that
    the column ``salt`` of ``points`` divides, which may come in several rows for one point.
    """
    def square(dx: int, dy: int) -> Column:
        return F.struct(F.shiftright(F.col("cell.cx") + dx, SQUARE).alias("sx"), F.shiftright(F.col("cell.cy") + dy, SQUARE).alias("sy"))

    def dealt(df: DataFrame, asks: bool) -> DataFrame:
        return df.select("square.*", "salt", "id", "x", "y", "cell.*", "full", F.lit(asks).alias("asks"))

    reached = F.explode(F.array_distinct(F.array(*[square(i, j) for i in (-2, 2) for j in (-2, 2)])))
    columns = ["id", "x", "y", "cell", "full"]
    rows = dealt(salt_rows(points.select(*columns, "salt", square(0, 0).alias("square")), "square", hot, ["cell", "salt"]), False) \
        .unionByName(dealt(copy_per_salt(asking.select(*columns, reached.alias("square")), "square", hot), True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(k).to_numpy() for k in range(3)])
            before = np.concatenate([keys[:, :1] if last is None else last, keys[:, :-1]], axis=1)
            starts = np.flatnonzero((keys != before).any(axis=0))
            if len(starts):  # all squares but the last one are complete
                yield count_close(pa.Table.from_batches([*held, batch.slice(0, starts[-1])]), radius)
                held, batch = [], batch.slice(starts[-1])
            held.append(batch)
            last = keys[:, -1:]
        if held:
            yield count_close(pa.Table.from_batches(held), radius)

    return rows.repartition("sx", "sy", "salt").sortWithinPartitions("sx", "sy", "salt") \
        .mapInArrow(run, f"id {points.schema['id'].dataType.simpleString()}, cx bigint, cy bigint, full boolean, n bigint") \
        .select("id", F.struct("cx", "cy").alias("cell"), "full", "n")


def density_clusters(spark: SparkSession, points: DataFrame, state_dir: str, radius: float, min_points: int,
                     id_col: str = "point_id", x: str = "x", y: str = "y") -> DataFrame:
    """``(id_col, cluster, is_core)`` of every point with both coordinates.

    A point is a core point if at least ``min_points`` points, itself included, lie within
    ``radius``. Core points that a chain of close core points joins share a cluster, named by
    the smallest id among them. Another point joins the cluster of a close core point, the one
    with the smallest name of several; points without any have a null cluster.
    """
    store = RoundStore(spark, state_dir)
    side = radius / math.sqrt(2) * (1 - 1e-6)
    cell = F.struct(F.floor("u").alias("cx"), F.floor("v").alias("cy"))
    located = points.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")) \
        .withColumns({"u": F.col("x") / side, "v": F.col("y") / side}).withColumn("cell", cell)
    cells = store.save("cells", 0, located.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first")))
    hot = store.save("hot", 0, hot_keys(spark, located, "cell"))
    placed = salt_rows(located, "cell", hot, ["id"]).join(
        copy_per_salt(cells.select("cell", (F.col("n") >= min_points).alias("full")), "cell", hot), ["cell", "salt"])
    placed = store.save("points", 0, placed)

    single = placed.filter(~F.col("full"))
    squares = placed.select(F.struct(*[F.shiftright(f"cell.c{c}", SQUARE).alias(f"s{c}") for c in "xy"]).alias("square"))
    crowded = store.save("crowded", 0, hot_keys(spark, squares, "square"))
    near = store.save("near", 0, close_cells(placed, single, crowded, radius))
    core = store.save("core", 0, near.groupBy("id").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_points).select("id"))

    # Cells with core points, each under the smallest id of one.
    core_points = single.join(core, "id", "left_semi")
    single_core = core_points.select("id", "cell")
    names = store.save("names", 0, cells.filter(F.col("n") >= min_points).select("cell", F.col("first").alias("name"))
                       .unionByName(single_core.groupBy("cell").agg(F.min("id").alias("name"))))
    # Who can pass a cluster on to whom: core points near a point, as the cells they lie in.
    givers = near.filter("full").select("id", "cell") \
        .unionByName(close_cells(core_points, single, crowded, radius).select("id", "cell")).distinct()
    givers = store.save("givers", 0, givers)
    links = givers.join(single_core.select("id", F.col("cell").alias("own")), "id").select(F.col("own").alias("one"), F.col("cell").alias("two")) \
        .unionByName(linked_full_cells(store, placed.filter("full"), radius))
    named = links.join(names.select(F.col("cell").alias("one"), F.col("name").alias("src")), "one") \
        .join(names.select(F.col("cell").alias("two"), F.col("name").alias("dst")), "two").select("src", "dst") \
        .unionByName(names.select(F.col("name").alias("src"), F.col("name").alias("dst"))).distinct()
    groups = connected_components(spark, named, f"{state_dir}/components")
    clusters = store.save("clusters", 0, names.join(groups.select(F.col("id").alias("name"), "component"), "name")
                          .select("cell", F.col("component").alias("cluster")))

    joined = givers.join(clusters, "cell").groupBy("id").agg(F.min("cluster").alias("cluster"))
    rest = single.select("id").join(joined, "id", "left").join(core.withColumn("is_core", F.lit(True)), "id", "left") \
        .select("id", "cluster", F.coalesce("is_core", F.lit(False)).alias("is_core"))
    full = placed.filter("full").join(copy_per_salt(clusters, "cell", hot), ["cell", "salt"]) \
        .select("id", "cluster", F.lit(True).alias("is_core"))
    return full.unionByName(rest).withColumnRenamed("id", id_col)
