"""The nearest other points of every point, without comparing all pairs.

The plane is cut into cells that hold about equally many points: strips by x, each cut by y.
A task finds the neighbours of a cell's points inside the cell. Where a circle around a point
through its last neighbour leaves the cell, the point also visits the cells that the circle
touches, and the best of all are kept.

A place with more points than neighbours asked for needs no search, as they are each other's
neighbours at distance 0. Others need to see only some of them, so however many points
share a place, no cell overflows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.skew import copy_per_salt, hot_keys, salt_rows
from tessera.state import RoundStore

#: Points in a cell, about; one task searches a cell at a time.
CELL_POINTS = 10_000
#: Points in the boxes that a cell is searched by.
BOX_POINTS = 64


class Cells(NamedTuple):
    """Strips between the ascending ``x`` cuts, each with its own ascending ``y`` cuts."""

    x: np.ndarray
    y: list[np.ndarray]

    def first(self) -> np.ndarray:
        """The number of each strip's lowest cell."""
        return np.r_[0, np.cumsum([len(cuts) + 1 for cuts in self.y])]

    def of(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The cell that each point lies in."""
        strip, first = np.searchsorted(self.x, x, "right"), self.first()
        cell = first[strip]
        for s in np.unique(strip):
            at = strip == s
            cell[at] += np.searchsorted(self.y[s], y[at], "right")
        return cell

    def touched(self, x: float, y: float, reach: float) -> np.ndarray:
        """The cells that the square around a circle touches."""
        first = self.first()
        strips = range(np.searchsorted(self.x, x - reach), np.searchsorted(self.x, x + reach, "right") + 1)
        return np.concatenate([first[s] + np.arange(np.searchsorted(self.y[s], y - reach),
                                                    np.searchsorted(self.y[s], y + reach, "right") + 1) for s in strips])


def even_cells(points: DataFrame, cell_points: int) -> Cells:
    """Cells with about ``cell_points`` of the ``points`` each. The driver holds their cuts only."""
    strips = math.ceil(math.sqrt(points.count() / cell_points))
    cuts = points.approxQuantile("x", [i / strips for i in range(1, strips)], 0.1 / strips) if strips > 1 else []
    x = np.unique(np.array(cuts, float))
    strip = F.size(F.filter(F.lit(x.tolist()), lambda cut: cut <= F.col("x"))) if len(x) else F.lit(0)
    steps = 1000
    found = points.groupBy(strip.alias("strip")).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("y", [i / steps for i in range(1, steps)], 10 * steps).alias("cuts"))
    y = [np.zeros(0)] * (len(x) + 1)
    for row in found.collect():  # one row a strip
        parts = min(steps, math.ceil(row.n / cell_points))
        y[row.strip] = np.unique([row.cuts[i * steps // parts - 1] for i in range(1, parts)])
    return Cells(x, y)


def boxed(xy: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(order, starts, low, high)``: points in boxes of neighbours, with the corners of each box."""
    strip = np.empty(len(xy), np.int64)
    strip[np.argsort(xy[:, 0], kind="stable")] = np.arange(len(xy)) // max(BOX_POINTS, math.isqrt(len(xy) * BOX_POINTS))
    order = np.lexsort((xy[:, 1], strip))
    starts = np.arange(0, len(xy), BOX_POINTS)
    return order, starts, np.minimum.reduceat(xy[order], starts), np.maximum.reduceat(xy[order], starts)


def search(ids: np.ndarray, xy: np.ndarray, own: np.ndarray, at: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``(distances, neighbours)``: for each point ``own`` in ``at`` its ``k`` nearest of the
    others, nearest first; distances are infinite where there are fewer."""
    distance, neighbour = np.full((len(own), k), np.inf), np.zeros((len(own), k), np.int64)
    if len(ids) == 0 or len(own) == 0:
        return distance, neighbour
    order, starts, low, high = boxed(xy)
    ids, xy, ends = ids[order], xy[order], np.r_[starts[1:], len(ids)]
    asked, begins, least, most = boxed(at)
    for b, begin in enumerate(begins):
        who = asked[begin:begin + BOX_POINTS]
        gap = np.sqrt((np.maximum(0, np.maximum(low - most[b], least[b] - high)) ** 2).sum(axis=1))
        nearest = np.argsort(gap, kind="stable")
        # The nearest boxes bound the distance beyond which no other box needs a look.
        boxes, limit = nearest[:9 + k // BOX_POINTS], None
        while True:
            some = np.concatenate([np.arange(starts[i], ends[i]) for i in boxes])
            apart = np.sqrt((at[who, None, 0] - xy[None, some, 0]) ** 2 + (at[who, None, 1] - xy[None, some, 1]) ** 2)
            apart[own[who, None] == ids[None, some]] = np.inf
            best = np.argpartition(apart, min(k, len(some)) - 1, axis=1)[:, :k]
            near = np.take_along_axis(apart, best, axis=1)
            if limit is not None or len(boxes) == len(starts):
                break
            limit = near.max() if near.shape[1] == k else np.inf
            # Rounding may leave a box's gap a little above the distance of a point in it.
            wanted = nearest[:np.searchsorted(gap[nearest], limit * (1 + 1e-12), "right")]
            if len(wanted) <= len(boxes):
                break
            boxes = wanted
        rank = np.argsort(near, axis=1, kind="stable")
        distance[who, :rank.shape[1]] = np.take_along_axis(near, rank, axis=1)
        neighbour[who, :rank.shape[1]] = ids[some[np.take_along_axis(best, rank, axis=1)]]
    return distance, neighbour


def near_lists(distance: np.ndarray, neighbour: np.ndarray) -> pa.ListArray:
    """A list of ``(distance, neighbour)`` for each row, without the places left empty."""
    there = np.isfinite(distance)
    pairs = pa.StructArray.from_arrays([pa.array(distance[there]), pa.array(neighbour[there])], ["distance", "neighbour"])
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(there.sum(axis=1))], pa.int32()), pairs)


def columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """``(ids, xy)`` of a table of points."""
    return table["id"].to_numpy(), np.stack([table["x"].to_numpy(), table["y"].to_numpy()], axis=1)


def nearest_neighbours(spark: SparkSession, points: DataFrame, state_dir: str, k: int = 10,
                       id_col: str = "point_id", x: str = "x", y: str = "y") -> DataFrame:
    """``(id_col, rank, neighbour, distance)``: the ``k`` nearest other points of every point.

    Ranks begin at 1 with the nearest. Points at the same place are neighbours at distance 0.
    Of equally distant points any may come first or be left out. Points without both
    coordinates take no part, and with fewer than ``k`` others a point has all of them. Ids are
    whole numbers and name one point each.
    """
    store = RoundStore(spark, state_dir)
    located = points.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), F.struct((F.col(x).cast("double") + 0.0).alias("x"),
                                                           (F.col(y).cast("double") + 0.0).alias("y")).alias("place"))
    # Spark limits each place before and after the shuffle, so no task sorts a crowd.
    some = located.withColumn("nth", F.row_number().over(Window.partitionBy("place").orderBy("id"))).filter(F.col("nth") <= k + 1)
    some = store.save("places", 0, some.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("place")))
                      .select("id", "place.*", "nth", "n"))
    seen = some.filter(F.col("nth") <= k)

    cells = even_cells(seen, CELL_POINTS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = cells.of(batch["x"].to_numpy(), batch["y"].to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], [*batch.schema.names, "cell"])

    point = "id bigint, x double, y double"
    near = "near array<struct<distance:double,neighbour:bigint>>"
    placed = store.save("cells", 0, seen.select("id", "x", "y", (F.col("n") <= k).alias("asks"))
                        .mapInArrow(place, f"{point}, asks boolean, cell bigint"))

    def inside(table: pa.Table) -> pa.Table:
        ids, xy = columns(table)
        asks = table["asks"].to_numpy()
        distance, neighbour = search(ids, xy, ids[asks], xy[asks], k)
        cell = int(table["cell"][0].as_py())
        reach, own = distance[:, -1], xy[asks]
        others = [()] * len(reach)
        corners = own - reach[:, None], own + reach[:, None]
        for i in np.flatnonzero(np.any([cells.of(*corner.T) != cell for corner in corners], axis=0)):
            touched = cells.touched(*own[i], reach[i])
            others[i] = touched[touched != cell]
        return pa.table([pa.array(ids[asks]), pa.array(own[:, 0]), pa.array(own[:, 1]), near_lists(distance, neighbour),
                         pa.array(others, pa.list_(pa.int64()))], ["id", "x", "y", "near", "others"])

    first = store.save("inside", 0, placed.groupBy("cell").applyInArrow(inside, f"{point}, {near}, others array<bigint>"))

    def visit(visitors: pa.Table, table: pa.Table) -> pa.Table:
        own, at = columns(visitors)
        return pa.table([pa.array(own), near_lists(*search(*columns(table), own, at, k))], ["id", "near"])

    visits = first.select("id", "x", "y", F.explode("others").alias("cell"))
    more = visits.groupBy("cell").cogroup(placed.groupBy("cell")).applyInArrow(visit, f"id bigint, {near}")
    open_ = first.filter(F.size("others") > 0).select("id", "near").unionByName(more)
    best = F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, k)
    found = first.filter(F.size("others") == 0).select("id", "near").unionByName(open_.groupBy("id").agg(best.alias("near")))

    # Crowded places: any k of the first k + 1 points there that are not the point itself.
    crowd = store.save("crowds", 0, some.filter(F.col("n") > k).groupBy(F.struct("x", "y").alias("place"))
                       .agg(F.collect_list("id").alias("ids")))
    hot = store.save("hot", 0, hot_keys(spark, located, "place"))
    together = salt_rows(located, "place", hot, ["id"]).join(copy_per_salt(crowd, "place", hot), ["place", "salt"])
    mates = F.slice(F.filter("ids", lambda other: other != F.col("id")), 1, k)
    crowded = together.select("id", F.transform(mates, lambda other: F.struct(F.lit(0.0).alias("distance"), other.alias("neighbour")))
                              .alias("near"))
    return found.unionByName(crowded).select(F.col("id").alias(id_col), F.posexplode("near").alias("rank", "pair")) \
        .select(id_col, (F.col("rank") + 1).alias("rank"), "pair.neighbour", "pair.distance")
