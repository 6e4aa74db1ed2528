"""The strongest components of a sparse matrix, by a randomised subspace search.

The search starts from a few random columns. In every round it takes the best components that
the columns found so far can express, multiplies only the wanted ones by the matrix and its
transpose, and adds what is new in them. Keeping the earlier columns takes far fewer rounds
than multiplying alone, and multiplying is what moves most data.

Rows and columns of the matrix stay spread over the cluster; only products of the narrow blocks
with themselves, tables of about a thousand numbers, reach the driver, where they tell how
to make the columns of a block orthonormal again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.layout import keyed_cache, partitions_for
from tessera.operators.skew import copy_per_salt, hot_keys, salt_rows
from tessera.state import RoundStore

#: Columns kept from round to round beyond those asked for, which speed up the search.
EXTRA = 10
#: Singular values smaller than the largest by this factor count as zero.
ZERO = 1e-7
#: A multiplied column has something new if at least this share of its length lies outside the columns kept.
NEW = 1e-5


def _names(width: int) -> list[str]:
    return [f"c{k}" for k in range(width)]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The block's columns ``c0, c1, ...`` of one batch; all others come before them."""
    return np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]], axis=1)


def _turned(block: DataFrame, turn: np.ndarray) -> DataFrame:
    """The block ``(id, c0, c1, ...)`` times a small matrix."""
    names = _names(turn.shape[1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (_matrix(batch) @ turn).T.copy())], ["id", *names])

    return block.mapInArrow(run, ", ".join(["id bigint", *(f"{name} double" for name in names)]))


def _inner(block: DataFrame, width: int) -> np.ndarray:
    """The products of all pairs of the block's columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            columns = _matrix(batch)
            total += columns.T @ columns
        yield pa.RecordBatch.from_arrays([pa.array(range(width * width), pa.int32()), pa.array(total.ravel())], ["place", "value"])

    sums = block.mapInArrow(run, "place int, value double").groupBy("place").agg(F.sum("value")).collect()
    out = np.zeros(width * width)
    for place, value in sums:
        out[place] = value
    return out.reshape(width, width)


def _beside(left: DataFrame, width: int, right: DataFrame, more: int) -> DataFrame:
    """One block with the columns of two that have the same ids."""
    return left.join(right.toDF("id", *_names(width + more)[width:]), "id")


def _new_directions(inner: np.ndarray, width: int) -> np.ndarray:
    """Turns a block into orthonormal columns for what its columns from ``width`` on add to those before.

    ``inner`` are the products of all pairs of the block's columns.
    """
    inside = np.linalg.solve(inner[:width, :width], inner[:width, width:])
    rest, turn = np.linalg.eigh(inner[width:, width:] - inner[width:, :width] @ inside)
    kept = rest > NEW**2
    return np.vstack([-inside, np.eye(len(rest))]) @ (turn[:, kept] / np.sqrt(rest[kept]))


def truncated_svd(spark: SparkSession, entries: DataFrame, state_dir: str, components: int = 10,
                  accuracy: float = 1e-4, seed: int = 7) -> tuple[DataFrame, list[float]]:
    """``((side, index, factors), singular_values)`` of the matrix ``(i, j, v)``.

    Values of equal coordinates add up. The product of a row's and a column's factors
    approximates their cell. Column factors have length 1 per component, and row factors
    that of the singular value. Rows and columns without a cell other than 0 have no factors.
    Rounds go on until no singular value changes by more than the share ``accuracy``. Fewer components
    come back if the matrix has a smaller rank.
    """
    store = RoundStore(spark, state_dir)
    cells = store.save("cells", 0, entries.filter("v is not null").groupBy("i", "j").agg(F.sum("v").alias("v")).filter("v <> 0"))
    parts = partitions_for(store.size("cells", 0))
    sides = {}
    for key, other in (("j", "i"), ("i", "j")):
        hot = store.save(f"hot-{key}", 0, hot_keys(spark, cells, key, partitions=parts))
        sides[key] = hot, keyed_cache(spark, salt_rows(cells, key, hot, [other]), [key, "salt"], parts)

    def times(block: DataFrame, key: str, other: str, width: int) -> DataFrame:
        """The matrix (or its transpose) times a block whose ids are those of ``key``."""
        hot, graph = sides[key]
        return copy_per_salt(block.withColumnRenamed("id", key), key, hot).join(graph, [key, "salt"]) \
            .groupBy(F.col(other).alias("id")).agg(*[F.sum(F.col("v") * F.col(c)).alias(c) for c in _names(width)])

    width = components + EXTRA
    # Random numbers that follow from the column's index, so a repeated task draws them again.
    start = [(F.xxhash64(F.lit(seed), F.lit(k), "j") / 2.0**63).alias(f"c{k}") for k in range(width)]
    block, before, r = cells.select("j").distinct().select(F.col("j").alias("id"), *start), np.zeros(0), 0
    block = store.save("columns", 0, block)
    strength, turn = np.linalg.eigh(_inner(block, width))
    kept = strength > max(strength[-1], 0.0) * ZERO**2
    if not kept.any():
        return spark.createDataFrame([], "side string, index bigint, factors array<double>"), []
    # The block times "ortho" has orthonormal columns, and "rows" are the matrix times those.
    ortho = turn[:, kept] / np.sqrt(strength[kept])
    rows = store.save("rows", 0, times(_turned(block, ortho), "j", "i", ortho.shape[1]))
    while True:
        squares, rotation = np.linalg.eigh(_inner(rows, ortho.shape[1]))
        kept = squares > squares[-1] * ZERO**2
        squares, rotation = squares[kept][::-1], rotation[:, kept][:, ::-1]
        values = np.sqrt(squares[:components])
        if len(values) == len(before) and (np.abs(values - before) <= accuracy * values).all():
            break
        best, wanted = rotation[:, :width], len(values)
        n = best.shape[1]
        # Each column goes on at about length 1, so strong components do not drown the weak ones.
        more = times(_turned(rows, best[:, :wanted] / squares[:wanted]), "i", "j", wanted)
        following = store.save("columns", r + 1, _beside(_turned(block, ortho @ best), n, more, wanted))
        new = _new_directions(_inner(following, n + wanted), n)
        if not new.shape[1]:
            break
        rows = store.save("rows", r + 1, _beside(_turned(rows, best), n, times(_turned(following, new), "j", "i", new.shape[1]), new.shape[1]))
        block, ortho, before, r = following, np.hstack([np.eye(n + wanted, n), new]), values, r + 1
    rotation = rotation[:, :len(values)]
    columns = _turned(block, ortho @ rotation)
    rows = _turned(rows, rotation)

    def factors(side: str, found: DataFrame) -> DataFrame:
        return found.select(F.lit(side).alias("side"), F.col("id").alias("index"), F.array(*_names(len(values))).alias("factors"))

    result = store.save("factors", 0, factors("row", rows).unionByName(factors("column", columns)))
    for _, graph in sides.values():
        graph.unpersist()
    return result, values.tolist()
