"""Dealing documents into shards of nearly equal bytes by a histogram sort.

Each document has a sort key: a hash of its text, then one of its id, so equal texts are
neighbours and a large group of them can still be divided anywhere. Shards are ranges of
keys. To place their boundaries, Spark counts the exact bytes below many candidate keys at
once; each boundary keeps the two candidates around its share, and new ones are drawn
between them until one is close enough. Only then do the documents move, once.

A shard can be larger than a task should hold, so it travels in parts, and counts taken
beforehand tell each part where its numbers start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import save

#: Candidate keys between the two that a boundary is known to lie between.
PROBES = 64
#: Bytes of a shard that one task sorts.
PART_BYTES = 256 << 20
LEAST_KEY, MOST_KEY = -2**63, 2**63 - 1


def sort_key(doc_id: Column, text: Column) -> Column:
    """A 64-bit key whose upper half follows from the text alone."""
    upper = F.xxhash64(text).bitwiseAND(F.lit(-1 << 32))
    return upper.bitwiseOR(F.xxhash64(doc_id, text).bitwiseAND(F.lit((1 << 32) - 1)))


def bytes_below(sizes: DataFrame, keys: np.ndarray) -> np.ndarray:
    """The exact sum of ``size`` over the rows of ``(key, size)`` below each of the ascending ``keys``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(keys) + 1, np.int64)
        for batch in batches:
            place = np.searchsorted(keys, batch["key"].to_numpy(), "right")
            np.add.at(totals, place, batch["size"].to_numpy())
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["place", "size"])

    rows = sizes.mapInArrow(count, "place bigint, size bigint").groupBy("place").agg(F.sum("size")).collect()
    totals = np.zeros(len(keys) + 1, np.int64)
    for place, size in rows:  # at most one for each candidate key
        totals[place] = size
    return np.cumsum(totals)[:-1]


def splitters(sizes: DataFrame, total: int, shards: int, tolerance: float) -> np.ndarray:
    """The least key of every shard but the first, each as near to its share of bytes as asked.

    A boundary may miss its share by ``tolerance`` times the bytes of a shard, or by more
    only where no key comes closer.
    """
    share = [total * i // shards for i in range(1, shards)]
    low, high = [(LEAST_KEY, 0)] * len(share), [(MOST_KEY, total)] * len(share)
    close = tolerance * total / shards

    def nearest(i: int) -> tuple[int, int]:
        return min(low[i], high[i], key=lambda bound: abs(bound[1] - share[i]))

    while True:
        open_ = [i for i in range(len(share)) if abs(nearest(i)[1] - share[i]) > close and high[i][0] - low[i][0] > 1]
        if not open_:
            return np.maximum.accumulate(np.array([nearest(i)[0] for i in range(len(share))], np.int64))
        keys = sorted({low[i][0] + (high[i][0] - low[i][0]) * k // (PROBES + 1) for i in open_ for k in range(1, PROBES + 1)})
        below = bytes_below(sizes, np.array(keys, np.int64))
        for i in open_:
            k = int(np.searchsorted(below, share[i], "right"))
            if k > 0:
                low[i] = max(low[i], (keys[k - 1], int(below[k - 1])))
            if k < len(keys):
                high[i] = min(high[i], (keys[k], int(below[k])))


def assign_shards(spark: SparkSession, documents: DataFrame, *, shards: int = 40, row_bytes: int = 16,
                  tolerance: float = 0.001, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(document, size, shard, slot)``: every document with its shard and its place there.

    ``size`` is the text's length in UTF-8 bytes plus ``row_bytes``; shards, numbered from 0,
    are nearly equal in the sum of it. A shard can exceed its share by ``tolerance`` and, at
    either end, by about half the document that lies on the boundary. Slots are gapless
    from 0. Equal texts share a shard, or neighbouring ones where a boundary divides them.

    ``document`` is the whole row, so no column clashes. A null text counts as empty, a null
    id is an id like any other, and an empty table gives no rows. Rows that repeat both id
    and text cannot be told apart and share a shard.
    """
    key = sort_key(F.col(id_col), F.col(text_col))
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint") + row_bytes
    sizes = save(spark, documents.select(key.alias("key"), size.alias("size")), "shard-sizes").rows
    total = sizes.agg(F.sum("size")).first()[0] or 0
    first_keys = splitters(sizes, total, shards, tolerance)
    parts = max(1, math.ceil(total / shards / PART_BYTES))

    @F.pandas_udf("int")
    def shard_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(first_keys, keys.to_numpy(), "right").astype(np.int32))

    # The lower half of the key is independent of the text, so parts of a shard are even.
    part = (F.col("shard") * parts + F.pmod(F.col("key").bitwiseAND(F.lit((1 << 32) - 1)), F.lit(parts))).cast("int")
    counts = sizes.withColumn("shard", shard_of("key")).groupBy("shard", part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))

    placed = (documents.select(F.struct("*").alias("document"), key.alias("key"), size.alias("size"))
              .withColumn("shard", shard_of("key")).withColumn("part", part)
              .repartitionById(shards * parts, "part"))
    rank = F.row_number().over(Window.partitionBy("part").orderBy("key", "size"))
    # One row for each part of PART_BYTES: a small table at any size of the corpus.
    return (placed.withColumn("rank", rank).join(F.broadcast(starts), "part", "left")
            .select("document", "size", "shard", (F.col("start") + F.col("rank") - 1).alias("slot")))
