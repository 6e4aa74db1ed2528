"""Intermediate tables of the text operators, and joins that look at their size first."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.state import folder_bytes, new_state_dir

#: Largest stored size, in bytes, of a table that a join copies to every executor.
#: Parquet holds these narrow tables at up to a quarter of their size in memory.
BROADCAST_BYTES = 16 * 1024 * 1024


class Saved(NamedTuple):
    """A table written to the shared checkpoint folder and read back."""

    rows: DataFrame
    stored_bytes: int

    def for_join(self) -> DataFrame:
        """The table as the small side of a join: copied to every executor when its
        measured size allows, shuffled like any other table when it does not."""
        return F.broadcast(self.rows) if self.stored_bytes <= BROADCAST_BYTES else self.rows


def save(spark: SparkSession, df: DataFrame, name: str) -> Saved:
    """Write ``df`` under the session's checkpoint folder, which cuts its lineage.

    Several later steps can then read it without repeating the work, and a lost executor
    costs only the tasks it was running.
    """
    path = new_state_dir(spark, name)
    df.write.parquet(path)
    return Saved(spark.read.schema(df.schema).parquet(path), folder_bytes(spark, path))


#: Largest bitmap, in bits, that a key filter uses: 16 MB.
FILTER_BITS = 1 << 27


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """A bitmap (in bytes) that :func:`may_hold` asks whether a 64-bit key is in ``column``.

    It passes every key that is there and about one in nine of the others, more once its
    bounded size is too small for the table. Tasks use it to keep most rows without a
    partner from being sent to a join; the join itself still decides.
    """
    bits = min(FILTER_BITS, max(1 << 15, 1 << (8 * keys.count()).bit_length()))
    place = F.col(column).bitwiseAND(F.lit(bits - 1)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap")).collect()  # at most FILTER_BITS in all
    out = np.zeros(bits // 8, np.uint8)
    for part in parts:
        at = (part.bucket - 1) * 4096
        out[at:at + 4096] = np.frombuffer(bytes(part.bitmap), np.uint8)
    return out


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which unsigned 64-bit ``keys`` may be among those of :func:`key_filter`."""
    place = keys & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
