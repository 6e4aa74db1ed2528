"""Physical layout helpers for tables that loops join against every round."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Stored (compressed) bytes per partition of a table a loop keeps; in memory a
# partition is a few times larger.
BYTES_PER_PARTITION = 8 * 1024 * 1024


def partitions_for(stored_bytes: int) -> int:
    """Partition count for a table of ``stored_bytes`` on storage."""
    return max(1, math.ceil(stored_bytes / BYTES_PER_PARTITION))


def keyed_cache(spark: SparkSession, df: DataFrame, key: str | list[str], partitions: int) -> DataFrame:
    """Hash-partition ``df`` by ``key`` once and keep it (memory, spilling to disk).

    A loop that joins this table on ``key`` every round then shuffles only the other,
    smaller side to match; the big table keeps its partitioning between rounds. Pass
    ``[key, "salt"]`` for a table salted by :mod:`tessera.operators.skew`, so that a hot
    key's rows spread over several partitions. ``partitions`` comes from the table's
    size (:func:`partitions_for`), so partitions stay a bounded size at any scale. Lost
    blocks are rebuilt from the table's lineage, which starts at a saved snapshot. Partitions are
    sorted by ``key`` before they are kept, so the joins need not sort them in every round.
    Callers unpersist it when the loop ends.
    """
    keys = [key] if isinstance(key, str) else key
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys).persist(StorageLevel.MEMORY_AND_DISK)
