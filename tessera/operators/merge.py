"""Keyed tables kept current by merging batches into them.

A :class:`MergedTable` is a folder with one Parquet folder per merged batch, holding the
batch's rows already grouped by key. Reading the table groups all of them with its
combining aggregates, so the result does not depend on the order batches arrive in, and
merging writes no more than the batch. A batch counts as merged once Spark has finished
writing its folder: merging it again changes nothing, and one stopped midway is written
again by the next run. Now and then the batches so far are combined into a base.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession

from tessera.state import RoundStore, folder_names, is_complete


class MergedTable:
    """A keyed table with batch merges.

    ``combine`` maps each value column to an aggregate over its name that is
    associative and commutative, e.g. ``{"n": F.sum, "first_seen": F.min}``.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str],
                 combine: dict[str, Callable[[str], Column]], compact_after: int = 32):
        self.spark = spark
        self.store = RoundStore(spark, path)
        self.keys = list(keys)
        self.combine = combine
        self.compact_after = compact_after

    def _base(self) -> tuple[int, set[str]]:
        """Number of the newest finished base and the batches in it; 0 and none at first."""
        finished = [int(name.removeprefix("round=")) for name in folder_names(self.spark, f"{self.store.root}/base")
                    if self.store.done("base", int(name.removeprefix("round=")))]
        if not finished:
            return 0, set()
        return max(finished), set(json.loads(self.store.read_note(f"batches-{max(finished):05d}") or "[]"))

    def _folder(self, batch_id: str) -> str:
        return f"{self.store.root}/batches/{quote(batch_id, safe='')}-rows"

    def _loose(self, based: set[str]) -> set[str]:
        """Merged batches that are not in the base."""
        names = folder_names(self.spark, f"{self.store.root}/batches")
        ids = {unquote(name.removesuffix("-rows")) for name in names} - based
        return {b for b in ids if is_complete(self.spark, self._folder(b))}

    def merged_batches(self) -> set[str]:
        _, based = self._base()
        return based | self._loose(based)

    def read(self) -> DataFrame:
        number, based = self._base()
        folders = [self._folder(b) for b in sorted(self._loose(based))] + [self.store.folder("base", number)] * bool(number)
        if not folders:
            raise ValueError("the table holds no batch yet")
        # Each folder is named itself, so that Spark takes no partition column from its path.
        parts = [self.spark.read.parquet(f) for f in folders]
        rows = reduce(DataFrame.unionByName, parts)
        return rows.groupBy(*self.keys).agg(*[f(c).alias(c) for c, f in self.combine.items()])

    def merge(self, batch: DataFrame, batch_id: str) -> bool:
        """Merge one batch, already aggregated to one row per key; False if it was merged before."""
        number, based = self._base()
        loose = self._loose(based)
        if batch_id in based | loose:
            return False
        batch.select(*self.keys, *self.combine.keys()).write.mode("overwrite").parquet(self._folder(batch_id))
        if len(loose) + 1 >= self.compact_after:
            # The list comes first: it counts only once the base it describes is finished.
            self.store.write_note(f"batches-{number + 1:05d}", json.dumps(sorted(based | loose | {batch_id})))
            self.read().write.mode("overwrite").parquet(self.store.folder("base", number + 1))
        return True
