"""Collecting the parts of documents to cut, however many steps found them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import save
from tessera.llm.textbytes import merged_ranges


def row_key(id_col: str, text_col: str) -> Column:
    """``id``: a document's id with the hash of its text, which tells rows that share an id apart."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version")).alias("id")


def with_spans(spark: SparkSession, documents: DataFrame, spans: DataFrame, name: str,
               keys: list[str] | None = None) -> DataFrame:
    """``documents`` with the merged ``spans`` ``(start, end)`` of each: two equally long lists
    ``starts`` and ``ends``, null where nothing is cut. ``keys``, the id unless given, tell
    whose a span is."""
    keys = keys or ["id"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends = [], []
            for parts in batch.column(len(keys)):
                a, b = merged_ranges(*(parts.values.field(i).to_numpy().astype(np.int64) for i in (0, 1)))
                starts.append(a)
                ends.append(b)
            lists = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keys)], pa.array(starts, lists), pa.array(ends, lists)],
                                             [*keys, "starts", "ends"])

    kinds = "".join(f"{key} {documents.schema[key].dataType.simpleString()}, " for key in keys)
    merged = save(spark, spans.groupBy(*keys).agg(F.collect_list(F.struct("start", "end")))
                  .mapInArrow(merge, f"{kinds}starts array<bigint>, ends array<bigint>"), name)
    return documents.join(merged.for_join(), keys, "left")


def cut_mask(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True for the positions below ``n`` that no range covers."""
    depth = np.zeros(n + 1, np.int64)
    depth[np.minimum(starts, n)] += 1
    depth[np.minimum(ends, n)] -= 1
    return np.cumsum(depth[:-1]) == 0
