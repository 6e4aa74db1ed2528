"""Removing long strings that occur more than once anywhere in a corpus.

As in suffix-array deduplication, positions are ranked by ever longer prefixes of what
follows them, and a position drops out as soon as its prefix is unique. A rank is a hash
of the prefix, which a task can work out alone; Spark brings equal ranks together to see
which are shared. For a length of 200 bytes:

1. Prefixes of 50 bytes, at sampled positions only. The sample holds, for every 200-byte
   string, the position in it whose prefix hashes lowest, so equal strings have equal
   samples. Neighbouring strings mostly share theirs and form a run.
2. Whole runs. Where a run's text occurs elsewhere too, all its strings repeat.
3. Pieces of up to 12 positions of the runs that share a sample but not their whole text:
   the edges of copied passages. The 189 bytes that all strings of a piece have in common
   must occur elsewhere, or none of them does; if the whole piece does, all of them do.
4. Pairs of 100-byte ranks, one 100 bytes after the other, for each position still open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.spans import cut_mask, row_key, with_spans
from tessera.llm.storage import save
from tessera.llm.textbytes import RangeHashes, in_large_batches, minimiser_runs, mixed, text_blocks


def runs_of(docs: DataFrame, length: int, whole: bool) -> DataFrame:
    """``(rank[, id, at, n, whole])``: runs of ``n`` strings from byte ``at`` with one sample.

    ``rank`` is the sampled position's, ``whole`` the rank of all the run's text.
    """
    prefix = length // 4
    names = ["rank", "id", "at", "n", "whole"][:5 if whole else 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                if len(data) < length:
                    continue
                hashes = RangeHashes.of_bytes(data)
                last = np.repeat(offsets[1:], np.diff(offsets))
                at, n, rank = minimiser_runs(hashes.windows(prefix), length - prefix + 1, np.arange(len(data)) + length <= last)
                columns = [pa.array(rank.view(np.int64))]
                if whole:
                    text_of = np.searchsorted(offsets, at, "right") - 1
                    columns += [batch.column(0).take(pa.array(row + text_of)), pa.array((at - offsets[text_of])),
                                pa.array(n), pa.array(hashes(at, at + n - 1 + length).view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, "rank bigint" + f", id {kind}, at bigint, n bigint, whole bigint" * whole)


def expanded(runs: pa.StructScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(at, copies, run)``: every position of a document's list of runs, with its run's number."""
    first, n, copies = (runs.values.field(k).to_numpy().astype(np.int64) for k in range(3))
    at = np.repeat(first - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
    return at, np.repeat(copies, n), np.repeat(np.arange(len(n)), n)


def pieces_of(docs: DataFrame, length: int) -> DataFrame:
    """``(id, at, n, copies, core, whole)``: the ``runs`` of ``docs`` in pieces of neighbouring positions.

    Pieces are cut by their distance to the run's sampled position, so that equal strings
    lie in equally cut pieces. ``core`` is the rank of what all strings of such a piece
    share, ``whole`` that of the piece's own text.
    """
    prefix, step = length // 4, max(1, length // 16)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (text, runs) in enumerate(zip(batch.column("text"), batch.column("runs"))):
                hashes = RangeHashes.of_bytes(np.frombuffer(text.as_py().encode(), np.uint8))
                ranks = hashes.windows(prefix)
                sample = np.array([a + int(ranks[a:a + length - prefix + 1].argmin()) for a in runs.values.field(0).to_pylist()])
                at, copies, of_run = expanded(runs)
                piece = (sample[of_run] - at) // step
                new = np.flatnonzero(np.r_[True, (piece[1:] != piece[:-1]) | (of_run[1:] != of_run[:-1])])
                n = np.diff(np.r_[new, len(at)])
                at, copies, piece, core = at[new], copies[new], piece[new], sample[of_run[new]] - piece[new] * step
                core = mixed(hashes(core, core + length - step + 1) + piece.astype(np.uint64))
                whole = mixed(hashes(at, at + n - 1 + length) + n.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(np.full(len(at), i))), pa.array(at), pa.array(n), pa.array(copies),
                     pa.array(core.view(np.int64)), pa.array(whole.view(np.int64))],
                    ["id", "at", "n", "copies", "core", "whole"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(in_large_batches(run), f"id {kind}, at bigint, n bigint, copies bigint, core bigint, whole bigint")


def single_positions(docs: DataFrame, length: int) -> DataFrame:
    """``(id, at, copies, low, high)``: the rank pair of each position in the ``runs`` of ``docs``."""
    half = length // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (text, runs) in enumerate(zip(batch.column("text"), batch.column("runs"))):
                hashes = RangeHashes.of_bytes(np.frombuffer(text.as_py().encode(), np.uint8))
                at, copies, _ = expanded(runs)
                pair = [hashes(at, at + half), hashes(at + half, at + length)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(np.full(len(at), i))), pa.array(at), pa.array(copies),
                     *(pa.array(x.view(np.int64)) for x in pair)], ["id", "at", "copies", "low", "high"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(in_large_batches(run), f"id {kind}, at bigint, copies bigint, low bigint, high bigint")


def repeated_strings(spark: SparkSession, docs: DataFrame, length: int) -> DataFrame:
    """``(id, start, end)``: byte ranges of ``docs`` covered by strings that start elsewhere too."""
    counts = runs_of(docs, length, whole=False).groupBy("rank").agg(F.count(F.lit(1)).alias("n"))
    shared = save(spark, counts.filter("n > 1").select("rank"), "substring-samples")
    runs = save(spark, runs_of(docs, length, whole=True).join(shared.for_join(), "rank"), "substring-runs").rows

    texts = save(spark, runs.groupBy("rank", "whole").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "at", "n")).alias("first")), "substring-texts").rows
    copied = save(spark, texts.filter("copies > 1").select("rank", "whole"), "substring-copied")
    whole_runs = runs.join(copied.for_join(), ["rank", "whole"]) \
        .select("id", F.col("at").alias("start"), (F.col("at") + F.col("n") - 1 + length).alias("end"))

    def with_runs(chosen: DataFrame, name: str) -> DataFrame:
        lists = chosen.groupBy("id").agg(F.collect_list(F.struct("at", "n", "copies")).alias("runs"))
        return docs.join(save(spark, lists, name).for_join(), "id")

    # One run stands for all that have its text, and counts as so many.
    several = save(spark, texts.groupBy("rank").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("rank"),
                   "substring-edges")
    edges = texts.join(several.for_join(), "rank").select("first.*", "copies")
    pieces = save(spark, pieces_of(with_runs(edges, "substring-edge-runs"), length), "substring-pieces").rows
    cores = save(spark, pieces.groupBy("core").agg(F.sum("copies").alias("total"), F.min("copies").alias("least"),
                                                   (F.min("whole") == F.max("whole")).alias("settled"))
                 .filter("total > 1 and least = 1").select("core", "settled"), "substring-cores")
    pieces = pieces.join(cores.for_join(), "core")
    whole_pieces = pieces.filter("settled").select("id", F.col("at").alias("start"), (F.col("at") + F.col("n") - 1 + length).alias("end"))
    positions = save(spark, single_positions(with_runs(pieces.filter("not settled"), "substring-open-runs"), length),
                     "substring-positions").rows
    again = save(spark, positions.groupBy("low", "high").agg(F.sum("copies").alias("n"), F.min("copies").alias("least"))
                 .filter("n > 1 and least = 1").select("low", "high"), "substring-repeated")
    single = positions.filter("copies = 1").join(again.for_join(), ["low", "high"]) \
        .select("id", F.col("at").alias("start"), (F.col("at") + length).alias("end"))
    return whole_runs.unionByName(whole_pieces).unionByName(single)


def remove_repeated_strings(spark: SparkSession, documents: DataFrame, *, length: int = 200,
                            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_bytes, n_removed, n_spans, kept)``: documents without their repeated strings.

    A byte of a text's UTF-8 form goes if a string of ``length`` bytes that covers it also
    starts anywhere else, be it in the same document. Strings are judged on the texts as
    given and never cross documents. ``kept`` holds the other bytes, which may begin or end
    inside a character, and ``n_spans`` counts the unbroken ranges removed.

    Null and empty texts, and those shorter than ``length``, lose nothing. Every row counts as
    a document of its own, also where rows share an id or are equal. A row without an id takes
    no part and is returned whole. Other columns are ignored.
    """
    docs = documents.select(row_key(id_col, text_col), F.col(text_col).alias("text"))
    spans = repeated_strings(spark, docs.filter("id.id is not null"), length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size, done = [], 0, 0
            for i, (text, starts, ends) in enumerate(zip(*(batch.column(c) for c in ("text", "starts", "ends")))):
                content = (text.as_py() or "").encode()
                total, n = len(content), 0
                if starts.is_valid and len(starts.values):
                    n = len(starts.values)
                    data = np.frombuffer(content, np.uint8)
                    content = data[cut_mask(total, starts.values.to_numpy(), ends.values.to_numpy())].tobytes()
                rows.append((total, total - len(content), n, content))
                size += len(content)
                if size > 4 << 20 or i + 1 == batch.num_rows:
                    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").slice(done, i + 1 - done), *map(pa.array, zip(*rows), kinds)],
                        [id_col, "n_bytes", "n_removed", "n_spans", "kept"])
                    rows, size, done = [], 0, i + 1

    kind = documents.schema[id_col].dataType.simpleString()
    return with_spans(spark, docs, spans, "substring-spans").select("id.id", "text", "starts", "ends").mapInArrow(
        cut, f"`{id_col}` {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
