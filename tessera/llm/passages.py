"""Removing passages that an earlier document already holds.

The unit is a window of 13 words. Neighbouring windows mostly share their minimiser, the
five-word run with the smallest hash, so they travel together: one packed string of words
per run of windows goes to the bucket of its minimiser. Equal windows have equal
minimisers and meet in one bucket, where sorting the unpacked windows finds each one's
first document exactly.

Most minimisers occur in one document only. Counting them first, without any text, keeps
nearly all of their strings from travelling. Large groups of like documents are settled in three steps:

* Copies of a text that many documents hold go as a whole, by its hash.
* The same counts show the few minimisers that would overfill a bucket. Neighbouring runs of
  these travel as one longer stretch, cut where a minimiser's value says so, and thus at the
  same places in all copies. A stretch that an earlier document holds goes as a whole.
* What is left of them, mostly one stretch for each change in a near copy, is settled once more run
  by run, and the rest counted window by window with partial sums before the shuffle, so no
  task is loaded more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.spans import cut_mask, with_spans
from tessera.llm.storage import key_filter, may_hold, save
from tessera.llm.textbytes import IS_SPACE, RangeHashes, minimiser_runs, text_blocks, word_bounds

MINIMISER_WORDS = 5
#: A bucket takes at most this many packed strings of one minimiser.
BUCKET_ROWS = 2000
#: One in so many minimisers ends a stretch of crowded runs.
STRETCH_RUNS = 8
#: A text with so many copies is settled as a whole.
COPIES = 100


def marked_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with ``copy``: whether a document with a smaller id has the same text, if many do."""
    # Two hashes of 64 bits name a text; the table has at most a row for every COPIES documents.
    texts = docs.withColumn("check", F.xxhash64(F.lit("check"), "text"))
    first = texts.groupBy("version", "check").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    copied = save(spark, first.filter(F.col("n") >= COPIES).drop("n"), "passage-copies")
    return (texts.join(copied.for_join(), ["version", "check"], "left")
            .select("id", "text", "version", F.coalesce(F.col("id") > F.col("first_id"), F.lit(False)).alias("copy")))


def stretches(at: np.ndarray, count: np.ndarray, least: np.ndarray, crowded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(first, count)``: neighbouring crowded runs joined up to a minimiser that ends a stretch."""
    joined = crowded[1:] & crowded[:-1] & (at[1:] == at[:-1] + count[:-1]) & (least[:-1] % np.uint64(STRETCH_RUNS) != 0)
    first = np.flatnonzero(np.r_[True, ~joined][:len(at)])
    return first, np.add.reduceat(count, first) if len(first) else count


def packed_runs(docs: DataFrame, window_words: int, wanted: Broadcast | None = None) -> DataFrame:
    """``(id, minimiser[, version, at, packed, runs])``: runs of windows that share a minimiser.

    ``packed`` holds the run's words, separated by single spaces, and ``at`` is the place
    of the first in its document. These come only with two filters in ``wanted``: of the
    minimisers to return, and of the crowded ones among them, whose runs come in stretches;
    ``runs`` then has the place of each in its stretch and its number of windows.
    """
    with_text = wanted is not None
    gram = min(MINIMISER_WORDS, window_words)
    names = ["id", "minimiser", "version", "at", "packed", "runs"][:6 if with_text else 2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column("text")):
                starts, ends, first = word_bounds(data, offsets)
                words = len(starts)
                if words < window_words:
                    continue
                grams = RangeHashes(RangeHashes.of_bytes(data)(starts, ends)).windows(gram)
                last = np.repeat(first[1:], np.diff(first))
                at, count, least = minimiser_runs(grams, window_words - gram + 1, np.arange(words) + window_words <= last)
                if with_text:
                    some, many = wanted.value
                    at, count, least = (x[may_hold(some, least)] for x in (at, count, least))
                    crowded = may_hold(many, least)
                    begin, total = stretches(at, count, least, crowded)
                    skip = at - np.repeat(at[begin], np.diff(np.r_[begin, len(at)]))
                    parts = pa.StructArray.from_arrays([pa.array(x[crowded], pa.int64()) for x in (skip, count)], ["skip", "n"])
                    bounds = np.r_[0, np.cumsum(crowded)][np.r_[begin, len(at)]]
                    lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), parts)
                    at, least, count = at[begin], least[begin], total
                text_of = np.searchsorted(first, at, "right") - 1
                source = pa.array(row + text_of)
                columns = [batch.column("id").take(source), pa.array(least.view(np.int64))]
                if with_text:
                    # Single spaces between words make each run one slice of the block.
                    keep = ~IS_SPACE[data]
                    keep[ends[ends < len(data)]] = True
                    line = np.where(IS_SPACE[data], 32, data).astype(np.uint8)[keep].tobytes()
                    place = np.r_[0, np.cumsum(keep)]
                    a, b = place[starts[at]].tolist(), place[ends[at + count + window_words - 2]].tolist()
                    columns += [batch.column("version").take(source), pa.array(at - first[text_of]),
                                pa.array([line[i:j] for i, j in zip(a, b)], pa.binary()).cast(pa.string()), lists]
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, minimiser bigint"
                           + ", version bigint, at bigint, packed string, runs array<struct<skip:bigint,n:bigint>>" * with_text)


def unpacked(runs: DataFrame, window_words: int) -> DataFrame:
    """``(id, version, minimiser, at, window)``: every window of the packed runs."""
    words = F.split("packed", " ")
    return (runs.withColumn("words", words)
            .select("id", "version", "minimiser", "at", "words",
                    F.explode(F.sequence(F.lit(0), F.size("words") - window_words)).alias("step"))
            .select("id", "version", "minimiser", (F.col("at") + F.col("step")).alias("at"),
                    F.array_join(F.slice("words", F.col("step") + 1, F.lit(window_words)), " ").alias("window")))


def settled(spark: SparkSession, pieces: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """``(repeats, others)`` of ``pieces``: the spans of those that a document with a smaller id
    has as well, and the rows of all others."""
    texts = pieces.groupBy("packed").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    repeated = save(spark, texts.filter("first_id < last_id").drop("last_id"), name)
    marked = pieces.join(repeated.for_join(), "packed", "left")
    end = F.col("at") + F.size(F.split("packed", " "))
    return (marked.filter("id > first_id").select("id", "version", F.col("at").alias("start"), end.alias("end")),
            marked.filter("first_id is null or id <= first_id").drop("first_id"))


def repeated_windows(spark: SparkSession, docs: DataFrame, window_words: int) -> DataFrame:
    """``(id, version, start, end)``: windows of ``docs`` that also start in a document with a smaller id."""
    counts = packed_runs(docs, window_words).groupBy("minimiser").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("low"), F.max("id").alias("high"))
    shared = save(spark, counts.filter("low < high").select("minimiser", (F.col("n") > BUCKET_ROWS).alias("crowded")),
                  "passage-minimisers")
    wanted = spark.sparkContext.broadcast((key_filter(shared.rows, "minimiser"),
                                           key_filter(shared.rows.filter("crowded"), "minimiser")))
    runs = save(spark, packed_runs(docs, window_words, wanted), "passage-runs").rows

    bucket = runs.filter("size(runs) = 0").join(shared.rows.select("minimiser"), "minimiser", "left_semi")
    bucket = unpacked(bucket.repartition("minimiser"), window_words)
    found = bucket.withColumn("first_id", F.min("id").over(Window.partitionBy("minimiser", "window")))

    again, stretch = settled(spark, runs.filter("size(runs) > 0"), "passage-stretches")
    run = F.array_join(F.slice("words", F.col("run.skip") + 1, F.col("run.n") + window_words - 1), " ")
    pieces = save(spark, stretch.select("id", "version", "minimiser", "at", F.split("packed", " ").alias("words"),
                                        F.explode("runs").alias("run"))
                  .select("id", "version", "minimiser", (F.col("at") + F.col("run.skip")).alias("at"), run.alias("packed")),
                  "passage-pieces").rows
    once_more, rest = settled(spark, pieces, "passage-repeats")
    single = unpacked(rest, window_words)
    firsts = save(spark, single.groupBy("window").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
                  .filter("first_id < last_id").drop("last_id"), "passage-crowded")
    found = found.select("id", "version", "at", "first_id").unionByName(
        single.join(firsts.for_join(), "window").select("id", "version", "at", "first_id"))
    return found.filter("id > first_id") \
        .select("id", "version", F.col("at").alias("start"), (F.col("at") + window_words).alias("end")) \
        .unionByName(again).unionByName(once_more)


def remove_repeated_passages(spark: SparkSession, documents: DataFrame, *, window_words: int = 13,
                             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_words, n_removed, kept)``: each document without its repeated passages.

    A word goes if any window of ``window_words`` words around it also starts in a document
    with a smaller id. Windows are judged on the texts as given. ``kept`` holds the other
    words, joined by single spaces.

    Null and empty texts, and those shorter than a window, lose nothing. Of rows with one id
    none is earlier than another, and each loses words by its own text. A row without an id
    neither loses words nor costs others theirs. Other columns are ignored.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                            F.xxhash64(text_col).alias("version"))
    docs = marked_copies(spark, docs)
    # A copy's windows all occur in the first document with its text, so nothing is missed without it.
    spans = repeated_windows(spark, docs.filter("id is not null and not copy"), window_words)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept, size = [], [], [], 0
            done = 0
            for i, (text, starts, ends) in enumerate(zip(*(batch.column(c) for c in ("text", "starts", "ends")))):
                words = (text.as_py() or "").encode().split()
                total.append(len(words))
                if batch["copy"][i].as_py() and len(words) >= window_words:
                    words = []
                elif starts.is_valid and len(starts.values):
                    left = np.flatnonzero(cut_mask(len(words), starts.values.to_numpy(), ends.values.to_numpy()))
                    words = [words[k] for k in left.tolist()]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
                size += len(kept[-1])
                if size > 4 << 20 or i + 1 == batch.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").slice(done, i + 1 - done), pa.array(total, pa.int64()),
                         pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                        [id_col, "n_words", "n_removed", "kept"])
                    total, removed, kept, size, done = [], [], [], 0, i + 1

    kind = docs.schema["id"].dataType.simpleString()
    return with_spans(spark, docs, spans, "passage-spans", ["id", "version"]).mapInArrow(
        cut, f"`{id_col}` {kind}, n_words bigint, n_removed bigint, kept string")
