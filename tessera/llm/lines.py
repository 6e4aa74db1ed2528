"""Removing lines that repeat an earlier line, exactly or with one character changed.

Lines one edit apart are found through their deletion neighbourhoods: if one character is
inserted, deleted or replaced, then leaving out one character of each line (or of the
longer one) makes them equal. Every such variant is a hashed key, equal keys meet in
Spark, and each line takes the earliest other one it meets there. The edit distance of
those pairs is then checked on the text.

A line has as many variants as characters, nearly all in vain. So the same is first done
coarsely, leaving out a stretch of a line instead of a character, and single characters
are left out only where a stretch found a match. Within one key only the earliest line is
kept as a partner, so a line that thousands resemble costs each of them one comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.spans import cut_mask, row_key, with_spans
from tessera.llm.storage import save
from tessera.llm.textbytes import IS_SPACE, RangeHashes, in_large_batches, mixed, text_blocks

WHOLE, SHORTER, REPLACED = 0, 1, 2


def line_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, text, number)`` of the newline-separated lines of a block's texts."""
    texts = np.flatnonzero(np.diff(offsets))
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.r_[breaks + 1, offsets[texts]])
    ends = np.sort(np.r_[breaks, offsets[texts + 1]])
    text = texts[np.searchsorted(offsets[texts], np.sort(np.r_[breaks, offsets[texts]]), "right") - 1]
    return starts, ends, text, np.arange(len(text)) - np.searchsorted(text, text)


@lru_cache(maxsize=4096)
def stretches(n: int) -> np.ndarray:
    """``(head, tail)`` lengths around the stretches to leave out of a line of ``n`` characters.

    A stretch is an eighth to a quarter of the line. Heads and tails are multiples of it, so
    that lines whose lengths differ by one have some in common wherever the difference
    lies; a line that is just long enough for longer stretches is also cut in shorter ones.
    """
    found = []
    for step in {1 << max(0, m.bit_length() - 3) for m in (n, n - 1)}:
        head = np.arange(0, n + 1, step)
        tail = np.maximum(n - head - 1, 0) // step * step
        found += [np.stack([head, tail]), np.stack([head, tail - step])[:, tail > 0]]
    return np.concatenate(found, axis=1)


def lines_of(docs: DataFrame) -> DataFrame:
    """``(id, at, line)``: a 128-bit key for each line that is not blank."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                starts, ends, text, number = line_bounds(data, offsets)
                seen = np.r_[0, np.cumsum(~IS_SPACE[data])]
                filled = np.flatnonzero(seen[ends] > seen[starts])
                content = data.tobytes()
                keys = [xxhash.xxh3_128_digest(content[a:b]) for a, b in zip(starts[filled].tolist(), ends[filled].tolist())]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row + text[filled])), pa.array(number[filled]),
                                                  pa.array(keys, pa.binary())], ["id", "at", "line"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, at bigint, line binary")


def coarse_keys(docs: DataFrame, least_chars: int, places: bool) -> DataFrame:
    """``(line, key[, id, at, head, tail])``: each line's hashes with one stretch left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                hashes = RangeHashes.of_bytes(data)
                starts, ends, text, number = line_bounds(data, offsets)
                chars = np.r_[np.flatnonzero((data & 0xC0) != 0x80), len(data)]
                first, last = np.searchsorted(chars, starts), np.searchsorted(chars, ends)
                long = np.flatnonzero(last - first >= least_chars)
                if len(long) == 0:
                    continue
                parts = [stretches(n) for n in (last - first)[long].tolist()]
                i = np.repeat(long, [part.shape[1] for part in parts])
                head, tail = np.concatenate(parts, axis=1)
                key = hashes.without(starts[i], ends[i], chars[first[i] + head], chars[last[i] - tail])
                key = mixed(key + (head * (1 << 31) + tail).astype(np.uint64))
                columns = [pa.array(hashes(starts, ends)[i].view(np.int64)), pa.array(key.view(np.int64))]
                if places:
                    columns += [batch.column(0).take(pa.array(row + text[i])), *map(pa.array, (number[i], head, tail))]
                yield pa.RecordBatch.from_arrays(columns, ["line", "key", "id", "at", "head", "tail"][:len(columns)])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, "line bigint, key bigint" + f", id {kind}, at bigint, head bigint, tail bigint" * places)


def variants(docs: DataFrame) -> DataFrame:
    """``(id, at, role, key)``: hashes of the lines in ``places`` with one character left out.

    A line also gives its own hash, to meet lines that are one character longer.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (text, places) in enumerate(zip(batch.column("text"), batch.column("places"))):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                hashes = RangeHashes.of_bytes(data)
                starts, ends, _, _ = line_bounds(data, np.array([0, len(data)]))
                chars = np.r_[np.flatnonzero((data & 0xC0) != 0x80), len(data)]
                for place in places.as_py():
                    a, b = starts[place["at"]], ends[place["at"]]
                    first, last = np.searchsorted(chars, [a, b])
                    cut = np.unique(np.concatenate([np.arange(first + s["head"], last - s["tail"]) for s in place["gaps"]]))
                    whole = np.full(len(cut), a), np.full(len(cut), b)
                    key = hashes.without(*whole, chars[cut], chars[cut + 1])
                    keys = np.r_[hashes(np.array([a]), np.array([b])), key, mixed(key + (cut - first + 1).astype(np.uint64))]
                    role = np.repeat([WHOLE, SHORTER, REPLACED], [1, len(cut), len(cut)])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array(np.full(len(keys), i))), pa.array(np.full(len(keys), place["at"])),
                         pa.array(role), pa.array(keys.view(np.int64))], ["id", "at", "role", "key"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(in_large_batches(run), f"id {kind}, at bigint, role bigint, key bigint")


def near_lines(spark: SparkSession, docs: DataFrame, least_chars: int) -> DataFrame:
    """``(id, at)``: first occurrences of lines that are one edit from an earlier line."""
    shared = save(spark, coarse_keys(docs, least_chars, False).groupBy("key").agg(F.min("line").alias("low"), F.max("line").alias("high"))
                  .filter("low <> high").select("key"), "line-stretches")
    place = F.struct("id", "at")
    found = (coarse_keys(docs, least_chars, True).join(shared.for_join(), "key").groupBy("line")
             .agg(F.min(place).alias("first"), F.collect_set(F.struct("head", "tail")).alias("gaps")))
    places = save(spark, found.groupBy("first.id").agg(F.collect_list(F.struct("first.at", "gaps")).alias("places")),
                  "line-places")
    keys = save(spark, variants(docs.join(places.for_join(), "id")), "line-variants").rows

    earliest = [F.min(F.when(F.col("role") == role, place)).alias(name)
                for role, name in ((WHOLE, "whole"), (SHORTER, "shorter"), (REPLACED, "replaced"))]
    met = save(spark, keys.groupBy("key").agg(*earliest, F.min(place).alias("low"), F.max(place).alias("high"))
               .filter("low < high").drop("low", "high"), "line-meetings")
    other = F.when(F.col("role") == WHOLE, F.col("shorter")).when(F.col("role") == SHORTER, F.col("whole")) \
        .otherwise(F.col("replaced"))
    pairs = save(spark, keys.join(met.for_join(), "key").withColumn("other", other).filter(F.col("other") < place)
                 .select("id", "at", "other").distinct(), "line-pairs").rows

    # Fetch the text of both lines of each pair, and check their distance.
    sides = pairs.select("id", "at").unionByName(pairs.select("other.id", "other.at")).distinct()
    wanted = save(spark, sides.groupBy("id").agg(F.collect_list("at").alias("ats")), "line-wanted")
    texts = save(spark, docs.join(wanted.for_join(), "id").select("id", "ats", F.split("text", "\n").alias("all"))
                 .select("id", "all", F.explode("ats").alias("at"))
                 .select("id", "at", F.get("all", F.col("at").cast("int")).alias("line")).distinct(), "line-texts")
    theirs = texts.for_join().select(F.struct("id", "at").alias("other"), F.col("line").alias("other_line"))
    return (pairs.join(texts.for_join(), ["id", "at"]).join(theirs, "other")
            .filter(F.levenshtein("line", "other_line", 1) == 1).select("id", "at").distinct())


def remove_repeated_lines(spark: SparkSession, documents: DataFrame, *, least_chars: int = 20,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, version, n_lines, n_removed, kept)``: documents without lines seen before.

    Lines are what newlines separate. One goes if the same line comes earlier in the corpus:
    in a document with a smaller id, or higher up in its own. One of at least ``least_chars``
    characters also goes if an earlier one differs by a single inserted, deleted or replaced
    character; in shorter lines that is often another word or number. Blank lines stay, as
    they separate paragraphs. ``kept`` joins the remaining lines.

    A null text has no lines and stays null; an empty one has one empty line, which stays.
    ``version`` is the hash of the text as given. Rows that share an id but not their text are
    documents of their own, in the order of that hash; equal rows are one document, and each
    comes back as that. A row without an id takes no part and is returned whole. Other columns
    are ignored.
    """
    docs = documents.select(row_key(id_col, text_col), F.col(text_col).alias("text"))
    named = docs.filter("id.id is not null and text is not null")
    near = near_lines(spark, named, least_chars)
    lines = lines_of(named)
    counted = lines.groupBy("line").agg(F.min(F.struct("id", "at")).alias("first"), F.count(F.lit(1)).alias("n"))
    marked = counted.join(near.select(F.struct("id", "at").alias("first"), F.lit(True).alias("near")), "first", "left")
    repeated = save(spark, marked.filter("n > 1 or near").select("line", "first", F.coalesce("near", F.lit(False)).alias("near")),
                    "line-repeats")
    gone = lines.join(repeated.for_join(), "line").filter(F.col("near") | (F.struct("id", "at") != F.col("first"))) \
        .select("id", F.col("at").alias("start"), (F.col("at") + 1).alias("end"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size, done = [], 0, 0
            for i, (text, starts, ends) in enumerate(zip(*(batch.column(c) for c in ("text", "starts", "ends")))):
                text = text.as_py()
                lines = [] if text is None else text.split("\n")
                total = len(lines)
                if starts.is_valid and len(starts.values):
                    left = np.flatnonzero(cut_mask(total, starts.values.to_numpy(), ends.values.to_numpy()))
                    lines = [lines[k] for k in left.tolist()]
                    text = "\n".join(lines)
                rows.append((total, total - len(lines), text))
                size += len(text or "")
                if size > 4 << 20 or i + 1 == batch.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [*(batch.column(c).slice(done, i + 1 - done) for c in ("id", "version")),
                         *map(pa.array, zip(*rows), (pa.int64(), pa.int64(), pa.string()))],
                        [id_col, "version", "n_lines", "n_removed", "kept"])
                    rows, size, done = [], 0, i + 1

    kind = documents.schema[id_col].dataType.simpleString()
    return with_spans(spark, docs, gone, "line-spans").select("id.*", "text", "starts", "ends").mapInArrow(
        cut, f"`{id_col}` {kind}, version bigint, n_lines bigint, n_removed bigint, kept string")
