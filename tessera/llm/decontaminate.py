"""Finding benchmark passages inside training documents.

A document word is *hit* when it lies inside an occurrence of a benchmark window: 13
consecutive words of an item, or all words of a shorter item. The search is a
prefix-filtered set join. A window can only occur where all of its words do, so it is
enough to look for one of them, and the rarest in the corpus gives the fewest places to
look. Each place found is checked against the window's length and position, and then
word for word. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import BROADCAST_BYTES, save

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words are runs of ASCII letters, digits and non-ASCII characters; these stand between them.
BETWEEN = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def words_of(text: Column) -> Column:
    """The words of ``text`` with A-Z in lower case; none for a null text."""
    spaced = F.translate(text, UPPER + BETWEEN, LOWER + " " * len(BETWEEN))
    return F.array_remove(F.split(F.coalesce(spaced, F.lit("")), " "), "")


def benchmark_windows(benchmark: DataFrame, window_words: int, item_col: str, text_col: str) -> DataFrame:
    """``(item, window)``: every distinct window of every item."""
    words = benchmark.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("w"))
    last = F.greatest(F.size("w") - window_words, F.lit(0))
    starts = F.sequence(F.lit(0), last)
    return (words.filter(F.size("w") > 0)
            .select("item", "w", F.explode(starts).alias("at"))
            .select("item", F.slice("w", F.col("at") + 1, F.lit(window_words)).alias("window"))
            .distinct())


def contamination(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, *,
                  window_words: int = 13, one_in: int = 20, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document with how much of it benchmark items cover.

    Returns ``(id_col, n_words, n_hit, n_items, items, contaminated)``: words, hit words,
    the number and sorted ids (as strings) of items with an occurring window, and whether
    at least one word, and one word in ``one_in``, is hit.

    Null and empty texts have no words and are clean. Items with one id count as one
    item; a null item id marks words but is not listed. Rows that repeat a document's id
    and text each get that document's result. Other columns are ignored.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                            F.xxhash64(F.col(text_col)).alias("text_key"))
    windows = save(spark, benchmark_windows(benchmark, window_words, item_col, item_text_col), "benchmark-windows")

    # Rarity of the benchmark's words in the whole corpus.
    vocabulary = save(spark, windows.rows.select(F.explode("window").alias("word"))
                      .select(F.xxhash64("word").alias("token")).distinct(), "benchmark-words")
    counts = (docs.select(F.explode(words_of(F.col("text"))).alias("word")).select(F.xxhash64("word").alias("token"))
              .join(vocabulary.for_join(), "token").groupBy("token").agg(F.count(F.lit(1)).alias("n")))

    # The one word of each window to look for. A word missing from the corpus rules its window out.
    places = windows.rows.select("item", "window", F.posexplode("window").alias("offset", "word")) \
        .withColumn("token", F.xxhash64("word")).join(counts, "token", "left")
    rarest = places.groupBy("item", "window").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "token")).alias("p"))
    probes = save(spark, rarest.filter("p.n > 0").select("item", "window", "p.offset", "p.token"), "benchmark-probes")

    # Every document's words start with an empty one, which no text has. Looking for it too
    # gives each document one row with its length, whether or not anything else is found.
    length_probe = spark.range(1).select(
        F.lit(None).cast("string").alias("item"), F.array().cast("array<string>").alias("window"),
        F.lit(0).alias("offset"), F.xxhash64(F.lit("")).alias("token"))

    # A benchmark too large to copy to every executor is searched for in blocks that are not.
    blocks = max(1, math.ceil(probes.stored_bytes / BROADCAST_BYTES))
    at, length = F.col("pos") - F.col("offset"), F.size("window")
    found = None
    for block in range(blocks):
        part = probes.rows if blocks == 1 else probes.rows.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        part = part.unionByName(length_probe) if block == 0 else part
        hits = (docs.select("id", "text_key", F.concat(F.array(F.lit("")), words_of(F.col("text"))).alias("words"))
                .select("id", "text_key", "words", F.posexplode("words").alias("pos", "word"))
                .withColumn("token", F.xxhash64("word"))
                .join(F.broadcast(part), "token")
                .filter((length == 0) | (at >= 1) & (at + length <= F.size("words")))
                .filter((length == 0) | (F.slice("words", F.greatest(at, F.lit(0)) + 1, length) == F.col("window")))
                .select("id", "text_key", (F.size("words") - 1).alias("n_words"), (length == 0).alias("whole"),
                        at.alias("start"), (at + length).alias("end"), "item"))
        found = hits if found is None else found.unionByName(hits)

    # Occurrences overlap: each adds only the words beyond the furthest end before it.
    earlier = Window.partitionBy("id", "text_key").orderBy("start", "end") \
        .rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    hit = F.col("n_hit")
    return (found.withColumn("added", F.greatest(F.col("end") - reached, F.lit(0)))
            .groupBy("id", "text_key")
            .agg(F.max("n_words").cast("bigint").alias("n_words"), F.sum("added").cast("bigint").alias("n_hit"),
                 F.sort_array(F.collect_set("item")).alias("items"), F.count_if("whole").cast("int").alias("copies"))
            .select(F.col("id").alias(id_col), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                    "items", ((hit > 0) & (hit * one_in >= F.col("n_words"))).alias("contaminated"),
                    F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .drop("copy"))
