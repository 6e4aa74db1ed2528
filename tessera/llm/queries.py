"""The text operators applied to whole tables: ``documents``, ``pages``, ``labels`` and ``benchmark``.

Each function takes ``(spark, tables_dir)`` and returns its full result. Texts, token lists
and files are reduced to digests there; the operators themselves return them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (decontaminate, infilling, lines, packing, passages, quality_classifier, repetition, sharding,
                         simhash, substrings, token_counts, warc)
from tessera.sources.tables import read_table
from tessera.state import new_state_dir

#: A document is good when good quality is at least this likely.
QUALITY_THRESHOLD = 0.3


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of which benchmark items."""
    found = decontaminate.contamination(spark, read_table(spark, tables_dir, "documents"),
                                        read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(spark, read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur elsewhere."""
    left = substrings.remove_repeated_strings(spark, read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def warc_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then find every one of them again through the capture index."""
    pages = read_table(spark, tables_dir, "pages")
    archives, index_folder = new_state_dir(spark, "warc"), new_state_dir(spark, "warc-index")
    captures = warc.write_archives(spark, pages, archives)
    index = warc.write_index(captures, index_folder)
    keys = pages.select(warc.capture_key(F.col("url"), F.col("page_id")).alias("key"))
    return warc.read_captures(keys, index, index_folder, archives, with_payload=False)


def repetition_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the rules on length and repetition, with the counts they go by."""
    found = repetition.repetition_rules(read_table(spark, tables_dir, "documents"))
    asked = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*asked, *(c for c in found.columns if c not in asked))


def line_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document, each document encoded once."""
    return token_counts.section_token_counts(read_table(spark, tables_dir, "documents"),
                                             tokenizer_file("byte_bpe_50k.tiktoken"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 13 words that an earlier one holds."""
    left = passages.remove_repeated_passages(spark, read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without lines that repeat or nearly repeat an earlier one."""
    left = lines.remove_repeated_lines(spark, read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as training sequences of at most 2048 tokens."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def quality_model(spark: SparkSession, tables_dir: str) -> quality_classifier.Model:
    """A quality model learned from the labels of documents that are not held out."""
    labels = read_table(spark, tables_dir, "labels").filter(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return quality_classifier.fit(read_table(spark, tables_dir, "documents"), labels)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document."""
    scores = quality_classifier.score(read_table(spark, tables_dir, "documents"), quality_model(spark, tables_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def even_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, out of 40 with nearly equal bytes."""
    placed = sharding.assign_shards(spark, read_table(spark, tables_dir, "documents"), shards=40)
    text = F.coalesce("document.text", F.lit(""))
    return placed.select("document.doc_id", "size", F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with a middle of whole lines moved to its end, and what undoing that gives."""
    moved = infilling.move_middles(read_table(spark, tables_dir, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(infilling.restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"))
