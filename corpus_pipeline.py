"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, tables_dir)``, where ``docs`` has the columns of the
``documents`` table, and returns what it keeps. :func:`run` writes each stage's result to
the shared checkpoint folder and reads it back for the next, so a stage that fails can be
repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontaminate, lines, packing, quality_classifier, queries, simhash
from tessera.llm.storage import save
from tessera.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = queries.quality_model(spark, tables_dir)
    scores = quality_classifier.score(docs, model).filter(F.col("score") < queries.QUALITY_THRESHOLD)
    rejected = save(spark, scores.select("doc_id"), "rejected-documents")
    return docs.join(rejected.for_join(), "doc_id", "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines seen before. One whose every line was seen before goes."""
    left = lines.remove_repeated_lines(spark, docs).filter("n_removed > 0")
    changed = save(spark, left.select("doc_id", "version", "kept").distinct(), "shortened-documents")
    # Each side is one column, so no column that the documents bring along can clash.
    document, shorter = docs.select(F.struct("*").alias("document")), changed.for_join().select(F.struct("*").alias("shorter"))
    same = (F.col("document.doc_id") == F.col("shorter.doc_id")) & (F.xxhash64("document.text") == F.col("shorter.version"))
    text = F.when(F.col("shorter").isNull(), F.col("document.text")).otherwise(F.col("shorter.kept"))
    new = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return (document.join(shorter, same, "left")
            .filter(F.col("shorter").isNull() | F.col("shorter.kept").rlike(r"\S"))
            .select(*(new.get(name, F.col(f"document.`{name}`")).alias(name) for name in docs.columns)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    groups = simhash.near_duplicates(spark, docs, shingle_words=4, max_bits=4)
    copies = save(spark, groups.filter("component < doc_id").select("doc_id"), "near-duplicates")
    return docs.join(copies.for_join(), "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that benchmark items do not contaminate."""
    found = decontaminate.contamination(spark, docs, read_table(spark, tables_dir, "benchmark"))
    contaminated = save(spark, found.filter("contaminated").select("doc_id"), "contaminated-documents")
    return docs.join(contaminated.for_join(), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The remaining documents as training sequences."""
    return packing.pack(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = save(spark, stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}").rows
    return docs
