"""Sparse matrices as coordinate rows ``(i, j, v)``.

The product joins M's column index to N's row index and sums the products per cell,
all in one plan: a shuffle on the inner index for the join, then a partial sum before
the shuffle on the cell. Inner indices that make far more products than the rest are found
first (one aggregate over each matrix) and split across several join tasks. A cell exists
exactly when some pair contributes to it, so a sum that cancels to zero is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.skew import join_splits, split_join


def matrix_rows(entries: DataFrame, name: str) -> DataFrame:
    """Entries of one matrix (exact name match) with a non-null value."""
    return entries.filter((F.col("matrix") == F.lit(name)) & F.col("v").isNotNull()) \
        .select("i", "j", "v")


def consolidate(entries: DataFrame) -> DataFrame:
    """``(matrix, i, j, v)``: repeated coordinates summed; zero sums kept."""
    return (
        entries.filter(F.col("v").isNotNull())
        .groupBy("matrix", "i", "j")
        .agg(F.sum("v").alias("v"))
    )


def factor_rows(m: DataFrame, n: DataFrame) -> tuple[DataFrame, DataFrame]:
    """M as ``(i, k, mv)`` and N as ``(k, j, nv)``, sharing the inner index ``k``."""
    return (m.select(F.col("i"), F.col("j").alias("k"), F.col("v").alias("mv")),
            n.select(F.col("i").alias("k"), F.col("j"), F.col("v").alias("nv")))


def partial_products(m: DataFrame, n: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """``(i, j, v)``: every product of an M entry with an N entry where M.j = N.i.

    ``hot`` (see :func:`dense_inner_indices`) names inner indices that make far more
    products than the rest; their entries are split over several tasks.
    """
    left, right = factor_rows(m, n)
    pairs = left.join(right, "k") if hot is None else split_join(left, right, "k", hot, ["i", "mv"], ["j", "nv"])
    return pairs.select("i", "j", (F.col("mv") * F.col("nv")).alias("v"))


def dense_inner_indices(spark: SparkSession, m: DataFrame, n: DataFrame) -> DataFrame:
    """``(k, n_left, n_right)``: inner indices making more than their share of the products."""
    return join_splits(spark, *factor_rows(m, n), "k")


def multiply(m: DataFrame, n: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """``(i, j, v)``: the sparse product M × N."""
    return partial_products(m, n, hot).groupBy("i", "j").agg(F.sum("v").alias("v"))


def product_row_sums(m: DataFrame, n: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """``(i, n_cells, total)``: per product row, its number of cells and their sum."""
    return multiply(m, n, hot).groupBy("i").agg(
        F.count(F.lit(1)).alias("n_cells"), F.sum("v").alias("total")
    )


def similar_rows(spark: SparkSession, m: DataFrame, most: int = 10) -> DataFrame:
    """``(i, rank, other, cosine)``: for each row of ``m``, the ``most`` rows most similar to it.

    Only rows with a positive cosine are partners. Cosines that agree to twelve decimals
    tie, and the smaller row index then comes first. Rows meet where both have a cell, and
    each pair's products are summed once for both directions.
    """
    cells = m.groupBy("i", "j").agg(F.sum("v").alias("v")).filter("v <> 0")
    norms = cells.groupBy("i").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("norm"))
    unit = cells.join(norms, "i").select("i", "j", (F.col("v") / F.col("norm")).alias("v"))
    left = unit.withColumnsRenamed({"i": "a", "v": "av"})
    right = unit.withColumnsRenamed({"i": "b", "v": "bv"})
    pairs = split_join(left, right, "j", join_splits(spark, left, right, "j"), ["a"], ["b"]).filter("a < b") \
        .groupBy("a", "b").agg(F.sum(F.col("av") * F.col("bv")).alias("cosine")) \
        .filter(F.round("cosine", 12) > 0)
    both = F.explode(F.array(F.struct(F.col("a").alias("i"), F.col("b").alias("other")),
                             F.struct(F.col("b").alias("i"), F.col("a").alias("other"))))
    best = Window.partitionBy("i").orderBy(F.desc(F.round("cosine", 12)), "other")
    return pairs.select(both.alias("pair"), "cosine").select("pair.*", "cosine") \
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most) \
        .select("i", "rank", "other", "cosine")
