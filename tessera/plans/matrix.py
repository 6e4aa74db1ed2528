"""Sparse matrix jobs over the coordinate-entry table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import factors, matrix
from tessera.plans import inputs
from tessera.sources.tables import read_table
from tessera.sources.text import accepted
from tessera.state import new_state_dir


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "matrix_entries").select("matrix", "i", "j", "v")


def _factors(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    e = _entries(spark, tables_dir)
    return matrix.matrix_rows(e, "M"), matrix.matrix_rows(e, "N")


def sparse_matrix_multiply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product M × N; cells whose sum cancels to zero are kept."""
    m, n = _factors(spark, tables_dir)
    return matrix.multiply(m, n, matrix.dense_inner_indices(spark, m, n))


def partial_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product of an M entry with a matching N entry."""
    m, n = _factors(spark, tables_dir)
    return matrix.partial_products(m, n, matrix.dense_inner_indices(spark, m, n))


def consolidate_matrix_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One value per cell of each matrix, repeated coordinates summed."""
    return matrix.consolidate(_entries(spark, tables_dir))


def matrix_product_row_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells and total per row of M × N."""
    m, n = _factors(spark, tables_dir)
    return matrix.product_row_sums(m, n, matrix.dense_inner_indices(spark, m, n))


def matrix_multiply_from_text(spark: SparkSession, tables_dir: str, m_files: inputs.Files = None,
                              n_files: inputs.Files = None) -> DataFrame:
    """The product M × N read from the raw coordinate files; lines that do not parse are left out.

    Given paths tell the matrices apart; in the table of lines the file names do.
    """

    def factor(name: str, files: inputs.Files) -> DataFrame:
        entries = accepted(inputs.parsed_matrix(spark, tables_dir, files), "matrix", "i", "j", "v")
        return matrix.matrix_rows(entries.withColumn("matrix", F.lit(name)) if files else entries, name)

    m, n = factor("M", m_files), factor("N", n_files)
    return matrix.multiply(m, n, matrix.dense_inner_indices(spark, m, n))


def similar_matrix_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten rows of M most similar to each of its rows by cosine."""
    return matrix.similar_rows(spark, matrix.matrix_rows(_entries(spark, tables_dir), "M"))


def truncated_svd(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """A vector of ten numbers for every row and column of M, from its ten strongest components."""
    found, _ = factors.truncated_svd(spark, matrix.matrix_rows(_entries(spark, tables_dir), "M"),
                                     state_dir or new_state_dir(spark, "truncated_svd"), components=10)
    return found
