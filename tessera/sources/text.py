"""Readers for headerless comma-separated text, one row per line.

Raw lines come as a DataFrame of ``(file, line_no, line)``: either a table of lines or
:func:`scan_text_files` over a folder. Each reader parses with Column expressions and
keeps a boolean ``valid`` column, so one scan feeds both the typed rows and the
quarantine of lines that do not parse (:func:`accepted` and :func:`rejected`).

Line rules, shared by all readers: one trailing carriage return is dropped, fields are
split on commas, an integer field is an optional sign and ASCII digits within the
target type's range, and a decimal field is an optional sign, digits with an optional
fraction and an optional exponent that stays finite. Strict readers reject a line
whose needed fields break these rules; the lenient reader turns such fields into null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import (
    drop_one_cr,
    lenient_long,
    strict_double,
    strict_int,
    strict_long,
)

LINE_COLUMNS = ["file", "line_no", "line"]


def scan_text_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files into ``(file, line_no, line)`` in a single scan.

    ``line_no`` is a line's place, not yet its number: the part of the file it was read with
    and its row there. Places sort like the lines of the file. :func:`number_lines` turns
    them into numbers for the rows that need one.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.struct(F.col("_metadata.file_block_start").alias("block"),
                 F.monotonically_increasing_id().alias("row")).alias("line_no"),
        F.col("value").alias("line"),
    )


def number_lines(scanned: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` of :func:`scan_text_files` with 1-based line numbers.

    Each part of a file is numbered by the row ids that Spark gives within a partition, and
    the parts are offset by the line counts of the earlier ones, a small table with one
    row per part. No file is sorted or read whole in one task.
    """
    parts = scanned.groupBy("file", F.col("line_no.block").alias("block")).agg(
        F.min("line_no.row").alias("first_row"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("file", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first_row") + 1).alias("shift"))
    return rows.withColumn("block", F.col("line_no.block")).join(parts, ["file", "block"]) \
        .withColumn("line_no", F.col("line_no.row") + F.col("shift")).select(rows.columns)


def read_text_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files into ``(file, line_no, line)`` with 1-based line numbers."""
    scanned = scan_text_files(spark, path)
    return number_lines(scanned, scanned)


def family_lines(lines: DataFrame, family: str) -> DataFrame:
    """Lines of the files whose path starts with ``<family>/``."""
    return lines.filter(F.col("file").startswith(f"{family}/"))


def _fields(line: Column) -> Column:
    # limit -1 keeps trailing empty fields, so "1,2," has three fields.
    return F.split(drop_one_cr(line), ",", -1)


def _adjacency_body(line: Column) -> Column:
    return F.regexp_replace(drop_one_cr(line), r",+\z", "")


def adjacency_valid(line: Column) -> Column:
    """True when ``line`` is a valid adjacency line."""
    body = _adjacency_body(line)
    ids = F.split(body, ",", -1).try_cast("array<bigint>")
    # Possessive: a group that may give fields back recurses once per field, and a line of
    # several thousand neighbours then overflows the stack, which ends the executor.
    return body.rlike(r"^[+-]?[0-9]++(?:,[+-]?[0-9]++)*+\z") & F.forall(ids, lambda v: v.isNotNull())


def edge_valid(line: Column) -> Column:
    """True when ``line`` is a valid edge line."""
    f = _fields(line)
    return strict_long(F.get(f, 0)).isNotNull() & strict_long(F.get(f, 1)).isNotNull()


def matrix_valid(line: Column) -> Column:
    """True when ``line`` is a valid coordinate line."""
    f = _fields(line)
    return (strict_long(F.get(f, 0)).isNotNull() & strict_long(F.get(f, 1)).isNotNull()
            & strict_double(F.get(f, 2)).isNotNull())


def point_valid(line: Column) -> Column:
    """True when ``line`` is a valid point line."""
    f = _fields(line)
    return strict_double(F.get(f, 0)).isNotNull() & strict_double(F.get(f, 1)).isNotNull()


def measure_valid(line: Column) -> Column:
    """True when ``line`` is a valid measure line."""
    f = _fields(line)
    return (strict_int(F.get(f, 0)).isNotNull() & strict_double(F.get(f, 1)).isNotNull()
            & ~drop_one_cr(line).contains(" "))


# Families of raw text files and the check each family's strict reader applies.
FAMILY_CHECKS = {
    "adjacency": adjacency_valid,
    "edges": edge_valid,
    "matrix": matrix_valid,
    "points": point_valid,
    "measures": measure_valid,
}


def adjacency_lines(lines: DataFrame) -> DataFrame:
    """Parse adjacency lines: a vertex id, then its out-neighbours.

    Trailing commas are dropped after the carriage return; a line is valid when what
    remains is non-empty and every field is an integer. ``adjacent`` keeps neighbours
    in line order with repeats and self-loops, and is empty for a lone id.
    """
    ids = F.split(_adjacency_body(F.col("line")), ",", -1).try_cast("array<bigint>")
    valid = adjacency_valid(F.col("line"))
    return (
        lines.select(*LINE_COLUMNS, ids.alias("_ids"), valid.alias("valid"))
        .select(
            *LINE_COLUMNS,
            F.when(F.col("valid"), F.get("_ids", 0)).alias("id"),
            F.when(F.col("valid"), F.slice("_ids", 2, F.size("_ids") - 1)).alias("adjacent"),
            "valid",
        )
    )


def edge_lines(lines: DataFrame) -> DataFrame:
    """Strictly parse edge lines ``src,dst``; fields past the second are ignored."""
    fields = _fields(F.col("line"))
    return (
        lines.select(*LINE_COLUMNS, fields.alias("_f"))
        .select(
            *LINE_COLUMNS,
            strict_long(F.get("_f", 0)).alias("src"),
            strict_long(F.get("_f", 1)).alias("dst"),
        )
        .withColumn("valid", F.col("src").isNotNull() & F.col("dst").isNotNull())
    )


def lenient_edge_lines(lines: DataFrame) -> DataFrame:
    """Read every edge line; a field that does not read as a bigint after trimming is null."""
    fields = _fields(F.col("line"))
    return lines.select(
        "file",
        "line_no",
        lenient_long(F.get(fields, 0)).alias("src"),
        lenient_long(F.get(fields, 1)).alias("dst"),
    )


def matrix_lines(lines: DataFrame) -> DataFrame:
    """Strictly parse coordinate lines ``i,j,v``; the matrix name comes from the file name.

    The name is what stands before the first ``-`` after the last ``matrix/``, e.g. ``M`` for
    ``matrix/M-00000.txt``.
    """
    fields = _fields(F.col("line"))
    name = F.substring_index(F.substring_index("file", "matrix/", -1), "-", 1)
    return (
        lines.select(*LINE_COLUMNS, name.alias("matrix"), fields.alias("_f"))
        .select(
            *LINE_COLUMNS,
            "matrix",
            strict_long(F.get("_f", 0)).alias("i"),
            strict_long(F.get("_f", 1)).alias("j"),
            strict_double(F.get("_f", 2)).alias("v"),
        )
        .withColumn(
            "valid", F.col("i").isNotNull() & F.col("j").isNotNull() & F.col("v").isNotNull()
        )
    )


def point_lines(lines: DataFrame) -> DataFrame:
    """Strictly parse point lines ``x,y``; fields past the second are ignored."""
    fields = _fields(F.col("line"))
    return (
        lines.select(*LINE_COLUMNS, fields.alias("_f"))
        .select(
            *LINE_COLUMNS,
            strict_double(F.get("_f", 0)).alias("x"),
            strict_double(F.get("_f", 1)).alias("y"),
        )
        .withColumn("valid", F.col("x").isNotNull() & F.col("y").isNotNull())
    )


def measure_lines(lines: DataFrame) -> DataFrame:
    """Strictly parse keyed measures ``key,value``; no field of the line may hold a space."""
    fields = _fields(F.col("line"))
    return (
        lines.select(*LINE_COLUMNS, fields.alias("_f"))
        .select(
            *LINE_COLUMNS,
            strict_int(F.get("_f", 0)).alias("key"),
            strict_double(F.get("_f", 1)).alias("value"),
        )
        .withColumn(
            "valid",
            F.col("key").isNotNull()
            & F.col("value").isNotNull()
            & ~drop_one_cr(F.col("line")).contains(" "),
        )
    )


def employee_lines(lines: DataFrame) -> DataFrame:
    """Strictly parse employee lines ``name,department number,address``; further fields are ignored."""
    fields = _fields(F.col("line"))
    return lines.select(*LINE_COLUMNS, F.get(fields, 0).alias("ename"), strict_int(F.get(fields, 1)).alias("dno"),
                        F.get(fields, 2).alias("address")) \
        .withColumn("valid", F.coalesce((F.col("ename") != "") & F.col("dno").isNotNull() & (F.col("address") != ""),
                                        F.lit(False)))


def department_lines(lines: DataFrame) -> DataFrame:
    """Strictly parse department lines ``name,number``; further fields are ignored."""
    fields = _fields(F.col("line"))
    return lines.select(*LINE_COLUMNS, F.get(fields, 0).alias("dname"), strict_int(F.get(fields, 1)).alias("dno")) \
        .withColumn("valid", F.coalesce((F.col("dname") != "") & F.col("dno").isNotNull(), F.lit(False)))


def accepted(parsed: DataFrame, *columns: str) -> DataFrame:
    """Typed rows of the valid lines."""
    return parsed.filter(F.col("valid")).select("file", "line_no", *columns)


def rejected(parsed: DataFrame) -> DataFrame:
    """Quarantine: the invalid lines, unchanged, with where they came from."""
    return parsed.filter(~F.col("valid")).select(*LINE_COLUMNS)
