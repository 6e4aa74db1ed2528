"""Typed scans of headerless delimited text files, for any flat schema.

``read_records`` is the strict reader: a line must supply every field of the schema in
the right form (extra fields are ignored, there is no quoting). By default a bad line
fails the job, as a strict reader should; with ``on_error="quarantine"`` the bad lines
come back separately instead. ``read_lenient`` keeps every line and makes a missing
or unreadable field null. Both parse with Column expressions, so a scan stays one
code-generated stage.

``read_edges``, ``read_adjacency``, ``read_matrix`` and ``read_points`` are the
readers for the common inputs: edge lists, adjacency lists, coordinate matrices and
2-D points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
)

from tessera.functions.parsing import drop_one_cr, strict_double, strict_int, strict_long
from tessera.sources.text import accepted, adjacency_lines, number_lines, rejected, scan_text_files


def _strict(field: Column, data_type) -> Column:
    if isinstance(data_type, LongType):
        return strict_long(field)
    if isinstance(data_type, (IntegerType, ShortType)):
        return strict_int(field).try_cast(data_type)
    if isinstance(data_type, DoubleType):
        return strict_double(field)
    if isinstance(data_type, StringType):
        return field
    raise TypeError(f"unsupported field type {data_type.simpleString()}")


def parse_records(lines: DataFrame, schema: StructType, sep: str = ",",
                  trim: bool = False) -> DataFrame:
    """Typed columns of ``schema`` from ``(file, line_no, line)``, with a ``valid`` flag.

    A field is valid when present and of the right form; with ``trim`` spaces around a
    field are ignored first.
    """
    fields = F.split(drop_one_cr(F.col("line")), sep, -1)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.get(fields, i)
        if trim:
            raw = F.trim(raw)
        cols.append(_strict(raw, f.dataType).alias(f.name))
    parsed = lines.select("file", "line_no", "line", *cols)
    valid = None
    for i, f in enumerate(schema.fields):
        present = F.get(fields, i).isNotNull() if isinstance(f.dataType, StringType) else F.col(f.name).isNotNull()
        valid = present if valid is None else valid & present
    return parsed.withColumn("valid", valid)


def _checked(scanned: DataFrame, parsed: DataFrame, rows: DataFrame, on_error: str) -> DataFrame | tuple[DataFrame, DataFrame]:
    """``rows`` if no line is bad, or with the bad lines beside them; only these are numbered."""
    if on_error == "quarantine":
        return rows, number_lines(scanned, rejected(parsed))
    if on_error != "fail":
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    bad = rejected(parsed).limit(1)
    if bad.isEmpty():
        return rows
    first = number_lines(scanned, bad).first()
    raise ValueError(f"bad line {first['line_no']} in {first['file']}: {first['line']!r}")


def read_records(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                 on_error: str = "fail") -> DataFrame | tuple[DataFrame, DataFrame]:
    """Strict typed scan of the text files under ``path``.

    ``on_error="fail"`` looks for a bad line first, raises an error if there is one and
    returns the rows; ``on_error="quarantine"`` returns ``(rows, bad_lines)``. Either way
    the rows come from one scan of the files.
    """
    scanned = scan_text_files(spark, path)
    parsed = parse_records(scanned, schema, sep)
    return _checked(scanned, parsed, parsed.filter("valid").select(*schema.fieldNames()), on_error)


def read_lenient(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Every line of the text files under ``path``; unreadable or missing fields are null."""
    parsed = parse_records(scan_text_files(spark, path), schema, sep, trim=True)
    return parsed.select(*schema.fieldNames())


EDGE_SCHEMA = StructType().add("src", LongType()).add("dst", LongType())
MATRIX_SCHEMA = StructType().add("i", LongType()).add("j", LongType()).add("v", DoubleType())
POINT_SCHEMA = StructType().add("x", DoubleType()).add("y", DoubleType())


def read_edges(spark: SparkSession, path: str, on_error: str = "fail"):
    """Edge list ``src,dst``."""
    return read_records(spark, path, EDGE_SCHEMA, on_error=on_error)


def read_points(spark: SparkSession, path: str, on_error: str = "fail"):
    """Points or centroids ``x,y``."""
    return read_records(spark, path, POINT_SCHEMA, on_error=on_error)


def read_matrix(spark: SparkSession, path: str, name: str | None = None, on_error: str = "fail"):
    """Coordinate entries ``i,j,v``; ``name`` adds a ``matrix`` column."""
    out = read_records(spark, path, MATRIX_SCHEMA, on_error=on_error)
    if name is None:
        return out
    if isinstance(out, tuple):
        return out[0].withColumn("matrix", F.lit(name)), out[1]
    return out.withColumn("matrix", F.lit(name))


def read_adjacency(spark: SparkSession, path: str, on_error: str = "fail"):
    """Adjacency lines ``id,n1,n2,...`` as ``(file, line_no, id, adjacent)``; a lone id has no neighbours.

    ``line_no`` sorts the lines of a file but does not count them (see :func:`scan_text_files`).
    """
    scanned = scan_text_files(spark, path)
    parsed = adjacency_lines(scanned)
    return _checked(scanned, parsed, accepted(parsed, "id", "adjacent"), on_error)


__all__ = [
    "parse_records",
    "read_adjacency",
    "read_edges",
    "read_lenient",
    "read_matrix",
    "read_points",
    "read_records",
]
